"""Reports computed from the history store, as the scheduled export runs them.

``StoredFleet`` answers the same questions as ``LandedFleet`` but reads the stored header and
history tables (each key once, already selected and de-duplicated) instead of raw landings;
catalogues are passed in as tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import collection as C
from fleetpulse.operators import reports as R
from fleetpulse.operators import rollups as A
from fleetpulse.operators.retention import table_violations
from fleetpulse.plans.collector import collect_landing
from fleetpulse.plans.export import export_reports_to
from fleetpulse.plans.landed import DEFAULT_AS_OF, LandedFleet
from fleetpulse.plans.store import HEADER, HISTORY_TABLES, PARTITION, HistoryStore
from fleetpulse.schemas import HISTORY_KEYS
from fleetpulse.sources.feeds import read_feed


class StoredFleet(LandedFleet):
    """Reports over a history store; ``catalogues`` holds ``counter_rules`` and ``wait_patterns``."""

    def __init__(self, store: HistoryStore, catalogues: Mapping[str, DataFrame], as_of: str = DEFAULT_AS_OF):
        super().__init__(store.spark, store.root, as_of)
        self.store = store
        self.catalogues = dict(catalogues)

    def feed(self, name: str) -> DataFrame:
        if name in self.catalogues:
            return self.catalogues[name]
        raise ValueError(f"{name} is not stored; a stored fleet reads history tables")

    def _table(self, name: str) -> DataFrame:
        return self.store.read(name).drop(PARTITION)

    def run_rows(self) -> DataFrame:
        return self._table(HEADER).select(*C.RUN)

    def header(self) -> DataFrame:
        return C.snapshot_header(self.run_rows())

    def counter_history(self, intervals: DataFrame | None = None, block: int = 60) -> DataFrame:
        return self._table("counters")

    def process_memory(self) -> DataFrame:
        return self._table("process_memory")

    def memory_clerks(self) -> DataFrame:
        return self._table("memory_clerks")

    def file_stats(self) -> DataFrame:
        return self._table("file_stats")

    def wait_stats(self) -> DataFrame:
        return self._table("wait_stats")

    def categorised_waits(self) -> DataFrame:
        return R.categorise_waits(self.wait_stats(), self.catalogues["wait_patterns"])


def export_store_reports(
    store: HistoryStore,
    catalogues: Mapping[str, DataFrame],
    folder: str,
    output_type: str = "csv",
    minutes: int = A.DEFAULT_MINUTES,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """The export job over stored history: five report files under ``folder``; rows per file."""
    return export_reports_to(StoredFleet(store, catalogues, as_of), folder, output_type, minutes)


def _collected(spark: SparkSession, location: str) -> tuple[HistoryStore, dict[str, DataFrame]]:
    store = collect_landing(spark, location)
    catalogues = {name: read_feed(spark, location, name) for name in ("counter_rules", "wait_patterns")}
    return store, catalogues


def stored_counter_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Collect a landing folder into a new store, then the hourly counter report from the store.

    This is how the scheduled export computes it; it equals the report computed from the
    landed samples directly.
    """
    store, catalogues = _collected(spark, location)
    return StoredFleet(store, catalogues).counter_rollup()


def store_violations(store: HistoryStore) -> DataFrame:
    """Stored rows breaking a stored-table rule: duplicate key, missing key value, no header run."""
    header = store.read(HEADER).drop(PARTITION)
    found = []
    for table in (HEADER, *HISTORY_TABLES):
        if not store.exists(table):
            continue
        rows = store.read(table).drop(PARTITION)
        bad = table_violations(rows, list(HISTORY_KEYS[table]), None if table == HEADER else header)
        found.append(bad.select(F.lit(table).alias("table_name"), "server_id", "snapshot_time", "violation"))
    return reduce(DataFrame.unionByName, found)


def history_violations(spark: SparkSession, location: str) -> DataFrame:
    """Collect a landing folder into a new store and check the stored tables' rules."""
    store, _ = _collected(spark, location)
    return store_violations(store)
