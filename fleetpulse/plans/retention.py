"""The retention job: runs older than the retention period leave the header and history.

Expiry is by date (older than ``as_of``'s date minus ``days``), so whole date partitions
expire together: the purge records the first kept date for the header and all five history
tables in one write, then drops the partitions before it. The activity history is not a run
table and is never purged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import as_datetime
from fleetpulse.operators.retention import retention_cutoff
from fleetpulse.plans.collector import collect_landing
from fleetpulse.plans.landed import DEFAULT_AS_OF, RETENTION_DAYS
from fleetpulse.plans.store import HEADER, HISTORY_TABLES, PARTITION, HistoryStore

PURGE_ORDER = (HEADER, *HISTORY_TABLES)


def purge(store: HistoryStore, as_of: str, days: int = RETENTION_DAYS) -> DataFrame:
    """Delete expired runs from the header and the five history tables.

    Returns ``(table_name, rows_deleted, rows_kept)`` counted over the rows visible before the
    purge; a second purge with the same ``as_of`` deletes nothing. One marker covers all six
    tables, so no reader ever sees a history row whose header run was purged. Partitions of a
    store from an earlier run are hidden and listed, not removed.
    """
    cutoff = retention_cutoff(as_of, days)
    current = store.kept_from()
    results = []
    for table in PURGE_ORDER:
        if not store.exists(table):
            results.append((table, 0, 0))
            continue
        counts = {
            bool(r["expired"]): r["n"]
            for r in store.read(table, current)
            .groupBy((F.col(PARTITION) < F.lit(cutoff)).alias("expired"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        }
        results.append((table, int(counts.get(True, 0)), int(counts.get(False, 0))))
    if current is None or cutoff > current:
        store.retain_from(cutoff, as_datetime(as_of))
    store.free_expired()
    return store.spark.createDataFrame(results, "table_name string, rows_deleted bigint, rows_kept bigint")


def kept_header(store: HistoryStore) -> DataFrame:
    return store.read(HEADER).select("server_id", "snapshot_time")


def purge_history(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Collect a landing folder into a new store, then purge it; rows deleted and kept per table."""
    return purge(collect_landing(spark, location), as_of, days)


def apply_retention(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Collect a landing folder into a new store, purge it and return the remaining header."""
    store = collect_landing(spark, location)
    purge(store, as_of, days).collect()
    return kept_header(store)
