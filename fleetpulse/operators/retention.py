"""Retention and integrity checks over runs and history tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import as_datetime, computed_keys, name_key, placed

RUN = ["server_id", "snapshot_time"]


def retention_cutoff(as_of: str, days: int) -> _dt.date:
    """First date that is kept: ``as_of``'s date minus ``days``."""
    if days < 0:
        raise ValueError("retention days must not be negative")
    return as_datetime(as_of).date() - _dt.timedelta(days=days)


def expired_snapshots(runs: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Runs more than ``days`` midnights before ``as_of``: today and the seven dates before stay."""
    cutoff = retention_cutoff(as_of, days)
    return runs.where(F.to_date("snapshot_time") < F.lit(cutoff)).select(*RUN).distinct()


def apply_retention(tables: Mapping[str, DataFrame], header: DataFrame, expired: DataFrame) -> dict[str, DataFrame]:
    """The header and history tables without expired runs or rows whose run has no header.

    Activity history is not a run table and is never passed here.
    """
    kept_header = header.join(expired.select(*RUN), RUN, "left_anti")
    result = {"snapshots": kept_header}
    for name, table in tables.items():
        result[name] = table.join(kept_header.select(*RUN), RUN, "left_semi")
    return result


def key_violations(counter_samples: DataFrame, request_samples: DataFrame) -> DataFrame:
    """Landed rows that would break the history keys: runs landed twice, doubled requests.

    Counter keys compare names without trailing spaces and ignoring case; the item names the
    offending key (``object|counter|instance`` or the session id) and ``n_rows`` counts rows.
    """
    # Grouped by the three names, as joined ones can be equal where the names aren't.
    names = ("object_name", "counter_name", "instance_name")
    keyed = counter_samples.select("server_id", F.col("snapshot_time").alias("event_time"), *(name_key(c).alias(c) for c in names))
    counters = (
        # Nearly every key is single, so counting before the rows are placed would only fill memory.
        placed(keyed, "server_id", "event_time")
        .groupBy("server_id", "event_time", *names)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit("counter_samples").alias("table_name"), "server_id", "event_time", F.concat_ws("|", *names).alias("item"), "n_rows")
    )
    requests = (
        request_samples.groupBy("server_id", F.col("sample_time").alias("event_time"), F.col("session_id").cast("string").alias("item"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit("request_samples").alias("table_name"), "server_id", "event_time", "item", "n_rows")
    )
    return counters.unionByName(requests)


def table_violations(
    table: DataFrame, keys: list[str], header: DataFrame | None = None, required: tuple[str, ...] = ()
) -> DataFrame:
    """Rows of any history table that break its stored-table rules, with the rule broken.

    ``duplicate key``: rows sharing ``keys``; ``missing value``: a NULL in a key or ``required``
    column; ``no header run``: a row whose ``(server_id, snapshot_time)`` is not in ``header``.
    Each offending row is returned once per rule it breaks.
    """
    rule = F.lit
    # Keys held twice are found by a map-side-combined count, then the offending rows by a
    # join, so a key with very many copies never fills one task. Broken rules are rare: their keys
    # go to the table, which is not shuffled again for them.
    doubled = computed_keys(table.groupBy(*keys).count().where(F.col("count") > 1).select(*keys))
    duplicates = table.join(doubled, keys, "left_semi").withColumn("violation", rule("duplicate key"))
    missing = F.lit(False)
    for c in [*keys, *required]:
        missing = missing | F.col(c).isNull()
    nulls = table.where(missing).withColumn("violation", rule("missing value"))
    found = duplicates.unionByName(nulls)
    if header is not None:
        lost = computed_keys(table.select(*RUN).distinct().join(header.select(*RUN), RUN, "left_anti").toDF("_server", "_time"))
        same_run = F.col("server_id").eqNullSafe(F.col("_server")) & F.col("snapshot_time").eqNullSafe(F.col("_time"))
        orphans = table.join(lost, same_run, "left_semi").withColumn("violation", rule("no header run"))
        found = found.unionByName(orphans)
    return found
