"""Report intervals: fixed-width buckets of collector runs.

Buckets count whole minutes from 1900-01-01 00:00:00. An interval keeps the first and last run
inside ``[start, end)``, but it is reported only when the server also has a run in
``(start, end]``; a bucket whose only run sits exactly on its start vanishes unless a run sits
exactly on its end. Instead of a range self-join, every run exactly on a bucket start also
emits an end marker for the bucket before it, and one grouped aggregate (combined map-side)
yields all intervals.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import as_datetime, boundaries_between, bucket_start, ntz

MAX_WIDTHS = 5
DEFAULT_WIDTHS = (5,)


def report_widths(widths: Iterable[int] = DEFAULT_WIDTHS) -> list[int]:
    """The five smallest distinct configured widths, in minutes; 0 or negative is rejected."""
    ws = sorted({int(w) for w in widths})
    if not ws:
        raise ValueError("at least one report width is required")
    if ws[0] <= 0:
        raise ValueError(f"report widths must be positive minutes, got {ws[0]}")
    return ws[:MAX_WIDTHS]


def block_minutes(widths: Iterable[int] = DEFAULT_WIDTHS) -> int:
    """Minutes, an hour at least, of the shortest block that holds whole intervals of every width."""
    shared = lcm(*report_widths(widths))
    return shared * -(-60 // shared)


def _width_column(widths: Iterable[int]) -> F.Column:
    # smallint from the start, so the grouping key is the output column itself and joins on it
    # reuse the aggregate's partitioning.
    return F.explode(F.array(*[F.lit(w).cast("smallint") for w in report_widths(widths)])).alias(
        "report_time_interval_minutes"
    )


def bucket_snapshots(runs: DataFrame, widths: Iterable[int] = DEFAULT_WIDTHS) -> DataFrame:
    """Each run's bucket start for every configured width."""
    per_width = runs.select("server_id", "snapshot_time", _width_column(widths))
    w = F.col("report_time_interval_minutes")
    return per_width.select(
        "server_id",
        "snapshot_time",
        w,
        bucket_start("snapshot_time", w).alias("interval_start"),
    )


def snapshot_intervals(
    runs: DataFrame, as_of: str, widths: Iterable[int] = DEFAULT_WIDTHS
) -> DataFrame:
    """Per server, width and bucket: start, end, first and last run, and age in hours at ``as_of``.

    ``runs`` needs ``server_id`` and ``snapshot_time`` and may repeat runs (for instance the
    union of several feeds); repeats do not change the result. The age counts hour boundaries
    from the interval end to ``as_of`` and is negative for an interval ending later.

    With one width (the usual configuration) the aggregate is keyed by
    ``(server_id, interval_start)`` alone, the key the reports join on, so their joins reuse
    its partitioning.
    """
    ws = report_widths(widths)
    # A run has thousands of rows: each is placed in its bucket once.
    runs = runs.select("server_id", "snapshot_time").distinct()
    t = F.col("snapshot_time")
    w = F.col("report_time_interval_minutes")
    if len(ws) == 1:
        with_width = runs.select("server_id", t, F.lit(ws[0]).cast("smallint").alias("report_time_interval_minutes"))
        keys = ["server_id", "interval_start"]
    else:
        with_width = runs.select("server_id", t, _width_column(ws))
        keys = ["server_id", "report_time_interval_minutes", "interval_start"]
    bucketed = with_width.withColumn("start", bucket_start(t, w))
    own = F.struct(F.col("start").alias("interval_start"), F.lit(True).alias("member"))
    end_of_previous = F.when(
        t == F.col("start"),
        F.struct(F.timestamp_add("MINUTE", -w, F.col("start")).alias("interval_start"), F.lit(False).alias("member")),
    )
    entries = bucketed.select(
        "server_id", t, w, F.inline(F.filter(F.array(own, end_of_previous), lambda e: e.isNotNull()))
    )
    member_time = F.when(F.col("member"), t)
    grouped = entries.groupBy(*keys).agg(
        F.min(member_time).alias("first_snapshot_time"),
        F.max(member_time).alias("last_snapshot_time"),
        F.max(~F.col("member")).alias("run_at_end"),
    )
    if len(ws) == 1:
        grouped = grouped.withColumn("report_time_interval_minutes", F.lit(ws[0]).cast("smallint"))
    kept = grouped.where(
        F.col("first_snapshot_time").isNotNull()
        & ((F.col("last_snapshot_time") > F.col("interval_start")) | F.col("run_at_end"))
    )
    interval_end = F.timestamp_add("MINUTE", w, F.col("interval_start"))
    return kept.select(
        "server_id",
        "interval_start",
        interval_end.alias("interval_end"),
        "first_snapshot_time",
        "last_snapshot_time",
        boundaries_between(interval_end, ntz(as_datetime(as_of)), "HOUR").cast("int").alias("snapshot_age_hours"),
        w,
    )
