"""Rollups of interval reports into wider report buckets (60 minutes by default).

Memory and counter rows are bucketed by their interval **end**, so the 12:00 bucket holds the
intervals ending 12:00 to 12:55; waits and run buckets use the raw time. Averages of integer
measures truncate. Widths are not kept apart: callers filter to one width first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import bucket_start, int_div, integer_average

DEFAULT_MINUTES = 60

MEMORY_MEASURES = ["physical_memory_mb", "locked_page_mb", "page_faults", "memory_utilisation"]
WAIT_MEASURES = ["waiting_tasks_count", "wait_time_ms", "max_wait_time_ms", "signal_wait_time_ms"]


def _check(minutes: int) -> int:
    if int(minutes) <= 0:
        raise ValueError(f"rollup width must be positive minutes, got {minutes}")
    return int(minutes)


def memory_rollup(memory_report: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Unweighted integer averages of the memory report per server, report and bucket."""
    bucket = bucket_start("report_time", _check(minutes)).alias("report_time")
    return (
        memory_report.groupBy("server_id", "report_name", bucket)
        .agg(
            integer_average("physical_memory_mb").alias("physical_memory_mb"),
            integer_average("locked_page_mb").alias("locked_page_mb"),
            integer_average("page_faults").alias("page_faults"),
            integer_average("memory_utilisation").cast("int").alias("memory_utilisation"),
            integer_average("report_time_interval_minutes").cast("int").alias("report_time_interval_minutes"),
        )
        .orderBy("server_id", "report_time")
    )


def counter_rollup(counter_report: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Floating-point mean of each series' reported values per bucket (deltas are averaged too)."""
    bucket = bucket_start("report_time", _check(minutes)).alias("report_time")
    return (
        counter_report.groupBy("server_id", "report_name", bucket, "object_name", "instance_name", "counter_name")
        .agg(
            F.avg("cntr_value").alias("cntr_value"),
            integer_average("report_time_interval_minutes").cast("int").alias("report_time_interval_minutes"),
        )
        .select(
            "server_id", "report_name", "report_time", "object_name", "instance_name", "counter_name",
            "cntr_value", "report_time_interval_minutes",
        )
        .orderBy("server_id", "report_time")
    )


def wait_rollup(wait_history: DataFrame, categorised: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Integer averages of the still-cumulative wait measures per type, category and bucket.

    Each history row meets every category row of its wait type, so a type with two patterns
    contributes to two groups; NULL category or ignore flag form groups of their own. The
    rows are averaged per server, type and bucket before they meet the categories, so the join
    handles groups, not history rows.
    """
    bucket = bucket_start("snapshot_time", _check(minutes)).alias("report_time")
    categories = categorised.select("wait_type", "category_name", "ignore").distinct()
    averages = wait_history.groupBy("server_id", "wait_type", bucket).agg(*[integer_average(m).alias(m) for m in WAIT_MEASURES])
    return (
        averages.join(categories, "wait_type")
        .select("server_id", "wait_type", "category_name", "ignore", "report_time", *WAIT_MEASURES)
        .orderBy("server_id", "report_time")
    )


def snapshot_buckets(intervals: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Distinct buckets of the intervals' starts per server (no shift to the interval end)."""
    bucket = bucket_start("interval_start", _check(minutes)).alias("report_time")
    return intervals.select("server_id", bucket).distinct().orderBy("server_id", "report_time")


INTERVAL_COLUMNS = [
    "server_id",
    "interval_start",
    "interval_end",
    "first_snapshot_time",
    "last_snapshot_time",
    "snapshot_age_hours",
    "report_time_interval_minutes",
]


def list_intervals(intervals: DataFrame) -> DataFrame:
    """All intervals with their six columns, in start order per server."""
    return intervals.select(*INTERVAL_COLUMNS).orderBy("server_id", "interval_start")


def clerk_trend(clerk_history: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Mean memory of each clerk per server and bucket, over all runs that have clerk rows.

    A run in which a clerk was too small for a row of its own counts as 0 for it; ``runs_named``
    says in how many it had one. Means truncate.
    """
    # Every run has one row for each of its clerks, so a bucket's rows are few.
    rows = clerk_history.withColumn("report_time", bucket_start("snapshot_time", _check(minutes)))
    runs = F.size(F.collect_set("snapshot_time").over(Window.partitionBy("server_id", "report_time")))
    mean = lambda c: int_div(F.sum(F.coalesce(c, F.lit(0))), F.max("runs")).cast("bigint").alias(c)
    return (
        rows.withColumn("runs", runs)
        .groupBy("server_id", "report_time", "clerk_name")
        .agg(mean("total_kb"), mean("allocated_kb"), F.count(F.lit(1)).alias("runs_named"), F.max("memory_available").alias("memory_available"))
    )
