"""Series selection: the rows behind each dashboard chart, left to the caller to draw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMORY_METRICS = ("physical_memory_mb", "locked_page_mb", "page_faults", "memory_utilisation")
DEFAULT_MEMORY_METRIC = "memory_utilisation"
DEFAULT_COUNTER = "Active Temp Tables"
SERIES_COLUMNS = ["server_id", "report_time", "object_name", "instance_name", "counter_name", "cntr_value"]


def memory_series(rollup: DataFrame, metric: str = DEFAULT_MEMORY_METRIC) -> DataFrame:
    """Time and one memory metric per server; any other metric name is rejected."""
    if metric not in MEMORY_METRICS:
        raise ValueError(f"unknown memory metric {metric!r}; expected one of {MEMORY_METRICS}")
    return rollup.select(
        "server_id", "report_time", F.lit(metric).alias("metric"), F.col(metric).cast("bigint").alias("value")
    )


def counter_names(rollup: DataFrame) -> DataFrame:
    """Distinct counter names, sorted by character code (case-sensitive)."""
    return rollup.select("counter_name").distinct().orderBy(F.col("counter_name").cast("binary"))


def counter_series(rollup: DataFrame, *names: str) -> DataFrame:
    """Rows whose counter name is exactly one of ``names``; no names gives no rows.

    Instances of one name share a chart line; object and instance say which row is which.
    """
    if not names:
        return rollup.select(*SERIES_COLUMNS).limit(0)
    return rollup.where(F.col("counter_name").isin(*names)).select(*SERIES_COLUMNS)


def counter_pair(rollup: DataFrame, first: str, second: str) -> DataFrame:
    """Two counters' rows tagged for a primary and a secondary axis; one name for both gives both tags."""
    name = F.col("counter_name")
    axes = F.array(F.when(name == first, F.lit("primary")), F.when(name == second, F.lit("secondary")))
    return counter_series(rollup, first, second).select("*", F.explode(F.array_compact(axes)).alias("axis"))
