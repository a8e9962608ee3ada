"""What servers did between runs, from the growth of their cumulative statistics."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import logical_disk

IO_MEASURES = ("num_of_reads", "num_of_bytes_read", "io_stall_read_ms", "num_of_writes", "num_of_bytes_written", "io_stall_write_ms")
WAIT_MEASURES = ("waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms")


def _hour(time: str) -> Column:
    return F.timestamp_add("HOUR", F.hour(time), F.to_date(time).cast("timestamp_ntz"))


def hourly_growth(samples: DataFrame, series: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """Growth of cumulative ``measures`` per hour (``report_time``) and series.

    Each sample with an earlier one of its series forms a step with the latest such sample, which
    counts in the hour of the later one. If any measure fell, as after a restart, the step adds 0
    for all. Repeated rows count once, in whatever order they arrived.

    A sample finds the one before it within its day, and the first of a day in a summary of the
    days, so no task orders the whole history of a series.
    """
    values = F.struct(*measures)
    rows = samples.select(*series, "snapshot_time", *measures).distinct().withColumn("day", F.to_date("snapshot_time"))
    days = rows.groupBy(*series, "day").agg(F.max_by(values, "snapshot_time").alias("last"))
    by_day = Window.partitionBy(*series).orderBy("day")
    earlier = days.select(*series, "day", F.lag("last").over(by_day).alias("earlier_day"))
    in_day = Window.partitionBy(*series, "day").orderBy("snapshot_time")
    before = F.coalesce(F.lag(values).over(in_day), F.col("earlier_day"))
    steps = rows.join(earlier, [*series, "day"]).withColumn("before", before).where(F.col("before").isNotNull())
    fell = reduce(or_, (F.col(m) < F.col(f"before.{m}") for m in measures))
    growth = (F.sum(F.when(fell, 0).otherwise(F.col(m) - F.col(f"before.{m}"))).alias(m) for m in measures)
    return steps.groupBy(*series, _hour("snapshot_time").alias("report_time")).agg(*growth)


def disk_latency(file_io_samples: DataFrame, db_files: DataFrame) -> DataFrame:
    """Hourly reads, writes and bytes of each volume, and milliseconds per read and per write.

    Averages are over operations and NULL without any. Files that aren't listed are left out.
    """
    file = ("server_id", "database_id", "file_id")
    listed = db_files.select(*file, logical_disk("physical_name").alias("logical_disk"), "type_desc").distinct()
    sums = (
        hourly_growth(file_io_samples, file, IO_MEASURES)
        .join(listed, list(file))
        .groupBy("server_id", "report_time", "logical_disk", "type_desc")
        .agg(*(F.sum(m).alias(m) for m in IO_MEASURES))
    )
    each = lambda total, count: F.when(F.col(count) != 0, F.col(total) / F.col(count))
    return sums.select(
        "server_id", "report_time", "logical_disk", "type_desc",
        F.col("num_of_reads").alias("reads"),
        F.col("num_of_writes").alias("writes"),
        F.col("num_of_bytes_read").alias("bytes_read"),
        F.col("num_of_bytes_written").alias("bytes_written"),
        each("io_stall_read_ms", "num_of_reads").alias("read_ms"),
        each("io_stall_write_ms", "num_of_writes").alias("write_ms"),
    )


def wait_time_by_category(wait_samples: DataFrame, categorised: DataFrame) -> DataFrame:
    """Hourly waits and wait time of each category, and its share of all wait time.

    ``categorised`` holds the category and ignore flag of each pattern that a wait type matches. Types
    that any of them ignores are left out. A type of two categories counts once in each, and once
    in the total that the shares are taken of; types without a category form a NULL one.
    """
    types = (
        categorised.groupBy("wait_type")
        .agg(F.collect_set("category_name").alias("categories"), F.max(F.coalesce("ignore", F.lit(False))).alias("ignored"))
        .where(~F.col("ignored"))
        .select("wait_type", F.when(F.size("categories") > 0, F.col("categories")).otherwise(F.array(F.lit(None).cast("string"))).alias("categories"))
    )
    per_hour = Window.partitionBy("server_id", "report_time")
    waits = (
        hourly_growth(wait_samples, ("server_id", "wait_type"), WAIT_MEASURES)
        .join(types, "wait_type")
        .withColumn("total", F.sum("wait_time_ms").over(per_hour))
        .select("server_id", "report_time", F.explode("categories").alias("category_name"), *WAIT_MEASURES, "total")
    )
    share = F.when(F.max("total") != 0, F.sum("wait_time_ms") / F.max("total"))
    return waits.groupBy("server_id", "report_time", "category_name").agg(*(F.sum(m).alias(m) for m in WAIT_MEASURES), share.alias("share"))
