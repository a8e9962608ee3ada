"""Interval reports: memory averages, counter endpoints and formulas, wait categories.

History rows are joined to their interval on the equi-key ``(server_id, interval_start)``; the
interval-level aggregates and the per-object window after that reuse the join's partitioning,
so each report shuffles its history once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import boundaries_between, bucket_start, int_div, integer_average, name_key, padded, placed, unpadded
from fleetpulse.operators.collection import INTERVAL_ENDS, NAMES, PLACE, with_matching_rule
from fleetpulse.schemas import AVERAGE_NUMERATOR, BASE_COUNTER, BULK_COUNT, POINT_VALUE, RATIO_NUMERATOR

MEMORY_REPORT_NAME = "process memory"
COUNTER_REPORT_NAME = "Performance Counters"
BATCH_RESPONSE_OBJECT = "Batch Resp Statistics"
PREEMPTIVE = "PREEMPTIVE"
REPORTED_TYPES = (POINT_VALUE, BULK_COUNT, RATIO_NUMERATOR, AVERAGE_NUMERATOR)

WIDTH = "report_time_interval_minutes"
# Join key of history rows and intervals of one width; the intervals aggregate is
# partitioned by it.
INTERVAL = ["server_id", "interval_start"]


def _intervals_of_width(intervals: DataFrame, width: int) -> DataFrame:
    return intervals.where(F.col(WIDTH) == width)


def _with_interval_key(rows: DataFrame, width: int) -> DataFrame:
    return rows.withColumn("interval_start", bucket_start("snapshot_time", width))


# --- memory -----------------------------------------------------------------------------------


def memory_report(process_memory: DataFrame, intervals: DataFrame, width: int = 5) -> DataFrame:
    """Integer averages of process memory per interval, labelled by the interval end.

    KB are divided by 1024 before averaging; page faults are averaged while still cumulative.
    Members are the memory rows inside the interval's bucket, which lie between its first and
    last run whenever the intervals were built from runs that include the memory runs.
    Per-bucket partial sums are formed before the join, so only one row per bucket moves.
    """
    per_bucket = (
        _with_interval_key(process_memory, width)
        .groupBy(*INTERVAL)
        .agg(
            integer_average(int_div("physical_memory_in_use_kb", F.lit(1024))).alias("physical_memory_mb"),
            integer_average(int_div("locked_page_allocations_kb", F.lit(1024))).alias("locked_page_mb"),
            integer_average("page_fault_count").alias("page_faults"),
            integer_average("memory_utilization_percentage").cast("int").alias("memory_utilisation"),
            F.count(F.lit(1)).alias("members"),
        )
    )
    iv = _intervals_of_width(intervals, width).select(*INTERVAL, "interval_end")
    return per_bucket.join(iv, INTERVAL).select(
        "server_id",
        F.lit(MEMORY_REPORT_NAME).alias("report_name"),
        F.col("interval_end").alias("report_time"),
        "physical_memory_mb",
        "locked_page_mb",
        "page_faults",
        "memory_utilisation",
        F.lit(width).cast("smallint").alias(WIDTH),
    )


# --- counters ---------------------------------------------------------------------------------


def counter_endpoints(history: DataFrame, intervals: DataFrame, rules: DataFrame, width: int = 5) -> DataFrame:
    """Per interval and stored series present at its last run: rule, endpoint values and seconds.

    ``v1`` and ``v0`` are the series' values at the interval's last and first run (not the
    series' own first and last), ``b0`` is the base value stored on the first row, ``b1`` the
    value of the base counter's own history row at the last run, and ``dt`` the whole seconds
    between the two runs. The rule is matched ignoring ``collect``; the exact-instance rule wins.
    Names are compared without trailing spaces, and of several equal ones that with the same
    padding is taken.

    ``history`` may be the whole history or that of these ``intervals`` only (see ``counter_history``),
    which is in place already; the rows then keep their ``PLACE``.
    """
    t = F.col("snapshot_time")
    first, last = F.col("first_snapshot_time"), F.col("last_snapshot_time")
    if PLACE[-1] in history.columns:
        rows, place = history, [*PLACE, "interval_start", "interval_end"]
    else:
        iv = _intervals_of_width(intervals, width).select("server_id", *INTERVAL_ENDS)
        # Placed here, as Spark would merge partitions by their compressed size, which is far below what they unpack to.
        rows = placed(_with_interval_key(unpadded(history, NAMES), width), *INTERVAL, finer=4).join(iv, INTERVAL).where((t == first) | (t == last))
        place = [*INTERVAL, "interval_end"]
    lengths = [f"{c}_length" for c in NAMES]
    at_last = F.struct(*lengths, "cntr_type", "cntr_value")
    at_first = F.struct(*lengths, "cntr_value", "base_cntr_value")
    series = (
        rows.groupBy(*place, "first_snapshot_time", "last_snapshot_time", *NAMES)
        .agg(
            F.collect_list(F.when(t == last, at_last)).alias("at_last"),
            F.collect_list(F.when(t == first, at_first)).alias("at_first"),
        )
        # Names that differ only in padding are rows of their own.
        .select("*", F.explode("at_last").alias("l"))
        .select(
            *place, "first_snapshot_time", "last_snapshot_time", *NAMES,
            *(F.col(f"l.{c}").alias(c) for c in lengths),
            F.col("l.cntr_type").alias("cntr_type"),
            F.col("l.cntr_value").alias("v1"),
            "at_first",
        )
        .withColumn("_first", _same_padding("at_first", lengths, "cntr_value", "base_cntr_value"))
        .withColumns({"v0": F.col("_first.cntr_value"), "b0": F.col("_first.base_cntr_value")})
        .drop("at_first", "_first")
    )
    ruled = with_matching_rule(series, rules, enabled_only=False)
    same_object = Window.partitionBy(*place, "object_name", "instance_name")
    base = F.struct(name_key("counter_name").alias("key"), "object_name_length", "instance_name_length", F.col("v1").alias("v"))
    bases = F.collect_list(F.when(F.col("cntr_type") == BASE_COUNTER, base)).over(same_object)
    base_key = name_key("base_counter_name")
    b1 = _same_padding(F.filter(bases, lambda b: b["key"] == base_key), ["object_name_length", "instance_name_length"], "v")["v"]
    valued = ruled.withColumns({
        "b1": F.when(F.col("base_counter_name").isNotNull(), b1),
        "dt": boundaries_between(first, last, "SECOND"),
    })
    return padded(valued, NAMES).select(
        "server_id",
        "interval_start",
        "interval_end",
        *NAMES,
        "cntr_type",
        "rule_object_name",
        "v1",
        "v0",
        "b0",
        "b1",
        "dt",
        *(c for c in place if c in PLACE[1:]),
    )


def _same_padding(rows: Column | str, lengths: list[str], *values: str) -> Column:
    """The ``values`` of a row whose names have the same ``lengths``, else of the one with the greatest values."""
    alike = lambda r: reduce(Column.__and__, [r[c] == F.col(c) for c in lengths])
    ranked = F.transform(rows, lambda r: F.struct(alike(r).alias("same"), *(r[v].alias(v) for v in values)))
    return F.array_max(ranked)


def _grows() -> Column:
    return F.col("v0").isNotNull() & (F.col("v1") > F.col("v0"))


def delta_value() -> Column:
    """Growth ``v1 - v0``, or 0 when the counter did not grow or has no first value."""
    return F.when(_grows(), F.col("v1") - F.col("v0")).otherwise(F.lit(0)).cast("double")


def gauge_value() -> Column:
    """The value at the last run."""
    return F.coalesce(F.col("v1"), F.lit(0)).cast("double")


def rate_value() -> Column:
    """Per-second growth over the interval; a reset, a missing first value or ``dt = 0`` gives 0."""
    growth = (F.col("v1") - F.col("v0")) / F.col("dt")
    return F.when(_grows() & (F.col("dt") > 0), growth).otherwise(F.lit(0.0)).cast("double")


def ratio_value() -> Column:
    """Percentage of the base at the last run; 0 when the base is 0 or missing."""
    return F.coalesce(F.when(F.col("b1") != 0, F.lit(100.0) * F.col("v1") / F.col("b1")), F.lit(0.0)).cast("double")


def delta_ratio_value() -> Column:
    """``((v1 - v0) div (b1 - b0)) / dt``: the integer division comes first, as existing reports expect."""
    per_base = int_div(F.col("v1") - F.col("v0"), F.col("b1") - F.col("b0"))
    value = F.when(F.col("dt") != 0, per_base / F.col("dt"))
    return F.when(_grows(), F.coalesce(value, F.lit(0.0))).otherwise(F.lit(0.0)).cast("double")


def is_batch_response() -> Column:
    return name_key("rule_object_name") == BATCH_RESPONSE_OBJECT.lower()


def reported_value() -> Column:
    """The formula of each series: Batch Resp Statistics deltas first, then by counter type."""
    type_ = F.col("cntr_type")
    return (
        F.when(is_batch_response(), delta_value())
        .when(type_ == POINT_VALUE, gauge_value())
        .when(type_ == BULK_COUNT, rate_value())
        .when(type_ == RATIO_NUMERATOR, ratio_value())
        .when(type_ == AVERAGE_NUMERATOR, delta_ratio_value())
    )


def _report_columns(endpoints: DataFrame, value: Column, *more: str) -> DataFrame:
    return endpoints.select(
        "server_id",
        F.col("interval_end").alias("report_time"),
        F.trim("object_name").alias("object_name"),
        F.trim(F.coalesce("instance_name", F.lit(""))).alias("instance_name"),
        F.trim("counter_name").alias("counter_name"),
        value.alias("cntr_value"),
        *more,
    )


def counter_delta(endpoints: DataFrame) -> DataFrame:
    """Batch Resp Statistics series: growth between the interval's first and last run."""
    return _report_columns(endpoints.where(is_batch_response()), delta_value())


def _of_type(endpoints: DataFrame, cntr_type: int) -> DataFrame:
    return endpoints.where(~is_batch_response() & (F.col("cntr_type") == cntr_type))


def counter_gauge(endpoints: DataFrame) -> DataFrame:
    """Point-in-time series: the value at the interval's last run."""
    return _report_columns(_of_type(endpoints, POINT_VALUE), gauge_value())


def counter_rate(endpoints: DataFrame) -> DataFrame:
    """Cumulative-count series: per-second growth within the interval."""
    return _report_columns(_of_type(endpoints, BULK_COUNT), rate_value())


def counter_ratio(endpoints: DataFrame) -> DataFrame:
    """Ratio series: percentage of the base at the interval's last run."""
    return _report_columns(_of_type(endpoints, RATIO_NUMERATOR), ratio_value())


def counter_delta_ratio(endpoints: DataFrame) -> DataFrame:
    """Average-type series: numerator growth over base growth, per second."""
    return _report_columns(_of_type(endpoints, AVERAGE_NUMERATOR), delta_ratio_value())


def counter_report(endpoints: DataFrame, width: int | None = 5) -> DataFrame:
    """The reported value of every series of the four reportable types, per interval.

    Rows are labelled with ``width``, or with the width of their own interval if it is None.

    Base counters and unknown types give no row; identical rows, as overlapping rules
    produce, appear once.
    """
    reportable = endpoints.where(is_batch_response() | F.col("cntr_type").isin(*REPORTED_TYPES))
    # Equal rows are of one interval and series, by which the endpoints are placed already.
    place = [c for c in ("interval_start", *PLACE[1:]) if c in endpoints.columns]
    minutes = F.timestamp_diff("MINUTE", F.col("interval_start"), F.col("report_time")) if width is None else F.lit(width)
    return (
        _report_columns(reportable, reported_value(), *place)
        .distinct()
        .withColumn("report_name", F.lit(COUNTER_REPORT_NAME))
        .withColumn("report_time_interval_minutes", minutes.cast("smallint"))
        .drop(*place)
    )


# --- waits ------------------------------------------------------------------------------------

# LIKE patterns of the wait catalogue use no escape character; this one never occurs in them.
_NO_ESCAPE = "\u0001"


def categorise_waits(wait_types: DataFrame, patterns: DataFrame) -> DataFrame:
    """Category and ignore flag of each distinct wait type by the catalogue's LIKE patterns.

    Only the distinct wait types meet the (broadcast) catalogue in a nested-loop join. A type
    matching two patterns gives two rows, so summing across categories double-counts; a type
    matching none gives one row of NULLs. Types starting with PREEMPTIVE get that category.
    """
    types = wait_types.select("wait_type").distinct()
    pats = patterns.select(F.col("wait_type").alias("matched_pattern"), "category_name", "ignore")
    matched = types.join(pats, F.ilike(types["wait_type"], pats["matched_pattern"], F.lit(_NO_ESCAPE)), "left")
    preemptive = F.upper("wait_type").startswith(PREEMPTIVE)
    return matched.select(
        "wait_type",
        "matched_pattern",
        F.when(preemptive, F.lit(PREEMPTIVE)).otherwise(F.col("category_name")).alias("category_name"),
        "ignore",
    )
