"""Streaming 5-minute memory report on Spark's event-time watermark and state store.

Rows that arrived later than ``lateness`` after their bucket's end are dropped first (the
lateness rule). The on-time rows are reduced, in Spark's state store, to one row per run and
bucket: a run also enters the bucket before its own when it sits exactly on that bucket's end,
as the interval rule needs. The watermark trails the newest bucket seen by width plus
lateness, so a bucket is emitted once, in append mode, when every on-time run of it must have
arrived; its state is then dropped. Each emitted micro-batch is finished with the batch
operators (interval bounds, integer averages). Buckets still open when a bounded input ends
are closed by ``drain``, which computes them from the landed rows the same way.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions import bucket_start, units_since_origin
from fleetpulse.functions.time import ntz
from fleetpulse.operators import collection as C
from fleetpulse.operators import intervals as I
from fleetpulse.operators import reports as R
from fleetpulse.plans.landed import DEFAULT_AS_OF
from fleetpulse.schemas import RUN_FEEDS
from fleetpulse.streaming.intervals import (
    COUNTER_REPORT_SCHEMA,
    LATENESS_MINUTES,
    MEMORY_REPORT_SCHEMA,
    WIDTH_MINUTES,
    arrived_on_time,
)
from fleetpulse.streaming.staging import Staging, read_feed_stream

MEMORY_COLUMNS = [
    "physical_memory_in_use_kb",
    "locked_page_allocations_kb",
    "page_fault_count",
    "memory_utilization_percentage",
]


# Seconds from 1900-01-01 to 1970-01-01.
_EPOCH_FROM_ORIGIN = 2208988800


def event_time(wall_clock) -> F.Column:
    """A zone-less wall-clock time as the instant of the same reading in UTC.

    Watermarks need zoned timestamps; this mapping keeps the wall clock's order whatever the
    session time zone, with no daylight-saving gaps or repeats.
    """
    return F.timestamp_seconds(units_since_origin(wall_clock, "SECOND") - F.lit(_EPOCH_FROM_ORIGIN))


def _run_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """``(server_id, snapshot_time, received_time)`` plus memory measures of every feed row."""
    parts = []
    for name, df in feeds.items():
        measures = [
            (F.col(c) if name == "memory_samples" else F.lit(None)).cast(df.schema[c].dataType if name == "memory_samples" else "bigint").alias(c)
            for c in MEMORY_COLUMNS
        ]
        parts.append(
            df.select(
                "server_id", "snapshot_time", "received_time", *measures,
                F.lit(name == "memory_samples").alias("is_memory"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


class WatermarkedMemoryReport:
    def __init__(self, spark: SparkSession, work_folder: str, lateness_minutes: int = LATENESS_MINUTES,
                 width: int = WIDTH_MINUTES):
        self.spark = spark
        self.lateness = lateness_minutes
        self.width = width
        self.work_folder = work_folder
        self.output_store = Staging(spark, work_folder, "snapshot_time")

    def _entries(self, rows: DataFrame) -> DataFrame:
        """On-time rows as (run, bucket) entries, with the bucket's event time."""
        w = self.width
        t = F.col("snapshot_time")
        rows = rows.where(arrived_on_time(self.lateness, w)).withColumn("start", bucket_start(t, w))
        own = F.struct(F.col("start").alias("interval_start"), F.lit(True).alias("member"))
        end_of_previous = F.struct(F.timestamp_add("MINUTE", F.lit(-w), F.col("start")).alias("interval_start"), F.lit(False).alias("member"))
        entries = rows.select("*", F.inline(F.when(t == F.col("start"), F.array(own, end_of_previous)).otherwise(F.array(own))))
        return entries.withColumn("bucket_time", event_time("interval_start")).drop("start")

    def run_states(self, feeds: dict[str, DataFrame]) -> DataFrame:
        """The streaming aggregate: one row per run and bucket, emitted when the bucket closes.

        Each feed gets its own watermark before the union, so the query's watermark is the
        slowest feed's and a feed read behind the others loses no rows.
        """
        delay = f"{self.width + self.lateness} minutes"
        marked = [
            self._entries(_run_rows({name: df})).withWatermark("bucket_time", delay) for name, df in feeds.items()
        ]
        return (
            reduce(DataFrame.unionByName, marked)
            .groupBy("server_id", "bucket_time", "interval_start", "snapshot_time", "member")
            .agg(*[F.max(c).alias(c) for c in MEMORY_COLUMNS], F.max("is_memory").alias("is_memory"))
        )

    def _report(self, runs: DataFrame, memory: DataFrame, closing: DataFrame | None) -> DataFrame:
        intervals = I.snapshot_intervals(runs, DEFAULT_AS_OF, (self.width,))
        if closing is not None:
            intervals = intervals.join(closing, ["server_id", "interval_start"], "left_semi")
        return R.memory_report(memory, intervals, self.width)

    def finish(self, batch: DataFrame, batch_id: int) -> None:
        """Interval bounds and averages of the buckets closed in this micro-batch."""
        closing = batch.select("server_id", "interval_start").distinct()
        runs = batch.select("server_id", "snapshot_time")
        memory = batch.where(F.col("member") & F.col("is_memory")).select("server_id", "snapshot_time", *MEMORY_COLUMNS)
        self.output_store.emit(self._report(runs, memory, closing), str(batch_id))

    def start(self, landing: str, available_now: bool = False, files_per_trigger: int | None = None) -> StreamingQuery:
        feeds = {f: read_feed_stream(self.spark, landing, f, files_per_trigger) for f in RUN_FEEDS}
        writer = (
            self.run_states(feeds).writeStream.outputMode("append").foreachBatch(self.finish)
            .option("checkpointLocation", os.path.join(self.work_folder, "checkpoint"))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def drain(self, feeds: dict[str, DataFrame], watermark: str | None) -> None:
        """Close the buckets after ``watermark`` from the landed rows, once input has ended.

        ``watermark`` is the query's last event-time watermark as reported in its progress
        (an ISO instant); buckets at or before it were emitted by the stream.
        """
        rows = _run_rows(_since(feeds, watermark)).where(arrived_on_time(self.lateness, self.width))
        runs = rows.select("server_id", "snapshot_time")
        memory = rows.where("is_memory").select("server_id", "snapshot_time", *MEMORY_COLUMNS).distinct()
        report = self._report(runs, memory, None)
        if watermark is not None:
            start = F.timestamp_add("MINUTE", F.lit(-self.width), F.col("report_time"))
            report = report.where(event_time(start) > F.lit(watermark).cast("timestamp"))
        self.output_store.emit(report, "drain")

    def output(self) -> DataFrame:
        return self.output_store.output(MEMORY_REPORT_SCHEMA)


def _since(feeds: dict[str, DataFrame], watermark: str | None) -> dict[str, DataFrame]:
    """The feeds without runs from before ``watermark``: no bucket that starts after it holds one."""
    if watermark is None:
        return feeds
    # Compared as wall clocks, so that scans skip the files and row groups before it.
    first = _dt.datetime.fromisoformat(watermark).replace(tzinfo=None)
    return {name: df.where(F.col("snapshot_time") >= ntz(first)) for name, df in feeds.items()}


def watermark_of(query: StreamingQuery) -> str | None:
    """The event-time watermark of a query's last micro-batch (None before any)."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark or mark.startswith("1970-01-01T00:00:00"):
        return None
    return mark


# Columns every entry of the counter report's state carries; unused ones are NULL.
_COUNTER_ENTRY = [
    ("kind", "string"),
    ("object_name", "string"),
    ("counter_name", "string"),
    ("instance_name", "string"),
    ("cntr_value", "bigint"),
    ("cntr_type", "bigint"),
    ("ring_buffer_type", "string"),
    ("timestamp", "bigint"),
    ("record", "string"),
]


def _counter_entries(name: str, df: DataFrame) -> DataFrame:
    """Rows of one feed in the counter report's state layout: runs, counters or ring records."""
    present = {
        "counter_samples": {"kind": F.lit("counter")},
        "ring_samples": {"kind": F.lit("ring")},
    }.get(name, {"kind": F.lit("run")})
    cols = []
    for column, dtype in _COUNTER_ENTRY:
        if column in present:
            cols.append(present[column].alias(column))
        elif column in df.columns and name in ("counter_samples", "ring_samples"):
            cols.append(F.col(column).cast(dtype).alias(column))
        else:
            cols.append(F.lit(None).cast(dtype).alias(column))
    rows = df
    if name == "ring_samples":
        rows = df.where((F.col("ring_buffer_type") == C.CPU_RING_TYPE) & F.col("record").contains("<SystemHealth>"))
    return rows.select("server_id", "snapshot_time", "received_time", *cols)


class WatermarkedCounterReport(WatermarkedMemoryReport):
    """The streaming 5-minute counter report on per-feed event-time watermarks.

    State holds, per open bucket, its distinct counter rows and scheduler health records (copies
    of a landing collapse); a closed bucket is handed to ``foreachBatch`` whole, where the batch
    operators select counters, attach base values, find endpoints and apply the formulas.
    """

    def __init__(self, spark: SparkSession, work_folder: str, rules: DataFrame,
                 lateness_minutes: int = LATENESS_MINUTES, width: int = WIDTH_MINUTES):
        super().__init__(spark, work_folder, lateness_minutes, width)
        self.rules = rules

    def run_states(self, feeds: dict[str, DataFrame]) -> DataFrame:
        delay = f"{self.width + self.lateness} minutes"
        marked = [
            self._entries(_counter_entries(name, df)).withWatermark("bucket_time", delay) for name, df in feeds.items()
        ]
        keys = ["server_id", "bucket_time", "interval_start", "snapshot_time", "member"] + [c for c, _ in _COUNTER_ENTRY]
        return reduce(DataFrame.unionByName, marked).groupBy(*keys).count()

    def _counter_report(self, rows: DataFrame, closing: DataFrame | None) -> DataFrame:
        runs = rows.select("server_id", "snapshot_time")
        intervals = I.snapshot_intervals(runs, DEFAULT_AS_OF, (self.width,))
        if closing is not None:
            intervals = intervals.join(closing, ["server_id", "interval_start"], "left_semi")
        counters = rows.where(F.col("kind") == "counter").select(*C.COUNTER_COLUMNS)
        ring = rows.where(F.col("kind") == "ring").select(
            "server_id", "snapshot_time", "ring_buffer_type", "timestamp", "record"
        )
        history = C.counter_history(counters, ring, self.rules)
        return R.counter_report(R.counter_endpoints(history, intervals, self.rules, self.width), self.width)

    def finish(self, batch: DataFrame, batch_id: int) -> None:
        closing = batch.select("server_id", "interval_start").distinct()
        members = batch.where("member")
        runs_at_end = batch.where(~F.col("member")).select("server_id", "snapshot_time").withColumn("kind", F.lit("run"))
        rows = members.unionByName(runs_at_end, allowMissingColumns=True)
        self.output_store.emit(self._counter_report(rows, closing), str(batch_id))

    def drain(self, feeds: dict[str, DataFrame], watermark: str | None) -> None:
        rows = reduce(
            DataFrame.unionByName,
            [_counter_entries(name, df).where(arrived_on_time(self.lateness, self.width)) for name, df in _since(feeds, watermark).items()],
        ).distinct()
        report = self._counter_report(rows, None)
        if watermark is not None:
            start = F.timestamp_add("MINUTE", F.lit(-self.width), F.col("report_time"))
            report = report.where(event_time(start) > F.lit(watermark).cast("timestamp"))
        self.output_store.emit(report, "drain")

    def output(self) -> DataFrame:
        return self.output_store.output(COUNTER_REPORT_SCHEMA)
