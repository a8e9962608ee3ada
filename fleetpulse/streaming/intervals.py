"""Streaming 5-minute memory and counter reports with a lateness rule on event time.

A run is on time when it arrives (``received_time``) at most ``lateness`` after the end of its
own bucket; later runs are dropped before anything is staged. An interval is closed, computed
from its staged on-time runs with the batch operators, and written exactly once when the
arrival clock passes its end plus the lateness. The result therefore equals the batch report
over the on-time runs, however the runs are spread over micro-batches or restarts.

Late runs are staged too. ``repair`` works their intervals out again from all runs and replaces
the stored rows of these intervals only.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions import bucket_start
from fleetpulse.functions.time import ntz
from fleetpulse.operators import collection as C
from fleetpulse.operators import intervals as I
from fleetpulse.operators import reports as R
from fleetpulse.plans.collector import of_runs
from fleetpulse.plans.landed import DEFAULT_AS_OF
from fleetpulse.plans.versions import VERSION, current_rows, next_version
from fleetpulse.schemas import FEEDS, RUN_FEEDS, columns
from fleetpulse.streaming.staging import Staging, envelope, read_feed_stream

LATENESS_MINUTES = 10
WIDTH_MINUTES = 5

MEMORY_REPORT_SCHEMA = (
    "server_id string, report_name string, report_time timestamp_ntz, physical_memory_mb bigint, "
    "locked_page_mb bigint, page_faults bigint, memory_utilisation int, report_time_interval_minutes smallint"
)
COUNTER_REPORT_SCHEMA = (
    "server_id string, report_name string, report_time timestamp_ntz, object_name string, instance_name string, "
    "counter_name string, cntr_value double, report_time_interval_minutes smallint"
)


# What repairs note beside the report: replaced intervals, and the late runs they took in.
REPORTED = ["server_id", "report_time"]
REPLACED_SCHEMA = f"server_id string, report_time timestamp_ntz, {VERSION} bigint"
REPAIRED_SCHEMA = "server_id string, snapshot_time timestamp_ntz, n bigint"


def arrived_on_time(lateness_minutes: int = LATENESS_MINUTES, width: int = WIDTH_MINUTES) -> Column:
    """True for a row that arrived at most ``lateness_minutes`` after the end of its bucket."""
    deadline = F.timestamp_add("MINUTE", F.lit(width + lateness_minutes), bucket_start("snapshot_time", width))
    return F.col("received_time") <= deadline


def on_time(rows: DataFrame, lateness_minutes: int = LATENESS_MINUTES, width: int = WIDTH_MINUTES) -> DataFrame:
    """The rows of ``rows`` that arrived on time."""
    return rows.where(arrived_on_time(lateness_minutes, width))


class IntervalReportStream:
    """Closes intervals of staged on-time runs and writes their memory or counter report."""

    def __init__(self, spark: SparkSession, work_folder: str, report: str, rules: DataFrame | None = None,
                 lateness_minutes: int = LATENESS_MINUTES, width: int = WIDTH_MINUTES):
        if report not in ("memory", "counters"):
            raise ValueError("report must be 'memory' or 'counters'")
        if report == "counters" and rules is None:
            raise ValueError("the counter report needs the counter catalogue")
        self.spark = spark
        self.report = report
        self.rules = rules
        self.lateness = lateness_minutes
        self.width = width
        self.staging = Staging(spark, work_folder, "received_time")
        self.feeds = RUN_FEEDS

    def _starts(self, lower, upper) -> tuple:
        """Bucket starts whose deadline (end plus lateness) lies in ``[lower, upper)``."""
        shift = _dt.timedelta(minutes=self.width + self.lateness)
        return (None if lower is None else lower - shift, None if upper is None else upper - shift)

    def close(self, lower, upper, label: str) -> None:
        lo, hi = self._starts(lower, upper)
        t = F.col("snapshot_time")
        window = F.lit(True)
        if lo is not None:
            window = window & (t >= ntz(lo))
        if hi is not None:
            # Runs of the last closing bucket and a run exactly at its end.
            window = window & (t <= ntz(hi + _dt.timedelta(minutes=self.width)))
        # On-time rows arrive by their bucket's end plus the lateness; one more width covers a
        # run exactly on the last closing bucket's end.
        reach = _dt.timedelta(minutes=2 * self.width + self.lateness)
        # The hour before is read too, should the clocks of a server and its collector differ.
        first = None if lo is None else lo - _dt.timedelta(hours=1)
        last = None if hi is None else hi + reach
        staged = {feed: self.staging.staged(feed, first, last).where(window) for feed in self.feeds}
        intervals = I.snapshot_intervals(_run_rows(staged), DEFAULT_AS_OF, (self.width,))
        closing = F.lit(True)
        if lo is not None:
            closing = closing & (F.col("interval_start") >= ntz(lo))
        if hi is not None:
            closing = closing & (F.col("interval_start") < ntz(hi))
        self.staging.emit(self._rows(staged, intervals.where(closing)), label)

    def _rows(self, samples: Mapping[str, DataFrame], intervals: DataFrame) -> DataFrame:
        if self.report == "memory":
            return R.memory_report(C.process_memory_snapshot(samples["memory_samples"]), intervals, self.width)
        history = C.counter_history(samples["counter_samples"], samples["ring_samples"], self.rules)
        return R.counter_report(R.counter_endpoints(history, intervals, self.rules, self.width), self.width)

    def columns(self, feed: str) -> list[str]:
        """The columns of ``feed`` that the report needs: of most feeds, only which runs there were."""
        measured = ("memory_samples",) if self.report == "memory" else ("counter_samples", "ring_samples")
        return FEEDS[feed].fieldNames() if feed in measured else [*C.RUN, "received_time"]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.staging.process_batch(batch, batch_id, self.close, keep=arrived_on_time(self.lateness, self.width))

    def drain(self) -> None:
        self.staging.drain(self.close)

    @property
    def _schema(self) -> str:
        return MEMORY_REPORT_SCHEMA if self.report == "memory" else COUNTER_REPORT_SCHEMA

    def _stored(self) -> DataFrame:
        return self.staging.output(f"{self._schema}, {VERSION} bigint")

    def output(self) -> DataFrame:
        """The stored report, with repaired intervals as last repaired."""
        return current_rows(self._stored(), self.staging.noted("replaced", REPLACED_SCHEMA), REPORTED).drop(VERSION)

    def repair(self) -> DataFrame:
        """Replace the stored rows of closed intervals that late runs belong to; returns the new rows.

        An interval is affected by runs inside it and by one exactly at its end. Late runs that an
        earlier repair has seen count again only if more of their rows have landed.
        """
        late = _run_rows({f: self.staging.staged(f, kept=False) for f in self.feeds}).groupBy(*C.RUN).agg(F.count(F.lit(1)).alias("n"))
        fresh = late.join(self.staging.noted("repaired", REPAIRED_SCHEMA), [*C.RUN, "n"], "left_anti")
        # A run waits until every interval that it belongs to is closed.
        due = (
            _with_intervals(fresh, self.width)
            .groupBy(*C.RUN, "n")
            .agg(F.min(self._closed()).alias("due"), F.collect_set("interval_start").alias("starts"))
            .where("due")
            .checkpoint()
        )
        if due.isEmpty():
            return self.spark.createDataFrame([], columns(self._schema))
        affected = due.select("server_id", F.explode("starts").alias("interval_start")).distinct().checkpoint()

        # No row lands before its run, which bounds the staged hours to read.
        since = _dt.datetime.combine(due.agg(F.min(F.array_min("starts"))).first()[0].date(), _dt.time())
        every = {f: self.staging.staged(f, since, kept=None) for f in self.feeds}
        members = _with_intervals(_run_rows(every).distinct(), self.width).join(affected, R.INTERVAL, "left_semi").select(*C.RUN).distinct()
        samples = of_runs(every, members)
        intervals = I.snapshot_intervals(_run_rows(samples), DEFAULT_AS_OF, (self.width,)).join(affected, R.INTERVAL, "left_semi")

        version = next_version(self.staging.noted("replaced", REPLACED_SCHEMA))
        mark = F.lit(version).cast("bigint").alias(VERSION)
        self.staging.emit(self._rows(samples, intervals).select("*", mark), f"repair-{version}")
        end = F.timestamp_add("MINUTE", F.lit(self.width), F.col("interval_start")).alias("report_time")
        self.staging.note("replaced", affected.select("server_id", end, mark))
        self.staging.note("repaired", due.select(*C.RUN, "n"))
        return self._stored().where(F.col(VERSION) == version).drop(VERSION)

    def _closed(self) -> Column:
        """Whether the interval that starts at ``interval_start`` has been written."""
        if self.staging.emitted("drain"):
            return F.lit(True)
        _, open_from = self._starts(None, self.staging.final_clock())
        return F.lit(False) if open_from is None else F.col("interval_start") < ntz(open_from)


def _run_rows(samples: Mapping[str, DataFrame]) -> DataFrame:
    """Server and time of every sample row."""
    return reduce(DataFrame.unionByName, [df.select(*C.RUN) for df in samples.values()])


def _with_intervals(runs: DataFrame, width: int) -> DataFrame:
    """Each run with the start of its interval, and with that of the one before if it is exactly at its end."""
    start = bucket_start("snapshot_time", width)
    before = F.when(F.col("snapshot_time") == start, F.timestamp_add("MINUTE", F.lit(-width), start))
    return runs.select("*", F.explode(F.array_compact(F.array(start, before))).alias("interval_start"))


def start_interval_reports(
    job: IntervalReportStream, landing: str, work_folder: str, available_now: bool = False,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream of the six run feeds in ``landing`` feeding ``job``."""
    streams = {feed: read_feed_stream(job.spark, landing, feed, files_per_trigger).select(*job.columns(feed)) for feed in job.feeds}
    writer = envelope(streams, ["snapshot_time", "received_time"]).writeStream.foreachBatch(job.process).option(
        "checkpointLocation", f"{work_folder}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
