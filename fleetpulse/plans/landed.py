"""Reports and transforms computed straight from a landing folder of samples.

Each public function takes ``(spark, location)``, where ``location`` is a folder holding one
dataset per feed, and returns a lazy DataFrame. ``LandedFleet`` builds the shared pieces
(runs, intervals, histories) once per plan so the functions stay one-liners.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import collection as C
from fleetpulse.operators import activity as V
from fleetpulse.operators import blocking, growth
from fleetpulse.operators import intervals as I
from fleetpulse.operators import reports as R
from fleetpulse.operators import rollups as A
from fleetpulse.operators import retention as M
from fleetpulse.operators import series as D
from fleetpulse.schemas import RUN_FEEDS
from fleetpulse.sources.feeds import read_feed, read_samples as _read_samples

# Instant at which interval ages and retention are evaluated unless another is passed;
# production jobs pass the current time.
DEFAULT_AS_OF = "2026-05-12 00:30:00"
RETENTION_DAYS = 7


class LandedFleet:
    """Lazy building blocks over one landing folder."""

    def __init__(self, spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF):
        self.spark = spark
        self.location = location
        self.as_of = as_of
        self._intervals: DataFrame | None = None

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.location, name)

    # runs and intervals
    def run_rows(self) -> DataFrame:
        """``(server_id, snapshot_time)`` of every landed row of the six run feeds, repeats kept."""
        return reduce(DataFrame.unionByName, [self.feed(f).select(*C.RUN) for f in RUN_FEEDS])

    def runs(self) -> DataFrame:
        return self.run_rows().distinct()

    def header(self) -> DataFrame:
        return C.snapshot_header(*[self.feed(f) for f in RUN_FEEDS])

    def intervals(self) -> DataFrame:
        if self._intervals is not None:
            return self._intervals
        return I.snapshot_intervals(self.run_rows(), self.as_of)

    def share_intervals(self) -> None:
        """Compute the intervals once, checkpointed, for every report built after this."""
        if self._intervals is None:
            self._intervals = I.snapshot_intervals(self.run_rows(), self.as_of).checkpoint()

    # histories
    def counter_history(self, intervals: DataFrame | None = None, block: int = I.block_minutes()) -> DataFrame:
        """The counter history, or what reports over ``intervals`` need of it."""
        return C.counter_history(self.feed("counter_samples"), self.feed("ring_samples"), self.feed("counter_rules"), intervals, block)

    def process_memory(self) -> DataFrame:
        return C.process_memory_snapshot(self.feed("memory_samples"))

    def memory_clerks(self) -> DataFrame:
        return C.memory_clerk_history(self.feed("clerk_samples"), self.feed("server_properties"))

    def file_stats(self) -> DataFrame:
        return C.file_stats_snapshot(self.feed("file_io_samples"), self.feed("db_files"))

    def wait_stats(self) -> DataFrame:
        return C.wait_stats_snapshot(self.feed("wait_samples"))

    # reports
    def memory_report(self) -> DataFrame:
        return R.memory_report(self.process_memory(), self.intervals())

    def counter_endpoints(self) -> DataFrame:
        intervals = self.intervals()
        return R.counter_endpoints(self.counter_history(intervals), intervals, self.feed("counter_rules"))

    def counter_report(self) -> DataFrame:
        return R.counter_report(self.counter_endpoints())

    def categorised_waits(self) -> DataFrame:
        return R.categorise_waits(self.feed("wait_samples"), self.feed("wait_patterns"))

    def memory_rollup(self, minutes: int = A.DEFAULT_MINUTES) -> DataFrame:
        return A.memory_rollup(self.memory_report(), minutes)

    def counter_rollup(self, minutes: int = A.DEFAULT_MINUTES) -> DataFrame:
        return A.counter_rollup(self.counter_report(), minutes)

    def wait_rollup(self, minutes: int = A.DEFAULT_MINUTES) -> DataFrame:
        return A.wait_rollup(self.wait_stats(), self.categorised_waits(), minutes)


def _fleet(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF) -> LandedFleet:
    return LandedFleet(spark, location, as_of)


# --- scans and inventory ----------------------------------------------------------------------


def read_samples(spark: SparkSession, location: str) -> DataFrame:
    """Typed counter samples, exact repeats removed."""
    return _read_samples(spark, location, "counter_samples")


def snapshot_header(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).header()


def database_inventory(spark: SparkSession, location: str) -> DataFrame:
    return C.database_inventory(read_feed(spark, location, "db_files"))


def server_inventory(spark: SparkSession, location: str) -> DataFrame:
    return C.server_inventory(read_feed(spark, location, "server_properties"))


def memory_limits(spark: SparkSession, location: str) -> DataFrame:
    return C.memory_limits(read_feed(spark, location, "server_properties"))


# --- collection -------------------------------------------------------------------------------


def cpu_from_ring_buffer(spark: SparkSession, location: str) -> DataFrame:
    return C.cpu_from_ring_buffer(read_feed(spark, location, "ring_samples"))


def cpu_counters(spark: SparkSession, location: str) -> DataFrame:
    return C.cpu_counters(C.cpu_from_ring_buffer(read_feed(spark, location, "ring_samples")))


def select_counters(spark: SparkSession, location: str) -> DataFrame:
    f = _fleet(spark, location)
    cpu = C.cpu_counters(C.cpu_from_ring_buffer(f.feed("ring_samples")))
    return C.select_counters(f.feed("counter_samples"), cpu, f.feed("counter_rules"))


def attach_base_counter(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).counter_history()


def process_memory_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).process_memory()


def clerk_node_totals(spark: SparkSession, location: str) -> DataFrame:
    f = _fleet(spark, location)
    return C.clerk_node_totals(f.feed("clerk_samples"), f.feed("server_properties"))


def clerk_footprint(spark: SparkSession, location: str) -> DataFrame:
    return clerk_node_totals(spark, location).transform(C.clerk_footprint).select(
        "server_id", "snapshot_time", "type", "memory_node_id", "total_kb"
    )


def clerk_share_buckets(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).memory_clerks()


def file_stats_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).file_stats()


def file_logical_disk(spark: SparkSession, location: str) -> DataFrame:
    return C.file_logical_disk(read_feed(spark, location, "db_files"))


def wait_stats_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).wait_stats()


# --- intervals and reports --------------------------------------------------------------------


def bucket_snapshots(spark: SparkSession, location: str) -> DataFrame:
    return I.bucket_snapshots(_fleet(spark, location).runs())


def snapshot_intervals(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).intervals()


def memory_report(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).memory_report()


def counter_endpoints(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).counter_endpoints().drop(*C.PLACE[1:])


def counter_delta(spark: SparkSession, location: str) -> DataFrame:
    return R.counter_delta(counter_endpoints(spark, location))


def counter_gauge(spark: SparkSession, location: str) -> DataFrame:
    return R.counter_gauge(counter_endpoints(spark, location))


def counter_rate(spark: SparkSession, location: str) -> DataFrame:
    return R.counter_rate(counter_endpoints(spark, location))


def counter_ratio(spark: SparkSession, location: str) -> DataFrame:
    return R.counter_ratio(counter_endpoints(spark, location))


def counter_delta_ratio(spark: SparkSession, location: str) -> DataFrame:
    return R.counter_delta_ratio(counter_endpoints(spark, location))


def counter_report(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).counter_report()


#: Interval widths in minutes of the reports over several widths.
REPORT_WIDTHS = (5, 15)


def memory_report_widths(spark: SparkSession, location: str, widths: tuple[int, ...] = REPORT_WIDTHS) -> DataFrame:
    """The memory report over intervals of every width, each row labelled with its width."""
    fleet = _fleet(spark, location)
    intervals = I.snapshot_intervals(fleet.run_rows(), fleet.as_of, widths)
    return reduce(DataFrame.unionByName, [R.memory_report(fleet.process_memory(), intervals, w) for w in I.report_widths(widths)])


def counter_report_widths(spark: SparkSession, location: str, widths: tuple[int, ...] = REPORT_WIDTHS) -> DataFrame:
    """The counter report over intervals of every width: a wide interval's values come from its own
    first and last run, not from narrower ones."""
    fleet = _fleet(spark, location)
    intervals = I.snapshot_intervals(fleet.run_rows(), fleet.as_of, widths)
    rules, widths = fleet.feed("counter_rules"), I.report_widths(widths)
    # One pass over the samples for all widths that share their blocks. Blocks of more than a day would be few and large.
    together = [widths] if I.block_minutes(widths) <= 1440 else [[w] for w in widths]

    def report(some: list[int]) -> DataFrame:
        own = intervals.where(F.col(R.WIDTH).isin(some))
        return R.counter_report(R.counter_endpoints(fleet.counter_history(own, I.block_minutes(some)), own, rules), None)

    return reduce(DataFrame.unionByName, map(report, together))


def categorise_waits(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).categorised_waits()


# --- rollups and series -----------------------------------------------------------------------


def memory_rollup(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).memory_rollup()


def counter_rollup(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).counter_rollup()


def wait_rollup(spark: SparkSession, location: str) -> DataFrame:
    return _fleet(spark, location).wait_rollup()


def clerk_trend(spark: SparkSession, location: str) -> DataFrame:
    """Hourly memory of each large clerk and of the others, per server."""
    return A.clerk_trend(_fleet(spark, location).memory_clerks())


def disk_latency(spark: SparkSession, location: str) -> DataFrame:
    """Hourly operations, bytes and response times of each volume."""
    return growth.disk_latency(read_feed(spark, location, "file_io_samples"), read_feed(spark, location, "db_files"))


def wait_time_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Hourly wait time of each category that counts."""
    return growth.wait_time_by_category(read_feed(spark, location, "wait_samples"), _fleet(spark, location).categorised_waits())


def snapshot_buckets(spark: SparkSession, location: str) -> DataFrame:
    return A.snapshot_buckets(_fleet(spark, location).intervals())


def list_intervals(spark: SparkSession, location: str) -> DataFrame:
    return A.list_intervals(_fleet(spark, location).intervals())


def memory_series(spark: SparkSession, location: str) -> DataFrame:
    return D.memory_series(memory_rollup(spark, location))


def counter_names(spark: SparkSession, location: str) -> DataFrame:
    return D.counter_names(counter_rollup(spark, location))


def counter_series(spark: SparkSession, location: str) -> DataFrame:
    return D.counter_series(counter_rollup(spark, location), D.DEFAULT_COUNTER)


# Counters of the two-axis chart when none are chosen.
PAIR_FIRST = "Batch Requests/sec"
PAIR_SECOND = "User Connections"


def counter_pair(spark: SparkSession, location: str) -> DataFrame:
    return D.counter_pair(counter_rollup(spark, location), PAIR_FIRST, PAIR_SECOND)


# --- retention and integrity ------------------------------------------------------------------


def expired_snapshots(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    return M.expired_snapshots(_fleet(spark, location).runs(), as_of, days)


def key_violations(spark: SparkSession, location: str) -> DataFrame:
    return M.key_violations(read_feed(spark, location, "counter_samples"), read_feed(spark, location, "request_samples"))


# --- activity ---------------------------------------------------------------------------------


def active_requests(spark: SparkSession, location: str) -> DataFrame:
    f = _fleet(spark, location)
    return V.active_requests(f.feed("session_samples"), f.feed("request_samples"), f.feed("db_files"), f.feed("server_properties"))


def request_statement_text(spark: SparkSession, location: str) -> DataFrame:
    return V.request_statement_text(read_feed(spark, location, "request_samples"))


def long_or_blocking_sessions(spark: SparkSession, location: str) -> DataFrame:
    return V.long_or_blocking_sessions(read_feed(spark, location, "request_samples"))


def blocking_chains(spark: SparkSession, location: str) -> DataFrame:
    """Per activity sample, who holds up how many sessions."""
    return blocking.blocking_chains(read_feed(spark, location, "request_samples"))


def statement_history(spark: SparkSession, location: str) -> DataFrame:
    """Every statement with how often it was seen, executed and waiting."""
    return V.statement_history(active_requests(spark, location))
