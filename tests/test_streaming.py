"""Streaming interval reports on made-up landings: two deliveries, a restart, a late run."""

import datetime as dt
import os
import tempfile

import pytest

from fleetpulse import schemas
from fleetpulse.operators import collection as C
from fleetpulse.operators import intervals as I
from fleetpulse.operators import reports as R
from fleetpulse.schemas import RUN_FEEDS
from fleetpulse.streaming.intervals import IntervalReportStream, on_time, start_interval_reports
from fleetpulse.streaming.watermarked import WatermarkedMemoryReport, _since, watermark_of
from tests.compare import normalise

START = dt.datetime(2026, 5, 4, 10, 0, 12)


def made_up_memory(minutes, late_minute=None):
    """One memory sample per server and minute; the run at ``late_minute`` lands 30 min late."""
    rows = []
    for server in ("a", "b"):
        for m in minutes:
            t = START + dt.timedelta(minutes=m)
            received = t + dt.timedelta(seconds=3, minutes=30 if m == late_minute else 0)
            rows.append((server, t, received, 1_000_000 + 2048 * m, 0, 4096 * m, 10, 20, 30, 40, 100 + m, 50 + m % 7, None, False, False))
    return rows


def land(spark, landing, rows):
    frames = {feed: spark.createDataFrame([], schemas.FEEDS[feed]) for feed in RUN_FEEDS}
    frames["memory_samples"] = spark.createDataFrame(rows, schemas.MEMORY_SAMPLES)
    for feed, df in frames.items():
        df.coalesce(1).write.mode("append").parquet(os.path.join(landing, feed))


def batch_report(spark, rows):
    memory = on_time(spark.createDataFrame(rows, schemas.MEMORY_SAMPLES))
    intervals = I.snapshot_intervals(memory.select("server_id", "snapshot_time"), "2026-05-12 00:30:00")
    return R.memory_report(C.process_memory_snapshot(memory), intervals)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_memory_streams_equal_batch_over_on_time_runs(spark, zone):
    previous_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _check_memory_streams(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous_zone)


def _check_memory_streams(spark):
    first = made_up_memory(range(0, 20))
    # The second delivery holds later runs, a copy of one run and a run of minute 21 landing late.
    second = made_up_memory(range(20, 45), late_minute=21) + made_up_memory([30])
    expected = normalise(batch_report(spark, first + second).collect())

    work = tempfile.mkdtemp(prefix="fleetpulse-stream-", dir="/tmp")
    landing = os.path.join(work, "landing")
    watermarked = WatermarkedMemoryReport(spark, os.path.join(work, "watermarked"))
    staged = IntervalReportStream(spark, os.path.join(work, "staged"), "memory")
    query = None
    for delivery in (first, second):
        land(spark, landing, delivery)
        query = watermarked.start(landing, available_now=True)
        query.awaitTermination()
        start_interval_reports(staged, landing, os.path.join(work, "staged"), available_now=True).awaitTermination()
    feeds = {feed: spark.read.schema(schemas.FEEDS[feed]).parquet(os.path.join(landing, feed)) for feed in RUN_FEEDS}
    watermarked.drain(feeds, watermark_of(query))
    staged.drain()

    streamed = watermarked.output()
    assert normalise(streamed.select(*streamed.columns).collect()) == expected
    assert normalise(staged.output().collect()) == expected
    assert sum(expected.values()) == 2 * 9
    # The late run of minute 21 is left out: only the interval ending 10:25 differs from the
    # report over every landed run.
    memory = spark.createDataFrame(first + second, schemas.MEMORY_SAMPLES)
    everything = R.memory_report(
        C.process_memory_snapshot(memory),
        I.snapshot_intervals(memory.select("server_id", "snapshot_time"), "2026-05-12 00:30:00"),
    )
    differing = expected - normalise(everything.collect())
    assert {row[2] for row in differing} == {dt.datetime(2026, 5, 4, 10, 25)}


def test_repair_brings_the_report_up_to_date(spark):
    """Made-up runs of which some land late: one inside an interval, one alone in its own, one exactly at an end."""
    on_time_runs = made_up_memory(range(0, 12)) + made_up_memory(range(20, 40), late_minute=22)
    alone = [r for r in made_up_memory([15], late_minute=15) if r[0] == "a"]
    edge = dt.datetime(2026, 5, 4, 10, 35)
    at_end = [("b", edge, edge + dt.timedelta(minutes=40), *r[3:]) for r in made_up_memory([60]) if r[0] == "b"]
    work = tempfile.mkdtemp(prefix="fleetpulse-stream-", dir="/tmp")
    job = IntervalReportStream(spark, os.path.join(work, "job"), "memory")

    def deliver(rows):
        land(spark, os.path.join(work, "landing"), rows)
        start_interval_reports(job, os.path.join(work, "landing"), os.path.join(work, "job"), available_now=True).awaitTermination()

    def whole_report(rows):
        memory = spark.createDataFrame(rows, schemas.MEMORY_SAMPLES)
        intervals = I.snapshot_intervals(memory.select("server_id", "snapshot_time"), "2026-05-12 00:30:00")
        return normalise(R.memory_report(C.process_memory_snapshot(memory), intervals).collect())

    deliver(on_time_runs)
    ends = lambda rows: {(server, end.minute) for server, _, end, *_ in rows}
    assert ends(normalise(job.repair().collect())) == {("a", 25), ("b", 25)}
    deliver(alone + at_end)
    job.drain()
    stored = normalise(job.output().collect())
    expected = whole_report(on_time_runs + alone + at_end)
    assert stored != expected
    replaced = normalise(job.repair().collect())
    assert ends(replaced) == {("a", 20), ("b", 35), ("b", 40)}
    assert normalise(job.output().collect()) == expected and replaced <= expected
    assert job.repair().count() == 0 and normalise(job.output().collect()) == expected


def test_the_end_of_input_reads_only_open_intervals(spark):
    rows = spark.createDataFrame(made_up_memory(range(0, 30)), schemas.MEMORY_SAMPLES)
    left = _since({"memory_samples": rows}, "2026-05-04T10:20:00.000Z")["memory_samples"]
    assert {r.snapshot_time.minute for r in left.collect()} == set(range(20, 30))


def test_an_interval_job_reads_only_what_its_report_needs(spark, tmp_path):
    job = IntervalReportStream(spark, str(tmp_path), "memory")
    assert job.columns("wait_samples") == ["server_id", "snapshot_time", "received_time"]
    assert job.columns("memory_samples") == schemas.MEMORY_SAMPLES.fieldNames()
