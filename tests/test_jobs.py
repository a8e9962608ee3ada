"""Stored-history, export and activity jobs: their laws on the small tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetpulse.plans import  export, landed
from fleetpulse.plans.landed import LandedFleet
from tests.compare import normalise
from tests.conftest import data_dir

FOLDER = "sf0.001"


def test_counter_export_reads_back_equal(spark):
    folder = data_dir(FOLDER)
    rollup = landed.counter_rollup(spark, folder)
    back = export.read_counter_export(spark, folder)
    assert normalise(back.select(*rollup.columns).collect()) == normalise(rollup.collect())


def test_memory_export_lines(spark):
    lines = [r.line for r in export.export_memory_csv(spark, data_dir(FOLDER)).collect()]
    assert lines and all(line.startswith('"') and line.endswith('"') for line in lines)
    fields = lines[0][1:-1].split('","')
    assert len(fields) == 8 and fields[1] == "process memory"
    day, clock = fields[2].split(" ")
    assert len(day.split("/")) == 3 and len(clock.split(":")) == 3


def test_export_reports_counts_rows(spark):
    folder = data_dir(FOLDER)
    written = {r.report: r.rows for r in export.export_reports(spark, folder).collect()}
    fleet = LandedFleet(spark, folder)
    assert written["memory"] == fleet.memory_rollup().count()
    assert written["all_snapshots"] == fleet.intervals().count()
    assert set(written) == set(export.REPORT_FILES)


def test_page_series_equal_the_rollups(spark):
    folder = data_dir(FOLDER)
    memory = export.memory_page_series(spark, folder)
    expected = landed.memory_series(spark, folder).select("server_id", "report_time", "value")
    assert normalise(memory.collect()) == normalise(expected.collect())
    counters = export.counter_page_series(spark, folder)
    series = landed.counter_series(spark, folder).withColumn("axis", F.lit("primary"))
    assert normalise(counters.collect()) == normalise(series.select(*counters.columns).collect())


def test_apply_retention_on_frames(spark):
    from fleetpulse.operators.retention import apply_retention, expired_snapshots
    from tests.builders import runs

    header = runs(spark, [("a", "2026-05-04 23:59:12"), ("a", "2026-05-05 00:00:12"), ("b", "2026-05-12 00:00:12")])
    history = runs(spark, [("a", "2026-05-04 23:59:12"), ("a", "2026-05-05 00:00:12"), ("c", "2026-05-12 00:00:12")])
    expired = expired_snapshots(header, "2026-05-12 00:30:00", 7)
    assert [r.snapshot_time.day for r in expired.collect()] == [4]
    kept = apply_retention({"counters": history}, header, expired)
    assert sorted((r.server_id, r.snapshot_time.day) for r in kept["snapshots"].collect()) == [("a", 5), ("b", 12)]
    # Rows of expired runs and rows without a header run are gone.
    assert [(r.server_id, r.snapshot_time.day) for r in kept["counters"].collect()] == [("a", 5)]


def test_table_violations(spark):
    from fleetpulse.operators.retention import table_violations
    from tests.builders import runs

    header = runs(spark, [("a", "2026-05-04 10:00:12")])
    rows = spark.createDataFrame(
        [("a", "2026-05-04 10:00:12", "w1", 1), ("a", "2026-05-04 10:00:12", "w1", 2),
         ("a", "2026-05-04 10:00:12", None, 3), ("b", "2026-05-04 10:00:12", "w2", 4)],
        "server_id string, snapshot_time string, wait_type string, v int",
    ).withColumn("snapshot_time", F.col("snapshot_time").cast("timestamp_ntz"))
    found = sorted((r.v, r.violation) for r in table_violations(rows, ["server_id", "snapshot_time", "wait_type"], header).collect())
    assert found == [(1, "duplicate key"), (2, "duplicate key"), (3, "missing value"), (4, "no header run")]


def test_stored_history_has_no_violations(spark):
    from fleetpulse.plans.stored import history_violations

    assert history_violations(spark, data_dir("odd")).count() == 0
