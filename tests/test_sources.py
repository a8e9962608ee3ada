"""Typed scans of landing folders in Parquet and CSV."""

import datetime as dt
import os
import tempfile

import pytest

from fleetpulse.schemas import WAIT_SAMPLES
from fleetpulse.sources.feeds import read_feed, read_samples
from tests.conftest import data_dir


def test_read_samples_drops_only_exact_repeats(spark):
    folder = data_dir("odd")
    raw = read_feed(spark, folder, "counter_samples")
    deduped = read_samples(spark, folder)
    assert deduped.schema == raw.schema
    assert deduped.count() == raw.distinct().count() <= raw.count()


def test_csv_landing_reads_with_declared_types(spark):
    t = dt.datetime(2026, 5, 4, 10, 0, 12)
    rows = [("s", t, t, "LCK_M_S", 3, 40, 20, 1), ("s", t, t, "LCK_M_S", 3, 40, 20, 1)]
    folder = tempfile.mkdtemp(prefix="fleetpulse-csv-", dir="/tmp")
    spark.createDataFrame(rows, WAIT_SAMPLES).write.option("header", True).csv(os.path.join(folder, "wait_samples.csv"))
    df = read_feed(spark, folder, "wait_samples", fmt="csv")
    assert df.schema == WAIT_SAMPLES
    assert [tuple(r) for r in df.distinct().collect()] == [rows[0]]


def test_unknown_feed_is_rejected(spark):
    with pytest.raises(ValueError):
        read_feed(spark, data_dir("sf0.001"), "no_such_feed")
