"""Memory histories whose columns grow with what lands."""

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans.layouts import REQUIRED, TABLE, MemoryLayoutStore
from tests.builders import ts

NEEDED = "server_id string, snapshot_time timestamp_ntz, physical_memory_in_use_kb bigint, locked_page_allocations_kb bigint, page_fault_count bigint, memory_utilization_percentage int"


def landing(spark, server, added):
    """Two runs, the second one landed twice, with one more column."""
    rows = [(server, ts(f"2026-05-0{d} 23:59:00"), 10, 5, d, 90, f"{server}{d}") for d in (1, 2, 2)]
    return spark.createDataFrame(rows, f"{NEEDED}, {added} string")


def test_landings_without_a_needed_column_are_refused(spark):
    store = MemoryLayoutStore.new(spark)
    samples = landing(spark, "a", "zone")
    for name in REQUIRED:
        with pytest.raises(ValueError, match=name):
            store.store_samples(samples.drop(name))
    with pytest.raises(ValueError, match="version"):
        store.store_samples(samples.withColumn("version", F.lit(1)))
    assert store.read(TABLE).isEmpty() and "zone" not in store.read(TABLE).columns
