"""Physical plans: no cartesian products, no Python evaluation, pattern joins only on distinct names."""

import pytest

from fleetpulse.plans import landed
from tests.conftest import data_dir

QUERIES = [
    "snapshot_header", "snapshot_intervals", "memory_report", "counter_report", "counter_rollup",
    "wait_rollup", "clerk_share_buckets", "file_stats_snapshot", "active_requests", "memory_rollup",
]


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, name):
    df = getattr(landed, name)(spark, data_dir("sf0.001"))
    df.count()
    text = plan_text(df)
    for forbidden in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert forbidden not in text, (name, forbidden)
    if name != "wait_rollup":
        assert "BroadcastNestedLoopJoin" not in text, name


def test_parquet_scans_are_pruned_and_filtered(spark):
    df = landed.cpu_from_ring_buffer(spark, data_dir("sf0.001"))
    df.count()
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(ring_buffer_type), IsNotNull(record), EqualTo(ring_buffer_type,RING_BUFFER_SCHEDULER_MONITOR)" in text
    memory = landed.memory_report(spark, data_dir("sf0.001"))
    assert "ReadSchema: struct<server_id:string,snapshot_time:timestamp_ntz,physical_memory_in_use_kb" in plan_text(memory)


def _exchanges_without_broadcast(spark, build) -> int:
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tree = plan_text(build()).split("\n\n")[0]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    return sum(1 for line in tree.splitlines() if "Exchange" in line and "BroadcastExchange" not in line)


def test_counter_samples_are_shuffled_once_for_their_reports(spark):
    folder = data_dir("sf0.001")
    for name in ("counter_endpoints", "counter_report_widths"):
        plan = getattr(landed, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "REPARTITION_BY_NUM" in line]
        assert len(moved) == 1, name


def test_whole_batch_texts_do_not_reach_the_join(spark):
    plan = landed.active_requests(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join Inner", 1)
    assert "sql_text" in below and "sql_text" not in above


def test_the_counter_catalogue_is_broadcast_without_a_probe(spark):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "planning")
    df = landed.select_counters(spark, data_dir("sf0.001"))
    assert not tracker.getJobIdsForGroup("planning")
    assert "BroadcastHashJoin" in plan_text(df)
