"""Collection transforms on made-up rows and on the small tables."""

from pyspark.sql import functions as F

from fleetpulse.operators import collection as C
from fleetpulse.operators.retention import key_violations
from fleetpulse.plans import landed
from fleetpulse.schemas import RUN_FEEDS
from tests.builders import counters, health, ring
from tests.conftest import data_dir

T0 = "2026-05-04 10:00:12"


def test_cpu_from_newest_health_record(spark):
    df = ring(spark, [
        ("a", T0, "RING_BUFFER_SCHEDULER_MONITOR", 1, health(5, 90)),
        ("a", T0, "RING_BUFFER_SCHEDULER_MONITOR", 2, health(7, 80)),
        ("a", T0, "RING_BUFFER_RESOURCE_MONITOR", 3, health(1, 1)),
        ("b", T0, "RING_BUFFER_SCHEDULER_MONITOR", 1, health(5, 90)),
        # Made up for the test: the newest record is cut short, so it is not well-formed XML.
        ("b", T0, "RING_BUFFER_SCHEDULER_MONITOR", 2, health(9, 95)[:-30]),
        ("c", T0, "RING_BUFFER_SCHEDULER_MONITOR", 1, health("x", 50)),
    ])
    got = {r.server_id: (r.process_utilization, r.system_idle) for r in C.cpu_from_ring_buffer(df).collect()}
    assert got == {"a": (7, 80), "b": (None, None), "c": (None, 50)}
    rows = {(r.server_id, r.counter_name, r.instance_name): r.cntr_value for r in C.cpu_counters(C.cpu_from_ring_buffer(df)).collect()}
    assert rows[("a", "Processor Time %", "system")] == 13
    assert ("c", "Processor Time %", "sql") not in rows and rows[("c", "Idle Time %", "_total")] == 50


def test_clerk_shares_add_up_to_run_total(spark):
    shares = landed.clerk_share_buckets(spark, data_dir("sf0.001"))
    per_run = shares.groupBy("server_id", "snapshot_time").agg(
        F.sum("total_kb").alias("s"), F.max("snapshot_total_kb").alias("t"), F.min("snapshot_total_kb").alias("t2")
    )
    assert per_run.where("s <> t or t <> t2").count() == 0


def test_history_keys_are_unique(spark):
    folder = data_dir("odd")
    keys = {
        "attach_base_counter": ["server_id", "snapshot_time", "object_name", "counter_name", "instance_name"],
        "process_memory_snapshot": ["server_id", "snapshot_time"],
        "clerk_share_buckets": ["server_id", "snapshot_time", "clerk_name"],
        "wait_stats_snapshot": ["server_id", "snapshot_time", "wait_type"],
        "active_requests": ["server_id", "runtime", "session_id"],
    }
    for name, key in keys.items():
        df = getattr(landed, name)(spark, folder)
        assert df.groupBy(*key).count().where("count > 1").count() == 0, name


def test_another_server_changes_nothing(spark):
    folder = data_dir("sf0.001")
    server = F.col("server_id") == "sqlprd-000-00"
    fleet = landed.LandedFleet(spark, folder)
    alone = C.snapshot_header(*[fleet.feed(f).where(server) for f in RUN_FEEDS])
    within_fleet = landed.snapshot_header(spark, folder).where(server)
    assert alone.count() > 0
    assert alone.exceptAll(within_fleet).count() == 0
    assert within_fleet.exceptAll(alone).count() == 0


def test_clerk_share_threshold_is_exact(spark):
    footprint = spark.createDataFrame(
        [
            ("s", "2026-05-04 10:00:12", "A", 0, 500001, 0, 0, 0, 0, 0, 0, 500001),
            ("s", "2026-05-04 10:00:12", "B", 0, 9499999, 0, 0, 0, 0, 0, 0, 9499999),
            ("t", "2026-05-04 10:00:12", "A", 0, 500000, 0, 0, 0, 0, 0, 0, 500000),
            ("t", "2026-05-04 10:00:12", "B", 0, 9500000, 0, 0, 0, 0, 0, 0, 9500000),
        ],
        "server_id string, snapshot_time string, type string, memory_node_id int, single_pages_kb bigint, "
        "multi_pages_kb bigint, virtual_memory_reserved_kb bigint, virtual_memory_committed_kb bigint, "
        "awe_allocated_kb bigint, shared_memory_reserved_kb bigint, shared_memory_committed_kb bigint, total_kb bigint",
    )
    limits = spark.createDataFrame([("s", 100), ("t", 100)], "server_id string, memory_available int")
    got = sorted((r.server_id, r.clerk_name) for r in C.clerk_share_buckets(footprint, limits).collect())
    # 500001 of 10000000 is just over 5%; exactly 5% is not over it.
    assert got == [("s", "A"), ("s", "B"), ("t", "B"), ("t", "other")]


def test_comments_around_health_records_are_allowed(spark):
    # Made up for the test: well-formed documents with comments and instructions around the record.
    good = health(10, 80)
    records = [good + "<!-- end -->", f"<!-- a </Record> b -->\n{good} <?x y?>\n", good.replace("<SystemHealth>", "<!-- </Record> --><SystemHealth>")]
    rows = ring(spark, [(f"s{i}", T0, "RING_BUFFER_SCHEDULER_MONITOR", 1, record) for i, record in enumerate(records)])
    assert [(r.process_utilization, r.system_idle) for r in C.cpu_from_ring_buffer(rows).collect()] == [(10, 80)] * 3


def test_keys_whose_names_join_alike_are_told_apart(spark):
    raw = counters(spark, [("s", T0, "a|b", "c", "", 1, 65792), ("s", T0, "a", "b|c", "", 1, 65792), ("s", T0, "A ", "b|C", " ", 1, 65792)])
    requests = spark.createDataFrame([], "server_id string, sample_time timestamp_ntz, session_id smallint")
    assert [(r["item"], r["n_rows"]) for r in key_violations(raw, requests).collect()] == [("a|b|c|", 2)]


def test_malformed_health_records_give_no_values(spark):
    good = health(10, 80)
    bad = [good + " trailing", good.replace("Record", "Other"), good + good, good[:-20], good + "<More/>"]
    t = "2026-05-04 10:00:12"
    rows = ring(spark, [(f"s{i}", t, "RING_BUFFER_SCHEDULER_MONITOR", 1, record) for i, record in enumerate([good, *bad])])
    found = {r.server_id: (r.process_utilization, r.system_idle) for r in C.cpu_from_ring_buffer(rows).collect()}
    assert found == {"s0": (10, 80)} | {f"s{i}": (None, None) for i in range(1, 6)}


def test_samples_are_placed_by_run_before_copies_go(spark):
    """No task gathers the distinct rows of a whole input file, which may unpack to gigabytes."""
    folder = data_dir("sf0.001")
    for name in ("read_samples", "wait_stats_snapshot", "key_violations", "select_counters"):
        plan = getattr(landed, name)(spark, folder)._jdf.queryExecution().sparkPlan().toString()
        before_placing = plan.split("REPARTITION_BY_NUM")[1].split("FileScan")[0]
        assert "Aggregate" not in before_placing, name


def test_padding_survives_removing_copies(spark, tmp_path):
    row = ("a", T0, "Object  ", " Counter", "", 1, 65792)
    other = ("a", T0, "Object", " Counter", "  ", 1, 65792)
    counters(spark, [row, row, other]).write.parquet(str(tmp_path / "counter_samples.parquet"))
    got = landed.read_samples(spark, str(tmp_path)).select("object_name", "counter_name", "instance_name").collect()
    assert sorted(map(tuple, got)) == [("Object", " Counter", "  "), ("Object  ", " Counter", "")]
