"""Hand-computed interval, counter-formula and wait-category cases on made-up rows."""

from pyspark.sql import functions as F

from fleetpulse.operators import collection as C
from fleetpulse.operators import intervals as I
from fleetpulse.operators import reports as R
from fleetpulse.schemas import AVERAGE_NUMERATOR, BASE_COUNTER, BULK_COUNT, POINT_VALUE, RATIO_NUMERATOR
from fleetpulse.plans import landed
from tests.builders import counters, rules, runs, ts
from tests.compare import normalise
from tests.conftest import data_dir

AS_OF = "2026-05-12 00:30:00"
T0, T1 = "2026-05-04 10:00:12", "2026-05-04 10:04:12"


def test_interval_vanishes_when_its_only_run_is_on_its_start(spark):
    df = runs(spark, [("a", "2026-05-04 10:00:00"), ("b", "2026-05-04 10:00:00"), ("b", "2026-05-04 10:05:00")])
    got = {(r.server_id, r.interval_start) for r in I.snapshot_intervals(df, AS_OF).collect()}
    # a: 10:00 has no run in (10:00, 10:05]; b: a run exactly at the end keeps it, and 10:05 vanishes.
    assert got == {("b", ts("2026-05-04 10:00:00"))}


def test_interval_columns(spark):
    df = runs(spark, [("a", T0), ("a", T1), ("a", T1)])
    row = I.snapshot_intervals(df, "2026-05-04 11:00:00").first()
    assert (row.first_snapshot_time, row.last_snapshot_time) == (ts(T0), ts(T1))
    assert row.interval_end == ts("2026-05-04 10:05:00")
    assert row.snapshot_age_hours == 1
    assert row.report_time_interval_minutes == 5


def test_widths_validated(spark):
    import pytest

    with pytest.raises(ValueError):
        I.report_widths([0, 5])
    assert I.report_widths([60, 5, 1, 2, 3, 4, 5]) == [1, 2, 3, 4, 5]


def _report(spark, rows, catalogue):
    raw = counters(spark, rows)
    empty_ring = spark.createDataFrame([], "server_id string, snapshot_time timestamp_ntz, received_time timestamp_ntz, ring_buffer_type string, timestamp bigint, record string")
    history = C.counter_history(raw, empty_ring, catalogue)
    intervals = I.snapshot_intervals(raw.select("server_id", "snapshot_time"), AS_OF)
    endpoints = R.counter_endpoints(history, intervals, catalogue)
    return {r.counter_name: r.cntr_value for r in R.counter_report(endpoints).collect()}, endpoints


def test_one_run_of_many_series_is_spread(spark):
    rows = [("a", t, "SQLServer:Databases", "gauge", f"db{i}", i, POINT_VALUE) for t in (T0, T1) for i in range(400)]
    # One that differs in a leading space only is reported with the others of its name, once.
    rows += [("a", t, "SQLServer:Databases", "gauge", " db1", 1, POINT_VALUE) for t in (T0, T1)]
    raw, catalogue = counters(spark, rows), rules(spark, [("Databases", "<* !_Total>", "gauge", None, True)])
    empty_ring = spark.createDataFrame([], "server_id string, snapshot_time timestamp_ntz, received_time timestamp_ntz, ring_buffer_type string, timestamp bigint, record string")
    intervals = I.snapshot_intervals(raw.select("server_id", "snapshot_time"), AS_OF)
    history = C.counter_history(raw, empty_ring, catalogue, intervals)
    in_task = [r["count"] for r in history.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 802 and max(in_task) < 401
    report = R.counter_report(R.counter_endpoints(history, intervals, catalogue))
    assert sorted((r.instance_name, r.cntr_value) for r in report.collect()) == sorted((f"db{i}", float(i)) for i in range(400))


def test_counter_formulas(spark):
    obj = "SQLServer:Test      "
    rows = [
        ("a", T0, obj, "gauge", "", 7, POINT_VALUE), ("a", T1, obj, "gauge", "", 9, POINT_VALUE),
        ("a", T0, obj, "rate", "", 1000, BULK_COUNT), ("a", T1, obj, "rate", "", 3400, BULK_COUNT),
        ("a", T0, obj, "reset", "", 5000, BULK_COUNT), ("a", T1, obj, "reset", "", 10, BULK_COUNT),
        ("a", T0, obj, "ratio", "", 40, RATIO_NUMERATOR), ("a", T1, obj, "ratio", "", 45, RATIO_NUMERATOR),
        ("a", T0, obj, "ratio base", "", 50, BASE_COUNTER), ("a", T1, obj, "ratio base", "", 60, BASE_COUNTER),
        ("a", T0, obj, "avg", "", 100, AVERAGE_NUMERATOR), ("a", T1, obj, "avg", "", 1100, AVERAGE_NUMERATOR),
        ("a", T0, obj, "avg base", "", 10, BASE_COUNTER), ("a", T1, obj, "avg base", "", 13, BASE_COUNTER),
        ("a", T0, "SQLServer:Batch Resp Statistics", "batches", "x", 10, POINT_VALUE),
        ("a", T1, "SQLServer:Batch Resp Statistics", "batches", "x", 25, POINT_VALUE),
    ]
    catalogue = rules(spark, [
        ("Test", "", "gauge", None, True), ("Test", "", "rate", None, True), ("Test", "", "reset", None, True),
        ("Test", "", "RATIO", "Ratio Base ", True), ("Test", "", "ratio base", None, True),
        ("Test", "", "avg", "avg base", True), ("Test", "", "avg base", None, True),
        ("Batch Resp Statistics", "<* !_Total>", "batches", None, True),
    ])
    values, _ = _report(spark, rows, catalogue)
    assert values["gauge"] == 9
    assert values["rate"] == 10
    assert values["reset"] == 0
    assert values["ratio"] == 75
    assert values["avg"] == 1.3875
    assert values["batches"] == 15
    assert "ratio base" not in values and "avg base" not in values


def test_series_missing_first_run_and_zero_seconds(spark):
    obj = "SQLServer:Test"
    rows = [
        ("a", T0, obj, "other", "", 1, POINT_VALUE),
        ("a", T1, obj, "rate", "", 3400, BULK_COUNT),
        ("b", T0, obj, "rate", "", 3400, BULK_COUNT),
    ]
    catalogue = rules(spark, [("Test", "", "rate", None, True), ("Test", "", "other", None, True)])
    _, endpoints = _report(spark, rows, catalogue)
    got = {(r.server_id, r.counter_name): (r.v0, r.v1, r.dt) for r in endpoints.collect()}
    assert got[("a", "rate")] == (None, 3400, 240)
    assert got[("b", "rate")] == (3400, 3400, 0)
    # A series absent at the interval's last run gives no row.
    assert ("a", "other") not in got
    reported = {(r.server_id, r.counter_name): r.cntr_value for r in R.counter_rate(endpoints).collect()}
    assert reported == {("a", "rate"): 0.0, ("b", "rate"): 0.0}


def test_exact_instance_rule_wins_and_rows_are_not_doubled(spark):
    obj = "MSSQL$X:Databases"
    rows = [("a", T0, obj, "Log Growths", "db1", 1, POINT_VALUE), ("a", T0, obj, "Log Growths", "_Total", 1, POINT_VALUE)]
    catalogue = rules(spark, [
        ("Databases", "<* !_total>", "Log Growths", "wild base", True),
        ("Databases", "db1", "Log Growths", "exact base", True),
    ])
    raw = counters(spark, rows)
    empty = raw.limit(0)
    got = [(r.instance_name, r.base_counter_name) for r in C.select_counters(raw, empty, catalogue).collect()]
    assert got == [("db1", "exact base")]


def test_categorise_waits(spark):
    from fleetpulse.schemas import WAIT_PATTERNS

    types = spark.createDataFrame([("LCK_M_S",), ("SOS_SCHEDULER_YIELD",), ("PREEMPTIVE_OS_X",), ("DBMIRROR_SEND",)], "wait_type string")
    patterns = spark.createDataFrame(
        [("Lock", "LCK_M_%", False), ("Mirroring", "DBMIRROR%", False), ("Other", "DBMIRROR_SEND", True), ("Other", "PREEMPTIVE_OS_X", False)],
        WAIT_PATTERNS,
    )
    got = sorted(
        (r.wait_type, r.category_name, r.ignore) for r in R.categorise_waits(types, patterns).collect()
    )
    assert got == [
        ("DBMIRROR_SEND", "Mirroring", False),
        ("DBMIRROR_SEND", "Other", True),
        ("LCK_M_S", "Lock", False),
        ("PREEMPTIVE_OS_X", "PREEMPTIVE", False),
        ("SOS_SCHEDULER_YIELD", None, None),
    ]


def test_names_that_differ_in_padding_keep_their_rows(spark):
    times = ["2026-05-04 10:00:12", "2026-05-04 10:04:12"]
    names = ["Reads", "Reads  "]
    raw = counters(spark, [("s", t, "SQLServer:Disk", n, "", v, 65792) for t in times for n, v in zip(names, (1, 2), strict=True)])
    catalogue = rules(spark, [("Disk", "", "Reads", None, True)])
    history = raw.drop("received_time").selectExpr("*", "cast(null as bigint) as base_cntr_value")
    intervals = I.snapshot_intervals(raw.select("server_id", "snapshot_time"), "2026-05-12 00:30:00")
    ends = R.counter_endpoints(history, intervals, catalogue).collect()
    assert sorted((r.counter_name, r.v1) for r in ends) == [("Reads", 1), ("Reads  ", 2)]


def test_first_and_base_values_come_from_names_with_the_same_padding(spark):
    first, last = "2026-05-04 10:00:12", "2026-05-04 10:04:12"
    values = {("Reads", ""): (10, 250), ("Reads  ", ""): (1000, 3400), ("Ratio", "x"): (1, 5), ("Ratio", "x "): (1, 9)}
    rows = [("s", t, "SQLServer:Disk", n, i, v, 272696576) for (n, i), pair in values.items() for t, v in zip((first, last), pair, strict=True)]
    bases = [("s", last, "SQLServer:Disk", "Ratio base ", i, v, 1073939712) for i, v in (("x", 70), ("x ", 40))]
    raw = counters(spark, rows + bases)
    catalogue = rules(spark, [("Disk", "", "Reads", None, True), ("Disk", "x", "Ratio", "Ratio base", True), ("Disk", "x", "Ratio base", None, True)])
    history = raw.drop("received_time").selectExpr("*", "cntr_value + 1 as base_cntr_value")
    intervals = I.snapshot_intervals(raw.select("server_id", "snapshot_time"), "2026-05-12 00:30:00")
    ends = {(r.counter_name, r.instance_name): r for r in R.counter_endpoints(history, intervals, catalogue).collect()}
    assert {k: (ends[k].v0, ends[k].b0, ends[k].v1) for k in values} == {k: (a, a + 1, b) for k, (a, b) in values.items()}
    assert (ends["Ratio", "x"].b1, ends["Ratio", "x "].b1) == (70, 40)
    rates = {r.cntr_value for r in R.counter_rate(R.counter_endpoints(history, intervals, catalogue)).where("counter_name = 'Reads'").collect()}
    assert rates == {1.0, 10.0}


def test_repeated_widths_are_reported_once(spark):
    folder = data_dir("sf0.001")
    for report in (landed.memory_report_widths, landed.counter_report_widths):
        assert report(spark, folder, (5, 5)).count() == report(spark, folder, (5,)).count() > 0


def test_each_width_equals_its_own_report(spark):
    folder = data_dir("sf0.001")
    for both, single in ((landed.memory_report_widths, landed.memory_report), (landed.counter_report_widths, landed.counter_report)):
        rows = both(spark, folder)
        of = lambda df: normalise(df.where("report_time_interval_minutes = 5").select(*rows.columns).collect())
        assert of(rows) == of(single(spark, folder))
        wide = both(spark, folder, (15,))
        assert normalise(wide.collect()) == normalise(rows.where("report_time_interval_minutes = 15").collect())
        assert not wide.isEmpty()


def test_widths_without_a_common_day_are_reported_apart(spark):
    folder = data_dir("sf0.001")
    both = landed.counter_report_widths(spark, folder, (5, 289))
    five = landed.counter_report(spark, folder)
    assert {r[0] for r in both.select("report_time_interval_minutes").distinct().collect()} == {5, 289}
    assert sorted(both.where("report_time_interval_minutes = 5").select(*five.columns).collect()) == sorted(five.collect())
