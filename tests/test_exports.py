"""Export text formats: quoted fields, day-first times, decimal commas, empty strings kept."""

import datetime as dt
import os

from fleetpulse.plans.workspace import new_run_folder
from fleetpulse.plans.export import REPORT_FILES, export_reports_to, report_frames
from fleetpulse.plans.landed import LandedFleet
from fleetpulse.sources.exports import export_csv, export_text, export_xml, header_line, read_export_xml, read_report_csv
from tests.compare import normalise
from tests.conftest import data_dir


def test_export_text(spark):
    df = spark.createDataFrame(
        [("s1", dt.datetime(2026, 5, 4, 13, 5, 0), 1.3875, 10.0, 7, "", None, True)],
        "server_id string, report_time timestamp_ntz, a double, b double, n bigint, e string, z string, f boolean",
    )
    row = export_text(df).first()
    assert row.report_time == "04/05/2026 13:05:00"
    assert row.a == "1,3875"
    assert row.b == "10"
    assert row.n == "7"
    assert row.e == "" and row.z == ""
    assert row.f == "True"


def test_memory_header_uses_display_names(spark):
    df = spark.createDataFrame([], "server_id string, physical_memory_mb bigint")
    assert header_line(df, "memory") == '"server_id","Physical memory in use (MB)"'


def test_text_and_numbers_survive_a_round_trip(spark):
    when = dt.datetime(2026, 5, 4, 13, 5, 0)
    texts = [" pad ", "\ttab\t", "two\nlines", 'say "hi", twice', "", "plain"]
    numbers = [0.0001, -1.25e-7, 1e15, 1.5e22, 12345678.5, 0.0]
    rows = [("s", "r", when, t, t, str(i), n, 5) for i, (t, n) in enumerate(zip(texts, numbers, strict=True))]
    columns = "server_id string, report_name string, report_time timestamp_ntz, object_name string, instance_name string, counter_name string, cntr_value double, report_time_interval_minutes int"
    df = spark.createDataFrame(rows, columns)
    folder = os.path.join(new_run_folder(spark, "export-test"), "counters")
    export_csv(df, folder, "performance_counters")
    assert sorted(map(tuple, read_report_csv(spark, folder, "performance_counters").collect())) == sorted(rows)
    written = [r.cntr_value for r in export_text(df).orderBy("counter_name").collect()]
    assert written == ["0,0001", "-0,000000125", "1000000000000000", "15000000000000000000000", "12345678,5", "0"]


def test_xml_tells_null_from_empty_text(spark):
    """Made-up names with blanks, line breaks and markup."""
    texts = ["", None, " pad ", "a\r\nb\rc\n", "\t", "<a>&amp;]]>\"", "😀\u2028", "null"]
    times = [dt.datetime(2026, 5, 4, 13, 5, 0), dt.datetime(2026, 5, 4, 0, 0, 10, 250000), None]
    numbers = [1.5e-7, -12.25, 1e15, None]
    rows = [("s", "r", times[i % 3], t, t, str(i), numbers[i % 4], 60) for i, t in enumerate(texts)]
    columns = "server_id string, report_name string, report_time timestamp_ntz, object_name string, instance_name string, counter_name string, cntr_value double, report_time_interval_minutes int"
    df = spark.createDataFrame(rows, columns).coalesce(1)
    folder = os.path.join(new_run_folder(spark, "export-test"), "counters")
    export_xml(df, folder)
    assert normalise(read_export_xml(spark, folder, "performance_counters").collect()) == normalise(rows)
    written = "".join(r.value for r in spark.read.text(folder, wholetext=True).collect())
    assert "<report_time>2026-05-04T13:05:00</report_time>" in written and "T00:00:10.25<" in written
    assert "<cntr_value>0.00000015</cntr_value>" in written


def test_xml_drops_no_row_for_a_character_it_cannot_write(spark):
    df = spark.createDataFrame([("s\x00\x1f", None)], "server_id string, report_time timestamp_ntz")
    folder = os.path.join(new_run_folder(spark, "export-test"), "snapshots")
    export_xml(df, folder)
    assert read_export_xml(spark, folder, "snapshots").collect() == [("s\ufffd\ufffd", None)]


def test_all_xml_reports_read_back_equal_to_their_queries(spark):
    fleet = LandedFleet(spark, data_dir("sf0.001"))
    folder = new_run_folder(spark, "export-test")
    written = dict(export_reports_to(fleet, folder, "xml").collect())
    for report, df in report_frames(fleet).items():
        expected = normalise(df.collect())
        assert normalise(read_export_xml(spark, os.path.join(folder, report), report).collect()) == expected
        assert written.pop(report) == expected.total()
    assert not written and len(REPORT_FILES) == 5
