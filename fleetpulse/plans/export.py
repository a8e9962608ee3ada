"""The export job: the five report files the dashboard reads, at a chosen rollup width.

Intervals feed four of the five reports; they are computed once, checkpointed to the shared
checkpoint folder, and shared. Each report is written by its own distributed write.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import rollups as A
from fleetpulse.operators import series as D
from fleetpulse.plans.landed import DEFAULT_AS_OF, LandedFleet
from fleetpulse.plans.workspace import new_run_folder
from fleetpulse.sources.exports import (
    export_csv,
    export_xml,
    exported_lines,
    header_line,
    read_export_xml,
    read_report_csv,
)

REPORT_FILES = ("memory", "performance_counters", "waits", "all_snapshots", "snapshots")
OUTPUT_TYPES = ("csv", "xml")


def report_frames(fleet: LandedFleet, minutes: int = A.DEFAULT_MINUTES) -> dict[str, DataFrame]:
    """The five exported reports of a fleet, in file order."""
    intervals = fleet.intervals()
    return {
        "memory": fleet.memory_rollup(minutes),
        "performance_counters": fleet.counter_rollup(minutes),
        "waits": fleet.wait_rollup(minutes),
        "all_snapshots": A.list_intervals(intervals),
        "snapshots": A.snapshot_buckets(intervals, minutes),
    }


def write_report(df: DataFrame, folder: str, report: str, output_type: str = "csv") -> str:
    path = os.path.join(folder, report)
    if output_type == "csv":
        export_csv(df, path, report)
    elif output_type == "xml":
        export_xml(df, path)
    else:
        raise ValueError(f"output type must be one of {OUTPUT_TYPES}, got {output_type!r}")
    return path


def export_reports_to(
    fleet: LandedFleet, folder: str, output_type: str = "csv", minutes: int = A.DEFAULT_MINUTES, reports=REPORT_FILES
) -> DataFrame:
    """Write the reports under ``folder``; one row per file with the rows written."""
    fleet.share_intervals()
    spark = fleet.spark
    results = []
    for report, df in report_frames(fleet, minutes).items():
        if report not in reports:
            continue
        path = write_report(df, folder, report, output_type)
        if output_type == "csv":
            n = read_report_csv(spark, path, report).count()
        else:
            n = read_export_xml(spark, path, report).count()
        results.append((report, n))
    return spark.createDataFrame(results, "report string, rows bigint")


def export_reports(spark: SparkSession, location: str, output_type: str = "csv", minutes: int = A.DEFAULT_MINUTES) -> DataFrame:
    """Export the five reports of a landing folder into a new folder; rows written per file."""
    folder = new_run_folder(spark, "export")
    return export_reports_to(LandedFleet(spark, location, DEFAULT_AS_OF), folder, output_type, minutes)


def export_reports_xml(spark: SparkSession, location: str) -> DataFrame:
    """Export the five reports of a landing folder as XML; rows written per file."""
    return export_reports(spark, location, "xml")


def export_memory_csv(spark: SparkSession, location: str) -> DataFrame:
    """Write the hourly memory report as CSV and return its data lines as written."""
    rollup = LandedFleet(spark, location).memory_rollup()
    path = write_report(rollup, new_run_folder(spark, "export"), "memory", "csv")
    return exported_lines(spark, path, header_line(rollup, "memory"))


def export_memory_xml(spark: SparkSession, location: str) -> DataFrame:
    """Write the hourly memory report as XML and return the rows read back from it."""
    rollup = LandedFleet(spark, location).memory_rollup()
    path = write_report(rollup, new_run_folder(spark, "export"), "memory", "xml")
    return read_export_xml(spark, path, "memory")


def _exported(spark: SparkSession, location: str, report: str) -> DataFrame:
    folder = new_run_folder(spark, "export")
    export_reports_to(LandedFleet(spark, location), folder, "csv", reports=(report,)).collect()
    return read_report_csv(spark, os.path.join(folder, report), report)


def read_counter_export(spark: SparkSession, location: str) -> DataFrame:
    """Export the hourly counter report and read the file back into typed rows."""
    return _exported(spark, location, "performance_counters")


# Memory metrics by the column names the memory page offers.
MEMORY_PAGE_METRICS = {
    "Memory utilisation %": "memory_utilisation",
    "Physical memory in use (MB)": "physical_memory_mb",
    "Locked page allocations (MB)": "locked_page_mb",
    "Page faults": "page_faults",
}
DEFAULT_PAGE_METRIC = "Memory utilisation %"


def memory_page_series(spark: SparkSession, location: str, metric: str = DEFAULT_PAGE_METRIC) -> DataFrame:
    """The memory page's data: the chosen metric's hourly series read from the exported file."""
    if metric not in MEMORY_PAGE_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(MEMORY_PAGE_METRICS)}")
    rows = _exported(spark, location, "memory")
    return rows.select("server_id", "report_time", F.col(MEMORY_PAGE_METRICS[metric]).cast("bigint").alias("value"))


def counter_page_series(
    spark: SparkSession, location: str, metric1: str | None = D.DEFAULT_COUNTER, metric2: str | None = None
) -> DataFrame:
    """The counter page's data: one or two counters' hourly rows from the exported file."""
    rows = _exported(spark, location, "performance_counters")
    if metric1 and metric2:
        return D.counter_pair(rows, metric1, metric2)
    chosen = [m for m in (metric1, metric2) if m]
    return D.counter_series(rows, *chosen).withColumn("axis", F.lit("primary"))
