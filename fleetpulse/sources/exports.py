"""Report files for the dashboard: quoted CSV with day-first times, or row XML.

CSV exports carry a header line per file, every field in double quotes, times as
``dd/MM/yyyy HH:mm:ss``, integers as plain digits and non-integer numbers with a decimal
comma; NULL is written as an empty field. ``read_report_csv`` reverses all of this, restoring
quoted empty strings as ``''`` rather than NULL.

XML exports have one ``row`` element per row under ``rows``, with one child per column. NULL has no
child, empty text an empty one. Times are ISO 8601, numbers have a decimal point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.schemas import columns

EXPORT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"

# Display names of exported columns that differ from ours, per report file. The interval
# start keeps the exporter's misspelling so existing dashboards read the files unchanged.
DISPLAY_NAMES: dict[str, dict[str, str]] = {
    "memory": {
        "physical_memory_mb": "Physical memory in use (MB)",
        "locked_page_mb": "Locked page allocations (MB)",
        "page_faults": "Page faults",
        "memory_utilisation": "Memory utilisation %",
    },
    "all_snapshots": {
        "interval_start": "spapshot_interval_start",
        "interval_end": "snapshot_interval_end",
    },
}

# Typed columns of each report file, in file order.
REPORT_SCHEMAS: dict[str, str] = {
    "memory": "server_id string, report_name string, report_time timestamp_ntz, physical_memory_mb bigint, "
    "locked_page_mb bigint, page_faults bigint, memory_utilisation int, report_time_interval_minutes int",
    "performance_counters": "server_id string, report_name string, report_time timestamp_ntz, object_name string, "
    "instance_name string, counter_name string, cntr_value double, report_time_interval_minutes int",
    "waits": "server_id string, wait_type string, category_name string, ignore boolean, report_time timestamp_ntz, "
    "waiting_tasks_count bigint, wait_time_ms bigint, max_wait_time_ms bigint, signal_wait_time_ms bigint",
    "all_snapshots": "server_id string, interval_start timestamp_ntz, interval_end timestamp_ntz, "
    "first_snapshot_time timestamp_ntz, last_snapshot_time timestamp_ntz, snapshot_age_hours int, "
    "report_time_interval_minutes smallint",
    "snapshots": "server_id string, report_time timestamp_ntz",
}

# Never present in exported text; lets empty quoted fields read back as empty strings.
_NO_NULL_MARKER = "\u0000"


def _number_text(c: Column) -> Column:
    """A double in its shortest exact digits, never with an exponent, and with a decimal comma."""
    text = F.regexp_replace(c.cast("string"), r"\.0$", "")
    # 1.25E-3 is 0.00125, and 1.25E7 is 12500000.
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), "(?<=.)0+$", "")
    exponent = F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int")
    whole = F.rpad(digits, F.greatest(F.length(digits), exponent + 1), F.lit("0"))
    rest = F.substring(whole, exponent + 2, F.length(whole))
    large = F.concat(F.left(whole, exponent + 1), F.when(rest != "", F.concat(F.lit(","), rest)).otherwise(""))
    small = F.concat(F.lit("0,"), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain = F.concat(F.when(c < 0, "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))
    return F.when(c == 0, "0").otherwise(F.coalesce(plain, F.replace(text, F.lit("."), F.lit(","))))


def export_text(df: DataFrame, report: str | None = None) -> DataFrame:
    """Every column as export text, renamed to the report's display names."""
    names = DISPLAY_NAMES.get(report or "", {})
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            text = F.date_format(c, EXPORT_TIME_FORMAT)
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            text = _number_text(c)
        elif isinstance(t, T.BooleanType):
            text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(names.get(field.name, field.name)))
    return df.select(*cols)


def header_line(df: DataFrame, report: str | None = None) -> str:
    """The quoted header line an export of ``df`` starts each file with."""
    names = DISPLAY_NAMES.get(report or "", {})
    return ",".join('"' + names.get(c, c).replace('"', '""') + '"' for c in df.columns)


def export_csv(df: DataFrame, path: str, report: str | None = None) -> None:
    """Write ``df`` as the dashboard's CSV; one header line per file, every field quoted."""
    (
        export_text(df, report)
        .write.option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def xml_text(df: DataFrame) -> DataFrame:
    """Every column as the text of its XML element, NULL kept.

    Characters that XML has no way to write become U+FFFD.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            text = F.rtrim(F.rtrim(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("0")), F.lit("."))
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            text = F.replace(_number_text(c), F.lit(","), F.lit("."))
        elif isinstance(t, T.StringType):
            text = F.regexp_replace(c, r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]", "\uFFFD")
        else:
            text = c.cast("string")
        cols.append(text.alias(field.name))
    return df.select(*cols)


def export_xml(df: DataFrame, path: str) -> None:
    """Write ``df`` as row XML (``<rows><row>...</row></rows>``) with our column names."""
    xml_text(df).write.format("xml").option("rowTag", "row").option("rootTag", "rows").save(path)


def read_export_xml(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Read an XML export back into the report's typed columns."""
    schema = columns(REPORT_SCHEMAS[report])
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.format("xml").option("rowTag", "row").option("ignoreSurroundingSpaces", False).schema(text_schema).load(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def exported_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """The data lines of a CSV export as text, header lines excluded."""
    return spark.read.text(path).where(F.col("value") != header).select(F.col("value").alias("line"))


def _typed(text: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            value = F.to_timestamp_ntz(F.nullif(c, F.lit("")), F.lit(EXPORT_TIME_FORMAT))
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            value = F.replace(F.nullif(c, F.lit("")), F.lit(","), F.lit(".")).try_cast(t)
        elif isinstance(t, T.BooleanType):
            value = F.lower(F.nullif(c, F.lit(""))).try_cast("boolean")
        elif isinstance(t, T.StringType):
            value = c
        else:
            value = F.nullif(c, F.lit("")).try_cast(t)
        cols.append(value.alias(field.name))
    return text.select(*cols)


def read_report_csv(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Read a CSV export back into typed rows, as the dashboard pages do.

    Day-first times are parsed, decimal commas become points, and a quoted empty string stays
    ``''``. Files are matched by position, so display names in the header do not matter.
    """
    schema = columns(REPORT_SCHEMAS[report])
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", _NO_NULL_MARKER)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .csv(path)
    )
    return _typed(raw, schema)
