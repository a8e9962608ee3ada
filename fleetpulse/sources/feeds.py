"""Typed scans of landed telemetry feeds.

A landing folder holds one dataset per feed, named after it (``counter_samples.parquet``,
``wait_samples.parquet``, ...). Every read applies the feed's declared schema, so a file with
an unexpected layout fails instead of being silently re-typed, and Parquet scans prune columns
and push filters down as usual.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import padded, placed, unpadded
from fleetpulse.schemas import FEEDS


def feed_path(location: str, feed: str, fmt: str = "parquet") -> str:
    """Path of ``feed`` inside a landing folder."""
    return os.path.join(location, f"{feed}.{fmt}")


def read_feed(spark: SparkSession, location: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Scan one feed of a landing folder with its declared schema; no inference, no filtering."""
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {sorted(FEEDS)}")
    reader = spark.read.schema(FEEDS[feed]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(feed_path(location, feed, fmt))


def read_feed_jdbc(
    spark: SparkSession, url: str, table: str, feed: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read one feed from a database table over JDBC and cast it to the feed's schema."""
    schema = FEEDS[feed]
    raw = spark.read.jdbc(url, table, properties=properties or {})
    lowered = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_samples(spark: SparkSession, location: str, feed: str = "counter_samples") -> DataFrame:
    """A feed with exact repeated rows (a run landed twice) removed; all other rows unchanged.

    Rows are placed by run first. What a task holds then depends on the number of shuffle
    partitions, not on how many rows a compressed file unpacks to.
    """
    rows = read_feed(spark, location, feed)
    run = [c for c in ("server_id", "snapshot_time") if c in rows.columns]
    texts = [name for name, kind in rows.dtypes if kind == "string" and name not in run]
    once = placed(unpadded(rows, texts), *(run or rows.columns)).distinct()
    return padded(once, texts).select(*rows.columns)


def load_feeds(
    spark: SparkSession, location: str, feeds: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Typed DataFrames of several feeds of one landing folder, keyed by feed name."""
    names = list(feeds) if feeds is not None else list(FEEDS)
    return {name: read_feed(spark, location, name) for name in names}
