import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.functions import boundaries_between, bucket_start, finer_for, integer_average, logical_disk, ntz, partitions, placed


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_bucket_counts_from_1900(spark):
    assert one(spark, bucket_start(ntz("2024-01-01 00:30:00"), 11)) == dt.datetime(2024, 1, 1, 0, 25)
    assert one(spark, bucket_start(ntz("2024-01-01 00:34:59"), 5)) == dt.datetime(2024, 1, 1, 0, 30)
    assert one(spark, bucket_start(ntz("2024-01-01 11:59:59"), 60)) == dt.datetime(2024, 1, 1, 11, 0)


def test_boundaries_crossed(spark):
    assert one(spark, boundaries_between(ntz("2023-04-11 12:55:00"), ntz("2023-04-11 13:00:00"), "HOUR")) == 1
    assert one(spark, boundaries_between(ntz("2023-04-11 12:00:12.9"), ntz("2023-04-11 12:04:12.1"), "SECOND")) == 240
    assert one(spark, boundaries_between(ntz("2023-04-11 14:00:00"), ntz("2023-04-11 13:59:00"), "HOUR")) == -1


def test_wall_clock_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Across the spring-forward gap the wall clock still counts two hours.
        assert one(spark, boundaries_between(ntz("2024-03-10 01:59:00"), ntz("2024-03-10 03:30:59"), "HOUR")) == 2
        assert one(spark, bucket_start(ntz("2024-03-10 03:31:00"), 5)) == dt.datetime(2024, 3, 10, 3, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_integer_average_truncates(spark):
    df = spark.createDataFrame([(2047,), (3071,)], "kb bigint")
    assert df.agg(integer_average(F.expr("kb div 1024"))).first()[0] == 1
    neg = spark.createDataFrame([(-3,), (0,)], "x bigint")
    assert neg.agg(integer_average("x")).first()[0] == -1


def test_logical_disk(spark):
    paths = {
        r"\\nas\sql\d\a.mdf": r"\\nas\sql",
        r"\\nas\share": r"\\nas\share",
        r"c:\data\a.mdf": "C:",
        r"  d:\x\b.ldf": "D:",
        "/var/opt/a.mdf": "/var/opt/a.mdf",
        r"D:\\": "D:",
    }
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = {r["p"]: r["d"] for r in df.select("p", logical_disk("p").alias("d")).collect()}
    assert got == paths


def test_finer_partitions_are_not_merged(spark):
    rows = placed(spark.range(1000), "id", finer=4)
    assert rows.rdd.getNumPartitions() == 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_partitions_grow_with_the_samples(spark, monkeypatch):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 10)
    samples = spark.range(1000)
    number = placed(samples, "id", finer=finer_for(samples)).rdd.getNumPartitions()
    assert 1000 / number <= 10
