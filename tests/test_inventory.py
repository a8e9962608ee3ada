"""Inventory and retention cases computed by hand."""

from fleetpulse.operators import collection as C
from fleetpulse.operators.retention import expired_snapshots
from fleetpulse.schemas import SERVER_PROPERTIES
from tests.builders import runs


def test_versions_and_memory(spark):
    props = spark.createDataFrame(
        [
            ("new", "H1", "H1\\A", "A", "15.0.4355.3", 55, None, None, None, 33554432, "27852"),
            ("old", "H2", "H2", "MSSQLSERVER", "10.50.6560.0", 60, "10.0.0.1", "1433", 137438953472, None, "2147483647"),
        ],
        SERVER_PROPERTIES,
    )
    inv = {r.server_id: (str(r.version_major), str(r.version_minor)) for r in C.server_inventory(props).collect()}
    assert inv == {"new": ("15.00", "4355.00"), "old": ("10.50", "6560.00")}
    limits = {r.server_id: (r.memory_available, r.os_memory_mb) for r in C.memory_limits(props).collect()}
    assert limits == {"new": (27852, 32768), "old": (2147483647, 131072)}


def test_expiry_counts_midnights(spark):
    df = runs(spark, [("a", "2023-04-11 23:59:12"), ("a", "2023-04-12 00:00:12")])
    expired = [r.snapshot_time.isoformat() for r in expired_snapshots(df, "2023-04-19 00:00:20", 7).collect()]
    assert expired == ["2023-04-11T23:59:12"]


def test_database_inventory_keeps_names_exactly(spark):
    from fleetpulse.schemas import DB_FILES

    files = spark.createDataFrame(
        [
            ("a", 5, 1, "Sales", "s", "ROWS", "d:\\s.mdf"),
            ("a", 6, 1, "sales", "s2", "ROWS", "d:\\s2.mdf"),
            ("a", 7, 1, None, "x", "ROWS", "d:\\x.mdf"),
            ("a", 5, 2, "Sales", "s_log", "LOG", "d:\\s.ldf"),
        ],
        DB_FILES,
    )
    names = sorted(r.database_name for r in C.database_inventory(files).collect())
    assert names == ["Sales", "mssqlsystemresource", "sales"]
