"""Runs that land in parts are stored as if they had landed at once."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetpulse.operators.retention import table_violations


def test_broken_rules_are_found_without_shuffling_the_table_for_each(spark):
    t = dt.datetime(2026, 5, 4, 10)
    table = spark.createDataFrame([("a", t, 1), ("a", t, 1), ("b", t, 1), (None, t, 2)], "server_id string, snapshot_time timestamp_ntz, k int")
    found = table_violations(table, ["server_id", "snapshot_time", "k"], table.where("server_id = 'a'"))
    assert sorted((r.server_id or "", r.violation) for r in found.collect()) == [
        ("", "missing value"), ("", "no header run"), ("a", "duplicate key"), ("a", "duplicate key"), ("b", "no header run")
    ]
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
