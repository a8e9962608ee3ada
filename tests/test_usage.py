"""Blocking, growth between samples and statement history on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from fleetpulse import schemas
from fleetpulse.operators.blocking import blocking_chains, chains
from fleetpulse.operators.growth import hourly_growth, wait_time_by_category
from fleetpulse.operators.rollups import clerk_trend
from tests.builders import ts


def test_chains_equal_a_walk_over_all_distances():
    draw = random.Random(2)
    for _ in range(200):
        n = draw.randint(2, 9)
        waits = list({(a, b) for a, b in ((draw.randrange(n), draw.randrange(n)) for _ in range(draw.randint(1, 12))) if a != b})
        far = {(a, b): 1 for a, b in waits}
        for k in range(n):
            for i in range(n):
                for j in range(n):
                    if (i, k) in far and (k, j) in far:
                        far[i, j] = min(far.get((i, j), 99), far[i, k] + far[k, j])
        expected = []
        for s in sorted({b for _, b in waits}):
            behind = [d for (a, b), d in far.items() if b == s and a != s]
            expected.append((s, len(behind), all(a != s for a, _ in waits), max(behind)))
        assert chains(waits) == expected


def test_blockers_without_requests_rings_and_repeated_rows(spark):
    schema = "server_id string, sample_time timestamp_ntz, session_id smallint, blocking_session_id smallint"
    t = ts("2026-05-04 10:00:40")
    rows = [(62, 61), (62, 61), (61, 60), (70, 71), (71, 70), (80, 80), (81, None), (82, 0), (62, 30)]
    requests = spark.createDataFrame([("a", t, s, b) for s, b in rows] + [("b", t, 61, 62)], schema)
    found = {(r[0], r[2]): tuple(r)[3:] for r in blocking_chains(requests).collect()}
    assert found == {
        ("a", 60): (2, True, 2), ("a", 61): (1, False, 1), ("a", 30): (1, True, 1), ("a", 70): (1, False, 1), ("a", 71): (1, False, 1),
        ("b", 62): (1, True, 1),
    }
    assert blocking_chains(requests.limit(0)).collect() == []


def test_growth_spans_midnight_restarts_and_late_rows(spark):
    draw = random.Random(4)
    start, rows = ts("2026-05-04 21:10:12"), []
    for series in "xyz":
        a = b = 0
        for minute in sorted(draw.sample(range(60 * 80), 60)):
            a, b = (0, 5) if draw.random() < 0.1 else (a + draw.randrange(9), b + draw.randrange(3))
            rows.append((series, start + dt.timedelta(minutes=minute), a, b))
    expected: dict = defaultdict(lambda: [0, 0])
    for series in "xyz":
        own = [r for r in rows if r[0] == series]
        for old, new in zip(own, own[1:]):
            hour = expected[series, new[1].replace(minute=0, second=0)]
            if new[2] >= old[2] and new[3] >= old[3]:
                hour[0] += new[2] - old[2]
                hour[1] += new[3] - old[3]
    shuffled = rows + rows[:7]
    draw.shuffle(shuffled)
    samples = spark.createDataFrame(shuffled, "series string, snapshot_time timestamp_ntz, a bigint, b bigint")
    found = {(r["series"], r["report_time"]): [r["a"], r["b"]] for r in hourly_growth(samples, ("series",), ("a", "b")).collect()}
    assert found == dict(expected)


def test_wait_shares_count_a_type_of_two_categories_once(spark):
    def sample(minute, kind, ms):
        t = ts(f"2026-05-04 10:{minute:02}:12")
        return ("s", t, t, kind, ms, ms, ms, 0)

    waits = [sample(0, k, 0) for k in "ABCD"] + [sample(1, "A", 60), sample(1, "B", 30), sample(1, "C", 10), sample(1, "D", 500)]
    categories = [("A", "%", "disk", False), ("A", "A%", "disk", False), ("B", "%", "disk", False), ("B", "B", "lock", None), ("C", None, None, None), ("D", "D", "idle", True), ("D", "%", "disk", False)]
    found = wait_time_by_category(
        spark.createDataFrame(waits, schemas.WAIT_SAMPLES),
        spark.createDataFrame(categories, "wait_type string, matched_pattern string, category_name string, ignore boolean"),
    )
    assert {r["category_name"]: (r["wait_time_ms"], r["share"]) for r in found.collect()} == {"disk": (90, 0.9), "lock": (30, 0.3), None: (10, 0.1)}


def test_a_clerk_without_a_row_counts_as_zero(spark):
    t = [ts(f"2026-05-04 10:0{m}:12") for m in range(3)]
    rows = [("s", t[0], "A", 900, None, 64), ("s", t[0], "other", 100, 5, 64), ("s", t[1], "other", 1000, 6, 64), ("s", t[2], "other", 1001, 7, 64)]
    history = spark.createDataFrame(rows, "server_id string, snapshot_time timestamp_ntz, clerk_name string, total_kb bigint, allocated_kb bigint, memory_available int")
    assert {tuple(r)[2:] for r in clerk_trend(history).collect()} == {("A", 300, 0, 1, 64), ("other", 700, 6, 3, 64)}
