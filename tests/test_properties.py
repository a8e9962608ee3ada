"""Interval and memory reports equal their brute-force definitions on generated runs.

Runs are drawn on a coarse grid so that many fall exactly on bucket starts and ends, the
boundary cases the landed tables never contain.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.operators import intervals as I
from fleetpulse.operators import reports as R
from fleetpulse.schemas import MEMORY_SAMPLES

BASE = dt.datetime(2026, 5, 4, 10, 0, 0)
AS_OF = "2026-05-04 12:00:00"
ORIGIN = dt.datetime(1900, 1, 1)

offsets = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.sampled_from([0, 0, 12, 59])),
    min_size=1,
    max_size=25,
)


def bucket(t: dt.datetime, width: int = 5) -> dt.datetime:
    minutes = int((t - ORIGIN).total_seconds() // 60)
    return ORIGIN + dt.timedelta(minutes=minutes - minutes % width)


def brute_intervals(runs):
    out = {}
    for server in {s for s, _ in runs}:
        times = sorted({t for s, t in runs if s == server})
        for start in {bucket(t) for t in times}:
            end = start + dt.timedelta(minutes=5)
            members = [t for t in times if start <= t < end]
            if members and any(start < t <= end for t in times):
                out[(server, start)] = (min(members), max(members))
    return out


def to_runs(draw):
    return [(s, BASE + dt.timedelta(minutes=m, seconds=sec)) for s, m, sec in draw]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offsets)
def test_intervals_equal_range_definition(spark, draw):
    runs = to_runs(draw)
    df = spark.createDataFrame(runs, "server_id string, snapshot_time timestamp_ntz")
    got = {
        (r.server_id, r.interval_start): (r.first_snapshot_time, r.last_snapshot_time)
        for r in I.snapshot_intervals(df, AS_OF).collect()
    }
    assert got == brute_intervals(runs)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offsets, st.lists(st.integers(0, 10_000_000), min_size=25, max_size=25))
def test_memory_report_equals_member_averages(spark, draw, values):
    runs = sorted(set(to_runs(draw)))
    rows = [
        (s, t, t, values[i], 0, values[i] // 3, 0, 0, 0, 0, values[i] * 7, 50 + i, None, False, False)
        for i, (s, t) in enumerate(runs)
    ]
    memory = spark.createDataFrame(rows, MEMORY_SAMPLES).drop("received_time")
    run_df = spark.createDataFrame(runs, "server_id string, snapshot_time timestamp_ntz")
    intervals = I.snapshot_intervals(run_df, AS_OF)
    got = {(r.server_id, r.report_time): (r.physical_memory_mb, r.locked_page_mb, r.page_faults, r.memory_utilisation)
           for r in R.memory_report(memory, intervals).collect()}
    expected = {}
    for (server, start), (first, last) in brute_intervals(runs).items():
        members = [row for row in rows if row[0] == server and first <= row[1] <= last]

        def avg(xs):
            total, n = sum(xs), len(xs)
            return int(total / n) if total >= 0 else -int(-total / n)

        expected[(server, start + dt.timedelta(minutes=5))] = (
            avg([m[3] // 1024 for m in members]),
            avg([m[5] // 1024 for m in members]),
            avg([m[10] for m in members]),
            avg([m[11] for m in members]),
        )
    assert got == expected
