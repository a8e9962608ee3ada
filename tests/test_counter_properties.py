"""Counter report equals a direct Python evaluation on generated histories.

Series miss runs at random, counters reset, and bases stay flat, shrink or are missing, so
every branch of the interval formulas is taken.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.operators import intervals as I
from fleetpulse.operators import reports as R
from fleetpulse.schemas import AVERAGE_NUMERATOR, BASE_COUNTER, BULK_COUNT, POINT_VALUE, RATIO_NUMERATOR
from tests.builders import rules

BASE = dt.datetime(2026, 5, 4, 10, 0, 12)
OBJ = "SQLServer:Test"
# (counter name, type, base counter name)
SERIES = [
    ("gauge", POINT_VALUE, None),
    ("rate", BULK_COUNT, None),
    ("ratio", RATIO_NUMERATOR, "ratio base"),
    ("avg", AVERAGE_NUMERATOR, "avg base"),
    ("ratio base", BASE_COUNTER, None),
    ("avg base", BASE_COUNTER, None),
]
HISTORY_SCHEMA = (
    "server_id string, snapshot_time timestamp_ntz, object_name string, counter_name string, "
    "instance_name string, cntr_value bigint, cntr_type bigint, base_cntr_value bigint"
)

history_draw = st.lists(
    st.tuples(st.integers(0, 14), st.sampled_from(range(len(SERIES))), st.integers(0, 50)),
    min_size=1,
    max_size=40,
)


def bucket(t):
    minutes = int((t - dt.datetime(1900, 1, 1)).total_seconds() // 60)
    return dt.datetime(1900, 1, 1) + dt.timedelta(minutes=minutes - minutes % 5)


def expected_report(rows):
    """rows: {(t, counter): (value, type, base_value)}; one server, one object, no instance."""
    times = sorted({t for t, _ in rows})
    out = {}
    for start in sorted({bucket(t) for t in times}):
        members = [t for t in times if start <= t < start + dt.timedelta(minutes=5)]
        first, last = min(members), max(members)
        seconds = int((last.replace(microsecond=0) - first.replace(microsecond=0)).total_seconds())
        for name, ctype, base_name in SERIES:
            if (last, name) not in rows or ctype == BASE_COUNTER:
                continue
            v1 = rows[(last, name)][0]
            v0, b0 = rows[(first, name)][0::2] if (first, name) in rows else (None, None)
            b1 = rows[(last, base_name)][0] if base_name and (last, base_name) in rows else None
            grows = v0 is not None and v1 > v0
            if ctype == POINT_VALUE:
                value = float(v1)
            elif ctype == BULK_COUNT:
                value = (v1 - v0) / seconds if grows and seconds > 0 else 0.0
            elif ctype == RATIO_NUMERATOR:
                value = 100.0 * v1 / b1 if b1 else 0.0
            else:
                if grows and seconds != 0 and b1 is not None and b0 is not None and b1 - b0 != 0:
                    q = abs(v1 - v0) // abs(b1 - b0) * (1 if (v1 - v0) * (b1 - b0) > 0 else -1)
                    value = q / seconds
                else:
                    value = 0.0
            out[(start + dt.timedelta(minutes=5), name)] = round(value, 9)
    return out


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history_draw)
def test_counter_report_matches_direct_evaluation(spark, draw):
    rows = {}
    for minute, index, value in draw:
        name, ctype, _ = SERIES[index]
        rows[(BASE + dt.timedelta(minutes=minute), name)] = [value, ctype, None]
    # Base values stored on each numerator row are those of its base series in the same run.
    for (t, name), row in rows.items():
        base_name = dict((n, b) for n, _, b in SERIES)[name]
        if base_name and (t, base_name) in rows:
            row[2] = rows[(t, base_name)][0]
    history = spark.createDataFrame(
        [("s", t, OBJ, name, "", v, ctype, b) for (t, name), (v, ctype, b) in rows.items()], HISTORY_SCHEMA
    )
    catalogue = rules(spark, [("Test", "", name, base, True) for name, _, base in SERIES])
    intervals = I.snapshot_intervals(history.select("server_id", "snapshot_time"), "2026-05-12 00:30:00")
    got = {
        (r.report_time, r.counter_name): round(r.cntr_value, 9)
        for r in R.counter_report(R.counter_endpoints(history, intervals, catalogue)).collect()
    }
    assert got == expected_report({k: tuple(v) for k, v in rows.items()})
