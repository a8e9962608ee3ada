"""Time arithmetic on server-local ``TIMESTAMP_NTZ`` values.

Report buckets count whole minutes from 1900-01-01 00:00:00, and elapsed time is measured in
unit boundaries crossed (both ends truncated to the unit first). Both are expressed with
``timestampdiff``/``timestampadd``, which work on zone-less timestamps and stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Origin of report buckets: day zero of SQL Server's datetime type.
BUCKET_ORIGIN = _dt.datetime(1900, 1, 1)


def _ntz_literal(value: _dt.datetime) -> Column:
    # From text, so no session time zone is involved.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _origin() -> Column:
    return _ntz_literal(BUCKET_ORIGIN)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def units_since_origin(ts: Column | str, unit: str) -> Column:
    """Whole ``unit``s (HOUR, MINUTE, SECOND) from the bucket origin to ``ts``, by wall clock.

    Built from the date and the clock fields, so no session time zone or daylight-saving
    shift enters the count; earlier times give negative (floored) counts.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit(BUCKET_ORIGIN.date().isoformat()).cast("date")).cast("bigint")
    hours = days * 24 + F.hour(t)
    if unit == "HOUR":
        return hours
    minutes = hours * 60 + F.minute(t)
    if unit == "MINUTE":
        return minutes
    if unit == "SECOND":
        return minutes * 60 + F.second(t)
    raise ValueError(f"unsupported unit {unit!r}")


def bucket_start(ts: Column | str, minutes: int | Column) -> Column:
    """Start of the ``minutes``-wide report bucket holding ``ts``, counted from 1900-01-01.

    Seconds are dropped first, so 2024-01-01 00:30:59 with width 11 falls in 00:25:00.
    """
    width = F.lit(minutes) if isinstance(minutes, int) else minutes
    m = units_since_origin(ts, "MINUTE")
    return F.timestamp_add("MINUTE", m - F.pmod(m, width), _origin())


def boundaries_between(start: Column | str, end: Column | str, unit: str) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end`` (negative if end is earlier).

    12:55 to 13:00 is one hour; 12:00:12.9 to 12:04:12.1 is 240 seconds.
    """
    return units_since_origin(end, unit) - units_since_origin(start, unit)


def ntz(value: str | _dt.datetime) -> Column:
    """A literal zone-less timestamp."""
    return _ntz_literal(as_datetime(value))


def as_datetime(value: str | _dt.datetime) -> _dt.datetime:
    return _dt.datetime.fromisoformat(value) if isinstance(value, str) else value
