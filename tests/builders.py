"""Small made-up telemetry for hand-computed tests."""

from __future__ import annotations

import datetime as dt

from fleetpulse import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def counters(spark, rows):
    """rows: (server, snapshot, object, counter, instance, value, type)."""
    return spark.createDataFrame(
        [(s, ts(t), ts(t), o, c, i, v, ty) for s, t, o, c, i, v, ty in rows], schemas.COUNTER_SAMPLES
    )


def rules(spark, rows):
    """rows: (object, instance, counter, base, collect)."""
    return spark.createDataFrame(rows, schemas.COUNTER_RULES)


def ring(spark, rows):
    """rows: (server, snapshot, type, timestamp, record)."""
    return spark.createDataFrame([(s, ts(t), ts(t), ty, stamp, rec) for s, t, ty, stamp, rec in rows], schemas.RING_SAMPLES)


def runs(spark, rows):
    return spark.createDataFrame([(s, ts(t)) for s, t in rows], "server_id string, snapshot_time timestamp_ntz")


def health(process, idle) -> str:
    return (
        '<Record id="1" type="RING_BUFFER_SCHEDULER_MONITOR"><SchedulerMonitorEvent><SystemHealth>'
        f"<ProcessUtilization>{process}</ProcessUtilization><SystemIdle>{idle}</SystemIdle>"
        "</SystemHealth></SchedulerMonitorEvent></Record>"
    )
