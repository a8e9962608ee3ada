"""Reference statements by query name, for checking the Spark plans against DuckDB."""

from __future__ import annotations

from fleetpulse.operators import reference_sql as S

_QUERIES = {
    "read_samples": S.READ_SAMPLES,
    "snapshot_header": S.SNAPSHOT_HEADER,
    "database_inventory": S.DATABASE_INVENTORY,
    "server_inventory": S.SERVER_INVENTORY,
    "memory_limits": S.MEMORY_LIMITS,
    "cpu_from_ring_buffer": S.CPU_FROM_RING_BUFFER,
    "cpu_counters": S.CPU_COUNTERS,
    "select_counters": S.SELECT_COUNTERS,
    "attach_base_counter": S.ATTACH_BASE_COUNTER,
    "process_memory_snapshot": S.PROCESS_MEMORY_SNAPSHOT,
    "clerk_node_totals": S.CLERK_NODE_TOTALS,
    "clerk_footprint": S.CLERK_FOOTPRINT,
    "clerk_share_buckets": S.CLERK_SHARE_BUCKETS,
    "file_stats_snapshot": S.FILE_STATS_SNAPSHOT,
    "file_logical_disk": S.FILE_LOGICAL_DISK,
    "wait_stats_snapshot": S.WAIT_STATS_SNAPSHOT,
    "long_or_blocking_sessions": S.LONG_OR_BLOCKING_SESSIONS,
    "bucket_snapshots": S.BUCKET_SNAPSHOTS,
    "snapshot_intervals": S.SNAPSHOT_INTERVALS,
    "memory_report": S.MEMORY_REPORT,
    "counter_endpoints": S.COUNTER_ENDPOINTS,
    "counter_delta": S.COUNTER_DELTA,
    "counter_gauge": S.COUNTER_GAUGE,
    "counter_rate": S.COUNTER_RATE,
    "counter_ratio": S.COUNTER_RATIO,
    "counter_delta_ratio": S.COUNTER_DELTA_RATIO,
    "counter_report": S.COUNTER_REPORT,
    "expired_snapshots": S.EXPIRED_SNAPSHOTS,
    "key_violations": S.KEY_VIOLATIONS,
    "categorise_waits": S.CATEGORISE_WAITS,
    "memory_rollup": S.MEMORY_ROLLUP,
    "counter_rollup": S.COUNTER_ROLLUP,
    "wait_rollup": S.WAIT_ROLLUP,
    "snapshot_buckets": S.SNAPSHOT_BUCKETS,
    "list_intervals": S.LIST_INTERVALS,
    "memory_series": S.MEMORY_SERIES,
    "counter_names": S.COUNTER_NAMES,
    "counter_series": S.COUNTER_SERIES,
    "counter_pair": S.COUNTER_PAIR,
    "stored_counter_rollup": S.COUNTER_ROLLUP,
    "clerk_trend": S.CLERK_TREND,
    "disk_latency": S.DISK_LATENCY,
    "wait_time_by_category": S.WAIT_TIME_BY_CATEGORY,
    "blocking_chains": S.BLOCKING_CHAINS,
}


def reference_sql() -> dict[str, str]:
    """DuckDB statement of each query that one can state exactly, by query name."""
    return dict(_QUERIES)
