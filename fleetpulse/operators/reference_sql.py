"""DuckDB statements that state what the operators return, used to test them.

Each constant is one self-contained query over the landed tables registered as views under
their feed names. They are written the direct way (range joins, correlated lookups,
``row_number`` choices) rather than the way the Spark operators are planned, so agreement
between the two is evidence for both. Report times are evaluated at ``AS_OF``.
"""

from __future__ import annotations

AS_OF = "2026-05-12 00:30:00"
_ORIGIN = "TIMESTAMP '1900-01-01 00:00:00'"


def _bucket(expr: str, minutes: int) -> str:
    """Start of the ``minutes``-wide bucket of ``expr`` counted from 1900-01-01."""
    return f"({_ORIGIN} + to_minutes(CAST(date_diff('minute', {_ORIGIN}, {expr}) // {minutes} * {minutes} AS BIGINT)))"


RUNS_CTE = """
runs AS (
    SELECT server_id, snapshot_time FROM counter_samples
    UNION SELECT server_id, snapshot_time FROM wait_samples
    UNION SELECT server_id, snapshot_time FROM memory_samples
    UNION SELECT server_id, snapshot_time FROM clerk_samples
    UNION SELECT server_id, snapshot_time FROM ring_samples
    UNION SELECT server_id, snapshot_time FROM file_io_samples
)"""

INTERVALS_CTE = RUNS_CTE + f""",
buckets AS (
    SELECT server_id, {_bucket('snapshot_time', 5)} AS interval_start,
           min(snapshot_time) AS first_snapshot_time, max(snapshot_time) AS last_snapshot_time
    FROM runs GROUP BY ALL
),
intervals AS (
    SELECT b.server_id, b.interval_start, b.interval_start + INTERVAL 5 MINUTE AS interval_end,
           b.first_snapshot_time, b.last_snapshot_time,
           CAST(date_diff('hour', b.interval_start + INTERVAL 5 MINUTE, TIMESTAMP '{AS_OF}') AS INTEGER) AS snapshot_age_hours,
           CAST(5 AS SMALLINT) AS report_time_interval_minutes
    FROM buckets b
    WHERE EXISTS (
        SELECT 1 FROM runs r
        WHERE r.server_id = b.server_id AND r.snapshot_time > b.interval_start
          AND r.snapshot_time <= b.interval_start + INTERVAL 5 MINUTE)
)"""

READ_SAMPLES = "SELECT DISTINCT * FROM counter_samples"

SNAPSHOT_HEADER = f"""WITH {RUNS_CTE}
SELECT server_id, snapshot_time,
       lag(snapshot_time) OVER (PARTITION BY server_id ORDER BY snapshot_time) AS previous_snapshot_time
FROM runs"""

BUCKET_SNAPSHOTS = f"""WITH {RUNS_CTE}
SELECT server_id, snapshot_time, CAST(5 AS SMALLINT) AS report_time_interval_minutes,
       {_bucket('snapshot_time', 5)} AS interval_start
FROM runs"""

SNAPSHOT_INTERVALS = f"WITH {INTERVALS_CTE} SELECT * FROM intervals"

LIST_INTERVALS = f"WITH {INTERVALS_CTE} SELECT * FROM intervals ORDER BY server_id, interval_start"

SNAPSHOT_BUCKETS = f"""WITH {INTERVALS_CTE}
SELECT DISTINCT server_id, {_bucket('interval_start', 60)} AS report_time FROM intervals ORDER BY 1, 2"""

EXPIRED_SNAPSHOTS = f"""WITH {RUNS_CTE}
SELECT server_id, snapshot_time FROM runs
WHERE date_diff('day', CAST(snapshot_time AS DATE), CAST(TIMESTAMP '{AS_OF}' AS DATE)) > 7"""

PROCESS_MEMORY_SNAPSHOT = "SELECT DISTINCT * EXCLUDE (received_time) FROM memory_samples"

WAIT_STATS_SNAPSHOT = "SELECT DISTINCT * EXCLUDE (received_time) FROM wait_samples"

MEMORY_REPORT_CTE = INTERVALS_CTE + """,
memory AS (SELECT DISTINCT * EXCLUDE (received_time) FROM memory_samples),
memory_report AS (
    SELECT i.server_id, 'process memory' AS report_name, i.interval_end AS report_time,
           CAST(sum(m.physical_memory_in_use_kb // 1024) // count(m.physical_memory_in_use_kb) AS BIGINT) AS physical_memory_mb,
           CAST(sum(m.locked_page_allocations_kb // 1024) // count(m.locked_page_allocations_kb) AS BIGINT) AS locked_page_mb,
           CAST(sum(m.page_fault_count) // count(m.page_fault_count) AS BIGINT) AS page_faults,
           CAST(sum(m.memory_utilization_percentage) // count(m.memory_utilization_percentage) AS INTEGER) AS memory_utilisation,
           CAST(5 AS SMALLINT) AS report_time_interval_minutes
    FROM intervals i JOIN memory m
      ON m.server_id = i.server_id AND m.snapshot_time BETWEEN i.first_snapshot_time AND i.last_snapshot_time
    GROUP BY i.server_id, i.interval_end
)"""

MEMORY_REPORT = f"WITH {MEMORY_REPORT_CTE} SELECT * FROM memory_report"

MEMORY_ROLLUP_CTE = MEMORY_REPORT_CTE + f""",
memory_rollup AS (
    SELECT server_id, report_name, {_bucket('report_time', 60)} AS report_time,
           CAST(sum(physical_memory_mb) // count(physical_memory_mb) AS BIGINT) AS physical_memory_mb,
           CAST(sum(locked_page_mb) // count(locked_page_mb) AS BIGINT) AS locked_page_mb,
           CAST(sum(page_faults) // count(page_faults) AS BIGINT) AS page_faults,
           CAST(sum(memory_utilisation) // count(memory_utilisation) AS INTEGER) AS memory_utilisation,
           CAST(sum(report_time_interval_minutes) // count(report_time_interval_minutes) AS INTEGER) AS report_time_interval_minutes
    FROM memory_report GROUP BY ALL
)"""

MEMORY_ROLLUP = f"WITH {MEMORY_ROLLUP_CTE} SELECT * FROM memory_rollup ORDER BY server_id, report_time"

MEMORY_SERIES = f"""WITH {MEMORY_ROLLUP_CTE}
SELECT server_id, report_time, 'memory_utilisation' AS metric, CAST(memory_utilisation AS BIGINT) AS value
FROM memory_rollup"""

DATABASE_INVENTORY = """
SELECT DISTINCT server_id, database_name FROM db_files WHERE database_name IS NOT NULL
UNION SELECT DISTINCT server_id, 'mssqlsystemresource' FROM db_files"""

SERVER_INVENTORY = """
SELECT server_id, physical_name, servername, service_name, local_net_address, local_tcp_port,
       CAST(left(product_version, strpos(product_version, '.') + 1) AS DECIMAL(10,2)) AS version_major,
       CAST(string_split(product_version, '.')[-2] AS DECIMAL(10,2)) AS version_minor
FROM server_properties"""

MEMORY_LIMITS = """
SELECT server_id, TRY_CAST(trim(max_server_memory_mb) AS INTEGER) AS memory_available,
       CAST(CASE WHEN CAST(split_part(product_version, '.', 1) AS INTEGER) < 11
                 THEN physical_memory_in_bytes // 1048576 ELSE physical_memory_kb // 1024 END AS INTEGER) AS os_memory_mb
FROM server_properties"""

_LOGICAL_DISK = """
CASE
    WHEN starts_with(ltrim(physical_name), '\\\\') THEN
        CASE WHEN strpos(substr(ltrim(physical_name), 3), '\\') > 0
                  AND strpos(substr(ltrim(physical_name), 3 + strpos(substr(ltrim(physical_name), 3), '\\')), '\\') > 0
             THEN left(ltrim(physical_name),
                       2 + strpos(substr(ltrim(physical_name), 3), '\\')
                         + strpos(substr(ltrim(physical_name), 3 + strpos(substr(ltrim(physical_name), 3), '\\')), '\\') - 1)
             ELSE ltrim(physical_name) END
    WHEN strpos(substr(ltrim(physical_name), 3), '\\') > 0 THEN
        upper(left(ltrim(physical_name), 2 + strpos(substr(ltrim(physical_name), 3), '\\') - 1))
    ELSE physical_name
END"""

FILE_LOGICAL_DISK = f"""
SELECT server_id, database_id, file_id, physical_name, left({_LOGICAL_DISK}, 255) AS logical_disk FROM db_files"""

FILE_STATS_SNAPSHOT = f"""
WITH io AS (SELECT DISTINCT * EXCLUDE (received_time) FROM file_io_samples),
files AS (SELECT DISTINCT server_id, database_id, file_id, database_name, name, type_desc,
                 left({_LOGICAL_DISK}, 255) AS logical_disk
          FROM db_files WHERE database_name IS NOT NULL)
SELECT io.server_id, io.snapshot_time, f.database_name, f.name AS logical_file_name, f.type_desc, f.logical_disk,
       io.num_of_reads, io.num_of_bytes_read, io.io_stall_read_ms, io.num_of_writes, io.num_of_bytes_written,
       io.io_stall_write_ms, io.size_on_disk_bytes
FROM io JOIN files f USING (server_id, database_id, file_id)"""

CLERK_CTE = """
clerks AS (SELECT DISTINCT * EXCLUDE (received_time) FROM clerk_samples),
versions AS (SELECT server_id, CAST(split_part(product_version, '.', 1) AS INTEGER) AS major FROM server_properties),
node_totals AS (
    SELECT c.server_id, c.snapshot_time, c.type, c.memory_node_id,
           CASE WHEN any_value(v.major) < 11 THEN sum(c.single_pages_kb) ELSE sum(c.pages_kb) END AS single_pages_kb,
           CAST(0 AS BIGINT) AS multi_pages_kb,
           sum(c.virtual_memory_reserved_kb) AS virtual_memory_reserved_kb,
           sum(c.virtual_memory_committed_kb) AS virtual_memory_committed_kb,
           sum(c.awe_allocated_kb) AS awe_allocated_kb,
           sum(c.shared_memory_reserved_kb) AS shared_memory_reserved_kb,
           sum(c.shared_memory_committed_kb) AS shared_memory_committed_kb
    FROM clerks c LEFT JOIN versions v USING (server_id)
    GROUP BY c.server_id, c.snapshot_time, c.type, c.memory_node_id
),
footprint AS (
    SELECT *, CAST(single_pages_kb + multi_pages_kb + shared_memory_committed_kb
                   + CASE WHEN type = 'MEMORYCLERK_SQLBUFFERPOOL' THEN 0 ELSE virtual_memory_committed_kb END AS BIGINT) AS total_kb
    FROM node_totals
)"""

CLERK_NODE_TOTALS = f"""WITH {CLERK_CTE}
SELECT server_id, snapshot_time, type, memory_node_id,
       CAST(single_pages_kb AS BIGINT) AS single_pages_kb, multi_pages_kb,
       CAST(virtual_memory_reserved_kb AS BIGINT) AS virtual_memory_reserved_kb,
       CAST(virtual_memory_committed_kb AS BIGINT) AS virtual_memory_committed_kb,
       CAST(awe_allocated_kb AS BIGINT) AS awe_allocated_kb,
       CAST(shared_memory_reserved_kb AS BIGINT) AS shared_memory_reserved_kb,
       CAST(shared_memory_committed_kb AS BIGINT) AS shared_memory_committed_kb
FROM node_totals"""

CLERK_FOOTPRINT = f"WITH {CLERK_CTE} SELECT server_id, snapshot_time, type, memory_node_id, total_kb FROM footprint"

CLERK_SHARE_BUCKETS = f"""WITH {CLERK_CTE},
totals AS (SELECT server_id, snapshot_time, sum(total_kb) AS t FROM footprint GROUP BY ALL),
named AS (
    SELECT f.*, tt.t,
           CASE WHEN tt.t > 0 AND f.total_kb IS NOT NULL AND f.total_kb / tt.t > 0.05 THEN f.type ELSE 'other' END AS clerk_name
    FROM footprint f JOIN totals tt USING (server_id, snapshot_time)
)
SELECT n.server_id, n.snapshot_time, n.clerk_name,
       CAST(sum(n.total_kb) AS BIGINT) AS total_kb,
       CAST(sum(n.single_pages_kb + n.multi_pages_kb) AS BIGINT) AS allocated_kb,
       CAST(max(n.t) * count(*) AS BIGINT) AS total_kb_all_clerks,
       CAST(max(n.t) AS BIGINT) AS snapshot_total_kb,
       any_value(TRY_CAST(trim(p.max_server_memory_mb) AS INTEGER)) AS memory_available
FROM named n LEFT JOIN server_properties p USING (server_id)
GROUP BY n.server_id, n.snapshot_time, n.clerk_name"""

CATEGORISE_CTE = """
types AS (SELECT DISTINCT wait_type FROM wait_samples),
categorised AS (
    SELECT t.wait_type, p.wait_type AS matched_pattern,
           CASE WHEN upper(t.wait_type) LIKE 'PREEMPTIVE%' THEN 'PREEMPTIVE' ELSE p.category_name END AS category_name,
           p.ignore
    FROM types t LEFT JOIN wait_patterns p ON t.wait_type ILIKE p.wait_type
)"""

CATEGORISE_WAITS = f"WITH {CATEGORISE_CTE} SELECT * FROM categorised"

WAIT_ROLLUP = f"""WITH {CATEGORISE_CTE},
waits AS (SELECT DISTINCT * EXCLUDE (received_time) FROM wait_samples)
SELECT w.server_id, w.wait_type, c.category_name, c.ignore, {_bucket('w.snapshot_time', 60)} AS report_time,
       CAST(sum(w.waiting_tasks_count) // count(w.waiting_tasks_count) AS BIGINT) AS waiting_tasks_count,
       CAST(sum(w.wait_time_ms) // count(w.wait_time_ms) AS BIGINT) AS wait_time_ms,
       CAST(sum(w.max_wait_time_ms) // count(w.max_wait_time_ms) AS BIGINT) AS max_wait_time_ms,
       CAST(sum(w.signal_wait_time_ms) // count(w.signal_wait_time_ms) AS BIGINT) AS signal_wait_time_ms
FROM waits w JOIN categorised c USING (wait_type)
GROUP BY ALL ORDER BY server_id, report_time"""

CPU_CTE = """
ring AS (SELECT DISTINCT * EXCLUDE (received_time) FROM ring_samples),
newest AS (
    SELECT server_id, snapshot_time, arg_max(record, timestamp) AS record
    FROM ring
    WHERE ring_buffer_type = 'RING_BUFFER_SCHEDULER_MONITOR' AND contains(record, '<SystemHealth>')
    GROUP BY ALL
),
cpu AS (
    SELECT server_id, snapshot_time,
           CASE WHEN ends_with(rtrim(record), '</Record>') THEN TRY_CAST(trim(regexp_extract(record,
                '<SchedulerMonitorEvent>.*<SystemHealth>.*<ProcessUtilization>([^<]*)</ProcessUtilization>', 1)) AS INTEGER) END
               AS process_utilization,
           CASE WHEN ends_with(rtrim(record), '</Record>') THEN TRY_CAST(trim(regexp_extract(record,
                '<SchedulerMonitorEvent>.*<SystemHealth>.*<SystemIdle>([^<]*)</SystemIdle>', 1)) AS INTEGER) END
               AS system_idle
    FROM newest
),
cpu_rows AS (
    SELECT server_id, snapshot_time, 'win32_perfformatteddata_perfos_processor' AS object_name,
           'Processor Time %' AS counter_name, 'sql' AS instance_name,
           CAST(process_utilization AS BIGINT) AS cntr_value, CAST(65792 AS BIGINT) AS cntr_type
    FROM cpu WHERE process_utilization IS NOT NULL
    UNION ALL
    SELECT server_id, snapshot_time, 'win32_perfformatteddata_perfos_processor', 'Idle Time %', '_total',
           CAST(system_idle AS BIGINT), CAST(65792 AS BIGINT)
    FROM cpu WHERE system_idle IS NOT NULL
    UNION ALL
    SELECT server_id, snapshot_time, 'win32_perfformatteddata_perfos_processor', 'Processor Time %', 'system',
           CAST(100 - system_idle - process_utilization AS BIGINT), CAST(65792 AS BIGINT)
    FROM cpu WHERE system_idle IS NOT NULL AND process_utilization IS NOT NULL
)"""

CPU_FROM_RING_BUFFER = f"WITH {CPU_CTE} SELECT * FROM cpu"
CPU_COUNTERS = f"WITH {CPU_CTE} SELECT * FROM cpu_rows"


def _rule_match(row: str, rule: str) -> str:
    return f"""
    lower(rtrim({row}.counter_name)) = lower(rtrim({rule}.counter_name))
    AND ends_with(lower(rtrim({row}.object_name)), lower(rtrim({rule}.object_name)))
    AND (lower(rtrim({rule}.instance_name)) = lower(rtrim({row}.instance_name))
         OR (lower(rtrim({rule}.instance_name)) = '<* !_total>' AND lower(rtrim({row}.instance_name)) <> '_total'))"""


_RULE_ORDER = "lower(rtrim(u.instance_name)) = '<* !_total>', lower(rtrim(u.object_name)), lower(rtrim(u.instance_name)), u.object_name, u.base_counter_name"

HISTORY_CTE = CPU_CTE + f""",
raw AS (SELECT DISTINCT server_id, snapshot_time, object_name, counter_name, instance_name, cntr_value, cntr_type FROM counter_samples),
candidates AS (SELECT * FROM raw UNION ALL SELECT * FROM cpu_rows),
matched AS (
    SELECT r.*, u.base_counter_name,
           row_number() OVER (PARTITION BY r.server_id, r.snapshot_time, r.object_name, r.counter_name, r.instance_name
                              ORDER BY {_RULE_ORDER}) AS choice
    FROM candidates r JOIN counter_rules u ON u.collect AND {_rule_match('r', 'u')}
),
selected AS (SELECT * EXCLUDE (choice) FROM matched WHERE choice = 1),
history AS (
    SELECT s.server_id, s.snapshot_time, s.object_name, s.counter_name, s.instance_name, s.cntr_value, s.cntr_type,
           (SELECT max(b.cntr_value) FROM raw b
             WHERE b.server_id = s.server_id AND b.snapshot_time = s.snapshot_time AND b.cntr_type = 1073939712
               AND b.object_name = s.object_name AND b.instance_name = s.instance_name
               AND lower(rtrim(b.counter_name)) = lower(rtrim(s.base_counter_name))) AS base_cntr_value
    FROM selected s
)"""

SELECT_COUNTERS = f"WITH {HISTORY_CTE} SELECT * FROM selected"
ATTACH_BASE_COUNTER = f"WITH {HISTORY_CTE} SELECT * FROM history"

ENDPOINTS_CTE = INTERVALS_CTE + "," + HISTORY_CTE + f""",
last_rows AS (
    SELECT i.server_id, i.interval_start, i.interval_end, i.first_snapshot_time, i.last_snapshot_time, h.*
        EXCLUDE (server_id)
    FROM intervals i JOIN history h ON h.server_id = i.server_id AND h.snapshot_time = i.last_snapshot_time
),
ruled AS (
    SELECT l.*, u.object_name AS rule_object_name, u.base_counter_name,
           row_number() OVER (PARTITION BY l.server_id, l.interval_start, l.object_name, l.counter_name, l.instance_name
                              ORDER BY {_RULE_ORDER}) AS choice
    FROM last_rows l JOIN counter_rules u ON {_rule_match('l', 'u')}
),
endpoints AS (
    SELECT r.server_id, r.interval_start, r.interval_end, r.object_name, r.counter_name, r.instance_name, r.cntr_type,
           r.rule_object_name, r.cntr_value AS v1,
           f.cntr_value AS v0, f.base_cntr_value AS b0,
           (SELECT max(b.cntr_value) FROM history b
             WHERE r.base_counter_name IS NOT NULL AND b.server_id = r.server_id
               AND b.snapshot_time = r.last_snapshot_time AND b.cntr_type = 1073939712
               AND rtrim(b.object_name) = rtrim(r.object_name) AND rtrim(b.instance_name) = rtrim(r.instance_name)
               AND lower(rtrim(b.counter_name)) = lower(rtrim(r.base_counter_name))) AS b1,
           date_diff('second', r.first_snapshot_time, r.last_snapshot_time) AS dt
    FROM ruled r
    LEFT JOIN history f
      ON f.server_id = r.server_id AND f.snapshot_time = r.first_snapshot_time
     AND rtrim(f.object_name) = rtrim(r.object_name) AND rtrim(f.counter_name) = rtrim(r.counter_name)
     AND rtrim(f.instance_name) = rtrim(r.instance_name)
    WHERE r.choice = 1
),
valued AS (
    SELECT *,
        CASE
          WHEN lower(rtrim(rule_object_name)) = 'batch resp statistics'
               THEN CASE WHEN v0 IS NOT NULL AND v1 > v0 THEN CAST(v1 - v0 AS DOUBLE) ELSE 0 END
          WHEN cntr_type = 65792 THEN CAST(coalesce(v1, 0) AS DOUBLE)
          WHEN cntr_type = 272696576
               THEN CASE WHEN v0 IS NOT NULL AND v1 > v0 AND dt > 0 THEN (v1 - v0) / dt ELSE 0 END
          WHEN cntr_type = 537003264 THEN coalesce(CASE WHEN b1 <> 0 THEN 100.0 * v1 / b1 END, 0)
          WHEN cntr_type = 1073874176
               THEN CASE WHEN v0 IS NOT NULL AND v1 > v0
                         THEN coalesce(CASE WHEN dt <> 0 AND b1 - b0 <> 0
                                            THEN CAST(trunc((v1 - v0) / (b1 - b0)) AS BIGINT) / dt END, 0)
                         ELSE 0 END
        END AS cntr_value
    FROM endpoints
),
counter_report AS (
    SELECT DISTINCT server_id, interval_end AS report_time, trim(object_name) AS object_name,
           trim(coalesce(instance_name, '')) AS instance_name, trim(counter_name) AS counter_name,
           CAST(cntr_value AS DOUBLE) AS cntr_value, 'Performance Counters' AS report_name,
           CAST(5 AS SMALLINT) AS report_time_interval_minutes
    FROM valued
    WHERE lower(rtrim(rule_object_name)) = 'batch resp statistics'
       OR cntr_type IN (65792, 272696576, 537003264, 1073874176)
),
counter_rollup AS (
    SELECT server_id, report_name, {_bucket('report_time', 60)} AS report_time, object_name, instance_name, counter_name,
           avg(cntr_value) AS cntr_value,
           CAST(sum(report_time_interval_minutes) // count(report_time_interval_minutes) AS INTEGER) AS report_time_interval_minutes
    FROM counter_report GROUP BY ALL
)"""

COUNTER_ENDPOINTS = f"WITH {ENDPOINTS_CTE} SELECT * FROM endpoints"


def _formula(condition: str) -> str:
    return f"""WITH {ENDPOINTS_CTE}
SELECT server_id, interval_end AS report_time, trim(object_name) AS object_name,
       trim(coalesce(instance_name, '')) AS instance_name, trim(counter_name) AS counter_name,
       CAST(cntr_value AS DOUBLE) AS cntr_value
FROM valued WHERE {condition}"""


_NOT_BATCH = "lower(rtrim(rule_object_name)) <> 'batch resp statistics'"
COUNTER_DELTA = _formula("lower(rtrim(rule_object_name)) = 'batch resp statistics'")
COUNTER_GAUGE = _formula(f"{_NOT_BATCH} AND cntr_type = 65792")
COUNTER_RATE = _formula(f"{_NOT_BATCH} AND cntr_type = 272696576")
COUNTER_RATIO = _formula(f"{_NOT_BATCH} AND cntr_type = 537003264")
COUNTER_DELTA_RATIO = _formula(f"{_NOT_BATCH} AND cntr_type = 1073874176")

COUNTER_REPORT = f"WITH {ENDPOINTS_CTE} SELECT * FROM counter_report"
COUNTER_ROLLUP = f"WITH {ENDPOINTS_CTE} SELECT * FROM counter_rollup ORDER BY server_id, report_time"
COUNTER_NAMES = f"WITH {ENDPOINTS_CTE} SELECT DISTINCT counter_name FROM counter_rollup ORDER BY counter_name COLLATE C"
COUNTER_SERIES = f"""WITH {ENDPOINTS_CTE}
SELECT server_id, report_time, object_name, instance_name, counter_name, cntr_value
FROM counter_rollup WHERE counter_name = 'Active Temp Tables'"""
COUNTER_PAIR = f"""WITH {ENDPOINTS_CTE}
SELECT server_id, report_time, object_name, instance_name, counter_name, cntr_value, 'primary' AS axis
FROM counter_rollup WHERE counter_name = 'Batch Requests/sec'
UNION ALL
SELECT server_id, report_time, object_name, instance_name, counter_name, cntr_value, 'secondary' AS axis
FROM counter_rollup WHERE counter_name = 'User Connections'"""

KEY_VIOLATIONS = """
SELECT 'counter_samples' AS table_name, server_id, snapshot_time AS event_time,
       concat_ws('|', lower(rtrim(object_name)), lower(rtrim(counter_name)), lower(rtrim(instance_name))) AS item,
       count(*) AS n_rows
FROM counter_samples
GROUP BY server_id, snapshot_time, lower(rtrim(object_name)), lower(rtrim(counter_name)), lower(rtrim(instance_name))
HAVING count(*) > 1
UNION ALL
SELECT 'request_samples', server_id, sample_time, CAST(session_id AS VARCHAR), count(*)
FROM request_samples GROUP BY ALL HAVING count(*) > 1"""

LONG_OR_BLOCKING_SESSIONS = """
WITH r AS (SELECT DISTINCT * FROM request_samples WHERE session_id > 50),
blocked AS (
    SELECT server_id, sample_time, blocking_session_id AS session_id, CAST(count(*) AS INTEGER) AS n
    FROM r WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0 GROUP BY ALL
)
SELECT r.server_id, r.sample_time, r.session_id, r.start_time, r.status, r.blocking_session_id,
       coalesce(b.n, 0) AS blocked_session_count
FROM r LEFT JOIN blocked b USING (server_id, sample_time, session_id)
WHERE r.start_time < r.sample_time - INTERVAL 60 SECOND
   OR (r.blocking_session_id IS NOT NULL AND r.blocking_session_id <> 0)
   OR coalesce(b.n, 0) > 0"""


CLERK_TREND = f"""WITH history AS ({CLERK_SHARE_BUCKETS}),
hours AS (SELECT *, date_trunc('hour', snapshot_time) AS report_time FROM history),
runs AS (SELECT server_id, report_time, count(DISTINCT snapshot_time) AS n FROM hours GROUP BY ALL)
SELECT server_id, report_time, clerk_name,
       CAST(coalesce(sum(total_kb), 0) // n AS BIGINT) AS total_kb,
       CAST(coalesce(sum(allocated_kb), 0) // n AS BIGINT) AS allocated_kb,
       count(*) AS runs_named, memory_available
FROM hours JOIN runs USING (server_id, report_time)
GROUP BY server_id, report_time, clerk_name, memory_available, n"""


def _steps(table: str, series: str, measures: list[str]) -> str:
    """Hourly growth of each series between a sample and the one before it."""
    window = f"(PARTITION BY {series} ORDER BY snapshot_time)"
    before = ", ".join(f"lag({m}) OVER {window} AS old_{m}" for m in measures)
    fell = " OR ".join(f"{m} < old_{m}" for m in measures)
    sums = ", ".join(f"sum(CASE WHEN {fell} THEN 0 ELSE {m} - old_{m} END) AS {m}" for m in measures)
    return f"""
rows AS (SELECT DISTINCT * EXCLUDE (received_time) FROM {table}),
ordered AS (SELECT *, {before}, lag(snapshot_time) OVER {window} AS earlier FROM rows),
steps AS (SELECT {series}, date_trunc('hour', snapshot_time) AS report_time, {sums}
          FROM ordered WHERE earlier IS NOT NULL GROUP BY ALL)"""


_IO = ["num_of_reads", "num_of_writes", "num_of_bytes_read", "num_of_bytes_written", "io_stall_read_ms", "io_stall_write_ms"]
DISK_LATENCY = f"""WITH disks AS ({FILE_LOGICAL_DISK}),{_steps("file_io_samples", "server_id, database_id, file_id", _IO)}
SELECT s.server_id, s.report_time, d.logical_disk, f.type_desc,
       CAST(sum(num_of_reads) AS BIGINT) AS reads, CAST(sum(num_of_writes) AS BIGINT) AS writes,
       CAST(sum(num_of_bytes_read) AS BIGINT) AS bytes_read, CAST(sum(num_of_bytes_written) AS BIGINT) AS bytes_written,
       CASE WHEN sum(num_of_reads) <> 0 THEN sum(io_stall_read_ms) / sum(num_of_reads) END AS read_ms,
       CASE WHEN sum(num_of_writes) <> 0 THEN sum(io_stall_write_ms) / sum(num_of_writes) END AS write_ms
FROM steps s JOIN disks d USING (server_id, database_id, file_id) JOIN db_files f USING (server_id, database_id, file_id)
GROUP BY ALL"""

_WAITS = ["waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms"]
WAIT_TIME_BY_CATEGORY = f"""WITH {CATEGORISE_CTE},{_steps("wait_samples", "server_id, wait_type", _WAITS)},
counted AS (SELECT * FROM steps WHERE wait_type NOT IN (SELECT wait_type FROM categorised WHERE ignore)),
totals AS (SELECT server_id, report_time, sum(wait_time_ms) AS total FROM counted GROUP BY ALL),
named AS (SELECT DISTINCT wait_type, category_name FROM categorised)
SELECT server_id, report_time, category_name,
       CAST(sum(waiting_tasks_count) AS BIGINT) AS waiting_tasks_count, CAST(sum(wait_time_ms) AS BIGINT) AS wait_time_ms,
       CAST(sum(signal_wait_time_ms) AS BIGINT) AS signal_wait_time_ms,
       CASE WHEN total <> 0 THEN sum(wait_time_ms) / total END AS share
FROM counted JOIN totals USING (server_id, report_time) JOIN named USING (wait_type)
GROUP BY server_id, report_time, category_name, total"""

BLOCKING_CHAINS = """WITH RECURSIVE waits AS (
    SELECT DISTINCT server_id, sample_time, session_id AS waiting, blocking_session_id AS blocker
    FROM request_samples WHERE blocking_session_id <> 0 AND blocking_session_id <> session_id
),
sizes AS (SELECT server_id, sample_time, count(*) AS n FROM waits GROUP BY ALL),
behind AS (
    SELECT server_id, sample_time, blocker AS session_id, waiting, 1 AS distance FROM waits
    UNION
    SELECT b.server_id, b.sample_time, b.session_id, w.waiting, b.distance + 1
    FROM behind b JOIN waits w ON w.server_id = b.server_id AND w.sample_time = b.sample_time AND w.blocker = b.waiting
    JOIN sizes s ON s.server_id = b.server_id AND s.sample_time = b.sample_time
    WHERE b.distance < s.n
),
nearest AS (
    SELECT server_id, sample_time, session_id, waiting, min(distance) AS distance
    FROM behind WHERE waiting <> session_id GROUP BY ALL
)
SELECT server_id, sample_time, session_id, CAST(count(*) AS INTEGER) AS blocked_session_count,
       (server_id, sample_time, session_id) NOT IN (SELECT (server_id, sample_time, waiting) FROM waits) AS is_leader,
       CAST(max(distance) AS INTEGER) AS chain_length
FROM nearest GROUP BY server_id, sample_time, session_id"""
