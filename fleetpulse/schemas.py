"""Explicit schemas of the landed telemetry feeds, catalogues and stored history tables.

Every feed is read with one of these schemas; nothing is inferred. Times are server-local
wall-clock times without a zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "smallint": ShortType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
    "date": DateType(),
}


def columns(spec: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` using the simple types above.

    Built without a Spark session, so schemas can be module constants.
    """
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


_SAMPLE_KEYS = "server_id string, snapshot_time timestamp_ntz, received_time timestamp_ntz"

COUNTER_SAMPLES = columns(
    f"{_SAMPLE_KEYS}, object_name string, counter_name string, instance_name string, "
    "cntr_value bigint, cntr_type bigint"
)

WAIT_SAMPLES = columns(
    f"{_SAMPLE_KEYS}, wait_type string, waiting_tasks_count bigint, wait_time_ms bigint, "
    "max_wait_time_ms bigint, signal_wait_time_ms bigint"
)

MEMORY_SAMPLES = columns(
    f"{_SAMPLE_KEYS}, physical_memory_in_use_kb bigint, large_page_allocations_kb bigint, "
    "locked_page_allocations_kb bigint, total_virtual_address_space_kb bigint, "
    "virtual_address_space_reserved_kb bigint, virtual_address_space_committed_kb bigint, "
    "virtual_address_space_available_kb bigint, page_fault_count bigint, "
    "memory_utilization_percentage int, available_commit_limit_kb bigint, "
    "process_physical_memory_low boolean, process_virtual_memory_low boolean"
)

CLERK_SAMPLES = columns(
    f"{_SAMPLE_KEYS}, type string, memory_node_id smallint, memory_clerk_address string, "
    "pages_kb bigint, single_pages_kb bigint, virtual_memory_reserved_kb bigint, "
    "virtual_memory_committed_kb bigint, awe_allocated_kb bigint, shared_memory_reserved_kb bigint, "
    "shared_memory_committed_kb bigint"
)

RING_SAMPLES = columns(
    f"{_SAMPLE_KEYS}, ring_buffer_type string, timestamp bigint, record string"
)

FILE_IO_SAMPLES = columns(
    f"{_SAMPLE_KEYS}, database_id int, file_id int, num_of_reads bigint, num_of_bytes_read bigint, "
    "io_stall_read_ms bigint, num_of_writes bigint, num_of_bytes_written bigint, "
    "io_stall_write_ms bigint, size_on_disk_bytes bigint"
)

DB_FILES = columns(
    "server_id string, database_id int, file_id int, database_name string, name string, "
    "type_desc string, physical_name string"
)

SERVER_PROPERTIES = columns(
    "server_id string, physical_name string, servername string, service_name string, "
    "product_version string, collector_session_id smallint, local_net_address string, "
    "local_tcp_port string, physical_memory_in_bytes bigint, physical_memory_kb bigint, "
    "max_server_memory_mb string"
)

SESSION_SAMPLES = columns(
    "server_id string, sample_time timestamp_ntz, session_id smallint, login_name string, "
    "host_name string, program_name string, connection_id string, local_net_address string, "
    "local_tcp_port string"
)

REQUEST_SAMPLES = columns(
    "server_id string, sample_time timestamp_ntz, session_id smallint, connection_id string, "
    "database_id int, sql_handle string, statement_start_offset int, statement_end_offset int, "
    "status string, start_time timestamp_ntz, wait_type string, blocking_session_id smallint, "
    "sql_text string"
)

COUNTER_RULES = columns(
    "object_name string, instance_name string, counter_name string, base_counter_name string, "
    "collect boolean"
)

WAIT_PATTERNS = columns("category_name string, wait_type string, ignore boolean")

# Landed feeds and catalogues by table name.
FEEDS: dict[str, StructType] = {
    "counter_samples": COUNTER_SAMPLES,
    "wait_samples": WAIT_SAMPLES,
    "memory_samples": MEMORY_SAMPLES,
    "clerk_samples": CLERK_SAMPLES,
    "ring_samples": RING_SAMPLES,
    "file_io_samples": FILE_IO_SAMPLES,
    "db_files": DB_FILES,
    "server_properties": SERVER_PROPERTIES,
    "session_samples": SESSION_SAMPLES,
    "request_samples": REQUEST_SAMPLES,
    "counter_rules": COUNTER_RULES,
    "wait_patterns": WAIT_PATTERNS,
}

# The six feeds the collector lands once per run; each row carries the run's snapshot_time.
RUN_FEEDS = (
    "counter_samples",
    "wait_samples",
    "memory_samples",
    "clerk_samples",
    "ring_samples",
    "file_io_samples",
)

# Stored history tables: name -> primary key (without the partition column snapshot_date).
HISTORY_KEYS: dict[str, tuple[str, ...]] = {
    "snapshots": ("server_id", "snapshot_time"),
    "counters": ("server_id", "snapshot_time", "object_name", "counter_name", "instance_name"),
    "process_memory": ("server_id", "snapshot_time"),
    "memory_clerks": ("server_id", "snapshot_time", "clerk_name"),
    "file_stats": (
        "server_id", "snapshot_time", "database_name", "logical_file_name", "type_desc",
    ),
    "wait_stats": ("server_id", "snapshot_time", "wait_type"),
}

# Columns of the stored tables, without the date they are partitioned by.
HISTORY_COLUMNS: dict[str, str] = {
    "snapshots": "server_id string, snapshot_time timestamp_ntz",
    "counters": "server_id string, snapshot_time timestamp_ntz, object_name string, counter_name string, "
    "instance_name string, cntr_value bigint, cntr_type bigint, base_cntr_value bigint",
    "process_memory": "server_id string, snapshot_time timestamp_ntz, physical_memory_in_use_kb bigint, "
    "large_page_allocations_kb bigint, locked_page_allocations_kb bigint, total_virtual_address_space_kb bigint, "
    "virtual_address_space_reserved_kb bigint, virtual_address_space_committed_kb bigint, "
    "virtual_address_space_available_kb bigint, page_fault_count bigint, memory_utilization_percentage int, "
    "available_commit_limit_kb bigint, process_physical_memory_low boolean, process_virtual_memory_low boolean",
    "memory_clerks": "server_id string, snapshot_time timestamp_ntz, clerk_name string, total_kb bigint, "
    "allocated_kb bigint, total_kb_all_clerks bigint, snapshot_total_kb bigint, memory_available int",
    "file_stats": "server_id string, snapshot_time timestamp_ntz, database_name string, logical_file_name string, "
    "type_desc string, logical_disk string, num_of_reads bigint, num_of_bytes_read bigint, io_stall_read_ms bigint, "
    "num_of_writes bigint, num_of_bytes_written bigint, io_stall_write_ms bigint, size_on_disk_bytes bigint",
    "wait_stats": "server_id string, snapshot_time timestamp_ntz, wait_type string, waiting_tasks_count bigint, "
    "wait_time_ms bigint, max_wait_time_ms bigint, signal_wait_time_ms bigint",
}

ACTIVITY_COLUMNS = (
    "server_id string, runtime timestamp_ntz, session_id smallint, login_name string, host_name string, "
    "db_name string, individual_query string, parent_query string, status string, start_time timestamp_ntz, "
    "wait_type string, program_name string"
)

ACTIVITY_KEY = ("server_id", "runtime", "session_id")

# Counter type codes of the performance-counter feed.
POINT_VALUE = 65792          # value at the sample time
BULK_COUNT = 272696576       # cumulative count, reported per second
RATIO_NUMERATOR = 537003264  # numerator of a percentage
AVERAGE_NUMERATOR = 1073874176  # cumulative numerator of an average
BASE_COUNTER = 1073939712    # denominator of a ratio or an average
