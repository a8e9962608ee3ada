"""Collection transforms: landed samples of one run become the rows stored for it.

Every operator works on many servers and runs at once. Exact copies of a landing are removed
before anything is summed or joined. Rows are placed by run for that: a task then holds some
runs, however many rows its input file unpacks to. Work that needs a whole run (clerk shares, base counters) is
keyed by ``(server_id, snapshot_time)``, whose size is bounded by one server's series count.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import bucket_start, computed_keys, finer_for, int_div, logical_disk, name_key, padded, placed, unpadded
from fleetpulse.schemas import BASE_COUNTER, POINT_VALUE

RUN = ["server_id", "snapshot_time"]

# Hidden resource database that SQL Server never lists among its databases.
RESOURCE_DATABASE = "mssqlsystemresource"

# Synthetic processor counters built from the scheduler ring buffer: their object name, and the
# (counter name, instance name) of process CPU, idle CPU and the rest of the machine's CPU.
CPU_OBJECT = "win32_perfformatteddata_perfos_processor"
CPU_PROCESS = ("Processor Time %", "sql")
CPU_IDLE = ("Idle Time %", "_total")
CPU_OTHER = ("Processor Time %", "system")
CPU_RING_TYPE = "RING_BUFFER_SCHEDULER_MONITOR"
CPU_XML_SCHEMA = (
    "SchedulerMonitorEvent STRUCT<SystemHealth: STRUCT<ProcessUtilization: STRING, SystemIdle: STRING>>"
)

# Fraction of a run's clerk memory above which a clerk type keeps its own name.
CLERK_SHARE_THRESHOLD = 0.05
BUFFER_POOL_CLERK = "MEMORYCLERK_SQLBUFFERPOOL"


def landed_rows(samples: DataFrame) -> DataFrame:
    """Sample rows without their landing time, each distinct row once (replays collapse)."""
    return placed(samples.drop("received_time"), *RUN).distinct()


def _major_version(product_version: Column) -> Column:
    return F.split_part(product_version, F.lit("."), F.lit(1)).try_cast("int")


# --- runs -------------------------------------------------------------------------------------


def snapshot_runs(*feeds: DataFrame) -> DataFrame:
    """Distinct ``(server_id, snapshot_time)`` collector runs found in any of ``feeds``."""
    return reduce(DataFrame.unionByName, [f.select(*RUN) for f in feeds]).distinct()


def snapshot_header(*feeds: DataFrame) -> DataFrame:
    """One row per run with the time of the same server's previous run (NULL for its first).

    The previous run is found within ``(server_id, date)`` partitions, and the first run of a
    day looks up the last run of the server's latest earlier day from a per-day summary; no
    window ever holds a whole server's history.
    """
    runs = snapshot_runs(*feeds).withColumn("snapshot_date", F.to_date("snapshot_time"))
    days = runs.groupBy("server_id", "snapshot_date").agg(F.max("snapshot_time").alias("day_last"))
    by_day = Window.partitionBy("server_id").orderBy("snapshot_date")
    prior_day = days.select(
        "server_id", "snapshot_date", F.lag("day_last").over(by_day).alias("prior_day_last")
    )
    in_day = Window.partitionBy("server_id", "snapshot_date").orderBy("snapshot_time")
    return runs.join(prior_day, ["server_id", "snapshot_date"]).select(
        "server_id",
        "snapshot_time",
        F.coalesce(F.lag("snapshot_time").over(in_day), F.col("prior_day_last")).alias(
            "previous_snapshot_time"
        ),
    )


# --- server inventory -------------------------------------------------------------------------


def database_inventory(db_files: DataFrame) -> DataFrame:
    """Each server's distinct database names plus the hidden resource database."""
    named = db_files.where(F.col("database_name").isNotNull()).select("server_id", "database_name")
    resource = db_files.select("server_id", F.lit(RESOURCE_DATABASE).alias("database_name"))
    return named.unionByName(resource).distinct()


def server_inventory(properties: DataFrame) -> DataFrame:
    """Host, server and service names, the collector connection, and the version split.

    ``15.0.4355.3`` gives major ``15.00`` (text up to one character past the first dot) and
    minor ``4355.00`` (the second-to-last dot-separated part).
    """
    v = F.col("product_version")
    first_dot = F.locate(".", v)
    major = F.when(first_dot > 0, F.substring(v, F.lit(1), first_dot + 1)).otherwise(v)
    minor = F.split_part(v, F.lit("."), F.lit(-2))
    return properties.select(
        "server_id",
        "physical_name",
        "servername",
        "service_name",
        "local_net_address",
        "local_tcp_port",
        major.try_cast("decimal(10,2)").alias("version_major"),
        minor.try_cast("decimal(10,2)").alias("version_minor"),
    )


def memory_limits(properties: DataFrame) -> DataFrame:
    """Per server: the ``max server memory (mb)`` setting and the machine's memory in MB.

    ``os_memory_mb`` comes from bytes below major version 11 and from KB after; it is reported
    beside the limit and never lowers it.
    """
    major = _major_version(F.col("product_version"))
    os_mb = F.when(major < 11, int_div("physical_memory_in_bytes", F.lit(1048576))).otherwise(
        int_div("physical_memory_kb", F.lit(1024))
    )
    return properties.select(
        "server_id",
        F.trim("max_server_memory_mb").try_cast("int").alias("memory_available"),
        os_mb.cast("int").alias("os_memory_mb"),
    )


def server_versions(properties: DataFrame) -> DataFrame:
    """``(server_id, major_version)`` for choosing version-dependent columns per row."""
    return properties.select("server_id", _major_version(F.col("product_version")).alias("major_version"))


# --- CPU from the ring buffer -----------------------------------------------------------------


def cpu_from_ring_buffer(ring: DataFrame) -> DataFrame:
    """Process and idle CPU percent of each run from its newest scheduler health record.

    The newest candidate is picked first (``max_by`` on the record timestamp) and only that
    record is parsed. A record that is not well-formed or lacks an integer value gives NULL;
    there is no fallback to an older record. A record is one ``Record`` element, around which
    only blanks, comments and processing instructions may stand.
    """
    # Copies of a landing hold the same record at the same timestamp, so max_by needs no
    # distinct first.
    candidates = ring.where(
        (F.col("ring_buffer_type") == CPU_RING_TYPE) & F.col("record").contains("<SystemHealth>")
    )
    newest = candidates.groupBy(*RUN).agg(F.max_by("record", "timestamp").alias("record"))
    health = F.from_xml("record", CPU_XML_SCHEMA, {"mode": "PERMISSIVE"})
    # The parser reads the first element and ignores what stands around it.
    around = r"(?:\s|<!--(?:(?!--)[\s\S])*+-->|<\?(?:(?!\?>)[\s\S])*+\?>)*+"
    whole = F.col("record").rlike(rf"^{around}<Record[\s>]") & F.col("record").rlike(rf"</Record\s*>{around}$")
    single = F.regexp_count(F.regexp_replace("record", r"<!--(?:(?!--)[\s\S])*+-->", ""), F.lit(r"</Record\s*>")) == 1
    parsed = newest.select(*RUN, F.when(whole & single, health["SchedulerMonitorEvent"]["SystemHealth"]).alias("h"))
    return parsed.select(
        *RUN,
        F.col("h.ProcessUtilization").try_cast("int").alias("process_utilization"),
        F.col("h.SystemIdle").try_cast("int").alias("system_idle"),
    )


def cpu_counters(cpu: DataFrame) -> DataFrame:
    """Three point-in-time counter rows per CPU reading; rows whose value is NULL are left out."""
    process = F.col("process_utilization").cast("bigint")
    idle = F.col("system_idle").cast("bigint")

    def row(names: tuple[str, str], value):
        counter, instance = names
        return F.struct(
            F.lit(counter).alias("counter_name"), F.lit(instance).alias("instance_name"), value.alias("cntr_value")
        )

    rows = F.array(row(CPU_PROCESS, process), row(CPU_IDLE, idle), row(CPU_OTHER, F.lit(100) - idle - process))
    return (
        cpu.select(*RUN, F.inline(rows))
        .where(F.col("cntr_value").isNotNull())
        .select(
            *RUN,
            F.lit(CPU_OBJECT).alias("object_name"),
            "counter_name",
            "instance_name",
            "cntr_value",
            F.lit(POINT_VALUE).cast("bigint").alias("cntr_type"),
        )
    )


# --- counter selection ------------------------------------------------------------------------

WILDCARD_INSTANCE = "<* !_total>"
TOTAL_INSTANCE = "_total"
# Key of a missing counter name; no name holds this character.
NO_NAME = "\u0001"


def rules_by_counter(rules: DataFrame, enabled_only: bool) -> DataFrame:
    """Catalogue rules grouped by counter-name key, exact-instance rules sorted first.

    One row per counter key keeps the join with counter rows one-to-one; the per-row rule
    choice is then an array filter instead of a shuffle to de-duplicate matches.
    """
    r = rules.where(F.col("collect")) if enabled_only else rules
    rule = F.struct(
        (name_key("instance_name") == WILDCARD_INSTANCE).alias("wildcard"),
        name_key("object_name").alias("object_key"),
        name_key("instance_name").alias("instance_key"),
        F.col("object_name").alias("rule_object_name"),
        F.col("base_counter_name"),
    )
    return r.groupBy(name_key("counter_name").alias("counter_key")).agg(
        F.array_sort(F.collect_set(rule)).alias("rules")
    )


def with_matching_rule(rows: DataFrame, rules: DataFrame, enabled_only: bool, how: str = "inner") -> DataFrame:
    """Add ``rule_object_name`` and ``base_counter_name`` of the rule matching each counter row.

    A rule matches when, with trailing spaces removed and case ignored, the row's object name
    ends with the rule's, the counter names are equal, and the instances are equal or the rule
    says ``<* !_Total>`` and the instance is not ``_Total``. When two rules match, the
    exact-instance rule wins. With ``how="inner"`` unmatched rows are dropped, most of them by
    the hash join itself. The row's name keys are computed once, not once per candidate rule.
    """
    by_counter = rules_by_counter(rules, enabled_only)
    # All keys before the join, whose condition would otherwise work them out for every rule.
    # A key that can't be NULL, as Spark would otherwise test it for that on every scanned row.
    keyed = rows.withColumns({
        "_counter_key": F.coalesce(name_key("counter_name"), F.lit(NO_NAME)), "_object_key": name_key("object_name"), "_instance_key": name_key("instance_name"),
    })
    joined = keyed.join(by_counter, keyed["_counter_key"] == by_counter["counter_key"], "inner" if how == "inner" else "left")
    obj, inst = F.col("_object_key"), F.col("_instance_key")
    matches = F.filter(
        "rules",
        lambda r: obj.endswith(r["object_key"])
        & ((r["instance_key"] == inst) | (r["wildcard"] & (inst != TOTAL_INSTANCE))),
    )
    chosen = joined.withColumn("_rule", F.get(matches, 0)).drop(
        "counter_key", "rules", "_counter_key", "_object_key", "_instance_key"
    )
    if how == "inner":
        chosen = chosen.where(F.col("_rule").isNotNull())
    return chosen.withColumn("rule_object_name", F.col("_rule.rule_object_name")).withColumn(
        "base_counter_name", F.col("_rule.base_counter_name")
    ).drop("_rule")


NAMES = ["object_name", "counter_name", "instance_name"]
COUNTER_COLUMNS = [*RUN, *NAMES, "cntr_value", "cntr_type"]
# A server's time in blocks that hold whole intervals, and what a history row has of its interval.
BLOCK = ["server_id", "block_start"]
INTERVAL_ENDS = ["interval_start", "interval_end", "first_snapshot_time", "last_snapshot_time"]
# What rows of intervals are placed by. A server with many databases has more series in one run than
# a task should hold, so each block's are spread by object and instance. Hourly averages find theirs together.
PLACE = [*BLOCK, "series_hash"]


def _asked_for(raw_counters: DataFrame, cpu_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """``unpadded`` counter rows that an enabled rule asks for, copies kept, with its ``base_counter_name``."""
    rows = raw_counters.select(*COUNTER_COLUMNS).unionByName(cpu_rows.select(*COUNTER_COLUMNS))
    # Most rows have a counter that no rule names. They go before anything else is worked out for them.
    named = rules.where(F.col("collect")).select(name_key("counter_name").alias("_named"))
    rows = unpadded(rows.join(named, name_key(rows["counter_name"]) == named["_named"], "left_semi"), NAMES)
    return with_matching_rule(rows, rules, enabled_only=True).select(*rows.columns, "base_counter_name")


def select_counters(raw_counters: DataFrame, cpu_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Counter rows, raw and synthetic CPU, that an enabled catalogue rule asks for.

    One row per matched input row with the chosen rule's ``base_counter_name``; names are
    returned as landed, padding included.
    """
    once = placed(_asked_for(raw_counters, cpu_rows, rules), *RUN).distinct()
    return padded(once, NAMES).select(*COUNTER_COLUMNS, "base_counter_name")


def _beside_bases(selected: DataFrame, raw_counters: DataFrame) -> DataFrame:
    """``unpadded`` selected rows and the base counters of all runs, told apart by ``is_base``."""
    bases = unpadded(raw_counters.where(F.col("cntr_type") == BASE_COUNTER).select(*COUNTER_COLUMNS), NAMES)
    return (
        selected.withColumns({"base_key": name_key("base_counter_name"), "is_base": F.lit(False)})
        .drop("base_counter_name")
        .unionByName(bases.withColumns({"base_key": name_key("counter_name"), "is_base": F.lit(True)}))
    )


def _with_base_value(rows: DataFrame, *place: str) -> DataFrame:
    """The selected rows of ``_beside_bases``, placed by ``place``, with the value of their base counter."""
    keys = ["base_key", "object_name", "object_name_length", "instance_name", "instance_name_length", *RUN]
    same = Window.partitionBy(*keys, *(c for c in place if c not in keys))
    known = reduce(Column.__and__, [F.col(c).isNotNull() for c in keys])
    value = F.max(F.when(F.col("is_base"), F.col("cntr_value"))).over(same)
    return rows.withColumn("base_cntr_value", F.when(known, value)).where(~F.col("is_base")).drop("base_key", "is_base")


def attach_base_counter(selected: DataFrame, raw_counters: DataFrame) -> DataFrame:
    """Stored counter history: each selected row with the value of its base counter.

    The base is the run's type-1073939712 row with the same object and instance (exact) and a
    counter name equal to the rule's base name (trailing spaces and case ignored); NULL when the
    rule names no base or the run has none.
    """
    rows = placed(_beside_bases(unpadded(selected, NAMES), raw_counters), *RUN, finer=4)
    return padded(_with_base_value(rows, *RUN), NAMES).select(*COUNTER_COLUMNS, "base_cntr_value")


def counter_history(
    raw_counters: DataFrame, ring: DataFrame, rules: DataFrame, intervals: DataFrame | None = None, block: int = 60
) -> DataFrame:
    """The stored counter history of landed counter and ring-buffer samples.

    With ``intervals``, only that of their first and last runs, a row for each interval that the
    run begins or ends. Names then stay ``unpadded``, and rows are placed by ``PLACE``, so that reports
    need not move them again. Other runs are left out before anything else is done with their rows:
    samples meet the intervals of ``block`` minutes at once, which are few enough to be sent to them.
    """
    cpu_rows = cpu_counters(cpu_from_ring_buffer(ring))
    if intervals is None:
        return attach_base_counter(select_counters(raw_counters, cpu_rows, rules), raw_counters)
    t, first, last = (F.col(c) for c in ("snapshot_time", *INTERVAL_ENDS[2:]))
    blocks = computed_keys(
        intervals.groupBy("server_id", bucket_start("interval_start", block).alias(BLOCK[1])).agg(
            F.array_union(F.collect_set(first), F.collect_set(last)).alias("ends"),
            F.collect_list(F.struct(*INTERVAL_ENDS)).alias("intervals"),
        )
    )

    def in_block(rows: DataFrame, column: str) -> DataFrame:
        return rows.withColumn(BLOCK[1], bucket_start(t, block)).join(blocks.select(*BLOCK, column), BLOCK)

    at_ends = lambda rows: in_block(rows.select(*COUNTER_COLUMNS), "ends").where(F.array_contains("ends", t)).drop("ends")
    raw = at_ends(raw_counters)
    rows = in_block(_beside_bases(_asked_for(raw, at_ends(cpu_rows), rules), raw), "intervals")
    own = F.filter("intervals", lambda i: (t == i[INTERVAL_ENDS[2]]) | (t == i[INTERVAL_ENDS[3]]))
    # Reports trim names on both sides, and rows that are equal then must be in one place.
    series_hash = F.hash(F.trim("object_name"), F.trim(F.coalesce("instance_name", F.lit(""))))
    rows = rows.select("*", F.inline(own)).drop("intervals").withColumn(PLACE[-1], series_hash)
    return _with_base_value(placed(rows, *PLACE, finer=finer_for(raw_counters)).distinct(), *PLACE)


# --- process memory ---------------------------------------------------------------------------


def process_memory_snapshot(memory_samples: DataFrame) -> DataFrame:
    """One process-memory row per run with every sampled column, NULLs kept."""
    return landed_rows(memory_samples)


# --- memory clerks ----------------------------------------------------------------------------

CLERK_MEASURES = [
    "virtual_memory_reserved_kb",
    "virtual_memory_committed_kb",
    "awe_allocated_kb",
    "shared_memory_reserved_kb",
    "shared_memory_committed_kb",
]


def clerk_node_totals(clerk_samples: DataFrame, properties: DataFrame) -> DataFrame:
    """Summed clerk measures per run, clerk type and memory node.

    Pages come from ``single_pages_kb`` below major version 11 and from ``pages_kb`` after;
    ``multi_pages_kb`` is always 0. The distinct clerk rows are placed by run, so this sum, the
    run totals and the share buckets after it need no further shuffle.
    """
    versions = server_versions(properties)
    clerks = landed_rows(clerk_samples).join(versions, "server_id", "left")
    pages = F.when(F.col("major_version") < 11, F.col("single_pages_kb")).otherwise(F.col("pages_kb"))
    return clerks.groupBy(*RUN, "type", "memory_node_id").agg(
        F.sum(pages).alias("single_pages_kb"),
        F.lit(0).cast("bigint").alias("multi_pages_kb"),
        *[F.sum(c).alias(c) for c in CLERK_MEASURES],
    )


def clerk_footprint(node_totals: DataFrame) -> DataFrame:
    """KB held by each clerk type and node: pages, shared and virtual committed memory.

    Virtual committed memory is left out for the buffer pool, whose pages already cover it.
    """
    virtual = F.when(F.col("type") == BUFFER_POOL_CLERK, F.lit(0)).otherwise(F.col("virtual_memory_committed_kb"))
    total = F.col("single_pages_kb") + F.col("multi_pages_kb") + F.col("shared_memory_committed_kb") + virtual
    return node_totals.withColumn("total_kb", total.cast("bigint"))


def clerk_share_buckets(
    footprint: DataFrame, limits: DataFrame, threshold: float = CLERK_SHARE_THRESHOLD
) -> DataFrame:
    """Stored clerk history: clerk types above ``threshold`` (5%) of their run's memory, the
    rest as ``other``.

    ``total_kb_all_clerks`` is the run total times the group's row count, the stored
    column's long-standing definition, kept for compatibility; ``snapshot_total_kb`` is the true run total. One clerk type can appear under
    its own name for one node and inside ``other`` for another.
    """
    run_total = F.sum("total_kb").over(Window.partitionBy(*RUN))
    with_total = footprint.withColumn("snapshot_total_kb", run_total)
    # total / T > threshold, compared exactly in integers: total * 10^9 > T * threshold * 10^9
    # (for 5%: 20 * total > T).
    if not 0 <= threshold < 1:
        raise ValueError(f"threshold must be a fraction in [0, 1), got {threshold}")
    scale = 10**9
    parts = int(Decimal(str(threshold)) * scale)
    left = F.col("total_kb").cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    right = F.col("snapshot_total_kb").cast("decimal(38,0)") * F.lit(parts).cast("decimal(38,0)")
    is_large = F.coalesce((F.col("snapshot_total_kb") > 0) & (left > right), F.lit(False))
    named = with_total.withColumn("clerk_name", F.when(is_large, F.col("type")).otherwise(F.lit("other")))
    grouped = named.groupBy(*RUN, "clerk_name").agg(
        F.sum("total_kb").alias("total_kb"),
        F.sum(F.col("single_pages_kb") + F.col("multi_pages_kb")).alias("allocated_kb"),
        (F.max("snapshot_total_kb") * F.count(F.lit(1))).alias("total_kb_all_clerks"),
        F.max("snapshot_total_kb").alias("snapshot_total_kb"),
    )
    limit = limits.select("server_id", "memory_available")
    return grouped.join(limit, "server_id", "left").select(
        *RUN,
        "clerk_name",
        F.col("total_kb").cast("bigint").alias("total_kb"),
        F.col("allocated_kb").cast("bigint").alias("allocated_kb"),
        F.col("total_kb_all_clerks").cast("bigint").alias("total_kb_all_clerks"),
        F.col("snapshot_total_kb").cast("bigint").alias("snapshot_total_kb"),
        F.col("memory_available").cast("int").alias("memory_available"),
    )


def memory_clerk_history(clerk_samples: DataFrame, properties: DataFrame) -> DataFrame:
    """The stored memory-clerk history of landed clerk samples."""
    return clerk_share_buckets(
        clerk_footprint(clerk_node_totals(clerk_samples, properties)), memory_limits(properties)
    )


# --- files and waits --------------------------------------------------------------------------

FILE_MEASURES = [
    "num_of_reads",
    "num_of_bytes_read",
    "io_stall_read_ms",
    "num_of_writes",
    "num_of_bytes_written",
    "io_stall_write_ms",
    "size_on_disk_bytes",
]


def file_logical_disk(db_files: DataFrame) -> DataFrame:
    """The volume of each database file, from its physical path."""
    return db_files.select(
        "server_id", "database_id", "file_id", "physical_name", logical_disk("physical_name").alias("logical_disk")
    )


def file_stats_snapshot(file_io_samples: DataFrame, db_files: DataFrame) -> DataFrame:
    """Stored file history: cumulative I/O of each listed file of a named database, per run.

    I/O rows of unlisted files (such as the resource database) and of offline databases,
    whose name is NULL, are left out.
    """
    files = (
        db_files.where(F.col("database_name").isNotNull())
        .select(
            "server_id",
            "database_id",
            "file_id",
            "database_name",
            F.col("name").alias("logical_file_name"),
            "type_desc",
            logical_disk("physical_name").alias("logical_disk"),
        )
        .distinct()
    )
    io = landed_rows(file_io_samples)
    return io.join(files, ["server_id", "database_id", "file_id"]).select(
        *RUN, "database_name", "logical_file_name", "type_desc", "logical_disk", *FILE_MEASURES
    )


def wait_stats_snapshot(wait_samples: DataFrame) -> DataFrame:
    """Stored wait history: the four cumulative measures of every wait type, unfiltered."""
    return landed_rows(wait_samples).select(
        *RUN, "wait_type", "waiting_tasks_count", "wait_time_ms", "max_wait_time_ms", "signal_wait_time_ms"
    )
