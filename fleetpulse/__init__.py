"""fleetpulse: Spark jobs for SQL Server fleet telemetry.

Landed samples of performance counters, waits, process memory, memory clerks, file I/O, ring
buffers and running requests become date-partitioned history tables; history is grouped into
report intervals, turned into gauges, rates and ratios, rolled up for export and purged by age,
in batch and with Structured Streaming.
"""

__version__ = "0.1.0"
