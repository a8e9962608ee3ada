"""Process-memory history of servers whose versions sample different columns.

The stored table takes on every column that lands. Which columns it has is kept in a small table
beside it, so a read declares its schema and opens no file to find it; files written before a
column was known read as NULL there.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetpulse.operators.collection import landed_rows
from fleetpulse.plans.store import PARTITION, HistoryStore
from fleetpulse.plans.versions import VERSION

TABLE = "process_memory"
LAYOUT, LAYOUT_SCHEMA = "_process_memory_columns", "name string, field string"
#: A landing needs its keys and what the memory report reads.
REQUIRED = (
    "server_id",
    "snapshot_time",
    "physical_memory_in_use_kb",
    "locked_page_allocations_kb",
    "page_fault_count",
    "memory_utilization_percentage",
)


class MemoryLayoutStore(HistoryStore):
    """A history store whose process-memory table grows by the columns that land."""

    def schema(self, table: str) -> StructType:
        """The columns of a stored table; added ones follow the usual ones by name, whichever landed first."""
        schema = super().schema(table)
        if table != TABLE or not self.exists(LAYOUT):
            return schema
        added = self.spark.read.schema(LAYOUT_SCHEMA).parquet(self.path(LAYOUT)).distinct().orderBy("name").collect()
        return StructType(schema.fields + [StructField.fromJson(json.loads(row.field)) for row in added])

    def store_samples(self, samples: DataFrame) -> None:
        """Append the runs of one landing that aren't stored yet, with every column that it has.

        Column names match whatever their case. A column keeps the type in which it landed first.
        Raises ValueError, and stores nothing, if a required column is missing or a name is taken.
        """
        samples = samples.toDF(*(c.lower() for c in samples.columns))
        missing = [c for c in REQUIRED if c not in samples.columns]
        taken = [c for c in (PARTITION, VERSION) if c in samples.columns]
        if missing or taken:
            raise ValueError(f"memory samples can't be stored: columns missing {missing}, names taken {taken}")
        rows = landed_rows(samples)
        known = {f.name: f for f in self.schema(TABLE)}
        added = [StructField(f.name, f.dataType) for f in rows.schema if f.name not in known]
        if added:
            layout = self.spark.createDataFrame([(f.name, f.json()) for f in added], LAYOUT_SCHEMA)
            layout.coalesce(1).write.mode("append").parquet(self.path(LAYOUT))
        typed = [F.col(c).cast(known[c].dataType).alias(c) if c in known else F.col(c) for c in rows.columns]
        self.append(TABLE, rows.select(*typed))
