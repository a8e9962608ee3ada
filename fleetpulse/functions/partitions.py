"""Where rows are worked on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many keys are sent to every task, so that large tables needn't be shuffled to find their rows.
FEW = 100_000
# Landed rows for each partition. Steps that hold them several times over then need a few hundred MB.
PARTITION_ROWS = 1 << 19


def placed(rows: DataFrame, *keys: str, finer: int = 1) -> DataFrame:
    """Rows dealt by ``keys`` to as many partitions as the session shuffles into, or ``finer`` times as many.

    Naming the number keeps Spark from merging partitions by their compressed size: samples
    compress so well that a merged one can unpack to gigabytes. Steps that sort and group the rows
    several times over hold them as often, which calls for finer partitions.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * finer, *keys)


def finer_for(samples: DataFrame) -> int:
    """How many times finer than the session's the partitions of landed ``samples`` must be to stay small.

    Their rows are counted, which takes a look at the files' footers only.
    """
    shuffled = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return 1 + samples.count() // (PARTITION_ROWS * shuffled)


def computed_keys(keys: DataFrame) -> DataFrame:
    """``keys`` computed once, for joins with large tables: sent to every task if they are few."""
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.limit(FEW + 1).count() <= FEW else keys
