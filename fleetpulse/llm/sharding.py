"""Uniform shuffle of a table into shards of exact sizes.

A hypergeometric communication matrix says how many rows each source block sends to each
target cell. Rows are permuted within their block, sent by that matrix, and permuted again
within their cell, so every order of the rows is equally likely and no shard differs from
another by more than one row.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored

#: Source blocks and target cells at most; the matrix has no more entries than their product.
MAX_BLOCKS = 1024
MAX_CELLS = 1024

_BLOCK, _FIRST, _SECOND, _RANK, _SUB = "_sh_block", "_sh_first", "_sh_second", "_sh_rank", "_sh_sub"


def even_sizes(total: int, parts: int) -> list[int]:
    """`parts` whole numbers that add up to `total`, at most one apart, larger ones first."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of `taken` rows, drawn without return, are among the `good` ones."""
    low, high = max(0, taken - bad), min(good, taken)
    if low == high:
        return low
    if good + bad < 10**9:
        return int(draw.hypergeometric(good, bad, taken))
    # numpy stops at 1e9 rows: invert the distribution over 12 deviations around its mean.
    total = good + bad
    mean = taken * good / total
    spread = 12 * math.sqrt(max(1.0, mean * bad / total * (total - taken) / (total - 1))) + 50
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (taken - k[:-1])) - np.log((k[:-1] + 1) * (bad - taken + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    share = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(share, draw.random() * share[-1])])


def communication_matrix(blocks: list[int], cells: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each cell: margins exact, drawn as a uniform shuffle would."""
    draw = np.random.default_rng(seed)
    left, matrix = list(cells), []
    for size in blocks:
        rest, row = sum(left), []
        for i, room in enumerate(left):
            taken = hypergeometric(draw, room, rest - room, size)
            rest, size, left[i] = rest - room, size - taken, room - taken
            row.append(taken)
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, cell_rows: int = 1_000_000) -> DataFrame:
    """Adds `shard` (0 to `shards` - 1) and `slot` (gapless from 0 within a shard) to every row.

    A shard is filled in cells of about `cell_rows` rows, so that no task sorts a whole shard.
    Nulls, repeated rows and empty tables need no special care: rows count by position, not by
    value. Columns named `shard` or `slot` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    dealt = stored(
        rows.withColumns(
            {_BLOCK: F.spark_partition_id() % MAX_BLOCKS, _FIRST: F.rand(seed), _SECOND: F.rand(seed + 1)}
        ),
        "shuffle",
    )
    counts = sorted((r[0], r[1]) for r in dealt.groupBy(_BLOCK).count().collect())
    total = sum(n for _, n in counts)
    subs = max(1, min(MAX_CELLS // shards, math.ceil(total / shards / cell_rows)))
    cells = [n for size in even_sizes(total, shards) for n in even_sizes(size, subs)]
    matrix = communication_matrix([n for _, n in counts], cells, seed)
    # Per block, the first local rank that goes to each cell, grouped by shard.
    bounds = []
    for (block, _), sent in zip(counts, matrix, strict=True):
        starts = [0, *np.cumsum(sent).tolist()[:-1]]
        bounds.append((block, [starts[i : i + subs] for i in range(0, len(starts), subs)]))
    plan = spark.createDataFrame(bounds, f"{_BLOCK} int, _sh_bounds array<array<bigint>>")

    reached = lambda starts: F.size(F.filter(starts, lambda x: x <= F.col(_RANK))) - 1
    sent = (
        dealt.withColumn(_RANK, F.row_number().over(Window.partitionBy(_BLOCK).orderBy(_FIRST)) - 1)
        .join(F.broadcast(plan), _BLOCK)  # MAX_BLOCKS rows of MAX_CELLS numbers at most
        .withColumn("shard", reached(F.transform("_sh_bounds", lambda x: x[0])))
        .withColumn(_SUB, reached(F.col("_sh_bounds")[F.col("shard")]))
    )
    size = F.lit(total // shards) + (F.col("shard") < total % shards).cast("long")
    before = F.col(_SUB) * F.floor(size / subs) + F.least(F.col(_SUB), size % subs)
    again = F.row_number().over(Window.partitionBy("shard", _SUB).orderBy(_SECOND)) - 1
    return sent.withColumn("slot", (before + again).cast("long")).select(*columns, "shard", "slot")
