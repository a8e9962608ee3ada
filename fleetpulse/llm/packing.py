"""Packing of tokenized documents into training sequences of one length.

Only how many pieces there are of each length matters to the plan, and there are no more
lengths than a sequence has tokens. The plan takes the longest length left, looks up one, two
or three lengths that fill its gap exactly, and uses that combination as often as all its
lengths last. What no combination completes is filled best fit first. Pieces then take the
places that the plan has for their length, each partition its own stretch of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.bpe import encode_texts
from fleetpulse.llm.tables import stored

CAPACITY = 2048


class Pattern(NamedTuple):
    """Lengths that share a sequence, in order, and how many sequences look so."""

    lengths: tuple[int, ...]
    times: int


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three lengths, largest first, that add up to `gap`, or none.

    `left` counts the pieces left by length. Pair sums are looked up for what a third, longest
    length leaves, so a gap costs at most the square of its size.
    """
    if left[gap]:
        return (gap,)

    def pair(total: int, most: int) -> tuple[int, ...]:
        a = np.arange(min(total - 1, most), (total - 1) // 2, -1)  # the larger of the two
        if not len(a):
            return ()
        b = total - a
        fits = (left[a] > 0) & (left[b] > (a == b))
        return (int(a[k]), int(b[k])) if fits[k := int(np.argmax(fits))] else ()

    if found := pair(gap, gap):
        return found
    for a in np.flatnonzero(left[: gap - 1])[::-1]:
        if 3 * a < gap:
            break
        left[a] -= 1
        found = pair(gap - a, a)
        left[a] += 1
        if found:
            return (int(a), *found)
    return ()


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns that use every piece once; `counts` says how many pieces each length has."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan, rest = [], np.zeros_like(left)

    def use(lengths: tuple[int, ...]) -> None:
        times = min(int(left[x]) // lengths.count(x) for x in set(lengths))
        for x in lengths:
            left[x] -= times
        plan.append(Pattern(lengths, times))

    for longest in range(capacity, 0, -1):
        while left[longest]:
            if longest == capacity:
                use((longest,))
                continue
            left[longest] -= 1
            filling = exact_fill(left, capacity - longest)
            left[longest] += 1
            if not filling:
                rest[longest], left[longest] = left[longest], 0
            else:
                use((longest, *filling))
    left[:] = rest
    for longest in range(capacity, 0, -1):
        while left[longest]:
            lengths, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap and len(fits := np.flatnonzero(left[: gap + 1])):
                lengths.append(int(fits[-1]))
                left[fits[-1]] -= 1
                gap -= int(fits[-1])
            for x in lengths:
                left[x] += 1
            use(tuple(lengths))
    return plan


def places(plan: list[Pattern]) -> dict[int, np.ndarray]:
    """For each length, its places in order: first rank, first sequence and offset, a column each.

    The pieces of a length are ranked from 0. Those from one first rank to the next go to the
    same offset of consecutive sequences.
    """
    found: dict[int, list] = {}
    sequence, used = 0, {}
    for lengths, times in plan:
        offset = 0
        for x in lengths:
            found.setdefault(x, []).append((used.get(x, 0), sequence, offset))
            used[x] = used.get(x, 0) + times
            offset += x
        sequence += times
    return {x: np.array(v, dtype=np.int64).T for x, v in found.items()}


def cut_pieces(encoded: DataFrame, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of `doc_id, ids`, each text followed by `end_id`: `doc_id, piece, start, length, ids_crc32`."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                ids += end
                for piece, low in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[low : low + 4 * capacity]
                    rows.append((doc_id, piece, low // 4, len(part) // 4, crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces that have a `length` of at most `capacity`.

    Ranks within a length come from counts by part of the table, so a length that most pieces
    share is dealt with by many tasks.
    """
    columns = pieces.columns
    parted = stored(pieces.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = parted.groupBy("length", "_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")
    starts = counts.select("length", "_part", before.alias("_before"))
    # At most `capacity` lengths, so the counts and the plan stay small however many pieces there are.
    plan = places(plan_sequences({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}, capacity))
    in_part = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    ranked = parted.withColumn("_in_part", in_part).join(starts, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_in_part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for x in np.unique(lengths):
                at = np.flatnonzero(lengths == x)
                first, start, place = plan[int(x)]
                k = np.searchsorted(first, ranks[at], side="right") - 1
                sequence[at], offset[at] = start[k] + ranks[at] - first[k], place[k]
            kept = [batch[c] for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    schema = type(pieces.schema)([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    return ranked.select(*columns, "_rank").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces and their places in sequences of at most `capacity` tokens.

    A null or empty text is one piece that holds only `end_id`. Texts longer than a sequence
    are cut; all others stay whole.
    """
    return pack(cut_pieces(encode_texts(docs, vocabulary), end_id, capacity), capacity)
