"""Chains of sessions that wait for each other."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.activity import SAMPLE

_CHAIN = "session_id smallint, blocked_session_count int, is_leader boolean, chain_length int"


def chains(waits: list[tuple[int, int]]) -> list[tuple[int, int, bool, int]]:
    """Per blocking session: how many others wait behind it, whether it waits for nobody, and how far
    the farthest of them is, by the fewest waits between the two.

    ``waits`` holds pairs (waiting session, session it waits for). In a ring each is behind the others.
    """
    behind = defaultdict(set)
    for waiting, blocker in waits:
        behind[blocker].add(waiting)
    waiting = {w for w, _ in waits}
    found = []
    for session in sorted(behind):
        seen, ring, distance = {session}, {session}, -1
        while ring:
            distance += 1
            ring = {w for s in ring for w in behind.get(s, ())} - seen
            seen |= ring
        found.append((session, len(seen) - 1, session not in waiting, distance))
    return found


def blocking_chains(requests: DataFrame) -> DataFrame:
    """Per activity sample, each session that others wait for, directly or through each other.

    A session waits for the blocking sessions of its requests; NULL, 0 and its own id are no wait.
    System sessions and blockers without a request count. A sample's waits become one row before
    they are followed: session ids are small integers, which bounds it.
    """
    blocker = F.col("blocking_session_id")
    waits = (
        requests.where((blocker != 0) & (blocker != F.col("session_id")))
        .groupBy(*SAMPLE)
        .agg(F.collect_set(F.struct("session_id", "blocking_session_id")).alias("waits"))
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("session_id", pa.int16()), ("blocked_session_count", pa.int32()), ("is_leader", pa.bool_()), ("chain_length", pa.int32())]
        for batch in batches:
            found = [chains([tuple(w.values()) for w in sample]) for sample in batch["waits"].to_pylist()]
            rows = [[dict(zip((n for n, _ in fields), chain, strict=True)) for chain in sample] for sample in found]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in SAMPLE), pa.array(rows, pa.list_(pa.struct(fields)))], [*SAMPLE, "chains"])

    schema = f"server_id string, sample_time timestamp_ntz, chains array<struct<{_CHAIN.replace(' ', ': ').replace(',:', ',')}>>"
    return waits.mapInArrow(follow, schema).select(*SAMPLE, F.inline("chains"))
