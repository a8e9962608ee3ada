"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

Two fingerprints of 64 bits that differ in at most three bits differ in at most one bit of
their first or of their second 31 bits. The words of a Hamming code cover all 31-bit values
within radius one; they are the anchors. Each fingerprint goes to every anchor within the
covering radius plus one, for either half, so close fingerprints meet at an anchor and are
compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.tables import stored

HALF_BITS = 31
MAX_DISTANCE = 3
SEED = 42
_CHUNK = 1 << 15
#: Fingerprints at one anchor above which they are dealt out once more.
CROWDED = 20_000


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    ASCII letters are lower-cased and ASCII blanks separate words. A text of fewer words is one
    shingle. A bit is set if over half of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    hashed, seed = xxhash.xxh64_intdigest, SEED
    if words_per_shingle == 3 and len(words) > 3:
        hashes = [hashed(b"%b %b %b" % x, seed) for x in zip(words, words[1:], words[2:])]
    else:
        n = max(1, len(words) - words_per_shingle + 1)
        hashes = [hashed(b" ".join(words[i : i + words_per_shingle]), seed) for i in range(n)]
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = np.array(hashes[i : i + _CHUNK], dtype="<u8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """`doc_id` and `fingerprint`, as a signed 64-bit number, of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), words_per_shingle) for x in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def anchors(half: Column) -> Column:
    """Hamming code words within two bits of a 31-bit number.

    The number's syndrome is the exclusive or of the places (1 to 31) of its set bits. Zero
    marks a code word, which has no other so near. Otherwise flipping the bit at the syndrome
    gives the nearest word, and flipping any two places that add up to it gives the others.
    """
    parities = []
    for k in range(5):
        mask = sum(1 << (place - 1) for place in range(1, 32) if place >> k & 1)
        parities.append(F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(mask))) % 2, k))
    syndrome = sum(parities[1:], parities[0])
    flip = lambda x, place: x.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), place - 1))
    places = F.filter(F.sequence(F.lit(1), F.lit(HALF_BITS)), lambda i: i < i.bitwiseXOR(syndrome))
    pairs = F.transform(
        places, lambda i: F.when(i.bitwiseXOR(syndrome) <= HALF_BITS, flip(flip(half, i), i.bitwiseXOR(syndrome)))
    )
    return F.when(syndrome == 0, F.array(half)).otherwise(F.array_append(pairs, flip(half, syndrome)))


def _links_within(prints: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[list, list]:
    """Links that join all fingerprints of one anchor that are connected through close pairs.

    Walks from each fingerprint to those not yet reached, so there are fewer links than
    fingerprints, however many pairs are close.
    """
    a, b = [], []
    left = np.arange(len(prints))
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            found = left[near]
            a.extend([nodes[at]] * len(found))
            b.extend(nodes[found])
            front.extend(found)
            left = left[~near]
    return a, b


def _compare(rows: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) among the fingerprints of each anchor; `rows` has `anchor, fingerprint, node`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        rest: list[np.ndarray] = []

        def links(table: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(table[0])) + 1
            starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [table.shape[1]]])
            prints = table[1].view(np.uint64)
            sizes = ends - starts
            a, b = [], []
            # Pairs first: most anchors that are shared at all are shared by two.
            two = starts[sizes == 2]
            near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= distance]
            a.extend(table[2][near])
            b.extend(table[2][near + 1])
            for s, e in zip(starts[sizes > 2], ends[sizes > 2], strict=True):
                more = _links_within(prints[s:e], table[2][s:e], distance)
                a.extend(more[0])
                b.extend(more[1])
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.stack([batch[i].to_numpy() for i in range(3)])
            cut = int(np.searchsorted(table[0], table[0][-1]))  # the last anchor may go on in the next batch
            if cut:
                yield links(np.concatenate([*rest, table[:, :cut]], axis=1))
                rest = []
            elif rest and rest[-1][0][-1] != table[0][0]:
                yield links(np.concatenate(rest, axis=1))
                rest = []
            rest.append(table[:, cut:])
        if rest:
            yield links(np.concatenate(rest, axis=1))

    return rows.select("anchor", "fingerprint", "node").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "a long, b long")


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints of `prints` (fingerprint, node) within `distance` bits.

    An anchor with over `CROWDED` fingerprints deals them out again by each of four quarters of
    their bits, one of which two close fingerprints have in common.
    """
    if distance > 3:
        raise ValueError("two halves share a code word only up to three differing bits")
    low = (1 << HALF_BITS) - 1
    first = F.col("fingerprint").bitwiseAND(F.lit(low))
    second = F.shiftrightunsigned("fingerprint", HALF_BITS).bitwiseAND(F.lit(low))
    tagged = F.transform(anchors(second), lambda x: x + (1 << 32))
    at = prints.select("fingerprint", "node", F.explode(F.array_compact(F.concat(anchors(first), tagged))).alias("anchor"))
    crowds = stored(at.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor"), "crowded-anchors")
    if crowds.isEmpty():
        return _compare(at, distance)
    quarter = lambda k: F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))
    dealt = at.join(crowds, "anchor").select(
        "fingerprint", "node", F.explode(F.array(*(F.xxhash64("anchor", F.lit(k), quarter(k)) for k in range(4)))).alias("anchor")
    )
    return _compare(at.join(crowds, "anchor", "left_anti"), distance).union(_compare(dealt, distance))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """`doc_id, fingerprint, component_id` of every document.

    Documents are linked where their fingerprints differ in at most `distance` bits;
    `component_id` is the smallest `doc_id` that links lead to, itself included. Texts without
    words, null ones too, share fingerprint zero. A row without `doc_id` is reported with a
    null component unless it has the fingerprint of another row.
    """
    prints = stored(with_fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(close_pairs(distinct.where("node is not null"), distance))
    classes = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
