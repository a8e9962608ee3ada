"""Phrases whose words stand together more often than their parts would suggest.

Every place of a text is a suffix: a pointer to the up to four words that follow. A first pass
counts words, and neighbouring pairs and triples in tables of fixed size. In a second pass,
suffixes end before rare pairs and triples, and those left go to the partition that their two
leading words name. There a multikey three-way quicksort parts the pointers word by word: as
many pointers as equal their pivot, as often does the phrase occur. Parts with too few pointers
are abandoned. A pair that stands at very many places is dealt out by all its words instead, and
its counts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored
from fleetpulse.llm.words import by_bytes, split_bytes, text_bytes

MOST_WORDS = 4
#: Pairs and triples are counted in 2^23 buckets each, kept in blocks of 2^16. Where a corpus fills
#: them all, suffixes keep their four words: more is shuffled, and the result is the same.
BUCKET_BITS, BLOCK_BITS = 23, 16
#: Bytes of text that a task handles at once, and counts that it holds before it passes them on.
STEP_BYTES, HELD_ROWS = 1 << 21, 1 << 19
#: Words of the corpus for each partition of suffixes, and places from which on a pair is dealt out.
PARTITION_WORDS = 1 << 21
HOT_PLACES = PARTITION_WORDS // 8

_BLANK, _END = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _BLANK
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _END


class _Step:
    """The words of one step: their codes, languages and hashes, and which are neighbours."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(pc.ascii_lower(batch["text"]))
        kinds = _KINDS[data]
        words, starts, bounds = split_bytes(data, offsets, kinds == 0)
        coded = words.dictionary_encode()
        self.names = coded.dictionary
        self.codes = coded.indices.to_numpy().astype(np.int64)
        langs = pc.fill_null(batch["lang"], "und").dictionary_encode()
        self.lang_names = langs.dictionary
        self.langs = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(bounds))
        fresh = np.zeros(len(words) + 1, dtype=bool)
        fresh[bounds] = True
        fresh[np.searchsorted(starts, np.flatnonzero(kinds == _END))] = True
        self.joined = ~fresh[1:]  # whether the next word goes on with the same piece of text
        hashes = [pd.util.hash_array(x.to_numpy(zero_copy_only=False), categorize=False) for x in (self.names, self.lang_names)]
        self.hashes = hashes[0][self.codes] if len(words) else np.zeros(0, np.uint64)
        lang = hashes[1][self.langs] if len(words) else self.hashes
        pairs = _mixed(_mixed(lang, self.hashes), np.roll(self.hashes, -1))
        triples = _mixed(pairs, np.roll(self.hashes, -2))
        #: The buckets of the pair and the triple that start at each word.
        self.pairs, self.triples = ((x >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for x in (pairs, triples))
        self.triples += 1 << BUCKET_BITS


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[_Step]:
    for part in (part for batch in batches for part in by_bytes(batch, "text", STEP_BYTES)):
        yield _Step(part)
        pa.default_memory_pool().release_unused()  # workers stay, and other tasks need the memory


def _merged(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Counts `n` by `keys`, added up over the steps of a task as far as memory allows."""
    held, rows = [], 0

    def merge() -> pa.Table:
        sums = pa.Table.from_batches(held).group_by(keys, use_threads=False).aggregate([("n", "sum")])
        return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"])

    for batch in batches:
        held.append(batch.select([*keys, "n"]))
        rows += batch.num_rows
        if rows > HELD_ROWS:
            table = merge()
            held, rows = table.to_batches(), table.num_rows
            if rows > HELD_ROWS // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from merge().to_batches()


def _set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bits at some places are set."""
    return (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, which wraps around."""
    x = (a ^ (b + np.uint64(0x9E3779B97F4A7C15) + (a << np.uint64(6)))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word by language, and of pairs and triples by bucket."""
    size = 1 << BLOCK_BITS
    buckets = np.zeros(2 << BUCKET_BITS, np.uint32)
    names = ["lang", "word", "n", "block", "counts"]

    def words() -> Iterator[pa.RecordBatch]:
        for step in _steps(batches):
            np.add.at(buckets, step.pairs[step.joined], 1)
            np.add.at(buckets, step.triples[:-1][step.joined[:-1] & step.joined[1:]], 1)
            found, n = np.unique(step.langs * len(step.names) + step.codes, return_counts=True)
            lang, word = np.divmod(found, max(1, len(step.names)))
            yield pa.RecordBatch.from_arrays([step.lang_names.take(pa.array(lang)), step.names.take(pa.array(word)), pa.array(n)], names[:3])

    for batch in _merged(words(), ["lang", "word"]):
        none = [pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *none], names)
    for block, counts in enumerate(buckets.reshape(-1, size)):
        if most := int(counts.max()):
            narrow = counts.astype(np.min_scalar_type(most)).tobytes()
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, t) for t in (pa.string(), pa.string(), pa.int64())), pa.array([block], pa.int32()), pa.array([narrow], pa.binary())], names
            )


def _busy_buckets(counts: DataFrame, least: int, hot: int) -> tuple[np.ndarray, np.ndarray]:
    """For each bucket a bit: whether its pairs or triples stand at `least` places or more, and at more than `hot`."""
    size = 1 << BLOCK_BITS

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, found in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums.setdefault(block, np.zeros(size, np.int64))
                sums[block] += np.frombuffer(found, dtype=f"<u{len(found) // size}").astype(np.int64)
        bits = [[np.packbits(x).tobytes() for x in (n >= least, n > hot)] for n in sums.values()]
        columns = [pa.array(list(sums), pa.int32()), *(pa.array([b[i] for b in bits], pa.binary()) for i in range(2))]
        yield pa.RecordBatch.from_arrays(columns, ["block", "busy", "hot"])

    blocks = counts.where("block is not null").select("block", "counts").repartition("block")
    found = blocks.mapInArrow(total, "block int, busy binary, hot binary").toArrow()  # two bits a bucket: 4 MB
    flags = np.zeros((2, 2 << BUCKET_BITS >> BLOCK_BITS, size // 8), np.uint8)
    for i, name in enumerate(("busy", "hot")):
        for block, bits in zip(found["block"].to_pylist(), found[name].to_pylist(), strict=True):
            flags[i, block] = np.frombuffer(bits, np.uint8)
    return flags[0].ravel(), flags[1].ravel()


def _suffixes(step: _Step, busy: np.ndarray, hot: np.ndarray) -> pa.RecordBatch:
    """The different suffixes of a step that can start a frequent phrase, with their counts.

    `open` says that the suffixes of a leading pair are dealt out over several partitions.
    """
    none = np.zeros(MOST_WORDS, dtype=bool)
    pair = np.concatenate([step.joined & _set(busy, step.pairs), none])
    triple = np.concatenate([_set(busy, step.triples), none])
    at = np.flatnonzero(pair)
    codes = np.full((len(at), MOST_WORDS), -1, np.int64)
    reached = np.ones(len(at), dtype=bool)
    for k in range(MOST_WORDS):
        if k > 1:
            reached &= pair[at + k - 1] & triple[at + k - 2]
        codes[reached, k] = step.codes[at[reached] + k]
    base = len(step.names) + 1
    lead = (step.langs[at] * base + codes[:, 0]) * base + codes[:, 1]
    rest = (codes[:, 2] + 1) * base + codes[:, 3] + 1
    order = np.lexsort((rest, lead))
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(lead[order]) != 0) | (np.diff(rest[order]) != 0)
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(at)))
    chosen = order[first]
    columns = [step.lang_names.take(pa.array(step.langs[at[chosen]])), _joined(step.names, codes[chosen]), pa.array(n), pa.array(_set(hot, step.pairs[at[chosen]]))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n", "open"])


def _joined(names: pa.Array, codes: np.ndarray) -> pa.Array:
    """Rows of word codes as phrases; -1 is no word."""
    words = (names.take(pa.array(c, mask=c < 0)) for c in codes.T)
    return pc.binary_join_element_wise(*words, " ", null_handling="skip")


def equal_parts(keys: np.ndarray, n: np.ndarray, is_open: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of the rows of `keys`: (depth, a row of each part, its size).

    A part is all rows that are equal up to a depth, and its size the sum of their `n`. All parts
    are split at once, each by the key of its middle row. Parts of less than `least` are abandoned
    unless they hold rows that are `open`. A key of -1 ends a row.
    """
    rows = np.arange(len(keys))
    sizes, depths = np.array([len(keys)]), np.array([0])
    while len(rows):
        part = np.repeat(np.arange(len(sizes)), sizes)
        pivots = keys[rows[np.cumsum(sizes) - sizes + sizes // 2], depths]
        key, pivot = keys[rows, depths[part]], pivots[part]
        kept = []
        for side in (key < pivot, key == pivot, key > pivot):
            inside, of = rows[side], part[side]
            count = np.bincount(of, minlength=len(sizes))
            weight = np.bincount(of, weights=n[inside], minlength=len(sizes)).astype(np.int64)
            wide = np.bincount(of, weights=is_open[inside], minlength=len(sizes)) > 0
            stays = (count > 0) & ((weight >= least) | wide)
            depth = depths
            if len(kept) == 1:
                stays &= pivots >= 0
                first = inside[(np.cumsum(count) - count)[stays]]
                for d in np.unique(depths[stays]):
                    yield int(d), first[depths[stays] == d], weight[stays][depths[stays] == d]
                depth = depths + 1
                stays &= depth < keys.shape[1]
            kept.append((inside[stays[of]], count[stays], depth[stays]))
        rows, sizes, depths = (np.concatenate(x) for x in zip(*kept, strict=True))


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The phrases of one partition's suffixes, with how often they occur there."""
    batches = list(batches)
    if not batches:
        return
    found = pa.Table.from_batches(batches).combine_chunks()
    lang, phrases = (found[name].combine_chunks() for name in ("lang", "phrase"))
    split = pc.split_pattern(phrases, " ")
    words = split.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(found)), split.value_lengths().to_numpy())
    codes = np.full((len(found), MOST_WORDS), -1, np.int64)
    codes[row, np.arange(len(row)) - split.offsets.to_numpy()[row]] = words.indices.to_numpy()
    base = len(words.dictionary) + 1
    lead = (lang.dictionary_encode().indices.to_numpy().astype(np.int64) * base + codes[:, 0]) * base + codes[:, 1]
    keys = np.column_stack([lead, codes[:, 2:]])
    n, is_open = (found[c].to_numpy() for c in ("n", "open"))
    for depth, rows, counts in equal_parts(keys, n, is_open, least):
        size = pa.array(np.full(len(rows), depth + 2, np.int32))
        columns = [lang.take(pa.array(rows)), _joined(words.dictionary, codes[rows, : depth + 2]), size, pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """`lang, phrase, words, f` of all words, and of all phrases of two to four words that occur
    `least` times or more in their language.

    A null text is empty, a null language `und`. Only A to Z are lower-cased. Pieces end at
    `.,;:!?` and line breaks, words at blanks and tabs; phrases stay within a piece.
    """
    spark = docs.sparkSession
    texts = docs.select("text", "lang")
    counted = stored(texts.mapInArrow(_counted, "lang string, word string, n long, block int, counts binary"), "word-counts")
    words = stored(counted.where("word is not null").groupBy("lang", F.col("word").alias("phrase")).agg(F.sum("n").alias("f")), "words")
    total = words.agg(F.sum("f")).first()[0] or 0
    hot = max(least, min(HOT_PLACES, total // 4096))
    flags = spark.sparkContext.broadcast(_busy_buckets(counted, least, hot))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (_suffixes(step, *flags.value) for step in _steps(batches))
        return _merged(found, ["lang", "phrase", "open"])

    route = F.when(F.col("open"), F.col("phrase")).otherwise(F.substring_index("phrase", " ", 2))
    found = (
        texts.mapInArrow(suffixes, "lang string, phrase string, open boolean, n long")
        .repartition(1 + total // PARTITION_WORDS, "lang", route)
        .mapInArrow(lambda batches: _frequent(batches, least), "lang string, phrase string, words int, n long")
        .groupBy("lang", "phrase", "words")
        .agg(F.sum("n").alias("f"))
        .where(F.col("f") >= least)
    )
    return words.select("lang", "phrase", F.lit(1).alias("words"), "f").union(stored(found, "phrases"))


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The `top` phrases of each language: `lang, rank, phrase, a, l, r, n, score`.

    A phrase of two to four words with `a` >= `least` occurrences is cut where its parts, which
    occur `l` and `r` times, explain it best: its score is the least 2,000,000 * a div (l + r) of
    its cuts, the first of equal ones. Phrases inside a longer one that has at least `covered`
    percent of their occurrences are left out. `n` counts the language's words. Ties are ranked
    by `a`, then by phrase. Arithmetic is exact.
    """
    counts = phrase_counts(docs, least)
    sizes = counts.where("words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = counts.where(F.col("f") >= least)
    phrases = frequent.where("words > 1").withColumn("split", F.split("phrase", " "))
    split = F.col("split")

    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", "split", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(split, 1, F.col("k")).alias("left"), _part(split, F.col("k") + 1, F.col("words")).alias("right"))
    side = lambda name, to: frequent.select("lang", F.col("phrase").alias(name), F.col("f").alias(to))
    wide = lambda c: c.cast("decimal(20,0)")
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide(F.col("a")), wide(F.col("l")) + wide(F.col("r")))
    scored = (
        cuts.join(side("left", "l"), ["lang", "left"])
        .join(side("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split, i, m), ' '))))")
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    own = (
        scored.join(longer, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
        .select("lang", "phrase", "a", "cut.*")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
