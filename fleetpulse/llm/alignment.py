"""Alignment of the tokens that two tokenizers make of the same text.

A byte-level BPE vocabulary (A) and a sentencepiece model (B) encode a space and the text. The
tokens of both are intervals of its bytes: sorted by start, a new group begins where a start
reaches the greatest end so far, and within a group every pair that overlaps is a link. Neither
tokenizer joins the end of one word to the space before the next, so each different word of a
batch is encoded and aligned once, and workers remember it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetpulse.llm.tables import stored
from fleetpulse.llm.words import Words, by_bytes, split_bytes, text_bytes

#: Bytes of text that a task handles at once, words that are encoded at once, and remembered.
STEP_BYTES, _ENCODED, _REMEMBERED = 1 << 24, 4096, 300_000
#: Pairs of ids that every worker holds; rarer ones are joined.
MOST_PAIRS = 1 << 21

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = pa.schema(
    [("word", pa.string()), *((name, pa.int64()) for name in _COUNTS), ("exact", pa.bool_()), ("groups", pa.large_binary()), ("links", pa.large_list(pa.int64()))]
)


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, those from 256 on for the other bytes in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _a_bytes(tokenizer: Tokenizer) -> list[bytes]:
    of = byte_of_character()
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(of[c] for c in t) if all(c in of for c in t) else t.encode() for t in tokens]


def _b_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


def split_words(texts: pa.Array) -> Words:
    """Texts cut at single spaces between two other characters, which both tokenizers part.

    Spaces before characters that may be blanks themselves stay within a word.
    """
    data, offsets = text_bytes(texts)
    blank = data <= 32
    cut = data == 32
    cut[1:] &= ~blank[:-1]
    cut[:-1] &= ~blank[1:] & ~np.isin(data[1:], [0xC2, 0xE1, 0xE2, 0xE3])
    some = offsets[:-1] < offsets[1:]
    cut[offsets[:-1][some]] = False
    cut[offsets[1:][some] - 1] = False
    return split_bytes(data, offsets, ~cut)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of `values` between neighbouring `bounds`."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


class Aligner:
    """Aligns words under two vocabularies and remembers them."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
        self.a = Tokenizer.from_file(a_path)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        self.tokens = [np.array(x, dtype=object) for x in (_a_bytes(self.a), _b_bytes(self.b))]
        self.lengths = [np.array([len(t) for t in x], dtype=np.int64) for x in self.tokens]
        # Every id as text, as it stands within and at the end of its side of a group.
        ids = [[f"{i}{mark}" for i in range(len(x))] for x, marks in zip(self.tokens, (",|", ",;"), strict=True) for mark in marks]
        self.texts = pa.array([t.encode() for part in ids for t in part], pa.large_binary())
        self.text_at = np.cumsum([0, *(len(part) for part in ids)])
        self.known = _ALIGNED.empty_table()

    def _encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B: the ids of all words, and how many each word has."""
        found = ([e.ids for e in self.a.encode_batch([" " + w for w in words], add_special_tokens=False)], self.b.encode(words, num_threads=1))
        return [(np.array([i for x in ids for i in x], dtype=np.int64), np.array([len(x) for x in ids], dtype=np.int64)) for ids in found]

    def align(self, words: list[str]) -> pa.Table:
        """Counts, groups and links of words, each with a space before it; none where bytes don't agree."""
        encoded = self._encode(words)
        expected = [b" " + w.encode() for w in words]
        exact = np.ones(len(words), dtype=bool)
        for (ids, counts), tokens in zip(encoded, self.tokens, strict=True):
            bounds = np.concatenate([[0], np.cumsum(counts)])
            parts = tokens[ids]
            if b"".join(parts) != b"".join(expected):
                exact &= [b"".join(parts[i:j]) == e for i, j, e in zip(bounds, bounds[1:], expected, strict=False)]
        ids, counts, ends = [], [], []
        for (found, n), lengths in zip(encoded, self.lengths, strict=True):
            found = found[np.repeat(exact, n)]
            ids.append(found)
            counts.append(np.where(exact, n, 0))
            ends.append(np.cumsum(lengths[found]))
        starts = [np.concatenate([[0], e[:-1]]) if len(e) else e for e in ends]

        # All tokens by start; a group begins where a start reaches the greatest end before it.
        side = np.repeat([0, 1], [len(x) for x in ids])
        start, end = np.concatenate(starts), np.concatenate(ends)
        order = np.lexsort((side, start))
        reached = np.maximum.accumulate(end[order])
        begins = np.ones(len(order), dtype=bool)
        begins[1:] = start[order][1:] >= reached[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(begins)

        word = np.concatenate([np.repeat(np.arange(len(words)), n) for n in counts])
        n_groups = np.bincount(word[order][begins], minlength=len(words))
        # As text: the ids of A, then those of B, group by group.
        order = np.argsort(2 * group + side, kind="stable")
        last = np.ones(len(order), dtype=bool)
        last[:-1] = np.diff((2 * group + side)[order]) != 0
        texts = self.texts.take(pa.array(self.text_at[2 * side[order] + last] + np.concatenate(ids)[order]))
        places = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)[np.concatenate([[0], np.cumsum(sum(counts))])]
        groups = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(places), texts.buffers()[2]])

        # Overlaps within groups: of each token of A with a run of tokens of B.
        low = np.searchsorted(ends[1], starts[0], side="right")
        many = np.searchsorted(starts[1], ends[0], side="left") - low
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        links = np.repeat(ids[0] << 32, many) | ids[1][np.repeat(low, many) + nth]
        n_links = np.bincount(word[: len(ids[0])], weights=many, minlength=len(words)).astype(np.int64)
        links = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_links)])), pa.array(links))
        return pa.table([pa.array(words, pa.string()), *map(pa.array, (*counts, n_groups, n_links, exact)), groups, links], schema=_ALIGNED)

    def words(self, words: pa.Array) -> pa.Table:
        """The alignment of each of some different words."""
        place = pc.index_in(words, value_set=self.known["word"])
        new = words.filter(place.is_null()).to_pylist()
        fresh = pa.concat_tables([_ALIGNED.empty_table(), *(self.align(new[i : i + _ENCODED]) for i in range(0, len(new), _ENCODED))])
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = len(self.known) + np.arange(len(new))
        found = pa.concat_tables([self.known, fresh]).combine_chunks()
        if len(self.known) < _REMEMBERED:
            self.known = pa.concat_tables([self.known, fresh.filter(pc.less(pc.binary_length(fresh["word"]), 64))]).combine_chunks()
        return found.take(pa.array(place))


@lru_cache(maxsize=2)
def aligner(a_path: str, b_path: str) -> Aligner:
    """This worker's aligner for two vocabulary files."""
    return Aligner(a_path, b_path)


class _Step:
    """The aligned words of a step, and which words each text has."""

    def __init__(self, one: Aligner, texts: pa.Array):
        words, _, self.bounds = split_words(texts)
        coded = words.dictionary_encode()
        self.codes = coded.indices.to_numpy()
        self.words = one.words(coded.dictionary)
        exact = self.words["exact"].to_numpy()
        #: Texts whose tokens of both kinds spell them out; others count as without tokens.
        self.exact = _sums(~exact[self.codes], self.bounds) == 0
        links = self.words["links"].combine_chunks()
        self.links = links.flatten().to_numpy()
        self.of_word = np.repeat(np.arange(len(self.words)), self.words["n_links"].to_numpy())

    def total(self, of_words: np.ndarray) -> np.ndarray:
        """Sums over the words of each text, 0 for those without tokens."""
        return np.where(self.exact, _sums(of_words[self.codes], self.bounds), 0)

    def groups(self) -> Iterator[bytes]:
        found = self.words["groups"].combine_chunks().take(pa.array(self.codes))
        places = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)[self.bounds]
        data = memoryview(found.buffers()[2] or b"")
        for low, high, exact in zip(places, places[1:], self.exact, strict=False):
            yield bytes(data[low : high - 1]) if exact and high > low else b""


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in by_bytes(batch, "text", STEP_BYTES)):
        yield part
        pa.default_memory_pool().release_unused()  # workers stay, and other tasks need the memory


def link_counts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How often each pair of ids is linked in all texts: `pair` (A's id * 2^32 + B's), `n`, and
    `best`, whether no other pair has more of the same id of B."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = aligner(a_path, b_path)
        for part in _steps(batches):
            step = _Step(one, part["text"])
            times = np.bincount(step.codes[np.repeat(step.exact, np.diff(step.bounds))], minlength=len(step.words))
            pairs, place = np.unique(step.links, return_inverse=True)
            n = np.bincount(place, weights=times[step.of_word], minlength=len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[n > 0]), pa.array(n[n > 0])], ["pair", "n"])

    counts = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1)), "link-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    return counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def align_texts(docs: DataFrame, a_path: str, b_path: str, digest: bool = False, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """Per row of documents: `doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`.

    `n_best` counts the links whose pair is the most frequent one of its id of B in all texts,
    `count_sum` adds up how often the pairs of all links are linked there. `groups` reads
    `a1,a2|b1;a3|b2,b3`, or is the SHA-256 of that with `digest`. Texts that are null or empty, or
    that the tokens of A or B don't spell out byte by byte, have zeros and empty `groups`.

    Workers hold the pairs that have more than a share of 1 / `most_pairs` of all links, of which there can't be
    more than `most_pairs`. Links of rarer pairs are joined to their counts.
    """
    spark = docs.sparkSession
    counts = stored(link_counts(docs, a_path, b_path), "link-ranks")
    size = counts.agg(F.count("*").alias("pairs"), F.coalesce(F.sum("n"), F.lit(0)).alias("links")).first()
    common = counts.where(F.col("n") > size["links"] // most_pairs) if size["pairs"] > most_pairs else counts
    held = common.toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast([held[c].to_numpy() for c in ("pair", "n", "best")])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, (pairs, n, best) = aligner(a_path, b_path), table.value
        for part in _steps(batches):
            step = _Step(one, part["text"])
            at = np.minimum(np.searchsorted(pairs, step.links), max(0, len(pairs) - 1))
            found = pairs[at] == step.links if len(pairs) else np.zeros(len(step.links), dtype=bool)
            of_word = np.searchsorted(step.of_word, np.arange(len(step.words) + 1))
            look = lambda values: _sums(np.where(found, values[at], 0) if len(pairs) else np.zeros(len(found)), of_word)
            columns = [step.total(self_count) for self_count in (*(step.words[c].to_numpy() for c in _COUNTS), look(best), look(n))]
            # Links whose pairs are not held, text by text.
            rare = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(_sums(~found, of_word))])), pa.array(step.links[~found]))
            lacking = step.total(_sums(~found, of_word))
            rare = rare.take(pa.array(step.codes[np.repeat(step.exact, np.diff(step.bounds))])).flatten()
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lacking)]).astype(np.int32)), rare)
            groups = [(sha256(g).hexdigest() if digest else g.decode()) if g else "" for g in step.groups()]
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["doc_id"], *map(pa.array, columns), pa.array(groups, pa.string()), rare],
                ["row", "doc_id", *_COUNTS, "n_best", "count_sum", "groups", "rare"],
            )

    numbers = [*_COUNTS, "n_best", "count_sum"]
    schema = f"row long, doc_id long, {', '.join(f'{c} long' for c in numbers)}, groups string, rare array<long>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = rows.mapInArrow(measure, schema)
    if size["pairs"] > most_pairs:
        measured = stored(measured, "alignments")
        rest = (
            measured.select("row", F.explode("rare").alias("pair"))
            .join(counts, "pair")
            .groupBy("row")
            .agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_n"))
        )
        more = {"n_best": "more_best", "count_sum": "more_n"}
        measured = measured.join(rest, "row", "left").withColumns({c: F.col(c) + F.coalesce(m, F.lit(0)) for c, m in more.items()})
    return measured.select("doc_id", *numbers, "groups")
