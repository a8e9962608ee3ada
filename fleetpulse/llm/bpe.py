"""Byte-pair encoding of whole texts, and decoding, for any vocabulary file of the tokenizers library.

Each batch of texts is split at blanks in Arrow, and only its distinct words are encoded; workers
remember them. Text that is too long for one
piece is cut, its parts are encoded in parallel, and the parts are joined in pairs: around each
join a window of text is encoded again, and grows until its tokens agree with those on both
sides. A pair-encoded text is one whose neighbouring tokens all stay apart when encoded
together, so agreement in one token on each side makes the joined tokens exact.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of one piece of a text; longer texts are spread over several tasks.
PIECE_CHARS = 1 << 17
#: Characters without a blank that are encoded at once; longer runs are halved.
RUN_CHARS = 1 << 12
_REMEMBERED = 500_000
_GROUP = 100
#: Texts that are encoded, and decoded, at once.
_ENCODED, _DECODED = 2500, 256


class Tokens(NamedTuple):
    """Token ids and the characters, from `start` to `end`, that each stands for."""

    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def part(self, low: int, high: int | None = None) -> Tokens:
        return Tokens(*(x[low:high] for x in self))


def _together(*parts: Tokens) -> Tokens:
    return Tokens(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def _agreement(old: Tokens, new: Tokens, low: int, high: int) -> tuple[int, int] | None:
    """Places in `old` and `new` of one equal token that starts within [low, high)."""
    a = np.flatnonzero((old.start >= low) & (old.start < high))
    for i in a[:64] if low else a[-64:]:
        for j in range(*np.searchsorted(new.start, [old.start[i], old.start[i] + 1])):
            whole = j == 0 or new.end[j - 1] <= new.start[j]
            if whole and new.ids[j] == old.ids[i] and new.end[j] == old.end[i] and (i == 0 or old.end[i - 1] <= old.start[i]):
                return int(i), int(j)
    return None


class TextEncoder:
    """Encodes and decodes with one vocabulary file, as the library does without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids("a,  b") != ids("a") + ids(",") + ids("b"):
            raise ValueError(f"{path}: blanks and punctuation must part tokens")
        self.known = pa.array([""])
        self.known_ids = pa.array([b""])

    def tokens(self, text: str, at: int = 0) -> Tokens:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        places = np.array(found.offsets, dtype=np.int64).reshape(-1, 2) + at
        return Tokens(np.array(found.ids, dtype="<u4"), places[:, 0], places[:, 1])

    def halves(self, text: str, low: int, high: int, most: int = RUN_CHARS) -> Tokens:
        """Tokens of text[low:high], encoded by halves and joined."""
        if high - low <= most:
            return self.tokens(text[low:high], low)
        cut = (low + high) // 2
        return self.join(text, self.halves(text, low, cut, most), self.halves(text, cut, high, most), low, cut, high)

    def join(self, text: str, left: Tokens, right: Tokens, low: int, cut: int, high: int) -> Tokens:
        """Tokens of text[low:high] from those of text[low:cut] and text[cut:high]."""
        reach = 32
        while True:
            # The window begins and ends where tokens do.
            a = left.start[max(0, np.searchsorted(left.start, cut - reach) - 1)] if len(left.ids) and cut - reach > low else low
            b = right.end[min(len(right.ids) - 1, np.searchsorted(right.end, cut + reach))] if len(right.ids) and cut + reach < high else high
            window = self.tokens(text[a:b], a)
            before = (0, 0) if a == low else _agreement(left, window, a, cut)
            after = (len(right.ids), len(window.ids)) if b == high else _agreement(right, window, cut, b)
            if before and after and before[1] <= after[1]:
                return _together(left.part(0, before[0]), window.part(before[1], after[1]), right.part(after[0]))
            reach *= 2

    def words(self, words: list[str]) -> list[bytes]:
        """The tokens of distinct words without blanks."""
        short = [w for w in words if len(w) <= RUN_CHARS]
        found = {w: self.halves(w, 0, len(w)).ids.tobytes() for w in words if len(w) > RUN_CHARS}
        for i in range(0, len(short), _GROUP):
            group = short[i : i + _GROUP]
            tokens = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            ids = np.array(tokens.ids, dtype="<u4").tobytes()
            starts = [x[0] for x in tokens.offsets]
            low, at = 0, 0
            for word in group:
                at += len(word) + 1
                high = bisect_left(starts, at, low)
                found[word] = ids[4 * low : 4 * high]
                low = high
        return [found[w] for w in words]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text as little-endian unsigned 32-bit integers; none for null."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        distinct = split.flatten().dictionary_encode()
        place = pc.index_in(distinct.dictionary, value_set=self.known)
        new = distinct.dictionary.filter(place.is_null())
        new_ids = pa.array(self.words(new.to_pylist()), pa.binary())
        known_ids = pa.concat_arrays([self.known_ids, new_ids])
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = len(self.known) + np.arange(len(new))
        if len(self.known) < _REMEMBERED:
            short = pc.less(pc.binary_length(new), 64)
            self.known = pa.concat_arrays([self.known, new.filter(short)])
            self.known_ids = pa.concat_arrays([self.known_ids, new_ids.filter(short)])
        ids = known_ids.take(pa.array(place[distinct.indices.to_numpy()]))
        # The ids of all words lie one after the other, so a text's end where its last word's do.
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int32)[split.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), ids.buffers()[2]])

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(x, dtype="<u4").tolist() for x in ids], skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a vocabulary file."""
    return TextEncoder(path)


def in_steps(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, so that few texts are held in several forms at once."""
    return (batch.slice(start, most) for start in range(0, batch.num_rows, most))


def cut_text(text: str, most: int = PIECE_CHARS) -> list[tuple[int, int, int]]:
    """Pieces [low, high) of a text with the number of the run that each belongs to.

    Cuts are made at blanks. Pieces between which there was none share a run.
    """
    low, run, pieces = 0, 0, []
    while len(text) - low > most:
        blank = max(text.rfind(" ", low, low + most), text.rfind("\n", low, low + most))
        high = blank + 1 if blank >= low else low + most
        pieces.append((low, high, run))
        run += blank >= low
        low = high
    return [*pieces, (low, len(text), run)]


def join_run(one: TextEncoder, texts: list[str], parts: list[Tokens]) -> Tokens:
    """Tokens of the texts put together, from the tokens of each, joined in pairs."""
    text, bounds = "".join(texts), np.cumsum([0, *map(len, texts)]).tolist()
    parts = [Tokens(p.ids, p.start + low, p.end + low) for p, low in zip(parts, bounds, strict=False)]
    while len(parts) > 1:
        joined = [one.join(text, parts[i], parts[i + 1], *bounds[i : i + 3]) for i in range(0, len(parts) - 1, 2)]
        parts, bounds = joined + parts[2 * len(joined) :], bounds[::2] + bounds[-1:] * (len(parts) % 2)
    return parts[0]


def encode_texts(docs: DataFrame, vocabulary: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """`doc_id` and `ids` of every text: little-endian unsigned 32-bit token ids, none for null.

    `vocabulary` is the path of a tokenizers file that every machine has. Texts of over
    `piece_chars` characters are encoded in pieces by several tasks. Repeated rows stay.
    """
    cut_schema = "row long, doc_id long, run long, alone boolean, low long, piece string"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for part in (part for batch in batches for part in in_steps(batch, _ENCODED)):
            yield pa.RecordBatch.from_arrays([part["doc_id"], encode(part["text"])], ["doc_id", "ids"])
            pa.default_memory_pool().release_unused()  # workers stay, and other tasks need the memory

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (r for batch in batches for r in batch.to_pylist()):
            pieces = cut_text(r["text"], piece_chars)
            sizes = Counter(run for _, _, run in pieces)
            for low, high, run in pieces:
                values = (r["row"], r["doc_id"], run, sizes[run] == 1, low, r["text"][low:high])
                types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(values, types, strict=True)],
                    ["row", "doc_id", "run", "alone", "low", "piece"],
                )

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = encoder(vocabulary)
        for batch in batches:
            found = []
            for alone, piece in zip(batch["alone"].to_pylist(), batch["piece"].to_pylist(), strict=True):
                # Only what must be joined needs to know where its tokens lie.
                found.append((one.encode(pa.array([piece]))[0].as_py(), b"", b"") if alone else [x.tobytes() for x in one.halves(piece, 0, len(piece))])
            for name, column in zip(("ids", "start", "end"), zip(*found, strict=True), strict=False):
                batch = batch.append_column(name, pa.array(column, pa.binary()))
            yield batch

    def join_pieces(group: pa.Table) -> pa.Table:
        one, out = encoder(vocabulary), []
        pieces = group.sort_by("low").to_pylist()
        for _, run in groupby(pieces, key=itemgetter("run")):
            run = list(run)
            if len(run) > 1:
                kinds = {"ids": "<u4", "start": np.int64, "end": np.int64}
                parts = [Tokens(*(np.frombuffer(p[k], dtype=t) for k, t in kinds.items())) for p in run]
                out.append(join_run(one, [p["piece"] for p in run], parts).ids.tobytes())
            else:
                out.append(run[0]["ids"])
        return pa.table({"doc_id": group["doc_id"][:1], "ids": pa.array([b"".join(out)], pa.binary())})

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    long = F.coalesce(F.length("text") > piece_chars, F.lit(False))
    joined = (
        docs.where(long)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(cut, cut_schema)
        .repartition("row", "low")
        .mapInArrow(encode_pieces, f"{cut_schema}, ids binary, start binary, end binary")
        .groupBy("row")
        .applyInArrow(join_pieces, "doc_id long, ids binary")
    )
    return docs.where(~long).mapInArrow(whole, "doc_id long, ids binary").union(joined)


def decode_texts(encoded: DataFrame, vocabulary: str, to: str = "decoded") -> DataFrame:
    """`doc_id`, `ids` and the text that the ids stand for, special tokens included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(vocabulary).decode
        for batch in batches:
            for part in in_steps(batch, _DECODED):
                yield part.append_column(to, pa.array(decode(part["ids"].to_pylist()), pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id long, ids binary, {to} string")
