"""Encoding, packing and archives: exact against the library, and exact round trips."""

import os
import random
from array import array
from collections import Counter, defaultdict
from hashlib import sha1

import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import bpe, captures, packing
from fleetpulse.plans.workspace import new_run_folder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def reference(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_joined_halves_equal_the_whole(vocabulary, reference):
    one, rng = bpe.TextEncoder(vocabulary), random.Random(4)
    for alphabet in ("abcdefgh", "=-", "0123456789", "aé́b", "日本語", "😀a", "aab"):
        for _ in range(40):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 150)))
            assert one.halves(text, 0, len(text), rng.choice([3, 8, 17])).ids.tolist() == reference(text)


def test_texts_equal_the_library_in_whole_and_in_pieces(spark, vocabulary, reference):
    texts = [None, "", "Two, words.", "x" * 700, "word " * 100, "=" * 333 + " end", "a,b. c\n,d ... e.", "<|endoftext|>a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (64, bpe.PIECE_CHARS):
        encoded = bpe.encode_texts(docs, vocabulary, piece_chars=size)
        rows = bpe.decode_texts(encoded, vocabulary).collect()
        assert {r.doc_id: array("I", bytes(r.ids)).tolist() for r in rows} == dict(enumerate(map(reference, texts)))
    tokenizer = Tokenizer.from_file(vocabulary)
    assert {r.doc_id: r.decoded for r in rows} == {i: tokenizer.decode(reference(t), skip_special_tokens=False) for i, t in enumerate(texts)}


def test_plan_uses_every_piece_and_fills_sequences():
    rng = random.Random(2)
    counts = Counter(min(64, max(1, int(rng.lognormvariate(3, 1)))) for _ in range(5000))
    plan = packing.plan_sequences(counts, capacity=64)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 64
        for x in lengths:
            used[x] += times
    assert used == counts
    assert sum(p.times for p in plan) <= sum(x * n for x, n in counts.items()) / 64 * 1.01 + 1


def test_packed_places_are_gapless(spark):
    pieces = spark.createDataFrame([(i, 1 + i * 7 % 20 if i % 3 else 9) for i in range(700)], "doc_id long, length long").repartition(6)
    sequences = defaultdict(list)
    for r in packing.pack(pieces, capacity=20).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, sequences.values())) == 700
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 20


def test_archives_round_trip_through_the_index(spark):
    long = "é" * 600
    pages = [(1, "http://a.example.com/x?q=1#f", long), (2, "http://b.example.com/", long), (3, None, None), (4, "bad url\r\n", "x"), (5, "http://a.example.com/x?q=1", "x"), (None, "http://c.example.com", "y" * 2000)]
    pages += [(i, "http://hot.example.com/", f"page {i}") for i in range(10, 60)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = new_run_folder(spark, "archive-test")
    index = captures.write_index(captures.write_archives(df, folder), folder, block_lines=4)
    rows = {r.page_id: r for r in captures.read_captures(df, folder, index).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        data, r = (html or "").encode(), rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), sha1(data).hexdigest())
        assert r.record_type == ("revisit" if page_id == 1 else "response") and r.refers_to == (2 if page_id == 1 else None)
        assert r.payload == (None if page_id == 1 else data)
    missing = spark.createDataFrame([(99, "http://a.example.com/none")], "page_id long, url string")
    assert captures.read_captures(missing, folder, index).count() == 0
