"""Aligned tokens against whole texts encoded at once and compared byte by byte."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetpulse.llm.alignment import align_texts, byte_of_character

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
#: Made up to hold every kind of blank, sign and script next to another.
TEXTS = [
    "The quick brown fox, jumps over 1234567 lazy dogs.", None, "", " ", "  two  spaces ", "line\nbreak \n x\r\n\ty", " no-break   b 　c",
    "naïve café – “quotes” … ½ ﬁ ①", "日本語 の テキスト です。 Привет мир", "<|endoftext|> <s> a </s> <0x0A>", "a ▁ b", "don't it's we'll", "\x00 \x01 \x7f", "😀 😀😀 x",
    "supercalifragilistic" * 30, "The the THE", "é ́x", "ﬁn", "x \u0085y", "a\x0b b \x1c c", "￿ �",
]


def direct(texts: list) -> list[tuple]:
    tokenizer, model, of = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B), byte_of_character()
    tokenizer.encode_special_tokens = True
    found = []
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode(text or "")
        spelt = [[bytes(of[c] for c in tokenizer.id_to_token(i)) for i in a]]
        spelt.append([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, model.id_to_piece(i)) for i in b)])
        if not text or any(b"".join(x) != f" {text}".encode() for x in spelt):
            found.append(([], [], [], ""))
            continue
        at = [[i for i, t in zip(ids, x) for _ in t] for ids, x in zip((a, b), spelt)]  # the id at each byte
        ends = [{sum(map(len, x[:k])) for k in range(1, len(x) + 1)} for x in spelt]
        cuts = sorted(ends[0] | ends[1])
        links = [(at[0][c - 1], at[1][c - 1]) for c in cuts]  # each stretch without an end is one overlap
        groups, i, j = [], 0, 0
        for cut in sorted(ends[0] & ends[1]):
            k, m = (next(n for n in range(len(x) + 1) if sum(map(len, x[:n])) == cut) for x in spelt)
            groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            i, j = k, m
        found.append((a, b, links, ";".join(groups)))
    counts = Counter(pair for *_, links, _ in found for pair in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (len(a), len(b), groups.count("|"), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for a, b, links, groups in found
    ]


@pytest.mark.parametrize("most_pairs", [1 << 20, 40])
def test_alignment_equals_direct_comparison(spark, most_pairs):
    texts = [*TEXTS, *TEXTS[:4]]
    docs = spark.createDataFrame([(i % 20, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, row long").repartition(3)
    expected = sorted((i % 20, *x) for i, x in enumerate(direct(texts)))
    assert sum(x[1] > 0 for x in expected) > 12
    assert sorted(map(tuple, align_texts(docs, A, B, most_pairs=most_pairs).collect())) == expected


def test_no_documents_have_no_alignment(spark):
    assert align_texts(spark.createDataFrame([], "doc_id long, text string"), A, B).collect() == []
