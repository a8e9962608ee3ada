"""Phrase mining against direct counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from fleetpulse.llm.phrases import collocations, equal_parts

SCHEMA = "doc_id long, text string, lang string, n long"


def made_up_documents() -> list[tuple]:
    """Random words with set phrases among them; some rows are odd on purpose."""
    draw = random.Random(5)
    vocabulary = ["a", "of", "the", "Über", "x y", "big", "data", "New", "york", "city", "-", "it's"]
    phrases = ["new York City hall", "of the", "in spite of it", "ad hoc"]
    rows = []
    for i in range(300):
        words = [draw.choice(phrases) if draw.random() < 0.3 else draw.choice(vocabulary) for _ in range(draw.randrange(40))]
        text = "".join(w + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b"]) for w in words)
        rows.append((i, text, draw.choice(["en", "en", "de", None]), 0))
    return [*rows, (None, None, "en", 1), (1, "", None, 1), (2, " . ", "fr", 1), *rows[:20], (9, "of the " * 500, "en", None)]


def direct(rows, least: int, top: int) -> list[tuple]:
    f, n, out = defaultdict(Counter), Counter(), []
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in frequent.items()):
                continue
            cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_phrases_equal_direct_counts(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top in ((4, 25), (30, 2000)):
        expected = direct(rows, least, top)
        assert expected
        assert sorted(map(tuple, collocations(docs, least, top).collect())) == expected


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_parts_are_counted_and_rare_ones_abandoned():
    draw = np.random.default_rng(1)
    keys = np.column_stack([draw.integers(0, 5, 500), draw.integers(-1, 4, 500), draw.integers(-1, 3, 500)])
    keys[keys[:, 1] < 0, 2] = -1
    n = draw.integers(1, 4, 500)
    found = {tuple(keys[r, : d + 1]): c for d, rows, counts in equal_parts(keys, n, np.zeros(500, bool), 20) for r, c in zip(rows, counts)}
    expected = Counter()
    for key, times in zip(keys.tolist(), n.tolist()):
        for d in range(3):
            if min(key[: d + 1]) >= 0:
                expected[tuple(key[: d + 1])] += times
    assert found == {k: c for k, c in expected.items() if c >= 20}
