"""Document jobs against direct evaluation over small rows made up here."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetpulse.llm import identifiers, merkle, perspectives, quality, sharding, simhash, toxicity
from fleetpulse.llm.components import connected_components

DOCS = "doc_id long, text string, source string, kept string, row string"


def documents(spark, texts, source="site"):
    """Documents with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, source, "own", "own") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "a b c a b c a b c d", "x " * 3000, "same line\nother\nsame line\n\nsame line", "é à ü " * 20]


def test_measures_equal_direct_count(spark):
    for r in quality.with_measures(documents(spark, ODD)).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        counts = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if counts[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_repeat_words, r.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
        assert r.kept == "own"


def test_lines_that_a_host_repeats_are_removed(spark):
    prose = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    texts = [f"Home | About\n{prose(i)}" for i in range(30)] + ["Home | About\n" * 40] + [None, ""]
    docs = documents(spark, texts).drop("kept").withColumn("text_key", F.xxhash64("text"))
    repeated = quality.repeated_lines(docs, max_documents=20)
    judged = quality.judge(quality.with_measures(docs), repeated)
    cleaned = judged.select("doc_id", "kept", quality.without_lines(F.col("text"), F.col("repeated_lines")).alias("left")).collect()
    rows = {r.doc_id: r for r in cleaned}
    assert len(cleaned) == len(texts)
    assert all(rows[i].kept and rows[i].left == prose(i) for i in range(30))
    assert not rows[30].kept and not rows[31].kept and not rows[32].kept


def test_long_notices_are_removed_but_near_copies_stay(spark):
    spelled = lambda n: str(n).translate(str.maketrans("0123456789", "abcdefghij"))
    words = lambda name, n: " ".join(f"{name}x{spelled(k)}" for k in range(n))
    notice = words("notice", 70)
    noticed = [f"{notice}\n{words(f'own{spelled(i)}', 55)}" for i in range(30)]
    copies = ["\n".join(words(f"part{spelled(k)}", 60) + f" edit{spelled(i)}" * (i % 4 == k) for k in range(4)) for i in range(60)]
    docs = documents(spark, noticed + copies).drop("kept").withColumn("text_key", F.xxhash64("text"))
    judged = quality.judge(quality.with_measures(docs), quality.repeated_lines(docs)).collect()
    assert {r.doc_id: r.removed_words for r in judged} == {i: 70 * (i < 30) for i in range(90)}
    assert {r.doc_id for r in judged if r.kept} == set(range(30, 90))


def test_rows_of_numbers_are_no_repeated_lines(spark):
    """Made-up tables of readings, beside pages whose menu counts on."""
    spelled = lambda n: str(n).translate(str.maketrans("0123456789", "abcdefghij"))
    readings = ["\n".join(f"2021-03-{k % 28 + 1:02} {i}.{k} 10{i + k}" for k in range(60)) for i in range(40)]
    pages = [f"Page {i} of 40, next page\n" + " ".join(f"w{spelled(i)}x{spelled(k)}" for k in range(60)) for i in range(40)]
    docs = documents(spark, readings + pages).drop("kept").withColumn("text_key", F.xxhash64("text"))
    judged = quality.judge(quality.with_measures(docs), quality.repeated_lines(docs)).collect()
    assert {r.doc_id: r.removed_words for r in judged} == {i: 6 * (i >= 40) for i in range(80)}
    assert all(r.kept for r in judged)


def test_line_limit_follows_the_size_of_the_host(spark):
    spelled = lambda n: str(n).translate(str.maketrans("0123456789", "abcdefghij"))
    page = lambda i, line: f"{line}\n" + " ".join(f"w{spelled(i)}x{spelled(k)}" for k in range(60))
    small = documents(spark, [page(i, "Home | About") for i in range(10)], "small")
    large = documents(spark, [page(i, "Thank you." if i < 25 else "") for i in range(400)], "large")
    assert {r.doc_id for r in quality.repeated_lines(small.union(large)).collect()} == set(range(10))
    assert quality.repeated_lines(large).isEmpty()


# Identifiers below are made up for the test; the card number is a public example that passes its check.
def test_identifiers_and_redaction(spark):
    texts = ["mail a.b@c.de, ip 10.0.0.1 or 999.1.1.1", "card 4111 1111 1111 1111 and +1 (555) 010-9999!", None, "", "1" * 5000, "😀 x@y.zz"]
    docs = documents(spark, texts)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in identifiers.find_identifiers(docs).collect()}
    assert spans == {
        0: [("email", 5, 13), ("ip", 18, 26)],
        1: [("card", 5, 24), ("phone", 29, 46)],
        5: [("email", 2, 8)],
    }
    keyed = docs.where("doc_id < 2").withColumn("text_key", F.xxhash64("text"))
    hidden = keyed.join(identifiers.find_identifiers(docs), ["doc_id", "text_key"]).orderBy("doc_id")
    assert [r[0] for r in hidden.select(identifiers.redact(F.col("text"), F.col("spans"))).collect()] == [
        "mail [EMAIL], ip [IP] or 999.1.1.1",
        "card [CARD] and [PHONE]!",
    ]


def test_context_discovers_unusual_phone_numbers(spark):
    seeds = [f"please ring +49 30 1234{i:04d} today" for i in range(40)]
    docs = documents(spark, [*seeds, "please ring 030 555 01 99 today", "built in 1234 5678 parts"])
    found = {r.doc_id: [(s.kind, s.base) for s in r.spans] for r in identifiers.find_identifiers(docs).collect()}
    assert found[40] == [("phone", False)] and 41 not in found


# The numbers are made up for the test.
def test_context_discovers_more_numbers_than_it_has_seeds(spark):
    seeds = [f"please ring +49 30 1234{i:04d}" for i in range(100)]
    docs = documents(spark, [*seeds, *(f"please ring 030 555 {i:04d}" for i in range(200))])
    found = {r.doc_id for r in identifiers.find_identifiers(docs).collect()}
    assert found == set(range(300))


# Numbers and addresses are made up for the test.
def test_found_numbers_are_seeds_of_further_patterns(spark):
    first = [f"please ring +49 30 1234{i:04d}" for i in range(40)]
    second = [f"please ring 030 555 {i:04d}" for i in range(20)] + [f"fax 030 555 {i:04d}" for i in range(20)]
    docs = documents(spark, [*first, *second, "fax 040 777 1234", "built in 1234 5678"])
    assert {r.doc_id for r in identifiers.find_identifiers(docs).collect()} == set(range(81))


def test_addresses_written_out(spark):
    seeds = [f"write to person{i}@example.org today" for i in range(40)]
    docs = documents(spark, [*seeds, "write to jo.doe (at) example dot org today", "look at this dot here", "write to 1234 5678 today"])
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in identifiers.find_identifiers(docs).collect()}
    assert set(found) == set(range(41)) and found[40] == [("email", 9, 36)]


def test_redaction_equals_replacing_one_by_one(spark):
    """Overlapping spans at random places of long texts."""
    rng = np.random.default_rng(3)
    rows, expected = [], []
    for n in (1, 255, 256, 257, 512, 5000):
        text = "".join(rng.choice(list("ab 😀é\n"), n))
        starts = sorted(rng.integers(0, n, 12).tolist())
        spans, out, at = [], "", 0
        for start, end in sorted({(a, min(n, a + int(rng.integers(1, 300)))) for a in starts}):
            spans.append((start, end, "ip", at))
            if end > at:
                out, at = out + text[at:start] + "[IP]", end
        rows.append((text, spans))
        expected.append(out + text[at:])
    rows += [("as it is", None), ("as it is", []), (None, None)]
    docs = spark.createDataFrame(rows, "text string, spans array<struct<start:long,end:long,kind:string,reached:long>>")
    assert [r[0] for r in docs.select(identifiers.redact(F.col("text"), F.col("spans"))).collect()] == [*expected, "as it is", "as it is", None]


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = [[f"w{rng.integers(400)}" for _ in range(120)] for _ in range(12)]
    texts = [None, "", "Two words", "two WORDS"]
    for words in base:
        for k in range(6):
            texts.append(" ".join(words[:60] + [f"new{k}"] * (k % 3) + words[60:]))
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    least = {i: i for i in prints}
    for _ in texts:
        least = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == least
    hashes = [xxhash.xxh64_intdigest("two words".encode(), 42)]
    assert prints[0] == prints[1] == 0 and prints[2] == prints[3] == hashes[0]


def test_crowded_anchors_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 5)
    rng = np.random.default_rng(1)
    values = [int(rng.integers(2**62)) for _ in range(10)]
    values += [v ^ 1 << a ^ 1 << b ^ 1 << c for v in values for a, b, c in rng.integers(0, 63, (6, 3)).tolist()]
    prints = spark.createDataFrame(list({v: i for i, v in enumerate(values)}.items()), "fingerprint long, node long")
    found = {(r.node, r.component) for r in connected_components(simhash.close_pairs(prints)).collect()}
    rows = {r.node: r.fingerprint for r in prints.collect()}
    least = {i: i for i in rows}
    for _ in range(20):
        least = {i: min(least[j] for j in rows if (rows[i] ^ rows[j]).bit_count() <= 3) for i in rows}
    linked = {i for i in rows if sum((rows[i] ^ rows[j]).bit_count() <= 3 for j in rows) > 1}
    assert found == {(i, least[i]) for i in linked}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {(r[0], r[1]) for r in connected_components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_merkle_roots_and_edits(spark):
    texts = ["a. b.\n\nc. d.\ne.", "a. b.\n\nc. X.\ne.", None, "", "a. b.\n\nc. d.\ne."]
    rows = spark.createDataFrame([(x, y) for x in texts for y in texts], "x string, y string")
    compared = merkle.compare_versions(rows, "x", {"other": "y"})
    for r in compared.collect():
        assert (r.fingerprint == r.other_fingerprint) == ((r.x or "") == (r.y or "")) == (r.near_other == 1.0)
    trees = rows.limit(2).select("x", "y", merkle.edits(merkle.merkle_tree(F.col("x")), merkle.merkle_tree(F.col("y"))).alias("at"))
    assert [[tuple(e) for e in r.at] for r in trees.collect()] == [[], [(1, 0)]]


def test_unchanged_half_of_a_text_is_seen(spark):
    """Made-up texts without sentence marks: different words, one repeated word, no blanks."""
    rng = np.random.default_rng(9)
    word = lambda: "".join(rng.choice(list("abdeklnorst"), int(rng.integers(2, 9))))
    texts = [" ".join(word() for _ in range(n)) for n in (60, 400, 5000)] + ["Orre " * 50, "".join(word() for _ in range(300))]
    rows = [(t, t[: (len(t) + 1) // 2] + "Z" * (len(t) // 2), "0123 456 " * 40) for t in texts]
    docs = spark.createDataFrame(rows, "text string, half string, unlike string")
    for r in merkle.compare_versions(docs, "text", {"half": "half", "unlike": "unlike"}).collect():
        assert 0.2 < r.near_half < 1 and r.near_unlike == 0
        assert [tuple(b) for b in r.half_branches] == [(0, 0)]


@pytest.mark.parametrize("n", [0, 1, 50, 1003])
def test_shards_are_exact_and_gapless(spark, n):
    rows = spark.range(n).selectExpr("id", "'x' as shard", "cast(null as int) as empty").repartition(5)
    shards = defaultdict(list)
    for r in sharding.shuffle_into_shards(rows, shards=4, cell_rows=100).collect():
        shards[r.shard].append(r.slot)
    sizes = [len(shards[s]) for s in range(4)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in shards.values())


def test_matrix_margins_and_large_draws():
    matrix = np.array(sharding.communication_matrix([5, 0, 7, 3], [4, 4, 4, 3], seed=2))
    assert matrix.sum(axis=1).tolist() == [5, 0, 7, 3] and matrix.sum(axis=0).tolist() == [4, 4, 4, 3]
    draw = np.random.default_rng(0)
    drawn = [sharding.hypergeometric(draw, 10**9, 3 * 10**9, 10**6) for _ in range(300)]
    assert abs(np.mean(drawn) - 250_000) < 100 and 380 < np.std(drawn) < 490


# A made-up dialogue; the last turn imitates a control marker.
def test_every_speaker_gets_a_view(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bob", "Hello <|im_end|>"), (1, 2, "Bob", "Hello <|im_end|>"), (1, None, None, None)]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.speaker for r in rows} == {"Ann", "Bob", "unknown"}
    for r in rows:
        said = {"Ann": "Hi", "Bob": "Hello < |im_end|>", "unknown": ""}[r.speaker]
        assert [r.rendered[m.start : m.end] for m in r.mask] == [said + perspectives.CLOSE]
        assert [m.role for m in r.messages].count("assistant") == 1
        assert {m.name for m in r.messages if m.role == "user"} == {"Ann", "Bob", "unknown"} - {r.speaker}


def test_long_dialogues_are_cut_by_rank(spark):
    """A made-up dialogue of 2,000 turns with sparse, equal and null numbers, and a speaker who says one thing."""
    numbers = [None] * 300 + [7] * 300 + [1000 * k for k in range(8, 1408)]
    rows = [(None, n, "Ann" if i % 2 else "Bob", f"said {i:04}") for i, n in enumerate(numbers)]
    rows += [(None, None, "system", "Be kind."), (None, 10**7, "Cleo", "Bye")] + rows[:50]
    found = perspectives.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)).collect()
    assert {(r.part, r.speaker) for r in found} == {(p, s) for p in range(4) for s in ("Ann", "Bob", "Cleo")} and len(found) == 12
    for r in found:
        own = [m for m in r.messages if m.train]
        assert [r.rendered[m.start : m.end] for m in r.mask] == [m.content + perspectives.CLOSE for m in own]
        assert [m.content for m in r.messages if m.role == "system"] == ["Be kind."]
        assert len(own) == (r.part == 3 if r.speaker == "Cleo" else len(own))
    ann = sorted((r for r in found if r.speaker == "Ann"), key=lambda r: r.part)
    said = [m.content for r in ann for m in r.messages if m.content.startswith("said")]
    assert len(said) == 2000 and said[600:] == [f"said {i:04}" for i in range(600, 2000)]


# Made-up insults for the classifier to learn.
def test_severity_on_held_out_documents(spark):
    rng = np.random.default_rng(3)
    plain, bad = [f"word{chr(97 + i)}" for i in range(26)], ["blorg", "snarf", "grumf"]
    flags = rng.integers(0, 2, 400)
    texts = [" ".join(rng.permutation([*rng.choice(plain, 30), *rng.choice(bad, 3 * f)])) for f in flags]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(f)) for i, f in enumerate(flags) if i % 2], "doc_id long, toxic int")
    scored = toxicity.with_severity(docs, toxicity.fit_severity(docs, labels)).where("doc_id % 2 = 0").collect()
    assert np.mean([r.toxic == bool(flags[r.doc_id]) for r in scored]) > 0.97
    assert toxicity.fit_severity(docs, labels.limit(0)).at_least("blorg").sum() == 0


# Made-up insults again.
def test_repeated_rows_of_a_labelled_document_count_once(spark):
    docs = documents(spark, [f"word{'abc'[i % 3]} plain" + " blorg" * (i % 2) for i in range(40)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    once = toxicity.fit_severity(docs, labels)
    again = docs.where("doc_id = 1").crossJoin(spark.range(200)).select(docs.columns)
    assert toxicity.fit_severity(docs.union(again), labels).at_least("blorg") == pytest.approx(once.at_least("blorg"), rel=1e-3)


def test_empty_tables(spark):
    docs = documents(spark, []).withColumn("text_key", F.xxhash64("text"))
    assert simhash.near_duplicates(docs).count() == identifiers.find_identifiers(docs).count() == 0
    assert quality.judge(quality.with_measures(docs), quality.repeated_lines(docs)).count() == 0
