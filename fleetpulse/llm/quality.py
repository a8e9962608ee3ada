"""Quality rules for documents, and lines that a host repeats on too many of them.

Menus, footers and notices recur across the documents of one host. Lines are normalised and
hashed, distinct documents are counted per host and line, lines above the limit are taken out,
and documents that keep too little of themselves are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import attach, stored

#: ASCII blanks, which alone separate words.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
_PLACE_BITS = 28


def words_of(text: Column) -> Column:
    """The words of a text; none for a null or blank one."""
    text = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, BLANKS))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` worked out once, also inside the lambdas of `use` and wherever
    the optimizer moves the expression."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many of a text's words lie in three-word windows that it has twice or more.

    Each window is one number, its hash above its place, so a plain sort puts equal windows
    side by side; their words are compared then. The places of repeated windows, in order,
    say how many words they cover.
    """
    places = 1 << _PLACE_BITS
    hashes = (1 << 63) - places  # no sign bit, so that differences of windows never overflow

    def windows(words: Column) -> Column:
        number = lambda w, i: (
            F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.lit(hashes)).bitwiseOR(i.cast("long"))
        )
        return F.sort_array(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), number))

    def near(ranked: Column) -> Column:
        close = lambda x, i: (F.get(ranked, i + 1) - x < places) | (x - F.get(ranked, i - 1) < places)
        return F.filter(ranked, close)

    def repeated(words: Column, near: Column) -> Column:
        def equals(x, i):
            p, q = ((z % places).cast("int") for z in (x, F.get(near, i)))
            same = [F.get(words, p + k) == F.get(words, q + k) for k in range(3)]
            return F.coalesce(same[0] & same[1] & same[2], F.lit(False))

        # Two neighbours on either side: another window with the same hash bits may lie between.
        found = F.filter(near, lambda x, i: equals(x, i - 1) | equals(x, i + 1) | equals(x, i - 2) | equals(x, i + 2))
        return F.sort_array(F.transform(found, lambda x: x % places))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda n, x: n + x)

    return _once(words, lambda w: _once(windows(w), lambda r: _once(near(r), lambda n: _once(repeated(w, n), covered))))


def with_measures(docs: DataFrame) -> DataFrame:
    """Adds `n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words` and `base_failed`.

    A document fails with under 50 words, or with over half of its words in repeated windows of
    three. A null text has no words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        docs.withColumn("_q_words", words_of(F.col("text")))
        .withColumns(
            {
                "n_words": F.size("_q_words").cast("long"),
                "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
                "n_dup_lines": duplicate_lines(F.col("text")).cast("long"),
                "n_repeat_words": repeated_words(F.col("_q_words")),
            }
        )
        .withColumn("base_failed", failed)
        .drop("_q_words")
    )


def _line_key(line: Column) -> Column:
    """Hash of a line without case, digits' values and runs of blanks.

    Lines made mostly of numbers are rows of data, which only their digits tell apart.
    """
    line = F.lower(F.regexp_replace(F.btrim(line), r"\s+", " "))
    plain = F.regexp_replace(line, r"(?<!\S)[^0-9\s]*+[0-9]\S*+", "")
    data = 2 * F.length(plain) < F.length(line)
    return F.xxhash64(F.when(data, line).otherwise(F.regexp_replace(line, "[0-9]+", "0")))


def _mark(words: Column) -> Column:
    """The least hash of a line's three-word windows, which a small edit seldom changes."""
    windows = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1)))
    return F.array_min(F.transform(windows, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))


def _pages(docs: DataFrame, max_documents: int) -> DataFrame:
    """Per row with words: `doc_id, text_key, host, content` and `shared`, its lines that more than
    `max_documents` different texts of the host have.

    Near copies have the same `content`: the mark of what a text has of its own or, where that is
    under a fifth of its words, of its longest line.
    """
    lines = (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            F.coalesce("source", F.lit("")).alias("host"),
            "text",
            F.monotonically_increasing_id().alias("row"),
        )
        # A second step: ids given beside explode() would number the lines.
        .select("doc_id", "text_key", "host", "row", F.explode(F.split("text", "\n")).alias("line"))
        .withColumn("split", words_of(F.col("line")))
        .where(F.size("split") > 0)
        .select("doc_id", "text_key", "host", "row", _line_key(F.col("line")).alias("line"), F.size("split").alias("words"), _mark(F.col("split")).alias("mark"))
    )
    lines = stored(lines, "lines")
    shared = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("text_key").alias("texts"))
        .where(F.col("texts") > max_documents)
        .select("host", "line", F.lit(True).alias("shared"))
    )
    own = F.col("shared").isNull()
    pages = lines.join(shared, ["host", "line"], "left").groupBy("row", "doc_id", "text_key", "host").agg(
        F.sum("words").alias("words"),
        F.sum(F.when(own, F.col("words"))).alias("own_words"),
        F.min(F.when(own, F.col("mark"))).alias("own_mark"),
        F.max(F.struct("words", "mark")).alias("longest"),
        F.collect_list(F.when(~own, F.struct("line", "words"))).alias("shared"),
    )
    content = F.when(5 * F.col("own_words") >= F.col("words"), F.col("own_mark")).otherwise(F.col("longest.mark"))
    return stored(pages.select("row", "doc_id", "text_key", "host", content.alias("content"), "shared"), "pages")


def repeated_lines(docs: DataFrame, max_documents: int = 5, max_share: float = 0.08) -> DataFrame:
    """Per document (`doc_id`, `text_key`), the lines that its host repeats on too many others.

    A line of any length is one that more than `max_share` of the host's (`source`) different
    documents have, and more than `max_documents` of them. Copies and near copies of a text count once: they are for near-duplicate
    removal to judge. Returns the lines' hashes and `removed_words`, the words they hold in the
    document.
    """
    pages = _pages(docs, max_documents)
    lines = pages.select("row", "doc_id", "text_key", "host", "content", F.explode("shared").alias("at")).select("*", "at.*").drop("at")
    hosts = pages.groupBy("host").agg(F.count_distinct("text_key").alias("texts"))
    frequent = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("content").alias("documents"))
        .where(F.col("documents") > max_documents)
        .join(hosts, "host")
        .where(F.col("documents") > max_share * F.col("texts"))
        .select("host", "line")
    )
    return (
        lines.join(frequent, ["host", "line"])
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_set("line").alias("lines"),
            # Repeated rows hold the same lines again.
            (F.sum("words") / F.count_distinct("row")).cast("long").alias("removed_words"),
        )
    )


def judge(measured: DataFrame, repeated: DataFrame, min_left: float = 0.5) -> DataFrame:
    """Adds `removed_words`, `repeated_lines` and `kept` to documents that have `n_words`, `base_failed` and
    `text_key`.

    Kept are documents that pass the base rules and keep at least `min_left` of their words
    once the repeated lines are out.
    """
    removed = F.coalesce("removed_words", F.lit(0).cast("long"))
    enough = F.col("n_words") - F.col("removed_words") >= min_left * F.col("n_words")
    return (
        attach(measured, repeated.withColumnRenamed("lines", "repeated_lines"))
        .withColumn("removed_words", removed)
        .withColumn("kept", ~F.col("base_failed") & enough)
    )


def without_lines(text: Column, lines: Column) -> Column:
    """A text without the lines whose hashes `lines` holds; unchanged where that is null."""
    left = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(lines, _line_key(x)))
    return F.when(lines.isNull(), text).otherwise(F.array_join(left, "\n"))
