"""Personal identifiers in text: by their form, and by the words they stand between.

E-mail addresses, IP addresses, card and phone numbers are found by form. These seeds show
which words come before and after identifiers. Patterns (a word on one side) and instances (a
number or a written-out address in the text) form a graph whose scores are worked out in rounds:
a pattern is as good as the instances it meets, an instance as good as its patterns. Instances of
unusual form that good patterns surround are identifiers too, and seeds of further patterns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored

#: Order of the kinds in reports.
KINDS = ("email", "ip", "card", "phone")

# Leftmost longest matches in linear time: a match starts where its run of characters does, or
# where the match before it ended, and runs are never tried again from their middle.
_LOCAL = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]++"
_FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)*+",
    # Such as "name (at) host.com" or "name at host dot com".
    "address": rf"(?<!{_LOCAL}){_LOCAL}++(?: ?[(\[]at[)\]] ?{_HOST}(?:(?: ?[(\[]dot[)\]] ?| dot |\.){_HOST})++| at {_HOST}(?: dot {_HOST})++)",
}
_NEEDED = {
    "email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "number": "[0-9]", "address": r"[(\[ ]at[)\] ]",
}
#: Forms whose matches are identifiers only where their surroundings say so.
_UNSURE = ("number", "address")
_CONTEXT = 60


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    n = F.length(digits)

    def share(i):
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when((n - i) % 2 == 1, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.transform(F.sequence(F.lit(1), n), share), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: Column, text: Column) -> Column:
    """Whether a match of a form is an identifier; false for other numbers."""
    digits = _digits(text)
    n = F.length(digits)
    small = F.forall(F.split(text, r"\."), lambda x: (F.length(F.ltrim(x, F.lit("0"))) <= 3) & (F.right(x, F.lit(4)).cast("int") <= 255))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", small)
        .when(kind == "card", F.when(n.between(16, 19), passes_luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(8, 15))
        .otherwise(False)
    )


def occurrences(docs: DataFrame) -> DataFrame:
    """Every match of every form: `row, doc_id, text_key, kind, found, start, end, base` and the words around it.

    Places are code points, the end exclusive. `base` says whether the match is an identifier
    by its form; of the other matches, numbers and written-out addresses that touch no identifier
    stay. A neighbouring word that is too long for the context counts as none.
    """
    text = F.col("text")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.monotonically_increasing_id().alias("row"))
    matches = {f"_m_{k}": F.when(text.rlike(_NEEDED[k]), F.regexp_extract_all(text, F.lit(f"({p})"), F.lit(1))) for k, p in _FORMS.items()}
    rows = rows.withColumns(matches)
    rows = rows.withColumns({f"_g_{k}": F.when(F.size(f"_m_{k}") > 0, F.split(text, p)) for k, p in _FORMS.items()})

    def parts(kind):
        gaps = F.col(f"_g_{kind}")
        part = lambda m, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("i"),
            m.alias("found"),
            F.length(gaps[i]).alias("gap"),
            # The added blank shows whether a word is whole.
            F.right(F.concat(F.lit(" "), gaps[i]), F.lit(_CONTEXT)).alias("before"),
            F.left(F.concat(gaps[i + 1], F.lit(" ")), F.lit(_CONTEXT)).alias("after"),
        )
        # A lone digit is no card number; most of them fall out here.
        found = F.transform(f"_m_{kind}", part)
        return F.coalesce(found, F.array().cast("array<struct<kind:string,i:int,found:string,gap:int,before:string,after:string>>"))

    found = rows.select("row", "doc_id", "text_key", F.explode(F.concat(*(parts(k) for k in _FORMS))).alias("m")).select(
        "row", "doc_id", "text_key", "m.*"
    )
    in_order = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("found")).over(in_order)
    found = (
        found.withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("found"))
        .withColumn("base", _valid(F.col("kind"), F.col("found")))
        .where(F.col("base") | F.col("kind").isin(*_UNSURE))
    )
    # Both look back, as a growing frame is summed up once and a shrinking one again for each row.
    so_far = lambda order: Window.partitionBy("row").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    covered = F.max(F.when(F.col("base"), F.col("end"))).over(so_far(F.col("start")))
    following = F.min(F.when(F.col("base"), F.col("start"))).over(so_far(F.col("start").desc()))
    free = (F.coalesce(covered, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    word = lambda text, pattern: F.lower(F.regexp_extract(text, pattern, 1))
    return (
        found.withColumn("free", free)
        .where(F.col("base") | F.col("free") & ((F.col("kind") == "address") | F.length(_digits(F.col("found"))).between(7, 19)))
        .select(
            "row", "doc_id", "text_key", "kind", "found", "start", "end", "base",
            word(F.col("before"), r"\s(\S+)\s*$").alias("before"),
            word(F.col("after"), r"^\s*(\S+)\s").alias("after"),
        )
    )


def discover(found: DataFrame, **options) -> DataFrame:
    """Numbers and written-out addresses that patterns mark as identifiers: `found, kind`.

    Those found are seeds of the next generation of patterns, until one finds nothing new.
    E-mail addresses and numbers have patterns of their own. `options` go to `score`.
    """
    form = F.when(F.col("kind").isin("email", "address"), "address").otherwise("number")
    sides = F.array(
        *(F.when(F.col(side) != "", F.concat_ws(" ", form, F.lit(side), side)) for side in ("before", "after"))
    )
    edges = stored(
        found.select("found", F.when(F.col("base"), F.col("kind")).alias("seed"), F.explode(F.array_compact(sides)).alias("pattern")).distinct(),
        "identifier-patterns",
    )
    known = None
    while True:
        new = stored(score(edges, **options), "discovered")
        if new.isEmpty():
            return new if known is None else known
        known = new if known is None else known.union(new)
        seeds = edges.join(new, "found", "left").select("found", F.coalesce("seed", "kind").alias("seed"), "pattern")
        edges = stored(seeds, "identifier-patterns")


def score(edges: DataFrame, min_seeds: int = 5, min_score: float = 0.8, tolerance: float = 1e-3) -> DataFrame:
    """Instances without a `seed` kind that pass by their patterns: `found, kind`.

    `edges` are distinct `found, seed, pattern`. A pattern needs `min_seeds` different seeds of a
    kind. Its score is the mean score of its instances, with one bad instance added; an instance's
    score is the mean over its patterns, where words without enough seeds count nothing. Rounds go
    on until the scores are within about `tolerance` of where they lead. Instances pass at `min_score`.
    """
    scores = {k: f"score_{k}" for k in KINDS}
    enough = {k: F.col(f"seeds_{k}") >= min_seeds for k in KINDS}
    counted = edges.groupBy("pattern").agg(
        F.count("*").alias("n"), F.count("seed").alias("seeds"), *(F.count_if(F.col("seed") == k).alias(f"seeds_{k}") for k in KINDS)
    ).where(reduce(lambda a, b: a | b, enough.values()))
    # The score that a pattern ends with if its other instances have no other pattern.
    start = {s: F.when(enough[k], F.col(f"seeds_{k}") / (F.col("seeds") + 1)).otherwise(0.0) for k, s in scores.items()}
    patterns = stored(counted.withColumns(start), "pattern-scores")
    unseen = stored(edges.where("seed is null").join(patterns.select("pattern"), "pattern").select("pattern", "found"), "unseen-numbers")

    def instances(patterns: DataFrame) -> DataFrame:
        return unseen.join(patterns, "pattern").groupBy("found").agg(*(F.avg(s).alias(s) for s in scores.values()))

    before = None
    while True:
        sums = unseen.join(instances(patterns), "found").groupBy("pattern").agg(*(F.sum(s).alias(f"sum_{s}") for s in scores.values()))
        new = {
            f"new_{s}": F.when(enough[k], (F.col(f"seeds_{k}") + F.coalesce(f"sum_{s}", F.lit(0.0))) / (F.col("n") + 1)).otherwise(0.0)
            for k, s in scores.items()
        }
        moved = stored(patterns.join(sums, "pattern", "left").withColumns(new), "pattern-scores")
        step = moved.agg(F.max(F.greatest(*(F.abs(F.col(f"new_{s}") - F.col(s)) for s in scores.values())))).first()[0] or 0.0
        patterns = moved.select(*counted.columns, *(F.col(f"new_{s}").alias(s) for s in scores.values()))
        # Steps shrink by a steady factor, so the last two tell how far the scores have yet to go.
        if step < 1e-9 or before and step < before and step * step / (before - step) < tolerance:
            break
        before = step
    best = F.greatest(*(F.struct(F.col(s).alias("score"), F.lit(k).alias("kind")) for k, s in scores.items()))
    return instances(patterns).select("found", best.alias("best")).where(F.col("best.score") >= min_score).select("found", F.col("best.kind").alias("kind"))


def find_identifiers(docs: DataFrame, **options) -> DataFrame:
    """Per document with identifiers (`doc_id`, `text_key`): `spans`, sorted by kind and start.

    A span has `rank` (of its kind), `start`, `end`, `kind`, `base`, which is false for those
    that only their surroundings gave away, and `reached`, the furthest end of the spans before it
    in the text. `options` go to `discover`. A null or empty text has none; repeated rows share one
    entry.
    """
    found = stored(occurrences(docs), "identifiers")
    new = found.where("not base").drop("kind").join(discover(found, **options), "found")
    columns = ["doc_id", "text_key", "kind", "start", "end", "base"]
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank")
    before = Window.partitionBy("doc_id", "text_key").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    every = found.where("base").select(*columns).union(new.select(*columns)).distinct()
    every = every.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    span = F.struct(rank, "start", "end", "kind", "base", "reached")
    return every.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(span)).alias("spans"))


#: Code points of the pieces in which a text is looked up.
_PIECE = 256


def _between(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from `start` to `end` of a text in pieces; empty if there are none."""
    first, last = (start / _PIECE).cast("int"), ((end - 1) / _PIECE).cast("int")
    at, until = (start % _PIECE).cast("int"), ((end - 1) % _PIECE + 1).cast("int")
    one = F.substring(F.get(pieces, first), at + 1, until - at)
    middle = F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    several = F.concat(F.substring(F.get(pieces, first), at + 1, F.lit(_PIECE)), middle, F.left(F.get(pieces, last), until))
    return F.when(end <= start, "").when(first == last, one).otherwise(several)


def redact(text: Column, spans: Column) -> Column:
    """A text with the name of its kind in place of each identifier; unchanged where `spans` is null.

    Where identifiers overlap, the one that starts first hides the rest of its characters.
    """
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    shown = F.transform(
        F.filter(spans, lambda s: s["end"] > s["reached"]), lambda s: F.struct(*(s[c].alias(c) for c in ("start", "end", "kind", "reached")))
    )
    tag = lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))

    def redacted(pieces):
        parts = F.transform(F.array_sort(shown), lambda s: F.concat(_between(pieces, s["reached"], s["start"]), tag(s)))
        rest = _between(pieces, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
        return F.concat(F.array_join(parts, ""), rest)

    # As an array's only element, the pieces are cut once for all spans.
    whole = F.transform(F.array(pieces), redacted)[0]
    return F.when(F.size(spans) > 0, whole).otherwise(text)
