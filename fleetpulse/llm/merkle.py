"""Merkle fingerprints of documents: sentences under paragraphs under sections.

Equal roots mean equal texts. Where roots differ, the branches that differ say where the
texts were edited, and the share of equal leaves says how alike they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: A stretch without sentence marks is cut after a word that ends in one of these letters, at 24
#: to 64 characters, or at 64. So places depend on the words before them, not on the whole text.
_STRETCH = r"(?s).{24,64}?(?<=[den])\s|.{1,64}"


def _leaves(paragraph: Column) -> Column:
    """Hashes of a paragraph's sentences and table cells, long ones in stretches."""
    sentences = F.split(paragraph, r"(?<=[.!?:;|])\s+")
    return F.transform(F.flatten(F.transform(sentences, lambda s: F.regexp_extract_all(s, F.lit(_STRETCH), F.lit(0)))), lambda x: F.xxhash64(x))


def merkle_tree(text: Column) -> Column:
    """The tree of one text, an array of its sections; a null text has the tree of an empty one.

    Sections end at blank lines, paragraphs at line ends. Separators stay with the text before
    them, so that two texts have equal roots only if they are equal.
    """
    hashed = lambda x: F.sha2(x, 256)
    paragraph = lambda p: F.struct(hashed(p).alias("hash"), _leaves(p).alias("leaves"))
    sections = F.transform(
        F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)(?!\n)"), lambda s: F.transform(F.split(s, r"(?<=\n)"), paragraph)
    )
    return F.transform(sections, lambda p: F.struct(hashed(F.array_join(p["hash"], "")).alias("hash"), p.alias("paragraphs")))


def root(tree: Column) -> Column:
    """The hash over a tree's sections: the fingerprint by which texts are equal."""
    return F.sha2(F.array_join(tree["hash"], ""), 256)


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: twice the distinct leaves that two trees share, by those that they have."""
    leaves = lambda tree: F.array_distinct(F.flatten(F.flatten(F.transform(tree, lambda s: s["paragraphs"]["leaves"]))))

    def share(both):
        x, y = both["x"], both["y"]
        return 2.0 * F.size(F.array_intersect(x, y)) / F.greatest(F.size(x) + F.size(y), F.lit(1))

    # As an array's only element, the leaves are gathered once.
    shared = F.transform(F.array(F.struct(leaves(a).alias("x"), leaves(b).alias("y"))), share)[0]
    return F.when(root(a) == root(b), 1.0).otherwise(shared)


def edits(a: Column, b: Column) -> Column:
    """Where `b` differs from `a`: section and paragraph numbers, from 0, found by descending
    only into sections whose hashes differ. Equal texts give an empty array."""
    sections = F.greatest(F.size(a), F.size(b))

    def within(i):
        x, y = F.get(a, i), F.get(b, i)
        longest = F.greatest(F.coalesce(F.size(x["paragraphs"]), F.lit(0)), F.coalesce(F.size(y["paragraphs"]), F.lit(0)))
        differing = F.filter(
            F.sequence(F.lit(0), longest - 1), lambda j: ~F.get(x["paragraphs"]["hash"], j).eqNullSafe(F.get(y["paragraphs"]["hash"], j))
        )
        at = F.transform(differing, lambda j: F.struct(i.alias("section"), j.alias("paragraph")))
        return F.when(x["hash"].eqNullSafe(y["hash"]), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(at)

    return F.flatten(F.transform(F.sequence(F.lit(0), sections - 1), within))


def compare_versions(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprints of the column `text` and of other texts in the same row, and how alike they are.

    Adds `fingerprint`; for each name in `others`, which maps names to columns, also
    `<name>_fingerprint`, `near_<name>`, from 0 (no sentence in common) to 1 (equal), and
    `<name>_branches`, the sections and paragraphs that differ.
    """
    trees = {"_tree": merkle_tree(F.col(text))} | {f"_tree_{n}": merkle_tree(F.col(c)) for n, c in others.items()}
    compared = {f"near_{n}": likeness(F.col("_tree"), F.col(f"_tree_{n}")) for n in others}
    prints = {f"{n}_fingerprint": root(F.col(f"_tree_{n}")) for n in others}
    differing = {f"{n}_branches": edits(F.col("_tree"), F.col(f"_tree_{n}")) for n in others}
    added = {"fingerprint": root(F.col("_tree")), **prints, **compared, **differing}
    return docs.withColumns(trees).withColumns(added).drop(*trees)
