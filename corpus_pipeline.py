"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, location), where `location` holds the other tables, and works on
all documents that the stage before it kept. All but the last return the columns of documents.

A null text counts as empty, so the quality rules reject it. Repeated rows share one verdict and
meet in one near-duplicate class, of which one row stays. Empty tables stay empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import identifiers, packing, quality, simhash, toxicity
from fleetpulse.llm.queries import word_vocabulary
from fleetpulse.llm.tables import attach, stored, table
from fleetpulse.plans.workspace import new_run_folder


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Columns that the jobs read or change.
KNOWN = {"doc_id", "text", "lang", "source", "n_chars"}


def keeping_own_columns(stage: Stage) -> Stage:
    """A stage that leaves all other columns alone, even where the jobs use their names themselves."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
        apart = {c: f"_own_{c}" for c in docs.columns if c not in KNOWN}
        return stage(spark, docs.withColumnsRenamed(apart), location).withColumnsRenamed({new: old for old, new in apart.items()})

    return run


@keeping_own_columns
def without_abuse(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in which abuse of any grade is unlikely."""
    model = toxicity.fit_severity(docs, table(spark, location, "labels"))
    return toxicity.with_severity(docs, model, tuple(docs.columns)).where(~F.col("toxic")).select(docs.columns)


@keeping_own_columns
def of_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats everywhere."""
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    measured = quality.with_measures(keyed.select("doc_id", "text", "text_key")).drop("text")
    verdicts = quality.judge(measured, quality.repeated_lines(docs)).select("doc_id", "text_key", "kept", "repeated_lines")
    kept = attach(keyed, stored(verdicts, "verdicts").dropDuplicates(["doc_id", "text_key"])).where("kept")
    text = quality.without_lines(F.col("text"), F.col("repeated_lines"))
    return _with_text(kept, text, docs.columns)


@keeping_own_columns
def without_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One row of each near-duplicate class: that with the smallest id, where null ids come last.

    Rows are told apart by a key of their own, as ids can be null or repeated.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    classes = simhash.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = keyed.select("_row", "doc_id").join(classes, "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return keyed.join(first, "_row", "left_semi").select(docs.columns)


@keeping_own_columns
def without_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Every document, with the kind of each identifier in its place."""
    found = attach(docs.withColumn("text_key", F.xxhash64("text")), identifiers.find_identifiers(docs))
    return _with_text(found, identifiers.redact(F.col("text"), F.col("spans")), docs.columns)


@keeping_own_columns
def packed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, word_vocabulary())


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """`columns` of documents with a new text and the length that goes with it."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(columns) if "n_chars" in columns else changed.select(columns)


STAGES = [
    ("toxicity", without_abuse),
    ("quality rules", of_quality),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents of `location`, each written as Parquet and read by the next."""
    docs = table(spark, location, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
