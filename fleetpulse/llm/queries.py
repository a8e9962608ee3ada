"""The corpus jobs over a folder of tables: each takes (spark, location) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import alignment, bpe, captures, identifiers, main_text, packing, perspectives, phrases, quality, sharding, simhash, toxicity
from fleetpulse.llm.tables import attach, table
from fleetpulse.plans.workspace import new_run_folder


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Identifiers in every document: counts by kind and all spans as `kind:start:end`.

    Counts and `base_sha256` cover those found by form; `spans` adds those found by context.
    """
    docs = table(spark, location, "documents")
    found = identifiers.find_identifiers(docs)
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    base = F.filter(spans, lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return attach(keys, found).select(
        "doc_id",
        *(count(kind) for kind in identifiers.KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = table(spark, location, "documents")
    measured = quality.with_measures(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))).drop("text")
    judged = quality.judge(measured, quality.repeated_lines(docs))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"
    )


def speaker_examples(spark: SparkSession, location: str) -> DataFrame:
    """Every conversation as training text from the view of each of its speakers."""
    return perspectives.rotate_perspectives(table(spark, location, "conversations"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Every document's place in a uniform shuffle over eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, location, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(rows, shards=8).select(
        "*", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(table(spark, location, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_severity(spark: SparkSession, location: str) -> DataFrame:
    """Expected severity of abuse in every document, by a model fitted on the labelled ones."""
    docs = table(spark, location, "documents")
    return toxicity.with_severity(docs, toxicity.fit_severity(docs, table(spark, location, "labels")))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Every page written to a web archive and read back through the archive's index."""
    pages = table(spark, location, "pages")
    folder = new_run_folder(spark, "archives")
    index = captures.write_index(captures.write_archives(pages, folder), folder)
    return captures.read_captures(pages, folder, index).drop("payload", "url")


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    vocabulary = word_vocabulary()
    encoded = bpe.encode_texts(table(spark, location, "documents"), vocabulary)
    return bpe.decode_texts(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, location, "documents"), word_vocabulary())


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, location, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every document, and how usual their links are."""
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    return alignment.align_texts(table(spark, location, "documents"), *paths, digest=True).withColumnRenamed("groups", "groups_sha256")


def common_phrases(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, location, "documents"))


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_vocabulary() -> str:
    """Path of the word vocabulary."""
    return vocabulary("word_bpe_49k.json")
