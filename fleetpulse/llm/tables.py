"""Tables that cut lineage between the steps of a job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans.workspace import new_run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once as Parquet in the shared folder and read back.

    What reads the result later never computes `df` again, so random draws and files written
    by its tasks stay as they are when executors are lost.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(os.path.join(location, f"{name}.parquet"))


def attach(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join of `facts` to documents by `doc_id` and `text_key`, where null ids are equal.

    Facts are about a document's text, so repeated rows share them, and rows that repeat an id
    with another text don't.
    """
    facts = facts.withColumnsRenamed({"doc_id": "_fact_doc", "text_key": "_fact_text"})
    same = docs["doc_id"].eqNullSafe(facts["_fact_doc"]) & (docs["text_key"] == facts["_fact_text"])
    return docs.join(facts, same, "left").drop("_fact_doc", "_fact_text")
