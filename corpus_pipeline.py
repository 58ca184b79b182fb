"""From raw documents to packed training sequences.

Good documents stay, toxic ones go, one document of each group of
near-duplicates stays, passages that an earlier document has are cut out, and
what is left is packed.  Each stage reads what the one before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import jaccard, packing, quality, substrings, toxicity
from bidscope.llm.jobs import ACCEPT, quality_labels, tokenizer_path, toxicity_labels
from bidscope.llm.scratch import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = quality_labels(spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    rejected = quality.score_quality(docs, labels).where(F.col("score") < 1 - ACCEPT)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without insults."""
    labels = toxicity_labels(spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    rejected = toxicity.score_toxicity(docs, labels).where(F.col("score") >= ACCEPT)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, once.

    Rows are compared one by one, also those that share a ``doc_id``.  Texts
    without words are repeats only under the same ``doc_id``; rows without a
    ``doc_id`` stay.
    """
    rows = saved(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered-rows")
    named = rows.where("doc_id is not null")
    groups = jaccard.near_duplicates(named.select(F.col("row_id").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_id")
    empty = F.col("n_shingles") == 0
    first = (groups.join(named.select("row_id", "doc_id"), "row_id")
             .groupBy(F.when(~empty, F.col("component_id")).alias("group"), F.when(empty, F.col("doc_id")).alias("empty_id"))
             .agg(F.min(F.struct("doc_id", "row_id")).alias("first")).select("first.row_id"))
    return named.join(first, "row_id", "left_semi").unionByName(rows.where("doc_id is null")).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; the others keep their text as it is."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    cut = substrings.remove_repeats(docs, carry=others)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return cut.select("row.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
