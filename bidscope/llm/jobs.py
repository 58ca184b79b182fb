"""Jobs over the corpus tables, each a function of the session and the folder that holds them.

The operators return texts, ids and spans; these jobs reduce them to digests
where a result of the size of the corpus would serve nobody.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import (hosts, jaccard, licences, mixing, neighbours, packing, phrases, quality, runs, similar_vectors, substrings,
                          tokens, toxicity)
from bidscope.operators.ranking import rank_within

ACCEPT = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def tokenizer_path() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(folds: int) -> Column:
    """A fixed split of documents: the remainder of the id's checksum."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of an earlier one, and a digest of the rest."""
    return substrings.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn toxicity from; a third of the documents is held out."""
    return labels.where(fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))


def quality_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn quality from; a quarter of the documents is held out."""
    return labels.where(fold(4) != 2).select("doc_id", F.col("quality").alias("label"))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic."""
    labels = toxicity_labels(_table(spark, root, "labels"))
    return _scored(toxicity.score_toxicity(_table(spark, root, "documents"), labels), fold(3) == 1)


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality."""
    labels = quality_labels(_table(spark, root, "labels"))
    return _scored(quality.score_quality(_table(spark, root, "documents"), labels), fold(4) == 2)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard.near_duplicates(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of each document lie in the training sequences."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_path())


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of each document."""
    return licences.scan_licences(_table(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal vectors with the same label."""
    return similar_vectors.near_duplicate_vectors(_table(spark, root, "embeddings"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = _table(spark, root, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 20 = 0"))


def filtered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep, by address.

    The last number in an address is the document made from the page, whose
    labels say how the page turned out: bad if toxic or of low quality.
    """
    pages = _table(spark, root, "pages")
    document = F.regexp_extract("url", r"://[^/?#]*/(?:[^?#]*/)?(\d{1,18})(?:[/.?#]|$)", 1)
    bad = ((F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)).cast("int")
    labels = _table(spark, root, "labels").select("doc_id", bad.alias("bad"))
    made = pages.select("url", document.try_cast("long").alias("doc_id"))
    return hosts.judge_pages(pages.select("page_id", "url"), made.join(labels, "doc_id").select("url", "bad"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of each document, with digests of its ids and of the text decoded from them."""
    decoded = tokens.decode(tokens.encode(_table(spark, root, "documents"), tokenizer_path()), tokenizer_path())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix takes of each document, with sources in order weighing 1, 2, 3, 1, 2, 3 and so on."""
    docs = _table(spark, root, "documents")
    sources = rank_within(docs.select(F.col("source").cast("string").alias("source")).distinct(), [], [F.col("source").asc_nulls_last()])
    mix = mixing.mix_sources(docs, sources.select("source", ((F.col("rank") - 1) % 3 + 1).alias("weight")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The fixed phrases of each language."""
    return phrases.collocations(_table(spark, root, "documents"))


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document, the most often repeated one, and digests of all runs and of the collapsed text."""
    found = runs.collapse_runs(docs)
    times = lambda r: r["length"] / r["period"]
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(times(r) > times(best), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"))
