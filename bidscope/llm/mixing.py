"""Mix text sources to target weights: how many words of each document the mix takes.

Every document gets a fixed place between 0 and 2**60 from a hash.  A source
that is to give a part of its words gives those of the documents below a
threshold.  The threshold comes from a histogram of words by source and place;
only the bucket that it falls into is divided further, until it holds a single
place.  Documents are never sorted, and a smaller budget always takes a subset
of what a larger one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.scratch import saved

# Times that a source may be repeated.
CEILING = 3
# Bits of a place, and those that one histogram tells apart: 4096 buckets a source.
PLACE_BITS = 60
STEP_BITS = 12


def targets(sources: DataFrame, ceiling: int = CEILING) -> DataFrame:
    """Words that each source is to give: ``source``, ``source_size`` and ``target``.

    ``sources`` has one row per source with ``source``, ``source_size`` and a
    positive ``weight``.  All sources together give as many words as they have,
    shared by weight.  A source gives at most ``ceiling`` times its words; what it
    cannot give is shared by weight among the others.
    """
    sources = saved(sources.select("source", F.col("source_size").cast("long").alias("source_size"),
                                   F.col("weight").cast("double").alias("weight")), "sources")
    most = F.col("source_size") * F.lit(float(ceiling))
    per_weight, full = 0.0, -1
    while True:
        # A source that is full stays full: the others' share only grows.
        is_full = most <= F.col("weight") * per_weight
        state = sources.agg(
            F.sum("source_size").alias("all"), F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, most).otherwise(0.0)).alias("given"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("weights")).first()
        if state["full"] == full or not state["weights"]:
            return sources.select("source", "source_size", F.least(most, F.col("weight") * per_weight).alias("target"))
        full, per_weight = state["full"], (state["all"] - state["given"]) / state["weights"]


def _thresholds(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Where each source's last, partial round ends: ``place``, and how many of its ``words`` there are ``left`` to take."""
    edge = plan.select("source", "rest", F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("before"))
    filled = rows.where("size > 0").select("source", "place", "size")
    for bits in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
        around = edge.select(F.col("source").alias("_source"), "rest", "bucket", "before")
        inside = filled.join(around, F.col("source").eqNullSafe(F.col("_source"))
                             & (F.shiftright("place", bits + STEP_BITS) == F.col("bucket")))
        buckets = inside.groupBy("source", "rest", "before", F.shiftright("place", bits).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("place").alias("place"), F.max("place").alias("last"))
        upto = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edge = saved(buckets.withColumn("upto", upto).where("upto - words <= rest and rest < upto")
                     .select("source", "rest", "bucket", (F.col("upto") - F.col("words")).alias("before"), "words", "place", "last"),
                     "thresholds")
        if edge.where("place < last").isEmpty():
            break
    return edge.select("source", "place", "words", (F.col("rest") - F.col("before")).alias("left"))


def mix_sources(docs: DataFrame, weights: DataFrame, ceiling: int = CEILING, seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has ``source`` and
    ``weight``, one row for every source of ``docs``.  Returns ``doc_id``, ``source``,
    ``size`` (words of the text), ``source_size``, ``target`` (words that the source
    is to give, see ``targets``) and ``taken``.  A document is taken whole, up to
    ``ceiling`` times, except the one at the threshold, which gives the words that
    its source still owes; so a source meets its target to the word.

    A null source is a source of its own.  Null and empty texts have no words, so
    nothing is taken from them.  Repeated rows share a place; at a threshold they
    share what is owed, each rounded.  The same input and ``seed`` give the same
    mix.  An empty table gives an empty one; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 64 - PLACE_BITS).alias("place")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(0)
    plan = saved(targets(weighted, ceiling).withColumn("whole", whole)
                 .withColumn("rest", budget - F.col("whole") * F.col("source_size")), "plan")
    ends = _thresholds(rows, plan).select(F.col("source").alias("_end"), F.col("place").alias("end"), "words", "left")
    plan = saved(plan.join(ends, F.col("source").eqNullSafe(F.col("_end")), "left").withColumnRenamed("source", "_source"), "ends")
    part = (F.when(F.col("place") < F.col("end"), F.col("size"))
            .when(F.col("place") == F.col("end"), F.round(F.col("left") * (F.col("size") / F.col("words"))).cast("long")).otherwise(0))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") * F.col("size") + part).alias("taken"))
