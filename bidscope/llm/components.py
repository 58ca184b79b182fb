"""Connected components of a graph whose edges are rows.

Alternating star steps: each node hands its larger neighbours to its smallest
neighbour, then each node hands its smaller neighbours to the smallest of them.
Every step keeps components as they are and flattens them, until each node is
linked straight to the smallest id of its component.  A hub with a third of all
edges is pre-aggregated before the shuffle and split by the skew join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.scratch import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the columns ``a`` and ``b`` of ``edges``.

    ``component`` is the smallest id reachable.  Self-links and repeated links
    are fine; rows with a null end are ignored.  Ids without a link to another
    id have no row.
    """
    spark = edges.sparkSession
    now = saved(edges.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")).distinct(), "links")
    before = None
    while True:
        now = saved(_small_star(_large_star(now)).distinct(), "stars")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before or not state[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = tuple(state)
