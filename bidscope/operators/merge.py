"""Bag union of the three sources and the per-run merge to one row per listing id."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.operators.normalize import LISTING_COLUMNS, typed_listing


def union_sources(*frames: DataFrame) -> DataFrame:
    """All listing rows of every source, repeats kept, with ``run_id`` and ``ord``."""
    typed = [typed_listing(f, extra=("run_id", "ord")) for f in frames]
    return reduce(lambda a, b: a.unionByName(b), typed)


def merge_listings(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (run_id, listing_id), with all listing columns or only ``columns``.

    The kept row is the one with the highest opportunity score (NULL as 0), the
    earliest ``ord`` on ties.  For an id seen more than once, ``search_name``
    becomes the sorted distinct non-empty names joined by ','; a lone row keeps
    its own.  ``first_ord`` is the smallest ``ord``; ``seen`` counts merged rows.

    This is a single hash aggregation on (run_id, listing_id) with map-side partial
    aggregation, so an id repeated on many pages is combined before the shuffle.
    """
    data_cols = [c for c in columns or LISTING_COLUMNS if c != "listing_id"]
    key = F.struct(
        (-F.coalesce(F.col("opportunity_score"), F.lit(0.0))).alias("neg_score"),
        F.col("ord").alias("ord"),
    )
    names = F.filter(F.split(F.coalesce(F.col("search_name"), F.lit("")), ","), lambda x: F.length(x) > 0)
    agg = (rows
           .withColumn("_names", names)
           .groupBy("run_id", "listing_id")
           .agg(
               F.min_by(F.struct(*[F.col(c) for c in data_cols]), key).alias("row"),
               F.array_distinct(F.flatten(F.collect_set("_names"))).alias("_all_names"),
               F.min("ord").alias("first_ord"),
               F.count(F.lit(1)).alias("seen"),
           ))
    merged_name = F.when(F.col("seen") > 1, F.array_join(F.array_sort("_all_names"), ",")).otherwise(F.col("row.search_name"))
    return agg.select(
        "run_id", "listing_id",
        *[(merged_name if c == "search_name" else F.col(f"row.{c}")).alias(c) for c in data_cols],
        "first_ord", "seen",
    )
