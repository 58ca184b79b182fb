"""Row numbers within groups without sorting a whole group in one task.

``row_number()`` over ``Window.partitionBy(g)`` moves every row of a group to
one task and sorts it there, so one hot group (a run that brings a third of
all new listings, say) bounds the whole step by a single task's memory and
time.  ``rank_within`` numbers the same rows with a global sort instead: the
range shuffle of ``orderBy`` samples the keys and spreads a large group over
several partitions, each partition numbers its rows in order, and a small
table of per-partition counts turns those local positions into numbers within
the group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.plans.store import saved


def rank_within(df: DataFrame, by: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... within each group of ``by`` in ``order``.

    Equal to ``row_number().over(Window.partitionBy(*by).orderBy(*order))``
    when ``order`` is a total order within each group; callers end ``order``
    with a unique key so the numbering is reproducible.  Group keys may be
    NULL (a NULL key is its own group).

    The sorted, position-tagged rows are written once, so the count table
    and the final numbering read the same rows in the same order even if a
    task is retried.  The count table holds one row per (partition, group) the
    partition touches: at most the number of partitions plus the number of
    groups, since the sort makes each group a contiguous range.
    """
    cols = df.columns
    tagged = saved(df.orderBy(*[F.col(c).asc_nulls_first() for c in by], *order)
                   .select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_pos")))
    spans = (tagged.groupBy("_part", *by)
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(F.col("_part").alias("_g_part"), *[F.col(c).alias(f"_g_{c}") for c in by], "_first",
                         F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in by],
                  F.col("_part") == F.col("_g_part"))
    joined = tagged.join(spans, same, "inner")
    number = (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return joined.select(*cols, number.alias(name))
