"""How a listing's price compares with similar ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.operators.normalize import SOURCE_COURT
from bidscope.operators.ranking import rank_within


def peer_value_gap(listings: DataFrame) -> DataFrame:
    """Each court listing's bid per square metre against the median appraisal of its region and type.

    Peers are all court listings of the same region and property type with an
    area and an appraisal, the listing included.  The median is exact: values are
    numbered within their group by a sort over all tasks (``rank_within``), so a
    region with most of the listings is not sorted in one.  ``gap_pct`` is positive
    where the bid is below the median.
    """
    group = ["region", "property_type"]
    rows = listings.filter((F.col("source") == SOURCE_COURT) & (F.col("area_m2") > 0)).select(
        "listing_id", *group,
        F.when(F.col("min_bid_price") > 0, F.col("min_bid_price") / F.col("area_m2")).alias("bid_per_m2"),
        F.when(F.col("appraisal_price") > 0, F.col("appraisal_price") / F.col("area_m2")).alias("value"))
    ranked = rank_within(rows.filter("value is not null").select(*group, "value", "listing_id"), group,
                         [F.col("value"), F.col("listing_id")])
    same = lambda a, b: F.col(f"{a}.region").eqNullSafe(F.col(f"{b}.region")) & F.col(f"{a}.property_type").eqNullSafe(F.col(f"{b}.property_type"))
    sizes = ranked.groupBy(*group).agg(F.count("*").alias("peers"))
    middle = F.expr("rank in ((peers + 1) div 2, (peers + 2) div 2)")
    medians = (ranked.alias("r").join(sizes.alias("s"), same("r", "s")).filter(middle).groupBy("s.region", "s.property_type", "peers")
               .agg(((F.min("value") + F.max("value")) / 2).alias("peer_median")))
    return rows.alias("l").join(medians.alias("m"), same("l", "m"), "left").select(
        "listing_id", "l.region", "l.property_type", "bid_per_m2", F.coalesce("peers", F.lit(0)).cast("bigint").alias("peers"),
        "peer_median", ((1 - F.col("bid_per_m2") / F.col("peer_median")) * 100).alias("gap_pct"))
