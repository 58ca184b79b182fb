"""What the goods of a customs lot are worth at retail prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_fetches(items: DataFrame, workbooks: DataFrame) -> DataFrame:
    """The items of each workbook's last fetch that has any, with the ``run_id`` of that fetch.

    A workbook that was fetched again would otherwise count its goods twice.
    """
    fetches = items.select("fetch_id").distinct().join(workbooks.select("fetch_id", "attachment_url", "fetched_at", "run_id"), "fetch_id")
    last = fetches.groupBy("attachment_url").agg(F.max(F.struct("fetched_at", "fetch_id", "run_id")).alias("f"))
    return items.join(last.select("f.fetch_id", "f.run_id"), "fetch_id")


def lot_valuation(items: DataFrame) -> DataFrame:
    """Per lot (workbook and auction number), what is asked and what retail would charge for the same goods.

    ``items`` hold their retail ``quote``.  Only items with a median price, a
    quantity and a price count on either side, so both sums cover the same goods;
    ``valued`` tells how many of the lot's ``items`` those are.  ``discount_pct`` is
    negative where the lot is dearer than retail.
    """
    valued = F.col("quote.median_price").isNotNull() & (F.col("quantity") > 0) & (F.col("auction_total_price") > 0)
    lots = items.groupBy("attachment_url", "auction_no").agg(
        F.count("*").alias("items"), F.count_if(valued).alias("valued"),
        F.sum(F.when(valued, F.col("auction_total_price"))).alias("asked"),
        F.sum(F.when(valued, F.col("quote.median_price") * F.col("quantity"))).alias("retail"))
    return lots.withColumn("discount_pct", F.when(F.col("retail") > 0, (1 - F.col("asked") / F.col("retail")) * 100))
