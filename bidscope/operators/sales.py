"""What happens around a sale: reminders before it, and the next round where nobody bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.state import run_day


def round_outcomes(merged: DataFrame) -> DataFrame:
    """Per region, type and round, how many sales failed and how far the price then dropped.

    A stage is a listing at one round, as the last run that shows it there has it.
    It counts once its sale date lies before the last run.  It went on if a later
    run shows the listing at a higher round; the first such run gives the new price.
    """
    last_day = merged.agg(run_day(F.max("run_id")).alias("last_day"))
    stages = (merged.groupBy("listing_id", "bid_round")
              .agg(F.max_by(F.struct("run_id", "region", "property_type", "auction_date", "min_bid_price"), "run_id").alias("s"))
              .select("listing_id", "bid_round", "s.*").join(F.broadcast(last_day)).filter("auction_date < last_day"))
    # The first run at a higher round always follows one at another round, so only the rises are joined.
    before = F.lag("bid_round").over(Window.partitionBy("listing_id").orderBy("run_id"))
    rises = (merged.withColumn("before", before).filter("bid_round > before or before is null")
             .select("listing_id", F.col("run_id").alias("next_run"), F.col("bid_round").alias("next_round"), F.col("min_bid_price").alias("next_price")))
    following = (stages.select("listing_id", "bid_round", "run_id").join(rises, "listing_id")
                 .filter("next_run > run_id and next_round > bid_round")
                 .groupBy("listing_id", "bid_round").agg(F.min("next_run").alias("next_run"), F.min_by("next_price", "next_run").alias("next_price")))
    drop = F.when((F.col("next_price") > 0) & (F.col("min_bid_price") > 0), (1 - F.col("next_price") / F.col("min_bid_price")) * 100)
    return (stages.join(following, ["listing_id", "bid_round"], "left").groupBy("region", "property_type", "bid_round")
            .agg(F.count("*").alias("stages"), F.count("next_run").alias("went_on"),
                 (F.count("next_run") * 100 / F.count("*")).alias("went_on_pct"), F.avg(drop).alias("avg_drop_pct")))


def sale_reminders(merged: DataFrame, alerts: DataFrame, days: int = 3) -> DataFrame:
    """Alerted listings whose sale is 0 to ``days`` days away, once per rule, listing and sale date.

    A row of ``merged`` holds until the next run that brings the listing, so runs
    in between remind by it too.  A listing reminds only after the run that first
    alerted of it (``alerted_run``); a postponed sale has a new date and reminds again.

    Each row is matched with the runs of the few days before its sale by an
    equality on the day, so listings are never compared with all runs.
    """
    alerted = alerts.groupBy("rule_id", "listing_id").agg(F.min("run_id").alias("alerted_run"))
    rows = (merged.select("run_id", "listing_id", "auction_date", "min_bid_price")
            .withColumn("until", F.lead("run_id").over(Window.partitionBy("listing_id").orderBy("run_id")))
            .filter(F.col("auction_date") >= run_day("run_id")).withColumnRenamed("run_id", "since"))
    ahead = rows.join(alerted, "listing_id").withColumn("days_left", F.explode(F.sequence(F.lit(0), F.lit(days))))
    runs = merged.select("run_id").distinct().withColumn("day", run_day("run_id"))
    due = (ahead.withColumn("day", F.date_sub("auction_date", F.col("days_left"))).join(runs, "day")
           .filter("run_id >= since and run_id > alerted_run and (until is null or run_id < until)"))
    first = due.groupBy("rule_id", "listing_id", "auction_date", "alerted_run").agg(
        F.min_by(F.struct("run_id", "days_left", "min_bid_price"), "run_id").alias("r"))
    return first.select("r.run_id", "rule_id", "listing_id", "auction_date", "r.days_left", "r.min_bid_price", "alerted_run")
