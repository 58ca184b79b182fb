"""What saved searches show: their overlap, stretches without rows, and listings that vanish before their sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.state import run_day

SEARCH = ["source", "search_name"]


def silent_searches(summaries: DataFrame) -> DataFrame:
    """Unbroken stretches of runs in which a search brought no rows or did not land at all.

    ``summaries`` has a row per run and search with its number of ``rows``.  Runs are
    numbered once; a stretch is then a gap between two numbers in which the search
    did bring rows, with one number before the first run and one after the last.
    """
    runs = summaries.select("run_id").distinct().withColumn("n", F.row_number().over(Window.orderBy("run_id")))
    # One row per run, so small enough for every task.
    seen = summaries.join(F.broadcast(runs), "run_id").select(*SEARCH, "n", (F.col("rows") > 0).alias("good"))
    ends = seen.select(*SEARCH).distinct().join(F.broadcast(runs.agg((F.max("n") + 1).alias("end"))))
    good = (seen.filter("good").select(*SEARCH, "n").union(ends.select(*SEARCH, F.lit(0))).union(ends.select(*SEARCH, "end")))
    gaps = (good.withColumn("before", F.lag("n").over(Window.partitionBy(*SEARCH).orderBy("n"))).filter("n - before > 1")
            .join(F.broadcast(ends.select("end").distinct())))
    empty = seen.filter(~F.col("good")).select(F.col("source").alias("_source"), F.col("search_name").alias("_name"), F.col("n").alias("at"))
    inside = ((F.col("source") == F.col("_source")) & F.col("search_name").eqNullSafe(F.col("_name"))
              & (F.col("at") > F.col("before")) & (F.col("at") < F.col("n")))
    found = gaps.join(empty, inside, "left").groupBy(*SEARCH, "before", "n", "end").agg(F.count("at").alias("landed"))

    for number, name in [(F.col("before") + 1, "first_run"), (F.col("n") - 1, "last_run"), (F.col("before"), "last_good_run")]:
        named = runs.select(F.col("n").alias("_n"), F.col("run_id").alias(name))
        found = found.join(F.broadcast(named), number == F.col("_n"), "left").drop("_n")
    length = (F.col("n") - F.col("before") - 1).cast("bigint")
    return found.select(*SEARCH, "first_run", "last_run", length.alias("runs"), (length - F.col("landed")).alias("not_landed"),
                        "last_good_run", (F.col("n") < F.col("end")).alias("ended"))


def search_overlap(rows: DataFrame) -> DataFrame:
    """How many listings each search shares with each other search of its source.

    Listings are first counted by the set of searches that found them.  There are
    few such sets, so pairs of searches are built from counts and never per listing.
    Rows without a listing id or search name are left out.
    """
    finders = (rows.filter("listing_id is not null and search_name is not null").groupBy("source", "listing_id")
               .agg(F.sort_array(F.collect_set("search_name")).alias("searches"))
               .groupBy("source", "searches").agg(F.count("*").alias("n")))
    found = finders.select("source", F.explode("searches").alias("search_name"), "searches", "n")
    own = F.when(F.size("searches") == 1, F.col("n")).otherwise(0)
    totals = found.groupBy(*SEARCH).agg(F.sum("n").alias("listings"), F.sum(own).alias("own_only"))
    pairs = (found.select(*SEARCH, F.explode("searches").alias("other_search"), "n").filter("search_name <> other_search")
             .groupBy(*SEARCH, "other_search").agg(F.sum("n").alias("shared")))
    return pairs.join(totals, SEARCH).select(*SEARCH, "other_search", "listings", "own_only", "shared",
                                             (F.col("shared") * 100 / F.col("listings")).alias("shared_pct"))


def vanished_listings(scan: DataFrame, pages: DataFrame, missing: DataFrame, merged: DataFrame) -> DataFrame:
    """Court listings that a complete search showed in its complete run before, that no page shows now, and whose sale lies ahead.

    A search that lacks a page in a run (``missing``) proves nothing there and is
    passed over.  Dates and prices are those of the run that showed the listing last.
    """
    shown = scan.filter(F.col("docid").isNotNull()).select("run_id", "profile_no", F.col("docid").alias("listing_id")).distinct()
    lacking = missing.select("run_id", F.split_part("target", F.lit("/"), F.lit(1)).cast("int").alias("profile_no")).distinct()
    complete = pages.select("run_id", "profile_no").distinct().join(lacking, ["run_id", "profile_no"], "left_anti")
    following = complete.withColumn("next_run", F.lead("run_id").over(Window.partitionBy("profile_no").orderBy("run_id")))
    expected = shown.join(following.filter("next_run is not null"), ["run_id", "profile_no"]).groupBy(
        F.col("next_run").alias("run_id"), "listing_id").agg(F.max("run_id").alias("last_run"))
    gone = expected.join(shown, ["run_id", "listing_id"], "left_anti")
    last = merged.select(F.col("run_id").alias("last_run"), "listing_id", "auction_date", "min_bid_price")
    return gone.join(last, ["last_run", "listing_id"]).filter(F.col("auction_date") >= run_day("run_id")).select(
        "run_id", "listing_id", "last_run", "auction_date", "min_bid_price")
