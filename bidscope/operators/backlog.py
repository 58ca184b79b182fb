"""What is still to be fetched, as far as the landed data shows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.sources.court import page_count

COLUMNS = ["kind", "run_id", "target", "attempts"]


def missing_court_pages(pages: DataFrame, usable: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pages of a run's search that its page counts promise but no usable fetch has brought.

    A search has the most pages that any of its usable pages reports, and at
    least one.  ``attempts`` counts the fetches of that page in that run.
    """
    search = ["run_id", "profile_no"]
    sizes = F.broadcast(profiles.select("profile_no", F.col("page_size").alias("default_size")))
    _, n_pages = page_count(F.col("total_cnt"), F.col("page_size"), F.col("default_size"))
    last = usable.join(sizes, "profile_no", "left").groupBy(*search).agg(F.max(n_pages).alias("last"))
    expected = pages.select(*search).distinct().join(last, search, "left").select(
        *search, F.explode(F.sequence(F.lit(1).cast("bigint"), F.coalesce("last", F.lit(1)))).alias("page_no"))
    tried = pages.groupBy(*search, "page_no").agg(F.countDistinct("fetch_id").alias("attempts"))
    return (expected.join(usable.select(*search, "page_no"), [*search, "page_no"], "left_anti").join(tried, [*search, "page_no"], "left")
            .select(F.lit("court_page").alias("kind"), "run_id", F.concat_ws("/", "profile_no", "page_no").alias("target"),
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))


def missing_targets(kind: str, asked: DataFrame, landed: DataFrame) -> DataFrame:
    """Targets that ``asked`` names and no good fetch has brought in any run.

    ``asked`` holds ``target`` and the ``run_id`` that asks; the first such run is
    returned.  ``landed`` holds ``target``, ``fetch_id`` and ``good`` of every fetch.
    Both sides are reduced to one row per target before they meet.
    """
    first = asked.groupBy("target").agg(F.min("run_id").alias("run_id"))
    tried = landed.groupBy("target").agg(F.countDistinct("fetch_id").alias("attempts"), F.bool_or("good").alias("good"))
    return first.join(tried, "target", "left").filter(~F.coalesce("good", F.lit(False))).select(
        F.lit(kind).alias("kind"), "run_id", "target", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))


def fetch_backlog(court: DataFrame, details: DataFrame, workbooks: DataFrame, lookups: DataFrame) -> DataFrame:
    """Everything to fetch, one row per target."""
    return reduce(DataFrame.unionByName, [df.select(*COLUMNS) for df in (court, details, workbooks, lookups)])
