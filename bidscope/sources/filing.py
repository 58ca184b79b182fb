"""Landed pages filed by run, one copy each, so that a job reads only the runs it needs."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.plans import store as SO
from bidscope.sources.landing import PAYLOAD_COLUMN, SCHEMAS, dedup_fetches, read_table

TABLES = [*PAYLOAD_COLUMN, "retail_pages"]


def read_runs(spark: SparkSession, folder: str, name: str, run_ids: Sequence[str] | None = None) -> DataFrame:
    """The filed pages of a table, of the chosen runs only; other runs' files are not opened."""
    pages = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, name)).select(*SCHEMAS[name].names)
    return pages if run_ids is None else pages.filter(F.col("run_id").isin(list(run_ids)))


def file_pages(spark: SparkSession, root: str, folder: str, name: str) -> None:
    """Add the pages of a landing table that are not filed yet, each to its own run.

    Payloads of filed pages are not read again: they are told by their ids.
    """
    landed = read_table(spark, root, name)
    path = os.path.join(folder, name)
    filed = SO.try_read(spark, path, SCHEMAS[name])
    if filed is not None:
        landed = landed.join(filed.select("fetch_id"), "fetch_id", "left_anti")
    dedup_fetches(landed).write.mode("append").partitionBy("run_id").parquet(path)


def landing_summary(landed: DataFrame) -> DataFrame:
    """Per run: pages, further copies of them, and pages fetched on a later day than the run's."""
    pages = landed.groupBy("run_id", "fetch_id").agg(F.count("*").alias("n"), F.min("fetched_at").alias("fetched_at"))
    late = F.to_date("fetched_at") > F.to_date(F.substring("run_id", 1, 8), "yyyyMMdd")
    return pages.groupBy("run_id").agg(F.count("*").alias("pages"), F.sum(F.col("n") - 1).alias("copies"), F.count_if(late).alias("late"))
