"""Incremental processing of landed runs with Structured Streaming.

Merging, caps and retention look at whole runs in order, so the stream is not
over payload rows but over a manifest: each of its files names the next few
runs that landed something new.  ``foreachBatch`` runs the daily job over them,
starting from the table as it stood before the day of the first of them.

Pages may land days late.  Their run is then named again, and it and all later
runs are done again from the table before it, so the outcome is the same as if
every page had been there in time, whatever the order and size of the batches.

A restart resumes from the stream's checkpoint.  Every output replaces the rows
of the runs it holds, so a batch that is repeated adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import state as ST
from bidscope.plans import store as SO
from bidscope.plans.daily import run_days
from bidscope.sources.landing import PAYLOAD_COLUMN, read_table

MANIFEST = "run_id string, landed long"


def publish_manifest(spark: SparkSession, root: str, out: str, runs_per_batch: int | None = None) -> None:
    """Name the runs with rows that no manifest file counts yet, in order, ``runs_per_batch`` or all of them to a file.

    The files are written one after another, because the stream takes them by age.
    """
    landed = None
    for name in PAYLOAD_COLUMN:
        r = read_table(spark, root, name).groupBy("run_id").agg(F.count("*").alias("landed"))
        landed = r if landed is None else landed.unionByName(r)
    landed = landed.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(F.sum("landed").alias("landed"))
    path = SO.table_path(out, "manifest")
    have = SO.try_read(spark, path, MANIFEST)
    if have is not None:
        counted = have.groupBy("run_id").agg(F.max("landed").alias("counted"))
        landed = landed.join(counted, "run_id", "left").filter(F.coalesce(F.col("landed") > F.col("counted"), F.lit(True)))
    # One row per run that landed something.
    fresh = sorted(tuple(r) for r in landed.select("run_id", "landed").collect())
    size = runs_per_batch or max(len(fresh), 1)
    for at in range(0, len(fresh), size):
        spark.createDataFrame(fresh[at:at + size], MANIFEST).coalesce(1).write.mode("append").parquet(path)


def _versions(spark: SparkSession, out: str) -> DataFrame | None:
    return SO.try_read(spark, SO.table_path(out, "listings_versions"))


def current_listings(spark: SparkSession, root: str, out: str, run_id: str | None = None) -> DataFrame:
    """The listings table after ``run_id``, or after all processed runs."""
    stored, versions = read_table(spark, root, "listings"), _versions(spark, out)
    return stored if versions is None else ST.table_after(stored, versions, run_id)


def incremental_run(spark: SparkSession, root: str, out: str, *, runs_per_batch: int | None = None,
                    alert_rule_id: int = 1, movable_rule_id: int = 1, retain_months: int = 3) -> DataFrame:
    """Process every run that has landed anything new; returns the current listings table.

    The stream runs with ``availableNow``, so it processes what has landed and
    stops; run it again (or on a schedule) as new pages land.  A restart resumes
    from the checkpoint under ``<out>/_checkpoints/runs``.

    All runs that have landed since are processed in one batch, because each
    batch reads the landing tables and the table's versions again.  With
    ``runs_per_batch`` a long backlog is cut up, so that less is done again
    after a failure; the outcome is the same.
    """
    publish_manifest(spark, root, out, runs_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Whole days are done again, so that every file replaced is made anew.
        first = batch.agg(F.min(F.substring("run_id", 1, 8)).alias("first")).first()["first"]
        if first is None:
            return
        runs, state, known = batch.select("run_id"), None, None
        versions = _versions(spark, out)
        if versions is not None:
            done = SO.read_back(spark, SO.table_path(out, "run_totals"))
            runs = runs.union(done.filter(F.col("run_id") >= first).select("run_id"))
            # Written out, because the runs' own versions are about to be replaced.
            before = versions.filter(F.col("run_id") < first)
            stored = read_table(spark, root, "listings")
            state = SO.saved(ST.table_after(stored, before))
            known = SO.saved(stored.select("listing_id").union(before.select("listing_id")).distinct())
        run_days(spark, root, out, runs=SO.saved(runs.distinct()), state=state, known=known,
                 alert_rule_id=alert_rule_id, movable_rule_id=movable_rule_id, retain_months=retain_months)

    query = (spark.readStream.schema(MANIFEST)
             .option("maxFilesPerTrigger", 1)
             .parquet(SO.table_path(out, "manifest"))
             .writeStream.foreachBatch(process)
             .option("checkpointLocation", SO.table_path(out, "_checkpoints", "runs"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_listings(spark, root, out)
