"""The incremental job over runs that land one by one, late pages included, against the job over all of them at once."""

import os
import shutil

from pyspark.sql import functions as F

from bidscope import monitoring
from bidscope.plans import store as SO
from bidscope.plans.daily import run_days
from bidscope.sources.landing import PAYLOAD_COLUMN, SCHEMAS, read_table
from bidscope.streaming.incremental import current_listings, incremental_run, publish_manifest

FIRST, LAST = "20260105-c00", "20260114-c00"


def _land(spark, source, target, keep):
    """Copy the tables; of landed pages only those that ``keep`` chooses."""
    for file in os.listdir(source):
        name = file.removesuffix(".parquet")
        path = os.path.join(target, file)
        if name in PAYLOAD_COLUMN:
            read_table(spark, source, name).filter(F.col("run_id").between(FIRST, LAST) & keep).coalesce(1).write.mode("overwrite").parquet(path)
        elif not os.path.exists(path) and name in ("listings", "court_profiles", "board_profiles", "alert_rules", "movable_rules"):
            shutil.copy(os.path.join(source, file), path)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _outcome(spark, root, out):
    listings = _rows(current_listings(spark, root, out), "listing_id", "source", "min_bid_price", "created_at", "updated_at")
    outbox = _rows(SO.read_back(spark, os.path.join(out, "outbox")), "run_id", "feed", "rule_id", "listing_id", "channel", "rank")
    totals = _rows(SO.read_back(spark, os.path.join(out, "run_totals")), "run_id", "merged", "new_rows", "stored", "pruned")
    return listings, outbox, totals


def test_batches_and_late_pages_make_no_difference(spark, sf001, tmp_path):
    root, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(root)
    # A third of the pages of every run lands later, and all of the last three runs.
    _land(spark, sf001, root, (F.col("fetch_id") % 3 != 0) & (F.col("run_id") < "20260112"))
    incremental_run(spark, root, out, runs_per_batch=4)
    some = _outcome(spark, root, out)
    _land(spark, sf001, root, F.lit(True))
    incremental_run(spark, root, out, runs_per_batch=100)
    landed = _outcome(spark, root, out)
    run_days(spark, root, str(tmp_path / "batch"))
    assert landed == _outcome(spark, root, str(tmp_path / "batch")) and landed[1] and landed != some
    incremental_run(spark, root, out, runs_per_batch=1)
    assert _outcome(spark, root, out) == landed
    again = monitoring.listing_snapshot_at(spark, root, LAST, str(tmp_path / "again"))
    assert _rows(again, "listing_id", "source", "min_bid_price", "created_at", "updated_at") == landed[0]


def test_all_landed_runs_make_one_batch_unless_limited(spark, tmp_path):
    root, files = str(tmp_path / "landing"), lambda out: [f for f in os.listdir(tmp_path / out / "manifest") if f.startswith("part-")]
    for name in PAYLOAD_COLUMN:
        # Empty pages of 250 made-up runs.
        rows = spark.range(250).select(F.format_string("r%03d", "id").alias("run_id"))
        rows.select(*[(F.col(c.name) if c.name == "run_id" else F.lit(None)).cast(c.dataType).alias(c.name) for c in SCHEMAS[name]]) \
            .write.parquet(os.path.join(root, f"{name}.parquet"))
    publish_manifest(spark, root, str(tmp_path / "whole"))
    publish_manifest(spark, root, str(tmp_path / "cut"), runs_per_batch=100)
    assert len(files("whole")) == 1 and len(files("cut")) == 3
    assert spark.read.parquet(str(tmp_path / "whole" / "manifest")).count() == 250
