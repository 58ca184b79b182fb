"""Steps that must stay cheap as tables grow.  All rows are made up for the tests."""

import os

import pandas as pd
from pyspark.sql import functions as F

from bidscope.functions import columns as C
from bidscope.operators.merge import merge_listings
from bidscope.operators.normalize import LISTING_COLUMNS
from bidscope.plans import store as SO
from bidscope.sources import pages as P
from bidscope.sources.landing import dedup_fetches


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_run_gets_one_small_file(spark, tmp_path):
    path = str(tmp_path / "out")
    rows = spark.range(0, 400, 1, 8).select("id", (F.col("id") % 5).cast("string").alias("run_id"))
    SO.write_table(rows, path, ("run_id",))
    assert [len([f for f in os.listdir(f"{path}/run_id={i}") if f.startswith("part-")]) for i in range(5)] == [1] * 5
    assert SO.read_back(spark, path).count() == 400


def test_json_is_parsed_once(spark):
    df = spark.createDataFrame([('{"a": 1}',), ("{} {}",), (None,)], "t string").select(C.json_documents("t", "string").alias("d"))
    assert _plan(df).count("from_json") == 1
    assert [r.d for r in df.collect()] == [['{"a":1}'], None, None]


def test_payloads_stay_where_they_are(spark, tmp_path):
    path = str(tmp_path / "pages")
    rows = spark.range(3000).select(F.col("id").alias("fetch_id"), F.sha2(F.col("id").cast("string"), 512).alias("body"))
    rows.union(rows.filter("fetch_id < 3")).write.parquet(path)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    try:
        df = dedup_fetches(spark.read.parquet(path))
        assert "SortMergeJoin" not in df._jdf.queryExecution().sparkPlan().toString()
        assert sorted(r.fetch_id for r in df.collect()) == list(range(3000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_extracted_rows_are_handed_over_in_small_frames():
    cells = "".join(f'<td data-table="{k}">x</td>' for k in ("number", "subject", "write", "date"))
    html = f'<table class="bbsList"><tbody>{f"<tr>{cells}</tr>" * 40}</tbody></table>'
    frames = list(P._extract_board(iter([pd.DataFrame({"fetch_id": range(50), "html": html})])))
    assert max(map(len, frames)) <= 500 and sum(map(len, frames)) == 2000


def test_merge_of_some_columns(spark):
    rows = [("r1", "a", 1.0, 7, 2), ("r1", "a", 3.0, 5, 1), ("r2", "a", 0.0, 9, 3)]
    df = spark.createDataFrame(rows, "run_id string, listing_id string, opportunity_score double, min_bid_price long, ord int")
    df = df.select("*", *[F.lit("x").alias(c) for c in LISTING_COLUMNS if c not in df.columns])
    some = merge_listings(df, ["min_bid_price"])
    assert "raw_json" not in _plan(some)
    assert sorted(some.select("run_id", "min_bid_price").collect()) == sorted(merge_listings(df).select("run_id", "min_bid_price").collect()) == [("r1", 5), ("r2", 9)]
