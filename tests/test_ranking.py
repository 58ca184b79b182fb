"""Ranking within groups by a global sort equals row_number over a window,
on rows built here: one hot group, small groups, NULL keys and tied sort values."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from bidscope.operators.ranking import rank_within


def test_rank_within_matches_row_number(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # About a third of the rows fall in one run; a few carry NULL keys or scores.
        run = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"r{i % 23}")
        rule = None if i % 89 == 0 else i % 2
        score = None if i % 13 == 0 else float(rnd.randint(0, 20))
        rows.append((run, rule, f"id{i:05d}", score))
    df = spark.createDataFrame(rows, "run_id string, rule_id int, listing_id string, score double").repartition(7)
    order = [F.coalesce(F.col("score"), F.lit(0.0)).desc(), F.col("listing_id").asc()]

    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = rank_within(df, ["run_id", "rule_id"], order)
        assert got.columns == df.columns + ["rank"]
        mine = {(r["run_id"], r["rule_id"], r["listing_id"]): r["rank"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("run_id", "rule_id").orderBy(*order)
    expected = {(r["run_id"], r["rule_id"], r["listing_id"]): r["rank"]
                for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert len(mine) == len(rows)
    assert mine == expected


def test_rank_within_empty_input(spark):
    df = spark.createDataFrame([], "run_id string, listing_id string")
    got = rank_within(df, ["run_id"], [F.col("listing_id").asc()])
    assert got.count() == 0
    assert got.columns == ["run_id", "listing_id", "rank"]
