"""Enrichment, regulated-goods flags, messages and the raw-record write-back,
checked on small rows built here (including NULLs and broken records)."""

import json

from pyspark.sql import functions as F

from bidscope.operators import enrich as EN

SAMPLE = "array<struct<item_name:string,spec:string,hs_name:string>>"


def test_with_enrichment_keeps_other_keys(spark):
    df = spark.createDataFrame([('{"title": "한글 제목", "n": 3, "item_samples": [1], "nested": {"a": [1, null]}}',)],
                               "raw string")
    samples = F.array(F.struct(F.lit("x").alias("item_name"), F.lit(None).cast("double").alias("auction_unit_price")))
    compare = F.struct(F.lit(1.5).alias("discount_vs_market_pct"))
    out = df.select(
        EN.with_enrichment(F.col("raw"), samples, compare, F.lit(None).cast("struct<s:string>"), F.lit(True)).alias("a"),
        EN.with_enrichment(F.col("raw"), samples, compare, F.lit(None).cast("struct<s:string>"), F.lit(False)).alias("b"),
    ).first()
    a = json.loads(out["a"])
    assert a["title"] == "한글 제목" and a["n"] == 3 and a["nested"] == {"a": [1, None]}
    assert a["item_samples"] == [{"item_name": "x", "auction_unit_price": None}]
    assert a["market_compare"] == {"discount_vs_market_pct": 1.5} and a["market_status"] is None
    assert "한글" in out["a"]
    b = json.loads(out["b"])
    assert b["item_samples"] == [] and b["market_compare"] is None and "market_status" not in b


def _merged(spark, rows):
    return spark.createDataFrame(
        rows, "run_id string, listing_id string, source string, raw_json string, auction_date date, "
              "first_ord struct<source_no:int,profile_no:int,page_no:int,pos:int>")


def test_needs_enrichment_and_targets(spark):
    import datetime as dt

    def ordv(pos):
        return (2, 1, 1, pos)

    done = json.dumps({"item_samples": [{"item_name": "a", "market_price": {"min_price": 1}}], "market_compare": None})
    rows = [("r1", f"n{i}", "customs_notice", json.dumps({"item_samples": []}), dt.date(2026, 1, i + 1), ordv(i))
            for i in range(7)]
    rows += [("r1", "bad", "customs_notice", "{not json", None, ordv(9)),
             ("r1", "done", "customs_notice", "{}", dt.date(2026, 2, 1), ordv(10)),
             ("r1", "court", "courtauction", "{}", dt.date(2026, 3, 1), (1, 1, 1, 0))]
    merged = _merged(spark, rows)
    stored = spark.createDataFrame([("done", "customs_notice", done), ("n0", "customs_notice", "{\"x\": 1}")],
                                   "listing_id string, source string, raw_json string")
    needs = EN.needs_enrichment(merged, stored)
    assert sorted(r["listing_id"] for r in needs.collect()) == [f"n{i}" for i in range(7)]
    new = spark.createDataFrame([("r1", "n0")], "run_id string, listing_id string")
    targets = sorted(r["listing_id"] for r in EN.enrichment_targets(needs, new).collect())
    assert targets == ["n0", "n2", "n3", "n4", "n5", "n6"]
