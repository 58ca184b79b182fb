"""Movable-candidate filters on small rows built here."""

from pyspark.sql import functions as F

from bidscope.operators import movables as MV


def _arr(words):
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def test_keyword_boundaries_and_exclusion(spark):
    texts = ["건설기계 매각", "기계 장비", "기계1대", "(기계)", "xCNCx", "cnc lathe", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    text = F.coalesce(F.col("text"), F.lit(""))
    got = df.select("text", MV.keyword_pass(text, _arr(["기계", "CNC"]), _arr([])).alias("ok")).collect()
    assert [r["ok"] for r in got] == [False, True, False, True, True, False, False]
    excl = df.select(MV.keyword_pass(text, _arr([]), _arr(["장비"])).alias("ok")).collect()
    assert [r["ok"] for r in excl] == [True, False, True, True, True, True, True]
    both = df.select(MV.keyword_pass(text, _arr(["기계"]), _arr(["기계"])).alias("ok")).collect()
    assert not any(r["ok"] for r in both)


def test_category_include_exclude(spark):
    df = spark.createDataFrame([("물품(기계) / 공작기계",), ("자동차/운송장비 / 승용차",), ("",)], "c string")
    ok = df.select(MV.category_pass(F.col("c"), _arr(["기계", ""]), _arr(["승용"])).alias("ok")).collect()
    assert [r["ok"] for r in ok] == [True, False, False]
    any_ok = df.select(MV.category_pass(F.col("c"), _arr([]), _arr([])).alias("ok")).collect()
    assert all(r["ok"] for r in any_ok)
