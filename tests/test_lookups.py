"""JSON validity, price bands, preset summaries and quote lookups, on small rows made up for the tests."""

import datetime as dt

from bidscope.functions import columns as C
from bidscope.operators import market as MK
from bidscope.sources.court import court_page_scan, usable_pages
from bidscope.sources.landing import SCHEMAS

AT = dt.datetime(2026, 1, 1)


def test_json_is_one_strict_document(spark):
    texts = {'{"a":"1","a":"2"}': True, "[1]": True, "5": True, ' {"a":1.5} ': True,
             "{'a':'1'}": False, '{"a":1} junk': False, '{"a":1},{"b":2}': False, '{"a":1}] [': False, '{"a":': False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", C.valid_json("t").alias("ok")).collect()} == texts


def test_court_scan_and_json_rule_agree(spark):
    good = '{"data":{"dlt_srchResult":[{"docid":"%s","docid":"x"}]}}'
    bodies = [good % "a", good % "b" + " tail", (good % "c").replace('"', "'")]
    pages = spark.createDataFrame([(i, "r", "s", 1, i, AT, b, None) for i, b in enumerate(bodies)], SCHEMAS["court_pages"])
    assert [(r.fetch_id, r.docid) for r in court_page_scan(usable_pages(pages)).collect()] == [(0, "x")]


def test_price_band_in_any_key_order(spark):
    bodies = ['"defaults":{"maximum":90,"minimum":10}', '"defaults":{"minimum":0,"maximum":80}, "price_range":{"minimum":5,"maximum":70}',
              "&quot;price_range&quot;:{&quot;minimum&quot;:7,&quot;maximum&quot;:9}", '"defaults":{"minimum":50,"maximum":40}', "none"]
    pages = spark.createDataFrame([(i, "r", "liquor", "k", AT, b, None) for i, b in enumerate(bodies)], SCHEMAS["market_pages"])
    got = MK.price_band_extract(pages, spark.createDataFrame([], "fetch_id long"))
    assert {r.fetch_id: (r.range_min, r.range_max) for r in got.collect()} == {0: (10, 90), 1: (5, 80), 2: (7, 9)}


def test_json_offer_prices(spark):
    body = ('{"data":{"list":[{"goodsName":"a","price":12900.0,"normalPrice":5},{"goodsName":"b","price":0,"normalPrice":7},'
            '{"goodsName":"c","price":""},{"goodsName":" ","price":3}]}}')
    pages = spark.createDataFrame([(1, "r", "apparel", "k", AT, body, None)], SCHEMAS["market_pages"])
    assert {(r.title, r.price) for r in MK.offers_from_json(pages).collect()} == {("a", 12900), ("b", 7)}


def test_quotes_come_from_the_nearest_run(spark):
    quote = "struct<source:string,min_price:bigint>"
    answers = spark.createDataFrame(
        [("liquor", "k", run, (n, q)) for n, (run, q) in enumerate([("r1", ("s", 1)), ("r3", ("s", 3)), ("r5", None)])]
        + [("general", "k", "r9", (9, ("g", 9)))],
        f"provider string, lookup_key string, run_id string, answer struct<fetch_id:bigint,quote:{quote}>")
    items = spark.createDataFrame([(r, "liquor", "k", "k") for r in ("r0", "r1", "r2", "r4", "r6")]
                                  + [("r2", "general", "k", "k"), ("r2", "liquor", "", "")],
                                  "run_id string, route string, query string, lookup_key string")
    got = MK.quote_fallback(items, answers)
    # The page of r5 answers r4 and r6 without a quote, so the general provider's is taken.
    assert {(r.run_id, r.route, r.query): r.quote and r.quote.min_price for r in got.collect()} == {
        ("r0", "liquor", "k"): 1, ("r1", "liquor", "k"): 1, ("r2", "liquor", "k"): 3, ("r4", "liquor", "k"): 9,
        ("r6", "liquor", "k"): 9, ("r2", "general", "k"): 9, ("r2", "liquor", ""): None}
