"""Lot items, market matches, new listings, alerts and notice details, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from bidscope.operators import lots as LT
from bidscope.operators import market as MK
from bidscope.operators.alerts import alert_filter
from bidscope.operators.notices import notice_with_detail
from bidscope.operators.state import new_listings
from bidscope.sources.landing import SCHEMAS

AT = dt.datetime(2026, 1, 1)


def sheet(spark, *rows):
    """Worksheet rows of one workbook, given as column letter to text."""
    return spark.createDataFrame([(1, "u", i, cells, None) for i, cells in enumerate(rows)],
                                 "fetch_id long, attachment_url string, row_idx int, cells map<string,string>, error string")


def test_lot_items_under_any_header(spark):
    rows = sheet(spark, {"A": "공매 물품 목록"}, {}, {"B": "품명", "A": "공매예정가격(원)", "C": "가격산출수량", "AA": "품명", "D": "규격"},
                 {"AA": "Lamp", "A": "1,000원", "C": "3", "B": "hidden by the repeated label"}, {"A": "500"}, {"AA": "Box", "A": "1234.5", "C": "0"},
                 {"AA": "Desk", "C": "2"})
    headers = LT.header_rows(rows)
    assert headers.first().header_idx == 2 and headers.first().header_map["품명"] == "AA"
    items = LT.lot_items(LT.rows_under_header(rows, headers))
    assert [(r.item_name, r.auction_total_price, r.quantity, r.unit_price) for r in items.orderBy("row_idx").collect()] == [
        ("Lamp", 1000, 3.0, 333.33), ("Box", 12345, 0.0, None), ("Desk", None, 2.0, None)]
    assert [r.item_name for r in LT.top_items(items, 2).orderBy("rank").collect()] == ["Box", "Lamp"]


def test_search_texts(spark):
    items = spark.createDataFrame([
        (1, 1, "Wine", "RED, Merlot Reserve (750ml) - Alc. 13.5%", "Wine", 1), (1, 2, "Wine", "red, dry", "of grapes", 2),
        (1, 3, "노트북", "220V 60Hz, grey", "전기기기", 3), (1, 4, "Lamp", "", "", 4)],
        "fetch_id long, row_idx int, item_name string, spec string, hs_name string, rank int")
    got = {r.row_idx: (r.route, r.query) for r in LT.market_queries(items).collect()}
    assert got == {1: ("liquor", "Merlot Reserve"), 2: ("liquor", "Wine of grapes"), 3: ("general", "노트북 220V 60Hz 전기기기")}


def test_matched_offers_and_their_quote(spark):
    offers = spark.createDataFrame([
        (1, n, "r", "general", "halden desk lamp", title, price, "") for n, (title, price) in enumerate(
            [("Halden lamp", 30), ("HALDEN desk lamp new", 50), ("chair", 1), ("halden desk lamp", 41), ("desk lamp halden", 40)])],
        "fetch_id long, pos int, run_id string, provider string, lookup_key string, title string, price long, url string")
    matched = MK.offer_match(offers)
    assert {(r.pos, r.match_score) for r in matched.collect()} == {(0, 0.667), (1, 1.0), (3, 1.0), (4, 1.0)}
    quote = MK.market_quotes(matched).first()
    assert (quote.min_price, quote.median_price, quote.best_title, quote.offers) == (30, 40, "desk lamp halden", 4)


def test_new_listings_and_alerts(spark):
    rows = [("r1", "stored", 40.0, 100, "아파트", "서울 강남구"), ("r1", "a", 40.0, 100, "아파트", "서울 강남구"), ("r2", "a", 90.0, 100, "아파트", "서울 강남구"),
            ("r2", "b", 30.0, 100, "토지", ""), ("r2", "c", None, 100, "아파트", "부산"), ("r2", "d", 29.9, 900, "아파트", "서울")]
    merged = spark.createDataFrame([(r, i, "courtauction", d, p, t, g, "서울 어딘가") for r, i, d, p, t, g in rows],
                                   "run_id string, listing_id string, source string, discount_rate double, appraisal_price long, "
                                   "property_type string, region string, address string")
    new = new_listings(merged, spark.createDataFrame([("stored",)], "listing_id string"))
    assert {(r.run_id, r.listing_id) for r in new.collect()} == {("r1", "a"), ("r2", "b"), ("r2", "c"), ("r2", "d")}
    rules = spark.createDataFrame([
        (1, 0.3, [], ["서울"], None, "", True), (2, 30.0, ["아파트", ""], [], None, "", True), (3, None, [], [], 500, "", True),
        (4, None, [], [], None, "", True), (5, None, [], [], 500, "", False)], SCHEMAS["alert_rules"])
    assert {(r.rule_id, r.listing_id) for r in alert_filter(merged, new, rules).collect()} == {
        (1, "a"), (1, "b"), (2, "a"), (3, "a"), (3, "b"), (3, "c")}


def test_a_notice_takes_the_last_detail_of_its_run(spark):
    board = spark.createDataFrame([(1, 0, "r1", "u1", "공매 안내", "s"), (1, 1, "r1", "u2", "알림", "s")],
                                  "fetch_id long, pos int, run_id string, detail_url string, title string, search_name string")
    link = [(0, "목록.xlsx", "/file/1")]
    details = spark.createDataFrame(
        [(n, run, "u1", AT + dt.timedelta(n), title, "요약", "3", "2026-01-01", link) for n, run, title in [(5, "r1", "old"), (6, "r1", "new"), (7, "r2", "later run")]],
        "fetch_id long, run_id string, detail_url string, fetched_at timestamp, title string, summary string, views string, post_date string, "
        "links array<struct<pos:int,text:string,href:string>>").withColumn("detail_url", F.lit("u1"))
    got = {r.detail_url: (r.detail_fetch_id, r.detail_title, [a.name for a in r.attachments]) for r in notice_with_detail(board, details).collect()}
    assert got == {"u1": (6, "new", ["목록.xlsx"]), "u2": (None, None, [])}
