import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from bidscope import jobs
from bidscope.operators import normalize as N
from bidscope.operators import state as ST
from bidscope.operators.merge import merge_listings, union_sources
from bidscope.sources.court import court_page_scan, usable_pages
from tests.helpers import same_rows


def _scan(spark, recs):
    import json
    body = json.dumps({"data": {"dma_pageInfo": {"totalCnt": str(len(recs)), "pageSize": "10"},
                                "dlt_srchResult": recs}}, ensure_ascii=False)
    pages = spark.createDataFrame(
        [(1, "20260301-c00", "p", 1, 1, body, None), (2, "20260301-c00", "p", 1, 2, "{broken", None),
         (3, "20260301-c00", "p", 1, 3, None, "HTTP 502"), (4, "20260301-c00", "p", 1, 4, '{"x": 1}', None)],
        "fetch_id long, run_id string, search_name string, profile_no int, page_no int, body string, error string")
    return court_page_scan(usable_pages(pages.withColumn("fetched_at", F.current_timestamp())))


def test_scoring_edge_cases(spark):
    # Made-up auction records covering the hand-worked scoring cases.
    recs = [
        {"docid": "a", "gamevalAmt": "500,000,000", "minmaePrice": "320000000", "maeGiilCnt": "2"},
        {"docid": "b", "gamevalAmt": "100000000", "minmaePrice": "0", "maeGiilCnt": "7"},
        {"docid": "c", "gamevalAmt": "100000001", "minmaePrice": "1,000원", "maeGiilCnt": "0", "yuchalCnt": "3"},
        {"docid": "d", "maxArea": "0", "pjbBuldList": "철근 84.97㎡ 주거", "maeGiil": "20260230"},
        {"docid": "e", "maxArea": "1d", "minArea": "12.5", "maeGiil": "20260305", "buldNm": "", "srnSaNo": "2025타경1"},
    ]
    rows = {r["listing_id"]: r for r in N.court_listings(_scan(spark, recs)).collect()}
    assert len(rows) == 5
    a = rows["a"]
    assert (a.discount_rate, a.discount_score, a.round_score, a.opportunity_score) == (36.0, 36.0, 10.0, 46.0)
    b = rows["b"]
    assert (b.discount_rate, b.discount_score, b.opportunity_score, b.price_bucket) == (None, 0.0, 20.0, "under_1eok")
    c = rows["c"]
    assert c.bid_round == 3 and c.min_bid_price is None and c.price_bucket == "1to3eok"
    d = rows["d"]
    assert d.area_m2 == 84.97 and d.auction_date is None and d.price_bucket == "unknown"
    e = rows["e"]
    assert e.area_m2 == 12.5 and e.auction_date == dt.date(2026, 3, 5) and e.title == "2025타경1"


def test_merge_keeps_best_row_and_all_names(spark):
    # Made-up rows of one id seen three times with scores 10, 12, 12.
    base = {c: None for c in N.LISTING_COLUMNS}
    rows = []
    for name, score, pos in (("b", 10.0, 0), ("a", 12.0, 1), ("c", 12.0, 2)):
        r = dict(base, listing_id="x", source="courtauction", search_name=name, opportunity_score=score,
                 run_id="r1", ord=Row(source_no=1, profile_no=1, page_no=1, pos=pos))
        rows.append(r)
    schema = ("source string, listing_id string, search_name string, title string, address string, region string, "
              "property_type string, appraisal_price bigint, min_bid_price bigint, discount_rate double, "
              "discount_score double, bid_round int, round_score double, opportunity_score double, "
              "price_bucket string, auction_date date, area_m2 double, status string, source_url string, "
              "raw_json string, run_id string, ord struct<source_no:int,profile_no:int,page_no:int,pos:int>")
    df = spark.createDataFrame([tuple(r[c] for c in N.LISTING_COLUMNS + ["run_id", "ord"]) for r in rows], schema)
    m = merge_listings(union_sources(df)).collect()
    assert len(m) == 1
    assert m[0].search_name == "a,b,c" and m[0].opportunity_score == 12.0 and m[0].seen == 3
    assert m[0].first_ord.pos == 0


def test_retention_boundary(spark):
    df = spark.createDataFrame([("x", dt.date(2026, 2, 27), None), ("y", dt.date(2026, 2, 28), None),
                                ("z", None, None)], "listing_id string, auction_date date, created_at timestamp")
    kept = {r.listing_id for r in ST.retention_prune(df, "2026-05-31", 3).collect()}
    assert kept == {"y", "z"}


def test_upsert_overwrites_with_nulls_and_keeps_created(spark, sf0001):
    b = jobs.RunBatch(spark, sf0001)
    stored = b.stored.limit(1)
    one = stored.first()
    batch = N.typed_listing(stored.withColumn("min_bid_price", F.lit(None).cast("bigint")))
    out = ST.upsert_all_runs(stored, batch.withColumn("run_id", F.lit("20260401-c00"))).first()
    assert out.min_bid_price is None and out.created_at == one.created_at
    assert out.updated_at == dt.datetime(2026, 4, 1)


def test_price_buckets_match_sql(spark, sf001):
    mine, theirs = same_rows(jobs.price_buckets(spark, sf001), sf001, jobs.PRICE_BUCKETS_SQL)
    assert mine == theirs and len(mine) > 0


def test_retention_and_conform_match_sql(spark, sf001):
    mine, theirs = same_rows(jobs.retention_prune(spark, sf001), sf001, jobs.RETENTION_PRUNE_SQL)
    assert mine == theirs and len(mine) > 0
    mine, theirs = same_rows(jobs.listings_conform(spark, sf001), sf001, jobs.LISTINGS_CONFORM_SQL)
    assert mine == theirs


def test_flagship_rows(spark, sf001):
    rows = jobs.flagship_seoul_alerts(spark, sf001).collect()
    assert rows
    for r in rows:
        assert "서울" in r.region and ("아파트" in r.property_type or "다세대" in r.property_type)
        assert r.appraisal_price <= 500000000 and r.discount_rate >= 30


def test_court_page_scan_matches_sql(spark, sf001):
    mine, theirs = same_rows(jobs.court_page_scan(spark, sf001), sf001, jobs.COURT_PAGE_SCAN_SQL)
    assert mine == theirs and mine
