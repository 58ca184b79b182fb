"""Jobs across runs, on small rows made up for the tests and against plain Python over the tables."""

import collections
import datetime as dt
import json
import os
import statistics

import pytest
from pyspark.sql import functions as F

from bidscope import monitoring
from bidscope.operators import backlog as BL
from bidscope.operators import delivery as DL
from bidscope.operators import enrich as EN
from bidscope.operators.alerts import price_drop_alerts
from bidscope.operators.movables import movable_cap
from bidscope.operators.peers import peer_value_gap
from bidscope.operators.searches import silent_searches, vanished_listings
from bidscope.plans import report_files as RF
from bidscope.sources import filing as FL
from bidscope.sources.court import field_drift, usable_pages
from bidscope.sources.landing import SCHEMAS, read_table

AT = dt.datetime(2026, 1, 1)


def page(total=None, size=None, records=()):
    return json.dumps({"data": {"dma_pageInfo": {"totalCnt": total, "pageSize": size}, "dlt_srchResult": list(records)}})


def court_pages(spark, rows):
    """Rows of run, profile, page and body; a body of None is a failed fetch."""
    return spark.createDataFrame([(i, run, f"p{profile}", profile, number, AT, body, None if body else "timeout")
                                  for i, (run, profile, number, body) in enumerate(rows)], SCHEMAS["court_pages"])


def profiles(spark, *sizes):
    return spark.createDataFrame([(i, "r", n) for i, n in enumerate(sizes)], "profile_no int, region_label string, page_size int")


def test_missing_court_pages(spark):
    pages = court_pages(spark, [
        ("r1", 0, 1, page("25", "10")), ("r1", 0, 3, None), ("r1", 0, 3, None), ("r1", 0, 4, page("5", "10")),
        ("r1", 1, 1, page("soon", "0")), ("r2", 1, 2, page("11", "0")), ("r2", 0, 1, None), ("r2", 2, 1, '{"data": {}}')])
    got = BL.missing_court_pages(pages, usable_pages(pages), profiles(spark, 10, 5)).collect()
    assert {(r.run_id, r.target, r.attempts) for r in got} == {
        ("r1", "0/2", 0), ("r1", "0/3", 2), ("r2", "1/1", 0), ("r2", "1/3", 0), ("r2", "0/1", 1), ("r2", "2/1", 1)}


def test_missing_targets(spark):
    asked = spark.createDataFrame([("a", "r2"), ("a", "r1"), ("b", "r1"), ("c", "r3")], "target string, run_id string")
    landed = spark.createDataFrame([("a", 1, False), ("a", 1, False), ("a", 2, None), ("b", 3, False), ("b", 4, True), ("x", 5, False)],
                                   "target string, fetch_id long, good boolean")
    assert {tuple(r) for r in BL.missing_targets("detail", asked, landed).collect()} == {("detail", "r1", "a", 2), ("detail", "r3", "c", 0)}


def test_field_drift_equals_plain_count(spark, sf001):
    runs, seen = collections.defaultdict(list), set()
    for r in read_table(spark, sf001, "court_pages").collect():
        if r.fetch_id in seen or r.error or not r.body:
            continue
        seen.add(r.fetch_id)
        try:
            records = json.loads(r.body)["data"]["dlt_srchResult"]
        except (ValueError, KeyError, TypeError):
            continue
        runs[r.run_id] += records if isinstance(records, list) else []
    expected, before = set(), None
    for run in sorted(r for r in runs if runs[r]):
        fields = collections.Counter(k for record in runs[run] for k in record)
        filled = collections.Counter(k for record in runs[run] for k, v in record.items() if v is not None and str(v).strip())
        for k in set(fields) | set(before or ()):
            change = None if before is None else "gone" if k not in fields else "kept" if k in before else "new"
            expected.add((run, k, len(runs[run]), fields[k], filled[k], change))
        before = fields
    assert {tuple(r) for r in monitoring.court_field_drift(spark, sf001).collect()} == expected
    assert {"new", "gone"} <= {e[-1] for e in expected}


def test_drift_counts_repeated_and_blank_fields_once(spark):
    body = '{"data": {"dlt_srchResult": [{"a": "x", "a": "y", "b": "\u3000 "}, {"a": null, "c": {"d": 1}}, {}]}}'
    pages = court_pages(spark, [("r1", 0, 1, page()), ("r2", 0, 1, body)])
    assert {tuple(r) for r in field_drift(usable_pages(pages)).collect()} == {
        ("r2", "a", 3, 2, 1, None), ("r2", "b", 3, 1, 0, None), ("r2", "c", 3, 1, 1, None)}


@pytest.fixture
def outbox(spark):
    """Made-up messages of three feeds."""
    return spark.createDataFrame([("r1", "alert", 5, "a", "team", 1, "text a"), ("r1", "notice", 0, "n", "default", 1, "text n"),
                                  ("r2", "movable", 0, "m", "default", 1, "text m"), ("r2", "alert", 5, "a", "team", 1, "again")],
                                 "run_id string, feed string, rule_id int, listing_id string, channel string, rank int, message string")


def test_pending_messages(spark, outbox):
    late = AT + dt.timedelta(1)
    tries = spark.createDataFrame([
        (1, "r1", "alert", 5, "a", AT, False, "busy"), (2, "r1", "alert", 5, "a", late, None, None), (3, "r1", "notice", None, "n", AT, True, None),
        (4, "r1", "notice", None, "n", late, False, "twice"), (5, "r9", "alert", 5, "a", AT, True, None)], SCHEMAS["deliveries"])
    pending = DL.outbox_pending(outbox, tries)
    assert {(r.run_id, r.listing_id, r.attempts, r.last_attempt) for r in pending.collect()} == {
        ("r1", "a", 2, late), ("r2", "m", 0, None), ("r2", "a", 0, None)}
    marked = DL.all_attempts(tries, DL.sent(pending), DL.sent(pending))
    assert DL.outbox_pending(outbox, marked).isEmpty()
    got = DL.outbox_pending(outbox, tries.limit(0), feeds={"movable": False}, channels={"notice": "news", "movable": ""})
    assert {(r.run_id, r.feed, r.channel) for r in got.collect()} == {("r1", "alert", "team"), ("r2", "alert", "team"), ("r1", "notice", "news")}
    assert DL.outbox_pending(outbox, tries, send=False).isEmpty()


def test_peer_values(spark):
    """Groups of odd and even size, with rows that lack a price or an area."""
    rows = [(f"l{i}", "courtauction" if i % 11 else "other", "서울" if i % 3 else "", "아파트" if i % 2 else "토지",
             None if i % 5 == 0 else i * 1000, None if i % 7 == 0 else i * 700, None if i % 13 == 0 else i % 4 * 10.5) for i in range(200)]
    df = spark.createDataFrame(rows, "listing_id string, source string, region string, property_type string, "
                                     "appraisal_price long, min_bid_price long, area_m2 double")
    values, expected = collections.defaultdict(list), {}
    used = [r for r in rows if r[1] == "courtauction" and r[6]]
    for r in used:
        if r[4]:
            values[r[2:4]].append(r[4] / r[6])
    for r in used:
        median, bid = statistics.median(values[r[2:4]]), r[5] and r[5] / r[6]
        expected[r[0]] = (len(values[r[2:4]]), pytest.approx(median), bid and pytest.approx((1 - bid / median) * 100))
    assert {r.listing_id: (r.peers, r.peer_median, r.gap_pct) for r in peer_value_gap(df).collect()} == expected


def test_a_drop_alerts_only_when_it_crosses_into_a_rule(spark):
    before = "struct<run_id:string,min_bid_price:long,discount_rate:double,appraisal_price:long,property_type:string,region:string,address:string>"
    row = lambda i, old, new, was, now: ("r2", i, ("r1", old, was, 100, "아파트", "서울", ""), new, now, 100, "아파트", "서울", "", 1.0 * now, None, 1)
    changes = spark.createDataFrame(
        [row("crosses", 80, 60, 20.0, 40.0), row("met", 65, 60, 35.0, 40.0), row("dearer", 50, 60, 20.0, 40.0), row("short", 90, 80, 10.0, 20.0),
         row("best", 80, 50, 20.0, 50.0)],
        f"run_id string, listing_id string, before {before}, min_bid_price long, discount_rate double, appraisal_price long, "
        "property_type string, region string, address string, opportunity_score double, auction_date date, first_ord int")
    rules = spark.createDataFrame([(1, 0.3, [], ["서울"], None, "", True), (2, 0.3, [], [], None, "", False)], SCHEMAS["alert_rules"])
    assert [(r.rule_id, r.rank, r.listing_id) for r in price_drop_alerts(changes, rules).orderBy("rank").collect()] == [(1, 1, "best"), (1, 2, "crosses")]


def test_report_files_replace_only_their_run(spark, tmp_path):
    names = RF.report_names(spark.createDataFrame([("r1", "only"), ("r2", "a"), ("r2", "b")], "run_id string, search_name string"),
                            spark.createDataFrame([(2, None, None), (1, dt.date(2026, 1, 2), dt.date(2026, 3, 4))],
                                                  "profile_no int, date_from date, date_to date"))
    assert {tuple(r) for r in names.collect()} == {("r1", "only", "daily_report_only_20260102_20260304.md", False),
                                                   ("r2", "multi_source", "daily_report_multi_source_20260102_20260304.md", True)}
    lines = spark.createDataFrame([("r1", 0, 0, "one"), ("r2", 1, 0, "끝"), ("r2", 0, 1, "b"), ("r2", 0, 0, "a")],
                                  "run_id string, section_no int, line_no int, line string")
    folder = str(tmp_path / "reports")

    def files():
        return {os.path.relpath(os.path.join(d, f), folder): open(os.path.join(d, f), encoding="utf-8").read()
                for d, _, found in os.walk(folder) for f in found if f.endswith(".md")}

    RF.write_report_files(spark, lines, names, folder)
    first = files()
    assert first["run_id=r2/daily_report_multi_source_20260102_20260304.md"] == first["daily_report_latest.md"] == "a\nb\n끝\n" and len(first) == 3
    RF.write_report_files(spark, lines, names, folder)
    assert files() == first
    RF.write_report_files(spark, lines.withColumn("line", F.upper("line")), names.filter("run_id = 'r2'"), folder)
    assert files()["daily_report_latest.md"] == "A\nB\n끝\n" and files()["run_id=r1/daily_report_only_20260102_20260304.md"] == "one\n"


def test_an_empty_comparison_still_needs_enrichment(spark):
    raw = lambda compare: json.dumps({"item_samples": [{"item_name": "x"}], "market_compare": compare})
    rows = [("full", raw({"a": 1})), ("empty", raw({})), ("null", raw(None)), ("broken", "{")]
    merged = spark.createDataFrame([("r1", i, "customs_notice", t) for i, t in rows], "run_id string, listing_id string, source string, raw_json string")
    stored = merged.drop("run_id").limit(0)
    assert {r.listing_id for r in EN.needs_enrichment(merged, stored).collect()} == {"empty", "null"}


def test_movable_limit_reaches_the_plan(spark):
    rows = [("r1", kind, n) for kind in ("json", "card") for n in range(9)]
    rules = spark.createDataFrame([(1, 4, [], [], [], [], []), (2, 1, [], [], [], [], [])], SCHEMAS["movable_rules"])
    capped = movable_cap(spark.createDataFrame(rows, "run_id string, kind string, cap_key int"), rules)
    assert {(r.kind, r.cap_key) for r in capped.collect()} == {(k, n) for _, k, n in rows if n < 4}
    assert "WindowGroupLimit" in capped._jdf.queryExecution().toString()


def test_pages_are_filed_once(spark, tmp_path):
    root, folder = str(tmp_path / "in"), str(tmp_path / "filed")
    os.makedirs(root)
    first = [(1, "20260101-c00", "s", 1, 1, AT, "a", None), (1, "20260101-c00", "s", 1, 1, AT, "a", None),
             (2, "20260102-c00", "s", 1, 1, AT + dt.timedelta(3), None, "timeout")]
    late = [(3, "20260101-c00", "s", 1, 2, AT + dt.timedelta(1), "c", None)]
    for rows in first, first + late, first + late:
        landed = spark.createDataFrame(rows, SCHEMAS["court_pages"])
        landed.write.mode("overwrite").parquet(os.path.join(root, "court_pages.parquet"))
        FL.file_pages(spark, root, folder, "court_pages")
        assert sorted(map(tuple, FL.read_runs(spark, folder, "court_pages").collect())) == sorted(set(rows))
    assert {tuple(r) for r in FL.landing_summary(landed).collect()} == {("20260101-c00", 2, 1, 1), ("20260102-c00", 1, 0, 1)}
    chosen = FL.read_runs(spark, folder, "court_pages", ["20260102-c00"])
    assert [r.fetch_id for r in chosen.collect()] == [2]
    plan = chosen._jdf.queryExecution().toString()
    assert "run_id" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_silent_stretches(spark):
    """Per search, the rows it brought in runs 1 to 6; None where it did not land."""
    rows = {"a": [0, None, 3, 1, 0, None], "b": [1, 1, 1, 1, 1, 1], "c": [5, None, 0, 0, 2, 1], "d": [None, None, None, None, None, 0]}
    summaries = spark.createDataFrame([(f"r{i + 1}", "court", name, n) for name, found in rows.items() for i, n in enumerate(found) if n is not None],
                                      "run_id string, source string, search_name string, rows long")
    assert {tuple(r)[1:] for r in silent_searches(summaries).collect()} == {
        ("a", "r1", "r2", 2, 1, None, True), ("a", "r5", "r6", 2, 1, "r4", False), ("c", "r2", "r4", 3, 1, "r1", True),
        ("d", "r1", "r6", 6, 5, None, False)}


def test_vanished_listings(spark):
    runs = ["20260101-c00", "20260102-c00", "20260103-c00", "20260104-c00"]
    shown = {(0, 1): "abcx", (1, 1): "b", (2, 1): "ax", (3, 1): "a", (0, 2): "q", (2, 2): "c", (3, 2): "c"}
    scan = spark.createDataFrame([(runs[r], p, i) for (r, p), ids in shown.items() for i in ids], "run_id string, profile_no int, docid string")
    # The second run lacks a page of search 1, so it says nothing about a, c and x.
    missing = spark.createDataFrame([(runs[1], "1/2")], "run_id string, target string")
    sale = {"a": dt.date(2026, 2, 1), "b": dt.date(2026, 1, 3), "c": dt.date(2026, 2, 1), "x": dt.date(2026, 1, 3), "q": None}
    merged = spark.createDataFrame([(runs[r], i, sale[i], r) for (r, _), ids in shown.items() for i in ids],
                                   "run_id string, listing_id string, auction_date date, min_bid_price long")
    got = vanished_listings(scan, scan.select("run_id", "profile_no"), missing, merged)
    # b is gone on the day of its sale; x went after it, q has no date, and c is shown by another search.
    assert {tuple(r) for r in got.collect()} == {(runs[2], "b", runs[0], sale["b"], 0)}
