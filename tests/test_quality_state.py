"""Landing quarantine, profile matching, retention history and idempotent
per-run writes, on small rows built here and compared with plain Python."""

import calendar
import datetime as dt
import itertools
import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from bidscope.operators import quality as QA
from bidscope.operators.normalize import LISTING_COLUMNS
from bidscope.operators import state as ST
from bidscope.plans import store as SO
from bidscope.sources.landing import SCHEMAS


def test_quarantine_first_reason_and_copies(spark):
    ok = json.dumps({"data": {"dlt_srchResult": []}})
    court = spark.createDataFrame([
        (1, "r1", "s", 1, 1, dt.datetime(2026, 1, 1), None, "timeout"),
        (2, "r1", "s", 1, 2, dt.datetime(2026, 1, 1), None, None),
        (3, "r1", "s", 1, 3, dt.datetime(2026, 1, 1), '{"data": {"dlt_srch', None),
        (4, "r1", "s", 1, 4, dt.datetime(2026, 1, 1), '{"other": 1}', None),
        (5, "r1", "s", 1, 5, dt.datetime(2026, 1, 1), ok, None),
        (4, "r1", "s", 1, 4, dt.datetime(2026, 1, 1), '{"other": 1}', None),
    ], SCHEMAS["court_pages"])
    market = spark.createDataFrame([
        (7, "r1", "apparel", "k", dt.datetime(2026, 1, 1), "<html>", None),
        (8, "r1", "general", "k", dt.datetime(2026, 1, 1), "<html>", None),
    ], SCHEMAS["market_pages"])
    wb = spark.createDataFrame([
        (9, "r1", "u", dt.datetime(2026, 1, 1), b"not a zip", None),
        (10, "r1", "u2", dt.datetime(2026, 1, 1), None, None),
    ], SCHEMAS["workbooks"])
    bad = spark.createDataFrame([(9,)], "fetch_id long")
    got = {(r["table_name"], r["fetch_id"]): (r["reason"], r["dup_count"])
           for r in QA.landing_quarantine({"court_pages": court, "market_pages": market, "workbooks": wb}, bad).collect()}
    assert got == {
        ("court_pages", 1): ("fetch_error", 1), ("court_pages", 2): ("empty_payload", 1),
        ("court_pages", 3): ("bad_json", 1), ("court_pages", 4): ("no_records", 2),
        ("market_pages", 7): ("bad_json", 1), ("workbooks", 9): ("bad_workbook", 1),
        ("workbooks", 10): ("empty_payload", 1),
    }


def test_profile_match_equals_brute_force(spark):
    codes = ["", "A", "B"]
    records = []
    for i, (c, b, d, ap) in enumerate(itertools.product(["A", "B"], ["1", "2"], [None, dt.date(2026, 1, 5),
                                                                            dt.date(2026, 2, 5)], [None, 50, 150])):
        records.append((f"id{i}", b, "L", "M", "S", c, d, ap, ap))
    rec = spark.createDataFrame(records, "listing_id string, bid_type string, usage_l string, usage_m string, "
                                         "usage_s string, court_code string, auction_date date, "
                                         "appraisal_price long, min_bid_price long")
    profiles = []
    for n, (court, lo) in enumerate(itertools.product(codes, [None, 100])):
        profiles.append((n, "p", "r", court, "1" if n % 2 else "", "L", "", "", dt.date(2026, 1, 1),
                         dt.date(2026, 1, 31), lo, None, None, None, 10))
    prof = spark.createDataFrame(profiles, SCHEMAS["court_profiles"])
    got = sorted((r["profile_no"], r["listing_id"]) for r in QA.profile_match(rec, prof).collect())
    want = []
    for p in profiles:
        for r in records:
            ok = (p[3] in ("", r[5])) and (p[4] in ("", r[1])) and (p[5] in ("", r[2]))
            ok = ok and r[6] is not None and p[8] <= r[6] <= p[9]
            ok = ok and (p[10] is None or (r[7] is not None and r[7] >= p[10]))
            if ok:
                want.append((p[0], r[0]))
    assert got == sorted(want) and got


def test_history_prunes_between_runs(spark):
    stored = spark.createDataFrame(
        [("old", dt.date(2025, 10, 1), dt.datetime(2025, 9, 1)), ("keep", None, dt.datetime(2026, 1, 10)),
         ("nulls", None, None)],
        "listing_id string, auction_date date, created_at timestamp")
    merged = spark.createDataFrame(
        [("20260101-c00", "a", dt.date(2026, 1, 20)), ("20260301-c00", "old", dt.date(2025, 10, 1)),
         ("20260301-c00", "a", dt.date(2026, 1, 20))],
        "run_id string, listing_id string, auction_date date")
    runs = spark.createDataFrame([("20260101-c00",), ("20260301-c00",)], "run_id string")
    ev = sorted((r["listing_id"], r["run_id"], r["event"]) for r in ST.listing_history(stored, merged, runs).collect())
    # First run: cutoff 2025-10-01, so "old" (sold 2025-10-01) stays.  Second run:
    # cutoff 2025-12-01; "old" is brought again, overwritten, then pruned.
    assert ev == sorted([
        ("a", "20260101-c00", "insert"), ("a", "20260301-c00", "update"), ("a", "20260301-c00", "final"),
        ("old", "20260301-c00", "update"), ("old", "20260301-c00", "prune"),
        ("keep", None, "final"), ("nulls", None, "final"),
    ])


def months_before(day, months):
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(y, m + 1, min(day.day, calendar.monthrange(y, m + 1)[1]))


def test_table_after_every_run_equals_replay(spark):
    """Random listings over runs at month ends, each run upserting then pruning, replayed one by one."""
    rng = random.Random(4)
    run_ids = sorted({f"{dt.date(2025, 11, 27) + dt.timedelta(rng.randrange(200)):%Y%m%d}-c0{rng.randrange(2)}" for _ in range(40)})
    some_day = lambda: None if rng.random() < 0.4 else dt.date(2025, 8, 25) + dt.timedelta(rng.randrange(200))
    table = {f"s{i}": (some_day(), None if i == 0 else dt.datetime(2025, 9, 1) + dt.timedelta(rng.randrange(100)), i, None)
             for i in range(60)}
    stored = spark.createDataFrame([(k, *v[:3]) for k, v in table.items()],
                                   "listing_id string, auction_date date, created_at timestamp, min_bid_price long")
    rows = [(r, f"{rng.choice('sn')}{rng.randrange(60)}", some_day(), n) for n, r in enumerate(run_ids) for _ in range(12)]
    rows = list({r[:2]: r for r in rows}.values())
    merged = spark.createDataFrame(rows, "run_id string, listing_id string, auction_date date, min_bid_price long")
    for c in LISTING_COLUMNS:
        if c not in merged.columns:
            merged = merged.withColumn(c, F.lit(None))
    history = ST.listing_history(stored, merged, merged.select("run_id"))
    versions = ST.run_versions(merged, history).cache()
    removed = 0
    for run in ["20200101-c00", *run_ids, "20300101-c00"]:
        if run in run_ids:
            day = dt.datetime.strptime(run[:8], "%Y%m%d")
            for r, i, d, p in rows:
                if r == run:
                    table[i] = (d, table[i][1] if i in table else day, p, day)
            old = {i for i, (d, created, *_) in table.items()
                   if (d or created) and (d or created.date()) < months_before(day.date(), 3)}
            removed += len(old)
            table = {i: v for i, v in table.items() if i not in old}
        if run[-1] == "0" or run == run_ids[-1]:
            got = {r.listing_id: (r.auction_date, r.created_at, r.min_bid_price, r.updated_at)
                   for r in ST.table_after(stored, versions, run).collect()}
            assert got == table, run
    assert removed > 50 and table
    assert ST.listing_history(stored, merged, merged.select("run_id"), months=None).filter("event = 'prune'").isEmpty()


def test_listing_changes(spark):
    stored = spark.createDataFrame([("a", 100, 1), ("b", None, 1), ("c", 5, None)], "listing_id string, min_bid_price long, bid_round int")
    rows = [("r1", "a", 100, 1), ("r2", "a", 80, 2), ("r3", "a", 80, 2), ("r4", "a", None, 2), ("r1", "b", None, 1), ("r2", "b", 7, 1),
            ("r3", "c", 5, 0), ("r1", "new", 10, 0), ("r3", "new", 20, 0)]
    merged = spark.createDataFrame(rows, "run_id string, listing_id string, min_bid_price long, bid_round int")
    for c in ST.COMPARED:
        stored, merged = (df if c in df.columns else df.withColumn(c, F.lit(None).cast("string")) for df in (stored, merged))
    changes = ST.listing_changes(merged, stored).select(
        "run_id", "listing_id", "before.run_id", "before.min_bid_price", "min_bid_price", "before.bid_round", "bid_round",
        ST.change_percent(F.col("before.min_bid_price"), F.col("min_bid_price")))
    assert {tuple(r)[:7] + (r[7] and round(r[7], 9),) for r in changes.collect()} == {
        ("r2", "a", "r1", 100, 80, 1, 2, -20.0), ("r4", "a", "r3", 80, None, 2, 2, None), ("r2", "b", "r1", None, 7, 1, 1, None),
        ("r3", "c", None, 5, 5, None, 0, 0.0), ("r3", "new", "r1", 10, 20, 0, 0, 100.0)}


def test_run_partitioned_write_replaces_a_run(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(out, "outbox")
    a = spark.createDataFrame([("r1", "x"), ("r1", "y"), ("r2", "z")], "run_id string, listing_id string")
    SO.write_table(a, path, ("run_id",))
    SO.write_table(a.filter(F.col("run_id") == "r1"), path, ("run_id",))
    SO.write_table(a.filter(F.col("run_id") == "r1"), path, ("run_id",))
    got = sorted((r["run_id"], r["listing_id"]) for r in SO.read_back(spark, path).collect())
    assert got == [("r1", "x"), ("r1", "y"), ("r2", "z")]


def test_profile_match_matches_sql(spark, sf001):
    from bidscope import jobs
    from tests.helpers import same_rows
    mine, theirs = same_rows(jobs.profile_match(spark, sf001), sf001, jobs.PROFILE_MATCH_SQL)
    assert mine == theirs and mine
