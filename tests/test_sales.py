"""Sales, searches and lot values against plain Python, on small rows made up for the tests."""

import collections
import datetime as dt
import random

from bidscope.operators.sales import round_outcomes, sale_reminders
from bidscope.operators.searches import search_overlap
from bidscope.operators.valuation import last_fetches, lot_valuation

START = dt.date(2026, 1, 1)


def run_on(day):
    return f"{START + dt.timedelta(day):%Y%m%d}-c00"


def day_of(run):
    return dt.datetime.strptime(run[:8], "%Y%m%d").date()


def history(seed, listings=40, last=20):
    """Rows of run, id, region, type, round, sale date and price; some dates, rounds and regions are missing."""
    rng, rows = random.Random(seed), []
    for i in range(listings):
        sale, price, number = rng.randrange(3, last), 1000, rng.choice([0, 0, 1])
        for day in range(last):
            if day > sale:
                sale, price, number = sale + rng.randrange(2, 9), rng.choice([price, price * 7 // 10, 0]), number + rng.choice([1, 1, 2, -1])
            if rng.random() < 0.6:
                date = START + dt.timedelta(sale) if rng.random() < 0.9 else None
                rows.append((run_on(day), f"L{i}", rng.choice(["a", "a", None]), "t", number if rng.random() < 0.95 else None, date, price))
    return rows


COLUMNS = "run_id string, listing_id string, region string, property_type string, bid_round int, auction_date date, min_bid_price long"


def test_round_outcomes(spark):
    rows = history(1) + history(2, 0)
    stages = {}
    for r in sorted(rows, key=lambda r: r[0]):
        stages[r[1], r[4]] = r
    want = collections.defaultdict(lambda: [0, 0, []])
    for (listing, number), r in stages.items():
        if not r[5] or r[5] >= day_of(max(rows)[0]):
            continue
        later = sorted(n for n in rows if n[1] == listing and n[0] > r[0] and None not in (n[4], number) and n[4] > number) if number is not None else []
        out = want[r[2], r[3], number]
        out[0] += 1
        if later:
            out[1] += 1
            if later[0][6] > 0 and r[6] > 0:
                out[2].append((1 - later[0][6] / r[6]) * 100)
    got = {(r.region, r.property_type, r.bid_round): r for r in round_outcomes(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got.keys() == want.keys() and any(w[1] for w in want.values())
    for key, (n, on, drops) in want.items():
        r = got[key]
        assert (r.stages, r.went_on) == (n, on) and abs(r.went_on_pct - 100 * on / n) < 1e-9
        assert (r.avg_drop_pct is None) == (not drops) and (not drops or abs(r.avg_drop_pct - sum(drops) / len(drops)) < 1e-9)


def test_sale_reminders(spark):
    rows = history(3)
    rng = random.Random(4)
    alerts = [(r[0], rule, r[1]) for r in rows for rule in (1, 2) if rng.random() < 0.1]
    want = {}
    for rule, listing in {a[1:] for a in alerts}:
        alerted = min(a[0] for a in alerts if a[1:] == (rule, listing))
        for run in sorted({r[0] for r in rows}):
            known = [r for r in rows if r[1] == listing and r[0] <= run]
            if run > alerted and known:
                row = max(known)
                if row[5] and 0 <= (row[5] - day_of(run)).days <= 3:
                    want.setdefault((rule, listing, row[5]), (run, (row[5] - day_of(run)).days, row[6], alerted))
    got = sale_reminders(spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(alerts, "run_id string, rule_id int, listing_id string"))
    found = [((r.rule_id, r.listing_id, r.auction_date), (r.run_id, r.days_left, r.min_bid_price, r.alerted_run)) for r in got.collect()]
    assert len(found) == len(want) > 10 and dict(found) == want


def test_search_overlap(spark):
    rng = random.Random(5)
    rows = [(s, n, rng.choice([None, *range(12)])) for s in ("court", "notice") for n in ("a", "b", "", "c") for _ in range(6)] + [("court", "alone", 99)]
    found = collections.defaultdict(set)
    for source, name, listing in rows:
        if listing is not None:
            found[source, name].add(str(listing))
    want = set()
    for (source, name), ids in found.items():
        others = {n: o for (s, n), o in found.items() if s == source and n != name}
        for other, theirs in others.items():
            if ids & theirs:
                want.add((source, name, other, len(ids), len(ids - set().union(*others.values())), len(ids & theirs), 100 * len(ids & theirs) / len(ids)))
    df = spark.createDataFrame([(s, n, None if i is None else str(i)) for s, n, i in rows], "source string, search_name string, listing_id string")
    assert {tuple(r) for r in search_overlap(df).collect()} == want
    assert search_overlap(df.limit(0)).count() == 0


def test_lot_valuation(spark):
    """The second fetch of u1 has no items, so the first counts; lines without a quote, quantity or price aren't valued."""
    at = dt.datetime(2026, 1, 1)
    workbooks = spark.createDataFrame([(1, "u1", at, "r1"), (2, "u1", at + dt.timedelta(1), "r2"), (3, "u2", at, "r1"), (4, "u2", at, "r3")],
                                      "fetch_id long, attachment_url string, fetched_at timestamp, run_id string")
    quote = lambda price: (price,)
    items = [(1, "u1", "A", 2.0, 100, quote(80)), (1, "u1", "A", 2.0, 100, quote(80)), (1, "u1", "A", 0.0, 100, quote(80)),
             (1, "u1", "A", 1.0, None, quote(80)), (1, "u1", "A", 1.0, 50, quote(None)), (1, "u1", "", 1.0, 50, None),
             (3, "u2", "A", 1.0, 50, quote(9)), (4, "u2", "A", 1.5, 30, quote(0))]
    df = spark.createDataFrame(items, "fetch_id long, attachment_url string, auction_no string, quantity double, auction_total_price long, "
                                      "quote struct<median_price:long>")
    kept = last_fetches(df, workbooks)
    assert {(r.fetch_id, r.run_id) for r in kept.collect()} == {(1, "r1"), (4, "r3")}
    assert {tuple(r) for r in lot_valuation(kept).collect()} == {
        ("u1", "A", 5, 2, 200, 320.0, 37.5), ("u1", "", 1, 0, None, None, None), ("u2", "A", 1, 1, 30, 0.0, None)}
