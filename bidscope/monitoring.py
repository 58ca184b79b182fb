"""Jobs that look across runs: what changed, what is missing, what is still to be sent.

Like those of ``bidscope.jobs``, each takes a Spark session and a folder of tables
and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import backlog as BL
from bidscope.operators import delivery as DL
from bidscope.operators import peers as PV
from bidscope.operators import sales as SL
from bidscope.operators import searches as SE
from bidscope.operators import state as ST
from bidscope.plans import report_files as RF
from bidscope.plans import store as SO
from bidscope.plans.batch import RunBatch
from bidscope.plans.daily import run_days
from bidscope.sources import court as SC
from bidscope.sources import filing as FL
from bidscope.sources.landing import read_table


def listing_snapshot_at(spark: SparkSession, root: str, run_id: str = "20260215-c00", store: str | None = None) -> DataFrame:
    """The stored listings as they were after ``run_id``, rebuilt from what each run wrote and removed.

    Writes these changes (``listings_versions``, by run); any other run's table
    can be had from them with ``state.table_after``.
    """
    b = RunBatch(spark, root)
    path = SO.table_path(SO.input_store(spark, root, store), "listings_versions")
    SO.write_runs(b.versions, path, b.run_ids)
    return ST.table_after(b.stored, SO.read_back(spark, path), run_id)


def listing_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each change of price or failed-auction round of a known listing, written as events by run."""
    b = RunBatch(spark, root)
    events = b.changes.select(
        "run_id", "listing_id", "source", F.col("before.run_id").alias("previous_run"),
        F.col("before.min_bid_price").alias("old_price"), F.col("min_bid_price").alias("new_price"),
        F.col("before.bid_round").alias("old_round"), F.col("bid_round").alias("new_round"),
        ST.change_percent(F.col("before.min_bid_price"), F.col("min_bid_price")).alias("change_pct"))
    path = SO.table_path(SO.input_store(spark, root, store), "listing_changes")
    SO.write_runs(events, path, b.run_ids)
    return SO.read_back(spark, path).select(*events.columns)


def price_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Known listings that a price drop has just brought within an alert rule, best first."""
    return RunBatch(spark, root).price_drops.select(
        "run_id", "rule_id", "rank", "listing_id", F.col("before.min_bid_price").alias("old_price"),
        F.col("min_bid_price").alias("new_price"), "discount_rate")


def peer_value_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each stored court listing's bid per square metre against appraisals of its region and type."""
    b = RunBatch(spark, root)
    return PV.peer_value_gap(ST.upsert_all_runs(b.stored, b.merged))


def mark_sent(spark: SparkSession, root: str, messages: DataFrame, store: str | None = None) -> None:
    """Note that ``messages`` (rows of ``outbox_pending``) were delivered.  Noting it again changes nothing."""
    DL.sent(messages).write.mode("append").parquet(SO.table_path(SO.input_store(spark, root, store), "sent"))


def outbox_pending(spark: SparkSession, root: str, store: str | None = None, *, send: bool = True, send_notices: bool = True,
                   send_movables: bool = True, notice_channel: str = "", movable_channel: str = "") -> DataFrame:
    """Outbox messages that no sender has delivered yet, by the ``deliveries`` table and ``mark_sent``."""
    out = SO.input_store(spark, root, store)
    path = SO.table_path(out, "outbox")
    b = RunBatch(spark, root)
    SO.write_runs(b.outbox, path, b.run_ids)
    marked = SO.try_read(spark, SO.table_path(out, "sent"))
    deliveries = read_table(spark, root, "deliveries")
    return DL.outbox_pending(
        SO.read_back(spark, path), deliveries if marked is None else DL.all_attempts(deliveries, marked), send=send,
        feeds={"notice": send_notices, "movable": send_movables}, channels={"notice": notice_channel, "movable": movable_channel})


def backlog_of(b: RunBatch) -> DataFrame:
    """Missing court pages, notice details, workbooks and retail lookups."""
    good = lambda payload: (F.col("error").isNull() & F.col(payload).isNotNull()).alias("good")
    details = b.land.detail_pages.select(F.col("detail_url").alias("target"), "fetch_id", good("html"))
    readable = b.workbook_rows.filter(F.col("error").isNull()).select("fetch_id").distinct().withColumn("good", F.lit(True))
    workbooks = b.land.workbooks.select(F.col("attachment_url").alias("target"), "fetch_id").join(readable, "fetch_id", "left")
    pages = b.land.market_pages.select(F.concat_ws(":", "provider", "lookup_key").alias("target"), "fetch_id", good("body"))
    return BL.fetch_backlog(
        BL.missing_court_pages(b.land.court_pages, b.court_usable, b.land.court_profiles),
        BL.missing_targets("detail", b.board.filter("seq <> ''").select(F.col("detail_url").alias("target"), "run_id"), details),
        BL.missing_targets("workbook", b.first_workbook.filter("url <> ''").select(F.col("url").alias("target"), "run_id"), workbooks),
        BL.missing_targets("lookup", b.market_queries.filter("query <> ''").select(
            F.concat_ws(":", "route", "lookup_key").alias("target"), "run_id"), pages))


def fetch_backlog(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Everything the landed data shows as still to be fetched, written as a list for the fetcher."""
    path = SO.table_path(SO.input_store(spark, root, store), "fetch_backlog")
    SO.write_table(backlog_of(RunBatch(spark, root)), path)
    return SO.read_back(spark, path)


def court_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which fields the court records gain, lose or leave blank from run to run."""
    return SC.field_drift(RunBatch(spark, root).court_usable)


def report_files(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each run's report as a text file under its proper name, and a copy of the latest."""
    out = SO.input_store(spark, root, store)
    runs = run_days(spark, root, out).select("run_id")
    read = lambda *name: SO.read_back(spark, SO.table_path(out, *name)).join(runs, "run_id", "left_semi")
    names = RF.report_names(read("report_sections", "search_summaries"), read_table(spark, root, "court_profiles")).checkpoint()
    RF.write_report_files(spark, read("report"), names, SO.table_path(out, "report_files"))
    return names


def landing_by_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All landed pages filed by run, one copy each, with the numbers of pages, copies and late pages.

    Pages that landed since the last time are added; ``filing.read_runs`` reads
    chosen runs back.
    """
    folder = SO.table_path(SO.input_store(spark, root, store), "landing")
    found = None
    for name in FL.TABLES:
        FL.file_pages(spark, root, folder, name)
        part = FL.landing_summary(read_table(spark, root, name).select("run_id", "fetch_id", "fetched_at"))
        part = part.select(F.lit(name).alias("table_name"), "run_id", "pages", "copies", "late")
        found = part if found is None else found.unionByName(part)
    return found


def silent_searches(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of runs in which a saved search brought nothing."""
    return SE.silent_searches(RunBatch(spark, root).search_summaries)


def vanished_listings(spark: SparkSession, root: str) -> DataFrame:
    """Court listings that their search no longer shows although their sale lies ahead."""
    b = RunBatch(spark, root)
    missing = BL.missing_court_pages(b.land.court_pages, b.court_usable, b.land.court_profiles)
    return SE.vanished_listings(b.keep(b.court_scan.select("run_id", "profile_no", "docid")), b.land.court_pages, missing,
                                b.court_merged_of("auction_date", "min_bid_price"))


def search_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How far saved searches and notice boards find the same listings."""
    b = RunBatch(spark, root)
    found = lambda rows: rows.select("source", "search_name", "listing_id")
    return SE.search_overlap(found(b.court_rows).unionByName(found(b.notice_rows)))


def round_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How often court listings go on to another round, and how far their price then drops."""
    b = RunBatch(spark, root)
    columns = ["region", "property_type", "bid_round", "auction_date", "min_bid_price"]
    return SL.round_outcomes(b.keep(b.court_merged_of(*columns).select("run_id", "listing_id", *columns)))


def sale_reminders(spark: SparkSession, root: str, store: str | None = None, *, days: int = 3) -> DataFrame:
    """Alerted listings whose sale is at most ``days`` days away, written once by run."""
    b = RunBatch(spark, root)
    reminders = SL.sale_reminders(b.merged, b.ranked_alerts, days)
    path = SO.table_path(SO.input_store(spark, root, store), "sale_reminders")
    SO.write_runs(reminders, path, b.merged.select("run_id"))
    return SO.read_back(spark, path).select(*reminders.columns)


def lot_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Each customs lot's asking price against the retail value of its goods."""
    return RunBatch(spark, root).lot_valuation
