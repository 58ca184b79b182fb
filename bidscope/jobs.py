"""Runnable jobs: each function takes a Spark session and a folder of tables.

Every job reads the landed payload tables, the stored listings and the rule
tables under ``root`` and returns one DataFrame; nothing is collected to the
driver.  See the README for what each job answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import messages as MS
from bidscope.operators import movables as MV
from bidscope.operators import reports as R
from bidscope.operators import state as ST
from bidscope.plans import store as SO
from bidscope.plans.batch import RunBatch
from bidscope.sources.court import COURT_CODE_KEYS


def _b(spark: SparkSession, root: str, **kw) -> RunBatch:
    return RunBatch(spark, root, **kw)


# ------------------------------------------------------------------ court


def court_page_scan(spark: SparkSession, root: str) -> DataFrame:
    """One all-string record per listed court auction item, with page position."""
    return _b(spark, root).court_scan.drop("record", "fetched_at", *COURT_CODE_KEYS)


def normalize_court(spark: SparkSession, root: str) -> DataFrame:
    """Typed listing fields of each scanned court record."""
    r = _b(spark, root).court_rows
    return r.select("fetch_id", "pos", "run_id", "listing_id", "source", "search_name", "title",
                    "address", "region", "property_type", "appraisal_price", "min_bid_price",
                    "bid_round", "auction_date", "area_m2", "status")


def score_listings(spark: SparkSession, root: str) -> DataFrame:
    """Discount rate and the three scores of each court listing."""
    r = _b(spark, root).court_rows
    return r.select("fetch_id", "pos", "listing_id", "discount_rate", "discount_score",
                    "round_score", "opportunity_score")


def price_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Appraisal price bucket of each court listing."""
    r = _b(spark, root).court_rows
    return r.select("fetch_id", "pos", "listing_id", "appraisal_price", "price_bucket")


def _write_batch(spark: SparkSession, b: RunBatch, store: str | None, name: str, merged: DataFrame,
                 landing: tuple[str, ...]) -> DataFrame:
    """Write a source's per-run batch table and its landing tables' quarantine; read the batch back."""
    out = SO.input_store(spark, b.root, store)
    path = SO.table_path(out, name)
    SO.together(
        spark,
        lambda: SO.write_runs(b.quarantine_of(*landing), SO.table_path(out, "quarantine")),
        lambda: SO.write_runs(merged, path), lambda: b.run_ids)
    return SO.read_back(spark, path).join(F.broadcast(b.run_ids), "run_id", "left_semi")


def court_daily_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Court listings of each run, scored, bucketed and merged to one row per id.

    Writes the court batch table by run and the court pages' quarantine.
    """
    b = _b(spark, root)
    m = _write_batch(spark, b, store, "court_batch", b.court_merged, ("court_pages",))
    return m.select("run_id", "listing_id", "search_name", "title", "region", "property_type",
                    "appraisal_price", "min_bid_price", "discount_rate", "opportunity_score",
                    "price_bucket", "auction_date", "area_m2")


def flagship_seoul_alerts(spark: SparkSession, root: str) -> DataFrame:
    """New Seoul apartments or multi-family homes, at most 500M won, 30%+ off, best first."""
    f = _b(spark, root).flagship
    return f.select("run_id", F.col("rank").cast("int").alias("rank"), "listing_id", "region",
                    "property_type", "appraisal_price", "discount_rate", "opportunity_score")


def region_discount_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and region: listing count, priced count, mean/max discount, deep discounts."""
    m = _b(spark, root).court_merged
    return m.groupBy("run_id", "region").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("discount_rate").alias("priced"),
        F.avg("discount_rate").alias("avg_discount"),
        F.max("discount_rate").alias("max_discount"),
        F.count_if(F.col("discount_rate") >= 30).alias("deep"),
    )


# ------------------------------------------------------------------ notices


def notice_board_extract(spark: SparkSession, root: str) -> DataFrame:
    """Sale-notice rows of landed board pages with title, seq, date and detail link."""
    b = _b(spark, root).board
    return b.select("fetch_id", "pos", "run_id", "profile_no", "page_no", "number", "title", "seq",
                    "write_text", "date_text", "detail_url")


def notice_detail_extract(spark: SparkSession, root: str) -> DataFrame:
    """Title, post date, view count and summary of each landed detail page."""
    d = _b(spark, root).details
    return d.select("fetch_id", "run_id", "detail_url", "fetched_at", "title", "post_date", "views", "summary")


def notice_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Named attachment links of each detail page, with absolute URLs."""
    return _b(spark, root).attachments


def notice_with_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each board notice with its detail page, settled type and attachments."""
    n = _b(spark, root).notice_detail
    return n.select("board_fetch_id", "board_pos", "run_id", "detail_url", "detail_fetch_id",
                    "detail_title", "summary", "views", "post_date", "notice_type", "attachments")


def classify_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notice type of each extracted notice."""
    n = _b(spark, root).notice_detail
    return n.select("board_fetch_id", "board_pos", "notice_type")


def normalize_notices(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows of board notices; a notice on two boards shares one id."""
    r = _b(spark, root).notice_rows
    return r.select("board_fetch_id", "board_pos", "run_id", "listing_id", "source", "search_name",
                    "title", "region", "property_type", "auction_date", "status", "source_url")


def notice_daily_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One notice listing per id per run.

    Writes the notice batch table by run, the board and detail pages'
    quarantine, and the detail URLs that have no landed detail page in their
    run (the pages a fetcher should land next).
    """
    b = _b(spark, root)
    SO.write_runs(b.missing_details, SO.table_path(SO.input_store(spark, root, store), "missing_details"))
    m = _write_batch(spark, b, store, "notice_batch", b.notice_merged, ("board_pages", "detail_pages"))
    return m.select("run_id", "listing_id", "search_name", "title", "region", "property_type",
                    "auction_date", "source_url")


# ------------------------------------------------------------------ movables


def movable_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Movable-goods candidates from JSON responses of the rule's known presets."""
    j = _b(spark, root).movable_json
    return j.select("fetch_id", "pos", "run_id", "preset", "rank_label", "title", "category",
                    "search_text", "price", "detail_args")


def movable_card_extract(spark: SparkSession, root: str) -> DataFrame:
    """Rank, category, title, price and detail ids of each rendered result card."""
    c = _b(spark, root).movable_cards
    return c.select("fetch_id", "run_id", "page_url", "pos", "rank", "category", "title", "price", "detail_args")


def movable_cap(spark: SparkSession, root: str) -> DataFrame:
    """The first max_items candidates per run and input kind, before any filter."""
    c = _b(spark, root).movable_capped
    return c.select("run_id", "kind", "fetch_id", "pos", F.col("rank").cast("int").alias("rank"))


def category_filter(spark: SparkSession, root: str) -> DataFrame:
    """Capped candidates whose category passes the rule's include and exclude lists."""
    b = _b(spark, root)
    return MV.category_filter(b.movable_capped, b.land.movable_rules, b.movable_rule_id).select(
        "run_id", "kind", "fetch_id", "pos")


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Capped candidates matching an include keyword and no exclude keyword."""
    b = _b(spark, root)
    return MV.keyword_filter(b.movable_capped, b.land.movable_rules, b.movable_rule_id).select(
        "run_id", "kind", "fetch_id", "pos")


def movable_source_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the surviving JSON candidates, else the surviving card candidates."""
    return _b(spark, root).movable_kept.select("run_id", "kind", "fetch_id", "pos")


def normalize_movables(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows of the kept movable candidates, keyed by their detail ids."""
    r = _b(spark, root).movable_rows
    return r.select("run_id", "listing_id", "source", "search_name", "title", "region", "property_type",
                    "min_bid_price", "price_bucket", "status")


def movable_daily_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Capped, filtered movable listings of each run, one row per id (unknown presets skipped).

    Writes the movable batch table by run and the movable pages' and cards' quarantine.
    """
    b = _b(spark, root)
    m = _write_batch(spark, b, store, "movable_batch", b.movable_merged, ("movable_pages", "movable_cards"))
    return m.select("run_id", "listing_id", "title", "property_type", "min_bid_price", "status")


# ------------------------------------------------------------------ all sources


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every court, notice and movable listing row of each run, repeats kept."""
    return _b(spark, root).union.select("run_id", "listing_id", "source", "ord")


def merge_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per run and id: the best-scored row with all of its search names."""
    return _b(spark, root).merged.select("run_id", "listing_id", "source", "search_name", "title",
                                         "min_bid_price", "opportunity_score", "first_ord", "seen")


def new_listings(spark: SparkSession, root: str) -> DataFrame:
    """Merged listings of each run whose id was not stored before that run."""
    return _b(spark, root).new


def listings_conform(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored listings in the current 22-column layout, written as the conformed table."""
    path = SO.table_path(SO.input_store(spark, root, store), "listings_conformed")
    SO.write_table(_b(spark, root).stored, path)
    t = SO.read_back(spark, path)
    return t.select("listing_id", "source", "search_name", "price_bucket", "opportunity_score", "created_at", "updated_at")


def listings_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored table after every run's merged listings were upserted in order.

    Writes each run's upserted rows (``upserted_versions``, filed by day:
    the rows a run inserted or overwrote, with their times, from which
    ``state.table_after`` gives the table after any run), the table after the last
    run (``listings``) and the inserted and updated counts per run.
    """
    b = _b(spark, root)
    out = SO.input_store(spark, root, store)
    history = ST.listing_history(b.stored, b.merged, b.run_ids, months=None)
    SO.write_runs(ST.run_versions(b.merged, history), SO.table_path(out, "upserted_versions"), b.run_ids)
    SO.write_table(ST.upsert_counts(b.stored, b.merged), SO.table_path(out, "upsert_counts"))
    path = SO.table_path(out, "listings")
    SO.write_table(ST.upsert_all_runs(b.stored, b.merged), path)
    t = SO.read_back(spark, path)
    return t.select("listing_id", "source", "min_bid_price", "appraisal_price", "created_at", "updated_at")


def retention_prune(spark: SparkSession, root: str, as_of: str = "2026-04-01", months: int = 3,
                    store: str | None = None) -> DataFrame:
    """Stored listings kept by retention (sale date, else creation date, within N months).

    Writes the pruned table and a one-row table with the number of deleted rows.
    """
    stored = _b(spark, root).stored
    out = SO.input_store(spark, root, store)
    path = SO.table_path(out, "listings_pruned")
    SO.write_table(ST.retention_prune(stored, as_of, months), path)
    kept = SO.read_back(spark, path)
    deleted = stored.groupBy().agg(F.count_if(~ST.retention_keep(F.to_date(F.lit(as_of)), months)).alias("deleted"))
    SO.write_table(deleted.select(F.lit(as_of).alias("as_of"), F.lit(months).alias("months"), "deleted"),
                   SO.table_path(out, "prune_counts"))
    return kept.select("listing_id", "auction_date", "created_at")


def alert_filter(spark: SparkSession, root: str) -> DataFrame:
    """New listings of each run that meet an enabled alert rule."""
    return _b(spark, root).alert_matches.select("run_id", "rule_id", "listing_id")


def ranked_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert matches of each run and rule, best first."""
    r = _b(spark, root).ranked_alerts
    return r.select("run_id", "rule_id", F.col("rank").cast("int").alias("rank"), "listing_id")


def new_notice_feed(spark: SparkSession, root: str) -> DataFrame:
    """Each run's new notices, newest first."""
    return _b(spark, root).notice_feed.select("run_id", F.col("rank").cast("int").alias("rank"), "listing_id")


def new_movable_feed(spark: SparkSession, root: str) -> DataFrame:
    """Each run's new movable listings by category, price and title."""
    return _b(spark, root).movable_feed.select("run_id", F.col("rank").cast("int").alias("rank"), "listing_id")


def top_discount(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the ten non-notice listings with the deepest discount."""
    t = R.top_discount(_b(spark, root).merged)
    return t.select("run_id", F.col("rank").cast("int").alias("rank"), "listing_id", "discount_rate", "opportunity_score")


def top_opportunity(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the ten non-notice listings with the highest opportunity score."""
    t = R.top_opportunity(_b(spark, root).merged)
    return t.select("run_id", F.col("rank").cast("int").alias("rank"), "listing_id", "opportunity_score", "discount_rate")


def latest_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the ten most recent notices."""
    t = R.latest_notices(_b(spark, root).merged)
    return t.select("run_id", F.col("rank").cast("int").alias("rank"), "listing_id", "auction_date")


def first_fetched(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the first ten merged listings in fetch order."""
    t = R.first_fetched(_b(spark, root).merged)
    return t.select("run_id", F.col("rank").cast("int").alias("rank"), "listing_id")


def search_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per run and search: source, region, reported total, page count, rows and error."""
    b = _b(spark, root)
    return b.search_summaries


# ------------------------------------------------------------------ lots and market


def workbook_rows(spark: SparkSession, root: str) -> DataFrame:
    """First-sheet rows of each landed xlsx attachment as column letter → cell text."""
    return _b(spark, root).workbook_rows


def header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each workbook's header row index and label → column map."""
    return _b(spark, root).header_rows


def rows_under_header(spark: SparkSession, root: str) -> DataFrame:
    """Workbook rows after the header as label → cell maps."""
    return _b(spark, root).rows_under_header.select("fetch_id", "row_idx", "cells_by_label")


def lot_items(spark: SparkSession, root: str) -> DataFrame:
    """Typed lot items with unit price."""
    return _b(spark, root).lot_items


def top_items(spark: SparkSession, root: str) -> DataFrame:
    """Each workbook's five items with the highest total price."""
    t = _b(spark, root).top_items
    return t.select("fetch_id", "row_idx", F.col("rank").cast("int").alias("rank"), "item_name", "auction_total_price")


def first_workbook(spark: SparkSession, root: str) -> DataFrame:
    """Each notice detail page's first spreadsheet attachment."""
    return _b(spark, root).first_workbook.select("fetch_id", "detail_url", "name", "url")


def item_categories(spark: SparkSession, root: str) -> DataFrame:
    """Apparel and liquor flags of each lot item and its price-lookup route."""
    from bidscope.operators import lots as LT
    c = LT.item_categories(_b(spark, root).lot_items)
    return c.select("fetch_id", "row_idx", "is_apparel", "is_liquor", "route")


def market_queries(spark: SparkSession, root: str) -> DataFrame:
    """Search query and lookup key of each workbook's top three items."""
    return _b(spark, root).market_queries.select("fetch_id", "row_idx", "route", "query", "lookup_key")


def offers_from_html(spark: SparkSession, root: str) -> DataFrame:
    """Titled, priced offers of general-provider search pages."""
    from bidscope.operators import market as MK
    return MK.offers_from_html(_b(spark, root).land.market_pages)


def offers_from_json(spark: SparkSession, root: str) -> DataFrame:
    """Titled, priced offers of apparel-provider JSON responses."""
    from bidscope.operators import market as MK
    return MK.offers_from_json(_b(spark, root).land.market_pages)


def offers_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Name/price pairs of liquor-provider responses."""
    from bidscope.operators import market as MK
    o = MK.offers_from_text(_b(spark, root).land.market_pages)
    return o.select("fetch_id", "pos", "run_id", "lookup_key", "title", "price")


def price_band_extract(spark: SparkSession, root: str) -> DataFrame:
    """Price bands of liquor responses that pair no offer."""
    return _b(spark, root).price_bands


def offer_match(spark: SparkSession, root: str) -> DataFrame:
    """Offers whose titles match their search query well enough, with the score."""
    m = _b(spark, root).offer_match
    return m.select("fetch_id", "pos", "provider", "lookup_key", "title", "price", "match_score")


def market_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, median and best offer of each response's matched offers."""
    q = _b(spark, root).market_quotes
    return q.select("fetch_id", "provider", "lookup_key", "min_price", "median_price", "best_title", "best_score", "offers")


def fallback_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of apparel responses without a matched offer, from the first three valid offers."""
    f = _b(spark, root).fallback_quotes
    return f.select("fetch_id", "lookup_key", "min_price", "median_price", "best_title", "match_score", "source")


def quote_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Each looked-up item's quote chosen by provider fallback order."""
    q = _b(spark, root).item_quotes
    return q.select("fetch_id", "row_idx", F.col("quote.source").alias("quote_source"),
                    F.col("quote.min_price").alias("min_price"), F.col("quote.median_price").alias("median_price"),
                    F.col("quote.range_min").alias("range_min"), F.col("quote.range_max").alias("range_max"),
                    F.col("quote.best_title").alias("best_title"), F.col("quote.match_score").alias("match_score"))


def notice_market_decision(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook: the item that sets the market comparison or status, and both results."""
    return _b(spark, root).market_decisions


def market_discount(spark: SparkSession, root: str) -> DataFrame:
    """Per notice, the selected item's unit price against its market median as a discount."""
    return _b(spark, root).market_discount.select(
        "detail_url", "item_name", "query", "auction_unit_price", "market_median_price", "market_min_price",
        "discount_vs_market_pct", "best_title", "best_url", "source")


def item_preview(spark: SparkSession, root: str) -> DataFrame:
    """Each workbook's three item samples, the market-selected item first."""
    p = _b(spark, root).item_preview
    return p.select("fetch_id", F.col("sample_no").cast("int").alias("sample_no"), "row_idx", "item_name")


# ------------------------------------------------------------------ enrichment


def needs_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Notices of each run whose stored (else batch) raw record lacks samples or a market result."""
    return _b(spark, root).needs.select("run_id", "listing_id")


def enrichment_targets(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the five latest notices needing enrichment plus every new one needing it."""
    return _b(spark, root).targets.select("run_id", "listing_id")


def notice_lot_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Item samples, market comparison and status of each run's target notices."""
    e = _b(spark, root).enrichment
    return e.select("run_id", "listing_id", "detail_url", "workbook_url", "item_samples",
                    "market_compare", "market_status")


def enrichment_writeback(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Enriched notice rows with the enrichment merged into raw_json, upserted into listings.

    Writes the rewritten rows (``notice_enrichment``, filed by day) and
    the listings table after upserting every run's batch with them.
    """
    b = _b(spark, root)
    out = SO.input_store(spark, root, store)
    path = SO.table_path(out, "notice_enrichment")
    SO.write_runs(b.writeback, path)
    SO.write_table(ST.upsert_all_runs(b.stored, b.merged_enriched), SO.table_path(out, "listings_enriched"))
    w = SO.read_back(spark, path)
    return w.select("run_id", "listing_id", "sample_count", "has_compare")


def regulatory_flags(spark: SparkSession, root: str) -> DataFrame:
    """Regulated-goods labels and caution note of each notice, from title, summary and items."""
    n = _b(spark, root).latest_notices_with_samples
    text = MS.regulatory_text(F.col("title"), F.col("summary"), F.col("item_samples"))
    return n.select("listing_id", MS.regulatory_flags(text).alias("flags"), MS.regulatory_note(text).alias("note"))


def flagged_items(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names of each notice's item samples that hit a regulated-goods word."""
    n = _b(spark, root).latest_notices_with_samples.filter(F.size("item_samples") > 0)
    return n.select("listing_id", MS.flagged_item_names(F.col("item_samples")).alias("names"))


# ------------------------------------------------------------------ messages and outbox


def court_alert_text(spark: SparkSession, root: str) -> DataFrame:
    """Message text of each court listing among a run's alert matches."""
    a = _b(spark, root).ranked_alerts.filter(F.col("source") == "courtauction")
    return a.select("run_id", "rule_id", F.col("rank").cast("int").alias("rank"), "listing_id",
                    MS.court_message().alias("message"))


def notice_alert_text(spark: SparkSession, root: str) -> DataFrame:
    """Message text of each new notice of a run, with items, market line, flags and summary."""
    f = _b(spark, root).notice_feed_enriched
    return MS.with_notice_message(f).select("run_id", F.col("rank").cast("int").alias("rank"), "listing_id", "message")


def movable_alert_text(spark: SparkSession, root: str) -> DataFrame:
    """Message text of each new movable listing of a run."""
    f = _b(spark, root).movable_feed
    return f.select("run_id", F.col("rank").cast("int").alias("rank"), "listing_id", MS.movable_message().alias("message"))


def alert_outbox(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each run's alert, notice and movable feeds routed to channels, appended idempotently.

    Each write replaces the rows of the runs it holds, so re-running a run never
    adds its rows twice.
    """
    path = SO.table_path(SO.input_store(spark, root, store), "outbox")
    SO.write_runs(_b(spark, root).outbox, path)
    o = SO.read_back(spark, path)
    return o.select("run_id", "feed", "rule_id", "listing_id", "channel", "rank")


# ------------------------------------------------------------------ checks, totals, report


def landing_quarantine(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Unusable landed payloads with the first reason that applies, written as the quarantine table.

    The table is partitioned by landing table and day; valid payload rows are
    left where they are, untouched.
    """
    path = SO.table_path(SO.input_store(spark, root, store), "quarantine")
    SO.write_runs(_b(spark, root).quarantine, path)
    return SO.read_back(spark, path).select("table_name", "fetch_id", "run_id", "reason", "dup_count")


def profile_match(spark: SparkSession, root: str) -> DataFrame:
    """Court records matched to every saved search whose codes and ranges they satisfy."""
    return _b(spark, root).profile_match


def run_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts of each run: totals, pages, merged, new, feeds, stored and pruned rows."""
    return _b(spark, root).run_totals


def notice_digest(spark: SparkSession, root: str) -> DataFrame:
    """The report's digest cells of each run's notices, newest first."""
    return _b(spark, root).digest


# ------------------------------------------------------------------ SQL statements of results
# DuckDB statements over the same tables (registered as views under their table
# names) that state what some jobs return; the tests compare the jobs with them.

PRICE_BUCKETS_SQL = r"""
WITH pages AS (
  SELECT fetch_id, any_value(body) AS body FROM court_pages
  WHERE error IS NULL AND body IS NOT NULL AND json_valid(body)
  GROUP BY fetch_id
), arr AS (
  SELECT fetch_id, json_extract(body, '$.data.dlt_srchResult') AS a FROM pages
  WHERE json_type(json_extract(body, '$.data.dlt_srchResult')) = 'ARRAY'
), recs AS (
  SELECT fetch_id, i AS pos, json_extract(a, '$[' || i || ']') AS r
  FROM arr, range(CAST(json_array_length(a) AS BIGINT)) t(i)
), typed AS (
  SELECT fetch_id, pos, json_extract_string(r, '$.docid') AS listing_id,
         CASE WHEN regexp_matches(replace(json_extract_string(r, '$.gamevalAmt'), ',', ''), '^\s*[+-]?[0-9]+\s*$')
              THEN CAST(trim(replace(json_extract_string(r, '$.gamevalAmt'), ',', '')) AS BIGINT) END AS appraisal_price
  FROM recs
)
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, listing_id, appraisal_price,
       CASE WHEN appraisal_price IS NULL THEN 'unknown'
            WHEN appraisal_price <= 100000000 THEN 'under_1eok'
            WHEN appraisal_price <= 300000000 THEN '1to3eok'
            WHEN appraisal_price <= 500000000 THEN '3to5eok'
            ELSE 'over_5eok' END AS price_bucket
FROM typed
"""

RETENTION_PRUNE_SQL = r"""
SELECT listing_id, auction_date, created_at FROM listings
WHERE NOT coalesce(coalesce(auction_date, CAST(created_at AT TIME ZONE 'UTC' AS DATE))
                   < CAST(DATE '2026-04-01' - INTERVAL 3 MONTH AS DATE), false)
"""

LISTINGS_CONFORM_SQL = r"""
SELECT listing_id, source, search_name, price_bucket, opportunity_score, created_at, updated_at FROM listings
"""


# ------------------------------------------------------------------ whole job


def daily_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The whole daily job over every landed run, all outputs written; returns run totals."""
    from bidscope.plans.daily import run_days
    return run_days(spark, root, SO.input_store(spark, root, store))


def report_lines(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each run's Markdown report lines (totals header and six sections), written by run."""
    from bidscope.plans.daily import run_days
    out = SO.input_store(spark, root, store)
    runs = run_days(spark, root, out).select("run_id")
    lines = SO.read_back(spark, SO.table_path(out, "report")).join(runs, "run_id", "left_semi")
    return lines.select("run_id", "section_no", "line_no", "line")


def incremental_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Landed runs processed as they arrive with Structured Streaming; the listings table after them."""
    from bidscope.streaming.incremental import incremental_run as run
    t = run(spark, root, SO.table_path(SO.input_store(spark, root, store), "stream"))
    return t.select("listing_id", "source", "min_bid_price", "created_at", "updated_at")


def alert_stream_outbox(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The outbox the incremental job filled: every run's messages, once each."""
    from bidscope.streaming.incremental import incremental_run as run
    out = SO.table_path(SO.input_store(spark, root, store), "stream")
    run(spark, root, out)
    o = SO.read_back(spark, SO.table_path(out, "outbox"))
    return o.select("run_id", "feed", "rule_id", "listing_id", "channel")

PROFILE_MATCH_SQL = r"""
WITH pages AS (
  SELECT fetch_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body FROM court_pages
  WHERE error IS NULL AND body IS NOT NULL AND json_valid(body)
  GROUP BY fetch_id
), arr AS (
  SELECT fetch_id, fetched_at, json_extract(body, '$.data.dlt_srchResult') AS a FROM pages
  WHERE json_type(json_extract(body, '$.data.dlt_srchResult')) = 'ARRAY'
), recs AS (
  SELECT fetch_id, fetched_at, i AS pos, json_extract(a, '$[' || i || ']') AS r
  FROM arr, range(CAST(json_array_length(a) AS BIGINT)) t(i)
), typed AS (
  SELECT json_extract_string(r, '$.docid') AS listing_id, fetched_at, fetch_id, pos,
         coalesce(json_extract_string(r, '$.bid_type'), '') AS bid_type,
         coalesce(json_extract_string(r, '$.usage_l'), '') AS usage_l,
         coalesce(json_extract_string(r, '$.usage_m'), '') AS usage_m,
         coalesce(json_extract_string(r, '$.sclsUtilCd'), '') AS usage_s,
         coalesce(json_extract_string(r, '$.boCd'), '') AS court_code,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.maeGiil'), '[0-9]{8}')
              THEN CAST(try_strptime(json_extract_string(r, '$.maeGiil'), '%Y%m%d') AS DATE) END AS auction_date,
         CASE WHEN regexp_matches(replace(json_extract_string(r, '$.gamevalAmt'), ',', ''), '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(trim(replace(json_extract_string(r, '$.gamevalAmt'), ',', '')) AS BIGINT) END AS appraisal_price,
         CASE WHEN regexp_matches(replace(json_extract_string(r, '$.minmaePrice'), ',', ''), '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(trim(replace(json_extract_string(r, '$.minmaePrice'), ',', '')) AS BIGINT) END AS min_bid_price
  FROM recs
), latest AS (
  SELECT * FROM typed WHERE listing_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1
)
SELECT p.profile_no, l.listing_id
FROM latest l JOIN court_profiles p
  ON (p.court_code = '' OR p.court_code = l.court_code)
 AND (p.bid_type = '' OR p.bid_type = l.bid_type)
 AND (p.usage_l = '' OR p.usage_l = l.usage_l)
 AND (p.usage_m = '' OR p.usage_m = l.usage_m)
 AND (p.usage_s = '' OR p.usage_s = l.usage_s)
 AND coalesce(l.auction_date >= p.date_from AND l.auction_date <= p.date_to, false)
 AND (p.appraisal_min IS NULL OR coalesce(l.appraisal_price >= p.appraisal_min, false))
 AND (p.appraisal_max IS NULL OR coalesce(l.appraisal_price <= p.appraisal_max, false))
 AND (p.min_bid_min IS NULL OR coalesce(l.min_bid_price >= p.min_bid_min, false))
 AND (p.min_bid_max IS NULL OR coalesce(l.min_bid_price <= p.min_bid_max, false))
"""

COURT_PAGE_SCAN_SQL = r"""
WITH pages AS (
  SELECT fetch_id, any_value(run_id) AS run_id, any_value(search_name) AS search_name,
         any_value(profile_no) AS profile_no, any_value(page_no) AS page_no, any_value(body) AS body
  FROM court_pages
  WHERE error IS NULL AND body IS NOT NULL AND json_valid(body)
  GROUP BY fetch_id
), arr AS (
  SELECT *, json_extract(body, '$.data.dlt_srchResult') AS a FROM pages
  WHERE json_type(json_extract(body, '$.data.dlt_srchResult')) = 'ARRAY'
), recs AS (
  SELECT arr.*, i AS pos, json_extract(a, '$[' || i || ']') AS r
  FROM arr, range(CAST(json_array_length(a) AS BIGINT)) t(i)
)
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, run_id, search_name, profile_no, page_no,
       json_extract_string(body, '$.data.dma_pageInfo.totalCnt') AS total_cnt,
       json_extract_string(body, '$.data.dma_pageInfo.pageSize') AS page_size,
       json_extract_string(r, '$.docid') AS docid,
       json_extract_string(r, '$.boCd') AS boCd,
       json_extract_string(r, '$.srnSaNo') AS srnSaNo,
       json_extract_string(r, '$.maemulSer') AS maemulSer,
       json_extract_string(r, '$.gamevalAmt') AS gamevalAmt,
       json_extract_string(r, '$.minmaePrice') AS minmaePrice,
       json_extract_string(r, '$.maeGiil') AS maeGiil,
       json_extract_string(r, '$.maeGiilCnt') AS maeGiilCnt,
       json_extract_string(r, '$.yuchalCnt') AS yuchalCnt,
       json_extract_string(r, '$.hjguSido') AS hjguSido,
       json_extract_string(r, '$.hjguSigu') AS hjguSigu,
       json_extract_string(r, '$.hjguDong') AS hjguDong,
       json_extract_string(r, '$.rdNm') AS rdNm,
       json_extract_string(r, '$.buldNo') AS buldNo,
       json_extract_string(r, '$.rdAddrSub') AS rdAddrSub,
       json_extract_string(r, '$.buldNm') AS buldNm,
       json_extract_string(r, '$.buldList') AS buldList,
       json_extract_string(r, '$.dspslUsgNm') AS dspslUsgNm,
       json_extract_string(r, '$.sclsUtilCd') AS sclsUtilCd,
       json_extract_string(r, '$.mulStatcd') AS mulStatcd,
       json_extract_string(r, '$.maxArea') AS maxArea,
       json_extract_string(r, '$.minArea') AS minArea,
       json_extract_string(r, '$.pjbBuldList') AS pjbBuldList
FROM recs
"""
