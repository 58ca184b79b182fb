"""The daily job's frames over a landing folder, built once and shared.

``RunBatch`` names each intermediate result of the daily job (scanned records,
normalized rows, the merged batch, new ids, feeds...) as a lazily built
DataFrame.  Every query of the library is one of these frames or a projection of
one, so they share a single definition of each step.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import alerts as A
from bidscope.operators import merge as M
from bidscope.operators import normalize as N
from bidscope.operators import state as ST
from bidscope.operators import enrich as EN
from bidscope.operators import messages as MS
from bidscope.operators import quality as QA
from bidscope.operators import lots as LT
from bidscope.operators import market as MK
from bidscope.operators import movables as MV
from bidscope.operators import notices as NT
from bidscope.operators import reports as R
from bidscope.operators import valuation as VA
from bidscope.sources import court as SC
from bidscope.sources import workbook as WB
from bidscope.sources.landing import Landing
from bidscope.plans.store import saved, together

# The default alert rule: Seoul apartments or multi-family homes
# appraised at most 500,000,000 won and discounted at least 30 percent.
FLAGSHIP_RULE = {
    "rule_id": 0,
    "min_discount_rate": 0.30,
    "property_types": ["아파트", "다세대"],
    "regions": ["서울"],
    "max_appraisal_price": 500000000,
    "channel": "",
    "enabled": True,
}


class RunBatch:
    """All frames of the daily job over the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, *, alert_rule_id: int = 1,
                 movable_rule_id: int = 1, retain_months: int = 3, materialize: bool = True,
                 runs: DataFrame | None = None, state: DataFrame | None = None, known: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.land = Landing(spark, root, runs)
        self.state = state
        self.known = known
        self.alert_rule_id = alert_rule_id
        self.movable_rule_id = movable_rule_id
        self.retain_months = retain_months
        self.materialize = materialize

    def keep(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Materialize a frame that several outputs read, cutting its lineage.

        The frame is written once to the session's checkpoint folder, so the
        markup and workbook extraction behind it runs once per job, and a lost
        executor re-reads the files instead of recomputing from the landing
        tables.
        """
        return saved(df, by) if self.materialize else df

    def build(self, *names: str) -> None:
        """Build the named frames, which must not need each other, at the same time; finished ones are left as they are."""
        together(self.spark, *[lambda name=name: getattr(self, name) for name in names])

    def build_merged(self) -> None:
        """Build the merged listings and the market decisions on lots, after the pages that both read."""
        self.build("workbook_rows", "board", "details", "offers")
        self.build("merged", "market_decisions")

    # ------------------------------------------------------------ court
    @cached_property
    def court_usable(self) -> DataFrame:
        return SC.usable_pages(self.land.court_pages)

    @cached_property
    def court_scan(self) -> DataFrame:
        return SC.court_page_scan(self.court_usable)

    @cached_property
    def court_rows(self) -> DataFrame:
        return N.court_listings(self.court_scan)

    @cached_property
    def court_merged(self) -> DataFrame:
        return self.court_merged_of()

    def court_merged_of(self, *columns: str) -> DataFrame:
        """The merged court listings with only these of their columns, or all; what is left out isn't shuffled."""
        return M.merge_listings(M.union_sources(self.court_rows), columns or None)

    @cached_property
    def court_new(self) -> DataFrame:
        return ST.new_listings(self.court_merged, self.land.listings)

    def flagship_rule(self) -> DataFrame:
        return self.spark.createDataFrame([FLAGSHIP_RULE], schema=self.land.alert_rules.schema)

    @cached_property
    def flagship(self) -> DataFrame:
        matches = A.alert_filter(self.court_merged, self.court_new, self.flagship_rule())
        return A.ranked_alerts(matches)

    # ------------------------------------------------------------ notices
    @cached_property
    def board(self) -> DataFrame:
        return self.keep(NT.board_notices(self.land.board_pages, self.land.board_profiles))

    @cached_property
    def details(self) -> DataFrame:
        return self.keep(NT.detail_fields(self.land.detail_pages))

    @cached_property
    def attachments(self) -> DataFrame:
        return NT.attachments(self.details)

    @cached_property
    def notice_detail(self) -> DataFrame:
        return NT.notice_with_detail(self.board, self.details)

    @cached_property
    def notice_rows(self) -> DataFrame:
        return N.normalize_notices(self.notice_detail)

    @cached_property
    def notice_merged(self) -> DataFrame:
        return M.merge_listings(M.union_sources(self.notice_rows))

    # ------------------------------------------------------------ movables
    @cached_property
    def movable_json(self) -> DataFrame:
        return MV.json_candidates(self.land.movable_pages, self.land.movable_rules, self.movable_rule_id)

    @cached_property
    def movable_cards(self) -> DataFrame:
        return MV.card_candidates(self.land.movable_cards)

    @cached_property
    def movable_capped(self) -> DataFrame:
        return MV.movable_cap(MV.candidates(self.movable_json, self.movable_cards),
                              self.land.movable_rules, self.movable_rule_id)

    @cached_property
    def movable_kept(self) -> DataFrame:
        survivors = MV.surviving(self.movable_capped, self.land.movable_rules, self.movable_rule_id)
        return MV.source_fallback(survivors)

    @cached_property
    def movable_rows(self) -> DataFrame:
        return N.normalize_movables(MV.with_detail_url(self.movable_kept))

    @cached_property
    def movable_merged(self) -> DataFrame:
        return M.merge_listings(M.union_sources(self.movable_rows))

    # ------------------------------------------------------------ all sources
    @cached_property
    def union(self) -> DataFrame:
        return M.union_sources(self.court_rows, self.notice_rows, self.movable_rows)

    @cached_property
    def merged(self) -> DataFrame:
        """All sources' listings of each run; written by source, because notices are few and most of their steps read nothing else."""
        return self.keep(M.merge_listings(self.union), by="source")

    @cached_property
    def stored(self) -> DataFrame:
        """The listings table before the first run: ``state`` if given, else the stored table."""
        return ST.listings_conform(self.state if self.state is not None else self.land.listings)

    @cached_property
    def new(self) -> DataFrame:
        """Ids that neither ``known`` (ids stored or seen earlier; the stored ones if not given) nor an earlier run has."""
        return self.keep(ST.new_listings(self.merged, self.known if self.known is not None else self.stored))

    @cached_property
    def alert_matches(self) -> DataFrame:
        return A.alert_filter(self.merged, self.new, self.land.alert_rules)

    @cached_property
    def ranked_alerts(self) -> DataFrame:
        return A.ranked_alerts(self.alert_matches)

    @cached_property
    def notice_feed(self) -> DataFrame:
        return A.new_notice_feed(self.merged, self.new)

    @cached_property
    def movable_feed(self) -> DataFrame:
        return A.new_movable_feed(self.merged, self.new)

    @cached_property
    def run_ids(self) -> DataFrame:
        """Every run that landed anything, one row per run.

        Repeated deliveries do not change the set of runs, so the raw tables are
        read without de-duplication.  The result (one row per run day) is
        materialized once because most outputs join or group by it.
        """
        names = ["court_pages", "board_pages", "movable_pages", "movable_cards"]
        out = None
        for name in names:
            r = self.land.table(name).select("run_id")
            out = r if out is None else out.unionByName(r)
        return self.keep(out.distinct())

    @cached_property
    def search_summaries(self) -> DataFrame:
        """One row per run and search; kept because run totals and the report both read it,
        and computing it parses every court page."""
        L = self.land
        return self.keep(R.search_summaries(L.court_pages, self.court_usable, L.court_profiles, L.board_pages,
                                            self.board, L.board_profiles, L.movable_pages, self.movable_json))

    # ------------------------------------------------------------ lots and market
    @cached_property
    def workbook_rows(self) -> DataFrame:
        return self.keep(WB.workbook_rows(self.land.workbooks))

    @cached_property
    def rows_by_workbook(self) -> DataFrame:
        """Worksheet rows dealt out by workbook.

        They are small but take long to read by label, so they are given to a
        fixed number of tasks; by their size alone one task would get them all.
        """
        return self.workbook_rows.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), "fetch_id")

    @cached_property
    def header_rows(self) -> DataFrame:
        return LT.header_rows(self.rows_by_workbook)

    @cached_property
    def rows_under_header(self) -> DataFrame:
        return LT.rows_under_header(self.rows_by_workbook, self.header_rows)

    @cached_property
    def lot_items(self) -> DataFrame:
        return LT.lot_items(self.rows_under_header)

    @cached_property
    def top_items(self) -> DataFrame:
        return self.keep(LT.top_items(self.lot_items))

    @cached_property
    def first_workbook(self) -> DataFrame:
        return LT.first_workbook(self.details)

    @cached_property
    def market_queries(self) -> DataFrame:
        meta = self.land.workbooks.select("fetch_id", "run_id")
        return LT.market_queries(self.top_items).join(meta, "fetch_id")

    @cached_property
    def offers(self) -> DataFrame:
        return self.keep(MK.all_offers(self.land.market_pages))

    @cached_property
    def offer_match(self) -> DataFrame:
        return MK.offer_match(self.offers)

    @cached_property
    def market_quotes(self) -> DataFrame:
        return MK.market_quotes(self.offer_match)

    @cached_property
    def fallback_quotes(self) -> DataFrame:
        json_offers = self.offers.filter(F.col("provider") == "apparel")
        return MK.fallback_quotes(json_offers, self.offer_match)

    @cached_property
    def price_bands(self) -> DataFrame:
        text = self.offers.filter(F.col("provider") == "liquor")
        return MK.price_band_extract(self.land.market_pages, text)

    @cached_property
    def item_quotes(self) -> DataFrame:
        answers = MK.page_quotes(self.land.market_pages, self.market_quotes, self.fallback_quotes, self.price_bands)
        return self.keep(MK.quote_fallback(self.market_queries, answers))

    @cached_property
    def market_decisions(self) -> DataFrame:
        return self.keep(MK.notice_market_decision(self.item_quotes))

    @cached_property
    def item_preview(self) -> DataFrame:
        return MK.item_preview(self.top_items, self.market_decisions)

    @cached_property
    def lot_valuation(self) -> DataFrame:
        """Every item of each workbook's last fetch against the retail pages, summed up by lot."""
        pages = self.land.retail_pages
        offers = self.keep(MK.all_offers(pages))
        matched = MK.offer_match(offers)
        answers = MK.page_quotes(pages, MK.market_quotes(matched),
                                 MK.fallback_quotes(offers.filter(F.col("provider") == "apparel"), matched),
                                 MK.price_band_extract(pages, offers.filter(F.col("provider") == "liquor")))
        items = VA.last_fetches(self.lot_items, self.land.workbooks)
        return VA.lot_valuation(MK.quote_fallback(LT.item_queries(items), answers))

    @cached_property
    def market_discount(self) -> DataFrame:
        """The comparison of each notice's first workbook; of a page fetched again, the last fetch that has one."""
        pages = (self.first_workbook.join(self.details.select("fetch_id", "fetched_at"), "fetch_id")
                 .select("run_id", F.col("fetch_id").alias("listing_id"), "detail_url", "fetched_at", F.col("url").alias("workbook_url")))
        found = EN.nearest_workbook(pages, EN.latest_workbook_fetch(self.land.workbooks))
        compared = self.market_decisions.filter(F.col("market_compare").isNotNull()).select(
            F.col("fetch_id").alias("workbook_fetch_id"), "market_compare")
        best = found.join(compared, "workbook_fetch_id").groupBy("detail_url").agg(
            F.max_by(F.col("market_compare"), F.struct("fetched_at", F.col("listing_id"))).alias("c"))
        return best.select("detail_url", "c.*")

    # ------------------------------------------------------------ enrichment
    @cached_property
    def needs(self) -> DataFrame:
        return EN.needs_enrichment(self.merged, self.stored)

    @cached_property
    def targets(self) -> DataFrame:
        return EN.enrichment_targets(self.needs, self.new)

    @cached_property
    def workbook_samples(self) -> DataFrame:
        return EN.workbook_samples(self.item_preview, self.item_quotes, self.market_decisions)

    def lot_enrichment(self, targets: DataFrame) -> DataFrame:
        return EN.notice_lot_enrichment(targets, self.merged, self.land.workbooks,
                                        self.workbook_samples, self.market_decisions)

    @cached_property
    def enrichment(self) -> DataFrame:
        return self.lot_enrichment(self.targets)

    @cached_property
    def writeback(self) -> DataFrame:
        return EN.enrichment_writeback(self.enrichment, self.merged)

    @cached_property
    def merged_enriched(self) -> DataFrame:
        """The merged batch with enriched notices' raw records replaced; other listings are read as they are."""
        return self.merged.filter(~self.is_notice).unionByName(self.notices_enriched)

    @property
    def is_notice(self) -> Column:
        return F.col("source").eqNullSafe(N.SOURCE_NOTICE)

    @cached_property
    def notices_enriched(self) -> DataFrame:
        wb = self.writeback.select("run_id", "listing_id", F.col("raw_json").alias("_raw"))
        return self.keep(self.merged.filter(self.is_notice).join(wb, ["run_id", "listing_id"], "left")
                         .withColumn("raw_json", F.coalesce(F.col("_raw"), F.col("raw_json"))).drop("_raw"))

    @cached_property
    def notice_feed_enriched(self) -> DataFrame:
        return A.new_notice_feed(self.notices_enriched, self.new)

    @cached_property
    def outbox(self) -> DataFrame:
        self.build_merged()
        self.new
        self.build("notices_enriched", "ranked_alerts", "movable_feed")
        notices = self.ranked_alerts.filter(self.is_notice).drop("raw_json").join(
            self.notices_enriched.select("run_id", "listing_id", "raw_json"), ["run_id", "listing_id"])
        alerts = self.ranked_alerts.filter(~self.is_notice).unionByName(notices)
        return MS.alert_outbox(alerts, self.notice_feed_enriched, self.movable_feed)

    # ------------------------------------------------------------ regulated goods
    @cached_property
    def notice_samples(self) -> DataFrame:
        """Item samples of every merged notice, from its run's first workbook."""
        notices = self.merged.filter(F.col("source") == N.SOURCE_NOTICE).select("run_id", "listing_id")
        return self.lot_enrichment(notices)

    @cached_property
    def latest_notices_with_samples(self) -> DataFrame:
        """Each notice id's row of the last run that brings it, with that run's samples."""
        rows = self.merged.filter(F.col("source") == N.SOURCE_NOTICE).join(
            self.notice_samples.select("run_id", "listing_id", "item_samples"), ["run_id", "listing_id"], "left")
        summary = F.get_json_object(F.col("raw_json"), "$.detail_summary")
        last = (rows.groupBy("listing_id")
                .agg(F.max_by(F.struct("title", summary.alias("summary"), "item_samples"), F.col("run_id")).alias("r")))
        return last.select("listing_id", "r.*")

    # ------------------------------------------------------------ landing checks
    def quarantine_of(self, *names: str) -> DataFrame:
        """Unusable payloads of the named landing tables, with their reasons."""
        raw = {name: self.land.table(name) for name in names}
        bad = None
        if "workbooks" in names:
            bad = self.workbook_rows.filter(F.col("error").isNotNull() & ~F.col("error").startswith("fetch error")
                                            & (F.col("error") != "empty content")).select("fetch_id")
        return QA.landing_quarantine(raw, bad)

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.quarantine_of("court_pages", "board_pages", "detail_pages", "workbooks", "market_pages",
                                  "movable_pages", "movable_cards")

    @cached_property
    def missing_details(self) -> DataFrame:
        """Notice detail URLs of each run with no usable detail page landed in that run."""
        return (self.notice_detail.filter(F.col("detail_fetch_id").isNull() & (F.col("seq") != ""))
                .select("run_id", "detail_url").distinct())

    @cached_property
    def profile_match(self) -> DataFrame:
        return QA.profile_match(QA.court_records(self.court_scan), self.land.court_profiles)

    # ------------------------------------------------------------ history and run totals
    @cached_property
    def changes(self) -> DataFrame:
        return ST.listing_changes(self.merged, self.stored)

    @cached_property
    def price_drops(self) -> DataFrame:
        return A.price_drop_alerts(self.changes, self.land.alert_rules)

    @cached_property
    def versions(self) -> DataFrame:
        """What each run wrote to and removed from the table, enriched notices included."""
        self.build_merged()
        self.new
        self.build("notices_enriched", "history")
        return ST.run_versions(self.merged_enriched, self.history)

    @cached_property
    def history(self) -> DataFrame:
        return self.keep(ST.listing_history(self.stored, self.merged, self.run_ids, self.retain_months))

    @cached_property
    def run_totals(self) -> DataFrame:
        base = self.stored.groupBy().agg(F.count(F.lit(1)).alias("base"))
        alerts = self.ranked_alerts.filter(F.col("rule_id") == self.alert_rule_id)
        return R.run_totals(self.run_ids, self.search_summaries, self.merged, self.new, alerts,
                            self.notice_feed, self.movable_feed, self.history, base)

    @cached_property
    def digest(self) -> DataFrame:
        return R.notice_digest(self.notices_enriched)

    def table(self, name: str) -> DataFrame:
        return getattr(self.land, name)

