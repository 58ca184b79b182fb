"""Notice enrichment: which notices still lack item samples, which ones a run
enriches, the samples and market result each gets, and the raw-record write-back.

A notice's raw record (``raw_json``) is a JSON object.  Enrichment sets three
keys of it, ``item_samples``, ``market_compare`` and ``market_status``, and keeps
every other key.  The record is edited as a Variant map so that values keep
their JSON types and non-ASCII text stays unescaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions import columns as C
from bidscope.operators.normalize import SOURCE_NOTICE

ENRICH_LATEST = 5

# The parts of a notice's raw record that enrichment reads.  Samples stay raw
# JSON text, of which only the quote is tested.
RAW_NOTICE = ("struct<detail_url:string, attachments:array<struct<name:string,url:string>>, "
              "item_samples:array<string>, market_compare:string>")


def parsed_raw(raw: Column) -> Column:
    """The raw record as ``RAW_NOTICE``; NULL unless it is a valid JSON object."""
    valid = C.valid_json(raw) & F.ltrim(raw).startswith("{")
    return F.when(valid, F.from_json(raw, RAW_NOTICE))


def _filled(value: Column) -> Column:
    """Whether a JSON value read as text holds anything."""
    return F.coalesce(~F.regexp_replace(value, r"\s", "").isin("", "{}", "[]"), F.lit(False))


def _sample_has_quote(s: Column) -> Column:
    return _filled(F.get_json_object(s, "$.market_price"))


def needs_enrichment(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """Notice rows of each run whose raw record lacks samples or a market result.

    The record read is the stored one if the id is stored, else the batch's.
    Records that are not valid JSON objects are skipped.  The stored side is
    reduced to notices before the join, so only notice ids are shuffled.
    """
    notices = merged.filter(F.col("source") == SOURCE_NOTICE)
    st = (stored.filter(F.col("source") == SOURCE_NOTICE)
          .select("listing_id", F.col("raw_json").alias("stored_raw")))
    j = notices.join(st, "listing_id", "left")
    raw = F.coalesce(F.col("stored_raw"), F.col("raw_json"))
    p = parsed_raw(raw)
    samples = F.coalesce(p["item_samples"], F.array().cast("array<string>"))
    need = (F.size(samples) == 0) | (~_filled(p["market_compare"]) & ~F.exists(samples, _sample_has_quote))
    return (j.withColumn("_p", p).filter(F.col("_p").isNotNull())
             .filter(F.coalesce(need, F.lit(False)))
             .drop("_p", "stored_raw"))


def enrichment_targets(needs: DataFrame, new: DataFrame, k: int = ENRICH_LATEST) -> DataFrame:
    """Per run: the ``k`` needing rows with the latest sale date, plus every new one.

    The latest are chosen by sale date (NULL last), then first fetch position,
    before attachments are looked at, so a notice without a workbook can still
    take a place.  ``row_number() <= k`` plans as a per-partition group limit.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("auction_date").desc_nulls_last(), F.col("first_ord").asc())
    latest = needs.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k).drop("_n")
    fresh = needs.join(new.select("run_id", "listing_id"), ["run_id", "listing_id"], "left_semi")
    return latest.unionByName(fresh).dropDuplicates(["run_id", "listing_id"])


def latest_workbook_fetch(workbooks: DataFrame) -> DataFrame:
    """One workbook fetch per (run, attachment URL): the latest that worked, then the highest id."""
    return (workbooks.filter(F.col("error").isNull() & F.col("content").isNotNull())
            .groupBy("run_id", "attachment_url")
            .agg(F.max_by(F.col("fetch_id"), F.struct("fetched_at", "fetch_id")).alias("workbook_fetch_id")))


def nearest_workbook(notices: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Adds ``workbook_fetch_id``: the fetch of the notice's workbook URL nearest its run.

    An attachment is usually downloaded in the notice's own run or a later
    one, so the fetch of the same run wins, then the first later run, then the
    latest earlier run.  Fetches of one URL are few (one per run at most), so
    the candidates of a notice form a small group.
    """
    cand = notices.join(
        workbooks.select(F.col("run_id").alias("_wb_run"), F.col("attachment_url").alias("workbook_url"),
                         "workbook_fetch_id"),
        "workbook_url", "left")
    before = F.coalesce(F.col("_wb_run") < F.col("run_id"), F.lit(False))
    w = Window.partitionBy("run_id", "listing_id").orderBy(
        before.asc(), F.when(~before, F.col("_wb_run")).asc_nulls_last(), F.col("_wb_run").desc())
    return (cand.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1)
            .withColumn("workbook_fetch_id", F.when(F.col("workbook_url") != "", F.col("workbook_fetch_id")))
            .drop("_n", "_wb_run"))


SAMPLE_FIELDS = ("item_name", "spec", "hs_name", "auction_no", "item_no", "quantity", "unit",
                 "auction_total_price", "auction_unit_price", "market_query", "market_price")


def workbook_samples(preview: DataFrame, item_quotes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per workbook fetch: its item samples in sample order, each with its query and quote.

    Only items the market search visited carry ``market_query`` and
    ``market_price``: the top three with a query, up to the one that stopped the
    search.  Each workbook has at most three samples, so the collected array is
    bounded.
    """
    q = item_quotes.select("fetch_id", "row_idx", "query", "quote")
    stop = decisions.select("fetch_id", "stop_rank")
    j = preview.join(q, ["fetch_id", "row_idx"], "left").join(stop, "fetch_id", "left")
    visited = (F.col("query").isNotNull() & (F.col("query") != "") & (F.col("rank") <= 3)
               & (F.col("stop_rank").isNull() | (F.col("rank") <= F.col("stop_rank"))))
    sample = F.struct(
        F.col("sample_no"),
        F.col("item_name"), F.col("spec"), F.col("hs_name"), F.col("auction_no"), F.col("item_no"),
        F.col("quantity"), F.col("unit"), F.col("auction_total_price"),
        F.col("unit_price").alias("auction_unit_price"),
        F.when(visited, F.col("query")).alias("market_query"),
        F.when(visited, F.col("quote")).alias("market_price"),
    )
    agg = j.groupBy("fetch_id").agg(F.array_sort(F.collect_list(sample)).alias("s"))
    return agg.select("fetch_id", F.transform("s", lambda x: x.dropFields("sample_no")).alias("item_samples"))


def notice_lot_enrichment(targets: DataFrame, merged: DataFrame, workbooks: DataFrame,
                          samples: DataFrame, decisions: DataFrame) -> DataFrame:
    """Item samples, market comparison and status of each target notice of a run.

    A target is enriched if it has a detail URL and attachments.  Its first
    attachment named ``*.xlsx`` is looked up among the landed workbooks (see
    ``nearest_workbook``); no such attachment, an empty URL, a missing or
    unreadable workbook all give empty samples and no comparison.
    """
    rows = (merged.filter(F.col("source") == SOURCE_NOTICE)
            .select("run_id", "listing_id", "source_url", "raw_json"))
    t = targets.select("run_id", "listing_id").join(rows, ["run_id", "listing_id"])
    p = parsed_raw(F.col("raw_json"))
    atts = F.coalesce(p["attachments"], F.array().cast("array<struct<name:string,url:string>>"))
    detail_url = F.coalesce(C.nonblank(p["detail_url"]), C.nonblank("source_url"), F.lit(""))
    xlsx = F.get(F.filter(atts, lambda a: F.lower(F.coalesce(a["name"], F.lit(""))).endswith(".xlsx")), 0)
    eligible = (t.withColumn("detail_url", detail_url).withColumn("n_att", F.size(atts))
                .withColumn("workbook_url", F.coalesce(xlsx["url"], F.lit("")))
                .filter((F.col("detail_url") != "") & (F.col("n_att") > 0)))
    e = nearest_workbook(eligible, latest_workbook_fetch(workbooks))
    d = decisions.select(F.col("fetch_id").alias("workbook_fetch_id"), "market_compare", "market_status")
    s = samples.select(F.col("fetch_id").alias("workbook_fetch_id"), "item_samples")
    out = e.join(s, "workbook_fetch_id", "left").join(d, "workbook_fetch_id", "left")
    empty = F.array().cast(s.schema["item_samples"].dataType)
    usable = F.col("item_samples").isNotNull()
    return out.select(
        "run_id", "listing_id", "detail_url", "workbook_url", "workbook_fetch_id",
        F.coalesce(F.col("item_samples"), empty).alias("item_samples"),
        F.when(usable, F.col("market_compare")).alias("market_compare"),
        F.when(usable, F.col("market_status")).alias("market_status"),
        usable.alias("has_items"),
    )


def with_enrichment(raw: Column, samples: Column, compare: Column, status: Column, has_items: Column) -> Column:
    """The raw record with ``item_samples``, ``market_compare`` and ``market_status`` set.

    Other keys are kept with their JSON values.  Without a usable workbook the
    record gets an empty sample list and a NULL comparison, and no status key.
    """
    keys = F.array(F.lit("item_samples"), F.lit("market_compare"), F.lit("market_status"))
    base = F.map_filter(F.variant_get(F.parse_json(raw), "$", "map<string,variant>"),
                        lambda k, v: ~F.array_contains(keys, k))
    null_v = F.lit(None).cast("variant")
    with_items = F.create_map(
        F.lit("item_samples"), F.to_variant_object(samples),
        F.lit("market_compare"), F.coalesce(F.to_variant_object(compare), null_v),
        F.lit("market_status"), F.coalesce(F.to_variant_object(status), null_v),
    )
    without = F.create_map(F.lit("item_samples"), F.to_variant_object(F.array().cast("array<string>")),
                           F.lit("market_compare"), null_v)
    added = F.when(has_items, with_items).otherwise(without)
    return F.to_json(F.map_concat(base, added))


def enrichment_writeback(enriched: DataFrame, merged: DataFrame) -> DataFrame:
    """Enriched notices' batch rows with the enrichment merged into ``raw_json``.

    One row per (run_id, listing_id) of ``enriched``; every other column is the
    merged batch row, ready to be upserted again.
    """
    rows = merged.filter(F.col("source") == SOURCE_NOTICE)
    j = rows.join(enriched.select("run_id", "listing_id", "item_samples", "market_compare",
                                  "market_status", "has_items"), ["run_id", "listing_id"])
    raw = with_enrichment(F.col("raw_json"), F.col("item_samples"), F.col("market_compare"),
                          F.col("market_status"), F.col("has_items"))
    return (j.withColumn("raw_json", raw)
             .withColumn("sample_count", F.size("item_samples").cast("int"))
             .withColumn("has_compare", F.col("market_compare").isNotNull())
             .drop("item_samples", "market_compare", "market_status", "has_items"))
