"""Retail price comparison for lot items.

Offers are read from landed search responses of three providers, scored against
the search query by shared tokens, and reduced to one quote per response.  Items
look their quotes up by (run, provider, lookup key); many items share one key,
so quotes are computed once per response and joined back, and a hot key is
split by adaptive skew-join handling rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.functions import columns as C
from bidscope.functions import words as W
from bidscope.sources import pages as P

_APPAREL_PAGE = T.StructType([T.StructField("data", T.StructType([T.StructField("list", T.ArrayType(
    T.StructType([T.StructField(k, T.StringType()) for k in ("goodsName", "price", "normalPrice", "goodsLinkUrl")])))]))])

# Liquor responses: a product name paired with the next price of 3+ digits within 1,200 characters.
LIQUOR_OFFER_PATTERN = r'(?is)"name"\s*:\s*"([^"]+)".{0,1200}?"price"\s*:\s*([0-9]{3,})'
# Objects of a liquor response that hold a price band, best first.
BAND_OBJECTS = ["defaults", "price_range"]
MATCH_THRESHOLD = 0.34
LIQUOR_MATCH_THRESHOLD = 0.25


def _ok(pages: DataFrame, provider: str) -> DataFrame:
    return pages.filter((F.col("provider") == provider) & F.col("error").isNull() & F.col("body").isNotNull())


def offers_from_html(pages: DataFrame, limit: int = 5) -> DataFrame:
    """General provider: titled, priced offers among the first ``limit`` product items."""
    src = _ok(pages, "general")
    cells = P.general_offer_cells(src, limit)
    meta = src.select("fetch_id", "run_id", "lookup_key")
    title = C.clean_text("title_text")
    price = C.loose_int(F.coalesce(F.col("price_value"), F.lit("")))
    return (cells.join(meta, "fetch_id")
            .select("fetch_id", "pos", "run_id", "lookup_key", title.alias("title"), price.alias("price"),
                    F.coalesce(F.col("href"), F.lit("")).alias("url"))
            .filter((F.col("title") != "") & F.col("price").isNotNull()))


def _whole_number(c: str) -> Column:
    """A price in digits, with or without a fraction, as a whole number."""
    return C.strict_float(c).cast("decimal(38,6)").try_cast("bigint")


def offers_from_json(pages: DataFrame, limit: int = 5) -> DataFrame:
    """Apparel provider: the first ``limit`` list elements with a title and a price."""
    src = _ok(pages, "apparel").filter(C.valid_json("body"))
    ex = src.select("fetch_id", "run_id", "lookup_key",
                    F.posexplode_outer(F.slice(F.from_json("body", _APPAREL_PAGE)["data"]["list"], 1, limit)).alias("pos", "it")
                    ).filter(F.col("pos").isNotNull())
    price = F.coalesce(F.nullif(_whole_number("it.price"), F.lit(0)), _whole_number("it.normalPrice"))
    return (ex.select("fetch_id", F.col("pos").cast("int").alias("pos"), "run_id", "lookup_key",
                      C.clean_text("it.goodsName").alias("title"), price.alias("price"),
                      F.coalesce(F.col("it.goodsLinkUrl"), F.lit("")).alias("url"))
            .filter((F.col("title") != "") & F.col("price").isNotNull()))


def _unescaped() -> Column:
    return F.replace(F.col("body"), F.lit("&quot;"), F.lit('"'))


def offers_from_text(pages: DataFrame) -> DataFrame:
    """Liquor provider: every non-overlapping name/price pair in the response text."""
    src = _ok(pages, "liquor")
    txt = _unescaped()
    names = F.regexp_extract_all(txt, F.lit(LIQUOR_OFFER_PATTERN), 1)
    prices = F.regexp_extract_all(txt, F.lit(LIQUOR_OFFER_PATTERN), 2)
    ex = src.select("fetch_id", "run_id", "lookup_key",
                    F.posexplode(F.arrays_zip(names.alias("n"), prices.alias("p"))).alias("pos", "m"))
    return ex.select("fetch_id", F.col("pos").cast("int").alias("pos"), "run_id", "lookup_key",
                     C.clean_text("m.n").alias("title"), F.col("m.p").try_cast("bigint").alias("price"),
                     F.lit("").alias("url"))


def _band_end(key: str) -> Column:
    """The first non-zero ``key`` of the band objects, whatever the order of their keys; escaped quotes go first."""
    found = []
    for name in BAND_OBJECTS:
        for quote in ("&quot;", '"'):
            inside = F.regexp_extract("body", rf"(?i){quote}{name}{quote}\s*:\s*\{{([^{{}}]*)", 1)
            number = F.regexp_extract(inside, rf"(?i){quote}{key}{quote}\s*:\s*([0-9]+)", 1)
            found.append(F.nullif(number.try_cast("bigint"), F.lit(0)))
    return F.coalesce(*found)


def price_band_extract(pages: DataFrame, text_offers: DataFrame) -> DataFrame:
    """Liquor responses that pair no offer: a valid min/max price band, if present."""
    src = _ok(pages, "liquor").join(text_offers.select("fetch_id").distinct(), "fetch_id", "left_anti")
    lo = _band_end("minimum")
    hi = _band_end("maximum")
    return (src.select("fetch_id", "run_id", "lookup_key", lo.alias("range_min"), hi.alias("range_max"))
            .filter(F.col("range_min").isNotNull() & F.col("range_max").isNotNull()
                    & (F.col("range_max") >= F.col("range_min")))
            .select("fetch_id", "run_id", "lookup_key", "range_min", "range_max",
                    F.lit("vivino_band").alias("source"), F.lit(0.0).alias("match_score"),
                    F.col("lookup_key").alias("query"), F.col("lookup_key").alias("best_title")))


def tokens(text: Column, stop_words=W.MATCH_STOP_WORDS) -> Column:
    """Lower-cased runs of ASCII digits/letters or Hangul, 2+ long, minus stop words."""
    toks = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("([0-9a-zA-Z가-힣]+)"), 1)
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(toks, lambda t: (F.length(t) >= 2) & ~F.array_contains(stop, t))


def match_score(query: Column, title: Column) -> Column:
    """Share of query tokens (repeats counted) found in the title's token set; 0 if either is empty."""
    q = tokens(query)
    t = tokens(title)
    hit = F.size(F.filter(q, lambda x: F.array_contains(t, x)))
    return F.when((F.size(q) == 0) | (F.size(t) == 0), F.lit(0.0)).otherwise(hit / F.size(q))


def all_offers(pages: DataFrame) -> DataFrame:
    g = offers_from_html(pages).withColumn("provider", F.lit("general"))
    a = offers_from_json(pages).withColumn("provider", F.lit("apparel"))
    l_ = offers_from_text(pages).withColumn("provider", F.lit("liquor"))
    return g.unionByName(a).unionByName(l_)


def offer_match(offers: DataFrame) -> DataFrame:
    """Offers whose title shares enough query tokens, with the score to 3 decimals."""
    s = match_score(F.col("lookup_key"), F.col("title"))
    thr = F.when(F.col("provider") == "liquor", F.lit(LIQUOR_MATCH_THRESHOLD)).otherwise(F.lit(MATCH_THRESHOLD))
    return (offers.withColumn("raw_score", s).filter(F.col("raw_score") >= thr)
            .withColumn("match_score", C.py_round(F.col("raw_score"), 3)).drop("raw_score"))


def liquor_search_url(q: Column) -> Column:
    """Liquor search-page link with the query percent-encoded (spaces as %20, '/' kept)."""
    enc = F.url_encode(q)
    for a, b in (("+", "%20"), ("%7E", "~"), ("%2F", "/"), ("*", "%2A")):
        enc = F.replace(enc, F.lit(a), F.lit(b))
    return F.concat(F.lit(W.LIQUOR_SEARCH_URL), enc)


def market_quotes(matched: DataFrame) -> DataFrame:
    """One quote per response: min, exact median (truncated), best offer and count."""
    best_key = F.struct((-F.col("match_score")).alias("s"), F.col("price").alias("p"), F.col("pos").alias("o"))
    q = matched.groupBy("fetch_id", "run_id", "provider", "lookup_key").agg(
        F.min("price").alias("min_price"),
        F.percentile(F.col("price").cast("double"), 0.5).alias("median"),
        F.min_by(F.struct("title", "match_score", "url"), best_key).alias("best"),
        F.count(F.lit(1)).alias("offers"),
    )
    url = (F.when(F.col("provider") == "apparel", F.col("best.url"))
            .when(F.col("provider") == "liquor", liquor_search_url(F.col("lookup_key")))
            .otherwise(F.lit("")))
    source = F.create_map(*[x for k, v in W.PROVIDER_SOURCE for x in (F.lit(k), F.lit(v))])[F.col("provider")]
    return q.select("fetch_id", "run_id", "provider", "lookup_key", "min_price",
                    F.col("median").cast("bigint").alias("median_price"),
                    F.col("best.title").alias("best_title"), F.col("best.match_score").alias("best_score"),
                    url.alias("best_url"), source.alias("source"), "offers")


def fallback_quotes(json_offers: DataFrame, matched: DataFrame, k: int = 3) -> DataFrame:
    """Apparel responses with valid offers but no match: quote the ``k`` first valid offers."""
    src = json_offers.join(matched.filter(F.col("provider") == "apparel").select("fetch_id").distinct(),
                           "fetch_id", "left_anti")
    w = Window.partitionBy("fetch_id").orderBy("pos")
    firsts = src.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= k)
    q = firsts.groupBy("fetch_id", "run_id", "lookup_key").agg(
        F.min("price").alias("min_price"),
        F.percentile(F.col("price").cast("double"), 0.5).alias("median"),
        F.min_by(F.struct("title", "url"), F.col("pos")).alias("best"),
    )
    return q.select("fetch_id", "run_id", "lookup_key", "min_price",
                    F.col("median").cast("bigint").alias("median_price"),
                    F.col("best.title").alias("best_title"), F.col("best.url").alias("best_url"),
                    F.lit(0.0).alias("match_score"), F.lit("musinsa_fallback").alias("source"))


QUOTE_FIELDS = ("source", "min_price", "median_price", "range_min", "range_max", "best_title", "best_url", "match_score")


def page_quotes(pages: DataFrame, quotes: DataFrame, fallbacks: DataFrame, bands: DataFrame) -> DataFrame:
    """Per provider, lookup key and run, the page that answers: ``answer`` holds its ``quote``, NULL if it gives none.

    Failed pages and pages without a body answer nothing.  Of several pages the
    one fetched last counts, then the highest fetch id.
    """
    types = {"source": "string", "min_price": "bigint", "median_price": "bigint", "range_min": "bigint",
             "range_max": "bigint", "best_title": "string", "best_url": "string", "match_score": "double"}
    found = None
    for df in (quotes.withColumnRenamed("best_score", "match_score"), fallbacks, bands):
        fields = [(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in QUOTE_FIELDS]
        part = df.select("fetch_id", F.struct(*fields).alias("quote"))
        found = part if found is None else found.unionByName(part)
    last = (pages.filter(F.col("error").isNull() & F.col("body").isNotNull())
            .groupBy("provider", "lookup_key", "run_id")
            .agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id")))
    return last.join(found, "fetch_id", "left").select(
        "provider", "lookup_key", "run_id", F.struct("fetch_id", "quote").alias("answer"))


def _look_up(queries: DataFrame, answers: DataFrame, provider: str, key: str, name: str) -> DataFrame:
    """Adds ``name``: the quote of the same run's answer, else the nearest later run's, else the nearest earlier one's.

    Runs are compared on one row per key and run, so a key that many items ask
    for costs no more than any other.
    """
    keys = ["lookup_key", "run_id"]
    asked = queries.select(F.col(key).alias("lookup_key"), "run_id").distinct()
    runs = Window.partitionBy("lookup_key").orderBy("run_id")
    later = F.first("answer", ignorenulls=True).over(runs.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    earlier = F.last("answer", ignorenulls=True).over(runs.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nearest = (asked.join(answers.filter(F.col("provider") == provider).drop("provider"), keys, "full")
               .select(F.col("lookup_key").alias(key), "run_id", F.coalesce(later, earlier)["quote"].alias(name)))
    return queries.join(nearest, [key, "run_id"], "left")


def quote_fallback(queries: DataFrame, answers: DataFrame) -> DataFrame:
    """Each item's quote: that of its route's own provider, else the general provider's for its query."""
    q = _look_up(queries, answers, "apparel", "lookup_key", "apparel_quote")
    q = _look_up(q, answers, "liquor", "lookup_key", "liquor_quote")
    q = _look_up(q, answers, "general", "query", "general_quote")
    own = (F.when(F.col("route") == "apparel", F.col("apparel_quote"))
           .when(F.col("route") == "liquor", F.col("liquor_quote")))
    chosen = F.when(F.col("query") != "", F.coalesce(own, F.col("general_quote")))
    return q.select(*queries.columns, chosen.alias("quote"))


def notice_market_decision(items: DataFrame) -> DataFrame:
    """Per workbook: which of the top three items sets the comparison and the status.

    ``stop`` is the lowest rank with a quote and a non-zero unit price; ``review``
    the lowest rank before it (any rank without a stop) that is liquor-flagged and
    has no quote.  A band at ``stop`` gives status ``search_band``; another quote at
    ``stop`` gives the comparison; ``review`` alone gives ``manual_review``.
    """
    visited = items.filter(F.col("query") != "")
    has_q = F.col("quote").isNotNull()
    stops = has_q & F.col("unit_price").isNotNull() & (F.col("unit_price") != 0)
    agg = visited.groupBy("fetch_id").agg(
        F.min(F.when(stops, F.col("rank"))).alias("stop_rank"),
        F.collect_list(F.struct("rank", "item_name", "query", "quote", "unit_price", "is_liquor")).alias("its"),
    )
    stop_item = F.get(F.filter("its", lambda x: x["rank"] == F.col("stop_rank")), 0)
    review_item = F.get(F.array_sort(F.filter("its", lambda x: (x["is_liquor"]) & x["quote"].isNull()
                                               & (F.col("stop_rank").isNull() | (x["rank"] < F.col("stop_rank"))))), 0)
    out = agg.select("fetch_id", "stop_rank", stop_item.alias("stop"), review_item.alias("review"))
    band = F.col("stop.quote.source") == "vivino_band"
    priced = F.col("stop").isNotNull() & ~F.coalesce(band, F.lit(False))
    median = F.col("stop.quote.median_price").cast("double")
    unit = F.col("stop.unit_price").cast("double")
    compare = F.when(priced, F.struct(
        F.col("stop.item_name").alias("item_name"),
        F.col("stop.query").alias("query"),
        unit.alias("auction_unit_price"),
        F.col("stop.quote.median_price").alias("market_median_price"),
        F.col("stop.quote.min_price").alias("market_min_price"),
        F.when(median > 0, C.py_round((F.lit(1.0) - unit / median) * 100.0, 1)).alias("discount_vs_market_pct"),
        F.col("stop.quote.best_title").alias("best_title"),
        F.coalesce(F.col("stop.quote.best_url"), F.lit("")).alias("best_url"),
        F.col("stop.quote.source").alias("source"),
    ))
    band_status = F.struct(
        F.lit("liquor").alias("category"), F.col("stop.query").alias("query"), F.lit("search_band").alias("status"),
        F.lit("vivino_band").alias("source"),
        F.concat(F.lit("Vivino 검색가 "), C.fmt_thousands(F.col("stop.quote.range_min")), F.lit("~"),
                 C.fmt_thousands(F.col("stop.quote.range_max")), F.lit("원")).alias("note"),
        liquor_search_url(F.col("stop.query")).alias("search_url"),
        F.col("stop.item_name").alias("item_name"))
    review_status = F.struct(
        F.lit("liquor").alias("category"), F.col("review.query").alias("query"), F.lit("manual_review").alias("status"),
        F.lit("vivino_search").alias("source"), F.lit("주류 시세 자동확인 미완료").alias("note"),
        liquor_search_url(F.col("review.query")).alias("search_url"),
        F.col("review.item_name").alias("item_name"))
    status = (F.when(F.coalesce(band, F.lit(False)), band_status)
               .when(F.col("review").isNotNull(), review_status))
    selected = F.when(priced, F.col("stop.item_name")).otherwise(F.col("review.item_name"))
    return out.select("fetch_id", "stop_rank", F.col("review.rank").alias("review_rank"),
                      selected.alias("selected_name"), compare.alias("market_compare"),
                      status.alias("market_status"))


def item_preview(top: DataFrame, decisions: DataFrame, k: int = 3) -> DataFrame:
    """Per workbook, the first ``k`` top items with every item of the selected name moved first."""
    j = top.join(decisions.select("fetch_id", "selected_name"), "fetch_id", "left")
    sel = F.coalesce(F.col("item_name") == F.col("selected_name"), F.lit(False))
    w = Window.partitionBy("fetch_id").orderBy(F.when(sel, 0).otherwise(1), F.col("rank"))
    return j.withColumn("sample_no", F.row_number().over(w)).filter(F.col("sample_no") <= k)
