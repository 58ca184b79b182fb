"""Turn scanned records of each source into rows of the listing layout.

All three sources end in the same 22-column listing shape (see ``LISTING_COLUMNS``)
plus ``run_id`` and the fetch-order key ``ord``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions import columns as C
from bidscope.functions.words import NOTICE_TYPE_DEFAULT, NOTICE_TYPE_RULES

LISTING_COLUMNS = [
    "source", "listing_id", "search_name", "title", "address", "region", "property_type",
    "appraisal_price", "min_bid_price", "discount_rate", "discount_score", "bid_round",
    "round_score", "opportunity_score", "price_bucket", "auction_date", "area_m2",
    "status", "source_url", "raw_json",
]
LISTING_TYPES = {
    "appraisal_price": "bigint", "min_bid_price": "bigint", "discount_rate": "double",
    "discount_score": "double", "bid_round": "int", "round_score": "double",
    "opportunity_score": "double", "auction_date": "date", "area_m2": "double",
}

SOURCE_COURT = "courtauction"
SOURCE_NOTICE = "customs_notice"
SOURCE_MOVABLE = "onbid_movable"
SOURCE_NO = {SOURCE_COURT: 1, SOURCE_NOTICE: 2, SOURCE_MOVABLE: 3}

# Court case page; the query string carries the view, court, case and item numbers.
COURT_DETAIL_URL = "https://www.courtauction.go.kr/pgj/index.on"
COURT_DETAIL_VIEW = "/pgj/ui/pgj100/PGJ151F00.xml"


def ord_struct(source_no, profile_no, page_no, pos) -> Column:
    """Fetch-order key: source (court, notice, movable), profile, page, position."""
    return F.struct(
        F.lit(source_no).cast("int").alias("source_no") if isinstance(source_no, int) else C.col(source_no).cast("int").alias("source_no"),
        C.col(profile_no).cast("int").alias("profile_no"),
        C.col(page_no).cast("int").alias("page_no"),
        C.col(pos).cast("int").alias("pos"),
    )


def typed_listing(df: DataFrame, extra=()) -> DataFrame:
    """Project to the listing columns in layout order, with their stored types."""
    cols = [F.col(c).cast(LISTING_TYPES[c]).alias(c) if c in LISTING_TYPES else F.col(c).cast("string").alias(c)
            for c in LISTING_COLUMNS]
    return df.select(*extra, *cols)


# ---------------------------------------------------------------- court


def _first_nonzero(*cols: Column) -> Column:
    out = None
    for c in reversed(cols):
        pick = F.when(c.isNotNull() & (c != 0), c)
        out = pick if out is None else F.coalesce(pick, out)
    return out


def normalize_court(scan: DataFrame) -> DataFrame:
    """Court record → typed listing fields (before scoring).

    Address, region and title join their non-empty parts with single spaces; title
    falls back to the case number.  Integers are strict after dropping commas.
    Round is the first non-zero of the sale and failed-round counts, else 0.  Area
    is the first non-zero of max/min area, else the number before '㎡' in the
    building text.  ``raw_json`` is the whole record, unknown fields included.
    """
    area_text = F.regexp_extract(F.coalesce(F.col("pjbBuldList"), F.lit("")), r"([0-9]+(?:\.[0-9]+)?)㎡", 1)
    # Numbers that are named more than once are columns of their own, so each text is read once.
    scan = scan.withColumns({"_sales": C.strict_int("maeGiilCnt"), "_failed": C.strict_int("yuchalCnt"),
                             "_max_area": C.strict_float("maxArea"), "_min_area": C.strict_float("minArea"),
                             "_title": F.trim(C.join_nonempty(" ", "buldNm", "buldList"))})
    title = F.col("_title")
    srn = C.nonblank("srnSaNo")
    url_q = F.concat(
        F.lit("w2xPath="), F.url_encode(F.lit(COURT_DETAIL_VIEW)),
        F.lit("&cortOfcCd="), F.url_encode(F.coalesce(F.col("boCd"), F.lit(""))),
        F.lit("&csNo="), F.url_encode(F.coalesce(F.col("srnSaNo"), F.lit(""))),
        F.lit("&dspslGdsSeq="), F.url_encode(F.coalesce(F.col("maemulSer"), F.lit(""))),
    )
    return scan.select(
        "fetch_id", "pos", "run_id", "profile_no", "page_no",
        F.col("docid").alias("listing_id"),
        F.lit(SOURCE_COURT).alias("source"),
        "search_name",
        F.when(F.length(title) > 0, title).otherwise(F.coalesce(srn, F.lit(""))).alias("title"),
        F.trim(C.join_nonempty(" ", "hjguSido", "hjguSigu", "hjguDong", "rdNm", "buldNo", "rdAddrSub")).alias("address"),
        C.join_nonempty(" ", "hjguSido", "hjguSigu").alias("region"),
        F.coalesce(C.nonblank("dspslUsgNm"), C.nonblank("sclsUtilCd"), F.lit("")).alias("property_type"),
        C.strict_int("gamevalAmt").alias("appraisal_price"),
        C.strict_int("minmaePrice").alias("min_bid_price"),
        F.coalesce(_first_nonzero(F.col("_sales"), F.col("_failed")), F.lit(0)).cast("int").alias("bid_round"),
        F.when(F.col("maeGiil").rlike(r"^[0-9]{8}$"), F.try_to_date(F.col("maeGiil"), "yyyyMMdd")).alias("auction_date"),
        F.coalesce(
            _first_nonzero(F.col("_max_area"), F.col("_min_area")),
            area_text.try_cast("double"),
        ).alias("area_m2"),
        F.coalesce(C.nonblank("mulStatcd"), F.lit("")).alias("status"),
        F.concat(F.lit(COURT_DETAIL_URL + "?"), url_q).alias("source_url"),
        F.col("record").alias("raw_json"),
        ord_struct(1, "profile_no", "page_no", "pos").alias("ord"),
    )


def discount_rate(appraisal: Column, bid: Column) -> Column:
    """(1 - bid/appraisal) * 100 to 4 decimals; NULL if either is NULL or 0, or appraisal < 0."""
    ok = appraisal.isNotNull() & bid.isNotNull() & (appraisal != 0) & (bid != 0) & (appraisal > 0)
    rate = (F.lit(1.0) - bid.cast("double") / appraisal.cast("double")) * F.lit(100.0)
    return F.when(ok, C.py_round(rate, 4))


def score_listings(df: DataFrame) -> DataFrame:
    """Adds discount_rate, discount_score, round_score and opportunity_score.

    The discount score is the rate, or 0.0 when there is none; -0.0 becomes 0.0.
    Round score is min(5 x round, 20); opportunity is their sum to 4 decimals.
    """
    rate = discount_rate(F.col("appraisal_price"), F.col("min_bid_price"))
    out = df.withColumn("discount_rate", rate)
    dscore = F.when(F.col("discount_rate").isNull() | (F.col("discount_rate") == 0), F.lit(0.0)).otherwise(
        C.py_round(F.col("discount_rate"), 4))
    rscore = F.least(F.coalesce(F.col("bid_round"), F.lit(0)) * 5, F.lit(20)).cast("double")
    return (out.withColumn("discount_score", dscore)
               .withColumn("round_score", rscore)
               .withColumn("opportunity_score", C.py_round(F.col("discount_score") + F.col("round_score"), 4)))


def price_bucket(appraisal: Column) -> Column:
    """Appraisal bucket, inclusive at the top of each band."""
    return (F.when(appraisal.isNull(), F.lit("unknown"))
             .when(appraisal <= 100000000, F.lit("under_1eok"))
             .when(appraisal <= 300000000, F.lit("1to3eok"))
             .when(appraisal <= 500000000, F.lit("3to5eok"))
             .otherwise(F.lit("over_5eok")))


def price_buckets(df: DataFrame) -> DataFrame:
    return df.withColumn("price_bucket", price_bucket(F.col("appraisal_price")))


def court_listings(scan: DataFrame) -> DataFrame:
    """Scanned court records → fully scored listing rows with ``run_id`` and ``ord``."""
    return price_buckets(score_listings(normalize_court(scan)))


# ---------------------------------------------------------------- notices


def classify_notice(text: Column) -> Column:
    """Notice type by the first rule whose any word occurs in ``text``."""
    out = F.lit(NOTICE_TYPE_DEFAULT)
    for label, words in reversed(NOTICE_TYPE_RULES):
        out = F.when(C.contains_any(text, words), F.lit(label)).otherwise(out)
    return out


def notice_type_text(board_title: Column, detail_title: Column, summary: Column, has_detail: Column) -> Column:
    """Detail title + ' ' + summary when a detail exists, else the board title alone."""
    return F.when(
        has_detail,
        F.concat(F.coalesce(detail_title, F.lit("")), F.lit(" "), F.coalesce(summary, F.lit(""))),
    ).otherwise(F.concat(F.coalesce(board_title, F.lit("")), F.lit(" ")))


def normalize_notices(nwd: DataFrame) -> DataFrame:
    """Board notice with its detail → listing row.

    The id hashes department, date text and title, so the same notice posted on
    two boards gets one id.  ``nwd`` is the notice-with-detail frame joined to
    board profiles (``office_name``, ``board_search_name``).
    """
    dept = F.coalesce(F.col("write_text"), F.lit(""))
    region = F.coalesce(C.nonblank("write_text"), C.nonblank("office_name"), F.lit(""))
    iso = F.when(F.col("date_text").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(F.col("date_text"), "yyyy-MM-dd"))
    raw = F.to_json(F.struct(
        F.col("number"), F.col("title"), dept.alias("department"),
        F.col("date_text").alias("published_date"), F.col("detail_url"), F.col("seq"),
        F.col("detail_title"), F.col("post_date").alias("detail_created_date"),
        F.col("views").alias("detail_views"), F.col("summary").alias("detail_summary"),
        F.col("notice_type"), F.col("attachments"),
    ), {"ignoreNullFields": "false"})
    return nwd.select(
        "board_fetch_id", "board_pos", "run_id", "profile_no", "page_no",
        F.lit(SOURCE_NOTICE).alias("source"),
        F.concat(F.lit("customs_notice:"), C.sha1_prefix16(dept, F.col("date_text"), F.col("title"))).alias("listing_id"),
        F.col("board_search_name").alias("search_name"),
        F.col("title"),
        F.lit("").alias("address"),
        region.alias("region"),
        F.col("notice_type").alias("property_type"),
        F.lit(None).cast("bigint").alias("appraisal_price"),
        F.lit(None).cast("bigint").alias("min_bid_price"),
        F.lit(None).cast("double").alias("discount_rate"),
        F.lit(0.0).alias("discount_score"),
        F.lit(0).alias("bid_round"),
        F.lit(0.0).alias("round_score"),
        F.lit(0.0).alias("opportunity_score"),
        F.lit("unknown").alias("price_bucket"),
        iso.alias("auction_date"),
        F.lit(None).cast("double").alias("area_m2"),
        F.lit("notice").alias("status"),
        F.col("detail_url").alias("source_url"),
        raw.alias("raw_json"),
        ord_struct(2, "profile_no", "page_no", "board_pos").alias("ord"),
    )


# ---------------------------------------------------------------- movables


def normalize_movables(cands: DataFrame) -> DataFrame:
    """Movable candidate → listing row keyed by its joined detail ids (else title)."""
    key = F.when(F.size("detail_args") > 0, F.array_join("detail_args", "-")).otherwise(F.coalesce(F.col("raw_title"), F.lit("")))
    cat = F.trim(F.coalesce(F.col("category"), F.lit("")))
    raw = F.to_json(F.struct(
        F.col("title"), F.col("category"), F.col("rank_label"),
        F.col("price").alias("min_bid_price"), F.col("raw_text"), F.col("detail_args"),
        F.col("detail_url"),
    ), {"ignoreNullFields": "false"})
    return cands.select(
        "run_id", "kind", "fetch_id", "pos", "ord",
        F.lit(SOURCE_MOVABLE).alias("source"),
        F.concat(F.lit("onbid_movable:"), key).alias("listing_id"),
        F.lit(SOURCE_MOVABLE).alias("search_name"),
        F.trim(F.coalesce(F.col("title"), F.lit(""))).alias("title"),
        F.lit("").alias("address"),
        F.lit("온비드").alias("region"),
        F.when(F.length(cat) > 0, cat).otherwise(F.lit("동산/기타자산")).alias("property_type"),
        F.lit(None).cast("bigint").alias("appraisal_price"),
        F.col("price").cast("bigint").alias("min_bid_price"),
        F.lit(None).cast("double").alias("discount_rate"),
        F.lit(None).cast("double").alias("discount_score"),
        F.lit(None).cast("int").alias("bid_round"),
        F.lit(None).cast("double").alias("round_score"),
        F.lit(None).cast("double").alias("opportunity_score"),
        F.lit("onbid_movable").alias("price_bucket"),
        F.lit(None).cast("date").alias("auction_date"),
        F.lit(None).cast("double").alias("area_m2"),
        F.trim(F.coalesce(F.col("rank_label"), F.lit(""))).alias("status"),
        F.coalesce(C.nonblank("detail_url"), C.nonblank("page_url"), F.lit("")).alias("source_url"),
        raw.alias("raw_json"),
    )
