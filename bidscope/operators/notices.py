"""Customs sale notices: board rows, detail pages, attachments and their join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions import columns as C
from bidscope.operators.normalize import classify_notice, notice_type_text
from bidscope.sources import pages as P

_YMD = r"^[0-9]{4}[-.](1[0-2]|0?[1-9])[-.](3[01]|[12][0-9]|0?[1-9])$"


def normalize_date_text(c: Column) -> Column:
    """y-M-d or y.M.d → yyyy-MM-dd; blank → NULL; anything else stays as written."""
    t = C.clean_text(c)
    sep = F.when(t.contains("-"), F.lit("-")).otherwise(F.lit("."))
    dashed = t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    dotted = t.rlike(r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}$")
    d = F.when(t.rlike(_YMD) & (dashed | dotted),
               F.try_to_date(F.regexp_replace(t, r"\.", "-"), "yyyy-M-d"))
    return (F.when(F.length(t) == 0, F.lit(None).cast("string"))
             .when(d.isNotNull(), F.date_format(d, "yyyy-MM-dd"))
             .otherwise(t))


def seq_from_href(href: Column) -> Column:
    """The first non-empty, URL-decoded ``seq`` query parameter of a link."""
    q = F.regexp_extract(F.coalesce(href, F.lit("")), r"\?([^#]*)", 1)
    raw = F.regexp_extract(F.concat(F.lit("&"), q), r"&seq=([^&]+)", 1)
    return C.nonblank(F.try_url_decode(raw))


def board_notices(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Extracted notice rows with title, seq, department, date text and detail URL."""
    cells = P.board_rows(pages)
    meta = pages.select("fetch_id", "run_id", "search_name", "profile_no", "page_no")
    prof = F.broadcast(profiles.select(
        "profile_no", "office_name", "base_url", "list_path", "detail_path", "mi", "tcd"))
    title = C.clean_text(F.when(F.col("has_link"), F.col("link_text")).otherwise(F.col("subject_text")))
    seq = F.coalesce(C.nonblank("data_id"), seq_from_href(F.col("href")), F.lit(""))
    rows = (cells.join(meta, "fetch_id").join(prof, "profile_no", "left")
            .withColumn("title", title).withColumn("seq", seq)
            .filter(F.length("title") > 0))
    qs = F.concat(
        F.when(F.length(F.coalesce("mi", F.lit(""))) > 0, F.concat(F.lit("mi="), F.col("mi"), F.lit("&"))).otherwise(F.lit("")),
        F.lit("seq="), F.col("seq"),
        F.when(F.length(F.coalesce("tcd", F.lit(""))) > 0, F.concat(F.lit("&tcd="), F.col("tcd"))).otherwise(F.lit("")),
    )
    base = F.coalesce(F.col("base_url"), F.lit(""))
    detail_url = F.when(F.length("seq") > 0, F.concat(base, F.coalesce("detail_path", F.lit("")), F.lit("?"), qs)).otherwise(
        F.concat(base, F.coalesce("list_path", F.lit(""))))
    return rows.select(
        "fetch_id", "pos", "run_id", "profile_no", "page_no", "search_name", "office_name",
        C.clean_text("number_text").alias("number"),
        "title", "seq",
        C.clean_text("write_text").alias("write_text"),
        normalize_date_text(F.col("date_text")).alias("date_text"),
        detail_url.alias("detail_url"),
    )


def detail_fields(pages: DataFrame) -> DataFrame:
    """One row per usable detail page: title, post date, views, summary and links."""
    parts = P.detail_parts(pages)
    meta = pages.select("fetch_id", "run_id", "detail_url", "fetched_at")
    text = C.clean_text("body_text")
    date_raw = F.regexp_extract(text, r"작성일\s*([0-9]{4}[-.][0-9]{1,2}[-.][0-9]{1,2})", 1)
    d = F.try_to_date(F.regexp_replace(date_raw, r"\.", "-"), "yyyy-M-d")
    summ_pat = r"조회수\s*[0-9,]+\s*(.*?)\s*첨부파일"
    summary = F.when(text.rlike(summ_pat), C.clean_text(F.regexp_extract(text, summ_pat, 1))).otherwise(text)
    return parts.join(meta, "fetch_id").select(
        "fetch_id", "run_id", "detail_url", "fetched_at",
        C.clean_text("h_title").alias("title"),
        F.when(d.isNotNull(), F.date_format(d, "yyyy-MM-dd")).otherwise(F.lit("")).alias("post_date"),
        F.regexp_extract(text, r"조회수\s*([0-9,]+)", 1).alias("views"),
        F.substring(summary, 1, 300).alias("summary"),
        "links",
    )


def attachments(details: DataFrame) -> DataFrame:
    """Named links of each detail page with absolute URLs; preview links skipped."""
    ex = details.select("fetch_id", "detail_url", F.explode("links").alias("l"))
    name = C.clean_text("l.text")
    href = F.col("l.href")
    scheme = F.regexp_extract(F.coalesce("detail_url", F.lit("")), r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    host = F.regexp_extract(F.coalesce("detail_url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    url = (F.when(href.isNull() | (href == ""), F.lit(""))
            .when(href.startswith("http://") | href.startswith("https://"), href)
            .otherwise(F.concat(scheme, F.lit("://"), host, href)))
    return (ex.withColumn("name", name)
              .filter((F.col("name") != "") & (F.col("name") != "바로보기"))
              .select("fetch_id", F.col("l.pos").alias("pos"), "detail_url", "name", url.alias("url")))


def latest_detail_per_url(details: DataFrame) -> DataFrame:
    """One detail per (run_id, detail_url): latest fetched_at, then highest fetch_id."""
    cols = [c for c in details.columns if c not in ("run_id", "detail_url")]
    return (details.groupBy("run_id", "detail_url")
            .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("d"))
            .select("run_id", "detail_url", "d.*"))


def attachment_array(links: Column, detail_url: Column) -> Column:
    """``array<struct<name,url>>`` of named links in page order, computed in the row."""
    scheme = F.regexp_extract(F.coalesce(detail_url, F.lit("")), r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    host = F.regexp_extract(F.coalesce(detail_url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)

    def to_att(link):
        href = link["href"]
        url = (F.when(href.isNull() | (href == ""), F.lit(""))
                .when(href.startswith("http://") | href.startswith("https://"), href)
                .otherwise(F.concat(scheme, F.lit("://"), host, href)))
        return F.struct(C.clean_text(link["text"]).alias("name"), url.alias("url"))

    named = F.transform(F.coalesce(links, F.array().cast("array<struct<pos:int,text:string,href:string>>")), to_att)
    return F.filter(named, lambda a: (a["name"] != "") & (a["name"] != "바로보기"))


def notice_with_detail(board: DataFrame, details: DataFrame) -> DataFrame:
    """Board notices with their parsed detail (same URL and run) and settled type.

    A notice without a usable detail keeps its row with NULL detail fields; the
    type then comes from the board title alone.  Details are reduced to one per
    (run, URL) and joined once; attachments are built inside the detail row.
    """
    empty = F.array().cast("array<struct<name:string,url:string>>")
    d = (latest_detail_per_url(details)
         .select("run_id", "detail_url", F.col("fetch_id").alias("detail_fetch_id"),
                 F.col("title").alias("detail_title"), "summary", "views", "post_date",
                 attachment_array(F.col("links"), F.col("detail_url")).alias("attachments")))
    j = board.withColumnRenamed("fetch_id", "board_fetch_id").withColumnRenamed("pos", "board_pos") \
        .join(d, ["run_id", "detail_url"], "left")
    has = F.col("detail_fetch_id").isNotNull()
    ntype = classify_notice(notice_type_text(F.col("title"), F.col("detail_title"), F.col("summary"), has))
    return (j.withColumn("notice_type", ntype)
             .withColumn("attachments", F.when(has, F.coalesce("attachments", empty)).otherwise(empty))
             .withColumnRenamed("search_name", "board_search_name"))
