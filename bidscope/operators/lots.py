"""Lot items of sale notices: header detection, typed items, top items and queries.

Everything after the worksheet read is a column expression or a per-workbook
aggregation; a workbook holds at most the rows read from its first sheet, so
per-workbook groups are bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions import columns as C
from bidscope.functions import words as W


def _col_order(key: Column) -> Column:
    """Spreadsheet column order: shorter letter codes first, then alphabetical."""
    return F.struct(F.length(key).alias("n"), key.alias("k"))


def header_map_of(cells: Column) -> Column:
    """Label → column letter over a row's cells; a repeated label keeps its rightmost column."""
    entries = F.filter(F.map_entries(cells), lambda e: e["value"] != "")
    kept = F.filter(entries, lambda e: F.forall(
        entries, lambda x: (x["value"] != e["value"]) | (_col_order(x["key"]) <= _col_order(e["key"]))))
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["value"].alias("k"), e["key"].alias("v"))))


def header_rows(rows: DataFrame) -> DataFrame:
    """Per workbook, the first row having both required labels and its label map."""
    vals = F.map_values("cells")
    cand = rows.filter(F.col("cells").isNotNull()
                       & F.array_contains(vals, W.HEADER_NAME) & F.array_contains(vals, W.HEADER_TOTAL))
    first = cand.groupBy("fetch_id").agg(F.min_by(F.struct("row_idx", "cells"), F.col("row_idx")).alias("h"))
    return first.select("fetch_id", F.col("h.row_idx").alias("header_idx"),
                        header_map_of(F.col("h.cells")).alias("header_map"))


def rows_under_header(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows after each workbook's header, as label → cell text (empty cells absent)."""
    j = rows.filter(F.col("row_idx").isNotNull()).join(headers, "fetch_id")
    j = j.filter(F.col("row_idx") > F.col("header_idx"))
    by_label = F.map_from_entries(F.filter(
        F.transform(F.map_entries("header_map"),
                    lambda e: F.struct(e["key"].alias("k"), F.try_element_at(F.col("cells"), e["value"]).alias("v"))),
        lambda x: x["v"].isNotNull() & (x["v"] != "")))
    return j.select("fetch_id", "attachment_url", "row_idx", by_label.alias("cells_by_label"))


def _cell(label: str) -> Column:
    return F.coalesce(F.try_element_at(F.col("cells_by_label"), F.lit(label)), F.lit(""))


def lot_items(under: DataFrame) -> DataFrame:
    """Typed items: name, spec, tariff name, numbers, quantity, unit, total and unit price.

    Totals parse loosely (digits and '-' only, so '1234.5' reads 12345); the unit
    price is total/quantity to 2 decimals, NULL unless the total exists and the
    quantity is positive.
    """
    qty = C.loose_float(_cell(W.HEADER_QTY))
    total = C.loose_int(_cell(W.HEADER_TOTAL))
    unit_price = F.when(total.isNotNull() & (qty > 0), C.py_round(total.cast("double") / qty, 2))
    return under.select(
        "fetch_id", "row_idx", "attachment_url",
        _cell(W.HEADER_NAME).alias("item_name"),
        _cell(W.HEADER_SPEC).alias("spec"),
        _cell(W.HEADER_HS).alias("hs_name"),
        _cell(W.HEADER_AUCTION_NO).alias("auction_no"),
        _cell(W.HEADER_ITEM_NO).alias("item_no"),
        qty.alias("quantity"),
        _cell(W.HEADER_UNIT).alias("unit"),
        total.alias("auction_total_price"),
        unit_price.alias("unit_price"),
    ).filter(F.col("item_name") != "")


def top_items(items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items of each workbook with the highest total (NULL as 0), sheet order on ties."""
    w = Window.partitionBy("fetch_id").orderBy(
        F.coalesce(F.col("auction_total_price"), F.lit(0)).desc(), F.col("row_idx").asc())
    return items.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def item_text() -> Column:
    return F.lower(C.join_nonempty(" ", "item_name", "spec", "hs_name"))


def item_categories(items: DataFrame, apparel_words=W.APPAREL_WORDS, liquor_words=W.LIQUOR_WORDS) -> DataFrame:
    """Adds ``is_apparel``, ``is_liquor`` (independent substring flags) and ``route``."""
    text = item_text()
    out = items.withColumn("is_apparel", C.contains_any(text, apparel_words)) \
               .withColumn("is_liquor", C.contains_any(text, liquor_words))
    return out.withColumn("route", F.when(F.col("is_apparel"), F.lit("apparel"))
                          .when(F.col("is_liquor"), F.lit("liquor")).otherwise(F.lit("general")))


def _collapse(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, C.WS_RUN, " "))


def general_query() -> Column:
    """Name, the first 40 characters of the spec before a comma and the tariff name."""
    spec_hint = F.substring(F.split(F.coalesce(F.col("spec"), F.lit("")), ",").getItem(0), 1, 40)
    q = _collapse(C.join_nonempty(" ", F.col("item_name"), spec_hint, F.col("hs_name")))
    return F.substring(q, 1, 120)


def liquor_query() -> Column:
    """First spec part that keeps 5+ characters without strength and parentheses, else name + tariff name."""
    parts = F.filter(F.transform(F.split(F.coalesce(F.col("spec"), F.lit("")), r"[,/;]+"), lambda p: F.trim(p)),
                     lambda p: F.length(p) > 0)

    def clean(p):
        a = F.regexp_replace(p, r"(?i)-?\s*alc\.?\s*[0-9.]+%?", "")
        b = F.regexp_replace(a, r"\([^)]*\)", "")
        return F.regexp_replace(F.regexp_replace(b, r"\s+", " "), r"^[ \-]+|[ \-]+$", "")

    good = F.filter(F.transform(parts, clean), lambda p: F.length(p) >= 5)
    fallback = _collapse(C.join_nonempty(" ", F.col("item_name"), F.col("hs_name")))
    return F.substring(F.coalesce(F.get(good, 0), fallback), 1, 120)


def apparel_lookup_key(q: Column, fixes=W.APPAREL_QUERY_FIXES) -> Column:
    out = F.lower(q)
    for a, b in fixes:
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def item_queries(items: DataFrame) -> DataFrame:
    """Adds each item's route with its search ``query`` and ``lookup_key``."""
    cat = item_categories(items)
    app_q = F.trim(F.col("item_name"))
    # Each query text is built once; the lookup key reads the finished column.
    with_general = cat.withColumn("general_query", general_query())
    query = (F.when(F.col("route") == "apparel", app_q)
              .when(F.col("route") == "liquor", liquor_query())
              .otherwise(F.col("general_query")))
    key = F.when(F.col("route") == "apparel", apparel_lookup_key(app_q)).otherwise(F.col("query"))
    out = with_general.withColumn("query", query).withColumn("lookup_key", key)
    return out.select(*cat.columns, "query", "lookup_key")


def market_queries(top: DataFrame, k: int = 3) -> DataFrame:
    """Query and lookup key of each of a workbook's top ``k`` items, by route."""
    return item_queries(top.filter(F.col("rank") <= k))


def first_workbook(details: DataFrame) -> DataFrame:
    """Each detail page's first attachment named '*.xlsx' (any case), '' URL allowed."""
    from bidscope.operators.notices import attachment_array
    atts = attachment_array(F.col("links"), F.col("detail_url"))
    xl = F.filter(atts, lambda a: F.lower(a["name"]).endswith(".xlsx"))
    return (details.withColumn("wb", F.get(xl, 0)).filter(F.col("wb").isNotNull())
            .select("fetch_id", "run_id", "detail_url", F.col("wb.name").alias("name"), F.col("wb.url").alias("url")))
