"""Movable-goods candidates: JSON preset responses, rendered cards, cap and filters.

A run takes candidates from the JSON presets if any survive the cap and the
filters, otherwise from the rendered cards (all or nothing per run).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.functions import columns as C
from bidscope.functions.words import MOVABLE_PRESET_LABELS

MOVABLE_ID_KEYS = ["cltrNo", "plnmNo", "pbctNo", "scrnGrpCd", "pbctCdtnNo", "cltrHstrNo"]
_ITEM = T.StructType([T.StructField(k, T.StringType()) for k in
                      ["cltrNm", "ctgrNm", "ctgrFullNm", "minBidPrc", "nrtpNm", "drvDstcNm"] + MOVABLE_ID_KEYS])
MOVABLE_PAGE_SCHEMA = T.StructType([T.StructField("result", T.StructType([
    T.StructField("rtnList", T.ArrayType(_ITEM))]))])
MOVABLE_DETAIL_URL = "https://medu.onbid.co.kr/mo/cta/cltr/baseInfo.do"

_STRIP = r"^(?U)[\s\x1c-\x1f]+|(?U)[\s\x1c-\x1f]+$"
_HANGUL_OR_ALNUM = "[가-힣A-Za-z0-9]"


def py_strip(c) -> Column:
    """Strip leading and trailing Unicode whitespace, as Python's ``str.strip``."""
    return F.regexp_replace(C.col(c), _STRIP, "")


def preset_labels() -> Column:
    return F.create_map(*[x for k, v in MOVABLE_PRESET_LABELS for x in (F.lit(k), F.lit(v))])


def detail_url(args: Column) -> Column:
    """Detail link from the first six ids; '' with fewer."""
    names = MOVABLE_ID_KEYS
    parts = [F.concat(F.lit(("?" if i == 0 else "&") + n + "="), F.get(args, i)) for i, n in enumerate(names)]
    return F.when(F.size(args) >= 6, F.concat(F.lit(MOVABLE_DETAIL_URL), *parts)).otherwise(F.lit(""))


def json_candidates(pages: DataFrame, rules: DataFrame, rule_id: int = 1) -> DataFrame:
    """Candidates from JSON responses of presets listed by the rule and known here."""
    rule = F.broadcast(rules.filter(F.col("rule_id") == rule_id).select(
        F.posexplode("json_presets").alias("preset_pos", "preset")))
    known = F.broadcast(pages.sparkSession.createDataFrame(
        [(k,) for k, _ in MOVABLE_PRESET_LABELS], "preset string"))
    ok = (pages.filter(F.col("error").isNull() & F.col("body").isNotNull())
          .filter(C.valid_json("body"))
          .join(known, "preset", "left_semi")
          .join(rule, "preset"))
    ex = ok.select("fetch_id", "run_id", "preset", "preset_pos", "profile_no",
                   F.posexplode_outer(F.from_json("body", MOVABLE_PAGE_SCHEMA)["result"]["rtnList"]).alias("pos", "it")
                   ).filter(F.col("pos").isNotNull())
    parent = preset_labels()[F.col("preset")]
    leaf = py_strip(F.coalesce(C.nonblank("it.ctgrNm"), C.nonblank("it.ctgrFullNm"), F.lit("")))
    category = F.when(F.length(leaf) > 0, F.concat(parent, F.lit(" / "), leaf)).otherwise(parent)
    title = py_strip(F.coalesce(F.col("it.cltrNm"), F.lit("")))
    ids = F.array(*[F.col(f"it.{k}") for k in MOVABLE_ID_KEYS])
    args = F.when(F.forall(ids, lambda x: x.isNotNull() & (x != "")), ids).otherwise(F.array().cast("array<string>"))
    price = F.when(F.col("it.minBidPrc").rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(F.col("it.minBidPrc")).try_cast("bigint"))
    return ex.select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), "run_id", "preset", "preset_pos", "profile_no",
        F.col("preset").alias("rank_label"),
        title.alias("title"),
        category.alias("category"),
        C.join_nonempty(" ", title, category, parent, leaf, F.col("it.nrtpNm"), F.col("it.drvDstcNm")).alias("search_text"),
        price.alias("price"),
        args.alias("detail_args"),
    )


_LINE_BREAK = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"


def card_candidates(cards: DataFrame) -> DataFrame:
    """Candidates from rendered result cards that have text and a link."""
    ok = cards.filter(F.col("error").isNull() & F.col("has_link")
                      & (F.length(py_strip(F.coalesce(F.col("text"), F.lit("")))) > 0))
    text = py_strip(F.col("text"))
    lines = F.filter(F.transform(F.split(text, _LINE_BREAK), lambda x: py_strip(x)), lambda x: F.length(x) > 0)
    price_txt = F.regexp_extract(text, r"최저입찰가\s*:?\s*([0-9,]+)원", 1)
    price = F.when(F.length(price_txt) > 0, F.regexp_replace(price_txt, ",", "").try_cast("bigint"))
    onclick = F.coalesce(F.col("onclick"), F.lit(""))
    inner = F.regexp_extract(onclick, r"clrtDetail\((.*)\)", 1)
    args = F.when(
        onclick.rlike(r"clrtDetail\((.*)\)"),
        F.transform(F.split(inner, ","), lambda x: F.regexp_replace(
            F.regexp_replace(py_strip(x), r"^'+|'+$", ""), r'^"+|"+$', "")),
    ).otherwise(F.array().cast("array<string>"))
    page_no = F.coalesce(F.regexp_extract(F.col("page_url"), r"[?&]page=([0-9]+)", 1).try_cast("int"), F.lit(0))
    return ok.withColumn("lines", lines).select(
        "fetch_id", "run_id", "page_url", "pos",
        F.coalesce(F.get("lines", 0), F.lit("")).alias("rank"),
        F.coalesce(F.get("lines", 1), F.lit("")).alias("category"),
        F.coalesce(F.get("lines", 2), F.get("lines", 0), F.lit("")).alias("title"),
        price.alias("price"),
        args.alias("detail_args"),
        text.alias("raw_text"),
        page_no.alias("page_no"),
    )


def candidates(json_c: DataFrame, card_c: DataFrame) -> DataFrame:
    """Both kinds in one frame with ``kind``, cap order keys and the fields filters read."""
    j = json_c.select(
        "run_id", F.lit("json").alias("kind"), "fetch_id", "pos",
        F.struct(F.lpad(F.col("preset_pos").cast("string"), 10, "0").alias("a"), F.col("fetch_id").cast("long").alias("b"),
                 F.col("pos").cast("long").alias("c")).alias("cap_key"),
        "title", "category", "rank_label", "price", "detail_args",
        F.col("search_text").alias("raw_text"), F.lit("").alias("page_url"),
        F.struct(F.lit(3).alias("source_no"), F.col("profile_no").cast("int").alias("profile_no"),
                 F.lit(1).alias("page_no"), F.col("pos").cast("int").alias("pos")).alias("ord"),
    )
    c = card_c.select(
        "run_id", F.lit("card").alias("kind"), "fetch_id", "pos",
        F.struct(F.col("page_url").alias("a"), F.col("pos").cast("long").alias("b"),
                 F.col("fetch_id").cast("long").alias("c")).alias("cap_key"),
        "title", "category", F.col("rank").alias("rank_label"), "price", "detail_args",
        "raw_text", "page_url",
        F.struct(F.lit(3).alias("source_no"), F.lit(0).alias("profile_no"),
                 F.col("page_no").alias("page_no"), F.col("pos").cast("int").alias("pos")).alias("ord"),
    )
    return j.unionByName(c)


def movable_cap(cands: DataFrame, rules: DataFrame, rule_id: int = 1) -> DataFrame:
    """First ``max_items`` candidates per run and kind, before any filter.

    The one rule's limit is read first: with a fixed number each task keeps only
    its own first candidates, instead of sending all of a run to one task.
    """
    rule = rules.filter(F.col("rule_id") == rule_id).select("max_items").first()
    w = Window.partitionBy("run_id", "kind").orderBy("cap_key")
    return cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= (rule["max_items"] or 0 if rule else 0))


def _keyword_hit(text: Column, kw: Column) -> Column:
    esc = F.regexp_replace(kw, r"([\\.^$|?*+()\[\]{}])", r"\\$1")
    bounded = F.concat(F.lit(f"(?<!{_HANGUL_OR_ALNUM})"), esc, F.lit(f"(?!{_HANGUL_OR_ALNUM})"))
    return (F.length(kw) > 0) & F.when(kw.rlike("[가-힣]"), F.regexp(text, bounded)).otherwise(F.instr(text, kw) > 0)


def keyword_pass(text: Column, keywords: Column, exclude: Column) -> Column:
    """Exclusion wins; an empty include list passes; Hangul keywords need word boundaries."""
    kws = F.coalesce(keywords, F.array().cast("array<string>"))
    exc = F.coalesce(exclude, F.array().cast("array<string>"))
    excluded = F.exists(exc, lambda k: _keyword_hit(text, k))
    included = (F.size(kws) == 0) | F.exists(kws, lambda k: _keyword_hit(text, k))
    return ~excluded & included


def category_pass(category: Column, include: Column, exclude: Column) -> Column:
    inc = F.coalesce(include, F.array().cast("array<string>"))
    exc = F.coalesce(exclude, F.array().cast("array<string>"))
    return ~C.array_contains_any(category, exc) & ((F.size(inc) == 0) | C.array_contains_any(category, inc))


def with_rule(df: DataFrame, rules: DataFrame, rule_id: int) -> DataFrame:
    """Attach the lists of rule ``rule_id`` to every candidate (a keyed join on the rule id).

    The rule table is fixed configuration, so it is broadcast.
    """
    r = F.broadcast(rules.filter(F.col("rule_id") == rule_id).select(
        F.col("rule_id").alias("_rule_id"), "keywords", "exclude_keywords", "include_categories",
        "exclude_categories"))
    return df.withColumn("_rule_id", F.lit(rule_id)).join(r, "_rule_id", "inner").drop("_rule_id")


def haystack() -> Column:
    return F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("category"), F.lit("")),
                       F.coalesce(F.col("raw_text"), F.lit("")))


def category_filter(capped: DataFrame, rules: DataFrame, rule_id: int = 1) -> DataFrame:
    j = with_rule(capped, rules, rule_id)
    cat = F.coalesce(F.col("category"), F.lit(""))
    return j.filter(category_pass(cat, F.col("include_categories"), F.col("exclude_categories"))).select(capped.columns)


def keyword_filter(capped: DataFrame, rules: DataFrame, rule_id: int = 1) -> DataFrame:
    j = with_rule(capped, rules, rule_id)
    return j.filter(keyword_pass(haystack(), F.col("keywords"), F.col("exclude_keywords"))).select(capped.columns)


def surviving(capped: DataFrame, rules: DataFrame, rule_id: int = 1) -> DataFrame:
    j = with_rule(capped, rules, rule_id)
    cat = F.coalesce(F.col("category"), F.lit(""))
    ok = category_pass(cat, F.col("include_categories"), F.col("exclude_categories")) & \
        keyword_pass(haystack(), F.col("keywords"), F.col("exclude_keywords"))
    return j.filter(ok).select(capped.columns)


def source_fallback(survivors: DataFrame) -> DataFrame:
    """JSON survivors of a run if there are any, otherwise that run's card survivors."""
    json_runs = survivors.filter(F.col("kind") == "json").select("run_id").distinct()
    cards = survivors.filter(F.col("kind") == "card").join(json_runs, "run_id", "left_anti")
    return survivors.filter(F.col("kind") == "json").unionByName(cards)


def with_detail_url(df: DataFrame) -> DataFrame:
    return df.withColumn("detail_url", detail_url(F.col("detail_args"))).withColumn("raw_title", F.col("title"))
