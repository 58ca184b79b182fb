"""Readers for the landed payload tables, the stored listings and the rule tables.

Every table is read with an explicit schema so that a drifted file fails loudly
instead of silently changing types.  Landing tables may deliver the same fetch
more than once; ``dedup_fetches`` keeps one copy per ``fetch_id``.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.plans.store import saved

S, L, I, D, TS, B, BIN = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
    T.TimestampType(), T.BooleanType(), T.BinaryType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "court_pages": _schema(
        ("fetch_id", L), ("run_id", S), ("search_name", S), ("profile_no", I),
        ("page_no", I), ("fetched_at", TS), ("body", S), ("error", S)),
    "board_pages": _schema(
        ("fetch_id", L), ("run_id", S), ("search_name", S), ("profile_no", I),
        ("page_no", I), ("fetched_at", TS), ("html", S), ("error", S)),
    "detail_pages": _schema(
        ("fetch_id", L), ("run_id", S), ("detail_url", S), ("fetched_at", TS),
        ("html", S), ("error", S)),
    "workbooks": _schema(
        ("fetch_id", L), ("run_id", S), ("attachment_url", S), ("fetched_at", TS),
        ("content", BIN), ("error", S)),
    "market_pages": _schema(
        ("fetch_id", L), ("run_id", S), ("provider", S), ("lookup_key", S),
        ("fetched_at", TS), ("body", S), ("error", S)),
    "retail_pages": _schema(
        ("fetch_id", L), ("run_id", S), ("provider", S), ("lookup_key", S),
        ("fetched_at", TS), ("body", S), ("error", S)),
    "movable_pages": _schema(
        ("fetch_id", L), ("run_id", S), ("preset", S), ("profile_no", I),
        ("fetched_at", TS), ("body", S), ("error", S)),
    "movable_cards": _schema(
        ("fetch_id", L), ("run_id", S), ("page_url", S), ("pos", I), ("text", S),
        ("has_link", B), ("onclick", S), ("fetched_at", TS), ("error", S)),
    "listings": _schema(
        ("listing_id", S), ("source", S), ("search_name", S), ("title", S),
        ("address", S), ("region", S), ("property_type", S), ("appraisal_price", L),
        ("min_bid_price", L), ("discount_rate", D), ("discount_score", D),
        ("bid_round", I), ("round_score", D), ("opportunity_score", D),
        ("price_bucket", S), ("auction_date", T.DateType()), ("area_m2", D),
        ("status", S), ("source_url", S), ("raw_json", S), ("created_at", TS),
        ("updated_at", TS)),
    "court_profiles": _schema(
        ("profile_no", I), ("search_name", S), ("region_label", S), ("court_code", S),
        ("bid_type", S), ("usage_l", S), ("usage_m", S), ("usage_s", S),
        ("date_from", T.DateType()), ("date_to", T.DateType()), ("appraisal_min", L),
        ("appraisal_max", L), ("min_bid_min", L), ("min_bid_max", L), ("page_size", I)),
    "board_profiles": _schema(
        ("profile_no", I), ("search_name", S), ("office_name", S), ("base_url", S),
        ("list_path", S), ("detail_path", S), ("mi", S), ("tcd", S)),
    "alert_rules": _schema(
        ("rule_id", I), ("min_discount_rate", D), ("property_types", T.ArrayType(S)),
        ("regions", T.ArrayType(S)), ("max_appraisal_price", L), ("channel", S),
        ("enabled", B)),
    "movable_rules": _schema(
        ("rule_id", I), ("max_items", I), ("json_presets", T.ArrayType(S)),
        ("keywords", T.ArrayType(S)), ("exclude_keywords", T.ArrayType(S)),
        ("include_categories", T.ArrayType(S)), ("exclude_categories", T.ArrayType(S))),
    "deliveries": _schema(
        ("delivery_id", L), ("run_id", S), ("feed", S), ("rule_id", I), ("listing_id", S),
        ("attempted_at", TS), ("delivered", B), ("error", S)),
}

# Landing tables whose rows carry a payload, and the payload column of each.
PAYLOAD_COLUMN = {
    "court_pages": "body",
    "board_pages": "html",
    "detail_pages": "html",
    "workbooks": "content",
    "market_pages": "body",
    "movable_pages": "body",
    "movable_cards": "text",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table ``<root>/<name>.parquet`` with its declared schema."""
    path = os.path.join(root, f"{name}.parquet")
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def dedup_fetches(df: DataFrame) -> DataFrame:
    """One row per ``fetch_id``: repeated deliveries of a fetch are identical copies.

    Only the ids are shuffled to find fetches delivered more than once; rows of
    fetches delivered once pass through without moving their payload, and only
    the repeated ones are de-duplicated.  The repeated ids are written first, so
    that the planner knows how few they are: by the size of the whole table it
    would take them for too many to broadcast and shuffle every payload.
    """
    repeated = saved(df.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_copies"))
                     .filter(F.col("_copies") > 1).select("fetch_id"))
    once = df.join(repeated, "fetch_id", "left_anti")
    again = df.join(repeated, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return once.unionByName(again)


# Landing tables whose fetches can be delivered more than once.  The others hold
# each fetch_id once, so they are read without the de-duplicating shuffle.
REDELIVERED = frozenset(["court_pages", "board_pages", "workbooks"])


class Landing:
    """Lazily opened tables under one root folder.

    Each property is a DataFrame; nothing is read until an action runs.  Landing
    tables are de-duplicated by ``fetch_id`` on access.
    """

    def __init__(self, spark: SparkSession, root: str, runs: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.runs = runs

    def table(self, name: str) -> DataFrame:
        """The table; landing tables are limited to ``runs`` (a frame of run ids) if given."""
        df = read_table(self.spark, self.root, name)
        if self.runs is not None and name in PAYLOAD_COLUMN:
            df = df.join(F.broadcast(self.runs.select("run_id")), "run_id", "left_semi")
        return df

    @cached_property
    def court_pages(self) -> DataFrame:
        return dedup_fetches(self.table("court_pages"))

    @cached_property
    def board_pages(self) -> DataFrame:
        return dedup_fetches(self.table("board_pages"))

    @cached_property
    def detail_pages(self) -> DataFrame:
        return self.table("detail_pages")

    @cached_property
    def workbooks(self) -> DataFrame:
        return dedup_fetches(self.table("workbooks"))

    @cached_property
    def market_pages(self) -> DataFrame:
        return self.table("market_pages")

    @cached_property
    def retail_pages(self) -> DataFrame:
        return self.table("retail_pages")

    @cached_property
    def movable_pages(self) -> DataFrame:
        return self.table("movable_pages")

    @cached_property
    def movable_cards(self) -> DataFrame:
        return self.table("movable_cards")

    @cached_property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @cached_property
    def court_profiles(self) -> DataFrame:
        return self.table("court_profiles")

    @cached_property
    def board_profiles(self) -> DataFrame:
        return self.table("board_profiles")

    @cached_property
    def alert_rules(self) -> DataFrame:
        return self.table("alert_rules")

    @cached_property
    def movable_rules(self) -> DataFrame:
        return self.table("movable_rules")
