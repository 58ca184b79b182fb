"""Alert selection and the ranked feeds sent to channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions import columns as C
from bidscope.operators.normalize import SOURCE_MOVABLE, SOURCE_NOTICE
from bidscope.operators.ranking import rank_within


def threshold_percent(t: Column) -> Column:
    """A threshold at most 1 is a fraction (0.3 → 30, 1 → 100); above 1 it is a percent."""
    return F.when(t.isNull() | F.isnan(t), F.lit(None).cast("double")).when(t <= 1, t * 100.0).otherwise(t)


def rule_condition(listing_alias: str = "l", rule_alias: str = "r") -> Column:
    """Predicate of one listing against one alert rule (all active conditions hold)."""
    def lc(c):
        return F.col(f"{listing_alias}.{c}")

    def rc(c):
        return F.col(f"{rule_alias}.{c}")

    bound = threshold_percent(rc("min_discount_rate"))
    max_ap = rc("max_appraisal_price")
    ptypes = F.coalesce(rc("property_types"), F.array().cast("array<string>"))
    regions = F.coalesce(rc("regions"), F.array().cast("array<string>"))
    ptype = F.coalesce(lc("property_type"), F.lit(""))
    region = F.coalesce(C.nonblank(lc("region")), C.nonblank(lc("address")), F.lit(""))
    rate_ok = bound.isNull() | F.coalesce(lc("discount_rate") >= bound, F.lit(False))
    ap_ok = max_ap.isNull() | F.coalesce(lc("appraisal_price") <= max_ap, F.lit(False))
    type_ok = (F.size(ptypes) == 0) | C.array_contains_any(ptype, ptypes)
    region_ok = (F.size(regions) == 0) | C.array_contains_any(region, regions)
    has_any = bound.isNotNull() | max_ap.isNotNull() | (F.size(ptypes) > 0) | (F.size(regions) > 0)
    return has_any & rate_ok & ap_ok & type_ok & region_ok


def alert_filter(merged: DataFrame, new: DataFrame, rules: DataFrame) -> DataFrame:
    """Per run and enabled rule, the run's new listings that pass the rule.

    ``rules`` is the fixed alert-rule table (a handful of saved conditions), so it
    is broadcast and every listing is tested against each rule on the executor
    that holds it.  Only those that pass are then looked up among the new ids,
    so that the others are never shuffled.
    """
    r = F.broadcast(rules.filter(F.coalesce(F.col("enabled"), F.lit(False)))).alias("r")
    passed = merged.alias("l").join(r, rule_condition("l", "r"), "inner").select(
        F.col("l.run_id").alias("run_id"), F.col("r.rule_id").alias("rule_id"),
        F.col("l.listing_id").alias("listing_id"), F.col("r.channel").alias("channel"),
        *[F.col(f"l.{c}").alias(c) for c in merged.columns if c not in ("run_id", "listing_id")],
    )
    return passed.join(new.select("run_id", "listing_id"), ["run_id", "listing_id"], "left_semi").select(*passed.columns)


def price_drop_alerts(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Known listings that a lower price has just brought within a rule, best first per run and rule.

    ``changes`` are those of ``state.listing_changes``.  A listing counts if its row
    now passes the rule and its row before did not, so one that met the rule
    already gives nothing, however far its price drops.  The few rules are broadcast.
    """
    drops = changes.filter(F.col("min_bid_price") < F.col("before.min_bid_price")).alias("l")
    r = F.broadcast(rules.filter(F.coalesce(F.col("enabled"), F.lit(False)))).alias("r")
    crossed = rule_condition("l", "r") & ~rule_condition("l.before", "r")
    return ranked_alerts(drops.join(r, crossed).select("l.*", "r.rule_id"))


def best_first_keys() -> list[Column]:
    """Opportunity desc, discount desc, sale date asc (NULL first), fetch order asc."""
    return [
        F.coalesce(F.col("opportunity_score"), F.lit(0.0)).desc(),
        F.coalesce(F.col("discount_rate"), F.lit(0.0)).desc(),
        F.coalesce(F.col("auction_date").cast("string"), F.lit("")).asc(),
        F.col("first_ord").asc(),
    ]


def ranked_alerts(matches: DataFrame) -> DataFrame:
    """Alert matches of each (run, rule) numbered best first from 1; no cap.

    The full ranking is numbered with a global sort, so one run's matches are
    not sorted in a single task; listing id breaks any remaining tie.
    """
    return rank_within(matches, ["run_id", "rule_id"], [*best_first_keys(), F.col("listing_id").asc()])


def new_notice_feed(merged: DataFrame, new: DataFrame) -> DataFrame:
    """New notices of each run: date, region, title each descending (NULL as '')."""
    rows = merged.filter(F.col("source") == SOURCE_NOTICE).join(
        new.select("run_id", "listing_id"), ["run_id", "listing_id"], "left_semi")
    return rank_within(rows, ["run_id"], [
        F.coalesce(F.col("auction_date").cast("string"), F.lit("")).desc(),
        F.coalesce(F.col("region"), F.lit("")).desc(),
        F.coalesce(F.col("title"), F.lit("")).desc(),
        F.col("first_ord").asc(),
        F.col("listing_id").asc(),
    ])


def new_movable_feed(merged: DataFrame, new: DataFrame) -> DataFrame:
    """New movables of each run: category asc, price desc (NULL as 0), title asc."""
    rows = merged.filter(F.col("source") == SOURCE_MOVABLE).join(
        new.select("run_id", "listing_id"), ["run_id", "listing_id"], "left_semi")
    return rank_within(rows, ["run_id"], [
        F.coalesce(F.col("property_type"), F.lit("")).asc(),
        F.coalesce(F.col("min_bid_price"), F.lit(0)).desc(),
        F.coalesce(F.col("title"), F.lit("")).asc(),
        F.col("first_ord").asc(),
        F.col("listing_id").asc(),
    ])
