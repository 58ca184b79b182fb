"""Landing checks: unusable payloads with a reason, and court records matched
to the saved searches whose codes and ranges they satisfy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions import columns as C
from bidscope.sources import court as SC
from bidscope.sources.landing import PAYLOAD_COLUMN

# Tables whose payload must be JSON, with the rows of that table it applies to.
JSON_PAYLOADS = {
    "court_pages": lambda: F.lit(True),
    "movable_pages": lambda: F.lit(True),
    "market_pages": lambda: F.col("provider") == "apparel",
}


def _reason(table: str, df: DataFrame) -> Column:
    payload = F.col(PAYLOAD_COLUMN[table])
    out = F.when(F.col("error").isNotNull(), F.lit("fetch_error")).when(payload.isNull(), F.lit("empty_payload"))
    if table in JSON_PAYLOADS:
        def judged(document: Column) -> Column:
            bad = F.when(document.isNull(), F.lit("bad_json"))
            if table != "court_pages":
                return bad
            # A missing record array and a JSON null both mean no records.
            return bad.when(F.get_json_object(document[0], "$.data.dlt_srchResult").isNull(), F.lit("no_records"))

        return out.when(JSON_PAYLOADS[table](), C.once(C.json_documents(payload, "string"), judged))
    if table == "workbooks":
        out = out.when(F.col("bad_workbook"), F.lit("bad_workbook"))
    return out


def landing_quarantine(tables: dict[str, DataFrame], bad_workbooks: DataFrame | None = None) -> DataFrame:
    """One row per unusable (table, fetch_id) with the first reason that applies.

    ``tables`` maps landing table names to their raw frames (copies included);
    repeated deliveries are counted in ``dup_count`` and judged once.  The
    payload is only read to test it, in the same pass as the count.
    ``bad_workbooks`` lists workbook fetch ids whose content could not be read
    as an xlsx with a worksheet.
    """
    out = []
    for name, df in tables.items():
        if name == "workbooks":
            df = df.join(bad_workbooks.select("fetch_id", F.lit(True).alias("bad_workbook")), "fetch_id", "left") \
                   .withColumn("bad_workbook", F.coalesce(F.col("bad_workbook"), F.lit(False)))
        judged = df.select("fetch_id", "run_id", _reason(name, df).alias("reason"))
        out.append(judged.groupBy("fetch_id")
                   .agg(F.first("run_id").alias("run_id"), F.first("reason").alias("reason"),
                        F.count(F.lit(1)).alias("dup_count"))
                   .filter(F.col("reason").isNotNull())
                   .select(F.lit(name).alias("table_name"), "fetch_id", "run_id", "reason", "dup_count"))
    return reduce(lambda a, b: a.unionByName(b), out)


def court_records(scan_codes: DataFrame) -> DataFrame:
    """One record per docid with its search codes, dates and prices, from its latest fetch."""
    typed = scan_codes.select(
        F.col("docid").alias("listing_id"), "fetched_at", "fetch_id", "pos",
        *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in SC.COURT_CODE_KEYS],
        F.coalesce(F.col("sclsUtilCd"), F.lit("")).alias("usage_s"),
        F.coalesce(F.col("boCd"), F.lit("")).alias("court_code"),
        F.when(F.col("maeGiil").rlike(r"^[0-9]{8}$"), F.try_to_date(F.col("maeGiil"), "yyyyMMdd")).alias("auction_date"),
        C.strict_int("gamevalAmt").alias("appraisal_price"),
        C.strict_int("minmaePrice").alias("min_bid_price"),
    ).filter(F.col("listing_id").isNotNull())
    data = [c for c in typed.columns if c not in ("listing_id", "fetched_at", "fetch_id", "pos")]
    return (typed.groupBy("listing_id")
            .agg(F.max_by(F.struct(*data), F.struct("fetched_at", "fetch_id", "pos")).alias("r"))
            .select("listing_id", "r.*"))


def profile_match(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every (profile, record) where each non-empty code equals and each bound holds.

    The profile table is a handful of saved searches, so it is broadcast and
    the condition (equalities with '' as a wildcard plus inclusive ranges) is
    evaluated next to the records without shuffling them.  A NULL record value
    fails an active bound.
    """
    r = records.alias("r")
    p = F.broadcast(profiles).alias("p")

    def code(pc: str, rc: str) -> Column:
        v = F.coalesce(F.col(f"p.{pc}"), F.lit(""))
        return (v == "") | (F.col(f"r.{rc}") == v)

    def bound(val: str, lo: str | None, hi: str | None) -> Column:
        out = F.lit(True)
        for b, op in ((lo, "ge"), (hi, "le")):
            if b is None:
                continue
            pb = F.col(f"p.{b}")
            test = F.col(f"r.{val}") >= pb if op == "ge" else F.col(f"r.{val}") <= pb
            out = out & (pb.isNull() | F.coalesce(test, F.lit(False)))
        return out

    cond = (code("court_code", "court_code") & code("bid_type", "bid_type") & code("usage_l", "usage_l")
            & code("usage_m", "usage_m") & code("usage_s", "usage_s")
            & bound("auction_date", "date_from", "date_to")
            & bound("appraisal_price", "appraisal_min", "appraisal_max")
            & bound("min_bid_price", "min_bid_min", "min_bid_max"))
    return r.join(p, cond, "inner").select(F.col("p.profile_no").alias("profile_no"),
                                           F.col("r.listing_id").alias("listing_id"))
