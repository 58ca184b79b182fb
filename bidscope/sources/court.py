"""Court search-result pages: JSON envelope → one all-string record per listed item, and how its fields change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.functions import columns as C

# Keys of one auction record that the listing jobs read, in payload order.
COURT_RECORD_KEYS = [
    "docid", "boCd", "srnSaNo", "maemulSer", "gamevalAmt", "minmaePrice", "maeGiil",
    "maeGiilCnt", "yuchalCnt", "hjguSido", "hjguSigu", "hjguDong", "rdNm", "buldNo",
    "rdAddrSub", "buldNm", "buldList", "dspslUsgNm", "sclsUtilCd", "mulStatcd",
    "maxArea", "minArea", "pjbBuldList",
]
# Search codes carried by each record, used to match records to saved searches.
COURT_CODE_KEYS = ["bid_type", "usage_l", "usage_m"]

_RECORD = T.StructType([T.StructField(k, T.StringType()) for k in COURT_RECORD_KEYS + COURT_CODE_KEYS])
# Records stay JSON text, so that no field is lost.
_PAGE = "struct<data:struct<dma_pageInfo:struct<totalCnt:string,pageSize:string>,dlt_srchResult:array<string>>>"


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages that hold the record array, even an empty one: page counts as sent, and ``records`` as JSON texts.

    Each body is parsed once.  Failed fetches, NULL or invalid bodies and pages
    without the array give no row.
    """
    # Through explode_outer no filter reaches the parsed body, which would parse it again.
    keys = ["fetch_id", "run_id", "search_name", "profile_no", "page_no", "fetched_at"]
    parsed = (pages.filter(F.col("error").isNull() & F.col("body").isNotNull())
              .select(*keys, F.explode_outer(C.json_documents("body", _PAGE)).alias("page"))
              .filter(F.col("page.data.dlt_srchResult").isNotNull()))
    return parsed.select(
        *keys, F.col("page.data.dma_pageInfo.totalCnt").alias("total_cnt"), F.col("page.data.dma_pageInfo.pageSize").alias("page_size"),
        F.col("page.data.dlt_srchResult").alias("records"))


def page_count(total_cnt: Column, page_size: Column, default_size: Column) -> tuple[Column, Column]:
    """The reported total (0 if unreadable) and the pages it takes, at least one."""
    def number(c: Column) -> Column:
        return F.when(c.rlike(r"^\s*[0-9]+\s*$"), F.trim(c).try_cast("bigint"))

    total = F.coalesce(number(total_cnt), F.lit(0))
    size = F.coalesce(F.nullif(number(page_size), F.lit(0)), F.nullif(default_size.cast("bigint"), F.lit(0)), F.lit(1))
    return total, F.greatest(F.lit(1).cast("bigint"), F.ceil(total / size).cast("bigint"))


def court_page_scan(usable: DataFrame) -> DataFrame:
    """One row per record of the usable pages, with its position ``pos`` and its whole text ``record``.

    Values stay exactly as the strings in the payload.
    """
    # posexplode_outer keeps the optimizer from inferring a filter on the array,
    # which would parse every body a second and third time; the empty rows it
    # adds for pages without records are dropped right after.
    exploded = usable.select(*[c for c in usable.columns if c != "records"], F.posexplode_outer("records").alias("pos", "record"))
    parsed = exploded.filter(F.col("pos").isNotNull()).withColumn("rec", F.from_json("record", _RECORD))
    return parsed.select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), "run_id", "search_name",
        "profile_no", "page_no", "total_cnt", "page_size", "fetched_at", "record",
        *[F.col(f"rec.{k}").alias(k) for k in COURT_RECORD_KEYS + COURT_CODE_KEYS],
    )


def field_drift(usable: DataFrame) -> DataFrame:
    """How many records of each run have each field, against the run before it.

    ``present`` counts records with the field, ``filled`` those whose value is
    neither null nor blank, ``total`` all records of the run.  ``change`` is ``new``
    or ``gone`` if only one of the two runs has the field, else ``kept``; NULL in the
    first run.  Runs without records don't count.  Records are counted by field
    before any shuffle, so a run with most of them costs no more than others.
    """
    records = usable.select("run_id", F.explode("records").alias("record"))
    runs = records.groupBy("run_id").agg(F.count("*").alias("total"))
    in_order = Window.orderBy("run_id")
    runs = runs.select("run_id", "total", F.lag("run_id").over(in_order).alias("before"))
    fields = F.from_json("record", "map<string,string>")
    entries = records.select("run_id", F.map_entries(fields).alias("entries"))
    # A field that a record repeats counts once.
    names = F.array_distinct(F.transform("entries", lambda e: e["key"]))
    filled = F.array_distinct(F.transform(F.filter("entries", lambda e: e["value"].rlike(r"(?U)[^\s]")), lambda e: e["key"]))
    counts = (entries.select("run_id", filled.alias("filled"), F.explode(names).alias("field"))
              .groupBy("run_id", "field").agg(F.count("*").alias("present"), F.count_if(F.array_contains("filled", F.col("field"))).alias("filled")))
    earlier = counts.select(F.col("run_id").alias("before"), "field").join(runs.select("run_id", "before"), "before").select(
        "run_id", "field", F.lit(True).alias("had"))
    both = counts.join(earlier, ["run_id", "field"], "full_outer").join(runs, "run_id")
    change = F.when(F.col("present").isNull(), "gone").when(F.col("had").isNull(), "new").otherwise("kept")
    zero = F.lit(0).cast("bigint")
    return both.select("run_id", "field", "total", F.coalesce("present", zero).alias("present"), F.coalesce("filled", zero).alias("filled"),
                       F.when(F.col("before").isNotNull(), change).alias("change"))
