"""The stored listings table: conform, new-id detection, upsert and retention.

The store is a Parquet table with one row per ``listing_id``.  A run never edits
files in place: it reads the previous snapshot and writes a new one.  Over a
range of runs the same results follow declaratively, because an id's state only
depends on its own history: the first run that brings it (new), the last run
that brings it (its data columns) and, with retention, the runs between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.normalize import LISTING_COLUMNS, typed_listing
from bidscope.sources.landing import SCHEMAS

STORE_COLUMNS = ["listing_id"] + [c for c in LISTING_COLUMNS if c != "listing_id"] + ["created_at", "updated_at"]
LAYOUT = SCHEMAS["listings"]
DATA_COLUMNS = [c for c in LISTING_COLUMNS if c != "listing_id"]


def run_time(run_id_col) -> F.Column:
    """Run time: the run day (first 8 characters of the run id) at 00:00."""
    c = F.col(run_id_col) if isinstance(run_id_col, str) else run_id_col
    return F.to_timestamp(F.substring(c, 1, 8), "yyyyMMdd")


def run_day(run_id_col) -> F.Column:
    c = F.col(run_id_col) if isinstance(run_id_col, str) else run_id_col
    return F.to_date(F.substring(c, 1, 8), "yyyyMMdd")


def listings_conform(stored: DataFrame) -> DataFrame:
    """Bring stored rows to the 22-column layout; columns older data lacks are NULL."""
    have = set(stored.columns)
    return stored.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in LAYOUT.fields
    ])


def new_listings(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids of each run that were in neither the stored table nor an earlier run.

    Runs apply in ``run_id`` order and every run's ids join the state, so an id is
    new exactly in the first run that brings it, unless it was stored already.
    """
    first = (merged.groupBy("listing_id")
             .agg(F.min_by(F.struct("run_id", "source"), F.col("run_id")).alias("f"))
             .select("listing_id", F.col("f.run_id").alias("run_id"), F.col("f.source").alias("source")))
    return (first.join(stored.select("listing_id"), "listing_id", "left_anti")
            .select("run_id", "listing_id", "source"))


def upsert_all_runs(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """The table after applying every run's upsert in ``run_id`` order.

    An id's data columns come from the last run that brings it; ``created_at`` is
    the stored one, else the first such run's time; ``updated_at`` the last run's.
    """
    agg = (typed_listing(merged, extra=("run_id",))
           .groupBy("listing_id")
           .agg(F.max_by(F.struct(*[F.col(c) for c in DATA_COLUMNS]), F.col("run_id")).alias("row"),
                F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run")))
    s = listings_conform(stored).alias("s")
    j = s.join(agg.alias("a"), F.col("s.listing_id") == F.col("a.listing_id"), "full_outer")
    in_b = F.col("a.listing_id").isNotNull()
    cols = [F.coalesce(F.col("a.listing_id"), F.col("s.listing_id")).alias("listing_id")]
    for c in DATA_COLUMNS:
        cols.append(F.when(in_b, F.col(f"a.row.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    cols.append(F.when(F.col("s.listing_id").isNotNull(), F.col("s.created_at"))
                .otherwise(run_time(F.col("a.first_run"))).alias("created_at"))
    cols.append(F.when(in_b, run_time(F.col("a.last_run"))).otherwise(F.col("s.updated_at")).alias("updated_at"))
    return listings_conform(j.select(*cols))


def upsert_counts(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Per run: inserted (new) and updated (already present) id counts."""
    new = new_listings(merged, stored).select("run_id", "listing_id", F.lit(1).alias("is_new"))
    return (merged.select("run_id", "listing_id").join(new, ["run_id", "listing_id"], "left")
            .groupBy("run_id")
            .agg(F.count_if(F.col("is_new").isNotNull()).alias("inserted"),
                 F.count_if(F.col("is_new").isNull()).alias("updated")))


def retention_keep(as_of, months: int) -> F.Column:
    """True for rows retention keeps: sale date, else creation date, not before the cutoff."""
    cutoff = F.add_months(as_of, -months)
    d = F.coalesce(F.col("auction_date"), F.to_date(F.col("created_at")))
    return ~F.coalesce(d < cutoff, F.lit(False))


def retention_prune(stored: DataFrame, as_of: str, months: int = 3) -> DataFrame:
    """Rows kept by retention: deleted if sale date, else creation date, < as_of - months."""
    return stored.filter(retention_keep(F.to_date(F.lit(as_of)), months))


# ------------------------------------------------- history with retention between runs


def _pruned_on(until: Column, months: int) -> Column:
    """The first day on which retention removes a row dated ``until``: ``months`` before it lies after that date."""
    day_after = F.date_add(until, 1)
    day = F.add_months(day_after, months)
    # In a shorter month the day is pulled back, and so would be the cutoff.
    return F.when(F.dayofmonth(day) < F.dayofmonth(day_after), F.date_add(day, 1)).otherwise(day)


def _run_days(runs: DataFrame) -> DataFrame:
    """For each day between the first and the last run, the first run from that day on; one row per day."""
    firsts = runs.groupBy(run_day("run_id").alias("day")).agg(F.min("run_id").alias("run_id"))
    days = firsts.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    on_or_after = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return days.join(firsts, "day", "left").select("day", F.first("run_id", ignorenulls=True).over(on_or_after).alias("first_run"))


def listing_history(stored: DataFrame, merged: DataFrame, runs: DataFrame, months: int | None = 3) -> DataFrame:
    """Events of every id over runs applied in order, each run upserting then pruning.

    Output rows ``(listing_id, run_id, event, created_at)`` with events ``insert``
    (the id was not in the table: a new listing), ``update``, ``prune`` (retention
    removed it after that run's upsert) and ``final`` (the id is in the table after
    the last run; ``run_id`` is the run whose data it holds, NULL for untouched
    stored rows).

    Each id's appearances, at most one per run, are folded in order.  Whether the
    id was still stored when a run brought it again follows from the cutoff of
    the run before, because cutoffs only grow; the run that removed it is looked
    up by date afterwards.  The lists of runs and days hold one row per run or day
    and are sent to all tasks.  Without ``months`` nothing is ever removed.
    """
    runs = runs.select("run_id").distinct()
    cutoff = F.lit(None).cast("date") if months is None else F.add_months(run_day("run_id"), -months)
    before = runs.select("run_id", F.lag(cutoff).over(Window.orderBy("run_id")).alias("cutoff"))
    seen = (merged.select("listing_id", "run_id", "auction_date").filter(F.col("listing_id").isNotNull())
            .join(F.broadcast(before), "run_id").groupBy("listing_id")
            .agg(F.array_sort(F.collect_list(F.struct("run_id", "auction_date", "cutoff"))).alias("seen")))
    ids = (stored.select("listing_id", "auction_date", "created_at", F.lit(True).alias("alive"))
           .filter(F.col("listing_id").isNotNull()).join(seen, "listing_id", "full_outer"))

    def event(run_id, name, created, until=None) -> Column:
        return F.struct(run_id.cast("string").alias("run_id"), name.alias("event"), created.cast("timestamp").alias("created_at"),
                        (F.lit(None) if until is None else until).cast("date").alias("until"))

    def state(run_id, created, until, alive, events) -> Column:
        return F.struct(run_id.cast("string").alias("run_id"), created.cast("timestamp").alias("created_at"),
                        F.coalesce(until, F.to_date(created)).alias("until"), alive.alias("alive"), events.alias("events"))

    def closed(s: Column, cutoff: Column) -> tuple[Column, Column]:
        """Whether ``s`` outlives ``cutoff``, and its events with its end if it does not."""
        gone = s["alive"] & F.coalesce(s["until"] < cutoff, F.lit(False))
        end = F.array(event(s["run_id"], F.lit("prune"), s["created_at"], s["until"]))
        return s["alive"] & ~gone, F.when(gone, F.concat(s["events"], end)).otherwise(s["events"])

    def bring(s: Column, row: Column) -> Column:
        stays, events = closed(s, row["cutoff"])
        created = F.when(stays, s["created_at"]).otherwise(run_time(row["run_id"]))
        name = F.when(stays, F.lit("update")).otherwise(F.lit("insert"))
        return state(row["run_id"], created, row["auction_date"], F.lit(True),
                     F.concat(events, F.array(event(row["run_id"], name, created))))

    none = F.array().cast("array<struct<run_id:string,event:string,created_at:timestamp,until:date>>")
    start = state(F.lit(None), F.col("created_at"), F.col("auction_date"), F.coalesce("alive", F.lit(False)), none)
    folded = ids.select("listing_id", F.aggregate(
        F.coalesce("seen", F.array().cast(seen.schema["seen"].dataType)), start, bring).alias("s"))
    last = F.broadcast(runs.agg(F.max(cutoff).alias("last")))
    stays, events = closed(F.col("s"), F.col("last"))
    final = F.array(event(F.col("s.run_id"), F.lit("final"), F.col("s.created_at")))
    history = folded.join(last).select(
        "listing_id", F.inline(F.when(stays, F.concat(events, final)).otherwise(events)))
    days = F.broadcast(_run_days(runs))
    first_day = F.broadcast(runs.agg(F.min(run_day("run_id")).alias("first_day")))
    pruned_on = F.when(F.col("event") == "prune", F.greatest(_pruned_on(F.col("until"), months or 0), F.col("first_day")))
    return (history.join(first_day).withColumn("day", pruned_on).join(days, "day", "left")
            .select("listing_id", F.greatest("run_id", "first_run").alias("run_id"), "event", "created_at"))


# ------------------------------------------------- versions of the table


def run_versions(merged: DataFrame, history: DataFrame) -> DataFrame:
    """What each run did to the table: the rows it wrote, and with ``deleted`` the ids that it pruned.

    Together with the stored table these give every run's table (see
    ``table_after``), and take no more room than the runs' own listings.
    """
    written = history.filter(F.col("event").isin("insert", "update")).select("run_id", "listing_id", "created_at")
    rows = typed_listing(merged, extra=("run_id",)).join(written, ["run_id", "listing_id"])
    wrote = rows.select("run_id", *STORE_COLUMNS[:-1], run_time("run_id").alias("updated_at"), F.lit(False).alias("deleted"))
    pruned = history.filter(F.col("event") == "prune").select("run_id", "listing_id", F.lit(True).alias("deleted"))
    return wrote.unionByName(pruned, allowMissingColumns=True)


def table_after(stored: DataFrame, versions: DataFrame, run_id: str | None = None) -> DataFrame:
    """The table after ``run_id`` (or after all runs), from the table before the first run and the versions since.

    An id has its last version up to that run, unless that is its removal; ids
    without one are as they were.  A run that does not exist stands for the last
    one before it.
    """
    upto = versions if run_id is None else versions.filter(F.col("run_id") <= run_id)
    fields = [c for c in STORE_COLUMNS if c != "listing_id"]
    # A run prunes after it has written.
    last = upto.groupBy("listing_id").agg(F.max_by(F.struct(*fields, "deleted"), F.struct("run_id", "deleted")).alias("v"))
    untouched = listings_conform(stored).join(last.select("listing_id"), "listing_id", "left_anti")
    return untouched.unionByName(listings_conform(last.filter(~F.col("v.deleted")).select("listing_id", "v.*")))


# ------------------------------------------------- changes of known listings

# What a listing's earlier state is compared and judged by.
COMPARED = ["min_bid_price", "bid_round", "discount_rate", "appraisal_price", "property_type", "region", "address"]


def listing_changes(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``merged`` whose price or round differs from what was known of the id before.

    Known before is the id's row in the latest earlier run that has it, else its
    stored row; ids seen for the first time give nothing.  Adds ``before``, that
    earlier row's ``run_id`` (NULL for the stored one) and ``COMPARED`` columns.
    Both sides are shuffled by id once.
    """
    earlier = F.lag(F.struct("run_id", *COMPARED)).over(Window.partitionBy("listing_id").orderBy("run_id"))
    known = stored.select("listing_id", F.struct(F.lit(None).cast("string").alias("run_id"), *COMPARED).alias("_stored"))
    rows = merged.withColumn("_earlier", earlier).join(known, "listing_id", "left")
    rows = rows.withColumn("before", F.coalesce("_earlier", "_stored")).drop("_earlier", "_stored")
    same = F.col("min_bid_price").eqNullSafe(F.col("before.min_bid_price")) & F.col("bid_round").eqNullSafe(F.col("before.bid_round"))
    return rows.filter(F.col("before").isNotNull() & ~same)


def change_percent(old: Column, new: Column) -> Column:
    """The change from ``old`` to ``new`` in percent; NULL without both or if ``old`` is not positive."""
    return F.when(old > 0, (new / old - 1) * 100)
