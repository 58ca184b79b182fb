"""The daily job: every landed run ingested, merged, stored, enriched, alerted,
pruned, reported and routed to the outbox, with all outputs written.

``run_days`` processes a set of runs in ``run_id`` order over a starting
listings table.  It is declarative across the runs it is given: an id is new
in the first run that brings it, its data comes from the last such run, and
retention between runs is followed per id (``state.listing_history``).  A run
whose pages all failed brings nothing, but still prunes.  The batch backfill calls
it once over all runs; the incremental job calls it once per micro-batch with
the table as it was before.

Outputs under the store folder:

- ``quarantine``: unusable payloads with a reason;
- ``listings_versions``: the rows that each run inserted, overwrote or pruned, from which
  ``state.table_after`` rebuilds the table as it stood after any run;
- ``outbox``: messages routed to channels;
- ``report``: report lines, and ``report_sections/<name>`` tables;
- ``run_totals``: headline counts.

Each row names its run, and the runs of a day lie together in ``run_day=D``.
Processing a run again replaces its rows and never duplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import reports as R
from bidscope.plans import store as SO
from bidscope.plans.batch import RunBatch
from bidscope.sources.landing import PAYLOAD_COLUMN


def run_days(spark: SparkSession, root: str, out: str, *, runs: DataFrame | None = None,
             state: DataFrame | None = None, known: DataFrame | None = None, alert_rule_id: int = 1,
             movable_rule_id: int = 1, retain_months: int = 3) -> DataFrame:
    """Process runs and write every output under ``out``; returns their run totals.

    ``state`` is the table before the first of ``runs`` and ``known`` the ids stored or
    seen before it; without them the stored listings count.
    """
    b = RunBatch(spark, root, alert_rule_id=alert_rule_id, movable_rule_id=movable_rule_id,
                 retain_months=retain_months, runs=runs, state=state, known=known)
    done = b.run_ids
    # Frames are built and written on first use.  What several steps of a group need is built in a group before it.
    SO.together(spark, lambda: b.land.court_pages, lambda: b.workbook_rows, lambda: b.board, lambda: b.details, lambda: b.offers)
    checked = done.select("run_id", F.explode(F.array(*map(F.lit, PAYLOAD_COLUMN))).alias("table_name"))
    SO.together(
        spark,
        lambda: b.merged, lambda: b.market_decisions, lambda: b.search_summaries,
        lambda: SO.write_runs(b.quarantine, SO.table_path(out, "quarantine"), checked, few_rows=True))
    b.build("new", "history")
    b.build("notices_enriched", "ranked_alerts", "notice_feed", "movable_feed")

    alerts = b.ranked_alerts.filter(F.col("rule_id") == alert_rule_id)
    sections = {
        "search_summaries": lambda: b.search_summaries,
        "notice_digest": lambda: b.digest,
        "alert_matches": lambda: alerts.drop("raw_json"),
        "top_discount": lambda: R.top_discount(b.merged).drop("raw_json"),
        "top_opportunity": lambda: R.top_opportunity(b.merged).drop("raw_json"),
        "first_fetched": lambda: R.first_fetched(b.merged).drop("raw_json"),
    }
    # Kept first, because totals and sections are written and also make up the report.
    _, _, totals, *parts = SO.together(
        spark,
        lambda: SO.write_runs(b.versions, SO.table_path(out, "listings_versions"), done),
        lambda: SO.write_runs(b.outbox, SO.table_path(out, "outbox"), done, few_rows=True),
        lambda: b.keep(b.run_totals),
        *[lambda rows=rows: b.keep(rows()) for rows in sections.values()])
    SO.together(
        spark,
        lambda: SO.write_runs(R.report_lines(totals, *parts), SO.table_path(out, "report"), done, few_rows=True),
        lambda: SO.write_runs(totals, SO.table_path(out, "run_totals"), done, few_rows=True),
        *[lambda name=name, rows=rows: SO.write_runs(rows, SO.table_path(out, "report_sections", name), done, few_rows=True)
          for name, rows in zip(sections, parts)])
    return totals.select("run_id", "total", "pages", "merged", "new_rows", "alerts", "notices", "movables",
                         "stored", "pruned")
