"""Reports as text files under their proper names, one per run, and a copy of the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.plans import store as SO

LATEST = "daily_report_latest.md"


def report_names(summaries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per run that searched anything: ``report_name``, ``file_name`` and whether it is the latest."""
    named = summaries.groupBy("run_id").agg(F.count("*").alias("n"), F.min("search_name").alias("only"))
    first = profiles.agg(F.min_by(F.struct("date_from", "date_to"), "profile_no").alias("p"))
    last = summaries.agg(F.max("run_id").alias("last"))
    name = F.when(F.col("n") > 1, F.lit("multi_source")).otherwise(F.col("only"))
    day = lambda c: F.date_format(c, "yyyyMMdd")
    # concat_ws leaves out the dates where there is no profile.
    file = F.concat(F.concat_ws("_", F.lit("daily_report"), "report_name", day("p.date_from"), day("p.date_to")), F.lit(".md"))
    return (named.withColumn("report_name", name).join(F.broadcast(first)).join(F.broadcast(last))
            .select("run_id", "report_name", file.alias("file_name"), (F.col("run_id") == F.col("last")).alias("is_latest")))


def write_report_files(spark: SparkSession, lines: DataFrame, names: DataFrame, folder: str) -> None:
    """Write each run's lines to ``<folder>/run_id=<run>/<file_name>`` and copy the latest to ``<folder>/daily_report_latest.md``.

    Tasks write the texts, a few hundred lines each; only the files' names are
    set from here.  A run that is done again replaces its own folder and no
    other, and the latest copy is swapped in whole.
    """
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("section_no", "line_no", "line"))), lambda x: x["line"]), "\n")
    reports = lines.join(names.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(text.alias("text"))
    reports.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").text(folder)

    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    files = hadoop.Path(folder).getFileSystem(conf)
    for row in names.collect():
        run = hadoop.Path(SO.table_path(folder, f"run_id={row.run_id}"))
        final = hadoop.Path(run, row.file_name.replace("/", "_"))
        for status in files.listStatus(run):
            if status.getPath().getName().startswith("part-"):
                files.rename(status.getPath(), final)
        if row.is_latest:
            fresh, latest = hadoop.Path(folder, f".{LATEST}.new"), hadoop.Path(folder, LATEST)
            hadoop.FileUtil.copy(files, final, files, fresh, False, True, conf)
            rename = getattr(hadoop, "Options$Rename")
            replace = spark.sparkContext._gateway.new_array(rename, 1)
            replace[0] = rename.OVERWRITE
            hadoop.FileContext.getFileContext(files.getUri(), conf).rename(fresh, latest, replace)
