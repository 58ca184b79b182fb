"""Where jobs write their tables, and how they write them.

Written tables live under one folder that every executor can reach.  Unless a
caller passes a folder, it is ``<checkpoint dir>/bidscope``, taken from the
session's ``spark.checkpoint.dir`` setting (or the context's checkpoint dir).
Only a local-mode session without either setting gets a fresh folder of its
own; a cluster session without a shared folder is an error, because a
machine-local folder would not be seen by the other executors.

Every write replaces one directory as a whole.  Readers go through
``read_back`` so downstream work starts from the written files, which cuts the
lineage of long jobs and lets a lost executor recompute from the files instead
of from the landing tables.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STORE_NAME = "bidscope"
# Version of the written tables' layout; a new layout gets a new folder instead
# of meeting tables written by an older one.
LAYOUT = "layout-4"
# The day of a run, by which the runs' rows are filed.
RUN_DAY = "run_day"
# Columns that tables are partitioned by, and the run.
PARTITION_KEYS = ("table_name", "run_id", RUN_DAY)

# Schemas of the tables this process has written: a partitioned table without
# rows has no file from which a reader could infer one.
_written: dict[str, StructType] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder of this session (its checkpoint folder)."""
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidscope-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def store_dir(spark: SparkSession, store: str | None = None) -> str:
    """The folder holding written tables: ``store`` if given, else under the shared folder."""
    return store if store else os.path.join(shared_dir(spark), STORE_NAME)


def input_store(spark: SparkSession, root: str, store: str | None = None) -> str:
    """The store folder of one input folder: ``store`` if given, else a folder
    under the shared folder named after the input, so two inputs never share state."""
    if store:
        return store
    tag = hashlib.sha1(os.path.abspath(root).encode("utf-8")).hexdigest()[:12]
    return os.path.join(store_dir(spark), LAYOUT, "inputs", tag)


def table_path(store: str, name: str, *parts: str) -> str:
    return os.path.join(store, name, *parts)


def saved(df: DataFrame, by: str | None = None) -> DataFrame:
    """``df`` written once under the shared folder and read back from there.

    Later steps start from compressed files and read only the columns they
    use, and the planner knows their size.  Each call writes a folder of its own.
    With ``by``, a column of few values and no empty texts, steps that want one
    of its values read only the rows that have it.
    """
    path = os.path.join(store_dir(df.sparkSession), "steps", uuid.uuid4().hex)
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that don't depend on each other at the same time; returns their results.

    Many steps have fewer tasks than the cluster has cores, or wait for files to
    be written; meanwhile the tasks of the others run.  The first failure is
    raised once all have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def _partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> DataFrame | None:
    """The partitions that the table at ``path``, laid out like ``df``, has files of; None if there is no table yet."""
    try:
        table = df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException:
        return None
    return saved(table.select(*partition_by).distinct())


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), runs: DataFrame | None = None,
                few_rows: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so re-writing one run leaves other runs alone.
    ``runs`` holds the partition keys of everything done again: a partition that
    was written before and has no rows any more gets a row without values
    instead, which ``read_back`` leaves out.  So does one partition of a new
    table, from which its columns can be read if it is empty.  Others get no
    file, because with many runs writing files takes longer than their rows.

    Rows of one partition are brought together first, a large one in several
    parts, so that not every task writes a small file into every partition.
    ``few_rows`` tells that partitions are many and small: then they are dealt
    out to many tasks, where by their size alone one task would write all files.
    """
    if runs is not None:
        again, before = runs.select(*partition_by).distinct(), _partitions(df, path, partition_by)
        again = again.orderBy(*partition_by).limit(1) if before is None else again.join(before, list(partition_by), "left_semi")
        df = df.unionByName(again, allowMissingColumns=True)
    if few_rows:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)
    _written[path] = df.schema


def write_runs(df: DataFrame, path: str, runs: DataFrame | None = None, few_rows: bool = False) -> None:
    """Write the rows of some runs at ``path``, replacing all that these runs had written there.

    The runs of a day share its files.  Every collector adds a run a day, and with
    a file for each of them, writing and listing files would take longer than
    their rows.  What other runs of the same days have written is kept.  Rows
    with a ``table_name`` are filed by it too, and replaced only in that table.

    ``runs`` names the runs that were done, so that those without rows lose what
    they had; without it only the runs in ``df`` are replaced.
    """
    keys = [c for c in ("table_name", "run_id") if c in df.columns]
    folders = (*keys[:-1], RUN_DAY)
    by_day = lambda rows: rows.withColumn(RUN_DAY, F.substring("run_id", 1, 8))
    before = _try(lambda: _rows(df.sparkSession, path, by_day(df).schema))
    if before is not None:
        df = saved(df)
        done = df.select(*keys) if runs is None else df.select(*keys).union(runs.select(*keys))
        days = by_day(done).select(*folders).distinct()
        # Written out, because the files that hold these rows are about to be replaced.
        others = saved(before.join(F.broadcast(days), list(folders), "left_semi").join(done.distinct(), keys, "left_anti").select(*df.columns))
        df = df.unionByName(others)
    write_table(by_day(df), path, folders, None if runs is None else by_day(runs), few_rows)


def _rows(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The rows at ``path`` that hold values, with the columns they are filed by."""
    schema = schema or _written.get(path)
    r = spark.read if schema is None else spark.read.schema(schema)
    df = r.parquet(path)
    values = [F.col(f"`{c}`").isNotNull() for c in df.columns if c not in PARTITION_KEYS]
    return df.filter(reduce(or_, values)) if "run_id" in df.columns and values else df


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    return _rows(spark, path, schema).drop(RUN_DAY)


def _try(read: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        df = read()
        df.schema  # resolves the files now, so a missing path fails here
        return df
    except AnalysisException:
        return None


def try_read(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    return _try(lambda: read_back(spark, path, schema))
