"""Written tables can be read back even without rows."""

import os
import threading

import pytest
from pyspark.sql import functions as F

from bidscope.plans import store


def test_an_empty_partitioned_table_reads_back(spark, tmp_path):
    path = os.path.join(str(tmp_path), "alerts")
    store.write_table(spark.createDataFrame([], "run_id string, n int"), path, ("run_id",))
    back = store.read_back(spark, path)
    assert back.count() == 0 and set(back.columns) == {"run_id", "n"}


def test_a_partitioned_table_keeps_its_rows(spark, tmp_path):
    path = os.path.join(str(tmp_path), "alerts")
    store.write_table(spark.createDataFrame([("20260101-c00", 1), ("20260102-c00", 2)], "run_id string, n int"), path, ("run_id",))
    assert sorted((r.run_id, r.n) for r in store.read_back(spark, path).collect()) == [("20260101-c00", 1), ("20260102-c00", 2)]


def test_only_partitions_written_before_are_kept_without_rows(spark, tmp_path):
    path = os.path.join(str(tmp_path), "alerts")
    runs = spark.createDataFrame([(f"r{i}",) for i in range(9)], "run_id string")
    folders = lambda: sorted(f for f in os.listdir(path) if f.startswith("run_id="))
    store.write_table(spark.createDataFrame([("r3", 1), ("r5", 2)], "run_id string, n int"), path, ("run_id",), runs)
    assert folders() == ["run_id=r0", "run_id=r3", "run_id=r5"]
    store.write_table(spark.createDataFrame([("r5", 3)], "run_id string, n int"), path, ("run_id",), runs.filter("run_id > 'r2'"))
    assert folders() == ["run_id=r0", "run_id=r3", "run_id=r5"]
    assert [tuple(r) for r in store.read_back(spark, path).select("run_id", "n").collect()] == [("r5", 3)]


def test_many_small_partitions_are_written_by_many_tasks(spark, tmp_path):
    path = os.path.join(str(tmp_path), "alerts")
    rows = spark.range(200).select(F.col("id").alias("n"), (F.col("id") % 40).cast("string").alias("run_id"))
    store.write_table(rows, path, ("run_id",), few_rows=True)
    files = [f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]
    # A file's name starts with the number of the task that wrote it.
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 4
    assert store.read_back(spark, path).count() == 200


def test_steps_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=30)
    assert sorted(store.together(spark, both.wait, both.wait)) == [0, 1]


def test_a_failed_step_is_raised_after_the_others_have_ended(spark):
    ended = []

    def fails():
        raise ValueError("no rows")

    with pytest.raises(ValueError, match="no rows"):
        store.together(spark, fails, lambda: ended.append(1))
    assert ended == [1]


def test_a_step_saved_by_a_column_reads_only_the_files_of_the_wanted_value(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "source string, n int")
    back = store.saved(rows, by="source")
    assert back.columns == ["source", "n"]
    assert sorted(map(tuple, back.collect()), key=str) == [("a", 1), ("b", 2), (None, 3)]
    assert "PartitionFilters: [isnotnull(source" in back.filter("source = 'a'")._jdf.queryExecution().toString()


def test_the_runs_of_a_day_share_files_and_are_replaced_one_by_one(spark, tmp_path):
    path = os.path.join(str(tmp_path), "alerts")
    ids = [f"2026010{day}-c{c:02d}" for day in (1, 2) for c in range(20)]
    write = lambda rows, runs: store.write_runs(spark.createDataFrame(rows, "run_id string, n int"), path,
                                                spark.createDataFrame([(r,) for r in runs], "run_id string"), few_rows=True)
    back = lambda: sorted(map(tuple, store.read_back(spark, path).select("run_id", "n").collect()))
    write([(r, 1) for r in ids], ids)
    assert len([f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]) == 2
    assert back() == [(r, 1) for r in ids]
    # One run has other rows now, and the next has none any more.
    write([(ids[3], 5), (ids[3], 6)], ids[3:5])
    assert back() == sorted([(r, 1) for r in ids if r not in ids[3:5]] + [(ids[3], 5), (ids[3], 6)])


def test_a_run_is_replaced_only_in_the_named_tables(spark, tmp_path):
    path = os.path.join(str(tmp_path), "quarantine")
    write = lambda *rows: store.write_runs(spark.createDataFrame(rows, "table_name string, run_id string, n int"), path)
    write(("a", "20260101-c00", 1), ("a", "20260101-c01", 2), ("b", "20260101-c00", 3))
    write(("a", "20260101-c00", 4))
    assert sorted(r.n for r in store.read_back(spark, path).collect()) == [2, 3, 4]
