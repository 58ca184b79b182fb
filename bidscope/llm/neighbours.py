"""Exact nearest neighbours by inner product, as a join of matrix blocks.

Queries and rows are cut into blocks, and each pair of blocks is one task.  Both
sides are rounded to eight bits; one product of the rounded blocks gives every
inner product with a bound on its error.  Only rows whose upper bound reaches
the k-th best lower bound are computed again from the original vectors.  Each
task keeps k rows per query on a heap, and the last step merges those.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.vectors import matrix, one_width, usable

ROW_BLOCK = 4096
QUERY_BLOCK = 1024


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eight-bit vectors and the scale of each."""
    scale = np.abs(vectors).max(axis=1) / 127
    return np.rint(vectors / scale[:, None]).astype(np.int8), scale


def _nearest(k: int):
    def run(block: pa.Table) -> pa.Table:
        ids, asks = np.asarray(block.column("vec_id")), np.asarray(block.column("asks").combine_chunks())
        vectors = matrix(block.column("vector"))
        order = np.lexsort((ids, asks))
        ids, asks, vectors = ids[order], asks[order], vectors[order]
        first = int(np.searchsorted(asks, True))
        rows, queries = vectors[:first], vectors[first:]
        out: list[tuple[int, int, float]] = []
        if len(rows) and len(queries):
            small, row_scale = rounded(rows)
            asked, query_scale = rounded(queries)
            exact = np.float32 if rows.shape[1] * 127 * 127 < 1 << 24 else np.float64
            near = (asked.astype(exact) @ small.astype(exact).T).astype(np.float64) * query_scale[:, None] * row_scale
            # |q.r - q'.r'| <= |q|.|r - r'| + |q - q'|.|r'|, and rounding moves a component by half a step.
            error = np.abs(queries).sum(axis=1)[:, None] * row_scale / 2 + query_scale[:, None] / 2 * np.abs(small * row_scale[:, None]).sum(axis=1)
            error = error * (1 + 1e-9) + 1e-12
            for q, query in enumerate(queries):
                own = ids[:first] == ids[first + q]
                low = np.where(own, -np.inf, near[q] - error[q])
                floor = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                left = np.flatnonzero((near[q] + error[q] >= floor) & ~own)
                scores = (rows[left] * query).sum(axis=1)
                best = heapq.nsmallest(k, zip((-scores).tolist(), ids[left].tolist()))
                out += [(int(ids[first + q]), i, -s) for s, i in best]
        columns = zip(*out) if out else ([], [], [])
        return pa.table({n: pa.array(c, t) for n, c, t in zip(["query_id", "vec_id", "score"], columns, [pa.int64(), pa.int64(), pa.float64()])})
    return run


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, nearest first.

    Both frames have ``vec_id`` and ``embedding``.  A query's own ``vec_id`` is
    no candidate; ties go to the smaller ``vec_id``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.  If there are fewer than ``k``
    candidates, all are returned.

    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows with a null ``vec_id``; vectors of different widths are
    not compared.  Repeated rows each count as candidates; a repeated query is
    asked once, by its smallest vector.  Other columns are ignored.
    """
    def blocks(df: DataFrame, size: int, name: str) -> tuple[DataFrame, DataFrame]:
        good = df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        if name == "query_block":
            good = good.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        count = good.agg(F.greatest(F.ceil(F.count("*") / size), F.lit(1)).alias(f"{name}s"))
        return one_width(good, "vector"), count

    (candidates, row_blocks), (asked, query_blocks) = blocks(rows, ROW_BLOCK, "row_block"), blocks(queries, QUERY_BLOCK, "query_block")
    shape = F.broadcast(row_blocks.crossJoin(query_blocks))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    left = candidates.crossJoin(shape).select("vec_id", "vector", "width", F.lit(False).alias("asks"), own("row_blocks").alias("i"), each("query_blocks").alias("j"))
    right = asked.crossJoin(shape).select("vec_id", "vector", "width", F.lit(True).alias("asks"), each("row_blocks").alias("i"), own("query_blocks").alias("j"))
    found = left.union(right).groupBy("width", "i", "j").applyInArrow(_nearest(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
