"""Near-duplicate vectors: spherical k-means cells, compared block by block.

Equal vectors are counted once.  Every vector lives in the cell of its nearest
centre.  Two vectors with a cosine of at least s are at most d = sqrt(2 - 2s)
apart, so if x lives with h and a partner lives with c, then x.h - x.c is at most
d |h - c|; x also visits the cells for which that holds.  No pair is lost at a
border, and cells only decide how much work is saved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.components import components
from bidscope.llm.scratch import saved
from bidscope.llm.vectors import matrix, one_width, usable

# Centres are fitted on at most SAMPLE vectors; there are about CELL vectors to a centre, and at most CENTRES.
SAMPLE = 20_000
CELL = 4000
CENTRES = 512
BLOCK = 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def spherical_means(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """``k`` unit centres, or fewer if there are fewer vectors."""
    random = np.random.default_rng(0)
    centres = vectors[random.permutation(len(vectors))[:k]]
    for _ in range(rounds):
        home = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _visits(centres: dict[int, np.ndarray], least: float):
    """Each vector at home, and in every cell with a smaller number where a partner may live."""
    apart = np.sqrt(2 - 2 * least) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in np.unique(np.asarray(batch.column("width"))).tolist():
                part = batch.filter(pa.compute.equal(batch.column("width"), width))
                mid = centres.get(width)
                if mid is None:
                    mid = np.eye(1, width)
                near = unit(matrix(pa.chunked_array([part.column("vector")]))) @ mid.T
                home = np.argmax(near, axis=1)
                between = np.sqrt(np.maximum(2 - 2 * mid @ mid.T, 0))
                visited = near[np.arange(len(near)), home][:, None] - near <= apart * between[home] + 1e-9
                row, cell = np.nonzero(visited & (np.arange(len(mid)) <= home[:, None]))
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(cell), pa.array(home[row] == cell)], [*taken.schema.names, "cell", "lives"])
    return run


def _compare(least: float):
    """Count the links between two blocks of a cell, and flatten them to one edge per vector."""
    def run(group: pa.Table) -> pa.Table:
        ids, copies = np.asarray(group.column("vec_id")), np.asarray(group.column("copies"))
        lives, block = np.asarray(group.column("lives").combine_chunks()), np.asarray(group.column("block"))
        vectors = unit(matrix(group.column("vector")))
        split = np.asarray(group.column("i"))[0] != np.asarray(group.column("j"))[0]
        links = vectors @ vectors.T >= least
        links &= lives[:, None] | lives[None, :]
        if split:
            links &= block[:, None] != block[None, :]
        np.fill_diagonal(links, False)
        count = links @ copies
        order = np.argsort(ids)
        links, label = links[np.ix_(order, order)], np.arange(len(ids))
        while True:
            lowest = np.minimum(label, np.where(links, label[None, :], len(ids)).min(axis=1))
            lowest = lowest[lowest]
            if (lowest == label).all():
                break
            label = lowest
        some = np.flatnonzero(count[order])
        return pa.table({"vec_id": pa.array(ids[order][some]), "n": pa.array(count[order][some]), "other": pa.array(ids[order][label[some]])})
    return run


def near_duplicate_vectors(rows: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``least``.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``.  Returns per row
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` reachable by links) and ``kept``, true for the one
    representative of each component.

    Rows with a null label or id, and vectors that are null, zero or hold null or
    non-finite components, are linked with nothing.  Vectors of different widths
    are not compared.  Repeated rows are linked.  Other columns are ignored.
    """
    all_rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    good = all_rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    distinct = saved(one_width(good.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vector"), "vectors")

    # Fitting needs a bounded sample only; every vector is then assigned.
    sample: pd.DataFrame = distinct.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("width", "vector").toPandas()
    cells = min(CENTRES, max(1, distinct.count() // CELL))
    centres = {int(w): spherical_means(unit(np.stack(g.vector.tolist())), cells) for w, g in sample.groupby("width")}

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in distinct.schema)}, cell long, lives boolean"
    visits = saved(distinct.mapInArrow(_visits(centres, least), schema), "cells")
    keys = ["label", "width", "cell"]
    size = visits.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = (visits.join(size, keys).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    links = saved(blocks.select(*keys, "vec_id", "copies", "vector", "lives", "block", "i", "j")
                  .groupBy(*keys, "i", "j").applyInArrow(_compare(least), "vec_id long, n long, other long"), "vector-links")

    reached = components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    found = (distinct.join(links.groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id", "left")
             .join(reached.withColumnRenamed("id", "vec_id"), "vec_id", "left")
             .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    linked = good.join(found, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = all_rows.where(~F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")), F.lit(False)))
    return linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
