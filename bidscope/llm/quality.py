"""Score text quality with a regularised quadratic discriminant over document statistics.

Each class (good and bad text) is a Gaussian over transformed statistics of a
text: word length, repetition, capitals, digits, marks, lines.  Spark sums the
moments of all labelled rows, so fitting sees every label and the driver holds
two small matrices.  The score is the posterior from the difference of the two
log-densities, read off cached Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.scratch import saved
from bidscope.llm.words import Words, slices

#: The classes of bytes whose share of a text is a statistic; UTF-8 bytes over 127 are letters here.
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:'\"-()", "calls": b"!?",
    "signs": b"#$%&*+/<=>@[\\]^_`{|}~", "breaks": b"\n\r", "spaces": b" \t",
}
STATISTICS = ["words", "word_length", "repeated_next", "repeated_near", "one_letter", "long_words", *BYTE_CLASSES]
# How far a class covariance is drawn towards its own diagonal, and the least variance.
SHRINKAGE = 0.1
FLOOR = 1e-3


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; shares are on a logarithmic scale."""
    words = Words(texts, lower=True)
    owner, rows = words.owner(), len(texts)
    count = np.maximum(words.counts, 1)
    length = words.end - words.start

    def share(marked: np.ndarray) -> np.ndarray:
        return np.bincount(owner[marked], minlength=rows) / count

    near = np.zeros((2, len(words)), bool)
    for step in range(1, 9):
        same = (words.names[step:] == words.names[:-step]) & (owner[step:] == owner[:-step])
        near[int(step > 1), step:] |= same
    columns = [np.log1p(words.counts) / 4, np.log1p(np.bincount(owner, length, rows) / count)]
    shares = [share(near[0]), share(near[1]), share(length == 1), share(length > 14)]
    sizes = np.diff(words.text_bytes)
    for members in BYTE_CLASSES.values():
        kind = np.zeros(256, bool)
        kind[list(members)] = True
        total = np.concatenate([[0], np.cumsum(kind[words.data])])
        shares.append(np.diff(total[words.text_bytes]) / np.maximum(sizes, 1))
    return np.column_stack(columns + [np.log(s + 0.01) for s in shares])


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of each whole text; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = statistics(part.column("text"))
            ends = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, statistics array<double>")


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log-densities' constants of the classes 0 and 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    @classmethod
    def fit(cls, moments: dict[int, tuple[int, np.ndarray, np.ndarray]]) -> Discriminant:
        """``moments``: per class the row count, the mean and the mean outer product."""
        total = sum(n for n, _, _ in moments.values())
        means, factors, constants = [], [], []
        for label in (0, 1):
            n, mean, outer = moments[label]
            covariance = outer - np.outer(mean, mean)
            own = np.diag(np.maximum(np.diag(covariance), FLOOR))
            factor = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * own + FLOOR * np.eye(len(mean)))
            means.append(mean)
            factors.append(np.linalg.inv(factor))
            constants.append(np.log(n / total) - np.log(np.diag(factor)).sum())
        return cls(means, factors, constants)

    def score(self, values: np.ndarray) -> np.ndarray:
        """The posterior probability of class 1."""
        density = [c - 0.5 * (((values - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(measured: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit on all rows of ``measured`` with a 0/1 ``label`` in ``labels`` (``doc_id``, ``label``).

    None if a class has no rows.
    """
    width = len(STATISTICS)
    value = [F.col("statistics")[i] for i in range(width)]
    rows = measured.join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id")
    sums = rows.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.avg(v) for v in value]).alias("mean"),
        F.array(*[F.avg(value[i] * value[j]) for i in range(width) for j in range(i + 1)]).alias("outer")).collect()
    moments = {}
    for row in sums:
        outer = np.zeros((width, width))
        outer[np.tril_indices(width)] = row["outer"]
        moments[row["label"]] = row["n"], np.array(row["mean"]), outer + np.tril(outer, -1).T
    return Discriminant.fit(moments) if len(moments) == 2 else None


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good (label 1).

    ``labels`` holds the rows to learn from: ``doc_id`` and ``label`` (0 or 1;
    other rows are ignored).  Only the text decides a score.  Null and empty
    texts are scored as texts without words.  If the labels lack one of the
    classes, every score is 0.5.  Other columns of ``docs`` are ignored.
    """
    measured = saved(measure(docs), "statistics")
    model = fit(measured, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, -1)
            scores = model.score(values) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return measured.mapInArrow(run, "doc_id long, score double")
