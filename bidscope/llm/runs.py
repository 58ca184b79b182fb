"""Find stretches of text that repeat with a short period, such as a line pasted over and over.

The suffixes of a text are joined into classes by decreasing length of their
common beginning, as Kruskal's algorithm joins trees by weight.  Each class keeps
its positions in order.  When two classes meet, positions that become neighbours
and lie no further apart than a third of their common beginning start a stretch
that repeats at that distance.  Every such stretch shows up exactly once this
way, at its first word.

Texts without any sequence of five words that comes again soon enough cannot
hold such a stretch and are passed over.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.words import Ranges, Words, mix, slices

# A run has at least this many words, and its period fits into it this often.
SHORTEST = 6
TIMES = 4
# Words that a run's first word and the one a period later have in common, at least.
COMMON = min(max(SHORTEST, TIMES * q) - q for q in range(1, SHORTEST + 1))


def with_repeats(words: Words) -> np.ndarray:
    """The texts that may hold a run: some stretch of words returns at a third of its length or less."""
    n = len(words) - COMMON + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    owner, at = words.owner(), np.arange(n)
    key = mix(Ranges(words.names).names(at, at + COMMON) ^ mix(owner[:n].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    again = key[order[1:]] == key[order[:-1]]
    gap = np.full(n, len(words) * TIMES, np.int64)
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    ends = np.where(gap > len(words), at, n)
    ahead = np.minimum.accumulate(ends[::-1])[::-1] - at
    return np.unique(owner[:n][(TIMES - 1) * gap <= ahead + COMMON - 1])


def common_beginnings(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of all suffixes, and how many words each pair has in common.

    Suffixes end with their text, and only those of one text have words in common.
    """
    n = len(names)
    _, word = np.unique(names, return_inverse=True)
    key, levels, step = owner * n + word, [], 1
    at = np.arange(n)
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(n + 1, np.int64)
        rank[order] = np.cumsum(np.append(True, key[order[1:]] != key[order[:-1]]))
        rank[n] = 0
        levels.append((step, rank))
        if rank[order[-1]] == n:
            break
        ahead = np.minimum(at + step, n)
        inside = (ahead < n) & (owner[np.minimum(ahead, n - 1)] == owner)
        key = rank[:n] * (n + 1) + np.where(inside, rank[ahead], 0)
        step *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for step, rank in reversed(levels):
        more = step * (rank[left] == rank[right])
        common, left, right = common + more, left + more, right + more
    return order[:-1], order[1:], common


def find_runs(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a sequence of words: first word, length and period, by first word, then period."""
    a, b, common = common_beginnings(names, owner)
    linked = np.flatnonzero(common >= COMMON)
    linked = linked[np.argsort(-common[linked], kind="stable")]
    above: dict[int, int] = {}
    places: dict[int, list[int]] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    seeds = []
    for x, y, length in zip(a[linked].tolist(), b[linked].tolist(), common[linked].tolist()):
        x, y = top(x), top(y)
        into, small = places.setdefault(x, [x]), places.setdefault(y, [y])
        if len(into) < len(small):
            x, y, into, small = y, x, small, into
        near, before = length // (TIMES - 1), -1
        for place in small:
            k = bisect_left(into, place)
            if k and into[k - 1] != before and place - into[k - 1] <= near:
                seeds.append((into[k - 1], place, length))
            if k < len(into) and into[k] - place <= near:
                seeds.append((place, into[k], length))
            into.insert(k, place)
            before = place
        above[y] = x
        del places[y]
    start, second, length = np.array(seeds, np.int64).reshape(-1, 3).T
    # Anywhere but at its first word, a run could be carried on to the left.
    first = (start == 0) | (names[start - 1] != names[second - 1]) | (owner[start - 1] != owner[start])
    period = second - start
    size = period + length
    keep = np.flatnonzero(first & (size >= SHORTEST))
    keep = keep[np.lexsort((period[keep], start[keep]))]
    return start[keep], size[keep], period[keep]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = Words(part.column("text"))
        counts, text_start = words.counts, words.text_start
        some = np.zeros(len(counts), bool)
        some[with_repeats(words)] = True
        chosen = np.flatnonzero(np.repeat(some, counts))
        gone = np.zeros(len(words) + 1, np.int64)
        begin = size = period = np.zeros(0, np.int64)
        if len(chosen):
            begin, size, period = find_runs(words.names[chosen], words.owner()[chosen])
            begin = chosen[begin]
            np.add.at(gone, begin + period, 1)
            np.subtract.at(gone, begin + size, 1)
        stays = np.cumsum(gone[:-1]) == 0
        text = np.searchsorted(text_start, begin, side="right") - 1
        # Texts without words begin where the next one does; the last of them has the words.
        offsets = np.searchsorted(text, np.arange(len(counts) + 1))
        runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(begin - text_start[text]), pa.array(size), pa.array(period)], ["start", "length", "period"]))
        kept = []
        for value, a, n, r in zip(part.column("text").cast(pa.large_binary()).to_pylist(), text_start.tolist(), counts.tolist(),
                                  np.diff(offsets).tolist()):
            pieces = (value or b"").split()
            kept.append(b" ".join(compress(pieces, stays[a:a + n].tolist()) if r else pieces))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts.astype(np.int64)), runs, pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "kept"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text, and the text with every run cut down to its first period.

    A run is a stretch of at least six words in which words a period apart are
    equal, that holds its smallest period at least four times, and that no
    neighbouring word carries on.  Returns ``doc_id``, ``n_words``, ``runs`` (``start``
    counted in words from 0, ``length`` and ``period``, by start, then period) and
    ``kept``, the remaining words joined by single spaces.

    Every row comes back once, repeated rows and those without a ``doc_id`` too.
    Null and empty texts have no words, no runs and an empty ``kept``.  Long texts
    are read whole.  Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _collapse, "doc_id long, n_words long, runs array<struct<start:long, length:long, period:long>>, kept string")
