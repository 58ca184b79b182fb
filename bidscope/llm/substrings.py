"""Remove passages that already stand in an earlier document.

Texts are recompressed: runs of a word and then pairs of neighbouring symbols
are given names that depend on their content alone, so equal passages carry
equal symbols inside, wherever they stand.  Each window of words is represented
by its least inner symbol; about one symbol in fourteen words represents any.
Two Spark rounds decide which windows repeat:

1. By symbol: the *cover* of a symbol is the stretch of words spanned by all
   windows it represents.  Symbols of one document only are done.  A cover that
   stands in an earlier document repeats as a whole.
2. By window: where one symbol has different covers, a repeat begins or ends
   inside them.  Only there, and only for the first document with each cover,
   single windows are named and compared.

A passage that stands in very many documents has few different covers, each of
them common.  These are sent to all tasks, which look them up, instead of marking
every document by a join.

No round moves a text's words; the texts themselves are joined twice with the
small lists of what repeats.  Names are 64 bits and are always compared within
an equal symbol, so a wrong match needs two independent equal names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.llm.scratch import saved
from bidscope.llm.words import Ranges, Words, mix, slices

WINDOW = 50
# After one round over runs and two over pairs a symbol spans at most LONGEST
# words, and CONTEXT words on either side decide where it begins and ends.
PAIR_ROUNDS = 2
LONGEST = 8
CONTEXT = 8
# A cover is common if more than one in COMMON of all covers equals it, so at most COMMON are.
COMMON = 2000


def recompress(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of each text after all rounds: first word and name."""
    start, name = np.arange(len(words)), words.names
    opens = np.zeros(len(words) + 1, bool)
    opens[words.text_start] = True

    def join(pairs: np.ndarray, salt: int) -> None:
        nonlocal start, name
        gone = np.zeros(len(start), bool)
        gone[1:] = pairs
        joined = name.copy()
        at = np.flatnonzero(pairs)
        joined[at] = mix(name[at] * np.uint64(3) + mix(name[at + 1] + np.uint64(salt)))
        start, name = start[~gone], joined[~gone]

    # Runs: a word that stands exactly twice becomes one symbol; longer runs stay
    # word by word, so that no name depends on text far away.
    same = np.zeros(len(start) + 1, bool)
    same[1:-1] = (name[1:] == name[:-1]) & ~opens[start[1:]] if len(start) else False
    join((same[1:-1] & ~same[:-2] & ~same[2:])[:max(len(start) - 1, 0)], 1)
    for level in range(PAIR_ROUNDS):
        left = (mix(name + np.uint64(101 + level)) & np.uint64(1)) == 0
        join(left[:-1] & ~left[1:] & ~opens[start[1:]], 2 + level)
    return start, name


def least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of ``values[i:i + width]`` stands, the leftmost if tied."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        if len(at) <= step:
            return at[:0]
        at = np.where(values[at[step:]] < values[at[:-step]], at[step:], at[:-step])
        reach += step
    return at


class Windows:
    """All windows of a slice of texts, in groups with the same representative symbol."""

    def __init__(self, words: Words, window: int):
        self.names = Ranges(words.names)
        start, name = recompress(words)
        rank = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
        rank[start] = mix(name) >> np.uint64(1)
        text_end = np.repeat(words.text_start[1:], words.counts)
        at = np.flatnonzero(np.arange(len(words)) + window <= text_end)
        self.at, self.window = at, window
        self.symbol = least_positions(rank, window - 2 * CONTEXT - LONGEST + 1)[at + CONTEXT] if len(at) else at
        new = np.ones(len(at), bool)
        new[1:] = self.symbol[1:] != self.symbol[:-1]
        self.group = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        self.first, self.last = at[first], at[np.append(first[1:], len(at)) - 1] if len(at) else at
        at_symbol = self.symbol[first]
        self.keys = self.names.names(at_symbol - CONTEXT, at_symbol + LONGEST + CONTEXT)
        self.covers = self.names.names(self.first, self.last + window)
        self.owner = words.owner()[self.first] if len(at) else at


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _listed(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The lists of a column as one value per (row, item)."""
    lists = batch.column(column).fill_null([])
    owner = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))
    return _owned(owner, lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64))


def _owned(owner: np.ndarray, names: np.ndarray) -> np.ndarray:
    return mix(names ^ mix(owner.astype(np.uint64) + np.uint64(1)))


def _named(keys: np.ndarray, covers: np.ndarray) -> np.ndarray:
    """One name for a symbol and its cover."""
    return mix(covers ^ mix(keys))


def _name_covers(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            w = Windows(Words(part.column("text")), window)
            if len(w.keys):
                yield pa.RecordBatch.from_arrays(
                    [_signed(w.keys), _signed(w.covers), part.column("doc_id").take(pa.array(w.owner))],
                    ["key", "cover", "doc_id"])
    return run


def _name_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            w = Windows(Words(part.column("text")), window)
            picked = np.isin(_owned(w.owner, w.covers), _listed(part, "asked"))[w.group] if len(w.at) else w.at
            at, group = w.at[picked], w.group[picked]
            if len(at):
                yield pa.RecordBatch.from_arrays(
                    [_signed(w.keys[group]), _signed(w.names.names(at, at + window)),
                     part.column("doc_id").take(pa.array(w.owner[group]))], ["key", "name", "doc_id"])
    return run


def _after_first(w: Windows, ids: pa.Array, names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each cover is one of ``names`` (sorted) and stands in a document after the first that has it."""
    at = np.minimum(np.searchsorted(names, _named(w.keys, w.covers)), len(names) - 1)
    known = ids.is_valid().to_numpy(zero_copy_only=False)[w.owner]
    return known & (names[at] == _named(w.keys, w.covers)) & (ids.fill_null(0).to_numpy()[w.owner] > first[at])


def _cut(window: int, common=None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"))
            gone = np.zeros(len(words), bool)
            if common or part.column("whole").null_count + part.column("single").null_count < 2 * part.num_rows:
                w = Windows(words, window)
                if len(w.at):
                    whole = np.isin(_owned(w.owner, w.covers), _listed(part, "whole"))
                    if common:
                        whole |= _after_first(w, part.column("doc_id"), *common.value)
                    out = whole[w.group]
                    single = _listed(part, "single")
                    if len(single):
                        out |= np.isin(_owned(w.owner[w.group], w.names.names(w.at, w.at + window)), single)
                    change = np.zeros(len(words) + 1, np.int64)
                    change[w.at[out]] += 1
                    np.subtract.at(change, w.at[out] + window, 1)
                    gone = np.cumsum(change[:-1]) > 0
            removed = np.add.reduceat(np.append(gone, False).astype(np.int64), words.text_start[:-1]) * (words.counts > 0)
            kept = []
            for text, a, n, r in zip(part.column("text").cast(pa.large_binary()).to_pylist(),
                                     words.text_start.tolist(), words.counts.tolist(), removed.tolist()):
                pieces = (text or b"").split()
                kept.append(b" ".join(compress(pieces, (~gone[a:a + n]).tolist()) if r else pieces))
            also = [c for c in ("text", "row") if "row" in part.schema.names]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64)),
                 pa.array(kept, pa.binary()).cast(pa.string()), *map(part.column, also)], ["doc_id", "n_words", "n_removed", "kept", *also])
    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, carry: Sequence[str] = ()) -> DataFrame:
    """Each document without the passages that also stand in one with a smaller ``doc_id``.

    A word goes if some window of ``window`` consecutive words around it also
    begins in an earlier document; windows are those of the input, not of what
    is left.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces.

    Null and empty texts have no words and an empty ``kept``.  Rows with a null
    ``doc_id`` are kept whole and cut nothing from others.  Rows that share a
    ``doc_id`` do not cut each other.  The columns named in ``carry`` come back in
    the struct ``row``, beside the whole ``text``; others are ignored.
    """
    if window < 2 * CONTEXT + 2 * LONGEST:
        raise ValueError(f"window must be at least {2 * CONTEXT + 2 * LONGEST} words")
    texts_of = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    texts = docs.select(*texts_of)
    spans = saved(texts.where("doc_id is not null").mapInArrow(_name_covers(window), "key long, cover long, doc_id long"), "covers")
    covers = spans.groupBy("key", "cover").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    keys = (covers.groupBy("key").agg(F.count("*").alias("covers"), F.min("first").alias("lo"), F.max("last").alias("hi"))
            .where("lo < hi").select("key", "covers"))
    shared = saved(covers.join(keys, "key"), "shared-covers")

    repeated = shared.where("first < last")
    is_common = F.col("n") * COMMON > spans.count()
    common = repeated.where(is_common).select("key", "cover", "first").toPandas()
    shipped = None
    if len(common):
        names = _named(*(common[c].to_numpy(np.int64).view(np.uint64) for c in ("key", "cover")))
        order = np.argsort(names)
        shipped = docs.sparkSession.sparkContext.broadcast((names[order], common["first"].to_numpy(np.int64)[order]))
    whole = (spans.join(repeated.where(~is_common).select("key", "cover", "first"), ["key", "cover"])
             .where("doc_id > first").groupBy("doc_id").agg(F.collect_set("cover").alias("whole")))
    asked = shared.where("covers > 1").groupBy(F.col("first").alias("doc_id")).agg(F.collect_set("cover").alias("asked"))
    windows = saved(texts.join(asked, "doc_id").mapInArrow(_name_windows(window), "key long, name long, doc_id long"), "windows")
    earliest = (windows.groupBy("key", "name").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").select("key", "name", "first"))
    single = (windows.join(earliest, ["key", "name"]).where("doc_id > first")
              .groupBy("doc_id").agg(F.collect_set("name").alias("single")))
    flags = whole.join(single, "doc_id", "full_outer")
    result = T.StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long").add("kept", "string")
    if carry:
        texts = docs.select(*texts_of, F.struct(*carry).alias("row"))
        result = result.add("text", "string").add(texts.schema["row"])
    return texts.join(flags, "doc_id", "left").mapInArrow(_cut(window, shipped), result)
