"""Pack token sequences of many documents into as few training sequences as possible.

A grouping genetic algorithm: a solution is a set of bins, and crossover works
on bins, not on documents.  A child takes the well-filled bins of one parent,
drops the bins of the other that share a document with them, and places the
displaced documents by best fit.  Documents are dealt to islands of bounded
size, each evolving in a task of its own.  Between the two eras, islands send
the bins they filled to the brim to a neighbour as patterns of lengths; and the
documents of bins that stayed loose migrate to fresh islands, so that the loose
ends of all islands meet.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from random import Random

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.scratch import saved
from bidscope.llm.tokens import Vocabulary, read_definition
from bidscope.llm.words import slices

CAPACITY = 4096
ISLAND = 4000
POPULATION = 4
GENERATIONS = 6
# Bins an island sends on, and the free places from which a bin counts as loose.
ELITE = 200
LOOSE = 4

Bins = list[list[int]]


def best_fit(bins: Bins, items: list[int], length: list[int], capacity: int) -> Bins:
    """Add ``items``, in the order given, each to the fullest bin that has room for it."""
    room = sorted((capacity - sum(length[i] for i in b), k) for k, b in enumerate(bins))
    for item in items:
        at = bisect_left(room, (length[item], -1))
        if at == len(room):
            left, k = capacity, len(bins)
            bins.append([])
        else:
            left, k = room.pop(at)
        bins[k].append(item)
        if left > length[item]:
            insort(room, (left - length[item], k))
    return bins


def crossover(give: Bins, take: Bins, length: list[int], capacity: int, random: Random) -> Bins:
    """``take`` with a share of the well-filled bins of ``give`` injected whole."""
    full = [b for b in give if capacity - sum(length[i] for i in b) < LOOSE]
    chosen = random.sample(full, (len(full) + 1) // 2)
    placed = {i for b in chosen for i in b}
    kept, displaced = [list(b) for b in chosen], []
    for b in take:
        free = [i for i in b if i not in placed]
        if len(free) == len(b) and capacity - sum(length[i] for i in b) < 40 * LOOSE:
            kept.append(list(b))
        else:
            displaced += free
    displaced.sort(key=lambda i: (-length[i], random.random()))
    return best_fit(kept, displaced, length, capacity)


def fitness(bins: Bins, length: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first; then fuller bins beside emptier ones."""
    return -len(bins), sum((sum(length[i] for i in b) / capacity) ** 2 for b in bins)


def from_patterns(patterns: list[tuple[int, ...]], length: list[int], capacity: int) -> Bins:
    """A solution that starts with the bins of ``patterns`` for which documents are there."""
    by_length = defaultdict(list)
    for i, n in enumerate(length):
        by_length[n].append(i)
    bins = []
    for pattern in patterns:
        taken = []
        for n in pattern:
            if not by_length[n]:
                break
            taken.append(by_length[n].pop())
        if len(taken) == len(pattern):
            bins.append(taken)
        else:
            for i in taken:
                by_length[length[i]].append(i)
    rest = sorted((i for items in by_length.values() for i in items), key=lambda i: -length[i])
    return best_fit(bins, rest, length, capacity)


def evolve(length: list[int], patterns: list[tuple[int, ...]], capacity: int, seed: int) -> Bins:
    """Pack documents of the given lengths; the same input gives the same bins.

    The first solutions take the documents in any order, so their bins are
    filled unevenly and differ; crossover then puts the well-filled ones together.
    """
    random = Random(seed)
    population = [from_patterns(patterns, length, capacity)] if patterns else []
    while len(population) < POPULATION:
        population.append(best_fit([], random.sample(range(len(length)), len(length)), length, capacity))
    bound = -(-sum(length) // capacity)
    rank = lambda bins: fitness(bins, length, capacity)
    population.sort(key=rank, reverse=True)
    for _ in range(GENERATIONS):
        if len(population[0]) <= bound:
            break
        children = [crossover(*random.sample(population, 2), length, capacity, random) for _ in range(POPULATION // 2)]
        population = sorted(population + children, key=rank, reverse=True)[:POPULATION]
    return population[0]


def _era(capacity: int):
    """Evolve one island: rows of documents, and rows of patterns sent by another island."""
    def run(island: pd.DataFrame) -> pd.DataFrame:
        sent = island[island.pattern.notna()]
        own = island[island.pattern.isna()].sort_values(["doc_id", "piece", "length"], kind="stable").reset_index(drop=True)
        length = own.length.tolist()
        bins = evolve(length, [tuple(p) for p in sorted(map(tuple, sent.pattern))], capacity, len(length)) if length else []
        order = [i for b in bins for i in b]
        out = own.iloc[order][["row", "doc_id", "piece", "length", "island"]]
        number, offset, room = [], [], []
        for k, b in enumerate(bins):
            at = 0
            for i in b:
                number.append(k)
                offset.append(at)
                at += length[i]
            room += [capacity - at] * len(b)
        return out.assign(bin=number, offset=offset, room=room)
    return run


_PACKED = "row long, doc_id long, piece int, length long, island long, bin long, offset long, room long"


def _deal(pieces: DataFrame, salt: int) -> DataFrame:
    """Number the island of each piece; islands hold about ``ISLAND`` pieces."""
    count = pieces.agg(F.count("*").alias("n"))
    islands = F.greatest(F.ceil(F.col("n") / ISLAND), F.lit(1))
    return pieces.crossJoin(F.broadcast(count.select(islands.alias("islands")))).withColumn(
        "island", F.pmod(F.xxhash64("row", F.lit(salt)), "islands"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces (``row``, ``doc_id``, ``piece``, ``length``) into sequences of at most ``capacity``.

    ``row`` tells pieces apart and is a long.  Returns ``row``, ``sequence_id``
    and ``offset``; the pieces of a sequence lie end to end from 0.  Lengths are
    between 1 and ``capacity``.
    """
    columns = ["row", "doc_id", "piece", "length", "island"]
    none = F.lit(None).cast("array<long>").alias("pattern")
    dealt = _deal(pieces.select(columns[:-1]), 0)
    first = saved(dealt.select(*columns, none).groupBy("island").applyInPandas(_era(capacity), _PACKED), "islands")

    # Well-filled bins stay; their patterns go to the next island's loose documents.
    loose = saved(_deal(first.where(F.col("room") >= LOOSE).select(columns[:-1]), 1), "loose")
    full = first.where((F.col("room") < LOOSE) & (F.col("bin") < ELITE)).groupBy("island", "bin").agg(
        F.sort_array(F.collect_list("length"), asc=False).alias("pattern"))
    elite = full.join(loose.select("island").distinct(), "island", "left_semi").select(
        F.lit(None).cast("long").alias("row"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("int").alias("piece"),
        F.lit(None).cast("long").alias("length"), "island", "pattern")
    second = loose.select(*columns, none).unionByName(elite).groupBy("island").applyInPandas(_era(capacity), _PACKED)

    def numbered(packed: DataFrame, era: int) -> DataFrame:
        return packed.select("row", ((F.col("island") * ISLAND * 4 + F.col("bin")) * 2 + era).alias("sequence_id"), "offset")

    return numbered(first.where(F.col("room") < LOOSE), 0).union(numbered(second, 1))


class LibraryWords:
    """The tokens of single words, from the model of an opened tokenizer."""

    def __init__(self, model, ids: dict[str, int]):
        self.model, self.ids = model, ids

    def encode(self, words: set[str]) -> dict[str, list[str]]:
        return {w: [t.value for t in self.model.tokenize(w)] for w in words}


class LibraryVocabulary(Vocabulary):
    """A vocabulary that leaves new words to the tokenizers library; packing needs the ids only once."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.trie = LibraryWords(self.library.model, self.trie.ids)


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of each document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    A document is the ids of its whole text and ``end_id``.  Only longer ones
    are cut, into pieces of ``capacity`` ids; the last may be shorter.  Null and
    empty texts give one piece with ``end_id`` alone.
    """
    shipped = docs.sparkSession.sparkContext.broadcast({"definition": read_definition(tokenizer_path)})
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = LibraryVocabulary.of(shipped.value)
        for part in slices(batches):
            rows = [(d, k, at // 4, min(len(ids) - at, 4 * capacity) // 4, ids[at:at + 4 * capacity])
                    for d, text in zip(part.column("doc_id").to_pylist(), vocabulary.ids(part.column("text").to_pylist()))
                    for ids in [text + end] for k, at in enumerate(range(0, len(ids), 4 * capacity))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()])],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` and pack them: one row per piece with its place in a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the
    little-endian 32-bit ids), ``sequence_id`` and ``offset``.  Repeated rows and
    rows with a null ``doc_id`` are packed like any other.  An empty table gives
    an empty one.
    """
    pieces = cut_documents(docs, tokenizer_path, end_id, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    pieces = saved(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces, capacity), "row").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
