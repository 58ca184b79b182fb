"""Find the fixed phrases of each language: words that stand together far more often than apart.

Phrases of all lengths are counted in the same scans over parts of the texts,
in a circle.  Single words are counted from the start.  A longer phrase joins in
as soon as both phrases it is made of, all but its last and all but its first
word, have been seen often enough; it leaves after exactly one full circle, and
its count is then complete.  Most of the long phrases that a text holds are never
counted, because they are made of rare ones.

When a phrase joins in follows from a table of fixed size: it says, for each
slot of a hash, in which scan a phrase of that slot became frequent.  Phrases
that share a slot with a frequent one are counted for a full circle as well, so
counts are exact at any size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.scratch import saved
from bidscope.llm.words import Words, mix, slices
from bidscope.operators.ranking import rank_within

LONGEST = 3
AT_LEAST = 10
# Percent of a phrase's places that lie inside a longer one, from which only the longer one counts.
INSIDE = 50
TOP = 2000
# Parts of the texts in a circle, and slots of the table.
PARTS = 2
SLOTS = 1 << 22

# A phrase is up to three words, each a 64-bit name, 0 where there is none.  The
# empty phrase stands before every word, so its count is the number of words.
_PHRASE = ["lang", "w1", "w2", "w3"]
_COUNTS = "lang string, w1 long, w2 long, w3 long, word string, since int, n long"
_BREAKS = np.arange(256, dtype=np.uint8)
_BREAKS[list(b".,;:!?")] = 0x0A
_BREAKS[65:91] += 32


def _pieces(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lower-cased words, and whether each stands in one piece of text with the word after it."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    words = Words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_BREAKS[data])]))
    ends = np.concatenate([[0], np.cumsum((words.data >= 0x0A) & (words.data <= 0x0D))])
    joined = np.zeros(len(words), bool)
    joined[:-1] = (ends[words.start[1:]] == ends[words.end[:-1]]) & (words.owner()[1:] == words.owner()[:-1])
    return words, joined


def _slot(first, second):
    """The slot of a pair of words, or of one word if ``second`` is 0, for numbers and columns alike."""
    if isinstance(first, Column):
        return first.bitwiseXOR(F.shiftright(second, 7)).bitwiseAND(F.lit(SLOTS - 1))
    return (first ^ (second >> 7)) & (SLOTS - 1)


def _scan(shared, now: int):
    """Count the phrases that take part in scan ``now``: those that joined in less than a circle ago."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, joined = _pieces(part.column("text"))
            langs = part.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.owner()]
            name = words.names.view(np.int64)
            for size in range(LONGEST + 1):
                at = np.arange(len(words))
                since = np.zeros(len(words), np.int32)
                if size > 1:
                    for k in range(size - 1):
                        at = at[joined[at + k]]
                    joins = shared.value[size - 2]
                    halves = [joins[_slot(name[at + k], name[at + k + 1] if size == 3 else np.int64(0))] for k in (0, 1)]
                    both = np.minimum(*halves) > 0
                    at, since = at[both], np.maximum(*halves)[both].astype(np.int32)
                active = since + PARTS > now
                at, since = at[active], since[active]
                if not len(at):
                    continue
                key = mix(lang[at].astype(np.uint64))
                for k in range(size):
                    key = mix(key * np.uint64(3) + words.names[at + k])
                order = np.argsort(key)
                first = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]]))
                count = np.diff(np.append(first, len(order)))
                one, since = at[order[first]], since[order[first]]
                names = [name[one + k] if k < size else np.zeros(len(one), np.int64) for k in range(LONGEST)]
                spelled = pa.nulls(len(one), pa.string())
                if size == 1:
                    spelled = pa.array([words.data[a:z].tobytes() for a, z in zip(words.start[one].tolist(), words.end[one].tolist())],
                                       pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang[one])), *map(pa.array, names), spelled, pa.array(since), pa.array(count)],
                    [*_PHRASE, "word", "since", "n"])
    return run


def _frequent(counts: DataFrame, size: int, at_least: int) -> np.ndarray:
    """The slots of the frequent phrases of ``size`` words, put together as bits by the executors."""
    slot = _slot(F.col("w1"), F.col("w2")) + 1
    chosen = (F.col("w1") != 0) & ((F.col("w2") == 0) if size == 1 else (F.col("w2") != 0) & (F.col("w3") == 0))
    bits = np.zeros((-(-SLOTS // 32768), 4096), np.uint8)
    for row in (counts.where(chosen & (F.col("n") >= at_least)).select(slot.alias("slot"))
                .groupBy(F.bitmap_bucket_number("slot").alias("block"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()):
        bits[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return np.unpackbits(bits.ravel(), bitorder="little")[:SLOTS].astype(bool)


def count_phrases(docs: DataFrame, at_least: int = AT_LEAST) -> DataFrame:
    """How often each phrase of one to three words stands in ``docs``, if at least ``at_least`` times.

    Returns ``lang``, the names ``w1``, ``w2`` and ``w3`` of its words, ``word`` (the
    spelling, for single words) and ``n``; the phrase without words counts all words.
    """
    spark = docs.sparkSession
    texts = saved(docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"),
                              F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int").alias("part")), "parts", by=["part"])
    joins = np.zeros((LONGEST - 1, SLOTS), np.uint8)
    counts, now, newest = None, 0, 0
    while now < newest + PARTS:
        shared = spark.sparkContext.broadcast(joins)
        found = texts.where(F.col("part") == now % PARTS).select("lang", "text").mapInArrow(_scan(shared, now), _COUNTS)
        found = found if counts is None else found.unionByName(counts)
        found = found.groupBy(*_PHRASE, "word", "since").agg(F.sum("n").alias("n"))
        # A phrase that has come full circle and is still rare is done with.
        now += 1
        counts = saved(found.where((F.col("since") + PARTS > now) | (F.col("n") >= at_least) | (F.col("w1") == 0)), "phrases")
        joins = joins.copy()
        for size in range(1, LONGEST):
            fresh = _frequent(counts, size, at_least) & (joins[size - 1] == 0)
            if fresh.any():
                joins[size - 1][fresh] = newest = now
    return counts.drop("since")


def collocations(docs: DataFrame, at_least: int = AT_LEAST, inside: int = INSIDE, top: int = TOP) -> DataFrame:
    """The phrases of two or three words that stand together most tightly, per language.

    Texts are lower-cased (A to Z), cut at ``.,;:!?`` and line ends, and split at
    spaces and tabs; phrases do not cross a cut.  A phrase that stands ``a`` times and
    is made of parts that stand ``l`` and ``r`` times scores ``1000000 * a * a / (l * r)``,
    rounded down, at the cut where that is lowest (the first of equal ones).  A phrase
    goes if at least ``inside`` percent of its places lie within one longer phrase.

    Returns each language's best ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``, by score, then ``a``, both
    falling, then spelling.  A null language is ``und``; null and empty texts have no
    words; an empty table gives an empty one.  Repeated rows count each time; other
    columns are ignored.
    """
    counts = count_phrases(docs, at_least)
    frequent = counts.where((F.col("n") >= at_least) & (F.col("w1") != 0))
    longer = frequent.where("w2 <> 0").withColumnRenamed("n", "a").drop("word")
    triples = longer.where("w3 <> 0")
    around = (triples.select("lang", "w1", "w2", "a").union(triples.select("lang", "w2", "w3", "a"))
              .groupBy("lang", "w1", "w2").agg(F.max("a").alias("around")).withColumn("w3", F.lit(0).cast("long")))
    kept = longer.join(around, _PHRASE, "left").where(F.coalesce(100 * F.col("around") < inside * F.col("a"), F.lit(True)))

    none = F.lit(0).cast("long")
    cuts = F.when(F.col("w3") == 0, F.array(F.struct(F.lit(1).alias("cut"), F.col("w1").alias("l1"), none.alias("l2"), F.col("w2").alias("r1"), none.alias("r2")))).otherwise(
        F.array(F.struct(F.lit(1).alias("cut"), F.col("w1").alias("l1"), none.alias("l2"), F.col("w2").alias("r1"), F.col("w3").alias("r2")),
                F.struct(F.lit(2).alias("cut"), F.col("w1").alias("l1"), F.col("w2").alias("l2"), F.col("w3").alias("r1"), none.alias("r2"))))
    parts = frequent.where("w3 = 0")
    left = parts.select("lang", F.col("w1").alias("l1"), F.col("w2").alias("l2"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("w1").alias("r1"), F.col("w2").alias("r2"), F.col("n").alias("r"))
    score = F.expr("(cast(a as decimal(18, 0)) * cast(a as decimal(18, 0)) * 1000000bd) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (kept.select(*_PHRASE, "a", F.inline(cuts)).join(left, ["lang", "l1", "l2"]).join(right, ["lang", "r1", "r2"])
              .groupBy(*_PHRASE, "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")))

    for k in range(1, LONGEST + 1):
        spelling = frequent.where("w2 = 0").select("lang", F.col("w1").alias(f"w{k}"), F.col("word").alias(f"s{k}"))
        scored = scored.join(spelling, ["lang", f"w{k}"], "left")
    total = counts.where("w1 = 0").select("lang", F.col("n").alias("words"))
    spelled = scored.select("lang", F.concat_ws(" ", "s1", "s2", "s3").alias("phrase"), "a", "lowest.l", "lowest.r", "lowest.score")
    return (rank_within(spelled, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")]).where(F.col("rank") <= top)
            .join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))
