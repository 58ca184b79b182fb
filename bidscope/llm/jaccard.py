"""Near-duplicate groups: documents whose word shingles overlap by a Jaccard share.

1. Each document is reduced to its set size and a short *prefix*: its smallest
   shingle names.  Documents with the same size and prefix form one group, so a
   text that stands a million times is one group from here on.
2. Groups are joined by prefix.  In each prefix the rare shingles come first,
   and only as many as two similar prefixes cannot all miss are joined; lines
   that many documents share stay out unless little else is there.
3. Pairs of groups that meet are filtered by their sizes and by how much of
   their prefixes agrees, which keeps apart texts that only share a passage.
4. The groups left are expanded to their members with different sets, and those
   are verified on their whole texts.  Both steps work in blocks of bounded size.

A link of Jaccard 0.8 is missed with a probability below 1e-12 (the chance that
two such sets share fewer than ``AGREE`` of their ``PREFIX`` smallest names).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.components import components
from bidscope.llm.scratch import saved
from bidscope.llm.words import Ranges, Words, mix, slices

SHINGLE = 5
PREFIX = 96
AGREE = 44
# A block holds at most about this many documents and characters.
BLOCK_DOCS = 512
BLOCK_CHARS = 8_000_000
# Bits in a bitmap of Spark, and the most bitmaps that are sent to the tasks (16 MB).
BITMAP = 32768
BITMAPS = 4096


def shingle_sets(words: Words, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle names of each text; shorter texts are one shingle."""
    ranges = Ranges(words.names)
    at = np.arange(len(words))
    text_end = np.repeat(words.text_start[1:], words.counts)
    names = ranges.names(at, np.minimum(at + size, text_end))
    for a, n in zip(words.text_start.tolist(), words.counts.tolist()):
        yield np.unique(names[a:a + max(n - size + 1, 1)]) if n else names[:0]


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        size, whole, heads, lengths = [], [], [], []
        for s in shingle_sets(Words(part.column("text"), lower=True)):
            size.append(len(s))
            whole.append(int(mix(s).sum(dtype=np.uint64)))
            heads.append(s[:PREFIX])
            lengths.append(min(len(s), PREFIX))
        ends = np.concatenate([[0], np.cumsum(lengths)])
        flat = np.concatenate(heads)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(size, pa.int64()), pa.array(np.array(whole, np.uint64).view(np.int64)),
             pa.array(Ranges(flat).names(ends[:-1], ends[1:]).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat.view(np.int64)))],
            ["doc_id", "n_shingles", "whole", "head", "prefix"])


def common_names(sets: list[np.ndarray]) -> np.ndarray:
    """How many names each two of the sets have in common, as a square matrix."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    names, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), size)
    often = np.bincount(column, minlength=len(names)) > 1
    number = np.cumsum(often) - 1
    row, column = row[often[column]], number[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(1, min((1 << 22) // n, int(often.sum())))
    for at in range(0, int(often.sum()), width):
        a, z = np.searchsorted(column, [at, at + width])
        part = np.zeros((n, width), np.float32)
        part[row[a:z], column[a:z] - at] = 1
        common += part @ part.T
    return common.astype(np.int64)


def similar(size: np.ndarray, common: np.ndarray, share: float) -> np.ndarray:
    """Which two sets of these sizes have at least ``share`` of their union in common."""
    return 100 * common >= round(share * 100) * (size[:, None] + size[None, :] - common)


def first_reachable(links: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each by a square matrix of links."""
    np.fill_diagonal(links, True)
    label = np.arange(len(links))
    while True:
        least = np.where(links, label[None, :], len(links)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _linked(ids: np.ndarray, links: np.ndarray) -> pa.Table:
    """One link ``(a, b)`` for each id that reaches another, which join the same ids as all links do."""
    label = first_reachable(links)
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pa.table({"a": pa.array(ids[moved]), "b": pa.array(ids[label[moved]])})


def _filter(share: float):
    """Links groups that may hold similar sets, by their sizes and prefixes."""
    def run(group: pa.Table) -> pa.Table:
        size = np.asarray(group.column("n_shingles"))
        prefixes = group.column("prefix").combine_chunks()
        common = common_names(np.split(np.asarray(prefixes.flatten()), np.cumsum(prefixes.value_lengths())[:-1]))
        # Where both prefixes are whole sets the test is exact.
        whole = np.maximum(size[:, None], size[None, :]) <= PREFIX
        links = np.where(whole, similar(size, common, share), common >= AGREE)
        links &= similar(size, np.minimum(size[:, None], size[None, :]), share)
        return _linked(np.asarray(group.column("doc_id")), links)
    return run


def _verify(share: float):
    """Links documents whose sets are similar, by their whole texts."""
    def run(group: pa.Table) -> pa.Table:
        sets = [s for part in slices(iter(group.combine_chunks().to_batches()))
                for s in shingle_sets(Words(part.column("text"), lower=True))]
        links = similar(np.array([len(s) for s in sets]), common_names(sets), share)
        return _linked(np.asarray(group.column("doc_id")), links)
    return run


def _in_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """Cuts each component into ``blocks`` and copies its rows to pairs ``i``, ``j`` of them, so that any two rows meet."""
    size = rows.groupBy("component").agg(blocks.cast("long").alias("blocks"))
    return (rows.join(size, "component").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select(*rows.columns, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def _meeting_groups(groups: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between groups whose rare prefix shingles meet."""
    rows = groups.select("rep", "n_shingles", F.explode("prefix").alias("name"))
    often = rows.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles of one group come first in the order but meet nothing: they only use up places.
    # Sets that fit the prefix whole, as all their partners do, need the exact overlap.
    places = F.when(F.col("n_shingles") * 5 < PREFIX * 4, F.col("n_shingles") - F.ceil(F.col("n_shingles") * 0.8 - 1e-9) + 1) \
        .otherwise(F.least("n_shingles", F.lit(PREFIX)) - AGREE + 1)
    met = (rows.join(often, "name").groupBy("rep", "n_shingles")
           .agg(F.sort_array(F.collect_list(F.struct("n", "name"))).alias("shared"))
           .withColumn("left", places - F.least("n_shingles", F.lit(PREFIX)) + F.size("shared"))
           .where("left > 0").select("rep", F.explode(F.expr("slice(shared, 1, cast(left as int))")).alias("s"))
           .select("rep", F.col("s.name").alias("name")))
    met = saved(met, "meeting-prefixes")
    hubs = met.groupBy("name").agg(F.min("rep").alias("b"), F.max("rep").alias("last")).where("b < last").drop("last")
    return met.join(hubs, "name").where("rep <> b").select(F.col("rep").alias("a"), "b").distinct()


def _sift(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among ``ids``, to be left out before a join moves them.

    Tasks get 16 bits for each id instead of the ids, so about one other row
    in 16 stays.  The bits have a greatest size; past it more rows stay.
    """
    maps = min(ids.count() * 16 // BITMAP + 1, BITMAPS)

    def place(name: str) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(name), F.lit(maps * BITMAP))
        return F.floor(bit / BITMAP).alias("map"), bit % BITMAP

    number, bit = place("id")
    bits = ids.select(number, bit.alias("bit")).groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits"))
    number, bit = place(key)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.select("*", number).join(F.broadcast(bits), "map")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))


def likely_links(groups: DataFrame, share: float = 0.8) -> DataFrame:
    """Links ``(a, b)`` that join all groups which may hold similar sets: those that meet and pass the filter."""
    meeting = components(_meeting_groups(groups))
    rows = _sift(groups, "rep", meeting).join(meeting, F.col("rep") == F.col("id")).select(F.col("rep").alias("doc_id"), "n_shingles", "prefix", "component")
    return (_in_blocks(rows, F.ceil(F.count("*") / BLOCK_DOCS)).groupBy("component", "i", "j")
            .applyInArrow(_filter(share), "a long, b long"))


def near_duplicates(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """Group documents by links of at least ``share`` (0.8 or more) of their shingles.

    A document's set holds its distinct runs of five words, lower-cased (A-Z);
    a shorter text is one shingle.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links.

    Null texts and texts without words have no shingles and are linked with
    nothing.  Repeated rows are linked with each other.  Rows with a null
    ``doc_id`` come back with a null ``component_id``.  Other columns are ignored.
    """
    if not 0.8 <= share <= 1:
        raise ValueError("share must be between 0.8 and 1")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    info = saved(texts.mapInArrow(_summarize, "doc_id long, n_shingles long, whole long, head long, prefix array<long>"), "prefixes")
    real = info.where("n_shingles > 0 and doc_id is not null")
    # Written out, because counting, joining and filtering prefixes each read the groups.
    groups = saved(real.groupBy("n_shingles", "head").agg(F.min("doc_id").alias("rep"), F.first("prefix").alias("prefix")), "groups")
    members = saved(real.groupBy("n_shingles", "head", "whole").agg(F.min("doc_id").alias("member")), "members")
    reps = members.groupBy("n_shingles", "head").agg(F.min("member").alias("b"), F.max("member").alias("last")).where("b < last")
    within = members.join(reps, ["n_shingles", "head"]).where("member <> b").select(F.col("member").alias("a"), "b")
    likely = components(likely_links(groups, share).union(within))

    known = _sift(texts, "doc_id", likely).join(likely, F.col("doc_id") == F.col("id")).select("doc_id", "text", "component")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum(F.length("text")) / BLOCK_CHARS))
    links = _in_blocks(known, blocks).groupBy("component", "i", "j").applyInArrow(_verify(share), "a long, b long")
    linked = components(links).toDF("member", "component_id")

    classes = members.join(linked, "member", "left").select(
        "n_shingles", "head", "whole", F.coalesce("component_id", "member").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (info.drop("prefix").join(classes, ["n_shingles", "head", "whole"], "left")
            .select("doc_id", "n_shingles", own.alias("component_id")))
