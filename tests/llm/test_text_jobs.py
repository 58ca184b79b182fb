"""Corpus operators over texts, against plain versions on small rows built here."""

import collections
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidscope.llm import jaccard, licences, packing, quality, substrings, tokens, toxicity
from bidscope.llm.jobs import tokenizer_path

WORD = re.compile("[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, a shared passage, runs of one word, odd characters, nulls."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 70)
    texts = [base, base, base.upper(), base.replace(" ", "\n", 3), None, "", " \t\n", "one", "One", "a b c d", "x " * 130, "x " * 61 + "end",
             "naïve\x1ccafé no　space", "漢字 🙂 İstanbul ΑΣ", "a<|endoftext|>b it's 12.5!!", sentence(rng, 49)]
    for _ in range(12):
        words = base.split()
        words[rng.randrange(120)] = "changed"
        texts += [" ".join(words), sentence(rng, 30) + " " + passage + "  " + sentence(rng, 20)]
    rows = [(i * 3, t, "source", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, component string").repartition(4).cache()


@pytest.mark.parametrize("common", [2000, 1])
def test_repeated_passages(docs, monkeypatch, common):
    """Covers of the shared passage are common with 2000 places; with 1 they are marked by the join."""
    monkeypatch.setattr(substrings, "COMMON", common)
    seen, expected = {}, {}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        words = WORD.findall(row.text or "")
        gone, own = [False] * len(words), []
        for at in range(len(words) - 49):
            window = tuple(words[at:at + 50])
            if window in seen:
                gone[at:at + 50] = [True] * 50
            own.append(window)
        seen.update(dict.fromkeys(own))
        expected[row.doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(docs).collect()}
    assert got == expected and sum(n for _, n, _ in got.values()) > 500


def test_near_duplicates(docs):
    sets = {}
    for row in docs.collect():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(row.text or "")]
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block", [512, 3])
def test_groups_that_share_only_a_passage_are_not_compared(spark, monkeypatch, block):
    """Ten families of near copies; all sets hold the same rare passage of 12 names."""
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", block)
    rng, sets = random.Random(8), {}
    for family in range(10):
        size = 70 if family % 2 else 400
        names = rng.sample(range(100, 1 << 40), size)
        for member in range(5):
            own = set(names) - {names[member]} | {rng.randrange(1 << 40)} if member else set(names)
            sets[family * 10 + member] = own | set(range(12))
    rows = [(i, len(s), sorted(s)[:jaccard.PREFIX]) for i, s in sets.items()]
    links = jaccard.components(jaccard.likely_links(spark.createDataFrame(rows, "rep long, n_shingles long, prefix array<long>")))
    assert {r.id: r.component for r in links.collect()} == {i: i // 10 * 10 for i in sets}


def test_tokens_equal_the_library(docs):
    library = Tokenizer.from_file(tokenizer_path())
    got = tokens.decode(tokens.encode(docs, tokenizer_path()), tokenizer_path()).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing(docs):
    library = Tokenizer.from_file(tokenizer_path())
    rows = packing.pack_documents(docs, tokenizer_path(), capacity=256).collect()
    expected = {}
    for doc in docs.collect():
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 256)):
            expected[doc.doc_id, piece] = (at, len(ids[at:at + 256]), zlib.crc32(ids[at:at + 256].tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    # No two pieces over half a sequence share one.
    assert len(places) <= max(-(-sum(r.length for r in rows) // 256), sum(r.length > 128 for r in rows)) + 1


def test_quality_on_held_out_rows(spark):
    rng = random.Random(1)
    good = [sentence(rng, rng.randint(20, 90)).capitalize() + "." for _ in range(150)]
    bad = [(sentence(rng, 1) + " ") * rng.randint(20, 90) for _ in range(75)] + [sentence(rng, 40).upper().replace(" ", "!! ") for _ in range(75)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)] + [(900, None, None), (901, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in quality.score_quality(frame, frame.where("doc_id % 3 <> 0").select("doc_id", "label")).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i], y) for i, _, y in rows if i % 3 == 0 and y is not None]
    assert sum((s >= 0.5) == y for s, y in held) >= 0.95 * len(held)


def test_toxicity_finds_inflected_words():
    """The insults are invented: a stem with changing endings."""
    rng = random.Random(2)
    clean = [sentence(rng, 40) for _ in range(160)]
    toxic = [sentence(rng, 20) + " zworg" + rng.choice(["en", "ist", "a", "ull"]) + " " + sentence(rng, 20) for _ in range(80)]
    machine = toxicity.train(clean[:80] + toxic[:60], np.array([0] * 80 + [1] * 60))
    scores = machine.score(toxicity.pa.array([*clean[80:], *toxic[60:], "a zworgest", "a zwoxrgen b", "", None]))
    assert (scores[:80] < 0.7).mean() > 0.95 and (scores[80:100] >= 0.7).mean() > 0.9
    assert scores[100] >= 0.7 and scores[102] < 0.7 and scores[103] < 0.7


def test_licence_notices(spark):
    texts = ["Intro.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "All rights reserved.", "the general public", None, ""]
    got = {r.doc_id: r.licence for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: "mit", 1: "apache", 2: "unknown", 3: None, 4: None, 5: None}


def test_licences_in_short_lines_and_long_paragraphs(spark):
    """Made-up prose around usual notices."""
    prose = "We went to the market in the morning and found that the price of bread had gone up again, so the children were sent home with a bag of apples. "
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
             "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
             "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
             "subject to the following conditions:")
    texts = ["CC BY-SA 4.0", grant, prose * 3 + "Released under the MIT License.", prose * 3, "Under the Mozilla Public License, version 2.0", "GNU GPL v3",
             prose + "\n" + prose + "CC BY-SA 4.0"]
    got = {r.doc_id: r.licence for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: "creative-commons", 1: "mit", 2: "mit", 3: None, 4: "unknown", 5: "gpl", 6: "creative-commons"}
    weights, offsets = licences.train()
    assert offsets.argmax() == 0 and not any(weights[t].any() for t in weights if not licences.speaks(t))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    assert substrings.remove_repeats(none).count() == 0
    assert jaccard.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, tokenizer_path()).count() == 0
    assert quality.score_quality(none, none).count() == 0
    assert toxicity.score_toxicity(none, none).count() == 0
    assert licences.scan_licences(none).count() == 0


def test_groups_of_equal_prefixes_are_made_once(spark, monkeypatch):
    given, links = [], jaccard.likely_links
    monkeypatch.setattr(jaccard, "likely_links", lambda groups, share: given.append(groups) or links(groups, share))
    jaccard.near_duplicates(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string"))
    assert "Aggregate" not in given[0]._jdf.queryExecution().optimizedPlan().toString()


def test_sifting_keeps_every_wanted_text_and_few_others(spark):
    texts = spark.range(40_000).select((F.col("id") * 7 - 90_000).alias("doc_id"), F.lit("x").alias("text"))
    ids = texts.where("doc_id % 5 = 0").select(F.col("doc_id").alias("id"))
    kept = jaccard._sift(texts, "doc_id", ids)
    assert kept.columns == ["doc_id", "text"]
    assert kept.where("doc_id % 5 = 0").count() == ids.count()
    assert kept.where("doc_id % 5 <> 0").count() < 4_000
    assert jaccard._sift(texts, "doc_id", ids.limit(0)).count() == 0
