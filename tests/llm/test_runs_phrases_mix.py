"""Runs, fixed phrases and source mixes, against plain versions on small rows built here."""

import collections
import random
import re
from fractions import Fraction

import pytest

from bidscope.llm import mixing, phrases, runs

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_runs(words):
    found, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i + q
            while end < n and words[end] == words[end - q]:
                end += 1
            smaller = any(all(words[k] == words[k + p] for k in range(i, end - p)) for p in range(1, q))
            if end - i >= max(6, 4 * q) and not smaller:
                found.add((i, end - i, q))
            i = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def repetitive(spark):
    """Made-up texts of few different words, with repeats of all periods, nested ones and odd ones."""
    rng = random.Random(11)
    texts = [None, "", " \n", "a", "x " * 5, "x " * 6, "x " * 3000, "ab cd\n" * 4, "ab cd " * 3 + "ab", "word\x1c" * 9, "é è " * 40]
    for _ in range(150):
        text = []
        while len(text) < rng.randrange(200):
            piece = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
            text += piece * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(" ".join(text))
    texts.append((" ".join(rng.choice("ab") for _ in range(40)) + " ") * 6)
    rows = [(i, t, "x", "clash") for i, t in enumerate(texts)] + [(7, "x " * 7, "x", ""), (7, "x " * 7, "x", ""), (None, "y " * 8, "x", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, kept string").repartition(3).cache()


def test_runs(repetitive):
    expected = collections.Counter()
    for row in repetitive.collect():
        words = WORD.findall(row.text or "")
        found, gone = [(0, 3000, 1)] if len(words) == 3000 else plain_runs(words), set()
        for start, length, period in found:
            gone |= set(range(start + period, start + length))
        expected[row.doc_id, len(words), tuple(found), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    got = collections.Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.kept) for r in runs.collapse_runs(repetitive).collect())
    assert got == expected and sum(len(k[2]) for k in expected) > 200


def test_runs_of_a_very_long_text(spark):
    """Longer than one slice, the run in its last words."""
    text = " ".join(f"w{i}" for i in range(400_000)) + " one two three" * 5
    row = runs.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(400_000, 15, 3)] and row.kept.endswith("w399999 one two three")


def plain_phrases(rows, at_least, inside, top):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {k: a for k, a in counts.items() if len(k) > 2 and a >= at_least}
    best = collections.defaultdict(list)
    for (lang, *words), a in found.items():
        if any(k[0] == lang and len(k) == 4 and len(words) == 2 and tuple(words) in (k[1:3], k[2:4]) and 100 * b >= inside * a
               for k, b in found.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        best[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s)
            for lang, rows in best.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])}


def test_phrases(spark):
    """Made-up sentences; some phrases become frequent late, in the last texts only."""
    rng = random.Random(3)
    rows = [(None, None), ("en", ""), ("en", "...")]
    for i in range(600):
        words = rng.choices("a B c of the New York city é".split(), [1, 1, 2, 5, 5, 1, 1, 2, 1], k=rng.randrange(30))
        text = "".join(w + rng.choice(["  ", " ", " ", " ", "\t", ", ", ".", "\n"]) for w in words)
        rows.append((rng.choice(["en", "de", None, "und"]), text + ("late phrase here" if i > 560 else "")))
    docs = spark.createDataFrame([(t, l, "x", 1) for l, t in rows], "text string, lang string, word string, n int").coalesce(2)
    got = {tuple(r) for r in phrases.collocations(docs, top=25).collect()}
    assert got == plain_phrases(rows, 10, 50, 25) and len(got) == 75
    assert phrases.collocations(docs.limit(0)).collect() == []


def plain_targets(sizes, weights, ceiling):
    """Share again and again what the full sources cannot give."""
    target = {s: Fraction(0) for s in sizes}
    left, full = Fraction(sum(sizes.values())), set()
    while left:
        share = left / sum(weights[s] for s in sizes if s not in full)
        left = Fraction(0)
        for s in set(sizes) - full:
            target[s] += share * weights[s]
            if target[s] >= ceiling * sizes[s]:
                left += target[s] - ceiling * sizes[s]
                target[s] = Fraction(ceiling * sizes[s])
                full.add(s)
    return target


def test_mix(spark):
    """Made-up sources: a huge one, small ones, one without words and one that is null."""
    rng = random.Random(8)
    sizes = {"a": 4000, "b": 3, "c": 60, "d": 300, "e": 5, None: 40}
    rows = [(s, "w " * rng.randrange(60)) for s, n in sizes.items() for _ in range(n)] + [("none", ""), ("none", None)]
    rows = [(i, s, t, 1) for i, (s, t) in enumerate(rows)] + [(1, "a", "same row", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(5)
    weight = {"a": 1, "b": 2, "c": 3, "d": 1, "e": 2, "none": 3, None: 1}
    weights = spark.createDataFrame(list(weight.items()), "source string, weight int")
    got = mixing.mix_sources(docs, weights).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len((t or "").split())) for i, _, t, _ in rows)
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert all(r.source_size == size[r.source] for r in got)
    expected = plain_targets(size, weight, 3)
    for s in weight:
        assert target[s] == pytest.approx(float(expected[s])) and abs(taken[s] - target[s]) <= 2
    again = mixing.mix_sources(docs.repartition(3), weights).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert mixing.mix_sources(docs.limit(0), weights).collect() == []
