"""Find licence notices in documents with a trained classifier.

A multinomial logistic regression over single words and pairs of words tells
licence families apart, beside the classes ``unknown`` (a notice of no family
known here) and ``none``.  It is trained on the templates below, cut and mixed
in many ways, and on ordinary sentences.  Paragraphs are judged in overlapping
stretches, so a notice counts the same alone and within a long paragraph.  A
family counts only if its probability is high enough and the stretch and one of
the family's templates share enough pairs of words, as a part of the shorter of
the two; a notice that fails either test is ``unknown``.

Only words of the templates have weights, so the model is a few small arrays.
Scoring is DataFrame expressions within a row: words are looked up by checksum
and their weights summed.  Each paragraph that has any word with a weight is
scored; in others the sum is that of an empty text, which is no notice.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices of each licence family, short and whole.
TEMPLATES = {
    "apache": [
        "licensed under the apache license version 2 0", "apache license 2 0", "spdx license identifier apache 2 0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
        "you may obtain a copy of the license at http www apache org licenses license 2 0 "
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
        "without warranties or conditions of any kind either express or implied "
        "see the license for the specific language governing permissions and limitations under the license"],
    "mit": [
        "released under the mit license", "licensed under the mit license", "spdx license identifier mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
        "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions "
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software "
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability "
        "fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages "
        "or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software "
        "or the use or other dealings in the software"],
    "gpl": [
        "this work is licensed under the gnu general public license version 3", "spdx license identifier gpl 3 0 or later", "gnu gpl v3", "gpl 3 0",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
        "as published by the free software foundation either version 3 of the license or at your option any later version "
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability "
        "or fitness for a particular purpose see the gnu general public license for more details "
        "you should have received a copy of the gnu general public license along with this program if not see https www gnu org licenses"],
    "bsd": [
        "licensed under the bsd 3 clause license", "spdx license identifier bsd 3 clause",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
        "in the documentation and or other materials provided with the distribution "
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission "
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to "
        "the implied warranties of merchantability and fitness for a particular purpose are disclaimed "
        "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special exemplary or consequential damages"],
    "creative-commons": [
        "licensed under cc by nc 4 0", "licensed under cc by sa 4 0", "cc by sa 4 0", "cc by 4 0", "cc by nc nd 4 0", "released under cc0 1 0 universal",
        "this work is licensed under a creative commons attribution 4 0 international license",
        "creative commons attribution noncommercial sharealike 4 0 international license"],
}
#: Notices of no family, and ordinary sentences with words that notices use.
UNKNOWN = ["all rights reserved no part may be copied without permission", "licensed under the terms of the enclosed agreement", "all rights reserved",
           "distributed under a proprietary license", "released under a custom license", "copyright all rights reserved",
           "this software is licensed under a commercial license", "mozilla public license version 2 0", "under the mozilla public license 2 0",
           "eclipse public license 2 0", "boost software license version 1 0"]
ORDINARY = ["the work of the public and the general version of this", "you may use a copy at this free charge to any person", "the source and the forms are permitted or not",
            "he was released from work in version 3 of the plan", "under the bridge is a file with terms", "to obtain 4 0 points by the general", "she is licensed to drive",
            "with or without it they may be free", "the foundation of this program is international", ""]
#: Words of any text.  Alone and among themselves they have no weight, for they say nothing about licences.
COMMON = ("a an and any are as at be been but by can do even for from had has have he her his if in into is it its may more no nor not of on one or other our out "
          "see she should so such than that the their them they this to was we were which will with without would you your 0 1 2 3 4 5 6 7 8 9").split()
CLASSES = ["none", "unknown", *TEMPLATES]
SURE = 0.5
ALIKE = 0.5
# Words in a stretch; the next one begins after half of them.
STRETCH = 32


def terms(text: str) -> set[str]:
    words = text.split()
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def speaks(term: str) -> bool:
    """Whether a term has a word that is not common; all others have no weight."""
    return not set(COMMON).issuperset(term.split())


def stretches(text: str) -> list[str]:
    words, step = text.split(), STRETCH // 2
    return [" ".join(words[at:at + STRETCH]) for at in range(0, max(len(words) - step, 1), step)]


def train(rounds: int = 400, seed: int = 0) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The weights of each term by class, and the offsets."""
    random = np.random.default_rng(seed)
    examples = []
    for number, name in enumerate(CLASSES):
        for text in {"none": ORDINARY, "unknown": UNKNOWN}.get(name) or TEMPLATES[name]:
            for part in stretches(text):
                words = part.split()
                examples.append((number, terms(part)))
                for _ in range(12):
                    cut = [w for w in words if random.random() > 0.12]
                    around = [str(w) for w in random.choice([*COMMON, *(f"word{i}" for i in range(len(COMMON)))], random.integers(0, max(STRETCH - len(cut), 1)))]
                    at = random.integers(len(around) + 1)
                    examples.append((number, terms(" ".join(around[:at] + cut + around[at:]))))
    examples += [(0, terms(" ".join(random.choice(COMMON, random.integers(1, STRETCH + 1))))) for _ in range(1500)]
    texts = [*ORDINARY, *UNKNOWN, *(t for family in TEMPLATES.values() for t in family)]
    known = sorted(set().union(*map(terms, texts)))
    place = {t: i for i, t in enumerate(known)}
    x = np.zeros((len(examples), len(known) + 1))
    x[:, -1] = 1
    for row, (_, found) in enumerate(examples):
        x[row, [place[t] for t in found if t in place and speaks(t)]] = 1
    wanted = np.eye(len(CLASSES))[[c for c, _ in examples]]
    share = 1 / wanted.sum(axis=0)
    cost = wanted @ share / len(CLASSES)
    weights = np.zeros((len(known) + 1, len(CLASSES)))
    for _ in range(rounds):
        p = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        weights -= 2.0 * (x.T @ ((p - wanted) * cost[:, None]) + 1e-4 * weights)
    return {t: weights[i] for t, i in place.items()}, weights[-1]


def _constant(values: Iterable, kind: str) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _scorer(weights: dict[str, np.ndarray], offsets: np.ndarray) -> Callable[[Column], Column]:
    """An expression from a paragraph's words to its stretches that are notices: ``class``, ``probability``, ``alike``."""
    words = [t for t in weights if " " not in t]
    number = {t: i for i, t in enumerate([*words, *(t for t in weights if " " in t)])}
    # As many slots as keep the checksums of all words apart.
    slots = next(n for n in count(4096) if len({zlib.crc32(w.encode()) % n for w in words}) == len(words))
    at_slot = [0] * slots
    for i, word in enumerate(words):
        at_slot[zlib.crc32(word.encode()) % slots] = i
    by_slot, names = _constant(at_slot, "int"), _constant(words, "string")
    pairs = _constant([number[a] * len(words) + number[b] for a, b in (t.split() for t in number if " " in t)], "int")
    by_class = [_constant([float(weights[t][c]) for t in number], "double") for c in range(len(CLASSES))]
    templates = [(CLASSES.index(name) + 1, {number[t] for t in terms(text) if " " in t}) for name, texts in TEMPLATES.items() for text in texts]

    def known(word: Column) -> Column:
        return _let(F.get(by_slot, (F.crc32(word) % slots).cast("int")), lambda i: F.when(F.get(names, i) == word, i))

    def pair(a: Column, b: Column) -> Column:
        """The number of a pair of known words, null if it is in no template."""
        place = F.array_position(pairs, a * len(words) + b).cast("int")
        return F.when(a.isNotNull() & b.isNotNull(), _let(place, lambda p: F.when(p > 0, p + len(words) - 1)))

    def total(found: Column, c: int) -> Column:
        return F.aggregate(found, F.lit(float(offsets[c])), lambda so_far, t: so_far + F.get(by_class[c], t))

    def judged(found: Column, stretch: Column) -> Column:
        sums = F.array(*[total(found, c) for c in range(len(CLASSES))])
        return _let(sums, lambda s: _let(F.array_max(s), lambda top: F.struct(
            F.array_position(s, top).cast("int").alias("class"),
            (1 / F.aggregate(s, F.lit(0.0), lambda so_far, v: so_far + F.exp(v - top))).alias("probability"),
            found.alias("found"), stretch.alias("words"))))

    def alike(notice: Column) -> Column:
        w = notice["words"]
        n_pairs = F.size(F.array_distinct(F.zip_with(w, F.slice(w, 2, STRETCH), lambda a, b: F.concat(a, F.lit(" "), b)))) - 1
        shares = [F.when(notice["class"] == c, F.size(F.array_intersect(notice["found"], _constant(sorted(t), "int")))
                         / F.greatest(F.least(n_pairs, F.lit(len(t))), F.lit(1))) for c, t in templates]
        return F.coalesce(F.greatest(*shares), F.lit(0.0))

    def stretch(words: Column, numbers: Column, at: Column) -> Column:
        part = F.slice(numbers, at, STRETCH)
        met = F.zip_with(part, F.slice(numbers, at + 1, STRETCH - 1), pair)
        return _let(F.array_distinct(F.array_compact(F.concat(part, met))), lambda found: judged(found, F.slice(words, at, STRETCH)))

    def notices(words: Column) -> Column:
        step = STRETCH // 2
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - step, F.lit(1)), F.lit(step))
        parts = _let(F.transform(words, known), lambda numbers: F.transform(starts, lambda at: stretch(words, numbers, at)))
        return F.transform(F.filter(parts, lambda n: n["class"] > 1), lambda n: F.struct(n["class"], n["probability"], alike(n).alias("alike")))

    return notices


def scan_licences(docs: DataFrame) -> DataFrame:
    """Every document with the licence notices in its paragraphs (lines).

    Returns ``doc_id``, ``licence`` (the family of the surest notice, ``unknown``
    for notices of no known family, null without a notice), ``probability``, and
    ``notices``: an array with ``paragraph`` (from 0), ``family``, ``probability``
    and ``alike`` (the shared word pairs, as a share of the shorter of stretch
    and template) of each paragraph's surest stretch.  Null and empty texts have
    no notices.  Repeated rows come back each, with the same notices; rows with a
    null ``doc_id`` have none.
    """
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\r\n|\n|\r")).alias("paragraph", "line"))
    words = F.filter(F.split(F.lower("line"), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    weights, offsets = train()
    weighted = _constant([t for t in weights if " " not in t and speaks(t)], "string")
    found = lines.where(F.arrays_overlap(words, weighted)).select("doc_id", "paragraph", F.explode(_let(words, _scorer(weights, offsets))).alias("n"))
    sure = (F.col("n.class") > 2) & (F.col("n.probability") >= SURE) & (F.col("n.alike") >= ALIKE)
    family = F.when(sure, F.element_at(F.array(*map(F.lit, CLASSES)), F.col("n.class"))).otherwise("unknown")
    best = found.groupBy("doc_id", "paragraph").agg(F.max(F.struct(sure.alias("known"), "n.probability", family.alias("family"), "n.alike")).alias("n"))
    notice = F.struct("paragraph", "n.family", "n.probability", "n.alike")
    notices = best.select("doc_id", notice.alias("notice")).groupBy("doc_id").agg(
        F.sort_array(F.collect_list("notice")).alias("notices"),
        F.max(F.struct((F.col("notice.family") != "unknown").alias("known"), "notice.probability", "notice.family")).alias("best"))
    return docs.select("doc_id").join(notices, "doc_id", "left").select(
        "doc_id", F.col("best.family").alias("licence"), F.col("best.probability").alias("probability"), "notices")
