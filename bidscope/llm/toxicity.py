"""Find toxic texts with a string-kernel support vector machine.

Words are compared by the subsequences of three letters they share, letters in
between allowed at a discount, so an insult is still known when it is inflected
or has characters put into it.  Labels belong to documents, so training
picks the telling word of each toxic document, learns to part those words from
all words of clean sentences, and picks again.  A text is judged by its few most
telling words: one word that resembles an insult may be chance, three are not.

The machine is linear in Nystrom features (kernels with a few hundred landmark
words).  Since those are sums over subsequences, the fitted machine folds into
one table of subsequence weights, and a text is scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.words import slices

# Documents of each class to learn from; more labels than that are sampled by a hash of doc_id.
SAMPLE = {1: 1000, 0: 2000}
LANDMARKS = 160
# Offsets of the second and third letter of a subsequence, and the discount for each letter skipped.
SHAPES = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
DISCOUNT = 0.5
REGULARIZATION = 1e-3
# Clean words in each round, what they weigh against the telling words, and the rounds.
NEGATIVES = 6000
CLEAN_COST = 40
ROUNDS = 5
# Words that a text is judged by.
TELLING = 3

_WEIGHTS = [DISCOUNT ** (far - 2) for _, far in SHAPES]
_MARK = 28


def _letters() -> np.ndarray:
    """Each byte as one of 64 symbols: 0 white space, 1-26 letters, 27 digits, 28 marks, the rest UTF-8 bytes."""
    table = np.full(256, _MARK, np.int32)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[48:58] = 27
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:] = 29 + np.arange(128) % 35
    return table


class Spelling:
    """Texts as words of letters, with the codes of their subsequences."""

    def __init__(self, texts: pa.Array):
        pieces = [t or b"" for t in texts.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(t) + 1 for t in pieces])])
        # White space around each text keeps neighbours apart and marks the ends of words.
        raw = b" " + b" ".join(pieces) + b"      "
        letters = _letters()[np.frombuffer(raw, np.uint8)]
        letters[:-1][(letters[:-1] == _MARK) & (letters[1:] == 0)] = 0
        self.raw, self.letters = raw, letters
        gap = letters == 0
        self.start = np.flatnonzero(gap[:-1] & ~gap[1:])  # the white space before each word
        self.end = np.flatnonzero(~gap[:-1] & gap[1:]) + 1  # and the one after it
        self.text = np.searchsorted(ends, self.start, side="right") - 1
        self.rows = len(pieces)
        size = self.end - self.start + 1
        self.norm = np.sqrt(sum(w * w * np.maximum(size - far, 0) for w, (_, far) in zip(_WEIGHTS, SHAPES)) + 1)

    def sums(self, table: np.ndarray) -> np.ndarray:
        """The weights in ``table`` of each word's subsequences, by the word's norm."""
        letters, n = self.letters, len(self.letters) - 4
        inner = letters == 0
        total, open_ = np.zeros(n + 1), np.ones(n, bool)
        reach = {}
        for far in (2, 3, 4):
            # No white space strictly between the first and the last letter.
            open_ = open_ & ~inner[far - 1:far - 1 + n]
            reach[far] = open_
        for weight, (near, far) in zip(_WEIGHTS, SHAPES):
            code = (letters[:n] << 12) | (letters[near:near + n] << 6) | letters[far:far + n]
            total[1:] += weight * table[code] * reach[far]
        np.cumsum(total, out=total)
        return (total[np.minimum(self.end, n)] - total[self.start]) / self.norm

    def codes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every subsequence of every word: word number, code and weight."""
        out = []
        size = self.end - self.start + 1
        for weight, (near, far) in zip(_WEIGHTS, SHAPES):
            count = np.maximum(size - far, 0)
            word = np.repeat(np.arange(len(size)), count)
            at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + self.start[word]
            code = (self.letters[at] << 12) | (self.letters[at + near] << 6) | self.letters[at + far]
            out.append((word, code, np.full(len(word), weight)))
        return tuple(map(np.concatenate, zip(*out)))

    def best(self, values: np.ndarray) -> np.ndarray:
        """The largest value among the words of each text; -1 without words."""
        out = np.full(self.rows, -1.0)
        if len(values):
            first = np.flatnonzero(np.diff(self.text, prepend=-1))
            out[self.text[first]] = np.maximum.reduceat(values, first)
        return out

    def largest(self, values: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` largest values above -1 among the words of each text, filled up with -1."""
        above = np.flatnonzero(values > -1)
        text, value = self.text[above], values[above]
        order = np.lexsort((-value, text))
        text, value = text[order], value[order]
        rank = np.arange(len(text)) - np.searchsorted(text, text)
        out = np.full((self.rows, count), -1.0)
        out[text[rank < count], rank[rank < count]] = value[rank < count]
        return out


@dataclass
class Machine:
    """Subsequence weights, offset, and what turns the margins of the most telling words into a probability."""

    table: np.ndarray
    offset: float
    slopes: np.ndarray
    shift: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The margins of the most telling words of each text, largest first."""
        spelled = Spelling(texts)
        return spelled.largest(spelled.sums(self.table) + self.offset, TELLING)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The higher of two probabilities: by the most telling word alone, and by all of them."""
        odds = (self.margins(texts) @ self.slopes + self.shift).max(axis=1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _separate(features: np.ndarray, wanted: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.eye(x.shape[1]) * REGULARIZATION
    ridge[-1, -1] = 1e-9
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        inside = wanted * (x @ weights) < 1
        part = x[inside] * cost[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + ridge, part.T @ wanted[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _logistic(margins: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and shift of the probability of label 1 given margins (Platt's scaling)."""
    target = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / ((label == 0).sum() + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.append(np.full(margins.shape[1], 1 / margins.shape[1]), 0.0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 1e-2, x.T @ (p - target) + 1e-2 * w)
        w = w - np.clip(step, -2, 2)
        # A more telling word never lowers the score.
        w[:-1] = np.maximum(w[:-1], 0)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def _strings(words: list[bytes]) -> pa.Array:
    return pa.array([w.decode("utf-8", "replace") for w in words], pa.large_string())


def _in_parts(items: list, size: int) -> Iterator[list]:
    return (items[at:at + size] for at in range(0, len(items), size))


def _by_word(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """The sum of each word's subsequence weights, in parts that bound the memory."""
    parts = []
    for part in _in_parts(words, 50_000):
        spelled = Spelling(_strings(part))
        parts.append(spelled.best(spelled.sums(table)))
    return np.concatenate(parts)


def _distinct_words(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """All distinct words of ``texts``, and the pairs of text and word number."""
    number: dict[bytes, int] = {}
    pairs = []
    for at in range(0, len(texts), 100):
        part = Spelling(pa.array(texts[at:at + 100], pa.large_string()))
        found = [number.setdefault(part.raw[a + 1:b].lower(), len(number)) for a, b in zip(part.start.tolist(), part.end.tolist())]
        pairs.append(np.unique(np.stack([part.text + at, np.array(found, np.int64)]), axis=1))
    return list(number), np.concatenate(pairs, axis=1)


def _first_guess(clean: list[bytes], suspects: list[bytes], pairs: np.ndarray) -> np.ndarray:
    """Subsequence weights by how much more usual they are in suspects than in clean words."""
    common = sum(np.bincount(Spelling(_strings(part)).codes()[1], minlength=1 << 18) for part in _in_parts(clean, 50_000))
    spelled = Spelling(_strings(suspects))
    word, code, _ = spelled.codes()
    own = np.unique(np.stack([spelled.text[word], code]), axis=1)
    first, last = np.searchsorted(own[0], pairs[1]), np.searchsorted(own[0], pairs[1], side="right")
    seen = np.unique(np.concatenate([(text << 18) | own[1, a:z] for text, a, z in zip(pairs[0], first, last)]))
    typical = np.bincount(seen & ((1 << 18) - 1), minlength=1 << 18)
    odds = np.log((typical + 0.5) / pairs.shape[1]) - np.log((common + 0.5) / len(clean))
    return np.maximum(odds, 0) * (typical > 1)


def _fit_words(positive: list[bytes], times: np.ndarray, negative: list[bytes]) -> tuple[np.ndarray, float]:
    """Part the telling words from clean ones; the subsequence weights and the offset."""
    usual = np.argsort(-times, kind="stable")[:LANDMARKS // 2]
    landmarks = Spelling(_strings([positive[i] for i in usual] + negative[:LANDMARKS // 2]))
    word, code, weight = landmarks.codes()
    used, column = np.unique(code, return_inverse=True)
    spread = np.zeros((len(landmarks.start), len(used)))
    np.add.at(spread, (word, column), weight / landmarks.norm[word])
    values, vectors = np.linalg.eigh(spread @ spread.T)
    root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    chosen, table, kernel = positive + negative, np.zeros(1 << 18), []
    for row in spread:
        table[used] = row
        kernel.append(_by_word(chosen, table))
    wanted = np.where(np.arange(len(chosen)) < len(positive), 1.0, -1.0)
    cost = np.concatenate([times / times.sum(), np.full(len(negative), CLEAN_COST / len(negative))])
    weights = _separate(np.column_stack(kernel) @ root, wanted, cost)
    table[used] = (root @ weights[:-1]) @ spread
    return table, float(weights[-1])


def train(texts: list[str], label: np.ndarray) -> Machine:
    """Fit on documents with labels 0 and 1, both present."""
    words, pairs = _distinct_words(texts)
    # A word that stands in a clean document is clean; the others are suspects of their toxic documents.
    cleared = np.zeros(len(words), bool)
    cleared[pairs[1, label[pairs[0]] == 0]] = True
    clean, suspects = [w for w, c in zip(words, cleared) if c], [w for w, c in zip(words, cleared) if not c]
    if not clean or not suspects:
        return Machine(np.zeros(1 << 18), -1.0, np.zeros((TELLING, 1)), np.log([label.mean() / (1 - label.mean())]))
    pairs = pairs[:, ~cleared[pairs[1]]]
    pairs[1] = (np.cumsum(~cleared) - 1)[pairs[1]]

    random = np.random.default_rng(0)
    value = _by_word(suspects, _first_guess(clean, suspects, pairs))
    seen = np.zeros(0, np.int64)
    for _ in range(ROUNDS):
        ranked = pairs[:, np.lexsort((-value[pairs[1]], pairs[0]))]
        telling = ranked[1, np.diff(ranked[0], prepend=-1) > 0]
        positive, times = np.unique(telling, return_counts=True)
        hard = np.concatenate([random.permutation(seen), random.permutation(len(clean))[:NEGATIVES]])
        table, offset = _fit_words([suspects[i] for i in positive], times, [clean[i] for i in hard])
        value = _by_word(suspects, table)
        # Clean words that look worst stay in view from now on.
        seen = np.union1d(seen, np.argsort(-_by_word(clean, table), kind="stable")[:NEGATIVES // 4])
    machine = Machine(table, offset, np.zeros((TELLING, 2)), np.zeros(2))
    margin = np.concatenate([machine.margins(pa.array(part, pa.large_string())) for part in _in_parts(texts, 100)])
    for way, count in enumerate((1, TELLING)):
        machine.slopes[:count, way], machine.shift[way] = _logistic(margin[:, :count], label)
    return machine


def fit(docs: DataFrame, labels: DataFrame) -> Machine | None:
    """Train on at most ``SAMPLE`` documents of each label; None if one label has no document."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = None
    for label, most in SAMPLE.items():
        rows = labels.where(F.col("label") == label).select("doc_id", "label").orderBy(*order).limit(most)
        picked = rows if picked is None else picked.union(rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").toPandas()
    if rows.label.nunique() < 2:
        return None
    return train(rows.text.fillna("").tolist(), rows.label.to_numpy())


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic (label 1).

    ``labels`` holds the rows to learn from: ``doc_id`` and ``label`` (0 or 1;
    other rows are ignored); their texts are those of ``docs``, or of
    ``learn_from`` if given.  Only the text decides a score.  Null and empty
    texts score as texts without insults.  If the labels lack one of the
    classes, every score is 0.  Other columns of ``docs`` are ignored.
    """
    model = fit(docs if learn_from is None else learn_from, labels)
    shipped = docs.sparkSession.sparkContext.broadcast(vars(model) if model else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Machine(**shipped.value) if shipped.value else None
        for part in slices(batches):
            scores = machine.score(part.column("text")) if machine else np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double")
