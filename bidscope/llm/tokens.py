"""Encode texts with a word-level BPE vocabulary, and decode them.

No token spans two words, so each distinct word is encoded once.  New words
form a trie, which is walked depth-first: every node holds the last token of
the prefix that ends there, found from the states above it, so prefixes that
words share are encoded once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.words import slices

# Encoded words (and token pairs) that a worker remembers before it starts afresh.
REMEMBERED = 600_000

# The split rule of these vocabularies, and the same rule for lower-cased Latin text.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER, _NUMBER = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u02af", "0-9\xb2\xb3\xb9\xbc-\xbe"
_LATIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^ \t-\r\x85\xa0{_LETTER}{_NUMBER}]+")
_NOT_LATIN = re.compile("[^\0-\u0239\u023b-\u023d\u023f-\u024f]")


def byte_symbols() -> list[str]:
    """One visible character per byte: printable Latin-1 stands for itself, the rest follows from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class PrefixTrie:
    """BPE over words of byte symbols, one token state per prefix.

    A sequence of tokens is what merging yields exactly if every two
    neighbours stay apart when merged alone; so the last token of a prefix is
    the one that stays apart from the last token before it.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        self.ids, self.suffix = vocabulary, suffix
        pairs = [tuple(m) if not isinstance(m, str) else tuple(m.split(" ")) for m in merges]
        self.rank = {p: i for i, p in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in pairs}
        # The greatest length of tokens by their last two symbols, inside and at the end of words.
        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {}
        for token in vocabulary:
            body = token.removesuffix(suffix) if suffix else token
            for longest in [self.inner, self.final] if not suffix else [self.final if body != token else self.inner]:
                longest[body[-2:]] = max(longest.get(body[-2:], 0), len(body))
        self.apart: dict[tuple[str, str], bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that stand at one side of ``token`` while it is built, each with the rank that ends it."""
        found, ends = [], float("inf")
        while True:
            found.append((token, ends))
            if token not in self.parts:
                return found
            ends = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def stay_apart(self, left: str, right: str) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            starts = self._edge(right, 0)
            known = self.apart[left, right] = not any(
                r < a_ends and r <= b_ends for a, a_ends in self._edge(left, 1) for b, b_ends in starts
                if (r := self.rank.get((a, b))) is not None)
        return known

    def _last(self, word: str, end: int, states: list[str], longest: dict[str, int], closing: str) -> str:
        """The last token of ``word[:end]``, given those of all shorter prefixes."""
        apart = self.apart
        for at in range(max(0, end - longest.get(word[max(0, end - 2):end], 1)), end):
            token = word[at:end] + closing
            if token in self.ids:
                if not at:
                    return token
                known = apart.get((states[at], token))
                if known or known is None and self.stay_apart(states[at], token):
                    return token
        raise ValueError(f"no token for {word[end - 1]!r}")

    def encode(self, words: set[str]) -> dict[str, list[str]]:
        """The tokens of each word; sorted words visit the trie depth-first."""
        out, states, before = {}, [""], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            for end in range(len(states), len(word)):
                states.append(self._last(word, end, states, self.inner, ""))
            tokens = [self._last(word, len(word), states, self.final, self.suffix)]
            at = len(word) - (len(tokens[0]) - len(self.suffix))
            while at:
                tokens.append(states[at])
                at -= len(states[at])
            out[word] = tokens[::-1]
            before = word
        return out


def read_definition(path: str) -> str:
    """The JSON text of a tokenizer file, if it is of the kind that is supported here."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    rules = json.loads(definition)
    split = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
    if rules["model"]["type"] != "BPE" or split != _SPLIT:
        raise ValueError("not a BPE vocabulary over lower-cased words")
    return definition


class Vocabulary:
    """An opened tokenizer, with the words it has encoded so far."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        rules = json.loads(definition)
        model = rules["model"]
        self.trie = PrefixTrie(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.library = Tokenizer.from_str(definition)
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in rules["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.symbols = dict(enumerate(byte_symbols()))
        self.known = dict(self.special)

    @classmethod
    def of(cls, shipped: dict) -> Vocabulary:
        """The one a worker keeps in the broadcast value, so that later tasks find its words."""
        if "opened" not in shipped:
            shipped["opened"] = cls(shipped["definition"])
        return shipped["opened"]

    def _words(self, text: str) -> list[str]:
        if "<|" in text and len(pieces := self.cut.split(text)) > 1:
            return [w for p in pieces for w in ([p] if p in self.special else self._words(p))]
        if text.isascii() or not _NOT_LATIN.search(text):
            return _LATIN_WORDS.findall(text.lower())
        # A leading space marks words that are spelled in byte symbols already.
        return [" " + w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    def ids(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's token ids as little-endian 32-bit integers."""
        split = [self._words(t) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.special)
            new = set().union(*split).difference(self.known)
        spelled = {w: w.encode().decode("latin-1").translate(self.symbols) if w[0] != " " else w[1:] for w in new}
        tokens = self.trie.encode(set(spelled.values()))
        number = self.trie.ids.__getitem__
        self.known.update((w, array("I", map(number, tokens[s])).tobytes()) for w, s in spelled.items())
        return (b"".join(map(self.known.__getitem__, words)) for words in split)


def token_names(definition: str) -> list[str | None]:
    """The token of each id."""
    rules = json.loads(definition)
    known = {i: t for t, i in rules["model"]["vocab"].items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}
    return [known.get(i) for i in range(max(known) + 1)]


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text, as the tokenizers library gives them.

    No special tokens are added; those that stand in a text keep their ids.
    Null and empty texts have no ids.  Every row comes back once, repeated rows
    too; other columns are ignored.  ``tokenizer_path`` is a file of the
    tokenizers library with a BPE model; only the driver reads it.
    """
    shipped = docs.sparkSession.sparkContext.broadcast({"definition": read_definition(tokenizer_path)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.of(shipped.value)
        for part in slices(batches):
            found = list(vocabulary.ids(part.column("text").to_pylist()))
            ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))],
                ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the tokens of ``ids`` joined by spaces.

    This is what the tokenizers library gives for a vocabulary without a
    decoder, special tokens included.  Null or empty ``ids`` give ''; ids that
    the vocabulary lacks are skipped.
    """
    definition = read_definition(tokenizer_path)
    if json.loads(definition).get("decoder"):
        raise ValueError("only vocabularies without a decoder are supported")
    shipped = encoded.sparkSession.sparkContext.broadcast(token_names(definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shipped.value, pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column("ids").fill_null([])
                ends = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))])
                ids = lists.flatten()
                words = names.take(pa.compute.if_else(pa.compute.less(ids, len(names)), ids, None))
                texts = pa.compute.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words), " ") \
                    if not words.null_count else pa.array([" ".join(w for w in words[a:z].to_pylist() if w is not None)
                                                           for a, z in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded string")
