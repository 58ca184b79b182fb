"""Words of whole texts as 64-bit names, computed over Arrow buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Equal words get equal names in every task, so names
can be grouped and joined without exchanging a dictionary.

Names are polynomials modulo 2**64 over an odd base, read off one running sum:
the name of any range of bytes (or of words) costs two lookups, whatever its
length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds the memory
# of a task; one longer text is a slice of its own.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class Ranges:
    """Names of ranges ``[start, end)`` of a sequence of numbers."""

    def __init__(self, values: np.ndarray):
        up, self._down = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self._sums[1:])

    def names(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One name per range; ranges of equal content and length get equal names."""
        body = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(body + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class Words:
    """The words of a slice of texts: names, and where each text's words and bytes begin."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and len(texts) else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)
        solid = np.zeros(len(data) + 2, bool)
        np.logical_not(_SPACE[data], out=solid[1:-1])
        first = solid[1:-1] & ~solid[:-2]
        last = solid[1:-1] & ~solid[2:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        first[inner] = solid[1:-1][inner]
        last[inner - 1] = solid[1:-1][inner - 1]
        self.data, self.text_bytes = data, offsets
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        letters = _LOWER[data] if lower else data
        self.names = Ranges(letters.astype(np.uint64) + np.uint64(1)).names(self.start, self.end)
        self.text_start = np.searchsorted(self.start, offsets)
        self.counts = np.diff(self.text_start)

    def __len__(self) -> int:
        return len(self.names)

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each with at most ``limit`` bytes of text or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
