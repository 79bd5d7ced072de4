"""Views of Arrow text columns as numpy arrays, and vectorised word keys.

Python stages read texts in blocks of bounded size, so that the working
arrays stay small whatever a batch holds; a text longer than the bound makes a
block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
# The bytes [\x20\x09-\x0D].
BLANKS = b" \t\n\x0b\f\r"


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts (one more entry: the end).

    A null counts as an empty text.
    """
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])


class Words(NamedTuple):
    """Word keys in text order; text ``i`` holds words ``first[i]`` to ``first[i + 1]``."""

    keys: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def only(self, chosen: np.ndarray) -> Words:
        """Some of the words, without regard to texts."""
        return Words(self.keys[chosen], self.first[:0], self.starts[chosen], self.ends[chosen])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (multiply and shift, a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHasher:
    """64-bit keys of words, equal for equal words whatever text they stand in.

    A word is a longest run of bytes outside ``separators``; A-Z count as a-z.
    The key is a polynomial over random byte values modulo 2**64, taken from
    running sums, so a block costs a few array passes and no loop over words.
    """

    STEP = 0x9E3779B97F4A7C15 | 5

    def __init__(self, separators: bytes = BLANKS, seed: int = 7):
        self.values = np.random.default_rng(seed).integers(
            1, 2**63, 256, dtype=np.uint64)
        self.values[65:91] = self.values[97:123]
        self.in_word = np.ones(256, bool)
        self.in_word[list(separators)] = False
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) >= n:
            return
        size = n + n // 8  # the next block may be a little longer
        for name, base in (("powers", self.STEP), ("inverses", pow(self.STEP, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, out=steps))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        n = len(data)
        self._grow(n + 1)
        inside = self.in_word[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        # A word never runs over from one text into the next.
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.multiply(self.values[data], self.powers[:n], out=sums[1:])
        np.cumsum(sums[1:], out=sums[1:])
        keys = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        return Words(keys, np.searchsorted(starts, offsets), starts, ends)


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each text, zero where it is empty."""
    filled = np.flatnonzero(first[1:] > first[:-1])
    out = np.zeros((len(first) - 1, *values.shape[1:]), np.float64)
    if len(filled):
        out[filled] = np.add.reduceat(values, first[:-1][filled], axis=0, dtype=np.float64)
    return out
