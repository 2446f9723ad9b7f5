"""Words, lines and n-grams of many texts at once, as numpy arrays over their UTF-8 bytes.

A block holds whole texts laid end to end, each closed by a line feed. Spans of
bytes are hashed through a running polynomial sum, so the cost is one pass over
the bytes however many words, lines or n-grams are hashed. Blocks stay near
``BLOCK_BYTES`` (a longer text makes a block of its own), which bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + length`` of each span, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            ones = np.ones(size, np.uint64)
            ones[1:] = np.uint64(_BASE)
            self.up = np.multiply.accumulate(ones)
            ones[1:] = np.uint64(_BASE_INVERSE)
            self.down = np.multiply.accumulate(ones)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class TextBlock:
    """Whole texts ``first`` to ``last`` of a column, with their bytes and boundaries."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int) -> None:
        self.data = data
        self.bounds = bounds
        self.first = first
        self.size = len(bounds) - 1

    @cached_property
    def _sums(self) -> np.ndarray:
        up, _ = _POWERS.upto(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up, out=sums[1:])
        return sums

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal bytes give equal hashes."""
        _, down = _POWERS.upto(len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The spans' bytes as strings; the spans are in order and don't overlap."""
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[starts] += 1
        edges[ends] -= 1
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        data = self.data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
        return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end bytes of the words: runs without ASCII white space."""
        solid = np.zeros(len(self.data) + 1, np.int8)
        np.logical_not(IS_SPACE[self.data], out=solid[1:].view(bool))
        steps = np.diff(solid)
        return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """For each text, the index of its first word; one more entry closes the last text."""
        return np.searchsorted(self.words[0], self.bounds)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end bytes of the lines, line feeds excluded."""
        ends = np.flatnonzero(self.data == 10)
        return np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends, ends

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        """The text, counted from the block's first, in which each byte position lies."""
        return np.searchsorted(self.bounds, starts, side="right") - 1

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words in text order, and each text's bounds in them.

        A text of fewer words, but at least one, has one n-gram: all its words.
        """
        starts, ends = self.words
        hashes = self.span_hashes(starts, ends)
        counts = np.diff(self.word_bounds)
        text = np.repeat(np.arange(self.size), counts)
        left = self.word_bounds[1:][text] - np.arange(len(starts))
        whole = (left >= n) | (left == counts[text])
        first = np.flatnonzero(whole)
        room = left[first]
        total = np.zeros(len(first), np.uint64)
        padded = np.concatenate((hashes, np.zeros(n, np.uint64)))
        for k in range(n):
            total = total * _WORD_STEP + np.where(room > k, padded[first + k], np.uint64(0))
        bounds = np.zeros(self.size + 1, np.int64)
        np.cumsum(np.where(counts >= n, counts - n + 1, np.minimum(counts, 1)), out=bounds[1:])
        return mix(total), bounds


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; null counts as empty."""
    if not len(texts):
        return
    kind = pa.large_string()
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(kind), ""), pa.scalar("", kind), pa.scalar("\n", kind))
    offsets = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset : closed.offset + len(closed) + 1]
    data = np.frombuffer(closed.buffers()[2], np.uint8)
    first = 0
    while first < len(closed):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first)
        first = last
