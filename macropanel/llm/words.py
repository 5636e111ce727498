"""Vectorised word and window hashes of whole texts inside Arrow batches.

Words are the maximal runs of characters other than space and the control
characters 9 to 13.  Each word gets a 64-bit polynomial hash, and a window of
k consecutive words the polynomial hash of its words.  Equal word sequences
always get equal hashes; different ones collide with a probability of about
2**-64 per pair, which the operators that compare hashes accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
GAP = np.zeros(256, bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position-independent polynomial hash of values[start:end] for each range."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    return (total[end] - total[start]) * powers(INVERSE, len(values) + 1)[start]


@dataclass
class Words:
    """The words of a run of documents: document d holds words bounds[d]:bounds[d+1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of each window of k words that lies in one document."""
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))
        first = np.flatnonzero(left >= k)
        return first, mix(_ranges(self.hashes, first, first + k))


def raw_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and where each starts and the last ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash the words of every text (null: no words); ``lower`` folds A-Z first."""
    data, offsets = raw_text(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), offsets)
    gap = GAP[data]
    first, last = ~gap, ~gap
    first[1:] &= gap[:-1]
    last[:-1] &= gap[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges], last[edges - 1] = ~gap[edges], ~gap[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    if lower:
        data = LOWER[data]
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):  # in pieces of whole words, so that memory doesn't follow the longest text
        to = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES, "right")))
        low = start[at]
        piece = data[low:end[to - 1]].astype(np.uint64) + np.uint64(1)
        hashes[at:to] = _ranges(piece, start[at:to] - low, end[at:to] - low)
        at = to
    return Words(mix(hashes), np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each (a longer text stands alone)."""
    _, offsets = raw_text(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
