"""Words of many documents at once, as numpy arrays over Arrow buffers.

Python workers receive texts as Arrow binary columns. Instead of splitting
every text into Python strings, the helpers here look at the bytes of a run of
documents together: word borders, a 64-bit hash of every word and combined
hashes of word windows come from a few vectorised passes. White space is
``[\\x20\\x09-\\x0D]``; every other byte belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; the temporary arrays take about 40 times that.
RUN_BYTES = 1_000_000

# An odd multiplier one more than twice an odd number, so that differences
# between words do not vanish in the powers taken modulo 2**64.
_BASE = 0x9E3779B97F4A7C1B

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_AS_IS = np.arange(1, 257, dtype=np.uint64)
_LOWERED = _AS_IS.copy()
_LOWERED[ord("A") : ord("Z") + 1] = _AS_IS[ord("a") : ord("z") + 1]

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, RUN_BYTES)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        back = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
        back[0] = 1
        _powers, _inverse_powers = np.cumprod(steps), np.cumprod(back)
    return _powers[:n], _inverse_powers[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can be used."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Run:
    """Consecutive documents: their bytes, the documents' borders in them
    (one more than documents) and the row of the first one in its batch."""

    data: np.ndarray
    borders: np.ndarray
    row: int

    def __len__(self) -> int:
        return len(self.borders) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.borders[i] : self.borders[i + 1]].tobytes()

    def per_document(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each document."""
        total = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.borders[1:]] - total[self.borders[:-1]]


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Run]:
    """The documents of a binary column in runs of about ``run_bytes``.

    A null counts as an empty text. One longer document makes a run by itself.
    """
    column = pc.fill_null(column, b"")
    wide = pa.types.is_large_binary(column.type)
    _, borders, data = column.buffers()
    borders = np.frombuffer(borders, dtype=np.int64 if wide else np.int32)
    borders = borders[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(borders, borders[start] + run_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        low = borders[start]
        yield Run(data[low : borders[end]], borders[start : end + 1] - low, start)
        start = end


@dataclass
class Words:
    """Words of a run: start, end and hash of each, and the index of every
    document's first word (with one more border at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def word_borders(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words never span documents."""
    inside = ~_SPACE[run.data]
    before = np.zeros(len(inside), dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), dtype=bool)
    after[:-1] = inside[1:]
    edges = run.borders[(run.borders > 0) & (run.borders < len(inside))]
    before[edges] = False
    after[edges - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(run: Run, lower: bool = True) -> Words:
    """All words of a run with their hashes; ``lower`` ignores the case of A-Z."""
    starts, ends = word_borders(run)
    powers, back = _power_tables(len(run.data) + 1)
    sums = np.zeros(len(run.data) + 1, dtype=np.uint64)
    np.cumsum((_LOWERED if lower else _AS_IS)[run.data] * powers[:-1], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * back[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, run.borders))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words of each document,
    and the index of every document's first window."""
    h = found.hashes
    n = max(len(h) - size + 1, 0)
    joined = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        joined = joined * np.uint64(_BASE) + h[k : k + n]
    joined = mixed(joined)
    counts = found.counts()
    whole = np.maximum(counts - size + 1, 0)
    # A window that starts in the last words of a document would run into the next.
    keep = np.ones(n, dtype=bool)
    for k in range(1, size):
        ends = found.first[1:] - k
        ends = ends[(ends >= found.first[:-1]) & (ends < n)]
        keep[ends] = False
    first = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(whole, out=first[1:])
    return joined[keep], first
