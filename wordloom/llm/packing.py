"""Arrays of whole numbers as bytes that compress well in a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def packed(values: np.ndarray, width: int) -> bytes:
    """Whole numbers below ``256 ** width``, first all lowest bytes, then the next
    ones. The many zero bytes of small numbers compress well in this order."""
    return np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    values = np.zeros((len(data) // width, 8), dtype=np.uint8)
    values[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T
    return values.reshape(-1).view("<u8")


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes of up to 48 bits as the steps between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)), 6)


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, 6), dtype=np.uint64)


def first_of_each(values: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def key_ranges(keys: np.ndarray, bits: int, parts: int) -> Iterator[tuple[int, slice]]:
    """The ranges that sorted ``keys`` of ``bits`` bits fall into, if ``parts``
    ranges of equal width cover all possible keys."""
    part = (keys >> np.uint64(bits - 24)) * np.uint64(parts) >> np.uint64(24) if bits > 24 else np.zeros_like(keys)
    starts = first_of_each(part)
    for low, high in zip(starts, [*starts[1:], len(keys)]):
        yield int(part[low]), slice(low, high)
