"""Hashing integer arrays inside tasks."""

from collections.abc import Sequence

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

_CACHE_BLOCK_ROWS = 1 << 14


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """An unsigned 64-bit hash of each row. Rows of one column never collide."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), _CACHE_BLOCK_ROWS):
        state = hashes[start : start + _CACHE_BLOCK_ROWS]
        for column in columns:
            state += column[start : start + _CACHE_BLOCK_ROWS].astype(np.uint64)
            state += _INCREMENT
            state ^= state >> 30
            state *= _MULTIPLIERS[0]
            state ^= state >> 27
            state *= _MULTIPLIERS[1]
            state ^= state >> 31
    return hashes


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in order, and the place that each had.

    Sorting values is several times faster than sorting places by value, so each place rides in the low bits of its
    hash. The few hashes that differ only in those bits are put right afterwards.
    """
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~low_bits
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, low_bits, out=order).view(np.int64)
    ordered = hashes.take(order)
    for prefix in np.unique(ordered[1:][ordered[1:] < ordered[:-1]] & ~low_bits):
        run = slice(
            ordered.searchsorted(prefix),
            ordered.searchsorted(prefix | low_bits, "right"),
        )
        order[run] = order[run][ordered[run].argsort()]
        ordered[run].sort()
    return ordered, order
