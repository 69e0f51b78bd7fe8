"""Vectorized 64-bit hashing of array slices. All arithmetic is modulo 2**64."""

import numpy as np

BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(BASE, -1, 2**64)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Return the finalized Karp-Rabin hash of each `symbols[start:end]`, in O(1) each from prefix sums and powers."""
    powers = np.full(len(symbols) + 1, BASE, np.uint64).cumprod()
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        symbols * np.full(len(symbols), _BASE_INVERSE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    return splitmix64_finalize((prefix_sums[ends] - prefix_sums[starts]) * powers[ends])
