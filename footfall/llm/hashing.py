"""Vectorized 64-bit hashing that is deterministic across machines."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that every output bit depends on every input bit."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def derive_hash(seeds: np.ndarray, indices: np.ndarray | int) -> np.ndarray:
    """Return the values at ``indices`` in the SplitMix64 sequences seeded by ``seeds``."""
    return mix64(seeds + (np.atleast_1d(indices).astype(np.uint64) + 1) * GOLDEN_GAMMA)


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to uniform floats in ``[0, 1)``."""
    return (hashes >> 11).view(np.int64) * 2.0**-53
