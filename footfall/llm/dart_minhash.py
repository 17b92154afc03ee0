"""DartMinHash (Christiani, 2020): weighted MinHash whose cost is additive in set size and signature length.

Each element has a weight-rank plane divided into unit regions. Hashing generates a Poisson-distributed number of
darts per region, identical for all sets. A dart hits a weighted set if it falls below the element's weight. Each
dart maps to one coordinate, and the signature keeps the lowest-ranked hit per coordinate. The probability that two
signatures agree in a coordinate then equals the weighted Jaccard similarity of their sets.

Darts are generated only up to a rank high enough to fill every coordinate. Unit regions suit count-like weights.
"""

import math

import numpy as np

from footfall.llm.batches import concat_ranges
from footfall.llm.hashing import derive_hash, uniform

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def compute_signature(
    elements: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Return the lowest-ranked dart in each of ``size`` coordinates, for distinct 64-bit elements with weights > 0."""
    rank_limit = size * (math.log(size) + 2) / weights.sum()
    while True:
        darts, ranks = _generate_darts(elements, weights, rank_limit)
        coordinates = (darts % size).view(np.int64)
        min_ranks = np.full(size, np.inf)
        np.minimum.at(min_ranks, coordinates, ranks)
        if min_ranks.max() < np.inf:
            is_min = ranks == min_ranks[coordinates]
            signature = np.empty(size, np.uint64)
            signature[coordinates[is_min]] = darts[is_min]
            return signature
        rank_limit *= 2


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and ranks of the darts that hit the set with a rank below ``rank_limit``."""
    n_rank_regions = math.ceil(rank_limit)
    element_index, weight_floor = _expand_counts(np.ceil(weights).astype(np.int64))
    region_hashes = derive_hash(
        derive_hash(elements[element_index], weight_floor)[:, None],
        np.arange(n_rank_regions),
    ).ravel()
    region_index, dart_index = _expand_counts(
        np.searchsorted(_POISSON_CDF, uniform(region_hashes), "right")
    )
    darts = derive_hash(region_hashes[region_index], dart_index)
    weight_bin, rank_floor = np.divmod(region_index, n_rank_regions)
    ranks = rank_floor + uniform(derive_hash(darts, 0))
    is_hit = (ranks < rank_limit) & (
        uniform(derive_hash(darts, 1))
        < (weights[element_index] - weight_floor)[weight_bin]
    )
    return darts[is_hit], ranks[is_hit]


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based ordinal of each repetition."""
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        np.zeros_like(counts), counts
    )
