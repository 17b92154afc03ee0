"""Depth-limited suffix arrays, with their longest common prefix (LCP) and longest previous factor (LPF) arrays."""

import numpy as np

# A 64-bit sort key must hold at least two ranks and a position.
_RANK_BITS = 21
MAX_BYTES = (1 << _RANK_BITS) - 1


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``starts`` sorted by suffix, and the LCP length of each suffix with its predecessor.

    Both are exact for the first ``depth`` bytes, and each suffix must be at least that long. Ranks are computed by
    prefix doubling (Manber and Myers, 1993), with larger steps when more than two ranks fit in a sort key, and LCP
    lengths by descending through the rank levels. ``data`` may also hold symbols wider than a byte, provided they
    are below ``MAX_BYTES``.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"at most {MAX_BYTES} bytes can be sorted at once")
    levels = [(data.astype(np.int32) + 1, 1)]
    while levels[-1][1] < depth:
        levels.append(_extend_prefix_ranks(*levels[-1], depth))
    rank, _ = levels.pop()
    keys = np.sort(rank[starts].astype(np.int64) << _RANK_BITS | starts)
    suffix_array = keys & MAX_BYTES
    mismatches = np.flatnonzero(np.diff(keys >> _RANK_BITS))
    left = suffix_array[mismatches]
    right = suffix_array[mismatches + 1]
    for rank, width in reversed(levels):
        active = np.flatnonzero(rank[left] == rank[right])
        while len(active):
            left[active] += width
            right[active] += width
            active = active[rank[left[active]] == rank[right[active]]]
    lcp = np.full(len(suffix_array) - 1, depth)
    lcp[mismatches] = left - suffix_array[mismatches]
    return suffix_array, np.concatenate([[0], lcp])


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest prefix that also occurs earlier, or 0 if below ``min_length``.

    The best earlier match is the previous or the next smaller position in suffix order (Crochemore and Ilie, 2008).
    """
    previous = _lcp_with_previous_smaller(suffix_array, lcp, min_length)
    following = _lcp_with_previous_smaller(
        suffix_array[::-1], np.roll(lcp[::-1], 1), min_length
    )[::-1]
    return np.maximum(previous, following)


def _lcp_with_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each suffix's previous smaller position by vectorized pointer jumping, and return the LCP with it."""
    pointer = np.arange(-1, len(suffix_array) - 1)
    min_lcp = lcp.copy()
    active = np.arange(len(suffix_array))
    while len(
        active := active[
            (min_lcp[active] >= min_length)
            & (suffix_array[pointer[active]] > suffix_array[active])
        ]
    ):
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[pointer[active]])
        pointer[active] = pointer[pointer[active]]
    return np.where(min_lcp >= min_length, min_lcp, 0)


def _extend_prefix_ranks(
    rank: np.ndarray, width: int, depth: int
) -> tuple[np.ndarray, int]:
    """Return 1-based ranks for the widest prefixes one sort can order, capped at ``depth``, and the new width."""
    position_bits = len(rank).bit_length()
    rank_bits = int(rank.max()).bit_length()
    new_width = min(depth, width * ((64 - position_bits) // rank_bits))
    keys = rank.astype(np.uint64)
    prev_rank = rank.astype(np.uint64)
    for shift in [*range(width, new_width - width, width), new_width - width]:
        keys <<= rank_bits
        keys[:-shift] |= prev_rank[shift:]
    keys <<= position_bits
    keys |= np.arange(len(rank), dtype=np.uint64)
    keys.sort()
    positions = keys.view(np.int64) & (1 << position_bits) - 1
    keys >>= position_bits
    new_rank = np.empty_like(rank)
    new_rank[positions] = np.cumsum(
        np.concatenate([[True], keys[1:] != keys[:-1]]), dtype=np.int32
    )
    return new_rank, new_width
