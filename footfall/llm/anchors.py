"""Content-defined anchors for the sliding windows of a text.

A window's anchor is its minimizer (Roberts et al., 2004): the substring with the smallest hash. Identical windows
have identical anchors regardless of their position, and adjacent windows usually share an anchor.
"""

from collections.abc import Iterator

import numpy as np

from footfall.llm.hashing import GOLDEN_GAMMA

_WINDOWS_AT_ONCE = 1 << 18
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def iter_anchor_runs(
    data: bytes | memoryview, length: int, anchor_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (first window, window count, anchor start) for each run of ``length``-symbol windows sharing an anchor."""
    n_candidates = length - anchor_length + 1
    itemsize = memoryview(data).itemsize
    for offset in range(0, len(data) - length + 1, _WINDOWS_AT_ONCE):
        chunk = data[offset : offset + _WINDOWS_AT_ONCE + length - 1]
        prefixes = np.ndarray(
            len(chunk) - anchor_length + 1,
            "<u8",
            bytes(chunk) + bytes(8),
            strides=itemsize,
        )
        prefixes = prefixes << 8 * max(0, 8 - anchor_length * itemsize)
        keys = prefixes * GOLDEN_GAMMA & ~_POSITION_MASK | np.arange(
            len(prefixes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, n_candidates - covered):
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        boundaries = np.flatnonzero(
            np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        )
        anchors = (keys[boundaries[:-1]] & _POSITION_MASK) + offset
        yield from zip(
            (boundaries[:-1] + offset).tolist(),
            np.diff(boundaries).tolist(),
            anchors.tolist(),
        )
