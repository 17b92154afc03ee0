"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Level 0 stores the lowest bits of every value, level 1 the next bits of the values that need more, and so on. Each
level except the last has a continuation bitmap. The rank of a bit (the number of set bits before it) is the value's
index on the next level, and a directory of cumulative counts answers rank queries in constant time.
"""

from typing import NamedTuple

import numpy as np

_MAX_CHUNK_BITS = 8
_WORDS_PER_RANK_BLOCK = 8
# Each continuation flag costs one bit plus its amortized share of a 32-bit rank directory entry.
_CONTINUATION_BITS = 1 + 32 / (64 * _WORDS_PER_RANK_BLOCK)


class Level(NamedTuple):
    """One encoding level: packed ``width``-bit chunks, a continuation bitmap of 64-bit words and its rank directory."""

    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        byte, bit = np.divmod(indices * self.width, 8)
        return (
            (self.chunks[byte] | self.chunks[byte + 1].astype(np.int64) << 8) >> bit
        ) & ((1 << self.width) - 1)

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[indices // 64] >> (indices % 64).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each index."""
        word, bit = np.divmod(indices, 64)
        block = word // _WORDS_PER_RANK_BLOCK
        ranks = self.directory[block].astype(np.int64)
        for offset in range(_WORDS_PER_RANK_BLOCK - 1):
            block_word = block * _WORDS_PER_RANK_BLOCK + offset
            ranks += np.bitwise_count(self.bitmap[block_word]) * (block_word < word)
        return ranks + np.bitwise_count(
            self.bitmap[word] & ((np.uint64(1) << bit.astype(np.uint64)) - 1)
        )


def find_optimal_widths(counts: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, given that value ``i`` occurs ``counts[i]`` times."""
    max_bits = max(1, (len(counts) - 1).bit_length())
    best = {max_bits: (0.0, [])}
    for start in reversed(range(max_bits)):
        n_values = counts[1 << start if start else 0 :].sum()
        best[start] = min(
            (
                n_values * (end - start + _CONTINUATION_BITS * (end < max_bits))
                + best[end][0],
                [end - start, *best[end][1]],
            )
            for end in range(start + 1, min(max_bits, start + _MAX_CHUNK_BITS) + 1)
        )
    return best[0][1]


def encode(values: np.ndarray, widths: list[int]) -> list[Level]:
    """Encode unsigned integers of at most ``sum(widths)`` bits into levels."""
    levels = []
    for depth, width in enumerate(widths, 1):
        high_bits = values >> width
        continues = high_bits > 0
        bitmap = _build_bitmap(continues if depth < len(widths) else continues[:0])
        popcounts = (
            np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_RANK_BLOCK).sum(axis=1)
        )
        chunks = _pack_chunks(values & ((1 << width) - 1), width)
        levels.append(
            Level(
                width, chunks, bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")
            )
        )
        values = high_bits.compress(continues)
    return levels


def access(levels: list[Level], indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``. Each lookup reads only a few bytes from each level the value spans."""
    level, *next_levels = levels
    values = level.chunks_at(indices)
    if next_levels:
        continues = level.continues_at(indices)
        values[continues] |= (
            access(next_levels, level.rank(indices[continues])) << level.width
        )
    return values


def decode(levels: list[Level], count: int) -> np.ndarray:
    """Decode all ``count`` values sequentially, without rank queries."""
    level, *next_levels = levels
    values = _unpack_chunks(level.chunks, level.width, count)
    if next_levels:
        continued_indices = np.flatnonzero(
            np.unpackbits(level.bitmap.view(np.uint8), bitorder="little").view(bool)
        )
        values[continued_indices] |= (
            decode(next_levels, len(continued_indices)) << level.width
        )
    return values


def _build_bitmap(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % (8 * _WORDS_PER_RANK_BLOCK))).view("<u8")


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Pack eight chunks per ``width`` bytes, LSB first. A trailing padding byte makes two-byte reads always safe."""
    groups = np.pad(chunks.astype(np.uint8), (0, -len(chunks) % 8)).reshape(-1, 8)
    words = np.zeros(len(groups), "<u8")
    for i in range(8):
        words |= groups[:, i].astype(np.uint64) << (i * width)
    return np.append(words.view(np.uint8).reshape(-1, 8)[:, :width], np.uint8(0))


def _unpack_chunks(packed: np.ndarray, width: int, count: int) -> np.ndarray:
    groups = np.zeros((len(packed[:-1]) // width, 8), np.uint8)
    groups[:, :width] = packed[:-1].reshape(-1, width)
    words = groups.view("<u8").flatten()
    for i in range(8):
        groups[:, i] = words >> (i * width) & ((1 << width) - 1)
    return groups.ravel()[:count].astype(np.uint32)
