"""Represent texts as bags (multisets) of hashed word shingles."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from footfall.llm.hashing import GOLDEN_GAMMA, derive_hash, mix64
from footfall.llm.words import WordEncoder, get_worker_encoder


def build_shingle_bags(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's lowercased ``width``-word shingles, including duplicates.

    Words are split on whitespace. A text with fewer than ``width`` words, even an empty one, yields one shingle.
    """
    return [
        _hash_shingles(words, width)
        for words in get_worker_encoder(_build_word_hasher).encode(texts).rows()
    ]


def bag_to_set(bag: np.ndarray) -> np.ndarray:
    """Map each shingle occurrence to a distinct element, so set Jaccard similarity equals the bags' weighted Jaccard."""
    return derive_hash(bag, np.arange(len(bag)) - np.searchsorted(bag, bag))


def weighted_jaccard(one: np.ndarray, other: np.ndarray) -> float:
    """Return the weighted Jaccard similarity of two bags: the sum of minimum counts over the sum of maximum counts."""
    intersection_size = len(
        np.intersect1d(bag_to_set(one), bag_to_set(other), assume_unique=True)
    )
    return intersection_size / (len(one) + len(other) - intersection_size)


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    shingles = np.zeros(max(1, len(word_hashes) - width + 1), np.uint64)
    for offset in range(min(width, len(word_hashes))):
        shingles = (
            shingles * GOLDEN_GAMMA + word_hashes[offset : offset + len(shingles)]
        )
    return np.sort(mix64(shingles))


def _build_word_hasher() -> WordEncoder:
    def hash_words(pieces: list[str]) -> list[list[int]]:
        return [
            [xxh3_64_intdigest(word.encode()) for word in piece.lower().split()]
            for piece in pieces
        ]

    return WordEncoder(hash_words, np.uint64)
