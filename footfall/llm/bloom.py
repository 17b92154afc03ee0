"""A size-bounded Bloom filter over well-mixed 64-bit hashes, built with Spark and probed with NumPy."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import Batches, Columns, map_batches

# Caps the filter at 32 MB. Larger inputs only increase the false positive rate.
_MAX_WORDS = 1 << 22
# The low bits of a hash select a word, and the six bits at each of these shifts select one bit in that word.
_HASH_SHIFTS = (58, 52, 46)


def build_filter(hashes_df: DataFrame, column: str) -> np.ndarray:
    """Build a Bloom filter from the hashes in ``column`` and return it as an array of 64-bit words."""
    words = np.zeros(min(_MAX_WORDS, 2 << hashes_df.count().bit_length()), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
        for shift in _HASH_SHIFTS
    )
    word_index = F.col(column).bitwiseAND(len(words) - 1).alias("place")
    word_masks = (
        hashes_df.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
    return words.view(np.uint64)


def probe_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that match the filter, including any false positives."""
    probed_words = words[hashes.view(np.int64) & (len(words) - 1)]
    hits = np.flatnonzero(probed_words >> (hashes >> _HASH_SHIFTS[0]) & 1 == 1)
    for shift in _HASH_SHIFTS[1:]:
        hits = hits[probed_words[hits] >> (hashes[hits] >> shift & 63) & 1 == 1]
    return hits


def bloom_prefilter(probe_df: DataFrame, build_df: DataFrame, column: str) -> DataFrame:
    """Keep the rows of ``probe_df`` whose ``column`` hash may occur in ``build_df``, to reduce a join's shuffle."""
    bloom = probe_df.sparkSession.sparkContext.broadcast(build_filter(build_df, column))

    def filter_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            hits = probe_filter(bloom.value, batch[column].to_numpy().view(np.uint64))
            yield {name: batch[name].take(hits) for name in batch.column_names}

    return map_batches(probe_df, filter_batches, probe_df.schema.toDDL())
