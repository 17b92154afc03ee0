"""Encode texts word by word with a cache, so the expensive encoding runs once per distinct word."""

import itertools
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.batches import (
    BATCH_BYTES,
    Ragged,
    slice_by_bytes,
    lengths_to_offsets,
    concat_ranges,
)

_REMEMBERED_BYTES = 16 * 1024**2
_BYTES_PER_CALL = 64 * 1024

# The last two UTF-8 bytes of each non-ASCII whitespace character. Older Unicode versions include U+180E.
_UNICODE_SPACES = [chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()] + [
    "\u180e"
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES
]


def find_word_starts(texts: Ragged) -> np.ndarray:
    """Return the offsets that split UTF-8 texts into words, each including its leading whitespace.

    Boundaries fall between a non-whitespace character and a following space or line break, and between texts.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == 0x20) | (data[1:] == 0x0A) | (data[1:] == 0x0D)
    ) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """Encode a text by concatenating the codes of its words.

    ``encode_words`` returns the codes for a batch of words and is called only on cache misses.
    When the cache is full, the newest entries are evicted, since the earliest words are usually the most frequent.
    If ``cut`` is false, each text is treated as a single word.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[Sequence[int]]],
        dtype: type,
        cut: bool = True,
    ):
        self._code_words = encode_words
        self._cut = cut
        self._words = pa.array([], pa.large_binary())
        self._codes = Ragged(np.empty(0, dtype), np.zeros(1, np.int64))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of codes in each text without materializing the encoded texts."""
        words, text_offsets = self._words_of(texts)
        lengths = [
            np.empty(0, np.int64),
            *(lengths for _, lengths in self._looked_up(words)),
        ]
        return np.diff(lengths_to_offsets(np.concatenate(lengths))[text_offsets])

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the codes of each text."""
        words, text_offsets = self._words_of(texts)
        codes = [self._codes.values[:0]]
        all_lengths = [np.empty(0, np.int64)]
        for starts, lengths in self._looked_up(words):
            codes.append(self._codes.values[concat_ranges(starts, lengths)])
            all_lengths.append(lengths)
        return Ragged(
            np.concatenate(codes),
            lengths_to_offsets(np.concatenate(all_lengths))[text_offsets],
        )

    def _words_of(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        content = Ragged.from_binary(texts)
        starts = find_word_starts(content) if self._cut else np.unique(content.offsets)
        return Ragged(content.values, starts).to_binary(), np.searchsorted(
            starts, content.offsets
        )

    def _looked_up(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cache offsets and lengths of the words' codes, one batch at a time."""
        for batch_slice in slice_by_bytes(words, BATCH_BYTES):
            self._make_room()
            batch = words[batch_slice].dictionary_encode()
            cache_to_batch = (
                pc.index_in(self._words, value_set=batch.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            hits = np.flatnonzero(cache_to_batch >= 0)
            slots = np.full(len(batch.dictionary), -1)
            slots[cache_to_batch[hits]] = hits
            misses = np.flatnonzero(slots < 0)
            slots[misses] = len(self._words) + np.arange(len(misses))
            self._remember(batch.dictionary.take(misses))
            starts = self._codes.offsets[slots]
            ends = self._codes.offsets[slots + 1]
            indices = batch.indices.to_numpy()
            yield starts[indices], (ends - starts)[indices]

    def _remember(self, words: pa.Array) -> None:
        values = [self._codes.values]
        lengths = [self._codes.lengths]
        for batch_slice in slice_by_bytes(words, _BYTES_PER_CALL):
            codes = self._code_words(
                [
                    word.decode(errors="replace")
                    for word in words[batch_slice].to_numpy(False)
                ]
            )
            values.append(
                np.fromiter(itertools.chain.from_iterable(codes), values[0].dtype)
            )
            lengths.append(np.fromiter(map(len, codes), np.int64))
        self._words, self._codes = (
            pa.concat_arrays([self._words, words]),
            Ragged(np.concatenate(values), lengths_to_offsets(np.concatenate(lengths))),
        )

    def _make_room(self) -> None:
        ends = Ragged.from_binary(self._words).offsets[1:]
        if len(ends) and ends[-1] > _REMEMBERED_BYTES:
            n_retained = int(np.searchsorted(ends, _REMEMBERED_BYTES // 2))
            offsets = self._codes.offsets[: n_retained + 1]
            self._words, self._codes = self._words[:n_retained], Ragged(
                self._codes.values[: offsets[-1]], offsets
            )


@lru_cache(maxsize=1)
def get_worker_encoder(
    build: Callable[..., WordEncoder], *arguments: Hashable
) -> WordEncoder:
    """Return an encoder that is cached across tasks until the Python worker requests a different one."""
    return build(*arguments)
