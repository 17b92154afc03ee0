"""Represent a batch of texts as sequences of byte-level or word-level symbols."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from footfall.llm.batches import Ragged, lengths_to_offsets
from footfall.llm.hashing import derive_hash, mix64


class ByteUnit:
    """Treat each byte as a symbol."""

    def __init__(self, texts: pa.Array):
        self._content = Ragged.from_binary(texts)

    def hashes(self) -> Ragged:
        """Return the symbol hashes of each text. Hashes are stable across batches."""
        return self._content

    def codes(self) -> np.ndarray:
        """Return all symbols as a flat array of small integer codes, collision-free within this batch."""
        return self._content.values

    def extents(
        self, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset within its text and the byte length of each symbol span."""
        return starts, counts


class WordUnit:
    """Treat each word, delimited by ASCII whitespace, as a symbol. Implements the ``ByteUnit`` interface."""

    def __init__(self, texts: pa.Array):
        self._data, self._offsets = Ragged.from_binary(texts)
        self._in_word = (self._data != 0x20) & (
            (self._data < 0x09) | (self._data > 0x0D)
        )
        continues_word = np.zeros(len(self._data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self._offsets] = False
        self._starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self._first_words = np.searchsorted(self._starts, self._offsets)

    def hashes(self) -> Ragged:
        padded = self._data.tobytes() + bytes(8)
        sizes = self._ends - self._starts
        uint64_view = np.ndarray(len(self._data), "<u8", padded, strides=1)
        hashes = derive_hash(
            mix64(
                uint64_view[self._starts]
                << (8 * np.maximum(0, 8 - sizes)).view(np.uint64)
            ),
            sizes,
        )
        # The first and last eight bytes cover most words; only longer words are hashed individually.
        over_8 = np.flatnonzero(sizes > 8)
        over_16 = np.flatnonzero(sizes > 16)
        hashes[over_8] = mix64(hashes[over_8] ^ uint64_view[self._ends[over_8] - 8])
        bounds = zip(self._starts[over_16].tolist(), self._ends[over_16].tolist())
        hashes[over_16] = np.fromiter(
            (xxh3_64_intdigest(padded[start:end]) for start, end in bounds), np.uint64
        )
        return Ragged(hashes, self._first_words)

    def codes(self) -> np.ndarray:
        words = Ragged(
            self._data[self._in_word], lengths_to_offsets(self._ends - self._starts)
        )
        return words.to_binary().dictionary_encode().indices.to_numpy()

    def extents(
        self, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._first_words[rows] + starts
        return (
            self._starts[starts] - self._offsets[rows],
            self._ends[starts + counts - 1] - self._starts[starts],
        )

    def covered(self, windows: pa.ListArray, length: int) -> pa.ListArray:
        """Return the merged byte ranges covered by each text's sorted window ranges, which may extend past its end."""
        rows = np.repeat(np.arange(len(windows)), windows.value_lengths().to_numpy())
        starts, ends = (
            bound.to_numpy().astype(np.int64) for bound in windows.flatten().flatten()
        )
        ends = np.minimum(ends + (length - 1), np.diff(self._first_words)[rows])
        in_bounds = starts + length <= ends
        rows, starts, ends = rows[in_bounds], starts[in_bounds], ends[in_bounds]
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (rows[:-1] != rows[1:]) | (ends[:-1] < starts[1:])
        rows, starts, ends = (
            rows[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
        )
        byte_starts, sizes = (
            extent.astype(np.int32)
            for extent in self.extents(rows, starts, ends - starts)
        )
        spans = pa.StructArray.from_arrays(
            [byte_starts, byte_starts + sizes], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(windows) + 1)), spans
        )


Unit = type[ByteUnit] | type[WordUnit]
