"""Token file segments: consecutive documents whose token ids are stored as directly addressable codes.

All numbers are little-endian. A segment consists of the magic bytes, the section count and the byte length of
each section as 64-bit integers, and then the sections, each padded to a multiple of eight bytes:

1. the document ids (int64), their null mask (one byte each), and their token offsets (int64);
2. the distinct token ids (uint32), most frequent first. Codes are indices into this vocabulary, so frequent
   tokens need fewer levels;
3. the chunk width of each level (one byte each);
4. for each level: its chunks (bytes), continuation bitmap (uint64) and rank directory (uint32).
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm import addressable_codes
from footfall.llm.addressable_codes import Level
from footfall.llm.batches import Ragged, lengths_to_offsets

_MAGIC = b"TOKDAC01"


class Segment(NamedTuple):
    """An in-memory segment. A parsed segment holds zero-copy views of its source buffer."""

    doc_ids: pa.Array
    offsets: np.ndarray
    vocabulary: np.ndarray
    levels: list[Level]

    @classmethod
    def encode(cls, doc_ids: pa.Array, ids: Ragged) -> "Segment":
        counts = np.bincount(ids.values)
        vocabulary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        ranks = np.zeros(len(counts), np.uint32)
        ranks[vocabulary] = np.arange(len(vocabulary))
        levels = addressable_codes.encode(
            ranks[ids.values], addressable_codes.find_optimal_widths(counts[vocabulary])
        )
        return cls(doc_ids, ids.offsets, vocabulary.astype("<u4"), levels)

    @classmethod
    def parse(cls, buffer: pa.Buffer | bytes) -> "Segment":
        data = np.frombuffer(buffer, np.uint8)
        if data[:8].tobytes() != _MAGIC:
            raise ValueError("this is not a token segment")
        n_sections = int(data[8:16].view("<i8")[0])
        sizes = data[16 : 16 + 8 * n_sections].view("<i8")
        starts = 16 + 8 * n_sections + lengths_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(data):
            raise ValueError(
                f"a token segment of {starts[-1]} bytes was read as {len(data)}"
            )
        doc_ids, nulls, offsets, vocabulary, widths, *rest = (
            data[i : i + size] for i, size in zip(starts, sizes)
        )
        levels = [
            Level(int(width), chunks, bitmap.view("<u8"), directory.view("<u4"))
            for width, (chunks, bitmap, directory) in zip(
                widths, itertools.batched(rest, 3)
            )
        ]
        doc_ids = pa.array(doc_ids.view("<i8"), mask=nulls.view(bool))
        return cls(doc_ids, offsets.view("<i8"), vocabulary.view("<u4"), levels)

    def to_bytes(self) -> bytes:
        sections = [
            self.doc_ids.fill_null(0).to_numpy(),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.offsets,
            self.vocabulary,
            np.array([level.width for level in self.levels], np.uint8),
            *(
                array
                for level in self.levels
                for array in (level.chunks, level.bitmap, level.directory)
            ),
        ]
        header = np.array(
            [len(sections), *(section.nbytes for section in sections)], "<i8"
        )
        return _MAGIC + b"".join(
            part.tobytes() + bytes(-part.nbytes % 8) for part in (header, *sections)
        )

    def ids(self) -> Ragged:
        """Decode the token ids of each document."""
        return Ragged(
            self.vocabulary[addressable_codes.decode(self.levels, self.offsets[-1])],
            self.offsets,
        )

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions in the segment, without decoding the rest."""
        return self.vocabulary[addressable_codes.access(self.levels, positions)]
