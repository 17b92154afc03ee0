"""Helpers for running NumPy over Arrow batches sized by bytes rather than by row count."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 1024**2

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, pa.Array | np.ndarray | list]


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, binaries: pa.Array, dtype: np.dtype | type | str = np.uint8
    ) -> "Ragged":
        """View an Arrow binary array as rows of ``dtype`` values. The array must not contain nulls."""
        binaries = binaries.cast(pa.large_binary())
        _, offsets, data = binaries.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(binaries) + 1, 8 * binaries.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return the rows as an Arrow binary array without copying the values."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def ended_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to every row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def slice_by_bytes(binaries: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(binaries).to_numpy())
    start = 0
    while start < len(binaries):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_bytes(
    batches: Batches, column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, or a single oversized row."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_bytes(batch[column], max_bytes)
        )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns, casting them to ``schema``."""
    _add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )

    return df.mapInArrow(run, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that operates on Arrow arrays."""
    _add_package_to_worker_path(spark)
    return F.arrow_udf(func, return_type)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the workers' ``PYTHONPATH``, in case it is neither installed nor shipped."""
    environment = spark.sparkContext.environment
    package_root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if package_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, package_root])
