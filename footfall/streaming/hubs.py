"""Salting for skewed spot and district keys. Stateful streams run without AQE and its skew handling.

A hot key can appear at any time, so every key is salted by a fixed factor regardless of the data seen so far.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import (
    SALT,
    fits_broadcast,
    replicate_for_salts,
    with_salt,
)

ROW_ID = "row_id"


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a row ID that distinguishes source rows, including duplicates, and is stable across batch replays."""
    return df.withColumn(
        ROW_ID, F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )


def join_static(
    stream: DataFrame, lookup: DataFrame, key: str, num_salts: int
) -> DataFrame:
    """Join a stream with row IDs to a static lookup, using a salted join if the lookup is too large to broadcast."""
    if fits_broadcast(lookup):
        return stream.join(F.broadcast(lookup), key)
    return (
        with_salt(stream, F.col(ROW_ID), num_salts)
        .join(replicate_for_salts(lookup, num_salts), [key, SALT])
        .drop(SALT)
    )
