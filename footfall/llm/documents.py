"""Document keys, and helpers for joining results back to documents with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import fits_broadcast

# Non-null composite key. It orders documents by id, nulls last, and distinguishes different texts
# with the same id. Rows with the same id and text share a key.
DOC_KEY_COLUMNS = ["doc_order", "doc_hash"]

_MAX_LONG = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def key_columns() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS``."""
    return [
        F.coalesce(doc_id(), F.lit(_MAX_LONG)).alias(DOC_KEY_COLUMNS[0]),
        F.xxhash64(doc_id(), text_or_empty()).alias(DOC_KEY_COLUMNS[1]),
    ]


def wrap_with_key(docs_df: DataFrame) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and the input nested in a ``row`` struct, avoiding clashes with internal columns."""
    return docs_df.select(*key_columns(), F.struct("*").alias("row"))


def join_by_key(
    rows: DataFrame, notes: DataFrame, how: str, on: list[str] = DOC_KEY_COLUMNS
) -> DataFrame:
    """Join on the document key, broadcasting ``notes`` if it is small enough, to avoid shuffling the texts."""
    return rows.join(F.broadcast(notes) if fits_broadcast(notes) else notes, on, how)
