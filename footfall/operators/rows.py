"""Operators for selecting, deduplicating, upserting and unioning rows."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import join_lookup


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but can't inline
    the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    return df.withColumn(
        count_col, F.explode(F.array_repeat(F.lit(True), F.col(count_col).cast("int")))
    ).drop(count_col)


def collapse_adjacent_rows(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Collapse each run of adjacent rows that differ only in ``value_cols`` into one row with ``<name>_list`` arrays.

    Needs no shuffle or sort. ``expand_collapsed_rows`` restores the rows for any input order, which only affects
    the compression ratio.
    """
    key_cols = [name for name in df.columns if name not in value_cols]
    schema = df.select(
        *key_cols, *(F.array(name).alias(f"{name}_list") for name in value_cols)
    ).schema

    def collapse_batches(batches):
        for batch in filter(len, batches):
            is_run_start = np.arange(len(batch)) == 0
            for column in batch.select(key_cols).columns:
                current, previous = column[1:], column[:-1]
                differs = pc.coalesce(
                    pc.not_equal(current, previous),
                    pc.xor(current.is_null(), previous.is_null()),
                )
                is_run_start[1:] |= differs.to_numpy(zero_copy_only=False)
            run_starts = np.flatnonzero(is_run_start)
            offsets = pa.array(np.append(run_starts, len(batch)), pa.int32())
            list_arrays = [
                pa.ListArray.from_arrays(offsets, batch[name]) for name in value_cols
            ]
            yield pa.record_batch(
                [*batch.select(key_cols).take(run_starts).columns, *list_arrays],
                schema.names,
            )

    return df.mapInArrow(collapse_batches, schema.toNullable())


def expand_collapsed_rows(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Reverse ``collapse_adjacent_rows``. Rows with null or empty arrays are kept, with null values."""
    first_col, *other_cols = value_cols
    exploded = df.select(
        "*", F.posexplode_outer(f"{first_col}_list").alias("_at", first_col)
    )
    expanded = exploded.withColumns(
        {name: F.get(f"{name}_list", "_at") for name in other_cols}
    )
    return expanded.drop("_at", *(f"{name}_list" for name in value_cols))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregation so that hot keys are reduced map-side, before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank_no``.

    Spark optimizes this pattern into a per-partition top-k, which avoids shuffling entire groups.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def subtract_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other``, using null-safe equality.

    Implements ``subtract`` as a single aggregation, which deduplicates before the shuffle and avoids a sort.
    """
    combined = union_by_name(
        df.withColumn("seen", F.lit(False)), other.withColumn("seen", F.lit(True))
    )
    return (
        combined.groupBy(*df.columns)
        .agg(F.max("seen").alias("seen"))
        .filter(~F.col("seen"))
        .drop("seen")
    )


def get_replaced_rows(target: DataFrame, batch: DataFrame, key: Column) -> DataFrame:
    """Return the rows of ``target`` whose key appears in ``batch``."""
    return _join_on_batch_keys(target, batch, key, "left_semi")


def delete_insert(target: DataFrame, batch: DataFrame, key: Column) -> DataFrame:
    """Upsert by dropping ``target`` rows whose key appears in ``batch`` and appending ``batch``, including duplicates."""
    return _join_on_batch_keys(target, batch, key, "left_anti").unionByName(batch)


def _join_on_batch_keys(
    target: DataFrame, batch: DataFrame, key: Column, how: str
) -> DataFrame:
    batch_keys = batch.select(key.alias("batch_key")).distinct()
    return join_lookup(target, batch_keys, key == F.col("batch_key"), how)
