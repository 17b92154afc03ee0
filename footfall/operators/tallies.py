"""Tallies: partial aggregates for computing means, which can be weighted, joined and merged.

A tally has ``row_count``, plus ``<value>_sum`` and ``<value>_count`` for each value column. This allows a mean over a
many-to-many join without materializing the joined rows. All are doubles, so multiplying weights cannot overflow.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_with_fanout, join_large, join_lookup

# Keys with up to this many lookup matches are joined directly. Above that, rows are aggregated before the join.
MAX_FANOUT = 4
# Up to this many high-fanout keys are inlined in the plan, to avoid shuffling a large table just to join with them.
_MAX_COLLECTED_KEYS = 1000


def compute_tallies(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    weight_expr: str = "1",
) -> DataFrame:
    """Aggregate rows into one tally per key, weighting each row by the SQL expression ``weight_expr``."""
    contributions = _row_contribution_exprs(value_cols, weight_expr)
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in contributions.items())
    )


def find_high_fanout_keys(lookup: DataFrame, key: str) -> DataFrame | None:
    """Return the values of ``key`` with more than ``MAX_FANOUT`` rows, or ``None`` in the usual case of no such values.

    The lookup is evaluated eagerly, so that the usual plan avoids a second scan of the large side.
    """
    keys_df = (
        lookup.groupBy(key)
        .count()
        .filter(F.isnotnull(key) & (F.col("count") > MAX_FANOUT))
        .select(key)
    )
    collected = keys_df.limit(_MAX_COLLECTED_KEYS + 1).toArrow()
    if not collected.num_rows:
        return None
    return (
        keys_df
        if collected.num_rows > _MAX_COLLECTED_KEYS
        else lookup.sparkSession.createDataFrame(collected, keys_df.schema)
    )


def tally_joined(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    keys: Sequence[str],
    value_cols: Sequence[str],
    how: str = "inner",
    deal: Callable[[DataFrame], DataFrame] = lambda df: df,
    pack: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute the tallies of ``df`` joined with a lookup, weighting each joined row by the lookup's ``weight`` column.

    ``keys`` may come from either side. A join key skewed on both sides costs the sum of its row counts, not the product.
    ``deal`` may repartition the rows for the final aggregation, by a subset of ``keys`` or by a key column it adds.
    ``pack`` may compact the rows before the join. ``deal`` must then unpack them and preserve nulls.
    """
    weight_expr = "coalesce(weight, 1)"
    high_fanout_keys = find_high_fanout_keys(lookup, on)
    if high_fanout_keys is None:
        return compute_tallies(
            deal(join_lookup(pack(df), lookup, on, how)), keys, value_cols, weight_expr
        )
    input_keys = [key for key in keys if key in df.columns or key in lookup.columns]
    left_keys = [key for key in input_keys if key not in lookup.columns]
    partial_tallies = compute_tallies(
        join_lookup(df, high_fanout_keys, on), [on, *left_keys], value_cols
    )
    weighted_tallies = scale_tallies(
        join_with_fanout(
            partial_tallies, join_lookup(lookup, high_fanout_keys, on), on, left_keys
        ),
        "weight",
    )
    low_fanout_df = join_lookup(
        join_lookup(pack(df), high_fanout_keys, on, "left_anti"), lookup, on, how
    )
    # Nest the precomputed tallies in a struct column, so that the other rows are processed just as they would be alone.
    high_fanout_df = weighted_tallies.select(
        *(key for key in input_keys if key in low_fanout_df.columns),
        F.struct("*").alias("ready"),
    )
    combined = deal(low_fanout_df.unionByName(high_fanout_df, allowMissingColumns=True))
    row_exprs = {
        key: key for key in input_keys if key not in low_fanout_df.columns
    } | _row_contribution_exprs(value_cols, weight_expr)
    merged_exprs = [
        f"IF(ready IS NULL, {expr}, ready.{name}) AS {name}"
        for name, expr in row_exprs.items()
    ]
    return merge_tallies(
        combined.selectExpr(
            *(key for key in keys if key not in row_exprs), *merged_exprs
        ),
        keys,
    )


def scale_tallies(tallies: DataFrame, weight_col: str) -> DataFrame:
    """Multiply every sum and count by ``weight_col``, then drop that column."""
    return tallies.withColumns(
        {name: F.expr(f"{name} * {weight_col}") for name in _get_tally_columns(tallies)}
    ).drop(weight_col)


def join_tallies(
    left: DataFrame, right: DataFrame, on: list[str], keys: Sequence[str]
) -> DataFrame:
    """Join two sets of tallies, returning ``keys`` and the sums and counts that joining their source rows would give."""
    left = left.withColumnRenamed("row_count", "left_rows")
    right = right.withColumnRenamed("row_count", "right_rows")
    sides = {"right_rows": left, "left_rows": right}
    scaled_exprs = [
        f"{name} * {multiplier} AS {name}"
        for multiplier, side in sides.items()
        for name in _get_tally_columns(side)
    ]
    return join_large(left, right, on).selectExpr(*keys, *scaled_exprs)


def merge_tallies(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the tallies into one row per key."""
    return tallies.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _get_tally_columns(tallies))
    )


def compute_means(
    tallies: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and the mean of each value column, which is null if all its inputs were null."""
    return tallies.selectExpr(
        *keys,
        *(f"try_divide({name}_sum, {name}_count) AS {name}" for name in value_cols),
    )


def _row_contribution_exprs(
    value_cols: Sequence[str], weight_expr: str
) -> dict[str, str]:
    """Map each tally column to the SQL expression for a single row's contribution to it."""
    weight_expr = f"double({weight_expr})"
    sums = {f"{name}_sum": f"{name} * {weight_expr}" for name in value_cols}
    counts = {
        f"{name}_count": f"IF({name} IS NULL, 0, {weight_expr})" for name in value_cols
    }
    return {"row_count": weight_expr, **sums, **counts}


def _get_tally_columns(tallies: DataFrame) -> list[str]:
    return [name for name in tallies.columns if name.endswith(("_sum", "_count"))]
