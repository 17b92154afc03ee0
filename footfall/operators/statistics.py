"""Grouped correlation, ranking and regression, built on aggregations to scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import join_lookup
from footfall.storage.scratch import materialize

# Relative differences below this tolerance are treated as floating-point error.
VARIANCE_TOLERANCE = 1e-12
MIN_PAIRS = 3

_COLLINEARITY_TOLERANCE = 1e-10
_BUCKETS_PER_LOG_UNIT = 1024


def has_variance(value_col: str) -> Column:
    """Return an aggregate expression that is true if the column varies by more than ``VARIANCE_TOLERANCE`` (relative)."""
    return F.expr(
        f"max({value_col}) - min({value_col}) > {VARIANCE_TOLERANCE} * greatest(abs(max({value_col})), abs(min({value_col})))"
    )


def pearson(
    rows: DataFrame, groups: Sequence[str], x: str, y: str, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Return the number of non-null ``pairs`` and their Pearson ``correlation`` for each group.

    The correlation is null if there are fewer than ``min_pairs`` pairs or either variable is constant.
    """
    is_complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    paired = rows.select(
        *groups,
        F.when(is_complete, F.col(x)).alias("x"),
        F.when(is_complete, F.col(y)).alias("y"),
    )
    coefficient = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    is_defined = (F.count("x") >= min_pairs) & has_variance("x") & has_variance("y")
    return paired.groupBy(*groups).agg(
        F.count("x").alias("pairs"),
        F.when(
            is_defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient))
        ).alias("correlation"),
    )


def mid_ranks(
    value_counts: DataFrame,
    groups: Sequence[str],
    value_col: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Rank the distinct values in each group, adding ``<count_col>_rank`` for each frequency column in ``count_cols``.

    Ties get their average rank, and ranks are centred to have a mean of zero.
    A plain window would sort an entire group in one task. Instead, values are ranked within narrow log-scale
    buckets and then offset by the number of rows in the preceding buckets.
    """
    value = F.col(value_col)
    bucket_keys = [*groups, "bucket"]
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = value_counts.withColumn("bucket", F.zeroifnull(bucket))

    def count_preceding(
        count_col: str, window_keys: Sequence[str], order_col: str
    ) -> Column:
        running_window = (
            Window.partitionBy(*window_keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(count_col).over(running_window) - F.col(count_col)

    def bucket_offset(count_col: str) -> Column:
        return (
            count_preceding(count_col, groups, "bucket")
            - F.sum(count_col).over(Window.partitionBy(*groups)) / 2
        )

    def centred_rank(count_col: str) -> Column:
        return (
            F.col(f"{count_col}_start")
            + F.col(f"{count_col}_local")
            + F.col(count_col) / 2
        )

    bucket_counts = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(count_col).alias(count_col) for count_col in count_cols)
    )
    offsets = bucket_counts.select(
        *bucket_keys,
        *(
            bucket_offset(count_col).alias(f"{count_col}_start")
            for count_col in count_cols
        ),
    )
    local_ranks = bucketed.withColumns(
        {
            f"{count_col}_local": count_preceding(count_col, bucket_keys, value_col)
            for count_col in count_cols
        }
    )
    ranks = [
        centred_rank(count_col).alias(f"{count_col}_rank") for count_col in count_cols
    ]
    return local_ranks.join(offsets, bucket_keys, "left").select(
        *value_counts.columns, *ranks
    )


def spearman(
    rows: DataFrame, groups: Sequence[str], x: str, *ys: str, label: str | None = None
) -> DataFrame:
    """Return the Spearman rank correlation of ``x`` with each of ``ys``, with the same columns as ``pearson``.

    If given, ``label`` names an extra column that identifies the ``y`` of each row. The ranks of ``ys`` are summed per
    value of ``x``, so they all share one sort by ``x``. ``rows`` is scanned several times. Group keys must not be null.
    """
    y_values = (
        rows.dropna(subset=x)
        .unpivot(list(groups), list(ys), "y_name", "y_value")
        .dropna(subset="y_value")
    )
    y_counts = y_values.groupBy(*groups, "y_name", "y_value").count()
    y_ranks = materialize(
        mid_ranks(y_counts, [*groups, "y_name"], "y_value", ["count"]).drop("count"),
        "ranks",
    )
    per_x_aggs = []
    per_group_aggs = []
    result_structs = []
    for y in ys:
        ranks = y_ranks.filter(F.col("y_name") == y).selectExpr(
            *groups, f"y_value AS {y}", f"count_rank AS {y}_rank"
        )
        rows = join_lookup(rows, ranks, [*groups, y], "left")
        rank = f"IF({x} IS NULL, NULL, {y}_rank)"
        per_x_aggs += [
            f"count({rank}) AS {y}_n",
            f"sum({rank}) AS {y}_sum",
            f"sum({rank} * {rank}) AS {y}_squares",
        ]
        denominator = f"sqrt(sum({y}_n * {y}_n_rank * {y}_n_rank) * sum({y}_squares))"
        per_group_aggs += [
            f"sum({y}_n) AS {y}_n",
            f"try_divide(sum({y}_n_rank * {y}_sum), {denominator}) AS {y}_r",
        ]
        correlation = f"IF({y}_n >= {MIN_PAIRS} AND {y}_r IS NOT NULL, greatest(-1D, least(1D, {y}_r)), NULL)"
        result_structs.append(
            f"struct('{y}' AS y_name, coalesce({y}_n, 0) AS pairs, {correlation} AS correlation)"
        )
    per_x_stats = rows.groupBy(*groups, x).agg(*map(F.expr, per_x_aggs))
    result = (
        mid_ranks(per_x_stats, groups, x, [f"{y}_n" for y in ys])
        .groupBy(*groups)
        .agg(*map(F.expr, per_group_aggs))
    )
    result = result.selectExpr(*groups, f"inline(array({', '.join(result_structs)}))")
    return result.withColumnRenamed("y_name", label) if label else result.drop("y_name")


def least_squares(
    rows: DataFrame, groups: Sequence[str], outcome: str, predictors: Sequence[str]
) -> DataFrame:
    """Regress ``outcome`` on a few predictors per group, returning ``row_count``, ``intercept`` and a slope for each.

    A single aggregation computes the covariances, and Gauss-Jordan elimination on those columns solves all groups
    at once. Coefficients are null where there is no unique solution. Input values must not be null.
    """
    variables = [*predictors, outcome]
    num_predictors = len(predictors)
    cells = [(i, j) for i in range(num_predictors) for j in range(num_predictors + 1)]
    equations = rows.groupBy(*groups).agg(
        F.count("*").alias("row_count"),
        *(F.avg(name).alias(f"mean{i}") for i, name in enumerate(variables)),
        *(
            F.when(has_variance(name), F.var_pop(name) * _COLLINEARITY_TOLERANCE).alias(
                f"floor{i}"
            )
            for i, name in enumerate(predictors)
        ),
        *(
            F.covar_pop(variables[min(i, j)], variables[max(i, j)]).alias(f"c{i}_{j}")
            for i, j in cells
        ),
    )
    for p in range(num_predictors):
        # A near-zero pivot becomes null, which propagates to every coefficient.
        pivot = f"IF(c{p}_{p} > floor{p}, c{p}_{p}, NULL)"
        equations = equations.withColumns(
            {
                f"c{i}_{j}": F.expr(
                    f"c{p}_{j} / {pivot}"
                    if i == p
                    else f"c{i}_{j} - c{i}_{p} * c{p}_{j} / {pivot}"
                )
                for i, j in cells
                if j > p
            }
        )
    explained_mean = " + ".join(
        f"c{i}_{num_predictors} * mean{i}" for i in range(num_predictors)
    )
    slopes = [f"c{i}_{num_predictors} AS {name}" for i, name in enumerate(predictors)]
    return equations.selectExpr(
        *groups,
        "row_count",
        f"mean{num_predictors} - ({explained_mean}) AS intercept",
        *slopes,
    )
