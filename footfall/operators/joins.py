"""Join strategies for cases where both sides grow with the data and the join keys may be heavily skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALT = "salt"

_KEY_HASH = "key_hash"
_MAX_LOOKUP_REPLICAS = 256
_HASHED_BYTES_PER_TASK = 16 * 1024**2


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, before adaptive query execution (AQE) coalesces partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources. A source of unknown size counts as extremely large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def estimate_num_partitions(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate a partition count from the source size, or use the session's shuffle partitions if it is unknown."""
    spark = rows.sparkSession
    source_bytes = estimate_source_bytes(rows)
    if source_bytes >= 2**63 - 1:
        return get_shuffle_partitions(spark)
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(source_bytes / bytes_per_task)
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Whether the tables behind a lookup together stay within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark takes a join of two lookups to be as large as their product, and would shuffle the large side
    before it finds out better. This check holds for lookups that don't outgrow the tables they come from.
    """
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_source_bytes(lookup) <= threshold


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup, using a broadcast join if it fits and an AQE skew join otherwise.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on that partitioning, so the join's partitioning is isolated from the rest of the plan.

    However, AQE detects skew by compressed size, and the rows of a hot key compress very well. So a shuffle hash join
    is used while each lookup partition fits in a hash table: it streams the large side without sorting or buffering.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    if estimate_source_bytes(lookup) <= _HASHED_BYTES_PER_TASK * get_shuffle_partitions(
        rows.sparkSession
    ):
        lookup = lookup.hint("shuffle_hash")
    if isinstance(on, Column):
        return rows.join(_clear_partitioning(lookup, lookup.columns), on, how)
    keys = [on] if isinstance(on, str) else on
    return _clear_partitioning(
        _clear_partitioning(rows, keys).join(
            _clear_partitioning(lookup, keys), keys, how
        ),
        keys,
    )


def join_large(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join two large DataFrames on keys with common prefixes, such as names that start with their province.

    A sort-merge join is fast only when the key's eight-byte sort prefix distinguishes rows, so a hash of the
    keys is prepended. Matching still uses the original keys. ``sorted_by`` lists additional join keys to place
    before the hash, so that each output partition is sorted by them.
    """
    left, right = (
        side.withColumn(_KEY_HASH, F.xxhash64(*on)) for side in (left, right)
    )
    return left.join(right, [*sorted_by, _KEY_HASH, *on], how).drop(_KEY_HASH)


def join_with_fanout(
    rows: DataFrame, lookup: DataFrame, key: str, distribute_by: Sequence[str]
) -> DataFrame:
    """Join a small DataFrame to a lookup that has many matches per key.

    AQE sizes partitions by input size and would run this join in a single task, so the rows are
    first repartitioned using ``distribute_by``, the columns that distinguish them.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if fits_broadcast(lookup):
        return rows.repartition(num_partitions, key, *distribute_by).join(
            F.broadcast(lookup), key
        )
    num_salts = min(num_partitions, _MAX_LOOKUP_REPLICAS)
    # A struct is never null, so the join pushes no not-null filter into ``rows``, which would prevent scan reuse.
    salted_key = F.struct(key, SALT)
    salted_rows = with_salt(rows, F.struct(*distribute_by), num_salts).withColumn(
        SALT, salted_key
    )
    replicated_lookup = (
        replicate_for_salts(lookup.dropna(subset=key), num_salts)
        .withColumn(SALT, salted_key)
        .drop(key)
    )
    return (
        salted_rows.repartition(num_partitions, SALT)
        .join(replicated_lookup.hint("merge"), SALT)
        .drop(SALT)
    )


def with_salt(
    rows: DataFrame, row_id: Column, num_salts: int, salt_col: str = SALT
) -> DataFrame:
    """Add a salt column that distributes the rows over ``num_salts`` values.

    ``row_id`` must be deterministic across task retries, and should differ between duplicate rows.
    """
    return rows.withColumn(salt_col, F.pmod(F.hash(row_id), F.lit(num_salts)))


def replicate_for_salts(
    rows: DataFrame, num_salts: int, salt_col: str = SALT
) -> DataFrame:
    """Replicate each row once per salt value, for the other side of a salted join."""
    return rows.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )


def _clear_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap each key in a no-op expression so that the planner discards any known partitioning on it."""
    return rows.withColumns({key: F.greatest(key, key) for key in keys})
