"""Repartitioning by day, so that a join or aggregation shares one shuffle with the partitioned write after it."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_PART = "day_part"

_MAX_FILES_PER_DAY = 2

# Avoids another shuffle when both sides of a join are already co-partitioned on a subset of the join keys.
SUBSET_KEY_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Keeps input splits small: a task sorts its rows before a partitioned write, which takes about 30x their file size.
NO_SHUFFLE_WRITE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}
# Runs each batch of ``aggregate_in_day_batches`` in its own task, with all tasks sharing the same generated code.
DAY_BATCH_CONF = {
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


@dataclass(frozen=True)
class DayLayout:
    """Partitioning scheme that splits each day into ``parts`` hash buckets, spread over ``tasks`` partitions."""

    day: str
    parts: int
    tasks: int

    def deal(self, df: DataFrame, key: str) -> DataFrame:
        """Add the ``DAY_PART`` bucket column and repartition, co-locating rows with the same day and ``key``."""
        bucketed = df.select(
            F.pmod(F.xxhash64(key), F.lit(self.parts)).alias(DAY_PART), "*"
        )
        return bucketed.repartition(self.tasks, self.day, DAY_PART)


def plan_day_layout(
    df: DataFrame, day_col: str, rows_per_task: int = 500_000
) -> DayLayout | None:
    """Plan a layout that scales the number of tasks, rather than their size, with the data. Eagerly counts rows per day.

    Returns ``None`` if the input is empty, or if one day exceeds both ``rows_per_task`` and a core's share of the rows.
    A hot key in that day could cause a straggler, so such skew is better left to adaptive query execution (AQE).
    """
    day_counts = [count for _, count in df.groupBy(day_col).count().collect()]
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not day_counts or max(day_counts) > max(
        rows_per_task, sum(day_counts) / num_cores
    ):
        return None
    buckets_per_day = math.ceil(max(day_counts) / rows_per_task)
    num_tasks = max(3 * num_cores, math.ceil(sum(day_counts) / rows_per_task))
    return DayLayout(
        day_col, buckets_per_day, min(num_tasks, buckets_per_day * len(day_counts))
    )


def is_clustered_by_day(
    df: DataFrame, day_col: str, rows_per_file: int = 100_000
) -> bool:
    """Return whether writing without a shuffle would produce either few files per day or large files.

    This holds for tables loaded in chronological order. Triggers a job to count the days in each partition.
    """
    file_row_counts = (
        df.select(day_col, F.spark_partition_id().alias("task"))
        .groupBy(day_col, "task")
        .count()
    )
    num_files, num_days, num_rows = file_row_counts.agg(
        F.count("*"), F.count_distinct(F.struct(day_col)), F.sum("count")
    ).first()
    return num_files <= max(
        _MAX_FILES_PER_DAY * num_days, (num_rows or 0) / rows_per_file
    )


def aggregate_in_day_batches(
    df: DataFrame,
    day_col: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    rows_per_task: int = 2_000_000,
) -> DataFrame | None:
    """Apply a per-day aggregation to a table partitioned by day, without a shuffle.

    Each task reads a batch of whole days totalling at most ``rows_per_task`` rows. Returns ``None`` if the table is
    empty, or if an oversized day or a null date makes a shuffle necessary. Evaluate the result with ``DAY_BATCH_CONF``.
    """
    day_counts = dict(df.groupBy(day_col).count().collect())
    if not day_counts or None in day_counts or max(day_counts.values()) > rows_per_task:
        return None
    target_size = min(
        rows_per_task,
        sum(day_counts.values()) / df.sparkSession.sparkContext.defaultParallelism,
    )
    batches, batch_size = [[]], 0
    for day, count in sorted(day_counts.items()):
        if batch_size >= target_size or batch_size + count > rows_per_task:
            batches.append([])
            batch_size = 0
        batches[-1].append(day)
        batch_size += count
    batch_dfs = (
        df.filter(F.col(day_col).between(days[0], days[-1])).coalesce(1)
        for days in batches
    )
    return reduce(lambda left, right: left.union(right), map(aggregate_fn, batch_dfs))
