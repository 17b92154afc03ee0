"""Operators on daily time series: at most one row per day, so series length is bounded by the date range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName


def collect_distinct_days(df: DataFrame, day_col: ColumnOrName) -> set[date | None]:
    """Collect the distinct days to the driver. The result includes ``None`` if any row has a null date."""
    return {day for (day,) in df.select(day_col).distinct().collect()}


def find_series_gaps(
    df: DataFrame, series_keys: Sequence[str], day_col: str
) -> DataFrame:
    """Return the missing date ranges between consecutive rows of each series, as ``gap_start`` and ``gap_end``."""
    previous_day = F.lag(day_col).over(
        Window.partitionBy(*series_keys).orderBy(day_col)
    )
    return _gaps_between_days(
        df.select(
            *series_keys, previous_day.alias("before"), F.col(day_col).alias("after")
        ),
        series_keys,
    )


def find_global_gaps(df: DataFrame, day_col: str) -> DataFrame:
    """Return the date ranges with no rows in any series, as ``gap_start`` and ``gap_end``."""
    sorted_days = (
        df.select(day_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(day_col)).alias("days"))
    )
    day_pairs = F.transform("days", lambda day, i: F.struct(day, F.get("days", i + 1)))
    return _gaps_between_days(
        sorted_days.select(F.inline(day_pairs).alias("before", "after")), []
    )


def forward_fill(
    df: DataFrame,
    series_keys: Sequence[str],
    day_col: str,
    valid_on_col: str,
    max_days: int,
) -> DataFrame:
    """Repeat each row for its own day and up to ``max_days`` more, stopping before the next row of its series.

    The filled date goes in ``valid_on_col``, so an equi-join on it and the series keys acts as an as-of join.
    """
    next_day = F.lead(day_col).over(Window.partitionBy(*series_keys).orderBy(day_col))
    ranges = df.withColumn(
        valid_on_col, F.least(F.date_add(day_col, max_days), F.date_sub(next_day, 1))
    )
    return ranges.withColumn(valid_on_col, F.explode(F.sequence(day_col, valid_on_col)))


def _gaps_between_days(day_pairs: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    return day_pairs.filter(F.datediff("after", "before") > 1).select(
        *series_keys,
        F.date_add("before", 1).alias("gap_start"),
        F.date_sub("after", 1).alias("gap_end")
    )
