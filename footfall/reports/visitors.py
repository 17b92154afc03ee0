"""Visitor mix and trend reports. They use the current visitor counts and need no forecast data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import month_start, season
from footfall.functions.numbers import sum_where
from footfall.operators.rows import top_k_per_group
from footfall.plans.current_visits import (
    COUNT_KEY,
    DISTRICT,
    daily_totals,
    known_counts,
    model_current_visits,
    named_daily_totals,
)
from footfall.sources.inputs import read_table

# The ``visitor_type`` suffix that identifies each visitor category in the feed.
TYPE_SUFFIXES = {"local": "(a)", "nonlocal": "(b)", "foreign": "(c)"}


def compute_visitor_mix(current: DataFrame, districts: DataFrame) -> DataFrame:
    """Pivot visitor totals into local, non-local, foreign and other columns per province and month."""
    kind_cases = [
        F.when(F.col("visitor_type").endswith(suffix), kind)
        for kind, suffix in TYPE_SUFFIXES.items()
    ]
    kind = F.col("kind")
    outside_visitors = sum_where(kind.isin("nonlocal", "foreign"), "visitors")
    return (
        known_counts(current, districts)
        .withColumn("kind", F.coalesce(*kind_cases, F.lit("other")))
        .groupBy("province_name", month_start("visit_date").alias("month_start"))
        .agg(
            *(
                sum_where(kind == name, "visitors").alias(f"{name}_visitors")
                for name in (*TYPE_SUFFIXES, "other")
            ),
            F.try_divide(outside_visitors, F.sum("visitors")).alias("outside_share"),
        )
    )


def rank_top_districts(
    current: DataFrame, districts: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top ``size`` districts by mean visitors per season and visitor type."""
    group_cols = ["season", "visitor_type"]
    district_cols = ["district_code", "province_name", "district_name"]
    district_means = (
        known_counts(current, districts)
        .withColumn("season", season("visit_date"))
        .groupBy(*group_cols, *district_cols)
        .agg(F.count("*").alias("day_count"), F.avg("visitors").alias("mean_visitors"))
    )
    ranked = top_k_per_group(
        district_means,
        group_cols,
        [F.desc("mean_visitors"), F.asc("district_code")],
        size,
    )
    return ranked.select(
        *group_cols, "rank_no", *district_cols, "day_count", "mean_visitors"
    )


def compute_moving_averages(current: DataFrame) -> DataFrame:
    """Compute district daily totals with moving averages over 7 and 28 calendar days. Missing days are skipped."""
    district_window = Window.partitionBy("district_code").orderBy("day_no")
    columns = {}
    for window_days in (7, 28):
        trailing_window = district_window.rangeBetween(1 - window_days, 0)
        columns[f"mean_{window_days}d"] = F.avg("visitors").over(trailing_window)
        columns[f"days_{window_days}d"] = F.count("*").over(trailing_window).cast("int")
    columns["week_before"] = F.max("visitors").over(
        district_window.rangeBetween(-7, -7)
    )
    return (
        daily_totals(current)
        .withColumn("day_no", F.unix_date("visit_date"))
        .withColumns(columns)
        .drop("day_no")
    )


def compute_year_over_year(current: DataFrame, districts: DataFrame) -> DataFrame:
    """Compare each district's monthly mean with the same month of the most recent earlier year that has data.

    Districts are keyed by province and district name, so a series continues across a code change.
    Where both codes report counts, they are averaged.
    """
    monthly_means = (
        named_daily_totals(current, districts)
        .groupBy(*DISTRICT, month_start("visit_date").alias("month_start"))
        .agg(F.count("*").alias("day_count"), F.avg("visitors").alias("mean_visitors"))
    )
    month_window = Window.partitionBy(*DISTRICT, "month").orderBy("month_start")
    earlier_mean = F.lag("mean_visitors").over(month_window)
    comparison = monthly_means.withColumn("month", F.month("month_start")).withColumns(
        {
            "earlier_year": F.year(F.lag("month_start").over(month_window)),
            "earlier_mean": earlier_mean,
            "visitor_ratio": F.try_divide("mean_visitors", earlier_mean),
        }
    )
    return comparison.drop("month")


def detect_spikes(
    current: DataFrame, deviations: float = 6, min_days: int = 8
) -> DataFrame:
    """Return counts more than ``deviations`` median absolute deviations (MAD) from their group's median.

    Counts are grouped by district, visitor type and weekday. Each group has one row per week,
    so exact medians are cheap.
    """
    weekday_window = Window.partitionBy("district_code", "visitor_type", "weekday")
    residual = F.col("visitors") - F.col("median_visitors")
    mad = F.col("median_deviation")
    with_stats = (
        current.withColumn("weekday", F.weekday("visit_date"))
        .withColumns(
            {
                "median_visitors": F.median("visitors").over(weekday_window),
                "days": F.count("*").over(weekday_window),
            }
        )
        .withColumn("median_deviation", F.median(F.abs(residual)).over(weekday_window))
    )
    outliers = with_stats.filter(
        (F.col("days") >= min_days) & (mad > 0) & (F.abs(residual) > deviations * mad)
    )
    return outliers.select(
        *COUNT_KEY, "visitors", "median_visitors", mad, (residual / mad).alias("score")
    )


def report_visitor_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the visitor mix per province and month in ``data_dir``."""
    return compute_visitor_mix(
        model_current_visits(spark, data_dir), read_table(spark, data_dir, "districts")
    )


def report_top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten busiest districts per season and visitor type in ``data_dir``."""
    return rank_top_districts(
        model_current_visits(spark, data_dir), read_table(spark, data_dir, "districts")
    )


def visitor_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report moving averages of the daily visitor totals in ``data_dir``."""
    return compute_moving_averages(model_current_visits(spark, data_dir))


def visitor_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year-over-year visitor comparison for ``data_dir``."""
    return compute_year_over_year(
        model_current_visits(spark, data_dir), read_table(spark, data_dir, "districts")
    )


def visitor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier visitor counts in ``data_dir``, such as festival peaks and data errors."""
    return detect_spikes(model_current_visits(spark, data_dir))
