"""Dashboard aggregates: visitors by period, season, sky condition and theme."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import days_between, in_period
from footfall.functions.numbers import floor_to_multiple
from footfall.functions.weather import sky_class
from footfall.operators.joins import join_lookup
from footfall.plans.marts import build_district_daily, model_district_daily
from footfall.sources.inputs import Inputs, read_table

PERIODS = {
    "2021-2022": (date(2021, 1, 1), date(2022, 12, 31)),
    "2024": (date(2024, 1, 1), date(2024, 12, 31)),
}


def with_crowding(daily: DataFrame) -> DataFrame:
    """Filter to days with visitors and add ``crowding``, the ratio of the day's count to the district mean."""
    district_mean = F.avg("visitors").over(Window.partitionBy("district_code"))
    return daily.filter(F.col("visitors") > 0).withColumn(
        "crowding", F.col("visitors") / district_mean
    )


def summarize_by_period(
    daily: DataFrame, periods: Mapping[str, tuple[date, date]] = PERIODS
) -> DataFrame:
    """Compute mean daily visitors per district, by province and named period. Periods may overlap."""
    period_names = F.array_compact(
        F.array(
            *(
                F.when(in_period("visit_date", *bounds), name)
                for name, bounds in periods.items()
            )
        )
    )
    # Filter explicitly, because only a plain predicate is pushed down to the scans.
    in_any_period = reduce(
        or_,
        (in_period("visit_date", *bounds) for bounds in periods.values()),
        F.lit(False),
    )
    period_days = daily.filter(in_any_period).withColumn(
        "period_name", F.explode(period_names)
    )
    return period_days.groupBy("period_name", "province_name", "province_code").agg(
        *_visitor_aggregates()
    )


def summarize_by_season(daily: DataFrame) -> DataFrame:
    """Compute mean daily visitors per district and mean weather, by season."""
    return daily.groupBy("season").agg(
        *_visitor_aggregates(),
        F.avg("temperature").alias("mean_temperature"),
        F.avg("precip_prob").alias("mean_precip_prob"),
    )


def summarize_by_sky(daily: DataFrame) -> DataFrame:
    """Compute mean daily visitors per district, by sky condition."""
    return daily.groupBy(sky_class().alias("sky_class")).agg(*_visitor_aggregates())


def temperature_rain_grid(
    daily: DataFrame, degrees: int = 5, percent: int = 20
) -> DataFrame:
    """Compute crowding relative to each district's mean, bucketed by temperature and precipitation probability."""
    buckets = with_crowding(daily).groupBy(
        floor_to_multiple("temperature", degrees).alias("temperature_from"),
        floor_to_multiple("precip_prob", percent).alias("precip_from"),
    )
    return buckets.agg(*_visitor_aggregates(), F.avg("crowding").alias("mean_index"))


def dashboard_totals(daily: DataFrame) -> DataFrame:
    """Aggregate visitors by year, province, season and sky condition, with all subtotals.

    ``totalled_over`` is the grouping ID, with a bit set for each rolled-up dimension: 8, 4, 2 and 1 in that order.
    Days are pre-aggregated per district, so the cube's 16x row expansion applies only to that small result.
    """
    dimensions = ["visit_year", "province_name", "season", "sky_class"]
    enriched = daily.withColumns(
        {"visit_year": F.year("visit_date"), "sky_class": sky_class()}
    )
    per_district = enriched.groupBy("district_code", *dimensions).agg(
        F.count("*").alias("days"),
        F.count("visitors").alias("counted_days"),
        F.sum("visitors").alias("visitors"),
    )
    totals = per_district.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("totalled_over"),
        F.sum("days").alias("district_days"),
        F.count_distinct("district_code").alias("district_count"),
        F.sum("visitors").alias("total_visitors"),
        F.try_divide(F.sum("visitors"), F.sum("counted_days")).alias("mean_visitors"),
    )
    return totals.select("totalled_over", *totals.drop("totalled_over").columns)


def summarize_theme_by_weather(daily: DataFrame, spots: DataFrame) -> DataFrame:
    """Compute mean daily visitors by theme, season and sky condition, weighting each district by its listing count."""
    non_null_days = daily.filter(F.col("visitors").isNotNull())
    per_district = non_null_days.groupBy(
        "district_code", "season", sky_class().alias("sky_class")
    ).agg(F.count("*").alias("days"), F.sum("visitors").alias("visitors"))
    theme_listings = spots.groupBy("district_code", "theme").agg(
        F.count("*").alias("listings")
    )
    listing_days = F.sum(F.col("days") * F.col("listings"))
    return (
        join_lookup(per_district, theme_listings, "district_code")
        .groupBy("theme", "season", "sky_class")
        .agg(
            F.sum("days").alias("district_days"),
            listing_days.alias("listing_days"),
            (F.sum(F.col("visitors") * F.col("listings")) / listing_days).alias(
                "mean_visitors"
            ),
        )
    )


def report_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the period dashboards from the tables in ``data_dir``."""
    days = (day for bounds in PERIODS.values() for day in days_between(*bounds))
    return summarize_by_period(
        build_district_daily(Inputs.read(spark, data_dir).on_days(days))
    )


def report_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season dashboard from the tables in ``data_dir``."""
    return summarize_by_season(model_district_daily(spark, data_dir))


def report_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather dashboard from the tables in ``data_dir``."""
    return summarize_by_sky(model_district_daily(spark, data_dir))


def report_temperature_rain_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the temperature and rain grid from the tables in ``data_dir``."""
    return temperature_rain_grid(model_district_daily(spark, data_dir))


def report_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single extract that supports every dashboard filter from the tables in ``data_dir``."""
    return dashboard_totals(model_district_daily(spark, data_dir))


def report_theme_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the theme dashboard from the tables in ``data_dir``."""
    return summarize_theme_by_weather(
        model_district_daily(spark, data_dir), read_table(spark, data_dir, "spots")
    )


def _visitor_aggregates() -> list[Column]:
    return [
        F.count("*").alias("district_days"),
        F.avg("visitors").alias("mean_visitors"),
    ]
