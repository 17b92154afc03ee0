"""Tracing queries for the steps from the raw tables to the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.dates import day_key, season
from footfall.functions.keys import row_key, extract_district_code
from footfall.functions.numbers import round_half_up
from footfall.operators.joins import join_lookup
from footfall.plans import dimension, fact, marts, staging
from footfall.schemas import MEASURES
from footfall.sources.inputs import Inputs, read_table, read_tables
from footfall.storage.scratch import materialize

# Staging


def raw_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw visitor table unchanged."""
    return read_table(spark, data_dir, "visits")


def staged_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged district lookup table."""
    return staging.stage_districts(read_table(spark, data_dir, "districts"))


def staged_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged province lookup table."""
    return staging.stage_provinces(read_table(spark, data_dir, "provinces"))


def staged_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged spot lookup table."""
    return staging.stage_spots(read_table(spark, data_dir, "spots"))


def staged_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged visitor rows."""
    return staging.stage_visits(raw_visits(spark, data_dir))


def staged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged forecasts."""
    return staging.stage_weather(read_table(spark, data_dir, "weather"))


def view_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging views and query their row counts with Spark SQL."""
    views = staging.publish_views(Inputs.read(spark, data_dir))
    count_queries = [
        f"SELECT '{view}' AS view_name, count(*) AS row_count FROM {view}"
        for view in views
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def shortened_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw visitor row's padded code and the district code extracted from it."""
    return raw_visits(spark, data_dir).select(
        "district_code10",
        extract_district_code("district_code10").alias("district_code"),
    )


def visits_with_a_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged visitor rows with a non-null date."""
    return fact.prepare_visits(raw_visits(spark, data_dir))


def visit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor row's date and the month used to derive its season."""
    return staged_visits(spark, data_dir).select(
        "district_code", "visit_date", F.month("visit_date").alias("month")
    )


def visit_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor row's date and season."""
    return staged_visits(spark, data_dir).select(
        "district_code", "visit_date", season("visit_date").alias("season")
    )


def forecast_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-null forecast timestamp and the hour that the marts group it by."""
    forecasts = fact.prepare_forecasts(read_table(spark, data_dir, "weather"))
    return forecasts.select("spot_name", "forecast_ts", "forecast_hour")


def forecast_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's timestamp and its date in the visitor feed's format."""
    return staged_weather(spark, data_dir).select(
        "spot_name", "forecast_ts", day_key("forecast_ts").alias("day_key")
    )


def rounded_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's temperature before and after the rounding used by the marts."""
    rounded = round_half_up("temperature").alias("rounded")
    return staged_weather(spark, data_dir).select("spot_name", "temperature", rounded)


# Joins


def place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place key for each district."""
    return dimension.get_district_place_keys(read_table(spark, data_dir, "districts"))


def spot_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spot listings after the dimension's first join, to districts."""
    joined_df = dimension.spots_with_district(
        *read_tables(spark, data_dir, "spots", "districts")
    )
    return joined_df.select("spot_name", "theme", *schemas.DISTRICTS.names)


def spot_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province matched to each listing by the dimension's second join."""
    return dimension.model_spot_dim(spark, data_dir).select(
        "spot_name", *schemas.PROVINCES.names
    )


def placed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast side of the fact table's main join."""
    forecasts = fact.forecasts_with_place_key(
        *read_tables(spark, data_dir, "weather", "spots", "districts")
    )
    return forecasts.select(
        *fact.PLACE_DAY_KEY, "forecast_hour", "spot_name", *MEASURES
    )


def placed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor side of the fact table's main join."""
    return fact.visits_with_place_key(
        *read_tables(spark, data_dir, "visits", "districts")
    )


def matched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with the place key they joined on and the district code of the visitor count."""
    return fact.join_feeds(Inputs.read(spark, data_dir)).select(
        "place_key", "district_code", *schemas.FACT.names
    )


def fact_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's upsert key and the columns it is derived from."""
    key_parts_df = fact.model_fact(spark, data_dir).select(
        "visit_date", "forecast_hour", "spot_name"
    )
    return key_parts_df.withColumn("row_key", row_key())


def fact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that a full build of the fact table would finalize."""
    return fact.get_fact_dates(Inputs.read(spark, data_dir))


def mart_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact-to-dimension join over which the marts' averages are defined."""
    fact_df = fact.build_fact(
        fact.with_compact_lookups(Inputs.read(spark, data_dir), materialize)
    )
    return join_lookup(
        fact_df, dimension.model_spot_dim(spark, data_dir), "spot_name", "left"
    )


# Aggregates


def mean_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor-type mart's visitor counts without computing its weather measures."""
    return marts.model_by_visitor_type(spark, data_dir).drop(*MEASURES)


def mean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor-type mart's weather measures without computing its visitor counts."""
    return marts.model_by_visitor_type(spark, data_dir).drop("visitors")


def total_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district-total mart's visitor counts without computing its weather measures."""
    return marts.model_district_total(spark, data_dir).drop(*MEASURES)


def total_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district-total mart's weather measures (rounded twice) without computing its visitor counts."""
    return marts.model_district_total(spark, data_dir).drop("total_visitors")
