"""Staging: the raw tables and lookups projected to the columns the models use. Staged tables are not joined or stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.keys import extract_district_code
from footfall.operators.rows import union_by_name
from footfall.schemas import MEASURES
from footfall.sources.inputs import Inputs


def stage_provinces(provinces: DataFrame) -> DataFrame:
    """Select province codes and names."""
    return provinces.select("province_code", "province_name")


def stage_districts(districts: DataFrame) -> DataFrame:
    """Select district codes with their province and district names."""
    return districts.select("district_code", "province_name", "district_name")


def stage_spots(spots: DataFrame) -> DataFrame:
    """Select each listing's name, district and theme. A spot is listed once for each course that includes it."""
    return spots.select("spot_name", "district_code", "theme")


def stage_visits(visits: DataFrame, *extra_cols: str) -> DataFrame:
    """Select visitor counts with the five-character district code, dropping the feed's own district name."""
    district_code = extract_district_code("district_code10").alias("district_code")
    return visits.select(
        district_code,
        "visit_date",
        "weekday_name",
        "visitor_type",
        "visitors",
        *extra_cols
    )


def stage_weather(weather: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the forecast columns, dropping the theme, which belongs to the spot lookup."""
    return weather.select(
        "spot_name",
        "forecast_ts",
        "course_area_id",
        "spot_area_name",
        *MEASURES,
        *extra_cols
    )


def publish_views(inputs: Inputs) -> list[str]:
    """Register the staged tables as temporary views, which store no data, and return the view names."""
    views = {
        "staged_provinces": stage_provinces(inputs.provinces),
        "staged_districts": stage_districts(inputs.districts),
        "staged_spots": stage_spots(inputs.spots),
        "staged_visits": stage_visits(inputs.visits),
        "staged_weather": stage_weather(inputs.weather),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def union_lookups(inputs: Inputs) -> DataFrame:
    """Union the three staged lookups, for reviewing the result of a seed load."""
    return union_by_name(
        stage_provinces(inputs.provinces).selectExpr(
            "'provinces' AS lookup", "province_code AS code", "province_name AS name"
        ),
        stage_districts(inputs.districts).selectExpr(
            "'districts' AS lookup",
            "district_code AS code",
            "district_name AS name",
            "province_name AS detail",
        ),
        stage_spots(inputs.spots).selectExpr(
            "'spots' AS lookup",
            "district_code AS code",
            "spot_name AS name",
            "theme AS detail",
        ),
    )


def build_feed_calendar(
    staged_visits: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Build a date spine from the first to the last day with data, with each feed's daily counts and coverage."""
    visits = staged_visits.select(
        F.col("visit_date").alias("calendar_date"), "district_code"
    )
    forecasts = staged_weather.select(
        F.to_date("forecast_ts").alias("calendar_date"), "spot_name"
    )
    date_range = union_by_name(visits, forecasts).agg(
        F.min("calendar_date").alias("first"), F.max("calendar_date").alias("last")
    )
    calendar = date_range.select(
        F.explode(F.sequence("first", "last")).alias("calendar_date")
    )
    visit_counts = visits.groupBy("calendar_date").agg(
        F.count("*").alias("visit_rows"),
        F.count_distinct("district_code").alias("district_count"),
    )
    forecast_counts = forecasts.groupBy("calendar_date").agg(
        F.count("*").alias("forecast_rows"),
        F.count_distinct("spot_name").alias("spot_count"),
    )
    has_visits = F.col("visit_rows") > 0
    has_forecasts = F.col("forecast_rows") > 0
    coverage = (
        F.when(has_visits & has_forecasts, "both")
        .when(has_visits, "visits_only")
        .when(has_forecasts, "weather_only")
        .otherwise("neither")
    )
    daily_counts = calendar.join(visit_counts, "calendar_date", "left").join(
        forecast_counts, "calendar_date", "left"
    )
    return daily_counts.fillna(0).withColumn("coverage", coverage)


def staging_feed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged views for ``data_dir`` and return the daily coverage of each feed."""
    publish_views(Inputs.read(spark, data_dir))
    return build_feed_calendar(
        spark.table("staged_visits"), spark.table("staged_weather")
    )
