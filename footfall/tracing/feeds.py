"""Tracing queries for the steps from logged API responses and history lines to raw rows."""

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.functions.dates import forecast_base
from footfall.functions.keys import pad_district_code
from footfall.functions.parsing import parse_count, parse_day
from footfall.operators.rows import union_by_name
from footfall.sources.forecast_feed import (
    COURSE_RUN_KEY,
    validate_responses,
    select_last_items,
    src_weather_api,
    filter_usable_responses,
)
from footfall.sources.history import typed_history
from footfall.sources.inputs import read_table
from footfall.sources.visitor_feed import (
    explode_page_records,
    extract_page_visits,
    parse_pages,
    src_visitor_api,
)


def unwrapped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every data page as strings, including those from incomplete fetches."""
    return explode_page_records(_read_parsed_pages(spark, data_dir), "response_id")


def widened_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's district code and the padded code used in the raw table."""
    padded_code = pad_district_code("signguCode").alias("district_code10")
    return unwrapped_records(spark, data_dir).select(
        "response_id", "signguCode", padded_code
    )


def truncated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw visitor count and the truncated integer that is loaded."""
    return unwrapped_records(spark, data_dir).select(
        "response_id", "touNum", parse_count("touNum").alias("visitors")
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw date string and the parsed date."""
    return unwrapped_records(spark, data_dir).select(
        "response_id", "baseYmd", parse_day("baseYmd").alias("visit_date")
    )


def stacked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows of all data pages, before failed fetches and superseded pages are filtered out."""
    return extract_page_visits(
        _read_parsed_pages(spark, data_dir), "fetch_id", "page_no", "response_id"
    )


def new_visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that visitor ingestion would append to the history."""
    return src_visitor_api(spark, data_dir).select(*schemas.RAW_VISITS.names)


def extended_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of historical and new rows. Only new rows have a ``fetch_id``."""
    return union_by_name(
        typed_history(spark, data_dir), src_visitor_api(spark, data_dir)
    )


def requested_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast base time of each logged request."""
    base_time = forecast_base("run_date").alias("forecast_base")
    return read_table(spark, data_dir, "forecast_responses").select(
        "response_id", "run_date", base_time
    )


def kept_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable forecast responses, excluding those with an error status, a malformed body or no items."""
    usable_df = filter_usable_responses(
        read_table(spark, data_dir, "forecast_responses")
    )
    return usable_df.select("response_id", *COURSE_RUN_KEY, "fetched_at")


def picked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last item of each usable response, before retries are deduplicated."""
    return select_last_items(
        validate_responses(read_table(spark, data_dir, "forecast_responses"))
    )


def new_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that weather ingestion would append."""
    return src_weather_api(spark, data_dir).select(*schemas.RAW_WEATHER.names)


def _read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pages(read_table(spark, data_dir, "visitor_pages"))
