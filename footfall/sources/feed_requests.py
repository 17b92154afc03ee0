"""Build feed requests. Request rows never contain a host or an access key; the client adds those."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import day_array, day_key, forecast_base
from footfall.operators.calendar import collect_distinct_days
from footfall.operators.rows import union_by_name
from footfall.sources.forecast_feed import filter_usable_responses
from footfall.sources.inputs import read_tables
from footfall.sources.visitor_feed import COMPLETE, validate_fetches

PAGE_PARAMETER = "pageNo"


def query_string(parameters: dict[str, Column | str | int]) -> Column:
    """Join ``name=value`` pairs with ampersands, URL-encoding the values."""
    pairs = [
        F.concat(F.lit(f"{name}="), F.url_encode(F.lit(v).cast("string")))
        for name, v in parameters.items()
    ]
    return F.concat_ws("&", *pairs)


def build_visitor_requests(days: DataFrame, page_size: int = 10_000) -> DataFrame:
    """Build the first-page request for each ``request_date``."""
    day = day_key("request_date")
    # Query parameters expected by the visitor API.
    parameters = {
        "numOfRows": page_size,
        PAGE_PARAMETER: 1,
        "MobileOS": "ETC",
        "MobileApp": "TestApp",
        "startYmd": day,
        "endYmd": day,
        "_type": "json",
    }
    return _build_requests(
        days.withColumn("course_id", F.lit(None).cast("bigint")), "visitors", parameters
    )


def build_forecast_requests(course_runs: DataFrame) -> DataFrame:
    """Build one request per ``run_date`` and ``course_id``. A single page is large enough for any course."""
    # Query parameters expected by the forecast API.
    parameters = {
        PAGE_PARAMETER: 1,
        "numOfRows": 1_000_000,
        "dataType": "JSON",
        "CURRENT_DATE": forecast_base("request_date"),
        "HOUR": "00",
        "COURSE_ID": F.col("course_id"),
    }
    return _build_requests(
        course_runs.withColumnRenamed("run_date", "request_date"),
        "forecasts",
        parameters,
    )


def find_missing_course_runs(
    responses: DataFrame, spots: DataFrame, run_dates: Iterable[date]
) -> DataFrame:
    """Return the run and course pairs without a usable response, for all courses in the lookup or the log.

    Each course's successful dates are subtracted from ``run_dates``, so only the missing pairs are generated.
    """
    successful_runs = filter_usable_responses(responses).select("course_id", "run_date")
    courses = union_by_name(
        successful_runs, responses.select("course_id"), spots.select("course_id")
    )
    missing_dates = F.array_except(day_array(run_dates), F.collect_set("run_date"))
    missing_by_course = courses.groupBy("course_id").agg(missing_dates.alias("missing"))
    return missing_by_course.select(F.explode("missing").alias("run_date"), "course_id")


def build_retry_requests(
    pages: DataFrame, responses: DataFrame, spots: DataFrame
) -> DataFrame:
    """Build retry requests for days with a failed visitor fetch and for courses missing from a run."""
    failed_days = (
        validate_fetches(pages)
        .filter(F.col("outcome") != COMPLETE)
        .select("request_date")
        .distinct()
    )
    missing_runs = find_missing_course_runs(
        responses, spots, collect_distinct_days(responses, "run_date")
    )
    return union_by_name(
        build_visitor_requests(failed_days), build_forecast_requests(missing_runs)
    )


def plan_retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retry requests from the logs in ``data_dir``."""
    return build_retry_requests(
        *read_tables(spark, data_dir, "visitor_pages", "forecast_responses", "spots")
    )


def logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the distinct requests from the logs in ``data_dir``, for a full refetch."""
    pages, responses = read_tables(
        spark, data_dir, "visitor_pages", "forecast_responses"
    )
    return union_by_name(
        build_visitor_requests(pages.select("request_date").distinct()),
        build_forecast_requests(responses.select("run_date", "course_id").distinct()),
    )


def _build_requests(df: DataFrame, feed: str, parameters: dict) -> DataFrame:
    query = query_string(parameters).alias("query_string")
    return df.select(F.lit(feed).alias("feed"), "request_date", "course_id", query)
