"""Reliability metrics for the visitor and forecast feeds, computed from their response logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.rows import union_by_name
from footfall.sources.forecast_feed import USABLE, validate_responses
from footfall.sources.inputs import read_tables
from footfall.sources.visitor_feed import is_valid_page, parse_pages


def summarize_feed_health(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Count requests, attempts, failed requests and requests recovered by a retry, per feed and request date.

    A request covers one page of a fetch, or one course. ``max_delay_days`` is the longest delay between the
    request date and a request's first successful response.
    """
    forecast_responses = validate_responses(responses).withColumnRenamed(
        "run_date", "request_date"
    )
    return union_by_name(
        _aggregate_request_stats(
            "visitors", parse_pages(pages), ["fetch_id", "page_no"], is_valid_page()
        ),
        _aggregate_request_stats(
            "forecasts", forecast_responses, ["course_id"], F.col("outcome") == USABLE
        ),
    )


def audit_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the health of both feeds from the response logs in ``data_dir``."""
    return summarize_feed_health(
        *read_tables(spark, data_dir, "visitor_pages", "forecast_responses")
    )


def _aggregate_request_stats(
    feed: str, responses: DataFrame, request_keys: list[str], is_success: Column
) -> DataFrame:
    requests = (
        responses.withColumn("good_at", F.when(is_success, F.col("fetched_at")))
        .groupBy("request_date", *request_keys)
        .agg(
            F.count("*").alias("attempts"),
            F.min("good_at").alias("first_good_at"),
            F.min(F.when(F.isnull("good_at"), F.col("fetched_at"))).alias(
                "first_bad_at"
            ),
        )
    )
    return requests.groupBy(F.lit(feed).alias("feed"), "request_date").agg(
        F.count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.count_if(F.isnull("first_good_at")).alias("failed_requests"),
        F.count_if(F.col("first_bad_at") <= F.col("first_good_at")).alias(
            "recovered_requests"
        ),
        F.max(F.datediff(F.to_date("first_good_at"), "request_date")).alias(
            "max_delay_days"
        ),
    )
