"""Fetch data from the remote feeds into the warehouse's response logs, which the ingest jobs read."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import day_array, days_between
from footfall.session import run_concurrently
from footfall.sources.feed_client import FeedService, fetch_all_pages, send_requests
from footfall.sources.feed_requests import (
    build_forecast_requests,
    find_missing_course_runs,
    build_visitor_requests,
)
from footfall.sources.visitor_feed import validate_fetches, days_without_visits
from footfall.storage.scratch import scratch_tables
from footfall.storage.tables import DailyTable
from footfall.storage.warehouse import Warehouse


def fetch_feeds(
    warehouse: Warehouse,
    visitor_service: FeedService,
    forecast_service: FeedService,
    start: date,
    end: date,
) -> None:
    """Fetch data missing from the response logs from ``start`` to ``end``. A rerun retries only the failures."""
    run_concurrently(
        warehouse.spark,
        lambda: fetch_visitor_pages(warehouse, visitor_service, start, end),
        lambda: fetch_forecasts(warehouse, forecast_service, start, end),
    )


def fetch_visitor_pages(
    warehouse: Warehouse, service: FeedService, start: date, end: date
) -> None:
    """Fetch all pages for each day that has no complete fetch yet, and log every response."""
    page_log = warehouse.visitor_pages
    days = days_between(start, end)
    request_dates = warehouse.spark.range(1).select(
        F.explode(day_array(days)).alias("request_date")
    )
    requests = build_visitor_requests(
        days_without_visits(request_dates, validate_fetches(page_log.read(days)))
    )
    fetch_id = _next_id(page_log, "fetch_id") + F.datediff("request_date", F.lit(start))
    with scratch_tables(warehouse.spark, "pages") as materialize:
        _append_responses(
            page_log,
            fetch_all_pages(requests, service, materialize).withColumn(
                "fetch_id", fetch_id
            ),
        )


def fetch_forecasts(
    warehouse: Warehouse, service: FeedService, start: date, end: date
) -> None:
    """Request forecasts for each course and run that has no usable response yet, and log every response."""
    response_log = warehouse.forecast_responses
    days = days_between(start, end)
    requests = build_forecast_requests(
        find_missing_course_runs(response_log.read(days), warehouse.spots.read(), days)
    )
    with scratch_tables(warehouse.spark, "answers") as materialize:
        _append_responses(
            response_log,
            materialize(send_requests(requests, service)).withColumnRenamed(
                "request_date", "run_date"
            ),
        )


def _append_responses(table: DailyTable, responses: DataFrame) -> None:
    # IDs increase monotonically within a task, so a retry gets a higher ID than earlier attempts at the same request.
    responses_with_ids = responses.withColumn(
        "response_id", _next_id(table, "response_id") + F.monotonically_increasing_id()
    )
    table.append(responses_with_ids.select(*table.schema.names))


def _next_id(table: DailyTable, id_column: str) -> Column:
    (max_id,) = table.read().agg(F.max(id_column)).first()
    return F.lit((max_id or 0) + 1).cast("bigint")
