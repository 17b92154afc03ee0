"""Streaming ingestion of the feeds.

Late rows must never be dropped, so the state of these streams is unbounded. It is kept in warehouse
tables, where each micro-batch reads only the partitions it affects, instead of an ever-growing state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas
from footfall.operators.calendar import collect_distinct_days
from footfall.operators.joins import join_lookup
from footfall.operators.rows import subtract_distinct
from footfall.session import run_concurrently
from footfall.sources.forecast_feed import (
    validate_responses,
    select_last_items,
    get_latest_responses,
    rejected_answers,
)
from footfall.sources.visitor_feed import (
    filter_accepted_pages,
    extract_page_visits,
    parse_pages,
    resolve_pagination,
)
from footfall.storage.tables import BatchId, DailyTable, StagedTable
from footfall.storage.warehouse import Warehouse, to_stored_visits
from footfall.streaming.landing import LandingZone, start_foreach_batch

FETCHED_VISITS = schemas.schema(
    schemas.schema(request_date=schemas.DATE, fetch_id=schemas.LONG), schemas.RAW_VISITS
)

# Stored pages are partitioned by ranges of 64 fetch IDs. The modulo caps the partition count for any set of IDs.
_FETCH_RANGE = "pmod(fetch_id div 64, 16384)"
_STORED_PAGES = schemas.schema(schemas.PARSED_PAGES, fetch_range=schemas.LONG)


def course_forecasts(warehouse: Warehouse) -> DailyTable:
    """Return the table with one forecast per course and run, taken from the latest valid response."""
    return warehouse.daily_table(
        "course_forecasts", schemas.COURSE_FORECASTS, "run_date"
    )


def published_fetches(warehouse: Warehouse) -> DailyTable:
    """Return the table of records from fetches that are complete given the pages received so far."""
    return warehouse.daily_table("published_fetches", FETCHED_VISITS, "request_date")


def distinct_visits(warehouse: Warehouse) -> DailyTable:
    """Return the table of deduplicated raw visitor rows."""
    return warehouse.daily_table("distinct_visits", schemas.RAW_VISITS)


def start_forecast_ingest(
    warehouse: Warehouse, answers: LandingZone, interval: str | None = None
) -> StreamingQuery:
    """Upsert responses arriving in any order into ``course_forecasts``, and quarantine the invalid ones."""
    table = course_forecasts(warehouse)

    def upsert(forecasts: DataFrame) -> None:
        days = collect_distinct_days(forecasts, "run_date")
        table.rewrite_days(
            days, lambda existing: get_latest_responses(existing.unionByName(forecasts))
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert(select_last_items(batch_df)),
            lambda: warehouse.rejected_answers.append(
                rejected_answers(batch_df), batch_id
            ),
        )

    validated_responses = validate_responses(
        answers.stream(warehouse.spark, schemas.FORECAST_RESPONSES)
    )
    return start_foreach_batch(
        validated_responses, process_batch, warehouse, "forecast_ingest", interval
    )


def start_visitor_ingest(
    warehouse: Warehouse, pages: LandingZone, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``published_fetches`` from pages arriving in any order.

    Parsed pages are stored, and pagination is resolved again for every fetch in a micro-batch, so a newer version
    of a page can complete, update or retract its fetch. Each micro-batch reads only the partitions of its own fetches.
    """
    page_table = StagedTable(
        warehouse.spark, f"{warehouse.root}/held_pages", _STORED_PAGES, "fetch_range"
    )
    table = published_fetches(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_pages = batch_df.withColumn("fetch_range", F.expr(_FETCH_RANGE)).select(
            *_STORED_PAGES.names
        )
        page_table.commit(new_pages.hint("rebalance", "fetch_range"), batch_id=batch_id)
        stored_pages = page_table.read_partitions(
            str(n) for (n,) in new_pages.select("fetch_range").distinct().collect()
        )
        fetch_ids = batch_df.select("fetch_id").distinct()
        affected_pages = join_lookup(stored_pages, fetch_ids, "fetch_id", "left_semi")
        pagination = resolve_pagination(affected_pages)
        accepted = join_lookup(
            stored_pages.select("response_id", "records"),
            filter_accepted_pages(pagination),
            "response_id",
        )
        records = extract_page_visits(accepted, "request_date", "fetch_id")
        table.rewrite_days(
            collect_distinct_days(affected_pages, "request_date"),
            lambda existing: join_lookup(
                existing, fetch_ids, "fetch_id", "left_anti"
            ).unionByName(records),
        )

    parsed_pages = parse_pages(pages.stream(warehouse.spark, schemas.VISITOR_PAGES))
    return start_foreach_batch(
        parsed_pages, process_batch, warehouse, "visitor_ingest", interval
    )


def start_visit_dedup(
    warehouse: Warehouse, visits: LandingZone, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate raw visitor rows into ``distinct_visits``, no matter how late a duplicate arrives."""
    table = distinct_visits(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.extend_days(
            collect_distinct_days(batch_df, "visit_date"),
            lambda existing: subtract_distinct(batch_df, existing),
        )

    stream_df = to_stored_visits(visits.stream(warehouse.spark, schemas.LANDED_VISITS))
    return start_foreach_batch(
        stream_df, process_batch, warehouse, "visit_dedup", interval
    )
