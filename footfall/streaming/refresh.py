"""Incremental refresh of the fact table and marts as raw rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas
from footfall.jobs.transform import refresh_marts, replace_fact_days, store_dimension
from footfall.operators.calendar import collect_distinct_days
from footfall.operators.rows import union_by_name
from footfall.session import run_concurrently
from footfall.storage.tables import BatchId
from footfall.storage.warehouse import Warehouse, to_stored_visits, to_stored_weather
from footfall.streaming.landing import LandingZone, start_foreach_batch


def start_refresh(
    warehouse: Warehouse,
    weather: LandingZone,
    visits: LandingZone,
    interval: str | None = None,
) -> StreamingQuery:
    """Append new rows to the raw tables and recompute the affected days. The lookup tables must already be loaded.

    Unlike the daily transform, this never finalizes a day: the join reads the stored raw tables, so its two sides
    can arrive arbitrarily far apart. Both feeds run in one query so that each table has a single writer.
    """
    spark = warehouse.spark
    is_forecast = F.col("is_forecast")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        affected_days, _, _ = run_concurrently(
            spark,
            lambda: collect_distinct_days(
                batch_df, F.coalesce("visit_date", "forecast_date")
            ),
            lambda: warehouse.weather.append(
                to_stored_weather(batch_df.filter(is_forecast)), batch_id
            ),
            lambda: warehouse.visits.append(
                to_stored_visits(batch_df.filter(~is_forecast)), batch_id
            ),
        )
        replace_fact_days(warehouse, affected_days - {None})
        refresh_marts(warehouse)

    store_dimension(warehouse)
    combined_df = union_by_name(
        to_stored_weather(weather.stream(spark, schemas.LANDED_WEATHER)).withColumn(
            "is_forecast", F.lit(True)
        ),
        to_stored_visits(visits.stream(spark, schemas.LANDED_VISITS)).withColumn(
            "is_forecast", F.lit(False)
        ),
    )
    return start_foreach_batch(
        combined_df, process_batch, warehouse, "refresh", interval
    )
