"""Tracing queries that run individual writes against a scratch warehouse and read the result back."""

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.jobs.transform import store_dimension
from footfall.jobs.visits import ingest_visits
from footfall.sources.forecast_feed import src_weather_api
from footfall.sources.history import (
    History,
    get_valid_rows,
    export_history,
    typed_history,
)
from footfall.sources.inputs import Inputs, read_table
from footfall.storage.scratch import scratch_folder
from footfall.storage.warehouse import Warehouse, to_stored_visits, to_stored_weather


def stored_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spot dimension and read it back."""
    warehouse = Warehouse.in_scratch(spark)
    store_dimension(warehouse, Inputs.read(spark, data_dir))
    return warehouse.spot_dim.read()


def appended_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the logged runs to an empty raw weather table in a single batch and read it back."""
    batch_df = to_stored_weather(src_weather_api(spark, data_dir))
    warehouse = Warehouse.in_scratch(spark)
    warehouse.weather.append(batch_df)
    return warehouse.weather.read().select(
        "run_date", "course_id", *schemas.FORECAST.names
    )


def refreshed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a populated raw visitor table with the parsed history and read it back."""
    visits = read_table(spark, data_dir, "visits")
    warehouse = Warehouse.in_scratch(spark)
    warehouse.visits.overwrite(to_stored_visits(visits))
    warehouse.visits.overwrite(typed_history(spark, data_dir))
    return warehouse.visits.read()


def reimported_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history, overwrite that export with the raw visitor table and read back the valid rows."""
    export_dir = scratch_folder(spark, "export")
    export_history(typed_history(spark, data_dir), export_dir)
    export_history(read_table(spark, data_dir, "visits"), export_dir)
    return get_valid_rows(History(spark, export_dir).read())


def first_visitor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial visitor load, with no existing history, and return the raw visitor table."""
    pages = read_table(spark, data_dir, "visitor_pages")
    warehouse = Warehouse.in_scratch(spark)
    ingest_visits(warehouse, pages, scratch_folder(spark, "history"))
    return warehouse.visits.read()
