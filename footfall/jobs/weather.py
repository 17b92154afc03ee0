"""Load the forecast feed into the raw weather table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.dates import days_between, in_period
from footfall.operators.calendar import collect_distinct_days
from footfall.session import run_concurrently
from footfall.sources.forecast_feed import (
    COURSE_RUN_KEY,
    USABLE,
    validate_responses,
    select_last_items,
    get_latest_responses,
    rejected_answers,
)
from footfall.sources.inputs import read_table, read_tables
from footfall.storage.scratch import materialize
from footfall.storage.warehouse import Warehouse, to_stored_weather

log = logging.getLogger(__name__)


def ingest_weather(
    warehouse: Warehouse,
    responses: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> list[date]:
    """Append the logged runs from ``start`` to ``end``, one forecast per course, and return the failed run dates.

    Failed courses are quarantined and skipped; a run fails if all of its courses fail. Existing rows are never
    modified. A rerun appends only courses not yet loaded for that run, such as those retried since.
    """
    validated = materialize(
        validate_responses(responses.filter(in_period("run_date", start, end))),
        "answers",
    )
    run_counts = validated.groupBy("run_date").agg(
        F.count_if(F.col("outcome") == USABLE), F.count("*")
    )
    runs = sorted(run_counts.collect())
    for run_date, usable_count, response_count in runs:
        log.log(
            logging.INFO if usable_count else logging.ERROR,
            "run %s: %d of %d answers usable",
            run_date,
            usable_count,
            response_count,
        )

    run_concurrently(
        warehouse.spark,
        lambda: quarantine_responses(warehouse, validated),
        lambda: _append_new_courses(warehouse, select_last_items(validated)),
    )
    requested_days = (
        days_between(start, end) if start and end else [run.run_date for run in runs]
    )
    return sorted(
        set(requested_days)
        - {run_date for run_date, usable_count, _ in runs if usable_count}
    )


def quarantine_responses(warehouse: Warehouse, validated: DataFrame) -> None:
    """Upsert unusable responses, including their bodies, into the quarantine table by ``response_id``."""
    warehouse.rejected_answers.upsert(rejected_answers(validated), ["response_id"])


def check_forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome of each response in ``data_dir``, quarantining unusable ones in scratch."""
    responses = read_table(spark, data_dir, "forecast_responses")
    validated = materialize(
        validate_responses(responses).drop(*schemas.FORECAST.names), "answers"
    )
    quarantine_responses(Warehouse.in_scratch(spark), validated)
    return validated.select("response_id", *COURSE_RUN_KEY, "outcome", "item_count")


def job_ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw weather table from ``data_dir`` to scratch, ingest all logged runs, and return the table."""
    weather, responses = read_tables(spark, data_dir, "weather", "forecast_responses")
    warehouse = Warehouse.in_scratch(spark)
    warehouse.weather.overwrite(to_stored_weather(weather))
    ingest_weather(warehouse, responses)
    return warehouse.weather.read().select(*schemas.RAW_WEATHER.names)


def _append_new_courses(warehouse: Warehouse, items: DataFrame) -> None:
    # Any previously loaded course came from one of the logged responses, so only their days need to be scanned.
    days = collect_distinct_days(items, F.to_date("forecast_ts"))
    forecasts = to_stored_weather(get_latest_responses(items))
    warehouse.weather.extend_days(
        days, lambda existing: forecasts.join(existing, COURSE_RUN_KEY, "left_anti")
    )
