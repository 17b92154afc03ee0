"""Predict visitors per district for days that have a forecast but no count yet, to help choose a travel date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.dates import in_period
from footfall.learning.visitor_model import fit_visitor_model, apply_visitor_model
from footfall.operators.calendar import collect_distinct_days
from footfall.operators.tallies import compute_means, tally_joined
from footfall.plans.current_visits import (
    current_visits,
    daily_totals,
    merge_counts,
    refetched_counts,
)
from footfall.plans.fact import prepare_forecasts
from footfall.plans.marts import model_district_daily
from footfall.schemas import MEASURES
from footfall.sources.forecast_feed import src_weather_api
from footfall.sources.inputs import read_tables
from footfall.sources.visitor_feed import extract_fetched_visits
from footfall.storage.scratch import scratch_tables
from footfall.storage.warehouse import Warehouse

OUTLOOK_START_DATE = date(2024, 7, 1)

_DISTRICT_DAY_KEY = ["district_code", "visit_date"]


def train_outlook(
    warehouse: Warehouse, district_daily: DataFrame, cutoff_date: date
) -> None:
    """Train the visitor model on daily district data before ``cutoff_date`` and overwrite the saved model."""
    warehouse.visitor_model.overwrite(
        fit_visitor_model(district_daily.filter(F.col("visit_date") < cutoff_date))
    )


def score_outlook(
    warehouse: Warehouse,
    forecasts: DataFrame,
    spots: DataFrame,
    start: date,
    end: date | None = None,
) -> None:
    """Overwrite the outlook from ``start`` to ``end`` (unbounded if ``None``) with the saved model's predictions.

    Each forecast is counted once per district that lists its spot. Visitor counts are not read.
    """
    spot_districts = (
        spots.select("spot_name", "district_code", F.lit(1).alias("weight"))
        .dropna()
        .distinct()
    )
    period_forecasts = prepare_forecasts(forecasts).filter(
        in_period("visit_date", start, end)
    )
    weather = compute_means(
        tally_joined(
            period_forecasts, spot_districts, "spot_name", _DISTRICT_DAY_KEY, MEASURES
        ),
        _DISTRICT_DAY_KEY,
        MEASURES,
    )
    log_predictions = apply_visitor_model(weather, warehouse.visitor_model.read())
    predictions = log_predictions.withColumn(
        "predicted_visitors", F.exp("expected_log")
    )
    existing_days = {
        day for day in warehouse.crowd_outlook.days() if start <= day <= (end or day)
    }
    with scratch_tables(warehouse.spark, "outlook") as materialize:
        outlook = materialize(predictions.select(*schemas.CROWD_OUTLOOK.names))
        warehouse.crowd_outlook.replace_days(
            outlook, existing_days | collect_distinct_days(outlook, "visit_date")
        )


def job_crowd_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlook for a data folder's logged forecasts, left-joined with the actual ``visitors`` counts."""
    spots, visits, pages = read_tables(
        spark, data_dir, "spots", "visits", "visitor_pages"
    )
    warehouse = Warehouse.in_scratch(spark)
    train_outlook(warehouse, model_district_daily(spark, data_dir), OUTLOOK_START_DATE)
    score_outlook(
        warehouse, src_weather_api(spark, data_dir), spots, OUTLOOK_START_DATE
    )
    actual_counts = merge_counts(
        current_visits(visits), refetched_counts(extract_fetched_visits(pages))
    )
    return warehouse.crowd_outlook.read().join(
        daily_totals(actual_counts), _DISTRICT_DAY_KEY, "left"
    )
