"""Estimate a spot's temperature from other spots to impute missing and sentinel values."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.weather import null_if_implausible
from footfall.learning import HOLDOUT_START_DATE
from footfall.learning.linear import fit_linear
from footfall.operators.joins import join_lookup
from footfall.plans.dimension import get_spot_place_keys
from footfall.sources.inputs import read_tables
from footfall.storage.scratch import materialize

# Columns averaged over other spots: the temperature and the cyclically encoded forecast hour.
_SIGNALS = ("observed_temperature", "hour_sine", "hour_cosine")
_SCOPE_KEYS = {
    "spot": ["spot_name", "day"],
    "district": ["district_code", "day"],
    "nation": ["day"],
}


def estimate_temperatures(
    weather: DataFrame,
    spots: DataFrame,
    districts: DataFrame,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Return observed, baseline and estimated temperatures per spot and timestamp from ``held_out_from`` onward.

    The initial estimate is the daily mean of the district's other spots, falling back to all other spots.
    A regression then corrects for time of day and small sample sizes. A spot's own readings are excluded
    from these daily means to avoid target leakage.
    """
    readings = materialize(_prepare_readings(weather, spots, districts), "readings")
    is_training = F.col("day") < held_out_from
    monthly_baselines = (
        readings.filter(is_training)
        .groupBy("month")
        .agg(F.avg("observed_temperature").alias("baseline_temperature"))
    )

    with_spot_totals = readings.join(
        _totals(readings, "spot"), _SCOPE_KEYS["spot"], "left"
    )
    # Both tables are small enough to broadcast: one row per day and one per month, respectively.
    df = (
        join_lookup(
            with_spot_totals,
            _totals(readings, "district"),
            _SCOPE_KEYS["district"],
            "left",
        )
        .join(F.broadcast(_totals(readings, "nation")), _SCOPE_KEYS["nation"], "left")
        .join(F.broadcast(monthly_baselines), "month", "left")
    )
    neighbour_means = {
        signal: F.coalesce(
            _leave_one_out_mean("district", signal),
            _leave_one_out_mean("nation", signal),
        )
        for signal in _SIGNALS
    }
    initial_estimate = F.coalesce(
        neighbour_means["observed_temperature"],
        F.col("baseline_temperature"),
        F.lit(0.0),
    )
    neighbour_count = F.col("district_readings") - F.zeroifnull("spot_readings")
    features = {
        "sine_gap": F.col("hour_sine") - neighbour_means["hour_sine"],
        "cosine_gap": F.col("hour_cosine") - neighbour_means["hour_cosine"],
        "nation_gap": (
            _leave_one_out_mean("nation", "observed_temperature") - initial_estimate
        )
        / (neighbour_count + 1),
    }
    output_columns = [
        "spot_name",
        "forecast_ts",
        "observed_temperature",
        "baseline_temperature",
    ]
    feature_columns = [
        F.zeroifnull(feature).alias(name) for name, feature in features.items()
    ]
    df = materialize(
        df.select(
            *output_columns, "day", initial_estimate.alias("start"), *feature_columns
        ),
        "features",
    )

    residual = F.col("observed_temperature") - F.col("start")
    correction = fit_linear(
        df.filter(is_training & residual.isNotNull()),
        [F.col(name) for name in features],
        residual,
    )
    return df.filter(~is_training).select(
        *output_columns, (F.col("start") + correction).alias("estimated_temperature")
    )


def learn_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperatures for the holdout forecasts in ``data_dir``."""
    return estimate_temperatures(
        *read_tables(spark, data_dir, "weather", "spots", "districts")
    )


def _prepare_readings(
    weather: DataFrame, spots: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return one row per spot and timestamp. A spot listed in several districts gets the lowest district code."""
    observed = (
        weather.dropna(subset=["spot_name", "forecast_ts"])
        .groupBy("spot_name", "forecast_ts")
        .agg(F.avg(null_if_implausible("temperature")).alias("observed_temperature"))
    )
    spot_districts = (
        get_spot_place_keys(spots, districts)
        .groupBy("spot_name")
        .agg(F.min("district_code").alias("district_code"))
    )
    hour_angle = F.hour("forecast_ts") * (2 * math.pi / 24)
    return join_lookup(observed, spot_districts, "spot_name", "left").withColumns(
        {
            "day": F.to_date("forecast_ts"),
            "month": F.month("forecast_ts"),
            "hour_sine": F.sin(hour_angle),
            "hour_cosine": F.cos(hour_angle),
        }
    )


def _totals(readings: DataFrame, scope: str) -> DataFrame:
    grouped = readings.dropna(subset="observed_temperature").groupBy(
        *_SCOPE_KEYS[scope]
    )
    return grouped.agg(
        F.count("*").alias(f"{scope}_readings"),
        *(F.sum(s).alias(f"{scope}_{s}") for s in _SIGNALS),
    )


def _leave_one_out_mean(scope: str, signal: str) -> Column:
    """Return the daily mean of ``signal`` within ``scope``, excluding the current row's spot."""
    total = F.col(f"{scope}_{signal}") - F.zeroifnull(f"spot_{signal}")
    return F.try_divide(
        total, F.col(f"{scope}_readings") - F.zeroifnull("spot_readings")
    )
