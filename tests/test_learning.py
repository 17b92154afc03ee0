"""Tests for the ML models: holdout accuracy and no leakage of holdout values into predictions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.learning import HOLDOUT_START_DATE, crowds
from footfall.learning.forecast import forecast_visitors
from footfall.learning.segments import (
    PROFILE_FEATURES,
    learn_district_segments,
    segment_districts,
)
from footfall.learning.temperature import estimate_temperatures
from footfall.plans.marts import model_district_daily
from footfall.reports.weather_effects import estimate_net_rain_effect
from footfall.sources.inputs import read_tables
from footfall.storage.scratch import materialize
from tests.builders import count_values, make_forecast, make_inputs, make_spot, table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def daily(spark, medium_data):
    return materialize(model_district_daily(spark, medium_data))


def perturb_visitors_from(df, start_date: date):
    perturbed = F.when(
        F.col("visit_date") >= start_date,
        F.col("visitors") * (2 + F.dayofmonth("visit_date")),
    )
    return df.withColumn("visitors", perturbed.otherwise(F.col("visitors")))


def test_weather_sensitivity_matches_ordinary_least_squares(daily):
    daily_pdf = daily.toPandas().query(
        "visitors > 0 and 0 <= precip_prob <= 100 and -50 <= temperature <= 50"
    )
    expected = {}
    for code, group in daily_pdf.groupby("district_code"):
        is_weekend = [day.weekday() >= 5 for day in group.visit_date]
        design_matrix = np.column_stack(
            [
                np.ones(len(group)),
                group.precip_prob / 100,
                group.temperature,
                is_weekend,
            ]
        )
        if len(group) >= 30:
            expected[code] = pytest.approx(
                [
                    len(group),
                    *np.linalg.lstsq(design_matrix, np.log(group.visitors))[0],
                ],
                rel=1e-8,
            )
    assert {
        code: rest for code, *rest in crowds.fit_weather_sensitivity(daily).collect()
    } == expected


def test_net_rain_effect_matches_regression_on_district_and_date_dummies(
    spark, odd_data
):
    daily_df = materialize(model_district_daily(spark, odd_data))
    expected = {}
    for season, group in (
        daily_df.toPandas()
        .query("visitors > 0 and 0 <= precip_prob <= 100")
        .groupby("season")
    ):
        district_dummies = pd.get_dummies(group.district_code)
        date_dummies = pd.get_dummies(group.visit_date)
        design_matrix = np.column_stack(
            [group.precip_prob / 100, district_dummies, date_dummies]
        )
        slope = np.linalg.lstsq(design_matrix, np.log(group.visitors))[0][0]
        expected[season] = pytest.approx(
            [len(group), district_dummies.shape[1], date_dummies.shape[1], slope],
            rel=1e-8,
        )
    assert {
        season: rest for season, *rest in estimate_net_rain_effect(daily_df).collect()
    } == expected


def test_visitor_predictions_beat_district_mean_without_holdout_leakage(daily):
    predictions_df = crowds.predict_visitors(daily)
    predictions_pdf = predictions_df.toPandas()
    errors = (
        np.log(predictions_pdf[["predicted_visitors", "baseline_visitors"]])
        .sub(np.log(predictions_pdf.visitors), axis=0)
        .abs()
    )
    assert len(predictions_pdf) >= 1000 and np.isfinite(errors.predicted_visitors).all()
    assert errors.predicted_visitors.mean() <= 0.92 * errors.baseline_visitors.mean()
    assert_same_rows(
        crowds.predict_visitors(perturb_visitors_from(daily, HOLDOUT_START_DATE)).drop(
            "visitors"
        ),
        predictions_df,
    )


def test_crowding_predictions_meet_auc_threshold(daily):
    predictions_pdf = crowds.predict_crowding(daily).toPandas()
    num_positive = predictions_pdf.crowded.sum()
    num_negative = (~predictions_pdf.crowded).sum()
    auc = (
        predictions_pdf.crowd_probability.rank()[predictions_pdf.crowded].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert predictions_pdf.crowd_probability.between(0, 1).all()
    assert auc >= 0.70


def test_crowd_models_handle_single_training_day_and_missing_weather(spark, daily):
    days = [date(2023, 6, 1), date(2024, 6, 1)]
    rows = [
        {
            "district_code": "11000",
            "visit_date": day,
            "season": "SUMMER",
            "visitors": 100.0,
        }
        for day in days
    ]
    sparse_df = spark.createDataFrame(
        [*rows, rows[1] | {"district_code": "unseen"}], daily.schema
    )
    assert [
        row.predicted_visitors for row in crowds.predict_visitors(sparse_df).collect()
    ] == [pytest.approx(100)]
    assert [
        0 <= row.crowd_probability <= 1
        for row in crowds.predict_crowding(sparse_df).collect()
    ] == [True]


def test_segments_are_compact_and_converged(spark, medium_data):
    segments_pdf = learn_district_segments(spark, medium_data).toPandas()
    points = segments_pdf[list(PROFILE_FEATURES)].to_numpy()
    centroids = segments_pdf.groupby("segment")[list(PROFILE_FEATURES)].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[range(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_rare_profiles_get_their_own_segments(spark):
    profiles = [(1.0, 1.0, 1.0)] * 200 + [
        (1.0, 1.0, 1.001),
        (1.0, 5.0, 1.0),
        (90.0, 1.0, 1.0),
    ]
    segments_df = segment_districts(
        spark.createDataFrame(profiles, list(PROFILE_FEATURES))
    )
    assert sorted(count_values(segments_df, "segment").values()) == [1, 1, 1, 200]


def test_temperature_estimates_beat_monthly_mean_without_target_leakage(
    spark, medium_data
):
    weather_df, *lookups = read_tables(
        spark, medium_data, "weather", "spots", "districts"
    )
    estimates_df = estimate_temperatures(weather_df, *lookups)
    estimates_pdf = estimates_df.toPandas()
    non_null_pdf = estimates_pdf.dropna()
    predictions_pdf = non_null_pdf[["estimated_temperature", "baseline_temperature"]]
    mae = predictions_pdf.sub(non_null_pdf.observed_temperature, axis=0).abs().mean()
    assert (
        np.isfinite(estimates_pdf.estimated_temperature).all()
        and not estimates_pdf.duplicated(["spot_name", "forecast_ts"]).any()
    )
    assert mae.estimated_temperature <= 0.75 * mae.baseline_temperature

    is_most_frequent_spot = F.col("spot_name") == estimates_pdf.spot_name.mode()[0]
    perturbed = F.when(
        is_most_frequent_spot & (F.to_date("forecast_ts") >= HOLDOUT_START_DATE), -40.0
    ).otherwise(F.col("temperature"))
    perturbed_estimates_df = estimate_temperatures(
        weather_df.withColumn("temperature", perturbed), *lookups
    )
    assert_same_rows(
        perturbed_estimates_df.where(is_most_frequent_spot).drop(
            "observed_temperature"
        ),
        estimates_df.where(is_most_frequent_spot),
    )


def test_estimate_temperatures_handles_empty_training_set(spark):
    weather = [
        make_forecast("A", temperature=-99.0),
        make_forecast("B", temperature=8.0),
    ]
    weather.append(make_forecast("unlisted", 2, temperature=None))
    inputs = make_inputs(spark, weather, [], [make_spot("A"), make_spot("B")])
    estimates_df = estimate_temperatures(
        inputs.weather, inputs.spots, inputs.districts
    ).drop("forecast_ts")
    assert set(count_values(estimates_df)) == {
        ("A", None, None, 8.0),
        ("B", 8.0, None, 0.0),
        ("unlisted", None, None, 0.0),
    }
