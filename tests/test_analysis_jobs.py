"""Tests for the cleaning and crowd outlook jobs."""

from pyspark.sql import functions as F
from footfall.jobs.outlook import job_crowd_outlook, score_outlook, train_outlook
from footfall.plans.marts import build_district_daily
from tests.builders import (
    june_datetime,
    count_values,
    make_forecast,
    make_inputs,
    june_date,
    table,
    make_visit,
)


def test_saved_model_predicts_fewer_visitors_in_rain_and_rescoring_overwrites_date_range(
    spark, warehouse
):
    precip_prob_by_day = {day: 90 * (day % 2) for day in range(1, 21)}
    weather = [
        make_forecast(day=day, precip_prob=prob)
        for day, prob in precip_prob_by_day.items()
    ]
    training_inputs = make_inputs(
        spark,
        weather,
        [
            make_visit(day=day, visitors=200 - prob)
            for day, prob in precip_prob_by_day.items()
        ],
    )
    train_outlook(warehouse, build_district_daily(training_inputs), june_date(21))

    def score_and_read_predictions(rows: list[dict], *date_range) -> dict[int, float]:
        score_outlook(
            warehouse, table(spark, "weather", rows), training_inputs.spots, *date_range
        )
        predictions = count_values(
            warehouse.crowd_outlook.read(), "visit_date", "predicted_visitors"
        )
        return {
            visit_date.day: round(visitors, -1) for visit_date, visitors in predictions
        }

    dry_forecasts = [make_forecast(day=day, precip_prob=0) for day in (20, 21, 22, 23)]
    assert score_and_read_predictions(dry_forecasts, june_date(21)) == {
        21: 200,
        22: 200,
        23: 200,
    }
    assert score_and_read_predictions(
        [make_forecast(day=21, precip_prob=90)], june_date(21), june_date(22)
    ) == {21: 110, 23: 200}


def test_outlook_outperforms_baseline_on_holdout_days(spark, medium_data):
    labeled_df = job_crowd_outlook(spark, medium_data).filter("visitors > 0")
    error_exprs = (
        F.avg(F.abs(F.ln(F.col(name) / F.col("visitors"))))
        for name in ("predicted_visitors", "usual_visitors")
    )
    model_error, baseline_error = labeled_df.agg(*error_exprs).first()
    assert model_error <= 0.75 * baseline_error
