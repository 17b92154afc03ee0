"""Model the effect of weather and calendar features on daily district visitor counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import is_weekend
from footfall.functions.weather import is_plausible
from footfall.learning import HOLDOUT_START_DATE
from footfall.learning.linear import fit_logistic
from footfall.learning.visitor_model import fit_visitor_model, apply_visitor_model
from footfall.operators.statistics import least_squares
from footfall.plans.marts import model_district_daily
from footfall.schemas import MEASURES
from footfall.storage.scratch import materialize


def fit_weather_sensitivity(daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Regress log visitors on precipitation probability, temperature and a weekend flag for each district."""
    valid_days = daily.filter(
        (F.col("visitors") > 0)
        & is_plausible("precip_prob")
        & is_plausible("temperature")
    )
    features = {
        "rain_slope": F.col("precip_prob") / 100,
        "temperature_slope": F.col("temperature"),
        "weekend_effect": is_weekend("visit_date").cast("double"),
    }
    training_df = valid_days.withColumns({**features, "log_visitors": F.ln("visitors")})
    fits = least_squares(training_df, ["district_code"], "log_visitors", list(features))
    return fits.filter(F.col("row_count") >= min_days).withColumnRenamed(
        "row_count", "day_count"
    )


def predict_visitors(
    daily: DataFrame, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return actual, baseline and predicted visitors per holdout day for districts seen in training."""
    holdout_df = _add_holdout_predictions(daily, held_out_from).filter(
        ~F.col("training")
    )
    predicted = F.exp("expected_log").alias("predicted_visitors")
    return holdout_df.select(
        "district_code", "visit_date", "visitors", "baseline_visitors", predicted
    )


def predict_crowding(
    daily: DataFrame, held_out_from: date = HOLDOUT_START_DATE, factor: float = 1.15
) -> DataFrame:
    """Flag holdout days whose visitors exceed ``factor`` times the baseline and add the predicted probability.

    A logistic regression converts the predicted margin over that threshold into a probability.
    """
    threshold = F.col("baseline_visitors") * factor
    labeled_days = _add_holdout_predictions(daily, held_out_from).select(
        "district_code",
        "visit_date",
        "training",
        (F.col("visitors") > threshold).alias("crowded"),
        (F.col("expected_log") - F.ln(threshold)).alias("margin"),
    )
    labeled_days = materialize(labeled_days, "margins")
    probability = fit_logistic(
        labeled_days.filter("training"), [F.col("margin")], F.col("crowded")
    )
    return (
        labeled_days.filter(~F.col("training"))
        .withColumn("crowd_probability", probability)
        .drop("training", "margin")
    )


def learn_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each district in ``data_dir`` to rain, temperature and weekends."""
    return fit_weather_sensitivity(model_district_daily(spark, data_dir))


def learn_visitors_from_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict visitors per district and holdout day in ``data_dir``."""
    return predict_visitors(model_district_daily(spark, data_dir))


def learn_crowded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict crowding per district and holdout day in ``data_dir``."""
    return predict_crowding(model_district_daily(spark, data_dir))


def _add_holdout_predictions(daily: DataFrame, held_out_from: date) -> DataFrame:
    """Add ``expected_log`` to days with visitors, using a model fitted only on the ``training`` days."""
    days = daily.filter(F.col("visitors") > 0).select(
        "district_code", "visit_date", "visitors", *MEASURES
    )
    days = materialize(
        days.withColumn("training", F.col("visit_date") < held_out_from), "days"
    )
    predictions = apply_visitor_model(days, fit_visitor_model(days.filter("training")))
    return predictions.withColumnRenamed("usual_visitors", "baseline_visitors")
