"""Forecast each visitor time series from its own history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import week_start
from footfall.plans.current_visits import model_current_visits

FORECAST_START_DATE = date(2024, 6, 17)

_SERIES_KEY = ["district_code", "visitor_type"]


def forecast_visitors(
    current: DataFrame,
    first_day: date = FORECAST_START_DATE,
    days: int = 14,
    active_days: int = 14,
    level_days: int = 21,
) -> DataFrame:
    """Forecast ``days`` days starting at ``first_day`` for each series with data in the preceding ``active_days``.

    On a log scale, each prediction is the series' recent level plus its day-of-week effect. Both are
    medians, so they are robust to outliers such as festivals and bad counts. The actual and last observed
    counts are returned alongside the prediction.
    """
    day = F.col("visit_date")
    last_day = first_day + timedelta(days=days - 1)
    age_days = F.datediff(F.lit(first_day), day)
    observed_log = F.when(age_days > 0, F.log1p("visitors"))
    week_window, weekday_window = (
        Window.partitionBy(*_SERIES_KEY, key)
        for key in (week_start(day), F.weekday(day))
    )
    history = (
        current.filter((F.col("visitors") >= 0) & (day <= last_day))
        .repartition(*_SERIES_KEY)
        .withColumn("swing", observed_log - F.avg(observed_log).over(week_window))
        .withColumn("effect", F.median("swing").over(weekday_window))
    )
    models = history.groupBy(*_SERIES_KEY).agg(
        F.median(
            F.when(
                age_days <= max(level_days, active_days), observed_log - F.col("effect")
            )
        ).alias("level"),
        F.array(
            *(
                F.max(F.when(F.weekday(day) == weekday, F.col("effect")))
                for weekday in range(7)
            )
        ).alias("effects"),
        F.max_by("visitors", F.when(age_days.between(1, active_days), day)).alias(
            "last_visitors"
        ),
        F.map_from_entries(
            F.collect_list(F.when(age_days <= 0, F.struct(day, "visitors")))
        ).alias("actuals"),
    )
    active_series = models.filter(F.col("last_visitors").isNotNull())
    predicted = F.expm1(F.col("level") + F.zeroifnull(F.get("effects", F.weekday(day))))
    return active_series.withColumn(
        "visit_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    ).select(
        *_SERIES_KEY,
        day,
        F.try_element_at("actuals", day).alias("visitors"),
        "last_visitors",
        F.greatest(predicted, F.lit(0.0)).alias("predicted_visitors"),
    )


def learn_visitor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast for each active visitor series in ``data_dir``."""
    return forecast_visitors(model_current_visits(spark, data_dir))
