"""Predict district visitors from weather and calendar features. The model is a DataFrame and can be persisted.

Log visitors are the sum of the district's mean level, a global linear model, and district-specific season and
weekend effects, which distinguish resorts from cities.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import SEASON_MONTHS, is_weekend, season
from footfall.functions.weather import null_if_implausible
from footfall.learning.linear import fit_linear_weights
from footfall.operators.joins import join_lookup
from footfall.schemas import MEASURES
from footfall.storage.scratch import materialize

# Shrink district-specific effects toward zero by adding this many pseudo-observations with no effect.
_SEASONAL_PRIOR_DAYS = 2
# Clip the global effect to this magnitude on the log scale, to limit extrapolation far outside the training data.
_MAX_LOG_EFFECT = 5


def fit_visitor_model(daily: DataFrame) -> DataFrame:
    """Fit the model and return one row per district with visitors. Each row repeats the small ``weights`` array."""

    def district_mean(value: Column) -> Column:
        return F.avg(value).over(Window.partitionBy("district_code"))

    days = daily.filter(F.col("visitors") > 0).select(
        "district_code",
        "visit_date",
        "visitors",
        *MEASURES,
        district_mean(F.ln("visitors")).alias("level"),
        F.array(
            *(
                F.zeroifnull(district_mean(null_if_implausible(measure)))
                for measure in MEASURES
            )
        ).alias("usual_weather"),
    )
    days = materialize(days, "days")
    weights = F.lit(
        fit_linear_weights(days, _feature_columns(), F.ln("visitors") - F.col("level"))
    )
    days = days.withColumn(
        "rest", F.ln("visitors") - F.col("level") - _global_effect(weights)
    ).repartition("district_code")
    effect_maps = []
    for i, seasonal_key in enumerate(_seasonal_keys()):
        window = Window.partitionBy("district_code", seasonal_key)
        effect = F.sum("rest").over(window) / (
            F.count("*").over(window) + _SEASONAL_PRIOR_DAYS
        )
        days = days.withColumns({f"effect{i}": effect, "rest": F.col("rest") - effect})
        effect_maps.append(
            F.map_from_entries(F.collect_set(F.struct(seasonal_key, f"effect{i}")))
        )
    return days.groupBy("district_code").agg(
        F.avg("visitors").alias("usual_visitors"),
        *(F.first(name).alias(name) for name in ("level", "usual_weather")),
        weights.alias("weights"),
        F.map_concat(*effect_maps).alias("habits"),
    )


def apply_visitor_model(days: DataFrame, model: DataFrame) -> DataFrame:
    """Score the days of districts in the model, adding ``usual_visitors`` and ``expected_log`` (log visitors).

    Requires only district, date and weather. Missing or implausible measures are imputed with the district mean.
    """
    seasonal_effects = (
        F.zeroifnull(F.try_element_at("habits", seasonal_key))
        for seasonal_key in _seasonal_keys()
    )
    expected_log = sum(
        seasonal_effects, F.col("level") + _global_effect(F.col("weights"))
    )
    joined = join_lookup(days, model, "district_code")
    return joined.select(
        *days.columns, "usual_visitors", expected_log.alias("expected_log")
    )


def _global_effect(weights: Column) -> Column:
    terms = (
        weights[i] * feature.cast("double")
        for i, feature in enumerate(_feature_columns(), 1)
    )
    return F.least(
        F.greatest(sum(terms, weights[0]), F.lit(-_MAX_LOG_EFFECT)),
        F.lit(_MAX_LOG_EFFECT),
    )


def _seasonal_keys() -> list[Column]:
    return [
        season("visit_date"),
        F.when(is_weekend("visit_date"), "WEEKEND").otherwise("WORKDAY"),
    ]


def _feature_columns() -> list[Column]:
    imputed = {
        measure: F.coalesce(null_if_implausible(measure), F.col("usual_weather")[i])
        for i, measure in enumerate(MEASURES)
    }
    weather_terms = [
        F.log1p(value) if measure == "wind_speed" else value
        for measure, value in imputed.items()
    ]
    quadratic_terms = [imputed["temperature"] ** 2, imputed["precip_prob"] ** 2]
    weekday_indicators = [F.weekday("visit_date") == day for day in range(1, 7)]
    season_indicators = [season("visit_date") == name for name in SEASON_MONTHS]
    return [*weather_terms, *quadratic_terms, *weekday_indicators, *season_indicators]
