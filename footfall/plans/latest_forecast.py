"""Daily visitor totals with their latest forecast, including days the fact table drops for having no forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.calendar import forward_fill
from footfall.operators.joins import join_large, join_lookup, estimate_num_partitions
from footfall.operators.tallies import compute_means, tally_joined
from footfall.plans.current_visits import daily_totals, model_current_visits
from footfall.plans.dimension import get_district_place_keys, count_listings_per_place
from footfall.plans.fact import PLACE_DAY_KEY, prepare_forecasts
from footfall.sources.inputs import read_tables

_FORECAST_MEASURES = ("temperature", "precip_prob")

# In memory, tallies are about 10x the on-disk size of their source forecasts.
_RAW_BYTES_PER_TASK = 8 * 1024**2


def with_latest_forecast(
    current: DataFrame,
    weather: DataFrame,
    spots: DataFrame,
    districts: DataFrame,
    max_age_days: int = 3,
) -> DataFrame:
    """As-of join each district's daily total to its place's latest daily mean forecast, at most ``max_age_days`` old."""

    def repartition_by_place_day(df: DataFrame) -> DataFrame:
        return df.repartition(
            estimate_num_partitions(weather, _RAW_BYTES_PER_TASK), *PLACE_DAY_KEY
        )

    spot_places = count_listings_per_place(spots, districts).withColumn(
        "weight", F.lit(1)
    )
    tallies = tally_joined(
        prepare_forecasts(weather),
        spot_places,
        "spot_name",
        PLACE_DAY_KEY,
        _FORECAST_MEASURES,
        deal=repartition_by_place_day,
    )
    forecasts = compute_means(
        tallies,
        [*PLACE_DAY_KEY, "bigint(row_count) AS forecast_rows"],
        _FORECAST_MEASURES,
    )
    forecasts = forecasts.withColumnRenamed("visit_date", "forecast_date")
    filled_forecasts = forward_fill(
        forecasts, ["place_key"], "forecast_date", "visit_date", max_age_days
    )
    totals = daily_totals(current)
    keyed_totals = join_lookup(
        totals, get_district_place_keys(districts), "district_code", "left"
    )
    joined = join_large(keyed_totals, filled_forecasts, PLACE_DAY_KEY, "left")
    return joined.select(*totals.columns, *forecasts.drop("place_key").columns).fillna(
        {"forecast_rows": 0}
    )


def visits_with_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily visitor totals for ``data_dir``, each with its latest forecast up to three days old, if any."""
    tables = read_tables(spark, data_dir, "weather", "spots", "districts")
    return with_latest_forecast(model_current_visits(spark, data_dir), *tables)
