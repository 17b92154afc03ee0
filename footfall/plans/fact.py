"""The fact table: each spot forecast joined with the visitor counts for its district and day.

Nothing is deduplicated. A forecast appears once per combination of spot listing and matching visitor row.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.readings import (
    pack_readings,
    move_packed_columns_last,
    unpack_readings,
)
from footfall.operators.day_layout import DAY_PART, DayLayout, plan_day_layout
from footfall.operators.joins import fits_broadcast, join_large, join_lookup
from footfall.plans.dimension import (
    get_district_place_keys,
    with_short_place_names,
    get_spot_place_keys,
)
from footfall.plans.staging import stage_visits, stage_weather
from footfall.sources.inputs import Inputs
from footfall.storage.scratch import Materializer

PLACE_DAY_KEY = ["place_key", "visit_date"]


def prepare_forecasts(weather: DataFrame, *extra_cols: str) -> DataFrame:
    """Stage the forecasts, drop null timestamps, and derive ``visit_date`` and ``forecast_hour``."""
    forecasts = stage_weather(weather, *extra_cols).filter(
        F.col("forecast_ts").isNotNull()
    )
    return forecasts.withColumns(
        {"visit_date": F.to_date("forecast_ts"), "forecast_hour": F.hour("forecast_ts")}
    )


def prepare_visits(visits: DataFrame, *extra_cols: str) -> DataFrame:
    """Stage the visitor rows and drop those with a null date."""
    return stage_visits(visits, *extra_cols).filter(F.col("visit_date").isNotNull())


def forecasts_with_place_key(
    weather: DataFrame, spots: DataFrame, districts: DataFrame, packed: bool = False
) -> DataFrame:
    """Return one row per forecast and spot listing, with its ``place_key``. Pack the readings if ``packed`` is set."""
    spot_places = get_spot_place_keys(spots, districts).select("spot_name", "place_key")
    forecasts = prepare_forecasts(weather)
    return join_lookup(
        pack_readings(forecasts) if packed else forecasts, spot_places, "spot_name"
    )


def visits_with_place_key(
    visits: DataFrame, districts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add ``place_key`` to the visitor rows, dropping those with a null date or an unknown district."""
    return join_lookup(
        prepare_visits(visits, *extra_cols),
        get_district_place_keys(districts),
        "district_code",
    )


def with_compact_lookups(inputs: Inputs, materialize: Materializer) -> Inputs:
    """Shorten the place keys and prune the spots to their join keys, giving the same fact with less shuffle data.

    A large spot lookup is materialized, so that the broadcast decision uses the size of just these two columns.
    """
    spots = inputs.spots.select("spot_name", "district_code")
    can_broadcast = fits_broadcast(get_spot_place_keys(spots, inputs.districts))
    return replace(
        inputs,
        spots=spots if can_broadcast else materialize(spots),
        districts=with_short_place_names(inputs.districts),
    )


def plan_feed_layout(inputs: Inputs) -> DayLayout | None:
    """Plan a shared day partitioning for both raw tables, or return ``None`` if none is suitable."""
    forecasts = prepare_forecasts(inputs.weather)
    visits = prepare_visits(inputs.visits)
    return plan_day_layout(
        forecasts.select("visit_date").union(visits.select("visit_date")), "visit_date"
    )


def join_feeds(inputs: Inputs, layout: DayLayout | None = None) -> DataFrame:
    """Join forecasts with visitor rows on place and day.

    Both sides enter the join directly from a shuffle, so adaptive query execution can split skewed partitions.
    With a ``layout`` they are partitioned by day instead, so the much larger output can be written without a shuffle.
    """
    forecasts = forecasts_with_place_key(
        inputs.weather, inputs.spots, inputs.districts, packed=bool(layout)
    )
    visits = visits_with_place_key(inputs.visits, inputs.districts)
    if layout is None:
        return join_large(forecasts, visits, PLACE_DAY_KEY)
    forecasts = unpack_readings(
        layout.deal(
            move_packed_columns_last(forecasts, "spot_name", "place_key"), "place_key"
        )
    )
    sides = (
        side.hint("merge") for side in (forecasts, layout.deal(visits, "place_key"))
    )
    return join_large(*sides, ["place_key"], sorted_by=["visit_date", DAY_PART]).drop(
        DAY_PART
    )


def build_fact(inputs: Inputs, layout: DayLayout | None = None) -> DataFrame:
    """Build the fact table for all days covered by the inputs."""
    return join_feeds(inputs, layout).select(*schemas.FACT.names)


def get_fact_dates(inputs: Inputs) -> DataFrame:
    """Return each ``visit_date`` the fact table would contain, using only the distinct join keys of both sides."""
    listings = inputs.spots.select("spot_name", "district_code").distinct()
    forecasts = forecasts_with_place_key(inputs.weather, listings, inputs.districts)
    visits = visits_with_place_key(inputs.visits, inputs.districts)
    sides = (side.select(*PLACE_DAY_KEY).distinct() for side in (forecasts, visits))
    return (
        join_large(*sides, PLACE_DAY_KEY, "left_semi").select("visit_date").distinct()
    )


def count_forecasts_per_spot(weather: DataFrame) -> DataFrame:
    """Count ``forecast_rows`` per ``spot_name`` in the raw weather table."""
    return (
        weather.dropna(subset="spot_name")
        .groupBy("spot_name")
        .agg(F.count("*").alias("forecast_rows"))
    )


def count_visits_per_place_day(visits: DataFrame, districts: DataFrame) -> DataFrame:
    """Count ``visit_rows`` per place and day, which is the fanout of each matching forecast in the fact join."""
    return (
        visits_with_place_key(visits, districts)
        .groupBy(*PLACE_DAY_KEY)
        .agg(F.count("*").alias("visit_rows"))
    )


def model_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full fact table from the tables in ``data_dir``."""
    return build_fact(Inputs.read(spark, data_dir))
