"""Fact table audits. They derive row counts by multiplying the counts of the join inputs, without building the fact."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.keys import place_key, row_key
from footfall.operators.joins import join_large, join_lookup
from footfall.operators.rows import union_by_name
from footfall.plans.dimension import count_listings_per_place, spots_with_district
from footfall.plans.fact import (
    PLACE_DAY_KEY,
    visits_with_place_key,
    prepare_forecasts,
    count_visits_per_place_day,
)
from footfall.schemas import MEASURES
from footfall.sources.inputs import Inputs

BEHIND = "behind"
REVISED = "revised"

_FACT_ROW_COUNT_EXPR = "sum(forecast_rows * listings * visit_rows) AS fact_rows"


def count_forecast_matches(inputs: Inputs) -> DataFrame:
    """Count each run's forecasts by outcome: matched into the fact table, or the reason they were dropped."""
    group_keys = ["run_date", "spot_name", "visit_date"]
    forecasts = _count_forecasts(
        inputs.weather.withColumn("visit_date", F.to_date("forecast_ts")), group_keys
    )
    listings = (
        spots_with_district(inputs.spots, inputs.districts)
        .groupBy("spot_name", place_key().alias("place_key"))
        .agg(F.count("*").alias("listings"))
    )
    with_place = join_lookup(forecasts, listings, "spot_name", "left")
    match_counts = (
        join_large(
            with_place,
            count_visits_per_place_day(inputs.visits, inputs.districts),
            PLACE_DAY_KEY,
            "left",
        )
        .groupBy(*group_keys, "forecast_rows")
        .agg(
            F.count("listings").alias("listed"),
            F.count("place_key").alias("located"),
            F.expr(_FACT_ROW_COUNT_EXPR),
        )
    )
    outcome = (
        F.when(F.isnull("visit_date"), "no_time")
        .when(F.isnull("spot_name"), "no_name")
        .when(F.col("listed") == 0, "unknown_spot")
        .when(F.col("located") == 0, "unknown_district")
        .when(F.isnull("fact_rows"), "no_visits")
        .otherwise("matched")
    )
    return match_counts.groupBy("run_date", outcome.alias("outcome")).agg(
        F.sum("forecast_rows").alias("forecast_rows"),
        F.zeroifnull(F.sum("fact_rows")).alias("fact_rows"),
    )


def find_row_key_collisions(inputs: Inputs) -> DataFrame:
    """Find the hour and spot combinations whose row keys collide, which would make an upsert delete unrelated rows.

    An hour has one or two digits, so keys can collide only between a name and the same name prefixed with a digit.
    """
    names = inputs.spots.select("spot_name").distinct()
    digit_prefixed = names.filter(F.col("spot_name").rlike(r"\A\d")).toDF("longer")
    name_pairs = digit_prefixed.join(
        names, F.substr("longer", F.lit(2)) == F.col("spot_name")
    )
    candidates = name_pairs.select(
        F.explode(F.array("longer", "spot_name")).alias("spot_name")
    )
    listings = count_listings_per_place(
        join_lookup(inputs.spots, candidates, "spot_name", "left_semi"),
        inputs.districts,
    )

    key = ["visit_date", "forecast_hour", "spot_name"]
    forecasts = _count_forecasts(
        join_lookup(
            prepare_forecasts(inputs.weather), candidates, "spot_name", "left_semi"
        ),
        key,
    )
    with_place = join_lookup(forecasts, listings, "spot_name")
    fact_counts = (
        join_large(
            with_place,
            count_visits_per_place_day(inputs.visits, inputs.districts),
            PLACE_DAY_KEY,
        )
        .groupBy(*key, row_key().alias("row_key"))
        .agg(F.expr(_FACT_ROW_COUNT_EXPR))
    )
    key_count = F.count("*").over(Window.partitionBy("row_key"))
    return (
        fact_counts.withColumn("meanings", key_count)
        .filter(F.col("meanings") > 1)
        .drop("meanings")
    )


def count_late_fact_rows(inputs: Inputs) -> DataFrame:
    """Count the late fact rows lost per day if the transform runs after every load and so closes the day early.

    A row is ready once both its forecast and its visitor count have arrived. Only rows ready at the day's
    earliest ready time are kept.
    """
    forecasts = prepare_forecasts(inputs.weather, "loaded_at").withColumnRenamed(
        "loaded_at", "forecast_at"
    )
    forecasts = _count_forecasts(forecasts, ["spot_name", "visit_date", "forecast_at"])
    visits = visits_with_place_key(
        inputs.visits, inputs.districts, "loaded_at"
    ).groupBy(*PLACE_DAY_KEY, "loaded_at")
    with_place = join_lookup(
        forecasts, count_listings_per_place(inputs.spots, inputs.districts), "spot_name"
    )
    ready_counts = (
        join_large(
            with_place, visits.agg(F.count("*").alias("visit_rows")), PLACE_DAY_KEY
        )
        .groupBy(
            "visit_date",
            "spot_name",
            F.greatest("forecast_at", "loaded_at").alias("ready_at"),
        )
        .agg(F.expr(_FACT_ROW_COUNT_EXPR))
    )
    spot_days = ready_counts.groupBy("visit_date", "spot_name").agg(
        F.min("ready_at").alias("first_at"),
        F.max("ready_at").alias("last_at"),
        F.min_by("fact_rows", "ready_at").alias("first_rows"),
        F.sum("fact_rows").alias("all_rows"),
    )
    arrival_cohorts = spot_days.groupBy("visit_date", "first_at").agg(
        F.max("last_at").alias("last_at"),
        F.sum("first_rows").alias("first_rows"),
        F.sum("all_rows").alias("all_rows"),
        F.count("*").alias("spots"),
    )
    kept_rows = F.min_by("first_rows", "first_at")
    return arrival_cohorts.groupBy("visit_date").agg(
        F.min("first_at").alias("closed_at"),
        F.max("last_at").alias("complete_at"),
        kept_rows.alias("kept_rows"),
        (F.sum("all_rows") - kept_rows).alias("lost_rows"),
        (F.sum("spots") - F.min_by("spots", "first_at")).alias("lost_spots"),
    )


def detect_fact_drift(stored_fact: DataFrame, inputs: Inputs) -> DataFrame:
    """Compare each day of the stored fact table with the rows that the raw tables would produce now.

    A day's ``status`` is 'current' if they match and 'absent' if the next transform will load it. It is 'behind'
    if late rows need a backfill, 'revised' if the row counts match but the values differ, and 'ahead' if the raw
    or lookup tables have since lost rows.

    Values are compared by checksum: the sum over all rows of the forecast hash times the visit hash. This sum of
    products can be derived from the sums on each side of the join, so the fact table does not have to be built.
    """
    forecast_hash = _null_safe_hash("spot_name", "forecast_hour", *MEASURES)
    visit_hash = _null_safe_hash("visitors", "visitor_type", "weekday_name")
    hashed = prepare_forecasts(inputs.weather).select(
        "spot_name", "visit_date", forecast_hash.alias("hash")
    )
    forecasts = join_lookup(
        hashed, count_listings_per_place(inputs.spots, inputs.districts), "spot_name"
    )
    visits = visits_with_place_key(inputs.visits, inputs.districts).select(
        *PLACE_DAY_KEY, visit_hash.alias("visit_hash")
    )
    # Aggregating the union takes one shuffle; aggregating each side and then joining would take four.
    place_days = union_by_name(forecasts, visits).groupBy(*PLACE_DAY_KEY)
    place_days = place_days.agg(
        F.sum("listings").alias("forecast_rows"),
        F.expr("sum(hash * listings) AS forecast_sum"),
        F.count("visit_hash").alias("visit_rows"),
        F.sum("visit_hash").alias("visit_sum"),
    )
    combined = union_by_name(
        stored_fact.select(
            "visit_date",
            F.lit(1).alias("stored_rows"),
            (forecast_hash * visit_hash).alias("checksum"),
        ),
        place_days.filter("forecast_rows > 0 AND visit_rows > 0").selectExpr(
            "visit_date",
            "forecast_rows * visit_rows AS due_rows",
            "-forecast_sum * visit_sum AS checksum",
        ),
    )
    stored = F.zeroifnull(F.sum("stored_rows"))
    expected = F.zeroifnull(F.sum("due_rows"))
    status = (
        F.when(
            stored == expected,
            F.when(F.sum("checksum") == 0, "current").otherwise(REVISED),
        )
        .when(stored == 0, "absent")
        .when(stored < expected, BEHIND)
        .otherwise("ahead")
    )
    return combined.groupBy("visit_date").agg(
        stored.alias("stored_rows"), expected.alias("due_rows"), status.alias("status")
    )


def audit_forecast_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forecasts in ``data_dir`` by match outcome."""
    return count_forecast_matches(Inputs.read(spark, data_dir))


def audit_row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row key collisions in the fact table for ``data_dir``."""
    return find_row_key_collisions(Inputs.read(spark, data_dir))


def audit_late_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late fact rows per day in ``data_dir`` to show which days need a backfill."""
    return count_late_fact_rows(Inputs.read(spark, data_dir))


def _count_forecasts(forecasts: DataFrame, keys: list[str]) -> DataFrame:
    return forecasts.groupBy(*keys).agg(F.count("*").alias("forecast_rows"))


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns along with their null flags, cast to decimal so that sums and products are exact."""
    return F.hash(*columns, *map(F.isnull, columns)).cast("decimal(10)")
