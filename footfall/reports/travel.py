"""Trip-planning reports: best days to visit, visitors per spot and the weather along each course."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import month_start
from footfall.functions.weather import is_plausible, is_wet
from footfall.operators.joins import join_large, join_lookup
from footfall.operators.rows import top_k_per_group
from footfall.plans.dimension import count_listings_per_place
from footfall.plans.fact import PLACE_DAY_KEY, visits_with_place_key, prepare_forecasts
from footfall.plans.marts import model_district_daily
from footfall.sources.forecast_feed import (
    RESPONSE_ORDER,
    COURSE_RUN_KEY,
    parse_item_field,
    get_latest_responses,
    filter_usable_responses,
)
from footfall.sources.inputs import Inputs, read_table

PLEASANT_RANGES = {
    "temperature": (10, 26),
    "precip_prob": (0, 30),
    "wind_speed": (0, 8),
}


def rank_best_days(daily: DataFrame, size: int = 3) -> DataFrame:
    """Return the ``size`` least crowded days with pleasant weather per district and month."""
    pleasant_days = daily.filter(F.col("visitors") > 0).withColumn(
        "month_start", month_start("visit_date")
    )
    for measure, (low, high) in PLEASANT_RANGES.items():
        pleasant_days = pleasant_days.filter(F.col(measure).between(low, high))
    group_cols = ["district_code", "month_start"]
    with_counts = pleasant_days.withColumn(
        "pleasant_days", F.count("*").over(Window.partitionBy(*group_cols))
    )
    ranked = top_k_per_group(
        with_counts, group_cols, [F.round("visitors", 6), F.col("visit_date")], size
    )
    return ranked.select(
        *group_cols,
        "rank_no",
        "visit_date",
        "visitors",
        "temperature",
        "precip_prob",
        "pleasant_days",
    )


def summarize_spot_visitors(inputs: Inputs) -> DataFrame:
    """Compute the mean district visitors for each spot on its dry days and on its wet days.

    Equivalent to aggregating the fact table. All forecasts for a spot-day match the same visitor counts,
    so they are pre-aggregated to one row before the join.
    """
    spot_days = (
        prepare_forecasts(inputs.weather)
        .filter(is_plausible("precip_prob"))
        .groupBy("spot_name", "visit_date")
        .agg(is_wet(F.max("precip_prob")).alias("wet"))
    )
    wet, visitors = F.col("wet"), F.col("visitors")
    return (
        _with_visitors(spot_days, inputs)
        .groupBy("spot_name")
        .agg(
            F.count_if(~wet).alias("dry_days"),
            F.count_if(wet).alias("wet_days"),
            F.avg(F.when(~wet, visitors)).alias("dry_visitors"),
            F.avg(F.when(wet, visitors)).alias("wet_visitors"),
        )
    )


def build_course_outlook(responses: DataFrame) -> DataFrame:
    """Summarize the weather per course and run, flagging rain that the last item alone would miss.

    Each response is aggregated within its row using array functions, so only the summaries are shuffled.
    """

    def extract_field(name: str) -> Column:
        return F.transform("records", lambda item: parse_item_field(item, name)).alias(
            name
        )

    field_arrays = filter_usable_responses(responses).select(
        *COURSE_RUN_KEY,
        *RESPONSE_ORDER,
        extract_field("spot_name"),
        extract_field("temperature"),
        extract_field("precip_prob"),
    )
    max_precip_prob = F.array_max("precip_prob")
    summaries = field_arrays.select(
        *COURSE_RUN_KEY,
        *RESPONSE_ORDER,
        F.size("spot_name").alias("item_count"),
        F.size(F.array_compact(F.array_distinct("spot_name"))).alias("spot_count"),
        F.array_min("temperature").alias("min_temperature"),
        F.array_max("temperature").alias("max_temperature"),
        max_precip_prob.alias("max_precip_prob"),
        F.get(
            "spot_name",
            F.array_position("precip_prob", max_precip_prob).cast("int") - 1,
        ).alias("wettest_spot"),
        F.element_at("precip_prob", -1).alias("last_precip_prob"),
    )
    has_hidden_rain = is_wet("max_precip_prob").eqNullSafe(True) & ~is_wet(
        "last_precip_prob"
    ).eqNullSafe(True)
    return (
        get_latest_responses(summaries)
        .drop(*RESPONSE_ORDER)
        .withColumn("hidden_rain", has_hidden_rain)
    )


def best_days_to_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three best days to visit per district and month in ``data_dir``."""
    return rank_best_days(model_district_daily(spark, data_dir))


def report_spot_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean dry-day and wet-day visitors for each spot in ``data_dir``."""
    return summarize_spot_visitors(Inputs.read(spark, data_dir))


def course_weather_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather outlook per course and run from the response log in ``data_dir``."""
    return build_course_outlook(read_table(spark, data_dir, "forecast_responses"))


def _with_visitors(spot_days: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``visitors`` to each spot-day: the mean count per visitor type, summed across types.

    Almost every spot name maps to a single place and joins directly to that place's total.
    Only names shared by several places need a weighted average per visitor type.
    """
    counts_by_type = (
        visits_with_place_key(inputs.visits, inputs.districts)
        .dropna(subset=["visitor_type", "visitors"])
        .groupBy(*PLACE_DAY_KEY, "visitor_type")
        .agg(
            F.sum(F.col("visitors").cast("double")).alias("visitor_sum"),
            F.count("*").alias("visit_rows"),
        )
    )
    place_totals = counts_by_type.groupBy(*PLACE_DAY_KEY).agg(
        F.expr("sum(visitor_sum / visit_rows) AS visitors")
    )
    listings = count_listings_per_place(inputs.spots, inputs.districts)
    shared_names = listings.groupBy("spot_name").count().filter(F.col("count") > 1)
    single_place_days, multi_place_days = (
        join_lookup(
            spot_days,
            join_lookup(listings, shared_names, "spot_name", how),
            "spot_name",
        )
        for how in ("left_anti", "left_semi")
    )
    weighted_totals = (
        join_large(multi_place_days, counts_by_type, PLACE_DAY_KEY)
        .groupBy(*spot_days.columns, "visitor_type")
        .agg(
            F.expr(
                "sum(listings * visitor_sum) / sum(listings * visit_rows) AS visitors"
            )
        )
        .groupBy(*spot_days.columns)
        .agg(F.sum("visitors").alias("visitors"))
    )
    return (
        join_large(single_place_days, place_totals, PLACE_DAY_KEY)
        .select(*weighted_totals.columns)
        .union(weighted_totals)
    )
