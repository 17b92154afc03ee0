"""Compute each spot's centrality in the course network to identify the spots that most need a forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.page_rank import build_bundle_paths, page_rank
from footfall.plans.fact import count_forecasts_per_spot
from footfall.sources.inputs import read_tables


def centrality(
    spots: DataFrame,
    weather: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    wide_from: int = 65_536,
) -> DataFrame:
    """Return each spot name's PageRank over the course legs, along with its forecast count.

    When stop orders repeat, a leg has an edge from every source name to every destination name. Legs with at
    least ``wide_from`` such pairs are traversed without materializing their edges.
    """
    stops = spots.filter(F.col("spot_name").isNotNull()).withColumnRenamed(
        "spot_name", "node"
    )
    endpoints = stops.dropna(subset="stop_order").selectExpr(
        "node",
        "course_id",
        "stack(2, bigint(stop_order), true, stop_order - 1L, false) AS (leg, is_source)",
    )
    paths = build_bundle_paths(endpoints, ["course_id", "leg"], wide_from)
    scores = page_rank(stops.select("node").distinct(), paths, iterations, damping)
    spot_scores = scores.toDF("spot_name", "centrality")
    return spot_scores.join(
        count_forecasts_per_spot(weather), "spot_name", "left"
    ).fillna({"forecast_rows": 0})


def spot_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spot centrality from the tables in ``data_dir``."""
    return centrality(*read_tables(spark, data_dir, "spots", "weather"))
