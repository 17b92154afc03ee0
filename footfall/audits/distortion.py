"""Measure how far visitor counts in the marts deviate from the counts reported by each district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.current_visits import daily_totals, model_current_visits
from footfall.plans.marts import model_district_daily


def compute_mart_distortion(
    daily: DataFrame, current: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare each district's dashboard visitor counts with its current reported counts, on days that have both.

    The counts diverge when a spot name is shared with another district, or when a count was revised and the
    marts average its versions. A day is distorted if the relative difference exceeds ``tolerance``.
    """
    mart = daily.dropna(subset="visitors").select(
        "district_code", "visit_date", F.col("visitors").alias("shown")
    )
    reported = daily_totals(current).withColumnRenamed("visitors", "reported")
    is_distorted = F.abs(F.col("shown") - F.col("reported")) > tolerance * F.abs(
        "reported"
    )
    return (
        mart.join(reported, ["district_code", "visit_date"])
        .groupBy("district_code")
        .agg(
            F.count("*").alias("day_count"),
            F.count_if(is_distorted).alias("distorted_days"),
            F.avg("shown").alias("mart_visitors"),
            F.avg("reported").alias("reported_visitors"),
        )
        .withColumn("visitor_ratio", F.try_divide("mart_visitors", "reported_visitors"))
    )


def audit_mart_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mart and reported visitor counts for each district in ``data_dir``."""
    return compute_mart_distortion(
        model_district_daily(spark, data_dir), model_current_visits(spark, data_dir)
    )
