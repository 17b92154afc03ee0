"""Lightweight profiling of the largest tables, shuffling only sketches or partial counts instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.joins import join_lookup
from footfall.plans.fact import model_fact
from footfall.sources.inputs import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_spot_coverage(weather: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate the number of distinct spots and spot-days with a forecast, per month and overall ('all').

    The monthly HyperLogLog sketches are merged for the overall estimate. At 15 bits the standard error is 0.6 percent.
    """
    forecast_date = F.to_date("forecast_ts")
    monthly_sketches = (
        weather.dropna(subset=["spot_name", "forecast_ts"])
        .groupBy(F.trunc(forecast_date, "month").alias("month"))
        .agg(
            F.count("*").alias("forecast_rows"),
            F.hll_sketch_agg(F.xxhash64("spot_name"), precision_bits).alias(
                "spot_count"
            ),
            F.hll_sketch_agg(
                F.xxhash64("spot_name", forecast_date), precision_bits
            ).alias("spot_days"),
        )
    )
    periods = F.array(
        F.substring(F.col("month").cast("string"), 1, len("yyyy-MM")), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period_name", F.explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("forecast_rows").alias("forecast_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("spot_count", "spot_days")
            ),
        )
    )


def estimate_visitor_quantiles(fact: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 visitor counts in the fact table per visitor type and sky code."""
    estimates = F.percentile_approx(
        "visitors", list(QUANTILES.values()), round(1 / rank_error)
    )
    grouped = fact.dropna(subset="visitors").groupBy("visitor_type", "sky_code")
    quantile_cols = [estimates[i].alias(name) for i, name in enumerate(QUANTILES)]
    return grouped.agg(F.count("*").alias("fact_rows"), *quantile_cols)


def find_frequent_spots(weather: DataFrame, percent: float = 1) -> DataFrame:
    """Return the spots that account for at least ``percent`` percent of their theme's forecasts.

    Partial aggregation already reduces each task's output to one row per spot, so exact counts are cheap.
    """
    valid_forecasts = weather.filter(F.isnotnull("theme") & F.isnotnull("spot_name"))
    spot_counts = valid_forecasts.groupBy("theme", "spot_name").agg(
        F.count("*").alias("forecast_rows")
    )
    theme_totals = spot_counts.groupBy("theme").agg(
        F.sum("forecast_rows").alias("theme_rows")
    )
    with_totals = join_lookup(spot_counts, theme_totals, "theme")
    return with_totals.filter(
        F.col("forecast_rows") * 100 >= F.col("theme_rows") * percent
    )


def approx_spot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many spots and spot-days the forecasts in ``data_dir`` cover."""
    return estimate_spot_coverage(read_table(spark, data_dir, "weather"))


def approx_visitor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitor count quantiles from the fact table for ``data_dir``."""
    return estimate_visitor_quantiles(model_fact(spark, data_dir))


def approx_frequent_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spots in ``data_dir`` that dominate a theme's forecasts and therefore bias its averages."""
    return find_frequent_spots(read_table(spark, data_dir, "weather"))
