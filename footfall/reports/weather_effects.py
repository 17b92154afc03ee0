"""Reports on the relationship between weather and visitor counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import month_start
from footfall.functions.weather import is_plausible, is_wet
from footfall.operators.fixed_effects import two_way_slope
from footfall.operators.statistics import pearson, spearman
from footfall.plans.marts import model_by_visitor_type, model_district_daily
from footfall.reports.dashboards import with_crowding
from footfall.schemas import MEASURES
from footfall.storage.scratch import materialize


def compute_district_correlations(daily: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between daily visitors and each weather measure, per district."""
    readings = daily.unpivot(
        ["district_code", "visitors"], list(MEASURES), "measure_name", "reading"
    )
    correlations = pearson(
        readings, ["district_code", "measure_name"], "visitors", "reading"
    )
    return correlations.withColumnRenamed("pairs", "day_count")


def compute_seasonal_rank_correlations(daily: DataFrame) -> DataFrame:
    """Compute the Spearman correlation between relative crowding and each measure per season, pooling all districts."""
    # Round so that equal ratios tie regardless of the floating-point summation order of the district mean.
    district_days = materialize(
        with_crowding(daily).select(
            "season", F.round("crowding", 9).alias("crowding"), *MEASURES
        )
    )
    correlations = spearman(
        district_days, ["season"], "crowding", *MEASURES, label="measure_name"
    )
    return correlations.withColumnsRenamed(
        {"pairs": "district_days", "correlation": "rank_correlation"}
    )


def estimate_matched_rain_effect(by_type: DataFrame) -> DataFrame:
    """Compare visitors on wet days with dry days matched on district, month and weekday."""
    series_key = ["province_name", "visitor_type", "district_code"]
    daily_means = (
        by_type.dropna(
            subset=["district_code", "visitor_type", "visitors", "precip_prob"]
        )
        .groupBy(*series_key, "visit_date")
        .agg(
            F.avg("visitors").alias("visitors"),
            is_wet(F.avg("precip_prob")).alias("wet"),
        )
    )
    wet, visitors = F.col("wet"), F.col("visitors")
    strata = daily_means.groupBy(
        *series_key, month_start("visit_date"), F.weekday("visit_date")
    ).agg(
        F.count_if(wet).alias("wet_days"),
        F.sum(F.when(wet, visitors)).alias("wet_visitors"),
        F.avg(F.when(~wet, visitors)).alias("dry_mean"),
    )
    return (
        strata.dropna(subset=["wet_visitors", "dry_mean"])
        .groupBy("province_name", "visitor_type")
        .agg(
            F.sum("wet_days").alias("wet_days"),
            F.sum("wet_visitors").alias("wet_visitors"),
            F.sum(F.col("wet_days") * F.col("dry_mean")).alias("expected_visitors"),
        )
        .withColumn("visitor_ratio", F.try_divide("wet_visitors", "expected_visitors"))
    )


def estimate_net_rain_effect(daily: DataFrame) -> DataFrame:
    """Regress log visitors on rain probability (0 to 1) per season, with district and date fixed effects."""
    valid_days = daily.filter((F.col("visitors") > 0) & is_plausible("precip_prob"))
    panel = valid_days.withColumns(
        {"rain": F.col("precip_prob") / 100, "log_visitors": F.ln("visitors")}
    )
    slopes = two_way_slope(
        panel, "season", "district_code", "visit_date", "rain", "log_visitors"
    )
    return slopes.toDF(
        "season", "district_days", "district_count", "date_count", "rain_slope"
    )


def weather_visitor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between visitors and each weather measure per district in ``data_dir``."""
    return compute_district_correlations(model_district_daily(spark, data_dir))


def weather_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outlier-robust rank correlation of crowding with each weather measure per season in ``data_dir``."""
    return compute_seasonal_rank_correlations(model_district_daily(spark, data_dir))


def rain_effect_by_visitor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of rain on visitors per province and visitor type in ``data_dir``."""
    return estimate_matched_rain_effect(model_by_visitor_type(spark, data_dir))


def rain_effect_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of rain in ``data_dir``, controlling for district size and nationwide daily variation."""
    return estimate_net_rain_effect(model_district_daily(spark, data_dir))
