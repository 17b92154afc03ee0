"""Cluster districts by visitor seasonality to distinguish cities from beach and ski resorts."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import is_weekend, season
from footfall.plans.current_visits import daily_totals, model_current_visits
from footfall.session import run_concurrently
from footfall.storage.scratch import materialize

PROFILE_FEATURES = ("weekend_index", "summer_index", "winter_index")


def build_district_profiles(current_df: DataFrame) -> DataFrame:
    """Compute each district's mean weekend, summer and winter visitors relative to its overall mean."""
    visitors = F.col("visitors")
    conditions = (
        is_weekend("visit_date"),
        season("visit_date") == "SUMMER",
        season("visit_date") == "WINTER",
    )
    indexes = [
        (F.avg(F.when(condition, visitors)) / F.avg(visitors)).alias(name)
        for name, condition in zip(PROFILE_FEATURES, conditions)
    ]
    return (
        daily_totals(current_df)
        .filter(visitors > 0)
        .groupBy("district_code")
        .agg(*indexes)
        .dropna()
    )


def segment_districts(
    profiles: DataFrame, segments: int = 4, restarts: int = 4
) -> DataFrame:
    """Assign each profile a ``segment`` using the lowest-cost k-means model from several seeded restarts."""
    features_df = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector(F.array(*PROFILE_FEATURES))
    )
    if features_df.isEmpty():
        return features_df.drop("features").withColumn("segment", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segments,
            seed=seed,
            initSteps=3,
            maxIter=100,
            tol=1e-6,
            predictionCol="segment",
        ).fit(features_df)

    models = run_concurrently(
        profiles.sparkSession, *(partial(fit, seed) for seed in range(restarts))
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def learn_district_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the districts in ``data_dir`` into four segments."""
    return segment_districts(
        build_district_profiles(model_current_visits(spark, data_dir))
    )
