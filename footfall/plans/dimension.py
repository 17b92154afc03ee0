"""The spot dimension: the district and province of each spot listing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.keys import place_key
from footfall.operators.joins import join_lookup
from footfall.plans.staging import stage_districts, stage_provinces, stage_spots
from footfall.sources.inputs import read_tables


def spots_with_district(spots: DataFrame, districts: DataFrame) -> DataFrame:
    """Add district and province names to each listing. District codes missing from the lookup become null."""
    listings = stage_spots(spots).withColumnRenamed("district_code", "listed_code")
    join_condition = F.col("listed_code") == F.col("district_code")
    return join_lookup(
        listings, stage_districts(districts), join_condition, "left"
    ).drop("listed_code")


def with_province_code(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``province_code`` by looking up ``province_name``. Unmatched names get a null code."""
    return join_lookup(df, stage_provinces(provinces), "province_name", "left")


def build_spot_dimension(
    spots: DataFrame, districts: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Build one row per listing, including duplicates, with its district and province."""
    return with_province_code(spots_with_district(spots, districts), provinces).select(
        *schemas.SPOT_DIM.names
    )


def get_district_place_keys(districts: DataFrame) -> DataFrame:
    """Map each district code to its ``place_key``. A district's old and new codes share the same key."""
    return districts.select("district_code", place_key().alias("place_key"))


def with_short_place_names(districts: DataFrame) -> DataFrame:
    """Shorten the place keys by naming each district after its place's smallest code. The grouping is unchanged."""
    min_code = F.min("district_code").over(Window.partitionBy(place_key()))
    short_name = F.when(place_key().isNotNull(), min_code).alias("district_name")
    return districts.select(
        "district_code", F.lit("").alias("province_name"), short_name
    )


def get_spot_place_keys(spots: DataFrame, districts: DataFrame) -> DataFrame:
    """Return ``spot_name``, ``district_code`` and ``place_key`` for each named listing in a known district."""
    named_spots = spots.filter(F.col("spot_name").isNotNull()).select(
        "spot_name", "district_code"
    )
    return join_lookup(named_spots, get_district_place_keys(districts), "district_code")


def count_listings_per_place(spots: DataFrame, districts: DataFrame) -> DataFrame:
    """Count ``listings`` per ``spot_name`` and ``place_key``."""
    return (
        get_spot_place_keys(spots, districts)
        .groupBy("spot_name", "place_key")
        .agg(F.count("*").alias("listings"))
    )


def model_spot_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spot dimension from the tables in ``data_dir``."""
    return build_spot_dimension(
        *read_tables(spark, data_dir, "spots", "districts", "provinces")
    )
