"""Touring regions: connected components of districts, whose counts can therefore be mixed in the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.components import connected_components
from footfall.operators.joins import join_lookup
from footfall.operators.rows import union_by_name
from footfall.plans.dimension import get_district_place_keys
from footfall.sources.inputs import read_tables


def build_regions(spots: DataFrame, districts: DataFrame) -> DataFrame:
    """Return each district with its region, identified by the smallest district code, and the region's size.

    Districts are connected if they share a course, spot name or place key. Each member of such a group gets an
    edge to the group's smallest code, which yields the same components as all pairs with only one edge per member.
    """
    codes = districts.select("district_code")
    matched = join_lookup(spots, codes, "district_code", "left_semi")
    members = union_by_name(
        matched.selectExpr(
            "district_code",
            "stack(2, 'course', string(course_id), 'spot', spot_name) AS (kind, tie)",
        ),
        get_district_place_keys(districts).selectExpr(
            "district_code", "'place' AS kind", "place_key AS tie"
        ),
    ).dropna()
    min_codes = members.groupBy("kind", "tie").agg(
        F.min("district_code").alias("other")
    )
    edges = join_lookup(members, min_codes, ["kind", "tie"]).withColumnRenamed(
        "district_code", "node"
    )

    components = connected_components(edges).withColumnRenamed("node", "district_code")
    assignments = join_lookup(codes, components, "district_code", "left")
    assignments = assignments.select(
        "district_code", F.coalesce("root", "district_code").alias("region_code")
    )
    region_sizes = (
        join_lookup(
            union_by_name(codes, matched.select("district_code", "spot_name")),
            assignments,
            "district_code",
        )
        .groupBy("region_code")
        .agg(
            F.count_distinct("district_code").alias("district_count"),
            F.count_distinct("spot_name").alias("spot_count"),
        )
    )
    district_regions = join_lookup(assignments, region_sizes, "region_code")
    return district_regions.select(
        "district_code", "region_code", "district_count", "spot_count"
    )


def touring_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the touring regions from the tables in ``data_dir``."""
    return build_regions(*read_tables(spark, data_dir, "spots", "districts"))
