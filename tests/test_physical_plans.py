"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import fits_broadcast, join_large, join_lookup
from footfall.plans.fact import build_fact
from footfall.plans.marts import model_district_daily, model_district_total
from footfall.reports.dashboards import report_by_period
from footfall.reports.visitors import report_top_districts
from footfall.session import session_settings
from footfall.sources.forecast_feed import json_forecast_items, src_weather_api
from footfall.sources.inputs import Inputs, read_table
from tests.builders import june_date
from tests.compare import assert_same_table
from tests.settings import NO_BROADCAST

TINY_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "40",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_district_total_avoids_python_udfs_and_broadcasts_small_lookups(
    spark, small_data
):
    plan = get_executed_plan(model_district_total(spark, small_data))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert not re.search(r"SortMergeJoin \[(spot_name|district_code)", plan)


def test_lookups_above_threshold_are_not_broadcast_and_produce_same_mart(
    spark, odd_data
):
    expected = model_district_total(spark, odd_data).toArrow()
    with session_settings(spark, NO_BROADCAST):
        mart_df = model_district_total(spark, odd_data)
        assert_same_table(mart_df.toArrow(), expected)
        assert "Broadcast" not in get_executed_plan(mart_df)
        final_plan = get_executed_plan(mart_df).partition("== Initial Plan ==")[0]
        assert len(re.findall(r"FileScan parquet \[forecast_ts", final_plan)) == 1


def test_fits_broadcast_is_false_for_unknown_or_large_size(spark, medium_data):
    assert not fits_broadcast(spark.createDataFrame([(1,)], "key int"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert fits_broadcast(read_table(spark, medium_data, "districts"))
        assert not fits_broadcast(read_table(spark, medium_data, "spots"))


def test_skew_join_optimization_applies_with_aggregated_lookup(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(500).groupBy(F.col("id").alias("key")).count()
    with session_settings(spark, NO_BROADCAST | TINY_PARTITION_CONF):
        for join_fn in (join_lookup, join_large):
            joined_df = join_fn(skewed_df, lookup_df, ["key"])
            assert len(joined_df.collect()) == 20_333
            assert "skew=true" in get_executed_plan(joined_df)


def test_skew_join_optimization_applies_before_group_by_without_force_setting(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    no_force_skew_conf = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    with session_settings(
        spark, NO_BROADCAST | TINY_PARTITION_CONF | no_force_skew_conf
    ):
        grouped_df = (
            join_lookup(skewed_df, spark.range(500).toDF("key"), "key")
            .groupBy("key")
            .agg(F.max("payload"))
        )
        assert len(grouped_df.collect()) == 334
        assert "skew=true" in get_executed_plan(grouped_df)


def test_both_marts_and_district_daily_share_one_shuffle(spark, small_data, odd_data):
    for data_dir in (small_data, odd_data):
        plan_above_tallies = re.split(
            r"Union|Join \[key_hash",
            get_executed_plan(model_district_daily(spark, data_dir)),
        )[0]
        assert len(re.findall(r"\bExchange ", plan_above_tallies)) == 1


def test_report_prunes_unused_columns(spark, small_data):
    assert not re.search(
        "temperature|humidity|loaded_at|theme",
        get_executed_plan(report_by_period(spark, small_data)),
    )


def test_incremental_date_filters_are_pushed_down(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            build_fact(
                Inputs.read(spark, small_data).on_days([june_date(1), june_date(3)])
            )
        )
    assert (
        "GreaterThanOrEqual(visit_date,2024-06-01), LessThanOrEqual(visit_date,2024-06-03)"
        in plan
    )
    assert "In(visit_date, [2024-06-01,2024-06-03])" in plan
    assert (
        "GreaterThanOrEqual(forecast_ts,2024-06-01T00:00), LessThan(forecast_ts,2024-06-04T00:00)"
        in plan
    )


def test_response_body_is_parsed_once(spark, small_data):
    for query in (src_weather_api, json_forecast_items):
        assert get_executed_plan(query(spark, small_data)).count("from_json") == 1


def test_top_districts_limit_is_applied_before_shuffle(spark, small_data):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_executed_plan(report_top_districts(spark, small_data)),
    )


def test_report_period_filters_are_pushed_down_to_both_raw_tables(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(report_by_period(spark, small_data))
    assert "GreaterThanOrEqual(visit_date,2021-01-01)" in plan
    assert re.search(r"DataFilters: .*forecast_ts[^,]*>= 2021-01-01", plan)
