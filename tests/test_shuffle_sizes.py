"""Check that wide rows are rarely shuffled and that no task has to hold all rows of a hot key."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from footfall.audits.fact_rows import detect_fact_drift
from footfall.jobs.transform import recompute_days, transform
from footfall.operators.day_layout import (
    DAY_BATCH_CONF,
    SUBSET_KEY_JOIN_CONF,
    DayLayout,
    plan_day_layout,
    aggregate_in_day_batches,
    is_clustered_by_day,
)
from footfall.operators.joins import estimate_source_bytes, estimate_num_partitions
from footfall.operators.rows import collapse_adjacent_rows, expand_collapsed_rows
from footfall.operators.statistics import spearman
from footfall.plans.dimension import build_spot_dimension
from footfall.plans.fact import build_fact, get_fact_dates, with_compact_lookups
from footfall.plans.latest_forecast import visits_with_latest_forecast
from footfall.plans.marts import by_visitor_type, district_total
from footfall.reports.weather_effects import rain_effect_by_visitor_type
from footfall.session import session_settings
from footfall.sources.inputs import Inputs
from footfall.storage.partitions import PartitionedFolder
from footfall.storage.scratch import materialize
from tests.builders import (
    count_values,
    write_data_folder,
    make_district,
    make_forecast,
    make_inputs,
    june_date,
    make_spot,
    make_visit,
)
from tests.compare import assert_same_table
from tests.settings import NO_BROADCAST
from tests.test_physical_plans import get_executed_plan

WEATHER = [make_forecast(day=day) for day in (1, 2, 3)]
VISITS = [make_visit(day=day, visitors=count) for day in (1, 2, 3) for count in (1, 2)]


def get_shuffles(df: DataFrame) -> list[str]:
    """Return the shuffle Exchange lines of the executed plan, last shuffle first."""
    return [line for line in get_executed_plan(df).splitlines() if " Exchange " in line]


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the executed plan of the latest write to each table, keyed by table name."""
    original_create = PartitionedFolder.create
    plans = {}

    def record_plan_and_create(folder: PartitionedFolder, df: DataFrame) -> None:
        plans[folder.path.partition("/_staged/")[0].rpartition("/")[2]] = (
            get_executed_plan(df)
        )
        original_create(folder, df)

    monkeypatch.setattr(PartitionedFolder, "create", record_plan_and_create)
    return plans


def test_recomputed_days_are_written_without_extra_shuffle(
    spark, warehouse, monkeypatch
):
    original_create = PartitionedFolder.create
    shuffles = []

    def record_shuffles_and_create(folder: PartitionedFolder, df: DataFrame) -> None:
        shuffles.extend(get_shuffles(df))
        original_create(folder, df)

    monkeypatch.setattr(PartitionedFolder, "create", record_shuffles_and_create)
    recompute_days(
        warehouse, map(june_date, (1, 2, 3)), make_inputs(spark, WEATHER, VISITS)
    )
    assert shuffles and not [
        line for line in shuffles if "REBALANCE" in line or "key_hash" in line
    ]
    assert count_values(warehouse.district_total.read(), "total_visitors") == {1.5: 3}


def test_day_layout_splits_large_days_and_leaves_skewed_day_to_aqe(spark):
    assert plan_day_layout(
        spark.range(1000).selectExpr("id % 4 AS day"), "day", 100
    ) == DayLayout("day", 3, 10)
    assert (
        plan_day_layout(spark.range(1000).selectExpr("least(id, 3) AS day"), "day", 100)
        is None
    )


def test_splitting_days_does_not_change_restated_marts(spark, odd_data):
    inputs = Inputs.read(spark, odd_data)
    layout = DayLayout("visit_date", parts=3, tasks=4)
    dimension_df = build_spot_dimension(
        inputs.spots, inputs.districts, inputs.provinces
    )
    baseline_df = by_visitor_type(build_fact(inputs), dimension_df, True)
    repartitioned_df = by_visitor_type(
        build_fact(inputs, layout), dimension_df, True, layout
    )
    assert_same_table(
        district_total(repartitioned_df, layout).toArrow(),
        district_total(baseline_df).toArrow(),
    )


def test_compact_lookups_produce_same_fact(spark, odd_data):
    inputs = Inputs.read(spark, odd_data)
    assert count_values(
        build_fact(with_compact_lookups(inputs, materialize))
    ) == count_values(build_fact(inputs))


def test_fact_dates_plan_does_not_sort_by_spot_name(spark, small_data):
    with session_settings(spark, NO_BROADCAST):
        plan = get_executed_plan(get_fact_dates(Inputs.read(spark, small_data)))
    assert "ShuffledHashJoin [spot_name" in plan and "Sort [spot_name" not in plan


def test_latest_forecast_plan_does_not_sort_by_spot_name(spark, small_data):
    with session_settings(spark, NO_BROADCAST):
        assert "Sort [spot_name" not in get_executed_plan(
            visits_with_latest_forecast(spark, small_data)
        )


def test_drift_audit_shuffles_by_place_key_once(spark, warehouse, small_data):
    drift_df = detect_fact_drift(
        warehouse.visit_weather.read(), Inputs.read(spark, small_data)
    )
    assert (
        sum(
            "place_key" in line and "visit_date" in line
            for line in get_shuffles(drift_df)
        )
        == 1
    )


def test_aggregation_partition_count_scales_with_input_size(spark, small_data):
    weather_df = Inputs.read(spark, small_data).weather
    assert estimate_num_partitions(weather_df, 1) == estimate_source_bytes(weather_df)
    assert any(
        "REPARTITION_BY_NUM" in line
        for line in get_shuffles(rain_effect_by_visitor_type(spark, small_data))
    )


def test_time_ordered_raw_tables_are_imported_without_shuffle(
    spark, warehouse, written
):
    warehouse.import_inputs(
        make_inputs(spark, WEATHER, [*VISITS, make_visit(visit_date=None)])
    )
    assert "Exchange" not in written["weather"] + written["visits"]
    assert count_values(warehouse.visits.read(), "visit_date") == {
        june_date(1): 2,
        june_date(2): 2,
        june_date(3): 2,
        None: 1,
    }
    assert not is_clustered_by_day(
        spark.range(0, 80, 1, 8).selectExpr("id % 10 AS day"), "day"
    )


def test_initial_and_incremental_runs_aggregate_district_total_without_shuffle(
    spark, warehouse, written
):
    for visits in (VISITS[:2], VISITS):
        transform(warehouse, make_inputs(spark, WEATHER, visits))
        assert "Exchange" not in written["district_total"]
    assert count_values(warehouse.district_total.read(), "total_visitors") == {1.5: 3}


def test_day_batches_respect_size_limit_and_reject_oversized_days(spark):
    df = spark.range(1000).selectExpr("id % 10 AS day")
    with session_settings(spark, DAY_BATCH_CONF):
        counts_df = aggregate_in_day_batches(
            df, "day", lambda batch_df: batch_df.groupBy("day").count(), 250
        )
        assert count_values(
            counts_df.selectExpr("*", "spark_partition_id() AS task")
        ) == {(n, 100, n // 2): 1 for n in range(10)}
    assert aggregate_in_day_batches(df, "day", lambda batch_df: batch_df, 99) is None


def test_collapse_and_expand_adjacent_rows_round_trip(spark):
    values = "('a', 1, 'x'), ('a', NULL, NULL), ('a', 1, 'x'), (NULL, 2, 'y'), (NULL, 3, 'z'), ('a', 4, 'x')"
    df = spark.sql(f"FROM VALUES {values} AS rows(key, number, label)").coalesce(1)
    collapsed_df = collapse_adjacent_rows(df, ["number", "label"])
    assert [row.number_list for row in collapsed_df.collect()] == [
        [1, None, 1],
        [2, 3],
        [4],
    ]
    assert count_values(
        expand_collapsed_rows(collapsed_df, ["number", "label"])
    ) == count_values(df)


@pytest.mark.parametrize("district_count", [1, 6])
def test_fact_rows_are_collapsed_per_forecast_before_mart_shuffle(
    spark, district_count
):
    districts = [
        make_district(f"1{number}000", f"Bay {number}")
        for number in range(1, district_count + 1)
    ]
    spots = [
        make_spot("Ruin"),
        *(make_spot("Pier", row["district_code"]) for row in districts),
    ]
    weather = [
        *WEATHER,
        make_forecast("Ruin", temperature=-999.0),
        make_forecast("Ruin", humidity=None),
    ]
    inputs = make_inputs(
        spark,
        weather,
        [*VISITS, make_visit(visitors=None, visitor_type=None)],
        spots,
        districts,
    )
    fact_df = materialize(build_fact(inputs))
    dimension_df = build_spot_dimension(
        inputs.spots, inputs.districts, inputs.provinces
    )
    mart_df = by_visitor_type(
        fact_df, dimension_df, layout=DayLayout("visit_date", parts=3, tasks=4)
    )
    assert (
        "posexplode(visitor_type_list"
        in get_executed_plan(mart_df).partition("Exchange hashpartitioning(visit_date")[
            0
        ]
    )
    assert count_values(mart_df) == count_values(by_visitor_type(fact_df, dimension_df))


def test_readings_are_packed_for_shuffle_and_unpacked_losslessly(spark):
    doubles = [
        None,
        0.0,
        -0.0,
        -0.1,
        20.1,
        20.15,
        51.0,
        51.1,
        102.3,
        102.4,
        -102.3,
        -102.4,
        -999.0,
        float("nan"),
    ]
    integers = [None, -1, 0, 14, 15, 126, 127, 2**31 - 1, -(2**31)]
    weather = [
        *(
            make_forecast(hour=0, **{name: value})
            for name in ("temperature", "wind_speed")
            for value in doubles
        ),
        *(
            make_forecast(hour=23, **{name: value})
            for name in ("sky_code", "humidity", "precip_prob")
            for value in integers
        ),
    ]
    inputs = make_inputs(spark, weather, [make_visit()])
    repartitioned_df = build_fact(inputs, DayLayout("visit_date", parts=1, tasks=2))
    with session_settings(spark, SUBSET_KEY_JOIN_CONF):
        assert (
            "packed_readings"
            in get_executed_plan(repartitioned_df).partition(
                "Exchange hashpartitioning(visit_date"
            )[0]
        )
    assert Counter(map(repr, repartitioned_df.collect())) == Counter(
        map(repr, build_fact(inputs).collect())
    )


def test_visits_and_forecasts_are_repartitioned_before_selecting_latest(
    spark, tmp_path
):
    data_dir = write_data_folder(
        tmp_path,
        weather=WEATHER[:1],
        visits=VISITS,
        spots=[make_spot()],
        districts=[make_district()],
    )
    latest_df = visits_with_latest_forecast(spark, data_dir)
    assert sum("REPARTITION_BY_NUM" in line for line in get_shuffles(latest_df)) == 2
    assert not [line for line in get_shuffles(latest_df) if "visitor_type" in line]
    assert count_values(latest_df, "visitors", "forecast_date", "forecast_rows") == {
        (2, june_date(1), 1): 3
    }


def test_spearman_ranks_each_measure_over_pairwise_complete_rows(spark):
    values = [
        ("a", float(n % 7), float(n % 5) if n % 3 else None, float(-n // 2), 1.0)
        for n in range(30)
    ]
    values += [("a", None, 2.0, 2.0, 2.0), ("b", None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(
        values, "g string, x double, patchy double, falling double, flat double"
    )
    actual = spearman(
        df, ["g"], "x", "patchy", "falling", "flat", label="name"
    ).collect()
    expected = df.drop("g").toPandas().corr("spearman")["x"]
    assert {(row.g, row.name): (row.pairs, row.correlation) for row in actual} == {
        ("a", "patchy"): (20, pytest.approx(expected["patchy"])),
        ("a", "falling"): (30, pytest.approx(expected["falling"])),
        ("a", "flat"): (30, None),
        **{("b", name): (0, None) for name in ("patchy", "falling", "flat")},
    }
