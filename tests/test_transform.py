from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.audits.fact_rows import detect_fact_drift
from footfall.jobs.transform import (
    backfill,
    catch_up,
    validate_and_append_batch,
    rebuild,
    refresh_marts,
    transform,
    upsert_fact,
)
from footfall.plans.fact import build_fact
from footfall.storage import files
from footfall.storage.tables import SchemaMismatchError
from tests.builders import (
    count_values,
    make_district,
    make_forecast,
    make_inputs,
    june_date,
    make_spot,
    make_visit,
)
from tests.failures import expect_failure_at_commit

WEATHER = [make_forecast(day=day) for day in (1, 2, 3)]


def get_daily_totals(warehouse) -> dict[int, float]:
    row_counts = count_values(
        warehouse.district_total.read(), "visit_date", "total_visitors"
    )
    assert set(row_counts.values()) <= {1}
    return {day.day: total for day, total in row_counts}


def list_data_files(warehouse, pattern: str) -> set[Path]:
    return set(Path(warehouse.root).glob(f"{pattern}/*.parquet"))


def test_transform_skips_loaded_days_and_loads_earlier_missing_days(spark, warehouse):
    transform(warehouse, make_inputs(spark, WEATHER, [make_visit(day=2)]))
    loaded_files = list_data_files(warehouse, "*/visit_date=2024-06-02")
    updated_inputs = make_inputs(
        spark,
        WEATHER,
        [
            make_visit(day=1, visitors=5),
            make_visit(day=2),
            make_visit(day=2, visitor_type="late"),
        ],
    )

    assert transform(warehouse, updated_inputs) == {june_date(1)}
    assert transform(warehouse, updated_inputs) == set()
    assert get_daily_totals(warehouse) == {1: 5, 2: 100}
    assert (
        len(loaded_files) == 3
        and list_data_files(warehouse, "*/visit_date=2024-06-02") == loaded_files
    )


def test_backfill_recomputes_and_clears_only_days_in_range(spark, warehouse):
    transform(
        warehouse,
        make_inputs(spark, WEATHER, [make_visit(day=day) for day in (1, 2, 3)]),
    )
    updated_inputs = make_inputs(
        spark, WEATHER, [make_visit(day=1, visitors=7), make_visit(day=3, visitors=7)]
    )
    with expect_failure_at_commit("district_total"):
        backfill(warehouse, june_date(1), june_date(2), updated_inputs)
    backfill(warehouse, june_date(1), june_date(2), updated_inputs)
    assert get_daily_totals(warehouse) == {1: 7, 3: 100}
    assert (
        warehouse.by_visitor_type.days()
        == warehouse.visit_weather.days()
        == {june_date(1), june_date(3)}
    )


def test_backfill_writes_visitor_counts_without_dictionary_encoding(spark, warehouse):
    weather = [make_forecast(hour=hour) for hour in range(24)]
    backfill(
        warehouse,
        june_date(1),
        june_date(1),
        make_inputs(
            spark,
            weather,
            [make_visit(visitor_type=visitor_type) for visitor_type in "abc"],
        ),
    )
    row_groups = [
        pq.read_metadata(file).row_group(0).to_dict()
        for file in list_data_files(warehouse, "*/visit_date=*")
    ]
    count_columns = "visitors", "total_visitors"
    column_chunks = [
        chunk
        for row_group in row_groups
        for chunk in row_group["columns"]
        if chunk["path_in_schema"] in count_columns
    ]
    assert [chunk["has_dictionary_page"] for chunk in column_chunks] == [False] * 3


def test_catch_up_recomputes_only_days_with_late_rows(spark, warehouse):
    transform(
        warehouse,
        make_inputs(spark, WEATHER, [make_visit(day=day) for day in (1, 2, 3)]),
    )
    unaffected_files = list_data_files(warehouse, "*/visit_date=2024-06-0[13]")
    late_visit = make_visit(day=2, visitors=5, visitor_type="late")
    updated_inputs = make_inputs(
        spark,
        [*WEATHER, make_forecast(day=4)],
        [make_visit(day=1), make_visit(day=2), late_visit, make_visit(day=4)],
    )
    assert sorted(
        count_values(detect_fact_drift(warehouse.visit_weather.read(), updated_inputs))
    ) == [
        (june_date(1), 1, 1, "current"),
        (june_date(2), 1, 2, "behind"),
        (june_date(3), 1, 0, "ahead"),
        (june_date(4), 0, 1, "absent"),
    ]
    assert catch_up(warehouse, map(june_date, (1, 2, 3, 4)), updated_inputs) == {
        june_date(2)
    }
    assert get_daily_totals(warehouse) == {1: 100, 2: 105, 3: 100}
    assert (
        len(unaffected_files) == 6
        and list_data_files(warehouse, "*/visit_date=2024-06-0[13]") == unaffected_files
    )


def test_catch_up_detects_changed_values_when_row_counts_match(spark, warehouse):
    transform(
        warehouse,
        make_inputs(spark, WEATHER, [make_visit(day=day) for day in (1, 2, 3)]),
    )
    weather = [*WEATHER[:2], make_forecast(day=3, humidity=None)]
    updated_inputs = make_inputs(
        spark,
        weather,
        [make_visit(day=1, visitors=999), make_visit(day=2), make_visit(day=3)],
    )
    assert catch_up(warehouse, map(june_date, (1, 2, 3)), updated_inputs) == {
        june_date(1),
        june_date(3),
    }
    assert get_daily_totals(warehouse) == {1: 999, 2: 100, 3: 100}
    assert count_values(
        detect_fact_drift(warehouse.visit_weather.read(), updated_inputs), "status"
    ) == {"current": 3}


def test_lookup_change_rewrites_only_days_of_affected_spots(spark, warehouse):
    def transform_and_list_mart_files(*spots: dict) -> set[Path]:
        raw_tables = [make_forecast("Pier", day=1), make_forecast("Ruin", day=2)], [
            make_visit(day=1),
            make_visit(day=2),
        ]
        transform(
            warehouse,
            make_inputs(
                spark,
                *raw_tables,
                spots,
                [make_district(), make_district("22000", "Summit")],
            ),
        )
        return list_data_files(warehouse, "by_visitor_type/*") | list_data_files(
            warehouse, "district_total/*"
        )

    files_before = transform_and_list_mart_files(make_spot("Pier"), make_spot("Ruin"))
    assert (
        transform_and_list_mart_files(
            make_spot("Pier", theme="new"),
            make_spot("Ruin"),
            make_spot("Never forecast"),
        )
        == files_before
    )
    files_after = transform_and_list_mart_files(
        make_spot("Pier"), make_spot("Ruin", "22000")
    )
    assert {file.parent.name for file in files_after ^ files_before} == {
        "visit_date=2024-06-02"
    }
    assert count_values(warehouse.district_total.read(), "district_code") == Counter(
        ["11000", "22000"]
    )


def test_integer_means_setting_restates_all_days_and_persists(spark, warehouse):
    def make_inputs_for_days(*days: int):
        return make_inputs(
            spark,
            WEATHER,
            [make_visit(day=day, visitors=count) for day in days for count in (1, 2)],
        )

    transform(warehouse, make_inputs_for_days(1))
    with expect_failure_at_commit("district_total"):
        transform(warehouse, make_inputs_for_days(1), integer_means=True)
    transform(warehouse, make_inputs_for_days(1, 2))
    assert get_daily_totals(warehouse) == {1: 1, 2: 1}
    transform(warehouse, make_inputs_for_days(1, 2), integer_means=False)
    assert get_daily_totals(warehouse) == {1: 1.5, 2: 1.5}


def test_restatement_does_not_read_fact_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    weather = [
        make_forecast(humidity=1, sky_code=-1, precip_prob=None),
        make_forecast(humidity=2, sky_code=0, precip_prob=None),
    ]
    inputs = make_inputs(
        spark, weather, [make_visit(visitors=1), make_visit(visitors=2)]
    )
    measure_columns = "visitors", "humidity", "sky_code", "precip_prob"
    transform(warehouse, inputs)
    monkeypatch.setattr(
        warehouse.visit_weather,
        "read",
        lambda days=None: pytest.fail("the fact was read"),
    )
    with expect_failure_at_commit("by_visitor_type", written=True):
        transform(warehouse, inputs, integer_means=True)
    transform(warehouse, inputs)
    assert count_values(warehouse.by_visitor_type.read(), *measure_columns) == {
        (1, 1, 0, None): 1
    }
    transform(warehouse, inputs, integer_means=False)
    assert count_values(warehouse.by_visitor_type.read(), *measure_columns) == {
        (1.5, 2, -1, None): 1
    }


def test_mart_without_exact_means_is_restated_from_fact(spark, warehouse):
    inputs = make_inputs(
        spark, [make_forecast(humidity=1), make_forecast(humidity=2)], [make_visit()]
    )
    transform(warehouse, inputs)
    warehouse.by_visitor_type.overwrite(warehouse.by_visitor_type.read())
    files.write_note(spark, f"{warehouse.root}/_marts.json", {"owes_all_days": False})
    transform(warehouse, inputs, integer_means=True)
    assert count_values(warehouse.by_visitor_type.read(), "humidity") == {1: 1}


def test_batch_propagates_to_marts_only_when_schema_matches(spark, warehouse):
    transform(warehouse, make_inputs(spark, WEATHER, [make_visit(day=1)]))
    batch_df = build_fact(make_inputs(spark, WEATHER, [make_visit(day=2, visitors=5)]))
    rejected_result = validate_and_append_batch(warehouse, batch_df.drop("visit_date"))
    accepted_result = validate_and_append_batch(warehouse, batch_df)
    assert count_values(rejected_result) == {(False, "visit_date", 1, 100): 1}
    assert count_values(accepted_result) == {(True, "", 2, 105): 1}
    refresh_marts(warehouse)
    assert get_daily_totals(warehouse) == {1: 100, 2: 5}


@pytest.mark.parametrize(
    "table", ["visit_weather", "by_visitor_type", "district_total"]
)
def test_restart_completes_interrupted_run(spark, warehouse, table):
    transform(warehouse, make_inputs(spark, WEATHER, [make_visit(day=1)]))
    updated_inputs = make_inputs(
        spark, WEATHER, [make_visit(day=1), make_visit(day=2, visitors=5)]
    )
    with expect_failure_at_commit(table):
        transform(warehouse, updated_inputs)
    transform(warehouse, updated_inputs)
    assert get_daily_totals(warehouse) == {1: 100, 2: 5}
    assert warehouse.visit_weather.read().count() == 2


def test_lookup_change_updates_marts_but_not_fact(spark, warehouse):
    districts = [make_district(), make_district("22000", "Summit")]
    weather = [make_forecast("Pier"), make_forecast("Ruin")]
    transform(
        warehouse,
        make_inputs(
            spark,
            weather,
            [make_visit()],
            [make_spot("Pier"), make_spot("Ruin")],
            districts,
        ),
    )
    fact_files = list_data_files(warehouse, "visit_weather/*")
    transform(
        warehouse,
        make_inputs(
            spark, weather, [make_visit()], [make_spot("Pier", "22000")], districts
        ),
    )
    assert count_values(warehouse.district_total.read(), "district_code") == Counter(
        ["22000", None]
    )
    assert list_data_files(warehouse, "visit_weather/*") == fact_files


def test_fact_schema_change_fails_before_writing_and_requires_rebuild(spark, warehouse):
    inputs = make_inputs(spark, WEATHER, [make_visit(day=1), make_visit(day=2)])
    old_schema_df = (
        build_fact(inputs).filter(F.col("visit_date") == june_date(1)).drop("humidity")
    )
    old_schema_df.write.partitionBy("visit_date").parquet(warehouse.visit_weather.path)
    paths_before = set(Path(warehouse.root).rglob("*"))
    with pytest.raises(SchemaMismatchError, match="humidity"):
        transform(warehouse, inputs)
    assert set(Path(warehouse.root).rglob("*")) == paths_before
    rebuild(warehouse, inputs)
    assert get_daily_totals(warehouse) == {1: 100, 2: 100}


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(spark, warehouse):
    spots = [make_spot("X"), make_spot("2X"), make_spot("Y")]
    weather = [
        make_forecast("2X", hour=1),
        make_forecast("X", hour=15),
        make_forecast("Y", hour=12),
    ]
    transform(
        warehouse,
        make_inputs(
            spark,
            weather,
            [make_visit(visitor_type=visitor_type) for visitor_type in "abc"],
            spots,
        ),
    )
    batch_df = build_fact(
        make_inputs(
            spark, [make_forecast("X", hour=12)] * 2, [make_visit(visitors=7)], spots
        )
    )
    with expect_failure_at_commit("visit_weather"):
        upsert_fact(warehouse, batch_df)
    upsert_fact(warehouse, batch_df)
    upsert_fact(warehouse, batch_df.limit(0))
    assert count_values(warehouse.visit_weather.read(), "spot_name", "visitors") == {
        ("X", 7): 2,
        ("X", 100): 3,
        ("Y", 100): 3,
    }
    refresh_marts(warehouse)
    assert count_values(
        warehouse.district_total.read(), "forecast_hour", "total_visitors"
    ) == {(12, 307): 1, (15, 300): 1}
