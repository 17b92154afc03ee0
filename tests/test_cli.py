from collections import Counter

import pytest

from footfall.catalog import AUDITS, MODELS, REPORTS
from footfall.cli import main
from footfall.storage.warehouse import Warehouse, to_stored_visits
from tests.builders import (
    make_response,
    count_values,
    write_data_folder,
    make_district,
    make_envelope,
    make_forecast,
    make_forecast_item,
    june_date,
    make_visitor_record,
    make_spot,
    table,
    make_visit,
    make_complete_fetch,
)

ANALYSES = {"report": REPORTS, "audit": AUDITS, "learn": MODELS}


def run(warehouse: Warehouse, *args: str) -> None:
    assert main(["--warehouse", warehouse.root, *args]) == 0


@pytest.fixture
def one_day(warehouse, tmp_path) -> Warehouse:
    data_dir = write_data_folder(
        tmp_path,
        weather=[make_forecast()],
        visits=[make_visit()],
        spots=[make_spot()],
        districts=[make_district()],
    )
    run(warehouse, "import-tables", data_dir)
    return warehouse


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_data, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    run(warehouse, "import-tables", odd_data)
    run(warehouse, "transform")
    return warehouse


def test_builds_report_from_imported_tables(spark, one_day, tmp_path):
    run(one_day, "transform")
    run(one_day, "report", "season", "--output", str(tmp_path / "report"))
    assert count_values(
        spark.read.parquet(str(tmp_path / "report")), "season", "mean_visitors"
    ) == {("SUMMER", 100.0): 1}


def test_late_arriving_rows_are_queryable_after_catch_up(one_day, capsys):
    run(one_day, "transform")
    one_day.visits.append(
        to_stored_visits(
            table(
                one_day.spark, "visits", [make_visit(visitors=23, visitor_type="late")]
            )
        )
    )
    run(one_day, "compact", "--start", "2024-06-01")
    run(one_day, "catch-up", "--start", "2024-05-30", "--end", "2024-06-02")
    run(one_day, "sql", "SELECT district_name, total_visitors FROM district_total")
    assert "|Harbour      |123.0" in capsys.readouterr().out


def test_refetched_day_upserts_current_counts_and_overwrites_raw_visits(spark, one_day):
    one_day.visitor_pages.overwrite(
        table(spark, "visitor_pages", make_complete_fetch(1, make_visitor_record("7")))
    )
    run(one_day, "merge-counts", "--start", "2024-06-01")
    run(one_day, "replace-days", "--start", "2024-06-01")
    assert (
        count_values(one_day.current_counts.read(), "visitors")
        == count_values(one_day.visits.read(), "visitors")
        == {7: 1}
    )


@pytest.mark.parametrize(
    ("command", "name"),
    [(command, name) for command in ANALYSES for name in ANALYSES[command]],
)
def test_every_analysis_runs_on_warehouse_tables(odd_warehouse, capsys, command, name):
    run(odd_warehouse, command, name)
    assert capsys.readouterr().out.startswith("+-")


def test_numeric_and_date_analysis_parameters_are_cli_options(spark, one_day, tmp_path):
    output_path = str(tmp_path / "forecast")
    run(
        one_day,
        "learn",
        "forecast",
        "--first-day",
        "2024-06-05",
        "--days",
        "2",
        "--output",
        output_path,
    )
    assert count_values(spark.read.parquet(output_path), "visit_date") == Counter(
        [june_date(5), june_date(6)]
    )


def test_rejects_end_date_before_start_date(warehouse, capsys):
    with pytest.raises(SystemExit):
        run(warehouse, "backfill", "--start", "2024-06-02", "--end", "2024-06-01")
    assert "--end lies before --start" in capsys.readouterr().err


def test_loads_seeds_into_empty_warehouse(warehouse, tmp_path):
    seeds = {
        "provinces": "지역코드,지역이름\nP-1,Coast",
        "districts": "시군구코드,시도명,시군구명\n11000,Coast,Harbour",
        "spots": "테마분류,코스 아이디,관광지 아이디,시/군/구 코드,관광지명,경도(도),위도(도),코스순서,이동시간,실내구분,테마명\n"
        "K01,1,101,11000,Pier,127.5,36.5,1,0,실외,sea",
    }
    for name, text in seeds.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8-sig")
    assert main(["--warehouse", warehouse.root, "load-seeds", str(tmp_path)]) == 0
    assert count_values(warehouse.spots.read()) == {
        (101, 1, "K01", "11000", "Pier", 127.5, 36.5, 1, 0, "실외", "sea"): 1
    }
    assert count_values(warehouse.spot_dim.read()) == {
        ("Pier", "sea", "11000", "Coast", "Harbour", "P-1"): 1
    }


def test_day_without_data_returns_nonzero_exit_code(spark, warehouse):
    warehouse.forecast_responses.overwrite(
        table(
            spark,
            "forecast_responses",
            [make_response(1, make_envelope(make_forecast_item()), day=2)],
        )
    )
    assert (
        main(
            [
                "--warehouse",
                warehouse.root,
                "ingest-weather",
                "--start",
                "2024-06-02",
                "--end",
                "2024-06-03",
            ]
        )
        == 1
    )
    assert warehouse.weather.read().count() == 1
