"""Check that each stream matches its equivalent SQL on batched edge-case data, even after a failure and restart."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from footfall.plans.equivalent_sql import DISTRICT_TOTAL
from footfall.session import session_settings
from footfall.sources.equivalent_sql import (
    FETCHED_VISITS,
    CLASSIFIED_RESPONSES,
    LATEST_RESPONSES,
)
from footfall.sources.inputs import TABLES, Inputs
from footfall.storage.warehouse import Warehouse
from footfall.streaming import equivalent_sql as sql
from footfall.streaming import ingest, summaries
from footfall.streaming.landing import LandingZone, checkpoint_folder
from footfall.streaming.live_fact import read_live_fact, start_live_fact
from footfall.streaming.refresh import start_refresh
from tests.builders import (
    END_OF_DATA_BODY,
    make_arrow_table,
    june_datetime,
    count_values,
    make_district,
    make_envelope,
    make_forecast,
    make_inputs,
    make_page,
    make_visitor_record,
    make_spot,
    make_visit,
    make_complete_fetch,
)
from tests.compare import assert_matches_sql
from tests.failures import expect_failure_at_commit
from tests.settings import NO_BROADCAST


@pytest.fixture
def land(tmp_path):
    def write_landing_file(name: str, rows: list[dict]) -> LandingZone:
        landing_dir = tmp_path / f"landing-{name}"
        landing_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(TABLES[name], rows), landing_dir / f"{uuid4().hex}.parquet"
        )
        return LandingZone(str(landing_dir))

    return write_landing_file


@pytest.fixture
def seeded(spark, tmp_path, odd_data) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path / "seeded"))
    warehouse.import_lookups(Inputs.read(spark, odd_data))
    return warehouse


@pytest.fixture
def feed(seeded, odd_data, land):
    def run_two_batches_with_restart(
        start_stream, *table_names: str, fail_after: str
    ) -> None:
        tables = {
            name: pq.read_table(f"{odd_data}/{name}.parquet").to_pylist()
            for name in table_names
        }
        for rows in tables.values():
            random.Random(8).shuffle(rows)
        start_stream(
            seeded, *(land(name, rows[::2]) for name, rows in tables.items())
        ).awaitTermination()
        landing_zones = [land(name, rows[1::2]) for name, rows in tables.items()]
        with expect_failure_at_commit(fail_after, written=True):
            start_stream(seeded, *landing_zones).awaitTermination()
        start_stream(seeded, *landing_zones).awaitTermination()

    return run_two_batches_with_restart


def test_refresh_matches_sql(seeded, feed, odd_data):
    feed(start_refresh, "weather", "visits", fail_after="visit_weather")
    assert_matches_sql(seeded.district_total.read(), DISTRICT_TOTAL, odd_data)


def test_forecast_ingest_matches_sql(seeded, feed, odd_data):
    feed(
        ingest.start_forecast_ingest,
        "forecast_responses",
        fail_after="course_forecasts",
    )
    assert_matches_sql(
        ingest.course_forecasts(seeded).read(), LATEST_RESPONSES, odd_data
    )
    rejected_sql = f"SELECT * EXCLUDE (items, records) FROM ({CLASSIFIED_RESPONSES}) WHERE outcome <> 'usable'"
    assert_matches_sql(seeded.rejected_answers.read(), rejected_sql, odd_data)


def test_visitor_ingest_matches_sql(seeded, feed, odd_data):
    feed(ingest.start_visitor_ingest, "visitor_pages", fail_after="published_fetches")
    assert_matches_sql(
        ingest.published_fetches(seeded).read().drop("request_date"),
        FETCHED_VISITS,
        odd_data,
    )


def test_visit_dedup_matches_sql(seeded, feed, odd_data):
    feed(ingest.start_visit_dedup, "visits", fail_after="distinct_visits")
    assert_matches_sql(
        ingest.distinct_visits(seeded).read(), sql.DISTINCT_VISITS, odd_data
    )


def test_latest_forecasts_match_sql(seeded, feed, odd_data):
    feed(summaries.start_latest_forecasts, "weather", fail_after="forecast_board")
    assert_matches_sql(
        summaries.forecast_board(seeded).read(), sql.LATEST_FORECASTS, odd_data
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_weekly_weather_matches_sql(spark, seeded, feed, odd_data, settings):
    with session_settings(spark, settings):
        feed(summaries.start_weekly_weather, "weather", fail_after="weekly_weather")
    assert_matches_sql(
        summaries.weekly_weather(seeded).read().drop("temperature_rows"),
        sql.WEEKLY_WEATHER,
        odd_data,
    )


def test_rain_spells_match_sql(seeded, feed, odd_data):
    feed(summaries.start_rain_spells, "weather", fail_after="rain_spells")
    assert_matches_sql(
        summaries.rain_spells(seeded).read().drop("end_date"), sql.RAIN_SPELLS, odd_data
    )


def test_live_fact_joins_within_time_bound_and_evicts_expired_state(
    seeded, land, odd_data
):
    tables = {
        name: pq.read_table(f"{odd_data}/{name}.parquet").to_pylist()
        for name in ("weather", "visits")
    }
    events = sorted(
        ((name, row) for name, rows in tables.items() for row in rows),
        key=lambda event: event[1]["loaded_at"],
    )
    batch_size = len(events) // 4 + 1
    for offset in range(0, len(events), batch_size):
        batch = events[offset : offset + batch_size]
        query = start_live_fact(
            seeded,
            *(
                land(name, [row for source, row in batch if source == name])
                for name in tables
            ),
        )
        query.awaitTermination()
    assert_matches_sql(read_live_fact(seeded), sql.LIVE_FACT, odd_data)
    assert query.lastProgress.stateOperators[0].numRowsTotal < len(events) / 5


def test_only_backlog_boundary_rows_enter_state_and_restart_adds_no_duplicates(
    spark, warehouse, land
):
    warehouse.import_lookups(make_inputs(spark, [], []))
    load_times = [june_datetime(1) + timedelta(days=day) for day in range(300)]

    def land_days(days: range) -> tuple[LandingZone, LandingZone]:
        weather_zone = land(
            "weather",
            [make_forecast(humidity=day, loaded_at=load_times[day]) for day in days],
        )
        return weather_zone, land(
            "visits",
            [make_visit(visitors=day, loaded_at=load_times[day]) for day in days],
        )

    start_live_fact(warehouse, *land_days(range(150))).awaitTermination()
    landing_zones = land_days(range(150, 300))
    with expect_failure_at_commit("live_fact_backlog", written=True):
        start_live_fact(warehouse, *landing_zones).awaitTermination()
    query = start_live_fact(warehouse, *landing_zones)
    query.awaitTermination()
    expected = Counter(
        (a, b, load_times[max(a, b)])
        for a in range(300)
        for b in range(300)
        if abs(a - b) <= 7
    )
    assert (
        count_values(read_live_fact(warehouse), "humidity", "visitors", "matched_at")
        == expected
    )
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        < 150
    )


def test_live_fact_handles_hot_keys_on_both_sides_without_broadcast(
    spark, warehouse, land
):
    districts = [make_district(), make_district("22000", "Summit")]
    warehouse.import_lookups(
        make_inputs(
            spark,
            [],
            [],
            [make_spot(), make_spot(), make_spot("Peak", "22000")],
            districts,
        )
    )
    weather_zone = land("weather", [make_forecast()] * 99 + [make_forecast("Peak")])
    visits_zone = land("visits", [make_visit()] + [make_visit("22000")] * 99)
    with session_settings(spark, NO_BROADCAST):
        start_live_fact(warehouse, weather_zone, visits_zone).awaitTermination()
    assert count_values(read_live_fact(warehouse), "spot_name") == {
        "Pier": 198,
        "Peak": 99,
    }


def test_hot_key_appearing_after_first_run_is_spread_across_state_partitions(
    spark, warehouse, land
):
    warehouse.import_lookups(make_inputs(spark, [], []))
    start_live_fact(
        warehouse, land("weather", []), land("visits", [])
    ).awaitTermination()
    start_live_fact(
        warehouse,
        land("weather", [make_forecast()] * 200),
        land("visits", [make_visit()]),
    ).awaitTermination()
    state_df = spark.read.load(
        checkpoint_folder(warehouse, "live_fact"), "statestore", joinSide="left"
    )
    partition_sizes = count_values(state_df, "partition_id")
    assert (
        len(partition_sizes) > 2
        and max(partition_sizes.values()) < 0.6 * partition_sizes.total()
    )
    assert read_live_fact(warehouse).count() == 200


def test_visitor_ingest_reads_only_buffered_pages_of_fetches_in_batch(warehouse, land):
    ingest.start_visitor_ingest(
        warehouse,
        land("visitor_pages", make_complete_fetch(1, make_visitor_record("1"))),
    ).awaitTermination()
    for file in Path(warehouse.root).glob("held_pages/*/*.parquet"):
        file.write_text("damaged on purpose")
    ingest.start_visitor_ingest(
        warehouse,
        land("visitor_pages", make_complete_fetch(900, make_visitor_record("2"))),
    ).awaitTermination()
    assert count_values(
        ingest.published_fetches(warehouse).read(), "visitors"
    ) == Counter([1, 2])


def test_late_rainy_forecast_rewrites_only_its_spell_end_date_partition(
    warehouse, land
):
    def ingest_and_list_files(*rows: dict) -> set[Path]:
        rainy_rows = [{**row, "precip_prob": 80} for row in rows]
        summaries.start_rain_spells(
            warehouse, land("weather", rainy_rows)
        ).awaitTermination()
        return set(Path(warehouse.root).glob("rain_spells/*/*.parquet"))

    long_spell_rows = [make_forecast("Fog", day) for day in range(2, 21)]
    files_before = ingest_and_list_files(
        *(make_forecast(day=day) for day in range(1, 29, 3)), *long_spell_rows
    )
    files_after = ingest_and_list_files(
        make_forecast("New", day=2), make_forecast("Fog", day=3)
    )
    assert {file.parent.name for file in files_before ^ files_after} == {
        "end_date=2024-06-02",
        "end_date=2024-06-20",
    }
    assert count_values(summaries.rain_spells(warehouse).read(), "forecast_rows") == {
        1: 11,
        20: 1,
    }


def test_fetch_is_buffered_then_published_then_retracted(warehouse, land):
    steps = [
        (make_page(1, 2, END_OF_DATA_BODY), []),
        (
            make_page(
                1, 1, make_envelope(make_visitor_record("5"), make_visitor_record("5"))
            ),
            [5, 5],
        ),
        (make_page(1, 2, None, fetched_at=june_datetime(2)), []),
    ]
    for page, expected_visitors in steps:
        ingest.start_visitor_ingest(
            warehouse, land("visitor_pages", [page])
        ).awaitTermination()
        assert count_values(
            ingest.published_fetches(warehouse).read(), "visitors"
        ) == Counter(expected_visitors)


def test_late_forecast_merges_two_spells_at_exact_gap_threshold(warehouse, land):
    for rainy_times in ([(1, 12), (4, 12), (6, 1)], [(3, 0)]):
        landing_zone = land(
            "weather",
            [
                make_forecast(day=day, hour=hour, precip_prob=60 + day)
                for day, hour in rainy_times
            ],
        )
        summaries.start_rain_spells(warehouse, landing_zone).awaitTermination()
    spells_df = summaries.rain_spells(warehouse).read().drop("spot_name", "end_date")
    assert count_values(spells_df) == Counter(
        [
            (june_datetime(1), june_datetime(4), 3, 64),
            (june_datetime(6, 1), june_datetime(6, 1), 1, 66),
        ]
    )


def test_refresh_rewrites_only_days_with_new_rows(spark, warehouse, land):
    warehouse.import_lookups(make_inputs(spark, [], []))
    weather_zone = land("weather", [make_forecast(day=1), make_forecast(day=2)])
    start_refresh(
        warehouse, weather_zone, land("visits", [make_visit(day=1)])
    ).awaitTermination()
    first_day_files = set(Path(warehouse.root).glob("*/*=2024-06-01/*.parquet"))
    start_refresh(
        warehouse, weather_zone, land("visits", [make_visit(day=2, visitors=5)])
    ).awaitTermination()
    assert count_values(warehouse.district_total.read(), "total_visitors") == Counter(
        [100, 5]
    )
    assert (
        len(first_day_files) == 5
        and set(Path(warehouse.root).glob("*/*=2024-06-01/*.parquet"))
        == first_day_files
    )
