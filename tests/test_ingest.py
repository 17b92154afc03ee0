from collections import Counter
from pathlib import Path

import pytest

from footfall.jobs.daily import daily_refresh, recover_failed_load
from footfall.jobs.visits import (
    MalformedHistoryError,
    export_visits,
    ingest_visits,
    merge_refetched,
    reload_visits,
    replace_visit_days,
    save_fetches,
    store_current_counts,
)
from footfall.jobs.weather import ingest_weather
from footfall.sources.history import History, MissingHistoryError
from footfall.sources.history_store import publish_history
from footfall.storage import files
from footfall.storage.warehouse import to_stored_visits, to_stored_weather
from tests.builders import (
    END_OF_DATA_BODY,
    HISTORY_HEADER,
    make_response,
    count_values,
    make_envelope,
    make_forecast,
    make_inputs,
    make_forecast_item,
    june_date,
    make_page,
    make_visitor_record,
    table,
    make_visit,
    make_complete_fetch,
)
from tests.failures import expect_failure_at_commit

# The last line is intentionally malformed.
OLD_HISTORY_CSV = f"{HISTORY_HEADER}\n1100000000,Harbour,any day,local(a),26.46,20240601\nx,x,x,x,many,20240601\n"


@pytest.fixture
def history(tmp_path):
    history_dir = tmp_path / "history"
    history_dir.mkdir()
    (history_dir / "old.csv").write_text(OLD_HISTORY_CSV)
    return history_dir


def test_ingest_visits_preserves_existing_history_and_reports_failures(
    spark, warehouse, history
):
    pages = [
        *make_complete_fetch(
            1, make_visitor_record("1", day=2, signguNm='a,\n"b" '), day=2
        ),
        make_page(2, 1, make_envelope(make_visitor_record("2")), day=2),
        make_page(3, 1, END_OF_DATA_BODY, day=3),
        *make_complete_fetch(4, make_visitor_record("4"), day=9),
    ]
    failed_days = ingest_visits(
        warehouse,
        table(spark, "visitor_pages", pages),
        str(history),
        june_date(2),
        june_date(4),
    )
    assert failed_days == [june_date(3), june_date(4)]
    assert count_values(
        warehouse.visits.read(), "district_name", "visitors"
    ) == Counter([("Harbour", 26), ('a,\n"b" ', 1)])
    assert count_values(warehouse.failed_fetches.read(), "outcome") == Counter(
        ["missing_page", "empty_day"]
    )
    assert count_values(warehouse.rejected_lines.read(), "line_no", "problem") == {
        (3, "bad_count"): 1
    }
    assert (history / "old.csv").read_text() == OLD_HISTORY_CSV


@pytest.mark.parametrize(
    ("folder", "written"), [("history", False), ("history", True), ("visits", True)]
)
def test_ingest_visits_loads_each_fetch_once_after_restart(
    spark, warehouse, tmp_path, folder, written
):
    history_dir = str(tmp_path / "history")
    first_fetch = make_complete_fetch(
        1, make_visitor_record("1"), make_visitor_record("1")
    )
    ingest_visits(warehouse, table(spark, "visitor_pages", first_fetch), history_dir)
    all_pages_df = table(
        spark,
        "visitor_pages",
        first_fetch + make_complete_fetch(2, make_visitor_record("2")),
    )
    with expect_failure_at_commit(folder, written):
        ingest_visits(warehouse, all_pages_df, history_dir)
    ingest_visits(warehouse, all_pages_df, history_dir)
    assert count_values(warehouse.visits.read(), "visitors") == {1: 2, 2: 1}


def test_incremental_ingest_appends_once_and_reloads_after_history_edit(
    spark, warehouse, history
):
    def ingest(num_fetches: int) -> Counter:
        pages = [
            row
            for fetch_id in range(1, num_fetches + 1)
            for row in make_complete_fetch(fetch_id, make_visitor_record(fetch_id))
        ]
        ingest_visits(
            warehouse,
            table(spark, "visitor_pages", pages),
            str(history),
            incremental=True,
        )
        return count_values(warehouse.visits.read(), "visitors")

    assert ingest(1) == Counter([26, 1])
    initial_files = set(Path(warehouse.visits.path).glob("*/*.parquet"))
    with expect_failure_at_commit("visits", written=True):
        ingest(2)
    assert ingest(2) == Counter([26, 1, 2])
    assert initial_files < set(Path(warehouse.visits.path).glob("*/*.parquet"))
    (history / "more.csv").write_text(OLD_HISTORY_CSV)
    assert ingest(2) == Counter([26, 26, 1, 2])
    assert initial_files < set(Path(warehouse.visits.path).glob("*/*.parquet"))
    assert warehouse.rejected_lines.read().count() == 2
    (history / "old.csv").write_text(OLD_HISTORY_CSV.replace("26.46", "3"))
    assert ingest(2) == Counter([3, 26, 1, 2])


def test_fractional_counts_are_truncated_only_on_load(spark, warehouse, history):
    (history / "old.csv").write_text(
        OLD_HISTORY_CSV.replace("many", "999999999999999.99")
    )
    assert count_values(History(spark, str(history)).read(), "visitors") == Counter(
        [26.46, 1e15]
    )
    reload_visits(warehouse, str(history))
    assert count_values(warehouse.visits.read(), "visitors") == Counter(
        [26, 999_999_999_999_999]
    )


def test_missing_history_path_raises_and_leaves_table_unchanged(
    spark, warehouse, history, tmp_path
):
    reload_visits(warehouse, str(history))
    mistyped_path = str(tmp_path / "histroy")
    empty_pages_df = table(spark, "visitor_pages", [make_page(1, 1, END_OF_DATA_BODY)])
    for job in (
        reload_visits,
        recover_failed_load,
        lambda *args: ingest_visits(args[0], empty_pages_df, args[1]),
    ):
        with pytest.raises(MissingHistoryError):
            job(warehouse, mistyped_path)
    assert count_values(warehouse.visits.read(), "visitors") == {26: 1}


def test_export_to_history_does_not_duplicate_or_drop_rows(
    spark, warehouse, history, tmp_path
):
    history_dir = str(tmp_path / "own")
    first_fetch = make_complete_fetch(
        1, make_visitor_record("1"), make_visitor_record("1")
    )
    all_pages_df = table(
        spark,
        "visitor_pages",
        first_fetch + make_complete_fetch(2, make_visitor_record("2")),
    )
    ingest_visits(warehouse, table(spark, "visitor_pages", first_fetch), history_dir)
    save_fetches(warehouse, all_pages_df, history_dir)
    for _ in range(2):
        export_visits(warehouse, history_dir)
        ingest_visits(warehouse, all_pages_df, history_dir)
        assert count_values(warehouse.visits.read(), "visitors") == {1: 2, 2: 1}
    assert len(History(spark, history_dir).loads()) == 1
    with pytest.raises(FileExistsError):
        export_visits(warehouse, str(history))


def test_interrupted_publish_keeps_previous_history_until_retried(
    spark, warehouse, history, monkeypatch
):
    source = History(spark, str(history))
    store_dir = history.parent / "store"

    def load_published_counts() -> Counter:
        reload_visits(warehouse, str(store_dir))
        return count_values(warehouse.visits.read(), "visitors")

    def raise_interrupted(*args):
        raise InterruptedError

    publish_history(source, str(store_dir))
    (history / "more.csv").write_text(OLD_HISTORY_CSV)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", raise_interrupted)
        publish_history(source, str(store_dir))
    assert load_published_counts() == {26: 1}
    publish_history(source, str(store_dir))
    published_paths = set(store_dir.rglob("*"))
    publish_history(source, str(store_dir))
    assert (
        load_published_counts() == {26: 2}
        and set(store_dir.rglob("*")) == published_paths
    )


def test_strict_reload_of_malformed_history_leaves_table_unchanged(
    spark, warehouse, history
):
    warehouse.visits.overwrite(
        to_stored_visits(table(spark, "visits", [make_visit(day=9)]))
    )
    with pytest.raises(MalformedHistoryError):
        reload_visits(warehouse, str(history), strict=True)
    assert count_values(warehouse.visits.read(), "visitors") == {100: 1}
    reload_visits(warehouse, str(history))
    assert count_values(warehouse.visits.read(), "visitors") == {26: 1}


def test_ingest_weather_appends_each_course_once_and_loads_retried_responses(
    spark, warehouse
):
    warehouse.weather.overwrite(
        to_stored_weather(
            table(spark, "weather", [make_forecast("old", run_date=june_date(2))])
        )
    )
    shared_body = make_envelope(make_forecast_item("King's Tomb"))
    responses = [
        make_response(1, shared_body),
        make_response(2, shared_body),
        make_response(3, make_envelope({})),
        make_response(4, None),
        make_response(1, "<a/>", day=3),
    ]
    with expect_failure_at_commit("weather"):
        ingest_weather(warehouse, table(spark, "forecast_responses", responses))
    retried_df = table(
        spark,
        "forecast_responses",
        [*responses, make_response(4, make_envelope(make_forecast_item("retried")))],
    )

    assert ingest_weather(warehouse, retried_df) == [june_date(3)]
    assert count_values(warehouse.weather.read(), "spot_name") == {
        "old": 1,
        "King's Tomb": 2,
        None: 1,
        "retried": 1,
    }
    assert count_values(
        warehouse.rejected_answers.read(), "course_id", "body"
    ) == Counter([(4, None), (1, "<a/>")])


def test_rerun_overwrites_whole_days_and_quarantines_undated_rows(spark, warehouse):
    existing_visits = [
        make_visit(day=1),
        make_visit("22000", day=1),
        make_visit(day=2),
        make_visit(visit_date=None),
    ]
    warehouse.visits.overwrite(
        to_stored_visits(table(spark, "visits", existing_visits))
    )
    pages = [
        *make_complete_fetch(
            1, make_visitor_record("1"), make_visitor_record("2", baseYmd="soon")
        ),
        make_page(2, 1, None, day=2),
    ]
    for _ in range(2):
        replace_visit_days(warehouse, table(spark, "visitor_pages", pages), "rerun")
    actual = count_values(warehouse.visits.read(), "visit_date", "visitors")
    assert actual == Counter([(june_date(1), 1), (june_date(2), 100), (None, 100)])
    assert count_values(warehouse.undated_visits.read(), "visitors") == {2: 1}


def test_merge_refetched_upserts_counts(spark, warehouse):
    store_current_counts(
        warehouse,
        table(
            spark, "visits", [make_visit(day=1), make_visit(day=2), make_visit(day=3)]
        ),
    )
    pages = make_complete_fetch(1, make_visitor_record("999")) + make_complete_fetch(
        2,
        make_visitor_record("5"),
        make_visitor_record("100", day=2),
        make_visitor_record("7", day=4),
    )
    merge_refetched(warehouse, table(spark, "visitor_pages", pages))
    assert count_values(
        warehouse.current_counts.read(), "visitors", "previous_visitors", "merge_action"
    ) == Counter(
        [
            (5, 100, "updated"),
            (100, 100, "kept"),
            (100, 100, "kept"),
            (7, None, "inserted"),
        ]
    )
    merge_refetched(warehouse, table(spark, "visitor_pages", pages))
    assert count_values(warehouse.current_counts.read(), "visitors") == Counter(
        [5, 100, 100, 7]
    )


def test_failed_load_aborts_refresh_and_recovers_without_refetching(
    spark, warehouse, history
):
    warehouse.import_lookups(make_inputs(spark, [], []))
    pages_df = table(
        spark,
        "visitor_pages",
        make_complete_fetch(1, make_visitor_record("4", touDivNm="foreign(c)")),
    )
    responses_df = table(
        spark,
        "forecast_responses",
        [make_response(1, make_envelope(make_forecast_item()))],
    )
    with expect_failure_at_commit("visits"):
        daily_refresh(warehouse, pages_df, responses_df, str(history))
    assert warehouse.visit_weather.days() == set()

    assert recover_failed_load(warehouse, str(history)) == {june_date(1)}
    assert (
        daily_refresh(warehouse, pages_df, responses_df, str(history)).loaded_days == []
    )
    assert count_values(warehouse.district_total.read(), "total_visitors") == {30: 1}
    assert (warehouse.visits.read().count(), warehouse.weather.read().count()) == (2, 1)
