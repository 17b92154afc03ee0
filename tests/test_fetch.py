"""Tests for fetching feeds through stub transports, without a real server. The API key is fake."""

import io
import urllib.request
from collections import Counter
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

from pyspark import TaskContext

from footfall.jobs.fetch import fetch_forecasts, fetch_visitor_pages
from footfall.sources import feed_client
from footfall.sources.feed_client import FeedService, http_get
from footfall.sources.visitor_feed import validate_fetches, extract_fetched_visits
from tests.builders import (
    END_OF_DATA_BODY,
    count_values,
    make_envelope,
    make_forecast_item,
    june_date,
    make_visitor_record,
    make_spot,
    table,
)

API_KEY = "made+up/key=="


def make_stub_service(responses: dict[tuple[str, str], list], **options) -> FeedService:
    """Build a service that returns canned responses in order for each (day, page or course) key; ``None`` simulates a timeout."""
    api_key = API_KEY
    end_response = (200, END_OF_DATA_BODY)

    def transport(url: str, timeout: float) -> tuple[int, str]:
        query = dict(parse_qsl(urlsplit(url).query))
        assert query["serviceKey"] == api_key and timeout == 5
        day = query.get("startYmd") or query["CURRENT_DATE"]
        course_or_page = query.get("COURSE_ID") or query["pageNo"]
        response = (
            responses[day, course_or_page].pop(0)
            if (day, course_or_page) in responses or query["pageNo"] == "1"
            else end_response
        )
        if response is None:
            raise TimeoutError(url)
        return response

    options |= {"timeout_seconds": 5, "backoff_seconds": 0, "transport": transport}
    return FeedService("https://feed.invalid/", API_KEY, **options)


def test_paginates_with_retries_and_refetches_only_failed_days(warehouse):
    data_response = (200, make_envelope(make_visitor_record()))
    end_response = (200, END_OF_DATA_BODY)
    flaky_responses = {
        ("20240601", "1"): [data_response],
        ("20240601", "2"): [None, (200, "<cut"), data_response],
        ("20240601", "3"): [end_response],
        ("20240602", "1"): [(503, "busy")] * 3,
    }
    fetch_visitor_pages(
        warehouse, make_stub_service(flaky_responses), june_date(1), june_date(2)
    )
    recovered_responses = {
        ("20240602", "1"): [data_response],
        ("20240602", "2"): [end_response],
    }
    fetch_visitor_pages(
        warehouse, make_stub_service(recovered_responses), june_date(1), june_date(2)
    )

    pages_df = warehouse.visitor_pages.read()
    assert count_values(
        validate_fetches(pages_df), "request_date", "outcome", "record_count"
    ) == Counter(
        [
            (june_date(1), "complete", 2),
            (june_date(2), "bad_body", 0),
            (june_date(2), "complete", 1),
        ]
    )
    assert len(count_values(pages_df, "response_id")) == pages_df.count() == 10
    assert "made" not in str(pages_df.collect())


def test_endlessly_repeated_page_stops_pagination_and_loads_no_visits(warehouse):
    repeated_response = (200, make_envelope(make_visitor_record()))
    service = FeedService(
        "https://feed.invalid/", API_KEY, transport=lambda *_: repeated_response
    )
    fetch_visitor_pages(warehouse, service, june_date(1), june_date(1))
    assert warehouse.visitor_pages.read().count() > 0
    assert extract_fetched_visits(warehouse.visitor_pages.read()).count() == 0


def test_pages_for_single_day_are_fetched_by_multiple_tasks(warehouse):
    bodies = {
        str(page_no): make_envelope(make_visitor_record(page_no, signguNm="TASK"))
        for page_no in range(1, 20)
    }

    def transport(
        url: str, timeout: float, end_body: str = END_OF_DATA_BODY
    ) -> tuple[int, str]:
        body = bodies.get(dict(parse_qsl(urlsplit(url).query))["pageNo"], end_body)
        return 200, body.replace("TASK", str(TaskContext.get().partitionId()))

    fetch_visitor_pages(
        warehouse,
        FeedService("https://feed.invalid/", API_KEY, transport=transport),
        june_date(1),
        june_date(1),
    )
    visits_df = extract_fetched_visits(warehouse.visitor_pages.read())
    assert (
        count_values(visits_df, "visitors") == Counter(range(1, 20))
        and len(count_values(visits_df, "district_name")) > 4
    )
    assert warehouse.visitor_pages.read().count() == 20


def test_refetches_each_course_until_response_is_usable(spark, warehouse):
    warehouse.spots.overwrite(
        table(
            spark, "spots", [make_spot(course_id=course_id) for course_id in (1, 1, 2)]
        )
    )
    ok_response = (200, make_envelope(make_forecast_item()))
    first_run_responses = {
        ("2024060112", "1"): [(429, ok_response[1]), ok_response],
        ("2024060112", "2"): [(403, "not retried")],
    }
    fetch_forecasts(
        warehouse, make_stub_service(first_run_responses), june_date(2), june_date(2)
    )
    fetch_forecasts(
        warehouse,
        make_stub_service({("2024060112", "2"): [ok_response]}),
        june_date(2),
        june_date(2),
    )
    status_counts = count_values(
        warehouse.forecast_responses.read(), "course_id", "http_status"
    )
    assert status_counts == Counter([(1, 429), (1, 200), (2, 403), (2, 200)])


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 503, "busy", {}, io.BytesIO("점검 중".encode()))

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://feed.invalid/", 1) == (503, "점검 중")


def test_service_repr_omits_api_key():
    assert API_KEY not in repr(make_stub_service({}))


def test_course_request_skips_initial_backoff_and_records_digest(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(feed_client.time, "sleep", sleep_calls.append)
    service = FeedService(
        "https://feed.invalid/",
        API_KEY,
        transport=lambda *_: (200, make_envelope(make_forecast_item())),
    )
    responses = feed_client._request_with_retries(
        {"query_string": "COURSE_ID=1", "course_id": 1, "page_no": 1}, service
    )
    assert [response["records_digest"] for response in responses] == [
        None
    ] and not sleep_calls
