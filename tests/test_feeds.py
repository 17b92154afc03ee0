"""Tests for parsing the visitor and forecast feeds. The malformed response bodies are synthetic."""

from collections import Counter
from datetime import datetime

from footfall.sources.feed_requests import build_retry_requests
from footfall.sources.forecast_feed import (
    validate_responses,
    course_forecasts,
    explode_forecast_items,
)
from footfall.sources.visitor_feed import validate_fetches, extract_fetched_visits
from tests.builders import (
    END_OF_DATA_BODY,
    make_response,
    june_datetime,
    count_values,
    make_envelope,
    make_forecast_item,
    june_date,
    make_page,
    make_visitor_record,
    make_spot,
    table,
    make_complete_fetch,
)


def make_response_json(items_json: str) -> str:
    return '{"response":{"body":{"items":%s}}}' % items_json


def test_classifies_each_fetch_outcome(spark):
    data_body = make_envelope(make_visitor_record(), make_visitor_record())
    cases = {
        ("complete", 3, 4): [data_body, data_body, END_OF_DATA_BODY, data_body],
        ("complete", 2, 2): [data_body, make_response_json("[ ]")],
        ("empty_day", 1, 0): [make_response_json("{}")],
        ("missing_page", 2, 2): [data_body],
        ("bad_count", 1, 0): [
            make_envelope(make_visitor_record(), make_visitor_record("many")),
            END_OF_DATA_BODY,
        ],
        ("bad_count", 2, 2): [
            data_body,
            make_envelope({"tounum": "1"}),
            END_OF_DATA_BODY,
        ],
        ("bad_body", 1, 0): ["<fault/>", END_OF_DATA_BODY],
        ("bad_body", 2, 2): [data_body, make_response_json('{"item":[]}')],
        ("bad_body", 3, 4): [data_body, data_body, make_response_json('"{}"')],
        ("bad_body", 4, 6): [data_body, data_body, data_body, None],
        ("bad_body", 5, 8): [
            data_body,
            data_body,
            data_body,
            data_body,
            END_OF_DATA_BODY[:-1],
        ],
    }
    pages = [
        make_page(fetch_id, page_no, body)
        for fetch_id, bodies in enumerate(cases.values())
        for page_no, body in enumerate(bodies, 1)
    ]
    outcomes_df = validate_fetches(table(spark, "visitor_pages", pages))
    assert count_values(outcomes_df.drop("request_date")) == Counter(
        (fetch_id, *expected) for fetch_id, expected in enumerate(cases)
    )


def test_handles_missing_pages_retries_and_out_of_range_page_numbers(spark):
    pages = [
        make_page(1, 2, END_OF_DATA_BODY),
        make_page(
            2,
            1,
            make_envelope(make_visitor_record("1")),
            fetched_at=june_datetime(1, 15),
        ),
        make_page(
            2,
            1,
            make_envelope(make_visitor_record("2")),
            fetched_at=june_datetime(1, 15),
            http_status=500,
        ),
        make_page(2, 1, "<html>", fetched_at=june_datetime(1, 9)),
        make_page(2, 0, make_envelope(make_visitor_record("3"))),
        make_page(2, 2, END_OF_DATA_BODY, day=2),
        make_page(2, 2**31 - 1, make_envelope(make_visitor_record("4"))),
    ]
    pages_df = table(spark, "visitor_pages", pages)
    assert count_values(validate_fetches(pages_df)) == Counter(
        [(1, june_date(1), "missing_page", 1, 0), (2, june_date(1), "complete", 2, 1)]
    )
    assert count_values(extract_fetched_visits(pages_df), "fetch_id", "visitors") == {
        (2, 2): 1
    }


def test_parses_records_into_typed_rows(spark):
    records = [
        make_visitor_record("99.9", signguNm=' 항구, "북" '),
        {"touNum": -0.4, "signguCode": "", "baseYmd": "20240631"},
    ]
    assert count_values(
        extract_fetched_visits(
            table(spark, "visitor_pages", make_complete_fetch(1, *records))
        )
    ) == Counter(
        [
            (1, "1100000000", ' 항구, "북" ', "any day", "local(a)", 99, june_date(1)),
            (1, None, None, None, None, 0, None),
        ]
    )


def test_json_number_counts_are_parsed_from_literal_text(spark):
    counts = ["12345678.5", "123456789012345.999", "1e3", "012"]
    bodies = [
        make_response_json('{"item":[{"touNum" : %s}]}' % count) for count in counts
    ]
    pages = [
        make_page(fetch_id, page_no, text)
        for fetch_id, body in enumerate(bodies)
        for page_no, text in enumerate([body, END_OF_DATA_BODY], 1)
    ]
    pages_df = table(spark, "visitor_pages", pages)
    assert count_values(extract_fetched_visits(pages_df), "visitors") == Counter(
        [12345678, 123456789012345]
    )
    assert count_values(validate_fetches(pages_df), "outcome") == {
        "complete": 2,
        "bad_count": 1,
        "bad_body": 1,
    }


def test_classifies_each_forecast_response_outcome(spark):
    valid_body = make_envelope(make_forecast_item(), {})
    cases = [
        ("usable", 200, valid_body),
        ("usable", 304, f" {valid_body}\n"),
        ("no_answer", None, valid_body),
        ("http_error", 429, valid_body),
        *(
            ("malformed", 200, body)
            for body in [
                None,
                "",
                "<a/>",
                valid_body[:-1],
                valid_body + "}",
                valid_body.replace('"', "'"),
            ]
        ),
        *(
            ("no_items", 200, body)
            for body in [
                END_OF_DATA_BODY,
                "12",
                "null",
                f"[{valid_body}]",
                valid_body.replace("item", "Item"),
            ]
        ),
        *(
            ("no_items", 200, make_response_json('{"item":%s}' % items))
            for items in ["[]", "{}", "[{},null]", "[{},1]"]
        ),
    ]
    responses = [
        make_response(course_id, body, http_status=status)
        for course_id, (_, status, body) in enumerate(cases)
    ]
    validated_df = validate_responses(table(spark, "forecast_responses", responses))
    expected = Counter(
        (course_id, outcome, 2 if outcome == "usable" else 0)
        for course_id, (outcome, _, _) in enumerate(cases)
    )
    assert count_values(validated_df, "course_id", "outcome", "item_count") == expected


def test_course_forecast_uses_last_item_of_latest_usable_response(spark):
    responses = [
        make_response(
            1,
            make_envelope(make_forecast_item("outdated")),
            fetched_at=june_datetime(2, 1),
        ),
        make_response(
            1,
            make_envelope(
                make_forecast_item(hour=18), make_forecast_item("King's Tomb", hour=15)
            ),
            fetched_at=june_datetime(2, 2),
        ),
        make_response(1, None, fetched_at=june_datetime(2, 3)),
        make_response(2, make_envelope()),
    ]
    forecasts_df = course_forecasts(table(spark, "forecast_responses", responses))
    assert count_values(forecasts_df, "course_id", "spot_name", "forecast_ts") == {
        (1, "King's Tomb", june_datetime(1, 15)): 1
    }


def test_unparseable_value_nulls_only_its_own_column(spark):
    dirty_item = make_forecast_item(
        tm="2024-03-10 02:30",
        thema="",
        courseAreaId="0012",
        th3="-",
        ws="2.5",
        sky=1.0,
        rhm="80",
        pop=None,
    )
    (row,) = explode_forecast_items(
        table(
            spark, "forecast_responses", [make_response(1, make_envelope(dirty_item))]
        )
    ).collect()
    assert row[4:] == (
        datetime(2024, 3, 10, 2, 30),
        "",
        "0012",
        "Pier",
        None,
        None,
        2.5,
        None,
        80,
        None,
    )


def test_builds_retry_requests_for_failed_days_and_missing_courses(spark):
    pages_df = table(
        spark,
        "visitor_pages",
        [
            *make_complete_fetch(1, make_visitor_record()),
            make_page(2, 1, None, day=3),
            make_page(3, 1, "", day=3),
        ],
    )
    responses_df = table(
        spark,
        "forecast_responses",
        [make_response(1, make_envelope(make_forecast_item()), day=1)],
    )
    requests_df = build_retry_requests(
        pages_df,
        responses_df,
        table(spark, "spots", [make_spot(course_id=1), make_spot(course_id=7)]),
    )
    assert set(count_values(requests_df, "query_string")) == {
        "numOfRows=10000&pageNo=1&MobileOS=ETC&MobileApp=TestApp&startYmd=20240603&endYmd=20240603&_type=json",
        "pageNo=1&numOfRows=1000000&dataType=JSON&CURRENT_DATE=2024053112&HOUR=00&COURSE_ID=7",
    }


def test_trailing_content_after_valid_json_is_malformed(spark):
    # These suffixes are intentionally malformed.
    suffixes = [
        '],"x":[1',
        '],"seal":1}',
        '],"document":[' + make_envelope(make_forecast_item()),
        ",1",
        "]",
        "}",
    ]
    responses = [
        make_response(1, make_envelope(make_forecast_item()) + suffix)
        for suffix in [" \n", *suffixes]
    ]
    assert count_values(
        validate_responses(table(spark, "forecast_responses", responses)), "outcome"
    ) == {"usable": 1, "malformed": 6}
