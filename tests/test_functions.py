from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from footfall.functions import dates, keys, numbers, parsing
from tests.builders import june_date


def assert_function_results(spark, function, input_type: str, expected: dict) -> None:
    df = spark.createDataFrame([(value,) for value in expected], f"value {input_type}")
    assert dict(df.select("value", function("value")).collect()) == expected


def test_seasons_start_in_march_june_september_and_december(spark):
    names = {
        2: "WINTER",
        3: "SPRING",
        5: "SPRING",
        6: "SUMMER",
        8: "SUMMER",
        9: "FALL",
        11: "FALL",
        12: "WINTER",
    }
    assert_function_results(
        spark,
        dates.season,
        "date",
        {date(2024, month, 1): name for month, name in names.items()}
        | {None: "WINTER"},
    )


def test_forecast_base_is_noon_of_previous_day(spark):
    assert_function_results(
        spark,
        dates.forecast_base,
        "date",
        {date(2024, 3, 1): "2024022912", date(2025, 1, 1): "2024123112"},
    )


def test_weekday_names_start_on_monday(spark):
    assert_function_results(
        spark,
        dates.weekday_name,
        "date",
        {june_date(3): "월요일", june_date(9): "일요일", None: None},
    )


def test_to_utc_timestamp_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    expected = {datetime(1970, 1, 1): 0, dst_gap_time: 1710037800}
    assert_function_results(
        spark,
        lambda col_name: F.unix_seconds(dates.to_utc_timestamp(col_name)),
        "timestamp_ntz",
        expected,
    )


@pytest.mark.parametrize(
    "days",
    [
        set(),
        {None},
        {june_date(1)},
        {june_date(1), None},
        {june_date(1), june_date(2)},
        {june_date(1), june_date(3)},
    ],
)
def test_on_days_never_returns_null(spark, days):
    expected = {
        day: day in days for day in (june_date(1), june_date(2), june_date(3), None)
    }
    assert_function_results(
        spark, lambda col_name: dates.on_days(col_name, days), "date", expected
    )


def test_days_between_rejects_end_before_start():
    assert dates.days_between(june_date(1), june_date(1)) == [june_date(1)]
    with pytest.raises(ValueError, match="before it starts"):
        dates.days_between(june_date(2), june_date(1))


def test_district_code_functions_handle_strings_of_any_length(spark):
    assert_function_results(
        spark,
        keys.pad_district_code,
        "string",
        {"51110": "5111000000", "F1": "F100000", None: None},
    )
    assert_function_results(
        spark,
        keys.extract_district_code,
        "string",
        {"5111000000": "51110", "511": "511", None: None},
    )
    assert_function_results(
        spark,
        keys.is_padded_code,
        "string",
        {"F111000000": True, "51110": False, "51110000000": False, None: None},
    )


def test_parse_count_truncates_toward_zero(spark):
    valid = {
        "99.9": 99,
        "-0.5": 0,
        "-7.9": -7,
        "0.99999999999999999999": 0,
        "999999999999999.9": 999999999999999,
    }
    invalid = [
        "1e3",
        "+1",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1,000",
        "",
        "1234567890123456",
        "１２",
        None,
    ]
    assert_function_results(
        spark, parsing.parse_count, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_int_accepts_only_32_bit_integers(spark):
    invalid = ["3.0", "2147483648", "-", " 3", ""]
    assert_function_results(
        spark,
        parsing.parse_int,
        "string",
        {"-9": -9, "2147483647": 2147483647} | dict.fromkeys(invalid),
    )


def test_parse_decimal_accepts_only_finite_numbers(spark):
    invalid = ["NaN", "Infinity", "1e999", "1d", "-", " 1"]
    assert_function_results(
        spark,
        parsing.parse_decimal,
        "string",
        {"-3.5": -3.5, "1.0E-5": 1e-5} | dict.fromkeys(invalid),
    )


def test_parse_day_returns_null_for_invalid_dates(spark):
    invalid = ["20210230", "2024-06-01", "2024061", "00000101", "20240601 "]
    assert_function_results(
        spark,
        parsing.parse_day,
        "string",
        {"20240229": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_minute_rejects_invalid_timestamps_and_ignores_dst(spark):
    invalid = [
        "2024-06-30 24:00",
        "2024-06-31 12:00",
        "2024-06-30",
        "2024-06-30 12:00:00",
    ]
    expected = {"2024-03-10 02:30": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(
        invalid
    )
    assert_function_results(spark, parsing.parse_minute, "string", expected)


def test_round_half_up_matches_builtin_round(spark):
    edge_cases = [0.49999999999999994, -0.4, 2.5, -2.5, 4503599627370497.0, 1e300, None]
    values = [(value,) for value in edge_cases + [n / 8 for n in range(-40, 40)]]
    df = spark.createDataFrame(values, "value double").select(
        numbers.round_half_up("value"), F.round("value")
    )
    assert all(repr(actual) == repr(expected) for actual, expected in df.collect())


def test_floor_to_multiple_rounds_down(spark):
    assert_function_results(
        spark,
        lambda col_name: numbers.floor_to_multiple(col_name, 5),
        "double",
        {-0.5: -5, 0.0: 0, 9.9: 5, None: None},
    )
