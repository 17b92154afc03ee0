"""Tests for the dimension, fact and mart logic against hand-computed results."""

from collections import Counter

import pytest

from footfall.operators.tallies import MAX_FANOUT
from footfall.plans import marts
from footfall.plans.dimension import build_spot_dimension
from footfall.plans.fact import build_fact
from tests.builders import (
    june_datetime,
    count_values,
    make_district,
    make_forecast,
    make_inputs,
    make_spot,
    table,
    make_visit,
)


def aggregate_via_fact_table(given, **options):
    dimension_df = build_spot_dimension(given.spots, given.districts, given.provinces)
    return marts.by_visitor_type(build_fact(given), dimension_df, **options)


@pytest.fixture(params=[marts.build_by_visitor_type, aggregate_via_fact_table])
def by_type(request):
    return request.param


def test_dimension_has_nulls_for_unmatched_codes_and_provinces(spark):
    spots = [make_spot("Pier"), make_spot("Ruin", "99999"), make_spot("Peak", "22000")]
    inputs = make_inputs(
        spark,
        [],
        [],
        spots,
        [make_district(), make_district("22000", "Summit", "Highland")],
    )
    assert count_values(
        build_spot_dimension(inputs.spots, inputs.districts, inputs.provinces)
    ) == Counter(
        [
            ("Pier", "sea", "11000", "Coast", "Harbour", "P-1"),
            ("Ruin", "sea", None, None, None, None),
            ("Peak", "sea", "22000", "Highland", "Summit", None),
        ]
    )


def test_duplicates_in_each_input_multiply_fact_rows(spark):
    assert (
        build_fact(
            make_inputs(
                spark, [make_forecast()] * 2, [make_visit()] * 3, [make_spot()] * 5
            )
        ).count()
        == 30
    )


def test_null_join_keys_and_inexact_names_do_not_match(spark):
    weather = [
        make_forecast(None),
        make_forecast("pier"),
        make_forecast("Pier "),
        make_forecast(forecast_ts=None),
        make_forecast(humidity=None),
    ]
    visits = [
        make_visit(),
        make_visit(visit_date=None),
        make_visit(district_code10=None),
    ]
    assert count_values(
        build_fact(make_inputs(spark, weather, visits, [make_spot(), make_spot(None)])),
        "humidity",
    ) == {None: 1}


def test_duplicated_spot_has_quadruple_weight(spark, by_type):
    weather = [
        make_forecast("A", temperature=10.0),
        make_forecast("B", temperature=20.0),
    ]
    mart_df = by_type(
        make_inputs(
            spark,
            weather,
            [make_visit()],
            [make_spot("A"), make_spot("A"), make_spot("B")],
        )
    )
    assert count_values(mart_df, "visitors", "temperature") == {(100.0, 12.0): 1}


@pytest.mark.parametrize("spread", [2, MAX_FANOUT + 1])
def test_spot_name_shared_across_districts_averages_their_counts(
    spark, by_type, spread
):
    codes = [f"1{n}000" for n in range(spread)]
    visits = [make_visit(code, visitors=100 + 200 * n) for n, code in enumerate(codes)]
    spots = [make_spot("Pier", code) for code in [*codes, "unlisted"]]
    mart_df = by_type(
        make_inputs(
            spark,
            [make_forecast()],
            visits,
            spots,
            [make_district(code, code) for code in codes],
        )
    )
    assert count_values(mart_df, "district_code", "visitors") == {
        (code, 100.0 * spread): 1 for code in [*codes, None]
    }


def test_recoded_district_joins_to_spots_on_province_and_district_name(spark, by_type):
    mart_df = by_type(
        make_inputs(
            spark,
            [make_forecast()],
            [make_visit("51000")],
            districts=[make_district("11000"), make_district("51000")],
        )
    )
    assert count_values(mart_df, "district_code", "visitors") == {("11000", 100.0): 1}


def test_means_round_half_away_from_zero_and_ignore_nulls(spark, by_type):
    weather = [
        make_forecast(temperature=-2.0, humidity=2, wind_speed=None, sky_code=None),
        make_forecast(temperature=-3.0, humidity=3, wind_speed=4.0, sky_code=None),
    ]
    mart_df = by_type(
        make_inputs(spark, weather, [make_visit(), make_visit(visitors=None)])
    )
    actual = count_values(
        mart_df, "visitors", "temperature", "humidity", "wind_speed", "sky_code"
    )
    assert actual == {(100.0, -3.0, 3.0, 4.0, None): 1}


def test_integer_means_truncate_only_integer_columns(spark):
    weather = [
        make_forecast(temperature=2.0, humidity=2),
        make_forecast(temperature=3.0, humidity=3),
    ]
    mart_df = aggregate_via_fact_table(
        make_inputs(spark, weather, [make_visit(visitors=1), make_visit(visitors=2)]),
        integer_means=True,
    )
    assert count_values(mart_df, "visitors", "temperature", "humidity") == {
        (1.0, 3.0, 2.0): 1
    }


def test_daily_visitors_are_not_double_counted_across_forecast_hours(spark):
    visits = [
        make_visit(),
        make_visit(visitors=50, visitor_type="b"),
        make_visit(visitors=5, visitor_type=None),
    ]
    inputs = make_inputs(spark, [make_forecast(hour=0), make_forecast(hour=23)], visits)
    assert count_values(
        marts.build_district_total(inputs), "forecast_hour", "total_visitors"
    ) == {(0, 155.0): 1, (23, 155.0): 1}
    assert count_values(marts.build_district_daily(inputs), "visitors") == {155.0: 1}


def test_daily_visitors_are_summed_across_inconsistent_weekday_names(spark):
    visits = [
        make_visit(),
        make_visit(visitors=50, visitor_type="b", weekday_name="any"),
    ]
    inputs = make_inputs(
        spark, [make_forecast(hour=12), make_forecast(hour=15)], visits
    )
    assert count_values(marts.build_district_daily(inputs), "visitors") == {150.0: 1}
