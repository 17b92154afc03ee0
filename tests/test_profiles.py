"""Compare sketch-based approximations with exact results."""

from footfall.plans.equivalent_sql import FACT
from footfall.reports.profiles import (
    QUANTILES,
    approx_spot_coverage,
    approx_visitor_quantiles,
    estimate_spot_coverage,
)
from tests.builders import june_datetime, count_values, make_forecast, table
from tests.compare import run_sql

EXACT_COVERAGE_SQL = """
SELECT coalesce(month, 'all'), count(*), count(DISTINCT spot_name), count(DISTINCT (spot_name, forecast_ts::DATE))
FROM (SELECT *, strftime(forecast_ts, '%Y-%m') AS month FROM weather)
WHERE spot_name IS NOT NULL AND month IS NOT NULL GROUP BY ROLLUP (month)
"""


def test_approx_coverage_is_within_five_percent(spark, medium_data):
    exact = {
        period: counts
        for period, *counts in map(
            dict.values, run_sql(EXACT_COVERAGE_SQL, medium_data).to_pylist()
        )
    }
    approx = {
        period: counts
        for period, *counts in approx_spot_coverage(spark, medium_data).collect()
    }
    assert approx.keys() == exact.keys()
    for period, (row_count, *estimates) in approx.items():
        assert row_count == exact[period][0]
        assert all(
            abs(estimate - expected) <= max(2, 0.05 * expected)
            for estimate, expected in zip(estimates, exact[period][1:])
        )


def test_spot_in_two_months_is_counted_once_overall(spark):
    july = june_datetime(1).replace(month=7)
    weather = [
        make_forecast(""),
        make_forecast(""),
        make_forecast("", forecast_ts=july),
        make_forecast(None),
        make_forecast(forecast_ts=None),
    ]
    actual = set(count_values(estimate_spot_coverage(table(spark, "weather", weather))))
    assert actual == {("2024-06", 2, 1, 1), ("2024-07", 1, 1, 1), ("all", 3, 1, 2)}


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, medium_data):
    groups_sql = f"SELECT visitor_type, sky_code, list(visitors) FROM ({FACT}) WHERE visitors IS NOT NULL GROUP BY ALL"
    exact = {
        (visitor_type, sky_code): counts
        for visitor_type, sky_code, counts in map(
            dict.values, run_sql(groups_sql, medium_data).to_pylist()
        )
    }
    approx = approx_visitor_quantiles(spark, medium_data).collect()
    assert {row[:2]: row.fact_rows for row in approx} == {
        key: len(counts) for key, counts in exact.items()
    }
    for row in approx:
        counts = exact[row[:2]]
        for name, probability in QUANTILES.items():
            num_below = sum(count < row[name] for count in counts)
            assert row[name] in counts
            assert num_below / len(counts) <= probability + 0.005
            assert (num_below + counts.count(row[name])) / len(
                counts
            ) >= probability - 0.005
