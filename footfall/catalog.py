"""Registry of the reports, audits and ML models that can be run against a warehouse, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.audits import (
    distortion,
    fact_rows,
    feed_health,
    names,
    raw_tables,
    repair,
)
from footfall.learning import crowds, forecast, segments, temperature
from footfall.network import centrality, regions, shelter
from footfall.plans import latest_forecast
from footfall.plans.marts import aggregate_district_daily
from footfall.reports import dashboards, profiles, travel, visitors, weather_effects
from footfall.sources import feed_requests, visitor_feed
from footfall.storage.warehouse import Warehouse

# Derived inputs that an analysis can request in addition to the stored tables.
_DERIVED_TABLES = {
    "daily": lambda warehouse: aggregate_district_daily(
        warehouse.district_total.read()
    ),
    "inputs": Warehouse.on_days,
    "profiles": lambda warehouse: segments.build_district_profiles(
        warehouse.current_counts.read()
    ),
}


class Analysis:
    """A DataFrame transformation together with the names of its input tables."""

    def __init__(self, function: Callable[..., DataFrame], *tables: str):
        self.function = function
        self.tables = tables

    @property
    def summary(self) -> str:
        """The first line of the function's docstring."""
        return self.function.__doc__.splitlines()[0]

    def run(self, warehouse: Warehouse, **parameters: object) -> DataFrame:
        """Run the analysis against a warehouse, passing ``parameters`` through to the function."""
        stored = warehouse.tables()
        inputs = [
            (
                _DERIVED_TABLES[name](warehouse)
                if name in _DERIVED_TABLES
                else stored[name].read()
            )
            for name in self.tables
        ]
        return self.function(*inputs, **parameters)


REPORTS = {
    "period": Analysis(dashboards.summarize_by_period, "daily"),
    "season": Analysis(dashboards.summarize_by_season, "daily"),
    "sky": Analysis(dashboards.summarize_by_sky, "daily"),
    "temperature-rain": Analysis(dashboards.temperature_rain_grid, "daily"),
    "totals": Analysis(dashboards.dashboard_totals, "daily"),
    "themes": Analysis(dashboards.summarize_theme_by_weather, "daily", "spots"),
    "visitor-mix": Analysis(
        visitors.compute_visitor_mix, "current_counts", "districts"
    ),
    "top-districts": Analysis(
        visitors.rank_top_districts, "current_counts", "districts"
    ),
    "moving-averages": Analysis(visitors.compute_moving_averages, "current_counts"),
    "year-over-year": Analysis(
        visitors.compute_year_over_year, "current_counts", "districts"
    ),
    "spikes": Analysis(visitors.detect_spikes, "current_counts"),
    "latest-forecast": Analysis(
        latest_forecast.with_latest_forecast,
        "current_counts",
        "weather",
        "spots",
        "districts",
    ),
    "correlation": Analysis(weather_effects.compute_district_correlations, "daily"),
    "rank-correlation": Analysis(
        weather_effects.compute_seasonal_rank_correlations, "daily"
    ),
    "rain-effect": Analysis(weather_effects.estimate_net_rain_effect, "daily"),
    "rain-effect-by-type": Analysis(
        weather_effects.estimate_matched_rain_effect, "by_visitor_type"
    ),
    "best-days": Analysis(travel.rank_best_days, "daily"),
    "spot-visitors": Analysis(travel.summarize_spot_visitors, "inputs"),
    "course-outlook": Analysis(travel.build_course_outlook, "forecast_responses"),
    "spot-coverage": Analysis(profiles.estimate_spot_coverage, "weather"),
    "visitor-quantiles": Analysis(profiles.estimate_visitor_quantiles, "visit_weather"),
    "frequent-spots": Analysis(profiles.find_frequent_spots, "weather"),
    "regions": Analysis(regions.build_regions, "spots", "districts"),
    "centrality": Analysis(centrality.centrality, "spots", "weather"),
    "nearest-indoor": Analysis(shelter.find_nearest_indoor, "spots"),
    "shelter-times": Analysis(shelter.compute_shelter_times, "spots"),
}

AUDITS = {
    "visit-values": Analysis(raw_tables.count_visit_violations, "visits", "districts"),
    "weather-values": Analysis(raw_tables.count_weather_violations, "weather"),
    "visit-gaps": Analysis(raw_tables.find_visit_gaps, "current_counts"),
    "unmatched-names": Analysis(names.unmatched_spot_names, "weather", "spots"),
    "repaired-weather": Analysis(repair.repaired_weather, "weather", "spots"),
    "spot-fanout": Analysis(names.spot_fanout, "spots", "districts", "weather"),
    "merged-codes": Analysis(names.merged_codes, "districts", "visits"),
    "forecast-matches": Analysis(fact_rows.count_forecast_matches, "inputs"),
    "key-collisions": Analysis(fact_rows.find_row_key_collisions, "inputs"),
    "fact-drift": Analysis(fact_rows.detect_fact_drift, "visit_weather", "inputs"),
    "mart-distortion": Analysis(
        distortion.compute_mart_distortion, "daily", "current_counts"
    ),
    "feed-health": Analysis(
        feed_health.summarize_feed_health, "visitor_pages", "forecast_responses"
    ),
    "fetches": Analysis(visitor_feed.validate_fetches, "visitor_pages"),
    "retries": Analysis(
        feed_requests.build_retry_requests,
        "visitor_pages",
        "forecast_responses",
        "spots",
    ),
}

MODELS = {
    "sensitivity": Analysis(crowds.fit_weather_sensitivity, "daily"),
    "visitors": Analysis(crowds.predict_visitors, "daily"),
    "crowding": Analysis(crowds.predict_crowding, "daily"),
    "forecast": Analysis(forecast.forecast_visitors, "current_counts"),
    "segments": Analysis(segments.segment_districts, "profiles"),
    "temperature": Analysis(
        temperature.estimate_temperatures, "weather", "spots", "districts"
    ),
}
