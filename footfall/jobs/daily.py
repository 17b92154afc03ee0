"""Scheduled workflows: the daily refresh and recovery from a failed load."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from footfall.jobs.transform import transform
from footfall.jobs.visits import ingest_visits, reload_visits
from footfall.jobs.weather import ingest_weather
from footfall.session import run_concurrently
from footfall.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The days that a daily refresh loaded and the days on which each feed failed."""

    loaded_days: list[date]
    days_without_visits: list[date]
    failed_forecast_runs: list[date]


def daily_refresh(
    warehouse: Warehouse,
    pages: DataFrame,
    responses: DataFrame,
    history_dir: str,
    start: date | None = None,
    end: date | None = None,
    incremental: bool = False,
) -> RefreshResult:
    """Ingest both feeds from ``start`` to ``end``, then run the transform once both loads are complete.

    Transforming earlier could finalize a day with partial data. The lookup tables must already be loaded. With
    ``incremental``, new rows are added to the raw visitor table instead of rebuilding it from the full history.
    """
    days_without_visits, failed_runs = run_concurrently(
        warehouse.spark,
        lambda: ingest_visits(warehouse, pages, history_dir, start, end, incremental),
        lambda: ingest_weather(warehouse, responses, start, end),
    )
    return RefreshResult(sorted(transform(warehouse)), days_without_visits, failed_runs)


def recover_failed_load(
    warehouse: Warehouse, history_dir: str, strict: bool = False
) -> set[date]:
    """Recover a day whose history was saved but whose table load failed, without refetching from the feed."""
    reload_visits(warehouse, history_dir, strict)
    return transform(warehouse)
