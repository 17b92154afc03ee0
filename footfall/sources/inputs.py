"""Read the input tables from a data directory with one ``<name>.parquet`` file or folder per table."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.dates import on_days
from footfall.operators.calendar import collect_distinct_days

TABLES = {
    "weather": schemas.LANDED_WEATHER,
    "visits": schemas.LANDED_VISITS,
    "spots": schemas.SPOTS,
    "districts": schemas.DISTRICTS,
    "provinces": schemas.PROVINCES,
    "history_lines": schemas.HISTORY_LINES,
    "visitor_pages": schemas.VISITOR_PAGES,
    "forecast_responses": schemas.FORECAST_RESPONSES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


@dataclass(frozen=True)
class Inputs:
    """The two raw tables and three lookup tables from which every model is built."""

    weather: DataFrame
    visits: DataFrame
    spots: DataFrame
    districts: DataFrame
    provinces: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        """Read the inputs from ``data_dir``."""
        return cls(
            *read_tables(
                spark, data_dir, "weather", "visits", "spots", "districts", "provinces"
            )
        )

    def feed_days(self) -> set[date]:
        """Return the days for which both raw tables have rows."""
        forecast_days = self.weather.selectExpr(
            "to_date(forecast_ts) AS day", "true AS is_forecast"
        )
        all_days = forecast_days.union(
            self.visits.selectExpr("visit_date", "false")
        ).dropna()
        coverage = all_days.groupBy("day").agg(
            (F.max("is_forecast") & ~F.min("is_forecast")).alias("has_both")
        )
        return collect_distinct_days(coverage.filter("has_both"), "day")

    def on_days(self, days: Iterable[date]) -> "Inputs":
        """Return a copy with both raw tables filtered to ``days``, before any join."""
        days = set(days)
        return replace(
            self,
            weather=self.weather.filter(on_days("to_date(forecast_ts)", days)),
            visits=self.visits.filter(on_days("visit_date", days)),
        )
