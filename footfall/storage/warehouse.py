"""Warehouse table definitions. All tables are stored under one root directory."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.operators.day_layout import NO_SHUFFLE_WRITE_CONF, is_clustered_by_day
from footfall.session import session_settings, run_concurrently
from footfall.sources.inputs import Inputs
from footfall.storage.scratch import scratch_folder
from footfall.storage.tables import DailyTable, LoadTable

# Response bodies are large and compress about 10x. Small row groups keep scans from buffering gigabytes at once.
_RESPONSE_LOG_OPTIONS = {"parquet.block.size": str(16 * 1024**2)}

# These columns have high cardinality per day and repeat in short runs, which compress only without dictionary encoding.
_DAY_FILE_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in (
        "spot_name",
        "district_code",
        "district_name",
        "visitors",
        "total_visitors",
        "exact_visitors",
    )
}

# ``course_id`` is populated for rows ingested from the feed. ``forecast_date`` is the partition column.
STORED_WEATHER = schemas.schema(
    schemas.RAW_WEATHER, course_id=schemas.LONG, forecast_date=schemas.DATE
)


def to_stored_weather(weather: DataFrame) -> DataFrame:
    """Project raw weather rows to the stored table's schema."""
    course_id = (
        F.col("course_id")
        if "course_id" in weather.columns
        else F.lit(None).cast("bigint")
    )
    forecast_date = F.to_date("forecast_ts").alias("forecast_date")
    return weather.select(
        *schemas.RAW_WEATHER.names, course_id.alias("course_id"), forecast_date
    )


def to_stored_visits(visits: DataFrame) -> DataFrame:
    """Project raw visitor rows to the stored table's schema."""
    return visits.select(*schemas.RAW_VISITS.names)


class Warehouse:
    """The tables maintained by the jobs. Each table is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

        self.provinces = self.load_table("provinces", schemas.PROVINCES)
        self.districts = self.load_table("districts", schemas.DISTRICTS)
        self.spots = self.load_table("spots", schemas.SPOTS)

        self.visitor_pages = self._answer_log(
            "visitor_pages", schemas.VISITOR_PAGES, "request_date"
        )
        self.forecast_responses = self._answer_log(
            "forecast_responses", schemas.FORECAST_RESPONSES, "run_date"
        )
        self.visits = self.daily_table("visits", schemas.RAW_VISITS)
        self.weather = self.daily_table("weather", STORED_WEATHER, "forecast_date")
        self.saved_fetches = self.load_table(
            "saved_fetches", schemas.schema(fetch_id=schemas.LONG)
        )

        self.spot_dim = self.load_table("spot_dim", schemas.SPOT_DIM)
        self.visit_weather = self.daily_table("visit_weather", schemas.FACT)
        self.by_visitor_type = self.daily_table(
            "by_visitor_type", schemas.BY_VISITOR_TYPE
        )
        self.district_total = self.daily_table("district_total", schemas.DISTRICT_TOTAL)
        self.current_counts = self.daily_table("current_counts", schemas.CURRENT_COUNTS)
        self.clean_days = self.daily_table("clean_days", schemas.CLEAN_DAYS)
        self.visitor_model = self.load_table("visitor_model", schemas.VISITOR_MODEL)
        self.crowd_outlook = self.daily_table("crowd_outlook", schemas.CROWD_OUTLOOK)

        self.failed_fetches = self.daily_table(
            "quarantine/fetches", schemas.FETCH_OUTCOMES, "request_date"
        )
        self.rejected_answers = self.daily_table(
            "quarantine/answers", schemas.REJECTED_RESPONSES, "run_date"
        )
        self.rejected_lines = self.load_table(
            "quarantine/history_lines", schemas.REJECTED_LINES
        )
        self.undated_visits = self.load_table(
            "quarantine/undated_visits", schemas.RAW_VISITS
        )
        self.unusable_forecasts = self.load_table(
            "quarantine/unusable_forecasts", schemas.INVALID_FORECASTS
        )
        self.unusable_visits = self.load_table(
            "quarantine/unusable_visits", schemas.INVALID_VISITS
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage for a trial run."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def daily_table(
        self, name: str, schema: StructType, date_column: str = "visit_date"
    ) -> DailyTable:
        """Return a date-partitioned table under the warehouse root."""
        return DailyTable(
            self.spark, f"{self.root}/{name}", schema, date_column, **_DAY_FILE_OPTIONS
        )

    def load_table(self, name: str, schema: StructType) -> LoadTable:
        """Return a table partitioned by load name under the warehouse root."""
        return LoadTable(self.spark, f"{self.root}/{name}", schema)

    def replace_lookups(self, **lookups: DataFrame) -> None:
        """Overwrite the given lookup tables: any of ``provinces``, ``districts`` and ``spots``."""
        tables = {
            "provinces": self.provinces,
            "districts": self.districts,
            "spots": self.spots,
        }
        run_concurrently(
            self.spark,
            *(partial(tables[name].overwrite, df) for name, df in lookups.items()),
        )

    def import_lookups(self, inputs: Inputs) -> None:
        """Overwrite all three lookup tables from ``inputs``."""
        self.replace_lookups(
            provinces=inputs.provinces, districts=inputs.districts, spots=inputs.spots
        )

    def import_inputs(self, inputs: Inputs) -> None:
        """Overwrite the lookups and both raw tables from ``inputs``, such as when migrating from another system."""

        def overwrite_table(table: DailyTable, df: DataFrame) -> None:
            with session_settings(self.spark, NO_SHUFFLE_WRITE_CONF):
                table.overwrite(df, dealt=is_clustered_by_day(df, table.date_column))

        run_concurrently(
            self.spark,
            lambda: self.import_lookups(inputs),
            lambda: overwrite_table(self.weather, to_stored_weather(inputs.weather)),
            lambda: overwrite_table(self.visits, to_stored_visits(inputs.visits)),
        )

    def feed_days(self) -> set[date]:
        """Return the dates for which both raw tables have rows."""
        return (self.visits.days() & self.weather.days()) - {None}

    def on_days(self, days: Iterable[date] | None = None) -> Inputs:
        """Read the lookup tables and the raw tables, optionally limiting the raw rows to ``days``."""
        days = None if days is None else set(days)
        return self.with_lookups(self.weather.read(days), self.visits.read(days))

    def with_lookups(self, weather: DataFrame, visits: DataFrame) -> Inputs:
        """Build ``Inputs`` from the given raw DataFrames and the stored lookup tables."""
        return Inputs(
            weather,
            visits,
            self.spots.read(),
            self.districts.read(),
            self.provinces.read(),
        )

    def tables(self) -> dict[str, DailyTable | LoadTable]:
        """Return the tables maintained by the batch jobs, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, DailyTable | LoadTable)
        }

    def publish_views(self) -> None:
        """Register each table's current contents as a temporary view of the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def compact(self, days: Iterable[date]) -> None:
        """Compact small files for ``days`` in the tables that are written by appending."""
        days = set(days)
        append_tables = (
            self.visitor_pages,
            self.forecast_responses,
            self.visits,
            self.weather,
            self.visit_weather,
        )
        run_concurrently(
            self.spark, *(partial(table.compact, days) for table in append_tables)
        )

    def _answer_log(
        self, name: str, schema: StructType, date_column: str
    ) -> DailyTable:
        return DailyTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            date_column,
            **_RESPONSE_LOG_OPTIONS,
        )
