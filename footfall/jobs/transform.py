"""Transform the raw tables into the stored dimension, fact and marts.

The fact table is incremental. A day counts as loaded once it has any stored row, so late-arriving rows require a
backfill, while a missing day is loaded regardless of its age. The marts aggregate by day, so they are recomputed
only for days that changed and for days containing a spot whose listings changed.
"""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.audits.fact_rows import BEHIND, REVISED, detect_fact_drift
from footfall.functions.dates import days_between
from footfall.functions.keys import row_key
from footfall.operators.calendar import collect_distinct_days
from footfall.operators.day_layout import (
    DAY_BATCH_CONF,
    SUBSET_KEY_JOIN_CONF,
    NO_SHUFFLE_WRITE_CONF,
    plan_day_layout,
    aggregate_in_day_batches,
)
from footfall.operators.joins import join_lookup
from footfall.operators.rows import delete_insert, union_by_name
from footfall.plans.dimension import build_spot_dimension
from footfall.plans.fact import build_fact, plan_feed_layout, with_compact_lookups
from footfall.plans.marts import (
    RESTATABLE_SCHEMA,
    by_visitor_type,
    district_total,
    restate_means,
)
from footfall.session import session_settings, run_concurrently
from footfall.sources.inputs import Inputs
from footfall.storage import files
from footfall.storage.scratch import materialize, scratch_tables
from footfall.storage.tables import DailyTable, SchemaMismatchError
from footfall.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _MartState:
    """Pending mart refreshes, the current or pending mean type, and whether exact means are stored for all days."""

    owes_all_days: bool = True
    stale_days: set[date] = field(default_factory=set)
    integer_means: bool = False
    owes_restating: bool = False
    has_exact_means: bool = False


def transform(
    warehouse: Warehouse,
    inputs: Inputs | None = None,
    integer_means: bool | None = None,
) -> set[date]:
    """Append new days to the fact table, refresh the dimension and marts, and return the appended days.

    Handles both initial and incremental runs. Like the other jobs in this module, it reads the warehouse's
    raw and lookup tables unless ``inputs`` is provided.

    ``integer_means`` truncates the means of integer columns toward zero, as some SQL warehouses do. The setting
    persists across runs, and changing it restates all days of the marts so that they never mix both mean types.
    """
    days = append_new_fact_days(warehouse, inputs)
    if integer_means not in (None, _read_mart_state(warehouse).integer_means):
        _update_mart_state(warehouse, owes_restating=True, integer_means=integer_means)
    store_dimension(warehouse, inputs)
    refresh_marts(warehouse)
    return days


def backfill(
    warehouse: Warehouse, start: date, end: date, inputs: Inputs | None = None
) -> None:
    """Recompute the days from ``start`` to ``end`` to load late-arriving rows into the fact table and marts."""
    recompute_days(warehouse, days_between(start, end), inputs)


def catch_up(
    warehouse: Warehouse, days: Iterable[date], inputs: Inputs | None = None
) -> set[date]:
    """Recompute and return the already loaded ``days`` that have late-arriving or revised rows.

    Drift detection uses only counts and checksums. Days whose raw rows have since been lost are left unchanged.
    """
    days = set(days)
    with scratch_tables(warehouse.spark, "spots") as materialize_temp:
        raw_inputs = with_compact_lookups(
            (inputs or warehouse).on_days(days), materialize_temp
        )
        drift = detect_fact_drift(warehouse.visit_weather.read(days), raw_inputs)
        outdated_days = collect_distinct_days(
            drift.filter(F.col("status").isin(BEHIND, REVISED)), "visit_date"
        )
    recompute_days(warehouse, outdated_days, inputs)
    return outdated_days


def recompute_days(
    warehouse: Warehouse, days: Iterable[date], inputs: Inputs | None = None
) -> None:
    """Recompute ``days`` in the fact table and both marts to match a full build. Other fact days are unchanged."""
    replace_fact_days(warehouse, days, inputs)
    store_dimension(warehouse, inputs)
    refresh_marts(warehouse)


def rebuild(warehouse: Warehouse, inputs: Inputs | None = None) -> None:
    """Rebuild all four tables from scratch, for example after a schema change."""
    invalidate_marts(warehouse)
    store_fact(warehouse, inputs or warehouse.on_days())
    store_dimension(warehouse, inputs)
    refresh_marts(warehouse)


def store_fact(warehouse: Warehouse, inputs: Inputs) -> None:
    """Overwrite the fact table with a full build. Existing marts must be invalidated first."""
    with _prepare_fact_rows(warehouse, inputs) as (fact_df, is_day_partitioned):
        warehouse.visit_weather.overwrite(fact_df, is_day_partitioned)


def find_unloaded_days(warehouse: Warehouse, inputs: Inputs | None = None) -> set[date]:
    """Return the days that are present in both feeds but missing from the fact table."""
    feed_days, loaded_days = run_concurrently(
        warehouse.spark, (inputs or warehouse).feed_days, warehouse.visit_weather.days
    )
    return feed_days - loaded_days


def append_new_fact_days(
    warehouse: Warehouse, inputs: Inputs | None = None
) -> set[date]:
    """Atomically append new days to the fact table and return them. Existing rows are not modified."""
    days = find_unloaded_days(warehouse, inputs)
    raw_inputs = (inputs or warehouse).on_days(days)
    with _prepare_fact_rows(warehouse, raw_inputs) as (
        batch,
        is_day_partitioned,
    ), _fact_update(warehouse, batch, days):
        warehouse.visit_weather.append(batch, days=days, dealt=is_day_partitioned)
    return days


def replace_fact_days(
    warehouse: Warehouse, days: Iterable[date], inputs: Inputs | None = None
) -> None:
    """Overwrite ``days`` in the fact table with rows rebuilt from the current raw tables."""
    days = set(days)
    raw_inputs = (inputs or warehouse).on_days(days)
    with _prepare_fact_rows(warehouse, raw_inputs) as (
        batch,
        is_day_partitioned,
    ), _fact_update(warehouse, batch, days):
        warehouse.visit_weather.replace_days(batch, days, is_day_partitioned)


def upsert_fact(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch by deleting the fact rows with matching row keys and inserting the whole batch.

    The key starts with the date, so only the batch's days are read. ``refresh_marts`` or the next
    transform propagates the change to the marts.
    """
    days = collect_distinct_days(batch, "visit_date")
    with _fact_update(warehouse, batch, days):
        warehouse.visit_weather.rewrite_days(
            days, lambda existing: delete_insert(existing, batch, row_key())
        )


def validate_and_append_batch(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Append externally built fact rows if they match the table schema, and return a load summary.

    The single summary row reports whether the batch was ``accepted``, any mismatched columns, and the table's totals.
    """
    fact_table = warehouse.visit_weather
    mismatched_columns = []
    try:
        fact_table.check_schema(batch)
    except SchemaMismatchError as exc:
        log.warning("refused a batch: %s", exc)
        mismatched_columns = exc.columns
    else:
        days = collect_distinct_days(batch, "visit_date")
        with _fact_update(warehouse, batch, days):
            fact_table.append(batch, days=days)
    summary = fact_table.read().agg(
        F.lit(not mismatched_columns).alias("accepted"),
        F.lit(",".join(mismatched_columns)).alias("differing_columns"),
        F.count("*").alias("rows_after"),
        F.zeroifnull(F.sum("visitors")).alias("visitor_sum_after"),
    )
    return materialize(summary, "receipt")


def store_dimension(warehouse: Warehouse, inputs: Inputs | None = None) -> None:
    """Rebuild and overwrite the spot dimension."""
    lookups = inputs or warehouse.on_days([])
    warehouse.spot_dim.overwrite(
        build_spot_dimension(lookups.spots, lookups.districts, lookups.provinces)
    )


def invalidate_marts(warehouse: Warehouse) -> None:
    """Flag the marts for a full rebuild on the next refresh."""
    _update_mart_state(warehouse, owes_all_days=True)


def refresh_marts(warehouse: Warehouse) -> None:
    """Sync both marts with the stored fact and dimension, including changes left pending by earlier runs."""
    spot_dim = warehouse.spot_dim.read()
    _sync_listings(warehouse, spot_dim.drop("theme"))
    state = _read_mart_state(warehouse)
    if state.owes_all_days or (state.owes_restating and not state.has_exact_means):
        log.info("building the marts for all days")
        _write_marts(warehouse, spot_dim, None, state.integer_means)
        _update_mart_state(
            warehouse,
            owes_all_days=False,
            owes_restating=False,
            stale_days=set(),
            has_exact_means=True,
        )
        return
    if state.owes_restating:
        log.info("restating the marts for all days")
        _restate_mart_means(warehouse, state.integer_means)
    if days := state.stale_days:
        log.info("refreshing %d days of the marts", len(days))
        _write_marts(warehouse, spot_dim, days, state.integer_means)
    _update_mart_state(warehouse, owes_restating=False, stale_days=set())


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return daily row counts and sums for the four derived tables, to reconcile a run's output."""
    daily_tables = {
        "visit_weather": warehouse.visit_weather.read(),
        "by_visitor_type": warehouse.by_visitor_type.read(),
        "district_total": warehouse.district_total.read().withColumnRenamed(
            "total_visitors", "visitors"
        ),
    }
    combined = union_by_name(
        *(
            table.selectExpr(
                f"'{name}' AS table_name",
                "visit_date",
                "double(visitors)",
                "temperature",
            )
            for name, table in daily_tables.items()
        ),
        warehouse.spot_dim.read().selectExpr("'spot_dim' AS table_name"),
    )
    return combined.groupBy("table_name", "visit_date").agg(
        F.count("*").alias("row_count"),
        F.sum("visitors").alias("visitor_sum"),
        F.sum("temperature").alias("temperature_sum"),
    )


def job_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the data in ``data_dir`` into a new scratch warehouse and return its control totals."""
    inputs = Inputs.read(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    transform(warehouse, inputs)
    return compute_control_totals(warehouse)


@contextmanager
def _fact_update(
    warehouse: Warehouse, batch: DataFrame, days: set[date]
) -> Iterator[None]:
    """Validate the batch schema and mark its days stale before writing, so the marts still refresh after a crash."""
    warehouse.visit_weather.check_schema(batch)
    _mark_days_stale(warehouse, days)
    yield
    log.info("wrote %d days of the fact", len(days))


@contextmanager
def _prepare_fact_rows(
    warehouse: Warehouse, inputs: Inputs
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield the fact rows, valid only within the context, and whether they are already partitioned by day."""
    layout = plan_feed_layout(inputs)
    with scratch_tables(warehouse.spark, "spots") as materialize_temp, session_settings(
        warehouse.spark, SUBSET_KEY_JOIN_CONF
    ):
        yield build_fact(with_compact_lookups(inputs, materialize_temp), layout), bool(
            layout
        )


def _write_marts(
    warehouse: Warehouse,
    spot_dim: DataFrame,
    days: set[date] | None,
    integer_means: bool,
) -> None:
    """Overwrite ``days`` in both marts, or all days if ``None``."""
    fact_df = warehouse.visit_weather.read(days)
    layout = plan_day_layout(fact_df, "visit_date")
    with scratch_tables(warehouse.spark, "names") as materialize_temp:
        mart_df = by_visitor_type(
            fact_df,
            spot_dim,
            integer_means,
            layout,
            materialize_temp,
            RESTATABLE_SCHEMA,
        )
        _write_mart(_mart_with_exact_means(warehouse), mart_df, days, bool(layout))
    _write_total_mart(warehouse, days)


def _restate_mart_means(warehouse: Warehouse, integer_means: bool) -> None:
    """Switch all days of both marts to the requested mean type without reading the fact table."""
    mart = _mart_with_exact_means(warehouse)
    with session_settings(warehouse.spark, NO_SHUFFLE_WRITE_CONF):
        mart.overwrite(restate_means(mart.read(), integer_means), dealt=True)
    _write_total_mart(warehouse, None)


def _write_total_mart(warehouse: Warehouse, days: set[date] | None) -> None:
    """Roll up the stored visitor-type mart into the total mart for ``days``, or all days if ``None``."""
    by_type = warehouse.by_visitor_type.read(days)
    with session_settings(warehouse.spark, DAY_BATCH_CONF):
        if (
            totals := aggregate_in_day_batches(by_type, "visit_date", district_total)
        ) is not None:
            _write_mart(warehouse.district_total, totals, days, dealt=True)
        else:
            layout = plan_day_layout(by_type, "visit_date")
            _write_mart(
                warehouse.district_total,
                district_total(by_type, layout),
                days,
                bool(layout),
            )


def _write_mart(
    mart: DailyTable, df: DataFrame, days: set[date] | None, dealt: bool
) -> None:
    if dealt:
        # Sorting puts similar rows next to each other, which improves compression.
        df = df.sortWithinPartitions("visit_date", "district_code", "forecast_hour")
    if days is None:
        mart.overwrite(df, dealt)
    else:
        mart.replace_days(df, days, dealt)


def _mart_with_exact_means(warehouse: Warehouse) -> DailyTable:
    """Return the visitor-type mart, including the extra exact-mean columns stored in its files."""
    return warehouse.daily_table("by_visitor_type", RESTATABLE_SCHEMA)


def _sync_listings(warehouse: Warehouse, listings: DataFrame) -> None:
    """Mark days stale if they contain a spot whose listings differ from the marts' snapshot, then update it."""
    snapshot = warehouse.load_table("_mart_listings", listings.schema)
    if not _read_mart_state(warehouse).owes_all_days:
        combined = union_by_name(
            listings.withColumn("balance", F.lit(1)),
            snapshot.read().withColumn("balance", F.lit(-1)),
        )
        changes = (
            combined.groupBy(*listings.columns)
            .agg(F.sum("balance").alias("balance"))
            .filter("balance != 0")
        )
        with scratch_tables(warehouse.spark, "listings") as materialize_temp:
            changed_spots = materialize_temp(changes.select("spot_name"))
            if changed_spots.isEmpty():
                return
            affected_rows = join_lookup(
                warehouse.visit_weather.read(), changed_spots, "spot_name", "left_semi"
            )
            _mark_days_stale(
                warehouse, collect_distinct_days(affected_rows, "visit_date")
            )
    snapshot.overwrite(listings)


def _read_mart_state(warehouse: Warehouse) -> _MartState:
    metadata = files.read_json_metadata(
        warehouse.spark, f"{warehouse.root}/_marts.json"
    )
    stale_days = set(map(date.fromisoformat, metadata.get("stale_days", [])))
    return _MartState(**metadata | {"stale_days": stale_days})


def _update_mart_state(warehouse: Warehouse, **changes) -> None:
    state = replace(_read_mart_state(warehouse), **changes)
    metadata = vars(state) | {
        "stale_days": sorted(day.isoformat() for day in state.stale_days - {None})
    }
    files.write_note(warehouse.spark, f"{warehouse.root}/_marts.json", metadata)


def _mark_days_stale(warehouse: Warehouse, days: set[date]) -> None:
    _update_mart_state(
        warehouse, stale_days=_read_mart_state(warehouse).stale_days | days
    )
