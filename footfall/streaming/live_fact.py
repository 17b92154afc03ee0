"""Stream-stream join of forecasts and visitor counts into the live fact table.

A stream-stream join buffers every row in state, even if its entire join window falls within its own batch. Each
start therefore processes the backlog statelessly first and writes the matches for the interior of its time range.
Only rows near the boundaries of that range need to be buffered.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas
from footfall.functions.dates import to_utc_timestamp
from footfall.operators.joins import (
    join_large,
    join_lookup,
    replicate_for_salts,
    with_salt,
)
from footfall.operators.rows import repeat_rows, union_by_name
from footfall.plans.dimension import get_district_place_keys, count_listings_per_place
from footfall.plans.fact import (
    PLACE_DAY_KEY,
    prepare_visits,
    visits_with_place_key,
    prepare_forecasts,
)
from footfall.storage import files
from footfall.storage.partitions import empty_frame
from footfall.storage.tables import BatchId, LoadTable
from footfall.storage.warehouse import Warehouse
from footfall.streaming.hubs import ROW_ID, join_static, with_row_id
from footfall.streaming.landing import (
    LandingZone,
    checkpoint_folder,
    start,
    start_foreach_batch,
)

LIVE_FACT = schemas.schema(schemas.FACT, matched_at=schemas.TIMESTAMP)

_NAME, _BACKLOG = "live_fact", "live_fact_backlog"
_MICROS_PER_HOUR = 3_600_000_000
_FORECAST_SALT = "forecast_salt"
_COUNT_SALT = "count_salt"


def read_live_fact(warehouse: Warehouse) -> DataFrame:
    """Return the committed fact rows from both the streaming join and the backlog."""
    return _read_streamed_pairs(warehouse).unionByName(_backlog_table(warehouse).read())


def start_live_fact(
    warehouse: Warehouse,
    weather: LandingZone,
    visits: LandingZone,
    interval: str | None = None,
    wait_hours: int = 168,
    disorder: str = "1 day",
    salts: tuple[int, int] = (4, 2),
) -> StreamingQuery:
    """Append a fact row for each forecast and count whose ``loaded_at`` values are at most ``wait_hours`` apart.

    Each feed must arrive in ``loaded_at`` order, within the watermark delay ``disorder``, so that the join can
    evict expired rows from state. The lookup tables must already be loaded. Blocks until the backlog is processed.

    ``salts`` sets the number of salt buckets per place and day for the forecasts and the counts. Each bucket joins
    with every bucket on the other side, so a hot key is spread over as many tasks as the product of the two, and
    each side is replicated once per bucket of the other. The RocksDB state is keyed by salt, so the bucket counts
    cannot change after the first start.
    """
    _process_backlog(warehouse, weather, visits, wait_hours, disorder)
    periods = _get_backlog_periods(warehouse)
    needs_state = ~_in_periods(
        "loaded_at",
        [(lower, upper - wait_hours * _MICROS_PER_HOUR) for lower, upper in periods],
    )
    streams = _add_join_keys_and_salts(
        warehouse, weather, visits, *_get_initial_salts(warehouse, salts)
    )
    forecasts, counts = (stream.filter(needs_state) for stream in streams)
    forecasts = _with_watermark(forecasts, "forecast", disorder)
    counts = _with_watermark(counts, "count", disorder)
    # Interval arithmetic on instants is affected by DST in the session time zone. The instants are therefore
    # only used to bound the state, with a safety margin, and the local timestamps determine which rows match.
    in_window = _within_window("loaded_at", wait_hours) & _within_window(
        "instant", wait_hours + 2
    )
    joined_df = forecasts.join(
        counts, [*PLACE_DAY_KEY, _FORECAST_SALT, _COUNT_SALT]
    ).filter(in_window)
    fact_df = _to_fact_rows(joined_df).filter(~_in_periods("matched_at", periods))
    writer = fact_df.writeStream.format("parquet").option(
        "path", f"{warehouse.root}/{_NAME}"
    )
    return start(writer, warehouse, _NAME, interval)


def _process_backlog(
    warehouse: Warehouse,
    weather: LandingZone,
    visits: LandingZone,
    wait_hours: int,
    disorder: str,
) -> None:
    """Process the data that has landed since the last start in a separate streaming query."""
    spark = warehouse.spark
    combined_df = union_by_name(
        weather.stream(spark, schemas.LANDED_WEATHER).withColumn(
            "is_forecast", F.lit(True)
        ),
        visits.stream(spark, schemas.LANDED_VISITS).withColumn(
            "is_forecast", F.lit(False)
        ),
    )
    process_batch = partial(_process_backlog_batch, warehouse, wait_hours, disorder)
    start_foreach_batch(
        combined_df, process_batch, warehouse, _BACKLOG, None
    ).awaitTermination()


def _process_backlog_batch(
    warehouse: Warehouse, wait_hours: int, disorder: str, arrived: DataFrame, _: BatchId
) -> None:
    """Write the matches for the period in which no row from an earlier or later batch can match.

    The load name encodes the period, so the data and its period are committed atomically and retries are idempotent.
    """
    spark = warehouse.spark
    window_micros = wait_hours * _MICROS_PER_HOUR
    is_forecast = F.col("is_forecast")
    bounds = {"first": F.min("loaded_at"), "last": F.max("loaded_at")}
    bounds["complete"] = bounds["last"] - F.lit(disorder).cast("interval")
    by_feed = arrived.dropna(subset="loaded_at").groupBy(is_forecast)
    feed_stats = by_feed.agg(
        *(_to_micros(bound).alias(name) for name, bound in bounds.items())
    ).collect()
    if not feed_stats:
        return
    metadata_path = f"{checkpoint_folder(warehouse, _BACKLOG)}/arrivals.json"
    last_seen = files.read_json_metadata(spark, metadata_path).get(
        "last", min(feed.first for feed in feed_stats) - window_micros - 1
    )
    lower = last_seen + window_micros
    upper = min(feed.complete for feed in feed_stats) - 1
    if len(feed_stats) == 2 and upper - lower > window_micros:
        (last_matched,) = (
            _read_streamed_pairs(warehouse).agg(_to_micros(F.max("matched_at"))).first()
        )
        lower = max(
            lower,
            lower if last_matched is None else last_matched,
            *(end for _, end in _get_backlog_periods(warehouse)),
        )
        if upper - lower > window_micros:
            fact_df = _join_within_window(
                warehouse,
                arrived.filter(is_forecast),
                arrived.filter(~is_forecast),
                wait_hours,
            )
            _backlog_table(warehouse).add(
                fact_df.filter(_in_periods("matched_at", [(lower, upper)])),
                f"{lower}_{upper}",
            )
    files.write_note(
        spark,
        metadata_path,
        {"last": max(last_seen, *(feed.last for feed in feed_stats))},
    )


def _join_within_window(
    warehouse: Warehouse, weather: DataFrame, visits: DataFrame, wait_hours: int
) -> DataFrame:
    districts = warehouse.districts.read()
    listings = count_listings_per_place(warehouse.spots.read(), districts)
    forecasts = join_lookup(
        prepare_forecasts(weather, "loaded_at"), listings, "spot_name"
    )
    forecasts = forecasts.withColumnRenamed("loaded_at", "forecast_loaded_at")
    counts = visits_with_place_key(visits, districts, "loaded_at").withColumnRenamed(
        "loaded_at", "count_loaded_at"
    )
    return _to_fact_rows(
        join_large(forecasts, counts, PLACE_DAY_KEY).filter(
            _within_window("loaded_at", wait_hours)
        )
    )


def _to_fact_rows(joined_df: DataFrame) -> DataFrame:
    """Expand matches to one fact row per listing. This runs after the join so a forecast is buffered once per place."""
    matched_at = F.greatest("forecast_loaded_at", "count_loaded_at").alias("matched_at")
    return repeat_rows(joined_df, "listings").select(*schemas.FACT.names, matched_at)


def _read_streamed_pairs(warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    path = f"{warehouse.root}/{_NAME}"
    if not files.list_child_names(spark, path):
        return empty_frame(spark, LIVE_FACT)
    return spark.read.schema(LIVE_FACT).parquet(path)


def _backlog_table(warehouse: Warehouse) -> LoadTable:
    return warehouse.load_table(_BACKLOG, LIVE_FACT)


def _get_backlog_periods(warehouse: Warehouse) -> list[tuple[int, ...]]:
    return sorted(
        tuple(map(int, load_name.split("_")))
        for load_name in _backlog_table(warehouse).loads()
    )


def _in_periods(time_col: str, periods: list[tuple[int, ...]]) -> Column:
    """Check whether a local timestamp falls in any ``(lower, upper]`` period, given in epoch microseconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    bounds = [
        [epoch + F.expr(f"INTERVAL {micros:d} MICROSECONDS") for micros in period]
        for period in periods
    ]
    conditions = [
        F.when((F.col(time_col) > lower) & (F.col(time_col) <= upper), True)
        for lower, upper in bounds
    ]
    return F.coalesce(*conditions, F.lit(False))


def _to_micros(local_time: Column) -> Column:
    return F.unix_micros(to_utc_timestamp(local_time))


def _add_join_keys_and_salts(
    warehouse: Warehouse,
    weather: LandingZone,
    visits: LandingZone,
    forecast_salts: int,
    count_salts: int,
) -> tuple[DataFrame, DataFrame]:
    """Return both streams with ``place_key`` added, each salted and replicated across the other side's salts."""
    spark = warehouse.spark
    districts = warehouse.districts.read()
    forecasts = prepare_forecasts(
        with_row_id(weather.stream(spark, schemas.LANDED_WEATHER)), "loaded_at", ROW_ID
    )
    listings = count_listings_per_place(warehouse.spots.read(), districts)
    forecasts = join_static(forecasts, listings, "spot_name", forecast_salts)
    counts = prepare_visits(
        with_row_id(visits.stream(spark, schemas.LANDED_VISITS)), "loaded_at", ROW_ID
    )
    counts = join_static(
        counts, get_district_place_keys(districts), "district_code", count_salts
    )
    return (
        replicate_for_salts(
            with_salt(forecasts, F.col(ROW_ID), forecast_salts, _FORECAST_SALT),
            count_salts,
            _COUNT_SALT,
        ),
        replicate_for_salts(
            with_salt(counts, F.col(ROW_ID), count_salts, _COUNT_SALT),
            forecast_salts,
            _FORECAST_SALT,
        ),
    )


def _get_initial_salts(warehouse: Warehouse, salts: tuple[int, int]) -> list[int]:
    path = f"{checkpoint_folder(warehouse, _NAME)}/salts.json"
    if not files.read_json_metadata(warehouse.spark, path):
        files.write_note(warehouse.spark, path, {"salts": salts})
    return files.read_json_metadata(warehouse.spark, path)["salts"]


def _within_window(col_suffix: str, hours: int) -> Column:
    forecast_time = F.col(f"forecast_{col_suffix}")
    tolerance = F.expr(f"INTERVAL {hours:d} HOURS")
    return (F.col(f"count_{col_suffix}") >= forecast_time - tolerance) & (
        F.col(f"count_{col_suffix}") <= forecast_time + tolerance
    )


def _with_watermark(df: DataFrame, prefix: str, disorder: str) -> DataFrame:
    timestamped_df = df.withColumn(f"{prefix}_instant", to_utc_timestamp("loaded_at"))
    return timestamped_df.withColumnRenamed(
        "loaded_at", f"{prefix}_loaded_at"
    ).withWatermark(f"{prefix}_instant", disorder)
