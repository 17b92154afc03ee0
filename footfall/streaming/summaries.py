"""Running aggregations over the forecast stream. None of them drops late data."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas
from footfall.functions.dates import week_start
from footfall.functions.weather import is_plausible, is_wet, null_if_implausible
from footfall.operators.calendar import collect_distinct_days
from footfall.operators.joins import join_lookup
from footfall.operators.rows import union_by_name
from footfall.plans.dimension import get_spot_place_keys
from footfall.schemas import DATE, DOUBLE, INT, LONG, MEASURES, TEXT, TIMESTAMP
from footfall.storage import files
from footfall.storage.scratch import scratch_tables
from footfall.storage.tables import BatchId, DailyTable, LoadTable
from footfall.storage.warehouse import Warehouse
from footfall.streaming.landing import LandingZone, start, start_foreach_batch

# Maximum gap between consecutive rainy forecasts in the same rain spell.
SPELL_GAP = timedelta(hours=36)

LATEST_FORECASTS = schemas.schema(
    schemas.schema(spot_name=TEXT, forecast_ts=TIMESTAMP, loaded_at=TIMESTAMP),
    schemas.READINGS,
    forecast_rows=LONG,
)
WEEKLY_WEATHER = schemas.schema(
    district_code=TEXT,
    week_start=DATE,
    forecast_rows=LONG,
    wet_rows=LONG,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
    mean_temperature=DOUBLE,
    temperature_rows=LONG,
)
RAIN_SPELLS = schemas.schema(
    spot_name=TEXT,
    spell_start=TIMESTAMP,
    spell_end=TIMESTAMP,
    forecast_rows=LONG,
    max_precip_prob=INT,
    end_date=DATE,
)


def forecast_board(warehouse: Warehouse) -> LoadTable:
    """Return the table holding the latest forecast for each spot."""
    return warehouse.load_table("forecast_board", LATEST_FORECASTS)


def weekly_weather(warehouse: Warehouse) -> DailyTable:
    """Return the table of weather aggregates per district and week."""
    return warehouse.daily_table("weekly_weather", WEEKLY_WEATHER, "week_start")


def rain_spells(warehouse: Warehouse) -> DailyTable:
    """Return the table of rain spells per spot, including ongoing ones, partitioned by end date."""
    return warehouse.daily_table("rain_spells", RAIN_SPELLS, "end_date")


def start_latest_forecasts(
    warehouse: Warehouse, weather: LandingZone, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``forecast_board`` table. Ties are broken by latest ``loaded_at``, then by highest readings.

    The state holds one row per spot. A run updates nearly all spots, so each batch overwrites the whole table.
    """
    latest_df = (
        weather.stream(warehouse.spark, schemas.LANDED_WEATHER)
        .dropna(subset=["spot_name", "forecast_ts"])
        .groupBy("spot_name")
        .agg(
            F.max(F.struct("forecast_ts", "loaded_at", *MEASURES)).alias("newest"),
            F.count("*").alias("forecast_rows"),
        )
        .select("spot_name", "newest.*", "forecast_rows")
    )
    table = forecast_board(warehouse)
    writer = latest_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, batch_id: table.overwrite(batch_df)
    )
    return start(writer, warehouse, "forecast_board", interval)


def start_weekly_weather(
    warehouse: Warehouse, weather: LandingZone, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``weekly_weather`` table. A forecast counts once for each district that lists its spot.

    Each batch is pre-aggregated by spot and week, joined to the lookup tables (which must already be loaded) and
    merged into the affected week partitions, so no state store is needed to handle late data.
    """
    table = weekly_weather(warehouse)
    spot_districts = get_spot_place_keys(
        warehouse.spots.read(), warehouse.districts.read()
    ).select("spot_name", "district_code")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        updates_df = join_lookup(batch_df, spot_districts.distinct(), "spot_name").drop(
            "spot_name"
        )
        weeks = collect_distinct_days(batch_df, "week_start")
        table.rewrite_days(
            weeks,
            lambda stored_df: merge_weekly_summaries(
                stored_df.unionByName(updates_df), "district_code"
            ),
            batch_id,
        )

    forecasts = weather.stream(warehouse.spark, schemas.LANDED_WEATHER).dropna(
        subset=["spot_name", "forecast_ts"]
    )
    projected_df = forecasts.select(
        "spot_name", "forecast_ts", "temperature", "precip_prob"
    )
    return start_foreach_batch(
        projected_df,
        process_batch,
        warehouse,
        "weekly_weather",
        interval,
        reduce=aggregate_spot_weeks,
    )


def start_rain_spells(
    warehouse: Warehouse, weather: LandingZone, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``rain_spells`` table. A late row can extend a spell or merge two spells.

    A session window would have to drop late rows or keep every spell in state. Instead, each batch is merged with
    only the stored spells for the same spots that could be within the gap, and only changed partitions are rewritten.
    """
    spark = warehouse.spark
    table = rain_spells(warehouse)
    metadata_path = f"{table.path}/_longest.json"

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        max_spell_days = files.read_json_metadata(spark, metadata_path).get("days", 0)
        candidates_df = table.read(
            _get_candidate_end_dates(
                table.days(),
                collect_distinct_days(batch_df, "end_date"),
                max_spell_days,
            )
        )
        existing_df = join_lookup(
            candidates_df,
            batch_df.select("spot_name").distinct(),
            "spot_name",
            "left_semi",
        )
        with scratch_tables(spark, "spells") as materialize:
            changes_df = materialize(
                _compute_net_changes(
                    _with_sign(merge_spells(existing_df.unionByName(batch_df)), 1),
                    _with_sign(existing_df, -1),
                )
            )
            max_days_by_date = dict(
                changes_df.groupBy("end_date")
                .agg(F.max(F.datediff("spell_end", "spell_start")))
                .collect()
            )
            files.write_note(
                spark,
                metadata_path,
                {"days": max([max_spell_days, *max_days_by_date.values()])},
            )
            table.rewrite_days(
                max_days_by_date,
                lambda stored_df: _compute_net_changes(
                    _with_sign(stored_df, 1), changes_df
                ).drop("sign"),
                batch_id,
            )

    rainy = (
        weather.stream(warehouse.spark, schemas.LANDED_WEATHER)
        .select("spot_name", "forecast_ts", "precip_prob")
        .dropna()
        .filter(is_wet() & is_plausible("precip_prob"))
    )
    return start_foreach_batch(
        rainy,
        process_batch,
        warehouse,
        "rain_spells",
        interval,
        reduce=aggregate_daily_spells,
    )


def aggregate_spot_weeks(forecasts: DataFrame) -> DataFrame:
    """Aggregate forecasts into one summary per spot and week."""
    temperature = null_if_implausible("temperature")
    row_summaries = forecasts.select(
        "spot_name",
        week_start(F.to_date("forecast_ts")).alias("week_start"),
        F.lit(1).alias("forecast_rows"),
        F.when(is_wet(), 1).otherwise(0).alias("wet_rows"),
        *(
            temperature.alias(f"{statistic}_temperature")
            for statistic in ("min", "max", "mean")
        ),
        temperature.isNotNull().cast("int").alias("temperature_rows"),
    )
    return merge_weekly_summaries(row_summaries, "spot_name")


def merge_weekly_summaries(summaries: DataFrame, key_col: str) -> DataFrame:
    """Merge partial weekly summaries into one row per ``key_col`` value and week."""
    return summaries.groupBy(key_col, "week_start").agg(
        F.sum("forecast_rows").alias("forecast_rows"),
        F.sum("wet_rows").alias("wet_rows"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.expr(
            "try_divide(sum(mean_temperature * temperature_rows), sum(temperature_rows)) AS mean_temperature"
        ),
        F.sum("temperature_rows").alias("temperature_rows"),
    )


def aggregate_daily_spells(rainy: DataFrame) -> DataFrame:
    """Aggregate rainy forecasts into one spell per spot and day. Safe because a day is shorter than ``SPELL_GAP``."""
    return rainy.groupBy("spot_name", F.to_date("forecast_ts").alias("end_date")).agg(
        F.min("forecast_ts").alias("spell_start"),
        F.max("forecast_ts").alias("spell_end"),
        F.count("*").alias("forecast_rows"),
        F.max("precip_prob").alias("max_precip_prob"),
    )


def merge_spells(spells: DataFrame) -> DataFrame:
    """Merge each spot's spells that overlap or are within ``SPELL_GAP``. Even a hot key has at most two rows per day."""
    window = Window.partitionBy("spot_name").orderBy("spell_start")
    merge_cutoff = (
        F.max("spell_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + SPELL_GAP
    )
    flagged_df = spells.withColumn("opens", F.col("spell_start") > merge_cutoff)
    merged_df = (
        flagged_df.withColumn("spell_no", F.count_if("opens").over(window))
        .groupBy("spot_name", "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("forecast_rows").alias("forecast_rows"),
            F.max("max_precip_prob").alias("max_precip_prob"),
        )
    )
    return merged_df.drop("spell_no").withColumn("end_date", F.to_date("spell_end"))


def _get_candidate_end_dates(
    stored_dates: set[date], batch_dates: set[date], max_spell_days: int
) -> list[date]:
    """Return the stored end dates whose spells, at most ``max_spell_days`` long, could merge with the batch."""
    ordinals = sorted(day.toordinal() for day in batch_dates)
    gap_days = SPELL_GAP.days + 1
    return [
        end_date
        for end_date in stored_dates
        if bisect_left(ordinals, end_date.toordinal() - max_spell_days - gap_days)
        < bisect_right(ordinals, end_date.toordinal() + gap_days)
    ]


def _with_sign(spells: DataFrame, sign: int) -> DataFrame:
    return spells.withColumn("sign", F.lit(sign))


def _compute_net_changes(*signed_dfs: DataFrame) -> DataFrame:
    """Sum ``sign`` per spell and drop the spells that net to zero."""
    return (
        union_by_name(*signed_dfs)
        .groupBy(*RAIN_SPELLS.names)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
