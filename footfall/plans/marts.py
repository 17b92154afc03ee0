"""The marts: visitors and weather per district and day.

Each mart value is a mean over the fact table joined to the dimension on spot name. A spot listed k times
therefore has weight k squared, and a name shared by two districts mixes their counts. The joined rows are never
materialized: listings become weights, and rows are pre-aggregated into tallies (a sum and a count per value).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.functions.dates import season
from footfall.functions.keys import place_key
from footfall.functions.numbers import round_half_up
from footfall.functions.readings import (
    pack_readings,
    move_packed_columns_last,
    unpack_readings,
)
from footfall.operators.day_layout import DAY_PART, DayLayout
from footfall.operators.joins import (
    fits_broadcast,
    join_with_fanout,
    join_lookup,
    estimate_num_partitions,
)
from footfall.operators.rows import collapse_adjacent_rows, expand_collapsed_rows
from footfall.operators.tallies import (
    merge_tallies,
    compute_means,
    join_tallies,
    compute_tallies,
    tally_joined,
    scale_tallies,
    find_high_fanout_keys,
)
from footfall.plans.dimension import (
    with_short_place_names,
    spots_with_district,
    with_province_code,
)
from footfall.plans.fact import PLACE_DAY_KEY, visits_with_place_key, prepare_forecasts
from footfall.schemas import MEASURES
from footfall.sources.inputs import Inputs
from footfall.storage.scratch import Materializer

_VALUE_COLUMNS = ("visitors", *MEASURES)
_HOUR_KEY = ("visit_date", "forecast_hour")
_GRAIN_KEY = (*_HOUR_KEY, "visitor_type", "weekday_name")
_VISIT_COLUMNS = ("visitor_type", "visitors")
_INTEGER_COLUMNS = ("visitors", "sky_code", "humidity", "precip_prob")

# The visitor type mart plus the exact means needed to restate it, set only where they differ from the reported value.
RESTATABLE_SCHEMA = schemas.schema(
    schemas.BY_VISITOR_TYPE,
    **{f"exact_{name}": schemas.DOUBLE for name in _INTEGER_COLUMNS},
)

# In memory, tallies are about 100x the on-disk size of their raw rows.
_RAW_BYTES_PER_TASK = 2 * 1024**2


# Marts built from stored tables


def by_visitor_type(
    fact: DataFrame,
    spot_dim: DataFrame,
    integer_means: bool = False,
    layout: DayLayout | None = None,
    materialize: Materializer = lambda df: df,
    schema: StructType = schemas.BY_VISITOR_TYPE,
) -> DataFrame:
    """Compute mean visitors and rounded mean weather per district, day, forecast hour and visitor type.

    The fact table repeats a district's count for each of its spots, so the mean recovers it where a sum would
    overcount. ``integer_means`` truncates the means of integer columns toward zero, as some SQL warehouses do.

    With a ``layout``, the result is partitioned by day and each forecast's fact rows are shuffled as a single row.
    ``materialize`` is applied to the listings and district names of a large dimension, so that the broadcast
    decision uses their actual size. ``schema`` may also be ``RESTATABLE_SCHEMA``.
    """

    def pack_fact_rows(df: DataFrame) -> DataFrame:
        return pack_readings(
            collapse_adjacent_rows(df.select(*schemas.FACT.names), _VISIT_COLUMNS)
        )

    def repartition_and_unpack(df: DataFrame) -> DataFrame:
        return expand_collapsed_rows(
            unpack_readings(
                layout.deal(
                    move_packed_columns_last(df, "district_code"), "district_code"
                )
            ),
            _VISIT_COLUMNS,
        )

    listings = spot_dim.groupBy("spot_name", "district_code").agg(
        F.count("*").alias("weight")
    )
    listings = listings if fits_broadcast(listings) else materialize(listings)
    keys = ["district_code", *_GRAIN_KEY]
    if layout:
        tallies = tally_joined(
            fact,
            listings,
            "spot_name",
            [*keys, DAY_PART],
            _VALUE_COLUMNS,
            "left",
            repartition_and_unpack,
            pack_fact_rows,
        )
    else:
        tallies = tally_joined(
            fact, listings, "spot_name", keys, _VALUE_COLUMNS, "left"
        )
    district_names = spot_dim.select(
        *schemas.DISTRICTS.names, "province_code"
    ).distinct()
    district_names = (
        district_names
        if fits_broadcast(district_names)
        else materialize(district_names)
    )
    mart = _add_dimension_attributes(
        _compute_mart_values(tallies, integer_means), district_names, schema
    )
    return (
        layout.deal(mart, "district_code").drop(DAY_PART)
        if layout and not fits_broadcast(district_names)
        else mart
    )


def restate_means(by_type: DataFrame, integer_means: bool) -> DataFrame:
    """Recompute the means of ``RESTATABLE_SCHEMA`` rows for ``integer_means``, regardless of the original setting."""
    exact_means = by_type.withColumns(
        {name: F.coalesce(f"exact_{name}", name) for name in _INTEGER_COLUMNS}
    )
    return _format_means(exact_means, integer_means)


def district_total(by_type: DataFrame, layout: DayLayout | None = None) -> DataFrame:
    """Sum visitors across visitor types. The already rounded weather measures are averaged and rounded again.

    A day's count is repeated for each forecast hour, so it must never be summed across hours.
    With a ``layout``, the result is partitioned by day.
    """
    by_type = layout.deal(by_type, "district_code") if layout else by_type
    keys = [
        name
        for name in by_type.columns
        if name not in ("visitor_type", *_VALUE_COLUMNS)
    ]
    totals = by_type.groupBy(*keys).agg(
        F.sum("visitors").alias("total_visitors"),
        *(F.avg(measure).alias(measure) for measure in MEASURES),
    )
    return totals.drop(DAY_PART).withColumns(
        {measure: round_half_up(measure) for measure in MEASURES}
    )


def aggregate_district_daily(totals: DataFrame) -> DataFrame:
    """Aggregate the district total mart to one row per known district and day, so that each day counts once."""
    keys = [
        name
        for name in schemas.DISTRICT_DAILY.names
        if name in totals.columns and name not in _VALUE_COLUMNS
    ]
    # Inconsistent weekday names can split an hour across rows, so count distinct hours with a bitmask.
    distinct_hour_count = F.expr(
        "bit_count(bit_or(IF(total_visitors IS NULL, 0, shiftleft(1, forecast_hour))))"
    )
    return (
        totals.filter(F.col("district_code").isNotNull())
        .groupBy(*keys)
        .agg(
            F.try_divide(F.sum("total_visitors"), distinct_hour_count).alias(
                "visitors"
            ),
            *(F.avg(measure).alias(measure) for measure in MEASURES),
        )
    )


# Marts built directly from the inputs, without building the fact table


def build_by_visitor_type(inputs: Inputs) -> DataFrame:
    """Build the full visitor type mart from the inputs."""
    return _add_dimension_attributes(
        _compute_visitor_type_means(inputs),
        _get_district_names(inputs),
        schemas.BY_VISITOR_TYPE,
    )


def build_district_total(inputs: Inputs) -> DataFrame:
    """Build the full district total mart from the inputs."""
    return _add_dimension_attributes(
        district_total(_compute_visitor_type_means(inputs)),
        _get_district_names(inputs),
        schemas.DISTRICT_TOTAL,
    )


def build_district_daily(inputs: Inputs) -> DataFrame:
    """Build the full district daily table from the inputs."""
    daily = aggregate_district_daily(
        district_total(_compute_visitor_type_means(inputs))
    )
    return _add_dimension_attributes(
        daily, _get_district_names(inputs), schemas.DISTRICT_DAILY
    )


def model_by_visitor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitors and weather per district, day, forecast hour and visitor type from ``data_dir``."""
    return build_by_visitor_type(Inputs.read(spark, data_dir))


def model_district_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total visitors and weather per district, day and forecast hour from ``data_dir``."""
    return build_district_total(Inputs.read(spark, data_dir))


def model_district_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table for dashboards and analyses from ``data_dir``, with one row per district and day."""
    return build_district_daily(Inputs.read(spark, data_dir))


def _compute_visitor_type_means(inputs: Inputs) -> DataFrame:
    """Compute the visitor type mart without its dimension attributes.

    A forecast joins to the visits of every place where its spot name is listed and contributes to every district
    where it is listed. Nearly all names have only one or a few such place-district pairs. A high-fanout name
    would need a cross join of its districts, so its visits are aggregated first and then joined to each district.
    """
    districts = with_short_place_names(inputs.districts)
    listings = (
        spots_with_district(inputs.spots, districts)
        .filter(F.col("spot_name").isNotNull())
        .groupBy("spot_name", "district_code", place_key().alias("place_key"))
        .agg(F.count("*").alias("listings"))
    )
    forecasts = prepare_forecasts(inputs.weather)
    visits = visits_with_place_key(inputs.visits, districts)
    visits = compute_tallies(
        visits, [*PLACE_DAY_KEY, "visitor_type", "weekday_name"], ["visitors"]
    )

    high_fanout_keys = find_high_fanout_keys(
        inputs.spots.select("spot_name", "district_code").distinct(), "spot_name"
    )
    if high_fanout_keys is None:
        tallies = _tally_low_fanout_spots(forecasts, visits, listings)
    else:
        low_fanout_tallies = _tally_low_fanout_spots(
            forecasts,
            visits,
            join_lookup(listings, high_fanout_keys, "spot_name", "left_anti"),
        )
        tallies = low_fanout_tallies.unionByName(
            _tally_high_fanout_spots(forecasts, visits, high_fanout_keys, listings)
        )
    # Repartition once for this aggregation and the downstream district total and district daily aggregations.
    repartitioned = tallies.repartition(
        estimate_num_partitions(tallies, _RAW_BYTES_PER_TASK),
        "district_code",
        "visit_date",
    )
    return _compute_mart_values(
        merge_tallies(repartitioned, ["district_code", *_GRAIN_KEY])
    ).select("district_code", *_GRAIN_KEY, *_VALUE_COLUMNS)


def _tally_low_fanout_spots(
    forecasts: DataFrame, visits: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compute the tallies for spot names that are listed in only a few districts."""
    districts_by_spot = listings.groupBy("spot_name").agg(
        F.collect_list(F.struct("district_code", "place_key", "listings")).alias(
            "districts"
        )
    )
    sources = districts_by_spot.selectExpr("*", "explode(districts) AS source")
    place_district_pairs = sources.selectExpr(
        "spot_name", "source", "explode(districts) AS target"
    ).selectExpr(
        "spot_name",
        "source.place_key",
        "target.district_code",
        "double(source.listings) * target.listings AS weight",
    )
    weighted_forecasts = join_lookup(forecasts, place_district_pairs, "spot_name")
    hourly_tallies = compute_tallies(
        weighted_forecasts,
        ["district_code", *PLACE_DAY_KEY, "forecast_hour"],
        MEASURES,
        "weight",
    )
    return join_tallies(
        hourly_tallies, visits, PLACE_DAY_KEY, ["district_code", *_GRAIN_KEY]
    )


def _tally_high_fanout_spots(
    forecasts: DataFrame, visits: DataFrame, spot_names: DataFrame, listings: DataFrame
) -> DataFrame:
    forecasts, listings = (
        join_lookup(df, spot_names, "spot_name") for df in (forecasts, listings)
    )
    hourly_tallies = compute_tallies(forecasts, ["spot_name", *_HOUR_KEY], MEASURES)
    place_tallies = scale_tallies(
        join_with_fanout(hourly_tallies, listings, "spot_name", _HOUR_KEY), "listings"
    )
    spot_tallies = merge_tallies(
        join_tallies(place_tallies, visits, PLACE_DAY_KEY, ["spot_name", *_GRAIN_KEY]),
        ["spot_name", *_GRAIN_KEY],
    )
    return scale_tallies(
        join_with_fanout(spot_tallies, listings, "spot_name", _GRAIN_KEY), "listings"
    ).drop("spot_name", "place_key")


def _compute_mart_values(tallies: DataFrame, integer_means: bool = False) -> DataFrame:
    return _format_means(
        compute_means(tallies, ["district_code", *_GRAIN_KEY], _VALUE_COLUMNS),
        integer_means,
    )


def _format_means(exact_means: DataFrame, integer_means: bool) -> DataFrame:
    """Round or truncate means for the mart, keeping each integer column's exact mean in ``exact_*`` where it differs."""
    means = exact_means.withColumns(
        {f"exact_{name}": F.col(name) for name in _INTEGER_COLUMNS}
    )
    if integer_means:
        means = means.withColumns(
            {
                name: F.col(name).cast("bigint").cast("double")
                for name in _INTEGER_COLUMNS
            }
        )
    means = means.withColumns({measure: round_half_up(measure) for measure in MEASURES})
    return means.withColumns(
        {f"exact_{name}": F.nullif(f"exact_{name}", name) for name in _INTEGER_COLUMNS}
    )


def _get_district_names(inputs: Inputs) -> DataFrame:
    return with_province_code(inputs.districts, inputs.provinces)


def _add_dimension_attributes(
    df: DataFrame, district_names: DataFrame, schema: StructType
) -> DataFrame:
    """Add the district attributes and season. Doing this last keeps the name columns out of the shuffles."""
    enriched = join_lookup(df, district_names, "district_code", "left")
    return enriched.withColumn("season", season("visit_date")).select(*schema.names)
