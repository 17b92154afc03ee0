"""Find the nearest indoor spot for rainy days, by great-circle distance and by travel time along the courses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.network import INDOOR, OUTDOOR
from footfall.operators.joins import join_lookup
from footfall.operators.proximity import find_nearest_neighbours
from footfall.operators.rows import union_by_name
from footfall.sources.inputs import read_table
from footfall.storage.scratch import materialize, scratch_scope, scratch_tables

_GAP_KEY = ["course_id", "gap"]
_STRETCH = ["course_id", "stretch"]


def find_nearest_indoor(spots: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """For each outdoor spot and position, return the nearest indoor spot and the indoor count within the radius."""
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    # The lookup table uses (0, 0) as a placeholder for unknown coordinates.
    valid_coords = (
        longitude.between(-180, 180)
        & latitude.between(-90, 90)
        & ((longitude != 0) | (latitude != 0))
    )
    points = spots.filter(
        F.col("spot_name").isNotNull() & valid_coords
    ).withColumnRenamed("spot_name", "name")
    outdoor, indoor = (
        points.filter(F.col("indoor_flag") == flag) for flag in (OUTDOOR, INDOOR)
    )
    nearest = find_nearest_neighbours(outdoor, indoor, radius_km)
    return nearest.withColumnsRenamed(
        {"name": "spot_name", "nearest": "indoor_name", "name_count": "indoor_count"}
    )


def compute_shelter_times(spots: DataFrame, stretch_gaps: int = 4096) -> DataFrame:
    """Return each spot's closest indoor spot by travel time over any legs, and that time. Ties are broken by name.

    Runs a multi-source shortest-path search from the shelters until convergence. Each iteration propagates routes
    along whole course stretches of up to ``stretch_gaps`` legs, so the iteration count depends on a route's
    transfers between courses rather than its length. An iteration processes only the stretches that contain an
    improved spot, and writes only the improved routes.
    """
    stops = spots.filter(F.col("spot_name").isNotNull())
    shelters = (
        stops.filter(F.col("indoor_flag") == INDOOR).select("spot_name").distinct()
    )
    improved = shelters.withColumn("route", _make_route(F.lit(0), F.col("spot_name")))
    spark = spots.sparkSession
    reader = spots.sparkSession.read.schema(improved.schema)
    with scratch_tables(spark, "legs") as checkpoint, scratch_scope(
        spark, "routes"
    ) as scratch_dir:
        endpoints = checkpoint(_get_leg_endpoints(stops, stretch_gaps))
        iteration_paths = []
        while True:
            iteration_paths.append(f"{scratch_dir}/{len(iteration_paths)}")
            improved.write.parquet(iteration_paths[-1])
            frontier, known = reader.parquet(iteration_paths[-1]), reader.parquet(
                *iteration_paths
            )
            if frontier.isEmpty():
                break
            improved = _filter_improved_routes(
                _expand_routes(frontier, endpoints), known
            )
        best = (
            union_by_name(stops.select("spot_name"), known)
            .groupBy("spot_name")
            .agg(F.min("route").alias("route"))
        )
        times = best.selectExpr(
            "spot_name",
            "route.minutes AS shelter_minutes",
            "route.shelter AS shelter_name",
        )
        return materialize(times, "shelter")


def nearest_indoor_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest indoor spot within five kilometres of each outdoor spot in ``data_dir``."""
    return find_nearest_indoor(read_table(spark, data_dir, "spots"))


def minutes_to_shelter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the travel time to an indoor spot from each spot in ``data_dir``."""
    return compute_shelter_times(read_table(spark, data_dir, "spots"))


def _get_leg_endpoints(stops: DataFrame, stretch_gaps: int) -> DataFrame:
    """Return the spots on either side of each gap between consecutive stop orders, with their cumulative ``minute``.

    When a stop order repeats, every spot before a gap has a leg to every spot after it. Storing only the
    endpoints avoids this cross product: within a contiguous ``stretch``, the travel time between a spot before
    one gap and a spot after the same or a later gap is the difference of their ``minute`` values.
    """
    order = F.col("stop_order").cast("bigint")
    ordered_stops = stops.filter(order.isNotNull())
    endpoints = union_by_name(
        ordered_stops.select(
            "course_id",
            (order + 1).alias("gap"),
            "spot_name",
            F.lit(False).alias("after"),
        ),
        ordered_stops.filter(F.col("travel_minutes") >= 0).select(
            "course_id",
            order.alias("gap"),
            "spot_name",
            F.lit(True).alias("after"),
            "travel_minutes",
        ),
    )
    gaps = endpoints.groupBy(*_GAP_KEY).agg(
        F.min("travel_minutes").alias("quickest"), F.bool_and("after").alias("dead_end")
    )
    traversable_gaps = gaps.filter(F.col("quickest").isNotNull() & ~F.col("dead_end"))
    bucket = F.floor(F.col("gap") / stretch_gaps)
    bucket_window = Window.partitionBy("course_id", bucket).orderBy("gap")
    gap_offsets = traversable_gaps.select(
        *_GAP_KEY,
        F.struct(bucket, F.col("gap") - F.row_number().over(bucket_window)).alias(
            "stretch"
        ),
        (F.sum("quickest").over(bucket_window) - F.col("quickest")).alias("start"),
    )
    minute = F.col("start") + F.coalesce("travel_minutes", F.lit(0))
    grouped = join_lookup(endpoints, gap_offsets, _GAP_KEY).groupBy(
        *_GAP_KEY, "stretch", "after", "spot_name"
    )
    return grouped.agg(F.min(minute).alias("minute"))


def _expand_routes(routes: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Propagate routes in both directions along their stretches and return the candidate routes for each spot."""
    is_after, minute = F.col("after"), F.col("minute")
    active_stretches = (
        join_lookup(endpoints, routes, "spot_name", "left_semi")
        .select(*_STRETCH)
        .distinct()
    )
    endpoints = join_lookup(endpoints, active_stretches, _STRETCH, "left_semi")
    gap_routes = (
        join_lookup(endpoints, routes, "spot_name", "left")
        .groupBy(*_GAP_KEY, "stretch")
        .agg(
            F.min(F.when(~is_after, _extend_route("route", -minute))).alias("onward"),
            F.min(F.when(is_after, _extend_route("route", minute))).alias("backward"),
        )
    )
    stretch_window = Window.partitionBy(*_STRETCH)
    propagated = gap_routes.select(
        *_GAP_KEY,
        F.min("onward").over(stretch_window.orderBy("gap")).alias("onward"),
        F.min("backward").over(stretch_window.orderBy(F.desc("gap"))).alias("backward"),
    )
    candidate = F.when(is_after, _extend_route("onward", minute)).otherwise(
        _extend_route("backward", -minute)
    )
    reachable_gaps = propagated.dropna(how="all", subset=["onward", "backward"])
    return join_lookup(endpoints, reachable_gaps, _GAP_KEY).select(
        "spot_name", candidate.alias("offer")
    )


def _filter_improved_routes(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Return each spot's best candidate route if it improves on every known route for that spot."""
    best = candidates.dropna().groupBy("spot_name").agg(F.min("offer").alias("offer"))
    is_dominated = (F.col("spot_name") == F.col("known_name")) & (
        F.col("route") <= F.col("offer")
    )
    improved = join_lookup(
        best,
        known.withColumnRenamed("spot_name", "known_name"),
        is_dominated,
        "left_anti",
    )
    return improved.withColumnRenamed("offer", "route")


def _make_route(minutes: Column, shelter: Column) -> Column:
    """Build a route struct. Routes sort by travel time and then by shelter name, so the minimum is the best route."""
    return F.struct(minutes.cast("bigint").alias("minutes"), shelter.alias("shelter"))


def _extend_route(column_name: str, minutes: Column) -> Column:
    route = F.col(column_name)
    return F.when(
        route.isNotNull(), _make_route(route["minutes"] + minutes, route["shelter"])
    )
