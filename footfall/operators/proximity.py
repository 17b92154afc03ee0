"""Fixed-radius nearest neighbour search over named points, anywhere on the globe.

Points are partitioned into the tiles of a 3D grid, which has no discontinuity at the poles or the antimeridian,
and dense tiles are subdivided. A tile that is still dense at a width of one radius gains little from further
spatial partitioning, so it is hash-partitioned into blocks of bounded size. Within a block, nearby origins are
grouped to accept or prune most targets in bulk, which avoids an all-pairs comparison even in a dense town.
"""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_lookup
from footfall.operators.rows import union_by_name
from footfall.storage.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_KM = 6371.0
POINT_COLUMNS = ["name", "longitude", "latitude"]

_AXES = ["x", "y", "z"]
_TILE_KEY = [f"tile_{axis}" for axis in _AXES]
# Tile widths as multiples of the search radius. Each must divide the previous one.
_TILE_RADII = (16, 4, 1)
_TIE_DECIMALS = 6
_MAX_BRUTE_FORCE_PAIRS = 50_000


def find_nearest_neighbours(
    origins: DataFrame, targets: DataFrame, radius_km: float, block_size: int = 50_000
) -> DataFrame:
    """For each distinct origin, search for targets with a different name within ``radius_km`` (great-circle distance).

    Both inputs have ``name``, ``longitude`` and ``latitude``. The result adds the ``nearest`` name, its ``distance_km``
    and ``name_count``, the number of distinct names in range. Ties to the millimetre are broken by name order.
    """
    points = _to_cartesian(origins, targets)
    results = []
    parent_width = None
    for tile_width in _TILE_RADII:
        points = materialize(
            _assign_tiles(points, radius_km, tile_width, parent_width), "points"
        )
        block_counts = points.groupBy(*_TILE_KEY).agg(
            F.ceil(F.count_if("is_origin") / block_size).alias("shares"),
            F.ceil(F.count_if(~F.col("is_origin")) / block_size).alias("families"),
        )
        dense_tiles = block_counts.filter(F.greatest("shares", "families") > 1)
        if dense_tiles.isEmpty():
            return union_by_name(*results, _search_groups(points, _TILE_KEY, radius_km))
        results.append(
            _search_groups(
                join_lookup(points, dense_tiles, _TILE_KEY, "left_anti"),
                _TILE_KEY,
                radius_km,
            )
        )
        points = join_lookup(points, dense_tiles.filter("shares > 0"), _TILE_KEY)
        parent_width = tile_width
    return union_by_name(*results, _search_dense_tiles(points, radius_km, block_size))


def _to_cartesian(origins: DataFrame, targets: DataFrame) -> DataFrame:
    """Union and deduplicate the points, and add their 3D Cartesian coordinates."""
    points = (
        origins.selectExpr(*POINT_COLUMNS, "true AS is_origin")
        .union(targets.selectExpr(*POINT_COLUMNS, "false"))
        .distinct()
    )
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return points.withColumns(
        {
            axis: component * EARTH_RADIUS_KM
            for axis, component in zip(_AXES, unit_vector)
        }
    )


def _assign_tiles(
    points: DataFrame, radius_km: float, tile_width: int, parent_width: int | None
) -> DataFrame:
    """Assign each origin to its tile and replicate each target to every tile in range, within its parent tile if any."""
    buffer_cells = F.when(F.col("is_origin"), 0).otherwise(1)
    for axis, tile_col in zip(_AXES, _TILE_KEY):
        cell = F.floor(F.col(axis) / radius_km)
        min_tile = F.floor((cell - buffer_cells) / tile_width)
        max_tile = F.floor((cell + buffer_cells) / tile_width)
        if parent_width:
            splits = parent_width // tile_width
            min_tile = F.greatest(min_tile, F.col(tile_col) * splits)
            max_tile = F.least(max_tile, F.col(tile_col) * splits + splits - 1)
        points = points.withColumn(tile_col, F.explode(F.sequence(min_tile, max_tile)))
    return points.select(*POINT_COLUMNS, "is_origin", *_AXES, *_TILE_KEY)


def _search_dense_tiles(
    points: DataFrame, radius_km: float, block_size: int
) -> DataFrame:
    """Search dense tiles by pairing each hash bucket of origins (``share``) with each block of targets.

    Each name maps to one ``family`` per tile, so distinct name counts can be summed across families. Most families are
    one block of many names; a name with more than ``block_size`` points gets its own family, split into several blocks.
    """
    origins = points.filter("is_origin")
    targets = points.filter(~F.col("is_origin"))
    blocks_per_name = targets.groupBy(*_TILE_KEY, "name").agg(
        F.ceil(F.count("*") / block_size).alias("parts")
    )
    name_bucket = F.pmod(F.xxhash64("name"), "families").cast("string")
    targets = join_lookup(
        targets, blocks_per_name.filter("parts > 1"), [*_TILE_KEY, "name"], "left"
    ).withColumns(
        {
            "family": F.when(F.isnull("parts"), name_bucket).otherwise(
                F.concat(F.lit("only "), "name")
            ),
            "part": F.zeroifnull(F.pmod(F.xxhash64(*_AXES), "parts")),
        }
    )
    block_keys = [*_TILE_KEY, "family", "part"]
    origins = join_lookup(
        origins, targets.select(*block_keys).distinct(), _TILE_KEY, "left"
    )
    salted_points = union_by_name(
        origins.withColumn("share", F.pmod(F.xxhash64(*POINT_COLUMNS), "shares")),
        targets.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
        ),
    )
    candidate = F.when(
        F.isnotnull("nearest"),
        F.struct(F.round("distance_km", _TIE_DECIMALS), "nearest", "distance_km"),
    )
    return (
        _search_groups(salted_points, [*block_keys, "share"], radius_km, "family")
        .groupBy(*POINT_COLUMNS, "family")
        .agg(F.min(candidate).alias("best"), F.max("name_count").alias("name_count"))
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("best").alias("best"), F.sum("name_count").alias("name_count"))
        .select(*POINT_COLUMNS, "best.nearest", "best.distance_km", "name_count")
    )


def _search_groups(
    points: DataFrame, block_keys: list[str], radius_km: float, *extra_cols: str
) -> DataFrame:
    passthrough_cols = [*POINT_COLUMNS, *extra_cols]
    output_schema = f"{points.select(*passthrough_cols).schema.toDDL()}, nearest string, distance_km double, name_count long"
    return points.groupBy(*block_keys).applyInArrow(
        lambda block: _search_block(block, radius_km, passthrough_cols), output_schema
    )


# The code below runs on executors. It uses chord distances, which preserve the order of great-circle distances.
# Each point is an array row of x, y, z and the sort index of its name. Targets stay sorted by name.

_NAME_INDEX = 3


def _search_block(
    block: pa.Table, radius_km: float, passthrough_cols: list[str]
) -> pa.Table:
    """Search one block, bisecting its origins and pruning targets until few enough pairs remain for brute force."""
    max_chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    block = block.sort_by("name")
    names = pc.unique(block["name"])
    points = np.column_stack(
        [*(block[axis] for axis in _AXES), pc.index_in(block["name"], names)]
    )
    is_origin = block["is_origin"].to_numpy()
    origins = points[is_origin]
    targets = points[~is_origin]

    counts = np.zeros(len(origins), int)
    nearest = np.zeros(len(origins), int)
    distances_km = np.zeros(len(origins))
    stack = (
        [(np.arange(len(origins)), targets, _first_two_per_position(targets))]
        if len(origins)
        else []
    )
    while stack:
        origin_idx, count_candidates, nearest_candidates = stack.pop()
        group = origins[origin_idx]
        names_in_range, count_candidates, nearest_candidates = _prune_candidates(
            group, count_candidates, nearest_candidates, max_chord
        )
        counts[origin_idx] += len(names_in_range) - np.isin(
            group[:, _NAME_INDEX].astype(int), names_in_range
        )
        if (
            len(group) > 1
            and len(group) * (len(count_candidates) + len(nearest_candidates))
            > _MAX_BRUTE_FORCE_PAIRS
        ):
            widest_axis = np.ptp(group[:, :_NAME_INDEX], axis=0).argmax()
            halves = np.array_split(origin_idx[group[:, widest_axis].argsort()], 2)
            stack += [(half, count_candidates, nearest_candidates) for half in halves]
        elif len(nearest_candidates):
            counts[origin_idx] += _count_names_in_radius(
                group, count_candidates, max_chord
            )
            nearest[origin_idx], distances_km[origin_idx] = _find_nearest(
                group, nearest_candidates, max_chord
            )

    is_unmatched = counts == 0
    nearest_cols = {
        "nearest": names.take(pa.array(nearest, mask=is_unmatched)),
        "distance_km": pa.array(distances_km, mask=is_unmatched),
    }
    return pa.table(
        {name: block[name].filter(is_origin) for name in passthrough_cols}
        | nearest_cols
        | {"name_count": counts}
    )


def _first_two_per_position(targets: np.ndarray) -> np.ndarray:
    """Keep two targets per position: only the first can be nearest, or the second if the first has the origin's name."""
    order = np.lexsort(targets[:, :_NAME_INDEX].T)
    is_redundant = (
        targets[order[2:], :_NAME_INDEX] == targets[order[:-2], :_NAME_INDEX]
    ).all(axis=1)
    return np.delete(targets, order[2:][is_redundant], axis=0)


def _prune_candidates(
    group: np.ndarray,
    count_candidates: np.ndarray,
    nearest_candidates: np.ndarray,
    max_chord: float,
) -> tuple[np.ndarray, ...]:
    """Return the names in range of the whole group, other targets that may be in range, and those that may be nearest."""
    centroid = group.mean(axis=0, keepdims=True)
    group_radius = _chord_distances(centroid, group).max()
    chords = _chord_distances(centroid, count_candidates)[0]
    names = count_candidates[:, _NAME_INDEX].astype(int)
    names_in_range = np.unique(names[chords + group_radius <= max_chord])
    count_candidates = count_candidates[
        (chords - group_radius <= max_chord) & ~np.isin(names, names_in_range)
    ]
    if len(nearest_candidates):
        # At least one of the two nearest names differs from any origin's name, so the second bounds the search.
        chords = _chord_distances(centroid, nearest_candidates)[0]
        names = nearest_candidates[:, _NAME_INDEX]
        second_chord = chords[names != names[chords.argmin()]].min(initial=np.inf)
        nearest_candidates = nearest_candidates[
            chords - group_radius
            <= min(max_chord, second_chord + group_radius + 2 * 10**-_TIE_DECIMALS)
        ]
    return names_in_range, count_candidates, nearest_candidates


def _count_names_in_radius(
    group: np.ndarray, targets: np.ndarray, max_chord: float
) -> np.ndarray:
    # With coordinates relative to a point in the group, a matrix product is precise enough at this range and much faster.
    origin_xyz = group[:, :_NAME_INDEX] - group[0, :_NAME_INDEX]
    target_xyz = targets[:, :_NAME_INDEX] - group[0, :_NAME_INDEX]
    is_match = (
        2 * origin_xyz @ target_xyz.T - (target_xyz**2).sum(axis=1)
        >= (origin_xyz**2).sum(axis=1, keepdims=True) - max_chord**2
    )
    is_match &= group[:, [_NAME_INDEX]] != targets[:, _NAME_INDEX]
    name_starts = np.flatnonzero(np.diff(targets[:, _NAME_INDEX], prepend=-1))
    return np.logical_or.reduceat(is_match, name_starts, axis=1).sum(axis=1)


def _find_nearest(
    group: np.ndarray, targets: np.ndarray, max_chord: float
) -> tuple[np.ndarray, np.ndarray]:
    chords = _chord_distances(group, targets)
    is_match = (chords <= max_chord) & (
        group[:, [_NAME_INDEX]] != targets[:, _NAME_INDEX]
    )
    distances_km = np.where(
        is_match,
        2 * EARTH_RADIUS_KM * np.arcsin(chords / (2 * EARTH_RADIUS_KM)),
        np.inf,
    )
    nearest_idx = distances_km.round(_TIE_DECIMALS).argmin(axis=1)
    return (
        targets[nearest_idx, _NAME_INDEX],
        distances_km[np.arange(len(group)), nearest_idx],
    )


def _chord_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            (points[:, [axis]] - other_points[:, axis]) ** 2
            for axis in range(_NAME_INDEX)
        )
    )
