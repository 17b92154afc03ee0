"""Compare the generic operators with brute-force results on small random inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.operators.calendar import forward_fill, find_series_gaps, find_global_gaps
from footfall.operators.components import connected_components
from footfall.operators.fixed_effects import two_way_slope
from footfall.operators.joins import SALT, join_large, replicate_for_salts, with_salt
from footfall.operators.proximity import POINT_COLUMNS, find_nearest_neighbours
from footfall.operators.rows import repeat_rows, subtract_distinct
from footfall.operators.statistics import least_squares, pearson, spearman
from footfall.operators.tallies import (
    merge_tallies,
    compute_means,
    join_tallies,
    compute_tallies,
    tally_joined,
    scale_tallies,
)
from footfall.session import session_settings
from tests.builders import count_values, june_date
from tests.compare import assert_same_rows
from tests.settings import NO_BROADCAST


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_anti"])
def test_join_large_with_key_hash_matches_plain_join(spark, how):
    left_rows = [("a", 1, "x"), ("a", None, "y"), (None, 1, "z"), ("b", 2, "w")]
    left_df = spark.createDataFrame(left_rows, "k string, n int, l string")
    right_df = spark.createDataFrame(
        [("a", 1, "p"), ("a", 1, "q"), ("a", None, "r")], "k string, n int, r string"
    )
    assert count_values(join_large(left_df, right_df, ["k", "n"], how)) == count_values(
        left_df.join(right_df, ["k", "n"], how)
    )


def test_salting_distributes_hot_key_and_preserves_matches(spark):
    df = spark.range(300).selectExpr("id", "IF(id < 100, 0, id) AS key")
    lookup_df = spark.range(200).selectExpr("id AS key")
    is_hot_key = F.col("key") == 0
    joined_df = with_salt(df, F.col("id"), 4).join(
        replicate_for_salts(lookup_df, 4), ["key", SALT]
    )
    assert count_values(joined_df, "id") == Counter(range(200))
    assert len(count_values(joined_df.where(is_hot_key), SALT)) == 4


def test_salted_join_handles_different_hot_key_on_each_side(spark):
    left_df, right_df = (
        spark.range(60).selectExpr(
            f"id AS id{hot_key}", f"IF(id < 20, {hot_key}, id % 7) AS key"
        )
        for hot_key in (0, 1)
    )
    key = F.col("key")
    salted_left_df = replicate_for_salts(
        with_salt(left_df, F.col("id0"), 2, "a"), 2, "b"
    )
    salted_right_df = replicate_for_salts(
        with_salt(right_df, F.col("id1"), 2, "b"), 2, "a"
    )
    joined_df = salted_left_df.join(salted_right_df, ["key", "a", "b"])
    assert count_values(joined_df, "id0", "id1") == count_values(
        left_df.join(right_df, "key"), "id0", "id1"
    )
    assert len(count_values(joined_df.where(key < 2), "key", "a", "b")) == 8


def test_subtract_distinct_is_null_safe(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", 1), ("a", 1), (None, None), (None, 2)], "k string, n int"
    )
    existing_df = spark.createDataFrame(
        [("a", None), (None, None), ("b", 1)], "k string, n int"
    )
    assert count_values(subtract_distinct(df, existing_df)) == Counter(
        [("a", 1), (None, 2)]
    )


def test_means_from_tallies_match_weighted_join(spark):
    left_df = spark.range(90).selectExpr(
        "id % 4 AS key",
        "id % 3 AS weight",
        "id % 2 AS label",
        "nullif(id % 11, 5) AS x",
    )
    right_df = spark.range(25).selectExpr(
        "nullif(id * id % 7, 4) AS key", "IF(id % 7 IN (1, 6), NULL, id) AS y"
    )
    expected_df = (
        repeat_rows(left_df, "weight")
        .join(right_df, "key")
        .groupBy("label")
        .agg(F.avg("x"), F.avg("y"))
    )
    tallies_df = scale_tallies(
        compute_tallies(left_df, ["key", "label", "weight"], ["x"]), "weight"
    )
    joined_df = join_tallies(
        tallies_df, compute_tallies(right_df, ["key"], ["y"]), ["key"], ["label"]
    )
    assert_same_rows(
        compute_means(merge_tallies(joined_df, ["label"]), ["label"], ["x", "y"]),
        expected_df.toDF("label", "x", "y"),
    )


@pytest.mark.parametrize(("how", "settings"), [("left", {}), ("inner", NO_BROADCAST)])
def test_tally_joined_handles_key_skewed_on_both_sides(spark, how, settings):
    df = spark.range(90).selectExpr(
        "nullif(IF(id < 30, 0, id % 9), 8) AS key", "id % 2 AS label", "id AS x"
    )
    lookup_df = spark.range(15).selectExpr(
        "greatest(id - 9, 0) AS key", "id % 4 AS owner", "id % 3 + 1 AS weight"
    )
    joined_df = df.join(repeat_rows(lookup_df, "weight"), "key", how)
    with session_settings(spark, settings):
        result_df = tally_joined(df, lookup_df, "key", ["owner", "label"], ["x"], how)
        assert count_values(result_df) == count_values(
            compute_tallies(joined_df, ["owner", "label"], ["x"])
        )


def test_gap_detection_and_forward_fill(spark):
    df = spark.createDataFrame(
        [
            ("a", june_date(1)),
            ("a", june_date(2)),
            ("a", june_date(9)),
            ("b", june_date(5)),
        ],
        "s string, day date",
    )
    assert count_values(find_series_gaps(df, ["s"], "day")) == {
        ("a", june_date(3), june_date(8)): 1
    }
    assert set(count_values(find_global_gaps(df, "day"))) == {
        (june_date(3), june_date(4)),
        (june_date(6), june_date(8)),
    }
    filled = count_values(
        forward_fill(df.where("s = 'a'"), ["s"], "day", "valid", 2), "valid", "day"
    )
    assert sorted(
        (valid_date.day, source_date.day)
        for valid_date, source_date in filled.elements()
    ) == [(1, 1), (2, 2), (3, 2), (4, 2), (9, 9), (10, 9), (11, 9)]


def test_connected_components_on_long_shuffled_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2200)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "node long, other long")
    )
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(
        [*range(2000, 2200), 5000], 2000
    )
    assert count_values(components_df) == Counter(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def haversine_km(origin: tuple, target: tuple) -> float:
    lon1, lat1, lon2, lat2 = map(math.radians, (*origin[1:], *target[1:]))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def assert_nearest(
    actual_rows: list, origins: list[tuple], targets: list[tuple]
) -> None:
    assert sorted(row[:3] for row in actual_rows) == sorted(set(origins))
    for row in actual_rows:
        distances = [
            (haversine_km(row[:3], target), target[0])
            for target in targets
            if target[0] != row.name
        ]
        neighbours = sorted(
            (round(km, 6), name, km) for km, name in distances if km <= 5
        )
        assert row.name_count == len({name for _, name, _ in neighbours})
        assert (row.nearest, row.distance_km) == (
            (neighbours[0][1], pytest.approx(neighbours[0][2]))
            if neighbours
            else (None, None)
        )


@pytest.mark.parametrize("block_size", [1024, 3])
def test_nearest_neighbours_in_cluster_near_pole_and_across_antimeridian(
    spark, block_size
):
    rng = random.Random(2)

    def generate_points() -> list[tuple]:
        cluster = [
            (127 + rng.gauss(0, 0.03), 37 + rng.gauss(0, 0.03)) for _ in range(80)
        ]
        pole = [(rng.uniform(-180, 180), rng.uniform(89.93, 90)) for _ in range(15)]
        antimeridian = [
            (rng.choice((-1, 1)) * rng.uniform(179.95, 180), 0.0) for _ in range(15)
        ]
        coordinates = (
            cluster
            + pole
            + antimeridian
            + [(10.0, 10.0)] * 8
            + [(rng.uniform(-90, 0), -40.0)]
        )
        return [
            (rng.choice(("chain", f"n{rng.randrange(60)}")), *lon_lat)
            for lon_lat in coordinates
        ]

    origins = generate_points()
    targets = generate_points()
    dfs = (
        spark.createDataFrame(points * 2, POINT_COLUMNS)
        for points in (origins, targets)
    )
    assert_nearest(
        find_nearest_neighbours(*dfs, radius_km=5, block_size=block_size).collect(),
        origins,
        targets,
    )


def test_nearest_neighbours_in_dense_cluster_with_duplicate_coordinates(spark):
    rng = random.Random(9)

    def generate_points(count: int) -> list[tuple]:
        cluster = [
            (127 + rng.gauss(0, 0.04), 37 + rng.gauss(0, 0.04)) for _ in range(count)
        ]
        return [
            (f"n{rng.randrange(600)}", *lon_lat)
            for lon_lat in cluster + [(127.01, 37.01)] * (count // 2)
        ]

    origins = generate_points(900)
    targets = generate_points(700)
    dfs = (
        spark.createDataFrame(points, POINT_COLUMNS) for points in (origins, targets)
    )
    assert_nearest(
        find_nearest_neighbours(*dfs, radius_km=5).collect(), origins, targets
    )


def test_correlations_handle_ties_nulls_and_constant_columns(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(0, 50, 400), 1) * (rng.random(400) > 0.33)
    y = np.where(rng.random(400) < 0.1, np.nan, np.round(x / 40 + rng.normal(size=400)))
    mixed_pdf = pd.DataFrame({"x": x, "y": y})
    rows = [
        ("mixed", x, None if math.isnan(y) else y)
        for x, y in mixed_pdf.to_numpy().tolist()
    ]
    rows += [("constant", 0.1, float(n)) for n in range(7)]
    rows += [("few", 1.0, 1.0), ("few", 2.0, 3.0), ("none", 1.0, None)]
    df = spark.createDataFrame(rows, "kind string, x double, y double")
    for method, operator in {"pearson": pearson, "spearman": spearman}.items():
        actual = {
            kind: rest for kind, *rest in operator(df, ["kind"], "x", "y").collect()
        }
        expected = [mixed_pdf.y.count(), pytest.approx(mixed_pdf.corr(method).x.y)]
        assert actual == {
            "mixed": expected,
            "constant": [7, None],
            "few": [2, None],
            "none": [0, None],
        }


def test_least_squares_fits_each_group_and_returns_null_when_rank_deficient(spark):
    a, b, c, y = np.random.default_rng(4).normal(size=(4, 40))
    groups = {
        "sound": (a, b, c),
        "constant": (a, np.full(40, 0.1), c),
        "collinear": (a, b, 2 * a - b + 1),
    }
    rows = [
        (name, *map(float, row))
        for name, columns in groups.items()
        for row in zip(*columns, y)
    ]
    df = spark.createDataFrame(
        rows, "kind string, a double, b double, c double, y double"
    )
    actual = {
        kind: rest
        for kind, *rest in least_squares(df, ["kind"], "y", ["a", "b", "c"]).collect()
    }
    expected = np.linalg.lstsq(np.column_stack([np.ones(40), a, b, c]), y)[0]
    assert actual.pop("sound") == pytest.approx([40, *expected])
    assert actual == dict.fromkeys(
        ("constant", "collinear"), [40, None, None, None, None]
    )


def test_two_way_slope_matches_dummy_variable_regression(spark):
    rng = random.Random(5)
    panels = {
        "gappy": [
            (u, d, rng.random())
            for u in range(30)
            for d in range(12)
            if rng.random() < 0.5
        ],
        "staircase": [
            (u, u + step, rng.random()) for u in range(40) for step in range(3)
        ],
        "disconnected": [
            (u, d + 10 * (u % 2), rng.random()) for u in range(8) for d in range(4)
        ],
        "explained": [(u, d, 0.1 * u + 0.3 * d) for u in range(5) for d in range(6)],
        "single days": [(u, u, rng.random()) for u in range(4)],
    }
    noise = defaultdict(rng.random)
    rows = [
        (name, u, june_date(1) + timedelta(d), x, noise[u, d] - x)
        for name in panels
        for u, d, x in panels[name]
    ]
    df = spark.createDataFrame(
        rows, "panel string, unit int, day date, x double, y double"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = {
            name: rest
            for name, *rest in two_way_slope(
                df, "panel", "unit", "day", "x", "y"
            ).collect()
        }
    for name, panel in panels.items():
        units, days, x = map(np.array, zip(*panel))
        design_matrix = np.column_stack(
            [x, units[:, None] == np.unique(units), days[:, None] == np.unique(days)]
        )
        slope = np.linalg.lstsq(design_matrix, [noise[u, d] - x for u, d, x in panel])[
            0
        ][0]
        expected = (
            None if name in ("explained", "single days") else pytest.approx(slope)
        )
        assert actual[name] == [len(panel), len(set(units)), len(set(days)), expected]
