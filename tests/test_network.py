"""Compare the course network algorithms with brute-force results on sample data and a random network with edge cases."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest

from footfall.network import INDOOR, OUTDOOR
from footfall.network.centrality import centrality, spot_centrality
from footfall.network.regions import touring_regions
from footfall.network.shelter import minutes_to_shelter, compute_shelter_times
from footfall.session import session_settings
from tests.builders import (
    count_values,
    write_data_folder,
    make_district,
    make_forecast,
    make_spot,
    table,
)
from tests.settings import NO_BROADCAST


@pytest.fixture(scope="module", params=["sample", "random"])
def data_dir(request, medium_data, tmp_path_factory) -> str:
    if request.param == "sample":
        return medium_data
    rng = random.Random(6)
    spots = [
        make_spot(
            None if rng.random() < 0.05 else f"spot {rng.randrange(400)}",
            rng.choice(
                [
                    None,
                    "unlisted",
                    *[f"{course * 2 + offset:05}" for offset in (0, 0, 0, 0, 1)],
                ]
            ),
            course_id=course,
            stop_order=rng.choice([None, order - 1, *[order] * 12]),
            travel_minutes=rng.choice([None, -1, 0, 0, *[5, 10, 15] * 5]),
            indoor_flag=rng.choice([INDOOR, None, *[OUTDOOR] * 8]),
        )
        for course, order in product(range(20), range(12))
    ]
    districts = [make_district(f"{n:05}", f"district {n % 58}") for n in range(60)]
    weather = [make_forecast(row["spot_name"]) for row in spots[:30]]
    output_dir = tmp_path_factory.mktemp("network")
    return write_data_folder(
        output_dir, spots=spots + spots[:9], districts=districts, weather=weather
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_named_stops(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_table_rows(data_dir, "spots")
        if row["spot_name"] is not None
    ]


def get_consecutive_stop_pairs(stops: list[dict]) -> list[tuple[dict, dict]]:
    stops_with_order = [row for row in stops if row["stop_order"] is not None]
    return [
        (src, dst)
        for src, dst in product(stops_with_order, stops_with_order)
        if src["course_id"] == dst["course_id"]
        and src["stop_order"] + 1 == dst["stop_order"]
    ]


def test_touring_regions_match_brute_force_components(spark, data_dir):
    districts = read_table_rows(data_dir, "districts")
    region_by_code = {row["district_code"]: {row["district_code"]} for row in districts}
    spots = [
        row
        for row in read_table_rows(data_dir, "spots")
        if row["district_code"] in region_by_code
    ]
    codes_by_link_key = defaultdict(set)
    for row in districts:
        codes_by_link_key["place", row["province_name"] + row["district_name"]].add(
            row["district_code"]
        )
    for row, col_name in product(spots, ("course_id", "spot_name")):
        if row[col_name] is not None:
            codes_by_link_key[col_name, row[col_name]].add(row["district_code"])
    for codes in codes_by_link_key.values():
        merged = set().union(*(region_by_code[code] for code in codes))
        region_by_code |= dict.fromkeys(merged, merged)
    expected = [
        (
            code,
            min(codes),
            len(codes),
            len(
                {s["spot_name"] for s in spots if s["district_code"] in codes} - {None}
            ),
        )
        for code, codes in region_by_code.items()
    ]
    assert count_values(touring_regions(spark, data_dir)) == Counter(expected)


def test_minutes_to_shelter_matches_dijkstra(spark, data_dir):
    stops = read_named_stops(data_dir)
    neighbours = defaultdict(list)
    for src, dst in get_consecutive_stop_pairs(stops):
        if (minutes := dst["travel_minutes"]) is not None and minutes >= 0:
            neighbours[src["spot_name"]].append((dst["spot_name"], minutes))
            neighbours[dst["spot_name"]].append((src["spot_name"], minutes))
    queue = sorted(
        (0, row["spot_name"], row["spot_name"])
        for row in stops
        if row["indoor_flag"] == INDOOR
    )
    nearest_shelter = {}
    while queue:
        minutes, shelter, name = heapq.heappop(queue)
        if name not in nearest_shelter:
            nearest_shelter[name] = (minutes, shelter)
            for neighbour, edge_minutes in neighbours[name]:
                heapq.heappush(queue, (minutes + edge_minutes, shelter, neighbour))
    expected = [
        (name, *nearest_shelter.get(name, (None, None)))
        for name in {row["spot_name"] for row in stops}
    ]
    assert count_values(minutes_to_shelter(spark, data_dir)) == Counter(expected)


def test_shortest_path_crosses_course_segment_boundaries(spark):
    stops = [
        make_spot(
            f"s{n}",
            stop_order=n,
            travel_minutes=2,
            indoor_flag=INDOOR if n == 4 else None,
        )
        for n in range(-5, 15)
    ]
    result_df = compute_shelter_times(table(spark, "spots", stops), stretch_gaps=8)
    assert count_values(result_df) == Counter(
        (f"s{n}", 2 * abs(n - 4), "s4") for n in range(-5, 15)
    )


def compute_pagerank(stops: list[dict], iterations: int) -> dict[str, float]:
    successors = defaultdict(set)
    for src, dst in get_consecutive_stop_pairs(stops):
        if src["spot_name"] != dst["spot_name"]:
            successors[src["spot_name"]].add(dst["spot_name"])
    names = {row["spot_name"] for row in stops}
    scores = dict.fromkeys(names, 1 / len(names))
    for _ in range(iterations):
        contributions = Counter()
        for name, score in scores.items():
            targets = successors[name] or names
            for target in targets:
                contributions[target] += score / len(targets)
        scores = {
            name: 0.15 / len(names) + 0.85 * contributions[name] for name in names
        }
    return scores


def test_centrality_matches_reference_pagerank(spark, data_dir):
    actual_rows = spot_centrality(spark, data_dir).collect()
    expected_scores = compute_pagerank(read_named_stops(data_dir), 20)
    forecast_counts = Counter(
        pq.read_table(f"{data_dir}/weather.parquet")["spot_name"].to_pylist()
    )
    assert len(actual_rows) == len(expected_scores)
    assert {row.spot_name: row.centrality for row in actual_rows} == pytest.approx(
        expected_scores, rel=1e-10
    )
    assert all(
        row.forecast_rows == forecast_counts[row.spot_name] for row in actual_rows
    )


@pytest.mark.parametrize(("wide_from", "settings"), [(1, {}), (25, NO_BROADCAST)])
def test_centrality_is_unchanged_when_high_fanout_legs_are_not_expanded(
    spark, wide_from, settings
):
    rng = random.Random(10)
    positions = [(0, rng.randrange(4)) for _ in range(60)] + list(
        product(range(1, 40), range(4))
    )
    positions += [(99, 1), *[(99, 2)] * 40]
    stops = [
        make_spot(f"spot {rng.randrange(45)}", course_id=course, stop_order=order)
        for course, order in positions
    ]
    with session_settings(spark, settings):
        centrality_df = centrality(
            table(spark, "spots", stops),
            table(spark, "weather", []),
            3,
            wide_from=wide_from,
        )
        actual = dict(centrality_df.drop("forecast_rows").collect())
    assert actual == pytest.approx(compute_pagerank(stops, 3), rel=1e-10)
