"""Tests for station nearest neighbours, aliases and PageRank."""

import numpy as np
import pytest

from spokeflow.operators import rides, routes, stations
from spokeflow.queries import rides as ride_queries
from spokeflow.queries import stations as queries
from spokeflow.scaling.graphs import connected_components
from spokeflow.scaling.neighbours import find_candidate_pairs
from spokeflow.sources.schemas import DELIVERED_RIDES
from spokeflow.sources.tables import create_local_df
from tests import brute_force
from tests.support import (
    force_large_table_paths,
    make_df,
    ride,
    sql_to_pandas,
    make_stations,
    to_pandas,
    to_sorted_tuples,
)


def assert_same_neighbours(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-6
    )


def test_station_attributes_come_from_single_valid_ride_endpoint(spark):
    raw_rides = [
        ride(goal=None, start_station_name="B", start_lat="1", start_lng="1"),
        ride(goal=None, start_station_name="A", start_lat="10", start_lng="0"),
        ride(goal=None, start_station_name="A", start_lat=" 9e0 ", start_lng="7"),
        ride(goal=None, start_station_name="0", start_lat="NaN", start_lng="1"),
        ride(origin="junk", goal=None, start_lat="12f"),
    ]
    trips_df = rides.clean_trips(make_df(spark, raw_rides, DELIVERED_RIDES))
    assert to_sorted_tuples(stations.build_station_dimension(trips_df)) == [
        ("A", "A", 9.0, 7.0)
    ]


def test_nearest_stations_match_brute_force(spark, city):
    expected = brute_force.find_nearest_neighbours(
        sql_to_pandas(city, queries.STATION_DIMENSION_SQL), 3
    )
    assert_same_neighbours(
        to_sorted_tuples(queries.nearest_stations(spark, city)), expected
    )


def test_nearest_stations_with_duplicate_coordinates_poles_and_antimeridian(spark):
    rng = np.random.default_rng(3)
    coordinates = [
        *[[40.7, -74.0]] * 60,
        *rng.normal([40.7, -74], 1e-6, (150, 2)),
        *rng.uniform([-90, -180], [90, 180], (80, 2)),
        *[
            [10, 179.9999],
            [10, -179.9998],
            [10.1, 180],
            [90, 0],
            [89.99, 170],
            [0, 0],
            [91, 0],
        ],
    ]
    stations_df = make_stations(spark, coordinates)
    expected = brute_force.find_nearest_neighbours(to_pandas(stations_df), 3)
    assert_same_neighbours(
        to_sorted_tuples(stations.nearest_stations(stations_df)), expected
    )


def test_nearest_stations_with_fewer_than_k_neighbours(spark):
    neighbours_df = stations.nearest_stations(make_stations(spark, [[0, 0], [0, 180]]))
    antipodal_metres = np.pi * 6_371_000
    assert_same_neighbours(
        to_sorted_tuples(neighbours_df),
        [("S0", 1, "S1", antipodal_metres), ("S1", 1, "S0", antipodal_metres)],
    )


def test_candidate_pair_count_is_bounded_for_dense_cluster(spark):
    rng = np.random.default_rng(4)
    points = np.vstack(
        [rng.normal(0.3, 1e-6, (1_000, 2)), rng.uniform(-1, 1, (2_000, 2))]
    )
    points_df = create_local_df(
        spark, ([point] for point in points.tolist()), "point array<double>"
    )
    assert find_candidate_pairs(
        points_df, points_df.toDF("site"), 4, 2
    ).count() < 40 * len(points)


def test_connected_components_on_long_chains_and_star_graph(spark):
    nodes = np.random.default_rng(5).permutation(600).tolist()
    components = [nodes[:300], sorted(nodes[300:500]), nodes[500:]]
    edges = [edge for chain in components[:2] for edge in zip(chain, chain[1:])]
    edges += [(components[2][0], neighbour) for neighbour in components[2]]

    actual_df = connected_components(
        create_local_df(spark, edges, "node int, other int")
    )
    roots = {node: min(component) for component in components for node in component}
    assert dict(to_sorted_tuples(actual_df)) == {
        node: root for node, root in roots.items() if node != root
    }


@pytest.mark.parametrize("tables", ["city", "awkward"])
def test_station_pagerank_matches_power_iteration(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force.page_rank(
        sql_to_pandas(data_dir, ride_queries.ROUTE_COUNTS_SQL)
    )
    assert dict(
        to_sorted_tuples(ride_queries.station_rank(spark, data_dir))
    ) == pytest.approx(expected, 1e-9)


def test_station_pagerank_with_dangling_nodes_and_broadcast_disabled(spark):
    raw_rides = [
        ride(origin=origin, goal=destination)
        for origin, destination in ["AB", "AB", "AC", "BB", "BC", "DE"]
    ]
    trips_df = rides.clean_trips(
        make_df(force_large_table_paths(spark), raw_rides, DELIVERED_RIDES)
    )
    expected = brute_force.page_rank(
        to_pandas(routes.route_counts(trips_df)), iterations=3
    )
    assert dict(
        to_sorted_tuples(routes.station_pagerank(trips_df, iterations=3))
    ) == pytest.approx(expected, 1e-9)
