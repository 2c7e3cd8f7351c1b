"""Tests for clustering stations into zones and usage types."""

import numpy as np
import pytest

from spokeflow.operators import zoning
from spokeflow.queries import stations as queries
from spokeflow.queries import steps
from spokeflow.queries.rides import RIDE_ENDS_SQL
from spokeflow.sources.schemas import ZONES
from spokeflow.sources.tables import create_local_df
from tests import brute_force
from tests.support import (
    force_large_table_paths,
    sql_to_pandas,
    make_stations,
    to_pandas,
    to_sorted_tuples,
)

POSITION = ["station_lat", "station_lng"]
CENTRE = ["zone_lat", "zone_lng"]


@pytest.fixture(scope="module")
def points(city):
    return sql_to_pandas(city, queries.STATION_DIMENSION_SQL)[POSITION].to_numpy()


@pytest.fixture(scope="module")
def refined(city, points):
    initial_centroids = sql_to_pandas(city, "FROM zone_centres ORDER BY zone_id")[
        CENTRE
    ].to_numpy()
    return brute_force.run_lloyd(points, initial_centroids, 20)


def assert_converged(points, centroids):
    updated_centroids = brute_force.run_lloyd(points, centroids, 1)
    assert brute_force.cost(points, updated_centroids) >= 0.98 * brute_force.cost(
        points, centroids
    )


def test_refined_zones_match_twenty_lloyd_iterations(spark, city, points, refined):
    zones = to_pandas(queries.refine_zones(spark, city)).sort_values("zone_id")
    np.testing.assert_allclose(zones[CENTRE], refined, rtol=1e-12)
    assignments = brute_force.squared_distances(points, refined).argmin(axis=1)
    assert list(zones["stations"]) == list(
        np.bincount(assignments, minlength=len(refined))
    )


def test_zone_centroids_match_fitted_zones(spark, city, points):
    centroids_df = steps.zone_centroids(spark, city)
    assert to_sorted_tuples(centroids_df) == sorted(
        set(to_sorted_tuples(queries.fit_zones(spark, city), *ZONES.names))
    )
    assert_converged(points, to_pandas(centroids_df)[CENTRE].to_numpy())


def test_fitted_zones_converge_with_cost_comparable_to_refined_zones(
    spark, city, points, refined
):
    fitted = to_pandas(queries.fit_zones(spark, city))
    zones = fitted.drop_duplicates("zone_id").sort_values("zone_id")
    centroids = zones[CENTRE].to_numpy()

    assert len(fitted) == len(points)
    assert list(zones["zone_id"]) == list(range(50))
    assert centroids.tolist() == sorted(centroids.tolist())
    distances = brute_force.squared_distances(fitted[POSITION].to_numpy(), centroids)
    assert list(fitted["zone_id"]) == list(distances.argmin(axis=1))
    assert brute_force.cost(points, centroids) <= 1.1 * brute_force.cost(
        points, refined
    )
    assert_converged(points, centroids)


def test_cost_decreases_as_zone_count_increases(spark, city, points):
    sweep = to_pandas(queries.zone_count_sweep(spark, city)).sort_values("k")
    assert list(sweep["k"]) == [10, 25, 50, 100]
    assert (np.diff(sweep["cost"]) < 0).all()
    for fit in sweep.itertuples():
        centroids = np.column_stack([fit.centre_lats, fit.centre_lngs])
        assert (fit.stations, len(centroids)) == (len(points), fit.k)
        assert fit.cost == pytest.approx(brute_force.cost(points, centroids))
        assert_converged(points, centroids)


def test_fit_ignores_row_order_and_isolates_distant_outliers(spark):
    inliers = np.random.default_rng(1).normal([40.7, -74], 0.02, (3_000, 2))
    outliers = [[0, 0], [42.5, -74], [1e6, 5], [1e200, 5]]
    stations_df = make_stations(spark, [*inliers, *outliers])

    zones = to_sorted_tuples(zoning.fit_zones(stations_df, count=8))
    reordered_df = stations_df.orderBy("station_lng").repartition(5)
    assert zones == to_sorted_tuples(zoning.fit_zones(reordered_df, count=8))
    assert all(tuple(outlier) in [zone[1:] for zone in zones] for outlier in outliers)


def test_duplicate_coordinates_do_not_reduce_initial_centroid_count(spark):
    stations_df = spark.range(60_000).selectExpr(
        "double(id % 60) AS station_lat", "0D AS station_lng"
    )
    assert zoning.fit_zones(stations_df).count() == 50


def test_fewer_than_k_distinct_points_become_exact_centroids(spark):
    stations_df = make_stations(spark, [[40.7, -74.1]] * 49 + [[40.1, -73.3]] * 3)
    assert to_sorted_tuples(zoning.fit_zones(stations_df)) == [
        (0, 40.1, -73.3),
        (1, 40.7, -74.1),
    ]
    assert to_sorted_tuples(
        zoning.sweep_zone_counts(stations_df, [2, 5]), "k", "cost"
    ) == [(2, 0), (5, 0)]


@pytest.mark.parametrize("large", [False, True])
def test_ties_break_by_smallest_id_and_empty_clusters_keep_centroids(spark, large):
    session = force_large_table_paths(spark) if large else spark
    stations_df = make_stations(session, [[0, 0], [0, 4], [0, -3]])
    zones_df = create_local_df(
        session, [(7, 0.0, -1.0), (2, 0.0, 1.0), (9, 50.0, 50.0)], ZONES
    )

    assert to_sorted_tuples(
        zoning.assign_zones(stations_df, zones_df), "station_id", "zone_id"
    ) == [
        ("S0", 2),
        ("S1", 2),
        ("S2", 7),
    ]
    refined_zones = to_sorted_tuples(zoning.refine_zones(stations_df, zones_df))
    assert refined_zones == [(2, 0, 2, 2), (7, 0, -3, 1), (9, 50, 50, 0)]


def test_usage_types_cluster_stations_by_daily_profile(spark, city):
    usage_types = (
        to_pandas(queries.station_usage_types(spark, city))
        .set_index("station_id")
        .sort_index()
    )
    endpoints = sql_to_pandas(
        city,
        f"""SELECT station_id, hour(timezone('America/New_York', instant)) + 24 * supply AS slot
            FROM ({RIDE_ENDS_SQL})""",
    )
    counts = endpoints.groupby(["station_id", "slot"]).size().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 50]
    assert counts.sum(axis=1).to_dict() == usage_types["ride_ends"].to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(usage_types["usage_type"]).mean()
    distances = brute_force.squared_distances(profiles.to_numpy(), centroids.to_numpy())
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == usage_types["usage_type"]).mean() >= 0.97
    assert (
        distances.min(axis=1).sum() <= 0.85 * len(profiles) * profiles.var(ddof=0).sum()
    )
