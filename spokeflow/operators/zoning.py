"""Cluster stations into zones by squared Euclidean distance in unprojected degrees."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spokeflow.operators.stations import POSITION_COLUMNS
from spokeflow.scaling import kmeans
from spokeflow.scaling.joins import join_lookup
from spokeflow.scaling.neighbours import find_candidate_pairs
from spokeflow.settings import MAX_INLINE_CENTRES, SEED, ZONE_COUNT
from spokeflow.sources.schemas import LONG, ZONES, build_schema
from spokeflow.sources.scratch import materialize_as_parquet, materialize
from spokeflow.sources.tables import create_local_df

_MAX_ITERATIONS = 20


def zone_centroids(
    spark: SparkSession, centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Build a zones DataFrame from centres, numbered from 0 by latitude and then longitude."""
    rows = ((zone_id, *centre) for zone_id, centre in enumerate(sorted(centres)))
    return create_local_df(spark, rows, ZONES)


def fit_zones(
    stations: DataFrame, count: int = ZONE_COUNT, seed: int = SEED
) -> DataFrame:
    """Fit zone centres with k-means, using one unweighted point per station."""
    fits = kmeans.fit_kmeans(stations, POSITION_COLUMNS, [count], seed, _MAX_ITERATIONS)
    return zone_centroids(
        stations.sparkSession, fits[0].centres.tolist() if fits else []
    )


def sweep_zone_counts(
    stations: DataFrame, counts: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Return the centres and cost for each zone count, fitting all models in shared passes."""
    fits = kmeans.fit_kmeans(stations, POSITION_COLUMNS, counts, seed, _MAX_ITERATIONS)
    return create_local_df(
        stations.sparkSession,
        (
            (k, fit.sizes.sum(), *fit.centres.T.tolist(), fit.cost)
            for k, fit in zip(counts, fits)
        ),
        "k int, stations bigint, centre_lats array<double>, centre_lngs array<double>, cost double",
    )


def assign_zones(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the `zone_id` of each station's nearest centre, breaking ties by smallest id."""
    collected = _collect_centres_if_small(zones)
    if collected is None:
        return _assign_by_spatial_join(materialize(stations), zones)
    ids, centres = collected
    if not ids:
        return stations.withColumn("zone_id", F.lit(None).cast("bigint")).limit(0)
    zones_json = json.dumps(
        [dict(zip(ZONES.names, zone)) for zone in zip(ids, *centres.T.tolist())]
    )
    sort_keys = F.transform(
        F.from_json(F.lit(zones_json), ArrayType(ZONES)),
        lambda zone: _zone_sort_key(*(zone[name] for name in ZONES.names)),
    )
    return stations.withColumn("zone_id", F.array_min(sort_keys)["zone_id"])


def join_zone_centres(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each station to its zone's centre, dropping stations with no matching zone."""
    return join_lookup(stations, zones, ["zone_id"])


def refine_zones(
    stations: DataFrame, zones: DataFrame, iterations: int = _MAX_ITERATIONS
) -> DataFrame:
    """Refit existing centres to the stations, preserving ids and adding a `stations` count."""
    collected = _collect_centres_if_small(zones)
    if collected is None:
        return _refine_by_spatial_join(
            materialize(stations.select(*POSITION_COLUMNS)), zones, iterations
        )
    ids, centres = collected
    rows = []
    if ids:
        points = kmeans.build_weighted_points(stations, POSITION_COLUMNS)
        (fit,) = kmeans.refine_centres(points, POSITION_COLUMNS, [centres], iterations)
        rows = zip(ids, *fit.centres.T.tolist(), fit.sizes.tolist())
    return create_local_df(zones.sparkSession, rows, build_schema(ZONES, stations=LONG))


def update_zones(
    stations: DataFrame,
    zones: DataFrame,
    count: int,
    tolerance: float,
    seed: int = SEED,
) -> DataFrame:
    """Incrementally refit zones from `fit_zones` or an earlier call to the current stations.

    Zone ids are preserved, and centres move only while the relative cost reduction exceeds
    `tolerance`. If there were previously too few stations for `count` zones, new zones are
    added with the next ids.
    """
    existing_centres = [
        row[1:] for row in zones.selectExpr(*ZONES.names).orderBy("zone_id").take(count)
    ]
    if not existing_centres:
        return fit_zones(stations, count, seed)
    points = kmeans.build_weighted_points(stations, POSITION_COLUMNS)
    centres = kmeans.extend(
        points,
        POSITION_COLUMNS,
        np.array(existing_centres),
        count - len(existing_centres),
        seed,
    )
    (fit,) = kmeans.refine_centres(
        points, POSITION_COLUMNS, [centres], _MAX_ITERATIONS, tolerance
    )
    return create_local_df(
        zones.sparkSession, zip(range(count), *fit.centres.T.tolist()), ZONES
    )


def _zone_sort_key(zone_id: Column, lat: Column, lng: Column) -> Column:
    """Build a (squared distance, zone id) struct that sorts a station's nearest zone first."""
    d_lat = F.col("station_lat") - lat
    d_lng = F.col("station_lng") - lng
    return F.struct(
        (d_lat * d_lat + d_lng * d_lng).alias("distance"), zone_id.alias("zone_id")
    )


def _collect_centres_if_small(zones: DataFrame) -> tuple[list[int], np.ndarray] | None:
    """Collect ids and centres in id order, or return None if there are too many to inline."""
    limit = MAX_INLINE_CENTRES.of(zones.sparkSession)
    rows = sorted(zones.selectExpr(*ZONES.names).take(limit + 1))
    if len(rows) > limit:
        return None
    return [row.zone_id for row in rows], np.array([row[1:] for row in rows])


def _assign_by_spatial_join(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Implement `assign_zones` with a spatial join that scales to any number of zones."""
    positions = stations.select(*POSITION_COLUMNS).distinct()
    max_abs_coord = F.expr(
        "nvl(max(greatest(abs(station_lat), abs(station_lng), 1D)), 1D)"
    )
    extent = (
        positions.union(zones.select("zone_lat", "zone_lng"))
        .agg(max_abs_coord)
        .first()[0]
    )

    def scale_coordinates(*names: str):
        return F.array(*(F.col(name) / extent for name in names))

    pairs = find_candidate_pairs(
        positions.withColumn("point", scale_coordinates(*POSITION_COLUMNS)),
        zones.groupBy("zone_lat", "zone_lng")
        .agg(F.min("zone_id").alias("zone_id"))
        .withColumn("site", scale_coordinates("zone_lat", "zone_lng")),
        count=1,
        dimensions=2,
    )
    nearest = F.min(_zone_sort_key(*map(F.col, ZONES.names)))["zone_id"]
    return join_lookup(
        stations,
        pairs.groupBy(*POSITION_COLUMNS).agg(nearest.alias("zone_id")),
        POSITION_COLUMNS,
    )


def _refine_by_spatial_join(
    points: DataFrame, zones: DataFrame, iterations: int
) -> DataFrame:
    """Implement `refine_zones` for any number of zones by keeping the centres in a DataFrame."""

    def with_means(centres: DataFrame) -> DataFrame:
        means = (
            _assign_by_spatial_join(points, centres)
            .groupBy("zone_id")
            .agg(
                F.count("*").alias("stations"),
                *(F.avg(name).alias(name) for name in POSITION_COLUMNS)
            )
        )
        return materialize_as_parquet(centres.join(means, "zone_id", "left"), "zones")

    fit = with_means(zones.selectExpr(*ZONES.names))
    for _ in range(iterations):
        if fit.filter("station_lat != zone_lat OR station_lng != zone_lng").isEmpty():
            break
        fit = with_means(
            fit.selectExpr(
                "zone_id",
                "nvl(station_lat, zone_lat) AS zone_lat",
                "nvl(station_lng, zone_lng) AS zone_lng",
            )
        )
    return fit.selectExpr(*ZONES.names, "nvl(stations, 0) AS stations")
