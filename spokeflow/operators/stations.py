"""Derive the station dimension, aliases, nearest neighbours and usage profiles from rides."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.columns import with_columns_no_pushdown
from spokeflow.functions.geo import haversine_metres, unit_vector
from spokeflow.functions.numbers import is_finite, parse_decimal
from spokeflow.functions.times import local_hour
from spokeflow.operators.rides import ride_ends
from spokeflow.scaling import kmeans
from spokeflow.scaling.graphs import connected_components
from spokeflow.scaling.joins import join_lookup
from spokeflow.scaling.neighbours import find_candidate_pairs
from spokeflow.settings import CITY_TZ, SEED
from spokeflow.sources.scratch import materialize

POSITION_COLUMNS = ("station_lat", "station_lng")
_STATION_COLUMNS = ("station_id", "station_name", *POSITION_COLUMNS)


def station_endpoints(trips: DataFrame) -> DataFrame:
    """Return each endpoint's station id, name and coordinates as strings; drop rows with nulls."""
    return ride_ends(trips, _STATION_COLUMNS).dropna()


def distinct_endpoints(trips: DataFrame) -> DataFrame:
    """Count `ride_ends` for each distinct combination of station id, name and coordinates."""
    return (
        station_endpoints(trips)
        .groupBy(*_STATION_COLUMNS)
        .agg(F.count("*").alias("ride_ends"))
    )


def parse_coordinates(endpoints: DataFrame) -> DataFrame:
    """Parse coordinates as doubles, dropping rows where either is not a finite number."""
    parsed = with_columns_no_pushdown(
        endpoints, {name: parse_decimal(F.col(name)) for name in POSITION_COLUMNS}
    )
    return parsed.filter(is_finite("station_lat") & is_finite("station_lng"))


def build_station_dimension(trips: DataFrame) -> DataFrame:
    """Return one row per station id, using its minimum valid (name, latitude, longitude) tuple."""
    min_endpoint = F.min(F.struct("station_name", *POSITION_COLUMNS)).alias("chosen")
    valid_endpoints = parse_coordinates(distinct_endpoints(trips))
    return (
        valid_endpoints.groupBy("station_id")
        .agg(min_endpoint)
        .select("station_id", "chosen.*")
    )


def find_alias_groups(trips: DataFrame) -> DataFrame:
    """Group station ids transitively linked by shared names, adding `group_id` and `group_size`.

    Name matching ignores ASCII case and leading, trailing or repeated spaces.
    """
    trimmed_name = F.regexp_replace(F.trim("station_name"), " +", " ")
    normalized_name = F.translate(
        trimmed_name, string.ascii_uppercase, string.ascii_lowercase
    )
    station_names = ride_ends(trips, ["station_id", "station_name"]).filter(
        "station_id IS NOT NULL"
    )
    station_names = materialize(
        station_names.distinct().select("station_id", normalized_name.alias("name"))
    )

    named_stations = station_names.filter("name != ''")
    min_id_by_name = named_stations.groupBy("name").agg(
        F.min("station_id").alias("other")
    )
    edges = join_lookup(named_stations, min_id_by_name, ["name"]).selectExpr(
        "station_id AS node", "other"
    )
    components = connected_components(edges).withColumnRenamed("node", "station_id")
    members = (
        station_names.select("station_id")
        .distinct()
        .join(components, "station_id", "left")
        .selectExpr("station_id", "nvl(root, station_id) AS group_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_lookup(members, group_sizes, ["group_id"])


def nearest_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    """Find each station's `k` nearest neighbours by great-circle distance.

    Returns `station_id`, `place` (the rank), `neighbour_id` and `metres`. The search runs on
    distinct positions, so co-located stations do not add to its cost.
    """
    stations = materialize(
        stations.filter("abs(station_lat) <= 90 AND abs(station_lng) <= 180").select(
            "station_id", *POSITION_COLUMNS
        )
    )
    distance_order = [F.col("metres"), F.col("neighbour_id")]

    def keep_top_n(df: DataFrame, limit: int, partition_keys, sort_keys) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        )
        return df.withColumn("place", rank).filter(f"place <= {limit}")

    # Keep k + 1 candidates at each step, because self-matches are removed at the end.
    positions = materialize(
        keep_top_n(stations, k + 1, POSITION_COLUMNS, ["station_id"])
        .groupBy(*POSITION_COLUMNS)
        .agg(F.collect_list("station_id").alias("ids"))
        .withColumn("point", unit_vector(*POSITION_COLUMNS))
    )
    sites = positions.toDF("site_lat", "site_lng", "ids", "site")
    candidates = find_candidate_pairs(
        positions.drop("ids"), sites, k + 1, dimensions=3
    ).select(
        *POSITION_COLUMNS,
        F.explode("ids").alias("neighbour_id"),
        haversine_metres(*POSITION_COLUMNS, "site_lat", "site_lng").alias("metres"),
    )
    nearest = keep_top_n(candidates, k + 1, POSITION_COLUMNS, distance_order)
    neighbours = join_lookup(stations, nearest, POSITION_COLUMNS).filter(
        "station_id != neighbour_id"
    )
    return keep_top_n(neighbours, k, ["station_id"], distance_order).select(
        "station_id", "place", "neighbour_id", "metres"
    )


def usage_profiles(
    trips: DataFrame, min_ride_ends: int = 50, tz: str = CITY_TZ
) -> DataFrame:
    """Build a usage `profile` for each station with at least `min_ride_ends` endpoints.

    The profile holds the share of endpoints per local hour: 24 departure slots, then 24
    arrival slots.
    """
    slot = (local_hour("instant", tz) + 24 * F.col("supply")).alias("slot")
    return (
        ride_ends(trips, ["station_id", "instant", "supply"])
        .filter("station_id IS NOT NULL")
        .groupBy("station_id", slot)
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("ride_ends"),
            F.expr("map_from_entries(collect_list(struct(slot, count))) AS by_slot"),
        )
        .filter(f"ride_ends >= {min_ride_ends}")
        .selectExpr(
            "station_id",
            "ride_ends",
            "transform(sequence(0L, 47L), slot -> nvl(by_slot[slot], 0) / ride_ends) AS profile",
        )
    )


def cluster_usage_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Cluster usage profiles to separate commuter origins, destinations and leisure stations."""
    share_columns = [f"share_{slot}" for slot in range(48)]
    share_exprs = (
        f"profile[{slot}] AS {name}" for slot, name in enumerate(share_columns)
    )
    stations = materialize(profiles).selectExpr("station_id", "ride_ends", *share_exprs)
    # Noise dominates profile distances, so even a small cost reduction can reassign many stations.
    fits = kmeans.fit_kmeans(
        stations, share_columns, [num_clusters], seed, tolerance=1e-4
    )
    cluster_id = (
        kmeans.nearest_centre(share_columns, fits[0].centres)["centre"]
        if fits
        else F.lit(0)
    )
    return stations.select("station_id", "ride_ends", cluster_id.alias("usage_type"))
