"""Queries that expose intermediate job results, for tracing data step by step."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from spokeflow.learning import boosting
from spokeflow.operators import (
    features,
    flows,
    lookups,
    rides,
    series,
    stations,
    zoning,
)
from spokeflow.plans.layout import TRIPS
from spokeflow.queries.features import (
    LAG_ROLLING_FEATURES_SQL,
    WEATHER_CODES_SQL,
    calendar_sql,
    weather_codes,
)
from spokeflow.queries.flows import (
    STATION_HOURLY_FLOWS_SQL,
    ZONE_HOURLY_FLOWS_SQL,
    station_hourly_flows,
    zone_grid_sql,
    zone_hourly_flows,
)
from spokeflow.queries.maps import json_record_sql
from spokeflow.queries.rides import KEPT_RIDES_SQL, clean_trips, timed_rides_sql
from spokeflow.queries.stations import (
    ASSIGN_ZONES_SQL,
    STATION_ENDPOINTS_SQL,
    assign_zones,
    decimal_sql,
    station_dimension,
    station_endpoints,
)
from spokeflow.queries.weather import CLEAN_WEATHER_SQL, clean_weather
from spokeflow.sources import schemas, tables
from spokeflow.sources.dataset import load
from spokeflow.sources.scratch import new_folder


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add timestamps, duration and hour buckets to the raw rides, before filtering."""
    timestamped_trips = rides.with_instants(load(spark, data_dir, "trips"))
    return rides.with_hour_buckets(rides.with_trip_duration(timestamped_trips))


TRIP_DURATION_SQL = timed_rides_sql("trips")


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rides partitioned by delivery, then read them back."""
    trips = rides.clean_trips(load(spark, data_dir, "trips"))
    root = new_folder(spark, "clean")
    tables.write_table(trips, root, TRIPS, partition_by=["delivery"])
    return tables.read_table(spark, root, TRIPS, trips.schema).select(trips.columns)


WRITE_TABLE_SQL = KEPT_RIDES_SQL


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coordinates of the distinct station records, dropping rows with invalid values."""
    return stations.parse_coordinates(station_endpoints(spark, data_dir))


PARSE_COORDINATES_SQL = f"""
    SELECT * FROM (SELECT * REPLACE ({decimal_sql("station_lat")} AS station_lat,
                                     {decimal_sql("station_lng")} AS station_lng)
                   FROM ({STATION_ENDPOINTS_SQL}))
    WHERE isfinite(station_lat) AND isfinite(station_lng)"""


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into 50 zones and return the zone centres."""
    return zoning.fit_zones(station_dimension(spark, data_dir))


def station_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and hour."""
    return flows.station_hourly_demand(clean_trips(spark, data_dir))


STATION_HOURLY_DEMAND_SQL = f"""
    SELECT station_id, time, demand FROM ({STATION_HOURLY_FLOWS_SQL}) WHERE demand > 0"""


def station_hourly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per station and hour."""
    return flows.station_hourly_supply(clean_trips(spark, data_dir))


STATION_HOURLY_SUPPLY_SQL = f"""
    SELECT station_id, time, supply FROM ({STATION_HOURLY_FLOWS_SQL}) WHERE supply > 0"""


def attach_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly station flows to their planned zones, dropping unknown stations."""
    return flows.attach_zone(
        station_hourly_flows(spark, data_dir), assign_zones(spark, data_dir)
    )


ATTACH_ZONE_SQL = f"""
    SELECT station_id, time, demand, supply, zone_id
    FROM ({STATION_HOURLY_FLOWS_SQL}) JOIN ({ASSIGN_ZONES_SQL}) USING (station_id)"""


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per planned zone and hour."""
    return flows.zone_hourly_demand(
        clean_trips(spark, data_dir), assign_zones(spark, data_dir)
    )


ZONE_HOURLY_DEMAND_SQL = f"""
    SELECT zone_id, time, demand FROM ({ZONE_HOURLY_FLOWS_SQL}) WHERE demand > 0"""


def zone_hourly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per planned zone and hour."""
    return flows.zone_hourly_supply(
        clean_trips(spark, data_dir), assign_zones(spark, data_dir)
    )


ZONE_HOURLY_SUPPLY_SQL = f"""
    SELECT zone_id, time, supply FROM ({ZONE_HOURLY_FLOWS_SQL}) WHERE supply > 0"""


def attach_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join flows onto the grid of planned zones and weather times; idle hours stay null."""
    zones = load(spark, data_dir, "zone_centres")
    grid = series.build_zone_time_grid(zones, clean_weather(spark, data_dir))
    return series.attach_flows(grid, zone_hourly_flows(spark, data_dir))


ATTACH_FLOWS_SQL = f"""
    SELECT zone_id, time, * EXCLUDE (zone_id, time)
    FROM ({zone_grid_sql(CLEAN_WEATHER_SQL)})
    LEFT JOIN ({ZONE_HOURLY_FLOWS_SQL}) USING (zone_id, time)"""


def net_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net demand (the model label) and net supply (for the map) per zone and hour."""
    zone_hours = load(spark, data_dir, "zone_hours").select(
        "zone_id", "time", "demand", "supply"
    )
    return lookups.net_supply(features.with_net_demand(zone_hours))


NET_DEMAND_SQL = """
    SELECT zone_id, time, demand, supply, demand - supply AS label, supply - demand AS net_supply
    FROM zone_hours"""


def encode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the two weather text columns in the series with the weather category code."""
    codes = weather_codes(spark, data_dir)
    return features.encode_weather(load(spark, data_dir, "zone_hours"), codes)


ENCODE_WEATHER_SQL = f"""
    SELECT * EXCLUDE (weather_main, weather_description, row_count)
    FROM zone_hours LEFT JOIN ({WEATHER_CODES_SQL}) USING (weather_main)"""


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete training rows, with rolling features that include the target hour."""
    return features.build_training_data(
        load(spark, data_dir, "zone_hours"), causal=False
    )


TRAINING_ROWS_SQL = f"""
    SELECT time, label, zone_id, zone_lat, zone_lng, {calendar_sql()},
           {", ".join(features.HISTORY_FEATURES)}
    FROM ({LAG_ROLLING_FEATURES_SQL}) JOIN zone_hours USING (zone_id, time)
    WHERE lag_168 IS NOT NULL"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with the model's input feature vector as an array."""
    assembled_df = boosting.assemble_features(
        training_rows(spark, data_dir), features.FEATURES
    )
    return assembled_df.select(
        "zone_id", "time", "label", vector_to_array("features").alias("features")
    )


ASSEMBLE_FEATURES_SQL = f"""
    SELECT zone_id, time, label, [{", ".join(features.FEATURES)}]::DOUBLE[] AS features
    FROM ({TRAINING_ROWS_SQL})"""


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each series row as a JSON record for the map, ready for a key-value store."""
    records = lookups.with_json_record(load(spark, data_dir, "zone_hours"))
    return records.select("zone_id", "time", "record")


JSON_RECORDS_SQL = (
    f"SELECT zone_id, time, {json_record_sql(schemas.SERIES)} AS record FROM zone_hours"
)
