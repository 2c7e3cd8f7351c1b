"""Queries that replay the input tables as streams and run the streaming jobs to completion."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.plans.layout import TRIPS
from spokeflow.queries.files import CLEAN_TRIP_FILES_SQL, restore_feeds
from spokeflow.queries.flows import ZONE_HOURLY_FLOWS_SQL
from spokeflow.queries.forecasts import load_saved_model
from spokeflow.queries.rides import KEPT_RIDES_SQL
from spokeflow.queries.stations import assign_zones
from spokeflow.queries.weather import CLEAN_WEATHER_SQL
from spokeflow.sources import feeds, folders
from spokeflow.sources.dataset import load
from spokeflow.sources.schemas import (
    RIDE_TIME_COLUMNS,
    ROUTE_COLUMNS,
    WEATHER_VALUE_COLUMNS,
)
from spokeflow.sources.scratch import new_folder, write_partitions
from spokeflow.streaming import demand, forecasts, rides
from spokeflow.streaming.job import StreamJob
from spokeflow.streaming.replay import NUM_BATCHES, LandingDirectory, replay


def _replay_rides(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replay(load(spark, data_dir, "trips").select(*columns))


def _run_per_delivery(
    spark: SparkSession, data_dir: str, job_of: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    """Process one delivery at a time, restarting the job for each, and return the job's output."""
    trips = load(spark, data_dir, "trips")
    landing_dir = LandingDirectory(spark)
    trip_stream = spark.readStream.schema(trips.schema).parquet(
        landing_dir.path, recursiveFileLookup=True
    )
    delivery_paths = write_partitions(trips, F.col("delivery"))
    job = job_of(trip_stream, new_folder(spark, "stream"))
    return landing_dir.feed(job, ([path] for path in delivery_paths.values()))


def stream_clean_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the cleaned ride table as directories of ride files arrive."""
    staging_dir = f"{restore_feeds(spark, data_dir, TRIPS)}/{TRIPS}"
    partition_paths = [
        f"{staging_dir}/{name}"
        for name in folders.list_dir(spark, staging_dir)
        if "=" in name
    ]
    landing_dir = LandingDirectory(spark)
    job = rides.create_clean_rides_job(
        feeds.stream_trip_files(spark, landing_dir.path), new_folder(spark, "stream")
    )
    return landing_dir.feed(
        job, (partition_paths[offset::NUM_BATCHES] for offset in range(NUM_BATCHES))
    )


STREAM_CLEAN_TRIP_FILES_SQL = CLEAN_TRIP_FILES_SQL


def stream_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly demand and supply per planned zone from the ride stream."""
    trips = _replay_rides(spark, data_dir, *RIDE_TIME_COLUMNS, *ROUTE_COLUMNS)
    stations = assign_zones(spark, data_dir)
    return demand.zone_flows(trips, stations, new_folder(spark, "stream")).drain()


STREAM_ZONE_FLOWS_SQL = ZONE_HOURLY_FLOWS_SQL


def stream_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ride stream within and across deliveries."""
    return _run_per_delivery(spark, data_dir, rides.distinct_rides)


STREAM_DISTINCT_RIDES_SQL = "SELECT DISTINCT * EXCLUDE (delivery) FROM trips"


def stream_late_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late rides per delivery; a ride is late if its hour has already closed."""
    return _run_per_delivery(
        spark, data_dir, lambda *args: rides.LateRideSplitter(*args).job
    )


STREAM_LATE_RIDES_SQL = f"""
    SELECT delivery, closed_before,
           count(*) FILTER ((ended_at < closed_before) IS NOT TRUE) AS on_time_rides,
           count(*) FILTER (ended_at < closed_before) AS late_rides
    FROM (SELECT *, max(ended_at_full) OVER (
                        ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                    ) - INTERVAL 24 HOUR AS closed_before
          FROM ({KEPT_RIDES_SQL}))
    GROUP BY delivery, closed_before"""


def stream_demand_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join city-wide hourly demand from the ride stream to the stream of weather readings."""
    trips = _replay_rides(spark, data_dir, *RIDE_TIME_COLUMNS)
    readings = replay(load(spark, data_dir, "weather_obs"))
    return demand.demand_with_weather(
        trips, readings, new_folder(spark, "stream")
    ).drain()


STREAM_DEMAND_WITH_WEATHER_SQL = f"""
    SELECT hours.time, demand, readings.time IS NOT NULL AS has_weather, temp, rain_1h, weather_main
    FROM (SELECT started_at_full AS time, count(*) AS demand FROM ({KEPT_RIDES_SQL})
          GROUP BY ALL) hours
    LEFT JOIN ({CLEAN_WEATHER_SQL}) readings ON readings.time = hours.time"""


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station over a three-hour sliding window with a one-hour slide."""
    trips = _replay_rides(spark, data_dir, *RIDE_TIME_COLUMNS, "start_station_id")
    return demand.sliding_demand(trips, new_folder(spark, "stream")).drain()


STREAM_SLIDING_DEMAND_SQL = f"""
    SELECT station_id, span_start, span_start + INTERVAL 3 HOUR AS span_end, count(*) AS demand
    FROM (SELECT start_station_id AS station_id,
                 started_at_full - to_hours(unnest([0, 1, 2])) AS span_start
          FROM ({KEPT_RIDES_SQL}) WHERE start_station_id IS NOT NULL)
    GROUP BY station_id, span_start"""


def stream_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-station sessions of three or more departures, using a 15-minute session gap."""
    trips = _replay_rides(spark, data_dir, *RIDE_TIME_COLUMNS, "start_station_id")
    return demand.busy_periods(trips, new_folder(spark, "stream")).drain()


STREAM_BUSY_PERIODS_SQL = f"""
    WITH flagged AS (
        SELECT start_station_id AS station_id, started_at,
               if(started_at - lag(started_at) OVER (PARTITION BY station_id ORDER BY started_at)
                  <= INTERVAL 15 MINUTE, 0, 1) AS opens
        FROM ({KEPT_RIDES_SQL}) WHERE start_station_id IS NOT NULL)
    SELECT station_id, min(started_at) AS first_departure, max(started_at) AS last_departure,
           count(*) AS departures
    FROM (SELECT *, sum(opens) OVER (PARTITION BY station_id ORDER BY started_at) AS burst
          FROM flagged)
    GROUP BY station_id, burst HAVING count(*) >= 3"""


def stream_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's next-hour forecast per zone after consuming the whole stream."""
    series = replay(load(spark, data_dir, "zone_hours").drop(*WEATHER_VALUE_COLUMNS))
    model = load_saved_model(spark, data_dir)
    return forecasts.create_next_hour_forecast_job(
        series, model, new_folder(spark, "stream")
    ).drain()
