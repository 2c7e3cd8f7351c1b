"""Ride cleaning and reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import occupancy, quality, rides, ridership, routes
from spokeflow.sources.dataset import load
from spokeflow.sources.scratch import new_folder
from spokeflow.sources.tables import write_and_read_table


def local_to_utc_sql(local_time_expr: str) -> str:
    """Build SQL that converts a New York local time to UTC.

    Ambiguous DST times resolve to the earlier occurrence; DuckDB defaults to the later one.
    """
    return f"""least(
        timezone('America/New_York', {local_time_expr}),
        timezone('America/New_York', {local_time_expr} - INTERVAL 1 HOUR) + INTERVAL 1 HOUR)"""


def timed_rides_sql(raw_rides: str) -> str:
    """Build SQL that returns all raw rides with UTC timestamps, duration and hour buckets."""
    return f"""
    SELECT *,
           (floor(epoch(ended_at)) - floor(epoch(started_at))) / 3600 AS duration,
           date_trunc('hour', started_at) AS started_at_full,
           date_trunc('hour', ended_at) AS ended_at_full
    FROM (SELECT * REPLACE ({local_to_utc_sql("started_at")} AS started_at,
                            {local_to_utc_sql("ended_at")} AS ended_at)
          FROM {raw_rides})"""


def valid_rides_sql(raw_rides: str) -> str:
    """Build SQL that filters `timed_rides_sql` to rides lasting 0 to 24 hours."""
    return (
        f"SELECT * FROM ({timed_rides_sql(raw_rides)}) WHERE duration BETWEEN 0 AND 24"
    )


def ride_endpoints_sql(timed_rides: str) -> str:
    """Build SQL that expands each ride in a query into a departure row and an arrival row."""
    return f"""
    SELECT *, start_station_id AS station_id, start_station_name AS station_name,
           start_lat AS station_lat, start_lng AS station_lng,
           started_at AS instant, started_at_full AS time, 1 AS demand, 0 AS supply
    FROM ({timed_rides})
    UNION ALL
    SELECT *, end_station_id, end_station_name, end_lat, end_lng, ended_at, ended_at_full, 0, 1
    FROM ({timed_rides})"""


KEPT_RIDES_SQL = valid_rides_sql("trips")
RIDE_ENDS_SQL = ride_endpoints_sql(KEPT_RIDES_SQL)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides lasting 0 to 24 hours, with UTC timestamps, duration and hour buckets."""
    return rides.clean_trips(load(spark, data_dir, "trips").drop("delivery"))


CLEAN_TRIPS_SQL = f"SELECT * EXCLUDE (delivery) FROM ({KEPT_RIDES_SQL})"


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and late rows per monthly delivery as a pre-load check."""
    return quality.delivery_quality(load(spark, data_dir, "trips"))


DELIVERY_QUALITY_SQL = """
    SELECT delivery, count(*) AS row_count, count(DISTINCT ride_id) AS ride_ids,
           count(*) - count(DISTINCT t) AS copies,
           count(DISTINCT ride_id) FILTER (first_delivery < delivery) AS seen_before,
           count(*) FILTER (started_at IS NULL OR ended_at IS NULL) AS missing_time,
           count(*) FILTER (start_station_id IS NULL OR end_station_id IS NULL) AS missing_station,
           count(*) FILTER (year(ended_at) * 100 + month(ended_at) < delivery) AS late_rows
    FROM (SELECT *, min(delivery) OVER (PARTITION BY ride_id) AS first_delivery FROM trips) t
    GROUP BY delivery"""


def ridership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count and mean duration by month, rider type and bike type, with subtotals."""
    return ridership.ridership_rollup(clean_trips(spark, data_dir))


_BY_MONTH_SQL = f"""
    SELECT *, strftime(timezone('America/New_York', started_at), '%Y-%m') AS month
    FROM ({KEPT_RIDES_SQL})"""

RIDERSHIP_ROLLUP_SQL = f"""
    SELECT (3 - bit_count(grouping(month, member_casual, rideable_type)))::INT AS level,
           month, member_casual, rideable_type, count(*) AS rides, avg(duration) AS mean_duration
    FROM ({_BY_MONTH_SQL})
    GROUP BY ROLLUP (month, member_casual, rideable_type) HAVING count(*) > 0"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ride duration per start station."""
    return ridership.duration_quantiles(clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rides and routes per month and overall from stored daily sketches."""
    sketches = ridership.daily_sketches(clean_trips(spark, data_dir))
    return ridership.approx_distinct_by_month(
        write_and_read_table(sketches, new_folder(spark, "sketches"), "daily")
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent destinations for each start station."""
    return routes.top_destinations(clean_trips(spark, data_dir))


ROUTE_COUNTS_SQL = f"""
    SELECT start_station_id, end_station_id, count(*) AS rides FROM ({KEPT_RIDES_SQL})
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL"""

TOP_DESTINATIONS_SQL = f"""
    SELECT start_station_id,
           row_number() OVER (
               PARTITION BY start_station_id ORDER BY rides DESC, end_station_id)::INT AS place,
           end_station_id, rides
    FROM ({ROUTE_COUNTS_SQL}) QUALIFY place <= 5"""


def heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of all station-to-station rides."""
    return routes.frequent_routes(clean_trips(spark, data_dir))


HEAVY_ROUTES_SQL = f"""
    SELECT *, sum(rides) OVER ()::BIGINT AS total_rides FROM ({ROUTE_COUNTS_SQL})
    QUALIFY rides * 1000 >= total_rides"""


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station PageRank over the observed rides to show where bikes tend to accumulate."""
    return routes.station_pagerank(clean_trips(spark, data_dir))


def station_daily_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to cover each day's rides."""
    return occupancy.station_daily_swing(clean_trips(spark, data_dir))


STATION_DAILY_SWING_SQL = f"""
    SELECT station_id, day, sum(demand)::BIGINT AS demand, sum(supply)::BIGINT AS supply,
           greatest(0, -min(balance))::BIGINT AS bikes_needed,
           greatest(0, max(balance))::BIGINT AS docks_needed
    FROM (SELECT *, timezone('America/New_York', instant)::DATE AS day,
                 sum(supply - demand) OVER (
                     PARTITION BY station_id, day ORDER BY instant) AS balance
          FROM ({RIDE_ENDS_SQL}) WHERE station_id IS NOT NULL)
    GROUP BY station_id, day"""


def bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides in each hour and when it was reached."""
    return occupancy.bikes_in_use(clean_trips(spark, data_dir))


BIKES_IN_USE_SQL = f"""
    WITH moving AS (SELECT * FROM ({KEPT_RIDES_SQL}) WHERE started_at < ended_at),
    changes AS (
        SELECT started_at AS instant, 1 AS change FROM moving
        UNION ALL SELECT ended_at, -1 FROM moving
        UNION ALL SELECT unnest(generate_series(started_at_full, ended_at, INTERVAL 1 HOUR)), 0
                  FROM moving),
    levels AS (SELECT DISTINCT instant, sum(change) OVER (ORDER BY instant) AS n FROM changes)
    SELECT date_trunc('hour', instant) AS time, n::BIGINT AS peak_rides, instant AS peak_at
    FROM levels WHERE n > 0
    QUALIFY row_number() OVER (PARTITION BY time ORDER BY n DESC, instant) = 1"""
