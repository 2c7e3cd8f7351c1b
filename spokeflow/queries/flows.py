"""Hourly station and zone flows, and the zone time series derived from them."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import flows, quality, rebalancing, routes, series
from spokeflow.plans.enrichment import enrich
from spokeflow.plans.layout import SERIES, TRIPS, WEATHER, read_stored_table
from spokeflow.queries.rides import (
    KEPT_RIDES_SQL,
    clean_trips,
    valid_rides_sql,
    ride_endpoints_sql,
    timed_rides_sql,
)
from spokeflow.queries.stations import (
    ASSIGN_ZONES_SQL,
    STATION_DIMENSION_SQL,
    assign_zones,
    station_dimension,
)
from spokeflow.queries.weather import CLEAN_WEATHER_SQL, clean_weather
from spokeflow.session import run_concurrently
from spokeflow.sources.dataset import load
from spokeflow.sources.scratch import materialize_as_parquet, materialize, new_folder
from spokeflow.sources.tables import write_and_read_table, write_table


def station_flows_sql(raw_rides: str) -> str:
    """Build SQL that aggregates a relation of raw rides into flows per station and hour."""
    return f"""
    SELECT station_id, time, sum(demand)::BIGINT AS demand, sum(supply)::BIGINT AS supply
    FROM ({ride_endpoints_sql(valid_rides_sql(raw_rides))})
    WHERE station_id IS NOT NULL GROUP BY station_id, time"""


def station_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per station and hour."""
    return flows.station_hourly_flows(clean_trips(spark, data_dir))


STATION_HOURLY_FLOWS_SQL = station_flows_sql("trips")


def zone_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per planned zone and hour."""
    return flows.zone_hourly_flows(
        clean_trips(spark, data_dir), assign_zones(spark, data_dir)
    )


ZONE_HOURLY_FLOWS_SQL = f"""
    SELECT zone_id, time, sum(demand)::BIGINT AS demand, sum(supply)::BIGINT AS supply
    FROM ({STATION_HOURLY_FLOWS_SQL}) JOIN ({ASSIGN_ZONES_SQL}) USING (station_id)
    GROUP BY zone_id, time"""


def _build_planned_zone_series(
    spark: SparkSession, data_dir: str, dense: bool
) -> DataFrame:
    weather = clean_weather(spark, data_dir)
    zones = load(spark, data_dir, "zone_centres")
    return series.zone_series(zone_hourly_flows(spark, data_dir), weather, zones, dense)


def zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather, demand and supply for every planned zone and weather timestamp."""
    return _build_planned_zone_series(spark, data_dir, dense=False)


def zone_grid_sql(axis: str) -> str:
    """Build SQL that cross joins the planned zones with a query of `time` and weather columns."""
    return f"""
    SELECT unnest((SELECT list(z) FROM zone_centres z), recursive := true), time, * EXCLUDE (time)
    FROM ({axis})"""


def _series_sql(axis: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(demand, 0) AS demand, coalesce(supply, 0) AS supply)
    FROM ({zone_grid_sql(axis)}) LEFT JOIN ({ZONE_HOURLY_FLOWS_SQL}) USING (zone_id, time)"""


ZONE_SERIES_SQL = _series_sql(CLEAN_WEATHER_SQL)


def zone_series_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone series on a gap-free hourly grid.

    Rides in hours without weather data are retained, and a lag of N rows equals N hours.
    """
    return _build_planned_zone_series(spark, data_dir, dense=True)


_WHOLE_HOURS_SQL = f"""
    WITH readings AS ({CLEAN_WEATHER_SQL})
    SELECT * FROM (SELECT unnest(generate_series(date_trunc('hour', min(time)), max(time),
                                                 INTERVAL 1 HOUR)) AS time FROM readings)
    LEFT JOIN readings USING (time) WHERE time >= (SELECT min(time) FROM readings)"""

ZONE_SERIES_DENSE_SQL = f"""
    SELECT *, time IN (SELECT time FROM ({CLEAN_WEATHER_SQL})) AS has_weather
    FROM ({_series_sql(_WHOLE_HOURS_SQL)})"""


def enrich_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned tables, run the enrichment job on them, and read back the series."""
    root = new_folder(spark, "enrichment")
    run_concurrently(
        spark,
        [
            lambda: write_table(clean_trips(spark, data_dir), root, TRIPS),
            lambda: write_table(clean_weather(spark, data_dir), root, WEATHER),
        ],
    )
    enrich(spark, root)
    return read_stored_table(spark, root, SERIES).drop("month")


def zone_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count and mean duration per origin-destination pair of planned zones."""
    return routes.zone_od_matrix(
        clean_trips(spark, data_dir), assign_zones(spark, data_dir)
    )


ZONE_OD_MATRIX_SQL = f"""
    WITH members AS ({ASSIGN_ZONES_SQL})
    SELECT origin.zone_id AS from_zone_id, goal.zone_id AS to_zone_id, count(*) AS rides,
           avg(duration) AS mean_duration,
           count(*) / sum(count(*)) OVER (PARTITION BY origin.zone_id) AS share
    FROM ({KEPT_RIDES_SQL})
    JOIN members origin ON origin.station_id = start_station_id
    JOIN members goal ON goal.station_id = end_station_id
    GROUP BY origin.zone_id, goal.zone_id"""


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's minimum-cost bike moves from surplus zones to deficit zones.

    Returns the daily totals.
    """
    balances = materialize(
        rebalancing.daily_balances(zone_hourly_flows(spark, data_dir))
    )
    moves = rebalancing.plan_moves(balances, load(spark, data_dir, "zone_centres"))
    return rebalancing.summarize_plan(
        balances, write_and_read_table(moves, new_folder(spark, "plan"), "moves")
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each pipeline stage, from the raw tables to the zone series."""
    trips = clean_trips(spark, data_dir)
    zones = load(spark, data_dir, "zone_centres")
    weather = clean_weather(spark, data_dir)
    return quality.count_rows_by_stage(
        {
            "raw_trips": load(spark, data_dir, "trips"),
            "raw_weather": load(spark, data_dir, "weather_obs"),
            "clean_trips": trips,
            "clean_weather": weather,
            "stations": station_dimension(spark, data_dir),
            "zones": zones,
            # Materialize first: for a plain count, Spark would optimize away the flows join.
            "series": materialize_as_parquet(zone_series(spark, data_dir), "series"),
        }
    )


STAGE_COUNTS_SQL = f"""
    SELECT 'raw_trips' AS stage, count(*) AS row_count FROM trips
    UNION ALL SELECT 'raw_weather', count(*) FROM weather_obs
    UNION ALL SELECT 'clean_trips', count(*) FROM ({KEPT_RIDES_SQL})
    UNION ALL SELECT 'clean_weather', count(*) FROM ({CLEAN_WEATHER_SQL})
    UNION ALL SELECT 'stations', count(*) FROM ({STATION_DIMENSION_SQL})
    UNION ALL SELECT 'zones', count(*) FROM zone_centres
    UNION ALL SELECT 'series', count(*) FROM ({ZONE_SERIES_SQL})"""


def flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw rides with series demand and supply, by delivery and exclusion reason."""
    return quality.flow_reconciliation(
        load(spark, data_dir, "trips"),
        station_dimension(spark, data_dir),
        clean_weather(spark, data_dir),
    )


FLOW_RECONCILIATION_SQL = f"""
    SELECT delivery, side, outcome, count(*) AS rides
    FROM (SELECT delivery, if(demand = 1, 'demand', 'supply') AS side,
                 CASE WHEN (duration BETWEEN 0 AND 24) IS NOT TRUE THEN 'bad_duration'
                      WHEN station_id IS NULL THEN 'no_station'
                      WHEN station_id NOT IN (SELECT station_id FROM ({STATION_DIMENSION_SQL}))
                           THEN 'unknown_station'
                      WHEN time NOT IN (SELECT time FROM ({CLEAN_WEATHER_SQL})) THEN 'no_weather'
                      ELSE 'counted' END AS outcome
          FROM ({ride_endpoints_sql(timed_rides_sql("trips"))}))
    GROUP BY ALL"""
