"""Incrementally maintained tables. Each query replays all input batches."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators.rides import is_late
from spokeflow.plans.deliveries import (
    CurrentRides,
    StationFlowCounts,
    StationHistory,
    catch_up,
)
from spokeflow.plans.monthly import FeatureStore, MonthlyFlows
from spokeflow.plans.rezoning import IncrementalZoning
from spokeflow.queries.features import LAG_ROLLING_FEATURES_SQL
from spokeflow.queries.flows import STATION_HOURLY_FLOWS_SQL, station_flows_sql
from spokeflow.queries.rides import RIDE_ENDS_SQL
from spokeflow.queries.weather import clean_weather
from spokeflow.sources.dataset import load
from spokeflow.sources.schemas import RIDE_COLUMNS
from spokeflow.sources.scratch import new_folder


def upsert_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries one at a time and return the latest record for each ride."""
    current_rides = CurrentRides(spark, new_folder(spark, "rides"))
    catch_up(current_rides, load(spark, data_dir, "trips"))
    current_rides.rides.compact()
    return current_rides.rides.read()


UPSERT_RIDES_SQL = f"""
    SELECT * FROM trips WHERE ride_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ride_id
        ORDER BY delivery DESC, ended_at DESC NULLS LAST,
                 {", ".join(f"{column} NULLS FIRST" for column in RIDE_COLUMNS)}) = 1"""


def incremental_station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly station counts incrementally, applying late-arriving rides and corrections."""
    flows = StationFlowCounts(spark, new_folder(spark, "flows"))
    catch_up(flows, load(spark, data_dir, "trips"))
    flows.counts.compact()
    return flows.counts.read()


INCREMENTAL_STATION_FLOWS_SQL = station_flows_sql(f"({UPSERT_RIDES_SQL})")


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of station names across deliveries."""
    history = StationHistory(spark, new_folder(spark, "history"))
    catch_up(history, load(spark, data_dir, "trips"))
    history.versions.compact()
    return history.versions.read()


STATION_HISTORY_SQL = f"""
    WITH commonest AS (
        SELECT station_id, delivery, station_name FROM ({RIDE_ENDS_SQL})
        WHERE station_id IS NOT NULL AND station_name IS NOT NULL
        GROUP BY station_id, delivery, station_name
        QUALIFY row_number() OVER (
            PARTITION BY station_id, delivery ORDER BY count(*) DESC, station_name) = 1),
    renamed AS (
        SELECT * FROM commonest
        QUALIFY station_name IS DISTINCT FROM
                lag(station_name) OVER (PARTITION BY station_id ORDER BY delivery))
    SELECT station_id, row_number() OVER w::INT AS version, station_name,
           delivery AS valid_from, lead(delivery) OVER w AS valid_to
    FROM renamed WINDOW w AS (PARTITION BY station_id ORDER BY delivery)"""


def rezone_with_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the zones with each delivery's station changes and return the zone series."""
    zoning = IncrementalZoning(spark, new_folder(spark, "zones"))
    catch_up(zoning, load(spark, data_dir, "trips"))
    return zoning.series(clean_weather(spark, data_dir))


def backfill_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a flow table without late-arriving rides, then backfill them for August 2023 only."""
    rides = load(spark, data_dir, "trips")
    table = MonthlyFlows(spark, new_folder(spark, "monthly"), "flows")
    table.build(rides.filter(~is_late()))
    table.backfill(rides, 2023, 8)
    return table.read()


_ON_TIME_RIDES_SQL = """(
    SELECT * FROM trips WHERE (year(ended_at) * 100 + month(ended_at) < delivery) IS NOT TRUE)"""

BACKFILL_MONTH_SQL = f"""
    SELECT *, strftime(time, '%Y-%m') AS month FROM ({station_flows_sql(_ON_TIME_RIDES_SQL)})
    WHERE month <> '2023-08'
    UNION ALL
    SELECT *, strftime(time, '%Y-%m') AS month FROM ({STATION_HOURLY_FLOWS_SQL})
    WHERE month = '2023-08'"""


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store lag and rolling features month by month without recomputing earlier months."""
    feature_store = FeatureStore(spark, new_folder(spark, "features"))
    feature_store.catch_up(load(spark, data_dir, "zone_hours"))
    return feature_store.features.read()


INCREMENTAL_FEATURES_SQL = LAG_ROLLING_FEATURES_SQL
