"""Queries that serve data to the map."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import lookups
from spokeflow.plans.layout import STATIONS, ZONES
from spokeflow.plans.serving import MapTables, publish_series
from spokeflow.queries.rides import local_to_utc_sql
from spokeflow.queries.series import LABELLED_SQL, iso_text_sql
from spokeflow.queries.stations import ASSIGN_ZONES_SQL, assign_zones
from spokeflow.settings import CITY_TZ
from spokeflow.sources import schemas
from spokeflow.sources.dataset import load
from spokeflow.sources.scratch import materialize, new_folder
from spokeflow.sources.tables import write_table

# The hour shown on the map, as the selected local time and as the raw request string.
SELECTED_TIME = datetime(2023, 9, 29, 8, tzinfo=ZoneInfo(CITY_TZ))
REQUEST_TIME_TEXT = "2023-09-29T12:00:00.000 00:00"


def zone_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's series row for the selected hour."""
    return lookups.zone_snapshot(load(spark, data_dir, "zone_hours"), SELECTED_TIME)


ZONE_SNAPSHOT_SQL = (
    "SELECT * FROM zone_hours WHERE time = TIMESTAMPTZ '2023-09-29 08:00:00-04'"
)


def json_record_sql(schema) -> str:
    """Build SQL that serializes a row as a JSON object with string values.

    Only supports numbers that do not require scientific notation.
    """
    string_exprs = {
        c: iso_text_sql(c) if c == "time" else f"{c}::TEXT" for c in schema.names
    }
    pairs = ", ".join(
        f"'{name}', coalesce({expr}, 'null')" for name, expr in string_exprs.items()
    )
    return f"json_object({pairs})::TEXT"


def serve_stations_and_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station and zone tables, then serve the map's station and zone lists from them."""
    root = new_folder(spark, "map")
    write_table(assign_zones(spark, data_dir), root, STATIONS)
    write_table(load(spark, data_dir, "zone_centres"), root, ZONES)
    with MapTables(spark, root) as tables:
        stations = tables.list_stations().selectExpr(
            "'station' kind", "station_id id", "record"
        )
        zones = tables.list_zones().selectExpr(
            "'zone' kind", "string(zone_id) id", "record"
        )
        return materialize(stations.union(zones))


SERVE_STATIONS_AND_ZONES_SQL = f"""
    SELECT 'station' AS kind, station_id AS id, {json_record_sql(schemas.STATIONS)} AS record
    FROM ({ASSIGN_ZONES_SQL})
    UNION ALL SELECT 'zone', zone_id::TEXT, {json_record_sql(schemas.ZONES)} FROM zone_centres"""


def serve_zone_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the series, then serve a snapshot of all zones at the requested timestamp."""
    root = new_folder(spark, "map")
    publish_series(load(spark, data_dir, "zone_hours"), root)
    with MapTables(spark, root) as tables:
        return materialize(tables.snapshot(REQUEST_TIME_TEXT))


SERVE_ZONE_SNAPSHOT_SQL = f"""
    SELECT zone_id, {json_record_sql(schemas.SERIES)} AS record FROM ({ZONE_SNAPSHOT_SQL})"""


def map_zone_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone with its imbalance and the colour scale bounds for the selected hour."""
    return lookups.zone_view(
        load(spark, data_dir, "zone_centres"), zone_snapshot(spark, data_dir)
    )


MAP_ZONE_VIEW_SQL = f"""
    WITH shown AS ({ZONE_SNAPSHOT_SQL})
    SELECT zone_centres.*, demand IS NOT NULL AS has_data, demand, supply,
           supply - demand AS net_supply,
           (SELECT min(supply - demand) - 5 FROM shown) AS scale_low,
           (SELECT max(supply - demand) + 5 FROM shown) AS scale_high
    FROM zone_centres LEFT JOIN shown USING (zone_id)"""


def map_station_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station with its zone's demand and supply for the selected hour."""
    return lookups.with_zone_metrics(
        assign_zones(spark, data_dir), zone_snapshot(spark, data_dir)
    )


MAP_STATION_VIEW_SQL = f"""
    SELECT stations.*, demand IS NOT NULL AS has_data, demand, supply
    FROM ({ASSIGN_ZONES_SQL}) stations LEFT JOIN ({ZONE_SNAPSHOT_SQL}) USING (zone_id)"""


def imbalance_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imbalance range across zones and the colour scale bounds for each hour."""
    return lookups.imbalance_extent(load(spark, data_dir, "zone_hours"))


IMBALANCE_EXTENT_SQL = f"""
    SELECT time, count(*) AS zones, min(-label) AS min_net_supply, max(-label) AS max_net_supply,
           min(-label) - 5 AS scale_low, max(-label) + 5 AS scale_high
    FROM ({LABELLED_SQL}) GROUP BY time"""


def hourly_weather_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly weather displayed on the map."""
    return lookups.snapshot_weather(load(spark, data_dir, "zone_hours"))


HOURLY_WEATHER_PANEL_SQL = f"""
    SELECT time, weather_main, weather_description, temp, feels_like, humidity, wind_speed,
           wind_deg, visibility, count(*) AS zones
    FROM ({LABELLED_SQL}) GROUP BY ALL"""


def request_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's `time_text` into a timestamp, or null if it is invalid."""
    requests = load(spark, data_dir, "map_requests").filter("time_text IS NOT NULL")
    return lookups.parse_instant(requests).select("request_id", "time")


REQUEST_INSTANTS_SQL = r"""
    WITH parts AS (
        SELECT request_id, unnest(regexp_extract(
            replace(time_text, ' ', '+'),
            '^(\d{4}-\d\d-\d\d)[Tt]((?:[01]\d|2[0-3]):[0-5]\d)(?::([0-5]\d)(?:\.(\d{1,9}))?)?'
            || '(?:[Zz]|([+-])(\d\d):([0-5]\d))$',
            ['date', 'clock', 'secs', 'digits', 'sign', 'hh', 'mm']))
        FROM map_requests WHERE time_text IS NOT NULL),
    numbers AS (
        SELECT request_id, try_cast(date || ' ' || clock || ':00+00' AS TIMESTAMPTZ) AS base,
               ('0' || secs || rpad(digits[:6], 6, '0'))::BIGINT AS micros,
               (sign || '0' || hh)::INT * 60 + (sign || '0' || mm)::INT AS ahead
        FROM parts)
    SELECT request_id,
           if(abs(ahead) <= 18 * 60, base + to_microseconds(micros) - to_minutes(ahead),
              NULL) AS time
    FROM numbers"""


def picker_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each selected local month, day and hour to a timestamp and request string."""
    selections = load(spark, data_dir, "map_requests").dropna(
        how="all", subset=["pick_month", "pick_day", "pick_hour"]
    )
    return lookups.with_local_hour_key(selections, SELECTED_TIME.year).select(
        "request_id", "time", "iso_text"
    )


PICKER_INSTANTS_SQL = f"""
    SELECT *, {iso_text_sql("time")} AS iso_text
    FROM (SELECT request_id, {local_to_utc_sql("picked")} AS time
          FROM (SELECT *, if(pick_hour BETWEEN 0 AND 23,
                             try(make_timestamp(2023, pick_month, pick_day, pick_hour, 0, 0)),
                             NULL) AS picked
                FROM map_requests WHERE coalesce(pick_month, pick_day, pick_hour) IS NOT NULL))"""


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the requested snapshot for each entry in the request log."""
    requests = load(spark, data_dir, "map_requests")
    series = load(spark, data_dir, "zone_hours")
    return lookups.answer_requests(requests, series, SELECTED_TIME.year)


ANSWER_REQUESTS_SQL = f"""
    WITH asked AS (
        SELECT request_id, if(time_text IS NULL, picked.time, typed.time) AS time
        FROM map_requests LEFT JOIN ({REQUEST_INSTANTS_SQL}) typed USING (request_id)
                          LEFT JOIN ({PICKER_INSTANTS_SQL}) picked USING (request_id))
    SELECT request_id, time,
           CASE WHEN time IS NULL THEN 'invalid' WHEN count(zone_id) = 0 THEN 'empty'
                ELSE 'ok' END AS status,
           count(zone_id) AS zones, sum(demand)::BIGINT AS demand, sum(supply)::BIGINT AS supply,
           first(zone_id ORDER BY demand - supply DESC, zone_id) AS neediest_zone_id
    FROM asked LEFT JOIN zone_hours USING (time) GROUP BY request_id, time"""
