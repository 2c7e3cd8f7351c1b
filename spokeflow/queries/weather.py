"""Queries that clean weather readings and join them to rides."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import weather
from spokeflow.queries.rides import KEPT_RIDES_SQL, clean_trips
from spokeflow.settings import CITY_TZ
from spokeflow.sources.dataset import load
from spokeflow.sources.schemas import WEATHER_VALUE_COLUMNS


def clean_weather_sql(relation: str, time_expr: str = "to_timestamp(dt)") -> str:
    """Build SQL that cleans the raw weather readings in `relation`."""
    order_by = ", ".join(f"{name} NULLS FIRST" for name in WEATHER_VALUE_COLUMNS)
    return f"""
    SELECT * REPLACE (last_value(visibility IGNORE NULLS) OVER (ORDER BY time) AS visibility)
    FROM (SELECT {", ".join(WEATHER_VALUE_COLUMNS)}, {time_expr} AS time FROM {relation} WHERE dt IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY {time_expr} ORDER BY {order_by}) = 1)"""


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate readings by timestamp and forward-fill visibility."""
    return weather.clean_weather(load(spark, data_dir, "weather_obs"))


CLEAN_WEATHER_SQL = clean_weather_sql("weather_obs")


def clean_weather_legacy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the readings, shifting timestamps by the city's UTC offset to match legacy tables."""
    return weather.clean_weather(
        load(spark, data_dir, "weather_obs"), legacy_shift_tz=CITY_TZ
    )


CLEAN_WEATHER_LEGACY_TIME_SQL = clean_weather_sql(
    "weather_obs", "timezone('UTC', timezone('America/New_York', to_timestamp(dt)))"
)


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each ride to the latest reading at its start time, with a three-hour tolerance."""
    weather_columns = ["temp", "visibility", "rain_1h", "weather_main"]
    readings = clean_weather(spark, data_dir).select("time", *weather_columns)
    return weather.with_latest_weather(clean_trips(spark, data_dir), readings).select(
        "ride_id", "started_at", "start_station_id", "weather_time", *weather_columns
    )


TRIPS_WITH_WEATHER_SQL = f"""
    WITH readings AS ({CLEAN_WEATHER_SQL}),
    latest AS (SELECT ride_id, started_at, start_station_id, time AS latest_time
               FROM ({KEPT_RIDES_SQL}) ASOF LEFT JOIN readings ON started_at >= time)
    SELECT ride_id, started_at, start_station_id, time AS weather_time,
           temp, visibility, rain_1h, weather_main
    FROM latest LEFT JOIN readings ON time = latest_time AND started_at <= time + INTERVAL 3 HOUR"""
