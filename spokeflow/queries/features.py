"""Queries for the forecaster's training features."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import features
from spokeflow.queries.series import LABELLED_SQL
from spokeflow.settings import CITY_TZ
from spokeflow.sources.dataset import load


def calendar_sql(tz: str = "UTC", prefix: str = "") -> str:
    """Build the SQL expressions for the four calendar features of `time`."""
    local_time = f"timezone('{tz}', time)"
    return f"""hour({local_time})::INT AS {prefix}hour,
        (isodow({local_time}) - 1)::INT AS {prefix}day_of_week, month({local_time})::INT AS {prefix}month,
        (isodow({local_time}) >= 6)::INT AS {prefix}is_weekend"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series row's hour, weekday, month and weekend flag in UTC and local time."""
    zone_hours = (
        load(spark, data_dir, "zone_hours")
        .filter("time IS NOT NULL")
        .select("zone_id", "time")
    )
    return features.with_calendar_features(
        features.with_calendar_features(zone_hours), CITY_TZ, "local_"
    )


CALENDAR_FEATURES_SQL = f"""
    SELECT zone_id, time, {calendar_sql()}, {calendar_sql("America/New_York", "local_")}
    FROM ({LABELLED_SQL})"""


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net demand with its lags, rolling mean, rolling maximum and delta.

    The rolling features and the delta include the current hour.
    """
    labelled = features.with_net_demand(load(spark, data_dir, "zone_hours"))
    return features.with_history_features(labelled.select("zone_id", "time", "label"))


LAG_ROLLING_FEATURES_SQL = f"""
    SELECT zone_id, time, label, lag(label, 1) OVER w AS lag_1, lag(label, 24) OVER w AS lag_24,
           lag(label, 168) OVER w AS lag_168,
           avg(label) OVER (w ROWS 2 PRECEDING) AS rolling_3h_mean,
           max(label) OVER (w ROWS 23 PRECEDING) AS rolling_24h_max,
           label - lag(label) OVER w AS delta_1h
    FROM ({LABELLED_SQL}) WINDOW w AS (PARTITION BY zone_id ORDER BY time)"""


def causal_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's 13 features and the train/test split for each complete row.

    History features use only earlier rows to avoid target leakage.
    """
    return features.with_split(
        features.build_training_data(load(spark, data_dir, "zone_hours"))
    )


CAUSAL_TRAINING_ROWS_SQL = f"""
    SELECT time, label, zone_id, zone_lat, zone_lng, {calendar_sql()},
           lag(label, 1) OVER w AS lag_1, lag(label, 24) OVER w AS lag_24,
           lag(label, 168) OVER w AS lag_168,
           avg(label) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3h_mean,
           max(label) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_24h_max,
           lag(label, 1) OVER w - lag(label, 2) OVER w AS delta_1h,
           if(time < TIMESTAMPTZ '2023-10-01 00:00:00+00', 'train', 'test') AS split
    FROM ({LABELLED_SQL}) WINDOW w AS (PARTITION BY zone_id ORDER BY time)
    QUALIFY row_number() OVER w > 168"""


def split_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and time range of the training and test sets."""
    return features.split_ranges(
        features.build_training_data(load(spark, data_dir, "zone_hours"))
    )


SPLIT_RANGES_SQL = f"""
    SELECT split, count(*) AS row_count, count(DISTINCT zone_id) AS zones,
           min(time) AS first_time, max(time) AS last_time
    FROM ({CAUSAL_TRAINING_ROWS_SQL}) GROUP BY split"""


def weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather categories in the series, label-encoded in alphabetical order."""
    return features.weather_codes(load(spark, data_dir, "zone_hours"))


WEATHER_CODES_SQL = """
    SELECT weather_main, (row_number() OVER (ORDER BY weather_main) - 1)::INT AS weather_main_index,
           count(*) AS row_count
    FROM zone_hours WHERE weather_main IS NOT NULL GROUP BY weather_main"""
