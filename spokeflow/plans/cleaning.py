"""Cleaning job that reads raw CSV directories and writes clean ride and weather tables."""

import logging

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from spokeflow.operators.rides import clean_trips
from spokeflow.operators.weather import clean_weather
from spokeflow.plans.layout import TRIPS, WEATHER
from spokeflow.session import run_concurrently
from spokeflow.settings import CITY_TZ
from spokeflow.sources import feeds
from spokeflow.sources.tables import write_table

log = logging.getLogger(__name__)


def clean_trip_feed(
    spark: SparkSession,
    raw_path: str,
    data_root: str,
    tz: str = CITY_TZ,
    allow_fractions: bool = False,
) -> dict[str, int]:
    """Overwrite the clean ride table and return row counts observed during a single scan."""
    parsed = feeds.parse_trip_fields(
        feeds.scan_trip_files(spark, raw_path), tz, allow_fractions
    )
    observation = Observation()
    observed = parsed.observe(
        observation,
        F.expr("count(*) AS trip_lines"),
        F.expr("count_if(defect IS NULL) AS trips_read"),
    )
    rows_written = write_table(
        clean_trips(feeds.filter_well_formed(observed)), data_root, TRIPS
    )
    counts = {**observation.get, "trips_clean": rows_written}
    log.info("cleaned rides: %s", counts)
    return counts


def clean_weather_feed(
    spark: SparkSession,
    raw_path: str,
    data_root: str,
    legacy_shift_tz: str | None = None,
) -> dict[str, int]:
    """Overwrite the clean weather table and return row counts before and after cleaning."""
    readings = feeds.read_weather_csv(spark, raw_path)
    rows_written = write_table(
        clean_weather(readings, legacy_shift_tz), data_root, WEATHER
    )
    counts = {"weather_read": readings.count(), "weather_clean": rows_written}
    log.info("cleaned weather: %s", counts)
    return counts


def clean(
    spark: SparkSession,
    raw_root: str,
    data_root: str,
    tz: str = CITY_TZ,
    allow_fractions: bool = False,
    legacy_weather_time: bool = False,
) -> dict[str, int]:
    """Clean the feeds in `raw_root/trips` and `raw_root/weather`; return row counts per stage."""
    legacy_shift_tz = tz if legacy_weather_time else None
    ride_counts, weather_counts = run_concurrently(
        spark,
        [
            lambda: clean_trip_feed(
                spark, f"{raw_root}/{TRIPS}", data_root, tz, allow_fractions
            ),
            lambda: clean_weather_feed(
                spark, f"{raw_root}/{WEATHER}", data_root, legacy_shift_tz
            ),
        ],
    )
    return ride_counts | weather_counts
