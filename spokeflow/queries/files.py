"""Jobs on raw CSV files. Each first restores the archived lines to files in nested directories."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.learning.boosting import Boosting
from spokeflow.operators.quality import rejected_lines
from spokeflow.plans import cleaning, end_to_end
from spokeflow.plans.forecasting import Recipe
from spokeflow.plans.layout import SERIES_CSV, TRIPS, WEATHER, read_stored_table
from spokeflow.queries.rides import valid_rides_sql, timed_rides_sql
from spokeflow.queries.stations import decimal_sql
from spokeflow.queries.weather import clean_weather_sql
from spokeflow.sources import feeds
from spokeflow.sources.archive import restore_files
from spokeflow.sources.dataset import load
from spokeflow.sources.schemas import DOUBLE, RIDE_COLUMNS, TEXT, WEATHER_FEED
from spokeflow.sources.scratch import new_folder
from spokeflow.sources.series_csv import read_series_csv
from spokeflow.sources.tables import create_local_df, write_and_read_table

_ARCHIVES = {
    TRIPS: ("trip_lines", RIDE_COLUMNS),
    WEATHER: ("weather_lines", WEATHER_FEED.names),
}


def restore_feeds(spark: SparkSession, data_dir: str, *feed_names: str) -> str:
    """Restore the given feeds' raw files into a new directory and return its path."""
    raw_root = new_folder(spark, "raw")
    for feed_name in feed_names:
        archive_table, columns = _ARCHIVES[feed_name]
        restore_files(
            load(spark, data_dir, archive_table), f"{raw_root}/{feed_name}", columns
        )
    return raw_root


def _split_fields_sql(archive_table: str) -> str:
    return f"""
    SELECT *, [nullif(trim(field[2:], '"'), '')
               FOR field IN regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)')] AS fields
    FROM {archive_table} WHERE line_no <> 1 AND regexp_matches(line_text, '[^\\x00-\\x20]')"""


def _parse_local_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMP), NULL)"


_RIDE_LINES_SQL = f"""
    SELECT * REPLACE ({_parse_local_timestamp_sql("fields[3]")} AS started_at,
                      {_parse_local_timestamp_sql("fields[4]")} AS ended_at),
           CASE WHEN len(fields) <> 13 THEN 'field_count'
                WHEN fields[3] IS NOT NULL AND {_parse_local_timestamp_sql("fields[3]")} IS NULL
                  OR fields[4] IS NOT NULL AND {_parse_local_timestamp_sql("fields[4]")} IS NULL
                THEN 'bad_time' END AS defect
    FROM (SELECT *, {", ".join(f"fields[{n}] AS {name}" for n, name in enumerate(RIDE_COLUMNS, 1))}
          FROM ({_split_fields_sql("trip_lines")}))"""

WELL_FORMED_RIDES_SQL = f"""(
    SELECT {", ".join(RIDE_COLUMNS)} FROM ({_RIDE_LINES_SQL}) WHERE defect IS NULL)"""


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ride files, returning one row per well-formed line."""
    return feeds.read_trips_csv(spark, restore_feeds(spark, data_dir, TRIPS))


READ_TRIP_FILES_SQL = f"""
    SELECT {", ".join(RIDE_COLUMNS)} FROM ({timed_rides_sql(WELL_FORMED_RIDES_SQL)})"""


def clean_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the ride files and return the table it writes."""
    data_root = new_folder(spark, "clean")
    cleaning.clean_trip_feed(spark, restore_feeds(spark, data_dir, TRIPS), data_root)
    return read_stored_table(spark, data_root, TRIPS)


CLEAN_TRIP_FILES_SQL = valid_rides_sql(WELL_FORMED_RIDES_SQL)


def trip_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the ride lines dropped by cleaning, with location and reason."""
    rejects = rejected_lines(load(spark, data_dir, "trip_lines"))
    return write_and_read_table(
        rejects, new_folder(spark, "quarantine"), "rejected_lines"
    )


TRIP_FILE_REJECTS_SQL = f"""
    SELECT file_path, line_no,
           coalesce(defect, CASE WHEN duration IS NULL THEN 'missing_time'
                                 WHEN duration < 0 THEN 'negative_duration'
                                 WHEN duration > 24 THEN 'over_24_hours' END) AS reason,
           line_text
    FROM ({timed_rides_sql(f"({_RIDE_LINES_SQL})")}) WHERE reason IS NOT NULL"""


def read_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather files, returning one row per line with malformed fields set to null."""
    return feeds.read_weather_csv(spark, restore_feeds(spark, data_dir, WEATHER))


def _weather_field_sql(position: int, field) -> str:
    raw_expr = f"fields[{position}]"
    sql_type = field.dataType.simpleString()
    int_expr = f"try_cast(regexp_extract({raw_expr}, '^[+-]?[0-9]+$') AS {sql_type})"
    typed_expr = {TEXT: raw_expr, DOUBLE: decimal_sql(raw_expr)}.get(
        field.dataType, int_expr
    )
    return f'{typed_expr} AS "{field.name}"'


READ_WEATHER_FILES_SQL = f"""
    SELECT {", ".join(_weather_field_sql(n, field) for n, field in enumerate(WEATHER_FEED, 1))}
    FROM ({_split_fields_sql("weather_lines")})"""


def clean_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the weather files and return the table it writes."""
    data_root = new_folder(spark, "clean")
    cleaning.clean_weather_feed(
        spark, restore_feeds(spark, data_dir, WEATHER), data_root
    )
    return read_stored_table(spark, data_root, WEATHER)


CLEAN_WEATHER_FILES_SQL = clean_weather_sql(f"({READ_WEATHER_FILES_SQL})")


def clean_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job on both feeds and return the row count at each stage."""
    raw_root = restore_feeds(spark, data_dir, TRIPS, WEATHER)
    counts = cleaning.clean(spark, raw_root, new_folder(spark, "clean"))
    return create_local_df(spark, counts.items(), "stage string, row_count bigint")


CLEAN_RAW_FILES_SQL = f"""
    SELECT 'trip_lines' AS stage, count(*) AS row_count FROM ({_RIDE_LINES_SQL})
    UNION ALL SELECT 'trips_read', count(*) FROM ({READ_TRIP_FILES_SQL})
    UNION ALL SELECT 'trips_clean', count(*) FROM ({CLEAN_TRIP_FILES_SQL})
    UNION ALL SELECT 'weather_read', count(*) FROM ({READ_WEATHER_FILES_SQL})
    UNION ALL SELECT 'weather_clean', count(*) FROM ({CLEAN_WEATHER_FILES_SQL})"""


def raw_files_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from raw files, and return its city-wide forecast per test time."""
    raw_root = restore_feeds(spark, data_dir, TRIPS, WEATHER)
    data_root = new_folder(spark, "run")
    end_to_end.run_pipeline(
        spark,
        raw_root,
        data_root,
        Recipe(Boosting(trees=32, max_depth=4), causal=False),
    )
    return end_to_end.get_city_forecast(spark, data_root)


def raw_files_to_legacy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series from raw files in the legacy format: shifted weather times, one CSV file."""
    raw_root = restore_feeds(spark, data_dir, TRIPS, WEATHER)
    data_root = new_folder(spark, "run")
    config = end_to_end.Preparation(legacy_weather_time=True, single_file=True)
    end_to_end.run_pipeline(spark, raw_root, data_root, recipe=None, choices=config)
    return read_series_csv(spark, f"{data_root}/{SERIES_CSV}")
