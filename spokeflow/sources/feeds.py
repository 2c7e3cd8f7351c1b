"""Readers for the raw ride and weather feeds: CSV files with headers, in nested directories.

Fields are mapped by position and first read as strings, because the CSV reader's type
conversions are more lenient than the feed formats allow.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.columns import with_columns_no_pushdown
from spokeflow.functions.numbers import parse_decimal, parse_integer
from spokeflow.functions.times import parse_local_timestamp, local_timestamp_to_instant
from spokeflow.settings import CITY_TZ
from spokeflow.sources.schemas import (
    DOUBLE,
    RIDE_COLUMNS,
    RIDE_TIME_COLUMNS,
    TEXT,
    WEATHER_FEED,
    build_schema,
)

_RIDE_CSV_SCHEMA = build_schema(
    **dict.fromkeys(RIDE_COLUMNS, TEXT), misshapen_line=TEXT
)
_WEATHER_CSV_SCHEMA = build_schema(**dict.fromkeys(WEATHER_FEED.names, TEXT))
_LINE_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misshapen_line"}

# With column pruning the parser stops counting fields, and a short line would pass or fail
# depending on which columns a query happens to read.
_FILE_OPTIONS = {
    **_LINE_OPTIONS,
    "header": "true",
    "recursiveFileLookup": "true",
    "columnPruning": "false",
}


def scan_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ride CSV files under `path` as string columns, for `parse_trip_fields`."""
    return spark.read.schema(_RIDE_CSV_SCHEMA).options(**_FILE_OPTIONS).csv(path)


def stream_trip_files(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream ride CSV files as they arrive under `path`, with the schema of `scan_trip_files`."""
    return (
        spark.readStream.schema(_RIDE_CSV_SCHEMA)
        .options(**_FILE_OPTIONS, **options)
        .csv(path)
    )


def split_trip_lines(lines: DataFrame) -> DataFrame:
    """Add the fields of `line_text` as string columns, using the file reader's CSV parser."""
    fields = F.from_csv("line_text", _RIDE_CSV_SCHEMA.simpleString(), _LINE_OPTIONS)
    return lines.select("*", F.inline(F.array(fields)))


def parse_trip_fields(
    raw_df: DataFrame, tz: str = CITY_TZ, allow_fractional_seconds: bool = False
) -> DataFrame:
    """Parse start and end times as instants and add `defect`: 'field_count', 'bad_time' or null."""
    local_timestamps = {
        f"{t}_clock": parse_local_timestamp(F.col(t), allow_fractional_seconds)
        for t in RIDE_TIME_COLUMNS
    }
    instants = {
        t: local_timestamp_to_instant(F.col(f"{t}_clock"), tz)
        for t in RIDE_TIME_COLUMNS
    }
    invalid_time_sql = " OR ".join(
        f"isnotnull({t}) AND isnull({t}_clock)" for t in RIDE_TIME_COLUMNS
    )
    defect = F.expr(
        f"CASE WHEN isnotnull(misshapen_line) THEN 'field_count' WHEN {invalid_time_sql}"
        " THEN 'bad_time' END"
    )
    parsed_df = with_columns_no_pushdown(
        with_columns_no_pushdown(raw_df, local_timestamps),
        {"defect": defect, **instants},
    )
    return parsed_df.drop("misshapen_line", *local_timestamps)


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Filter out malformed records and drop the `defect` column."""
    return parsed_df.filter("defect IS NULL").drop("defect")


def read_trips_csv(
    spark: SparkSession,
    path: str,
    tz: str = CITY_TZ,
    allow_fractional_seconds: bool = False,
) -> DataFrame:
    """Read the well-formed rides under `path`, with their times parsed as instants."""
    return filter_well_formed(
        parse_trip_fields(scan_trip_files(spark, path), tz, allow_fractional_seconds)
    )


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the weather CSV files under `path`. Invalid fields become null; no rows are dropped."""

    def parse_numeric_field(field) -> Column:
        if field.dataType == DOUBLE:
            return parse_decimal(F.col(field.name))
        return parse_integer(F.col(field.name), field.dataType.simpleString())

    raw_df = spark.read.schema(_WEATHER_CSV_SCHEMA).options(**_FILE_OPTIONS).csv(path)
    return raw_df.withColumns(
        {
            field.name: parse_numeric_field(field)
            for field in WEATHER_FEED
            if field.dataType != TEXT
        }
    )
