"""Schemas for the raw feeds and the tables shared between jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
INSTANT = TimestampType()
WALL_CLOCK = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge the base schemas and append `columns`. A repeated name overrides the earlier type."""
    base_columns = {
        field.name: field.dataType for schema in base_schemas for field in schema
    }
    return StructType(
        [StructField(*column) for column in {**base_columns, **columns}.items()]
    )


# The ride feed's fields, in file order.
RIDE_FEED = build_schema(
    ride_id=TEXT,
    rideable_type=TEXT,
    started_at=WALL_CLOCK,
    ended_at=WALL_CLOCK,
    start_station_name=TEXT,
    start_station_id=TEXT,
    end_station_name=TEXT,
    end_station_id=TEXT,
    start_lat=TEXT,
    start_lng=TEXT,
    end_lat=TEXT,
    end_lng=TEXT,
    member_casual=TEXT,
)

# The weather feed's fields, in file order.
WEATHER_FEED = build_schema(
    dt=LONG,
    dt_iso=TEXT,
    timezone=TEXT,
    city_name=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    temp=DOUBLE,
    visibility=DOUBLE,
    dew_point=DOUBLE,
    feels_like=DOUBLE,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    pressure=DOUBLE,
    sea_level=DOUBLE,
    grnd_level=DOUBLE,
    humidity=DOUBLE,
    wind_speed=DOUBLE,
    wind_deg=DOUBLE,
    wind_gust=DOUBLE,
    rain_1h=DOUBLE,
    rain_3h=DOUBLE,
    snow_1h=DOUBLE,
    snow_3h=DOUBLE,
    clouds_all=DOUBLE,
    weather_id=INT,
    weather_main=TEXT,
    weather_description=TEXT,
    weather_icon=TEXT,
)

# The weather columns retained after cleaning.
WEATHER_VALUE_COLUMNS = (
    "temp",
    "visibility",
    "feels_like",
    "humidity",
    "wind_speed",
    "wind_deg",
    "wind_gust",
    "rain_1h",
    "snow_1h",
    "clouds_all",
    "weather_main",
    "weather_description",
)
RIDE_COLUMNS = tuple(RIDE_FEED.names)
RIDE_TIME_COLUMNS = ("started_at", "ended_at")
ROUTE_COLUMNS = ("start_station_id", "end_station_id")

_WEATHER_VALUE_SCHEMA = StructType(
    [WEATHER_FEED[name] for name in WEATHER_VALUE_COLUMNS]
)

DELIVERED_RIDES = build_schema(RIDE_FEED, delivery=INT)
ARCHIVED_LINES = build_schema(file_path=TEXT, line_no=LONG, line_text=TEXT)
CLEAN_RIDES = build_schema(
    RIDE_FEED,
    started_at=INSTANT,
    ended_at=INSTANT,
    duration=DOUBLE,
    started_at_full=INSTANT,
    ended_at_full=INSTANT,
)
CLEAN_WEATHER = build_schema(_WEATHER_VALUE_SCHEMA, time=INSTANT)
STATIONS = build_schema(
    station_id=TEXT,
    station_name=TEXT,
    station_lat=DOUBLE,
    station_lng=DOUBLE,
    zone_id=LONG,
)
ZONES = build_schema(zone_id=LONG, zone_lat=DOUBLE, zone_lng=DOUBLE)
STATION_FLOWS = build_schema(station_id=TEXT, time=INSTANT, demand=LONG, supply=LONG)
ZONE_FLOWS = build_schema(zone_id=LONG, time=INSTANT, demand=LONG, supply=LONG)
SERIES = build_schema(
    ZONES, build_schema(time=INSTANT), _WEATHER_VALUE_SCHEMA, demand=LONG, supply=LONG
)
MAP_REQUESTS = build_schema(
    request_id=LONG, time_text=TEXT, pick_month=INT, pick_day=INT, pick_hour=INT
)
TREE_NODES = build_schema(
    tree_no=LONG, node_no=LONG, feature=TEXT, threshold=DOUBLE, leaf_value=DOUBLE
)
