"""Clean rides and unpivot them into departure and arrival endpoints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import with_columns_no_pushdown
from spokeflow.functions.times import (
    floor_to_hour,
    month_key,
    local_timestamp_to_instant,
)
from spokeflow.settings import CITY_TZ
from spokeflow.sources.schemas import RIDE_TIME_COLUMNS

MAX_RIDE_HOURS = 24

# Maps each endpoint field to its (departure, arrival) SQL expressions.
_ENDPOINT_COLUMNS = {
    "station_id": ("start_station_id", "end_station_id"),
    "station_name": ("start_station_name", "end_station_name"),
    "station_lat": ("start_lat", "end_lat"),
    "station_lng": ("start_lng", "end_lng"),
    "instant": ("started_at", "ended_at"),
    "time": ("started_at_full", "ended_at_full"),
    "side": ("'demand'", "'supply'"),
    "demand": ("1L", "0L"),
    "supply": ("0L", "1L"),
}


def with_instants(rides: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Convert `timestamp_ntz` ride times in `tz` to instants; existing instants are unchanged."""
    ntz_columns = [
        name
        for name, dtype in rides.dtypes
        if name in RIDE_TIME_COLUMNS and dtype == "timestamp_ntz"
    ]
    return with_columns_no_pushdown(
        rides, {c: local_timestamp_to_instant(F.col(c), tz) for c in ntz_columns}
    )


def with_trip_duration(rides: DataFrame) -> DataFrame:
    """Add `duration` in hours, computed from timestamps floored to whole seconds."""
    return rides.selectExpr(
        "*", "(unix_seconds(ended_at) - unix_seconds(started_at)) / 3600 AS duration"
    )


def has_valid_duration(
    min_hours: float = 0, max_hours: float = MAX_RIDE_HOURS
) -> Column:
    """Return whether `duration` is within the inclusive range, or null for a null duration."""
    return F.col("duration").between(min_hours, max_hours)


def filter_valid_trips(
    rides: DataFrame, min_hours: float = 0, max_hours: float = MAX_RIDE_HOURS
) -> DataFrame:
    """Keep rides whose duration is between `min_hours` and `max_hours`, inclusive."""
    return rides.filter(has_valid_duration(min_hours, max_hours))


def with_hour_buckets(rides: DataFrame) -> DataFrame:
    """Add `started_at_full` and `ended_at_full`, the ride timestamps floored to the hour."""
    return rides.withColumns(
        {f"{name}_full": floor_to_hour(name) for name in RIDE_TIME_COLUMNS}
    )


def clean_trips(rides: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Return rides lasting 0 to 24 hours, with instants, duration and hour buckets.

    Supports streaming DataFrames. Rides with a missing station are kept, because the other
    endpoint still counts.
    """
    return with_hour_buckets(
        filter_valid_trips(with_trip_duration(with_instants(rides, tz)))
    )


def is_late() -> Column:
    """Return whether a raw ride's delivery month is later than the month in which it ended."""
    return F.coalesce(month_key("ended_at") < F.col("delivery"), F.lit(False))


def ride_ends(
    trips: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each ride into a departure row and an arrival row in a single scan."""

    def build_struct(side: int) -> str:
        return f"struct({', '.join(f'{_ENDPOINT_COLUMNS[name][side]} AS {name}' for name in fields)})"

    return trips.selectExpr(
        *keep, f"inline(array({build_struct(0)}, {build_struct(1)}))"
    )
