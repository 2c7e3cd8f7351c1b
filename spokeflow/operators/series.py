"""The zone time series: one row per zone and hour, with weather, demand and supply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import (
    MICROS_PER_HOUR,
    SECONDS_PER_DAY,
    periods_since_epoch,
)
from spokeflow.scaling.ranks import number_rows
from spokeflow.session import get_parallelism
from spokeflow.sources.schemas import SERIES, ZONES
from spokeflow.sources.scratch import materialize


def build_hourly_spine(weather: DataFrame) -> DataFrame:
    """Return every whole hour from the first reading to the last, with weather and `has_weather`."""
    hour_bounds = weather.selectExpr(
        f"bigint(ceil(cast(unix_micros(min(time)) AS decimal(20)) / {MICROS_PER_HOUR})) AS first",
        "floor(unix_seconds(max(time)) / 3600) AS last",
    )
    hours = (
        hour_bounds.filter("first <= last")
        .selectExpr("last", "explode(sequence(first, last, 1000)) AS first")
        .selectExpr("explode(sequence(first, least(first + 999, last))) AS hour")
        .selectExpr("timestamp_seconds(hour * 3600) AS time")
    )
    readings = weather.withColumn("has_weather", F.lit(True))
    return hours.join(readings, "time", "left").fillna({"has_weather": False})


def build_zone_time_grid(
    zones: DataFrame, weather: DataFrame, dense: bool = False
) -> DataFrame:
    """Pair each zone with every weather time, or every hour of `build_hourly_spine` if `dense`.

    Zones are exploded over the days in the time spine and equi-joined to it on the day, so
    neither side has to fit on a single executor.
    """
    spine = build_hourly_spine(materialize(weather)) if dense else weather
    spine = materialize(
        spine.withColumn("_day", periods_since_epoch("time", SECONDS_PER_DAY))
    )
    zones_with_days = zones.select(
        *ZONES.names, spine.select(F.collect_set("_day")).scalar().alias("_day")
    )
    # The join fans out heavily, so set the partition count to stop AQE from coalescing its
    # small input into one task.
    num_partitions = get_parallelism(zones.sparkSession)
    zone_days = zones_with_days.withColumn("_day", F.explode("_day")).repartition(
        num_partitions, "_day"
    )
    return zone_days.join(
        spine.repartition(num_partitions, "_day").hint("shuffle_hash"), "_day"
    ).drop("_day")


def attach_flows(grid: DataFrame, flows: DataFrame) -> DataFrame:
    """Left-join demand and supply to the grid. Idle hours get nulls; unmatched flows are dropped."""
    return grid.join(flows, ["zone_id", "time"], "left")


def zero_fill_series(joined: DataFrame) -> DataFrame:
    """Put the series columns first and fill null demand and supply with 0; weather is unchanged."""
    extra_columns = [name for name in joined.columns if name not in SERIES.names]
    return joined.selectExpr(*SERIES.names, *extra_columns).fillna(
        0, ["demand", "supply"]
    )


def zone_series(
    flows: DataFrame, weather: DataFrame, zones: DataFrame, dense: bool = False
) -> DataFrame:
    """Build the series from hourly zone flows. Hours without weather appear only if `dense`."""
    return zero_fill_series(
        attach_flows(build_zone_time_grid(zones, weather, dense), flows)
    )


def sort_chronologically(series: DataFrame, limit: int | None = None) -> DataFrame:
    """Order by time (nulls last) and zone, adding a 1-based `position`; `limit` caps the rows."""
    sort_keys = [F.asc_nulls_last("time"), F.asc("zone_id")]
    if limit is not None:
        series = series.orderBy(*sort_keys).limit(limit)
    return number_rows(series, sort_keys, "position")
