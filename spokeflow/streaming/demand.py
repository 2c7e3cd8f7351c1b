"""Streaming demand aggregations over raw rides, which may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.times import periods_since_epoch, utc_month_key
from spokeflow.operators import weather
from spokeflow.operators.flows import zone_hourly_flows, build_zone_lookup
from spokeflow.operators.rides import clean_trips
from spokeflow.settings import CITY_TZ
from spokeflow.sources.batches import KeyedTable
from spokeflow.sources.schemas import INSTANT, LONG, TEXT, ZONE_FLOWS, build_schema
from spokeflow.sources.scratch import materialize
from spokeflow.streaming.job import (
    StreamJob,
    create_foreach_batch_job,
    create_upsert_job,
)

_PERIOD_SCHEMA = build_schema(
    station_id=TEXT, first_departure=INSTANT, last_departure=INSTANT, departures=LONG
)


def _get_departures(rides: DataFrame, tz: str) -> DataFrame:
    station_trips = clean_trips(rides, tz).filter("start_station_id IS NOT NULL")
    return station_trips.selectExpr("start_station_id AS station_id", "started_at")


def zone_flows(
    rides: DataFrame, stations: DataFrame, path: str, tz: str = CITY_TZ
) -> StreamJob:
    """Aggregate hourly demand and supply per zone, using a static station-to-zone lookup.

    Each batch's totals are added to the affected monthly partitions; the table is the only state.
    """
    zone_lookup = build_zone_lookup(stations)
    keys = ["zone_id", "time"]
    table = KeyedTable(
        rides.sparkSession, f"{path}/table", ZONE_FLOWS, keys, utc_month_key("time")
    )

    def process_batch(trips: DataFrame, batch_id: int) -> None:
        table.add(batch_id, zone_hourly_flows(trips, zone_lookup))

    return create_foreach_batch_job(
        clean_trips(rides, tz), path, process_batch, table.read
    )


def sliding_demand(
    rides: DataFrame, path: str, window_hours: int = 3, tz: str = CITY_TZ
) -> StreamJob:
    """Count departures per station in sliding windows of `window_hours`, starting on each hour."""
    windowed_counts = (
        _get_departures(rides, tz)
        .groupBy(
            "station_id", F.window("started_at", f"{window_hours} hours", "1 hour")
        )
        .count()
        .selectExpr(
            "station_id",
            "window.start span_start",
            "window.end span_end",
            "count demand",
        )
    )
    return create_upsert_job(windowed_counts, path, ["station_id", "span_start"])


def demand_with_weather(
    rides: DataFrame, readings: DataFrame, path: str, tz: str = CITY_TZ
) -> StreamJob:
    """Aggregate city-wide hourly demand with weather, updating an hour on input from either stream.

    The streams are unioned into one hourly aggregate; a join would keep every ride in state.
    """
    departures = clean_trips(rides, tz).selectExpr(
        "started_at_full AS time", "1 AS ride"
    )
    timestamped_readings = weather.prune_weather(weather.weather_time(readings))
    candidate_readings = timestamped_readings.select(
        "time", weather.weather_struct().alias("reading")
    )
    hourly_demand = (
        departures.unionByName(candidate_readings, allowMissingColumns=True)
        .groupBy("time")
        .agg(F.count("ride").alias("demand"), F.min("reading").alias("reading"))
        .filter("demand > 0")
        .selectExpr(
            "time",
            "demand",
            "reading IS NOT NULL AS has_weather",
            "reading.temp",
            "reading.rain_1h",
            "reading.weather_main",
        )
    )
    return create_upsert_job(hourly_demand, path, ["time"])


def busy_periods(
    rides: DataFrame,
    path: str,
    gap_minutes: int = 15,
    min_departures: int = 3,
    tz: str = CITY_TZ,
) -> StreamJob:
    """Sessionize each station's departures into periods with gaps of at most `gap_minutes`.

    Single-departure periods are stored too, because a late ride may extend them. Each batch is
    pre-aggregated by station and gap-sized time bucket, so the time range bounds a station's row
    count. Stored periods are split at month boundaries, so new periods merge only with those in
    the same monthly partition. Periods that span months are merged when the result is read.
    """
    keys = ["station_id", "first_departure"]
    month = utc_month_key("first_departure")
    table = KeyedTable(rides.sparkSession, f"{path}/table", _PERIOD_SCHEMA, keys, month)
    gap_seconds = gap_minutes * 60

    def process_batch(departures: DataFrame, batch_id: int) -> None:
        bucket_keys = utc_month_key("started_at"), periods_since_epoch(
            "started_at", gap_seconds
        )
        new_periods = departures.groupBy("station_id", *bucket_keys).agg(
            F.expr("min(started_at) AS first_departure"),
            F.expr("max(started_at) AS last_departure"),
            F.expr("count(*) AS departures"),
        )
        new_periods = materialize(new_periods.selectExpr(*_PERIOD_SCHEMA.names))
        time_bounds = new_periods.groupBy("station_id").agg(
            F.expr(f"min(first_departure) - INTERVAL {gap_seconds} SECONDS AS since"),
            F.expr(f"max(last_departure) + INTERVAL {gap_seconds} SECONDS AS until"),
        )
        candidates = table.read(
            lambda df: df.join(time_bounds, "station_id").filter(
                "first_departure <= until"
            ),
            near=new_periods,
        )
        existing = candidates.filter("last_departure >= since").selectExpr(
            *_PERIOD_SCHEMA.names, "false is_new"
        )
        combined = existing.union(new_periods.selectExpr("*", "true")).withColumn(
            "month", month
        )
        merged = _merge_periods(combined, ["station_id", "month"], gap_seconds)
        changed = merged.filter("changed AND NOT (absorbed AND is_new)")
        table.upsert(batch_id, changed, delete_when="absorbed")

    def read_result() -> DataFrame:
        existing = table.read().withColumn("is_new", F.lit(False))
        merged = _merge_periods(existing, ["station_id"], gap_seconds).filter(
            "NOT absorbed"
        )
        return merged.filter(f"departures >= {min_departures}").select(
            *_PERIOD_SCHEMA.names
        )

    return create_foreach_batch_job(
        _get_departures(rides, tz), path, process_batch, read_result
    )


def _merge_periods(periods: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Merge periods at most `gap_seconds` apart into the earliest, flagging the rest as `absorbed`.

    `changed` is true if any period in the merged group has `is_new` set.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("first_departure", "is_new")
    prev_max_end = F.max("last_departure").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    elapsed_micros = F.unix_micros("first_departure") - F.unix_micros(prev_max_end)
    period_window = Window.partitionBy(*keys, "period")
    return (
        periods.withColumn(
            "absorbed",
            F.coalesce(elapsed_micros <= gap_seconds * 1_000_000, F.lit(False)),
        )
        .withColumn("period", F.count_if(~F.col("absorbed")).over(ordered_window))
        .withColumns(
            {
                "last_departure": F.max("last_departure").over(period_window),
                "departures": F.sum("departures").over(period_window),
                "changed": F.max("is_new").over(period_window),
            }
        )
    )
