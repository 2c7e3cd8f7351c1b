"""Queries for the map UI: timestamps, snapshots of all zones, colour scales and JSON records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.numbers import format_double
from spokeflow.functions.times import iso_text, month_bounds, parse_iso
from spokeflow.scaling.joins import join_lookup
from spokeflow.settings import CITY_TZ
from spokeflow.sources.schemas import ZONE_FLOWS
from spokeflow.sources.scratch import materialize

SCALE_PADDING = 5

# Weather columns shown in the map's side panel.
PANEL_WEATHER_COLUMNS = (
    "weather_main",
    "weather_description",
    "temp",
    "feels_like",
    "humidity",
    "wind_speed",
    "wind_deg",
    "visibility",
)


def parse_instant(requests: DataFrame, column: str = "time_text") -> DataFrame:
    """Add `time`, parsed from each request's ISO timestamp string, or null if it is invalid."""
    return requests.withColumn("time", parse_iso(F.col(column)))


def _selected_instant(year: int, tz: str) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp(
        F.lit(year), "pick_month", "pick_day", "pick_hour", zero, zero, F.lit(tz)
    )


def with_local_hour_key(requests: DataFrame, year: int, tz: str = CITY_TZ) -> DataFrame:
    """Add `time` and `iso_text` for the selected local month, day and hour; null if invalid."""
    requests_with_time = requests.withColumn("time", _selected_instant(year, tz))
    return requests_with_time.withColumn("iso_text", iso_text("time", tz))


def zone_snapshot(series: DataFrame, timestamp: datetime) -> DataFrame:
    """Return every zone's row at exactly `timestamp`. The filter is pushed down to the scan."""
    return series.filter(F.col("time") == timestamp)


def zone_month_slice(
    series: DataFrame, zone_id: int, year: int, month: int, tz: str = "UTC"
) -> DataFrame:
    """Return a zone's rows for a calendar month, using a range filter for predicate pushdown."""
    start, end = month_bounds(year, month, tz)
    time = F.col("time")
    return series.filter((F.col("zone_id") == zone_id) & (time >= start) & (time < end))


def net_supply(series: DataFrame) -> DataFrame:
    """Add `net_supply`, supply minus demand: a zone's net inflow of bikes."""
    return series.selectExpr("*", "supply - demand AS net_supply")


def imbalance_extent(series: DataFrame, padding: int = SCALE_PADDING) -> DataFrame:
    """Return the net supply range across zones and padded colour scale bounds per timestamp."""
    return (
        net_supply(series.filter("time IS NOT NULL"))
        .groupBy("time")
        .agg(
            F.expr("count(*) AS zones"),
            F.expr("min(net_supply) AS min_net_supply"),
            F.expr("max(net_supply) AS max_net_supply"),
            F.expr(f"min(net_supply) - {padding} AS scale_low"),
            F.expr(f"max(net_supply) + {padding} AS scale_high"),
        )
    )


def snapshot_weather(series: DataFrame) -> DataFrame:
    """Return each distinct set of panel weather values per timestamp, with a count of `zones`."""
    non_null_df = series.filter("time IS NOT NULL")
    return non_null_df.groupBy("time", *PANEL_WEATHER_COLUMNS).agg(
        F.count("*").alias("zones")
    )


def with_zone_metrics(entities: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Left-join the snapshot's zone demand and supply to zones or stations, adding `has_data`."""
    metrics = snapshot.selectExpr("zone_id", "true AS has_data", "demand", "supply")
    return join_lookup(entities, metrics, ["zone_id"], "left").fillna(
        {"has_data": False}
    )


def zone_view(zones: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return each zone with its metrics and the colour scale bounds of the whole snapshot."""
    snapshot = materialize(snapshot.select(*ZONE_FLOWS.names))
    scale = (
        imbalance_extent(snapshot).select(F.struct("scale_low", "scale_high")).scalar()
    )
    view_df = net_supply(with_zone_metrics(zones, snapshot)).withColumn("_scale", scale)
    return view_df.select("*", "_scale.*").drop("_scale")


def answer_requests(
    requests: DataFrame, series: DataFrame, year: int, tz: str = CITY_TZ
) -> DataFrame:
    """Return a status and a snapshot summary for each request in a request log.

    Each hour is aggregated once, regardless of how many requests reference it.
    """
    time_text = F.col("time_text")
    requested_time = F.when(time_text.isNotNull(), parse_iso(time_text)).otherwise(
        _selected_instant(year, tz)
    )
    summaries = series.groupBy("time").agg(
        F.expr("count(*) AS zones"),
        F.expr("sum(demand) AS demand"),
        F.expr("sum(supply) AS supply"),
        F.expr("min_by(zone_id, struct(supply - demand, zone_id)) AS neediest_zone_id"),
    )
    requests_with_time = requests.select("request_id", requested_time.alias("time"))
    return join_lookup(requests_with_time, summaries, ["time"], "left").selectExpr(
        "request_id",
        "time",
        "if(time IS NULL, 'invalid', if(zones IS NULL, 'empty', 'ok')) AS status",
        "nvl(zones, 0) AS zones",
        "demand",
        "supply",
        "neediest_zone_id",
    )


def with_json_record(df: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Add `record`: the row as a JSON object of strings, with nulls serialized as `"null"`."""

    def format_column(name: str, dtype: str) -> Column:
        if dtype == "timestamp":
            return iso_text(name, tz)
        return format_double(name) if dtype == "double" else F.col(name).cast("string")

    values = (
        F.coalesce(format_column(name, dtype), F.lit("null")).alias(name)
        for name, dtype in df.dtypes
    )
    return df.withColumn("record", F.to_json(F.struct(*values)))
