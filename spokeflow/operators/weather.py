"""Clean the city's weather readings and join them to rides."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.times import add_hours, floor_to_hour
from spokeflow.scaling.joins import join_lookup
from spokeflow.scaling.timeline import forward_fill
from spokeflow.sources.schemas import WEATHER_VALUE_COLUMNS

# Beyond this many seconds from the epoch a timestamp would overflow.
_MAX_EPOCH_SECONDS = 9_000_000_000_000


def weather_time(readings: DataFrame, legacy_shift_tz: str | None = None) -> DataFrame:
    """Add `time` by converting the epoch seconds in `dt` to a timestamp.

    Legacy tables store this timestamp shifted by the city's UTC offset, which joins rides to
    weather from four or five hours later. Pass `legacy_shift_tz` only to match those tables.
    """
    in_range = F.col("dt").between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    time = F.timestamp_seconds(F.when(in_range, F.col("dt")))
    if legacy_shift_tz:
        time = F.from_utc_timestamp(time, legacy_shift_tz)
    return readings.withColumn("time", time)


def prune_weather(readings: DataFrame) -> DataFrame:
    """Select the twelve weather value columns and `time`, dropping rows with a null time."""
    return readings.filter("time IS NOT NULL").selectExpr(
        *WEATHER_VALUE_COLUMNS, "time"
    )


def weather_struct() -> Column:
    """Pack the weather values into a struct. Deduplication keeps the minimum per timestamp."""
    return F.expr(f"struct({', '.join(WEATHER_VALUE_COLUMNS)})")


def dedupe_weather(weather: DataFrame) -> DataFrame:
    """Deduplicate readings by `time`, deterministically keeping one entire row."""
    deduped = weather.groupBy("time").agg(F.min(weather_struct()).alias("reading"))
    return deduped.select("reading.*", "time")


def clean_weather(readings: DataFrame, legacy_shift_tz: str | None = None) -> DataFrame:
    """Deduplicate readings by `time`, then forward-fill missing visibility."""
    deduped = dedupe_weather(prune_weather(weather_time(readings, legacy_shift_tz)))
    return forward_fill(deduped, ["visibility"])


def with_latest_weather(
    trips: DataFrame, weather: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """Join each clean ride to the latest reading as of its start, up to `max_age_hours` old.

    The reading's time becomes `weather_time`. Each reading is exploded over the hours in which
    it is the latest, which turns the as-of join into an equi-join on the start hour.
    """
    hour_offset = F.explode(F.sequence(F.lit(0), F.lit(max_age_hours)))
    hour_window = Window.partitionBy("started_at_full").orderBy("weather_time")
    validity_intervals = (
        weather.withColumnRenamed("time", "weather_time")
        .withColumn("_hours_on", hour_offset)
        .withColumn(
            "started_at_full",
            add_hours(floor_to_hour("weather_time"), F.col("_hours_on")),
        )
        .withColumn("_replaced_at", F.lead("weather_time").over(hour_window))
        .filter("_replaced_at IS NULL OR _replaced_at > started_at_full")
        .drop("_hours_on")
    )
    is_fresh = F.col("started_at").between(
        F.col("weather_time"), add_hours("weather_time", max_age_hours)
    )
    is_latest = F.expr("_replaced_at IS NULL OR started_at < _replaced_at")
    joined = join_lookup(
        trips, validity_intervals, ["started_at_full"], "left", is_fresh & is_latest
    )
    return joined.drop("_replaced_at")
