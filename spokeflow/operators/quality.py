"""Data quality reports: rejected lines, per-delivery metrics and flow reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.operators import rides
from spokeflow.scaling.joins import Lookup
from spokeflow.settings import CITY_TZ
from spokeflow.sources import feeds
from spokeflow.sources.archive import filter_data_lines
from spokeflow.sources.schemas import RIDE_COLUMNS


def count_rows_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each named `stage` in a single query."""
    counts = (
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, counts)


def rejected_lines(lines: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Return the archived ride lines that cleaning drops, with the first matching `reason`."""
    parsed = feeds.parse_trip_fields(
        feeds.split_trip_lines(filter_data_lines(lines)), tz
    )
    reason = (
        F.when(F.isnotnull("defect"), F.col("defect"))
        .when(F.isnull("duration"), "missing_time")
        .when(F.col("duration") < 0, "negative_duration")
        .when(F.col("duration") > rides.MAX_RIDE_HOURS, "over_24_hours")
    )
    classified = rides.with_trip_duration(parsed).withColumn("reason", reason)
    return classified.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "reason", "line_text"
    )


def delivery_quality(raw_rides: DataFrame) -> DataFrame:
    """Count duplicate, incomplete and late-arriving rows in each delivery of raw rides."""

    def count_rows_where(condition, name: str):
        return F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)

    row_metrics = (
        raw_rides.groupBy("delivery", *RIDE_COLUMNS)
        .count()
        .groupBy("delivery")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count - 1) AS copies"),
            count_rows_where(
                F.expr("isnull(started_at) OR isnull(ended_at)"), "missing_time"
            ),
            count_rows_where(
                F.expr("isnull(start_station_id) OR isnull(end_station_id)"),
                "missing_station",
            ),
            count_rows_where(rides.is_late(), "late_rows"),
        )
    )
    # Each set is bounded by the number of deliveries, however many duplicates a ride has.
    id_metrics = (
        raw_rides.filter("ride_id IS NOT NULL")
        .groupBy("ride_id")
        .agg(F.expr("sort_array(collect_set(delivery)) AS deliveries"))
        .selectExpr("posexplode(deliveries) AS (earlier, delivery)")
        .groupBy("delivery")
        .agg(
            F.expr("count(*) AS ride_ids"),
            F.expr("count_if(earlier > 0) AS seen_before"),
        )
    )
    return row_metrics.join(id_metrics, "delivery", "left").selectExpr(
        "delivery",
        "row_count",
        "nvl(ride_ids, 0) AS ride_ids",
        "copies",
        "nvl(seen_before, 0) AS seen_before",
        "missing_time",
        "missing_station",
        "late_rows",
    )


def flow_reconciliation(
    raw_rides: DataFrame, stations: DataFrame, weather: DataFrame, tz: str = CITY_TZ
) -> DataFrame:
    """Count raw rides by delivery, side and outcome: included in the series, or why excluded."""
    timed_rides = rides.with_hour_buckets(
        rides.with_trip_duration(rides.with_instants(raw_rides, tz))
    )
    endpoints = rides.ride_ends(
        timed_rides.withColumn("kept", rides.has_valid_duration()),
        ["side", "station_id", "time"],
        keep=["delivery", "kept"],
    )
    fault = """CASE WHEN kept IS NOT TRUE THEN 'bad_duration'
                    WHEN station_id IS NULL THEN 'no_station'
                    WHEN known IS NULL THEN 'unknown_station' END"""
    outcome = "coalesce(fault, if(has_weather, 'counted', 'no_weather'))"
    station_lookup = Lookup.of(stations.selectExpr("station_id", "true AS known"))
    return (
        station_lookup.join_amounts(
            endpoints.selectExpr("*", "1L AS count"), ["station_id"], ["count"], "left"
        )
        .groupBy("delivery", "side", "time", F.expr(fault).alias("fault"))
        .agg(F.sum("count").alias("count"))
        .join(weather.selectExpr("time", "true AS has_weather"), "time", "left")
        .groupBy("delivery", "side", F.expr(outcome).alias("outcome"))
        .agg(F.sum("count").alias("rides"))
    )
