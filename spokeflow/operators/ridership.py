"""Ridership aggregates: rollups, duration quantiles and approximate distinct counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import local_date, format_year_month
from spokeflow.settings import CITY_TZ
from spokeflow.sources.schemas import ROUTE_COLUMNS

# 2^14 registers take 16 KB at most and give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def ridership_rollup(trips: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Roll up rides by local month, rider type and bike type, with subtotals.

    `level` is the number of grouping columns, which distinguishes a subtotal from a null
    dimension value. Rides are pre-aggregated by day to avoid expanding each ride once per level.
    """
    dimensions = ["member_casual", "rideable_type"]
    daily = trips.groupBy(local_date("started_at", tz).alias("day"), *dimensions).agg(
        F.expr("count(*) AS rides"), F.expr("sum(duration) AS hours")
    )
    return (
        daily.withColumn("month", format_year_month(F.col("day")))
        .rollup("month", *dimensions)
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS level"),
            F.expr("sum(rides) AS rides"),
            F.expr("sum(hours) / sum(rides) AS mean_duration"),
        )
        .select("level", "month", *dimensions, "rides", "mean_duration")
    )


def duration_quantiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 duration per start station using mergeable sketches."""
    quantiles = F.percentile_approx("duration", [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        trips.filter("start_station_id IS NOT NULL")
        .groupBy("start_station_id")
        .agg(F.count("*").alias("rides"), quantiles.alias("q"))
        .selectExpr(
            "start_station_id", "rides", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def daily_sketches(trips: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Compute the ride count and fixed-size HLL sketches of ride ids and routes per local `day`."""

    def build_sketch(*columns: str) -> Column:
        # Hash the values first: HLL sketches skip empty strings, which are valid ids here.
        all_non_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        return F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), _HLL_LG_CONFIG_K
        )

    return trips.groupBy(local_date("started_at", tz).alias("day")).agg(
        F.count("*").alias("rides"),
        build_sketch("ride_id").alias("ride_ids"),
        build_sketch(*ROUTE_COLUMNS).alias("routes"),
    )


def approx_distinct_by_month(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct ride ids and routes per month and for 'all'."""
    aggregates = [
        F.expr("nvl(sum(rides), 0) AS rides"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c)
            for c in ("ride_ids", "routes")
        ),
    ]
    monthly = sketches.groupBy(format_year_month(F.col("day")).alias("month")).agg(
        *aggregates
    )
    return monthly.unionByName(
        sketches.agg(*aggregates).withColumn("month", F.lit("all"))
    )
