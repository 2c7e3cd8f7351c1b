"""Demand patterns per zone: seasonality, weather effects, anomalies and autocorrelation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.times import MICROS_PER_HOUR, local_hour, local_weekday
from spokeflow.operators.features import with_net_demand
from spokeflow.scaling.joins import join_lookup
from spokeflow.settings import CITY_TZ

_SPAN_LAG_MULTIPLIER = 8


def _with_local_weekday_and_hour(series: DataFrame, tz: str) -> DataFrame:
    return series.filter("time IS NOT NULL").withColumns(
        {"day_of_week": local_weekday("time", tz), "hour": local_hour("time", tz)}
    )


def week_profile(series: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Aggregate demand and supply by zone, local weekday and hour.

    Missing hours are excluded rather than treated as zeros. The exact median stores one count
    per distinct integer and is partially aggregated before the shuffle.
    """
    return (
        _with_local_weekday_and_hour(series, tz)
        .groupBy("zone_id", "day_of_week", "hour")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("avg(demand) AS mean_demand"),
            F.expr("avg(supply) AS mean_supply"),
            F.expr("median(demand - supply) AS median_net_demand"),
        )
    )


def weather_effect(series: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Compare demand per weather category with the mean for the same zone and hour of week."""
    baseline_keys = ["zone_id", "day_of_week", "hour"]
    baseline_window = Window.partitionBy(*baseline_keys)
    return (
        _with_local_weekday_and_hour(series, tz)
        .groupBy(*baseline_keys, "weather_main")
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(demand) AS demand"))
        .withColumn(
            "usual",
            F.sum("demand").over(baseline_window)
            / F.sum("row_count").over(baseline_window),
        )
        .filter("weather_main IS NOT NULL")
        .groupBy("weather_main")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(demand) AS demand"),
            F.expr("sum(usual * row_count) AS usual_demand"),
        )
        .withColumn("ratio", F.try_divide("demand", "usual_demand"))
    )


def demand_anomalies(
    series: DataFrame, mad_threshold: float = 5, tz: str = CITY_TZ
) -> DataFrame:
    """Return rows whose demand is more than `mad_threshold` MADs from their group's median.

    Rows are grouped by zone, local hour and weekend flag. The median and the median absolute
    deviation (MAD) are exact, and are computed from demand frequencies rather than raw rows.
    """
    group_keys = ["zone_id", "hour", "is_weekend"]
    over_clause = f"OVER (PARTITION BY {', '.join(group_keys)})"
    df = _with_local_weekday_and_hour(series, tz).selectExpr(
        "*", "day_of_week >= 5 AS is_weekend"
    )
    outliers = (
        df.groupBy(*group_keys, "demand")
        .count()
        .selectExpr(
            "*", f"percentile(demand, 0.5, count) {over_clause} AS median_demand"
        )
        .selectExpr("*", "demand - median_demand AS excess")
        .selectExpr(
            "*",
            f"greatest(1D, percentile(abs(excess), 0.5, count) {over_clause}) spread",
        )
        .filter(f"abs(excess) > {mad_threshold} * spread")
    )
    return join_lookup(df, outliers, [*group_keys, "demand"]).selectExpr(
        "zone_id",
        "time",
        "demand",
        "median_demand",
        "spread",
        "excess / spread AS score",
    )


def autocorrelation(
    series: DataFrame, lags: Sequence[int] = (1, 2, 3, 6, 12, 24, 48, 168)
) -> DataFrame:
    """Compute the autocorrelation of net demand per zone at each lag, in exact elapsed hours.

    The series is partitioned into time spans, and the tail of each span is replicated into the
    next, so all lags share one shuffle.
    """
    max_lag_micros = max(lags) * MICROS_PER_HOUR
    own_span, last_span = (
        f"(micros + {offset}) div {max_lag_micros * _SPAN_LAG_MULTIPLIER}"
        for offset in (0, max_lag_micros)
    )

    def build_lag_expr(hours: int) -> str:
        bound = f"{hours * MICROS_PER_HOUR} PRECEDING"
        frame = f"PARTITION BY zone_id, span ORDER BY micros RANGE BETWEEN {bound} AND {bound}"
        return f"struct({hours} AS lag_hours, max(label) OVER ({frame}) AS earlier)"

    has_variance = "min(label) < max(label) AND min(earlier) < max(earlier)"
    pearson = (
        "try_divide(covar_pop(earlier, label), stddev_pop(earlier) * stddev_pop(label))"
    )
    return (
        with_net_demand(series.filter("time IS NOT NULL"))
        .selectExpr("zone_id", "label", "unix_micros(time) AS micros")
        .selectExpr("*", f"explode(sequence({own_span}, {last_span})) AS span")
        .selectExpr("*", f"array({', '.join(map(build_lag_expr, lags))}) AS partners")
        .filter(f"span = {own_span}")
        .selectExpr("zone_id", "label", "inline(partners)")
        .filter("earlier IS NOT NULL")
        .groupBy("zone_id", "lag_hours")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr(f"if({has_variance}, {pearson}, NULL) AS correlation"),
        )
    )
