"""Day-ahead forecasting of departures per station."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import local_date
from spokeflow.learning.boosting import assemble_features
from spokeflow.sources.scratch import materialize

_STATION_WINDOW_SQL = "OVER (PARTITION BY station_id ORDER BY day)"


def _trailing_mean_sql(count_col: str, days: int) -> str:
    total = (
        f"{count_col}_so_far - lag({count_col}_so_far, {days}, 0) {_STATION_WINDOW_SQL}"
    )
    return f"({total}) / greatest(1, least(age, {days}))"


def _same_weekday_mean_sql(count_col: str, weeks: int = 4) -> str:
    total = " + ".join(
        f"lag({count_col}, {7 * week_lag}, 0) {_STATION_WINDOW_SQL}"
        for week_lag in range(1, weeks + 1)
    )
    return f"nvl(try_divide({total}, least(age div 7, {weeks})), {_trailing_mean_sql(count_col, 7)})"


# Recent demand is too sparse to be reliable at most stations, so half of the features scale
# recent citywide demand by the station's long-run share instead.
_DEMAND_SHARE_SQL = f"nvl(try_divide({_trailing_mean_sql('demand', 182)}, {_trailing_mean_sql('city', 182)}), 0)"
_ESTIMATE_EXPRS = {
    "own_week": _trailing_mean_sql("demand", 7),
    "own_month": _trailing_mean_sql("demand", 28),
    "own_weekday": _same_weekday_mean_sql("demand"),
    "own_weekend": f"if(weekday(day) >= 5, {_trailing_mean_sql('demand', 28)}, 0)",
    "city_day": f"{_DEMAND_SHARE_SQL} * {_trailing_mean_sql('city', 1)}",
    "city_week": f"{_DEMAND_SHARE_SQL} * {_trailing_mean_sql('city', 7)}",
    "city_month": f"{_DEMAND_SHARE_SQL} * {_trailing_mean_sql('city', 28)}",
    "city_weekday": f"{_DEMAND_SHARE_SQL} * {_same_weekday_mean_sql('city')}",
}


def build_station_day_features(
    trips_df: DataFrame, opened_before: date, last_day: date
) -> DataFrame:
    """Build `demand` and features per station and UTC day, from its first trip to `last_day`.

    Only stations first seen before `opened_before` are included. Features use prior days only,
    and each station has one row per day regardless of trip volume.
    """
    daily_df = materialize(
        trips_df.filter("start_station_id IS NOT NULL")
        .groupBy(F.col("start_station_id"), local_date("started_at", "UTC"))
        .count()
        .toDF("station_id", "day", "demand")
    )
    days_since_opening = F.posexplode(F.sequence("opened", F.lit(last_day))).alias(
        "age", "day"
    )
    date_spine_df = (
        daily_df.groupBy("station_id")
        .agg(F.min("day").alias("opened"))
        .filter(F.col("opened") < opened_before)
        .select("station_id", days_since_opening)
    )
    city_demand_df = daily_df.groupBy("day").agg(F.sum("demand").alias("city"))
    return (
        date_spine_df.join(city_demand_df, "day", "left")
        .join(daily_df, ["station_id", "day"], "left")
        .fillna(0, ["demand", "city"])
        .selectExpr(
            "*",
            *(
                f"sum({c}) {_STATION_WINDOW_SQL} - {c} AS {c}_so_far"
                for c in ("demand", "city")
            ),
        )
        .selectExpr(
            "station_id",
            "day",
            "age",
            "demand",
            *(f"{v} AS {k}" for k, v in _ESTIMATE_EXPRS.items()),
        )
    )


def forecast_station_demand(
    trips_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return actual and predicted departures per station and day.

    A single linear model for all stations is trained on the features from
    `build_station_day_features`, using days before `first_day`.
    """
    features_df = assemble_features(
        materialize(build_station_day_features(trips_df, first_day, last_day)),
        _ESTIMATE_EXPRS,
    )
    train_df = features_df.filter((F.col("day") < first_day) & (F.col("age") > 0))
    test_df = features_df.filter(F.col("day") >= first_day)
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", F.col("own_month"))
    else:
        estimator = LinearRegression(labelCol="demand", regParam=1e-3, solver="normal")
        scored_df = estimator.fit(train_df).transform(test_df)
    return scored_df.selectExpr(
        "station_id", "day", "demand", "greatest(prediction, 0) AS prediction"
    )
