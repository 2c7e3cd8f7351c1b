"""Forecasting features: net demand, calendar fields, lags and rolling statistics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from spokeflow.functions.times import local_date, local_hour
from spokeflow.scaling.joins import join_lookup
from spokeflow.scaling.ranks import number_rows
from spokeflow.scaling.timeline import TimeSeriesWindow
from spokeflow.settings import TEST_START

LAGS = (1, 24, 168)
HISTORY_ROWS = max(LAGS)

# Default model features and optional weather features.
CALENDAR_FEATURES = ("hour", "day_of_week", "month", "is_weekend")
HISTORY_FEATURES = (
    "lag_1",
    "lag_24",
    "lag_168",
    "rolling_3h_mean",
    "rolling_24h_max",
    "delta_1h",
)
FEATURES = ("zone_id", "zone_lat", "zone_lng", *CALENDAR_FEATURES, *HISTORY_FEATURES)
WEATHER_FEATURES = ("temp", "visibility", "wind_speed", "weather_main_index")


def with_net_demand(series: DataFrame) -> DataFrame:
    """Add `label`, demand minus supply: a zone's net outflow of bikes for the hour."""
    return series.selectExpr("*", "demand - supply AS label")


def with_calendar_features(
    df: DataFrame, tz: str = "UTC", prefix: str = ""
) -> DataFrame:
    """Add the hour, weekday (Monday = 0), month and weekend flag of `time` in `tz`."""
    date = local_date("time", tz)
    weekday = F.weekday(date)
    values = (
        local_hour("time", tz),
        weekday,
        F.month(date),
        (weekday >= 5).cast("int"),
    )
    return df.withColumns(
        {prefix + name: v for name, v in zip(CALENDAR_FEATURES, values)}
    )


def lag_features(window: WindowSpec, lags: Sequence[int] = LAGS) -> dict[str, Column]:
    """Build `lag_n`, the label n rows earlier. Offsets count rows, even across missing hours."""
    return {f"lag_{offset}": F.lag("label", offset).over(window) for offset in lags}


def rolling_mean(
    window: WindowSpec, num_rows: int = 3, causal: bool = False
) -> dict[str, Column]:
    """Build the label's rolling mean, ending at the current row (previous row if `causal`)."""
    return {
        f"rolling_{num_rows}h_mean": F.avg("label").over(
            _trailing_window(window, num_rows, causal)
        )
    }


def rolling_max(
    window: WindowSpec, num_rows: int = 24, causal: bool = False
) -> dict[str, Column]:
    """Build the label's rolling maximum, ending at the current row (previous row if `causal`)."""
    return {
        f"rolling_{num_rows}h_max": F.max("label").over(
            _trailing_window(window, num_rows, causal)
        )
    }


def delta(window: WindowSpec, causal: bool = False) -> dict[str, Column]:
    """Build the label's first difference at the current row (previous row if `causal`)."""
    latest_label = F.lag("label", 1).over(window) if causal else F.col("label")
    return {"delta_1h": latest_label - F.lag("label", 2 if causal else 1).over(window)}


def _trailing_window(window: WindowSpec, num_rows: int, causal: bool) -> WindowSpec:
    return (
        window.rowsBetween(-num_rows, -1)
        if causal
        else window.rowsBetween(1 - num_rows, 0)
    )


def with_history_features(labelled_df: DataFrame, causal: bool = False) -> DataFrame:
    """Add the six history features per zone, dropping rows with a null `time`.

    Unless `causal` is set, three of them include the current row's label. They describe a
    completed hour, so using them for forecasting causes target leakage.
    """

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return (
            lag_features(window)
            | rolling_mean(window, causal=causal)
            | rolling_max(window, causal=causal)
            | delta(window, causal)
        )

    return TimeSeriesWindow.of(labelled_df).look_back(HISTORY_ROWS, build_columns).rows


def build_training_data(
    series: DataFrame, features: Sequence[str] = FEATURES, causal: bool = True
) -> DataFrame:
    """Return `time`, `label` and the features for each row with a week of history in its zone.

    Non-default features must be columns of `series`. Rows where any of those is null or
    non-finite are dropped, but still contribute to the history features of later rows.
    """
    features_df = with_calendar_features(
        with_history_features(with_net_demand(series), causal)
    )
    finite_checks = (
        f"abs({name}) < double('inf')" for name in features if name not in FEATURES
    )
    is_complete = " AND ".join([f"lag_{HISTORY_ROWS} IS NOT NULL", *finite_checks])
    return features_df.filter(is_complete).selectExpr("time", "label", *features)


def with_split(df: DataFrame, cutoff: datetime = TEST_START) -> DataFrame:
    """Add `split`: 'train' before the cutoff and 'test' otherwise."""
    return df.withColumn(
        "split", F.when(F.col("time") < cutoff, "train").otherwise("test")
    )


def time_split(
    df: DataFrame, cutoff: datetime = TEST_START
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before the cutoff and rows at or after it."""
    return df.filter(F.col("time") < cutoff), df.filter(F.col("time") >= cutoff)


def split_ranges(df: DataFrame, cutoff: datetime = TEST_START) -> DataFrame:
    """Return the row count, zone count and time range of each non-empty split."""
    return (
        with_split(df, cutoff)
        .groupBy("split")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("zone_id").alias("zones"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def count_weather_categories(series: DataFrame) -> DataFrame:
    """Return each non-null weather category with its `row_count`."""
    non_null_df = series.filter("weather_main IS NOT NULL")
    return non_null_df.groupBy("weather_main").agg(F.count("*").alias("row_count"))


def weather_codes(series: DataFrame) -> DataFrame:
    """Assign each weather category a zero-based `weather_main_index` in code point order."""
    return number_rows(
        count_weather_categories(series), ["weather_main"], "place"
    ).selectExpr("weather_main", "int(place - 1) AS weather_main_index", "row_count")


def encode_weather(series: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace both weather string columns with the category index, or null if not in `codes`."""
    lookup = codes.select("weather_main", "weather_main_index")
    encoded_df = join_lookup(series, lookup, ["weather_main"], "left")
    return encoded_df.drop("weather_main", "weather_description")
