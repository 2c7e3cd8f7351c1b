"""Multi-step forecasts beyond the end of the series, using each zone's latest week of history."""

from collections.abc import Sequence

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.times import SECONDS_PER_HOUR, add_hours, periods_since_epoch
from spokeflow.kernels.recursion import forecast_recursively
from spokeflow.learning.trees import TreeModel
from spokeflow.operators.features import HISTORY_ROWS
from spokeflow.sources.scratch import materialize

HISTORY_TYPE = (
    "array<struct<time: timestamp, zone_lat: double, zone_lng: double, label: bigint>>"
)


def get_recent_history(labelled_df: DataFrame) -> DataFrame:
    """Return one row per zone with its latest 168 records in a `history` array, oldest first.

    Spark also applies the window limit before the shuffle, so no task receives a long history.
    """
    recency_window = Window.partitionBy("zone_id").orderBy(F.desc("time"))
    return (
        labelled_df.where("time IS NOT NULL")
        .withColumn("age", F.row_number().over(recency_window))
        .where(f"age <= {HISTORY_ROWS}")
        .groupBy("zone_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(time, zone_lat, zone_lng, label))) history"
            )
        )
    )


def with_predictions(history_df: DataFrame, model: TreeModel, hours: int) -> DataFrame:
    """Add a `predictions` array of recursive forecasts, one per hour up to `hours` ahead.

    The array is null for zones with incomplete history.
    """
    zones_df = history_df.selectExpr(
        "*", "cast(history.label AS array<double>) AS _labels"
    )
    if len(model.parts) == 1:
        predictions = _recursive_predictions(model.parts[0], model.features, hours)
        return zones_df.withColumn("predictions", predictions).drop("_labels")

    # No task holds the whole model, so sum each hour's prediction across the model parts.
    for _ in range(hours):
        zones_df = zones_df.withColumn("_next", F.lit(0.0))
        for part in model.parts:
            partial_sum = (
                F.col("_next") + _recursive_predictions(part, model.features, 1)[0]
            )
            zones_df = materialize(zones_df.withColumn("_next", partial_sum))
        zones_df = zones_df.withColumn(
            "_labels", F.expr("nvl2(_next, _labels || array(_next), NULL)")
        )
    predictions = F.slice("_labels", HISTORY_ROWS + 1, hours)
    return zones_df.withColumn("predictions", predictions).drop("_labels", "_next")


def recursive_forecast(
    labelled_df: DataFrame, model: TreeModel, hours: int = 24
) -> DataFrame:
    """Return a time and prediction per zone and `step`, skipping zones with incomplete history."""
    forecast_df = with_predictions(
        get_recent_history(labelled_df), model, hours
    ).selectExpr(
        "zone_id",
        "element_at(history, -1).time AS time",
        "posexplode(predictions) AS (done, prediction)",
    )
    step = F.col("done") + 1
    return forecast_df.select(
        "zone_id",
        step.alias("step"),
        add_hours("time", step).alias("time"),
        "prediction",
    )


def _recursive_predictions(
    trees: Broadcast, features: Sequence[str], hours: int
) -> Column:
    """Forecast the next values of `_labels` with a pandas UDF that uses the broadcast trees."""

    @F.pandas_udf("array<double>")
    def forecast_batch(zones_pdf: pd.DataFrame) -> pd.Series:
        valid_pdf = zones_pdf.dropna(subset="labels")
        forecasts = (
            forecast_recursively(trees.value, features, valid_pdf, hours)
            if len(valid_pdf)
            else []
        )
        forecasts_by_index = dict(zip(valid_pdf.index, forecasts))
        return pd.Series(
            [forecasts_by_index.get(idx) for idx in zones_pdf.index], dtype=object
        )

    latest = F.element_at("history", -1)
    last_hour = periods_since_epoch(latest["time"], SECONDS_PER_HOUR) + F.expr(
        "size(_labels) - size(history)"
    )
    labels_sql = f"if(size(history) < {HISTORY_ROWS}, NULL, _labels) AS labels"
    coords = (latest[name].alias(name) for name in ("zone_lat", "zone_lng"))
    return forecast_batch(
        F.struct("zone_id", *coords, last_hour.alias("last_hour"), F.expr(labels_sql))
    )
