"""Next-hour forecasts per zone, updated from a stream of time series rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.functions.times import add_hours
from spokeflow.learning.horizon import (
    HISTORY_TYPE,
    get_recent_history,
    with_predictions,
)
from spokeflow.learning.trees import TreeModel
from spokeflow.operators.features import with_net_demand
from spokeflow.sources.batches import KeyedTable
from spokeflow.streaming.job import StreamJob, create_foreach_batch_job

_FORECAST_SCHEMA = (
    f"zone_id bigint, time timestamp, prediction double, history {HISTORY_TYPE}"
)


def create_next_hour_forecast_job(
    series: DataFrame, model: TreeModel, path: str
) -> StreamJob:
    """Forecast the hour after each zone's latest row, by event time rather than arrival order.

    A zone's latest week of history is stored in its forecast row, so both update atomically.
    """
    schema = StructType.fromDDL(_FORECAST_SCHEMA)
    table = KeyedTable(series.sparkSession, f"{path}/table", schema, ["zone_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_zones = batch_df.select("zone_id").distinct()
        existing = table.read(lambda df: df.join(changed_zones, "zone_id", "left_semi"))
        history = batch_df.unionByName(
            existing.selectExpr("zone_id", "inline(history)")
        )
        forecasts = with_predictions(
            get_recent_history(history), model, hours=1
        ).withColumns(
            {
                "time": add_hours(F.element_at("history", -1)["time"], 1),
                "prediction": F.col("predictions")[0],
            }
        )
        table.upsert(batch_id, forecasts)

    def read_result() -> DataFrame:
        return table.read().filter("prediction IS NOT NULL").drop("history")

    labels = with_net_demand(series).select(
        "zone_id", "time", "zone_lat", "zone_lng", "label"
    )
    return create_foreach_batch_job(labels, path, process_batch, read_result)
