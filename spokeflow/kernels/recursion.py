"""Recursive hourly forecasting for a batch of zones, feeding each prediction back as history."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from spokeflow.kernels.forest import Block, predict


def forecast_recursively(
    forest: Sequence[Block], inputs: Sequence[str], zones: pd.DataFrame, hours: int
) -> np.ndarray:
    """Predict the next `hours` labels for each zone using causal features of its history.

    `zones` holds the zone ID, centre coordinates, `labels` and `last_hour` (hours since the epoch).
    """
    labels = np.stack(zones["labels"])
    features = {
        name: zones[name].to_numpy() for name in ("zone_id", "zone_lat", "zone_lng")
    }
    for step in range(1, hours + 1):
        timestamps = pd.DatetimeIndex(
            (zones["last_hour"].to_numpy(np.int64) + step).astype("M8[h]")
        )
        features.update(
            hour=timestamps.hour,
            day_of_week=timestamps.dayofweek,
            month=timestamps.month,
            is_weekend=timestamps.dayofweek >= 5,
            lag_1=labels[:, -1],
            lag_24=labels[:, -24],
            lag_168=labels[:, -168],
            rolling_3h_mean=labels[:, -3:].mean(axis=1),
            rolling_24h_max=labels[:, -24:].max(axis=1),
            delta_1h=labels[:, -1] - labels[:, -2],
        )
        columns = [np.asarray(features[name], dtype=np.float64) for name in inputs]
        labels = np.column_stack([labels, predict(forest, columns)])
    return labels[:, -hours:]
