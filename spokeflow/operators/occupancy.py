"""Running bike balances: station inventory within each day and concurrent rides within each hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.times import MICROS_PER_HOUR, local_date, periods_since_epoch
from spokeflow.operators.rides import ride_ends
from spokeflow.settings import CITY_TZ

_BLOCK_SECONDS = 180


def _running_balance_by_block(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a running balance per key, starting at 0, from events (`instant`, `gained`, `lost`).

    Simultaneous events are applied together. Each time block is accumulated separately and then
    offset by the net change of earlier blocks, so a hot key's events never share a single window
    partition. Returns `gained`, `lost`, `low`, `high` and `high_at` (the earliest time at which
    `high` is reached) per block.
    """
    block_keys = [*keys, "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("instant")
    net_change = F.expr("sum(gained - lost)")
    opening_balance = net_change.over(
        Window.partitionBy(*keys).orderBy("block")
    ) - F.expr("gained - lost")
    totals = [F.expr("sum(gained) AS gained"), F.expr("sum(lost) AS lost")]
    return (
        events.groupBy(*keys, "instant")
        .agg(*totals)
        .withColumn("block", periods_since_epoch("instant", _BLOCK_SECONDS))
        .withColumn("balance", net_change.over(block_window))
        .groupBy(*block_keys)
        .agg(
            *totals,
            F.expr("min(balance) AS low"),
            F.expr("max(balance) AS high"),
            F.expr("min_by(instant, struct(-balance, instant)) AS high_at"),
        )
        .withColumn("opening", opening_balance)
        .withColumns({"low": F.expr("opening + low"), "high": F.expr("opening + high")})
    )


def station_daily_swing(trips: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to serve that day's rides."""
    events = (
        ride_ends(trips, ["station_id", "instant", "demand", "supply"])
        .filter("station_id IS NOT NULL")
        .withColumnsRenamed({"supply": "gained", "demand": "lost"})
        .withColumn("day", local_date("instant", tz))
    )
    return (
        _running_balance_by_block(events, ["station_id", "day"])
        .groupBy("station_id", "day")
        .agg(
            F.expr("sum(lost) AS demand"),
            F.expr("sum(gained) AS supply"),
            F.expr("greatest(0, -min(low)) AS bikes_needed"),
            F.expr("greatest(0, max(high)) AS docks_needed"),
        )
    )


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent rides per hour and when it was first reached.

    Each ride is exploded into the hours it overlaps, with an earlier start clipped to the start
    of the hour, so every hour can be computed independently.
    """
    first_hour = f"began - pmod(began, {MICROS_PER_HOUR})"
    events = (
        trips.selectExpr(
            "unix_micros(started_at) AS began", "unix_micros(ended_at) AS ended"
        )
        .filter("began < ended")
        .selectExpr(
            "*",
            f"explode(sequence({first_hour}, ended - 1, {MICROS_PER_HOUR})) AS hour",
        )
        .selectExpr(
            "hour", "stack(2, greatest(began, hour), 1, ended, 0) AS (micros, gained)"
        )
        .filter(f"micros < hour + {MICROS_PER_HOUR}")
        .selectExpr(
            "timestamp_micros(hour) AS time",
            "timestamp_micros(micros) AS instant",
            "gained",
            "1 - gained AS lost",
        )
    )
    return (
        _running_balance_by_block(events, ["time"])
        .groupBy("time")
        .agg(
            F.expr("max(high) AS peak_rides"),
            F.expr("min_by(high_at, struct(-high, high_at)) AS peak_at"),
        )
    )
