"""Daily rebalancing plans that move bikes from surplus zones to deficit zones."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.geo import EARTH_RADIUS_METRES, unit_vector
from spokeflow.functions.times import local_date
from spokeflow.kernels.transport import solve_min_cost_transport
from spokeflow.session import get_parallelism
from spokeflow.settings import CITY_TZ

_MOVES_SCHEMA = (
    "day date, from_zone_id bigint, to_zone_id bigint, bikes bigint, km double"
)


def daily_balances(zone_flows: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Compute each zone's `balance` (supply minus demand) per local `day`."""
    return zone_flows.groupBy(local_date("time", tz).alias("day"), "zone_id").agg(
        F.expr("sum(supply - demand) AS balance")
    )


def plan_moves(balances: DataFrame, zones: DataFrame) -> DataFrame:
    """Plan the moves that rebalance as many bikes as possible at minimum total distance.

    Days are solved in parallel. Each group has one row per zone, regardless of ride volume.
    """

    def plan_day(key: tuple, day_pdf: pd.DataFrame) -> pd.DataFrame:
        day_pdf = day_pdf.sort_values("zone_id")
        zone_ids = day_pdf["zone_id"].to_numpy()
        balance = day_pdf["balance"].to_numpy()
        vectors = np.stack(day_pdf["place"])
        has_surplus = balance > 0
        has_deficit = balance < 0
        chord = np.linalg.norm(
            vectors[has_surplus, None] - vectors[None, has_deficit], axis=2
        )
        metres = 2 * EARTH_RADIUS_METRES * np.arcsin(np.minimum(chord / 2, 1))
        moves = solve_min_cost_transport(
            balance[has_surplus], -balance[has_deficit], np.rint(metres * 1_000)
        )
        source_idx, target_idx = moves.nonzero()
        return pd.DataFrame(
            {
                "day": pd.Series([key[0]] * len(source_idx), dtype=object),
                "from_zone_id": zone_ids[has_surplus][source_idx],
                "to_zone_id": zone_ids[has_deficit][target_idx],
                "bikes": moves[source_idx, target_idx],
                "km": metres[source_idx, target_idx] / 1_000,
            }
        )

    zone_vectors = zones.select(
        "zone_id", unit_vector("zone_lat", "zone_lng").alias("place")
    )
    # Groups are small but CPU-heavy, so set the partition count to prevent AQE coalescing.
    num_partitions = get_parallelism(balances.sparkSession)
    daily_groups = (
        balances.join(zone_vectors, "zone_id")
        .repartition(num_partitions, "day")
        .groupBy("day")
    )
    return daily_groups.applyInPandas(plan_day, _MOVES_SCHEMA)


def summarize_plan(balances: DataFrame, moves: DataFrame) -> DataFrame:
    """Summarize the surplus, deficit, bikes moved and bike-kilometres per day."""
    imbalances = balances.groupBy("day").agg(
        F.expr("sum(greatest(balance, 0)) AS surplus"),
        F.expr("sum(greatest(-balance, 0)) AS deficit"),
    )
    move_totals = moves.groupBy("day").agg(
        F.expr("sum(bikes) AS bikes_moved"), F.expr("sum(bikes * km) AS bike_km")
    )
    return imbalances.join(move_totals, "day", "left").fillna(
        0, ["bikes_moved", "bike_km"]
    )
