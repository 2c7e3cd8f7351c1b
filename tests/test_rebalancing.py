"""Tests for daily bike rebalancing plans."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.kernels.transport import solve_min_cost_transport
from spokeflow.queries import flows
from tests import brute_force
from tests.support import sql_to_pandas, to_pandas

bike_counts = st.lists(st.integers(1, 2), max_size=3).map(
    lambda values: np.array(values, dtype=int)
)


@settings(max_examples=150, deadline=None, database=None)
@given(bike_counts, bike_counts, st.integers(0, 10_000))
def test_transport_cost_matches_brute_force_assignment(surplus, deficit, seed):
    cost = (
        np.random.default_rng(seed)
        .integers(0, 9, (len(surplus), len(deficit)))
        .astype(float)
    )
    moves = solve_min_cost_transport(surplus, deficit, cost)

    assert (moves >= 0).all() and moves.sum() == min(surplus.sum(), deficit.sum())
    assert (moves.sum(axis=1) <= surplus).all() and (moves.sum(axis=0) <= deficit).all()
    bike_costs = cost.repeat(surplus, axis=0).repeat(deficit, axis=1)
    bike_costs = bike_costs if len(bike_costs) == moves.sum() else bike_costs.T
    assignments = permutations(range(bike_costs.shape[1]), len(bike_costs))
    assert (moves * cost).sum() == min(
        sum(bike_costs[pair] for pair in enumerate(cols)) for cols in assignments
    )


def has_negative_cost_cycle(
    moves, surplus, deficit, cost, tolerance: float = 0
) -> bool:
    """Return whether the residual graph has a negative-cost cycle; a plan without one is optimal."""
    supply_nodes = slice(0, len(surplus))
    demand_nodes = slice(len(surplus), -2)
    source, sink = -2, -1
    path_costs = np.full((len(surplus) + len(deficit) + 2,) * 2, np.inf)
    path_costs[supply_nodes, demand_nodes] = cost + tolerance
    path_costs[demand_nodes, supply_nodes] = np.where(
        moves > 0, tolerance - cost, np.inf
    ).T
    for edges, has_capacity in [
        ((source, supply_nodes), moves.sum(axis=1) < surplus),
        ((supply_nodes, source), moves.sum(axis=1) > 0),
        ((demand_nodes, sink), moves.sum(axis=0) < deficit),
        ((sink, demand_nodes), moves.sum(axis=0) > 0),
    ]:
        path_costs[edges] = np.where(has_capacity, 0, np.inf)
    for via in range(len(path_costs)):
        path_costs = np.minimum(path_costs, path_costs[:, via, None] + path_costs[via])
    return bool((path_costs.diagonal() < 0).any())


@pytest.mark.parametrize("seed", range(20))
def test_large_transport_plans_are_optimal(seed):
    rng = np.random.default_rng(seed)
    surplus = rng.integers(1, 40, 25)
    deficit = rng.integers(1, 40, 20 + seed)
    cost = rng.integers(0, 500, (len(surplus), len(deficit))).astype(float)
    moves = solve_min_cost_transport(surplus, deficit, cost)
    assert moves.sum() == min(surplus.sum(), deficit.sum())
    assert not has_negative_cost_cycle(moves, surplus, deficit, cost)
    assert has_negative_cost_cycle(moves, surplus, deficit, 500 - cost)


@pytest.mark.parametrize("tables", ["city", "awkward"])
def test_stored_daily_plans_maximise_bikes_moved_at_minimum_distance(
    spark, request, tmp_path, monkeypatch, tables
):
    data_dir = request.getfixturevalue(tables)
    monkeypatch.setattr(flows, "new_folder", lambda *_: str(tmp_path))
    summary = to_pandas(flows.rebalancing_plan(spark, data_dir)).set_index("day")
    stored_moves = pd.read_parquet(tmp_path / "moves")
    balances = sql_to_pandas(
        data_dir,
        f"""SELECT timezone('America/New_York', time)::DATE AS day, zone_id, zone_lat, zone_lng,
                   sum(supply - demand)::BIGINT AS balance
            FROM ({flows.ZONE_HOURLY_FLOWS_SQL}) JOIN zone_centres USING (zone_id) GROUP BY ALL""",
    )
    assert set(summary.index) == set(balances["day"])
    for day, zones in balances.groupby("day"):
        surplus_zones, deficit_zones = (
            zones[zones["balance"] > 0],
            zones[zones["balance"] < 0],
        )
        surplus = surplus_zones["balance"].to_numpy()
        deficit = -deficit_zones["balance"].to_numpy()
        origins, destinations = (
            pdf[["zone_lat", "zone_lng"]].to_numpy().T
            for pdf in (surplus_zones, deficit_zones)
        )
        km = (
            brute_force.haversine_metres(*origins[:, :, None], *destinations[:, None])
            / 1_000
        )
        moves = np.zeros(km.shape, int)
        for _, origin, destination, bikes, _ in stored_moves[
            stored_moves["day"] == day
        ].itertuples(index=False):
            moves[
                np.ix_(
                    surplus_zones["zone_id"] == origin,
                    deficit_zones["zone_id"] == destination,
                )
            ] += bikes

        totals = [surplus.sum(), deficit.sum()]
        assert moves.sum() == min(totals)
        assert (moves.sum(axis=1) <= surplus).all() and (
            moves.sum(axis=0) <= deficit
        ).all()
        assert not has_negative_cost_cycle(moves, surplus, deficit, km, tolerance=1e-5)
        assert list(summary.loc[day]) == pytest.approx(
            [*totals, min(totals), (moves * km).sum()]
        )
