"""Minimum-cost flow solver for daily bike rebalancing, using successive shortest paths."""

import numpy as np


def solve_min_cost_transport(
    surplus: np.ndarray, deficit: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow of bikes from each source (row) to each sink (column).

    Flow is added until either surplus or deficit is exhausted. Costs must be integer-valued so
    that sums compare exactly.
    """
    surplus, deficit = surplus.copy(), deficit.copy()
    flow = np.zeros(cost.shape, dtype=np.int64)
    while surplus.any() and deficit.any():
        sink_dist, prev_source, prev_sink = _shortest_paths(surplus > 0, flow > 0, cost)
        sinks = [np.where(deficit > 0, sink_dist, np.inf).argmin()]
        sources = [prev_source[sinks[0]]]
        while prev_sink[sources[-1]] >= 0:
            sinks.append(prev_sink[sources[-1]])
            sources.append(prev_source[sinks[-1]])
        path_flow = min(
            surplus[sources[-1]], deficit[sinks[0]], *flow[sources[:-1], sinks[1:]]
        )
        flow[sources, sinks] += path_flow
        flow[sources[:-1], sinks[1:]] -= path_flow
        surplus[sources[-1]] -= path_flow
        deficit[sinks[0]] -= path_flow
    return flow


def _shortest_paths(has_surplus: np.ndarray, has_flow: np.ndarray, cost: np.ndarray):
    """Run Bellman-Ford on the residual graph and return sink distances and predecessor arrays.

    Edges that already carry flow can be traversed in reverse at negated cost.
    """
    source_dist = np.where(has_surplus, 0.0, np.inf)
    sink_dist = np.full(cost.shape[1], np.inf)
    prev_source = np.full(cost.shape[1], -1)
    prev_sink = np.full(cost.shape[0], -1)
    reverse_cost = np.where(has_flow, -cost, np.inf).T
    while _relax_edges(source_dist, cost, sink_dist, prev_source):
        if not _relax_edges(sink_dist, reverse_cost, source_dist, prev_sink):
            break
    return sink_dist, prev_source, prev_sink


def _relax_edges(
    start: np.ndarray, cost: np.ndarray, dist: np.ndarray, prev: np.ndarray
) -> bool:
    """Relax edges from the `start` distances, updating `dist` and predecessors `prev` in place.

    Return whether any distance improved.
    """
    path_costs = start[:, None] + cost
    min_costs = path_costs.min(axis=0)
    improved = min_costs < dist
    dist[improved], prev[improved] = (
        min_costs[improved],
        path_costs.argmin(axis=0)[improved],
    )
    return improved.any()
