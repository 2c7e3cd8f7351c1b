"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import numpy as np
import pandas as pd


def predict_trees(nodes: pd.DataFrame, features: pd.DataFrame) -> np.ndarray:
    """Traverse every tree recursively and return the sum of leaf values for each row."""
    nodes_by_key = {(node.tree_no, node.node_no): node for node in nodes.itertuples()}
    columns = {name: features[name].to_numpy() for name in features}
    predictions = np.zeros(len(features))

    def traverse(tree_no: int, node_no: int, row_indices: np.ndarray) -> None:
        node = nodes_by_key.get((tree_no, node_no))
        if node is None or not len(row_indices):
            return
        if pd.isna(node.feature):
            predictions[row_indices] += (
                0 if pd.isna(node.leaf_value) else node.leaf_value
            )
        elif node.feature in columns and not pd.isna(node.threshold):
            left_mask = columns[node.feature][row_indices] < node.threshold
            traverse(tree_no, 2 * node_no, row_indices[left_mask])
            traverse(tree_no, 2 * node_no + 1, row_indices[~left_mask])

    for tree_no in nodes["tree_no"].unique():
        traverse(tree_no, 1, np.arange(len(features)))
    return predictions


def forecast_zones(
    series: pd.DataFrame, nodes: pd.DataFrame, horizon_hours: int
) -> pd.DataFrame:
    """Forecast recursively, one hour at a time, for each zone with at least 168 observations."""
    result = []
    for zone_id, zone in (
        series.dropna(subset="time").sort_values("time").groupby("zone_id")
    ):
        labels = list(zone["demand"] - zone["supply"])
        last_row = zone.iloc[-1]
        for step in range(1, horizon_hours + 1 if len(labels) >= 168 else 0):
            time = last_row["time"] + pd.Timedelta(hours=step)
            features = {
                "zone_id": zone_id,
                "zone_lat": last_row["zone_lat"],
                "zone_lng": last_row["zone_lng"],
                "hour": time.hour,
                "day_of_week": time.weekday(),
                "month": time.month,
                "is_weekend": int(time.weekday() >= 5),
                "lag_1": labels[-1],
                "lag_24": labels[-24],
                "lag_168": labels[-168],
                "rolling_3h_mean": sum(labels[-3:]) / 3,
                "rolling_24h_max": max(labels[-24:]),
                "delta_1h": labels[-1] - labels[-2],
            }
            labels.append(predict_trees(nodes, pd.DataFrame([features]))[0])
            result.append((zone_id, step, time, labels[-1]))
    return pd.DataFrame(result, columns=["zone_id", "step", "time", "prediction"])


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def cost(points: np.ndarray, centres: np.ndarray) -> float:
    return squared_distances(points, centres).min(axis=1).sum()


def run_lloyd(points: np.ndarray, centres: np.ndarray, iterations: int) -> np.ndarray:
    centres = centres.astype(float)
    for _ in range(iterations):
        assignments = squared_distances(points, centres).argmin(axis=1)
        for cluster in set(assignments):
            centres[cluster] = points[assignments == cluster].mean(axis=0)
    return centres


def haversine_metres(lat_a, lng_a, lat_b, lng_b):
    delta_lat = np.radians(lat_b - lat_a)
    delta_lng = np.radians(lng_b - lng_a)
    cos_product = np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b))
    haversine = np.sin(delta_lat / 2) ** 2 + cos_product * np.sin(delta_lng / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def find_nearest_neighbours(stations: pd.DataFrame, k: int) -> list[tuple]:
    stations = stations.query("abs(station_lat) <= 90 and abs(station_lng) <= 180")
    ids, lat, lng = (
        stations[f"station_{name}"].to_numpy() for name in ("id", "lat", "lng")
    )
    result = []
    for station, *position in zip(ids, lat, lng):
        neighbours = sorted(
            zip(
                haversine_metres(*position, lat, lng)[ids != station],
                ids[ids != station],
            )
        )
        result += [
            (station, rank, neighbour, metres)
            for rank, (metres, neighbour) in enumerate(neighbours[:k], 1)
        ]
    return sorted(result)


def page_rank(routes: pd.DataFrame, iterations: int = 20) -> dict[str, float]:
    ids = sorted({*routes["start_station_id"], *routes["end_station_id"]})
    station_index = {station: i for i, station in enumerate(ids)}
    weights = np.zeros((len(ids), len(ids)))
    for origin, destination, count in routes.itertuples(index=False):
        weights[station_index[origin], station_index[destination]] = count
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(ids), 1 / len(ids))
    for _ in range(iterations):
        scores = 0.15 / len(ids) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    return dict(zip(ids, scores))
