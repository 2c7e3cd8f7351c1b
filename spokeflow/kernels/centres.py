"""NumPy kernels for k-means: batch cluster assignment and initialization from candidates."""

import numpy as np

_ATTEMPTS = 8
_TRIALS_PER_SEED = 8
_POLISH_STEPS = 8
_ROWS_PER_STEP = 512

# Cap squared distances so sampling weights have a finite sum even if an outlier overflows.
_FARTHEST = 1e250


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distance to its nearest centre, and that centre's index.

    Ties resolve to the lowest index.
    """
    distances = np.empty(len(points))
    indices = np.empty(len(points), dtype=np.int32)
    for start in range(0, len(points), _ROWS_PER_STEP):
        batch = slice(start, start + _ROWS_PER_STEP)
        sq_distances = _squared_distances(points[batch], centres)
        distances[batch], indices[batch] = sq_distances.min(
            axis=1
        ), sq_distances.argmin(axis=1)
    return distances, indices


def choose_initial_centres(
    candidates: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centres from several greedy k-means++ runs.

    If there are at most `count` candidates, return them all.
    """
    if len(candidates) <= count:
        return candidates
    rng = np.random.default_rng(seed)
    samples = (
        _sample_kmeans_plus_plus(candidates, weights, count, rng)
        for _ in range(_ATTEMPTS)
    )
    refined = (_refine_centres(candidates, weights, centres) for centres in samples)
    return min(
        refined,
        key=lambda centres: weights @ find_nearest_centres(candidates, centres)[0],
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return sum(
            np.subtract.outer(*coords) ** 2 for coords in zip(points.T, centres.T)
        )


def _sample_kmeans_plus_plus(
    points, weights, count: int, rng: np.random.Generator
) -> np.ndarray:
    centre_indices, sampling_weights = [], weights
    min_distances = np.full(len(points), _FARTHEST)
    while len(centre_indices) < count and sampling_weights.sum() > 0:
        trials = rng.choice(
            len(points), _TRIALS_PER_SEED, p=sampling_weights / sampling_weights.sum()
        )
        trial_distances = np.minimum(
            min_distances[:, None], _squared_distances(points, points[trials])
        )
        best = np.argmin(weights @ trial_distances)
        centre_indices.append(trials[best])
        min_distances = trial_distances[:, best]
        sampling_weights = weights * min_distances
    return points[centre_indices]


def _refine_centres(points, weights, centres: np.ndarray) -> np.ndarray:
    for _ in range(_POLISH_STEPS):
        _, assignments = find_nearest_centres(points, centres)
        cluster_weights = np.bincount(assignments, weights, len(centres))
        weighted_sums = np.zeros_like(centres)
        np.add.at(weighted_sums, assignments, points * weights[:, None])
        centres = np.divide(
            weighted_sums,
            cluster_weights[:, None],
            out=centres,
            where=cluster_weights[:, None] > 0,
        )
    return centres
