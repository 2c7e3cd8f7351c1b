"""Deterministic k-means over numeric columns.

MLlib's estimator does not accept initial centres, and its result depends on how the input is
partitioned. Here, sampling is driven by a hash of each point, and each pass over the points is
a single aggregation that returns one row per centre.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.kernels.centres import choose_initial_centres, find_nearest_centres
from spokeflow.sources.scratch import materialize

# Initial candidates sampled per centre: one uniform round, then two weighted by squared distance.
_CANDIDATE_DRAWS = (6, 3, 3)


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, sizes and means, with the total cost (sum of squared distances)."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float

    @property
    def gain(self) -> float:
        """The cost reduction from moving each centre to its cluster mean."""
        return float(self.sizes @ np.square(self.means - self.centres).sum(axis=1))


def build_weighted_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the distinct points in a deterministic order, with row counts as `weight`."""
    points = df.groupBy(*columns).agg(F.count("*").alias("weight"))
    return materialize(points.sortWithinPartitions(F.array(*columns)))


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the nearest centre's squared `distance` and index (`centre`); ties go to the first."""

    @F.pandas_udf("distance double, centre int")
    def find_nearest(points: pd.DataFrame) -> pd.DataFrame:
        distances, indices = find_nearest_centres(points.to_numpy(np.float64), centres)
        return pd.DataFrame({"distance": distances, "centre": indices})

    return find_nearest(F.expr(f"struct({', '.join(columns)})"))


def evaluate_centres(
    points: DataFrame, columns: Sequence[str], centre_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Assign weighted points to each of several sets of centres, in a single pass."""
    assignments = F.array(
        *(nearest_centre(columns, centres) for centres in centre_sets)
    )
    mean_sql = (
        f"array({', '.join(f'sum(weight * {name}) / sum(weight)' for name in columns)})"
    )
    cluster_stats = (
        points.select("*", F.posexplode(assignments).alias("_set", "_nearest"))
        .groupBy("_set", "_nearest.centre")
        .agg(
            F.sum("weight"), F.expr("sum(weight * _nearest.distance)"), F.expr(mean_sql)
        )
    )
    sizes = [np.zeros(len(centres), dtype=np.int64) for centres in centre_sets]
    means = [centres.copy() for centres in centre_sets]
    costs = [0.0] * len(centre_sets)
    for set_index, centre_index, size, cost, mean in sorted(cluster_stats.collect()):
        sizes[set_index][centre_index] = size
        costs[set_index] += cost
        # Leave zero-cost centres unchanged so rounding error in the mean cannot make them drift.
        if cost > 0:
            means[set_index][centre_index] = mean
    return list(map(Clustering, centre_sets, sizes, means, costs))


def refine_centres(
    points: DataFrame,
    columns: Sequence[str],
    centre_sets: Sequence[np.ndarray],
    iterations: int = 20,
    tolerance: float = 0.0,
) -> list[Clustering]:
    """Run weighted Lloyd's iterations until the relative cost reduction is at most `tolerance`."""
    fits = evaluate_centres(points, columns, centre_sets)
    for _ in range(iterations):
        unconverged = [
            i for i, fit in enumerate(fits) if fit.gain > tolerance * fit.cost
        ]
        if not unconverged:
            break
        for i, fit in zip(
            unconverged,
            evaluate_centres(points, columns, [fits[i].means for i in unconverged]),
        ):
            fits[i] = fit
    return fits


def fit_kmeans(
    df: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    seed: int,
    iterations: int = 20,
    tolerance: float = 0.002,
) -> list[Clustering]:
    """Fit one clustering for each k in `k_values`, or return an empty list for empty input.

    Initialization follows k-means|| (Bahmani et al., 2012). A clustering has fewer than k centres
    if there are too few distinct points.
    """
    points = build_weighted_points(df, columns)
    candidates = np.empty((0, len(columns)))
    for samples_per_centre in _CANDIDATE_DRAWS:
        candidates = extend(
            points, columns, candidates, samples_per_centre * max(k_values), seed
        )
    if not len(candidates):
        return []
    (summary,) = evaluate_centres(points, columns, [candidates])
    initial_centres = [
        choose_initial_centres(summary.means, summary.sizes, k, seed) for k in k_values
    ]
    return refine_centres(points, columns, initial_centres, iterations, tolerance)


def extend(
    points: DataFrame,
    columns: Sequence[str],
    centres: np.ndarray,
    num_samples: int,
    seed: int,
) -> np.ndarray:
    """Add up to `num_samples` new centres, sampled by squared distance to the existing centres."""
    if num_samples <= 0:
        return centres
    hash_sql = f"xxhash64({seed}, {len(centres)}, {', '.join(columns)})"
    distance = (
        nearest_centre(columns, centres)["distance"] if len(centres) else F.lit(1.0)
    )
    sampling_key = F.expr(
        f"weight / -ln((shiftrightunsigned({hash_sql}, 12) + 0.5D) / pow(2, 52))"
    )
    ranked = points.select(*columns, (distance * sampling_key).alias("_priority"))
    samples = {
        row[:-1]
        for row in ranked.orderBy(F.desc("_priority")).take(num_samples)
        if row[-1] > 0
    }
    return np.vstack([centres, *sorted(samples)])
