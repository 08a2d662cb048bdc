"""Segment passengers with k-means on flight frequency, ticket price and checked bag rate.

Each k-means iteration requires a full scan, and the result is sensitive to initialization. Spark therefore
first aggregates passengers into a coarse grid of bounded size. Several initializations are run on the grid,
and the best one then needs only one or two iterations over the full dataset.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from skyledger.functions import double, exprs
from skyledger.functions.draws import DEFAULT_SEED
from skyledger.operators.flights import filter_valid_foreign_keys
from skyledger.operators.traffic import tickets_with_bags
from skyledger.plans.scratch import materialize
from skyledger.sources.database import Database

SEGMENT_FEATURES = ("mean_log_price", "bag_share", "ln(n_tickets)")

# Cells are 0.25 standard deviations wide and clipped at +/-4 standard deviations, giving at most 33^3 cells.
CELLS_PER_STDDEV = 4
GRID_RADIUS = 16
N_INIT = 8
CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class Segments:
    """Passengers with their assigned `segment`, and one row per segment with its centroid and scaling parameters."""

    passengers: DataFrame
    centres: DataFrame


def passenger_segments(
    db: Database, n_clusters: int = 5, seed: int = DEFAULT_SEED
) -> Segments:
    """Cluster passengers who have a ticket priced above 0. Features are standardized to zero mean and unit variance."""
    aggregations = exprs(
        "count(*) AS n_tickets",
        "avg(ln(price)) AS mean_log_price",
        "count(n_bags) / count(*) AS bag_share",
    )
    profiles = (
        tickets_with_bags(db)
        .where("price > 0")
        .groupBy("passenger_id")
        .agg(*aggregations)
    )
    profiles = materialize(
        filter_valid_foreign_keys(profiles, passenger_id=db.passengers)
    )

    stat_exprs = [
        ", ".join(f"coalesce({stat}({feature}), 0)" for feature in SEGMENT_FEATURES)
        for stat in ("avg", "stddev_pop")
    ]
    means, stddevs = profiles.selectExpr(
        *(f"array({values})" for values in stat_exprs)
    ).first()
    scaled_features = [
        f"({feature} - {double(mean)}) / {double(stddev)}" if stddev > 1e-9 else "0D"
        for feature, mean, stddev in zip(SEGMENT_FEATURES, means, stddevs)
    ]
    points = profiles.selectExpr("*", f"array({', '.join(scaled_features)}) AS point")

    cell_expr = f"transform(point, x -> least(greatest(round(x * {CELLS_PER_STDDEV}), -{GRID_RADIUS}), {GRID_RADIUS}))"
    centres = _initialize_centroids(
        *_summarize(points, cell_expr), n_clusters, np.random.default_rng(seed)
    )
    centres = _iterate_until_converged(
        centres,
        lambda current: _update_centroids(
            *_summarize(points, _nearest_centroid(current)), current
        ),
        CONVERGENCE_TOLERANCE,
    )

    model = db.spark.range(1, numPartitions=1).selectExpr(
        f"posexplode(array({', '.join(map(_array_literal, centres))})) AS (segment, centre)",
        f"array{SEGMENT_FEATURES} AS traits",
        f"{_array_literal(means)} AS trait_means",
        f"{_array_literal(stddevs)} AS trait_deviations",
    )
    return Segments(
        points.selectExpr(
            *profiles.columns, f"{_nearest_centroid(centres)} AS segment"
        ),
        model,
    )


def _array_literal(values: np.ndarray | list[float]) -> str:
    return f"array({', '.join(map(double, values))})"


def _nearest_centroid(centres: np.ndarray) -> str:
    """Build a SQL expression for the index of the centroid nearest to `point`."""
    distances = [
        " + ".join(f"pow(point[{axis}] - {double(x)}, 2)" for axis, x in enumerate(c))
        for c in centres
    ]
    candidates = [
        f"struct({distance} AS distance, {index} AS segment)"
        for index, distance in enumerate(distances)
    ]
    return f"array_min(array({', '.join(candidates)})).segment"


def _summarize(points: DataFrame, group_expr: str) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's mean point and size to the driver. The number of groups must be bounded."""
    mean_exprs = [f"avg(point[{axis}])" for axis in range(len(SEGMENT_FEATURES))]
    rows = sorted(
        points.groupBy(*exprs(group_expr))
        .agg(*exprs(*mean_exprs, "count(*)"))
        .collect()
    )
    summary = np.array([row[1:] for row in rows], dtype=float).reshape(
        -1, len(SEGMENT_FEATURES) + 1
    )
    return summary[:, :-1], summary[:, -1]


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _update_centroids(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Recompute each centroid as the weighted mean of its assigned points. Empty clusters keep their centroid."""
    weighted_assignments = (
        np.eye(len(centres))[_squared_distances(points, centres).argmin(axis=1)].T
        * weights
    )
    cluster_sizes = weighted_assignments.sum(axis=1, keepdims=True)
    return np.where(
        cluster_sizes > 0,
        weighted_assignments @ points / np.maximum(cluster_sizes, 1),
        centres,
    )


def _iterate_until_converged(
    centres: np.ndarray, update_fn: Callable[[np.ndarray], np.ndarray], tolerance: float
) -> np.ndarray:
    """Apply `update_fn` until every centroid coordinate changes by less than `tolerance`.

    The loop terminates because each larger update reduces the within-cluster sum of squares.
    """
    while np.abs((updated := update_fn(centres)) - centres).max() >= tolerance:
        centres = updated
    return updated


def _initialize_centroids(
    cells: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids from the best of several k-means++ runs on the grid, in a deterministic order."""
    if not len(cells):
        return np.zeros((n_clusters, len(SEGMENT_FEATURES)))
    runs = []
    for _ in range(N_INIT):
        centres = rng.choice(cells, size=1, p=weights / weights.sum())
        while len(centres) < n_clusters:
            sampling_weights = weights * (
                _squared_distances(cells, centres).min(axis=1) + 1e-12
            )
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        runs.append(
            _iterate_until_converged(
                centres,
                partial(_update_centroids, cells, weights),
                CONVERGENCE_TOLERANCE / 100,
            )
        )
    best = min(
        runs,
        key=lambda centres: weights @ _squared_distances(cells, centres).min(axis=1),
    )
    return best[np.lexsort(best.T)]
