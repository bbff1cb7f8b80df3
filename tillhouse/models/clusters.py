"""Customer segmentation using k-means on recency, frequency and monetary value (RFM).

MLlib samples initial centroids per partition, so its clusters depend on the input file layout.
Here centroids are initialised from a coarse grid of customer counts, which is independent of
partitioning and small enough for many restarts. They are then refined on the full dataset.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from tillhouse.functions.dates import days_between, is_before
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import null_to_zero
from tillhouse.functions.revenue import net_revenue
from tillhouse.models.stored import SerializableModel

MEASURES = ("days_inactive", "order_count", "net_revenue")
_SCALED_COLUMNS = tuple(f"scaled_{name}" for name in MEASURES)

# Grid cells per standard deviation and on each side of the mean, giving at most 25 ** 3 cells.
CELLS_PER_DEVIATION, CELLS_PER_SIDE = 3, 12
# Restarts and maximum iterations per restart for k-means on the grid, used only for initialisation.
STARTS, GRID_PASSES = 16, 50
# Convergence threshold: the maximum centroid shift per iteration, in standard deviations.
TOLERANCE = 0.01

# Round fitted values to mask floating-point differences caused by summation order across tasks.
_DECIMALS = 8


def compute_customer_rfm(items: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days inactive, distinct order count and net revenue before ``as_of``."""
    return (
        items.filter(all_not_null("user_id", "order_id"))
        .filter(is_before("created_at", as_of))
        .groupBy("user_id")
        .agg(
            days_between(F.max("created_at"), as_of),
            count_distinct("order_id"),
            net_revenue(),
        )
        .toDF("user_id", *MEASURES)
    )


def _log_measures() -> list[Column]:
    return [log1p(greatest(name, lit(0))) for name in MEASURES]


@dataclass(frozen=True)
class Clustering(SerializableModel):
    """Standardisation parameters for the log-transformed ``MEASURES``, and centroids in the scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, customers: DataFrame, groups: int, seed: int) -> Self:
        """Fit ``groups`` centroids. ``customers`` is scanned several times, so it should be materialized."""
        moments = [
            array(
                *[
                    F.round(null_to_zero(agg_fn(feature)), _DECIMALS)
                    for feature in _log_measures()
                ]
            )
            for agg_fn in (avg, stddev_pop)
        ]
        means, stddevs = customers.agg(*moments).first()
        points = _add_scaled_features(customers, means, stddevs)
        cell_indices = [
            rint(col(column) * CELLS_PER_DEVIATION) for column in _SCALED_COLUMNS
        ]
        cell_indices = [
            greatest(least(index, lit(CELLS_PER_SIDE)), lit(-CELLS_PER_SIDE))
            for index in cell_indices
        ]
        grid = _group_means(points, array(*cell_indices).cast("array<int>"))
        if not grid:
            return cls(means, stddevs, [[0.0] * len(_SCALED_COLUMNS)] * groups)

        _, weights, cell_means = zip(*grid, strict=True)
        centroids = _initialise_centroids(
            np.array(cell_means),
            np.array(weights, float),
            groups,
            np.random.default_rng(seed),
        )
        # Each centroid update lowers the within-cluster sum of squares, so convergence is guaranteed.
        while True:
            previous_centroids = centroids.copy()
            for cluster_id, _, mean in _group_means(
                points, _nearest_centroid(previous_centroids.tolist())
            ):
                centroids[cluster_id] = mean
            if (
                np.linalg.norm(centroids - previous_centroids, axis=1).max()
                <= TOLERANCE
            ):
                return cls(means, stddevs, sorted(centroids.tolist()))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of each customer's nearest centroid. Cluster 0 has the most recent buyers."""
        points = _add_scaled_features(customers, self.means, self.deviations)
        return points.select(
            *customers.columns, _nearest_centroid(self.centres).alias("cluster_id")
        )


def _add_scaled_features(
    customers: DataFrame, means: list[float], stddevs: list[float]
) -> DataFrame:
    """Add the standardised log features. Zero-variance features are set to 0."""
    scaling = zip(_SCALED_COLUMNS, _log_measures(), means, stddevs, strict=True)
    return customers.withColumns(
        {
            column: (feature - mean) / stddev if stddev else lit(0.0)
            for column, feature, mean, stddev in scaling
        }
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    # Squared Euclidean distance, omitting the point's squared norm, which is the same for every centroid.
    distances = [
        sum(
            c * c - 2 * c * col(column)
            for c, column in zip(centroid, _SCALED_COLUMNS, strict=True)
        )
        for centroid in centroids
    ]
    candidates = [
        struct(distance.alias("distance"), lit(index).alias("n"))
        for index, distance in enumerate(distances)
    ]
    return array_min(array(*candidates))["n"]


def _group_means(points: DataFrame, group_key: Column) -> list[Row]:
    """Collect the point count and mean vector for each ``group_key`` value, sorted by key."""
    mean = array(*[F.round(avg(column), _DECIMALS) for column in _SCALED_COLUMNS])
    return sorted(
        points.groupBy(group_key.alias("group")).agg(count("*"), mean).collect()
    )


def _initialise_centroids(
    points: np.ndarray, weights: np.ndarray, groups: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ on the grid cells ``STARTS`` times and return the lowest-cost centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, points.shape[1]))
        sampling_weights = weights
        for _ in range(groups):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = (
                weights * squared_distances(centroids).min(axis=1) + np.finfo(float).eps
            )
        for _ in range(GRID_PASSES):
            membership = (
                np.eye(groups)[squared_distances(centroids).argmin(axis=1)].T * weights
            )
            cluster_sizes = membership.sum(axis=1, keepdims=True)
            previous_centroids = centroids
            centroids = np.where(
                cluster_sizes > 0,
                membership @ points / np.maximum(cluster_sizes, 1),
                centroids,
            )
            if np.array_equal(previous_centroids, centroids):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(STARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
