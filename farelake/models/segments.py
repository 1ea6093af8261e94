"""Ride segmentation by k-means clustering on distance, duration and total amount."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.numbers import is_finite

MEASURES = ("tripdistance", "duration_seconds", "totalamount")

# Rides are binned on a grid with five cells per standard deviation. The outermost cells are
# unbounded, so there are at most 42 ** 3 cells regardless of input size.
_GRID_REACH = 4
_GRID_CELLS = 40

_NUM_INITIALIZATIONS = 5
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Segmentation:
    """K-means model over the log-transformed, standardised `MEASURES`."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, rides: DataFrame, num_segments: int = 5, seed: int = 0
    ) -> Segmentation:
        """Fit the cluster centres and order them by mean trip distance.

        The rides are scanned three times rather than once per iteration: for scaling statistics,
        for the weighted centroid of each grid cell, and for each cluster's mean trip distance.
        """
        log_cols = _log_transform_measures()
        moments = rides.agg(
            F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
        ).first()
        means = [mean or 0.0 for mean in moments[0]]
        scales = [
            1 / stddev if stddev and stddev > 1e-12 else 0.0 for stddev in moments[1]
        ]
        model = cls(means, scales, centres=[[0.0] * len(MEASURES)])

        features = model._point()
        bound = F.lit(_GRID_REACH)
        buckets = [
            F.width_bucket(name, -bound, bound, _GRID_CELLS) for name in features
        ]
        centroids = (
            rides.withColumns(features)
            .groupBy(*buckets)
            .agg(
                F.count("*").alias("rides"),
                *(F.avg(name).alias(name) for name in features),
            )
        )
        cells = np.array(centroids.select("rides", *features).collect())
        if not len(cells):
            return model
        model = replace(
            model,
            centres=_fit_weighted_kmeans(cells[:, 1:], cells[:, 0], num_segments, seed),
        )

        mean_distances = dict(
            model.assign(rides).groupBy("segment").avg("tripdistance").collect()
        )
        order = sorted(
            range(len(model.centres)), key=lambda i: mean_distances.get(i, math.inf)
        )
        return replace(
            model, centres=[model.centres[cluster_id] for cluster_id in order]
        )

    def assign(self, rides: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest cluster centre."""
        features = self._point()
        distances = [
            " + ".join(
                f"({x} - {coord!r}D) * ({x} - {coord!r}D)"
                for x, coord in zip(features, centre)
            )
            for centre in self.centres
        ]
        segment_expr = (
            "int(array_position(_distances, array_min(_distances))) - 1 AS segment"
        )
        return (
            rides.withColumns(features)
            .withColumn("_distances", F.expr(f"array({', '.join(distances)})"))
            .select(*rides.columns, F.expr(segment_expr))
        )

    def _point(self) -> dict[str, Column]:
        """Return the standardised features, imputing null and non-finite values with the mean."""
        return {
            f"_{name}": F.zeroifnull((log_col - mean) * scale)
            for name, log_col, mean, scale in zip(
                MEASURES, _log_transform_measures(), self.means, self.scales
            )
        }


def _log_transform_measures() -> list[Column]:
    return [F.when(is_finite(name), F.log(name)) for name in MEASURES]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[list[float]]:
    """Run weighted k-means with random restarts and return the lowest-cost centres.

    MLlib's k-means ignores weights during initialisation, so it would favour sparse outlier cells
    and could waste entire clusters on them.
    """
    rng = np.random.default_rng(seed)
    k = min(k, len(points))
    results = []
    sort_order = np.lexsort(points.T)
    points = points[sort_order]
    weights = weights[sort_order]
    for _ in range(_NUM_INITIALIZATIONS):
        centres = rng.choice(points, k, replace=False, p=weights / weights.sum())
        cost = math.inf
        for _ in range(_MAX_ITERATIONS):
            distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            previous_cost = cost
            cost = weights @ distances.min(axis=1)
            if cost >= previous_cost:
                break
            assignments = distances.argmin(axis=1)
            for cluster_id in np.unique(assignments):
                mask = assignments == cluster_id
                centres[cluster_id] = np.average(
                    points[mask], axis=0, weights=weights[mask]
                )
        results.append((cost, centres.tolist()))
    return min(results)[1]
