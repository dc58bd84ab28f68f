"""Cluster stations by the mineral composition of their water."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.analytics.measurements import filter_not_null, numeric
from weirhouse.operators.groups import split_by_group_size
from weirhouse.operators.medians import MEDIAN_EXPR, aggregate_with_median_bounds

MINERALS = ("Calcium", "Magnesium", "Sodium", "Chloride", "Sulfate", "Alkalinity")
SHARE_COLUMNS = tuple(f"{mineral.lower()}_share" for mineral in MINERALS)

# At this resolution, six shares that sum to one occupy at most about 52,000 grid cells.
_GRID_STEPS = 15
_NUM_RESTARTS = 10
_MAX_ITERATIONS = 500


def compute_mineral_shares(results: DataFrame) -> DataFrame:
    """Return each mineral's median (mg/L) as a share of the sum of the medians, for stations with all six minerals."""
    minerals = filter_not_null(results, ["station_id"]).filter(
        F.col("parameter").isin(*MINERALS) & (F.col("units") == "mg/L")
    )
    groups = split_by_group_size(minerals, ["station_id"]).map(
        lambda df: numeric(df).filter("amount > 0")
    )
    medians = aggregate_with_median_bounds(
        groups, ["station_id", "parameter"], "amount"
    )
    median = F.expr(MEDIAN_EXPR)
    share_exprs = [
        (F.sum(F.when(F.col("parameter") == mineral, median)) / F.sum(median)).alias(
            share_col
        )
        for mineral, share_col in zip(MINERALS, SHARE_COLUMNS)
    ]
    return filter_not_null(
        medians.groupBy("station_id").agg(*share_exprs), SHARE_COLUMNS
    )


def cluster_water_types(results: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return the output of ``compute_mineral_shares`` with each station's k-means cluster as ``water_type``.

    Poor initialization leaves k-means in a local optimum, and restarts on the full dataset would be expensive. The
    restarts therefore run on a coarse histogram, and the best centroids are refined on all stations until convergence.
    """
    shares = storage.materialize(compute_mineral_shares(results))
    cell_means, cell_counts = _compute_group_means(
        shares,
        F.array(
            *(F.floor(F.col(share_col) * _GRID_STEPS) for share_col in SHARE_COLUMNS)
        ),
    )
    if not len(cell_counts):
        return shares.withColumn("water_type", F.lit(0))

    rng = np.random.default_rng(0)
    candidates = (
        _weighted_k_means(cell_means, cell_counts, num_clusters, rng)
        for _ in range(_NUM_RESTARTS)
    )
    _, centroids = min(candidates, key=lambda candidate: candidate[0])
    for _ in range(_MAX_ITERATIONS):
        prev_centroids, (centroids, _) = centroids, _compute_group_means(
            shares, _nearest_centroid(centroids)
        )
        if prev_centroids.shape == centroids.shape and np.allclose(
            prev_centroids, centroids, rtol=0, atol=1e-7
        ):
            return shares.withColumn(
                "water_type", _nearest_centroid(centroids[np.argsort(centroids[:, 0])])
            )
    raise ArithmeticError(
        f"The water types have not converged after {_MAX_ITERATIONS} passes"
    )


def _compute_group_means(
    shares: DataFrame, group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(
        shares.groupBy(group_key)
        .agg(F.array(*map(F.avg, SHARE_COLUMNS)), F.count("*"))
        .collect()
    )
    return np.array([mean for _, mean, _ in rows]), np.array(
        [count for _, _, count in rows]
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({share_col} - {value!r}D, 2)"
            for share_col, value in zip(SHARE_COLUMNS, centroid)
        )

    distances = ", ".join(map(squared_distance, centroids.tolist()))
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Cluster distinct weighted points from one k-means++ initialization. Return the sum of squared errors and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < min(num_clusters, len(points)):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)

    labels = None
    for _ in range(_MAX_ITERATIONS):
        prev_labels, labels = labels, squared_distances(centroids).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        weights_by_cluster = (
            weights * (labels == label) for label in np.unique(labels)
        )
        centroids = np.array(
            [
                np.average(points, axis=0, weights=member_weights)
                for member_weights in weights_by_cluster
            ]
        )
    return weights @ squared_distances(centroids).min(axis=1), centroids
