"""k-means that guarantees non-empty clusters and centroids close to their cluster means.

MLlib's k-means guarantees neither. Each iteration here is a single aggregation with one row per
cluster, and iterations continue until both conditions hold.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.scratch import materialize

MAX_ITERATIONS = 1000
# Number of cells per axis in the histogram used to initialize the centroids.
_GRID_CELLS = 64
_GRID_ITERATIONS = 100


def with_clusters(
    df: DataFrame, coordinates: Sequence[str], k: int, tolerance: float = 0.09
) -> DataFrame:
    """Cluster 2D points, adding ``cluster_no`` and the cluster's centroid as ``centre``.

    There are ``k`` clusters, or one per distinct point if that is fewer. Each point is assigned
    to its nearest centroid, and each centroid lies within ``tolerance`` of its cluster mean.
    """
    if len(coordinates) != 2:
        raise ValueError("Points have two coordinates.")
    points = materialize(df)
    centroids = _init_centroids(points, coordinates, k)
    if not len(centroids):
        return points.withColumns({"cluster_no": F.lit(0), "centre": F.lit([0.0, 0.0])})
    for _ in range(MAX_ITERATIONS):
        nearest = _nearest_centroid(coordinates, centroids)
        means = _compute_centroids(
            points.groupBy(nearest["number"].alias("cell")), coordinates
        )[0]
        if (
            len(means) < len(centroids)
            or np.linalg.norm(means - centroids, axis=1).max() > tolerance
        ):
            centroids = means
        elif len(centroids) < k and (
            new_centroid := _find_farthest_point(points, coordinates, nearest)
        ):
            centroids = np.vstack([centroids, new_centroid])
        else:
            clustered = points.withColumn("cluster_no", nearest["number"])
            return clustered.withColumn(
                "centre", F.lit(centroids.tolist())[F.col("cluster_no")]
            )
    raise RuntimeError(f"The clusters didn't settle within {MAX_ITERATIONS} passes.")


def _nearest_centroid(coordinates: Sequence[str], centroids: np.ndarray) -> Column:
    x, y = map(F.col, coordinates)
    candidates = [
        F.struct(
            F.hypot(x - cx, y - cy).alias("distance"), F.lit(cluster_no).alias("number")
        )
        for cluster_no, (cx, cy) in enumerate(centroids.tolist())
    ]
    return F.array_min(F.array(*candidates))


def _compute_centroids(
    grouped: GroupedData, coordinates: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the centroids and sizes of a bounded number of groups, ordered by group key."""
    group_stats = sorted(grouped.agg(F.count("*"), *map(F.avg, coordinates)).collect())
    return np.array([row[2:] for row in group_stats]), np.array(
        [row[1] for row in group_stats]
    )


def _find_farthest_point(
    points: DataFrame, coordinates: Sequence[str], nearest: Column
) -> list[float] | None:
    """Find the point farthest from its centroid, among clusters with multiple distinct points."""
    point = F.array(*coordinates)
    return (
        points.groupBy(nearest["number"])
        .agg(
            (F.min(point) != F.max(point)).alias("can_split"),
            F.max(nearest["distance"]).alias("distance"),
            F.max_by(point, nearest["distance"]).alias("point"),
        )
        .filter("can_split")
        .agg(F.max_by("point", "distance"))
        .first()[0]
    )


def _init_centroids(
    points: DataFrame, coordinates: Sequence[str], k: int
) -> np.ndarray:
    """Initialize centroids by clustering a fixed-size histogram, to reduce passes over the data."""
    bounds = points.agg(
        *[F.array(F.min(name), F.max(name)) for name in coordinates]
    ).first()
    if bounds[0][0] is None:
        return np.empty((0, 2))
    bucket_columns = [
        F.width_bucket(name, F.lit(low), F.lit(high + 1), _GRID_CELLS)
        for name, (low, high) in zip(coordinates, bounds)
    ]
    cell_means, sizes = _compute_centroids(
        points.groupBy(F.array(*bucket_columns).alias("cell")), coordinates
    )
    labels = (np.cumsum(sizes) - sizes) * k // sizes.sum()
    for _ in range(_GRID_ITERATIONS):
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [np.average(cell_means[mask], 0, sizes[mask]) for mask in cluster_masks]
        )
        labels = np.linalg.norm(cell_means[:, None] - centroids, axis=2).argmin(axis=1)
    return centroids
