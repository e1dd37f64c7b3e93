"""Deterministic k-means: the same points produce the same clusters regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

# Round centroids to this many decimals to mask floating-point differences caused by summation order.
CENTROID_DECIMALS = 12


def kmeans(points: DataFrame, num_clusters: int) -> DataFrame:
    """Add each point's ``cluster`` and ``distance`` to its centroid, the unweighted cluster mean.

    ``points`` must have an ``id``, a ``features`` array and a positive ``weight``, and should be cheap
    to rescan. Each new centroid is the point that maximizes weight times squared distance to the
    nearest existing centroid, which avoids noisy, low-weight outliers. Lloyd's algorithm runs until
    convergence. Fewer than ``num_clusters`` clusters result only if there are fewer distinct points.
    """
    first_seed = points.orderBy(desc("weight"), "id").first()
    if first_seed is None:
        return points.selectExpr("*", "0 AS cluster", "0D AS distance")
    means = expr(
        f"array({', '.join(f'avg(features[{axis}])' for axis in range(len(first_seed.features)))})"
    )
    centroids = [first_seed.features]
    centroid_history = []
    while True:
        while len(centroids) < num_clusters and (
            seed := _find_farthest_point(points, centroids)
        ):
            centroids = [*centroids, seed]
        if centroids in centroid_history:
            return _assign_clusters(points, centroids)
        centroid_history.append(centroids)
        cluster_means = (
            _assign_clusters(points, centroids).groupBy("cluster").agg(means).collect()
        )
        centroids = [
            [round(value, CENTROID_DECIMALS) for value in centroid]
            for _, centroid in sorted(cluster_means)
        ]


def _find_farthest_point(
    points: DataFrame, centroids: list[list[float]]
) -> list[float] | None:
    candidates = _assign_clusters(points, centroids).filter(
        f"distance > 1e-{CENTROID_DECIMALS - 1}"
    )
    point = candidates.orderBy(expr("-weight * distance * distance"), "id").first()
    return point and point.features


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    sq_dist_sql = "aggregate(zip_with(features, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, term) -> sum + term)"
    distances_df = points.selectExpr(
        "*", f"transform(array({centroids_sql}), centre -> {sq_dist_sql}) AS _squares"
    )
    return distances_df.selectExpr(
        *points.columns,
        "int(array_position(_squares, array_min(_squares))) AS cluster",
        "sqrt(array_min(_squares)) AS distance",
    )
