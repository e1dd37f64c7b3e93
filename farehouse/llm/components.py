"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from farehouse.scratch import Materializer


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each node to the minimum node in its component, given edges ``(node, root)`` with ``root < node``.

    The minimum node has no output row of its own. Path lengths shrink geometrically. To handle skew,
    high-degree nodes only go through partial aggregations and joins that adaptive query execution can split.
    """
    edges = materializer(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materializer(
            _small_stars(_large_stars(edges, materializer), materializer)
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has a root of its own."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS up), struct(root AS node, 0 AS up)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("max(up) = 1 AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .isEmpty()
    )


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_stars(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_roots = materializer(_min_roots(edges)).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_stars(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = edges.join(materializer(_min_roots(edges)), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
