"""Iterative algorithms on weighted graphs, stored as ``source``, ``target`` and ``weight`` edge lists.

Every loop writes its state to a scratch table, which truncates lineage and limits recomputation
after an executor failure to the current step.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from farehouse.scratch import checkpoint, make_iteration_materializer, materialize

STEPS_PER_CHECKPOINT = 10
# Extrapolation can stall in theory. After this many checkpoints, fall back to plain iteration, which always converges.
EXTRAPOLATED_CHECKPOINTS = 8
# Cost and hops are packed into one number, cost * 2^20 + hops, which aggregates far faster than the pair.
HOP_BITS = 20


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score``. Dangling nodes distribute their score uniformly.

    Like teleportation, dangling nodes contribute equally to every node and so only scale the solution.
    Their contribution is omitted and scores are normalised at the end, avoiding a global sum in each
    step. Iteration stops when another step would move less than ``tolerance`` of the total score.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = edges.join(out_weights, "source").selectExpr(
        "source", "target", "weight / outflow AS share"
    )
    # Zero-weight self-loops carry every node and its earlier scores through each step.
    links = materialize(transitions.union(nodes.selectExpr("node", "node", "0D")))

    materialize_state = make_iteration_materializer(nodes.sparkSession)
    scores = nodes.selectExpr("node", "1D AS score")
    for checkpoint_index in count():
        score_history = scores.selectExpr("node AS source", "score AS s0")
        history_aggs = []
        for step in range(STEPS_PER_CHECKPOINT):
            history_aggs.append(expr(f"max(IF(share = 0, s{step}, NULL)) AS s{step}"))
            next_score = expr(
                f"{1 - damping}D + {damping}D * sum(s{step} * share) AS s{step + 1}"
            )
            score_history = (
                links.join(score_history, "source")
                .groupBy(expr("target AS source"))
                .agg(*history_aggs, next_score)
            )
        scores = _extrapolate_scores(
            materialize_state(score_history),
            extrapolate=checkpoint_index < EXTRAPOLATED_CHECKPOINTS,
        )
        total_score, total_change = scores.selectExpr(
            "sum(score)", "sum(abs(change))"
        ).first()
        if total_score is None or total_change <= tolerance * total_score:
            return scores.select("node", (col("score") / total_score).alias("score"))


def _extrapolate_scores(score_history: DataFrame, extrapolate: bool) -> DataFrame:
    """Compute each ``node``'s new ``score`` and its ``change`` from the iterates ``s0``, ``s1``, etc.

    Reduced rank extrapolation combines the iterates to minimise the residual, which more than
    halves the number of steps. If ``extrapolate`` is false, only the last iterate is used.
    """
    deltas = [f"(s{step + 1} - s{step})" for step in range(STEPS_PER_CHECKPOINT)]
    weights = np.eye(STEPS_PER_CHECKPOINT)[-1]
    if extrapolate:
        dot_products = score_history.selectExpr(
            [f"coalesce(sum({a} * {b}), 0)" for a in deltas for b in deltas]
        ).first()
        gram_matrix = np.reshape(
            dot_products, (STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT)
        )
        if gram_matrix.diagonal().all():
            weights = np.linalg.solve(
                gram_matrix + 1e-14 * np.diag(gram_matrix.diagonal()),
                np.ones(STEPS_PER_CHECKPOINT),
            )
            weights /= weights.sum()
    score_expr = " + ".join(
        f"{weight}D * s{step + 1}" for step, weight in enumerate(weights)
    )
    change_expr = " + ".join(
        f"{weight}D * {delta}" for delta, weight in zip(deltas, weights)
    )
    return score_history.selectExpr(
        "source AS node", f"{score_expr} AS score", f"{change_expr} AS change"
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost``, and the fewest ``hops`` at that cost, for all connected pairs of distinct nodes.

    Weights must be positive integers. Each iteration extends only the paths improved by the previous
    one, and only along edges with no known shorter alternative.
    """
    hops_expr = f"int(length % {2**HOP_BITS})"
    length_expr = f"shiftleft(bigint(weight), {HOP_BITS}) + 1 AS length"
    materialize_state = make_iteration_materializer(edges.sparkSession)
    paths = materialize_state(
        edges.filter("source != target").selectExpr(
            "source", "target", length_expr, "true AS improved"
        )
    )
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    while not paths.filter("improved").isEmpty():
        # The join fans out, so use more partitions than its input size would suggest.
        frontier = (
            paths.filter("improved")
            .selectExpr("source", "target AS via", "length")
            .repartition(num_partitions, "source")
        )
        direct_edges = paths.filter(f"{hops_expr} = 1").selectExpr(
            "source AS via", "target", "length AS leg"
        )
        candidates = frontier.join(direct_edges, "via").filter("source != target")
        candidates = candidates.selectExpr("source", "target", "length + leg AS offer")
        pairs = paths.unionByName(candidates, allowMissingColumns=True).groupBy(
            "source", "target"
        )
        paths = materialize_state(
            pairs.agg(
                expr("least(min(length), min(offer)) AS length"),
                expr(
                    "min(length) IS NULL OR (min(offer) < min(length)) IS TRUE AS improved"
                ),
            )
        )
    return paths.selectExpr(
        "source",
        "target",
        f"shiftright(length, {HOP_BITS}) AS cost",
        f"{hops_expr} AS hops",
    )


def fit_to_totals(edges: DataFrame, num_iterations: int) -> DataFrame:
    """Fit ``weight`` to each edge's ``source_total`` and ``target_total`` by iterative proportional fitting.

    Each iteration rescales the edges to the source totals, then to the target totals. Edges that sum
    to 0 stay 0. A task holds the edges of one node at a time.
    """
    scaled_weights = []
    for endpoint in ("source", "target"):
        factor = try_divide(
            f"{endpoint}_total", F.sum("weight").over(Window.partitionBy(endpoint))
        )
        scaled_weights.append(coalesce(col("weight") * factor, lit(0.0)))
    for step, weight in enumerate(scaled_weights * num_iterations):
        if step % STEPS_PER_CHECKPOINT == 0:
            edges = checkpoint(edges)
        edges = edges.withColumn("weight", weight)
    return edges


def find_chain_heads(links: DataFrame) -> DataFrame:
    """Find the ``head`` of each ``node``'s chain, given links from each node to its predecessor (``before``).

    Pointer jumping doubles the distance covered in each step, so chains of n nodes take log2(n) steps.
    """
    materialize_state = make_iteration_materializer(links.sparkSession)
    pointers = materialize_state(
        links.selectExpr("node", "before AS head", "false AS settled")
    )
    while not pointers.filter("NOT settled").isEmpty():
        next_pointers = pointers.selectExpr(
            "node AS head", "head AS next_head", "settled AS next_settled"
        )
        updated_pointers = (
            pointers.filter("NOT settled")
            .join(next_pointers, "head", "left")
            .selectExpr(
                "node",
                "coalesce(next_head, head) AS head",
                "coalesce(next_settled, true) AS settled",
            )
        )
        pointers = materialize_state(
            pointers.filter("settled").unionByName(updated_pointers).hint("rebalance")
        )
    return pointers.drop("settled")
