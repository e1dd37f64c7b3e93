"""Community detection by modularity optimisation, using Louvain-style moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from farehouse.scratch import materialize

# Simultaneous moves can cancel each other out, so increasingly strict thresholds are tried: first all
# moves with a positive gain, then only those above each fraction of the best gain.
GAIN_SHARES = (0.0, 0.25, 0.6)


def find_communities(
    edges: DataFrame, initial_assignments: DataFrame, tolerance: float = 1e-4
) -> tuple[DataFrame, float]:
    """Return each connected ``node`` with its ``degree`` and ``community``, and the overall modularity.

    ``edges`` (``source``, ``target``, ``weight``) are undirected, and ``initial_assignments`` gives each
    node's starting community. Nodes are moved and communities merged in batches until neither gains
    more than ``tolerance``. Only changes that increase modularity are accepted, so the result is never
    worse than the initial assignment. Weights are integers, which keeps the result deterministic.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)", "weight"
    )
    links = materialize(
        symmetric_edges.groupBy("node", "neighbour").agg(
            F.sum("weight").alias("weight")
        )
    )
    assignments = materialize(
        links.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .join(initial_assignments, "node")
    )
    total_weight = assignments.select(F.sum("degree")).first()[0]
    if not total_weight:
        return assignments, 0.0

    graph = _Graph(links, total_weight, tolerance)
    state = assignments, graph.modularity(assignments)
    while next_state := graph.improve(*state, unit="node") or graph.improve(
        *state, unit="community"
    ):
        state = next_state
    assignments, modularity = state
    community_ids = assignments.groupBy("community").agg(
        F.min("node").alias("smallest")
    )
    return (
        assignments.join(community_ids, "community").selectExpr(
            "node", "degree", "smallest AS community"
        ),
        modularity,
    )


class _Graph:
    """An undirected graph, stored as a symmetric edge list whose weights sum to ``total``."""

    def __init__(self, links: DataFrame, total: int, tolerance: float):
        self.links = links
        self.total = total
        self.tolerance = tolerance

    def modularity(self, assignments: DataFrame) -> float:
        neighbours = assignments.selectExpr("node AS neighbour", "community AS other")
        grouped = (
            self.links.join(assignments, "node")
            .join(neighbours, "neighbour")
            .groupBy("community")
        )
        community_weights = grouped.agg(
            expr("sum(IF(community = other, weight, 0)) AS inside"),
            expr("CAST(sum(weight) AS decimal(18, 0)) AS volume"),
        )
        internal_weight, sum_squared_volumes = community_weights.selectExpr(
            "sum(inside)", "sum(volume * volume)"
        ).first()
        return internal_weight / self.total - int(sum_squared_volumes) / self.total**2

    def improve(
        self, assignments: DataFrame, modularity: float, unit: str
    ) -> tuple[DataFrame, float] | None:
        """Move nodes or whole communities and return the new assignments and modularity, or None if converged."""
        candidates = materialize(
            assignments.join(
                self._best_moves(assignments, unit), expr(f"{unit} = mover"), "left"
            )
        )
        best_move = candidates.orderBy(desc("gain"), "mover").first()
        if best_move.gain is None or best_move.gain <= self.tolerance:
            return None

        def apply_moves(condition: str) -> DataFrame:
            return candidates.selectExpr(
                "node",
                "degree",
                f"IF({condition}, destination, community) AS community",
            )

        for share in GAIN_SHARES:
            new_assignments = apply_moves(f"gain > {best_move.gain * share!r}D")
            if (
                new_modularity := self.modularity(new_assignments)
            ) > modularity + best_move.gain / 2:
                return new_assignments, new_modularity
        return apply_moves(f"mover = {best_move.mover}"), modularity + best_move.gain

    def _best_moves(self, assignments: DataFrame, unit: str) -> DataFrame:
        """Return each ``mover``'s best adjacent ``destination`` and the modularity ``gain`` of that move alone."""
        volumes = assignments.groupBy("community").agg(
            expr("double(sum(degree)) AS volume")
        )
        with_volume = assignments.join(volumes, "community")
        sources = with_volume.selectExpr(
            "node", f"{unit} AS mover", "community", "volume"
        )
        destinations = with_volume.selectExpr(
            "node AS neighbour", "community AS destination", "volume AS new_volume"
        )
        link_weights = (
            self.links.join(sources, "node")
            .join(destinations, "neighbour")
            .groupBy("mover", "community", "volume", "destination", "new_volume")
            .agg(F.sum("weight").alias("tie"))
        )
        mover_window = Window.partitionBy("mover")
        with_totals = link_weights.withColumns(
            {
                "size": F.sum("tie").over(mover_window),
                "own_tie": F.sum(expr("IF(destination = community, tie, 0)")).over(
                    mover_window
                ),
            }
        )
        # A moved node's edges to its old community stop being internal. A merged community keeps its internal edges.
        lost_weight = "own_tie" if unit == "node" else "0"
        gain = f"2 * (tie - {lost_weight} - size * (new_volume - volume + size) / {self.total}) / {self.total}"
        # Only merge into a smaller id, otherwise two communities that select each other would swap labels.
        moves = with_totals.filter(
            "destination != community" if unit == "node" else "destination < community"
        )
        best_moves = moves.groupBy("mover").agg(
            expr(f"max(struct({gain} AS gain, destination)) AS best")
        )
        return best_moves.select("mover", "best.*")
