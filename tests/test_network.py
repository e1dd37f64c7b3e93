"""Tests for zone graph algorithms against dense-matrix reference implementations."""

from itertools import combinations

import numpy as np
import pytest

from farehouse.operators.communities import find_communities
from farehouse.operators.graphs import shortest_paths
from farehouse.plans.reports.queries import (
    zone_communities,
    zone_fastest_paths,
    zone_flow_rank,
)
from farehouse.session import create_local_df
from tests.comparison import query_trips
from tests.samples import row_multiset

ROUTES_SQL = "SELECT pickup_location_id, dropoff_location_id, {} FROM trips WHERE {} GROUP BY ALL HAVING count(*) >= {}"


def zone_matrix(
    data_dir: str,
    weight_expr: str = "count(*)",
    condition: str = "true",
    least: int = 1,
):
    """Return the lookup table's boroughs by zone ID and a zone adjacency matrix weighted by ``weight_expr``."""
    boroughs = dict(
        sorted(query_trips(data_dir, "SELECT locationid, borough FROM zone_lookup"))
    )
    zone_index = {zone: i for i, zone in enumerate(boroughs)}
    matrix = np.zeros((len(zone_index), len(zone_index)))
    for source, target, weight in query_trips(
        data_dir, ROUTES_SQL.format(weight_expr, condition, least)
    ):
        if source in zone_index and target in zone_index:
            matrix[zone_index[source], zone_index[target]] = weight
    return boroughs, matrix


def test_flow_rank_solves_pagerank_equations(spark, data_dir):
    zones, trip_counts = zone_matrix(data_dir)
    num_zones = len(zones)
    outflow = trip_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outflow > 0, trip_counts / np.maximum(outflow, 1), 1 / num_zones
    )
    expected_scores = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix.T,
        np.full(num_zones, 0.15 / num_zones),
    )
    actual = sorted(zone_flow_rank(spark, data_dir).collect())
    assert [row[:3] for row in actual] == list(
        zip(zones, trip_counts.sum(axis=1), trip_counts.sum(axis=0))
    )
    assert [row.flow_score for row in actual] == pytest.approx(
        expected_scores, rel=1e-7
    )


def test_fastest_paths_match_floyd_warshall(spark, data_dir):
    median_expr = "list_sort(list(floor(seconds)))[(count(*) + 1) // 2]"
    zones, direct_seconds = zone_matrix(
        data_dir, median_expr, "seconds BETWEEN 60 AND 10800", least=3
    )
    costs = np.where(direct_seconds > 0, direct_seconds * 1000 + 1, np.inf)
    for via in range(len(zones)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    zone_ids = list(zones)
    reachable_pairs = [(a, b) for a, b in zip(*np.isfinite(costs).nonzero()) if a != b]
    expected = {
        (
            zone_ids[a],
            zone_ids[b],
            *divmod(int(costs[a, b]), 1000),
            int(direct_seconds[a, b]) or None,
        ): 1
        for a, b in reachable_pairs
    }
    assert row_multiset(zone_fastest_paths(spark, data_dir)) == expected


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges = [(1, 2, 5), (2, 3, 5), (1, 3, 10), (3, 4, 1), (1, 4, 12)]
    edges_df = create_local_df(spark, edges, "source int, target int, weight int")
    assert sorted(shortest_paths(edges_df).filter("source = 1").collect()) == [
        (1, 2, 5, 1),
        (1, 3, 10, 1),
        (1, 4, 11, 2),
    ]


def test_no_node_move_or_merge_improves_zone_modularity(spark, data_dir):
    zones, trip_counts = zone_matrix(
        data_dir, condition="pickup_location_id <> dropoff_location_id"
    )
    has_edges = (trip_counts + trip_counts.T).any(axis=1)
    adjacency = (trip_counts + trip_counts.T)[has_edges][:, has_edges]
    degrees = adjacency.sum(axis=1)
    modularity_matrix = (
        adjacency - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def one_hot_encode(labels):
        return np.array(
            [[label == group for group in set(labels)] for label in labels], float
        )

    actual = sorted(zone_communities(spark, data_dir).collect())
    assert [row[:2] for row in actual] == list(
        zip(np.array(list(zones))[has_edges], degrees)
    )
    assert all(
        row.community
        == min(r.locationid for r in actual if r.community == row.community)
        for row in actual
    )
    membership = one_hot_encode([row.community for row in actual])
    borough_membership = one_hot_encode([zones[row[0]] for row in actual])
    community_matrix = membership.T @ modularity_matrix @ membership
    assert [row.modularity for row in actual] == pytest.approx(
        [community_matrix.trace()] * len(actual), abs=1e-12
    )
    assert (
        community_matrix.trace()
        >= (borough_membership.T @ modularity_matrix @ borough_membership).trace()
        - 1e-12
    )
    assert 2 * (community_matrix - np.diag(community_matrix.diagonal())).max() <= 0.001
    node_gains = (
        modularity_matrix - np.diag(modularity_matrix.diagonal())
    ) @ membership
    assert (
        2 * (node_gains.max(axis=1) - (node_gains * membership).sum(axis=1)).max()
        <= 0.001
    )


def test_finds_two_cliques_from_singleton_communities(spark):
    clique_edges = [
        (a, b, 5)
        for nodes in (range(4), range(4, 8))
        for a, b in combinations(nodes, 2)
    ]
    edges_df = create_local_df(
        spark, [*clique_edges, (3, 4, 1)], "source bigint, target bigint, weight bigint"
    )
    members_df, _ = find_communities(
        edges_df, spark.range(8).selectExpr("id AS node", "id AS community")
    )
    assert row_multiset(members_df, "node", "community") == {
        (node, node // 4 * 4): 1 for node in range(8)
    }


def test_merge_preserves_internal_edges_of_both_communities(spark):
    edges = [(1, 2, 10), (3, 4, 10), (1, 3, 4), (2, 4, 4), (5, 6, 100)]
    edges_df = create_local_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    members_df, _ = find_communities(
        edges_df,
        spark.range(1, 7).selectExpr("id AS node", "(id + 1) div 2 AS community"),
    )
    assert dict(members_df.select("node", "community").collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 5,
        6: 5,
    }


@pytest.mark.parametrize("shape", ["ring of triangles", "random"])
def test_no_node_move_or_merge_improves_synthetic_graph_modularity(spark, shape):
    edges = [(node, (node + 1) % 30) for node in range(30)] + [
        (node, node + 2) for node in range(0, 30, 3)
    ]
    if shape == "random":
        edges += [
            (a, b)
            for a, b in np.random.default_rng(1).integers(30, size=(8, 2)).tolist()
            if a != b
        ]
    edges_df = create_local_df(
        spark,
        [(*edge, 1) for edge in edges],
        "source bigint, target bigint, weight bigint",
    )
    members_df, modularity = find_communities(
        edges_df, spark.range(30).selectExpr("id AS node", "id div 3 AS community")
    )
    adjacency = np.zeros((30, 30))
    np.add.at(adjacency, tuple(zip(*edges)), 1)
    adjacency += adjacency.T
    modularity_matrix = (
        adjacency - np.outer(adjacency.sum(0), adjacency.sum(0)) / adjacency.sum()
    ) / adjacency.sum()
    membership = np.eye(30)[
        [row.community for row in members_df.orderBy("node").collect()]
    ]
    community_matrix = membership.T @ modularity_matrix @ membership
    node_gains = (
        modularity_matrix - np.diag(modularity_matrix.diagonal())
    ) @ membership
    assert modularity == pytest.approx(community_matrix.trace())
    assert 2 * (community_matrix - np.diag(community_matrix.diagonal())).max() <= 0.001
    assert (
        2 * (node_gains.max(axis=1) - (node_gains * membership).sum(axis=1)).max()
        <= 0.001
    )
