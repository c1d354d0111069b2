"""Tests comparing graph algorithms with dense-matrix reference implementations."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from cabtally import columns as c
from cabtally.analytics.cleaning import clean_trips
from cabtally.analytics.near_duplicates import near_duplicate_groups
from cabtally.operators.communities import refine_communities
from cabtally.operators.graphs import connected_components, shortest_paths
from cabtally.operators.page_rank import page_rank
from cabtally.queries import insights
from cabtally.queries.inputs import load_silver_trips
from tests.comparison import collect_sorted_tuples
from tests.records import timestamp_at, to_dataframe, table, make_trip

WEIGHTED_EDGE_SCHEMA = "source long, target long, weight long"


@pytest.fixture(scope="module")
def trips(spark, awkward_dir):
    return load_silver_trips(spark, awkward_dir).select(*c.ROUTE, c.MINUTES).toPandas()


def count_trips_by_route(trips):
    return [
        (*route, count) for route, count in trips.groupby(list(c.ROUTE)).size().items()
    ]


def build_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    return nodes, weights


def reference_pagerank(edges):
    nodes, weights = build_adjacency_matrix(edges)
    weights[weights.sum(1) == 0] = 1
    transition_matrix = weights / weights.sum(1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.full(len(nodes), 0.15)
    )
    return dict(zip(nodes, scores / len(nodes)))


def reference_shortest_paths(edges):
    """Compute shortest paths with Floyd-Warshall, encoding distance as cost * 1000 + hops."""
    nodes, costs = build_adjacency_matrix(edges)
    distances = np.where(costs > 0, costs * 1000 + 1, np.inf)
    for k in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [k]] + distances[[k]])
    reachable_pairs = zip(*np.nonzero(np.isfinite(distances)))
    return [
        (nodes[i], nodes[j], *divmod(int(distances[i, j]), 1000))
        for i, j in reachable_pairs
        if i != j
    ]


def modularity_and_best_gain(edges, labels):
    nodes, weights = build_adjacency_matrix(
        [edge for edge in edges if edge[0] != edge[1]]
    )
    weights = (weights + weights.T) / (2 * weights.sum())
    modularity_matrix = weights - np.outer(weights.sum(0), weights.sum(0))
    codes, unique_labels = pd.factorize(
        pd.Series([str(labels.get(node)) for node in nodes])
    )
    membership = np.eye(len(unique_labels) + 1)[codes]
    community_matrix = membership.T @ modularity_matrix @ membership
    affinity = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    best_move_gain = (affinity - (affinity * membership).sum(1, keepdims=True)).max()
    return np.trace(community_matrix), 2 * max(
        best_move_gain, np.triu(community_matrix, 1).max()
    )


def test_page_rank_handles_self_loops_and_dangling_and_unreachable_nodes(spark):
    edges = [(1, 1, 2), (1, 2, 1), (1, -3, 4), (2, 1, 1), (2, -3, 2), (4, 2, 1)]

    ranks_df = page_rank(table(spark, edges, WEIGHTED_EDGE_SCHEMA), tolerance=1e-6)
    assert dict(collect_sorted_tuples(ranks_df)) == pytest.approx(
        reference_pagerank(edges), abs=1e-6
    )


def test_zone_flow_rank(spark, awkward_dir, trips):
    actual = dict(collect_sorted_tuples(insights.zone_flow_rank(spark, awkward_dir)))

    assert actual == pytest.approx(
        reference_pagerank(count_trips_by_route(trips)), rel=1e-7
    )


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    edges = [(n, n + 1, 2) for n in range(20)] + [
        (0, 2, 4),
        (3, 9, 13),
        (20, 5, 1),
        (30, 31, 1),
    ]

    paths_df = shortest_paths(
        table(spark, edges, "source long, target long, cost long")
    )
    assert collect_sorted_tuples(paths_df) == reference_shortest_paths(edges)


def test_zone_fastest_paths(spark, awkward_dir, trips):
    median_minutes = {
        route: sorted(minutes)[(len(minutes) - 1) // 2]
        for route, minutes in trips.groupby(list(c.ROUTE))[c.MINUTES]
        if len(minutes) >= 3 and route[0] != route[1]
    }
    paths = reference_shortest_paths(
        [(*route, round(minutes * 100)) for route, minutes in median_minutes.items()]
    )

    assert collect_sorted_tuples(insights.zone_fastest_paths(spark, awkward_dir)) == [
        (a, b, cost / 100, hops, median_minutes.get((a, b)))
        for a, b, cost, hops in paths
    ]


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 510)),
        (700, 700),
    ]

    actual = dict(
        collect_sorted_tuples(
            connected_components(table(spark, edges, "source long, target long"))
        )
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 510), 999], 500
    )


@pytest.mark.parametrize("start", [[], [(n, str(n // 2)) for n in range(18)]])
def test_refine_communities_recovers_planted_partition_from_poor_initial_labels(
    spark, start
):
    pairs = itertools.combinations(range(18), 2)
    edges = [(a, b, 9 if a // 6 == b // 6 else 1) for a, b in pairs] + [(3, 3, 500)]

    start = table(spark, start, "node long, label string")
    communities_df = refine_communities(
        table(spark, edges, WEIGHTED_EDGE_SCHEMA), start
    )
    assert collect_sorted_tuples(communities_df) == [
        (node, node // 6 * 6) for node in range(18)
    ]


def test_refine_communities_scales_to_120_000_nodes(spark):
    nodes_df = spark.range(120_000)
    triangle_edges_df = nodes_df.selectExpr(
        "id AS source", "id div 3 * 3 + (id + 1) % 3 AS target", "1 AS weight"
    )
    noisy_labels_df = nodes_df.selectExpr(
        "id AS node", "id div 3 + int(id % 6 = 2) AS label"
    )

    communities_df = refine_communities(
        triangle_edges_df, noisy_labels_df, min_gain=1e-7
    )
    assert (
        communities_df.selectExpr("count_if(community = node div 3 * 3)").first()[0]
        == 120_000
    )


def test_zone_communities_meet_borough_modularity_and_are_locally_optimal(
    spark, awkward_dir, trips
):
    boroughs = (
        pd.read_parquet(f"{awkward_dir}/zones.parquet")
        .set_index(c.ZONE)
        .borough.to_dict()
    )
    actual = collect_sorted_tuples(insights.zone_communities(spark, awkward_dir))
    community_by_zone = {zone: community for zone, _, community in actual}

    modularity, best_gain = modularity_and_best_gain(
        count_trips_by_route(trips), community_by_zone
    )
    assert (
        modularity >= modularity_and_best_gain(count_trips_by_route(trips), boroughs)[0]
    )
    assert best_gain <= 1e-4
    assert all(borough == boroughs.get(zone) for zone, borough, _ in actual)
    assert all(
        community_by_zone[community] == community <= zone
        for zone, community in community_by_zone.items()
    )


def test_near_duplicate_groups_match_brute_force_transitive_closure(spark):
    rng = random.Random(0)
    unique_intervals = {
        (rng.randrange(1200) / 2, rng.randrange(1800, 2800) / 2) for _ in range(260)
    }
    intervals = sorted(unique_intervals)
    groups = {interval: {interval} for interval in intervals}
    for a, b in itertools.combinations(intervals, 2):
        if abs(a[0] - b[0]) <= 30 and abs(a[1] - b[1]) <= 30:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    expected = [
        (*(timestamp_at(seconds=x) for x in (*interval, *min(members))), len(members))
        for interval, members in groups.items()
        if len(members) > 1
    ]

    rows = [
        make_trip(timestamp_at(seconds=x), seconds=y - x, vendor=None)
        for x, y in intervals
    ]
    other_vendor_trip = rows[0] | {c.VENDOR: 1}
    actual_df = near_duplicate_groups(
        clean_trips(to_dataframe(spark, [*rows, other_vendor_trip]))
    )
    assert collect_sorted_tuples(actual_df.drop(c.VENDOR, *c.ROUTE)) == expected
