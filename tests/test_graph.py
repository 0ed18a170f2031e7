"""Compare the graph algorithms with brute-force reference implementations."""

import itertools
import random
from collections import Counter

import pytest

from kithstar.graph.components import connected_components
from kithstar.graph.cores import core_numbers
from kithstar.graph.distances import (
    betweenness_sample_size,
    estimate_betweenness,
    hops_from_user,
    requested_pair_distance,
)
from kithstar.graph.network import Network
from kithstar.graph.pagerank import user_pagerank
from kithstar.plans import network
from kithstar.schemas import FRIEND_LINKS, PAIR_REQUESTS
from kithstar.sources.scratch import scratch_scope
from tests import brute_force
from tests.support import collect_by_key, computed, parametrize_datasets, rows


@pytest.fixture
def links(workbench, dataset):
    return workbench.rows("FROM friend_links", dataset)


@pytest.fixture
def graph(links):
    return brute_force.build_graph(links)


@parametrize_datasets(network.modularity_communities, "odd", "medium")
def test_communities_are_connected_with_modularity_close_to_sequential_louvain(
    outcome, graph
):
    actual = collect_by_key(outcome)
    community = {user: community_id for user, (community_id, _) in actual.items()}
    assert community.keys() == graph.keys()
    subgraph = brute_force.build_graph(
        (a, b) for a, b in brute_force.list_edges(graph) if community[a] == community[b]
    )
    for user, id_and_size in actual.items():
        members = brute_force.bfs_distances(subgraph, user)
        assert id_and_size == (min(members), len(members))
    assert brute_force.modularity(graph, community) >= 0.9 * brute_force.modularity(
        graph, brute_force.louvain(graph)
    )


@parametrize_datasets(network.requested_pair_distance, "odd", "medium")
def test_pair_distances_are_exact(workbench, outcome, dataset, graph):
    requests = workbench.rows("FROM pair_requests", dataset)
    assert collect_by_key(outcome) == {
        request_id: (
            None
            if source is None
            else brute_force.bfs_distances(graph, source).get(target)
        )
        for request_id, source, target in requests
    }


@parametrize_datasets(network.approx_broker_scores, "odd", "medium")
def test_betweenness_is_within_tolerance_and_preserves_zeros(outcome, graph):
    exact = brute_force.betweenness(graph)
    estimates = collect_by_key(outcome)
    assert estimates.keys() == exact.keys()
    for user, score in exact.items():
        assert abs(estimates[user] - score) <= (0.005 + 0.1 * score if score else 0)


@parametrize_datasets(network.user_pagerank, "odd", "medium")
def test_pagerank_matches_reference(outcome, links):
    assert collect_by_key(outcome) == pytest.approx(
        brute_force.pagerank(links), rel=1e-3
    )


@parametrize_datasets(network.core_numbers, "odd", "medium")
def test_core_numbers_match_peeling(outcome, links, graph):
    cores = brute_force.core_numbers(graph)
    users = {user for link in links for user in link} - {None}
    assert collect_by_key(outcome) == {
        user: (len(graph.get(user, ())), cores.get(user, 0)) for user in users
    }


@parametrize_datasets(network.tight_circles, "odd", "medium")
def test_k_truss_communities_match_iterative_pruning(outcome, graph):
    truss = brute_force.k_truss(graph, 3)
    community = {user: min(brute_force.bfs_distances(truss, user)) for user in truss}
    assert collect_by_key(outcome, 2) == {
        (a, b): (len(truss[a] & truss[b]), community[a])
        for a, b in brute_force.list_edges(truss)
    }


@parametrize_datasets(network.maximal_friend_groups, "odd", "small")
def test_maximal_cliques_match_brute_force(outcome, graph):
    cliques = brute_force.maximal_cliques(graph, 8)
    assert cliques
    assert collect_by_key(outcome) == {
        ",".join(map(str, members)): len(members) for members in cliques
    }


@parametrize_datasets(network.approx_triangle_count, "odd", "large")
def test_triangle_estimate_is_within_tolerance(outcome, graph):
    edges = brute_force.list_edges(graph)
    triangles = sum(len(graph[a] & graph[b]) for a, b in edges) // 3
    [(edge_count, wedges, estimate, transitivity)] = rows(outcome)
    assert (edge_count, wedges) == (
        len(edges),
        sum(len(friends) * (len(friends) - 1) // 2 for friends in graph.values()),
    )
    assert estimate == pytest.approx(triangles, rel=0.05, abs=10)
    assert transitivity == pytest.approx(3 * estimate / wedges)


@parametrize_datasets(network.approx_user_reach, "odd", "medium")
def test_reach_estimates_are_within_tolerance_and_monotonic(outcome, graph):
    actual = collect_by_key(outcome)
    accurate_counts = Counter()
    assert actual.keys() == graph.keys()
    for user, (friend_count, *estimates) in actual.items():
        assert len(graph[user]) == friend_count <= estimates[0] <= estimates[1]
        hops = brute_force.bfs_distances(graph, user).values()
        for radius, estimate in enumerate(estimates, start=2):
            reach = sum(0 < distance <= radius for distance in hops)
            assert estimate == pytest.approx(reach, rel=0.35, abs=5)
            accurate_counts[radius] += estimate == pytest.approx(reach, rel=0.1, abs=2)
    assert min(accurate_counts.values()) >= 0.9 * len(graph)


@parametrize_datasets(network.personal_circles, "odd", "small")
def test_ego_network_components_match_brute_force(outcome, graph):
    expected = {}
    for user, friends in graph.items():
        ego_network = {friend: graph[friend] & friends for friend in friends}
        for friend in friends:
            component = brute_force.bfs_distances(ego_network, friend)
            expected[user, friend] = (min(component), len(component))
    assert collect_by_key(outcome, 2) == expected


DIRECTED_CYCLE_LINKS = [*itertools.pairwise([*range(12), 3]), (20, 0), (21, 0), (5, 22)]


def rank_one_way_loop(workbench):
    return collect_by_key(
        user_pagerank(
            workbench.spark.createDataFrame(DIRECTED_CYCLE_LINKS, FRIEND_LINKS)
        )
    )


@computed(rank_one_way_loop)
def test_pagerank_converges_without_reciprocal_links(outcome):
    assert outcome == pytest.approx(
        brute_force.pagerank(DIRECTED_CYCLE_LINKS), rel=1e-3
    )


def label_long_chain(workbench):
    return rows(
        connected_components(
            workbench.spark.range(2_000).selectExpr("id", "id + 1 AS next")
        )
    )


@computed(label_long_chain)
def test_long_chain_is_one_component(outcome):
    assert sorted(outcome) == [(node, 0, 2_001) for node in range(2_001)]


# Users 0 to 2,000 form a chain starting at the triangle (-2, -1, 0). These are the extra edges for each variant.
CHAIN_ENDS = {
    "dangling": [],
    "forked": [(2_000, 2_001), (2_000, 2_002)],
    "attached": [(2_000, -1)],
    "beside a ring": [*itertools.pairwise([*range(3_000, 3_500), 3_000])],
}
CHAIN_REQUESTS = [(1, 2_000, -2), (2, 10, 1_500), (3, 3_100, 3_499), (4, 3_000, 3_250)]


def build_long_chain(end: str) -> list[tuple]:
    return [*itertools.pairwise(range(-2, 2_001)), (0, -2), *CHAIN_ENDS[end]]


def search_long_chain(workbench, end):
    """Return each algorithm's result and the number of tables it materialized (one or two per iteration)."""
    spark, results = workbench.spark, []
    chain_network = Network.of(
        spark.createDataFrame(build_long_chain(end), FRIEND_LINKS)
    )
    users = chain_network.degrees
    requests = spark.createDataFrame(CHAIN_REQUESTS, PAIR_REQUESTS)
    for algorithm, argument in (
        (hops_from_user, 0),
        (requested_pair_distance, requests),
        (core_numbers, users),
    ):
        with scratch_scope() as tables:
            results.append(
                (collect_by_key(algorithm(chain_network, argument)), len(tables))
            )
    return results


@pytest.mark.parametrize(
    "end",
    [pytest.param(end, marks=computed(search_long_chain, end)) for end in CHAIN_ENDS],
)
def test_long_chain_does_not_require_an_iteration_per_hop(outcome, end):
    (hops, distances, cores), table_counts = zip(*outcome, strict=True)
    graph = brute_force.build_graph(build_long_chain(end))
    exact = brute_force.bfs_distances(graph, 0)
    predecessors = {
        user: [friend for friend in graph[user] if exact[friend] < exact[user]]
        for user in exact
    }
    assert hops == {
        user: (exact[user], min(predecessors[user], default=None)) for user in exact
    }
    assert distances == {
        request_id: brute_force.bfs_distances(graph, a).get(b)
        for request_id, a, b in CHAIN_REQUESTS
    }
    assert cores == {
        user: (len(graph[user]), core)
        for user, core in brute_force.core_numbers(graph).items()
    }
    assert max(table_counts) < 50


def build_hub_graph() -> list[tuple]:
    """Build a sparse random graph with ten hubs of degree 40."""
    rng = random.Random(0)
    hub_edges = [
        (-hub, user) for hub in range(1, 11) for user in rng.sample(range(300), 40)
    ]
    return hub_edges + [tuple(rng.sample(range(300), 2)) for _ in range(250)]


def search_among_many_hubs(workbench):
    """Return the betweenness scores and the users visited by the pairwise path searches."""
    hub_network = Network.of(
        workbench.tight.createDataFrame(build_hub_graph(), FRIEND_LINKS)
    )
    visited = set()
    with scratch_scope() as tables:
        scores = collect_by_key(estimate_betweenness(hub_network))
        for df in (table.frame for table in tables if "best" in table.frame.columns):
            visited |= {
                user
                for (user,) in rows(df.selectExpr("explode(best.trail)").distinct())
            }
    return scores, visited


@computed(search_among_many_hubs)
def test_pairwise_searches_do_not_traverse_hubs(outcome):
    scores, visited = outcome
    assert min(visited) >= 0
    for user, exact in brute_force.betweenness(
        brute_force.build_graph(build_hub_graph())
    ).items():
        assert abs(scores[user] - exact) <= (0.005 + 0.1 * exact if exact else 0)


def test_betweenness_sample_size_scales_with_error_bound_and_graph_size():
    baseline = betweenness_sample_size(1_000, 0.005, 0.1, 0.05)
    assert betweenness_sample_size(1_000, 0.0025, 0.1, 0.05) == pytest.approx(
        2 * baseline, abs=1
    )
    assert baseline < betweenness_sample_size(10**9, 0.005, 0.1, 0.05) < 3 * baseline


def test_hops_can_start_from_any_user(spark):
    square_with_tail = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 6), (8, 9)]
    hops = hops_from_user(
        Network.of(spark.createDataFrame(square_with_tail, FRIEND_LINKS)), source=5
    )
    assert collect_by_key(hops) == {
        5: (0, None),
        6: (1, 5),
        4: (1, 5),
        2: (2, 4),
        3: (2, 4),
        1: (3, 2),
    }
