"""Single-machine reference implementations of the graph metrics, written directly from their definitions."""

import itertools
from collections import Counter, defaultdict

import numpy as np

Graph = dict[int, set[int]]


def build_graph(links) -> Graph:
    graph = defaultdict(set)
    for user, friend in links:
        if friend is not None and friend != user:
            graph[user].add(friend)
            graph[friend].add(user)
    return dict(graph)


def list_edges(graph: Graph) -> list[tuple[int, int]]:
    return [(user, friend) for user in graph for friend in graph[user] if user < friend]


def bfs_distances(graph: Graph, source: int) -> dict[int, int]:
    """Return the hop distance from ``source`` to each reachable user, in BFS order."""
    distances, queue = {source: 0}, [source]
    for user in queue:
        for friend in graph.get(user, set()).difference(distances):
            distances[friend] = distances[user] + 1
            queue.append(friend)
    return distances


def core_numbers(graph: Graph) -> dict[int, int]:
    cores, remaining = {}, set(graph)
    for k in itertools.count(1):
        while low_degree := {
            user for user in remaining if len(graph[user] & remaining) < k
        }:
            remaining -= low_degree
        if not remaining:
            return cores
        cores.update(dict.fromkeys(remaining, k))


def k_truss(graph: Graph, min_mutual: int) -> Graph:
    while (
        pruned := build_graph(
            (a, b)
            for a, b in list_edges(graph)
            if len(graph[a] & graph[b]) >= min_mutual
        )
    ) != graph:
        graph = pruned
    return graph


def maximal_cliques(graph: Graph, min_size: int) -> set[tuple[int, ...]]:
    """Find maximal cliques of at least ``min_size`` by extending every clique with one higher-ID member at a time."""
    maximal, cliques = set(), [((user,), graph[user]) for user in graph]
    while cliques:
        maximal |= {
            members
            for members, candidates in cliques
            if not candidates and len(members) >= min_size
        }
        cliques = [
            ((*members, user), candidates & graph[user])
            for members, candidates in cliques
            for user in candidates
            if user > members[-1]
        ]
    return maximal


def pagerank(links, damping: float = 0.85) -> dict[int, float]:
    index = {
        user: i
        for i, user in enumerate({user for link in links for user in link} - {None})
    }
    transitions = np.zeros((len(index), len(index)))
    for user, friend in links:
        if friend is not None and friend != user:
            transitions[index[friend], index[user]] = 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(index)) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            index,
            np.linalg.solve(system, np.full(len(index), (1 - damping) / len(index))),
            strict=True,
        )
    )


def betweenness(graph: Graph) -> dict[int, float]:
    scores = dict.fromkeys(graph, 0.0)
    for source in graph:
        distances = bfs_distances(graph, source)
        predecessors = {
            user: [
                friend for friend in graph[user] if distances[friend] < distances[user]
            ]
            for user in distances
        }
        path_counts, dependency = {}, dict.fromkeys(distances, 0.0)
        for user in distances:
            path_counts[user] = (
                sum(path_counts[friend] for friend in predecessors[user]) or 1
            )
        for user in reversed(list(distances)[1:]):
            for friend in predecessors[user]:
                dependency[friend] += (
                    path_counts[friend] / path_counts[user] * (1 + dependency[user])
                )
            scores[user] += dependency[user] / (len(graph) - 1) / (len(graph) - 2)
    return scores


def modularity(graph: Graph, community: dict[int, int]) -> float:
    edges, volumes = list_edges(graph), Counter()
    for user, friends in graph.items():
        volumes[community[user]] += len(friends)
    internal_edge_count = sum(community[a] == community[b] for a, b in edges)
    return internal_edge_count / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


def louvain(graph: Graph) -> dict[int, int]:
    """Assign each user to a community using the sequential Louvain method."""
    community, total_degree = {user: user for user in graph}, 2 * len(list_edges(graph))
    while True:
        weights = defaultdict(Counter)
        for user, friends in graph.items():
            weights[community[user]].update(community[friend] for friend in friends)
        labels = _move_until_stable(weights, total_degree)
        if len(set(labels.values())) == len(labels):
            return community
        community = {user: labels[node] for user, node in community.items()}


def _move_until_stable(
    weights: dict[int, Counter], total_degree: int
) -> dict[int, int]:
    labels = {node: node for node in weights}
    volumes = {node: weights[node].total() for node in weights}
    moved = True
    while moved:
        moved = False
        for node, neighbours in weights.items():
            current, degree = labels[node], neighbours.total()
            volumes[current] -= degree
            label_weights = Counter({current: 0})
            for neighbour, weight in neighbours.items():
                label_weights[labels[neighbour]] += weight * (neighbour != node)
            *_, best = max(
                (w * total_degree - degree * volumes[label], label == current, label)
                for label, w in label_weights.items()
            )
            labels[node], moved = best, moved or best != current
            volumes[best] += degree
    return labels


def roc_auc(positives, negatives) -> float:
    """Return the probability that a positive scores above a negative, counting ties as 0.5."""
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)
