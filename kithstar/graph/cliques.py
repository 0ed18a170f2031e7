"""Maximal clique enumeration on the friendship graph.

Users are ordered by degree. Each clique is found from its first member, the *root*, by searching the root's forward
neighbours, those later in the order (Eppstein et al., "Listing All Maximal Cliques in Sparse Graphs in Near-optimal
Time", 2010). With m edges, no user has more than sqrt(2m) forward neighbours, so a hub's full adjacency list is never
sent to a single task.
"""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.graph.network import Network
from kithstar.operators.profiles import join_both_members
from kithstar.session import pickle_module_by_value
from kithstar.sources.scratch import materialize

pickle_module_by_value(__name__)

GROUPS_PER_BATCH = 10_000


def find_maximal_cliques(network: Network, min_size: int = 8) -> DataFrame:
    """Return ``members`` (ascending) and ``member_count`` for each maximal clique of at least ``min_size`` users."""
    if min_size < 2:
        raise ValueError(f"min_size must be at least 2, not {min_size}")
    neighbourhoods = materialize(
        _forward_neighbourhoods(network.embedded(min_size - 2), min_size - 1)
    )
    is_clique = expr("2L * size(flatten(links)) = size(friends) * (size(friends) - 1L)")
    enumerated = neighbourhoods.filter(~is_clique).mapInArrow(
        lambda batches: _enumerate_clique_batches(batches, min_size - 1),
        "root BIGINT, others ARRAY<BIGINT>",
    )
    candidates = materialize(
        enumerated.union(neighbourhoods.filter(is_clique).select("root", "friends"))
    )
    # A clique that an earlier user can extend is not maximal; it also appears as the `others` of that user's clique.
    cliques = candidates.selectExpr("sort_array(array_append(others, root)) AS members")
    maximal = cliques.join(
        candidates.selectExpr("sort_array(others) AS members"), "members", "anti"
    )
    return maximal.selectExpr("members", "bigint(size(members)) AS member_count")


def _forward_neighbourhoods(network: Network, min_friends: int) -> DataFrame:
    """Return each root's forward neighbours (``friends``) and the forward adjacency lists among them (``links``)."""
    a_is_first = "friend_count_a <= friend_count_b"
    forward_lists = materialize(
        join_both_members(network.friendships, network.degrees, "inner", network.hubs)
        .groupBy(expr(f"if({a_is_first}, user_a, user_b) AS root"))
        .agg(expr(f"collect_list(if({a_is_first}, user_b, user_a)) AS later"))
    )
    root_edges = forward_lists.filter(f"size(later) >= {min_friends}").selectExpr(
        "root", "later", "explode(later) AS friend"
    )
    return (
        network.hubs.join(
            root_edges, forward_lists.toDF("friend", "beyond"), "friend", "left"
        )
        .withColumn("links", expr("coalesce(array_intersect(later, beyond), array())"))
        .groupBy("root")
        .agg(expr("collect_list(struct(friend, links)) AS spokes"))
        .selectExpr("root", "spokes.friend AS friends", "spokes.links AS links")
    )


def _enumerate_clique_batches(
    batches: Iterator[pa.RecordBatch], min_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``root, others`` for the maximal cliques of each neighbourhood, in batches of bounded size."""
    neighbourhoods = (
        row for batch in batches for row in zip(*batch.columns, strict=True)
    )
    clique_rows = (
        {"root": root.as_py(), "others": clique}
        for root, friends, links in neighbourhoods
        for clique in _bron_kerbosch(friends.as_py(), links.as_py(), min_size)
    )
    while chunk := list(itertools.islice(clique_rows, GROUPS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _bron_kerbosch(
    friends: list[int], links: list[list[int]], min_size: int
) -> Iterator[list[int]]:
    """Yield the maximal cliques of one neighbourhood, using Bron-Kerbosch with pivoting on bitsets."""
    index = {friend: position for position, friend in enumerate(friends)}
    adjacency = [0] * len(friends)
    for position, neighbours in enumerate(links):
        for friend in neighbours:
            adjacency[position] |= 1 << index[friend]
            adjacency[index[friend]] |= 1 << position

    stack = [(0, (1 << len(friends)) - 1, 0)]
    while stack:
        clique, candidates, excluded = stack.pop()
        if (clique | candidates).bit_count() < min_size:
            continue
        degrees = {
            position: (candidates & adjacency[position]).bit_count()
            for position in _iter_set_bits(candidates | excluded)
        }
        if all(
            degrees[position] == candidates.bit_count() - 1
            for position in _iter_set_bits(candidates)
        ):
            # The candidates form a clique, so add them all at once. It is maximal unless an excluded node extends it.
            if candidates.bit_count() not in degrees.values():
                yield [
                    friends[position]
                    for position in _iter_set_bits(clique | candidates)
                ]
            continue
        for position in _iter_set_bits(
            candidates & ~adjacency[max(degrees, key=degrees.get)]
        ):
            node_bit = 1 << position
            stack.append(
                (
                    clique | node_bit,
                    candidates & adjacency[position],
                    excluded & adjacency[position],
                )
            )
            candidates, excluded = candidates ^ node_bit, excluded | node_bit


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        lowest_bit = mask & -mask
        yield lowest_bit.bit_length() - 1
        mask ^= lowest_bit
