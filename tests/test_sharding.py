"""Tests for friend graph sharding: load balance, locality and independently readable shards."""

from collections import Counter

from kithstar.jobs.upkeep import read_shard, shard_friend_graph
from kithstar.plans import network
from tests import brute_force, odd_tables
from tests.support import collect_by_key, computed, parametrize_datasets, rows


@parametrize_datasets(network.shard_friend_graph, "odd", "medium", "large")
def test_shards_are_balanced_and_colocate_friends(workbench, outcome, dataset):
    links = workbench.rows("FROM friend_links", dataset)
    graph = brute_force.build_graph(links)
    assignments = collect_by_key(outcome)
    shard_loads = Counter()
    assert assignments.keys() == {user for link in links for user in link} - {None}
    for user, (shard, friend_count, local_count) in assignments.items():
        friends = graph.get(user, ())
        assert (friend_count, local_count) == (
            len(friends),
            sum(assignments[friend][0] == shard for friend in friends),
        )
        shard_loads[shard] += friend_count + 1
    mean_load = shard_loads.total() / 16
    assert shard_loads.keys() <= set(range(16))
    assert max(shard_loads.values()) <= max(
        1.1 * mean_load, mean_load + max(map(len, graph.values())) + 1
    )
    local_edge_ratio = sum(row[2] for row in assignments.values()) / sum(
        row[1] for row in assignments.values()
    )
    assert local_edge_ratio >= {"odd": 0, "medium": 0.6, "large": 0.7}[dataset]


def shard_two_triangles(workbench):
    spark = workbench.spark
    folder = workbench.new_folder()
    links = [(1, 3), (3, 5), (5, 1), (2, 4), (4, 6), (6, 2), (7, None)]
    links_path = odd_tables.write_table(folder / "links.parquet", "friend_links", links)
    assignments = collect_by_key(
        shard_friend_graph(spark, links_path, f"{folder}/out", shards=2)
    )
    return assignments, [
        set(rows(read_shard(spark, f"{folder}/out", shard))) for shard in range(3)
    ]


@computed(shard_two_triangles)
def test_shard_contains_complete_adjacency_lists_of_its_users(outcome):
    assignments, shards = outcome
    expected = [set(), set(), set()]
    for user, (shard, *_) in assignments.items():
        edges = {
            (user, friend, shard)
            for friend in range(2 - user % 2, 7, 2)
            if friend != user
        }
        expected[shard] |= edges if user < 7 else {(7, None, None)}
    assert shards == expected and assignments[1][0] != assignments[2][0]
