"""Balanced graph partitioning: assign users to evenly loaded shards that co-locate friends.

Users are sorted by their community hierarchy, and this linear embedding is split into ranges of equal weight (Aydin,
Bateni and Mirrokni, "Distributed Balanced Partitioning via Linear Embedding", 2016). Users then move to the shard that
holds most of their friends, subject to its capacity (Ugander and Backstrom, "Balanced Label Propagation for
Partitioning Massive Graphs", 2013).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from kithstar.graph.communities import community_levels
from kithstar.graph.network import Network
from kithstar.operators.ranking import with_range_partitioned_total
from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import Snapshot, materialize, snapshot

# Communities only determine the sort order, so a loose convergence tolerance is enough.
COMMUNITY_TOLERANCE = 0.02

# Stop reassigning users once an iteration makes at most this fraction of the friendships shard-local.
MIN_GAIN = 0.005


def assign_shards(
    network: Network, users: DataFrame, shards: int = 16, slack: float = 0.1
) -> DataFrame:
    """Assign each user to a shard and return ``user_id, shard, friend_count``.

    ``users`` must hold distinct ``user_id`` rows and include every user in the network. A user's weight is their
    friend count plus one. No shard exceeds the mean load by more than the fraction ``slack`` of it or the largest
    user weight, whichever is greater.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, not {shards}")
    weighted_users = users.join(network.degrees, "user_id", "left").selectExpr(
        "user_id", "coalesce(friend_count, 0) + 1 AS weight"
    )
    embedding = snapshot(
        _with_communities(weighted_users, network), total="coalesce(sum(weight), 1)"
    )
    total = embedding.metrics["total"]
    sort_columns = embedding.frame.drop("weight").columns
    cumulative = with_range_partitioned_total(
        embedding.frame, [], sort_columns, "weight", "end"
    )
    assignment = snapshot(
        cumulative.selectExpr(
            "user_id", "weight", f"int((end - weight) * {shards} div {total}) AS shard"
        )
    )
    iteration, gain = 0, network.friendship_count
    while gain > MIN_GAIN * network.friendship_count:
        previous, iteration = assignment, iteration + 1
        assignment = snapshot(
            _reassign_users(
                network, previous, int((1 + slack) * total / shards), iteration
            ),
            gain="coalesce(sum(gain), 0)",
        )
        # Simultaneous moves can cancel out, so also stop when the estimated gain no longer decreases.
        gain = assignment.metrics["gain"] if assignment.metrics["gain"] < gain else 0
        previous.release()
    return assignment.frame.selectExpr("user_id", "shard", "weight - 1 AS friend_count")


def _with_communities(users: DataFrame, network: Network) -> DataFrame:
    """Prepend one community column per level, from coarsest to finest. Users without friends get nulls."""
    for level, communities in enumerate(
        community_levels(network, tolerance=COMMUNITY_TOLERANCE)
    ):
        user_snapshot = snapshot(users)
        join_key = users.columns[0]
        parents = communities.frame.selectExpr(
            f"node AS {join_key}", f"group AS level_{level}"
        )
        hot_keys = HotKeys.of(
            user_snapshot.frame, join_key, row_count=user_snapshot.rows
        )
        joined = hot_keys.join(
            user_snapshot.frame, parents, join_key, "left", communities.rows
        )
        users = joined.select(f"level_{level}", *users.columns)
    return users


def _reassign_users(
    network: Network, assignment: Snapshot, capacity: int, iteration: int
) -> DataFrame:
    """Move users to the shard with most of their friends, highest gain per unit of weight first, up to ``capacity``.

    Only a random half of the users may move in each iteration, which keeps most friends from swapping shards.
    """
    votes = (
        network.to_friends(assignment.frame, assignment.rows)
        .groupBy(col("friend_id").alias("user_id"), "shard")
        .count()
    )
    candidates = materialize(
        votes.filter(f"pmod(xxhash64(user_id, {iteration}), 2) = 0")
        .join(
            assignment.frame.selectExpr("user_id", "weight", "shard AS home"), "user_id"
        )
        .groupBy("user_id", "weight")
        .agg(
            expr("max(struct(count, shard)).shard AS shard"),
            expr("max(count) - max(if(shard = home, count, 0)) AS gain"),
        )
        .filter("gain > 0")
    )
    ranked = with_range_partitioned_total(
        candidates, ["shard"], [expr("weight / gain"), "user_id"], "weight", "arriving"
    )
    loads = assignment.frame.groupBy("shard").agg(expr("sum(weight) AS load"))
    # Safe to broadcast: there is only one row per shard.
    accepted = ranked.join(broadcast(loads), "shard").filter(
        f"load + arriving <= {capacity}"
    )
    moves = accepted.selectExpr("user_id", "shard AS target", "gain")
    return (
        assignment.frame.drop("gain")
        .join(moves, "user_id", "left")
        .selectExpr("user_id", "weight", "coalesce(target, shard) AS shard", "gain")
    )


def sharded_links(network: Network, assignment: DataFrame) -> DataFrame:
    """Return ``user_id, friend_id, friend_shard, shard`` per link, plus a null-friend row per user without friends."""
    user_shards = assignment.select("user_id", "shard")
    links = network.hubs.join(
        network.to_friends(user_shards),
        user_shards.toDF("friend_id", "friend_shard"),
        "friend_id",
    )
    isolated_users = assignment.filter("friend_count = 0").selectExpr(
        "user_id", "NULL", "NULL", "shard"
    )
    return links.select("user_id", "friend_id", "friend_shard", "shard").union(
        isolated_users
    )
