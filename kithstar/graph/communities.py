"""Community detection by weighted label propagation and by modularity optimisation (Louvain)."""

import itertools
import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.graph.components import connected_components, flatten_levels
from kithstar.graph.network import Network
from kithstar.operators.links import PAIR_COLUMNS, symmetrise_edges
from kithstar.operators.profiles import join_both_members
from kithstar.operators.skew import MessageExchange, HotKeys
from kithstar.sources.scratch import Snapshot, materialize, snapshot

COMMUNITY_COLUMNS = ("user_id", "community_id", "community_size")

# Synchronous moves can oscillate indefinitely, so stop after this many consecutive sweeps without improvement.
MAX_STALLED_SWEEPS = 3

# Message sent along each edge in a sweep. A node receives its own degree only once, as a negative self-loop weight.
SWEEP_MESSAGE_COLUMNS = (
    "node",
    "group",
    "volume",
    "if(node = neighbour, -degree, weight) AS weight",
)


def label_propagation_communities(network: Network, votes: int = 10) -> DataFrame:
    """Run ``votes`` iterations of synchronous label propagation and use the final labels as community ids.

    Each user's initial label is their own id. A friend's vote has weight 1 plus the number of mutual friends, and a
    user's own vote has weight 1. Ties are broken by the smallest label, so the result is deterministic.
    """
    friend_edges = symmetrise_edges(network.mutual_counts(), *PAIR_COLUMNS).selectExpr(
        "user_a AS user_id", "user_b AS voter", "mutual_count + 1 AS weight"
    )
    weighted_edges = snapshot(
        friend_edges.union(network.degrees.selectExpr("user_id", "user_id", "1"))
    )
    labels = snapshot(network.degrees.selectExpr("user_id", "user_id AS label"))
    with MessageExchange(
        weighted_edges.frame, "voter", "user_id", network.hubs, weighted_edges.rows
    ) as exchange:
        for _ in range(votes):
            previous = labels
            labels = snapshot(
                exchange.send(
                    previous.frame.toDF("voter", "label"),
                    previous.rows,
                    _winning_labels,
                )
            )
            previous.release()
    hot_labels = HotKeys.of(labels.frame, "label", row_count=labels.rows)
    with_sizes = hot_labels.join(
        labels.frame, labels.frame.groupBy("label").count(), "label"
    )
    return with_sizes.select("user_id", "label", "count").toDF(*COMMUNITY_COLUMNS)


def _winning_labels(ballots: DataFrame) -> DataFrame:
    totals = ballots.groupBy("user_id", "label").agg(expr("sum(weight) AS total"))
    return totals.groupBy("user_id").agg(
        expr("min(struct(-total, label)).label AS label")
    )


def modularity_communities(
    network: Network, seed: int = 0, tolerance: float = 0.002
) -> DataFrame:
    """Find connected communities with high modularity, each identified by its smallest user id.

    This is a parallel variant of the Louvain method (Blondel et al., "Fast unfolding of communities in large networks",
    2008): run sweeps of local moves, then aggregate the groups into the nodes of the next level. A final refinement
    moves individual users again to correct errors from early synchronous moves. Sweeps and levels repeat until
    convergence, when they cannot increase modularity by more than ``tolerance``.
    """
    user_level = _Level.of_users(network)
    initial_groups = user_level.nodes.join(
        flatten_levels(_run_louvain_levels(user_level, seed, tolerance)), "node"
    )
    return _split_disconnected_groups(
        network,
        user_level.improve(initial_groups, tolerance, seed).frame.selectExpr(
            "node AS user_id", "group"
        ),
    )


def community_levels(
    network: Network, seed: int = 0, tolerance: float = 0.002
) -> list[Snapshot]:
    """Return the community hierarchy as one ``node, group`` table per level.

    The first level's nodes are users, and each later level's nodes are the previous level's groups.
    """
    return _run_louvain_levels(_Level.of_users(network), seed, tolerance)


def _run_louvain_levels(level: "_Level", seed: int, tolerance: float) -> list[Snapshot]:
    hierarchy: list[Snapshot] = []
    while True:
        groups = level.improve(
            level.nodes.selectExpr("*", "node AS group"),
            tolerance,
            seed + len(hierarchy),
        )
        next_level = level.merge(groups)
        gain = next_level.modularity - level.modularity
        if gain > 0 or not hierarchy:
            hierarchy.append(groups)
        if gain <= tolerance:
            return hierarchy
        level = next_level


class _Level:
    """One Louvain level: a weighted graph with symmetric edges and a self-loop per node for its internal weight."""

    def __init__(self, edges: DataFrame, total_weight: int) -> None:
        modularity_term = f"weight / {total_weight} - pow(degree / {total_weight}, 2)"
        saved = snapshot(
            edges.toDF("node", "neighbour", "degree", "weight"),
            modularity=f"coalesce(sum(if(node = neighbour, {modularity_term}, 0)), 0)",
        )
        self.edges = saved.frame
        self.modularity = saved.metrics["modularity"]
        self.total_weight = total_weight
        self.nodes = self.edges.filter("node = neighbour").select("node", "degree")
        self.edge_count, self.hubs = saved.rows, HotKeys.of(
            self.edges, "node", row_count=saved.rows
        )

    @classmethod
    def of_users(cls, network: Network) -> "_Level":
        edges = network.to_friends(network.degrees).selectExpr(
            "user_id", "friend_id", "friend_count", "1L"
        )
        self_loops = network.degrees.selectExpr(
            "user_id", "user_id", "friend_count", "0L"
        )
        return cls(edges.union(self_loops), max(1, 2 * network.friendship_count))

    def improve(
        self, initial_groups: DataFrame, tolerance: float, seed: int
    ) -> Snapshot:
        """Run local moves from an initial ``node, degree, group`` assignment until modularity stops improving."""
        groups = snapshot(initial_groups)
        best_score = -math.inf
        best_sweep = 0
        metric_exprs = {
            name: f"coalesce(sum({name}), 0) / {self.total_weight}"
            for name in ("standing", "regret")
        }
        with MessageExchange(
            self.edges, "neighbour", "node", self.hubs, self.edge_count
        ) as exchange:
            for sweep in itertools.count():
                previous, choose_groups = groups, partial(
                    self._choose, seeds=f"{seed}, {sweep}"
                )
                neighbours = _with_volumes(previous).withColumnRenamed(
                    "node", "neighbour"
                )
                groups = snapshot(
                    exchange.send(
                        neighbours, previous.rows, choose_groups, SWEEP_MESSAGE_COLUMNS
                    ),
                    **metric_exprs,
                )
                previous.release()
                if groups.metrics["standing"] > best_score + tolerance:
                    best_score, best_sweep = groups.metrics["standing"], sweep
                if (
                    groups.metrics["regret"] <= tolerance
                    or sweep - best_sweep >= MAX_STALLED_SWEEPS
                ):
                    return groups

    def merge(self, groups: Snapshot) -> "_Level":
        """Build the next level by contracting each group into a single node."""
        with_src_group = self.hubs.join(
            self.edges, _with_volumes(groups), "node", other_rows=groups.rows
        )
        dst_groups = groups.frame.selectExpr("node AS neighbour", "group AS other")
        group_edges = self.hubs.join(
            with_src_group, dst_groups, "neighbour", other_rows=groups.rows
        )
        return _Level(
            group_edges.groupBy("group", "other", "volume").sum("weight"),
            self.total_weight,
        )

    def _choose(self, messages: DataFrame, seeds: str) -> DataFrame:
        """Synchronously move nodes to the neighbouring group with the highest modularity gain.

        Groups are ordered by a seeded hash and nodes only move to a lower-hashed group, so two nodes never swap groups.
        Summed over all nodes, ``standing`` is modularity up to a constant, and ``regret`` is the potential gain from
        each node's best move.
        """
        gain = (
            f"ties - degree * ((volume - if(is_own, degree, 0)) / {self.total_weight})"
        )
        return (
            _aggregate_group_weights(messages)
            .groupBy("node", "degree")
            .agg(
                expr(
                    f"max_by(group, struct({gain}, is_own, xxhash64(node, group, {seeds}))) AS best"
                ),
                expr("max(if(is_own, group, NULL)) AS own"),
                expr(f"max({gain}) AS best_gain"),
                expr(f"max(if(is_own, {gain}, NULL)) AS standing"),
            )
            .selectExpr(
                "node",
                "degree",
                f"if(xxhash64(best, {seeds}) < xxhash64(own, {seeds}), best, own) AS group",
                "standing",
                "2 * (best_gain - standing) AS regret",
            )
        )


def _aggregate_group_weights(messages: DataFrame) -> DataFrame:
    """Sum edge weights per node and group, returning ``node, degree, group, volume, ties, is_own``.

    Accepts either full edge rows (for hubs) or rows with ``SWEEP_MESSAGE_COLUMNS``.
    """
    if "degree" in messages.columns:
        return messages.groupBy("node", "degree", "group", "volume").agg(
            expr("sum(if(node = neighbour, 0, weight)) AS ties"),
            expr("bool_or(node = neighbour) AS is_own"),
        )
    return (
        messages.groupBy("node", "group", "volume")
        .agg(expr("sum(greatest(weight, 0)) AS ties"), expr("min(weight) AS lightest"))
        .selectExpr(
            "*",
            "lightest < 0 AS is_own",
            "-min(lightest) OVER (PARTITION BY node) AS degree",
        )
    )


def _with_volumes(groups: Snapshot) -> DataFrame:
    """Return ``node, group, volume``, where the volume is the total degree of the group."""
    volumes = groups.frame.groupBy("group").agg(expr("sum(degree) AS volume"))
    hot_groups = HotKeys.of(groups.frame, "group", row_count=groups.rows)
    return hot_groups.join(
        groups.frame, volumes, "group", other_rows=groups.rows
    ).select("node", "group", "volume")


def _split_disconnected_groups(network: Network, groups: DataFrame) -> DataFrame:
    """Split groups left disconnected by a move into their connected components. This never lowers modularity."""
    internal_edges = join_both_members(
        network.friendships, groups, "inner", network.hubs
    ).filter("group_a = group_b")
    all_users = groups.selectExpr("user_id", "NULL")
    return connected_components(
        materialize(internal_edges.select(PAIR_COLUMNS)).union(all_users)
    ).toDF(*COMMUNITY_COLUMNS)
