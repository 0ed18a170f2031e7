"""Graph contraction: replace every chain of degree-2 users with one weighted edge.

A *chain* is a maximal path of users with exactly two friends; every other user is a *junction*. Chains contain few
users but account for most of a social network's diameter, and a search would need one iteration for each of their
hops. They are measured by pointer doubling in a logarithmic number of iterations, whether they end in a leaf, end at a
branch, bridge two subgraphs or form a cycle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.graph.network import Network
from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import Snapshot, materialize, snapshot

LAST_STEP_COLUMNS = ["last", "anchor"]


@dataclass(frozen=True)
class Skeleton:
    """The contracted graph: weighted edges between ``junctions``, and the two chain endpoints of each chain user.

    ``roads`` holds the edges in both directions as ``user_id, friend_id, length, chain, last``, where ``last`` is the
    predecessor of ``friend_id`` and ``chain`` is null for a direct friendship. ``exits`` holds the endpoints as
    ``user_id, chain, place, anchor, anchor_place, inward``, where ``anchor`` is the endpoint junction, ``place`` and
    ``anchor_place`` are offsets along the chain, and ``inward`` is the next hop towards the anchor.
    """

    network: Network
    roads: DataFrame
    exits: DataFrame

    @classmethod
    def of(cls, network: Network, keep: DataFrame | None = None) -> "Skeleton":
        """Contract the network. Each ``user_id`` in ``keep`` stays a junction, as does the minimum id of a cycle."""
        walks = _traverse_chains(network, keep)
        user_window = "OVER (PARTITION BY user_id)"
        windowed = walks.selectExpr(
            "*",
            f"min(struct(last, anchor, depth)) {user_window} AS first",
            f"sum(depth) {user_window} AS length",
        )
        exits = snapshot(
            windowed.selectExpr(
                *walks.columns,
                "length",
                "first.last AS chain",
                "first.depth AS place",
                "if(struct(last, anchor, depth) = first, 0, length) AS anchor_place",
            )
        )
        direct_links = network.links
        for column in direct_links.columns:
            chain_users = exits.frame.filter("anchor_place = 0").selectExpr(
                f"user_id AS {column}"
            )
            direct_links = network.hubs.join(
                direct_links, chain_users, column, "anti", other_rows=exits.rows
            )
        edges = direct_links.selectExpr(
            "user_id",
            "friend_id",
            "1L AS length",
            "bigint(NULL) AS chain",
            "user_id AS last",
        )
        chain_edges = exits.frame.filter("depth = length - 1").select(
            "behind", "anchor", "length", "chain", "last"
        )
        chain_exits = exits.frame.select(
            "user_id", "chain", "place", "anchor", "anchor_place", "inward"
        )
        return cls(network, materialize(edges.union(chain_edges)), chain_exits)

    @property
    def junctions(self) -> DataFrame:
        """``user_id, friend_count`` for the users that are not on a chain."""
        return self.roads.groupBy("user_id").agg(expr("count(*) AS friend_count"))

    def follow(self, df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Join each row to the outgoing edges of its ``user_id``. ``row_count`` is an upper bound on rows in ``df``."""
        return self.network.hubs.join(self.roads, df, "user_id", other_rows=row_count)


def _traverse_chains(network: Network, keep: DataFrame | None) -> DataFrame:
    """Return each chain user's walk in both directions: from ``behind``, via ``inward`` and ``last``, to ``anchor``."""
    degree_two_users = (
        network.links.groupBy("user_id")
        .agg(
            expr("count(*) AS friend_count"),
            expr("min(friend_id) AS low"),
            expr("max(friend_id) AS high"),
        )
        .filter("friend_count = 2")
    )
    initial_walks = (
        (
            degree_two_users
            if keep is None
            else degree_two_users.join(keep, "user_id", "anti")
        )
        .selectExpr("user_id", "stack(2, low, high, high, low) AS (behind, inward)")
        .selectExpr("*", "user_id AS last", "inward AS anchor", "1L AS depth")
        .selectExpr("*", "struct(anchor, depth, last) AS least_id", "false AS is_ring")
    )
    walks = _snapshot_walks(initial_walks)
    max_depth = 1
    while walks.metrics["longest"] == max_depth:
        previous = walks
        walks = _snapshot_walks(_double_walks(walks))
        max_depth = 2 * max_depth
        previous.release()
    endpoint_exprs = [
        f"if(is_ring, least_id.{name}, {name}) AS {name}"
        for name in ("last", "anchor", "depth")
    ]
    chain_walks = walks.frame.filter("NOT is_ring OR user_id <> least_id.anchor")
    return chain_walks.selectExpr("user_id", "behind", "inward", *endpoint_exprs)


def _snapshot_walks(walks: DataFrame) -> Snapshot:
    return snapshot(walks, longest="max(if(is_ring, NULL, depth))")


def _double_walks(walks: Snapshot) -> DataFrame:
    """Extend each walk with the walk that starts at its end. If both have the same minimum id, they are on a cycle."""
    next_walks = walks.frame.selectExpr(
        "behind AS last",
        "user_id AS anchor",
        "struct(last, anchor, depth, least_id) AS onward",
    )
    hot_keys = HotKeys.of(walks.frame, *LAST_STEP_COLUMNS, row_count=walks.rows)
    next_min_id = "struct(onward.least_id.anchor, depth + onward.least_id.depth AS depth, onward.least_id.last)"
    return hot_keys.join(
        walks.frame, next_walks, LAST_STEP_COLUMNS, "left", other_rows=walks.rows
    ).selectExpr(
        "user_id",
        "behind",
        "inward",
        "coalesce(onward.last, last) AS last",
        "coalesce(onward.anchor, anchor) AS anchor",
        "depth + coalesce(onward.depth, 0) AS depth",
        f"if(onward.least_id.anchor < least_id.anchor, {next_min_id}, least_id) AS least_id",
        "(onward.least_id.anchor = least_id.anchor) IS TRUE AS is_ring",
    )
