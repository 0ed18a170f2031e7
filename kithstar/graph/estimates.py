"""Approximate graph metrics whose exact values would cost far more than a few passes over the friendships."""

from pyspark.sql import DataFrame

from kithstar.graph.network import Network
from kithstar.graph.sketches import (
    build_routing_table,
    build_neighbourhood_sketches,
    propagate_sketches,
)
from kithstar.operators.links import PAIR_COLUMNS
from kithstar.operators.profiles import join_both_members
from kithstar.sources.scratch import materialize, snapshot

# Sampling continues until the relative standard error of the triangle count is at most this value.
TRIANGLE_STANDARD_ERROR = 0.01


def estimate_triangles(network: Network, seed: int = 0) -> DataFrame:
    """Return one row with exact ``friendships`` and ``wedges`` counts, a ``triangle_estimate`` and ``transitivity``.

    Mutual friends are counted exactly for a sample of the friendships. Each is sampled with probability ``rate`` times
    its maximum possible mutual friend count, which bounds the variance of the scaled sum by the sum over ``rate``.
    The rate increases until that bound is small enough; at 1 the count is exact.
    """
    bounded_edges = snapshot(
        join_both_members(
            network.friendships, network.degrees, "inner", network.hubs
        ).selectExpr(
            *PAIR_COLUMNS, "least(friend_count_a, friend_count_b) - 1 AS most_shared"
        ),
        upper_bound="coalesce(sum(most_shared), 0)",
    )
    uniform_sql = f"shiftrightunsigned(xxhash64(user_a, user_b, {seed}), 11) / {2**53}D"
    min_samples = TRIANGLE_STANDARD_ERROR**-2
    # Start by assuming that 10% of the possible mutual friends exist.
    rate = 0.0
    mutual_estimate = bounded_edges.metrics["upper_bound"] / 10
    while rate < 1 and rate * mutual_estimate < min_samples:
        rate = (
            min(1.0, 2 * min_samples / mutual_estimate)
            if mutual_estimate
            else min(1.0, rate * min_samples or 1.0)
        )
        edge_probabilities = bounded_edges.frame.selectExpr(
            *PAIR_COLUMNS, f"least(1D, most_shared * {rate!r}D) AS chance"
        )
        sampled_counts = network.mutual_counts(
            edge_probabilities.filter(f"{uniform_sql} < chance")
        )
        (mutual_estimate,) = sampled_counts.selectExpr(
            "coalesce(sum(mutual_count / chance), 0)"
        ).first()
    triangles = round(mutual_estimate / 3)
    return network.degrees.selectExpr(
        "coalesce(sum(friend_count * (friend_count - 1) div 2), 0) AS wedges"
    ).selectExpr(
        f"{network.friendship_count}L AS friendships",
        "wedges",
        f"{triangles}L AS triangle_estimate",
        f"try_divide({3 * triangles}L, wedges) AS transitivity",
    )


def estimate_reach(network: Network) -> DataFrame:
    """Return each user's exact ``friend_count`` and the estimated number of other users within two and three hops.

    Each user merges their friends' HyperLogLog sketches (Boldi et al., "HyperANF", 2011), so a hub's neighbourhood
    is shuffled as a sketch of bounded size.
    """

    def select_reach(sketches: DataFrame, alias: str) -> DataFrame:
        return sketches.selectExpr("user_id", f"users - 1 AS {alias}")

    routing_table = build_routing_table(network)
    two_hop_sketches = propagate_sketches(
        network, routing_table, build_neighbourhood_sketches(network)
    )
    return (
        network.degrees.join(select_reach(two_hop_sketches, "two"), "user_id")
        .join(
            select_reach(
                propagate_sketches(
                    network, routing_table, two_hop_sketches, sizes_only=True
                ),
                "three",
            ),
            "user_id",
        )
        .selectExpr(
            "user_id",
            "friend_count",
            "greatest(friend_count, two) AS reach_2",
            "greatest(friend_count, two, three) AS reach_3",
        )
    )
