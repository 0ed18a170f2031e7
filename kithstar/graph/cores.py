"""k-core decomposition by iterative local estimates (Montresor et al., "Distributed k-Core Decomposition", 2013).

A user's estimate is the largest k such that k of their friends have an estimate of at least k. It starts at the user's
degree and never increases. Each user stores the number of friends at or above each level, and only users whose estimate
decreased send messages, so later iterations shuffle little data. An estimate propagates across a chain of any length
in one iteration, capped at 2.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kithstar.graph.network import Network
from kithstar.graph.skeleton import Skeleton
from kithstar.operators.skew import size_aware_join
from kithstar.settings import HOT_KEY_ROWS
from kithstar.sources.scratch import snapshot


def core_numbers(network: Network, users: DataFrame) -> DataFrame:
    """Return ``user_id, friend_count, core_number`` for ``users``, with zeros for users without friends.

    The core number is the largest k such that the user belongs to a subgraph with minimum degree k.
    """
    skeleton = Skeleton.of(network)
    initial_estimate = f"int(least(friend_count, {_core_number_upper_bound(network)}))"
    initial_state = skeleton.junctions.selectExpr(
        "*",
        f"array_repeat(0L, {initial_estimate}) AS tally",
        f"{initial_estimate} AS estimate",
        "0 AS announced",
    )
    pending_messages = "coalesce(sum(if(estimate = announced, 0, friend_count)), 0)"
    state = snapshot(initial_state, messages=pending_messages)
    while state.metrics["messages"]:
        previous = state
        state = snapshot(
            _update_core_estimates(
                skeleton, previous.frame, previous.metrics["messages"]
            ),
            messages=pending_messages,
        )
        previous.release()
    junction_cores = state.frame.selectExpr(
        "user_id", "friend_count", "bigint(estimate) AS core_number"
    )
    chain_ends = network.hubs.join(
        skeleton.exits,
        junction_cores.selectExpr("user_id AS anchor", "core_number"),
        "anchor",
    )
    chain_cores = chain_ends.groupBy("user_id").agg(
        lit(2), expr("least(2, min(core_number))")
    )
    all_cores = junction_cores.union(chain_cores)
    return (
        users.select("user_id")
        .join(all_cores, "user_id", "left")
        .fillna(0, ["friend_count", "core_number"])
    )


def _core_number_upper_bound(network: Network) -> int:
    """Return the largest k such that k users have degree at least k. This bounds the length of ``tally`` arrays."""
    histogram = network.degrees.groupBy("friend_count").agg(expr("count(*) AS users"))
    levels = histogram.selectExpr(
        "least(friend_count, sum(users) OVER (ORDER BY friend_count DESC)) AS level"
    )
    return levels.selectExpr("coalesce(max(level), 0)").first()[0]


def _update_core_estimates(
    skeleton: Skeleton, estimates: DataFrame, message_count: int
) -> DataFrame:
    """Send changed estimates to neighbours and truncate each ``tally`` to the levels that still have enough support."""
    changed = estimates.filter("estimate <> announced").select(
        "user_id", "estimate", "announced"
    )
    capped_levels = [
        f"if(chain IS NULL, {name}, least({name}, 2)) AS {name}"
        for name in ("estimate", "announced")
    ]
    messages = skeleton.follow(changed, row_count=message_count).selectExpr(
        "friend_id", *capped_levels
    )
    if message_count <= HOT_KEY_ROWS.get(estimates.sparkSession):
        # Too few messages to create a hot key, so one shuffle can serve both aggregations.
        messages = messages.repartition("friend_id")
    deltas = (
        messages.selectExpr(
            "friend_id AS user_id",
            "stack(2, estimate, 1, announced, -1) AS (level, change)",
        )
        .groupBy("user_id", "level")
        .agg(expr("sum(change) AS change"))
        .groupBy("user_id")
        .agg(expr("collect_list(struct(level, change)) AS news"))
    )
    net_change = "aggregate(news, 0L, (sum, item) -> sum + if(item.level > index, item.change, 0))"
    updated_tally = f"filter(transform(tally, (friends, index) -> friends + {net_change}), (friends, index) -> friends > index)"
    return (
        size_aware_join(estimates, deltas, "user_id", "left", other_rows=message_count)
        .withColumn("tally", expr(f"if(news IS NULL, tally, {updated_tally})"))
        .selectExpr(
            "user_id",
            "friend_count",
            "tally",
            "size(tally) AS estimate",
            "estimate AS announced",
        )
    )
