"""k-truss communities: subgraphs in which every friendship is supported by mutual friends (Cohen, 2008)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.graph.components import connected_components
from kithstar.graph.network import Network
from kithstar.operators.bloom import KeyFilter
from kithstar.operators.links import PAIR_COLUMNS
from kithstar.operators.skew import HotKeys
from kithstar.operators.sparse import split_by_keys
from kithstar.settings import BROADCAST_ROWS
from kithstar.sources.scratch import snapshot

TRIANGLE_EDGES = [("low", "middle"), ("low", "high"), ("middle", "high")]


def k_truss_communities(network: Network, min_mutual: int = 3) -> DataFrame:
    """Return the largest subgraph in which every edge has at least ``min_mutual`` mutual friends in the subgraph.

    Each edge includes that ``mutual_count`` and a ``circle_id``, the smallest user id in its connected component.
    """
    if min_mutual < 1:
        raise ValueError(f"min_mutual must be positive, not {min_mutual}")
    truss = _prune_weak_edges(network.embedded(min_mutual), min_mutual)
    circles = connected_components(truss.select(PAIR_COLUMNS)).selectExpr(
        "node AS user_a", "component AS circle_id"
    )
    return network.hubs.join(truss, circles, "user_a")


def _triangle_edges(triangles: DataFrame) -> DataFrame:
    endpoints = ", ".join(endpoint for edge in TRIANGLE_EDGES for endpoint in edge)
    return triangles.selectExpr(f"stack(3, {endpoints}) AS (user_a, user_b)")


def _prune_weak_edges(network: Network, min_mutual: int) -> DataFrame:
    """Iteratively remove weak edges, those with support below ``min_mutual``, until none remain.

    Each iteration drops the remaining triangles that contain a newly weak edge and updates the support counts.
    """
    triangles = snapshot(
        network.lists.shared(network.friendships, *PAIR_COLUMNS)
        .selectExpr("user_a AS low", "user_b AS middle", "explode(shared) AS high")
        .filter("middle < high")
    )
    is_weak = f"mutual_count < {min_mutual}"
    support = snapshot(
        _triangle_edges(triangles.frame)
        .groupBy(PAIR_COLUMNS)
        .agg(expr("count(*) AS mutual_count")),
        largest="coalesce(max(mutual_count), 0)",
        loose=f"count_if({is_weak})",
    )
    hot_edges = HotKeys.from_counts(support.frame, support.metrics["largest"])
    intact = triangles.frame
    while support.metrics["loose"]:
        stale_snapshots = triangles, support
        triangles = snapshot(
            _flag_broken_triangles(
                intact,
                support.frame.filter(is_weak),
                support.metrics["loose"],
                hot_edges,
            )
        )
        decrements = snapshot(
            _triangle_edges(triangles.frame.filter("broken"))
            .groupBy(PAIR_COLUMNS)
            .agg(expr("count(*) AS lost"))
        )
        affected, unaffected = split_by_keys(
            support.frame.filter(f"NOT {is_weak}"),
            decrements.frame.select(PAIR_COLUMNS),
        )
        joined = affected.join(decrements.frame, PAIR_COLUMNS, "left")
        counts = joined.selectExpr(
            *PAIR_COLUMNS, "mutual_count - coalesce(lost, 0) AS mutual_count"
        ).union(unaffected)
        support = snapshot(
            counts.filter("mutual_count > 0"), loose=f"count_if({is_weak})"
        )
        intact = triangles.frame.filter("NOT broken").drop("broken")
        for table in (*stale_snapshots, decrements):
            table.release()
    return support.frame


def _flag_broken_triangles(
    triangles: DataFrame, weak_edges: DataFrame, weak_count: int, hot_edges: HotKeys
) -> DataFrame:
    """Add a ``broken`` flag for triangles with a weak edge. Only triangles that may contain one are shuffled."""
    if weak_count <= BROADCAST_ROWS.get(weak_edges.sparkSession):
        return _join_weak_edges(triangles, weak_edges, weak_count, hot_edges)
    bloom_filter = KeyFilter.of(weak_edges.select(PAIR_COLUMNS), weak_count)
    flagged = triangles
    for index, edge in enumerate(TRIANGLE_EDGES):
        flagged = bloom_filter.flag(flagged, edge, f"suspect_{index}")
    screened = flagged.selectExpr(
        *triangles.columns, "suspect_0 OR suspect_1 OR suspect_2 AS broken"
    )
    candidates = screened.filter("broken").drop("broken")
    return _join_weak_edges(candidates, weak_edges, weak_count, hot_edges).union(
        screened.filter("NOT broken")
    )


def _join_weak_edges(
    triangles: DataFrame, weak_edges: DataFrame, weak_count: int, hot_edges: HotKeys
) -> DataFrame:
    weak_flags = weak_edges.selectExpr(*PAIR_COLUMNS, "true")
    joined = triangles
    for index, edge in enumerate(TRIANGLE_EDGES):
        joined = hot_edges.join(
            joined,
            weak_flags.toDF(*edge, f"loose_{index}"),
            edge,
            "left",
            other_rows=weak_count,
        )
    return joined.selectExpr(
        *triangles.columns, "coalesce(loose_0, loose_1, loose_2, false) AS broken"
    )
