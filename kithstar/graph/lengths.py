"""Shortest-path lengths between many pairs of junctions, without counting or reconstructing the paths.

This allows two optimisations. Landmarks share a single search, each as one bit of a bitmask (Then et al., "The More the
Merrier: Efficient Multi-Source Graph Traversal", 2014). The search that avoids them prunes every junction too far away
to improve on the best known path, which includes its entire last and largest frontier.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kithstar.graph.searches import CHEAP_STEP_THRESHOLD
from kithstar.graph.skeleton import Skeleton
from kithstar.operators.skew import (
    HotKeys,
    RepeatedJoin,
    size_aware_join,
    choose_num_partitions,
)
from kithstar.settings import SLICE_SIZE
from kithstar.sources.scratch import Snapshot, union_snapshots, snapshot

LANDMARKS_PER_MASK = 64

# State repeated on every row of a search: the best known length and, per side, the distance at which the open set starts.
PROGRESS_COLUMNS = ["search", "bound", "open_a", "open_b"]


def compute_path_lengths(
    skeleton: Skeleton, searches: DataFrame, landmarks: Snapshot, hot_keys: HotKeys
) -> DataFrame:
    """Return ``search, hops`` for the candidate paths of each search, including a shortest one.

    ``searches`` must be materialized and have ``search, user_a, user_b``. ``landmarks`` has ``source, user_id``,
    numbered from 0. ``hot_keys`` holds the junctions that appear in very many searches.
    """
    flagged_junctions = size_aware_join(
        skeleton.junctions, landmarks.frame, "user_id", "left", landmarks.rows
    )
    junctions = snapshot(
        flagged_junctions.selectExpr(
            "user_id", "friend_count", "if(source IS NULL, friend_count, NULL) AS cost"
        )
    )
    adjacency_pages = snapshot(_paginate_adjacency_lists(skeleton, junctions))
    with RepeatedJoin(
        adjacency_pages.frame, "user_id", skeleton.network.hubs, adjacency_pages.rows
    ) as adjacency:
        batch_lengths = []
        for batch_start in range(0, landmarks.rows, LANDMARKS_PER_MASK):
            batch = landmarks.frame.filter(
                col("source").between(batch_start, batch_start + LANDMARKS_PER_MASK - 1)
            )
            labels = _propagate_source_masks(
                adjacency,
                batch.selectExpr(
                    "user_id", f"shiftleft(1L, int(source - {batch_start})) AS mask"
                ),
            )
            batch_lengths.append(
                snapshot(_lengths_via_landmarks(searches, labels.frame, hot_keys))
            )
            labels.release()
        landmark_lengths = (
            union_snapshots(batch_lengths)
            if batch_lengths
            else searches.limit(0).selectExpr("search", "0L AS hops")
        )
        bounded_searches = searches.join(
            landmark_lengths.groupBy("search").agg(expr("min(hops) AS bound")),
            "search",
            "left",
        )
        endpoints = bounded_searches.selectExpr(
            "search",
            "bound",
            "stack(2, user_a, 0L, NULL, user_b, NULL, 0L) AS (user_id, a, b)",
        )
        initial_labels = hot_keys.join(
            endpoints, junctions.frame, "user_id", other_rows=junctions.rows
        )
        return landmark_lengths.union(
            _bidirectional_search_lengths(
                adjacency,
                _shortest_labels(
                    initial_labels.selectExpr("*", "0L AS open_a", "0L AS open_b")
                ),
            )
        )


def _paginate_adjacency_lists(skeleton: Skeleton, junctions: Snapshot) -> DataFrame:
    """Group each ``user_id``'s edges into ``roads`` arrays of bounded size.

    An edge's ``cost`` is the degree of its destination, or null if the destination is a landmark.
    """
    hubs = skeleton.network.hubs
    page_size = SLICE_SIZE.get(skeleton.roads.sparkSession)
    edges = skeleton.roads.select("user_id", "friend_id", "length")
    for join_key, column in (("friend_id", "cost"), ("user_id", "friend_count")):
        junction_attributes = junctions.frame.selectExpr(
            f"user_id AS {join_key}", column
        )
        edges = hubs.join(
            edges, junction_attributes, join_key, other_rows=junctions.rows
        )
    page = expr(
        f"pmod(xxhash64(friend_id, length), ceil(friend_count / {page_size})) AS page"
    )
    adjacency_pages = edges.groupBy("user_id", page).agg(
        expr("collect_set(struct(friend_id, length, cost)) AS roads")
    )
    return adjacency_pages.drop("page")


def _propagate_source_masks(adjacency: RepeatedJoin, sources: DataFrame) -> Snapshot:
    """Run a multi-source search from the ``user_id, mask`` rows in ``sources``.

    Returns ``user_id, hops, mask``, where ``mask`` has a bit set for each source exactly ``hops`` from the junction.
    """
    state = snapshot(
        sources.selectExpr("user_id", "0L AS hops", "mask", "mask AS news"),
        moving="count(*)",
    )
    fewer_hops_window = "PARTITION BY user_id ORDER BY hops ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    while state.metrics["moving"]:
        frontier = adjacency.join(
            state.frame.filter("news <> 0").drop("mask"), state.metrics["moving"]
        )
        messages = frontier.selectExpr("hops", "news", "inline(roads)")
        labels = (
            state.frame.selectExpr("user_id", "hops", "mask", "0L AS news")
            .union(messages.selectExpr("friend_id", "hops + length", "0L", "news"))
            .groupBy("user_id", "hops")
            .agg(expr("bit_or(mask) AS mask"), expr("bit_or(news) AS news"))
            .selectExpr(
                "*",
                f"~coalesce(bit_or(mask | news) OVER ({fewer_hops_window}), 0L) AS unseen",
            )
            .selectExpr(
                "user_id",
                "hops",
                "(mask | news) & unseen AS mask",
                "news & ~mask & unseen AS news",
            )
        )
        previous_state = state
        state = snapshot(labels.filter("mask <> 0"), moving="count_if(news <> 0)")
        previous_state.release()
    return state


def _lengths_via_landmarks(
    searches: DataFrame, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return ``search, hops`` for each search's shortest path through a landmark in ``labels``."""
    for side in "ab":
        endpoint_labels = labels.selectExpr(
            f"user_id AS user_{side}", f"hops AS hops_{side}", f"mask AS mask_{side}"
        )
        searches = hot_keys.join(searches, endpoint_labels, f"user_{side}")
    return (
        searches.filter("(mask_a & mask_b) <> 0")
        .groupBy("search")
        .agg(expr("min(hops_a + hops_b) AS hops"))
    )


def _bidirectional_search_lengths(
    adjacency: RepeatedJoin, labels: DataFrame
) -> DataFrame:
    """Return ``search, hops`` for paths found by bidirectional search, expanding the frontier with fewer edges first."""
    previous_state, summaries = None, []
    while True:
        state = snapshot(labels)
        if previous_state is not None:
            previous_state.release()
        summary = snapshot(
            _summarise_progress(state.frame),
            open="count(work)",
            total="sum(work)",
            largest="max(work)",
        )
        summaries.append(summary)
        if not summary.metrics["open"]:
            state.release()
            return union_snapshots(summaries).select("search", "bound").dropna()
        active_searches = summary.frame.filter("work IS NOT NULL")
        hot_searches = HotKeys.from_counts(
            active_searches.select("search", "work"), summary.metrics["largest"]
        )
        current_labels = state.frame.drop(*PROGRESS_COLUMNS[1:])
        active_labels = hot_searches.join(
            current_labels,
            active_searches.drop("work"),
            "search",
            other_rows=summary.metrics["open"],
        )
        regular_expansions, hot_expansions = hot_searches.split(
            _expand_frontier(adjacency, active_labels, state.rows), "search"
        )
        # Shuffle the edge arrays before exploding them, except for searches that are too large for one task.
        labels = _update_labels(
            regular_expansions.repartition(
                choose_num_partitions(
                    active_labels.sparkSession, summary.metrics["total"]
                ),
                "search",
            )
        )
        labels = (
            labels.union(_update_labels(hot_expansions)) if hot_searches else labels
        )
        previous_state = state


def _summarise_progress(labels: DataFrame) -> DataFrame:
    """Return each search's ``PROGRESS_COLUMNS`` after the next step, the level each side settles, and the ``work``.

    Every path no longer than the sum of the two frontier distances has already been seen. ``work`` is the cost of the
    next step, or null if the search has finished.
    """
    expand_both_sql = f"greatest(cost_a, cost_b) <= {CHEAP_STEP_THRESHOLD}"
    is_active_sql = (
        "least(cost_a, cost_b) > 0 AND coalesce(front_a + front_b + 1 < bound, true)"
    )
    return (
        labels.groupBy("search")
        .agg(
            expr("count(*) AS size"),
            expr("min(least(a + b, bound)) AS bound"),
            *[
                expr(f"min(if({side} >= open_{side}, {side}, NULL)) AS front_{side}")
                for side in "ab"
            ],
            *[
                expr(f"sum(if({side} >= open_{side}, cost, 0)) AS cost_{side}")
                for side in "ab"
            ],
        )
        .selectExpr(
            "*",
            f"cost_a <= cost_b OR {expand_both_sql} AS moves_a",
            f"cost_b < cost_a OR {expand_both_sql} AS moves_b",
        )
        .selectExpr(
            "search",
            "bound",
            *[f"front_{side} + int(moves_{side}) AS open_{side}" for side in "ab"],
            *[f"if(moves_{side}, front_{side}, NULL) AS level_{side}" for side in "ab"],
            f"if({is_active_sql}, size + if(moves_a, cost_a, 0) + if(moves_b, cost_b, 0), NULL) AS work",
        )
    )


def _expand_frontier(
    adjacency: RepeatedJoin, labels: DataFrame, label_count: int
) -> DataFrame:
    """Return the edges of the junctions settled in this step, plus a zero-length self-loop to preserve each label."""
    settled = labels.filter("a = level_a OR b = level_b").selectExpr(
        *PROGRESS_COLUMNS,
        "user_id",
        *[f"if({side} = level_{side}, {side}, NULL) AS {side}" for side in "ab"],
    )
    self_loops = labels.selectExpr(
        *PROGRESS_COLUMNS,
        "a",
        "b",
        "array(struct(user_id AS friend_id, 0L AS length, cost)) AS roads",
    )
    return self_loops.unionByName(adjacency.join(settled, label_count).drop("user_id"))


def _update_labels(expansions: DataFrame) -> DataFrame:
    """Relax the expanded edges and prune labels that cannot improve on ``bound``.

    Pruning relies on a junction that one side has not reached being farther away than that side's open junctions.
    """
    candidate_labels = expansions.selectExpr(
        *PROGRESS_COLUMNS, "a", "b", "inline(roads)"
    ).selectExpr(
        *PROGRESS_COLUMNS,
        "friend_id AS user_id",
        "cost",
        "a + length AS a",
        "b + length AS b",
    )
    lower_bound_sql = " + ".join(f"least({side}, open_{side} + 1)" for side in "ab")
    return _shortest_labels(candidate_labels).filter(
        f"bound IS NULL OR {lower_bound_sql} < bound"
    )


def _shortest_labels(labels: DataFrame) -> DataFrame:
    """Return one row per search and non-landmark junction, with the minimum distances ``a``, ``b`` to the endpoints."""
    min_exprs = [
        expr(f"min({name}) AS {name}")
        for name in (*PROGRESS_COLUMNS[1:], "cost", "a", "b")
    ]
    return (
        labels.filter("cost IS NOT NULL").groupBy("search", "user_id").agg(*min_exprs)
    )
