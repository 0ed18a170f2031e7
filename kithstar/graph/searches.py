"""Shortest paths over the contracted graph: multi-source search and batched bidirectional search."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kithstar.graph.skeleton import Skeleton
from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import Snapshot, union_snapshots, snapshot

SIDES = ("a", "b")

# Expand both sides in the same iteration, to save iterations, when each has at most this many edges to follow.
CHEAP_STEP_THRESHOLD = 64


def multi_source_shortest_paths(
    skeleton: Skeleton, sources: DataFrame, landmarks: Snapshot | None = None
) -> Snapshot:
    """Return ``source, user_id, hops, paths, via_id`` for every junction reachable from each ``source, user_id``.

    ``paths`` is the number of shortest paths, and ``via_id`` is the lowest friend id that is one hop closer to the
    source. A search is pruned at any of the ``landmarks`` with a lower ``source`` number than its own. Each iteration
    traverses one edge of the contracted graph, regardless of its length.
    """
    labels = sources.selectExpr(
        "source",
        "user_id",
        "0L AS hops",
        "1D AS paths",
        "1D AS news",
        "bigint(NULL) AS via_id",
    )
    state = snapshot(labels, moving="count(*)")
    while state.metrics["moving"]:
        messages = skeleton.follow(
            state.frame.filter("news > 0"), state.metrics["moving"]
        )
        if landmarks is not None:
            ranks = landmarks.frame.selectExpr("user_id AS friend_id", "source AS rank")
            ranked = skeleton.network.hubs.join(
                messages, ranks, "friend_id", "left", other_rows=landmarks.rows
            )
            messages = ranked.filter("coalesce(rank > source, true)")
        propagated = state.frame.withColumn("news", lit(0.0))
        best_labels = (
            propagated.union(
                messages.selectExpr(
                    "source", "friend_id", "hops + length", "news", "news", "last"
                )
            )
            .groupBy("source", "user_id", "hops")
            .agg(
                expr("sum(paths) AS paths"),
                expr("sum(news) AS news"),
                expr("min(via_id) AS via_id"),
            )
            .groupBy("source", "user_id")
            .agg(
                *[
                    expr(f"min_by({name}, hops) AS {name}")
                    for name in labels.columns[2:]
                ]
            )
        )
        previous = state
        state = snapshot(best_labels, moving="count_if(news > 0)")
        previous.release()
    return state


def bidirectional_search(
    skeleton: Skeleton, searches: DataFrame, excluded_users: DataFrame
) -> DataFrame:
    """Return ``search, hops, ticket, trail`` for each ``search, user_a, user_b, bound`` row where a path is found.

    Each iteration settles the nearest open junctions on the side with fewer edges to expand. A search never visits a
    ``user_id`` in ``excluded_users``, and may stop early once it cannot match a non-null ``bound``.
    ``trail`` holds the junctions and chains of one uniformly sampled shortest path, and ``ticket`` is a sampling key
    (see :func:`weighted_sample_key_sql`) weighted by the number of shortest paths. Search state is retained only for
    the active searches of the latest iteration.
    """
    allowed = snapshot(skeleton.junctions.join(excluded_users, "user_id", "anti"))
    labels = searches.selectExpr(
        "search",
        "bound",
        "stack(2, user_a, 'a', user_b, 'b') AS (user_id, side)",
        "0L AS hops",
        "true AS open",
        "1D AS paths",
        "CAST(array() AS ARRAY<BIGINT>) AS trail",
    )
    hot_users = HotKeys.of(labels, "user_id")
    previous = None
    summaries = []
    for step in itertools.count():
        state = snapshot(
            hot_users.join(
                _best_labels(labels, step),
                allowed.frame,
                "user_id",
                other_rows=allowed.rows,
            )
        )
        if previous is not None:
            previous.release()
        summary = snapshot(
            _summarise_progress(state.frame),
            open="count_if(goes_on)",
            largest="coalesce(max(size), 0)",
        )
        summaries.append(summary)
        if not summary.metrics["open"]:
            state.release()
            return (
                union_snapshots(summaries)
                .filter("NOT goes_on AND best IS NOT NULL")
                .select("search", "best.*")
            )
        hot_searches = HotKeys.from_counts(
            summary.frame.select("search", "size"), summary.metrics["largest"]
        )
        next_levels = summary.frame.filter("goes_on").select(
            "search", "level_a", "level_b"
        )
        active_state = hot_searches.join(
            state.frame, next_levels, "search", other_rows=summary.metrics["open"]
        )
        labels = _expand_frontier(skeleton, active_state)
        hot_users = skeleton.network.hubs
        previous = state


def weighted_sample_key_sql(weight: str, *seeds: str) -> str:
    """Return SQL for a deterministic, exponentially distributed key for weighted random sampling.

    A row has the minimum key of its group with probability proportional to ``weight``. The minimum of several keys is
    itself a valid key for the sum of their weights.
    """
    uniform = f"(shiftrightunsigned(xxhash64({', '.join(seeds)}), 11) + 1) / {2**53}D"
    return f"-ln({uniform}) / ({weight})"


def _best_labels(labels: DataFrame, step: int) -> DataFrame:
    """Return one row per search and junction, with each side's shortest-distance label in structs ``a`` and ``b``."""
    sample_key = weighted_sample_key_sql(
        "paths", "search", "user_id", "trail", str(step)
    )
    return (
        labels.repartition("search", "user_id")
        .groupBy("search", "bound", "user_id", "side", "hops")
        .agg(
            *map(
                expr,
                [
                    "bool_and(open) AS open",
                    "sum(paths) AS paths",
                    f"min_by(trail, {sample_key}) AS trail",
                ],
            )
        )
        .groupBy("search", "bound", "user_id")
        .agg(
            *[
                expr(
                    f"min(if(side = '{side}', struct(hops, open, paths, trail), NULL)) AS {side}"
                )
                for side in SIDES
            ]
        )
    )


def _summarise_progress(state: DataFrame) -> DataFrame:
    """Return each search's ``best`` path, whether it continues (``goes_on``), and each side's next level, if any.

    Every path no longer than the sum of the two frontier distances has been found. Each has exactly one first junction
    that is still open on side a, so those junctions partition the paths and none is counted twice.
    """
    sample_key = weighted_sample_key_sql("a.paths * b.paths", "search", "user_id")
    candidate = f"struct(a.hops + b.hops AS hops, {sample_key} AS ticket, a.trail || array(user_id) || b.trail AS trail)"
    expand_both = f"greatest(cost_a, cost_b) <= {CHEAP_STEP_THRESHOLD}"
    return (
        state.groupBy("search", "bound")
        .agg(
            expr("count(*) AS size"),
            expr(f"min(if(a.open AND b IS NOT NULL, {candidate}, NULL)) AS best"),
            *[
                expr(f"min(if({side}.open, {side}.hops, NULL)) AS front_{side}")
                for side in SIDES
            ],
            *[
                expr(f"sum(if({side}.open, friend_count, 0)) AS cost_{side}")
                for side in SIDES
            ],
        )
        .selectExpr(
            "search",
            "size",
            "best",
            "coalesce(front_a + front_b < least(best.hops, bound), least(cost_a, cost_b) > 0) AS goes_on",
            f"if(cost_a <= cost_b OR {expand_both}, front_a, NULL) AS level_a",
            f"if(cost_b < cost_a OR {expand_both}, front_b, NULL) AS level_b",
        )
    )


def _expand_frontier(skeleton: Skeleton, state: DataFrame) -> DataFrame:
    """Return the existing labels plus new labels for the neighbours of the junctions settled in this iteration."""
    labels = (
        state.selectExpr(
            "search",
            "bound",
            "user_id",
            "stack(2, 'a', a, level_a, 'b', b, level_b) AS (side, label, level)",
        )
        .filter("label IS NOT NULL")
        .selectExpr(
            "search",
            "bound",
            "user_id",
            "side",
            "label.*",
            "label.hops <=> level AS settles",
        )
    )
    # The trail column makes rows too wide to decide on a broadcast join from the row count alone.
    new_labels = skeleton.follow(labels.filter("settles")).selectExpr(
        "search",
        "bound",
        "friend_id",
        "side",
        "hops + length",
        "true",
        "paths",
        "trail || if(chain IS NULL, array(user_id), array(user_id, chain))",
    )
    return (
        labels.withColumn("open", expr("open AND NOT settles"))
        .drop("settles")
        .union(new_labels)
    )
