"""Shortest-path distances and betweenness centrality.

Hubs serve as *landmarks*: one search from each is shared by all pairs, so the per-pair search only considers paths that
avoid them. Landmarks are numbered by descending degree, and a path is attributed to the lowest-numbered landmark on it.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from kithstar.graph.components import connected_components
from kithstar.graph.lengths import compute_path_lengths
from kithstar.graph.network import Network
from kithstar.graph.searches import (
    weighted_sample_key_sql,
    bidirectional_search,
    multi_source_shortest_paths,
)
from kithstar.graph.skeleton import Skeleton
from kithstar.operators.links import (
    PAIR_COLUMNS,
    explode_pair_members,
    get_requested_pairs,
)
from kithstar.operators.profiles import join_both_members
from kithstar.operators.ranking import with_position
from kithstar.operators.skew import HotKeys, salted_join
from kithstar.settings import HUB_SIZE
from kithstar.sources.scratch import Snapshot, union_snapshots, materialize, snapshot

# Landmarks per multi-source search. This also caps the number of labels held per user.
LANDMARKS_PER_BATCH = 8


def hops_from_user(network: Network, source: int | None = None) -> DataFrame:
    """Return ``user_id, hops, via_id`` for all users reachable from ``source`` (default: the highest-degree user)."""
    if source is None:
        source_df = network.degrees.orderBy(desc("friend_count"), "user_id").limit(1)
    else:
        source_df = network.links.sparkSession.range(1).select(
            lit(source).cast("bigint").alias("user_id")
        )
    skeleton = Skeleton.of(network, keep=source_df)
    junction_distances = multi_source_shortest_paths(
        skeleton, source_df.selectExpr("0 AS source", "user_id")
    ).frame.select("user_id", "hops", "via_id")
    chain_distances = (
        network.hubs.join(
            skeleton.exits,
            junction_distances.selectExpr("user_id AS anchor", "hops"),
            "anchor",
        )
        .groupBy("user_id")
        .agg(expr("min(struct(hops + abs(place - anchor_place), inward)) AS nearest"))
    )
    return junction_distances.union(chain_distances.select("user_id", "nearest.*"))


def requested_pair_distance(network: Network, requests: DataFrame) -> DataFrame:
    """Return ``request_id, hops`` for every request: the exact distance, 0 for equal ids, or null if no path exists."""
    requested_pairs = get_requested_pairs(requests)
    pairs = requested_pairs.filter("user_a <> user_b").select(PAIR_COLUMNS).distinct()
    indexed_pairs = materialize(pairs.withColumn("pair", monotonically_increasing_id()))
    pair_searches = _PairSearches(
        Skeleton.of(network),
        indexed_pairs,
        HotKeys.of(explode_pair_members(requested_pairs), "user_id"),
    )
    pair_distances = (
        pair_searches.ways(trace=False)
        .groupBy(PAIR_COLUMNS)
        .agg(expr("min(hops) AS hops"))
    )
    request_distances = salted_join(
        requested_pairs, pair_distances, PAIR_COLUMNS, "left"
    ).selectExpr("request_id", "if(user_a = user_b, 0, hops) AS hops")
    return request_distances.union(
        requests.filter("user1 IS NULL OR user2 IS NULL").selectExpr(
            "request_id", "NULL"
        )
    )


def betweenness_sample_size(
    user_count: int, error: float, relative_error: float, failure_chance: float
) -> int:
    """Return the number of pairs to sample so that every score is within ``error + relative_error * score``.

    The guarantee holds with probability at least ``1 - failure_chance``. By Bernstein's inequality, the estimate of a
    score ``b`` is off by ``d`` with probability below ``2 exp(-n d^2 / (2b + 2d/3))``. For
    ``d = error + relative_error * b``, the magnitude of that exponent is at least ``n * rate`` for any ``b``.
    """
    if min(error, relative_error, failure_chance) <= 0:
        raise ValueError("error, relative_error and failure_chance must be positive")
    rate = (
        2
        * error
        * (user_count - 2)
        / user_count
        * relative_error
        / (1 + relative_error / 3) ** 2
    )
    return math.ceil(math.log(2 * user_count / failure_chance) / rate)


def estimate_betweenness(
    network: Network,
    error: float = 0.005,
    relative_error: float = 0.1,
    failure_chance: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Return ``user_id, betweenness``: the estimated fraction of shortest paths between others that cross the user.

    Samples one shortest path for each of :func:`betweenness_sample_size` random pairs (Riondato and Kornaropoulos,
    "Fast approximation of betweenness centrality through sampling", 2014). A user on no shortest path always scores 0.
    """
    user_count = network.user_count
    if user_count < 3:
        return network.degrees.selectExpr("user_id", "0D AS betweenness")
    sample_size = betweenness_sample_size(
        user_count, error, relative_error, failure_chance
    )
    skeleton = Skeleton.of(network)
    pair_searches = _PairSearches(
        skeleton, _sample_user_pairs(network, sample_size, seed), HotKeys()
    )
    path_per_pair = (
        pair_searches.ways(trace=True)
        .groupBy("pair")
        .agg(expr("min_by(struct(*), struct(hops, ticket)) AS way"))
    )
    sampled_paths = materialize(path_per_pair.select("way.*"))

    # `mark` is the id of either a junction or a chain that the path traverses end to end.
    path_elements = sampled_paths.selectExpr(
        "explode(trail) AS mark", "1D AS crossings"
    )
    for side in "ab":
        path_elements = path_elements.union(
            sampled_paths.filter(f"user_{side} = anchor_{side}").selectExpr(
                f"user_{side}", "-1D"
            )
        )
    if landmark_crossings := pair_searches.crossings_to_landmarks(sampled_paths):
        path_elements = path_elements.union(
            union_snapshots(landmark_crossings)
            .selectExpr("explode(array(user_id, chain))", "crossings")
            .dropna()
        )
    element_totals = materialize(
        path_elements.groupBy("mark").agg(expr("round(sum(crossings), 6) AS crossings"))
    )

    chain_users = skeleton.exits.filter("anchor_place = 0").select(
        "user_id", "chain", "place"
    )
    end_segments = sampled_paths.selectExpr(
        "stack(2, chain_a, place_a, anchor_place_a, chain_b, place_b, anchor_place_b) AS (chain, outer, inner)"
    )
    segment_users = chain_users.join(end_segments.dropna(), "chain").filter(
        "place > least(outer, inner) AND place < greatest(outer, inner)"
    )
    user_elements = skeleton.junctions.selectExpr("user_id", "user_id AS mark").union(
        chain_users.drop("place")
    )
    crossings = (
        salted_join(user_elements, element_totals, "mark", "left")
        .select("user_id", "crossings")
        .union(segment_users.selectExpr("user_id", "1D"))
    )
    # Rescale because the sample includes pairs with the user as an endpoint, which betweenness excludes.
    path_weight = user_count / (user_count - 2) / sample_size
    return crossings.groupBy("user_id").agg(
        expr(
            f"least(1D, coalesce(sum(crossings), 0) * {path_weight!r}D) AS betweenness"
        )
    )


class _PairSearches:
    """Shortest-path searches for ``pair, user_a, user_b`` rows, one per combination of the endpoints' chain exits."""

    def __init__(self, skeleton: Skeleton, pairs: DataFrame, hot_keys: HotKeys) -> None:
        network = skeleton.network
        self.skeleton = skeleton
        pairs_with_exits = join_both_members(
            pairs, skeleton.exits.drop("inward"), "left", hot_keys
        )
        anchor_columns = {
            f"anchor_{side}": coalesce(f"anchor_{side}", f"user_{side}")
            for side in "ab"
        }
        search_id_sql = (
            "4 * pair + if(anchor_place_a > 0, 2, 0) + if(anchor_place_b > 0, 1, 0)"
        )
        self.routes = snapshot(
            pairs_with_exits.withColumns(
                {**anchor_columns, "search": expr(search_id_sql)}
            )
        )
        # A landmark search scans every edge, so it only pays off if the pair searches together would read more rows
        # than that from the hub's adjacency list.
        break_even_degree = 2 * network.friendship_count // max(1, self.routes.rows)
        hubs = network.degrees.filter(
            f"friend_count > {max(2, HUB_SIZE.get(pairs.sparkSession), break_even_degree)}"
        )
        ranked_hubs = with_position(hubs, [desc("friend_count"), "user_id"])
        self.landmarks = snapshot(
            ranked_hubs.selectExpr("position AS source", "user_id")
        )
        self._latest: tuple[int, Snapshot] | None = None

    def ways(self, trace: bool) -> DataFrame:
        """Return candidate paths with ``hops, ticket, trail, source``, including each connected pair's shortest ones.

        A path goes through the landmark ``source``, follows ``trail``, or, if both are null, stays on the pair's own
        chain. If ``trace`` is false, only ``hops`` is computed.
        """
        searches = self.routes.frame.selectExpr(
            "search", "anchor_a AS user_a", "anchor_b AS user_b"
        )
        hot_keys = HotKeys.of(
            explode_pair_members(searches), "user_id", row_count=2 * self.routes.rows
        )
        components = connected_components(self.skeleton.network.friendships).selectExpr(
            "node AS user_id", "component"
        )
        same_component = join_both_members(
            searches, components, "inner", hot_keys
        ).filter("component_a = component_b")
        connected_searches = same_component.select(searches.columns)
        if trace:
            paths = self._traced(searches, connected_searches, hot_keys)
        else:
            paths = compute_path_lengths(
                self.skeleton, materialize(connected_searches), self.landmarks, hot_keys
            )

        anchor_hops_sql = "coalesce(abs(place_a - anchor_place_a), 0) + coalesce(abs(place_b - anchor_place_b), 0)"
        anchor_paths = self.routes.frame.join(paths, "search")
        same_chain_paths = self.routes.frame.filter(
            "chain_a = chain_b AND anchor_place_a + anchor_place_b = 0"
        ).withColumns(
            {
                "hops": expr("abs(place_a - place_b)"),
                "ticket": expr(weighted_sample_key_sql("1", "pair")),
                "anchor_place_a": col("place_b"),
                "anchor_place_b": col("place_b"),
            }
        )
        return anchor_paths.withColumn(
            "hops", expr(f"hops + {anchor_hops_sql}")
        ).unionByName(same_chain_paths, allowMissingColumns=True)

    def crossings_to_landmarks(self, paths: DataFrame) -> list[Snapshot]:
        """Return ``user_id, chain, crossings`` snapshots for junctions and chains between endpoints and landmarks.

        Flow from all paths is propagated back together and split in proportion to the shortest-path counts, which
        avoids reading an adjacency list once per pair.
        """
        endpoints = paths.selectExpr(
            "source",
            "explode(array(anchor_a, anchor_b)) AS user_id",
            "bigint(NULL) AS chain",
        )
        flows, hubs = [], self.skeleton.network.hubs
        for labels in self._from_landmarks(backwards=True):
            inflows = hubs.join(endpoints, labels, ["user_id", "source"]).withColumn(
                "flow", lit(1.0)
            )
            while True:
                flow_totals = inflows.groupBy(
                    "source", "user_id", "hops", "paths", "chain"
                ).agg(expr("sum(flow) AS flow"))
                # Both halves of a path end at the landmark, so halve the flow there to count it once.
                flows.append(
                    snapshot(
                        flow_totals.selectExpr(
                            "*", "if(hops = 0, flow / 2, flow) AS crossings"
                        ),
                        left="count_if(hops > 0)",
                    )
                )
                if not flows[-1].metrics["left"]:
                    break
                frontier = (
                    flows[-1]
                    .frame.filter("hops > 0")
                    .groupBy("source", "user_id", "hops")
                    .agg(expr("sum(flow / paths) AS per_path"))
                )
                messages = self.skeleton.follow(frontier, flows[-1].rows).selectExpr(
                    "source",
                    "friend_id AS user_id",
                    "hops - length AS hops",
                    "chain",
                    "per_path",
                )
                inflows = hubs.join(
                    messages, labels, ["user_id", "source", "hops"]
                ).withColumn("flow", expr("per_path * paths"))
        return flows

    def _traced(
        self, searches: DataFrame, connected_searches: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Return ``search, source, hops, ticket, trail`` for paths through the landmarks and paths that avoid them.

        The latter are only computed for ``connected_searches``.
        """
        landmark_paths = searches.limit(0).selectExpr(
            "search", "0L AS source", "0L AS hops", "0D AS ticket"
        )
        if self.landmarks.rows:
            landmark_paths = union_snapshots(
                [
                    snapshot(_paths_via_landmarks(searches, labels, hot_keys))
                    for labels in self._from_landmarks()
                ]
            )
        upper_bounds = landmark_paths.groupBy("search").agg(expr("min(hops) AS bound"))
        bounded_searches = materialize(
            connected_searches.join(upper_bounds, "search", "left")
        )
        non_landmark_paths = bidirectional_search(
            self.skeleton, bounded_searches, self.landmarks.frame
        )
        return landmark_paths.unionByName(non_landmark_paths, allowMissingColumns=True)

    def _from_landmarks(self, backwards: bool = False) -> Iterator[DataFrame]:
        """Yield the distance labels for each batch of landmarks. Only the most recent batch is cached."""
        for batch_start in sorted(
            range(0, self.landmarks.rows, LANDMARKS_PER_BATCH), reverse=backwards
        ):
            if not self._latest or self._latest[0] != batch_start:
                if self._latest:
                    self._latest[1].release()
                batch = self.landmarks.frame.filter(
                    col("source").between(
                        batch_start, batch_start + LANDMARKS_PER_BATCH - 1
                    )
                )
                self._latest = batch_start, multi_source_shortest_paths(
                    self.skeleton, batch, self.landmarks
                )
            yield self._latest[1].frame.select("source", "user_id", "hops", "paths")


def _paths_via_landmarks(
    searches: DataFrame, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return ``search, source, hops, ticket`` for each search's shortest path through a landmark in ``labels``."""
    with_labels_a = hot_keys.join(
        searches, labels.toDF("source", "user_a", "hops_a", "paths_a"), "user_a"
    )
    paths = hot_keys.join(
        with_labels_a,
        labels.toDF("source", "user_b", "hops_b", "paths_b"),
        ["user_b", "source"],
    )
    sample_key_sql = weighted_sample_key_sql(
        "paths_a * paths_b", "search", "source", "'landmark'"
    )
    shortest_paths = paths.groupBy("search").agg(
        expr(
            f"min(struct(hops_a + hops_b AS hops, {sample_key_sql} AS ticket, source)) AS best"
        )
    )
    return shortest_paths.select("search", "best.source", "best.hops", "best.ticket")


def _sample_user_pairs(network: Network, sample_size: int, seed: int) -> DataFrame:
    """Return ``pair, user_a, user_b`` for uniformly sampled pairs of distinct users."""
    users = with_position(network.degrees.select("user_id"), ["user_id"])
    user_count = network.user_count
    position_sql = f"pmod(xxhash64(id, {seed}, 'a'), {user_count})"
    offset_sql = f"1 + pmod(xxhash64(id, {seed}, 'b'), {user_count - 1})"
    sampled_positions = users.sparkSession.range(sample_size).selectExpr(
        "id AS pair",
        f"explode(array({position_sql}, ({position_sql} + {offset_sql}) % {user_count})) AS position",
    )
    users_by_pair = sampled_positions.join(users, "position").groupBy("pair")
    return users_by_pair.agg(
        expr("min(user_id) AS user_a"), expr("max(user_id) AS user_b")
    )
