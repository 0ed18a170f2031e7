"""Detection of review rings: groups of accounts that post coordinated ratings.

An *action* is a combination of business, star rating and UTC day. Two reviewers are linked if they share actions at
enough distinct businesses, and a ring is a connected component of those links. Only the components are needed, so a
large ring never requires an all-pairs comparison: a large group that shares one action is narrowed to those who also
share a second, then a third, and the reviewers who remain in the same group are linked.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from kithstar.functions.dates import utc_day
from kithstar.graph.components import connected_components
from kithstar.operators.ranking import with_group_position
from kithstar.operators.reviews import filter_valid_reviews
from kithstar.operators.rows import with_suffix
from kithstar.operators.skew import HotKeys
from kithstar.operators.sliced_sets import SlicedSets
from kithstar.operators.sparse import split_duplicate_candidates
from kithstar.settings import SLICE_SIZE
from kithstar.sources.scratch import Snapshot, materialize, snapshot

ACTION_KEY = ["business_id", "stars", "day"]
USER_PAIR_KEY = ["user_id_a", "user_id_b"]

# Groups up to this size get an all-pairs comparison.
SMALL_GROUP_SIZE = 16


def find_review_rings(reviews: DataFrame, min_businesses: int = 3) -> DataFrame:
    """Return ``user_id, ring_id, ring_size`` for every linked reviewer. ``ring_id`` is the ring's smallest user id."""
    block_size = min(SMALL_GROUP_SIZE, SLICE_SIZE.get(reviews.sparkSession))
    actions, hot_actions = _find_shared_actions(reviews)
    hot_users = HotKeys.of(actions.frame, "user_id", row_count=actions.rows)
    action_sets = SlicedSets.of(
        actions.frame, "user_id", f"struct({', '.join(ACTION_KEY)})"
    )
    is_blocking_action = f"position >= {min_businesses - 1}"
    ranked_actions = snapshot(
        _rank_actions(actions.frame, hot_users),
        large=f"count_if({is_blocking_action} AND crowd > {block_size})",
    )
    blocking_actions = ranked_actions.frame.filter(is_blocking_action)

    links = materialize(
        _verify_candidate_pairs(
            _pairs_within_blocks(blocking_actions, block_size),
            action_sets,
            min_businesses,
        )
    )
    rings = connected_components(links).toDF("user_id", "ring_id", "ring_size")
    if not ranked_actions.metrics["large"]:
        return rings
    large_group_actions = hot_users.join(
        blocking_actions.filter(f"crowd > {block_size}"), rings, "user_id", "left"
    )
    actions_with_ring = materialize(
        large_group_actions.selectExpr(
            *blocking_actions.columns, "coalesce(ring_id, user_id) AS ring_id"
        )
    )
    # If a reviewer has more actions than the group has members, comparing them with each member is cheaper than
    # enumerating combinations of their actions.
    heavy_user_actions = with_suffix(
        actions_with_ring.filter("position > crowd"), "_b", ACTION_KEY
    )
    candidate_pairs = hot_actions.join(
        with_suffix(actions_with_ring, "_a", ACTION_KEY), heavy_user_actions, ACTION_KEY
    ).filter("ring_id_a <> ring_id_b")
    verified_pairs = _verify_candidate_pairs(
        candidate_pairs, action_sets, min_businesses
    )
    extra_links = snapshot(
        verified_pairs.union(
            _filter_candidate_pairs(
                actions_with_ring.filter("position <= crowd"),
                ranked_actions.frame,
                min_businesses,
                hot_users,
            )
        )
    )
    return (
        connected_components(links.union(extra_links.frame)).toDF(*rings.columns)
        if extra_links.rows
        else rings
    )


def _find_shared_actions(reviews: DataFrame) -> tuple[Snapshot, HotKeys]:
    """Return each reviewer's distinct shared actions, with the group size in ``crowd``, and the hot action keys."""
    valid_reviews = filter_valid_reviews(reviews, "user_id", "reviewed_at").withColumn(
        "day", utc_day("reviewed_at")
    )
    duplicate_candidates, _ = split_duplicate_candidates(
        valid_reviews.select(*ACTION_KEY, "user_id"), ACTION_KEY
    )
    actions = duplicate_candidates.distinct()
    group_sizes = (
        actions.groupBy(ACTION_KEY).agg(expr("count(*) AS crowd")).filter("crowd > 1")
    )
    hot_actions = HotKeys.of(valid_reviews, *ACTION_KEY)
    return snapshot(hot_actions.join(actions, group_sizes, ACTION_KEY)), hot_actions


def _rank_actions(actions: DataFrame, hot_users: HotKeys) -> DataFrame:
    """Add ``position``, the rank of each action's business among the reviewer's, by descending peak group size.

    This enables prefix filtering: linked reviewers are matched at their shared business with the smallest peak, which
    cannot be among the first few of either. A burst of reviews at one or two businesses therefore produces no pairs.
    """
    peak_sizes = actions.groupBy("business_id").agg(expr("max(crowd) AS peak"))
    user_businesses = actions.select("user_id", "business_id").distinct()
    with_peak_sizes = HotKeys.of(actions, "business_id").join(
        user_businesses, peak_sizes, "business_id"
    )
    ranked_businesses = with_group_position(
        with_peak_sizes,
        ["user_id"],
        [desc("peak"), "business_id"],
        "position",
        hot_users,
    )
    return actions.join(ranked_businesses.drop("peak"), ["user_id", "business_id"])


def _pairs_within_blocks(blocking_actions: DataFrame, block_size: int) -> DataFrame:
    """Return all pairs within each block. A small group is one block; a large one is hashed twice so blocks overlap."""
    block_members = blocking_actions.selectExpr(
        "*", f"explode(if(crowd > {block_size}, array(0, 1), array(0))) AS deal"
    ).selectExpr(
        *ACTION_KEY,
        "deal",
        f"pmod(xxhash64(user_id, deal), ceil(crowd / {block_size})) AS block",
        "user_id",
    )
    block_key = [*ACTION_KEY, "deal", "block"]
    return (
        with_suffix(block_members, "_a", block_key)
        .join(with_suffix(block_members, "_b", block_key), block_key)
        .filter("user_id_a < user_id_b")
    )


def _filter_candidate_pairs(
    blocking_actions: DataFrame,
    actions: DataFrame,
    min_businesses: int,
    hot_users: HotKeys,
) -> DataFrame:
    """Return links between rings whose reviewers share a blocking action and enough actions at higher-ranked businesses."""
    action_sql = f"struct({', '.join(ACTION_KEY)})"
    next_actions = actions.selectExpr(
        "user_id", f"{action_sql} AS act", "position AS next_position"
    )
    groups = blocking_actions.selectExpr(
        f"array({action_sql}) AS shared", "user_id", "ring_id", "position"
    )
    for remaining in reversed(range(min_businesses)):
        groups_snapshot = snapshot(groups)
        ring_id_ranges = groups_snapshot.frame.groupBy("shared").agg(
            expr("min(ring_id) AS first"), expr("max(ring_id) AS last")
        )
        hot_groups = HotKeys.of(
            groups_snapshot.frame, "shared", row_count=groups_snapshot.rows
        )
        multi_ring_groups = hot_groups.join(
            groups_snapshot.frame, ring_id_ranges.filter("first <> last"), "shared"
        )
        groups = (
            hot_users.join(next_actions, multi_ring_groups, "user_id")
            .filter(f"next_position BETWEEN {remaining - 1} AND position - 1")
            .selectExpr(
                "array_append(shared, act) AS shared",
                "user_id",
                "ring_id",
                "next_position AS position",
            )
        )
    return (
        multi_ring_groups.filter("first <> ring_id")
        .select("first", "ring_id")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, action_sets: SlicedSets, min_businesses: int
) -> DataFrame:
    """Return the candidate pairs that share actions at ``min_businesses`` or more distinct businesses."""
    return (
        action_sets.shared(candidates.select(USER_PAIR_KEY).distinct(), *USER_PAIR_KEY)
        .selectExpr(*USER_PAIR_KEY, "explode(shared.business_id) AS business_id")
        .groupBy(USER_PAIR_KEY)
        .agg(expr("count(DISTINCT business_id) AS businesses"))
        .filter(f"businesses >= {min_businesses}")
        .select(USER_PAIR_KEY)
    )
