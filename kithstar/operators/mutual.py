"""Mutual friends of directly linked users.

Two users form a pair only if at least one lists the other; having mutual friends is not enough. A pair is *two-sided*
if two distinct users list each other, and its mutual friends are the intersection of their lists. For all other pairs,
including self-links, the ``one_sided`` policy applies: ``"empty"`` gives no mutual friends, and ``"own_list"`` uses
the friend list of the user who lists the other (the *lister*).
"""

from datetime import date
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, isnotnull

from kithstar.operators.links import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    canonical_pair_exprs,
    filter_pair,
    build_friend_lists,
    explode_pair_members,
    get_requested_pairs,
)
from kithstar.operators.paged_lists import PagedLists, merge_pieces
from kithstar.operators.profiles import (
    get_home_states,
    join_both_members,
    join_friend_states,
    join_pair_profiles,
)
from kithstar.operators.ranking import with_group_position, get_top_k_rows
from kithstar.operators.skew import HotKeys
from kithstar.operators.sliced_sets import SlicedSets
from kithstar.settings import BROADCAST_ROWS
from kithstar.sources.scratch import materialize, snapshot

OneSidedPolicy = Literal["empty", "own_list"]

IDS_PER_PAGE = 1_000


def validate_one_sided_policy(one_sided: str) -> None:
    """Raise ``ValueError`` if ``one_sided`` is not a supported policy."""
    if one_sided not in get_args(OneSidedPolicy):
        raise ValueError(
            f"one_sided must be one of {get_args(OneSidedPolicy)}, not {one_sided!r}"
        )


def classify_pairs(links: DataFrame) -> DataFrame:
    """Return ``user_a, user_b, two_sided, lister`` per pair, where ``lister`` is a member who lists the other."""
    return (
        links.filter("friend_id IS NOT NULL")
        .selectExpr(*canonical_pair_exprs(*LINK_COLUMNS), "user_id")
        .groupBy(PAIR_COLUMNS)
        .agg(
            expr("min(user_id) < max(user_id) AS two_sided"),
            expr("min(user_id) AS lister"),
        )
    )


def count_mutual_friends_for_pairs(
    pairs: DataFrame, friend_lists: SlicedSets, one_sided: OneSidedPolicy = "empty"
) -> DataFrame:
    """Return ``user_a, user_b, two_sided, mutual_count`` for pairs from :func:`classify_pairs`."""
    validate_one_sided_policy(one_sided)
    two_sided_counts = friend_lists.count_shared(
        pairs.filter("two_sided").drop("lister"), *PAIR_COLUMNS, "mutual_count"
    )
    one_sided_pairs = pairs.filter("NOT two_sided")
    if one_sided == "own_list":
        one_sided_pairs = friend_lists.hot_owners.join(
            one_sided_pairs, friend_lists.sizes("lister", "mutual_count"), "lister"
        )
    else:
        one_sided_pairs = one_sided_pairs.selectExpr("*", "0L AS mutual_count")
    return two_sided_counts.unionByName(one_sided_pairs.drop("lister"))


class ListedPairs(NamedTuple):
    """Materialized friend ``lists`` and classified ``pairs``, for reuse across reports on the same graph."""

    lists: SlicedSets
    pairs: DataFrame

    @classmethod
    def of(cls, links: DataFrame) -> "ListedPairs":
        """Build the friend lists and classify the pairs."""
        friend_lists = build_friend_lists(links)
        return cls(
            friend_lists,
            materialize(classify_pairs(friend_lists.entries(*LINK_COLUMNS))),
        )


def _build_lists_and_pairs(
    links: DataFrame | ListedPairs,
) -> tuple[SlicedSets, DataFrame]:
    if isinstance(links, ListedPairs):
        return links
    friend_lists = build_friend_lists(links)
    return friend_lists, _derive_pairs(friend_lists)


def _derive_pairs(friend_lists: SlicedSets) -> DataFrame:
    pairs = classify_pairs(friend_lists.entries(*LINK_COLUMNS))
    # Materialize if there are hubs: separate jobs then read two-sided and one-sided pairs and cannot reuse a shuffle.
    return materialize(pairs) if friend_lists.hot_owners else pairs


class PairLists(NamedTuple):
    """Pairs and their members' full friend lists, normalized so that a hub's list is not duplicated for each friend.

    ``pairs`` has ``user_a, user_b, list_a, size_a, list_b, size_b``; a member with no friends has a null list id and
    size 0. ``pages`` has ``list_id, page, friends`` and stores each list once, in ascending order, with
    ``IDS_PER_PAGE`` ids per page.
    """

    pairs: DataFrame
    pages: DataFrame


def build_pair_friend_lists(links: DataFrame) -> PairLists:
    """Build both members' friend lists for every pair, including one-sided pairs and self-links."""
    friend_lists, pairs = _build_lists_and_pairs(links)
    list_refs = friend_lists.sizes("user_id", "size").selectExpr(
        "user_id", "user_id AS list", "size"
    )
    pairs_with_refs = join_both_members(
        pairs.select(PAIR_COLUMNS), list_refs, "left", friend_lists.hot_owners
    )
    pages = (
        with_group_position(
            friend_lists.entries("list_id", "friend_id"),
            ["list_id"],
            ["friend_id"],
            "position",
            friend_lists.hot_owners,
        )
        .groupBy("list_id", expr(f"position div {IDS_PER_PAGE} AS page"))
        .agg(expr("sort_array(collect_list(friend_id)) AS friends"))
    )
    return PairLists(pairs_with_refs.fillna(0, ["size_a", "size_b"]), pages)


def _intersect_friend_lists(
    friend_lists: SlicedSets, pairs: DataFrame, one_sided: OneSidedPolicy
) -> DataFrame:
    """Return ``user_a, user_b, items`` with each pair's mutual friends in one or more disjoint chunks."""
    validate_one_sided_policy(one_sided)
    one_sided_pairs = pairs.filter("NOT two_sided")
    if one_sided == "own_list":
        own_lists = friend_lists.slices.selectExpr(
            "owner AS lister", "members AS shared"
        )
        one_sided_pairs = friend_lists.hot_owners.join(
            one_sided_pairs, own_lists, "lister"
        )
    else:
        one_sided_pairs = one_sided_pairs.selectExpr(
            "*", "CAST(array() AS ARRAY<BIGINT>) AS shared"
        )
    chunks = friend_lists.shared(
        pairs.filter("two_sided").select(PAIR_COLUMNS), *PAIR_COLUMNS
    ).unionByName(one_sided_pairs.select(*PAIR_COLUMNS, "shared"))
    return chunks.withColumnRenamed("shared", "items")


def mutual_friend_lists(
    links: DataFrame, one_sided: OneSidedPolicy = "empty"
) -> DataFrame:
    """Return ``user_a, user_b, mutual_friends`` for every pair, with the ids in a single ascending array."""
    chunks = _intersect_friend_lists(*_build_lists_and_pairs(links), one_sided)
    return merge_pieces(chunks).withColumnRenamed("items", "mutual_friends")


def compute_paged_mutual_friends(
    links: DataFrame | ListedPairs, one_sided: OneSidedPolicy = "empty"
) -> PagedLists:
    """Return the lists from :func:`mutual_friend_lists`, split into sorted pages for pairs of hubs."""
    friend_lists, pairs = _build_lists_and_pairs(links)
    return PagedLists.of(
        _intersect_friend_lists(friend_lists, pairs, one_sided), friend_lists.size_bound
    )


def mutual_friend_counts(
    links: DataFrame | ListedPairs, one_sided: OneSidedPolicy = "empty"
) -> DataFrame:
    """Return ``user_a, user_b, two_sided, mutual_count`` for every pair, including zero counts."""
    if isinstance(links, ListedPairs):
        return count_mutual_friends_for_pairs(links.pairs, links.lists, one_sided)
    friend_lists = build_friend_lists(links)
    if friend_lists.member_count <= BROADCAST_ROWS.get(links.sparkSession):
        return count_mutual_friends_for_pairs(
            _derive_pairs(friend_lists), friend_lists, one_sided
        )
    hub_pairs = materialize(
        classify_pairs(friend_lists.long_entries().toDF(*LINK_COLUMNS))
    )
    return count_mutual_friends_for_pairs(
        hub_pairs, friend_lists, one_sided
    ).unionByName(_count_non_hub_pairs(friend_lists, one_sided))


def _count_non_hub_pairs(
    friend_lists: SlicedSets, one_sided: OneSidedPolicy
) -> DataFrame:
    """Classify non-hub pairs and count mutual friends on the joined lists, without shuffling a row per pair."""
    one_sided_count_expr = "size(own)" if one_sided == "own_list" else "0"
    count_expr = f"bigint(if(two_sided, size(array_intersect(own, theirs)), {one_sided_count_expr})) AS mutual_count"
    return (
        friend_lists.short_entries()
        .selectExpr(
            "*",
            "(owner <> member AND array_contains(theirs, owner)) IS TRUE AS two_sided",
        )
        .filter("owner < member OR NOT two_sided")
        .selectExpr(*canonical_pair_exprs("owner", "member"), "two_sided", count_expr)
    )


def get_top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pairs by ``mutual_count`` with their ``position``, breaking ties by ascending user ids."""
    return get_top_k_rows(
        counts.select(*PAIR_COLUMNS, "mutual_count"),
        [desc("mutual_count"), *PAIR_COLUMNS],
        k,
    )


def top_pairs_with_profiles(
    counts: DataFrame, profiles: DataFrame, k: int = 10, as_of: date | None = None
) -> DataFrame:
    """Return the top ``k`` pairs with both members' first name, city and age, in rank order."""
    return enrich_top_pairs(materialize(get_top_pairs(counts, k)), profiles, as_of)


def enrich_top_pairs(
    top_pairs: DataFrame, profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add both members' first name, city and age to a small, materialized set of pairs and sort by ``position``."""
    member_profiles = profiles.join(explode_pair_members(top_pairs), "user_id", "semi")
    return join_pair_profiles(top_pairs, member_profiles, as_of, HotKeys()).orderBy(
        "position"
    )


def get_top_pairs_by_state(
    links: DataFrame, profiles: DataFrame, k: int = 10
) -> DataFrame:
    """Return each state's two-sided resident pairs with ``pair_rank <= k`` by mutual friend count, including ties.

    Ranks come from a per-state histogram of counts, so no task processes a whole state even when many pairs tie.
    """
    friend_lists, pairs = _build_lists_and_pairs(links)
    pairs_with_states = join_both_members(
        pairs.filter("two_sided"),
        get_home_states(profiles),
        "inner",
        friend_lists.hot_owners,
    )
    same_state_pairs = pairs_with_states.filter("state_a = state_b").selectExpr(
        "state_a AS state", *PAIR_COLUMNS
    )
    counts = snapshot(
        friend_lists.count_shared(
            same_state_pairs, *PAIR_COLUMNS, "mutual_count"
        ).filter("mutual_count > 0")
    )
    rank_keys = ["state", "mutual_count"]
    ranks = (
        counts.frame.groupBy(rank_keys)
        .agg(expr("count(*) AS pairs"))
        .selectExpr(
            *rank_keys,
            "1 + sum(pairs) OVER (PARTITION BY state ORDER BY mutual_count DESC) - pairs AS pair_rank",
        )
        .filter(f"pair_rank <= {k}")
    )
    ranked = HotKeys.of(counts.frame, *rank_keys, row_count=counts.rows).join(
        counts.frame, ranks, rank_keys
    )
    return ranked.select("state", *PAIR_COLUMNS, "mutual_count", "pair_rank")


def _build_profile_chunks(
    pairs: DataFrame,
    mutual_friends: DataFrame,
    profiles: DataFrame,
    hot_friends: HotKeys,
) -> DataFrame:
    """Return ``user_a, user_b, items`` with one profile chunk per mutual friend, plus an empty chunk per pair."""
    friend_struct = "struct(friend_id AS user_id, first_name, state, has_profile)"
    profile_chunks = join_friend_states(
        mutual_friends, profiles, hot_friends
    ).selectExpr(*PAIR_COLUMNS, f"array({friend_struct}) AS items")
    return profile_chunks.union(pairs.selectExpr(*PAIR_COLUMNS, "array()"))


def _enrich_mutual_friends(
    pairs: DataFrame, friend_lists: SlicedSets, profiles: DataFrame
) -> DataFrame:
    """Apply :func:`_build_profile_chunks` to the mutual friends of materialized pairs from :func:`classify_pairs`."""
    chunks = friend_lists.shared(
        pairs.filter("two_sided").select(PAIR_COLUMNS), *PAIR_COLUMNS
    )
    mutual_friends = snapshot(
        chunks.selectExpr(*PAIR_COLUMNS, "explode(shared) AS friend_id")
    )
    hot_friends = HotKeys.of(
        mutual_friends.frame, "friend_id", row_count=mutual_friends.rows
    )
    return _build_profile_chunks(pairs, mutual_friends.frame, profiles, hot_friends)


def get_mutual_friend_states(links: DataFrame, profiles: DataFrame) -> PagedLists:
    """Return each pair's mutual friends as ``user_id, first_name, state, has_profile``, in ascending id order."""
    friend_lists, pairs = _build_lists_and_pairs(links)
    return PagedLists.of(
        _enrich_mutual_friends(materialize(pairs), friend_lists, profiles),
        friend_lists.size_bound,
    )


def pair_mutual_friend_states(
    links: DataFrame, profiles: DataFrame, user1: int, user2: int
) -> PagedLists:
    """Return :func:`get_mutual_friend_states` for two users in either order, or no rows if they are not linked."""
    user_a, user_b = sorted((int(user1), int(user2)))
    pair = classify_pairs(filter_pair(links, user_a, user_b))
    mutual_candidates = (
        links.filter(col("user_id").isin(user_a, user_b) & isnotnull("friend_id"))
        .groupBy("friend_id")
        .agg(expr("min(user_id) AS user_a"), expr("max(user_id) AS user_b"))
    )
    # Safe to broadcast: two users produce at most one pair.
    mutual_friends = mutual_candidates.join(
        broadcast(pair.filter("two_sided")), PAIR_COLUMNS, "semi"
    )
    return PagedLists.of(
        _build_profile_chunks(pair, mutual_friends, profiles, HotKeys())
    )


def get_requested_pair_friends(
    requests: DataFrame, links: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return a ``mutual_friends`` array per ``request_id, user1, user2``, as in :func:`get_mutual_friend_states`.

    Each distinct pair is computed only once.
    """
    requested_pairs = get_requested_pairs(requests)
    pairs = materialize(
        classify_pairs(links).join(
            requested_pairs.select(PAIR_COLUMNS).distinct(), PAIR_COLUMNS, "semi"
        )
    )
    members = (
        explode_pair_members(pairs.filter("two_sided")).select("user_id").distinct()
    )
    friend_lists = build_friend_lists(
        HotKeys.of(links, "user_id").join(links, members, "user_id", "semi")
    )
    mutual_friends = merge_pieces(_enrich_mutual_friends(pairs, friend_lists, profiles))
    enriched_requests = HotKeys.of(requested_pairs, *PAIR_COLUMNS).join(
        requested_pairs, mutual_friends, PAIR_COLUMNS
    )
    return enriched_requests.selectExpr(
        "request_id", *PAIR_COLUMNS, "items AS mutual_friends"
    )
