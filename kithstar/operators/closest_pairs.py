"""Find the top-k pairs by mutual friend count without intersecting the friend lists of every pair.

A pair's mutual friend count is bounded by the size of its shorter list, so the search starts with the users who have
the longest lists. The k-th highest count among their pairs is a lower bound on the true k-th highest count, and any
user with a list shorter than that bound can be pruned. The search stops if this prunes all remaining users; otherwise
it expands the candidate set. Friend lists of pruned users are never built or shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kithstar.operators.bloom import KeyFilter
from kithstar.operators.links import LINK_COLUMNS, PAIR_COLUMNS
from kithstar.operators.mutual import (
    OneSidedPolicy,
    validate_one_sided_policy,
    classify_pairs,
    count_mutual_friends_for_pairs,
    get_top_pairs,
)
from kithstar.operators.skew import size_aware_join
from kithstar.operators.sliced_sets import SlicedSets, compute_set_sizes
from kithstar.sources.scratch import Snapshot, materialize, snapshot

# The first pass covers 1 / FIRST_SHARE of the users. Each later pass covers GROWTH times as many, unless the lower
# bound prunes them. This limits the search to three passes, with the earlier ones adding only a fraction of the cost.
FIRST_SHARE, GROWTH = 32, 6

# Number of log-scale buckets per doubling of list size, giving at most 512 buckets.
LEVELS_PER_DOUBLING = 8


class SizeThreshold(NamedTuple):
    """The number of ``users`` whose friend list has at least ``length`` entries."""

    length: int
    users: int


def find_closest_pairs(
    links: DataFrame, k: int = 10, one_sided: OneSidedPolicy = "empty"
) -> DataFrame:
    """Return materialized ``position, user_a, user_b, mutual_count``, equivalent to ``get_top_pairs`` on all counts."""
    return _search_top_pairs(links, k, one_sided, keep_counts=False)[0].frame


def find_closest_pairs_with_ties(
    links: DataFrame, k: int = 10, one_sided: OneSidedPolicy = "empty"
) -> DataFrame:
    """Return ``user_a, user_b, mutual_count, pair_rank`` for the pairs ranked 1 to ``k``, including ties."""
    top_pairs, counts = _search_top_pairs(links, k, one_sided, keep_counts=True)
    ranks = top_pairs.frame.groupBy("mutual_count").agg(
        expr("min(position) + 1 AS pair_rank")
    )
    return size_aware_join(
        counts, ranks, "mutual_count", "inner", top_pairs.rows
    ).select(*PAIR_COLUMNS, "mutual_count", "pair_rank")


def _search_top_pairs(
    links: DataFrame, k: int, one_sided: OneSidedPolicy, keep_counts: bool
) -> tuple[Snapshot, DataFrame]:
    """Return the top ``k`` pairs and counts that include all ties with the k-th. Scans ``links`` on every pass."""
    validate_one_sided_policy(one_sided)
    # Duplicate links overestimate list sizes, which only makes pruning more conservative.
    sizes = compute_set_sizes(links, *LINK_COLUMNS)
    thresholds = list(_iter_size_thresholds(sizes.frame)) or [SizeThreshold(0, 0)]
    target_user_count, lower_bound = max(2 * k, thresholds[-1].users / FIRST_SHARE), 0
    while True:
        threshold = next(
            (
                threshold
                for threshold in thresholds
                if threshold.users >= target_user_count
                or threshold.length <= lower_bound
            ),
            thresholds[-1],
        )
        if threshold == thresholds[-1]:
            friend_lists = SlicedSets.of(links, *LINK_COLUMNS, sizes)
            counts = count_mutual_friends_for_pairs(
                classify_pairs(friend_lists.entries(*LINK_COLUMNS)),
                friend_lists,
                one_sided,
            )
        else:
            counts = _count_pairs_above_threshold(links, sizes, threshold, one_sided)
        counts = materialize(counts) if keep_counts else counts
        top_pairs = snapshot(get_top_pairs(counts, k), lowest="min(mutual_count)")
        lower_bound = top_pairs.metrics["lowest"] if top_pairs.rows == k else 0
        if not k or threshold == thresholds[-1] or threshold.length <= lower_bound:
            return top_pairs, counts
        target_user_count = GROWTH * threshold.users


def _iter_size_thresholds(sizes: DataFrame) -> Iterator[SizeThreshold]:
    """Yield list size thresholds in descending order, with cumulative user counts."""
    histogram = sizes.groupBy(
        expr(f"floor({LEVELS_PER_DOUBLING} * log2(entries))")
    ).agg(F.min("entries"), F.count("*"))
    cumulative_users = 0
    for _, min_size, count in sorted(histogram.collect(), reverse=True):
        cumulative_users += count
        yield SizeThreshold(min_size, cumulative_users)


def _count_pairs_above_threshold(
    links: DataFrame,
    sizes: Snapshot,
    threshold: SizeThreshold,
    one_sided: OneSidedPolicy,
) -> DataFrame:
    """Return exact counts for a superset of the pairs that could have at least ``threshold.length`` mutual friends.

    A Bloom filter false positive passes every check, so that user's list is complete and their counts are also exact.
    """
    candidate_filter = KeyFilter.of(
        sizes.frame.filter(f"entries >= {threshold.length}").select("owner"),
        threshold.users,
    )
    friend_lists = SlicedSets.of(
        candidate_filter.screen(links, "user_id"), *LINK_COLUMNS, sizes
    )
    if one_sided == "empty":
        return count_mutual_friends_for_pairs(
            classify_pairs(
                candidate_filter.screen(
                    friend_lists.entries(*LINK_COLUMNS), "friend_id"
                )
            ),
            friend_lists,
        )
    # A one-sided pair counts the lister's list regardless of the other list's size. Reverse links identify these pairs.
    pairs = classify_pairs(
        friend_lists.entries(*LINK_COLUMNS).union(
            candidate_filter.screen(links, "friend_id").select(LINK_COLUMNS)
        )
    )
    candidate_pairs = candidate_filter.screen(
        candidate_filter.screen(pairs, "lister"), "if(two_sided, user_b, lister)"
    )
    return count_mutual_friends_for_pairs(candidate_pairs, friend_lists, one_sided)
