"""Tests for the mutual friend operators on graphs with edge cases."""

import pytest

from kithstar.functions.text import format_friend_list
from kithstar.operators import mutual
from kithstar.operators.links import explode_adjacency
from tests.support import collect_by_key, rows

# Covers a one-sided link, a friend with no adjacency list, a self-loop and a duplicate friend.
LISTS = {
    1: [2, 3],
    2: [3],
    3: [1, 2],
    12: [11],
    21: [21, 22],
    22: [21],
    31: [32, 33, 33],
    32: [31],
    33: [31],
}
TWO_SIDED = {(1, 3): [2], (2, 3): [], (21, 22): [21], (31, 32): [], (31, 33): []}
ONE_SIDED = {(1, 2): [2, 3], (11, 12): [11], (21, 21): [21, 22]}


def build_links_df(spark, adjacency):
    return explode_adjacency(
        spark.createDataFrame(
            list(adjacency.items()), "user_id BIGINT, friends ARRAY<BIGINT>"
        )
    )


@pytest.mark.parametrize("one_sided", ["empty", "own_list"])
def test_one_sided_pairs_follow_configured_policy(spark, one_sided):
    expected = TWO_SIDED | {
        pair: friends if one_sided == "own_list" else []
        for pair, friends in ONE_SIDED.items()
    }
    assert (
        collect_by_key(
            mutual.mutual_friend_lists(build_links_df(spark, LISTS), one_sided), 2
        )
        == expected
    )
    counts = collect_by_key(
        mutual.mutual_friend_counts(build_links_df(spark, LISTS), one_sided), 2
    )
    assert counts == {
        pair: (pair in TWO_SIDED, len(mutual_friends))
        for pair, mutual_friends in expected.items()
    }


def test_unknown_one_sided_policy_raises(spark):
    with pytest.raises(ValueError, match="one_sided"):
        mutual.mutual_friend_lists(build_links_df(spark, LISTS), "both")


@pytest.mark.parametrize(
    ("users", "expected"),
    [
        ((10, 2), [(2, 10, "[Al:Ohio,null,Al:Ohio,:]")]),
        ((2, 7), [(2, 7, "[]")]),
        ((7, 7), [(7, 7, "[]")]),
        ((7, 10), []),
    ],
)
def test_mutual_friend_states_are_returned_only_for_linked_pairs(
    spark, users, expected
):
    links_df = build_links_df(
        spark, {2: [10, 3, 4, 5, 11], 10: [11, 5, 4, 3, 2], 7: [2, 3, 7]}
    )
    profile_rows = [(3, "Al", "Ohio"), (5, "Al", "Ohio"), (11, None, None)]
    profiles_df = spark.createDataFrame(
        profile_rows, "user_id BIGINT, first_name STRING, state STRING"
    )
    pair_df = mutual.pair_mutual_friend_states(links_df, profiles_df, *users).whole(
        "mutual_friends"
    )
    assert (
        rows(pair_df.withColumn("mutual_friends", format_friend_list("mutual_friends")))
        == expected
    )
