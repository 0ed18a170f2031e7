"""Upserts into stored data and incremental recomputation after link changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kithstar.operators.links import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    canonical_pair_exprs,
    symmetrise_edges,
    build_friend_lists,
    explode_pair_members,
)
from kithstar.operators.mutual import (
    classify_pairs,
    count_mutual_friends_for_pairs,
    mutual_friend_counts,
)
from kithstar.operators.profiles import join_both_members
from kithstar.operators.rows import get_latest_rows, with_suffix
from kithstar.operators.skew import HotKeys, KeyCounts, lookup, salted_join
from kithstar.operators.sparse import split_by_keys, split_duplicate_candidates
from kithstar.settings import BROADCAST_ROWS, HUB_SIZE
from kithstar.sources.scratch import Snapshot, materialize, snapshot

EFFECTIVE_EVENT = "friend_id IS NOT NULL AND change_type IN ('add', 'remove')"
EVENT_ORDER = ["event_time", "event_id"]

# Estimated number of links involved per changed link: those in the user's friend list, plus their reverse links.
LINKS_PER_FLIP = 20


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each ``review_id``, breaking ties by highest stars, then highest ids.

    Only reviews with multiple versions are shuffled. ``reviews`` is read three times.
    """
    duplicate_candidates, unique_reviews = split_duplicate_candidates(
        reviews, ["review_id"]
    )
    return unique_reviews.union(
        get_latest_rows(
            duplicate_candidates,
            ["review_id"],
            ["reviewed_at", "stars", "user_id", "business_id"],
        )
    )


def classify_upserts(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each incoming row with an ``outcome`` of 'inserted', 'updated' or 'unchanged'.

    Both inputs must have one row per key. Columns missing from ``incoming`` keep their stored values.
    """
    value_columns = [name for name in incoming.columns if name not in keys]
    is_unchanged = " AND ".join(f"{name} <=> {name}_stored" for name in value_columns)
    output_columns = [
        name if name in incoming.columns else f"{name}_stored AS {name}"
        for name in stored.columns
    ]
    outcome_expr = f"CASE WHEN found_stored IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    stored_suffixed = with_suffix(
        stored.selectExpr("*", "true AS found"), "_stored", keys
    )
    return incoming.join(stored_suffixed, list(keys), "left").selectExpr(
        *output_columns, f"{outcome_expr} AS outcome"
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that add or remove a friend."""
    return events.filter(EFFECTIVE_EVENT)


def get_ignored_events(events: DataFrame) -> DataFrame:
    """Return the distinct events with a null ``friend_id`` or an unknown change type."""
    return events.filter(f"({EFFECTIVE_EVENT}) IS NOT TRUE").distinct()


def get_latest_link_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each link, with ``present`` indicating whether the link now exists."""
    link_states = filter_valid_events(events).selectExpr(
        *LINK_COLUMNS, "change_type = 'add' AS present", *EVENT_ORDER
    )
    return get_latest_rows(link_states, LINK_COLUMNS, EVENT_ORDER)


def recount_changed_pairs(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``user_a, user_b, mutual_count`` for pairs that ``changes`` can affect; removed pairs get a null count.

    ``changes`` holds the added and removed links, and ``links`` is the updated graph. A changed link from u to w
    affects the pair (u, w) and the pair of u with each of u's friends who has or had a link to w. So a hub adding one
    friend triggers a few recounts, not one for each of their pairs. A recount probes the longer friend list with the
    ids in the shorter one, so a hub's list is never built.

    Probing costs one row per change and friend. If those rows are too many to broadcast and outnumber the entries of
    the changed lists, all pairs in those lists are recounted instead, at a cost that further changes do not increase.

    For a large batch, ``links`` is computed only once. If the batch involves nearly all links, filtering to the needed
    lists would cost more than it saves, so all lists are built and a few unaffected pairs may also be returned.
    """
    spark = links.sparkSession
    links = links.select(LINK_COLUMNS)
    changes = changes.select(LINK_COLUMNS)
    estimated_link_count = LINKS_PER_FLIP * changes.count()
    if estimated_link_count > BROADCAST_ROWS.get(spark):
        links_snapshot = snapshot(links)
        links = links_snapshot.frame
        if estimated_link_count > links_snapshot.rows:
            return _recount_on_all_lists(links, changes)
    changed_lists = lookup(links, changes.select("user_id"))
    list_sizes = KeyCounts.of(changed_lists, "user_id", "size")
    changes_with_size = snapshot(
        list_sizes.attach(changes),
        questions=f"coalesce(sum(if(size <= {HUB_SIZE.get(spark)}, size, 0)), 0)",
    )
    probe_count = changes_with_size.metrics["questions"]
    if (
        probe_count > BROADCAST_ROWS.get(spark)
        and probe_count > list_sizes.table.agg(F.sum("size")).first()[0]
    ):
        return _recount_by_intersection(
            links, _materialize_pairs(changes.union(changed_lists))
        )
    return _recount_by_probes(
        links,
        _materialize_pairs(
            changes.union(
                _find_affected_friends(
                    links, changes, changed_lists, list_sizes, changes_with_size
                )
            )
        ),
    )


def _materialize_pairs(links: DataFrame) -> DataFrame:
    return materialize(
        links.selectExpr(*canonical_pair_exprs(*LINK_COLUMNS)).distinct()
    )


def _recount_on_all_lists(links: DataFrame, changes: DataFrame) -> DataFrame:
    changed_users = materialize(changes.selectExpr("user_id AS user_a").distinct())
    candidate_pairs, _ = split_by_keys(
        mutual_friend_counts(links).drop("two_sided"),
        changed_users,
        changed_users.toDF("user_b"),
    )
    return candidate_pairs.join(
        changes.selectExpr(*canonical_pair_exprs(*LINK_COLUMNS)).distinct(),
        PAIR_COLUMNS,
        "full",
    )


def _recount_by_intersection(links: DataFrame, affected_pairs: DataFrame) -> DataFrame:
    affected_users = materialize(
        explode_pair_members(affected_pairs).select("user_id").distinct()
    )
    friend_lists = build_friend_lists(materialize(lookup(links, affected_users)))
    pairs = materialize(
        affected_pairs.join(
            classify_pairs(friend_lists.entries(*LINK_COLUMNS)), PAIR_COLUMNS, "left"
        )
    )
    removed_pairs = pairs.filter("two_sided IS NULL").selectExpr(*PAIR_COLUMNS, "NULL")
    return (
        count_mutual_friends_for_pairs(pairs, friend_lists)
        .select(*PAIR_COLUMNS, "mutual_count")
        .union(removed_pairs)
    )


def _recount_by_probes(links: DataFrame, affected_pairs: DataFrame) -> DataFrame:
    friend_lists = lookup(links, explode_pair_members(affected_pairs).select("user_id"))
    pairs = materialize(
        classify_pairs(
            lookup(
                links,
                symmetrise_edges(affected_pairs, *PAIR_COLUMNS).toDF(*LINK_COLUMNS),
            )
        )
    )
    list_sizes = KeyCounts.of(friend_lists, "user_id", "size")
    oriented_pairs = join_both_members(
        pairs.filter("two_sided"), list_sizes.table, "inner", list_sizes.hot
    ).selectExpr(
        "if(size_a <= size_b, user_a, user_b) AS shorter",
        "if(size_a <= size_b, user_b, user_a) AS user_id",
    )
    short_lists = lookup(links, oriented_pairs.selectExpr("shorter AS user_id")).toDF(
        "shorter", "friend_id"
    )
    probes = snapshot(list_sizes.hot.join(short_lists, oriented_pairs, "shorter"))
    hot_probe_keys = HotKeys.of(probes.frame, *LINK_COLUMNS, row_count=probes.rows)
    mutual_friends = hot_probe_keys.join(
        probes.frame, lookup(links, probes.frame.select(LINK_COLUMNS)), LINK_COLUMNS
    )
    return (
        mutual_friends.selectExpr(
            *canonical_pair_exprs("shorter", "user_id"), "1L AS shared"
        )
        .union(pairs.selectExpr(*PAIR_COLUMNS, "0L"))
        .union(affected_pairs.selectExpr(*PAIR_COLUMNS, "NULL"))
        .groupBy(PAIR_COLUMNS)
        .agg(expr("sum(shared) AS mutual_count"))
    )


def _find_affected_friends(
    links: DataFrame,
    changes: DataFrame,
    friend_lists: DataFrame,
    list_sizes: KeyCounts,
    changes_with_size: Snapshot,
) -> DataFrame:
    """For each changed link from u to w, pair u with each of their friends who links, or just stopped linking, to w.

    For non-hub users, each friend is probed individually. Only a change to a hub's own list scans for links to w.
    """
    hub_size = HUB_SIZE.get(links.sparkSession)
    current_or_removed_links = (
        links.select(LINK_COLUMNS).union(changes).toDF("witness", "friend_id")
    )
    friend_lists = friend_lists.toDF("user_id", "witness")
    probes = materialize(
        list_sizes.hot.join(
            friend_lists,
            changes_with_size.frame.filter(f"size <= {hub_size}"),
            "user_id",
            other_rows=changes_with_size.rows,
        )
    )
    non_hub_matches = salted_join(
        probes,
        lookup(
            current_or_removed_links, probes.select(current_or_removed_links.columns)
        ),
        current_or_removed_links.columns,
        "semi",
    ).select(friend_lists.columns)
    if list_sizes.largest <= hub_size:
        return non_hub_matches
    hub_changes = changes_with_size.frame.filter(f"size > {hub_size}")
    inbound_links = materialize(
        lookup(current_or_removed_links, hub_changes.select("friend_id"))
    )
    return non_hub_matches.union(
        lookup(
            friend_lists,
            salted_join(inbound_links, hub_changes, "friend_id").select(
                friend_lists.columns
            ),
        )
    )


def compute_friend_age_totals(signed_links: DataFrame, ages: DataFrame) -> DataFrame:
    """Return ``user_id, friend_count, aged_friends, age_sum``, weighting each link by its ``sign`` of 1 or -1."""
    return (
        salted_join(
            signed_links,
            ages.withColumnRenamed("user_id", "friend_id"),
            "friend_id",
            "left",
        )
        .groupBy("user_id")
        .agg(
            expr("sum(sign) AS friend_count"),
            expr("sum(if(age IS NULL, 0, sign)) AS aged_friends"),
            expr("sum(sign * coalesce(age, 0)) AS age_sum"),
        )
    )
