"""Friend link history: validity intervals and point-in-time mutual friend counts for add events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from kithstar.operators.changes import filter_valid_events
from kithstar.operators.links import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    canonical_pair_exprs,
    deduplicate_links,
    build_friend_lists,
)
from kithstar.operators.ranking import with_group_position, with_running_total
from kithstar.operators.skew import HotKeys, many_to_many_join
from kithstar.sources.scratch import materialize, snapshot

# Sort key for events. Stored links have nulls in these columns, so they sort before all events.
EVENT_ORDER_COLUMNS = ["event_time", "event_id"]


def compute_link_changes(stored_links: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``user_id, friend_id, event_time, event_id, sign`` each time a link is added (1) or removed (-1).

    An event is a state change if it differs from the link's previous event. That event is found by joining on sequence
    number, which scales to any number of events per link.
    """
    signed_events = (
        filter_valid_events(events)
        .selectExpr(
            *LINK_COLUMNS,
            *EVENT_ORDER_COLUMNS,
            "if(change_type = 'add', 1, -1) AS sign",
        )
        .distinct()
    )
    initial_state = (
        deduplicate_links(stored_links)
        .selectExpr(*LINK_COLUMNS, "timestamp(NULL)", "bigint(NULL)", "1")
        .toDF(*signed_events.columns)
    )
    sequenced_events = materialize(
        with_group_position(
            signed_events,
            LINK_COLUMNS,
            EVENT_ORDER_COLUMNS,
            "turn",
            HotKeys.of(events, *LINK_COLUMNS),
        )
    )
    previous_state = sequenced_events.selectExpr(
        *LINK_COLUMNS, "turn + 1 AS turn", "sign AS earlier"
    ).union(initial_state.selectExpr(*LINK_COLUMNS, "0", "1"))
    state_changes = sequenced_events.join(
        previous_state, [*LINK_COLUMNS, "turn"], "left"
    ).filter("sign <> coalesce(earlier, -1)")
    return materialize(initial_state.union(state_changes.select(signed_events.columns)))


def link_history(stored_links: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``user_id, friend_id, period_no, valid_from, valid_to`` for each validity interval of each link.

    ``valid_from`` is null for a stored link's first interval, and ``valid_to`` is null for an open interval.
    """
    link_changes = compute_link_changes(stored_links, events)
    return (
        with_group_position(
            link_changes,
            LINK_COLUMNS,
            EVENT_ORDER_COLUMNS,
            "turn",
            HotKeys.of(events, *LINK_COLUMNS),
        )
        .groupBy(*LINK_COLUMNS, expr("turn div 2 AS period_no"))
        .agg(
            expr("max(if(sign > 0, event_time, NULL)) AS valid_from"),
            expr("max(if(sign < 0, event_time, NULL)) AS valid_to"),
        )
    )


def get_links_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the links from :func:`link_history` that are active after all events up to and including ``as_of``."""
    has_started, has_ended = (
        col(column) <= as_of for column in ("valid_from", "valid_to")
    )
    return history.filter(
        coalesce(has_started, lit(True)) & ~coalesce(has_ended, lit(False))
    ).select(LINK_COLUMNS)


def count_mutual_friends_at_add(
    stored_links: DataFrame, events: DataFrame
) -> DataFrame:
    """Return both friend list sizes and the ``mutual_count`` just before each add event, excluding self-links.

    All three metrics are running totals of link changes, evaluated at the add event. This avoids recounting when a pair
    has repeated adds, and a hub's list is only probed for ids that the other user has ever listed.
    """
    link_changes = compute_link_changes(stored_links, events)
    add_events = materialize(
        events.filter("change_type = 'add' AND user_id <> friend_id")
        .select(*LINK_COLUMNS, *EVENT_ORDER_COLUMNS)
        .distinct()
    )
    size_lookups = add_events.selectExpr(
        "stack(2, user_id, 'user_list_size', friend_id, 'friend_list_size') AS (user_id, name)",
        *EVENT_ORDER_COLUMNS,
    )
    list_sizes = _sum_prior_changes(
        size_lookups, link_changes.drop("friend_id"), ["user_id"]
    )

    pair_lookups = add_events.selectExpr(
        *canonical_pair_exprs(*LINK_COLUMNS),
        "'mutual_count' AS name",
        *EVENT_ORDER_COLUMNS,
    )
    mutual_candidates = build_friend_lists(link_changes).shared(
        pair_lookups.select(PAIR_COLUMNS).distinct(), *PAIR_COLUMNS
    )
    candidate_links = mutual_candidates.selectExpr(
        *PAIR_COLUMNS, "explode(shared) AS friend_id"
    ).selectExpr("*", "explode(array(user_a, user_b)) AS user_id")
    candidate_changes = snapshot(
        many_to_many_join(materialize(candidate_links), link_changes, LINK_COLUMNS)
    )
    group_keys = [*PAIR_COLUMNS, "friend_id"]
    active_link_counts = with_running_total(
        candidate_changes.frame,
        group_keys,
        [*EVENT_ORDER_COLUMNS, "user_id"],
        "sign",
        "listers",
        HotKeys.of(
            candidate_changes.frame, *group_keys, row_count=candidate_changes.rows
        ),
    )
    mutual_changes = active_link_counts.filter(
        "listers = 2 OR listers - sign = 2"
    ).select(*PAIR_COLUMNS, *EVENT_ORDER_COLUMNS, "sign")

    metric_names = ["mutual_count", "user_list_size", "friend_list_size"]
    grouped_metrics = list_sizes.union(
        _sum_prior_changes(pair_lookups, mutual_changes, PAIR_COLUMNS)
    ).groupBy("event_id")
    event_metrics = grouped_metrics.agg(
        *[
            expr(f"max(if(name = '{name}', total, NULL)) AS {name}")
            for name in metric_names
        ]
    )
    return add_events.join(event_metrics, "event_id").select(
        "event_id", *LINK_COLUMNS, *metric_names
    )


def _sum_prior_changes(
    lookups: DataFrame, changes: DataFrame, keys: list[str]
) -> DataFrame:
    """Return ``event_id, name, total`` for each lookup row, summing ``sign`` over earlier changes with the same key."""
    # A key's stored links all precede every lookup, so they can be pre-aggregated into one row.
    net_changes = changes.groupBy(*keys, *EVENT_ORDER_COLUMNS).agg(
        expr("sum(sign) AS sign")
    )
    timeline = snapshot(
        net_changes.unionByName(
            lookups.withColumn("sign", lit(0)), allowMissingColumns=True
        )
    )
    hot_keys = HotKeys.of(timeline.frame, *keys, row_count=timeline.rows)
    totals = with_running_total(
        timeline.frame,
        keys,
        [*EVENT_ORDER_COLUMNS, isnull("name")],
        "sign",
        "total",
        hot_keys,
    )
    return totals.filter("name IS NOT NULL").select("event_id", "name", "total")
