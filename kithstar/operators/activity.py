"""Reciprocation analysis and sessionisation of friend events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, sequence

from kithstar.functions.dates import to_microseconds, period_number
from kithstar.operators.changes import EVENT_ORDER, filter_valid_events
from kithstar.operators.links import LINK_COLUMNS, PAIR_COLUMNS, canonical_pair_exprs
from kithstar.operators.ranking import with_group_position
from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import materialize

RECIPROCATION_WINDOW = timedelta(hours=168)
SESSION_GAP = timedelta(minutes=30)


def get_friend_adds(events: DataFrame) -> DataFrame:
    """Return ``user_a, user_b, event_id, user_id, friend_id, event_time`` per distinct add, excluding self-adds."""
    adds = events.filter("change_type = 'add' AND friend_id <> user_id")
    return adds.selectExpr(
        *canonical_pair_exprs(*LINK_COLUMNS), "event_id", *LINK_COLUMNS, "event_time"
    ).distinct()


def match_reciprocal_adds(
    adds: DataFrame, max_wait: timedelta = RECIPROCATION_WINDOW
) -> DataFrame:
    """Match each add from :func:`get_friend_adds` to the next add in the opposite direction, within ``max_wait``.

    Adds are numbered per pair and per direction. The difference counts the earlier adds in the opposite direction,
    which is the position of the reciprocal add. This allows an equi-join, however often two users add each other.
    """
    hot_pairs = HotKeys.of(adds, *PAIR_COLUMNS)
    numbered_by_pair = with_group_position(
        adds, PAIR_COLUMNS, EVENT_ORDER, "pair_turn", hot_pairs
    )
    numbered = with_group_position(
        numbered_by_pair, [*PAIR_COLUMNS, "user_id"], EVENT_ORDER, "turn", hot_pairs
    )
    requests = numbered.selectExpr(
        "event_id", *LINK_COLUMNS, "event_time", "pair_turn - turn AS turn"
    )
    responses = numbered.selectExpr(
        "friend_id AS user_id",
        "user_id AS friend_id",
        "turn",
        "event_id AS answer_event_id",
        "event_time AS answered_at",
    )
    hot_join_keys = (
        HotKeys.of(requests, *LINK_COLUMNS, "turn") if hot_pairs else HotKeys()
    )
    wait_micros = "(unix_micros(answered_at) - unix_micros(event_time))"
    return (
        hot_join_keys.join(requests, responses, [*LINK_COLUMNS, "turn"])
        .filter(f"{wait_micros} <= {to_microseconds(max_wait)}")
        .selectExpr(
            "event_id",
            *LINK_COLUMNS,
            "answer_event_id",
            f"{wait_micros} div 1000000 AS wait_seconds",
        )
    )


def compute_reciprocation_rates(
    events: DataFrame, max_wait: timedelta = RECIPROCATION_WINDOW
) -> DataFrame:
    """Compute each user's add count, reciprocation rate and mean wait. Many adds with a low rate suggest spam."""
    adds = materialize(get_friend_adds(events))
    reciprocated = match_reciprocal_adds(adds, max_wait).select(
        "event_id", "wait_seconds"
    )
    return (
        adds.join(reciprocated, "event_id", "left")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS add_count"),
            expr("count(wait_seconds) / count(*) AS answered_share"),
            expr("avg(wait_seconds) AS avg_wait_seconds"),
        )
    )


def assign_time_slots(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Deduplicate valid events and add ``slot``, a time bucket so short that a user's events in it share a session."""
    return (
        filter_valid_events(events)
        .distinct()
        .withColumn("slot", period_number("event_time", gap))
    )


def compute_slot_intervals(slotted_events: DataFrame) -> DataFrame:
    """Return ``user_id, started_at, ended_at`` per slot. Rows per user are bounded by time range, not event volume."""
    bounds = [
        expr("min(event_time) AS started_at"),
        expr("max(event_time) AS ended_at"),
    ]
    return slotted_events.groupBy("user_id", "slot").agg(*bounds).drop("slot")


def merge_intervals(intervals: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``session_start`` to possibly overlapping intervals. Inactivity longer than ``gap`` starts a new session."""
    window_spec = "PARTITION BY user_id ORDER BY started_at, ended_at"
    previous_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_same_session = f"unix_micros(started_at) - unix_micros({previous_end}) <= {to_microseconds(gap)}"
    return intervals.selectExpr(
        "*", f"if({is_same_session}, NULL, started_at) AS opening"
    ).selectExpr(
        *intervals.columns, f"max(opening) OVER ({window_spec}) AS session_start"
    )


def explode_session_slots(
    sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Explode each session into one row per ``slot`` that it overlaps."""
    slots = sequence(period_number("started_at", gap), period_number("ended_at", gap))
    return sessions.withColumn("slot", explode(slots))


def aggregate_sessions(
    slotted_events: DataFrame, session_slots: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Count the adds, removes and distinct friends for each session from :func:`explode_session_slots`."""
    return (
        hot_keys.join(slotted_events, session_slots, ["user_id", "slot"])
        .groupBy("user_id", "started_at", "ended_at")
        .agg(
            expr("count_if(change_type = 'add') AS add_count"),
            expr("count_if(change_type = 'remove') AS remove_count"),
            expr("count(DISTINCT friend_id) AS distinct_friends"),
        )
    )
