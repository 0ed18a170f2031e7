"""Streaming jobs over friend events. Events may be late, out of order or duplicated."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kithstar import schemas
from kithstar.functions.dates import period_number
from kithstar.jobs.ledger import FriendAgeTable, LinkLedger, MutualCountTable
from kithstar.operators import activity
from kithstar.operators.changes import filter_valid_events
from kithstar.operators.links import PAIR_COLUMNS
from kithstar.operators.profiles import with_age
from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import materialize, scratch_scope, snapshot
from kithstar.streaming.job import StreamJob


class _LedgerJob(StreamJob):
    """Applies each micro-batch to a ledger seeded with the stored links and updates one derived table from it."""

    def _open(
        self, initial_links: DataFrame, derived_table: FriendAgeTable | MutualCountTable
    ) -> None:
        self.ledger, self.follower = (
            LinkLedger(self.spark, f"{self.folder}/links"),
            derived_table,
        )
        with scratch_scope():
            self.ledger.seed(initial_links)
            derived_table.follow(self.ledger)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.ledger.apply(batch, version=batch_id + 1)
        self.follower.follow(self.ledger)


class FriendAges(_LedgerJob):
    """Maintains each user's friend count and average friend age, with ages computed on the ``as_of`` date.

    Ages are snapshotted on the job's first start, so removing a friend subtracts the same age that was added.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_links: DataFrame,
        profiles: DataFrame,
        as_of: date,
    ) -> None:
        super().__init__(spark, folder)
        ages = self.fixed_table(
            "ages", with_age(profiles, as_of).select("user_id", "age")
        )
        self._open(initial_links, FriendAgeTable(spark, f"{folder}/users", ages))

    def result(self) -> DataFrame:
        return self.follower.read()


class MutualCounts(_LedgerJob):
    """Maintains the mutual friend count for each pair of users."""

    def __init__(
        self, spark: SparkSession, folder: str, initial_links: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._open(initial_links, MutualCountTable(spark, f"{folder}/counts"))

    def result(self) -> DataFrame:
        return self.follower.table.read()


class FriendConfirmations(StreamJob):
    """Matches each add event with the first reciprocal add that follows it in the ``within`` window.

    A late add can replace a match that was already emitted, which a stream-stream join cannot express. Adds are
    therefore stored by period and pair, and each batch recomputes the matches in its own and adjacent periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = activity.RECIPROCATION_WINDOW,
    ) -> None:
        super().__init__(spark, folder)
        self.within = within
        add_schema = "event_id BIGINT, user_id BIGINT, friend_id BIGINT"
        history_schema = f"user_a BIGINT, user_b BIGINT, period BIGINT, {add_schema}, event_time TIMESTAMP"
        self.adds = self.table(
            "adds", history_schema, "period", *PAIR_COLUMNS, "event_id"
        )
        self.answers = self.table(
            "answers",
            f"{add_schema}, answer_event_id BIGINT, wait_seconds BIGINT",
            "event_id",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_adds = activity.get_friend_adds(batch).withColumn(
            "period", period_number("event_time", self.within)
        )
        self.adds.commit(batch_id, new_adds)
        lookup_keys = self.adds.changes(batch_id).selectExpr(
            "explode(sequence(period - 1, period + 1)) AS period", *PAIR_COLUMNS
        )
        affected_adds = materialize(self.adds.read(batch_id, matching=lookup_keys))
        self.answers.commit(
            batch_id, activity.match_reciprocal_adds(affected_adds, self.within)
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class FriendingSessions(StreamJob):
    """Groups each user's friend events into sessions that end after inactivity longer than ``gap``.

    Spark's session windows emit a session only once the watermark closes it. This job also emits open sessions, and
    a late event can still merge two sessions: each batch recomputes only the sessions that its events affect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = activity.SESSION_GAP
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        events_schema = f"{schemas.FRIEND_EVENTS}, slot BIGINT"
        sessions_schema = (
            "user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, "
            "add_count BIGINT, remove_count BIGINT, distinct_friends BIGINT"
        )
        self.events = self.table("events", events_schema, "slot", "user_id", "event_id")
        self.sessions = self.table("sessions", sessions_schema, "user_id", "started_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.events.commit(batch_id, activity.assign_time_slots(batch, self.gap))
        new_events = self.events.changes(batch_id)
        new_intervals = activity.compute_slot_intervals(new_events).selectExpr(
            "*", "true AS is_new"
        )
        previous_sessions = self.sessions.read(
            batch_id - 1, matching=new_events.select("user_id")
        )
        previous_intervals = previous_sessions.selectExpr(
            "user_id", "started_at", "ended_at", "false AS is_new"
        )
        intervals = materialize(
            activity.merge_intervals(
                new_intervals.unionByName(previous_intervals), self.gap
            )
        )

        affected_sessions = (
            intervals.groupBy("user_id", expr("session_start AS started_at"))
            .agg(expr("max(ended_at) AS ended_at"), expr("bool_or(is_new) AS has_news"))
            .filter("has_news")
        )
        slots = activity.explode_session_slots(affected_sessions, self.gap)
        events = snapshot(
            self.events.read(batch_id, matching=slots.select("slot", "user_id"))
        )
        hot_keys = HotKeys.of(events.frame, "user_id", "slot", row_count=events.rows)
        obsolete_keys = intervals.filter(
            "NOT is_new AND started_at <> session_start"
        ).select("user_id", "started_at")
        updated_sessions = activity.aggregate_sessions(events.frame, slots, hot_keys)
        changes = updated_sessions.unionByName(obsolete_keys, allowMissingColumns=True)
        self.sessions.commit(batch_id, changes, delete_where="ended_at IS NULL")

    def result(self) -> DataFrame:
        return self.sessions.read()
