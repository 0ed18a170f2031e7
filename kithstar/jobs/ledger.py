"""A versioned table of the current friend links, and derived tables maintained incrementally from its changes.

A derived table reuses the ledger's version numbers and applies any versions that it is missing. The tables therefore
need no shared transaction: if a run stops between two writes, the next run catches up.
"""

from pyspark.sql import DataFrame, SparkSession

from kithstar.operators.changes import (
    EVENT_ORDER,
    get_latest_link_events,
    compute_friend_age_totals,
    recount_changed_pairs,
)
from kithstar.operators.links import LINK_COLUMNS, PAIR_COLUMNS, deduplicate_links
from kithstar.operators.mutual import mutual_friend_counts
from kithstar.operators.rows import sorts_after, with_suffix
from kithstar.operators.skew import lookup
from kithstar.sources.keyed_table import KeyedTable
from kithstar.sources.scratch import materialize

LINK_STATES = "user_id BIGINT, friend_id BIGINT, present BOOLEAN, was_present BOOLEAN, event_time TIMESTAMP, event_id BIGINT"
PAIR_COUNTS = "user_a BIGINT, user_b BIGINT, mutual_count BIGINT"
FRIEND_AGE_TOTALS = (
    "user_id BIGINT, friend_count BIGINT, aged_friends BIGINT, age_sum BIGINT"
)


class LinkLedger:
    """Every link with its latest event. Removed links remain as tombstones, so a late add cannot restore them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, LINK_STATES, LINK_COLUMNS)

    def seed(self, initial_links: DataFrame) -> None:
        """Initialise a new ledger from existing links."""
        default_exprs = [
            "true AS present",
            "false AS was_present",
            "NULL AS event_time",
            "NULL AS event_id",
        ]
        self.table.seed(
            lambda: deduplicate_links(initial_links).selectExpr(
                *LINK_COLUMNS, *default_exprs
            )
        )

    def apply(self, events: DataFrame, version: int) -> None:
        """Upsert the latest event for each link if it is newer than the stored one."""
        latest_events = materialize(get_latest_link_events(events))
        existing = with_suffix(
            self.table.read(version - 1, matching=latest_events.select(LINK_COLUMNS)),
            "_old",
            LINK_COLUMNS,
        )
        upserts = latest_events.join(existing, LINK_COLUMNS, "left").filter(
            sorts_after(EVENT_ORDER, "_old")
        )
        self.table.commit(
            version,
            upserts.selectExpr(
                *latest_events.columns, "present_old IS TRUE AS was_present"
            ),
        )

    def links(self, version: int | None = None) -> DataFrame:
        """Return ``user_id, friend_id, added_at`` for active links; ``added_at`` is null if a link has no event."""
        return (
            self.table.read(version)
            .filter("present")
            .selectExpr(*LINK_COLUMNS, "event_time AS added_at")
        )

    def flips(self, version: int) -> DataFrame:
        """Return the links that were added (``sign`` 1) or removed (-1) in a version."""
        changed = self.table.changes(version).filter("present <> was_present")
        return changed.selectExpr(*LINK_COLUMNS, "if(present, 1, -1) AS sign")


class MutualCountTable:
    """Incrementally maintained mutual friend count for every pair."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, PAIR_COUNTS, PAIR_COLUMNS)

    def follow(self, ledger: LinkLedger) -> None:
        """Count all pairs on the first run, then recount only the pairs that each new ledger version can affect."""
        latest_version = ledger.table.next_version - 1
        self.table.seed(
            lambda: mutual_friend_counts(ledger.links(latest_version)).drop(
                "two_sided"
            ),
            latest_version,
        )
        for version in range(self.table.next_version, latest_version + 1):
            recounted = materialize(
                recount_changed_pairs(ledger.links(version), ledger.flips(version))
            )
            changed = self._with_old_count(recounted, version).filter(
                "NOT old_count <=> mutual_count"
            )
            self.table.commit(
                version, changed.drop("old_count"), delete_where="mutual_count IS NULL"
            )

    def changes(self, version: int) -> DataFrame:
        """Return the pairs changed in a version, with ``old_count`` and ``new_count`` (null if the pair is absent)."""
        changed = self._with_old_count(self.table.changes(version), version)
        return changed.selectExpr(
            *PAIR_COLUMNS, "old_count", "mutual_count AS new_count"
        )

    def _with_old_count(self, pairs: DataFrame, version: int) -> DataFrame:
        previous_counts = self.table.read(
            version - 1, matching=pairs.select(PAIR_COLUMNS)
        )
        return pairs.join(
            previous_counts.withColumnRenamed("mutual_count", "old_count"),
            PAIR_COLUMNS,
            "left",
        )


class FriendAgeTable:
    """Every user's friend count and mean friend age. The ``user_id, age`` rows of ``ages`` must never change."""

    def __init__(self, spark: SparkSession, folder: str, ages: DataFrame) -> None:
        self.table = KeyedTable(spark, folder, FRIEND_AGE_TOTALS, ["user_id"])
        self.ages = ages

    def follow(self, ledger: LinkLedger) -> None:
        """Update the totals with the friends added and removed in each new ledger version."""
        for version in range(self.table.next_version, ledger.table.next_version):
            changes = ledger.flips(version)
            deltas = compute_friend_age_totals(
                changes, lookup(self.ages, changes.selectExpr("friend_id AS user_id"))
            )
            totals = self.table.plus(materialize(deltas), version - 1)
            self.table.commit(version, totals, delete_where="friend_count = 0")

    def read(self) -> DataFrame:
        """Return ``user_id, friend_count, avg_friend_age``; the mean is truncated, or null if no ages are known."""
        avg_age_expr = "age_sum div nullif(aged_friends, 0) AS avg_friend_age"
        return self.table.read().selectExpr("user_id", "friend_count", avg_age_expr)
