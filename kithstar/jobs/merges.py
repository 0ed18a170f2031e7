"""Jobs that incrementally merge deliveries and event logs into versioned tables.

On first use, a table is seeded from the stored Parquet data, which is never modified. Each merge then writes only the
changed rows as a new version, so an interrupted run leaves the previous version readable and reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from kithstar import schemas
from kithstar.jobs.ledger import LinkLedger, MutualCountTable
from kithstar.operators.changes import (
    get_latest_reviews,
    get_ignored_events,
    classify_upserts,
)
from kithstar.operators.profiles import get_latest_profiles
from kithstar.operators.rows import get_latest_rows
from kithstar.operators.skew import lookup
from kithstar.operators.sparse import split_by_keys
from kithstar.sources import layouts
from kithstar.sources.delivery import TextLoader
from kithstar.sources.keyed_table import KeyedTable
from kithstar.sources.quarantine import get_quarantine_path, set_aside
from kithstar.sources.scratch import materialize


def upsert_profiles(
    spark: SparkSession, stored: str, delivery: str, table: str, *, strict: bool = False
) -> DataFrame:
    """Upsert profiles from text, using the last line per user, and return all profiles with their ``outcome``."""
    updates = TextLoader.beside(spark, table, strict).profiles(delivery)
    profiles = KeyedTable(spark, table, schemas.PROFILE_VALUES, ["user_id"])
    profiles.seed(lambda: get_latest_profiles(spark.read.parquet(stored)))
    return _upsert(profiles, updates)


def upsert_reviews(
    spark: SparkSession, stored: str, delivery: str, table: str, *, strict: bool = False
) -> DataFrame:
    """Upsert new and corrected reviews from text, and return all reviews with their ``outcome``."""
    valid_lines = TextLoader.beside(spark, table, strict).good_lines(
        delivery, layouts.REVIEWS
    )
    reviews = KeyedTable(spark, table, schemas.REVIEWS, ["review_id"])
    reviews.seed(lambda: get_latest_reviews(spark.read.parquet(stored)))
    return _upsert(
        reviews,
        get_latest_rows(valid_lines, ["review_id"], ["line_no"]).drop("line_no"),
    )


def merge_friend_events(
    spark: SparkSession, stored: str, events: str, table: str
) -> DataFrame:
    """Apply a log of friend add and remove events to the links table, and return the resulting links."""
    ledger = _open_ledger(spark, stored, table)
    return ledger.links(_apply_event_log(ledger, events))


def refresh_mutual_counts(
    spark: SparkSession, stored: str, events: str, links_table: str, counts_table: str
) -> DataFrame:
    """Apply a friend event log, refresh the stored mutual friend counts, and return the counts that changed."""
    ledger = _open_ledger(spark, stored, links_table)
    counts = MutualCountTable(spark, counts_table)
    counts.follow(ledger)
    version = _apply_event_log(ledger, events)
    counts.follow(ledger)
    return counts.changes(version)


def _upsert(table: KeyedTable, updates: DataFrame) -> DataFrame:
    keys = list(table.keys)
    existing = table.read()
    updates = materialize(updates)
    candidates, unmatched = split_by_keys(existing, updates.select(keys))
    outcomes = materialize(
        classify_upserts(lookup(candidates, updates.select(keys)), updates, keys)
    )
    table.commit(
        table.next_version, outcomes.filter("outcome <> 'unchanged'").drop("outcome")
    )
    retained = candidates.join(outcomes, keys, "anti").unionByName(unmatched)
    return retained.selectExpr("*", "'kept' AS outcome").unionByName(outcomes)


def _open_ledger(spark: SparkSession, stored: str, table: str) -> LinkLedger:
    ledger = LinkLedger(spark, table)
    ledger.seed(spark.read.schema(schemas.FRIEND_LINKS).parquet(stored))
    return ledger


def _apply_event_log(ledger: LinkLedger, events: str) -> int:
    """Quarantine ignored events, commit the rest as a new version, and return the version number."""
    spark = ledger.table.spark
    version = ledger.table.next_version
    event_log = spark.read.schema(schemas.FRIEND_EVENTS).parquet(events)
    set_aside(
        get_ignored_events(event_log),
        get_quarantine_path(ledger.table.folder),
        "friend_events",
    )
    ledger.apply(event_log, version)
    return version
