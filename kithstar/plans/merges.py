"""Queries that merge incoming data and the event log into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.jobs import merges, moderation, upkeep
from kithstar.operators import history
from kithstar.operators.links import diff_links
from kithstar.plans.inputs import load_links
from kithstar.plans.network import DUPLICATE_PROFILES_SQL
from kithstar.plans.shared_sql import WITH_CHANGES, WITH_FRIENDS
from kithstar.sources.delivery import TextLoader
from kithstar.sources.scratch import new_folder
from kithstar.sources.tables import DeliveryPaths, read_tables, table_path


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming profiles into the stored profiles."""
    stored_path = table_path(data_dir, "profiles")
    incoming_path = DeliveryPaths.of(data_dir).profiles
    return merges.upsert_profiles(
        spark, stored_path, incoming_path, new_folder(spark, "profiles")
    )


UPSERT_PROFILES_SQL = f"""{WITH_CHANGES}
SELECT *, 'inserted' AS outcome FROM delivered_users ANTI JOIN users USING (user_id)
UNION ALL SELECT *, 'kept' FROM users ANTI JOIN delivered_users USING (user_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM delivered_users INTERSECT FROM users)
UNION ALL SELECT *, 'updated' FROM (FROM delivered_users EXCEPT FROM users) SEMI JOIN users USING (user_id)"""


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming reviews into the stored reviews, keeping the latest row per review."""
    stored_path = table_path(data_dir, "reviews")
    incoming_path = DeliveryPaths.of(data_dir).reviews
    return merges.upsert_reviews(
        spark, stored_path, incoming_path, new_folder(spark, "reviews")
    )


UPSERT_REVIEWS_SQL = f"""{WITH_CHANGES},
known AS (
    FROM reviews QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY reviewed_at DESC NULLS LAST, stars DESC NULLS LAST,
                                        user_id DESC NULLS LAST, business_id DESC NULLS LAST) = 1)
SELECT *, 'kept' AS outcome FROM known ANTI JOIN last_review_lines USING (review_id)
UNION ALL
SELECT d.* EXCLUDE (line_no), reviewed_at,
       CASE WHEN k.review_id IS NULL THEN 'inserted'
            WHEN k.user_id = d.user_id AND k.business_id = d.business_id AND k.stars = d.stars THEN 'unchanged'
            ELSE 'updated' END
FROM last_review_lines d LEFT JOIN known k ON k.review_id = d.review_id"""


def merge_friend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log of friend add and remove events to the stored links."""
    links_path = table_path(data_dir, "friend_links")
    events_path = table_path(data_dir, "friend_events")
    return merges.merge_friend_events(
        spark, links_path, events_path, new_folder(spark, "links")
    )


MERGE_FRIEND_EVENTS_SQL = f"{WITH_CHANGES} FROM new_links"


def friend_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added or removed in the incoming snapshot relative to the stored links."""
    incoming_links = TextLoader(spark).links(DeliveryPaths.of(data_dir).adjacency)
    return diff_links(load_links(spark, data_dir), incoming_links)


FRIEND_SNAPSHOT_DIFF_SQL = f"""{WITH_CHANGES}
SELECT *, 'added' AS outcome FROM (FROM delivered_links EXCEPT FROM links)
UNION ALL SELECT *, 'removed' FROM (FROM links EXCEPT FROM delivered_links)"""


def refresh_mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the saved mutual friend counts from the event log and return those that changed."""
    links_path = table_path(data_dir, "friend_links")
    events_path = table_path(data_dir, "friend_events")
    return merges.refresh_mutual_counts(
        spark,
        links_path,
        events_path,
        new_folder(spark, "links"),
        new_folder(spark, "counts"),
    )


REFRESH_MUTUAL_COUNTS_SQL = f"""{WITH_CHANGES}
SELECT user_a, user_b, counts.mutual_count AS old_count, new_counts.mutual_count AS new_count
FROM counts FULL JOIN new_counts USING (user_a, user_b) WHERE old_count IS DISTINCT FROM new_count"""


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full incoming batch and return the change counts and remaining orphan count for each table."""
    return upkeep.apply_delivery(
        spark, *DeliveryPaths.of(data_dir), data_dir, new_folder(spark, "releases")
    )


def _replacement_sql(
    name: str, stored: str, incoming: str, orphan_condition: str = "false"
) -> str:
    diff_counts = (
        f"(SELECT count(*) FROM (FROM {a} EXCEPT FROM {b}))"
        for a, b in ((incoming, stored), (stored, incoming))
    )
    return f"""
SELECT '{name}', {', 0, '.join(diff_counts)}, count(*), count(*) FILTER ({orphan_condition})
FROM (SELECT DISTINCT * FROM {incoming})"""


_MERGE_COUNTS = """count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'updated') AS updated,
       0 AS deleted, count(*) AS row_count"""
_UNPROFILED = "user_id NOT IN (SELECT user_id FROM new_users) OR friend_id NOT IN (SELECT user_id FROM new_users)"

APPLY_DELIVERY_SQL = f"""{WITH_CHANGES},
new_users AS ({UPSERT_PROFILES_SQL}),
new_reviews AS ({UPSERT_REVIEWS_SQL})
SELECT 'profiles' AS table_name, {_MERGE_COUNTS}, 0 AS orphans FROM new_users
UNION ALL SELECT 'reviews', {_MERGE_COUNTS}, count(*) FILTER ((
    business_id IN (SELECT business_id FROM delivered_businesses)
    AND user_id IN (SELECT user_id FROM delivered_reviewers)) IS NOT TRUE) FROM new_reviews
UNION ALL {_replacement_sql("friend_links", "links", "delivered_links", _UNPROFILED)}
UNION ALL {_replacement_sql("businesses", "businesses", "delivered_businesses")}
UNION ALL {_replacement_sql("reviewers", "reviewers", "delivered_reviewers")}"""


def apply_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove reviews that moderators marked as fake and report the effect on each business's reviews and rating."""
    input_paths = [
        table_path(data_dir, name) for name in ("reviews", "review_verdicts")
    ]
    return moderation.apply_review_verdicts(
        spark, *input_paths, new_folder(spark, "moderation")
    )


APPLY_REVIEW_VERDICTS_SQL = """
WITH latest AS (
    FROM reviews QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY reviewed_at DESC, stars DESC, user_id DESC, business_id DESC) = 1),
rulings AS (
    SELECT review_id, arg_max(is_fake, verdict_id) AS removed, bool_or(is_fake) AS accused
    FROM review_verdicts WHERE is_fake IS NOT NULL GROUP BY ALL)
SELECT business_id, count(*) FILTER (removed IS NOT TRUE) AS published_count,
       count(*) FILTER (removed) AS removed_count,
       count(*) FILTER (accused AND NOT removed) AS restored_count,
       avg(stars) FILTER (isfinite(stars)) AS avg_stars_before,
       avg(stars) FILTER (isfinite(stars) AND removed IS NOT TRUE) AS avg_stars_after
FROM latest LEFT JOIN rulings USING (review_id) WHERE business_id IS NOT NULL GROUP BY ALL"""


def repair_friend_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetrize the stored links, merging duplicate accounts and dropping users without a profile."""
    links_path = table_path(data_dir, "friend_links")
    profiles_path = table_path(data_dir, "profiles")
    return upkeep.repair_friend_graph(
        spark, links_path, profiles_path, new_folder(spark, "repaired")
    )


REPAIR_FRIEND_GRAPH_SQL = f"""{WITH_FRIENDS},
persons AS (
    SELECT user_id AS id, coalesce(master_id, user_id) AS person
    FROM users LEFT JOIN ({DUPLICATE_PROFILES_SQL}) USING (user_id)),
renamed AS (
    SELECT DISTINCT a.person AS user_id, b.person AS friend_id
    FROM links JOIN persons a ON a.id = user_id JOIN persons b ON b.id = friend_id WHERE a.person <> b.person),
repaired AS (FROM renamed UNION SELECT friend_id, user_id FROM renamed)
SELECT *, 'stored' AS origin FROM (FROM repaired INTERSECT FROM links)
UNION ALL SELECT *, 'merged' FROM (FROM renamed EXCEPT FROM links)
UNION ALL SELECT *, 'mirrored' FROM (FROM repaired EXCEPT FROM renamed)"""


def friend_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity intervals of each friend link (SCD Type 2)."""
    links_path = table_path(data_dir, "friend_links")
    events_path = table_path(data_dir, "friend_events")
    return upkeep.build_link_history(
        spark, links_path, events_path, new_folder(spark, "history")
    )


_WITH_STATES = f"""{WITH_CHANGES},
states AS (
    SELECT user_id, friend_id, event_time, event_id, change_type = 'add' AS present,
           row_number() OVER (ORDER BY event_time, event_id) AS tick FROM changes
    UNION ALL SELECT *, NULL, NULL, true, 0 FROM links)"""

FRIEND_LINK_HISTORY_SQL = f"""{_WITH_STATES},
flips AS (FROM states QUALIFY present <> lag(present, 1, false) OVER (PARTITION BY user_id, friend_id ORDER BY tick))
SELECT user_id, friend_id, row_number() OVER link // 2 AS period_no, event_time AS valid_from,
       lead(event_time) OVER link AS valid_to
FROM flips WINDOW link AS (PARTITION BY user_id, friend_id ORDER BY tick) QUALIFY present"""


def shared_friends_at_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time friend counts and mutual friend counts for the two users in each add event."""
    return history.count_mutual_friends_at_add(
        *read_tables(spark, data_dir, "friend_links", "friend_events")
    )


SHARED_FRIENDS_AT_ADD_SQL = f"""{_WITH_STATES},
asked AS (FROM states WHERE present AND tick > 0 AND user_id <> friend_id),
listed AS (
    SELECT a.event_id, s.user_id AS lister, s.friend_id AS listed_id
    FROM (SELECT event_id, tick, unnest([user_id, friend_id]) AS member FROM asked) a
    JOIN states s ON s.user_id = member AND s.tick < a.tick GROUP BY ALL HAVING arg_max(present, s.tick))
SELECT event_id, user_id, friend_id, count(listed_id) - count(DISTINCT listed_id) AS mutual_count,
       count(*) FILTER (lister = user_id) AS user_list_size, count(*) FILTER (lister = friend_id) AS friend_list_size
FROM asked LEFT JOIN listed USING (event_id) GROUP BY ALL"""
