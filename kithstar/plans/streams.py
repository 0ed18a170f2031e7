"""Streaming jobs that use a stored table as a file source and run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.plans.inputs import load_links, load_profiles
from kithstar.plans.parameters import AS_OF
from kithstar.plans.shared_sql import LISTING_POSITION, WITH_CHANGES, WITH_REVIEWS
from kithstar.sources.scratch import new_folder
from kithstar.sources.tables import read_table, read_tables, stream_table
from kithstar.streaming.friends import (
    FriendAges,
    FriendConfirmations,
    FriendingSessions,
    MutualCounts,
)
from kithstar.streaming.reviews import (
    BusinessRatings,
    CategoryReviewFeed,
    LowestRatedPublisher,
    ReviewIngest,
    WeeklyRatings,
)


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming review lines into typed rows, keeping the latest row for each review."""
    return ReviewIngest(spark, new_folder(spark, "ingest")).catch_up(
        stream_table(spark, data_dir, "review_lines")
    )


STREAM_REVIEW_INGEST_SQL = f"{WITH_CHANGES} FROM last_review_lines"


def stream_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each business's average rating, using only the latest rating from each reviewer."""
    return BusinessRatings(spark, new_folder(spark, "ratings")).catch_up(
        stream_table(spark, data_dir, "reviews")
    )


STREAM_BUSINESS_RATINGS_SQL = f"""{WITH_REVIEWS}
SELECT business_id, count(*) AS reviewer_count, avg(stars) AS avg_stars
FROM (FROM signed WHERE reviewed_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY business_id, user_id ORDER BY reviewed_at DESC, stars DESC) = 1)
GROUP BY ALL"""


def stream_category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate college reviews and enrich them with the reviewer's name."""
    job = CategoryReviewFeed(
        spark,
        new_folder(spark, "feed"),
        *read_tables(spark, data_dir, "businesses", "reviewers"),
    )
    return job.catch_up(stream_table(spark, data_dir, "reviews"))


STREAM_CATEGORY_REVIEWS_SQL = f"""{WITH_REVIEWS}
SELECT DISTINCT reviews.*, name FROM reviews JOIN colleges USING (business_id) JOIN authors USING (user_id)"""


def stream_lowest_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 20 lowest-rated businesses whose address contains "NY"."""
    job = LowestRatedPublisher(
        spark, new_folder(spark, "lowest"), read_table(spark, data_dir, "businesses")
    )
    return job.catch_up(stream_table(spark, data_dir, "reviews"))


STREAM_LOWEST_RATED_SQL = f"""{WITH_REVIEWS}
SELECT {LISTING_POSITION} AS position, * FROM rated_listings WHERE contains(full_address, 'NY') QUALIFY position < 20"""


def stream_weekly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review counts and average ratings by state and event-time week."""
    job = WeeklyRatings(
        spark, new_folder(spark, "weeks"), read_table(spark, data_dir, "businesses")
    )
    return job.catch_up(stream_table(spark, data_dir, "reviews"))


STREAM_WEEKLY_RATINGS_SQL = f"""{WITH_REVIEWS}
SELECT coalesce(state, 'unknown') AS state, CAST(date_trunc('week', review_day) AS DATE) AS week_start,
       count(*) AS review_count, avg(stars) AS avg_stars, count(*) FILTER (stars <= 2) AS low_count
FROM valid LEFT JOIN states USING (business_id) WHERE review_day IS NOT NULL GROUP BY ALL"""


def stream_avg_friend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's friend count and average friend age as friends are added and removed."""
    links = load_links(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    job = FriendAges(spark, new_folder(spark, "ages"), links, profiles, AS_OF)
    return job.catch_up(stream_table(spark, data_dir, "friend_events"))


STREAM_AVG_FRIEND_AGE_SQL = f"""{WITH_CHANGES}
SELECT new_links.user_id, count(*) AS friend_count, CAST(sum(age) // count(age) AS BIGINT) AS avg_friend_age
FROM new_links LEFT JOIN people ON people.user_id = friend_id GROUP BY ALL"""


def stream_mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each pair's mutual friend count as friends are added and removed."""
    job = MutualCounts(spark, new_folder(spark, "counts"), load_links(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "friend_events"))


STREAM_MUTUAL_COUNTS_SQL = f"{WITH_CHANGES} FROM new_counts"


def stream_friend_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each friend add event to the first reciprocal add that follows within a week."""
    job = FriendConfirmations(spark, new_folder(spark, "answers"))
    return job.catch_up(stream_table(spark, data_dir, "friend_events"))


STREAM_FRIEND_CONFIRMATIONS_SQL = f"{WITH_CHANGES} FROM answers"


def stream_friending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's friend events."""
    job = FriendingSessions(spark, new_folder(spark, "sessions"))
    return job.catch_up(stream_table(spark, data_dir, "friend_events"))


STREAM_FRIENDING_SESSIONS_SQL = f"""{WITH_CHANGES},
paused AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM changes),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY event_time) AS sitting
    FROM paused)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) FILTER (change_type = 'add') AS add_count, count(*) FILTER (change_type = 'remove') AS remove_count,
       count(DISTINCT friend_id) AS distinct_friends
FROM numbered GROUP BY user_id, sitting"""
