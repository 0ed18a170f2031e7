"""Queries on businesses, ratings and reviewers over the stored review tables."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.graph import rings
from kithstar.jobs.loads import publish_review_details
from kithstar.operators import (
    audiences,
    audits,
    businesses,
    co_reviews,
    ratings,
    reviews,
    rows,
    trends,
)
from kithstar.plans.inputs import load_reviews
from kithstar.plans.shared_sql import LISTING_POSITION, WITH_REVIEWS
from kithstar.sources.scratch import new_folder
from kithstar.sources.tables import read_table, read_tables, table_path


def review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates, unmatched ids and invalid ratings that fan out or drop rows in the review jobs."""
    return audits.audit_reviews(
        *read_tables(spark, data_dir, "reviews", "businesses", "reviewers")
    )


def _conflict_count_sql(table: str, key: str) -> str:
    return f"count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL HAVING count(*) > 1)"


def _duplicate_count_sql(table: str) -> str:
    return f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}"


REVIEW_AUDIT_SQL = f"""
SELECT 'bad_stars' AS issue, count(*) AS found FROM reviews WHERE stars IS NULL OR stars NOT BETWEEN 1 AND 5
UNION ALL SELECT 'repeated_reviews', {_duplicate_count_sql("reviews")}
UNION ALL SELECT 'repeated_businesses', {_duplicate_count_sql("businesses")}
UNION ALL SELECT 'conflicting_reviews', {_conflict_count_sql("reviews", "review_id")}
UNION ALL SELECT 'conflicting_businesses', {_conflict_count_sql("businesses", "business_id")}
UNION ALL SELECT 'conflicting_reviewers', {_conflict_count_sql("reviewers", "user_id")}
UNION ALL SELECT 'unknown_business', count(*) FROM reviews ANTI JOIN businesses USING (business_id)
UNION ALL SELECT 'unknown_reviewer', count(*) FROM reviews ANTI JOIN reviewers USING (user_id)
UNION ALL SELECT 'unreviewed_businesses', count(DISTINCT business_id)
          FROM businesses ANTI JOIN reviews USING (business_id)"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews keyed by business, reading only the three projected columns."""
    column_mapping = {
        "business_id": "business_id",
        "user_id": "reviewer_id",
        "stars": "stars",
    }
    return rows.project_columns(load_reviews(spark, data_dir), column_mapping)


PROJECT_COLUMNS_SQL = "SELECT business_id, user_id AS reviewer_id, stars FROM reviews"


def filter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business rows in the "Colleges & Universities" category."""
    return businesses.filter_category(read_table(spark, data_dir, "businesses"))


FILTER_CATEGORY_SQL = (
    "FROM businesses WHERE contains(categories, 'Colleges & Universities')"
)


def filter_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business rows whose address contains "NY"."""
    return businesses.filter_address(read_table(spark, data_dir, "businesses"))


FILTER_ADDRESS_SQL = "FROM businesses WHERE contains(full_address, 'NY')"


def distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate business rows, counting the copies of each row and the distinct versions of each id."""
    return businesses.deduplicate_businesses(read_table(spark, data_dir, "businesses"))


DISTINCT_BUSINESSES_SQL = """
SELECT *, count(*) OVER (PARTITION BY business_id) AS versions
FROM (SELECT *, count(*) AS copies FROM businesses GROUP BY ALL)"""


def join_business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to every matching business row."""
    return reviews.join_business_reviews(
        *read_tables(spark, data_dir, "businesses", "reviews")
    )


JOIN_BUSINESS_REVIEWS_SQL = """
SELECT business_id, * EXCLUDE (business_id) FROM reviews JOIN businesses USING (business_id)"""


def join_review_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to every matching reviewer row."""
    return reviews.join_review_authors(
        *read_tables(spark, data_dir, "reviews", "reviewers")
    )


JOIN_REVIEW_AUTHORS_SQL = (
    "SELECT user_id, * EXCLUDE (user_id) FROM reviews JOIN reviewers USING (user_id)"
)


def review_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all reviews with business and reviewer attributes, without adding or dropping rows."""
    input_paths = [
        table_path(data_dir, name) for name in ("reviews", "businesses", "reviewers")
    ]
    return publish_review_details(spark, *input_paths, new_folder(spark, "details"))


REVIEW_DETAILS_SQL = f"""{WITH_REVIEWS},
shown AS (
    FROM businesses
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY full_address NULLS LAST, categories NULLS LAST) = 1)
SELECT reviews.*, full_address, categories, name,
       shown.business_id IS NOT NULL AS business_known, authors.user_id IS NOT NULL AS reviewer_known
FROM reviews LEFT JOIN shown ON shown.business_id = reviews.business_id
LEFT JOIN authors ON authors.user_id = reviews.user_id"""


def avg_business_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and average rating of each reviewed business."""
    return ratings.compute_avg_business_rating(load_reviews(spark, data_dir))


AVG_BUSINESS_RATING_SQL = f"{WITH_REVIEWS} FROM ratings"


def join_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct listing of a reviewed business to its average rating."""
    listings = read_table(spark, data_dir, "businesses")
    return ratings.join_business_ratings(listings, avg_business_rating(spark, data_dir))


JOIN_BUSINESS_RATINGS_SQL = f"{WITH_REVIEWS} FROM rated_listings"


def businesses_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reviewed businesses by average rating in ascending order."""
    return ratings.rank_businesses_by_rating(
        *read_tables(spark, data_dir, "businesses", "reviews")
    )


BUSINESSES_BY_RATING_SQL = (
    f"{WITH_REVIEWS} SELECT {LISTING_POSITION} AS position, * FROM rated_listings"
)


def lowest_rated_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 lowest-rated businesses in each state."""
    return ratings.get_lowest_rated_by_state(
        *read_tables(spark, data_dir, "businesses", "reviews")
    )


LOWEST_RATED_BY_STATE_SQL = f"""{WITH_REVIEWS}
SELECT state, row_number() OVER (PARTITION BY state ORDER BY avg_stars, business_id) - 1 AS position, ratings.*
FROM ratings JOIN states USING (business_id) WHERE state IS NOT NULL QUALIFY position < 20"""


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate business counts and ratings by category, per state and across all states."""
    return ratings.compute_category_ratings(
        *read_tables(spark, data_dir, "businesses", "reviews")
    )


CATEGORY_RATINGS_SQL = f"""{WITH_REVIEWS},
cut AS (
    SELECT business_id,
           unnest(string_split(replace(categories[6:-2], 'Maps, Charts & Globes', chr(1)), ', ')) AS piece
    FROM businesses WHERE starts_with(categories, 'List(') AND ends_with(categories, ')')),
members AS (
    SELECT DISTINCT business_id, replace(piece, chr(1), 'Maps, Charts & Globes') AS category,
           unnest([coalesce(states.state, 'unknown'), 'all']) AS state
    FROM cut JOIN states USING (business_id) WHERE piece <> '')
SELECT category, state, count(DISTINCT business_id) AS business_count, count(stars) AS review_count,
       avg(stars) AS avg_stars
FROM members LEFT JOIN valid USING (business_id) GROUP BY ALL"""


def weighted_business_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank businesses by Bayesian average rating, which shrinks each average toward the global mean."""
    return ratings.rank_businesses_by_bayesian_average(
        *read_tables(spark, data_dir, "reviews", "businesses")
    )


WEIGHTED_BUSINESS_RANKING_SQL = f"""{WITH_REVIEWS}
SELECT *, row_number() OVER (ORDER BY weighted_stars, business_id) - 1 AS position
FROM (SELECT business_id, count(*) AS review_count, avg(stars) AS avg_stars,
             (sum(stars) + 10 * (SELECT sum(stars) / count(*) FROM valid)) / (count(*) + 10) AS weighted_stars
      FROM valid SEMI JOIN businesses USING (business_id) GROUP BY business_id)"""


def duplicate_business_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses listed under multiple business ids and compute their combined rating."""
    return ratings.find_duplicate_business_listings(
        *read_tables(spark, data_dir, "businesses", "reviews")
    )


DUPLICATE_BUSINESS_LISTINGS_SQL = f"""{WITH_REVIEWS},
addresses AS (
    SELECT DISTINCT business_id,
           translate(regexp_replace(full_address, '[[:cntrl:][:punct:] ]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address_key
    FROM businesses)
SELECT address_key, min(business_id) AS master_id, count(DISTINCT business_id) AS business_count,
       count(stars) AS review_count, avg(stars) AS avg_stars
FROM addresses LEFT JOIN valid USING (business_id) WHERE address_key <> '' GROUP BY ALL HAVING business_count >= 2"""


def reviewer_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reviewer's activity and compare their ratings with others' ratings of the same businesses."""
    return audiences.compute_reviewer_stats(
        *read_tables(spark, data_dir, "reviews", "reviewers")
    )


REVIEWER_HABITS_SQL = f"""{WITH_REVIEWS},
compared AS (
    SELECT *, avg(stars) OVER (PARTITION BY business_id ORDER BY user_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS by_others
    FROM signed)
SELECT user_id, name, count(*) AS review_count, count(DISTINCT business_id) AS business_count,
       avg(stars) AS avg_stars, avg(by_others) AS others_avg_stars
FROM compared LEFT JOIN authors USING (user_id) GROUP BY ALL"""


def category_audience_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how college reviewers and all other reviewers rate businesses whose address contains "NY"."""
    return audiences.compute_category_audience_ratings(
        *read_tables(spark, data_dir, "businesses", "reviews")
    )


CATEGORY_AUDIENCE_RATINGS_SQL = f"""{WITH_REVIEWS},
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM signed SEMI JOIN colleges USING (business_id)) AS inside FROM signed)
SELECT business_id, count(*) FILTER (inside) AS audience_reviews, avg(stars) FILTER (inside) AS audience_avg_stars,
       count(*) FILTER (NOT inside) AS other_reviews, avg(stars) FILTER (NOT inside) AS other_avg_stars
FROM marked ANTI JOIN colleges USING (business_id)
WHERE business_id IN (SELECT business_id FROM businesses WHERE contains(full_address, 'NY')) GROUP BY ALL"""


def co_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches for each business by Jaccard similarity of their reviewer sets."""
    return co_reviews.find_co_reviewed_businesses(load_reviews(spark, data_dir))


CO_REVIEWED_BUSINESSES_SQL = f"""{WITH_REVIEWS},
sized AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS size FROM visits),
scored AS (
    SELECT a.business_id, b.business_id AS other_business_id, count(*) AS shared_reviewers,
           count(*) / (min(a.size) + min(b.size) - count(*)) AS similarity
    FROM sized a JOIN sized b USING (user_id) WHERE a.business_id <> b.business_id GROUP BY ALL)
SELECT business_id, other_business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_business_id) - 1 AS position,
       shared_reviewers, similarity
FROM scored WHERE shared_reviewers >= 2 QUALIFY position < 5"""


def lookalike_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all reviewer pairs whose sets of reviewed businesses have high Jaccard similarity."""
    return co_reviews.find_similar_reviewers(load_reviews(spark, data_dir))


LOOKALIKE_REVIEWERS_SQL = f"""{WITH_REVIEWS},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM visits QUALIFY size >= 3)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_businesses,
       count(*) / (min(a.size) + min(b.size) - count(*)) AS similarity
FROM sized a JOIN sized b USING (business_id) WHERE a.user_id < b.user_id
GROUP BY ALL HAVING shared_businesses >= 3 AND similarity >= 0.5"""


def review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review rings: accounts linked by repeatedly giving a business the same rating on the same day."""
    return rings.find_review_rings(load_reviews(spark, data_dir))


REVIEW_RINGS_SQL = f"""{WITH_REVIEWS},
linked AS (
    SELECT a.user_id, b.user_id AS partner FROM signed a JOIN signed b USING (business_id, stars, review_day)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(DISTINCT business_id) >= 3),
chained (user_id, partner) AS (
    FROM linked
    UNION SELECT chained.user_id, linked.partner FROM chained JOIN linked ON linked.user_id = chained.partner)
SELECT user_id, min(partner) AS ring_id, count(*) AS ring_size FROM chained GROUP BY ALL"""


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly, trailing and running average ratings of each business."""
    return trends.compute_monthly_rating_trend(load_reviews(spark, data_dir))


MONTHLY_RATING_TREND_SQL = f"""{WITH_REVIEWS},
dated AS (SELECT business_id, stars, CAST(date_trunc('month', review_day) AS DATE) AS written FROM valid)
SELECT business_id, month_start,
       count(*) FILTER (written = month_start) AS review_count, avg(stars) FILTER (written = month_start) AS avg_stars,
       avg(stars) FILTER (written >= month_start - INTERVAL 11 MONTH) AS trailing_avg_stars,
       avg(stars) AS running_avg_stars
FROM (SELECT DISTINCT business_id, written AS month_start FROM dated) JOIN dated USING (business_id)
WHERE written <= month_start GROUP BY ALL"""


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a business's review count spikes above its trailing baseline."""
    return trends.detect_review_bursts(load_reviews(spark, data_dir))


REVIEW_BURSTS_SQL = f"""{WITH_REVIEWS},
busy AS (
    SELECT business_id, review_day, count(*) AS review_count, avg(stars) AS avg_stars
    FROM valid WHERE review_day IS NOT NULL GROUP BY ALL HAVING count(*) >= 10)
SELECT busy.*, count(stars) AS prior_count, avg(stars) AS prior_avg_stars
FROM busy LEFT JOIN valid
    ON valid.business_id = busy.business_id AND busy.review_day - valid.review_day BETWEEN 1 AND 28
GROUP BY ALL HAVING 28 * any_value(review_count) >= 5 * prior_count"""


def repeat_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the change between repeat reviewers' first and latest ratings of each business."""
    return trends.compute_repeat_rating_changes(load_reviews(spark, data_dir))


REPEAT_RATING_CHANGES_SQL = f"""{WITH_REVIEWS},
moments AS (SELECT business_id, user_id, reviewed_at, max(stars) AS stars FROM signed GROUP BY ALL),
returns AS (
    SELECT business_id, arg_max(stars, reviewed_at) - arg_min(stars, reviewed_at) AS change
    FROM moments GROUP BY business_id, user_id HAVING count(reviewed_at) > 1)
SELECT business_id, count(*) AS returning_reviewers, count(*) FILTER (change > 0) AS raised,
       count(*) FILTER (change < 0) AS lowered, avg(change) AS avg_change
FROM returns GROUP BY ALL"""


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reviewer retention, with cohorts defined by month of first review."""
    return trends.compute_reviewer_retention(load_reviews(spark, data_dir))


REVIEWER_RETENTION_SQL = """
WITH dated AS (
    SELECT user_id, CAST(date_trunc('month', make_timestamp(epoch_us(reviewed_at))) AS DATE) AS written
    FROM reviews WHERE user_id IS NOT NULL AND reviewed_at IS NOT NULL),
starts AS (SELECT user_id, min(written) AS first_month FROM dated GROUP BY ALL),
cohorts AS (SELECT first_month, count(*) AS size FROM starts GROUP BY ALL)
SELECT first_month, date_diff('month', first_month, written) AS months_later,
       count(DISTINCT user_id) AS reviewer_count, count(DISTINCT user_id) / min(size) AS retained_share
FROM dated JOIN starts USING (user_id) JOIN cohorts USING (first_month) GROUP BY ALL"""


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reviewer count of each business, per year and overall."""
    return audiences.estimate_distinct_reviewers(load_reviews(spark, data_dir))


def approx_busiest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the businesses with at least 0.1% of all reviews and estimate their review counts."""
    return audiences.estimate_most_reviewed_businesses(load_reviews(spark, data_dir))
