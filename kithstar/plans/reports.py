"""Queries that run the report jobs on the raw input files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.functions.text import comma_list, format_friend_list
from kithstar.jobs import all_reports, friend_reports, review_reports
from kithstar.operators.friend_ages import rank_users_by_friend_age
from kithstar.plans.parameters import AS_OF, PAIR_OF_INTEREST
from kithstar.plans.shared_sql import LISTING_POSITION, WITH_RAW_INPUTS
from kithstar.sources.scratch import new_folder
from kithstar.sources.tables import DeliveryPaths


def mutual_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mutual friends of each pair of direct friends."""
    lists = friend_reports.mutual_friend_lists(
        spark, DeliveryPaths.of(data_dir).adjacency, new_folder(spark, "lists")
    )
    return lists.withColumn("mutual_friends", comma_list("mutual_friends"))


MUTUAL_FRIEND_LISTS_SQL = f"""{WITH_RAW_INPUTS}
SELECT user_a, user_b, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS mutual_friends
FROM pairs LEFT JOIN shared USING (user_a, user_b) GROUP BY ALL"""


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mutual friends of each pair of direct friends."""
    return friend_reports.mutual_friend_counts(
        spark, DeliveryPaths.of(data_dir).adjacency, new_folder(spark, "counts")
    )


MUTUAL_FRIEND_COUNTS_SQL = f"{WITH_RAW_INPUTS} FROM counts"


def top_mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pairs by mutual friend count."""
    adjacency_path = DeliveryPaths.of(data_dir).adjacency
    return friend_reports.top_mutual_pairs(
        spark, adjacency_path, new_folder(spark, "counts"), new_folder(spark, "top")
    )


TOP_MUTUAL_PAIRS_SQL = f"{WITH_RAW_INPUTS} FROM top_pairs"


def pair_mutual_friend_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first name and state of each mutual friend of the users in ``PAIR_OF_INTEREST``."""
    paths = DeliveryPaths.of(data_dir)
    output_path = new_folder(spark, "pair")
    pair = friend_reports.pair_mutual_friend_states(
        spark, paths.adjacency, paths.profiles, output_path, *PAIR_OF_INTEREST
    )
    return pair.withColumn("mutual_friends", format_friend_list("mutual_friends"))


PAIR_MUTUAL_FRIEND_STATES_SQL = (
    f"{WITH_RAW_INPUTS} FROM labelled_pairs WHERE (user_a, user_b) = {PAIR_OF_INTEREST}"
)


def top_pairs_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pairs by mutual friend count, with each user's first name, city and age."""
    paths = DeliveryPaths.of(data_dir)
    output_path = new_folder(spark, "top")
    return friend_reports.top_pairs_with_profiles(
        spark, paths.adjacency, paths.profiles, output_path, as_of=AS_OF
    )


TOP_PAIRS_WITH_PROFILES_SQL = f"""{WITH_RAW_INPUTS}
SELECT top_pairs.*, a.first_name AS first_name_a, a.city AS city_a, a.age AS age_a,
       b.first_name AS first_name_b, b.city AS city_b, b.age AS age_b
FROM top_pairs LEFT JOIN people a ON a.user_id = user_a LEFT JOIN people b ON b.user_id = user_b
WHERE a.user_id IS NOT NULL OR b.user_id IS NOT NULL"""


def top_avg_friend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen users with the highest average friend age, with their names and addresses."""
    paths = DeliveryPaths.of(data_dir)
    output_paths = [new_folder(spark, stage) for stage in ("means", "ranking", "top")]
    return friend_reports.top_avg_friend_age(
        spark, paths.adjacency, paths.profiles, *output_paths, as_of=AS_OF
    )


TOP_AVG_FRIEND_AGE_SQL = f"""{WITH_RAW_INPUTS}
SELECT position, user_id, first_name, last_name, street, city, state, avg_friend_age
FROM age_ranking JOIN users USING (user_id) WHERE position < 15"""


def resume_friend_age_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by average friend age in two runs: save the averages as text, then resume from that output."""
    paths = DeliveryPaths.of(data_dir)
    means_path = new_folder(spark, "means")
    ranking_path = new_folder(spark, "ranking")
    friend_reports.avg_friend_age(
        spark, paths.adjacency, paths.profiles, means_path, as_of=AS_OF
    )
    ranked = friend_reports.resume_friend_age_ranking(
        spark, paths.adjacency, paths.profiles, means_path, ranking_path, as_of=AS_OF
    )
    return rank_users_by_friend_age(ranked)


RESUME_FRIEND_AGE_RANKING_SQL = f"{WITH_RAW_INPUTS} FROM age_ranking"


def category_reviewer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewer and rating for each review of a college."""
    paths = DeliveryPaths.of(data_dir)
    output_path = new_folder(spark, "ratings")
    return review_reports.category_reviewer_ratings(
        spark, paths.businesses, paths.reviews, paths.reviewers, output_path
    )


CATEGORY_REVIEWER_RATINGS_SQL = f"""{WITH_RAW_INPUTS}
SELECT user_id, name, stars
FROM delivered_businesses JOIN delivered_reviews USING (business_id) JOIN delivered_reviewers USING (user_id)
WHERE contains(categories, 'Colleges & Universities')"""


def lowest_rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty lowest-rated businesses with "NY" in their address."""
    paths = DeliveryPaths.of(data_dir)
    return review_reports.lowest_rated_businesses(
        spark, paths.businesses, paths.reviews, new_folder(spark, "lowest")
    )


LOWEST_RATED_BUSINESSES_SQL = f"""{WITH_RAW_INPUTS},
ratings AS (SELECT business_id, sum(stars) / count(*) AS avg_stars FROM delivered_reviews GROUP BY ALL)
SELECT {LISTING_POSITION} AS position, *
FROM (SELECT DISTINCT * FROM delivered_businesses JOIN ratings USING (business_id) WHERE contains(full_address, 'NY'))
QUALIFY position < 20"""


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight reports and return the output line count for each."""
    output_path = new_folder(spark, "reports")
    return all_reports.run_all_reports(
        spark, *DeliveryPaths.of(data_dir), output_path, *PAIR_OF_INTEREST, as_of=AS_OF
    )


RUN_ALL_REPORTS_SQL = f"""
SELECT 'mutual_friend_lists' AS report, count(*) AS line_count FROM ({MUTUAL_FRIEND_LISTS_SQL})
UNION ALL SELECT 'mutual_friend_counts', count(*) FROM ({MUTUAL_FRIEND_COUNTS_SQL})
UNION ALL SELECT 'top_mutual_pairs', count(*) FROM ({TOP_MUTUAL_PAIRS_SQL})
UNION ALL SELECT 'top_pairs_with_profiles', count(*) FROM ({TOP_PAIRS_WITH_PROFILES_SQL})
UNION ALL SELECT 'pair_mutual_friend_states', count(*) FROM ({PAIR_MUTUAL_FRIEND_STATES_SQL})
UNION ALL SELECT 'top_avg_friend_age', count(*) FROM ({TOP_AVG_FRIEND_AGE_SQL})
UNION ALL SELECT 'category_reviewer_ratings', count(*) FROM ({CATEGORY_REVIEWER_RATINGS_SQL})
UNION ALL SELECT 'lowest_rated_businesses', count(*) FROM ({LOWEST_RATED_BUSINESSES_SQL})"""
