"""Queries that load, validate and export text files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, size

from kithstar.functions.text import comma_list, join_fields
from kithstar.jobs import loads
from kithstar.operators.links import build_friend_pairs
from kithstar.plans.shared_sql import WITH_RAW_INPUTS, WITH_FRIENDS, split_lines_sql
from kithstar.sources import layouts, lines
from kithstar.sources.delivery import TextLoader
from kithstar.sources.quarantine import read_rejected_lines
from kithstar.sources.scratch import new_folder
from kithstar.sources.tables import DeliveryPaths, read_table, table_path


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw adjacency lines into one cleaned friend list per user."""
    adjacency = loads.load_adjacency(
        spark, DeliveryPaths.of(data_dir).adjacency, new_folder(spark, "adjacency")
    )
    return adjacency.withColumns(
        {
            "friend_count": size("friends").cast("bigint"),
            "friends": comma_list("friends"),
        }
    )


READ_ADJACENCY_SQL = f"""{WITH_RAW_INPUTS}
SELECT user_id, string_agg(friend_id, ',' ORDER BY friend_id) AS friends, count(*) AS friend_count
FROM links GROUP BY ALL"""


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw profile lines into typed rows, keeping the last valid line per user."""
    return loads.load_profiles(
        spark, DeliveryPaths.of(data_dir).profiles, new_folder(spark, "profiles")
    )


READ_PROFILES_SQL = f"{WITH_RAW_INPUTS} FROM users"


def read_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw business lines into typed rows."""
    return loads.load_businesses(
        spark, DeliveryPaths.of(data_dir).businesses, new_folder(spark, "businesses")
    )


READ_BUSINESSES_SQL = f"{WITH_RAW_INPUTS} FROM delivered_businesses"


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw review lines into typed rows."""
    return loads.load_reviews(
        spark, DeliveryPaths.of(data_dir).reviews, new_folder(spark, "reviews")
    )


READ_REVIEWS_SQL = f"{WITH_RAW_INPUTS} FROM delivered_reviews"


def read_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ID and name from each raw reviewer line."""
    return loads.load_reviewers(
        spark, DeliveryPaths.of(data_dir).reviewers, new_folder(spark, "reviewers")
    )


READ_REVIEWERS_SQL = f"{WITH_RAW_INPUTS} FROM delivered_reviewers"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw input files and return each quarantined line with its rejection reason."""
    quarantine_path = new_folder(spark, "quarantine")
    loads.validate_delivery(spark, *DeliveryPaths.of(data_dir), quarantine_path)
    return read_rejected_lines(spark, quarantine_path)


REJECTED_LINES_SQL = f"""{WITH_RAW_INPUTS}
FROM (SELECT 'adjacency_lines' AS source, line_no, reason, line FROM parsed_adjacency
      UNION ALL SELECT 'profile_lines', line_no, reason, line FROM parsed_profiles
      UNION ALL SELECT 'business_lines', line_no, reason, line FROM parsed_businesses
      UNION ALL SELECT 'review_lines', line_no, reason, line FROM parsed_reviews
      UNION ALL SELECT 'reviewer_lines', line_no, reason, line FROM parsed_reviewers)
WHERE reason IS NOT NULL"""


def filter_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to profile lines with exactly ten fields and return the first and last fields as strings."""
    complete_lines = layouts.filter_field_count(
        read_table(spark, data_dir, "profile_lines"), ",", 10
    )
    return complete_lines.selectExpr(
        "line_no", "get(fields, 0) AS id_text", "get(fields, 9) AS date_text"
    )


FILTER_FIELD_COUNT_SQL = f"""
SELECT line_no, f[1] AS id_text, f[10] AS date_text FROM {split_lines_sql("profile_lines", ",")} WHERE n = 10"""


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw adjacency lists into one edge per entry."""
    return TextLoader(spark).links(DeliveryPaths.of(data_dir).adjacency)


FRIEND_EDGES_SQL = f"{WITH_RAW_INPUTS} FROM delivered_entries"


def export_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored friend links as adjacency list text."""
    output_path = new_folder(spark, "adjacency")
    loads.export_adjacency(spark, table_path(data_dir, "friend_links"), output_path)
    return spark.read.text(output_path).selectExpr(
        r"bigint(substring_index(value, '\t', 1)) AS user_id", "value AS line"
    )


EXPORT_ADJACENCY_SQL = """
SELECT user_id, concat(user_id, chr(9), string_agg(friend_id, ',' ORDER BY friend_id)) AS line
FROM (SELECT DISTINCT * FROM friend_links) GROUP BY user_id"""


def export_shared_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one line per stored friend pair with the names and states of its mutual friends."""
    output_path = new_folder(spark, "labels")
    loads.export_shared_friends(
        spark,
        table_path(data_dir, "friend_links"),
        table_path(data_dir, "profiles"),
        output_path,
    )
    return spark.read.text(output_path).toDF("line")


EXPORT_SHARED_FRIENDS_SQL = f"""{WITH_FRIENDS}
SELECT concat(user_a, ',', user_b, chr(9), mutual_friends) AS line FROM labelled_pairs"""


def extract_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the college businesses, reviews and reviewers and union them, tagged by source table."""
    output_path = new_folder(spark, "extract")
    table_names = ("businesses", "reviews", "reviewers")
    loads.extract_category(spark, data_dir, output_path)
    tables = [
        read_table(spark, output_path, name).select(lit(name).alias("source"), "*")
        for name in table_names
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


EXTRACT_CATEGORY_SQL = """
WITH listed AS (FROM businesses WHERE contains(categories, 'Colleges & Universities')),
written AS (FROM reviews SEMI JOIN listed USING (business_id))
SELECT 'businesses' AS source, * FROM listed
UNION ALL BY NAME SELECT 'reviews' AS source, * FROM written
UNION ALL BY NAME SELECT 'reviewers' AS source, * FROM reviewers SEMI JOIN written USING (user_id)"""


def write_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stored friend pair and whether it is reciprocal as ``a,b<TAB>true`` lines."""
    output_path = new_folder(spark, "pairs")
    pairs = build_friend_pairs(read_table(spark, data_dir, "friend_links"))
    lines.write_key_values(
        pairs,
        join_fields(",", "user_a", "user_b"),
        expr("listed_by_a AND listed_by_b"),
        output_path,
    )
    return spark.read.text(output_path).toDF("line")


WRITE_KEY_VALUES_SQL = f"""{WITH_FRIENDS}
SELECT concat(user_a, ',', user_b, chr(9), two_sided OR user_a = user_b) AS line FROM pairs"""


def write_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored reviews as unquoted tab-separated lines."""
    output_path = new_folder(spark, "reviews")
    columns = layouts.REVIEWS.columns
    lines.write_delimited(read_table(spark, data_dir, "reviews"), columns, output_path)
    return spark.read.text(output_path).toDF("line")


WRITE_DELIMITED_SQL = """
SELECT concat(review_id, chr(9), user_id, chr(9), business_id, chr(9),
              replace(replace(CAST(stars AS TEXT), 'inf', 'Infinity'), 'nan', 'NaN')) AS line
FROM reviews"""
