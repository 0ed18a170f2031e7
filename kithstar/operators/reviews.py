"""Review validity filters, and joins between reviews, businesses and reviewers.

All three tables may contain duplicate ids and heavily skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.operators.businesses import COLLEGE_CATEGORY, filter_category
from kithstar.operators.skew import HotKeys, many_to_many_join, salted_join
from kithstar.sources.scratch import materialize

LOWEST_STARS, HIGHEST_STARS = 1, 5
STARS_IN_RANGE = f"stars BETWEEN {LOWEST_STARS} AND {HIGHEST_STARS}"
FINITE_STARS = "stars > double('-inf') AND stars < double('inf')"


def filter_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null ``business_id`` and finite stars, without checking the rating range."""
    return reviews.filter(f"business_id IS NOT NULL AND {FINITE_STARS}")


def filter_valid_reviews(reviews: DataFrame, *required_cols: str) -> DataFrame:
    """Keep reviews with stars from 1 to 5 and no nulls in ``business_id`` or ``required_cols``."""
    not_null_conditions = [
        f"{column} IS NOT NULL" for column in ("business_id", *required_cols)
    ]
    return reviews.filter(" AND ".join([STARS_IN_RANGE, *not_null_conditions]))


def compute_star_totals(reviews: DataFrame, *keys: str) -> DataFrame:
    """Return ``review_count`` and ``star_sum`` per key. Unlike averages, these can be re-aggregated."""
    return reviews.groupBy(*keys).agg(
        expr("count(*) AS review_count"), expr("sum(stars) AS star_sum")
    )


def get_reviewer_names(reviewers: DataFrame) -> DataFrame:
    """Return one row per reviewer with their minimum non-null ``name``."""
    return reviewers.groupBy("user_id").agg(expr("min(name) AS name"))


def join_business_reviews(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner join on ``business_id``; duplicate business rows fan out their reviews."""
    return many_to_many_join(reviews, businesses, "business_id")


def join_review_authors(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Inner join on ``user_id``; unmatched reviews are dropped, and duplicate reviewer rows fan out their reviews."""
    return many_to_many_join(reviews, reviewers, "user_id")


def category_reviewer_ratings(
    businesses: DataFrame,
    reviews: DataFrame,
    reviewers: DataFrame,
    category: str = COLLEGE_CATEGORY,
) -> DataFrame:
    """Return ``user_id, name, stars`` for each review of a business in the category, without deduplicating."""
    category_business_ids = filter_category(businesses, category).select("business_id")
    ratings = materialize(
        join_business_reviews(category_business_ids, reviews).select("user_id", "stars")
    )
    return join_review_authors(ratings, reviewers).select("user_id", "name", "stars")


def enrich_reviews(
    reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """Add the business address, categories and author name to each review, preserving the row count.

    Businesses are deduplicated by keeping the first version ordered by address and then categories, with nulls last.
    """
    nulls_last_key = "struct(full_address IS NULL AS no_address, full_address, categories IS NULL AS no_list, categories)"
    listings = (
        businesses.groupBy("business_id")
        .agg(expr(f"min({nulls_last_key}) AS shown"))
        .selectExpr(
            "business_id",
            "shown.full_address",
            "shown.categories",
            "true AS business_known",
        )
    )
    authors = get_reviewer_names(reviewers).selectExpr("*", "true AS reviewer_known")
    with_listing = salted_join(reviews, listings, "business_id", "left")
    return (
        HotKeys.of(reviews, "user_id")
        .join(with_listing, authors, "user_id", "left")
        .select(
            *reviews.columns,
            "full_address",
            "categories",
            "name",
            "business_known",
            "reviewer_known",
        )
        .fillna(False, ["business_known", "reviewer_known"])
    )
