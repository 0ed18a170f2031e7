"""Average business ratings, and the rankings and summaries built on them.

Reviews are aggregated to one row per business before any join, so heavily reviewed businesses do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from kithstar.functions.listings import COMPOUND_CATEGORIES, address_key, category_names
from kithstar.operators.businesses import (
    DEFAULT_AREA,
    LISTING_COLUMNS,
    get_business_ids,
    get_business_states,
    filter_address,
)
from kithstar.operators.ranking import get_top_k_rows, top_k_per_group, with_position
from kithstar.operators.reviews import (
    filter_rated_reviews,
    compute_star_totals,
    filter_valid_reviews,
)
from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import snapshot

RATING_SORT_ORDER = ["avg_stars", *LISTING_COLUMNS]


def _pooled_rating_aggs() -> list[Column]:
    """Return aggregate expressions that combine star totals across businesses, including those without reviews."""
    return [
        expr("coalesce(sum(review_count), 0) AS review_count"),
        expr("sum(star_sum) / sum(review_count) AS avg_stars"),
    ]


def compute_avg_business_rating(reviews: DataFrame) -> DataFrame:
    """Return ``business_id, review_count, avg_stars`` over all finite ratings, with no minimum review count."""
    totals = compute_star_totals(filter_rated_reviews(reviews), "business_id")
    return totals.selectExpr(
        "business_id", "review_count", "star_sum / review_count AS avg_stars"
    )


def join_business_ratings(
    businesses: DataFrame, ratings: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join ``avg_stars`` to the distinct listings of rated businesses, keeping every distinct version of an id."""
    hot_keys = HotKeys.of(businesses, "business_id") if hot_keys is None else hot_keys
    return hot_keys.join(
        businesses.select(LISTING_COLUMNS).distinct(),
        ratings.select("business_id", "avg_stars"),
        "business_id",
    )


def rank_businesses_by_rating(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return all reviewed listings with their ``position`` by ascending average rating."""
    return with_position(
        join_business_ratings(businesses, compute_avg_business_rating(reviews)),
        RATING_SORT_ORDER,
    )


def lowest_rated_businesses(
    businesses: DataFrame,
    reviews: DataFrame,
    address_contains: str = DEFAULT_AREA,
    k: int = 20,
) -> DataFrame:
    """Return the ``k`` lowest-rated listings whose address contains the given substring, in rank order."""
    rated = join_business_ratings(
        filter_address(businesses, address_contains),
        compute_avg_business_rating(reviews),
    )
    return get_top_k_rows(rated, RATING_SORT_ORDER, k)


def get_lowest_rated_by_state(
    businesses: DataFrame, reviews: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` lowest-rated business ids in each state."""
    rated = (
        get_business_states(businesses)
        .filter("state IS NOT NULL")
        .join(compute_avg_business_rating(reviews), "business_id")
    )
    lowest_rated = top_k_per_group(rated, ["state"], ["avg_stars", "business_id"], k)
    return lowest_rated.select(
        "state", "position", "business_id", "review_count", "avg_stars"
    )


def rank_businesses_by_bayesian_average(
    reviews: DataFrame, businesses: DataFrame, prior_reviews: int = 10
) -> DataFrame:
    """Rank known businesses by ascending Bayesian average, adding ``prior_reviews`` ratings at the global mean."""
    totals = snapshot(
        compute_star_totals(filter_valid_reviews(reviews), "business_id"),
        mean="sum(star_sum) / sum(review_count)",
    )
    prior_star_sum = prior_reviews * (totals.metrics["mean"] or 0.0)
    weighted_ratings = totals.frame.join(
        get_business_ids(businesses), "business_id", "semi"
    ).selectExpr(
        "business_id",
        "review_count",
        "star_sum / review_count AS avg_stars",
        f"(star_sum + {prior_star_sum!r}D) / (review_count + {prior_reviews}) AS weighted_stars",
    )
    return with_position(weighted_ratings, ["weighted_stars", "business_id"]).select(
        *weighted_ratings.columns, "position"
    )


def compute_category_ratings(
    businesses: DataFrame,
    reviews: DataFrame,
    compound_categories: Sequence[str] = COMPOUND_CATEGORIES,
) -> DataFrame:
    """Aggregate counts and average stars by category and state ('unknown' if null), with an 'all' states rollup."""
    category_col = explode(category_names("categories", compound_categories)).alias(
        "category"
    )
    business_categories = businesses.select("business_id", category_col).distinct()
    business_stats = (
        get_business_states(businesses)
        .fillna("unknown", "state")
        .join(
            compute_star_totals(filter_valid_reviews(reviews), "business_id"),
            "business_id",
            "left",
        )
    )
    return (
        HotKeys.of(businesses, "business_id")
        .join(business_categories, business_stats, "business_id")
        .groupingSets([["category", "state"], ["category"]], "category", "state")
        .agg(expr("count(*) AS business_count"), *_pooled_rating_aggs())
        .fillna("all", "state")
    )


def find_duplicate_business_listings(
    businesses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return addresses shared by multiple ids, ignoring case and punctuation, with their combined rating."""
    addresses = businesses.select(
        "business_id", address_key("full_address").alias("address_key")
    ).distinct()
    return (
        HotKeys.of(businesses, "business_id")
        .join(
            addresses,
            compute_star_totals(filter_valid_reviews(reviews), "business_id"),
            "business_id",
            "left",
        )
        .groupBy("address_key")
        .agg(
            expr("min(business_id) AS master_id"),
            expr("count(address_key) AS business_count"),
            *_pooled_rating_aggs(),
        )
        .filter("business_count >= 2")
    )
