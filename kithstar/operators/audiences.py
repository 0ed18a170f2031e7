"""Audience analysis: who reviews a business and how their ratings compare with other reviewers'."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, xxhash64, year

from kithstar.functions.dates import utc_day
from kithstar.operators.businesses import (
    DEFAULT_AREA,
    COLLEGE_CATEGORY,
    get_business_ids,
    filter_address,
    filter_category,
)
from kithstar.operators.reviews import (
    get_reviewer_names,
    compute_star_totals,
    filter_valid_reviews,
)
from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import snapshot

# 2 ** 13 HyperLogLog registers give a standard error of about 1.2%; small sets are counted almost exactly.
REVIEWER_SKETCH_BITS = 13

# A frequent-items sketch with c counters has an error of at most 3.5 / c of the row count.
COUNTERS_PER_FREQUENT_ITEM = 20


def compute_reviewer_stats(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Compute each reviewer's review and business counts, mean stars, and others' mean for the same businesses."""
    pair_totals = snapshot(
        compute_star_totals(
            filter_valid_reviews(reviews, "user_id"), "user_id", "business_id"
        )
    )
    business_totals = pair_totals.frame.groupBy("business_id").agg(
        expr("sum(review_count) AS all_reviews"), expr("sum(star_sum) AS all_stars")
    )
    reviewer_stats = (
        HotKeys.of(pair_totals.frame, "business_id", row_count=pair_totals.rows)
        .join(pair_totals.frame, business_totals, "business_id")
        .withColumn(
            "others",
            expr("try_divide(all_stars - star_sum, all_reviews - review_count)"),
        )
        .groupBy("user_id")
        .agg(
            expr("sum(review_count) AS review_count"),
            expr("count(*) AS business_count"),
            expr("sum(star_sum) / sum(review_count) AS avg_stars"),
            expr(
                "sum(others * review_count) / sum(if(others IS NULL, NULL, review_count)) AS others_avg_stars"
            ),
        )
    )
    return reviewer_stats.join(get_reviewer_names(reviewers), "user_id", "left").select(
        "user_id", "name", *reviewer_stats.columns[1:]
    )


def compute_category_audience_ratings(
    businesses: DataFrame,
    reviews: DataFrame,
    category: str = COLLEGE_CATEGORY,
    address_contains: str = DEFAULT_AREA,
) -> DataFrame:
    """Compare ratings of an area's other businesses between users who reviewed ``category`` anywhere and the rest."""
    valid_reviews = filter_valid_reviews(reviews, "user_id").select(
        "user_id", "business_id", "stars"
    )
    hot_businesses = HotKeys.of(valid_reviews, "business_id")
    hot_reviewers = HotKeys.of(valid_reviews, "user_id")
    category_businesses = get_business_ids(filter_category(businesses, category))
    area_businesses = get_business_ids(
        filter_address(businesses, address_contains)
    ).join(category_businesses, "business_id", "anti")
    audience = (
        hot_businesses.join(valid_reviews, category_businesses, "business_id", "semi")
        .select("user_id")
        .distinct()
    )
    area_reviews = hot_businesses.join(
        valid_reviews, area_businesses, "business_id", "semi"
    )
    return (
        hot_reviewers.join(
            area_reviews,
            audience.selectExpr("user_id", "true AS in_audience"),
            "user_id",
            "left",
        )
        .groupBy("business_id")
        .agg(
            expr("count(in_audience) AS audience_reviews"),
            expr("avg(stars) FILTER (WHERE in_audience) AS audience_avg_stars"),
            expr("count_if(in_audience IS NULL) AS other_reviews"),
            expr("avg(stars) FILTER (WHERE in_audience IS NULL) AS other_avg_stars"),
        )
    )


def estimate_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Return ``reviewer_estimate`` per business and UTC year, plus an 'all' period merged from the yearly sketches."""
    yearly_sketches = (
        reviews.filter("user_id IS NOT NULL AND business_id IS NOT NULL")
        .groupBy(
            "business_id", year(utc_day("reviewed_at")).cast("string").alias("year")
        )
        .agg(hll_sketch_agg(xxhash64("user_id"), REVIEWER_SKETCH_BITS).alias("sketch"))
    )
    return (
        yearly_sketches.selectExpr(
            "business_id", "explode(array(year, 'all')) AS period", "sketch"
        )
        .filter("period IS NOT NULL")
        .groupBy("business_id", "period")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS reviewer_estimate"))
    )


def estimate_most_reviewed_businesses(
    reviews: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the businesses with at least ``min_share`` of all reviews, in one pass with a fixed-size sketch.

    Businesses below half that share are never reported, and ``review_estimate`` is off by less than a quarter of it.
    """
    max_results = math.ceil(2 / min_share)
    num_counters = math.ceil(COUNTERS_PER_FREQUENT_ITEM / min_share)
    return (
        reviews.filter("business_id IS NOT NULL")
        .selectExpr(
            f"approx_top_k(business_id, {max_results}, {num_counters}) AS busiest",
            "count(*) AS total_reviews",
        )
        .selectExpr(
            "inline(busiest) AS (business_id, review_estimate)", "total_reviews"
        )
        .filter(col("review_estimate") >= col("total_reviews") * (0.75 * min_share))
    )
