"""Rule-based fake review scoring.

The score is interpretable and needs no labelled data. Signals are combined with a noisy-OR: each is treated as
independent evidence with a given weight, and the score is the probability that at least one of them is correct.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.functions.dates import utc_day
from kithstar.graph.rings import find_review_rings
from kithstar.operators.businesses import get_business_ids
from kithstar.operators.changes import get_latest_reviews
from kithstar.operators.reviews import (
    HIGHEST_STARS,
    LOWEST_STARS,
    STARS_IN_RANGE,
    compute_star_totals,
    filter_valid_reviews,
)
from kithstar.operators.skew import HotKeys, salted_join
from kithstar.operators.sparse import split_by_keys, split_duplicate_candidates
from kithstar.operators.trends import detect_review_bursts
from kithstar.sources.scratch import materialize, snapshot

_AUTHOR_DAY_KEYS = ["user_id", "review_day"]
_IS_EXTREME_RATING = f"stars IN ({LOWEST_STARS}, {HIGHEST_STARS})"
_LEAVE_ONE_OUT_MEAN = "try_divide(star_sum - stars, review_count - 1)"

# Maps each signal name to its SQL condition and its weight, which is a number or a SQL expression.
FAKE_REVIEW_SIGNALS = {
    "ring_member": ("share_in_step > 0", "0.6D * share_in_step"),
    "in_step_with_ring": ("ring_votes > 1", 0.8),
    "burst_day": ("burst_stars IS NOT NULL", 0.3),
    "pushes_burst": (f"{_IS_EXTREME_RATING} AND abs(stars - burst_stars) <= 0.5", 0.5),
    "far_from_others": (
        f"({STARS_IN_RANGE}) AND review_count > 5 AND abs(stars - {_LEAVE_ONE_OUT_MEAN}) >= 2.5",
        0.25,
    ),
    "one_off_extreme": (f"{_IS_EXTREME_RATING} AND author_reviews = 1", 0.15),
    "many_in_a_day": ("reviews_that_day >= 5", 0.3),
    "unknown_reviewer": ("reviewer_known IS NULL", 0.2),
    "unknown_business": ("business_known IS NULL", 0.1),
    "impossible_stars": (f"NOT ({STARS_IN_RANGE})", 0.4),
}


def score_fake_reviews(
    reviews: DataFrame,
    businesses: DataFrame,
    reviewers: DataFrame,
    signals: Mapping[str, tuple[str, float | str]] = FAKE_REVIEW_SIGNALS,
) -> DataFrame:
    """Return the latest version of each review with a ``fake_score`` from 0 to 1 and the triggered signals in ``signs``."""
    genuine_prob_sql = " * ".join(
        f"if({condition}, 1D - ({weight}), 1D)"
        for condition, weight in signals.values()
    )
    signal_names_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, (condition, _) in signals.items()
    )
    return _join_review_context(reviews, businesses, reviewers).selectExpr(
        "review_id",
        "user_id",
        "business_id",
        f"1 - {genuine_prob_sql} AS fake_score",
        f"concat_ws(',', {signal_names_sql}) AS signs",
    )


def _join_review_context(
    reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """Enrich each review with author, business, daily activity and ring features.

    Few reviews belong to a ring, a burst or an author's multi-review day, so only those are shuffled for these joins.
    """
    reviews_snapshot = snapshot(
        get_latest_reviews(reviews).withColumn("review_day", utc_day("reviewed_at"))
    )
    latest_reviews = reviews_snapshot.frame
    author_stats = (
        latest_reviews.groupBy("user_id")
        .agg(expr("count(*) AS author_reviews"))
        .join(
            reviewers.selectExpr("user_id", "true AS reviewer_known").distinct(),
            "user_id",
            "left",
        )
    )
    same_day_candidates, _ = split_duplicate_candidates(
        latest_reviews, _AUTHOR_DAY_KEYS
    )
    author_day_counts = same_day_candidates.groupBy(_AUTHOR_DAY_KEYS).agg(
        expr("count(*) AS reviews_that_day")
    )
    known_businesses = get_business_ids(businesses).selectExpr(
        "business_id", "true AS business_known"
    )
    business_stats = compute_star_totals(
        filter_valid_reviews(latest_reviews), "business_id"
    ).join(known_businesses, "business_id", "full")
    bursts = detect_review_bursts(latest_reviews).selectExpr(
        "business_id", "review_day", "avg_stars AS burst_stars"
    )

    def get_join_keys(features: DataFrame) -> list[str]:
        return [name for name in features.columns if name in latest_reviews.columns]

    def join_features(df: DataFrame, features: DataFrame) -> DataFrame:
        return HotKeys.of(
            latest_reviews, *get_join_keys(features), row_count=reviews_snapshot.rows
        ).join(df, features, get_join_keys(features), "left")

    sparse_features = [
        materialize(features)
        for features in (_get_ring_reviews(latest_reviews), author_day_counts, bursts)
    ]
    candidates, unmatched = split_by_keys(
        latest_reviews,
        *[features.select(get_join_keys(features)) for features in sparse_features],
    )
    enriched = reduce(join_features, sparse_features, candidates).unionByName(
        unmatched, allowMissingColumns=True
    )
    default_day_count = "if(user_id IS NULL OR review_day IS NULL, NULL, 1L)"
    enriched = enriched.withColumn(
        "reviews_that_day", expr(f"coalesce(reviews_that_day, {default_day_count})")
    )
    return reduce(
        join_features, map(materialize, (author_stats, business_stats)), enriched
    )


def _get_ring_reviews(latest_reviews: DataFrame) -> DataFrame:
    """Return the reviews written by ring members, with ``ring_votes`` and ``share_in_step``.

    ``ring_votes`` counts the ring's members who gave the same business the same rating on the same day.
    ``share_in_step`` is the fraction of the author's reviews with more than one such vote. It is low for a prolific
    reviewer who is linked to a ring by chance.
    """
    vote_keys = ["ring_id", "business_id", "review_day", "stars"]
    rings = materialize(find_review_rings(latest_reviews))
    member_reviews, _ = split_by_keys(latest_reviews, rings.select("user_id"))
    ring_reviews = materialize(salted_join(member_reviews, rings, "user_id"))
    ring_votes = ring_reviews.groupBy(vote_keys).agg(
        expr("count(DISTINCT user_id) AS ring_votes")
    )
    with_votes = materialize(
        salted_join(ring_reviews, ring_votes, vote_keys, "left").select(
            "review_id", "user_id", "ring_votes"
        )
    )
    coordination_rates = with_votes.groupBy("user_id").agg(
        expr("count_if(ring_votes > 1) / count(*) AS share_in_step")
    )
    return salted_join(with_votes, coordination_rates, "user_id").drop("user_id")
