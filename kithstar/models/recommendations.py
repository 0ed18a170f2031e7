"""Item-based recommendations (Deshpande and Karypis, "Item-Based Top-N Recommendation Algorithms", 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from kithstar.operators.co_reviews import Visits
from kithstar.operators.ranking import top_k_per_group
from kithstar.operators.reviews import filter_valid_reviews
from kithstar.operators.skew import HotKeys
from kithstar.operators.tallies import EXCLUDED_SCORE, top_k_by_total_score
from kithstar.settings import SLICE_SIZE
from kithstar.sources.scratch import snapshot

MIN_LIKED_STARS = 4

# Pseudo-count that smooths the ratios of businesses with few reviews. Assumes no co-reviews and a 50% like rate.
PRIOR_REVIEWERS = 10

# Scores are scaled to integers so that their sums, and hence the rankings, do not depend on summation order.
SCORE_SCALE = 1_000_000


def recommend_businesses(
    reviews: DataFrame, k: int = 10, neighbours: int | None = 25
) -> DataFrame:
    """Return ``user_id, position, business_id`` for the top ``k`` businesses that each reviewer has not reviewed.

    For every business, the model keeps the top ``neighbours`` by shared reviewers. A candidate's score is its
    conditional probability given each business in the reviewer's history, summed and weighted by its share of positive
    reviews. Short lists are padded with the most popular businesses.

    With ``neighbours=None``, all pairs of businesses that share a reviewer are used. That model is quadratic in the
    length of a reviewer's history and rarely gives better recommendations.
    """
    valid_reviews = filter_valid_reviews(reviews, "user_id")
    visits = Visits.of(valid_reviews, largest_first=True)
    item_neighbours = _compute_item_neighbours(
        valid_reviews,
        visits,
        visits.business_count if neighbours is None else neighbours,
    )
    history_candidates = visits.busiest.join(
        visits.entries, item_neighbours, "number", "left"
    ).selectExpr(
        "reviewer",
        "array_append(coalesce(others, array()), number)",
        f"array_append(coalesce(scores, array()), {EXCLUDED_SCORE})",
    )
    reviewers = snapshot(visits.reviewers, largest="coalesce(max(visited), 0)")
    hot_reviewers = HotKeys.from_counts(
        reviewers.frame.select("reviewer", "visited"), reviewers.metrics["largest"]
    )
    candidates = history_candidates.union(
        _get_popular_candidates(
            reviewers.frame, f"least(visited + {k}, {visits.business_count})"
        )
    )
    top_k = top_k_by_total_score(candidates, k, hot_reviewers).toDF(
        "reviewer", "number", "position"
    )
    recommendations = snapshot(
        top_k.join(reviewers.frame, "reviewer").select("user_id", "position", "number")
    )
    with_business_ids = HotKeys.of(
        recommendations.frame, "number", row_count=recommendations.rows
    ).join(recommendations.frame, visits.businesses, "number")
    return with_business_ids.select("user_id", "position", "business_id")


def _get_popular_candidates(reviewers: DataFrame, count_expr: str) -> DataFrame:
    """Return the ``count_expr`` most popular businesses for each reviewer, scored 0, in arrays of bounded size."""
    slice_size = SLICE_SIZE.get(reviewers.sparkSession)
    return (
        reviewers.selectExpr(
            "reviewer",
            f"{count_expr} AS wanted",
            f"explode(sequence(0L, {count_expr} - 1, {slice_size}L)) AS first",
        )
        .selectExpr(
            "reviewer",
            f"sequence(first, least(first + {slice_size}, wanted) - 1) AS numbers",
        )
        .selectExpr("*", "array_repeat(0, size(numbers))")
    )


def _compute_item_neighbours(
    reviews: DataFrame, visits: Visits, neighbours: int
) -> DataFrame:
    """Return up to ``neighbours`` similar businesses per ``number``, as parallel arrays ``others`` and ``scores``."""

    def select_top_neighbours(overlaps: DataFrame) -> DataFrame:
        return top_k_per_group(
            overlaps, ["owner"], [desc("shared"), "other"], neighbours
        )

    like_rate_expr = f"(count_if(stars >= {MIN_LIKED_STARS}) + {PRIOR_REVIEWERS} / 2) / (count(*) + {PRIOR_REVIEWERS})"
    like_rates = reviews.groupBy("business_id").agg(expr(f"{like_rate_expr} AS liked"))
    neighbour_like_rates = visits.businesses.join(like_rates, "business_id").selectExpr(
        "number AS other", "liked"
    )
    top_neighbours = snapshot(visits.overlaps(neighbours, select_top_neighbours))
    score_expr = f"ceil({SCORE_SCALE} * liked * shared_reviewers / (reviewer_count + {PRIOR_REVIEWERS}))"
    return (
        HotKeys.of(top_neighbours.frame, "other", row_count=top_neighbours.rows)
        .join(top_neighbours.frame, neighbour_like_rates, "other")
        .join(visits.businesses, "number")
        .groupBy("number")
        .agg(expr(f"collect_list(struct(other, int({score_expr}) AS score)) AS stops"))
        .selectExpr("number", "stops.other AS others", "stops.score AS scores")
    )
