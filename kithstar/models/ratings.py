"""A baseline rating model: stars are the global mean plus a reviewer offset and a business offset."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kithstar.operators.fixed_point import solve_fixed_point
from kithstar.operators.reviews import (
    HIGHEST_STARS,
    LOWEST_STARS,
    compute_star_totals,
    filter_valid_reviews,
)
from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import materialize, snapshot

TOLERANCE = 1e-4


@dataclass(frozen=True)
class RatingModel:
    """``businesses`` has ``business_id, review_count, business_offset``; ``reviewers`` has ``user_id, user_offset``."""

    mean: float
    businesses: DataFrame
    reviewers: DataFrame

    @classmethod
    def fit(
        cls, reviews: DataFrame, penalty: float = 5.0, tolerance: float = TOLERANCE
    ) -> "RatingModel":
        """Fit the offsets by least squares with an L2 ``penalty``, to within ``tolerance`` stars.

        Uses alternating least squares. With the business offsets fixed, the optimal reviewer offsets are damped
        means and vice versa, so each iteration is two aggregations over the distinct reviewer-business pairs.
        """
        if penalty <= 0:
            raise ValueError(f"penalty must be positive, not {penalty}")
        training_data = _TrainingData(reviews, penalty)
        business_offsets = solve_fixed_point(
            training_data.businesses.table.selectExpr(
                "business", "weight", "slack", "0D AS value"
            ),
            training_data.unexplained_stars,
            update="unexplained / weight",
            error_scale="weight / slack",
            tolerance=tolerance,
        )
        businesses = training_data.businesses.table.join(business_offsets, "business")
        reviewers = training_data.reviewers.table.join(
            training_data.reviewer_offsets(business_offsets), "user"
        )
        return cls(
            training_data.mean,
            businesses.selectExpr(
                "business_id", "review_count", "value AS business_offset"
            ),
            reviewers.select("user_id", "user_offset"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars``, clamped to 1-5, to ``user_id, business_id`` pairs. Unseen ids get a zero offset."""
        pairs_snapshot = snapshot(pairs)
        joined = pairs_snapshot.frame
        for key, offsets in (
            ("business_id", self.businesses),
            ("user_id", self.reviewers),
        ):
            joined = HotKeys.of(
                pairs_snapshot.frame, key, row_count=pairs_snapshot.rows
            ).join(joined, offsets, key, "left")
        stars_expr = (
            f"{self.mean!r}D + coalesce(business_offset, 0) + coalesce(user_offset, 0)"
        )
        clamped_expr = f"greatest({LOWEST_STARS}, least({HIGHEST_STARS}, {stars_expr}))"
        return joined.selectExpr(*pairs.columns, f"{clamped_expr} AS predicted_stars")


class _TrainingData:
    """Per reviewer-business pair, the review count ``n`` and the sum of mean-centred stars ``excess``.

    Iterations join and shuffle on the integer surrogate keys ``user`` and ``business``, not the much longer string ids.
    """

    def __init__(self, reviews: DataFrame, penalty: float) -> None:
        totals = snapshot(
            compute_star_totals(
                filter_valid_reviews(reviews, "user_id"), "user_id", "business_id"
            ),
            mean="sum(star_sum) / sum(review_count)",
        )
        self.mean = (
            totals.metrics["mean"]
            if totals.rows
            else (LOWEST_STARS + HIGHEST_STARS) / 2
        )
        self.weight = f"(sum(n) + {penalty!r}D)"
        ratings = totals.frame.selectExpr(
            "user_id",
            "business_id",
            "review_count AS n",
            f"star_sum - review_count * {self.mean!r}D AS excess",
        )
        # Each iteration removes at least slack / weight of a business's error, so its last update bounds the error.
        self.reviewers = _EntityIndex(
            ratings, "user", f"{penalty!r}D / {self.weight} AS slack"
        )
        ratings = self.reviewers.with_number(ratings, "slack")
        self.businesses = _EntityIndex(
            ratings,
            "business",
            "sum(n) AS review_count",
            f"{self.weight} AS weight",
            f"{penalty!r}D + sum(n * slack) AS slack",
        )
        self.rows = materialize(
            self.businesses.with_number(ratings).select(
                "user", "business", "n", "excess"
            )
        )

    def reviewer_offsets(self, business_offsets: DataFrame) -> DataFrame:
        """Compute each reviewer's optimal ``user_offset``, given the business offsets in the ``value`` column."""
        joined = self.businesses.join(
            self.rows, business_offsets.select("business", "value")
        )
        return joined.groupBy("user").agg(
            expr(f"sum(excess - n * value) / {self.weight} AS user_offset")
        )

    def unexplained_stars(self, business_offsets: DataFrame) -> DataFrame:
        """Sum each business's residuals as ``unexplained``, after subtracting the optimal reviewer offsets."""
        joined = self.reviewers.join(self.rows, self.reviewer_offsets(business_offsets))
        return joined.groupBy("business").agg(
            expr("sum(excess - n * user_offset) AS unexplained")
        )


class _EntityIndex:
    """A materialized reviewer or business ``table`` with a surrogate key ``name`` and aggregates per ``<name>_id``."""

    def __init__(self, votes: DataFrame, name: str, *agg_exprs: str) -> None:
        self.name, self.id = name, f"{name}_id"
        grouped = votes.groupBy(self.id).agg(
            expr("count(*) AS votes"), *map(expr, agg_exprs)
        )
        indexed = snapshot(
            grouped.selectExpr(f"monotonically_increasing_id() AS {name}", "*"),
            largest="max(votes)",
        )
        self.table = indexed.frame
        self.count = indexed.rows
        max_count = indexed.metrics["largest"]
        self.hot = {
            key: HotKeys.from_counts(self.table.select(key, "votes"), max_count)
            for key in (name, self.id)
        }

    def with_number(self, votes: DataFrame, *columns: str) -> DataFrame:
        """Add the surrogate key and any extra ``columns`` from the table to ``votes``, joining on the string id."""
        return self.join(votes, self.table.select(self.id, self.name, *columns))

    def join(self, votes: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join ``votes`` to ``lookup``, which has one row per reviewer or business and the join key as first column."""
        key = lookup.columns[0]
        return self.hot[key].join(votes, lookup, key, other_rows=self.count)


def compute_bias_adjusted_ratings(
    reviews: DataFrame, penalty: float = 5.0
) -> DataFrame:
    """Estimate the stars an average reviewer would give each business, correcting for reviewer bias."""
    model = RatingModel.fit(reviews, penalty)
    adjusted_stars = (col("business_offset") + model.mean).alias("adjusted_stars")
    return model.businesses.select("business_id", "review_count", adjusted_stars)


def predict_new_ratings(
    reviews: DataFrame, cutoff: datetime, tolerance: float = TOLERANCE
) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict ratings for reviewer-business pairs first seen at or after it."""
    valid_reviews = filter_valid_reviews(reviews, "user_id", "reviewed_at")
    model = RatingModel.fit(
        valid_reviews.filter(col("reviewed_at") < cutoff), tolerance=tolerance
    )
    first_seen = valid_reviews.groupBy("user_id", "business_id").agg(
        expr("min(reviewed_at) AS first_seen")
    )
    return model.predict(
        first_seen.filter(col("first_seen") >= cutoff).drop("first_seen")
    )
