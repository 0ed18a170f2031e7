"""Rating trends over time. Windows run over monthly or daily aggregates, so the date range bounds their size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kithstar.functions.dates import utc_day, utc_month
from kithstar.operators.reviews import compute_star_totals, filter_valid_reviews


def _windowed_mean_expr(window: str) -> str:
    return f"sum(star_sum) OVER ({window}) / sum(review_count) OVER ({window})"


def compute_monthly_rating_trend(
    reviews: DataFrame, trailing_months: int = 12
) -> DataFrame:
    """Compute the monthly, trailing and cumulative average rating per business and UTC month."""
    with_month = filter_valid_reviews(reviews, "reviewed_at").withColumn(
        "month_start", utc_month("reviewed_at")
    )
    month_window = (
        "PARTITION BY business_id ORDER BY year(month_start) * 12 + month(month_start)"
    )
    trailing_window = (
        f"{month_window} RANGE BETWEEN {trailing_months - 1} PRECEDING AND CURRENT ROW"
    )
    return compute_star_totals(with_month, "business_id", "month_start").selectExpr(
        "business_id",
        "month_start",
        "review_count",
        "star_sum / review_count AS avg_stars",
        f"{_windowed_mean_expr(trailing_window)} AS trailing_avg_stars",
        f"{_windowed_mean_expr(month_window)} AS running_avg_stars",
    )


def compute_daily_review_volume(reviews: DataFrame, prior_days: int = 28) -> DataFrame:
    """Compute the review count and average rating per business and UTC day, and over the preceding ``prior_days``."""
    with_day = filter_valid_reviews(reviews, "reviewed_at").withColumn(
        "review_day", utc_day("reviewed_at")
    )
    prior_window = f"PARTITION BY business_id ORDER BY unix_date(review_day) RANGE BETWEEN {prior_days} PRECEDING AND 1 PRECEDING"
    return compute_star_totals(with_day, "business_id", "review_day").selectExpr(
        "business_id",
        "review_day",
        "review_count",
        "star_sum / review_count AS avg_stars",
        f"coalesce(sum(review_count) OVER ({prior_window}), 0) AS prior_count",
        f"{_windowed_mean_expr(prior_window)} AS prior_avg_stars",
    )


def detect_review_bursts(
    reviews: DataFrame, min_reviews: int = 10, factor: int = 5, prior_days: int = 28
) -> DataFrame:
    """Return days with at least ``min_reviews`` and at least ``factor`` times the business's recent daily volume."""
    count = col("review_count")
    is_burst = (count >= min_reviews) & (
        count * prior_days >= col("prior_count") * factor
    )
    return compute_daily_review_volume(reviews, prior_days).filter(is_burst)


def compute_repeat_rating_changes(reviews: DataFrame) -> DataFrame:
    """Summarize the change from first to latest rating among each business's returning reviewers.

    Changes are measured per user, so unlike an overall rating trend they are unaffected by shifts in the reviewer mix.
    Timestamp ties are broken by the highest rating.
    """
    return (
        filter_valid_reviews(reviews, "user_id", "reviewed_at")
        .groupBy("business_id", "user_id")
        .agg(
            expr(
                "max_by(stars, struct(reviewed_at, stars)) - min_by(stars, struct(reviewed_at, -stars)) AS change"
            ),
            expr("min(reviewed_at) < max(reviewed_at) AS returned"),
        )
        .filter("returned")
        .groupBy("business_id")
        .agg(
            expr("count(*) AS returning_reviewers"),
            expr("count_if(change > 0) AS raised"),
            expr("count_if(change < 0) AS lowered"),
            expr("avg(change) AS avg_change"),
        )
    )


def compute_reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Compute active reviewers and retention rate per cohort (UTC month of first review) and ``months_later``."""
    return (
        reviews.select("user_id", utc_month("reviewed_at").alias("month"))
        .dropna()
        .distinct()
        .selectExpr("month", "min(month) OVER (PARTITION BY user_id) AS first_month")
        .groupBy(
            "first_month",
            expr("bigint(months_between(month, first_month)) AS months_later"),
        )
        .agg(expr("count(*) AS reviewer_count"))
        .selectExpr(
            "*",
            "reviewer_count / max(reviewer_count) OVER (PARTITION BY first_month) AS retained_share",
        )
    )
