"""Data quality checks for issues that silently duplicate or drop rows in the friend and review jobs.

Each table is aggregated to one row per id before joining, so hot keys cannot skew the joins.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_date, expr, lit, max_by

from kithstar.operators.links import LINK_COLUMNS, PAIR_COLUMNS, canonical_pair_exprs
from kithstar.operators.reviews import STARS_IN_RANGE
from kithstar.operators.rows import count_duplicates


def _count_issues(df: DataFrame, **aggregates: str) -> DataFrame:
    """Return one ``issue, found`` row per named SQL aggregate. Counts are 0 for an empty input."""
    totals = df.selectExpr(
        *[f"bigint(coalesce({sql}, 0)) AS {issue}" for issue, sql in aggregates.items()]
    )
    return totals.unpivot([], list(aggregates), "issue", "found")


def _count_versions(df: DataFrame, key: str) -> DataFrame:
    """Count the total rows (``copies``) and distinct rows (``versions``) per key."""
    return (
        count_duplicates(df)
        .groupBy(key)
        .agg(expr("sum(copies) AS copies"), expr("count(*) AS versions"))
    )


def audit_graph(
    links: DataFrame, profile_versions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count duplicate, one-sided and self links, unknown or friendless users, and missing, duplicate or bad profiles."""
    pairs = (
        links.filter("friend_id IS NOT NULL")
        .selectExpr(*canonical_pair_exprs(*LINK_COLUMNS), "user_id")
        .groupBy(PAIR_COLUMNS)
        .agg(
            expr("count(*) AS copies"),
            expr("if(min(user_id) = max(user_id), 1, 2) AS directions"),
        )
    )
    source_users = links.selectExpr(
        "user_id", "true AS has_row", "friend_id IS NOT NULL AS lists_someone"
    )
    target_users = links.filter("friend_id IS NOT NULL").selectExpr(
        "friend_id", "false", "false"
    )
    users = (
        source_users.union(target_users)
        .groupBy("user_id")
        .agg(
            expr("bool_or(has_row) AS has_row"),
            expr("bool_or(lists_someone) AS lists_someone"),
        )
    )
    has_valid_birth_date = max_by("birth_date", "line_no") <= (
        current_date() if as_of is None else lit(as_of)
    )
    profiles = profile_versions.groupBy("user_id").agg(
        expr("count(*) AS versions"), has_valid_birth_date.alias("born")
    )
    link_issues = _count_issues(
        pairs,
        repeated_links="sum(copies - directions)",
        self_links="count_if(user_a = user_b)",
        one_sided_links="count_if(user_a <> user_b AND directions = 1)",
    )
    user_issues = _count_issues(
        users.join(profiles, "user_id", "full"),
        unknown_friends="count_if(NOT has_row)",
        friendless_users="count_if(has_row AND NOT lists_someone)",
        missing_profiles="count_if(versions IS NULL)",
        repeated_profiles="count_if(versions > 1)",
        bad_birth_dates="count_if(versions > 0 AND born IS NOT TRUE)",
    )
    return link_issues.union(user_issues)


def audit_reviews(
    reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """Count duplicates, conflicting versions, unknown ids and invalid ratings in the review tables."""

    def count_reviews_and_versions(dimension: DataFrame, key: str) -> DataFrame:
        return (
            reviews.groupBy(key)
            .agg(expr("count(*) AS reviews"))
            .join(_count_versions(dimension, key), key, "full")
        )

    duplicates_expr = "sum(copies - versions)"
    conflicts_expr = "count_if(versions > 1)"
    orphans_expr = "sum(reviews) FILTER (WHERE versions IS NULL)"
    issue_counts = [
        _count_issues(
            _count_versions(reviews, "review_id"),
            repeated_reviews=duplicates_expr,
            conflicting_reviews=conflicts_expr,
        ),
        _count_issues(reviews, bad_stars=f"count_if(({STARS_IN_RANGE}) IS NOT TRUE)"),
        _count_issues(
            count_reviews_and_versions(businesses, "business_id"),
            unknown_business=orphans_expr,
            repeated_businesses=duplicates_expr,
            conflicting_businesses=conflicts_expr,
            unreviewed_businesses="count_if(reviews IS NULL)",
        ),
        _count_issues(
            count_reviews_and_versions(reviewers, "user_id"),
            unknown_reviewer=orphans_expr,
            conflicting_reviewers=conflicts_expr,
        ),
    ]
    return reduce(DataFrame.union, issue_counts)
