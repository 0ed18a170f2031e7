"""Friend age statistics per user. Friends are deduplicated by id; ``profiles`` must have one row per user."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit, percentile_approx

from kithstar.operators.links import deduplicate_links
from kithstar.operators.profiles import (
    MissingProfilePolicy,
    get_home_states,
    join_friend_ages,
    join_user_addresses,
    with_age,
)
from kithstar.operators.ranking import get_top_k_rows, with_position
from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import materialize

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def friend_age_sort_order() -> list[Column | str]:
    """Return the ranking's sort order: ``avg_friend_age`` descending, with ties broken by ``user_id``."""
    return [desc("avg_friend_age"), "user_id"]


def get_known_friend_ages(
    links: DataFrame,
    profiles: DataFrame,
    as_of: date | None = None,
    missing_profile: MissingProfilePolicy = "skip",
) -> DataFrame:
    """Return ``user_id, friend_id, age`` for every friend whose age is known."""
    hot_friends = HotKeys.of(links, "friend_id")
    return join_friend_ages(
        deduplicate_links(links), profiles, as_of, missing_profile, hot_friends
    ).filter("age IS NOT NULL")


def avg_friend_age(
    links: DataFrame,
    profiles: DataFrame,
    as_of: date | None = None,
    missing_profile: MissingProfilePolicy = "skip",
) -> DataFrame:
    """Return ``user_id, avg_friend_age``, truncated toward zero, for users with at least one friend of known age."""
    ages = join_friend_ages(
        deduplicate_links(links),
        profiles,
        as_of,
        missing_profile,
        HotKeys.of(links, "friend_id"),
    )
    avg_ages = ages.groupBy("user_id").agg(
        expr("sum(age) div nullif(count(age), 0) AS avg_friend_age")
    )
    return avg_ages.filter("avg_friend_age IS NOT NULL")


def rank_users_by_friend_age(avg_ages: DataFrame) -> DataFrame:
    """Rank all users by descending ``avg_friend_age``, adding a ``position`` column."""
    return with_position(avg_ages, friend_age_sort_order())


def top_avg_friend_age(
    avg_ages: DataFrame,
    profiles: DataFrame,
    k: int = 15,
    missing_profile: MissingProfilePolicy = "skip",
) -> DataFrame:
    """Return the top ``k`` users by ``avg_friend_age`` with name and address, in rank order.

    Skipped users are not replaced, so positions may have gaps.
    """
    top_users = materialize(get_top_k_rows(avg_ages, friend_age_sort_order(), k))
    enriched = join_user_addresses(
        top_users, profiles.join(top_users, "user_id", "semi"), missing_profile
    )
    return enriched.select(
        *enriched.drop("avg_friend_age").columns, "avg_friend_age"
    ).orderBy("position")


def compute_friend_age_stats(
    links: DataFrame, profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the count, min, exact median and max of friend ages per user, and the number of friends older than them.

    The median is computed from a histogram, which has one row per user and age regardless of the number of friends.
    """
    histogram = (
        get_known_friend_ages(links, profiles, as_of)
        .groupBy("user_id", "age")
        .agg(expr("count(*) AS friends"))
        .join(
            with_age(profiles, as_of).selectExpr("user_id", "age AS own_age"),
            "user_id",
            "left",
        )
        .selectExpr(
            "*",
            "sum(friends) OVER (PARTITION BY user_id ORDER BY age) AS this_young",
            "sum(friends) OVER (PARTITION BY user_id) AS total",
        )
    )
    lower_median_expr = "min(age) FILTER (WHERE 2 * this_young >= total)"
    upper_median_expr = "min(age) FILTER (WHERE 2 * this_young > total)"
    return histogram.groupBy("user_id").agg(
        expr("sum(friends) AS aged_friends"),
        expr("min(age) AS min_age"),
        expr(f"({lower_median_expr} + {upper_median_expr}) / 2 AS median_age"),
        expr("max(age) AS max_age"),
        expr("sum(friends * int(age > own_age)) AS older_friends"),
    )


def estimate_friend_age_quantiles(
    links: DataFrame,
    profiles: DataFrame,
    as_of: date | None = None,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate per-state percentiles of users' untruncated average friend age, using a mergeable sketch."""
    avg_ages = (
        get_known_friend_ages(links, profiles, as_of)
        .groupBy("user_id")
        .agg(expr("avg(age) AS mean_age"))
    )
    estimates = percentile_approx(
        "mean_age", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        avg_ages.join(get_home_states(profiles), "user_id")
        .groupBy("state")
        .agg(expr("count(*) AS user_count"), estimates.alias("age_estimate"))
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr(
            "state", "user_count", "inline(arrays_zip(percentile, age_estimate))"
        )
        .select("state", "percentile", "user_count", "age_estimate")
    )
