"""Business and reviewer similarity based on co-reviews."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, monotonically_increasing_id

from kithstar.operators.overlaps import CandidateFilter, find_top_overlaps
from kithstar.operators.ranking import top_k_per_group, with_position
from kithstar.operators.similarity import find_similar_sets
from kithstar.operators.skew import HotKeys
from kithstar.operators.sliced_sets import SlicedSets
from kithstar.sources.scratch import materialize, snapshot


@dataclass(frozen=True)
class Visits:
    """Business-reviewer pairs, with businesses indexed from 0 in order of reviewer count.

    ``businesses`` has ``number, business_id, reviewer_count``, and ``reviewers`` has ``reviewer, user_id, visited``.
    ``entries`` has distinct ``number, reviewer``: integer surrogate keys that are much cheaper to shuffle than the ids.
    """

    businesses: DataFrame
    business_count: int
    reviewers: DataFrame
    entries: DataFrame
    busiest: HotKeys

    @classmethod
    def of(cls, reviews: DataFrame, largest_first: bool) -> "Visits":
        """Index the businesses and reviewers in ``reviews``, ignoring rows where either id is null."""
        visits_with_user_id = materialize(
            _deduplicate_visits(reviews.select("business_id", "user_id").dropna())
        )
        visits = visits_with_user_id.drop("user_id")
        reviewer_counts = visits.groupBy("business_id").agg(
            expr("count(*) AS reviewer_count")
        )
        sort_order = [
            desc("reviewer_count") if largest_first else "reviewer_count",
            "business_id",
        ]
        indexed_businesses = snapshot(
            with_position(reviewer_counts, sort_order).withColumnRenamed(
                "position", "number"
            ),
            largest="coalesce(max(reviewer_count), 0)",
        )
        hot_business_ids, hot_business_indices = (
            HotKeys.from_counts(
                indexed_businesses.frame.select(key, "reviewer_count"),
                indexed_businesses.metrics["largest"],
            )
            for key in ("business_id", "number")
        )
        entries = materialize(
            hot_business_ids.join(
                visits, indexed_businesses.frame, "business_id"
            ).select("number", "reviewer")
        )
        reviewers = visits_with_user_id.groupBy("reviewer", "user_id").agg(
            expr("count(*) AS visited")
        )
        return cls(
            indexed_businesses.frame,
            indexed_businesses.rows,
            reviewers,
            entries,
            hot_business_indices,
        )

    def overlaps(self, k: int, candidate_filter: CandidateFilter) -> DataFrame:
        """Return ``number, other, shared_reviewers`` for the candidates selected by ``candidate_filter``.

        ``candidate_filter`` receives ``owner, other, shared`` rows that include each business's top ``k``.
        """
        candidates = find_top_overlaps(
            self.entries.toDF("owner", "member"), k, shortlist=candidate_filter
        )
        return candidates.selectExpr(
            "owner AS number", "other", "shared AS shared_reviewers"
        )


def _deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Deduplicate ``business_id, user_id`` and add a ``reviewer`` surrogate key, stable only once materialized."""
    hot_users = HotKeys.of(visits, "user_id")
    non_hot_visits, hot_visits = hot_users.split(visits, "user_id")
    distinct_visits = (
        non_hot_visits.repartition("user_id")
        .distinct()
        .withColumn("serial", monotonically_increasing_id())
    )
    keyed_visits = distinct_visits.selectExpr(
        *visits.columns, "min(serial) OVER (PARTITION BY user_id) AS reviewer"
    )
    if not hot_users:
        return keyed_visits
    surrogate_keys = materialize(
        hot_users.table.selectExpr(
            "user_id", "-1 - monotonically_increasing_id() AS reviewer"
        )
    )
    return keyed_visits.unionByName(
        hot_visits.distinct().join(broadcast(surrogate_keys), "user_id")
    )


def find_co_reviewed_businesses(
    reviews: DataFrame, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the top ``k`` other businesses for each business, by Jaccard similarity of their reviewer sets."""
    # For equal overlap, the business with fewer reviewers is more similar, so it must have the lower index.
    visits = Visits.of(reviews, largest_first=False)
    candidates = snapshot(
        visits.overlaps(k, partial(_prune_candidates, k=k, min_shared=min_shared))
    )
    business_indices = candidates.frame.selectExpr(
        "explode(array(number, other)) AS number"
    )
    hot_keys = HotKeys.of(business_indices, "number", row_count=candidates.rows)
    other_businesses = visits.businesses.toDF(
        "other", "other_business_id", "other_count"
    )
    scored = hot_keys.join(
        hot_keys.join(candidates.frame, other_businesses, "other"),
        visits.businesses,
        "number",
    ).withColumn(
        "similarity",
        expr("shared_reviewers / (reviewer_count + other_count - shared_reviewers)"),
    )
    top_matches = top_k_per_group(
        scored, ["number"], [desc("similarity"), "other_business_id"], k
    )
    return top_matches.select(
        "business_id", "other_business_id", "position", "shared_reviewers", "similarity"
    )


def _prune_candidates(overlaps: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Drop candidates below ``min_shared`` or dominated by ``k`` lower-indexed ones with at least as much overlap."""
    return (
        top_k_per_group(
            overlaps.filter(f"shared >= {min_shared}"),
            ["owner", "shared"],
            ["other"],
            k,
        )
        .selectExpr("*", f"if(position = {k - 1}, other, NULL) AS last_placed")
        .selectExpr(
            "*",
            "min(last_placed) OVER (PARTITION BY owner ORDER BY shared DESC) AS cutoff",
        )
        .filter("cutoff IS NULL OR other <= cutoff")
    )


def find_similar_reviewers(
    reviews: DataFrame, threshold: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return all reviewer pairs whose sets of businesses have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(
        SlicedSets.of(reviews, "user_id", "business_id"), threshold, min_shared
    )
    return pairs.toDF("user_a", "user_b", "shared_businesses", "similarity")
