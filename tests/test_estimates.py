"""Check that sketch estimates over reviews and friend ages stay within their error bounds."""

import numpy as np
import pytest

from kithstar.operators.audiences import estimate_most_reviewed_businesses
from kithstar.plans import friends, reviews
from kithstar.plans.shared_sql import WITH_FRIENDS
from tests.support import collect_by_key, parametrize_datasets


@parametrize_datasets(reviews.approx_distinct_reviewers, "odd", "large")
def test_distinct_reviewer_estimates_are_within_tolerance(workbench, outcome, dataset):
    query = """
        SELECT business_id, period, count(DISTINCT user_id)
        FROM (SELECT *, unnest([CAST(year(reviewed_at) AS TEXT), 'all']) AS period FROM reviews)
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND period IS NOT NULL GROUP BY ALL"""
    exact = collect_by_key(workbench.sql(query, dataset), 2)
    estimates = collect_by_key(outcome, 2)
    assert estimates == pytest.approx(exact, rel=0.05, abs=1)
    assert min(estimates.values()) >= 1


def assert_heavy_hitters(estimates: dict, counts: dict) -> None:
    total = sum(counts.values())
    assert estimates.keys() >= {
        business for business, count in counts.items() if count >= 0.001 * total
    }
    for business, (estimate, total_reviews) in estimates.items():
        assert counts[business] >= 0.0005 * total
        assert abs(estimate - counts[business]) <= 0.0005 * total
        assert total_reviews == total


@parametrize_datasets(reviews.approx_busiest_businesses, "odd", "large")
def test_busiest_businesses_include_all_heavy_hitters(workbench, outcome, dataset):
    query = "SELECT business_id, count(*) FROM reviews WHERE business_id IS NOT NULL GROUP BY ALL"
    assert_heavy_hitters(
        collect_by_key(outcome), collect_by_key(workbench.sql(query, dataset))
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    long_tail = spark.range(400_000).selectExpr(
        "string(if(id % 1000 < 30, id % 1000, id)) AS business_id"
    )
    estimates = collect_by_key(estimate_most_reviewed_businesses(long_tail))
    assert len(estimates) == 30
    assert_heavy_hitters(
        estimates, collect_by_key(long_tail.groupBy("business_id").count())
    )


@parametrize_datasets(friends.approx_friend_age_quantiles, "odd", "large")
def test_age_percentiles_are_within_rank_error_bounds(workbench, outcome, dataset):
    query = f"""{WITH_FRIENDS}
        SELECT state, list(mean) FROM (SELECT user_id, avg(age) AS mean FROM friend_ages GROUP BY ALL)
        JOIN users USING (user_id) WHERE state <> '' AND mean IS NOT NULL GROUP BY ALL"""
    means = collect_by_key(workbench.sql(query, dataset))
    estimates = collect_by_key(outcome, 2)
    assert estimates.keys() == {
        (state, percentile) for state in means for percentile in (10, 50, 90, 99)
    }
    for (state, percentile), (user_count, estimate) in estimates.items():
        differences = np.round(np.array(means[state]) - estimate, 9)
        assert user_count == len(differences) and 0 in differences
        assert (differences < 0).sum() <= (percentile + 1) / 100 * user_count + 1
        assert (differences <= 0).sum() >= (percentile - 1) / 100 * user_count - 1
