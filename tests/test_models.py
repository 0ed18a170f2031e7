"""Tests for the models: exact solutions where available, otherwise holdout accuracy, plus data leakage checks."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from kithstar.graph.network import Network
from kithstar.models.embeddings import compute_user_embeddings
from kithstar.models.fakes import FAKE_REVIEW_SIGNALS
from kithstar.models.recommendations import recommend_businesses
from kithstar.models.segments import segment_reviewers
from kithstar.plans import models
from kithstar.plans.inputs import load_links, load_reviews
from kithstar.plans.parameters import FRIENDING_CUTOFF, REVIEW_CUTOFF
from kithstar.plans.shared_sql import WITH_NETWORK, WITH_REVIEWS
from tests import brute_force, odd_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    computed,
    parametrize_datasets,
    rows,
)


@parametrize_datasets(models.bias_adjusted_ratings, "odd", "small")
def test_adjusted_ratings_match_least_squares_solution(workbench, outcome, dataset):
    reviews = workbench.rows(
        f"{WITH_REVIEWS} SELECT 'user ' || user_id, business_id, stars FROM signed",
        dataset,
    )
    index = {
        name: i
        for i, name in enumerate({name for review in reviews for name in review[:2]})
    }
    design = np.zeros((len(reviews), len(index)))
    stars = np.array([review[2] for review in reviews])
    for row, (user, business, _) in enumerate(reviews):
        design[row, [index[user], index[business]]] = 1
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(index)), design.T @ (stars - stars.mean())
    )
    assert collect_by_key(outcome) == {
        business: (
            count,
            pytest.approx(stars.mean() + biases[index[business]], abs=1e-4),
        )
        for business, count in Counter(review[1] for review in reviews).items()
    }


@pytest.fixture
def past_and_future(workbench, dataset):
    sql_prefix = f"{WITH_REVIEWS} SELECT user_id, business_id, stars FROM signed WHERE reviewed_at"
    return [
        workbench.rows(f"{sql_prefix} {comparison} '{REVIEW_CUTOFF}'", dataset)
        for comparison in ("<", ">=")
    ]


@parametrize_datasets(models.predict_ratings, "odd", "medium")
def test_predicted_ratings_beat_mean_baseline(outcome, past_and_future):
    train, holdout = past_and_future
    seen = {review[:2] for review in train}
    mean = statistics.mean(review[2] for review in train)
    test_rows = [review for review in holdout if review[:2] not in seen]
    predicted = collect_by_key(outcome, 2)
    assert predicted.keys() == {review[:2] for review in test_rows}
    assert all(1 <= stars <= 5 for stars in predicted.values())
    if len(test_rows) >= 1_000:
        error = np.linalg.norm(
            [predicted[user, business] - stars for user, business, stars in test_rows]
        )
        assert error <= 0.85 * np.linalg.norm([mean - stars for *_, stars in test_rows])


@parametrize_datasets(models.recommend_businesses, "odd", "medium")
def test_recommendations_are_unseen_and_beat_popularity_baseline(
    outcome, past_and_future
):
    train, holdout = past_and_future
    seen = {review[:2] for review in train}
    popularity = Counter(business for _, business in seen)
    ranking = sorted(popularity, key=lambda business: (-popularity[business], business))
    user_recs = defaultdict(dict)
    for (user, position), business in collect_by_key(outcome, 2).items():
        user_recs[user][business] = position
    assert user_recs.keys() == {user for user, _ in seen}
    baseline_recs = {}
    for user, positions in user_recs.items():
        unseen = [business for business in ranking if (user, business) not in seen]
        baseline_recs[user] = unseen[:10]
        assert positions.keys() <= set(unseen)
        assert sorted(positions.values()) == list(range(len(baseline_recs[user])))
    targets = {
        (user, business)
        for user, business, stars in holdout
        if stars >= 4 and user in user_recs
    } - seen
    if len(targets) >= 500:
        hits = sum(business in user_recs[user] for user, business in targets)
        assert hits >= 1.2 * sum(
            business in baseline_recs[user] for user, business in targets
        )


def recommend_from_all_evidence(workbench):
    return rows(
        recommend_businesses(
            load_reviews(workbench.spark, str(workbench.folders["odd"])),
            k=3,
            neighbours=None,
        )
    )


@computed(recommend_from_all_evidence)
def test_recommendations_without_neighbour_limit_match_brute_force(workbench, outcome):
    reviewers = defaultdict(set)
    stars = defaultdict(list)
    expected = []
    for user, business, rating in workbench.rows(
        f"{WITH_REVIEWS} SELECT user_id, business_id, stars FROM signed", "odd"
    ):
        reviewers[business].add(user)
        stars[business].append(rating)

    def score(user: str, business: str) -> int:
        positive_rate = (sum(rating >= 4 for rating in stars[business]) + 5) / (
            len(stars[business]) + 10
        )
        co_reviewer_sets = (
            user_ids for user_ids in reviewers.values() if user in user_ids
        )
        return sum(
            math.ceil(
                10**6
                * positive_rate
                * len(user_ids & reviewers[business])
                / (len(user_ids) + 10)
            )
            for user_ids in co_reviewer_sets
        )

    for user in set().union(*reviewers.values()):
        unseen = [
            (-score(user, name), -len(user_ids), name)
            for name, user_ids in reviewers.items()
            if user not in user_ids
        ]
        expected += [
            (user, position, name)
            for position, (*_, name) in enumerate(sorted(unseen)[:3])
        ]
    assert len(reviewers) > 30
    assert_same_rows(outcome, expected)


@parametrize_datasets(models.predict_friendships, "odd", "large")
def test_friendship_scores_predict_future_links(workbench, outcome, dataset):
    labels_sql = f"""{WITH_NETWORK}
        SELECT request_id, first_add IS NOT NULL FROM pair_requests
        ANTI JOIN friends ON user_id = user1 AND friend_id = user2
        LEFT JOIN (SELECT list_sort([user_id, friend_id]) AS pair, min(event_time) AS first_add
                   FROM friend_events WHERE change_type = 'add' GROUP BY ALL) ON pair = list_sort([user1, user2])
        WHERE user1 <> user2 AND (first_add IS NULL OR first_add >= '{FRIENDING_CUTOFF}')"""
    labels = collect_by_key(workbench.sql(labels_sql, dataset))
    scores = collect_by_key(outcome)
    assert scores.keys() == labels.keys()
    assert all(0 <= score <= 1 for score in scores.values())
    positives, negatives = (
        [scores[key] for key in scores if labels[key] is label]
        for label in (True, False)
    )
    if len(positives) >= 100:
        assert brute_force.roc_auc(positives, negatives) >= 0.75


def validate_holdout_split(
    workbench, dataset, label_expr: str, predictions: dict
) -> tuple[list, list[tuple]]:
    """Check which users have predictions. Return the training labels and the holdout (label, prediction) pairs."""
    users_sql = f"{WITH_NETWORK} SELECT user_id, {label_expr}, user_id IN (SELECT user_id FROM degrees) FROM people"
    users = workbench.rows(users_sql, dataset)
    targets = {
        user: label
        for user, label, has_friend in users
        if has_friend and (label is None or user % 5 == 0)
    }
    assert {user: held_out for user, (held_out, _) in predictions.items()} == {
        user: label is not None for user, label in targets.items()
    }
    train_labels = [label for user, label, _ in users if label is not None and user % 5]
    assert {pred for _, pred in predictions.values()} <= set(train_labels)
    return train_labels, [
        (label, predictions[user][1])
        for user, label in targets.items()
        if label is not None
    ]


@parametrize_datasets(models.infer_ages, "odd", "medium")
def test_inferred_ages_beat_median_baseline(workbench, outcome, dataset):
    train_labels, holdout = validate_holdout_split(
        workbench, dataset, "age", collect_by_key(outcome)
    )
    if len(holdout) >= 200:
        median = statistics.median(train_labels)
        assert sum(abs(age - pred) for age, pred in holdout) <= 0.8 * sum(
            abs(age - median) for age, _ in holdout
        )


@parametrize_datasets(models.infer_home_states, "odd", "medium")
def test_inferred_states_beat_majority_class_baseline(workbench, outcome, dataset):
    train_labels, holdout = validate_holdout_split(
        workbench, dataset, "nullif(state, '')", collect_by_key(outcome)
    )
    if len(holdout) >= 200:
        majority_class = statistics.mode(train_labels)
        assert (
            statistics.mean(
                (state == pred) - (state == majority_class) for state, pred in holdout
            )
            >= 0.25
        )


def with_and_without_tampering(workbench, query):
    """Run a query on the "odd" dataset and on a copy with all holdout data perturbed."""
    tables = odd_tables.build_tables()
    if query is not models.predict_friendships:
        tables["profiles"] = [
            (
                row
                if row[1] % 5
                else (
                    *row[:6],
                    row[6] and "Elsewhere",
                    *row[7:10],
                    row[10] and date(1777, 7, 7),
                )
            )
            for row in tables["profiles"]
        ]
    tables["reviews"] = [
        (
            *ids,
            (
                6 - stars
                if stars and reviewed_at and reviewed_at >= REVIEW_CUTOFF
                else stars
            ),
            reviewed_at,
        )
        for *ids, stars, reviewed_at in tables["reviews"]
    ]
    tables["friend_events"] = [
        row for row in tables["friend_events"] if row[4] < FRIENDING_CUTOFF
    ]
    folders = (
        workbench.folders["odd"],
        odd_tables.write(workbench.new_folder(), tables),
    )
    return [rows(query(workbench.spark, str(folder))) for folder in folders]


HOLDOUT_QUERIES = (
    models.predict_ratings,
    models.recommend_businesses,
    models.predict_friendships,
    models.infer_ages,
    models.infer_home_states,
)


@pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, marks=computed(with_and_without_tampering, query))
        for query in HOLDOUT_QUERIES
    ],
)
def test_holdout_data_does_not_leak_into_model(outcome, query):
    assert_same_rows(*outcome)


@parametrize_datasets(models.reviewer_segments, "odd", "medium")
def test_segments_are_compact(workbench, outcome, dataset):
    features_sql = f"{WITH_REVIEWS} SELECT user_id, count(*), avg(stars), stddev_pop(stars) FROM signed GROUP BY ALL"
    user_features = collect_by_key(workbench.sql(features_sql, dataset))
    actual = collect_by_key(outcome)
    assert actual.keys() == user_features.keys()
    assert all(
        actual[user][:2] == pytest.approx(features[:2])
        for user, features in user_features.items()
    )
    points = np.array(
        [
            (np.log(count), mean, stddev)
            for count, mean, stddev in user_features.values()
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([actual[user][2] for user in user_features])
    assert set(segments) == set(range(8))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95


def test_identical_reviewers_share_one_segment(spark):
    reviews_df = spark.range(5).selectExpr(
        "string(id) AS user_id", "'b' AS business_id", "3.7D AS stars"
    )
    assert len({segment for *_, segment in rows(segment_reviewers(reviews_df))}) == 1


def embed_without_a_tenth_of_the_friendships(workbench):
    links_df = load_links(workbench.spark, str(workbench.folders["medium"]))
    return collect_by_key(
        compute_user_embeddings(
            Network.of(links_df.filter("(user_id + friend_id) % 10 <> 0"))
        )
    )


@computed(embed_without_a_tenth_of_the_friendships)
def test_embedding_similarity_ranks_holdout_edges_above_non_edges(workbench, outcome):
    graph = brute_force.build_graph(workbench.rows("FROM friend_links", "medium"))
    edges = brute_force.list_edges(graph)
    rng = random.Random(0)
    assert outcome.keys() == {user for a, b in edges if (a + b) % 10 for user in (a, b)}
    assert np.linalg.norm(list(outcome.values()), axis=1) == pytest.approx(1, abs=1e-5)
    holdout_edges = [
        (a, b) for a, b in edges if (a + b) % 10 == 0 and a in outcome and b in outcome
    ]
    non_edges = [
        (a, b)
        for a, b in (rng.sample(sorted(outcome), 2) for _ in range(1_000))
        if b not in graph[a]
    ]
    similarities = (
        [np.dot(outcome[a], outcome[b]) for a, b in pairs]
        for pairs in (holdout_edges, non_edges)
    )
    assert brute_force.roc_auc(*similarities) >= 0.8


def score_with_planted_fakes(workbench):
    # Synthetic fakes: a ring posting coordinated five-star reviews of three businesses,
    # and a one-day burst from new accounts.
    tables = {
        name: workbench.rows(f"FROM {name}", "small")
        for name in ("reviews", "businesses", "reviewers")
    }
    targets = sorted({business for business, *_ in tables["businesses"]})[:4]
    ring = [
        (f"ring{member}", targets[day], 5.0, day)
        for member, day in itertools.product(range(5), range(3))
    ]
    burst = [(f"rush{member}", targets[3], 1.0, 0) for member in range(20)]
    for i, (user, business, stars, day) in enumerate(ring + burst):
        tables["reviews"].append(
            (
                f"planted{i}",
                user,
                business,
                stars,
                odd_tables.START + timedelta(days=day),
            )
        )
        tables["reviewers"].append((user, "Made Up"))
    return collect_by_key(
        models.fake_review_scores(
            workbench.tight, str(odd_tables.write(workbench.new_folder(), tables))
        )
    )


@computed(score_with_planted_fakes)
def test_injected_fake_reviews_score_highest(workbench, outcome):
    genuine_ids = {
        review for (review,) in workbench.rows("SELECT review_id FROM reviews", "small")
    }
    scores = {review: score for review, (_, _, score, _) in outcome.items()}
    assert len(scores) == len(genuine_ids) + 35
    assert all(
        0 <= score <= 1 and bool(signals) == (score > 0)
        for _, _, score, signals in outcome.values()
    )
    injected_scores = [scores[review] for review in scores.keys() - genuine_ids]
    assert (
        brute_force.roc_auc(injected_scores, [scores[review] for review in genuine_ids])
        >= 0.95
    )
    assert (
        "in_step_with_ring" in outcome["planted0"][3]
        and "pushes_burst" in outcome["planted34"][3]
    )


def score_one_case_per_sign(workbench):
    # Synthetic reviews, each named after the case it covers. Business "steady" has six normal four-star reviews.
    def to_timestamp(day_offset):
        return (
            None
            if day_offset is None
            else odd_tables.START + timedelta(days=day_offset)
        )

    reviews = [(f"steady{n}", "regular", "steady", 4.0, 10 * n) for n in range(6)]
    reviews += [
        ("far", "critic", "steady", 1.0, 70),
        ("near", "once", "steady", 3.0, 80),
        ("six", "regular", "steady", 6.0, 90),
    ]
    reviews += [
        (f"ring{user}{n}", f"ring{user}", f"shop{n}", 5.0, n)
        for user in "ab"
        for n in range(3)
    ]
    reviews += [(f"aside{n}", "ringb", f"shop{n}", 3.0, 50 + n) for n in range(9)]
    reviews += [
        (f"rush{n}", f"rusher{n}", "rushed", 1.0 if n else 3.0, 0) for n in range(20)
    ]
    reviews += [
        (f"spree{n}", "spree", f"shop{n}", 3.0, max(104, 100 + n)) for n in range(13)
    ]
    reviews += [
        (f"undated{n}", "undated", f"shop{n}", 3.0, None if n else 7) for n in range(6)
    ]
    tables = {
        "reviewers": sorted({(review[1], "Made Up") for review in reviews}),
        "businesses": sorted({(review[2], "", "") for review in reviews}),
    }
    reviews += [
        ("stranger", "nobody", "shop0", 3.0, 200),
        ("nowhere", "regular", "gone", 3.0, 200),
    ]
    tables["reviews"] = [(*review[:4], to_timestamp(review[4])) for review in reviews]
    return collect_by_key(
        models.fake_review_scores(
            workbench.spark, str(odd_tables.write(workbench.new_folder(), tables))
        )
    )


@computed(score_one_case_per_sign)
def test_each_signal_flags_positive_case_but_not_near_misses(outcome):
    cases = {
        "ring_member": ("aside0", "spree0"),
        "in_step_with_ring": ("ringb0", "aside0"),
        "burst_day": ("rush0", "steady0"),
        "pushes_burst": ("rush1", "rush0"),
        "far_from_others": ("far", "near", "six"),
        "one_off_extreme": ("far", "near", "ringa0"),
        "many_in_a_day": ("spree0", "spree5", "undated0", "undated1"),
        "unknown_reviewer": ("stranger", "nowhere"),
        "unknown_business": ("nowhere", "stranger"),
        "impossible_stars": ("six", "ringa0"),
    }
    assert cases.keys() == FAKE_REVIEW_SIGNALS.keys()
    for signal, reviews in cases.items():
        assert [
            review for review in reviews if signal in outcome[review][3].split(",")
        ] == [reviews[0]], signal
    assert outcome["aside0"][2] == pytest.approx(0.6 * 3 / 12)


@parametrize_datasets(models.fake_review_scores, "medium")
def test_fake_review_scores_agree_with_moderator_verdicts(workbench, outcome, dataset):
    verdicts_path = f"'{workbench.folders[dataset]}/review_verdicts.parquet'"
    labels = workbench.rows(
        f"SELECT review_id, arg_max(is_fake, verdict_id) FROM {verdicts_path} GROUP BY ALL",
        dataset,
    )
    scored = collect_by_key(outcome)
    scores = (
        [
            scored[review][2]
            for review, is_fake in labels
            if is_fake is label and review in scored
        ]
        for label in (True, False)
    )
    assert brute_force.roc_auc(*scores) >= 0.75
