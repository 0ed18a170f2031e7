"""Queries that train and apply models on the stored tables, using time-based or user-based holdouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithstar.models import (
    attributes,
    embeddings,
    fakes,
    friendships,
    ratings,
    recommendations,
    segments,
)
from kithstar.plans.inputs import load_network, load_profiles, load_reviews
from kithstar.plans.parameters import (
    AS_OF,
    FRIENDING_CUTOFF,
    HOLD_OUT_EVERY,
    REVIEW_CUTOFF,
)
from kithstar.sources.tables import read_tables


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business ratings adjusted for reviewer bias."""
    return ratings.compute_bias_adjusted_ratings(load_reviews(spark, data_dir))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict reviewers' ratings for businesses they have not rated yet."""
    return ratings.predict_new_ratings(load_reviews(spark, data_dir), REVIEW_CUTOFF)


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten businesses to each reviewer."""
    training_reviews = load_reviews(spark, data_dir).filter(
        col("reviewed_at") < REVIEW_CUTOFF
    )
    return recommendations.recommend_businesses(training_reviews)


def predict_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the link probability for each requested pair of non-friends."""
    requests, events = read_tables(spark, data_dir, "pair_requests", "friend_events")
    network = load_network(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    return friendships.predict_friendships(
        network, requests, events, profiles, FRIENDING_CUTOFF
    )


def infer_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing and held-out ages from each user's friends."""
    network = load_network(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    return attributes.infer_ages(network, profiles, AS_OF, HOLD_OUT_EVERY)


def infer_home_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing and held-out home states from each user's friends."""
    network = load_network(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    return attributes.infer_home_states(network, profiles, HOLD_OUT_EVERY)


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reviewers into eight segments by the count, mean and spread of their ratings."""
    return segments.segment_reviewers(load_reviews(spark, data_dir))


def user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-dimensional embedding for each user with friends, for similarity search and as model features."""
    return embeddings.compute_user_embeddings(load_network(spark, data_dir))


def fake_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each review is to be fake and include the contributing signals."""
    return fakes.score_fake_reviews(
        *read_tables(spark, data_dir, "reviews", "businesses", "reviewers")
    )
