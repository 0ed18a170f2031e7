"""Impute missing ages and states from a user's friends.

Each friend votes with their own value, weighted by (1 + mutual friends) raised to a *closeness* exponent. The exponent
is tuned by predicting known values, never using the user's own value, and picking the lowest loss. With
``hold_out_every``, users whose id is a multiple of it are held out of both voting and tuning to serve as a test set.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from kithstar.graph.network import Network
from kithstar.operators.links import PAIR_COLUMNS, symmetrise_edges
from kithstar.operators.profiles import with_age
from kithstar.sources.scratch import materialize

CLOSENESS_EXPONENTS = (0.0, 0.5, 1.0)

# Fallback estimate when no user has a known age.
DEFAULT_AGE = 40

# Aggregates ``value, weight`` rows into one ``guess`` per group of the given key columns.
VoteAggregator = Callable[[DataFrame, list[str]], DataFrame]


def infer_ages(
    network: Network,
    profiles: DataFrame,
    as_of: date | None = None,
    hold_out_every: int | None = None,
) -> DataFrame:
    """Return ``user_id, held_out, age_estimate`` for users with a friend and a profile with a null or held-out birth date."""
    ages = with_age(profiles, as_of).selectExpr("user_id", "age AS value")
    predictions = _infer_attribute(
        network, ages, hold_out_every, _weighted_median, loss="abs(guess - value)"
    )
    return predictions.selectExpr(
        "user_id", "held_out", f"double(coalesce(guess, {DEFAULT_AGE})) AS age_estimate"
    )


def infer_home_states(
    network: Network, profiles: DataFrame, hold_out_every: int | None = None
) -> DataFrame:
    """Return ``user_id, held_out, predicted_state`` for users with a friend and a profile with a missing or held-out state."""
    states = profiles.selectExpr("user_id", "nullif(state, '') AS value")
    predictions = _infer_attribute(
        network, states, hold_out_every, _weighted_mode, loss="int(guess <> value)"
    )
    return predictions.withColumnRenamed("guess", "predicted_state")


def _weighted_median(votes: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the weighted median per group. Window partitions are small, with one row per year of age."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    is_upper_half = f"2 * sum(weight) OVER ({partition_clause} ORDER BY value) >= sum(weight) OVER ({partition_clause})"
    upper_half = votes.selectExpr("*", f"{is_upper_half} AS upper").filter("upper")
    return upper_half.groupBy(keys).agg(expr("min(value) AS guess"))


def _weighted_mode(votes: DataFrame, keys: list[str]) -> DataFrame:
    return votes.groupBy(keys).agg(expr("min(struct(-weight, value)).value AS guess"))


def _infer_attribute(
    network: Network,
    values: DataFrame,
    hold_out_every: int | None,
    aggregator: VoteAggregator,
    loss: str,
) -> DataFrame:
    """Return ``user_id, held_out, guess``, falling back to the global estimate for users with no labelled friends."""
    holdout_condition = f"user_id % {hold_out_every} = 0" if hold_out_every else "false"
    users = materialize(
        values.selectExpr(
            "user_id",
            f"{holdout_condition} AND value IS NOT NULL AS held_out",
            f"if({holdout_condition}, NULL, value) AS value",
        )
    )
    labelled = users.filter("value IS NOT NULL").select("user_id", "value")
    edges = symmetrise_edges(network.mutual_counts(), *PAIR_COLUMNS).toDF(
        "user_id", "friend_id", "mutual_count"
    )
    # Integer weights make the result independent of summation order.
    votes = (
        network.hubs.join(edges, labelled.toDF("friend_id", "value"), "friend_id")
        .withColumn("closeness", explode(lit(list(CLOSENESS_EXPONENTS))))
        .groupBy("user_id", "closeness", "value")
        .agg(expr("sum(bigint(100 * pow(1 + mutual_count, closeness))) AS weight"))
    )
    predictions = materialize(aggregator(votes, ["user_id", "closeness"]))
    losses = (
        predictions.join(labelled, "user_id")
        .groupBy("closeness")
        .agg(expr(f"sum({loss}) AS loss"))
    )
    (best_closeness,) = losses.selectExpr(
        "min(struct(loss, closeness)).closeness"
    ).first()
    (global_estimate,) = aggregator(
        labelled.groupBy("value").agg(expr("count(*) AS weight")), []
    ).first()
    return (
        users.filter("value IS NULL")
        .join(network.degrees, "user_id", "semi")
        .join(predictions.filter(col("closeness") == best_closeness), "user_id", "left")
        .select(
            "user_id",
            "held_out",
            coalesce("guess", lit(global_estimate)).alias("guess"),
        )
    )
