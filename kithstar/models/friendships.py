"""Link prediction for pairs of users who are not yet friends."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from kithstar.graph.neighbourhoods import add_mutual_friend_scores
from kithstar.graph.network import Network
from kithstar.models import UNBOUNDED_MAX_ITER
from kithstar.operators.activity import get_friend_adds
from kithstar.operators.links import (
    PAIR_COLUMNS,
    explode_pair_members,
    get_requested_pairs,
)
from kithstar.operators.profiles import join_both_members
from kithstar.operators.skew import HotKeys, salted_join
from kithstar.sources.scratch import materialize, snapshot

# All features are symmetric in the two users of a pair.
FEATURES = {
    "shares_a_friend": "mutual_count > 0",
    "shared_friends": "log1p(mutual_count)",
    "rare_shared_friends": "log1p(rarity_score)",
    "overlap": "try_divide(mutual_count, friend_count_a + friend_count_b - mutual_count)",
    "fewer_friends": "log1p(least(friend_count_a, friend_count_b))",
    "more_friends": "log1p(greatest(friend_count_a, friend_count_b))",
    "same_state": "state_a = state_b AND state_a <> ''",
    "same_city": "city_a = city_b AND city_a <> ''",
    "close_in_age": "exp(-abs(datediff(birth_date_a, birth_date_b)) / 3652.5D)",
}
REG_PARAM = 0.01


def predict_friendships(
    network: Network,
    requests: DataFrame,
    events: DataFrame,
    profiles: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Return ``request_id, score`` (0 to 1) for each requested pair that is unconnected at ``cutoff``.

    Trains a logistic regression on the requested pairs that are not friends in the network. Pairs with an add event
    before ``cutoff`` are positive examples and the rest are negative. Later events are ignored.
    """
    requested_pairs = get_requested_pairs(requests).filter("user_a <> user_b")
    positive_pairs = (
        get_friend_adds(events.filter(col("event_time") < cutoff))
        .selectExpr(*PAIR_COLUMNS, "1D AS label")
        .distinct()
    )
    non_friend_pairs = (
        requested_pairs.select(PAIR_COLUMNS)
        .distinct()
        .join(network.friendships, PAIR_COLUMNS, "anti")
    )
    labelled_pairs = snapshot(
        non_friend_pairs.join(positive_pairs, PAIR_COLUMNS, "left").fillna(0, "label")
    )
    hot_users = HotKeys.of(
        explode_pair_members(labelled_pairs.frame),
        "user_id",
        row_count=labelled_pairs.rows,
    )
    enriched_pairs = join_both_members(
        add_mutual_friend_scores(network, labelled_pairs.frame, hot_users),
        profiles.select("user_id", "state", "city", "birth_date"),
        "left",
        hot_users,
    )
    feature_exprs = [
        f"coalesce(double({sql}), 0) AS {name}" for name, sql in FEATURES.items()
    ]
    examples = materialize(
        enriched_pairs.selectExpr(*PAIR_COLUMNS, "label", *feature_exprs)
    )
    scores = _score(examples).filter("label = 0").select(*PAIR_COLUMNS, "score")
    return salted_join(requested_pairs, scores, PAIR_COLUMNS).select(
        "request_id", "score"
    )


def _score(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression and add the predicted probability as ``score``.

    Two synthetic examples act as a prior: a positive with all features set to 1 and a negative with all set to 0. They
    keep the fit well defined however few real examples either class has.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        *["double(id)"] * (1 + len(FEATURES))
    )
    training_data = (
        examples.select("label", *FEATURES)
        .union(prior)
        .withColumn("features", array_to_vector(array(*FEATURES)))
    )
    model = LogisticRegression(regParam=REG_PARAM, maxIter=UNBOUNDED_MAX_ITER).fit(
        training_data
    )
    terms = [
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    ]
    return examples.selectExpr(
        "*", f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)}))) AS score"
    )
