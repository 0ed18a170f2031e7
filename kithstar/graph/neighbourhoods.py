"""Local graph metrics that depend only on a user's two-hop neighbourhood."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, nullif, replace

from kithstar.functions.text import ascii_lower
from kithstar.graph.components import connected_components
from kithstar.graph.network import Network
from kithstar.operators.links import LINK_COLUMNS, PAIR_COLUMNS, explode_pair_members
from kithstar.operators.overlaps import find_top_overlaps
from kithstar.operators.profiles import join_both_members, with_age
from kithstar.operators.ranking import top_k_per_group
from kithstar.operators.similarity import find_similar_sets
from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import materialize, snapshot


def suggest_friends(network: Network, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` non-friends by mutual friend count, breaking ties by the smaller id."""
    overlaps = find_top_overlaps(
        network.links.toDF("owner", "member"), k, skip_own_members=True
    )
    candidates = overlaps.toDF("user_id", "suggested_id", "mutual_count")
    top_candidates = top_k_per_group(
        candidates, ["user_id"], [desc("mutual_count"), "suggested_id"], k
    )
    return top_candidates.select("user_id", "suggested_id", "position", "mutual_count")


def find_similar_friend_lists(
    network: Network, threshold: float = 0.7, min_friends: int = 5
) -> DataFrame:
    """Return all pairs, friends or not, whose friend sets have a Jaccard similarity of at least ``threshold``."""
    return find_similar_sets(network.lists, threshold, min_size=min_friends).toDF(
        *PAIR_COLUMNS, "mutual_count", "similarity"
    )


def add_mutual_friend_scores(
    network: Network, pairs: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add both friend counts, ``mutual_count`` and ``rarity_score`` (the Adamic-Adar index) to distinct pairs."""
    # A user with a single friend gets a null weight, which is safe because they cannot be a mutual friend.
    weights = network.degrees.selectExpr(
        "user_id", "try_divide(1, ln(friend_count)) AS weight"
    )
    weighted_members = network.to_friends(weights).selectExpr(
        "friend_id AS owner", "user_id AS member", "weight"
    )
    scores = network.lists.weigh_shared(
        pairs, *PAIR_COLUMNS, weighted_members, hot_keys
    ).toDF(*pairs.columns, "mutual_count", "rarity_score")
    return join_both_members(scores, network.degrees, "left", hot_keys).fillna(
        0, ["friend_count_a", "friend_count_b"]
    )


def friendship_strength(network: Network) -> DataFrame:
    """Return the mutual friend count, neighbourhood overlap and Adamic-Adar index of each friendship."""
    union_size_sql = "friend_count_a + friend_count_b - 2 - mutual_count"
    return add_mutual_friend_scores(
        network, network.friendships, network.hubs
    ).selectExpr(
        *PAIR_COLUMNS,
        "mutual_count",
        f"coalesce(try_divide(mutual_count, {union_size_sql}), 0) AS overlap",
        "rarity_score",
    )


def clustering_coefficients(network: Network) -> DataFrame:
    """Return each user's triangle count and local clustering coefficient."""
    return (
        explode_pair_members(network.mutual_counts())
        .groupBy("user_id")
        .agg(
            expr("count(*) AS friend_count"),
            expr("sum(mutual_count) div 2 AS triangles"),
        )
        .selectExpr(
            "*",
            "try_divide(triangles, double(friend_count) * (friend_count - 1) / 2) AS clustering",
        )
    )


def degree_distribution(network: Network, users: DataFrame) -> DataFrame:
    """Return, per degree, the number of ``users``, the fraction with at least that degree and the mean friend degree.

    The final window is unpartitioned but has only one row per distinct degree, which is fewer than twice the square
    root of the friendship count.
    """
    friend_degrees = network.to_friends(network.degrees).selectExpr(
        "friend_id AS user_id", "friend_count AS their_count"
    )
    return (
        friend_degrees.unionByName(users.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            expr("count(their_count) AS friend_count"),
            expr("sum(their_count) AS second_friends"),
        )
        .groupBy("friend_count")
        .agg(
            expr("count(*) AS user_count"),
            expr("try_divide(sum(second_friends), sum(friend_count)) AS mean"),
        )
        .selectExpr(
            "friend_count",
            "user_count",
            "sum(user_count) OVER (ORDER BY friend_count DESC) / sum(user_count) OVER () AS share_at_least",
            "mean AS avg_friends_of_friends",
        )
    )


def state_friendship_matrix(
    network: Network, profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the friendship count, mean mutual friend count and mean age gap for each unordered pair of states."""
    profiles_with_state = (
        with_age(profiles, as_of)
        .filter("state <> ''")
        .select("user_id", "state", "age")
    )
    return (
        join_both_members(
            network.mutual_counts(), profiles_with_state, "inner", network.hubs
        )
        .groupBy(
            expr("least(state_a, state_b) AS state_a"),
            expr("greatest(state_a, state_b) AS state_b"),
        )
        .agg(
            expr("count(*) AS friendships"),
            expr("avg(mutual_count) AS avg_mutual_count"),
            expr("avg(abs(age_a - age_b)) AS avg_age_gap"),
        )
    )


def ego_network_components(network: Network) -> DataFrame:
    """Return ``user_id, friend_id, circle_id, circle_size``: the connected components of each user's ego network.

    Two friends are in the same circle if friendships among the user's friends connect them; ``circle_id`` is the
    smallest id in the circle. Each triangle adds one edge to the ego network of each of its vertices, and a single
    connected components run covers all users.
    """
    ego_edges = network.lists.shared(network.friendships, *PAIR_COLUMNS).selectExpr(
        *PAIR_COLUMNS, "explode(shared) AS user_id"
    )
    node_exprs = [
        f"struct(user_id, {member} AS friend_id) AS seat_{member}"
        for member in PAIR_COLUMNS
    ]
    components = connected_components(
        materialize(ego_edges.selectExpr(*node_exprs))
    ).selectExpr("node.*", "component.friend_id AS circle_id", "size")
    return network.links.join(components, LINK_COLUMNS, "left").selectExpr(
        *LINK_COLUMNS,
        "coalesce(circle_id, friend_id) AS circle_id",
        "coalesce(size, 1) AS circle_size",
    )


def find_duplicate_accounts(profiles: DataFrame) -> DataFrame:
    """Return ``user_id, master_id`` for accounts that match a smaller id on birth date, name and street.

    Matching ignores ASCII case and spaces.
    """
    text_columns = ["first_name", "last_name", "street"]
    match_key = [*text_columns, "birth_date"]
    normalised_columns = [
        nullif(ascii_lower(replace(name, lit(" "))), lit("")).alias(name)
        for name in text_columns
    ]
    accounts = snapshot(
        profiles.select("user_id", "birth_date", *normalised_columns).dropna()
    )
    groups = accounts.frame.groupBy(match_key).agg(
        expr("min(user_id) AS user_a"), expr("count(*) AS accounts")
    )
    hot_keys = HotKeys.of(accounts.frame, *match_key, row_count=accounts.rows)
    matched_accounts = hot_keys.join(
        accounts.frame, groups.filter("accounts > 1"), match_key
    )
    return matched_accounts.filter("user_id <> user_a").selectExpr(
        "user_id", "user_a AS master_id"
    )


def find_duplicate_profiles(network: Network, profiles: DataFrame) -> DataFrame:
    """Return :func:`find_duplicate_accounts` with the mutual friend count of each duplicate and its master account."""
    pairs = snapshot(find_duplicate_accounts(profiles).toDF("user_b", "user_a"))
    counts = network.mutual_counts(
        pairs.frame, HotKeys.of(pairs.frame, "user_a", row_count=pairs.rows)
    )
    return counts.selectExpr("user_b AS user_id", "user_a AS master_id", "mutual_count")
