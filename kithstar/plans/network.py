"""Graph analytics queries on the stored friendship network."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.functions.text import comma_list
from kithstar.graph import (
    circles,
    cliques,
    communities,
    components,
    cores,
    distances,
    estimates,
    neighbourhoods,
    pagerank,
)
from kithstar.jobs import upkeep
from kithstar.operators.links import get_all_users
from kithstar.plans.inputs import load_links, load_network, load_profiles
from kithstar.plans.parameters import AS_OF
from kithstar.plans.shared_sql import WITH_NETWORK
from kithstar.sources.scratch import new_folder
from kithstar.sources.tables import read_table, table_path


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top ten non-friends for each user, ranked by mutual friend count."""
    return neighbourhoods.suggest_friends(load_network(spark, data_dir))


FRIEND_SUGGESTIONS_SQL = f"""{WITH_NETWORK}
SELECT user_a AS user_id, user_b AS suggested_id,
       row_number() OVER (PARTITION BY user_a ORDER BY mutual_count DESC, user_b) - 1 AS position, mutual_count
FROM common ANTI JOIN friends ON friends.user_id = user_a AND friend_id = user_b QUALIFY position < 10"""


def friendship_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the tie strength of each friendship from its mutual friends."""
    return neighbourhoods.friendship_strength(load_network(spark, data_dir))


FRIENDSHIP_STRENGTH_SQL = f"""{WITH_NETWORK}
SELECT user_id AS user_a, friend_id AS user_b, mutual_count,
       if(mutual_count = 0, 0, mutual_count / (a.friend_count + b.friend_count - 2 - mutual_count)) AS overlap,
       rarity_score
FROM ties JOIN degrees a USING (user_id) JOIN degrees b (friend_id, friend_count) USING (friend_id)
WHERE user_id < friend_id"""


def user_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return neighbourhoods.clustering_coefficients(load_network(spark, data_dir))


USER_CLUSTERING_SQL = f"""{WITH_NETWORK}
SELECT user_id, count(*) AS friend_count, CAST(sum(mutual_count) // 2 AS BIGINT) AS triangles,
       triangles / nullif(friend_count * (friend_count - 1) / 2, 0) AS clustering
FROM ties GROUP BY user_id"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution and the average neighbour degree for each degree."""
    return neighbourhoods.degree_distribution(
        load_network(spark, data_dir), get_all_users(load_links(spark, data_dir))
    )


DEGREE_DISTRIBUTION_SQL = f"""{WITH_NETWORK},
sizes AS (
    SELECT coalesce(friend_count, 0) AS friend_count, count(*) AS user_count
    FROM ids LEFT JOIN degrees USING (user_id) GROUP BY ALL),
seen AS (
    SELECT a.friend_count, avg(b.friend_count) AS avg_friends_of_friends
    FROM friends JOIN degrees a USING (user_id) JOIN degrees b ON b.user_id = friend_id GROUP BY ALL)
SELECT friend_count, user_count,
       sum(user_count) OVER (ORDER BY friend_count DESC) / (SELECT count(*) FROM ids) AS share_at_least,
       avg_friends_of_friends
FROM sizes LEFT JOIN seen USING (friend_count)"""


def state_friendship_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count friendships within and between states, with their average mutual friend count and age gap."""
    network = load_network(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    return neighbourhoods.state_friendship_matrix(network, profiles, AS_OF)


STATE_FRIENDSHIP_MATRIX_SQL = f"""{WITH_NETWORK}
SELECT least(a.state, b.state) AS state_a, greatest(a.state, b.state) AS state_b, count(*) AS friendships,
       avg(mutual_count) AS avg_mutual_count, avg(abs(a.age - b.age)) AS avg_age_gap
FROM ties JOIN people a ON a.user_id = ties.user_id JOIN people b ON b.user_id = friend_id
WHERE ties.user_id < friend_id AND a.state <> '' AND b.state <> '' GROUP BY ALL"""


def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts, with their mutual friend count as supporting evidence."""
    return neighbourhoods.find_duplicate_profiles(
        load_network(spark, data_dir), load_profiles(spark, data_dir)
    )


DUPLICATE_PROFILES_SQL = f"""{WITH_NETWORK},
cleaned AS (
    SELECT user_id, birth_date,
           list_transform([first_name, last_name, street], lambda part:
               nullif(translate(part, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz'), '')) AS parts
    FROM users),
grouped AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY parts, birth_date) AS master_id
    FROM cleaned WHERE list_count(parts) = 3 AND birth_date IS NOT NULL)
SELECT user_id, master_id, coalesce(mutual_count, 0) AS mutual_count
FROM grouped LEFT JOIN common ON user_a = user_id AND user_b = master_id WHERE user_id <> master_id"""


def personal_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each user's ego network, excluding the user."""
    return neighbourhoods.ego_network_components(load_network(spark, data_dir))


def approx_similar_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with similar friend lists, such as duplicate accounts. The search is exact and misses no pair."""
    return neighbourhoods.find_similar_friend_lists(load_network(spark, data_dir))


APPROX_SIMILAR_FRIEND_LISTS_SQL = f"""{WITH_NETWORK}
SELECT user_a, user_b, mutual_count, mutual_count / (a.friend_count + b.friend_count - mutual_count) AS similarity
FROM common JOIN degrees a ON a.user_id = user_a JOIN degrees b ON b.user_id = user_b
WHERE user_a < user_b AND a.friend_count >= 5 AND b.friend_count >= 5 AND similarity >= 0.7"""


def maximal_friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maximal cliques of eight or more users."""
    return cliques.find_maximal_cliques(load_network(spark, data_dir)).withColumn(
        "members", comma_list("members")
    )


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return components.friend_components(load_links(spark, data_dir))


FRIEND_COMPONENTS_SQL = f"""{WITH_NETWORK},
labels (user_id, component_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM ids
    UNION ALL
    SELECT friend_id, min(changed.component_id)
    FROM labels changed JOIN friends USING (user_id) JOIN recurring.labels known ON known.user_id = friend_id
    WHERE changed.component_id < known.component_id GROUP BY friend_id)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""


def user_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank over the directed friend links."""
    return pagerank.user_pagerank(load_links(spark, data_dir))


def hops_from_top_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's shortest-path distance and next hop to the highest-degree user."""
    return distances.hops_from_user(load_network(spark, data_dir))


HOPS_FROM_TOP_USER_SQL = f"""{WITH_NETWORK},
reached (user_id, hops, via_id) USING KEY (user_id) AS (
    (SELECT user_id, CAST(0 AS BIGINT), CAST(NULL AS BIGINT) FROM degrees ORDER BY friend_count DESC, user_id LIMIT 1)
    UNION ALL
    SELECT friend_id, min(hops) + 1, min(user_id) FROM reached JOIN friends USING (user_id)
    WHERE friend_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY friend_id)
FROM reached"""


def requested_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance for each requested pair."""
    requests = read_table(spark, data_dir, "pair_requests")
    return distances.requested_pair_distance(load_network(spark, data_dir), requests)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number in the k-core decomposition."""
    return cores.core_numbers(
        load_network(spark, data_dir), get_all_users(load_links(spark, data_dir))
    )


def tight_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find k-truss communities in which every friendship is supported by at least three mutual friends."""
    return circles.k_truss_communities(load_network(spark, data_dir))


def label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with ten iterations of deterministic label propagation."""
    return communities.label_propagation_communities(load_network(spark, data_dir))


LABEL_COMMUNITIES_SQL = f"""{WITH_NETWORK},
ballots AS (
    SELECT user_id, friend_id AS voter, mutual_count + 1 AS weight FROM ties
    UNION ALL SELECT user_id, user_id, 1 FROM degrees),
labels (voter, label, vote) AS (
    SELECT user_id, user_id, 0 FROM degrees
    UNION ALL
    SELECT user_id, first(label ORDER BY total DESC, label), vote + 1
    FROM (SELECT user_id, label, vote, sum(weight) AS total FROM ballots JOIN labels USING (voter) GROUP BY ALL)
    WHERE vote < 10 GROUP BY user_id, vote)
SELECT voter AS user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels WHERE vote = 10"""


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities by optimizing modularity."""
    return communities.modularity_communities(load_network(spark, data_dir))


def shard_friend_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition users into sixteen balanced shards that co-locate friends."""
    return upkeep.shard_friend_graph(
        spark, table_path(data_dir, "friend_links"), new_folder(spark, "shards")
    )


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count and global clustering coefficient."""
    return estimates.estimate_triangles(load_network(spark, data_dir))


def approx_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users are reachable within two and three hops of each user."""
    return estimates.estimate_reach(load_network(spark, data_dir))


def approx_broker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's betweenness centrality."""
    return distances.estimate_betweenness(load_network(spark, data_dir))
