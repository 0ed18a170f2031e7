"""Queries for friend pairs, mutual friends and friend ages over the stored friend lists, profiles and events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from kithstar.functions.text import comma_list, format_friend_list
from kithstar.operators import (
    activity,
    audits,
    friend_ages,
    links,
    mutual,
    profiles,
    ranking,
)
from kithstar.operators.closest_pairs import find_closest_pairs_with_ties
from kithstar.operators.skew import HotKeys
from kithstar.plans.inputs import load_links, load_profiles
from kithstar.plans.parameters import AS_OF, PAIR_OF_INTEREST
from kithstar.plans.shared_sql import WITH_CHANGES, WITH_FRIENDS
from kithstar.sources.scratch import materialize
from kithstar.sources.tables import read_table, read_tables


def _load_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual.mutual_friend_counts(load_links(spark, data_dir)).drop("two_sided")


def graph_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the stored graph that violate the friend jobs' assumptions."""
    return audits.audit_graph(
        *read_tables(spark, data_dir, "friend_links", "profiles"), AS_OF
    )


GRAPH_AUDIT_SQL = f"""{WITH_FRIENDS}
SELECT 'repeated_links' AS issue, count(friend_id) - (SELECT count(*) FROM links) AS found FROM friend_links
UNION ALL SELECT 'self_links', count(*) FROM links WHERE user_id = friend_id
UNION ALL SELECT 'one_sided_links', count(*) FROM (FROM links EXCEPT SELECT friend_id, user_id FROM links)
UNION ALL SELECT 'unknown_friends', count(*) FROM (SELECT friend_id FROM links EXCEPT SELECT user_id FROM friend_links)
UNION ALL SELECT 'friendless_users', count(*) FROM (SELECT user_id FROM friend_links EXCEPT SELECT user_id FROM links)
UNION ALL SELECT 'missing_profiles', count(*) FROM ids ANTI JOIN users USING (user_id)
UNION ALL SELECT 'repeated_profiles', count(*) FROM (SELECT user_id FROM profiles GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'bad_birth_dates', count(*) FROM users WHERE birth_date IS NULL OR birth_date > DATE '{AS_OF}'"""


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse directed links into unordered pairs, with a flag for each direction."""
    return links.build_friend_pairs(load_links(spark, data_dir))


FRIEND_PAIRS_SQL = f"""{WITH_FRIENDS}
SELECT user_a, user_b, two_sided OR lister = user_a AS listed_by_a, two_sided OR lister = user_b AS listed_by_b
FROM pairs"""


def filter_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored links between one pair of users."""
    return links.filter_pair(load_links(spark, data_dir), *PAIR_OF_INTEREST)


FILTER_PAIR_SQL = f"FROM friend_links WHERE list_sort([user_id, friend_id]) = {sorted(PAIR_OF_INTEREST)}"


def pair_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each pair and its mutual friend count into one row per member."""
    return links.explode_pair_members(_load_pair_counts(spark, data_dir))


PAIR_MEMBERS_SQL = f"""{WITH_FRIENDS}
SELECT *, 0 AS side, user_a AS user_id FROM counts UNION ALL SELECT *, 1, user_b FROM counts"""


def pair_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pair referencing both members' full friend lists, plus one row per page of each list."""
    pairs, pages = mutual.build_pair_friend_lists(load_links(spark, data_dir))
    return pairs.unionByName(
        pages.withColumn("friends", comma_list("friends")), allowMissingColumns=True
    )


PAIR_FRIEND_LISTS_SQL = f"""{WITH_FRIENDS},
sizes AS (SELECT user_id, count(*) AS size FROM links GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY friend_id) - 1 AS place FROM links)
SELECT user_a, user_b, a.user_id AS list_a, coalesce(a.size, 0) AS size_a,
       b.user_id AS list_b, coalesce(b.size, 0) AS size_b
FROM pairs LEFT JOIN sizes a ON a.user_id = user_a LEFT JOIN sizes b ON b.user_id = user_b
UNION ALL BY NAME
SELECT user_id AS list_id, place // {mutual.IDS_PER_PAGE} AS page,
       string_agg(friend_id, ',' ORDER BY friend_id) AS friends
FROM placed GROUP BY ALL"""


def mutual_counts_own_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutual friends per pair. A one-sided pair counts the source user's entire friend list."""
    return mutual.mutual_friend_counts(
        load_links(spark, data_dir), one_sided="own_list"
    )


MUTUAL_COUNTS_OWN_LIST_SQL = f"""{WITH_FRIENDS}
SELECT user_a, user_b, two_sided,
       if(two_sided, mutual_count, (SELECT count(*) FROM links WHERE user_id = lister)) AS mutual_count
FROM pairs JOIN counts USING (user_a, user_b)"""


def requested_pair_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and states of each requested pair's mutual friends."""
    requests = read_table(spark, data_dir, "pair_requests")
    pair_friends = mutual.get_requested_pair_friends(
        requests, load_links(spark, data_dir), load_profiles(spark, data_dir)
    )
    return pair_friends.withColumn(
        "mutual_friends", format_friend_list("mutual_friends")
    )


REQUESTED_PAIR_FRIENDS_SQL = f"""{WITH_FRIENDS}
SELECT request_id, labelled_pairs.*
FROM pair_requests JOIN labelled_pairs ON user_a = least(user1, user2) AND user_b = greatest(user1, user2)
WHERE user1 IS NOT NULL AND user2 IS NOT NULL"""


def closest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pairs by mutual friend count, including ties."""
    return find_closest_pairs_with_ties(load_links(spark, data_dir))


CLOSEST_PAIRS_SQL = f"""{WITH_FRIENDS}
SELECT *, rank() OVER (ORDER BY mutual_count DESC) AS pair_rank FROM counts QUALIFY pair_rank <= 10"""


def top_pairs_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top 10 same-state friend pairs by mutual friend count, including ties."""
    return mutual.get_top_pairs_by_state(
        load_links(spark, data_dir), load_profiles(spark, data_dir)
    )


TOP_PAIRS_BY_STATE_SQL = f"""{WITH_FRIENDS}
SELECT a.state, counts.*, rank() OVER (PARTITION BY a.state ORDER BY mutual_count DESC) AS pair_rank
FROM counts JOIN users a ON a.user_id = user_a JOIN users b ON b.user_id = user_b
WHERE a.state = b.state AND a.state <> '' AND mutual_count > 0 QUALIFY pair_rank <= 10"""


def profile_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's age in completed years."""
    return profiles.with_age(load_profiles(spark, data_dir), AS_OF).select(
        "user_id", "birth_date", "age"
    )


PROFILE_AGES_SQL = f"{WITH_FRIENDS} SELECT user_id, birth_date, age FROM people"


def join_friend_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link with the friend's first name and state."""
    raw_links = load_links(spark, data_dir)
    hot_keys = HotKeys.of(raw_links, "friend_id")
    return profiles.join_friend_states(
        links.deduplicate_links(raw_links), load_profiles(spark, data_dir), hot_keys
    )


JOIN_FRIEND_STATES_SQL = f"""{WITH_FRIENDS}
SELECT links.*, first_name, state, users.user_id IS NOT NULL AS has_profile
FROM links LEFT JOIN users ON users.user_id = friend_id"""


def join_friend_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link with the friend's age, dropping links where it is unknown."""
    return friend_ages.get_known_friend_ages(
        load_links(spark, data_dir), load_profiles(spark, data_dir), AS_OF
    )


JOIN_FRIEND_AGES_SQL = f"{WITH_FRIENDS} FROM friend_ages WHERE age IS NOT NULL"


def join_pair_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair with its mutual friend count and both members' first name, city and age as columns."""
    counts = materialize(_load_pair_counts(spark, data_dir))
    return profiles.join_pair_profiles(counts, load_profiles(spark, data_dir), AS_OF)


JOIN_PAIR_PROFILES_SQL = f"""{WITH_FRIENDS}
SELECT counts.*, a.first_name AS first_name_a, a.city AS city_a, a.age AS age_a,
       b.first_name AS first_name_b, b.city AS city_b, b.age AS age_b
FROM counts LEFT JOIN people a ON a.user_id = user_a LEFT JOIN people b ON b.user_id = user_b
WHERE a.user_id IS NOT NULL OR b.user_id IS NOT NULL"""


def concat_pair_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair with its mutual friend count and both members' first name, city and age as one string."""
    counts = materialize(_load_pair_counts(spark, data_dir))
    return profiles.concat_pair_profiles(counts, load_profiles(spark, data_dir), AS_OF)


CONCAT_PAIR_PROFILES_SQL = f"""{WITH_FRIENDS},
members AS (SELECT *, 0 AS side, user_a AS user_id FROM counts UNION ALL SELECT *, 1, user_b FROM counts)
SELECT user_a, user_b, mutual_count,
       string_agg(concat(first_name, chr(9), city, chr(9), age), chr(9) ORDER BY side) AS members
FROM members JOIN people USING (user_id) GROUP BY ALL"""


def avg_friend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's average friend age, truncated."""
    return friend_ages.avg_friend_age(
        load_links(spark, data_dir), load_profiles(spark, data_dir), AS_OF
    )


AVG_FRIEND_AGE_SQL = f"{WITH_FRIENDS} FROM mean_ages"


def users_by_friend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by average friend age."""
    return friend_ages.rank_users_by_friend_age(avg_friend_age(spark, data_dir))


USERS_BY_FRIEND_AGE_SQL = f"{WITH_FRIENDS} FROM age_ranking"


def join_user_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's average friend age with their name and address."""
    return profiles.join_user_addresses(
        avg_friend_age(spark, data_dir), load_profiles(spark, data_dir)
    )


JOIN_USER_ADDRESSES_SQL = f"""{WITH_FRIENDS}
SELECT mean_ages.*, first_name, last_name, street, city, state FROM mean_ages JOIN users USING (user_id)"""


def ranked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by in-degree (how many users list them), with zero-based positions."""
    distinct_links = links.deduplicate_links(load_links(spark, data_dir))
    in_degrees = (
        distinct_links.groupBy("friend_id").count().toDF("user_id", "listed_by")
    )
    return ranking.get_top_k_rows(in_degrees, [desc("listed_by"), "user_id"], k=20)


RANKED_ROWS_SQL = f"""{WITH_FRIENDS}
SELECT row_number() OVER (ORDER BY listed_by DESC, user_id) - 1 AS position, *
FROM (SELECT friend_id AS user_id, count(*) AS listed_by FROM links GROUP BY friend_id) QUALIFY position < 20"""


def friend_age_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, median and max friend age per user, and the number of friends older than the user."""
    return friend_ages.compute_friend_age_stats(
        load_links(spark, data_dir), load_profiles(spark, data_dir), AS_OF
    )


FRIEND_AGE_SPREAD_SQL = f"""{WITH_FRIENDS}
SELECT user_id, count(*) AS aged_friends, min(f.age) AS min_age, median(f.age) AS median_age, max(f.age) AS max_age,
       CAST(sum(CAST(f.age > own.age AS INT)) AS BIGINT) AS older_friends
FROM friend_ages f LEFT JOIN people own USING (user_id) WHERE f.age IS NOT NULL GROUP BY ALL"""


def approx_friend_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of users' average friend age per state."""
    return friend_ages.estimate_friend_age_quantiles(
        load_links(spark, data_dir), load_profiles(spark, data_dir), AS_OF
    )


def add_answer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each user's friend adds reciprocated within a week, to help identify spammers."""
    return activity.compute_reciprocation_rates(
        read_table(spark, data_dir, "friend_events")
    )


ADD_ANSWER_RATES_SQL = f"""{WITH_CHANGES}
SELECT user_id, count(*) AS add_count, count(answer_event_id) / count(*) AS answered_share,
       avg(wait_seconds) AS avg_wait_seconds
FROM adds LEFT JOIN answers USING (event_id, user_id) GROUP BY ALL"""
