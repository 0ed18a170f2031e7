"""Report jobs over adjacency-list and profile text files.

Inputs are files or folders. Each job fails if its output folder already exists, quarantines invalid lines in
``<output>.rejected``, fails on unparsable lines if ``strict``, and returns the report rows as a typed DataFrame.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithstar.operators import friend_ages, mutual
from kithstar.operators.closest_pairs import find_closest_pairs
from kithstar.operators.links import explode_pair_members
from kithstar.operators.mutual import OneSidedPolicy
from kithstar.operators.profiles import ADDRESS_COLUMNS, MissingProfilePolicy
from kithstar.session import alongside
from kithstar.sources import reports
from kithstar.sources.delivery import ScanSpec, TextLoader
from kithstar.sources.folders import require_inputs, require_new_outputs, write_once
from kithstar.sources.scratch import materialize


def missing_profile_policy(strict: bool) -> MissingProfilePolicy:
    """Return the policy for a required profile that is missing: fail in strict mode, otherwise skip the user."""
    return "error" if strict else "skip"


def mutual_friend_lists(
    spark: SparkSession, adjacency: str, output: str, *, strict: bool = False
) -> DataFrame:
    """List the mutual friends of each pair of direct friends."""
    require_new_outputs(spark, output)
    with TextLoader.overlapping(spark, output, strict) as loader:
        mutual_lists = mutual.compute_paged_mutual_friends(loader.links(adjacency))
    reports.write_pair_lists(mutual_lists, output)
    return reports.read_pair_lists(spark, output)


def mutual_friend_counts(
    spark: SparkSession,
    adjacency: str,
    output: str,
    *,
    one_sided: OneSidedPolicy = "empty",
    strict: bool = False,
) -> DataFrame:
    """Count the mutual friends of each pair of direct friends."""
    require_new_outputs(spark, output)
    with TextLoader.overlapping(spark, output, strict) as loader:
        counts = mutual.mutual_friend_counts(loader.links(adjacency), one_sided)
    reports.write_pair_counts(counts, output)
    return reports.read_pair_counts(spark, output)


def top_mutual_pairs(
    spark: SparkSession,
    adjacency: str,
    counts_output: str,
    output: str,
    *,
    k: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Write every pair's mutual friend count, then report the top ``k`` pairs."""
    require_new_outputs(spark, counts_output, output)
    mutual_friend_counts(spark, adjacency, counts_output, strict=strict)
    return top_saved_pairs(spark, counts_output, output, k=k)


def top_saved_pairs(
    spark: SparkSession, counts: str, output: str, *, k: int = 10
) -> DataFrame:
    """Report the top ``k`` pairs from previously saved mutual friend counts."""
    require_new_outputs(spark, output)
    top_pairs = mutual.get_top_pairs(reports.read_pair_counts(spark, counts), k)
    reports.write_pair_counts(top_pairs.orderBy("position"), output)
    return mutual.get_top_pairs(reports.read_pair_counts(spark, output), k)


def pair_mutual_friend_states(
    spark: SparkSession,
    adjacency: str,
    profiles: str,
    output: str,
    user1: int,
    user2: int,
    *,
    strict: bool = False,
) -> DataFrame:
    """Report the first name and state of every mutual friend of two users."""
    require_inputs(spark, adjacency, profiles)
    require_new_outputs(spark, output)
    with TextLoader.overlapping(spark, output, strict) as loader:
        links = loader.links(
            adjacency, ScanSpec(where=col("user_id").isin(int(user1), int(user2)))
        )
        friend_ids = links.selectExpr("friend_id AS user_id")
        users = loader.profiles(
            profiles, ScanSpec(["user_id", "first_name", "state"], among=friend_ids)
        )
        mutual_friends = mutual.pair_mutual_friend_states(links, users, user1, user2)
    reports.write_pair_labels(mutual_friends, output)
    return mutual_friends.whole("mutual_friends")


def top_pairs_with_profiles(
    spark: SparkSession,
    adjacency: str,
    profiles: str,
    output: str,
    *,
    as_of: date | None = None,
    k: int = 10,
    one_sided: OneSidedPolicy = "empty",
    strict: bool = False,
) -> DataFrame:
    """Report the top ``k`` pairs by mutual friend count, with both members' first name, city and age."""
    require_inputs(spark, adjacency, profiles)
    require_new_outputs(spark, output)
    with TextLoader.overlapping(spark, output, strict) as loader:
        closest_pairs = find_closest_pairs(loader.links(adjacency), k, one_sided)
        member_ids = explode_pair_members(closest_pairs).select("user_id")
        users = loader.profiles(
            profiles,
            ScanSpec(["user_id", "first_name", "city", "birth_date"], among=member_ids),
        )
        top_pairs = materialize(
            mutual.enrich_top_pairs(closest_pairs, users, as_of)
        ).orderBy("position")
    reports.write_pair_profiles(top_pairs, output)
    return top_pairs


def avg_friend_age(
    spark: SparkSession,
    adjacency: str,
    profiles: str,
    output: str,
    *,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write every user's mean friend age. This is the first stage of the friend-age ranking."""
    require_inputs(spark, adjacency, profiles)
    require_new_outputs(spark, output)
    loader = TextLoader.beside(spark, output, strict)
    users = loader.profiles(profiles, ScanSpec(["user_id", "birth_date"]))
    return _save_mean_friend_ages(loader.links(adjacency), users, output, as_of, strict)


def top_avg_friend_age(
    spark: SparkSession,
    adjacency: str,
    profiles: str,
    means_output: str,
    ranking_output: str,
    output: str,
    *,
    as_of: date | None = None,
    k: int = 15,
    strict: bool = False,
) -> DataFrame:
    """Write every user's mean friend age, the full ranking by it, and the top ``k`` users with name and address."""
    require_inputs(spark, adjacency, profiles)
    require_new_outputs(spark, means_output, ranking_output, output)
    with TextLoader.overlapping(spark, output, strict) as loader:
        users = loader.profiles(
            profiles, ScanSpec(["user_id", *ADDRESS_COLUMNS, "birth_date"])
        )
        links = loader.links(adjacency)
    avg_ages = _save_mean_friend_ages(links, users, means_output, as_of, strict)
    with alongside(spark) as submit:
        submit(lambda: _save_friend_age_ranking(avg_ages, ranking_output))
        with_addresses = friend_ages.top_avg_friend_age(
            avg_ages, users, k, missing_profile_policy(strict)
        )
        top_users = materialize(with_addresses).orderBy("position")
    reports.write_user_addresses(top_users, output)
    return top_users


def resume_friend_age_ranking(
    spark: SparkSession,
    adjacency: str,
    profiles: str,
    means_output: str,
    ranking_output: str,
    *,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rank all users by mean friend age, resuming from the last completed stage of an earlier run.

    A completed stage is reused without reading its inputs, and a partially written stage is rerun. The job fails if
    the saved means contain a malformed line or a duplicate user.
    """

    def write_avg_ages(folder: str) -> None:
        avg_friend_age(spark, adjacency, profiles, folder, as_of=as_of, strict=strict)

    avg_ages = reports.read_friend_ages(
        spark, write_once(spark, means_output, write_avg_ages)
    )
    write_once(
        spark,
        ranking_output,
        lambda folder: _save_friend_age_ranking(
            _require_unique_users(avg_ages, means_output), folder
        ),
    )
    return reports.read_friend_ages(spark, ranking_output)


def _require_unique_users(avg_ages: DataFrame, folder: str) -> DataFrame:
    if duplicate := avg_ages.groupBy("user_id").count().filter("count > 1").first():
        raise ValueError(f"{folder} holds user {duplicate.user_id} more than once")
    return avg_ages


def _save_mean_friend_ages(
    links: DataFrame, profiles: DataFrame, folder: str, as_of: date | None, strict: bool
) -> DataFrame:
    avg_ages = friend_ages.avg_friend_age(
        links, profiles, as_of, missing_profile_policy(strict)
    )
    reports.write_friend_ages(avg_ages, folder)
    return reports.read_friend_ages(links.sparkSession, folder)


def _save_friend_age_ranking(avg_ages: DataFrame, folder: str) -> None:
    reports.write_friend_ages(
        avg_ages.orderBy(friend_ages.friend_age_sort_order()), folder
    )
