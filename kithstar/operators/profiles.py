"""User profile transforms and joins. Except in :func:`get_latest_profiles`, profiles must have one row per user."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from kithstar.functions.dates import age_on
from kithstar.functions.text import join_fields
from kithstar.operators.links import explode_pair_members
from kithstar.operators.rows import get_latest_rows, with_suffix
from kithstar.operators.skew import HotKeys

MissingProfilePolicy = Literal["error", "skip"]

ADDRESS_COLUMNS = ["first_name", "last_name", "street", "city", "state"]
PAIR_PROFILE_COLUMNS = ["first_name", "city", "age"]


def get_latest_profiles(profile_versions: DataFrame) -> DataFrame:
    """Deduplicate profiles, keeping the row with the highest ``line_no`` for each user."""
    return get_latest_rows(profile_versions, ["user_id"], ["line_no"]).drop("line_no")


def with_age(profiles: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``age`` in completed years on ``as_of`` (default today); null if the birth date is missing."""
    return profiles.withColumn("age", age_on("birth_date", as_of))


def get_home_states(profiles: DataFrame) -> DataFrame:
    """Return ``user_id, state`` for users whose state is neither null nor empty."""
    return profiles.filter("state <> ''").select("user_id", "state")


def join_both_members(
    pairs: DataFrame, users: DataFrame, how: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join ``users`` to both members of each pair, suffixing the added columns with ``_a`` and ``_b``."""
    hot_keys = (
        HotKeys.of(explode_pair_members(pairs), "user_id")
        if hot_keys is None
        else hot_keys
    )
    joined = pairs
    for side in "ab":
        suffixed_users = with_suffix(users, f"_{side}").withColumnRenamed(
            f"user_id_{side}", f"user_{side}"
        )
        joined = hot_keys.join(joined, suffixed_users, f"user_{side}", how)
    return joined.select(
        *pairs.columns, *[name for name in joined.columns if name not in pairs.columns]
    )


def _join_required(
    df: DataFrame,
    profiles: DataFrame,
    join_key: str,
    missing_profile: MissingProfilePolicy,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join profile columns, dropping unmatched rows or failing the query according to ``missing_profile``."""
    if missing_profile == "skip":
        return hot_keys.join(df, profiles, join_key)
    if missing_profile != "error":
        raise ValueError(
            f"missing_profile must be 'error' or 'skip', not {missing_profile!r}"
        )
    joined = hot_keys.join(
        df, profiles.selectExpr("*", "true AS _found"), join_key, "left"
    )
    return joined.filter(
        f"coalesce(_found, raise_error(concat('no profile for user ', {join_key})))"
    ).drop("_found")


def join_friend_states(
    friends: DataFrame, profiles: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``first_name``, ``state`` and ``has_profile`` for each ``friend_id``, keeping friends without a profile."""
    hot_keys = HotKeys.of(friends, "friend_id") if hot_keys is None else hot_keys
    friend_profiles = profiles.selectExpr(
        "user_id AS friend_id", "first_name", "state", "true AS has_profile"
    )
    joined = hot_keys.join(friends, friend_profiles, "friend_id", "left")
    return joined.selectExpr(
        *friends.columns,
        "first_name",
        "state",
        "has_profile IS NOT NULL AS has_profile",
    )


def join_friend_ages(
    friends: DataFrame,
    profiles: DataFrame,
    as_of: date | None = None,
    missing_profile: MissingProfilePolicy = "skip",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the ``age`` of each ``friend_id``. Unmatched rows are dropped or fail the query, per ``missing_profile``."""
    hot_keys = HotKeys.of(friends, "friend_id") if hot_keys is None else hot_keys
    ages = with_age(profiles, as_of).selectExpr("user_id AS friend_id", "age")
    return _join_required(friends, ages, "friend_id", missing_profile, hot_keys).select(
        *friends.columns, "age"
    )


def join_user_addresses(
    users: DataFrame,
    profiles: DataFrame,
    missing_profile: MissingProfilePolicy = "skip",
) -> DataFrame:
    """Add name and address to rows unique on ``user_id``. Unmatched rows are handled per ``missing_profile``."""
    joined = _join_required(
        users,
        profiles.select("user_id", *ADDRESS_COLUMNS),
        "user_id",
        missing_profile,
        HotKeys(),
    )
    return joined.select(*users.columns, *ADDRESS_COLUMNS)


def join_pair_profiles(
    pairs: DataFrame,
    profiles: DataFrame,
    as_of: date | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add both members' first name, city and age (null if unmatched). Drop pairs where neither has a profile."""
    member_profiles = with_age(profiles, as_of).selectExpr(
        "user_id", *PAIR_PROFILE_COLUMNS, "true AS found"
    )
    return (
        join_both_members(pairs, member_profiles, "left", hot_keys)
        .filter("found_a OR found_b")
        .drop("found_a", "found_b")
    )


def concat_pair_profiles(
    pairs: DataFrame,
    profiles: DataFrame,
    as_of: date | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``members``: the tab-separated first name, city and age of each member who has a profile."""
    formatted_profiles = with_age(profiles, as_of).select(
        "user_id", join_fields("\t", *PAIR_PROFILE_COLUMNS).alias("text")
    )
    joined = join_both_members(pairs, formatted_profiles, "left", hot_keys).filter(
        "text_a IS NOT NULL OR text_b IS NOT NULL"
    )
    return joined.select(
        *pairs.columns, concat_ws("\t", "text_a", "text_b").alias("members")
    )
