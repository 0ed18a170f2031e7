"""Text report writers, and readers for the reports that downstream stages consume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    raise_error,
    split,
    when,
)

from kithstar.functions.text import (
    comma_list,
    join_fields,
    label_list,
    parse_integer,
    parse_integer_list,
)
from kithstar.operators.paged_lists import PagedLists
from kithstar.sources.folders import is_committed
from kithstar.sources.lines import read_key_values, write_delimited, write_key_values
from kithstar.sources.list_lines import write_list_lines


def _pair_key() -> Column:
    return join_fields(",", "user_a", "user_b")


def _parse_pair_key() -> dict[str, Column]:
    ids = split("key", ",", 2)
    return {"user_a": parse_integer(get(ids, 0)), "user_b": parse_integer(get(ids, 1))}


def _read_stage(spark: SparkSession, folder: str, **columns: Column) -> DataFrame:
    """Parse a stage's committed output into typed columns. A malformed line fails the query that reads it."""
    if not is_committed(spark, folder):
        raise FileNotFoundError(f"{folder} does not hold a finished stage")
    parse_error = raise_error(
        concat_ws(" ", lit(f"damaged line in {folder}:"), "key", "value")
    )
    validated_cols = [
        coalesce(column, parse_error).alias(name) for name, column in columns.items()
    ]
    return read_key_values(spark, folder).select(*validated_cols)


def write_adjacency(adjacency: DataFrame, folder: str) -> None:
    """Write adjacency lists as ``user<TAB>id,id,...``."""
    write_key_values(adjacency, "user_id", comma_list("friends"), folder)


def write_pair_lists(lists: PagedLists, folder: str) -> None:
    """Write mutual friend lists as ``a,b<TAB>id,id,...``."""
    write_list_lines(lists, folder)


def read_pair_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``user_a, user_b, mutual_friends`` from the output of :func:`write_pair_lists`."""
    friends = when(col("value") == "", array()).otherwise(
        parse_integer_list(col("value"))
    )
    return _read_stage(spark, folder, **_parse_pair_key(), mutual_friends=friends)


def write_pair_counts(counts: DataFrame, folder: str) -> None:
    """Write mutual friend counts as ``a,b<TAB>count``."""
    write_key_values(counts, _pair_key(), "mutual_count", folder)


def read_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``user_a, user_b, mutual_count`` from the output of :func:`write_pair_counts`."""
    return _read_stage(
        spark, folder, **_parse_pair_key(), mutual_count=parse_integer(col("value"))
    )


def write_pair_labels(lists: PagedLists, folder: str) -> None:
    """Write mutual friend labels as ``a,b<TAB>[first:state,...]``."""
    write_list_lines(lists, folder, label_list, ("[", "]"))


def write_pair_profiles(pairs: DataFrame, folder: str) -> None:
    """Write pair profiles as ``count<TAB>first<TAB>city<TAB>age<TAB>first<TAB>city<TAB>age``."""
    columns = [
        "mutual_count",
        "first_name_a",
        "city_a",
        "age_a",
        "first_name_b",
        "city_b",
        "age_b",
    ]
    write_delimited(pairs, columns, folder)


def write_friend_ages(avg_ages: DataFrame, folder: str) -> None:
    """Write average friend ages as ``user<TAB>mean``."""
    write_key_values(avg_ages, "user_id", "avg_friend_age", folder)


def read_friend_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``user_id, avg_friend_age`` from the output of :func:`write_friend_ages`."""
    return _read_stage(
        spark,
        folder,
        user_id=parse_integer(col("key")),
        avg_friend_age=parse_integer(col("value")),
    )


def write_user_addresses(users: DataFrame, folder: str) -> None:
    """Write user addresses and average friend ages as ``first,last,street,city,state<TAB>mean``."""
    address = join_fields(",", "first_name", "last_name", "street", "city", "state")
    write_key_values(users, address, "avg_friend_age", folder)


def write_reviewer_ratings(ratings: DataFrame, folder: str) -> None:
    """Write reviewer ratings as ``user_id<TAB>name<TAB>stars``."""
    write_delimited(ratings, ["user_id", "name", "stars"], folder)


def write_rated_businesses(businesses: DataFrame, folder: str) -> None:
    """Write businesses as ``id<TAB>address<TAB>categories<TAB>mean``, with the mean rating in single precision."""
    write_delimited(
        businesses,
        ["business_id", "full_address", "categories", col("avg_stars").cast("float")],
        folder,
    )
