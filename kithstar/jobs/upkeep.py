"""Dataset-wide maintenance jobs: loading a full delivery, and repairing and sharding the friend graph."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from kithstar import schemas
from kithstar.graph.neighbourhoods import find_duplicate_accounts
from kithstar.graph.network import Network
from kithstar.graph.sharding import assign_shards, sharded_links
from kithstar.operators.changes import get_latest_reviews, classify_upserts
from kithstar.operators.history import link_history
from kithstar.operators.links import LINK_COLUMNS, get_all_users, deduplicate_links
from kithstar.operators.profiles import get_latest_profiles
from kithstar.operators.rows import get_latest_rows
from kithstar.operators.skew import HotKeys
from kithstar.operators.sparse import split_by_keys
from kithstar.sources import layouts
from kithstar.sources.delivery import TextLoader
from kithstar.sources.folders import (
    exists,
    list_committed_subfolders,
    mark_committed,
    require_inputs,
    require_new_outputs,
    write_once,
)
from kithstar.sources.scratch import materialize
from kithstar.sources.tables import read_table, table_path, write_table

# Foreign keys per table, as (column, referenced table, referenced column).
FOREIGN_KEYS = {
    "friend_links": [
        ("user_id", "profiles", "user_id"),
        ("friend_id", "profiles", "user_id"),
    ],
    "reviews": [
        ("business_id", "businesses", "business_id"),
        ("user_id", "reviewers", "user_id"),
    ],
}


def current_release(spark: SparkSession, stored: str, output: str) -> str:
    """Return the path of the latest release committed by :func:`apply_delivery`, falling back to ``stored``."""
    return [
        stored,
        *(f"{output}/{name}" for name in list_committed_subfolders(spark, output)),
    ][-1]


def apply_delivery(
    spark: SparkSession,
    adjacency: str,
    profiles: str,
    businesses: str,
    reviews: str,
    reviewers: str,
    stored: str,
    output: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Atomically load a delivery into all five tables, and return each table's change, row and orphan counts.

    Profiles and reviews are upserted; the other files are full exports that replace their tables. The result is a new
    versioned directory under ``output``, which :func:`current_release` returns only after all five tables are written.
    It is based on the previous release, or on ``stored`` if there is none. Rows that violate a foreign key are kept.
    """
    require_inputs(spark, adjacency, profiles, businesses, reviews, reviewers)
    loader = TextLoader.beside(spark, output, strict)
    previous_release = current_release(spark, stored, output)

    def read_previous(table_name: str) -> DataFrame:
        return read_table(spark, previous_release, table_name)

    review_updates = get_latest_rows(
        loader.good_lines(reviews, layouts.REVIEWS), ["review_id"], ["line_no"]
    ).drop("line_no")
    outcomes = {
        "friend_links": _diff_full_replace(
            read_previous("friend_links").filter("friend_id IS NOT NULL"),
            loader.links(adjacency),
        ),
        "profiles": _merge_by_key(
            get_latest_profiles(read_previous("profiles")),
            loader.profiles(profiles),
            "user_id",
        ),
        "businesses": _diff_full_replace(
            read_previous("businesses"), loader.businesses(businesses)
        ),
        "reviews": _merge_by_key(
            get_latest_reviews(read_previous("reviews")), review_updates, "review_id"
        ),
        "reviewers": _diff_full_replace(
            read_previous("reviewers"), loader.reviewers(reviewers)
        ),
    }

    def publish(path: str) -> None:
        for table_name, df in outcomes.items():
            retained = df.filter("outcome <> 'deleted'").withColumn(
                "line_no", monotonically_increasing_id()
            )
            retained.select(read_previous(table_name).columns).write.parquet(
                table_path(path, table_name)
            )
        summaries = (
            _summarise_outcomes(table_name, df, path)
            for table_name, df in outcomes.items()
        )
        reduce(DataFrame.union, summaries).write.parquet(f"{path}/account")
        mark_committed(spark, path)

    version = max(
        (int(name) + 1 for name in list_committed_subfolders(spark, output)), default=0
    )
    return spark.read.parquet(
        f"{write_once(spark, f'{output}/{version:012d}', publish)}/account"
    )


def _diff_full_replace(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct rows of both tables, with the ``outcome`` of replacing ``stored`` with ``incoming``."""
    combined = stored.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    outcome_sql = "CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'kept' ELSE 'deleted' END AS outcome"
    return materialize(combined.groupBy(stored.columns).agg(expr(outcome_sql)))


def _merge_by_key(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``stored`` and return all rows with their ``outcome``. Unmatched stored rows are kept."""
    updates = materialize(updates)
    candidates, unmatched = split_by_keys(stored, updates.select(key))
    retained = (
        candidates.join(updates, key, "anti")
        .unionByName(unmatched)
        .withColumn("outcome", lit("kept"))
    )
    return materialize(
        retained.unionByName(classify_upserts(candidates, updates, [key]))
    )


def _summarise_outcomes(
    table_name: str, outcomes: DataFrame, release_path: str
) -> DataFrame:
    df = outcomes.withColumn("is_orphan", lit(False))
    for column, parent_table, parent_key in FOREIGN_KEYS.get(table_name, ()):
        parent_ids = (
            read_table(df.sparkSession, release_path, parent_table)
            .selectExpr(f"{parent_key} AS {column}", "true AS known")
            .distinct()
        )
        joined = HotKeys.of(outcomes, column).join(df, parent_ids, column, "left")
        df = joined.withColumn("is_orphan", expr("is_orphan OR known IS NULL")).drop(
            "known"
        )
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        *[
            f"count_if(outcome = '{outcome}') AS {outcome}"
            for outcome in ("inserted", "updated", "deleted")
        ],
        "count_if(outcome <> 'deleted') AS row_count",
        "count_if(outcome <> 'deleted' AND is_orphan) AS orphans",
    )


def repair_friend_graph(
    spark: SparkSession, friend_links: str, profiles: str, output: str
) -> DataFrame:
    """Merge duplicate accounts, drop invalid links and symmetrize the friend graph.

    Writes three tables to ``output``: ``merged_accounts``; ``rejected``, the links that resolve to self-loops or lack
    a profile; and ``links``, which is returned and gives each link's origin as 'stored', 'merged' or 'mirrored'.
    """
    require_new_outputs(spark, output)
    stored = spark.read.schema(schemas.FRIEND_LINKS).parquet(friend_links)
    users = materialize(
        get_latest_profiles(spark.read.schema(schemas.PROFILES).parquet(profiles))
    )
    merged_accounts = write_table(
        find_duplicate_accounts(users), f"{output}/merged_accounts"
    )
    id_mapping = users.join(merged_accounts, "user_id", "left").selectExpr(
        "user_id", "coalesce(master_id, user_id)"
    )

    hot_keys = HotKeys.of(
        stored.selectExpr("explode(array(user_id, friend_id)) AS id"), "id"
    )
    remapped = deduplicate_links(stored)
    for column, canonical_column in zip(
        LINK_COLUMNS, ("lister", "listed"), strict=True
    ):
        remapped = hot_keys.join(
            remapped, id_mapping.toDF(column, canonical_column), column, "left"
        )
    reject_reason = (
        "CASE WHEN user_id = friend_id OR lister = listed THEN 'self_link' "
        "WHEN lister IS NULL OR listed IS NULL THEN 'no_profile' END"
    )
    validated = materialize(remapped.withColumn("reason", expr(reject_reason)))
    write_table(
        validated.filter("reason IS NOT NULL").select(*LINK_COLUMNS, "reason"),
        f"{output}/rejected",
    )

    forward_rank = "if(lister = user_id AND listed = friend_id, 1, 2)"
    symmetric_links = validated.filter("reason IS NULL").selectExpr(
        f"stack(2, lister, listed, {forward_rank}, listed, lister, 3) AS (user_id, friend_id, rank)"
    )
    origin = expr("elt(min(rank), 'stored', 'merged', 'mirrored') AS origin")
    return write_table(
        symmetric_links.groupBy(LINK_COLUMNS).agg(origin), f"{output}/links"
    )


def build_link_history(
    spark: SparkSession, friend_links: str, events: str, output: str
) -> DataFrame:
    """Write the validity intervals of each link, to support point-in-time queries on the graph."""
    require_new_outputs(spark, output)
    stored = spark.read.schema(schemas.FRIEND_LINKS).parquet(friend_links)
    return write_table(
        link_history(stored, spark.read.schema(schemas.FRIEND_EVENTS).parquet(events)),
        output,
    )


def shard_friend_graph(
    spark: SparkSession, friend_links: str, output: str, *, shards: int = 16
) -> DataFrame:
    """Partition the adjacency lists into balanced shards that co-locate friends.

    Writes two tables to ``output``: ``lists``, the links partitioned by ``shard``, and ``users``, which is returned
    and holds each user's shard, friend count and number of friends in the same shard.
    """
    require_new_outputs(spark, output)
    stored = spark.read.schema(schemas.FRIEND_LINKS).parquet(friend_links)
    network = Network.of(stored)
    links = sharded_links(
        network, assign_shards(network, get_all_users(stored), shards)
    )
    links.write.partitionBy("shard").parquet(f"{output}/lists")
    count_exprs = [
        expr("count(friend_id) AS friend_count"),
        expr("count_if(friend_shard = shard) AS local_friend_count"),
    ]
    written_links = spark.read.schema(links.schema).parquet(f"{output}/lists")
    return write_table(
        written_links.groupBy("user_id", "shard").agg(*count_exprs), f"{output}/users"
    )


def read_shard(spark: SparkSession, output: str, shard: int) -> DataFrame:
    """Return ``user_id, friend_id, friend_shard`` for all links of a shard's users, reading only that partition."""
    partition_path = f"{output}/lists/shard={shard}"
    schema = f"{schemas.FRIEND_LINKS}, friend_shard INT"
    require_inputs(spark, f"{output}/lists")
    return spark.read.schema(schema).parquet(
        *[partition_path] * exists(spark, partition_path)
    )
