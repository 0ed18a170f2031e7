"""Tests for skew handling, scalability and fault tolerance on a cluster."""

import itertools
import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from kithstar import settings
from kithstar.graph.network import Network
from kithstar.graph.rings import find_review_rings
from kithstar.operators.overlaps import InvertedIndex, find_top_overlaps
from kithstar.operators.ranking import (
    with_group_position,
    with_running_total,
    with_position,
)
from kithstar.operators.rows import explode_range
from kithstar.operators.skew import HotKeys, lookup, salted_join
from kithstar.plans import friends, reviews
from kithstar.sources.scratch import materialize, scratch_scope, get_shared_folder
from tests import brute_force
from tests.odd_tables import START
from tests.support import collect_by_key, computed, rows

USERS = 20_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that mimics large data: no automatic broadcasts, coalescing or single-partition plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.maxSinglePartitionBytes", 0)
    session.conf.set(settings.HOT_KEY_ROWS.key, 500)
    return session


@pytest.fixture(scope="module")
def two_hubs(cluster):
    """Return a network in which users 0 and 1 are friends with every user."""
    return Network.of(
        cluster.range(USERS).selectExpr(
            "id AS user_id", "explode(array(0L, 1L)) AS friend_id"
        )
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("partitions", [1, 32])
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(
    cluster, hot_key, partitions
):
    facts_df = cluster.range(60_000, numPartitions=partitions).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    counts_df = facts_df.groupBy("key").count()
    unsalted_df = facts_df.join(counts_df, "key", "left").filter(
        "coalesce(count, 0) >= 0"
    )
    salted_df = salted_join(facts_df, counts_df, "key", "left").filter(
        "coalesce(count, 0) >= 0"
    )
    assert largest_task_share(unsalted_df) > 0.5
    assert largest_task_share(salted_df) < 0.25
    assert sorted(rows(salted_df), key=str) == sorted(rows(unsalted_df), key=str)


def test_salting_is_deterministic_when_retry_reorders_rows(cluster):
    facts_df = cluster.range(5_000, numPartitions=1).selectExpr(
        "id", "id div 5000 AS key"
    )
    hot_keys = HotKeys.of(facts_df, "key")
    lookup_df = cluster.range(2).toDF("key")
    orderings = (facts_df, facts_df.withColumn("id", 4_999 - col("id")))
    first, retry = (
        collect_by_key(
            hot_keys.join(df, lookup_df, "key").select("id", spark_partition_id())
        )
        for df in orderings
    )
    assert first == retry and len(set(first.values())) > 3


def test_running_total_distributes_hot_group_across_partitions(cluster):
    skewed_df = cluster.range(5_000).selectExpr("if(id < 4000, 0, id) AS group", "id")
    totals_df = with_running_total(
        skewed_df, ["group"], ["id"], "id", "total", HotKeys.of(skewed_df, "group")
    )
    assert collect_by_key(totals_df.drop("group")) == {
        n: n * (n + 1) // 2 if n < 4_000 else n for n in range(5_000)
    }
    assert largest_task_share(totals_df) < 0.5


def test_row_numbering_is_distributed_across_partitions(cluster):
    numbered_df = with_position(cluster.range(5_000), [desc("id")])
    assert sorted(rows(numbered_df)) == [
        (position, 4_999 - position) for position in range(5_000)
    ]
    assert largest_task_share(numbered_df) < 0.5

    skewed_df = cluster.range(5_000).selectExpr(
        "if(id < 4000, 0, id div 10) AS group", "id"
    )
    per_group_df = with_group_position(
        skewed_df, ["group"], ["id"], "position", HotKeys.of(skewed_df, "group")
    )
    assert sorted(row[1:] for row in rows(per_group_df)) == [
        (n, n if n < 4_000 else n % 10) for n in range(5_000)
    ]
    assert largest_task_share(per_group_df) < 0.5


def test_hub_intersection_shuffle_size_is_linear(two_hubs):
    slice_size = settings.SLICE_SIZE.default
    aligned_df = two_hubs.lists.aligned(two_hubs.friendships, "user_a", "user_b")
    [(row_count, max_array_size)] = rows(
        aligned_df.selectExpr(
            "count(*)", "max(greatest(size(left_members), size(right_members)))"
        )
    )
    assert row_count < 5 * USERS and max_array_size < 2 * slice_size
    histogram_df = two_hubs.mutual_counts().groupBy("mutual_count").count()
    assert sorted(rows(histogram_df)) == [(1, 2 * USERS - 4), (USERS - 2, 1)]


def test_top_overlaps_avoids_pairing_all_friends_of_a_hub(two_hubs):
    candidates_df = materialize(
        find_top_overlaps(
            two_hubs.links.toDF("owner", "member"), k=10, skip_own_members=True
        )
    )
    assert candidates_df.count() < 15 * USERS
    assert rows(candidates_df.filter("owner = 5").orderBy("other").limit(4)) == [
        (5, 2, 2),
        (5, 3, 2),
        (5, 4, 2),
        (5, 6, 2),
    ]


def run_hub_candidate_search(workbench, num_owners, num_hubs, max_per_owner):
    """Return a random hub set per owner, the number of pairs the index generates, and every 20th owner's candidates."""
    session = workbench.spark.newSession()
    rng = random.Random(0)
    session.conf.set(settings.HUB_SIZE.key, 50)
    hub_sets = [
        set(rng.sample(range(num_hubs), rng.randint(5, max_per_owner)))
        for _ in range(num_owners)
    ]
    records = [
        {"owner": owner, "member": member}
        for owner, members in enumerate(hub_sets)
        for member in members
    ]
    entries_df = materialize(session.createDataFrame(pa.Table.from_pylist(records)))
    [(pair_count,)] = rows(
        InvertedIndex(entries_df).meetings("3").selectExpr("sum(size(others))")
    )
    return (
        hub_sets,
        pair_count,
        rows(find_top_overlaps(entries_df, k=2).filter("owner % 20 = 0")),
    )


def meet_among_many_hubs(workbench):
    return [
        run_hub_candidate_search(workbench, *sizes)
        for sizes in ((2_000, 100, 5), (8_000, 100, 5), (300, 30, 16))
    ]


@computed(meet_among_many_hubs)
def test_candidate_pairs_scale_linearly_with_owners_despite_many_hubs(outcome):
    (_, small_pair_count, _), (_, large_pair_count, _), _ = outcome
    assert large_pair_count < 5.5 * small_pair_count
    for hub_sets, _, candidates in outcome:
        actual = defaultdict(list)
        for owner, other, overlap in candidates:
            actual[owner].append((-overlap, other))
        for owner in range(0, len(hub_sets), 20):
            expected = sorted(
                (-len(hub_sets[owner] & hubs), other)
                for other, hubs in enumerate(hub_sets)
                if other != owner
            )
            assert sorted(actual[owner])[:2] == expected[:2]


def rings_in_two_crowd_sizes(workbench):
    """Return the review groups, detected rings and materialized row count for two user counts.

    Each user is in four of a small set of (business, day) groups, and few users have three groups in common.
    """
    results = []
    for num_users in (1_500, 6_000):
        rng = random.Random(0)
        user_groups = [
            {(business, rng.randrange(40)) for business in range(4)}
            for _ in range(num_users)
        ]
        records = [
            {
                "user_id": user,
                "business_id": f"b{business}",
                "stars": 5.0,
                "reviewed_at": START + timedelta(days=day),
            }
            for user, groups in enumerate(user_groups)
            for business, day in groups
        ]
        with scratch_scope() as tables:
            rings = collect_by_key(
                find_review_rings(
                    materialize(
                        workbench.spark.createDataFrame(pa.Table.from_pylist(records))
                    )
                )
            )
            results.append((user_groups, rings, sum(table.rows for table in tables)))
    return results


@computed(rings_in_two_crowd_sizes)
def test_ring_detection_avoids_pairwise_expansion_of_large_groups(outcome):
    (*_, small_row_count), (*_, large_row_count) = outcome
    assert large_row_count < 6 * small_row_count
    for user_groups, rings, _ in outcome:
        users_by_triple = defaultdict(list)
        for user, groups in enumerate(user_groups):
            for triple in itertools.combinations(sorted(groups), 3):
                users_by_triple[triple].append(user)
        graph = brute_force.build_graph(
            pair
            for users in users_by_triple.values()
            for pair in itertools.pairwise(users)
        )
        assert rings == {
            user: (min(ring := brute_force.bfs_distances(graph, user)), len(ring))
            for user in graph
        }


@pytest.mark.parametrize("key_count", [0, 1, 37, 128, 129])
def test_pushdown_semi_join_returns_matching_rows_for_any_key_count(spark, key_count):
    table_df = materialize(spark.range(500).selectExpr("string(id) AS key", "id"))
    keys_df = (
        spark.range(2 * key_count)
        .selectExpr("string(id div 2 * 3) AS key")
        .union(spark.sql("SELECT NULL"))
    )
    assert collect_by_key(lookup(table_df, keys_df)) == {
        str(n): n for n in range(0, 3 * key_count, 3)
    }


def test_explode_range_handles_any_length(spark):
    lengths = (1, 10_000, 25_001)
    exploded_df = explode_range(
        spark.sql(f"SELECT explode(array{lengths}) AS length"), "length", "number"
    )
    assert sorted(rows(exploded_df)) == [
        (length, number) for length in lengths for number in range(length)
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (reviews.filter_address, "StringContains(full_address,NY)"),
        (
            reviews.avg_business_rating,
            "ReadSchema: struct<business_id:string,stars:double>",
        ),
        (reviews.lowest_rated_by_state, "row_number(), 20, Partial"),
        (
            friends.profile_ages,
            "ReadSchema: struct<line_no:bigint,user_id:bigint,birth_date:date>",
        ),
        (friends.ranked_rows, "TakeOrderedAndProject"),
        (friends.mutual_counts_own_list, "array_intersect"),
    ],
)
def test_plans_use_pruning_and_pushdown_without_python_udfs(
    workbench, capsys, query, expected
):
    plan = get_query_plan(
        query(workbench.spark, str(workbench.folders["small"])), capsys
    )
    assert expected in plan
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    outer_df = materialize(session.range(3))
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert scratch_file.is_relative_to(tmp_path) and scratch_file.exists()
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_outside_local_mode():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "local[2]"
    assert Path(get_shared_folder(session)).is_dir()
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
