"""Merge HyperLogLog sketches across all friendships without shuffling a full sketch per edge.

Users are grouped into *areas*, logical partitions that co-locate friends. Each sketch is compressed and shuffled once
per area, and is replicated for its receivers only inside the task that merges it.
"""

import zlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    mode,
)
from pyspark.sql.types import BinaryType

from kithstar.graph.network import Network
from kithstar.session import pickle_module_by_value
from kithstar.settings import SLICE_SIZE
from kithstar.sources.scratch import materialize

pickle_module_by_value(__name__)

# 2 ** 11 registers give a standard error of about 2.3%.
REACH_SKETCH_BITS = 11

# Few enough for a task to sort them without spilling.
SKETCHES_PER_TASK = 50_000

# Another round would cost about as much as it saves in shuffled sketch copies.
LABEL_PROPAGATION_ROUNDS = 2


def build_neighbourhood_sketches(network: Network) -> DataFrame:
    """Return ``user_id, sketch``, where each sketch contains the user and their friends."""
    neighbourhoods = network.links.union(network.degrees.select("user_id", "user_id"))
    return neighbourhoods.groupBy("user_id").agg(
        hll_sketch_agg("friend_id", REACH_SKETCH_BITS).alias("sketch")
    )


def build_routing_table(network: Network) -> DataFrame:
    """Materialize ``user_id, area, receivers``: each user's friends grouped by area, so they share one sketch copy.

    Hubs have no fixed area. Their incoming sketches are spread over many tasks to avoid skew.
    """
    labelled = network.degrees.join(
        _local_labels(network), "user_id", "left"
    ).selectExpr("user_id", "friend_count", "coalesce(label, user_id) AS label")
    num_buckets = (
        f"ceil(sum(friend_count) OVER (PARTITION BY label) / {SKETCHES_PER_TASK})"
    )
    areas = labelled.selectExpr(
        "user_id", f"hash(label, pmod(xxhash64(user_id), {num_buckets})) AS area"
    )
    links = network.to_friends(
        network.hubs.flag(areas, "user_id", "is_hub")
    ).selectExpr(
        "friend_id AS sender",
        f"if(is_hub, pmod(hash(friend_id), {_task_count(network)}), area) AS area",
        "user_id",
    )
    routes = links.groupBy("sender", "area").agg(collect_list("user_id"))
    return materialize(routes.toDF("user_id", "area", "receivers"))


def _local_labels(network: Network) -> DataFrame:
    """Return ``user_id, label`` from label propagation. Only low-degree users propagate labels, so they stay local."""
    low_degree_users = network.degrees.filter(
        f"friend_count <= {SLICE_SIZE.get(network.degrees.sparkSession)}"
    )
    labels = low_degree_users.selectExpr("user_id", "hash(user_id) AS label")
    for _ in range(LABEL_PROPAGATION_ROUNDS):
        own_labels = labels.join(low_degree_users, "user_id", "semi")
        votes, _ = network.hubs.split(
            own_labels.union(
                network.to_friends(own_labels).select("friend_id", "label")
            ),
            "user_id",
        )
        most_frequent_label = mode("label", deterministic=True).alias("label")
        labels = materialize(
            votes.repartition("user_id").groupBy("user_id").agg(most_frequent_label)
        )
    return labels


def propagate_sketches(
    network: Network, routes: DataFrame, sketches: DataFrame, sizes_only: bool = False
) -> DataFrame:
    """Return the union of each user's friends' sketches. With ``sizes_only``, the new sketches are not persisted."""
    routed = network.hubs.join(
        routes,
        _transcode_sketches(sketches.select("user_id", "sketch"), zlib.compress),
        "user_id",
    )
    # Sort for reproducibility: the estimate depends slightly on the merge order.
    shuffled = routed.repartition(_task_count(network), "area").sortWithinPartitions(
        "user_id"
    )
    received = _transcode_sketches(shuffled, zlib.decompress).selectExpr(
        "area", "explode(receivers) AS user_id", "sketch"
    )
    merged = network.hubs.flag(
        _union_sketches(received, "area", "user_id").drop("area"), "user_id", "in_part"
    )
    saved = materialize(
        merged.withColumn("sketch", expr("if(in_part, sketch, NULL)"))
        if sizes_only
        else merged
    )
    return (
        saved.filter("NOT in_part")
        .drop("in_part")
        .unionByName(_union_sketches(saved.filter("in_part"), "user_id"))
    )


def _task_count(network: Network) -> int:
    return 1 + 2 * network.friendship_count // SKETCHES_PER_TASK


def _union_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    merged = sketches.groupBy(*keys).agg(expr("hll_union_agg(sketch) AS sketch"))
    return merged.withColumn("users", hll_sketch_estimate("sketch"))


def _transcode_sketches(df: DataFrame, codec: Callable[[bytes], bytes]) -> DataFrame:
    @arrow_udf(BinaryType())
    def transcode(sketches: pa.Array) -> pa.Array:
        return pa.array([codec(sketch) for sketch in sketches.to_pylist()], pa.binary())

    return df.withColumn("sketch", transcode("sketch"))
