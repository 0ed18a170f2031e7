"""Compute user embeddings from the friendship graph by iterative random projection.

Each user starts with a random vector, which is repeatedly replaced by the normalised sum over their neighbourhood, so
users in the same part of the graph get similar vectors (Chen et al., "Fast and Accurate Network Embeddings via Very
Sparse Random Projection", 2019). Neither random walks nor a matrix of all users is ever materialised.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.graph.network import Network
from kithstar.operators.skew import HotKeys, RepeatedJoin
from kithstar.sources.scratch import snapshot

# A task aggregates one block of users in about 320 MB, with a per-user row overhead equal to eight sums. Vectors are
# replicated once per block, so beyond a minimum for parallelism, use only as many blocks as memory requires.
SUMS_PER_BLOCK = 40_000_000
SUMS_PER_ROW = 8
MIN_BLOCKS = 4


def compute_user_embeddings(
    network: Network, dimensions: int = 32, steps: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``user_id, embedding`` for every user with a friend. Vectors are unit length, so dot product equals cosine."""
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    random_exprs = [
        f"xxhash64(user_id, {seed}, '{col}') / {2**63}D AS {col}" for col in dim_cols
    ]
    vectors = _l2_normalise(
        network.degrees.selectExpr("user_id", "friend_count", *random_exprs), dim_cols
    )
    num_blocks = max(
        MIN_BLOCKS,
        math.ceil(network.user_count * (dimensions + SUMS_PER_ROW) / SUMS_PER_BLOCK),
    )
    previous = None
    routing_table = snapshot(_build_routing_table(network, num_blocks))
    with RepeatedJoin(
        routing_table.frame, "user_id", network.hubs, routing_table.rows
    ) as routing_join:
        for _ in range(steps):
            # Count each vector component as one narrow row when estimating broadcast size.
            messages = routing_join.join(
                _downweight_by_degree(vectors, dim_cols),
                network.user_count * dimensions,
            )
            smoothed = snapshot(
                _aggregate_neighbour_vectors(
                    messages, network.hubs, num_blocks, dim_cols
                )
            )
            if previous is not None:
                previous.release()
            vectors, previous = (
                _merge_hub_partial_sums(smoothed.frame, dim_cols)
                if network.hubs
                else smoothed.frame
            ), smoothed
    return vectors.selectExpr("user_id", f"array({', '.join(dim_cols)}) AS embedding")


def _build_routing_table(network: Network, num_blocks: int) -> DataFrame:
    """Return ``user_id, parcels`` per adjacency list slice, where ``parcels`` lists the ``receivers`` in each ``block``.

    Users also receive their own vector. Each block is aggregated by one task. To avoid skew, a hub is not assigned to a
    single block, but receives each vector in the sender's block.
    """
    slices = network.lists.slices.union(
        network.degrees.selectExpr("user_id", "0L", "array(user_id)")
    )
    edges = slices.repartition("owner", "slice").selectExpr(
        "owner", "slice", "explode(members) AS member"
    )
    return (
        network.hubs.flag(edges, "member", "is_hub")
        .groupBy(
            "owner",
            "slice",
            expr(
                f"int(pmod(xxhash64(if(is_hub, owner, member)), {num_blocks})) AS block"
            ),
        )
        .agg(expr("collect_list(member) AS receivers"))
        .groupBy("owner", "slice")
        .agg(expr("collect_list(struct(block, receivers)) AS parcels"))
        .selectExpr("owner AS user_id", "parcels")
    )


def _downweight_by_degree(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Divide each vector by the square root of the user's degree, so that embeddings do not all drift toward the hubs."""
    scaled_sql = ", ".join(f"float({col} / sqrt(friend_count))" for col in dim_cols)
    return vectors.selectExpr("user_id", f"array({scaled_sql}) AS vector")


def _aggregate_neighbour_vectors(
    messages: DataFrame, hubs: HotKeys, num_blocks: int, dim_cols: list[str]
) -> DataFrame:
    """Sum and normalise each user's own and friends' vectors. Hubs get an unnormalised ``subtotal`` per block.

    A vector is shuffled once per block, regardless of how many users in that block receive it.
    """
    sum_exprs = [
        expr(f"sum(vector[{index}]) AS {col}") for index, col in enumerate(dim_cols)
    ]
    totals = (
        messages.selectExpr("inline(parcels)", "vector")
        .repartitionById(num_blocks, "block")
        .selectExpr("block", "explode(receivers) AS user_id", "vector")
        .groupBy("block", "user_id")
        .agg(expr("count(*) - 1 AS friend_count"), *sum_exprs)
    )
    subtotal = expr(f"if(is_hub, struct({', '.join(dim_cols)}), NULL)")
    flagged = hubs.flag(totals, "user_id", "is_hub").withColumn("subtotal", subtotal)
    return _l2_normalise(flagged, dim_cols, "is_hub", "subtotal")


def _merge_hub_partial_sums(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Merge each hub's per-block partial sums into a single normalised vector."""
    sum_exprs = [expr(f"sum(subtotal.{col}) AS {col}") for col in dim_cols]
    hub_totals = (
        vectors.filter("is_hub")
        .groupBy("user_id")
        .agg(expr("sum(friend_count + 1) - 1 AS friend_count"), *sum_exprs)
    )
    return (
        vectors.filter("NOT is_hub")
        .drop("is_hub", "subtotal")
        .union(_l2_normalise(hub_totals, dim_cols))
    )


def _l2_normalise(
    vectors: DataFrame, dim_cols: list[str], *passthrough_cols: str
) -> DataFrame:
    sum_of_squares = " + ".join(f"{col} * {col}" for col in dim_cols)
    with_norm = vectors.selectExpr("*", f"sqrt({sum_of_squares}) AS length")
    normalised_exprs = [
        f"float(coalesce(try_divide({col}, length), 0)) AS {col}" for col in dim_cols
    ]
    return with_norm.selectExpr(
        "user_id", "friend_count", *normalised_exprs, *passthrough_cols
    )
