"""Connected components by randomised contraction (Bögeholz et al., "In-database connected component analysis", 2020).

In each iteration, every task computes the local components of its edge partition, and each node is assigned to the
lowest-hashed node that any task connected it to. The resulting groups become the nodes of a smaller graph. The number
of iterations is logarithmic in the number of nodes, even for long chains.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.operators.links import LINK_COLUMNS
from kithstar.operators.skew import HotKeys
from kithstar.session import pickle_module_by_value
from kithstar.sources.scratch import Snapshot, materialize, snapshot

pickle_module_by_value(__name__)

# Bounds task memory regardless of id width; larger partitions are processed in multiple chunks.
BYTES_PER_CHUNK = 32 << 20

# Contraction is more effective with more edges per task, so the graph is coalesced as it shrinks.
MIN_EDGES_PER_TASK = 200_000

LEVELS_PER_PLAN = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for every id in the two columns of ``edges``.

    Each component is labelled with its smallest id. An id whose only neighbours are null or itself forms a singleton
    component. Ids may be structs.
    """
    src_col, dst_col = edges.columns
    graph = edges.selectExpr(
        f"least({src_col}, {dst_col}) AS node",
        f"greatest({src_col}, {dst_col}) AS neighbour",
    ).dropna()
    previous, levels = None, []
    while previous is None or previous.rows:
        endpoints = graph.selectExpr("explode(array(node, neighbour)) AS node")
        hubs = HotKeys.of(endpoints, "node", row_count=previous and previous.rows)
        levels.append(snapshot(_assign_leaders(graph, seed=len(levels))))
        contracted = snapshot(_contract_graph(graph, levels[-1].frame, hubs))
        if previous is not None:
            previous.release()
        graph = contracted.frame.coalesce(1 + contracted.rows // MIN_EDGES_PER_TASK)
        previous = contracted
    return _label_components(flatten_levels(levels))


def _assign_leaders(graph: DataFrame, seed: int) -> DataFrame:
    id_type = graph.schema["node"].dataType.simpleString()
    return (
        graph.selectExpr(
            "node",
            "neighbour",
            f"xxhash64(node, {seed})",
            f"xxhash64(neighbour, {seed})",
        )
        .mapInArrow(_find_local_leaders, f"node {id_type}, leader {id_type}")
        .groupBy("node")
        .agg(expr(f"min_by(leader, xxhash64(leader, {seed})) AS group"))
    )


def _find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, chunk_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        chunk_bytes += batch.nbytes
        if chunk_bytes >= BYTES_PER_CHUNK:
            yield _find_leaders(chunk)
            chunk, chunk_bytes = [], 0
    if chunk:
        yield _find_leaders(chunk)


def _find_leaders(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to the lowest-hashed node in its local component, given ``node, neighbour`` and their hashes."""
    nodes, neighbours, node_hashes, neighbour_hashes = (
        [batch[column] for batch in edges] for column in range(4)
    )
    endpoints = _dictionary_encode(pa.concat_arrays(nodes + neighbours))
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = pa.concat_arrays(node_hashes + neighbour_hashes)
    hash_order = np.argsort(hashes)
    ids = endpoints.dictionary.take(hash_order)
    pairs = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)

    leaders = np.arange(len(ids))
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(leaders, pairs.max(axis=0), pairs.min(axis=0))
        while (leaders != (next_leaders := leaders[leaders])).any():
            leaders = next_leaders
        pairs = leaders[pairs]
    return pa.record_batch({"node": ids, "leader": ids.take(leaders)})


def _dictionary_encode(ids: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode ids, extending Arrow's built-in encoding to support structs."""
    if not pa.types.is_struct(ids.type):
        return ids.dictionary_encode()
    codes = np.zeros(len(ids), np.int64)
    for field in ids.flatten():
        combined = codes << 32 | field.dictionary_encode().indices.to_numpy()
        _, first_indices, codes = np.unique(
            combined, return_index=True, return_inverse=True
        )
    return pa.DictionaryArray.from_arrays(codes, ids.take(first_indices))


def _contract_graph(graph: DataFrame, groups: DataFrame, hubs: HotKeys) -> DataFrame:
    """Return the distinct edges between different groups."""
    with_src_group = hubs.join(graph, groups, "node")
    cross_edges = hubs.join(
        with_src_group, groups.toDF("neighbour", "other"), "neighbour"
    ).filter("group <> other")
    return cross_edges.selectExpr(
        "least(group, other) AS node", "greatest(group, other) AS neighbour"
    ).distinct()


def flatten_levels(levels: Sequence[Snapshot]) -> DataFrame:
    """Map each node of the first ``node, group`` level to its final group; a level's groups are the next's nodes."""
    mapping = levels[-1].frame.select("node", "group")
    for depth, level in enumerate(reversed(levels[:-1]), start=1):
        hot_groups = HotKeys.of(level.frame, "group", row_count=level.rows)
        joined = hot_groups.join(
            level.frame, mapping.toDF("group", "final"), "group", "left"
        )
        mapping = joined.selectExpr("node", "coalesce(final, group) AS group")
        if depth % LEVELS_PER_PLAN == 0:
            mapping = materialize(mapping)
    return mapping


def _label_components(members: DataFrame) -> DataFrame:
    """Convert ``node, group`` to ``node, component, size``, labelling each group with its smallest node id."""
    saved = snapshot(members)
    groups = saved.frame.groupBy("group").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return (
        HotKeys.of(saved.frame, "group", row_count=saved.rows)
        .join(saved.frame, groups, "group")
        .drop("group")
    )


def friend_components(links: DataFrame) -> DataFrame:
    """Return ``user_id, component_id, component_size`` for every id in ``links``, including users without friends."""
    return connected_components(links.select(LINK_COLUMNS)).toDF(
        "user_id", "component_id", "component_size"
    )
