"""Aggregate scores stored in arrays without exploding them into rows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from kithstar.operators.ranking import top_k_per_group
from kithstar.operators.skew import HotKeys
from kithstar.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Sentinel score that excludes an item for its owner. All other scores are non-negative.
EXCLUDED_SCORE = -1


def top_k_by_total_score(candidates: DataFrame, k: int, hot_keys: HotKeys) -> DataFrame:
    """Return ``owner, item, position``: each owner's top ``k`` items by total score, with ties broken by lowest item.

    ``candidates`` has an owner and two non-empty, equal-length arrays of items and scores, all integers. Each task
    streams its owners in order, one batch at a time. Owners in ``hot_keys`` are aggregated across multiple tasks.
    """
    non_hot_df, hot_df = hot_keys.split(
        candidates.toDF("owner", "items", "scores"), "owner"
    )
    sorted_df = non_hot_df.repartition("owner").sortWithinPartitions("owner")
    top_k = sorted_df.mapInArrow(
        partial(_top_k_from_sorted_batches, k=k),
        "owner BIGINT, item BIGINT, position BIGINT",
    )
    if not hot_keys:
        return top_k
    totals = (
        hot_df.selectExpr("owner", "inline(arrays_zip(items, scores)) AS (item, score)")
        .groupBy("owner", "item")
        .agg(
            expr("sum(score) AS total"),
            expr(f"bool_or(score = {EXCLUDED_SCORE}) AS barred"),
        )
        .filter("NOT barred")
    )
    return top_k.union(
        top_k_per_group(totals, ["owner"], [desc("total"), "item"], k).select(
            top_k.columns
        )
    )


def _top_k_from_sorted_batches(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` items per owner. A batch's last owner is carried over, as it may continue in the next."""
    carryover = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        owners = np.repeat(
            batch["owner"].to_numpy(), batch["items"].value_lengths().to_numpy()
        )
        flattened = np.stack(
            [
                owners,
                batch["items"].flatten().to_numpy(),
                batch["scores"].flatten().to_numpy(),
            ]
        )
        totals = _sum_scores(*np.hstack([carryover, flattened]))
        completed, carryover = np.hsplit(
            totals, [np.searchsorted(totals[0], owners[-1])]
        )
        yield _select_top_k(completed, k)
    yield _select_top_k(carryover, k)


def _sum_scores(
    owners: np.ndarray, items: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return owners, items and total scores, sorted by owner and item. Excluded items get ``EXCLUDED_SCORE``."""
    order = _argsort_within_groups(owners, items)
    items, scores = items[order], scores[order]
    starts = np.flatnonzero(_group_start_mask(owners) | _group_start_mask(items))
    is_excluded = np.minimum.reduceat(scores, starts) == EXCLUDED_SCORE
    return np.stack(
        [
            owners[starts],
            items[starts],
            np.where(is_excluded, EXCLUDED_SCORE, np.add.reduceat(scores, starts)),
        ]
    )


def _select_top_k(totals: np.ndarray, k: int) -> pa.RecordBatch:
    owners, items, scores = totals[:, totals[2] != EXCLUDED_SCORE]
    items = items[_argsort_within_groups(owners, -scores)]
    indices = np.arange(len(owners))
    positions = indices - np.maximum.accumulate(
        np.where(_group_start_mask(owners), indices, 0)
    )
    in_top_k = positions < k
    return pa.record_batch(
        {
            "owner": owners[in_top_k],
            "item": items[in_top_k],
            "position": positions[in_top_k],
        }
    )


def _argsort_within_groups(owners: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a stable argsort by the presorted ``owners``, then ``values``. Uses a composite key if it fits in int64."""
    min_value = int(values.min(initial=0))
    value_range = int(values.max(initial=0)) - min_value + 1
    if value_range * (len(owners) + 1) >= 2**63:
        return np.lexsort((values, owners))
    return np.argsort(
        np.cumsum(_group_start_mask(owners)) * value_range + (values - min_value),
        kind="stable",
    )


def _group_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
