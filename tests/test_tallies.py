"""Tests for aggregating score arrays across Arrow batches."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from kithstar.operators import tallies
from tests.support import rows


@pytest.mark.parametrize("batch_rows", [1, 7, 1_000])
@pytest.mark.parametrize("item_step", [1, 2**59])
def test_top_k_is_independent_of_batch_boundaries(batch_rows, item_step):
    rng = random.Random(0)
    score_rows = [(-21, [0], [tallies.EXCLUDED_SCORE])]
    for owner in sorted(rng.choices(range(-20, 20), k=200)):
        items = [
            item * item_step for item in rng.sample(range(-6, 6), rng.randint(1, 5))
        ]
        score_rows.append(
            (owner, items, [rng.randint(tallies.EXCLUDED_SCORE, 4) for _ in items])
        )
    totals = defaultdict(Counter)
    for owner, items, scores in score_rows:
        for item, score in zip(items, scores, strict=True):
            totals[owner][item] += (
                float("-inf") if score == tallies.EXCLUDED_SCORE else score
            )
    expected = []
    for owner, item_totals in totals.items():
        ranked = sorted(
            (-total, item) for item, total in item_totals.items() if total >= 0
        )
        expected += [
            (owner, item, position) for position, (_, item) in enumerate(ranked[:3])
        ]

    batches = pa.table(
        [*map(list, zip(*score_rows, strict=True))], ["owner", "items", "scores"]
    ).to_batches(batch_rows)
    assert (
        rows(
            pa.Table.from_batches(
                tallies._top_k_from_sorted_batches(iter(batches), k=3)
            )
        )
        == expected
    )


def test_empty_partition_yields_no_rows():
    assert not sum(map(len, tallies._top_k_from_sorted_batches(iter([]), k=3)))
