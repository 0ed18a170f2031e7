"""Tests for applying moderator verdicts across multiple runs, using synthetic reviews and verdicts."""

from kithstar.jobs.moderation import apply_review_verdicts, latest_moderation_output
from tests.odd_tables import START, write_table
from tests.support import computed, rows, write_text

REVIEWS = [
    ("r1", "u", "b", 1.0, START),
    ("r2", "u", "b", 2.0, START),
    ("r3", "u", "b", 5.0, START),
    ("r4", "u", None, 3.0, START),
]
INITIAL_VERDICTS = [
    (1, "r1", True),
    (5, "r2", True),
    (6, "r3", None),
    (7, "gone", True),
]
APPEALS = [(8, "r1", False), (2, "r2", False), (9, "r2", None)]


def apply_verdict_batches(workbench, *batches):
    """Apply each verdict batch and return its output directory, ratings and selected columns of the other tables."""
    spark = workbench.spark
    folder = workbench.new_folder()
    results = []
    reviews_path = write_table(folder / "reviews.parquet", "reviews", REVIEWS)
    output_dir = f"{folder}/out"
    write_text(folder / "out" / f"{0:012d}-stopped" / "published" / "_SUCCESS")
    for batch_id, batch in enumerate(batches):
        verdicts_path = write_table(
            folder / f"{batch_id}.parquet",
            "review_verdicts",
            [(*verdict, START) for verdict in batch],
        )
        ratings, latest_dir = rows(
            apply_review_verdicts(spark, reviews_path, verdicts_path, output_dir)
        ), latest_moderation_output(spark, output_dir)
        columns_by_table = {
            "published": ["review_id"],
            "removed": ["review_id", "verdict_id"],
            "ignored": ["verdict_id", "reason"],
        }
        tables = [
            sorted(rows(spark.read.parquet(f"{latest_dir}/{name}")[columns]))
            for name, columns in columns_by_table.items()
        ]
        results.append((latest_dir, ratings, *tables))
    return results


def apply_in_both_orders(workbench):
    return apply_verdict_batches(
        workbench, INITIAL_VERDICTS, APPEALS, INITIAL_VERDICTS
    ), apply_verdict_batches(workbench, APPEALS, INITIAL_VERDICTS)


@computed(apply_in_both_orders)
def test_appeal_restores_review_in_any_batch_order_and_replay_is_idempotent(outcome):
    (initial, appealed, replayed), (_, reordered) = outcome
    assert initial[1:4] == (
        [("b", 1, 2, 0, 8 / 3, 5.0)],
        [("r3",), ("r4",)],
        [("r1", 1), ("r2", 5)],
    )
    assert appealed[1:4] == (
        [("b", 2, 1, 1, 8 / 3, 3.0)],
        [("r1",), ("r3",), ("r4",)],
        [("r2", 5)],
    )
    assert appealed[4] == [(6, "undecided"), (7, "unknown_review"), (9, "undecided")]
    assert replayed == appealed and reordered[1:] == appealed[1:]
