"""Tests for rebatching, passthrough columns and sampling."""

import pyarrow as pa

from kithstar.llm import tasks
from kithstar.llm.tasks import ROW_BYTES, rebatch_by_bytes, map_texts, sample_texts
from tests.llm.corpus import EDGE_CASE_ROWS, table
from tests.support import rows


def test_rebatch_preserves_rows_in_order_and_splits_at_byte_limit():
    texts = [None, "", "x" * 900, "y" * 50, "z"] * 7
    batches = [
        pa.record_batch({"text": pa.array(texts[start : start + 4], pa.string())})
        for start in range(0, 40, 4)
    ]
    chunks = [
        batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, "text", 300)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(len(text or "") + ROW_BYTES for text in chunk[:-1]) < 300
        for chunk in chunks
    )


def test_map_texts_preserves_passthrough_columns_unless_overwritten(spark):
    # The text is deliberately not valid UTF-8.
    docs_df = spark.sql(
        "SELECT string(X'61FF') AS text, 1 AS `a.b`, 'old' AS Size, 2 AS dropped"
    )
    result_df = map_texts(
        docs_df,
        lambda texts: [[len(text) for text in texts], texts],
        "size int, seen string",
        ("a.b", "Size"),
    )
    assert (result_df.columns, rows(result_df)) == (
        ["a.b", "size", "seen"],
        [(1, 2, "a�")],
    )


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    docs_df = table(
        spark,
        [
            *((doc_id, f"text {doc_id % 50:05}") for doc_id in range(200)),
            (1, "x" * 999),
            *EDGE_CASE_ROWS[:2],
        ],
    ).select("text")
    sample = sample_texts(docs_df, 205)["text"].to_pylist()
    assert len(set(sample)) == len(sample) == 20
    assert sample_texts(docs_df.repartition(5), 205)["text"].to_pylist() == sample


def test_sample_is_limited_by_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(tasks, "FIRST_SAMPLE_ROWS", 8)
    assert (
        len(sample_texts(spark.range(100, 200).selectExpr("string(id) AS text"), 150))
        == 50
    )
