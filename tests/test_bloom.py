"""Tests for prefiltering rows with a Bloom filter at scan time. All businesses, reviews and people are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from kithstar import settings
from kithstar.jobs import review_reports
from kithstar.operators.bloom import BLOCK_BYTES, KeyFilter, bloom_semi_join
from kithstar.sources.scratch import scratch_scope
from tests.support import assert_same_rows, collect_by_key, computed, rows, write_text


def measure_bloom_filter(
    session, key_count: int, filter_bytes: int
) -> tuple[KeyFilter, int, float]:
    """Build a Bloom filter over multiples of 5 and return it with its true positive count and false positive rate."""
    session.conf.set(settings.FILTER_BYTES.key, filter_bytes)
    probe_df = session.range(5 * key_count).selectExpr(
        "concat('key', id) AS key", "id % 5 = 0 AS wanted"
    )
    bloom_filter = KeyFilter.of(probe_df.filter("wanted").select("key"))
    counts = collect_by_key(
        bloom_filter.screen(probe_df, "key").groupBy("wanted").count()
    )
    return bloom_filter, counts[True], counts.get(False, 0) / (4 * key_count)


@pytest.mark.parametrize(
    ("filter_bytes", "others_passing"), [(1 << 20, 0.01), (40_000, 0.06)]
)
def test_no_false_negatives_and_low_false_positive_rate_within_size_limit(
    spark, filter_bytes, others_passing
):
    bloom_filter, true_positives, false_positive_rate = measure_bloom_filter(
        spark.newSession(), 40_000, filter_bytes
    )
    assert true_positives == 40_000 and false_positive_rate < others_passing
    assert bloom_filter.blocks.count() * BLOCK_BYTES <= min(filter_bytes, 3 * 40_000)


def test_saturated_filter_is_not_broadcast(spark):
    bloom_filter, true_positives, false_positive_rate = measure_bloom_filter(
        spark.newSession(), 5_000, BLOCK_BYTES
    )
    assert (bloom_filter.blocks, true_positives, false_positive_rate) == (
        None,
        5_000,
        1,
    )


def test_key_matching_follows_join_semantics(spark):
    bloom_filter = KeyFilter.of(
        spark.createDataFrame(
            [(1, "a"), (1, "a"), (None, "b"), (2, None)], "number INT, letter STRING"
        )
    )
    probes = [(1, "a"), (1, "A"), (None, "b"), (2, None), (None, None)]
    flagged_df = bloom_filter.flag(
        spark.createDataFrame(probes, "n BIGINT, l STRING"), ["n", "l"], "passes"
    )
    assert collect_by_key(flagged_df, 2) == {
        probe: probe == (1, "a") for probe in probes
    }
    with pytest.raises(TypeError, match="cannot be probed"):
        bloom_filter.screen(flagged_df, ["l", "n"])


def test_empty_filter_rejects_all_rows(spark):
    assert rows(KeyFilter.of(spark.range(0)).screen(spark.range(100), "id")) == []


def test_filtering_avoids_shuffle_and_python_udfs(spark):
    probe_df = spark.range(10_000, numPartitions=5)
    filtered_df = KeyFilter.of(spark.range(0, 10_000, 7)).screen(probe_df, "id")
    assert all(
        partition_id == row_id // 2_000
        for row_id, partition_id in rows(filtered_df.select("id", spark_partition_id()))
    )
    assert "Python" not in filtered_df._jdf.queryExecution().sparkPlan().toString()


def test_semi_join_is_exact_with_undersized_filter_and_hot_key(spark):
    session = spark.newSession()
    session.conf.set(settings.FILTER_BYTES.key, 2 * BLOCK_BYTES)
    session.conf.set(settings.HOT_KEY_ROWS.key, 100)
    facts_df = session.range(3_000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN 10 WHEN id % 99 > 0 THEN id END AS key"
    )
    joined_df = bloom_semi_join(
        facts_df, session.range(600).selectExpr("id div 2 * 10 AS key")
    )
    assert_same_rows(rows(joined_df), rows(facts_df.filter("key % 10 = 0")))


def report_beyond_the_broadcast_limit(workbench):
    """Run both review reports with 1 in 50 businesses matching; return their rows and the largest scratch table's row count."""
    folder = workbench.new_folder()
    business_lines = [
        (
            f"b{n}::Troy, NY::List(Colleges & Universities)"
            if n % 50 == 0
            else f"b{n}::TX::List()"
        )
        for n in range(5_000)
    ]
    businesses_path = write_text(folder / "businesses.txt", *business_lines)
    reviews_path = write_text(
        folder / "reviews.txt",
        *[f"r{n}::u{n}::b{n % 5_000}::{1 + n % 5_000 // 1_000}" for n in range(20_000)],
    )
    reviewers_path = write_text(
        folder / "reviewers.txt", *[f"u{n}::Name {n}" for n in range(20_000)]
    )
    with scratch_scope() as scratch_tables:
        ratings = rows(
            review_reports.category_reviewer_ratings(
                workbench.tight,
                businesses_path,
                reviews_path,
                reviewers_path,
                f"{folder}/a",
            )
        )
        lowest_rated = rows(
            review_reports.lowest_rated_businesses(
                workbench.tight, businesses_path, reviews_path, f"{folder}/b"
            )
        )
    return ratings, lowest_rated, max(table.rows for table in scratch_tables)


@computed(report_beyond_the_broadcast_limit)
def test_review_reports_materialize_few_unmatched_rows_above_broadcast_limit(outcome):
    ratings, lowest_rated, max_scratch_rows = outcome
    assert_same_rows(
        ratings,
        [
            (f"u{n}", f"Name {n}", 1.0 + n % 5_000 // 1_000)
            for n in range(0, 20_000, 50)
        ],
    )
    assert [row[1] for row in lowest_rated] == sorted(
        f"b{n}" for n in range(0, 1_000, 50)
    )
    assert 400 <= max_scratch_rows < 500
