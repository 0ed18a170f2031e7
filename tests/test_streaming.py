"""Tests that streaming results are independent of arrival order, batching and restarts."""

import random
import threading
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from kithstar import schemas
from kithstar.jobs import ledger
from kithstar.operators import changes
from kithstar.operators.skew import lookup
from kithstar.plans import streams
from kithstar.plans.inputs import load_links, load_profiles
from kithstar.plans.loads import REJECTED_LINES_SQL
from kithstar.plans.parameters import AS_OF
from kithstar.sources import keyed_table
from kithstar.sources.scratch import materialize, scratch_scope
from kithstar.sources.tables import read_table, stream_parquet
from kithstar.streaming import reviews as review_streams
from kithstar.streaming.friends import (
    FriendAges,
    FriendConfirmations,
    FriendingSessions,
    MutualCounts,
)
from kithstar.streaming.reviews import (
    BusinessRatings,
    CategoryReviewFeed,
    LowestRatedPublisher,
    ReviewIngest,
    WeeklyRatings,
)
from tests import odd_tables
from tests.support import assert_same_rows, computed, rows

STATE_ROWS, LARGE_STATE_ROWS = 400_000, 1_200_000

# Job class -> (streaming source table, extra constructor arguments, SQL for the expected final result).
JOBS = {
    MutualCounts: ("friend_events", ["links"], streams.STREAM_MUTUAL_COUNTS_SQL),
    FriendAges: (
        "friend_events",
        ["links", "profiles", "as_of"],
        streams.STREAM_AVG_FRIEND_AGE_SQL,
    ),
    FriendConfirmations: ("friend_events", [], streams.STREAM_FRIEND_CONFIRMATIONS_SQL),
    FriendingSessions: ("friend_events", [], streams.STREAM_FRIENDING_SESSIONS_SQL),
    ReviewIngest: ("review_lines", [], streams.STREAM_REVIEW_INGEST_SQL),
    BusinessRatings: ("reviews", [], streams.STREAM_BUSINESS_RATINGS_SQL),
    CategoryReviewFeed: (
        "reviews",
        ["businesses", "reviewers"],
        streams.STREAM_CATEGORY_REVIEWS_SQL,
    ),
    LowestRatedPublisher: ("reviews", ["businesses"], streams.STREAM_LOWEST_RATED_SQL),
    WeeklyRatings: ("reviews", ["businesses"], streams.STREAM_WEEKLY_RATINGS_SQL),
}


def inject_last_write_failure(job, folder):
    """Make the job die in its next batch, with its last table half-written and any earlier ones finished."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        max(
            folder.rglob("_SUCCESS"), key=lambda marker: marker.stat().st_mtime_ns
        ).unlink()
        raise RuntimeError("made-up crash")

    job.apply = apply_and_fail


def run_in_shuffled_batches(workbench, job_class):
    """Process randomly ordered rows in three batches, restarting the job for each and injecting a crash in the second."""
    spark = workbench.spark
    data_dir = str(workbench.folders["odd"])
    folder = workbench.new_folder()
    source_table, arg_names, _ = JOBS[job_class]
    inputs = {
        name: read_table(spark, data_dir, name) for name in ("businesses", "reviewers")
    }
    inputs |= {
        "links": load_links(spark, data_dir),
        "profiles": load_profiles(spark, data_dir),
        "as_of": AS_OF,
    }

    def create_job():
        return job_class(
            spark, str(folder / "job"), *[inputs[name] for name in arg_names]
        )

    source_rows = odd_tables.build_tables()[source_table]
    random.Random(0).shuffle(source_rows)
    for batch_id in range(3):
        odd_tables.write_table(
            folder / "feed" / f"{batch_id}.parquet",
            source_table,
            source_rows[batch_id::3],
        )
        stream_df = stream_parquet(
            spark, str(folder / "feed"), schemas.TABLES[source_table]
        )
        if batch_id == 1:
            inject_last_write_failure(failing_job := create_job(), folder / "job")
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                failing_job.catch_up(stream_df)
        (job := create_job()).catch_up(stream_df)
    return job


@pytest.mark.parametrize(
    "job_class",
    [pytest.param(job, marks=computed(run_in_shuffled_batches, job)) for job in JOBS],
)
def test_result_is_correct_after_reordering_restarts_and_crash(
    workbench, outcome, job_class
):
    assert_same_rows(rows(outcome.result()), workbench.rows(JOBS[job_class][2], "odd"))
    if job_class is ReviewIngest:
        rejected_sql = f"SELECT line_no, reason, line FROM ({REJECTED_LINES_SQL}) WHERE source = 'review_lines'"
        assert_same_rows(
            rows(outcome.quarantine.read()), workbench.rows(rejected_sql, "odd")
        )
    if job_class is CategoryReviewFeed:
        assert (
            workbench.spark.read.parquet(outcome.feed).count()
            == outcome.result().count()
        )
    if job_class is LowestRatedPublisher:
        assert (
            workbench.spark.read.parquet(outcome.lists)
            .select("batch")
            .distinct()
            .count()
            == 3
        )


def test_running_job_ingests_new_files(spark, tmp_path):
    input_dir = tmp_path / "feed"
    job = ReviewIngest(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    assert rows(job.result()) == []
    query = job.start(
        stream_parquet(spark, str(input_dir), schemas.LINES),
        interval="100 milliseconds",
    )
    try:
        for line_no, line in [(2, "r::u::b::5"), (1, "r::u::b::1")]:
            odd_tables.write_table(
                tmp_path / "upload", "review_lines", [(line_no, line)]
            )
            (tmp_path / "upload").rename(input_dir / f"{line_no}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result()) == [("r", "u", "b", 5.0, 2)]


@pytest.mark.parametrize("job_class", [BusinessRatings, MutualCounts])
def test_small_batch_scans_small_fraction_of_state(
    spark, tmp_path, monkeypatch, job_class
):
    ids_df = spark.range(STATE_ROWS, numPartitions=1)
    folder = str(tmp_path / "job")
    if job_class is BusinessRatings:
        job = BusinessRatings(spark, folder)
        key_exprs = ("string(id) AS user_id", "string(id % 50000) AS business_id")
        reviews_df = ids_df.selectExpr(
            *key_exprs, "timestamp_seconds(id) AS reviewed_at", "3D AS stars"
        )
        job.apply(reviews_df, 0)
        batch_df = reviews_df.filter("id = 777").withColumn("stars", lit(5.0))
        batch_id = 1
    else:
        job = MutualCounts(
            spark,
            folder,
            ids_df.selectExpr(
                "id div 4 AS user_id", "id div 16 * 4 + id % 4 AS friend_id"
            ),
        )
        batch_df = spark.createDataFrame(
            [(1, 777, 778, "remove", odd_tables.START)], schemas.FRIEND_EVENTS
        )
        batch_id = 0

    scanned_row_counts = measure_lookups(monkeypatch)
    with scratch_scope() as tables:
        job.apply(materialize(batch_df), batch_id)
    assert (
        0 < max(scanned_row_counts) < STATE_ROWS / 10
        and max(table.rows for table in tables) < 100
    )
    changed_filter = (
        "avg_stars > 3"
        if job_class is BusinessRatings
        else "user_a <> user_b AND mutual_count < 4"
    )
    assert job.result().filter(changed_filter).count() == (
        1 if job_class is BusinessRatings else 3
    )


def measure_lookups(monkeypatch) -> list[int]:
    """Return a list that records the number of rows scanned by each subsequent lookup on this thread."""
    scanned_row_counts = []
    thread_id = threading.get_ident()

    def measure_lookup(table_df, keys_df):
        matched_df = lookup(table_df, keys_df)
        if threading.get_ident() == thread_id:
            scanned_row_counts.append(count_scanned_rows(matched_df))
        return matched_df

    for module in (keyed_table, changes, ledger, review_streams):
        monkeypatch.setattr(module, "lookup", measure_lookup)
    return scanned_row_counts


def build_large_job_and_scattered_batch(spark, folder: str, job_class):
    """Return a job with ``LARGE_STATE_ROWS`` state rows, a batch of 1,000 keys spanning that state, and the batch ID."""
    all_ids_df = spark.range(LARGE_STATE_ROWS)
    sampled_ids_df = spark.range(0, LARGE_STATE_ROWS, LARGE_STATE_ROWS // 1_000)

    def build_events(ids_df, change_type: str):
        event_id_expr = (
            f"id + {LARGE_STATE_ROWS * (change_type == 'remove')} AS event_id"
        )
        return ids_df.selectExpr(
            event_id_expr,
            "id AS user_id",
            "id ^ 1 AS friend_id",
            f"'{change_type}' AS change_type",
            "timestamp_seconds(id * 1800) AS event_time",
        )

    def build_reviews(ids_df, stars: int):
        return ids_df.selectExpr(
            "string(id) AS user_id",
            "string(id) AS business_id",
            "timestamp_seconds(0) AS reviewed_at",
            f"{stars}D AS stars",
        )

    def build_ratings(ids_df, stars: int):
        return ids_df.selectExpr(
            "string(id) AS business_id", "1L AS review_count", f"{stars}D AS avg_stars"
        )

    links_df = all_ids_df.selectExpr("id AS user_id", "id ^ 1 AS friend_id")
    job_args, initial_df, batch_df = {
        MutualCounts: ([links_df], None, build_events(sampled_ids_df, "remove")),
        FriendAges: (
            [
                links_df,
                all_ids_df.selectExpr(
                    "id AS user_id", "DATE '1990-01-01' AS birth_date"
                ),
                AS_OF,
            ],
            None,
            build_events(sampled_ids_df, "remove"),
        ),
        FriendingSessions: (
            [],
            build_events(all_ids_df, "add"),
            build_events(sampled_ids_df, "remove"),
        ),
        BusinessRatings: (
            [],
            build_reviews(all_ids_df, 3),
            build_reviews(sampled_ids_df, 5),
        ),
        LowestRatedPublisher: (
            [
                all_ids_df.selectExpr(
                    "string(id) AS business_id",
                    "'NY' AS full_address",
                    "'' AS categories",
                )
            ],
            build_ratings(all_ids_df, 3),
            build_ratings(sampled_ids_df, 5),
        ),
    }[job_class]
    job = job_class(spark, folder, *job_args)
    if initial_df is not None:
        job.apply(initial_df, 0)
    return job, materialize(batch_df), int(initial_df is not None)


@pytest.mark.parametrize(
    "job_class",
    [
        MutualCounts,
        FriendAges,
        FriendingSessions,
        BusinessRatings,
        LowestRatedPublisher,
    ],
)
def test_scattered_key_lookups_scan_under_ten_percent_of_state(
    spark, tmp_path, monkeypatch, job_class
):
    job, batch_df, batch_id = build_large_job_and_scattered_batch(
        spark, str(tmp_path / "job"), job_class
    )
    scanned_row_counts = measure_lookups(monkeypatch)
    job.apply(batch_df, batch_id)
    assert 1_000 <= max(scanned_row_counts) < LARGE_STATE_ROWS / 10


def test_lowest_rated_rereads_ratings_only_when_shortlist_is_exhausted(spark, tmp_path):
    businesses_df = spark.range(10, 30).selectExpr(
        "string(id) AS business_id", "'NY' AS full_address", "'' AS categories"
    )
    job = LowestRatedPublisher(spark, str(tmp_path / "job"), businesses_df, k=2)
    read_counts = []
    job.SHORTLISTED_PER_PLACE, job.ratings = 2, Mock(wraps=job.ratings)
    batches = [
        ({key: key / 10 for key in range(10, 30)}, "10 11"),
        ({10: 5.0, 29: 1.15}, "11 29"),
        ({11: 5.0, 12: 5.0, 29: 2.0}, "13 14"),
    ]
    for batch_id, (ratings, expected_ids) in enumerate(batches):
        updates = pa.table(
            {
                "business_id": list(map(str, ratings)),
                "review_count": [1] * len(ratings),
                "avg_stars": list(ratings.values()),
            }
        )
        job.apply(spark.createDataFrame(updates), batch_id)
        assert [row[1] for row in rows(job.result())] == expected_ids.split()
        read_counts.append(job.ratings.read.call_count)
    assert read_counts == [1, 1, 2]


def count_scanned_rows(df) -> int:
    """Execute the query and return the total number of rows output by its Parquet scans."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total
