"""Tests for incrementally maintained tables: versioning, idempotent merges and interrupted runs."""

from datetime import timedelta
from pathlib import Path

import pytest

from kithstar.jobs import merges, upkeep
from kithstar.jobs.ledger import MutualCountTable
from kithstar.operators.changes import recount_changed_pairs
from kithstar.operators.history import link_history, get_links_as_of
from kithstar.plans.merges import (
    MERGE_FRIEND_EVENTS_SQL,
    UPSERT_PROFILES_SQL,
    UPSERT_REVIEWS_SQL,
)
from kithstar.plans.streams import STREAM_MUTUAL_COUNTS_SQL
from kithstar.schemas import FRIEND_LINKS
from kithstar.sources.keyed_table import KeyedTable
from kithstar.sources.tables import DeliveryPaths, read_table, read_tables, table_path
from tests import odd_tables
from tests.support import assert_same_rows, collect_by_key, computed, rows, write_text

SCHEMA = "id BIGINT, value STRING"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"], compact_every=3)


def commit(table, version, upserts: dict, deletes=()):
    changes = [*upserts.items(), *[(key, "gone") for key in deletes]]
    table.commit(
        version,
        table.spark.createDataFrame(changes, SCHEMA),
        delete_where="value = 'gone'",
    )


def test_versions_upsert_delete_and_compact(table):
    assert rows(table.read()) == []
    commit(table, 0, {1: "a", 2: "b", 3: "c"})
    commit(table, 1, {1: None, 4: "d"}, deletes=[2])
    commit(table, 2, {2: "back"}, deletes=[4])
    commit(table, 3, {}, deletes=[3])
    commit(table, 4, {5: "e"})
    assert collect_by_key(table.read(1)) == {1: None, 3: "c", 4: "d"}
    assert collect_by_key(table.read(2)) == {1: None, 2: "back", 3: "c"}
    assert collect_by_key(table.read()) == {1: None, 2: "back", 5: "e"}
    assert collect_by_key(table.changes(3)) == {3: "gone"}
    superseded = table.superseded_folders()
    assert len(superseded) == 3
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_small_changes_do_not_rewrite_large_table(table):
    table.commit(
        0, table.spark.range(50_000).selectExpr("id", "sha1(string(id)) AS value")
    )
    for version in range(1, 8):
        commit(table, version, {0: str(version)}, deletes=[version])
    assert len(list(Path(table.folder).glob("*-full"))) == 1
    assert (
        len({Path(file).parent for file in table.read().inputFiles()})
        <= table.compact_every
    )
    assert collect_by_key(table.read().filter("id < 8")) == {0: "7"}
    assert collect_by_key(table.read(4).filter("id < 6")).keys() == {0, 5}


def test_commit_is_atomic_and_idempotent(table):
    commit(table, 0, {1: "a"})
    commit(table, 1, {1: "half-written"})
    next(Path(table.folder).glob("*1-changes/_SUCCESS")).unlink()
    assert collect_by_key(table.read()) == {1: "a"}
    commit(table, 1, {1: "b"})
    commit(table, 1, {1: "replayed"})
    assert collect_by_key(table.read()) == {1: "b"}
    with pytest.raises(ValueError, match="cannot take version 0"):
        commit(table, 0, {1: "from a lost checkpoint"})


def merge_twice(workbench, job, inputs, outputs):
    folder = workbench.new_folder()
    paths = [table_path(workbench.folders["odd"], name) for name in inputs] + [
        f"{folder}/{name}" for name in outputs
    ]
    job(workbench.spark, *paths)
    return folder, rows(job(workbench.spark, *paths))


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(
            sql, id=inputs[0], marks=computed(merge_twice, job, inputs, ["table"])
        )
        for job, inputs, sql in [
            (
                merges.upsert_profiles,
                ["profiles", "profile_lines"],
                UPSERT_PROFILES_SQL,
            ),
            (merges.upsert_reviews, ["reviews", "review_lines"], UPSERT_REVIEWS_SQL),
        ]
    ],
)
def test_upsert_is_idempotent(workbench, outcome, sql):
    folder, merged = outcome
    assert {row[-1] for row in merged} == {"kept", "unchanged"}
    assert_same_rows(
        [row[:-1] for row in merged], [row[:-1] for row in workbench.rows(sql, "odd")]
    )
    assert (folder / "table.rejected").is_dir()


@computed(
    merge_twice,
    merges.refresh_mutual_counts,
    ["friend_links", "friend_events"],
    ["links", "counts"],
)
def test_count_refresh_matches_full_recompute_and_is_idempotent(workbench, outcome):
    folder, changed_rows = outcome
    assert changed_rows == []
    saved_df = MutualCountTable(workbench.spark, f"{folder}/counts").table.read()
    assert_same_rows(rows(saved_df), workbench.rows(STREAM_MUTUAL_COUNTS_SQL, "odd"))


def test_late_add_event_does_not_restore_removed_link(spark, tmp_path):
    links_path = odd_tables.write_table(
        tmp_path / "stored", "friend_links", [(1, 2), (2, 1)]
    )
    now = odd_tables.START
    earlier = odd_tables.START - timedelta(days=1)
    for batch_id, events in enumerate(
        [
            [(1, 1, 2, "remove", now), (2, 2, 1, "mute", now)],
            [(3, 1, 2, "add", earlier)],
        ]
    ):
        events_path = odd_tables.write_table(
            tmp_path / f"log{batch_id}", "friend_events", events
        )
        assert rows(
            merges.merge_friend_events(
                spark, links_path, events_path, str(tmp_path / "links")
            )
        ) == [(2, 1, None)]
    assert rows(
        spark.read.parquet(str(tmp_path / "links.rejected")).select("event_id")
    ) == [(2,)]


def test_new_link_on_hub_recounts_only_affected_pairs(spark):
    friendships = [*[(0, friend) for friend in range(1, 200)], (1, 2)]
    links_df = spark.createDataFrame(
        friendships + [pair[::-1] for pair in friendships], FRIEND_LINKS
    )
    changed_links_df = spark.createDataFrame([(0, 1)], FRIEND_LINKS)
    assert collect_by_key(recount_changed_pairs(links_df, changed_links_df), 2) == {
        (0, 1): 1,
        (0, 2): 1,
    }


def apply_twice_with_a_stop(workbench):
    """Return the current release path after a run interrupted just before commit, and the results of two more runs."""
    spark = workbench.spark
    base_dir = str(workbench.folders["odd"])
    output_dir = workbench.new_folder() / "releases"

    def apply_and_collect() -> tuple[dict, list]:
        summary = collect_by_key(
            upkeep.apply_delivery(
                spark, *DeliveryPaths.of(base_dir), base_dir, str(output_dir)
            )
        )
        release = upkeep.current_release(spark, base_dir, str(output_dir))
        return summary, [
            rows(read_table(spark, release, name).drop("line_no"))
            for name in sorted(summary)
        ]

    write_text(output_dir / f"{0:012d}" / "profiles.parquet" / "_SUCCESS")
    return (
        upkeep.current_release(spark, base_dir, str(output_dir)),
        apply_and_collect(),
        apply_and_collect(),
    )


@computed(apply_twice_with_a_stop)
def test_apply_delivery_is_atomic_and_idempotent(workbench, outcome):
    (
        release_after_interruption,
        (first_summary, first_tables),
        (second_summary, second_tables),
    ) = outcome
    assert release_after_interruption == str(workbench.folders["odd"])
    assert second_summary == {
        name: (0, 0, 0, *counts[3:]) for name, counts in first_summary.items()
    }
    for first, second in zip(first_tables, second_tables, strict=True):
        assert_same_rows(second, first)


def test_link_history_supports_point_in_time_queries(workbench):
    history_df = link_history(
        *read_tables(
            workbench.spark,
            str(workbench.folders["odd"]),
            "friend_links",
            "friend_events",
        )
    )
    as_of_sql = MERGE_FRIEND_EVENTS_SQL.replace(
        "FROM friend_events WHERE",
        f"FROM friend_events WHERE event_time <= '{odd_tables.START}' AND",
    )
    assert_same_rows(
        rows(get_links_as_of(history_df, odd_tables.START)),
        [row[:2] for row in workbench.rows(as_of_sql, "odd")],
    )
