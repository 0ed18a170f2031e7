"""Compare byte-range and whole-line reads of friend lists on synthetic lines, many deliberately malformed."""

import gzip
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from kithstar import settings
from kithstar.jobs import friend_reports, loads
from kithstar.sources import byte_ranges, layouts
from kithstar.sources.byte_ranges import read_line_pieces, read_range
from kithstar.sources.delivery import (
    FULL_SCAN,
    BadLinesError,
    ScanSpec,
    ScannedText,
    TextLoader,
)
from kithstar.sources.quarantine import reassemble_lines, read_rejected_lines
from kithstar.sources.task_files import to_arrow_uri, is_reachable
from tests.support import collect_by_key, computed, rows, write_text

IDS = ",".join(map(str, range(1_000, 1_400)))
RANGE_BYTES = 700

LONG_LINES = {
    f"1\t{IDS}": None,
    f" +2 \t{IDS},,,\t\t": None,
    f"3\t{IDS}{',' * 2_000}": None,
    f"4\t{' ' * 2_000}5,{IDS}": None,
    f"x\t{IDS}": "bad_id",
    f"5\t{IDS},x": "bad_id",
    f"6\t{IDS},,{IDS}": "bad_id",
    f"{IDS}\t7": "bad_id",
    IDS: "field_count",
    f"8\t{IDS}\t9": "field_count",
    f"9\t\t{IDS}": "field_count",
}


def small_range_session(spark):
    session = spark.newSession()
    session.conf.set(settings.RANGE_BYTES.key, RANGE_BYTES)
    return session


def read_all_pieces(content: bytes, range_bytes: int) -> list[dict]:
    ranges = (
        read_range(pa.BufferReader(content), "f", start, range_bytes)
        for start in range(0, len(content), range_bytes)
    )
    return [row for batches in ranges for batch in batches for row in batch.to_pylist()]


def pieces_to_lines(pieces: list[dict]) -> list[str]:
    lines = []
    for previous, row in zip([None, *pieces], pieces, strict=False):
        assert row["_lines"] == (not row["piece"])
        assert not row["piece"] or previous["piece"] < row["piece"]
        lines += [row["line"] if row["_lines"] else f"{lines.pop()},{row['line']}"]
    return lines


@given(st.text("1111,,é\t\n\r", max_size=80), st.integers(1, 12))
def test_range_pieces_reassemble_into_original_lines(text, range_bytes):
    assert (
        pieces_to_lines(read_all_pieces(text.encode(), range_bytes))
        == text.splitlines()
    )


def test_range_is_read_in_blocks_and_only_long_lines_are_split(monkeypatch):
    monkeypatch.setattr(byte_ranges, "MAX_BLOCK_BYTES", 64)
    lines = [*["1\t2,3,4"] * 100, f"0\t{IDS}", *["5\t6,7"] * 100]
    pieces = read_all_pieces("\n".join(lines).encode(), 1_000)
    assert pieces_to_lines(pieces) == lines
    assert max(len(row["line"]) for row in pieces) < 3 * 64
    assert sum(row["piece"] is None for row in pieces) == 200


def scan_both_ways(workbench):
    """Return links, rejects and line count for edge-case files, read by small byte ranges and by whole lines."""
    folder = workbench.new_folder() / "a delivery 100%"
    lines = [*LONG_LINES, *["", "6\t", "1\t2,3", "7\t8,x"] * 20]
    random.Random(0).shuffle(lines)
    write_text(folder / "a.txt", "1\t2", "bad")
    (folder / "b.txt").write_bytes(
        b"\xef\xbb\xbf" + "\r\n".join([f"0\t{IDS}", *lines[:45], f"10\t{IDS}"]).encode()
    )
    (folder / "c.txt.gz").write_bytes(
        gzip.compress(f"11\t{IDS}\n".encode(), compresslevel=0)
    )
    write_text(folder / "d.txt", *lines[45:])
    write_text(folder / "_notes.txt", f"12\t{IDS}")
    results = []
    for range_bytes in (RANGE_BYTES, 1 << 30):
        scanned = ScannedText(
            workbench.tight, str(folder), layouts.ADJACENCY, FULL_SCAN, range_bytes
        )
        links = scanned.good_lines().selectExpr(
            "line_no", "user_id", "explode(friends)"
        )
        results.append(
            (
                sorted(rows(links)),
                sorted(rows(reassemble_lines(scanned.rejects()))),
                scanned.line_count(),
            )
        )
    return results


@computed(scan_both_ways)
def test_byte_range_scan_matches_whole_line_scan(outcome):
    (_, rejects, line_count), whole_line_result = outcome
    assert outcome[0] == whole_line_result and line_count == 96
    reasons = {line: reason for _, reason, line in rejects}
    assert {line: reasons.get(line) for line in LONG_LINES} == LONG_LINES


def test_long_line_is_read_and_exploded_across_partitions(spark, tmp_path):
    path = write_text(tmp_path / "hub.txt", "0\t" + ",".join(map(str, range(2_000))))
    pieces = rows(
        read_line_pieces(spark, path, RANGE_BYTES).select(
            spark_partition_id(), F.length("line")
        )
    )
    assert (
        len({partition for partition, _ in pieces}) > 10
        and max(length for _, length in pieces) < 2 * RANGE_BYTES
    )
    links = rows(
        TextLoader(small_range_session(spark))
        .links(path)
        .withColumn("task", spark_partition_id())
    )
    assert sorted(link[:2] for link in links) == [
        (0, friend) for friend in range(2_000)
    ]
    assert len({partition for *_, partition in links}) > 1


def run_jobs_on_long_lines(workbench):
    session = small_range_session(workbench.spark)
    folder = workbench.new_folder()
    lists_path = write_text(
        folder / "lists.txt",
        f"1\t2,{IDS}",
        "6\t",
        f"3\t{IDS},x",
        f"2\t{IDS},1",
        f"4\t{IDS}",
    )
    empty_path = write_text(folder / "empty.txt")
    with pytest.raises(BadLinesError, match="^1 lines"):
        friend_reports.mutual_friend_counts(
            session, lists_path, f"{folder}/counts", strict=True
        )
    return (
        sorted(
            rows(
                read_rejected_lines(session, f"{folder}/counts.rejected").drop("source")
            )
        ),
        collect_by_key(
            TextLoader(session)
            .links(lists_path, ScanSpec(where=col("user_id").isin(2, 3)))
            .groupBy("user_id")
            .count()
        ),
        collect_by_key(
            loads.validate_delivery(
                session, lists_path, *[empty_path] * 4, f"{folder}/quarantine"
            )
        )["adjacency_lines"],
    )


@computed(run_jobs_on_long_lines)
def test_jobs_count_split_lines_once_and_filter_by_user_id(outcome):
    assert outcome == (
        [(2, "field_count", "6\t"), (3, "bad_id", f"3\t{IDS},x")],
        {2: 401},
        (3, 2),
    )


def test_hadoop_paths_are_translated_for_pyarrow(tmp_path):
    uris = {
        "/a b": "/a b",
        "file:/a%20b": "/a%20b",
        "file:///a": "/a",
        "s3a://bin/a b": "s3://bin/a%20b",
        "hdfs:///x": "hdfs:///x",
    }
    assert {path: to_arrow_uri(path) for path in uris} == uris
    assert is_reachable(f"file:{tmp_path}") and not is_reachable("unheard://of/store")
