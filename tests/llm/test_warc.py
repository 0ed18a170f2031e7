"""Tests for ZIP directory parsing against the standard library and for WACZ package round trips."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from kithstar.llm import queries
from kithstar.llm.warc_reader import (
    list_members,
    parse_record,
    read_index,
    read_records,
)
from kithstar.llm.warc_writer import write_packages
from kithstar.llm.zip_directory import read_member_lines, members
from tests.llm.corpus import write_data_folder, table
from tests.support import assert_same_rows, rows

COLUMNS = "page_id url html"
LINES = [b"first", b"", b"the third line", b"4"]


def build_zip(
    files: dict[str, bytes], comment: bytes = b"", deflate: str = ""
) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = comment
        for name, data in files.items():
            archive.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name == deflate else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_in_zip_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    files = {"empty": b"", "a/ü.bin": b"PK\1\2" * 50, "last": b"xyz"}
    data = build_zip(
        files,
        comment=b"PK\5\6 is also in this comment, which is long enough to look like a record",
    )
    assert (b"PK\6\6" in data) == zip64
    assert {
        name: data[offset : offset + size]
        for name, _, offset, size in members(pa.BufferReader(data))
    } == files


@pytest.mark.parametrize(
    "data",
    [b"", b"not a package", build_zip({"a": b"b"})[:-5], build_zip({"a": b"b"})[9:]],
)
def test_rejects_corrupt_package(data):
    with pytest.raises(ValueError, match="ZIP"):
        list(members(pa.BufferReader(data)))


@pytest.mark.parametrize("step", range(1, 9))
def test_every_line_belongs_to_exactly_one_split(step):
    file = pa.BufferReader(build_zip({"index": b"\n".join(LINES), "next": b"other"}))
    index = next(members(file))
    actual = [
        line
        for start in range(0, index.size, step)
        for line in read_member_lines(file, index, start, start + step)
    ]
    assert actual == LINES


def test_parses_folded_headers_and_non_http_records():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n  lines\r\nContent-Length: 4\r\n\r\n\r\n\r\n\r\n\r\n"
    record_type, url, headers, status, _, payload = parse_record(record)
    assert (record_type, url, dict(headers)["note"], status, payload) == (
        "resource",
        None,
        "two lines",
        None,
        b"\r\n\r\n",
    )
    with pytest.raises(ValueError, match="whole WARC record"):
        parse_record(record[:-6])


def test_round_trip_preserves_pages_and_deduplicates_payloads(cramped, tmp_path):
    large_page = "é" * 500
    small_page = "x" * 999
    long_page = "WARC/1.1\r\n\r\n" * 300_000
    pages = [
        (page_id, f"http://a.example/{page_id}", large_page) for page_id in range(40)
    ] + [(39, "http://a.example/39", large_page)]
    pages += [
        (None, None, large_page),
        (50, "http://b.example/a b\r\nX: y", small_page),
        (51, "", small_page),
    ]
    pages += [(52, None, None), (53, None, ""), (54, "http://c.example/", long_page)]
    packages_df = write_packages(
        table(cramped, pages, COLUMNS), str(tmp_path / "new folder"), package_records=15
    )
    records_df = read_records(read_index(packages_df.union(packages_df))).selectExpr(
        "bigint(headers['page-id'])",
        "record_type",
        "bigint(headers['refers-to-page-id'])",
        "payload",
        "http_status",
    )
    expected = [
        (
            (page_id, "revisit", 39, b"", 200)
            if html == large_page and page_id != 39
            else (page_id, "response", None, (html or "").encode(), 200)
        )
        for page_id, _, html in pages
    ]
    assert_same_rows(rows(records_df), expected)
    assert all(
        zipfile.ZipFile(path).testzip() is None for path in tmp_path.rglob("*.wacz")
    )
    with pytest.raises(FileExistsError):
        write_packages(table(cramped, pages, COLUMNS), str(tmp_path / "new folder"))


def test_reads_only_requested_record_from_third_party_package(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    entries = [("damaged", 0, 7), ("wanted", 7, len(record))]
    lines = [
        f"key 2019 {json.dumps(dict(url=url, offset=offset, length=size, filename='b.warc'))}\n"
        for url, offset, size in entries
    ]
    index = b"".join(gzip.compress(line.encode()) for line in ["!meta\n", *lines])
    path = tmp_path / "foreign.wacz"
    path.write_bytes(
        build_zip(
            {"indexes/i.cdx.gz": index, "archive/b.warc": b"garbage" + record},
            deflate="indexes/i.cdx.gz",
        )
    )
    packages_df = table(spark, [(path.as_uri(),), (None,)], "package")
    assert sorted(rows(list_members(packages_df).select("name", "method"))) == [
        ("archive/b.warc", 0),
        ("indexes/i.cdx.gz", 8),
    ]
    assert rows(
        read_records(read_index(packages_df).filter(col("url") == "wanted")).select(
            "payload"
        )
    ) == [(b"ok",)]
    with pytest.raises(Exception, match="cannot read file:.*foreign.wacz"):
        read_records(read_index(packages_df)).collect()


def test_empty_table_writes_no_packages(spark, tmp_path):
    assert (
        rows(
            read_records(
                read_index(
                    write_packages(table(spark, [], COLUMNS), str(tmp_path / "out"))
                )
            )
        )
        == []
    )


def test_archive_round_trip_deduplicates_only_payloads_of_at_least_1000_bytes(
    spark, tmp_path
):
    pages = ["é" * 500, "x" * 999, None, "é" * 500, "x" * 999, "", "é" * 500]
    page_rows = [
        (page_id, "https://example.org/" if page_id else None, html)
        for page_id, html in enumerate(pages)
    ]
    payloads = [(html or "").encode() for html in pages]
    assert sorted(
        rows(
            queries.archive_round_trip(
                spark,
                write_data_folder(tmp_path, pages=("page_id url html", page_rows)),
            )
        )
    ) == [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 6) if page_id in (0, 3) else ("response", None)),
        )
        for page_id, payload in enumerate(payloads)
    ]


def test_archive_round_trip_returns_no_rows_for_empty_table(spark, tmp_path):
    assert (
        rows(
            queries.archive_round_trip(
                spark, write_data_folder(tmp_path, pages=("page_id url html", []))
            )
        )
        == []
    )
