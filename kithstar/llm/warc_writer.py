"""Write pages as WARC records to indexed ZIP packages (WACZ), deduplicating identical payloads."""

import datetime
import gzip
import hashlib
import itertools
import json
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha1

from kithstar.llm.tasks import Batches, rows_to_column_batches, map_batches
from kithstar.operators.skew import HotKeys
from kithstar.sources.folders import resolve_hadoop_path, require_new_outputs
from kithstar.sources.scratch import snapshot
from kithstar.sources.task_files import resolve_arrow_path

ARCHIVE = "data.warc.gz"
INDEX = "indexes/index.cdxj"
MANIFEST_SCHEMA = "package string, records long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

# Maximum size of a narrow row when estimating broadcast size. Long URLs count as multiple rows.
NARROW_ROW_BYTES = 64


def write_packages(
    pages: DataFrame,
    folder: str,
    captured: datetime.datetime | None = None,
    revisit_bytes: int = 1_000,
    package_records: int = 100_000,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new ``folder`` and return its manifest.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least ``revisit_bytes`` are
    deduplicated: rows with the largest ``page_id`` (nulls sort lowest) become response records, and the rest become
    revisit records that refer to that page. The ``Page-ID`` header holds a record's page id, if any, and a revisit's
    ``Refers-To-Page-ID`` holds that of its response. A null URL is written as ``about:blank``. ``captured`` defaults to
    the current time. See :func:`read_manifest` for the returned columns.
    """
    spark = pages.sparkSession
    require_new_outputs(spark, folder)
    fs, packages_path = resolve_hadoop_path(spark, f"{folder}/packages")
    captured_utc = (captured or datetime.datetime.now()).astimezone(datetime.UTC)
    writer = _PackageWriter(
        fs.makeQualified(packages_path).toUri().toASCIIString(),
        captured_utc,
        package_records,
    )

    rows = pages.selectExpr(
        "page_id",
        "binary(string(url)) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    rows = rows.withColumn("digest", sha1("payload"))
    is_large = F.length("payload") >= revisit_bytes
    by_digest = rows.filter(is_large).groupBy("digest")
    duplicates = snapshot(
        by_digest.agg(
            expr("count(*) AS copies"), expr("max(struct(page_id, url)) AS response")
        ).filter("copies > 1"),
        largest="coalesce(max(copies), 0)",
        width=f"coalesce(sum(2 + coalesce(length(response.url), 0) div {NARROW_ROW_BYTES}), 0)",
    )
    hot_digests = HotKeys.from_counts(
        duplicates.frame.select("digest", "copies"), duplicates.metrics["largest"]
    )
    joined = hot_digests.join(
        rows.filter(is_large),
        duplicates.frame.drop("copies"),
        "digest",
        "left",
        duplicates.metrics["width"],
    )
    records = joined.unionByName(
        rows.filter(~is_large), allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "digest",
        "if(response.page_id <=> page_id, NULL, response) AS response",
    )
    map_batches(records, writer.write, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    duplicates.release()
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``package, records`` manifest of an output folder.

    Each task attempt writes its own files, but Spark commits the file names from only one attempt. Use the manifest
    rather than a directory listing, which may include orphaned packages from uncommitted attempts.
    """
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    captured: datetime.datetime
    package_records: int

    def write(self, batches: Batches) -> Iterator[list]:
        rows = (row for batch in batches for row in batch.to_pylist())
        chunks = (
            itertools.chain([first], itertools.islice(rows, self.package_records - 1))
            for first in rows
        )
        return rows_to_column_batches(map(self._write_package, chunks))

    def _write_package(self, rows: Iterator[dict]) -> tuple[str, int]:
        package_uri = f"{self.folder}/{uuid.uuid4().hex}.wacz"
        fs, path = resolve_arrow_path(package_uri)
        fs.create_dir(path.rpartition("/")[0])
        index_lines, size, checksum = [], 0, hashlib.sha256()
        with fs.open_output_stream(
            path, buffer_size=1 << 20
        ) as stream, zipfile.ZipFile(stream, "w") as zip_file:
            with zip_file.open(f"archive/{ARCHIVE}", "w", force_zip64=True) as archive:
                for row in rows:
                    record = gzip.compress(
                        self._record(**row), compresslevel=4, mtime=0
                    )
                    index_lines.append(self._index_line(row, size, len(record)))
                    checksum.update(record)
                    size += archive.write(record)
            zip_file.writestr(INDEX, index := "".join(sorted(index_lines)).encode())
            resources = [
                {
                    "name": name.partition("/")[2],
                    "path": name,
                    "hash": f"sha256:{digest.hexdigest()}",
                    "bytes": length,
                }
                for name, digest, length in (
                    (f"archive/{ARCHIVE}", checksum, size),
                    (INDEX, hashlib.sha256(index), len(index)),
                )
            ]
            descriptor = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            zip_file.writestr("datapackage.json", json.dumps(descriptor))
        return package_uri, len(index_lines)

    def _record(
        self,
        page_id,
        url: bytes | None,
        payload: bytes,
        digest: str,
        response: dict | None,
    ) -> bytes:
        http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        block = http_headers.encode() + (b"" if response else payload)
        date = f"{self.captured:%Y-%m-%dT%H:%M:%SZ}"
        headers = {
            "WARC-Type": "revisit" if response else "response",
            "WARC-Record-ID": _make_record_id(page_id, url, digest),
            "WARC-Date": date,
            "WARC-Target-URI": _escape_uri(url),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if response:
            headers |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": _make_record_id(
                    response["page_id"], response["url"], digest
                ),
                "WARC-Refers-To-Target-URI": _escape_uri(response["url"]),
                "WARC-Refers-To-Date": date,
                "Refers-To-Page-ID": response["page_id"],
            }
        header_text = "".join(
            [
                f"{name}: {value}\r\n"
                for name, value in headers.items()
                if value is not None
            ]
        )
        return b"WARC/1.1\r\n" + header_text.encode() + b"\r\n" + block + b"\r\n\r\n"

    def _index_line(self, row: dict, offset: int, length: int) -> str:
        """Format a CDXJ line, keyed by the URL with its host labels reversed so that a site's pages sort together."""
        url = _escape_uri(row["url"])
        host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
        mime = "warc/revisit" if row["response"] else "text/html"
        entry = {
            "url": url,
            "mime": mime,
            "status": 200,
            "digest": f"sha1:{row['digest']}",
        }
        entry |= {"offset": offset, "length": length, "filename": ARCHIVE}
        return f"{','.join(reversed(host.split('.')))})/{path} {self.captured:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def _escape_uri(url: bytes | None) -> str:
    """Percent-encode any characters in the URL that could break a header or an index line."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else NO_URL


def _make_record_id(page_id, url: bytes | None, digest: str) -> str:
    """Build a deterministic record ID, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_escape_uri(url)} {page_id} {digest}').urn}>"
