"""Read WARC records from ZIP packages (WACZ) without extracting them.

Each of the three steps returns a DataFrame: the members of each package, the entries of its CDXJ indexes, and the
records that selected entries point to. Filter the entries first so that only those records' bytes are read. A large
package is read by many tasks in parallel. A corrupt package fails the job with its path; nothing is skipped silently.
"""

import gzip
import io
import itertools
import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.llm.tasks import (
    Batches,
    rows_to_column_batches,
    map_batches,
    iter_rows,
    shuffle_partitions,
)
from kithstar.llm.zip_directory import STORED, Member, read_member_lines, members
from kithstar.settings import Setting
from kithstar.sources.task_files import resolve_arrow_path

# Size of an input split, the byte range of a package that is distributed to tasks as one unit.
SPLIT_BYTES = Setting("spark.kithstar.llm.archiveSplitBytes", 1 << 20)

ENTRY_SCHEMA = "package string, member string, offset long, length long, url string, captured string, mime string, digest string"
RECORD_SCHEMA = (
    "package string, offset long, record_type string, url string, headers map<string, string>, "
    "http_status int, http_headers map<string, string>, payload binary"
)


def list_members(packages: DataFrame) -> DataFrame:
    """Return ``package, name, method, offset, size`` for every member of the ZIP files in the ``package`` column.

    Paths use Spark's syntax, such as ``s3a://bucket/a.wacz``. Null and duplicate paths are dropped.
    """
    schema = "package string, name string, method int, offset long, size long"
    return _read_packages(
        _repartition_packages(packages), lambda file, _: members(file), schema
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return ``package, member, offset, length, url, captured, mime, digest`` for every indexed record.

    ``offset`` is relative to the start of the package. A package that contains archives must have an index and must
    store the archives uncompressed, as the WACZ format requires.
    """
    spark = packages.sparkSession
    split_bytes = SPLIT_BYTES.get(spark)

    def plan_splits(file: pa.NativeFile, _: Iterable[tuple]) -> Iterator[tuple]:
        zip_members = list(members(file))
        archives = {
            member.name.rpartition("/")[2]: member
            for member in zip_members
            if ".warc" in member.name
        }
        indexes = [
            member
            for member in zip_members
            if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
        ]
        if archives and (
            not indexes or any(member.method != STORED for member in archives.values())
        ):
            raise ValueError("its archives are compressed by ZIP or have no index")
        for index in indexes:
            step = (
                split_bytes
                if index.method == STORED and not index.name.endswith(".gz")
                else index.size + 1
            )
            yield from (
                (start, start + step, json.dumps([index, archives]))
                for start in range(0, index.size, step)
            )

    splits_df = _read_packages(
        _repartition_packages(packages),
        plan_splits,
        "package string, start long, stop long, members string",
    )
    return _read_packages(
        splits_df.repartition(shuffle_partitions(spark), "package", "start"),
        _parse_index_entries,
        ENTRY_SCHEMA,
    )


def _repartition_packages(packages: DataFrame) -> DataFrame:
    return (
        packages.select("package")
        .dropna()
        .repartition(shuffle_partitions(packages.sparkSession), "package")
        .distinct()
    )


def _parse_index_entries(
    file: pa.NativeFile, splits: Iterable[tuple]
) -> Iterator[tuple]:
    for _, start, stop, members_json in splits:
        index, archives = json.loads(members_json)
        for line in read_member_lines(file, Member(*index), start, stop):
            if line.strip() and not line.startswith(b"!"):
                _, timestamp, entry_json = line.decode().split(" ", 2)
                entry = json.loads(entry_json)
                archive = Member(*archives[entry["filename"]])
                offset = int(entry["offset"])
                length = int(entry["length"])
                if not 0 <= offset <= archive.size - length:
                    raise ValueError(f"an index entry lies outside {archive.name}")
                metadata = (
                    entry.get("url"),
                    timestamp,
                    entry.get("mime"),
                    entry.get("digest"),
                )
                yield archive.name, archive.offset + offset, length, *metadata


def read_records(entries: DataFrame) -> DataFrame:
    """Read one record per input row at its ``package, offset, length``, skipping rows where any of these is null.

    Returns ``package, offset, record_type, url``, the WARC ``headers``, ``http_status``, ``http_headers`` and
    ``payload``. Header names are lowercased, and a repeated header keeps its last value. The payload is the HTTP body as
    captured, or the whole content block for a non-HTTP record. Revisit records have an empty payload.
    """
    spark = entries.sparkSession
    split_id = expr(f"offset div {SPLIT_BYTES.get(spark)}")
    ranges_df = (
        entries.select("package", "offset", "length")
        .dropna()
        .repartition(shuffle_partitions(spark), "package", split_id)
    )

    def read_ranges(file: pa.NativeFile, rows: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (offset, *parse_record(file.read_at(length, offset)))
            for _, offset, length in rows
        )

    return _read_packages(
        ranges_df.sortWithinPartitions("package", "offset"), read_ranges, RECORD_SCHEMA
    )


def parse_record(data: bytes) -> tuple:
    """Parse a plain or gzipped WARC record into its type, URL, headers, HTTP status, HTTP headers and payload."""
    version, headers, body = _split_message(
        gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
    )
    if not version.startswith("WARC/") or len(body) < int(headers["content-length"]):
        raise ValueError("an index entry does not point to a whole WARC record")
    payload = body[: int(headers["content-length"])]
    status = None
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        start_line, http_headers, payload = _split_message(payload)
        code = start_line.partition(" ")[2][:3]
        status = (
            int(code) if start_line.startswith("HTTP/") and code.isdecimal() else None
        )
    url = headers.get("warc-target-uri")
    return (
        headers.get("warc-type"),
        url,
        list(headers.items()),
        status,
        list(http_headers.items()),
        payload,
    )


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers and body. Headers may be folded over several lines."""
    stream = io.BytesIO(message)
    headers = {}
    name = None
    start_line = stream.readline().decode(errors="replace").strip()
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.strip().lower()] = value.strip()
    return start_line, headers, stream.read()


def _read_packages(
    df: DataFrame,
    reader: Callable[[pa.NativeFile, Iterable[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group consecutive rows by the package path in their first column, and call ``reader`` on each opened package.

    The package path is prepended to every output row.
    """

    def read_partition(batches: Batches) -> Iterator[tuple]:
        for package, group in itertools.groupby(iter_rows(batches), itemgetter(0)):
            filesystem, path = resolve_arrow_path(package)
            with filesystem.open_input_file(path) as file:
                try:
                    yield from ((package, *row) for row in reader(file, group))
                except (
                    ValueError,
                    KeyError,
                    EOFError,
                    zlib.error,
                    gzip.BadGzipFile,
                ) as error:
                    raise ValueError(f"cannot read {package}: {error}") from error

    return map_batches(
        df, lambda batches: rows_to_column_batches(read_partition(batches)), schema
    )
