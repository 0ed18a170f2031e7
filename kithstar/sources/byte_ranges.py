"""Read text files by byte range, so that a very long line of comma-separated items can be split across tasks.

Spark's text reader assigns each line, as a single value, to the task whose split contains its start. This reader
divides a file into *blocks*, each with at most one *split point*: after its first line break or, if a single line
spans the whole block, after a comma between two items. A split point depends only on the bytes of its block, so
adjacent tasks agree on it without coordination. Each task reads from the first split point in its range to the first
split point after that range.
"""

import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from kithstar.operators.rows import estimate_size_in_bytes, explode_range
from kithstar.session import pickle_module_by_value
from kithstar.sources.lines import is_archive, read_lines
from kithstar.sources.task_files import is_reachable, resolve_arrow_path

MAX_BLOCK_BYTES = 1 << 20

# File extensions that Hadoop and Spark treat as compressed text, which cannot be read from an arbitrary offset.
COMPRESSED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"

LINE_BREAK = re.compile(rb"\n|\r(?!\n)")
COMMA_BETWEEN_ITEMS = re.compile(rb"(?<=[^,\t\r\n]),(?=[^,\t\r\n])")
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

PIECES = "_file string, _split long, _serial long, _lines long, line string, piece long"


class SplitPoint(NamedTuple):
    """A byte offset in a file at which reading can start."""

    position: int
    inside_line: bool


def read_line_pieces(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """Read text like ``read_lines``, using one task per byte range for uncompressed files larger than ``range_bytes``.

    If there is such a file, the result includes a ``piece`` column, which is null for unsplit lines. For a split line
    it is 0 on the first piece and increases on later ones; joining the pieces with commas reconstructs the line. A
    piece spans fewer than three blocks, unless the line has a longer run of bytes without items.
    """
    if is_archive(path) or estimate_size_in_bytes(spark.read.text(path)) <= range_bytes:
        return read_lines(spark, path)
    is_large = _is_large_and_uncompressed(range_bytes)
    large_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(is_large)
        .selectExpr(
            "_metadata.file_path AS file",
            "path",
            f"(length - 1) div {range_bytes} + 1 AS ranges",
        )
    )
    range_count, sample_path = large_files.selectExpr(
        "sum(ranges)", "min(path)"
    ).collect()[0]
    if not range_count or not is_reachable(sample_path):
        return read_lines(spark, path)

    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (row for batch in batches for row in batch.to_pylist()):
            filesystem, file_path = resolve_arrow_path(task["path"])
            with filesystem.open_input_file(file_path) as file:
                yield from read_range(
                    file, task["file"], task["number"] * range_bytes, range_bytes
                )

    ranges = explode_range(large_files, "ranges", "number").repartition(range_count)
    other_file_lines = read_lines(spark, path, ~is_large)
    return ranges.mapInArrow(read_ranges, PIECES).unionByName(
        other_file_lines, allowMissingColumns=True
    )


def _is_large_and_uncompressed(range_bytes: int) -> Column:
    return (col("_metadata.file_size") > range_bytes) & ~col(
        "_metadata.file_name"
    ).rlike(COMPRESSED)


def read_range(
    file: pa.NativeFile, name: str, start: int, range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield record batches of the lines and line pieces in one byte range.

    ``_serial`` is the running count of lines started, and ``_lines`` flags the rows that start a line.
    """
    split_points = _iter_split_points(file, start, range_bytes)
    lines_started = 0
    block_start, start_point = next(split_points)
    while block_start < start + range_bytes:
        block_start, end_point = next(split_points)
        data = file.read_at(
            end_point.position - start_point.position - end_point.inside_line,
            start_point.position,
        )
        if lines := data.splitlines():
            if start_point.position == 0:
                lines[0] = lines[0].removeprefix(BYTE_ORDER_MARK)
            line_start_flags = np.ones(len(lines), np.int64)
            pieces = [None] * len(lines)
            if end_point.inside_line:
                pieces[-1] = 0
            if start_point.inside_line:
                line_start_flags[0], pieces[0] = 0, start_point.position
            yield pa.record_batch(
                {
                    "_file": pa.repeat(name, len(lines)),
                    "_split": pa.repeat(start, len(lines)),
                    "_serial": lines_started + np.cumsum(line_start_flags),
                    "_lines": line_start_flags,
                    "line": pa.array(lines, pa.binary()).view(pa.string()),
                    "piece": pa.array(pieces, pa.int64()),
                }
            )
            lines_started += int(line_start_flags.sum())
        start_point = end_point


def _iter_split_points(
    file: pa.NativeFile, start: int, range_bytes: int
) -> Iterator[tuple[float, SplitPoint]]:
    """Yield (block offset, split point) pairs from ``start`` onward. EOF is in no block, so its offset is ``inf``."""
    size, block_start = file.size(), start
    while block_start < size:
        end = min(
            block_start + MAX_BLOCK_BYTES,
            (block_start // range_bytes + 1) * range_bytes,
            size,
        )
        if split_point := (
            _find_split_point(file, block_start, end)
            if block_start
            else SplitPoint(0, False)
        ):
            yield block_start, split_point
        block_start = end
    yield math.inf, SplitPoint(size, False)


def _find_split_point(file: pa.NativeFile, start: int, end: int) -> SplitPoint | None:
    """Find a block's split point, if any, reading one extra byte on each side for regex lookarounds."""
    buffer = file.read_at(end - start + 2, start - 1)
    for pattern in (LINE_BREAK, COMMA_BETWEEN_ITEMS):
        if (match := pattern.search(buffer, 1)) and start + match.start() <= end:
            return SplitPoint(start + match.start(), pattern is COMMA_BETWEEN_ITEMS)
    return None


pickle_module_by_value(__name__)
