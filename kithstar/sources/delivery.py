"""Load input text files as typed rows and quarantine invalid lines."""

import contextlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from kithstar.operators.bloom import KeyFilter
from kithstar.operators.links import explode_adjacency
from kithstar.operators.profiles import get_latest_profiles
from kithstar.session import alongside
from kithstar.settings import RANGE_BYTES
from kithstar.sources import layouts
from kithstar.sources.byte_ranges import read_line_pieces
from kithstar.sources.cut_lists import parse_pieces, resolve_piece_metadata
from kithstar.sources.lines import number_lines, read_lines, save_lines
from kithstar.sources.quarantine import get_quarantine_path, set_aside


class BadLinesError(ValueError):
    """Raised in strict mode when the input contains lines that cannot be parsed."""


@dataclass(frozen=True)
class ScanSpec:
    """Pushdown options for a scan: a projection (``columns``), a predicate (``where``) and a key filter (``among``).

    ``among`` contains only the key columns and should be cheap to read. It is applied as a Bloom filter, which
    allows false positives, so the job must still perform its own join.
    """

    columns: Sequence[str] | None = None
    where: Column | None = None
    among: DataFrame | None = None


FULL_SCAN = ScanSpec()


class ScannedText:
    """A single scan of a file or folder that materializes the selected and rejected lines.

    Adjacency files larger than ``range_bytes`` are read by byte range, and very long friend lists remain in pieces.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: layouts.Layout,
        spec: ScanSpec,
        range_bytes: int | None = None,
    ):
        if layout is layouts.ADJACENCY:
            self._lines = read_line_pieces(
                spark, path, range_bytes or RANGE_BYTES.get(spark)
            )
        else:
            self._lines = read_lines(spark, path)
        self._is_cut = "piece" in self._lines.columns
        self._where = spec.where
        self._columns = list(spec.columns or layout.columns)
        parsed = (
            parse_pieces(self._lines) if self._is_cut else layout.parse(self._lines)
        )
        predicate = spec.where
        if spec.among is not None:
            parsed = KeyFilter.of(spec.among).flag(parsed, spec.among.columns, "_among")
            predicate = (
                col("_among") if predicate is None else predicate & col("_among")
            )
        if self._is_cut:
            # Keep every piece, because its user ID is only resolved after the scan.
            must_keep = isnotnull("reason") | isnotnull("piece")
        else:
            parsed = parsed.drop(*set(layout.columns) - set(self._columns))
            must_keep = isnotnull("reason")
        self._saved = save_lines(
            parsed, None if predicate is None else must_keep | predicate
        )

    @cached_property
    def _numbered(self) -> DataFrame:
        numbered = number_lines(self._saved)
        return (
            resolve_piece_metadata(numbered).fillna(0, ["piece"])
            if self._is_cut
            else numbered.selectExpr("*", "0L AS piece")
        )

    def good_lines(self) -> DataFrame:
        """Return ``line_no`` and the selected columns of valid lines. A split friend list has one row per piece."""
        valid_df = self._numbered.filter("reason IS NULL")
        if self._is_cut and self._where is not None:
            valid_df = valid_df.filter(self._where)
        return valid_df.select("line_no", *self._columns)

    def good_rows(self) -> DataFrame:
        """Return :meth:`good_lines` without ``line_no``, skipping line numbering where possible."""
        if self._is_cut:
            return self.good_lines().drop("line_no")
        return self._saved.filter("_wanted AND reason IS NULL").select(self._columns)

    def rejects(self) -> DataFrame:
        """Return ``line_no, piece, line, reason`` for rejected lines. Each has a piece 0; very long lines have more."""
        return self._numbered.filter("reason IS NOT NULL").select(
            "line_no", "piece", "line", "reason"
        )

    def line_count(self) -> int:
        """Return the total number of lines, including those filtered out."""
        if "line_no" in self._lines.columns:
            return self._lines.count()
        return self._saved.selectExpr("coalesce(sum(_lines), 0)").first()[0]


@dataclass(frozen=True)
class TextLoader:
    """Loader that scans each file of a delivery once and materializes only the selected and rejected rows.

    Invalid lines are written to ``quarantine``, a Parquet folder partitioned by source and load. A ``strict`` loader
    then raises if any line was rejected, except for the field count mismatches expected in fixed-count layouts.
    """

    spark: SparkSession
    quarantine: str | None = None
    strict: bool = False
    run_write: Callable[[Callable[[], object]], object] = call

    @classmethod
    def beside(
        cls, spark: SparkSession, output_path: str, strict: bool = False
    ) -> "TextLoader":
        """Create a loader that quarantines rejected lines in ``<output_path>.rejected``."""
        return cls(spark, get_quarantine_path(output_path), strict)

    @classmethod
    @contextlib.contextmanager
    def overlapping(
        cls, spark: SparkSession, output_path: str, strict: bool = False
    ) -> Iterator["TextLoader"]:
        """Like :meth:`beside`, but run quarantine writes in the background and wait for them on exit."""
        with alongside(spark) as submit:
            yield cls(spark, get_quarantine_path(output_path), strict, submit)

    def good_lines(
        self, path: str, layout: layouts.Layout, spec: ScanSpec = FULL_SCAN
    ) -> DataFrame:
        """Load ``line_no`` and the typed fields of valid lines."""
        return self._scan(path, layout, spec).good_lines()

    def links(self, path: str, spec: ScanSpec = FULL_SCAN) -> DataFrame:
        """Load one ``user_id, friend_id`` row per friend list entry, including duplicates."""
        return explode_adjacency(self._scan(path, layouts.ADJACENCY, spec).good_rows())

    def profiles(self, path: str, spec: ScanSpec = FULL_SCAN) -> DataFrame:
        """Load one profile per user, taken from that user's last valid line."""
        return get_latest_profiles(self.good_lines(path, layouts.PROFILES, spec))

    def businesses(self, path: str, spec: ScanSpec = FULL_SCAN) -> DataFrame:
        """Load ``business_id, full_address, categories``, including duplicates."""
        return self._scan(path, layouts.BUSINESSES, spec).good_rows()

    def reviews(self, path: str, spec: ScanSpec = FULL_SCAN) -> DataFrame:
        """Load ``review_id, user_id, business_id, stars``, including duplicates."""
        return self._scan(path, layouts.REVIEWS, spec).good_rows()

    def reviewers(self, path: str, spec: ScanSpec = FULL_SCAN) -> DataFrame:
        """Load ``user_id, name``, including duplicates."""
        return self._scan(path, layouts.REVIEWERS, spec).good_rows()

    def _scan(self, path: str, layout: layouts.Layout, spec: ScanSpec) -> ScannedText:
        scanned = ScannedText(self.spark, path, layout, spec)
        if self.quarantine:
            self.run_write(
                partial(set_aside, scanned.rejects(), self.quarantine, layout.source)
            )
        if self.strict:
            rejects = scanned.rejects().filter("piece = 0")
            parse_errors = (
                rejects.filter(col("reason") != layouts.FIELD_COUNT)
                if layout.fixed_count
                else rejects
            )
            if count := parse_errors.count():
                raise BadLinesError(
                    f"{count} lines of {layout.source} cannot be parsed"
                )
        return scanned
