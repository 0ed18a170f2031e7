"""Upserts on plain Parquet folders, for merge jobs and streaming sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar.operators.rows import get_latest_rows
from kithstar.operators.skew import lookup
from kithstar.sources.folders import (
    list_committed_subfolders,
    size_in_bytes,
    write_once,
)

CHANGES, FULL, RECENT = KINDS = "changes", "full", "recent"

# Maximum rows per Parquet page, the smallest unit a lookup can read.
PAGE_ROWS = 100


def write_lookup_table(sorted_df: DataFrame, folder: str) -> str:
    """Write key-sorted rows in small Parquet pages unless ``folder`` is already committed, and return its path."""
    writer = sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
    return write_once(sorted_df.sparkSession, folder, writer.parquet)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per non-null key, stored as versioned, immutable Parquet folders.

    Each version is a delta of upserts and deletes that becomes visible once Spark commits its folder. An
    interrupted run therefore leaves the previous version readable, and writes are idempotent. Every
    ``compact_every`` versions, the deltas since the last full snapshot are compacted to bound read cost; a new
    full snapshot is written only once they reach half its size. Files are sorted by key, so lookups on the
    first key column skip most of the data.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    compact_every: int = 16

    @property
    def next_version(self) -> int:
        """The latest committed version plus one, or 0 for a new table."""
        return max((version + 1 for version, _ in self._parts()), default=0)

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default latest; -1 is empty), optionally only the keys in ``matching``."""
        parts = self._live_parts(version)
        df = self._scan(parts[:1])
        if parts[1:]:
            changes = self._scan(parts[1:])
            latest = (
                get_latest_rows(changes, self.keys, ["_version"])
                if parts[2:]
                else changes
            )
            unchanged = df.join(changes.select(*self.keys), list(self.keys), "anti")
            df = unchanged.unionByName(latest.filter("NOT _deleted")).select(df.columns)
        return (df if matching is None or not parts else lookup(df, matching)).drop(
            "_version", "_deleted"
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted or deleted in ``version``, with the values they were committed with."""
        kind = CHANGES if (version, CHANGES) in self._parts() else FULL
        return self._scan([(version, kind)]).drop("_version", "_deleted")

    def plus(self, increments: DataFrame, version: int) -> DataFrame:
        """Add ``increments`` to the running totals as of ``version`` and return the totals for the affected keys."""
        previous_totals = self.read(
            version, matching=increments.select(*self.keys)
        ).select(increments.columns)
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        return previous_totals.union(increments).groupBy(*self.keys).agg(*sums)

    def seed(self, build_df: Callable[[], DataFrame], version: int = 0) -> None:
        """Commit ``build_df()`` as the initial version if the table is new."""
        if self.next_version == 0:
            self.commit(version, build_df())

    def commit(self, version: int, df: DataFrame, delete_where: str = "false") -> None:
        """Upsert one row per key as the next version, deleting keys whose rows match the SQL ``delete_where``.

        Recommitting the latest version is a no-op.
        """
        parts = self._live_parts()
        if not parts:
            self._write(version, FULL, df.filter(f"({delete_where}) IS NOT TRUE"))
        elif version < parts[-1][0]:
            raise ValueError(
                f"{self.folder} is at version {parts[-1][0]} and cannot take version {version}"
            )
        elif version > parts[-1][0]:
            self._write(version, CHANGES, df, delete_where)
            if len(parts) >= self.compact_every:
                self._compact(version)

    def superseded_folders(self) -> list[str]:
        """List the folders that the latest two versions do not need, for a retention job to remove."""
        latest_version = self.next_version - 1
        retained_versions = {
            latest_version,
            *(version for version, _ in self._live_parts(latest_version - 1)),
        }
        return [
            self._path(version, kind)
            for version, kind in self._parts()
            if version not in retained_versions
        ]

    def _compact(self, version: int) -> None:
        parts = self._live_parts()
        full_size, *change_sizes = (
            size_in_bytes(self.spark, self._path(*part)) for part in parts
        )
        if 2 * sum(change_sizes) >= full_size:
            self._write(version, FULL, self.read())
        else:
            latest = get_latest_rows(self._scan(parts[1:]), self.keys, ["_version"])
            self._write(
                version,
                RECENT,
                latest.drop("_version").withColumnRenamed("_deleted", "_gone"),
                "_gone",
            )

    def _path(self, version: int, kind: str) -> str:
        return f"{self.folder}/{version:012d}-{kind}"

    def _parts(self) -> list[tuple[int, str]]:
        split_names = (
            name.partition("-")
            for name in list_committed_subfolders(self.spark, self.folder)
        )
        return [
            (int(version), kind) for version, _, kind in split_names if kind in KINDS
        ]

    def _live_parts(self, version: int | None = None) -> list[tuple[int, str]]:
        """Return the last full snapshot as of ``version`` and its subsequent deltas, preferring compacted ones."""
        parts = [
            part for part in self._parts() if version is None or part[0] <= version
        ]
        full_indices = [index for index, (_, kind) in enumerate(parts) if kind == FULL]
        if full_indices:
            base, *deltas = parts[full_indices[-1] :]
            compacted_indices = [
                index for index, (_, kind) in enumerate(deltas) if kind == RECENT
            ]
            return [base, *deltas[max(compacted_indices, default=0) :]]
        if parts or (version is not None and version >= 0):
            raise FileNotFoundError(
                f"{self.folder} holds no full copy to read version {version} from"
            )
        return []

    def _scan(self, parts: Sequence[tuple[int, str]]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _version BIGINT, _deleted BOOLEAN"
        )
        df = reader.parquet(*[self._path(*part) for part in parts])
        return df if parts else df.limit(0)

    def _write(
        self, version: int, kind: str, df: DataFrame, delete_where: str = "false"
    ) -> None:
        versioned_df = df.selectExpr(
            "*", f"{version}L AS _version", f"({delete_where}) IS TRUE AS _deleted"
        )
        typed_df = versioned_df.to(self._scan([]).schema)
        # Sort large parts globally: with overlapping key ranges, a lookup would read a page from every file.
        sorted_df = (
            typed_df.sortWithinPartitions(*self.keys)
            if kind == CHANGES
            else typed_df.orderBy(*self.keys)
        )
        write_lookup_table(sorted_df, self._path(version, kind))
