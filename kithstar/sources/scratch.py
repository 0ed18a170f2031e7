"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Writing a table cuts the lineage, so a lost executor repeats one step instead of a whole iteration history. Parquet
is used instead of ``DataFrame.checkpoint`` because the planner then knows the table's real size and can prune its
columns; a checkpoint inherits the size estimate of its plan, which multiplies with every pass of a loop.
"""

import contextlib
import functools
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kithstar.sources.folders import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="kithstar-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark is running in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/kithstar-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Snapshot:
    """A table materialized by :func:`snapshot`, with the row count and metrics observed during the write."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    _folder: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the snapshot in a session other than the one that wrote it."""
        return spark.read.schema(self.frame.schema).parquet(self._folder)

    def release(self) -> None:
        """Delete the snapshot's files. It must not be read afterwards."""
        fs, hadoop_path = resolve_hadoop_path(self.frame.sparkSession, self._folder)
        fs.delete(hadoop_path, True)


_scope: ContextVar[list[Snapshot] | None] = ContextVar("scratch_scope", default=None)


@contextlib.contextmanager
def scratch_scope() -> Iterator[list[Snapshot]]:
    """Track snapshots created inside the block and release them on exit. Write any results before exiting."""
    snapshots: list[Snapshot] = []
    token = _scope.set(snapshots)
    try:
        yield snapshots
    finally:
        _scope.reset(token)
        for snap in snapshots:
            snap.release()


def snapshot(frame: DataFrame, *metric_only_cols: str, **metrics: str) -> Snapshot:
    """Materialize ``frame`` as Parquet, evaluating the SQL aggregates in ``metrics`` in the same pass.

    Columns in ``metric_only_cols`` are available to the metrics but are not written.
    """
    spark = frame.sparkSession
    folder = new_folder(spark, "table")
    observation = Observation()
    metric_exprs = [
        expr(f"{sql} AS {name}")
        for name, sql in {"row_count": "count(*)", **metrics}.items()
    ]
    output_df = frame.observe(observation, *metric_exprs).drop(*metric_only_cols)
    output_df.write.parquet(folder)
    observed = observation.get
    snap = Snapshot(
        spark.read.schema(output_df.schema).parquet(folder),
        observed.pop("row_count"),
        observed,
        folder,
    )
    if (snapshots := _scope.get()) is not None:
        snapshots.append(snap)
    return snap


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` so that a plan can read it multiple times without recomputing it."""
    return snapshot(frame).frame


def union_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Union one or more snapshots with the same schema using a single scan."""
    first_df = snapshots[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[snap._folder for snap in snapshots]
    )
