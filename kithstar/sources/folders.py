"""Helpers for output folders on any Hadoop-compatible file system. None of them delete data."""

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved against Spark's default scheme and working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or below ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Atomically commit a multi-table folder by creating its ``_SUCCESS`` marker."""
    fs, marker = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.create(marker, False).close()


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the committed subfolders directly under ``folder``."""
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/[^_.]*/{SUCCESS_MARKER}")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    )


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise if any input path or glob pattern has no matches."""
    for path in paths:
        fs, pattern = resolve_hadoop_path(spark, path)
        if not fs.globStatus(pattern):
            raise FileNotFoundError(f"input {path} does not exist")


def require_new_outputs(spark: SparkSession, *folders: str) -> None:
    """Raise if an output folder already exists or is listed more than once."""
    if len({folder.rstrip("/") for folder in folders}) < len(folders):
        raise ValueError(f"output folders must differ: {', '.join(folders)}")
    for folder in folders:
        if exists(spark, folder):
            raise FileExistsError(f"output {folder} exists already")


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> str:
    """Call ``write_fn(folder)`` unless the folder is already committed, and return its path.

    Partial output from an interrupted run is moved to a hidden sibling folder that Spark readers ignore.
    """
    if is_committed(spark, folder):
        return folder
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        name = (
            f"_unfinished-{hadoop_path.getName().replace('=', '-')}-{uuid.uuid4().hex}"
        )
        _, backup_path = resolve_hadoop_path(
            spark, f"{fs.makeQualified(hadoop_path).getParent().toString()}/{name}"
        )
        if not fs.rename(hadoop_path, backup_path):
            raise OSError(f"could not set the half-written {folder} aside")
    write_fn(folder)
    return folder
