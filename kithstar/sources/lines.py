"""Read headerless, unquoted UTF-8 text as numbered lines, and write rows as delimited text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit, split, struct, when

from kithstar import schemas
from kithstar.functions.text import join_fields
from kithstar.operators.skew import size_aware_join
from kithstar.sources.scratch import materialize, snapshot

SPLIT_COLUMNS = ["_file", "_split"]


def is_archive(path: str) -> bool:
    """Return whether ``path`` refers to a text archive, i.e. a Parquet table of ``line_no, line``."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """Read each ``line`` of a text file or folder, with the position metadata that :func:`number_lines` requires.

    ``file_filter`` is a predicate on ``_metadata`` that selects text files. Archives already contain ``line_no``.
    """
    if is_archive(path):
        return spark.read.schema(schemas.LINES).parquet(path)
    text_df = spark.read.text(path)
    return (text_df if file_filter is None else text_df.filter(file_filter)).selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _serial",
        "1L AS _lines",
        "value AS line",
    )


def save_lines(lines: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Materialize the :func:`read_lines` rows matching ``predicate`` (default all) for :func:`number_lines`.

    Filtered-out lines are reduced to one count row per file split, with ``_wanted`` set to false. The counts must come
    from the same scan, because a second scan would split the files differently if the cluster had been resized.
    """
    if "line_no" in lines.columns:
        return materialize(
            lines if predicate is None else lines.filter(predicate)
        ).withColumn("_wanted", lit(True))
    if predicate is None:
        return materialize(lines).withColumn("_wanted", lit(True))
    data_cols = lines.drop(*SPLIT_COLUMNS, "_serial", "_lines").columns
    grouped = lines.groupBy(
        *SPLIT_COLUMNS, when(predicate, struct("_serial", *data_cols)).alias("kept")
    )
    counts = grouped.agg(expr("max(_serial) AS _serial"), expr("sum(_lines) AS _lines"))
    fields = [f"kept.{name}" for name in data_cols]
    return materialize(
        counts.selectExpr(
            *SPLIT_COLUMNS, "_serial", *fields, "kept IS NOT NULL AS _wanted", "_lines"
        )
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Return the rows selected by :func:`save_lines` with a 1-based ``line_no`` across all files in name order.

    Each split is offset by the cumulative line count of the preceding splits, which avoids a global sort of the lines.
    """
    if "line_no" in lines.columns:
        return lines.drop("_wanted")
    offsets = snapshot(
        lines.groupBy(SPLIT_COLUMNS)
        .agg(expr("sum(_lines) AS line_count"), expr("max(_serial) AS last_serial"))
        .selectExpr(
            *SPLIT_COLUMNS,
            "sum(line_count) OVER (ORDER BY _file, _split) - last_serial AS _shift",
        )
    )
    joined_df = size_aware_join(
        lines.filter("_wanted"), offsets.frame, SPLIT_COLUMNS, "inner", offsets.rows
    )
    data_cols = lines.drop(*SPLIT_COLUMNS, "_serial", "_wanted", "_lines").columns
    return joined_df.selectExpr("_serial + _shift AS line_no", *data_cols)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as ``line_no, line``."""
    return number_lines(save_lines(read_lines(spark, path)))


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``key, value``, splitting on the first tab. ``value`` is null if the line has no tab."""
    parts = split("value", "\t", 2)
    return spark.read.text(path).select(
        get(parts, 0).alias("key"), get(parts, 1).alias("value")
    )


def write_delimited(
    df: DataFrame, columns: Sequence[Column | str], folder: str, separator: str = "\t"
) -> None:
    """Write one delimited line per row to a new folder. Sort order is preserved across files read in name order."""
    df.select(join_fields(separator, *columns)).write.mode("errorifexists").text(folder)


def write_key_values(
    df: DataFrame, key: Column | str, value: Column | str, folder: str
) -> None:
    """Write ``key<TAB>value`` lines to a new folder."""
    write_delimited(df, [key, value], folder)
