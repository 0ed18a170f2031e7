"""Generic, domain-independent DataFrame helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

NUMBERS_PER_CHUNK = 10_000


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the total file size for a plain scan) without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def project_columns(
    df: DataFrame, columns: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Select and reorder columns; a mapping from old to new names also renames them."""
    projected = df.select(*columns)
    return (
        projected.toDF(*columns.values()) if isinstance(columns, Mapping) else projected
    )


def with_suffix(df: DataFrame, suffix: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Append ``suffix`` to every column name not in ``exclude``, to disambiguate the sides of a join."""
    return df.toDF(*[name if name in exclude else name + suffix for name in df.columns])


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key; tied rows must be exact duplicates.

    A single ordering column must be non-null; with several, nulls sort first. Uses an aggregate rather than a window,
    so a key with many versions is partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # One aggregate per column lets Spark prune the columns that the caller does not use.
        agg_exprs = [f"max_by({name}, {order_by[0]}) AS {name}" for name in value_cols]
    else:
        version_struct = f"struct({', '.join([*order_by, *[name for name in value_cols if name not in order_by]])})"
        agg_exprs = [f"max({version_struct}).{name} AS {name}" for name in value_cols]
    return df.groupBy(*keys).agg(*map(expr, agg_exprs)).select(df.columns)


def sorts_after(order_by: Sequence[str], suffix: str) -> Column:
    """Return whether the ``order_by`` columns sort after their counterparts with ``suffix``, with nulls first."""
    return struct(*order_by) > struct(
        *[col(name + suffix).alias(name) for name in order_by]
    )


def count_duplicates(df: DataFrame, output_col: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return df.groupBy(df.columns).agg(expr(f"count(*) AS {output_col}"))


def explode_range(df: DataFrame, count_expr: str, output_col: str) -> DataFrame:
    """Repeat each row ``count_expr`` times (a positive SQL expression), with a zero-based index in ``output_col``.

    Exploding in two stages keeps the arrays small for any count.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, {count_expr} - 1, {NUMBERS_PER_CHUNK}L)) AS _first"
    )
    sequence_expr = (
        f"sequence(_first, least({count_expr}, _first + {NUMBERS_PER_CHUNK}) - 1)"
    )
    return chunks.selectExpr(*df.columns, f"explode({sequence_expr}) AS {output_col}")
