"""Top-k selection, row numbers and running totals. Positions are zero-based, and ``order_by`` must not have ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number, spark_partition_id

from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def _row_position(group_cols: Sequence[str], order_by: SortOrder) -> Column:
    return (
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)) - 1
    ).cast("bigint")


def get_top_k_rows(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``position`` as the first column. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(_row_position([], order_by).alias("position"), *df.columns)
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``position``.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each task sends at most ``k`` rows
    per group to the window, regardless of group size.
    """
    ranked = df.withColumn(
        "position",
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(f"position <= {k}").withColumn(
        "position", expr("bigint(position - 1)")
    )


def with_position(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a global ``position`` as the first column, without moving all rows to a single partition."""
    return _with_range_partitioned_position(df, [], order_by, "position").select(
        "position", *df.columns
    )


def with_group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add each row's position in its group. Groups whose leading columns match ``hot_keys`` are range-partitioned."""
    if not hot_keys:
        return df.withColumn(output_col, _row_position(group_cols, order_by))
    regular_df, hot_df = hot_keys.split(materialize(df), group_cols)
    return regular_df.withColumn(output_col, _row_position(group_cols, order_by)).union(
        _with_range_partitioned_position(hot_df, group_cols, order_by, output_col)
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add the inclusive running total of ``value_col`` per group. Groups in ``hot_keys`` are range-partitioned."""
    if not hot_keys:
        return df.withColumn(
            output_col, _cumulative_sum(group_cols, order_by, value_col)
        )
    regular_df, hot_df = hot_keys.split(df, group_cols)
    regular_totals = regular_df.withColumn(
        output_col, _cumulative_sum(group_cols, order_by, value_col)
    )
    return regular_totals.select(*df.columns, output_col).union(
        with_range_partitioned_total(
            hot_df, group_cols, order_by, value_col, output_col
        )
    )


def with_range_partitioned_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Compute :func:`with_running_total` for a few large groups or ungrouped data, using range partition offsets."""
    partitioned = materialize(
        df.orderBy(*group_cols, *order_by).withColumn("_range", spark_partition_id())
    )
    preceding_sum = _cumulative_sum(group_cols, ["_range"], "_sum") - col("_sum")
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.sum(value_col).alias("_sum"))
        .withColumn("_earlier", preceding_sum)
    )
    running_total = col("_earlier") + _cumulative_sum(
        [*group_cols, "_range"], order_by, value_col
    )
    return partitioned.join(offsets, [*group_cols, "_range"]).select(
        *df.columns, running_total.alias(output_col)
    )


def _cumulative_sum(
    group_cols: Sequence[str], order_by: SortOrder, value_col: str
) -> Column:
    return F.sum(value_col).over(Window.partitionBy(*group_cols).orderBy(*order_by))


def _with_range_partitioned_position(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number rows within each range partition, then offset by the row counts of the preceding partitions.

    The sorted rows are materialized first, because Spark resamples the range bounds each time it runs a sort.
    """
    partitioned = materialize(
        df.orderBy(*group_cols, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(expr("count(*) AS _rows"), expr("max(_serial) + 1 AS _end"))
        .select(*group_cols, "_range", (cumulative_count - col("_end")).alias("_shift"))
    )
    # Without groups there is only one offset per shuffle partition, so the offsets are safe to broadcast.
    with_offsets = partitioned.join(
        offsets if group_cols else broadcast(offsets), [*group_cols, "_range"]
    )
    return with_offsets.selectExpr(*df.columns, f"_serial + _shift AS {output_col}")
