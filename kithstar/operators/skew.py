"""Joins that handle data skew, where one key accounts for a large share of the rows.

Adaptive execution splits a skewed join only when both sides come straight from a shuffle and nothing reuses the
join's partitioning. A join against an aggregate, the usual case here, does not qualify, so hot keys are salted.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from kithstar.operators.rows import estimate_size_in_bytes
from kithstar.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from kithstar.sources.scratch import materialize, snapshot

# Caps the broadcast size. A key beyond the cap has less than 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 65_536
SAMPLED_ROWS_PER_HOT_KEY = 100

# Minimum and maximum rows per partition for a table that is cached across iterations.
MIN_KEPT_ROWS, MAX_KEPT_ROWS = 20_000, 500_000

# Size of the ID range that monotonically_increasing_id() reserves for each partition.
ROWS_PER_PARTITION = 2**33

# A lookup may push down this many values to the Parquet reader, or one per this many table bytes if that is more.
MIN_PUSHED_VALUES = 128
BYTES_PER_PUSHED_VALUE = 1_024

# Pushed values are split into IN lists no longer than this setting, up to which the reader checks each value.
# The number of lists is capped because the filter's generated code could exceed the JVM method size limit.
LIST_LENGTH_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
MAX_PUSHED_LISTS = 40

# SQL that formats a value as a literal, by data type. Strings are hex-encoded so they need no escaping.
SQL_LITERAL_TEMPLATES = {
    "string": """concat("CAST(X'", hex({}), "' AS STRING)")""",
    "bigint": "string({})",
    "int": "string({})",
}


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a key, each with its number of salts. Falsy if there are no hot keys.

    The list only affects partitioning, so a stale or sampled one never changes a result.
    """

    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    @classmethod
    def of(cls, df: DataFrame, *keys: str, row_count: int | None = None) -> "HotKeys":
        """Detect hot keys from a sample. Skips the scan if ``row_count`` is too low for any key to be hot."""
        threshold = HOT_KEY_ROWS.get(df.sparkSession)
        if row_count is not None and row_count <= threshold:
            return cls()
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample = df.select(*keys).sample(fraction, seed=0)
        return cls.from_counts(
            sample.groupBy(*keys).agg(expr(f"count(*) / {fraction!r}D AS _rows"))
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, max_count: int | None = None) -> "HotKeys":
        """Select hot keys from key columns followed by a row count. Pass its maximum as ``max_count`` if known."""
        spark = counts.sparkSession
        threshold = HOT_KEY_ROWS.get(spark)
        if max_count is not None and max_count <= threshold:
            return cls()
        *keys, count_col = counts.columns
        top_keys = (
            counts.filter(f"{count_col} > {threshold}")
            .orderBy(desc(count_col))
            .limit(MAX_HOT_KEYS)
        )
        salt_counts = top_keys.selectExpr(
            *keys, f"int(least(ceil({count_col} / {threshold}), {MAX_SALTS})) AS _salts"
        ).toArrow()
        return (
            cls(spark.createDataFrame(salt_counts)) if salt_counts.num_rows else cls()
        )

    def flag(self, df: DataFrame, on: str | Sequence[str], flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether the row's key is hot."""
        if not self:
            return df.withColumn(flag_col, lit(False))
        return (
            self._with_salts(df, _to_column_list(on))
            .withColumn(flag_col, isnotnull("_salts"))
            .drop("_salts")
        )

    def split(
        self, df: DataFrame, on: str | Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys."""
        flagged = self.flag(df, on, "_hot")
        return flagged.filter("NOT _hot").select(df.columns), flagged.filter(
            "_hot"
        ).select(df.columns)

    def join(
        self,
        facts: DataFrame,
        other: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        other_rows: int | None = None,
    ) -> DataFrame:
        """Run ``facts.join(other, on, how)`` when the leading columns of ``on`` are skewed in ``facts``.

        Hot rows are salted round-robin within each partition, which also spreads duplicate rows. They are sorted by
        content hash first, so task retries are deterministic. Matching rows of ``other`` are replicated once per salt.
        If the upper bound ``other_rows`` is small enough, ``other`` is broadcast and ``facts`` is not shuffled.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a {how} join cannot be salted")
        keys = _to_column_list(on)
        if other_rows is not None and other_rows <= BROADCAST_ROWS.get(
            facts.sparkSession
        ):
            return facts.join(broadcast(other), keys, how)
        if not self:
            return facts.join(other, keys, how)
        return (
            self._dealt(facts, keys)
            .join(self._repeated(other, keys), [*keys, "_salt"], how)
            .drop("_salt")
        )

    def unpack_by_key(
        self, df: DataFrame, key: str, explode_and_agg: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``explode_and_agg``, which explodes arrays and aggregates within each key, shuffling before the explode.

        Rows with a hot key are instead exploded in place and shuffled after partial aggregation.
        """
        if not self:
            return explode_and_agg(df.repartition(key))
        non_hot_df, hot_df = self.split(df, key)
        return explode_and_agg(non_hot_df.repartition(key)).union(
            explode_and_agg(hot_df)
        )

    def _dealt(self, facts: DataFrame, keys: list[str]) -> DataFrame:
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        num_salts = expr(f"if({has_null_key}, {MAX_SALTS}, coalesce(_salts, 1))")
        row_hash = when(
            num_salts > 1,
            xxhash64(
                *[f"`{name}`" for name, dtype in facts.dtypes if "map<" not in dtype]
            ),
        )
        round_robin_index = (
            monotonically_increasing_id() % ROWS_PER_PARTITION + spark_partition_id()
        )
        sorted_df = self._with_salts(facts, keys).sortWithinPartitions(row_hash)
        return sorted_df.withColumn(
            "_salt", (round_robin_index % num_salts).cast("int")
        ).drop("_salts")

    def _repeated(self, other: DataFrame, keys: list[str]) -> DataFrame:
        salt_expr = "explode(sequence(0, coalesce(_salts, 1) - 1))"
        return (
            self._with_salts(other, keys)
            .withColumn("_salt", expr(salt_expr))
            .drop("_salts")
        )

    def _with_salts(self, df: DataFrame, keys: list[str]) -> DataFrame:
        leading_keys = keys[: len(self.table.columns) - 1]
        return df.join(
            broadcast(self.table.toDF(*leading_keys, "_salts")), leading_keys, "left"
        )


@dataclass(frozen=True)
class KeyCounts:
    """A materialized ``table`` of exact row counts per key, with the ``largest`` count and the ``hot`` keys."""

    table: DataFrame
    largest: int
    hot: HotKeys

    @classmethod
    def of(cls, df: DataFrame, key: str, count_col: str) -> "KeyCounts":
        """Count the rows per ``key`` into the column ``count_col``."""
        counts = snapshot(
            df.groupBy(key).count().toDF(key, count_col),
            largest=f"coalesce(max({count_col}), 0)",
        )
        max_count = counts.metrics["largest"]
        return cls(
            counts.frame, max_count, HotKeys.from_counts(counts.frame, max_count)
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each row with the count for its key."""
        return self.hot.join(df, self.table, self.table.columns[0])


class RepeatedJoin:
    """Context manager for inner-joining the same ``facts``, of about ``row_count`` rows, in every iteration.

    The first non-broadcast join salts, repartitions, sorts and caches the facts until the ``with`` block exits, so
    each iteration shuffles only the other side. Materialize results inside the block.
    """

    def __init__(
        self, facts: DataFrame, key: str, hot_keys: HotKeys, row_count: int
    ) -> None:
        self._facts = facts
        self._key = key
        self._hot = hot_keys
        self._row_count = row_count
        self._kept: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._kept is not None:
            self._kept.unpersist()

    def join(self, other: DataFrame, other_rows: int) -> DataFrame:
        """Join the facts with a table of at most ``other_rows`` rows."""
        spark = self._facts.sparkSession
        hot_keys = self._hot
        base_keys = [self._key]
        if other_rows <= BROADCAST_ROWS.get(spark) or self._row_count < MIN_KEPT_ROWS:
            return hot_keys.join(self._facts, other, base_keys, other_rows=other_rows)
        join_keys = [*base_keys, "_salt"] if hot_keys else base_keys
        if self._kept is None:
            salted = (
                materialize(hot_keys._dealt(self._facts, base_keys))
                if hot_keys
                else self._facts
            )
            self._kept = cache_sorted(
                salted, join_keys, choose_num_partitions(spark, self._row_count)
            )
        return self._kept.join(
            hot_keys._repeated(other, base_keys) if hot_keys else other, join_keys
        ).drop("_salt")


class MessageExchange:
    """Iterative message passing over fixed ``edges``: one row per sender, aggregated per receiver.

    Nearly all messages to a non-hot receiver come from different tasks, so map-side aggregation saves nothing. They are
    shuffled once, however many aggregations follow. Only messages to receivers in ``hot_keys`` are pre-aggregated.
    """

    def __init__(
        self,
        edges: DataFrame,
        sender_col: str,
        receiver_col: str,
        hot_keys: HotKeys,
        row_count: int,
    ) -> None:
        self._receiver = receiver_col
        edge_splits = hot_keys.split(edges, receiver_col) if hot_keys else [edges]
        self._joins = [
            RepeatedJoin(split, sender_col, hot_keys, row_count)
            for split in edge_splits
        ]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for join in self._joins:
            join.__exit__(*exc_info)

    def send(
        self,
        df: DataFrame,
        row_count: int,
        aggregate: Callable[[DataFrame], DataFrame],
        message_exprs: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Join the edges with ``df``, of at most ``row_count`` rows, and apply the per-receiver ``aggregate``.

        Only ``message_exprs`` are shuffled for non-hot receivers. Rows for hot receivers keep all their columns.
        """
        non_hot_df, *hot_dfs = (edges.join(df, row_count) for edges in self._joins)
        totals = aggregate(
            non_hot_df.selectExpr(*message_exprs).repartition(self._receiver)
        )
        return totals.union(aggregate(hot_dfs[0])) if hot_dfs else totals


def choose_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for an iterative job that bounds partition size and uses the available cores."""
    parallelism = min(spark.sparkContext.defaultParallelism, row_count // MIN_KEPT_ROWS)
    return max(2, parallelism, math.ceil(row_count / MAX_KEPT_ROWS))


def cache_sorted(df: DataFrame, keys: Sequence[str], num_partitions: int) -> DataFrame:
    """Cache ``df`` so that a join on ``keys`` neither shuffles nor sorts it. The caller must unpersist the result."""
    cached = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys).persist()
    # The planner only uses a cache's partitioning once the cache is materialized.
    cached.count()
    return cached


def salted_join(
    facts: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys in ``facts`` and salt them for the join. ``facts`` should be cheap to read twice."""
    return HotKeys.of(facts, *_to_column_list(on)).join(facts, other, on, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames whose join key may be skewed on either side."""
    left_hot_keys = HotKeys.of(left, *_to_column_list(key))
    right_hot_keys = HotKeys.of(right, *_to_column_list(key))
    if not right_hot_keys:
        return left_hot_keys.join(left, right, key)
    (_, left_matches), (right_non_hot, right_hot) = right_hot_keys.split(
        left, key
    ), right_hot_keys.split(right, key)
    return left_hot_keys.join(left, right_non_hot, key).unionByName(
        right_hot_keys.join(right_hot, left_matches, key)
    )


def size_aware_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str, other_rows: int
) -> DataFrame:
    """Join on a key without skew, broadcasting ``other`` if the upper bound ``other_rows`` is small enough."""
    return HotKeys().join(df, other, on, how, other_rows)


def lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``lookup_df``, which should be cheap to read twice.

    The first lookup column's values are also pushed down as a filter, so Parquet sorted by that column is pruned to
    the matching pages. If there are too many values for that to pay off, their min/max range is pushed down instead.
    """
    (key_col, dtype), keys_df = lookup_df.dtypes[0], lookup_df.dropna()
    list_length = (
        int(df.sparkSession.conf.get(LIST_LENGTH_SETTING))
        if dtype in SQL_LITERAL_TEMPLATES
        else 0
    )
    max_values = min(
        MAX_PUSHED_LISTS * list_length,
        max(MIN_PUSHED_VALUES, estimate_size_in_bytes(df) // BYTES_PER_PUSHED_VALUE),
    )
    value_counts = (
        keys_df.groupBy(key_col)
        .count()
        .withColumn(
            "literal", expr(SQL_LITERAL_TEMPLATES.get(dtype, "NULL").format(key_col))
        )
    )
    lowest_rows = value_counts.orderBy(key_col).limit(max_values + 1).collect()
    if len(lowest_rows) > max_values:
        max_key, key_count = keys_df.agg(F.max(key_col), count("*")).first()
        candidates = df.filter(col(key_col).between(lowest_rows[0][0], max_key))
    else:
        candidates = df.filter(
            _build_in_predicate(
                key_col, [row.literal for row in lowest_rows], list_length
            )
        )
        key_count = sum(row["count"] for row in lowest_rows)
    can_broadcast = key_count <= BROADCAST_ROWS.get(df.sparkSession)
    hot_keys = (
        HotKeys() if can_broadcast else HotKeys.of(candidates, *lookup_df.columns)
    )
    return hot_keys.join(
        candidates, keys_df.distinct(), lookup_df.columns, "semi", key_count
    ).select(df.columns)


def _build_in_predicate(column: str, literals: list[str], list_length: int) -> str:
    """Build a search tree of IN lists from ascending ``literals``. Unlike one long list, it prunes pages between values."""
    if len(literals) <= list_length:
        return f"{column} IN ({', '.join(literals)})" if literals else "false"
    mid = list_length * math.ceil(len(literals) / list_length / 2)
    lower = _build_in_predicate(column, literals[:mid], list_length)
    upper = _build_in_predicate(column, literals[mid:], list_length)
    return f"({column} < {literals[mid]} AND {lower} OR {column} > {literals[mid - 1]} AND {upper})"


def _to_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
