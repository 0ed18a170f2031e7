"""Helpers for running NumPy code over the texts of a DataFrame in size-bounded chunks."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithstar.llm.arrays import to_binary
from kithstar.settings import Setting
from kithstar.sources.scratch import snapshot

# Approximate amount of text a task processes at once. A larger document is kept whole rather than split across chunks.
CHUNK_BYTES = Setting("spark.kithstar.llm.chunkBytes", 2 << 20)

# Fixed per-row overhead, so that chunks of empty texts are also bounded in size.
ROW_BYTES = 64

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# Partial sums are shuffled in stripes of this many elements to spread the final aggregation across tasks.
STRIPE = 4_096

# Initial row limit for sampling. The limit grows if these rows are too short to fill the byte budget.
FIRST_SAMPLE_ROWS = 100_000

Batches = Iterable[pa.RecordBatch]


def named(name: str) -> Column:
    """Return the column with exactly this name, quoted so that it may contain dots."""
    return col(f"`{name.replace('`', '``')}`")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes instead of the default 64 MB, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def release_freed_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy use separate allocators and cannot reuse each other's buffers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_batch_builder(
    schema: str | StructType,
) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a record batch with this schema from lists, NumPy arrays or Arrow arrays."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def build_batch(columns: Sequence) -> pa.RecordBatch:
        arrays = [
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
            for column in columns
        ]
        return pa.record_batch(
            [pa.array(*pair) for pair in zip(arrays, arrow_schema.types, strict=True)],
            schema=arrow_schema,
        )

    return build_batch


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields sequences of columns instead of record batches."""
    limit_arrow_batches(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        # Python workers are reused across tasks and would otherwise retain the freed buffers while idle.
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def rows_to_column_batches(rows: Iterable[tuple]) -> Iterator[list]:
    """Transpose rows into lists of columns, each list holding a few megabytes of strings and bytes."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            [
                len(value) if isinstance(value, str | bytes) else 4 * ROW_BYTES
                for value in row
            ]
        )
        if buffered_bytes >= ARROW_BATCH_BYTES:
            yield list(zip(*buffer, strict=True))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Iterate over the rows of the batches as plain tuples."""
    return (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )


def rebatch_by_bytes(
    batches: Batches, column: str | int, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` in ``column``, preserving row order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        consumed_bytes = 0
        while start < len(ends):
            stop = min(
                len(ends),
                int(
                    np.searchsorted(
                        ends, consumed_bytes + target_bytes - buffered_bytes
                    )
                )
                + 1,
            )
            buffer.append(batch.slice(start, stop - start))
            buffered_bytes = buffered_bytes + ends[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = ends[stop - 1]
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def iter_text_blocks(df: DataFrame, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Collect all rows of a query set to the driver, one block of about ``target_bytes`` of ``text`` at a time."""
    materialised = snapshot(
        df, size=f"coalesce(sum(coalesce(octet_length(text), 0) + {ROW_BYTES}), 0)"
    )
    total_bytes = materialised.metrics["size"]
    # Hash buckets vary in size, so when there are several, add headroom to keep nearly all within a single block.
    num_buckets = (
        min(total_bytes, 1)
        if total_bytes <= target_bytes
        else math.ceil(1.1 * total_bytes / target_bytes)
    )
    for bucket in range(num_buckets):
        bucket_df = materialised.frame.where(
            pmod(xxhash64("*"), lit(num_buckets)) == bucket
        )
        yield from rebatch_by_bytes(
            bucket_df.toArrow().to_batches(), "text", target_bytes
        )
    materialised.release()


def strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a column to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.binary()).to_pylist()
    ]


def map_texts(
    docs: DataFrame,
    func: Callable[[list[str]], Sequence],
    schema: str,
    keep: Sequence[str],
    chunk_scale: float = 1,
) -> DataFrame:
    """Return the ``keep`` columns of each row, plus the ``schema`` columns that ``func`` computes from ``text``."""
    computed_schema = StructType.fromDDL(schema)
    keep_cols = [name for name in keep if name.lower() not in computed_schema.names]
    passthrough_cols = [name for name in keep_cols if name != "text"]
    input_df = docs.select(
        col("text").cast("string"),
        *[named(name).alias(f"carried_{i}") for i, name in enumerate(passthrough_cols)],
    )
    keep_indices = [
        0 if name == "text" else 1 + passthrough_cols.index(name) for name in keep_cols
    ]
    chunk_bytes = max(1, int(CHUNK_BYTES.get(docs.sparkSession) * chunk_scale))

    def process_partition(batches: Batches) -> Iterator[list]:
        for chunk in rebatch_by_bytes(batches, 0, chunk_bytes):
            yield [*(chunk[index] for index in keep_indices), *func(strings(chunk[0]))]

    result_df = map_batches(
        input_df,
        process_partition,
        StructType(
            [*(input_df.schema[index] for index in keep_indices), *computed_schema]
        ),
    )
    return result_df.toDF(*keep_cols, *computed_schema.names)


def sum_over_chunks(
    docs: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype=np.int64,
) -> np.ndarray:
    """Aggregate all rows into an array of fixed ``shape`` by calling ``accumulate(array, chunk)``, in any order."""
    chunk_bytes = CHUNK_BYTES.get(docs.sparkSession)

    def compute_partial_sums(batches: Batches) -> Iterator[list]:
        partial_sum = np.zeros(shape, dtype)
        for chunk in rebatch_by_bytes(batches, "text", chunk_bytes):
            accumulate(partial_sum, chunk)
        if partial_sum.any():
            starts = np.arange(0, partial_sum.size, STRIPE)
            yield [
                starts,
                to_binary(partial_sum.ravel(), np.append(starts, partial_sum.size)),
            ]

    def merge_partial_sums(batches: Batches) -> Iterator[list]:
        sums = {}
        for start, values in iter_rows(batches):
            sums[start] = sums.get(start, 0) + np.frombuffer(values, dtype)
        yield [list(sums), [values.tobytes() for values in sums.values()]]

    schema = "start long, stripe binary"
    stripes_df = map_batches(
        map_batches(docs, compute_partial_sums, schema).repartition("start"),
        merge_partial_sums,
        schema,
    )
    total = np.zeros(shape, dtype)
    for start, stripe in stripes_df.collect():
        total.ravel()[start : start + STRIPE] = np.frombuffer(stripe, dtype)
    return total


def sample_texts(docs: DataFrame, max_bytes: int) -> pa.Table:
    """Return a deterministic sample of whole rows with distinct, non-empty texts totalling at most ``max_bytes``."""
    hashed_df = docs.where(octet_length("text").between(1, max_bytes)).withColumn(
        "_draw", xxhash64("text")
    )
    sorted_sizes_df = (
        hashed_df.select("_draw", octet_length("text")).distinct().orderBy("_draw")
    )
    for attempt in itertools.count():
        sizes = sorted_sizes_df.limit(FIRST_SAMPLE_ROWS * 4**attempt).toArrow()
        num_sampled = np.searchsorted(
            np.cumsum(sizes[1].to_numpy(), dtype=np.int64), max_bytes, side="right"
        )
        if num_sampled < FIRST_SAMPLE_ROWS * 4**attempt:
            break
    sampled_df = hashed_df.where(
        col("_draw") <= sizes[0][int(num_sampled) - 1].as_py()
        if num_sampled
        else lit(False)
    )
    deduplicated_df = sampled_df.groupBy("_draw").agg(
        F.min(struct(*docs.columns)).alias("row")
    )
    return (
        deduplicated_df.select("_draw", "row.*")
        .toArrow()
        .sort_by("_draw")
        .drop_columns("_draw")
    )
