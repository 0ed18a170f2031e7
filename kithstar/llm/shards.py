"""Store a corpus as compressed shards and count their hashed keys across the corpus.

There are far too many shingles and anchors to shuffle as individual rows, and most occur only once. Instead, each shard
hash-partitions its distinct keys into buckets, packed at four bytes per key, and receives counts only for keys that
occur more than once. A key that appears in every document costs one entry per shard.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from kithstar.llm.arrays import (
    from_binary,
    lookup_indices,
    run_offsets,
    run_start_mask,
    to_binary,
)
from kithstar.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    make_batch_builder,
    rebatch_by_bytes,
    map_batches,
    shuffle_partitions,
)
from kithstar.settings import Setting
from kithstar.sources.scratch import Snapshot, snapshot

# Target number of keys per bucket. A task counts one bucket at a time.
BUCKET_KEYS = Setting("spark.kithstar.llm.bucketKeys", 2_000_000)

MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Shards:
    """Rows with ``doc_id`` and ``text``, stored in shards of a few megabytes that are each sorted by ``doc_id``."""

    saved: Snapshot

    @classmethod
    def of(cls, rows: DataFrame) -> "Shards":
        """Serialise all columns of ``rows`` into shards and persist them. Null text becomes an empty string."""
        chunk_bytes = CHUNK_BYTES.get(rows.sparkSession)
        filled = rows.withColumn("text", expr("coalesce(string(text), '')"))
        serialised = map_batches(
            filled,
            lambda batches: map(
                _serialise_batch, rebatch_by_bytes(batches, "text", chunk_bytes)
            ),
            "size long, rows binary",
        )
        return cls(
            snapshot(
                serialised.withColumn("shard", monotonically_increasing_id()),
                size="coalesce(sum(size), 0)",
            )
        )

    def repeated_keys(
        self, extract_keys: Callable[[pa.RecordBatch], np.ndarray], bytes_per_key: float
    ) -> DataFrame:
        """Count keys across the corpus and return the repeated ones as messages for :func:`lookup_corpus_counts`.

        ``extract_keys`` must return a shard's keys as uniformly distributed ``uint64`` values.
        """
        spark = self.saved.frame.sparkSession
        num_partitions = shuffle_partitions(spark)
        expected_keys = max(1, self.saved.metrics["size"] / bytes_per_key)
        num_buckets = num_partitions * math.ceil(
            expected_keys / BUCKET_KEYS.get(spark) / num_partitions
        )

        def bucket_shard_keys(batches: Batches) -> Iterator[list]:
            for batch in batches:
                for shard_id, payload in zip(*batch.columns, strict=True):
                    yield _partition_keys(
                        shard_id.as_py(),
                        extract_keys(_deserialise_batch(payload)),
                        num_buckets,
                    )

        bucketed_keys = map_batches(
            self._rows(),
            bucket_shard_keys,
            "bucket int, shard long, first long, keys binary, counts binary",
        )
        schema = "shard long, places binary, counts binary"
        build_batch = make_batch_builder(schema)
        by_bucket = bucketed_keys.repartitionById(num_partitions, "bucket").groupBy(
            "bucket"
        )
        return by_bucket.applyInArrow(
            lambda bucket: pa.table(build_batch(_count_bucket_keys(bucket))), schema
        )

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], Iterator[Sequence]],
        schema: str,
    ) -> DataFrame:
        """Cogroup the shards with ``messages`` on ``shard`` and apply ``func(shard_id, rows, messages)`` to each."""
        build_batch = make_batch_builder(schema)

        def process_shard(shard: pa.Table, shard_messages: pa.Table) -> pa.Table:
            results = func(
                shard["shard"][0].as_py(),
                _deserialise_batch(shard["rows"][0]),
                shard_messages,
            )
            return pa.Table.from_batches([build_batch(columns) for columns in results])

        return (
            self._rows()
            .groupBy("shard")
            .cogroup(messages.groupBy("shard"))
            .applyInArrow(process_shard, schema)
        )

    def _rows(self) -> DataFrame:
        return self.saved.read(self.saved.frame.sparkSession).select("shard", "rows")


def lookup_corpus_counts(keys: np.ndarray, messages: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each of a shard's keys.

    Keys within a bucket are compared on 32 bits, so hash collisions inflate about one count in 2,000. Counts are never
    underestimated, and a key has the same count in every shard.
    """
    sorted_keys = np.sort(keys)
    repeated_keys = sorted_keys[run_start_mask(sorted_keys)][
        from_binary(messages["places"], np.uint32)[0]
    ]
    counts = from_binary(messages["counts"], np.uint32)[0]
    return np.append(counts, np.uint32(1))[lookup_indices(repeated_keys, keys)]


def _serialise_batch(rows: pa.RecordBatch) -> list:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows.sort_by("doc_id"))
    return [
        [pc.sum(pc.binary_length(rows["text"])).as_py()],
        [sink.getvalue().to_pybytes()],
    ]


def _deserialise_batch(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        rows.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _partition_keys(shard_id: int, keys: np.ndarray, num_buckets: int) -> list:
    """Pack keys into one row per bucket. The upper 32 bits select the bucket, and only the lower 32 are shuffled."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    bucket_ids = (distinct_keys >> 32) * np.uint64(num_buckets) >> 32
    offsets = run_offsets(bucket_ids)
    packed = [
        to_binary(values.astype(np.uint32), offsets)
        for values in (distinct_keys, counts)
    ]
    return [
        bucket_ids[offsets[:-1]],
        np.full(len(offsets) - 1, shard_id),
        offsets[:-1],
        *packed,
    ]


def _count_bucket_keys(bucket: pa.Table) -> list:
    """Return, per shard, the indices of its repeated keys among its sorted distinct keys, and their total counts."""
    keys, offsets = from_binary(bucket["keys"], np.uint32)
    sorted_pairs = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint32)
    )
    sort_order = sorted_pairs.astype(np.uint32)
    key_offsets = run_offsets(sorted_pairs >> 32)
    totals = np.add.reduceat(
        from_binary(bucket["counts"], np.uint32)[0][sort_order],
        key_offsets[:-1],
        dtype=np.int64,
    )
    counts = np.empty(len(keys), np.uint32)
    counts[sort_order] = np.repeat(
        np.minimum(totals, MAX_COUNT).astype(np.uint32), np.diff(key_offsets)
    )

    repeated = np.flatnonzero(counts > 1)
    source_rows = np.searchsorted(offsets, repeated, side="right") - 1
    key_indices = (
        repeated - offsets[source_rows] + bucket["first"].to_numpy()[source_rows]
    ).astype(np.uint32)
    shard_offsets = run_offsets(source_rows)
    return [
        bucket["shard"].take(source_rows[shard_offsets[:-1]]),
        to_binary(key_indices, shard_offsets),
        to_binary(counts[repeated], shard_offsets),
    ]
