"""Base class for all streaming jobs.

The jobs set no watermark because late rows must never be dropped. Each job versions its tables by micro-batch ID,
so a batch that is replayed after a restart is not applied twice.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithstar.sources.keyed_table import KeyedTable, write_lookup_table
from kithstar.sources.scratch import scratch_scope, snapshot


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or, if none is given, with ``availableNow``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        """Return the keyed table ``name`` in the job's folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def fixed_table(self, name: str, df: DataFrame) -> DataFrame:
        """Return a static snapshot of ``df``, sorted by its first column and saved in the job's folder on first start."""
        path = write_lookup_table(df.orderBy(df.columns[0]), f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(path)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Snapshot the batch so its stateful operators run exactly once. Read it back in the job's own session, because
        # the stream's cloned session disables adaptive query execution.
        with scratch_scope():
            self.apply(snapshot(batch).read(self.spark), batch_id)
