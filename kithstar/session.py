"""SparkSession setup with the library's recommended configuration. Any other session also works."""

import contextlib
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because streaming state has one entry per review or business and outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let predicate pushdown skip Parquet pages for lookups of up to 10,000 keys instead of 400.
    "spark.sql.parquet.pushdown.inFilterThreshold": "250",
    # Iterative jobs build many plans; recording a Python call site for each column slows that down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a per-session class loader, compiling generated code makes a request to the driver for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running with ``spark-submit``."""
    builder = SparkSession.builder.appName("kithstar").config(
        map={**DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextlib.contextmanager
def alongside(spark: SparkSession) -> Iterator[Callable[[Callable[[], object]], None]]:
    """Yield a function that runs a Spark write concurrently with the ``with`` block to keep executors busy.

    On exit, wait for all submitted writes to finish and raise if any of them failed.
    """
    futures = []
    with ThreadPoolExecutor(1) as pool:
        yield lambda write_fn: futures.append(
            pool.submit(inheritable_thread_target(spark)(write_fn))
        )
    for future in futures:
        future.result()


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
