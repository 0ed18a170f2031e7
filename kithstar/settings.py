"""Tuning settings read from the Spark session config. They affect how work is distributed, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting in the Spark session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Keys with more rows than this are treated as hot keys and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.kithstar.hotKeyRows", 100_000)

# Longer lists are split into arrays of approximately this many ids.
SLICE_SIZE = Setting("spark.kithstar.sliceSize", 256)

# Users with more friends or businesses than this are hubs (high-degree nodes), which searches avoid traversing.
HUB_SIZE = Setting("spark.kithstar.hubSize", 2_048)

# Maximum row count for broadcasting a narrow table, checked against an actual count.
BROADCAST_ROWS = Setting("spark.kithstar.broadcastRows", 1_000_000)

# Maximum size in bytes of a broadcast Bloom filter's bit array. The filter is accurate up to one key per two bytes.
FILTER_BYTES = Setting("spark.kithstar.filterBytes", 128 << 20)

# Longer lists are sorted and written in pages of at most this many items.
PAGE_ITEMS = Setting("spark.kithstar.pageItems", 50_000)

# Larger adjacency list files are read in byte ranges of this size, which may start mid-line.
RANGE_BYTES = Setting("spark.kithstar.rangeBytes", 128 << 20)
