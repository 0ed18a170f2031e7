"""Read and write tables, each stored as a ``<name>.parquet`` file or folder in a data folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kithstar import schemas
from kithstar.sources.folders import is_folder
from kithstar.sources.layouts import INPUT_LAYOUTS

BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


class DeliveryPaths(NamedTuple):
    """Paths to the five inputs of a text delivery."""

    adjacency: str
    profiles: str
    businesses: str
    reviews: str
    reviewers: str

    @classmethod
    def of(cls, data_dir: str) -> "DeliveryPaths":
        """Return the paths of the archived delivery in ``data_dir``."""
        return cls(*(table_path(data_dir, layout.source) for layout in INPUT_LAYOUTS))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the written table."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, processing any backlog in size-limited micro-batches."""
    # Spark's file source only accepts folders and globs, so convert a single file's path to a glob matching only it.
    source = path if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, including files added later."""
    return stream_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])
