"""Input loaders shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.graph.network import Network
from kithstar.operators.profiles import get_latest_profiles
from kithstar.sources.tables import read_table


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored friend links, one row per adjacency list entry."""
    return read_table(spark, data_dir, "friend_links")


def load_network(spark: SparkSession, data_dir: str) -> Network:
    """Load the stored friend links as an undirected graph."""
    return Network.of(load_links(spark, data_dir))


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest stored profile for each user."""
    return get_latest_profiles(read_table(spark, data_dir, "profiles"))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored reviews, including duplicates and edited versions."""
    return read_table(spark, data_dir, "reviews")
