"""Jobs that convert between raw text and typed Parquet tables. None of them modifies an existing output directory."""

import logging
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kithstar.operators.bloom import bloom_semi_join
from kithstar.operators.businesses import COLLEGE_CATEGORY, filter_category
from kithstar.operators.links import to_paged_adjacency, to_adjacency
from kithstar.operators.mutual import get_mutual_friend_states
from kithstar.operators.profiles import get_latest_profiles
from kithstar.operators.reviews import enrich_reviews
from kithstar.sources import layouts, reports
from kithstar.sources.delivery import ScanSpec, ScannedText, TextLoader
from kithstar.sources.folders import mark_committed, require_inputs, require_new_outputs
from kithstar.sources.list_lines import write_list_lines
from kithstar.sources.quarantine import read_rejected_pieces
from kithstar.sources.tables import read_tables, table_path, write_table

logger = logging.getLogger(__name__)


def _new_loader(spark: SparkSession, output: str, strict: bool) -> TextLoader:
    require_new_outputs(spark, output)
    return TextLoader.beside(spark, output, strict)


def load_adjacency(
    spark: SparkSession,
    adjacency: str,
    output: str,
    *,
    strict: bool = False,
    split_long_lists: bool = False
) -> DataFrame:
    """Load adjacency-list text into a table with one sorted, deduplicated list of friend ids per user.

    ``split_long_lists`` splits a high-degree user's list across rows, so it is never materialized as a single value.
    """
    return write_table(
        to_adjacency(
            _new_loader(spark, output, strict).links(adjacency), split_long_lists
        ),
        output,
    )


def load_profiles(
    spark: SparkSession, profiles: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load profile text into a table, keeping the last valid line for each user."""
    return write_table(_new_loader(spark, output, strict).profiles(profiles), output)


def load_businesses(
    spark: SparkSession, businesses: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load business text into a table, keeping duplicates."""
    return write_table(
        _new_loader(spark, output, strict).businesses(businesses), output
    )


def load_reviews(
    spark: SparkSession, reviews: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load review text into a table with numeric star ratings, keeping duplicates."""
    return write_table(_new_loader(spark, output, strict).reviews(reviews), output)


def load_reviewers(
    spark: SparkSession, reviewers: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load reviewer ids and names from text into a table, keeping duplicates."""
    return write_table(_new_loader(spark, output, strict).reviewers(reviewers), output)


def validate_delivery(
    spark: SparkSession,
    adjacency: str,
    profiles: str,
    businesses: str,
    reviews: str,
    reviewers: str,
    quarantine: str,
) -> DataFrame:
    """Quarantine invalid lines, partitioned by source, and return each source's valid and rejected line counts."""
    paths = (adjacency, profiles, businesses, reviews, reviewers)
    require_inputs(spark, *paths)
    require_new_outputs(spark, quarantine)
    scans = {
        layout.source: ScannedText(
            spark, path, layout, ScanSpec(layout.columns[:1], where=lit(False))
        )
        for layout, path in zip(layouts.INPUT_LAYOUTS, paths, strict=True)
    }
    rejected_dfs = [
        scan.rejects().withColumn("source", lit(source))
        for source, scan in scans.items()
    ]
    reduce(DataFrame.union, rejected_dfs).write.partitionBy("source").parquet(
        quarantine
    )
    rejected_counts = Counter(
        dict(
            read_rejected_pieces(spark, quarantine)
            .filter("piece = 0")
            .groupBy("source")
            .count()
            .collect()
        )
    )
    totals = [
        (source, scan.line_count() - rejected_counts[source], rejected_counts[source])
        for source, scan in scans.items()
    ]
    for source, valid_count, rejected_count in totals:
        logger.info(
            "%s: %d good and %d rejected lines", source, valid_count, rejected_count
        )
    return spark.createDataFrame(
        totals, "source STRING, good_lines BIGINT, rejected_lines BIGINT"
    )


def export_adjacency(
    spark: SparkSession,
    friend_links: str,
    output: str,
    *,
    split_long_lists: bool = False
) -> None:
    """Export links as adjacency-list text; ``split_long_lists`` splits a high-degree user's list across lines."""
    require_new_outputs(spark, output)
    links = spark.read.parquet(friend_links)
    if split_long_lists:
        reports.write_adjacency(to_adjacency(links, split_long_lists), output)
    else:
        write_list_lines(to_paged_adjacency(links), output)


def export_shared_friends(
    spark: SparkSession, friend_links: str, profiles: str, output: str
) -> None:
    """Export the first name and state of each mutual friend for every pair of linked users."""
    require_new_outputs(spark, output)
    users = get_latest_profiles(spark.read.parquet(profiles))
    reports.write_pair_labels(
        get_mutual_friend_states(spark.read.parquet(friend_links), users), output
    )


def extract_category(
    spark: SparkSession, stored: str, output: str, *, category: str = COLLEGE_CATEGORY
) -> None:
    """Extract a category's businesses, along with their reviews and reviewers, into a separate data directory.

    Review queries run on the extract just as they do on the source tables. Each table is scanned once, and reviews
    and reviewers outside the category are filtered out during that scan.
    """
    require_new_outputs(spark, output)
    businesses, reviews, reviewers = read_tables(
        spark, stored, "businesses", "reviews", "reviewers"
    )
    category_businesses = write_table(
        filter_category(businesses, category), table_path(output, "businesses")
    )
    category_reviews = write_table(
        bloom_semi_join(reviews, category_businesses.select("business_id")),
        table_path(output, "reviews"),
    )
    write_table(
        bloom_semi_join(reviewers, category_reviews.select("user_id")),
        table_path(output, "reviewers"),
    )
    mark_committed(spark, output)


def publish_review_details(
    spark: SparkSession, reviews: str, businesses: str, reviewers: str, output: str
) -> DataFrame:
    """Write a denormalized table of all stored reviews joined with their business and reviewer."""
    require_new_outputs(spark, output)
    return write_table(
        enrich_reviews(*map(spark.read.parquet, (reviews, businesses, reviewers))),
        output,
    )
