"""Filtering and deduplication of business listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kithstar.functions.listings import address_state
from kithstar.operators.rows import count_duplicates
from kithstar.operators.skew import HotKeys

# Default category and address filters for the reports.
COLLEGE_CATEGORY = "Colleges & Universities"
DEFAULT_AREA = "NY"

LISTING_COLUMNS = ["business_id", "full_address", "categories"]


def filter_category(
    businesses: DataFrame, substring: str = COLLEGE_CATEGORY
) -> DataFrame:
    """Return the rows whose categories contain ``substring``, using a literal, case-sensitive match."""
    return businesses.filter(col("categories").contains(substring))


def filter_address(businesses: DataFrame, substring: str = DEFAULT_AREA) -> DataFrame:
    """Return the rows whose address contains ``substring`` (case-sensitive). "NY" also matches "SUNNYVALE"."""
    return businesses.filter(col("full_address").contains(substring))


def get_business_ids(businesses: DataFrame) -> DataFrame:
    """Return the distinct ``business_id`` values."""
    return businesses.select("business_id").distinct()


def get_business_states(businesses: DataFrame) -> DataFrame:
    """Return ``business_id, state`` with the alphabetically first state parsed from its addresses, or null if none."""
    return businesses.groupBy("business_id").agg(
        F.min(address_state("full_address")).alias("state")
    )


def deduplicate_businesses(businesses: DataFrame) -> DataFrame:
    """Return each distinct listing with its number of ``copies`` and the number of distinct ``versions`` of its id."""
    listings = count_duplicates(businesses.select(LISTING_COLUMNS))
    version_counts = listings.groupBy("business_id").agg(expr("count(*) AS versions"))
    return HotKeys.of(businesses, "business_id").join(
        listings, version_counts, "business_id"
    )
