"""Report jobs over raw business, review and reviewer text.

Inputs are files or directories. Each job fails if its output directory exists, quarantines incomplete or unparsable
lines in ``<output>.rejected``, fails on them if ``strict`` is set, and returns the report as a typed DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithstar.operators import ratings
from kithstar.operators import reviews as review_joins
from kithstar.operators.businesses import DEFAULT_AREA, COLLEGE_CATEGORY
from kithstar.sources import reports
from kithstar.sources.delivery import ScanSpec, TextLoader
from kithstar.sources.folders import require_inputs, require_new_outputs
from kithstar.sources.scratch import materialize


def category_reviewer_ratings(
    spark: SparkSession,
    businesses: str,
    reviews: str,
    reviewers: str,
    output: str,
    *,
    category: str = COLLEGE_CATEGORY,
    strict: bool = False,
) -> DataFrame:
    """Report the reviewers of businesses in ``category`` and the ratings they gave."""
    require_inputs(spark, businesses, reviews, reviewers)
    require_new_outputs(spark, output)
    with TextLoader.overlapping(spark, output, strict) as loader:
        businesses_df = loader.businesses(
            businesses,
            ScanSpec(
                ["business_id", "categories"], col("categories").contains(category)
            ),
        )
        reviews_df = loader.reviews(
            reviews,
            ScanSpec(
                ["user_id", "business_id", "stars"],
                among=businesses_df.select("business_id"),
            ),
        )
        reviewers_df = loader.reviewers(
            reviewers, ScanSpec(among=reviews_df.select("user_id"))
        )
        report_df = review_joins.category_reviewer_ratings(
            businesses_df, reviews_df, reviewers_df, category
        )
    reports.write_reviewer_ratings(report_df, output)
    return report_df


def lowest_rated_businesses(
    spark: SparkSession,
    businesses: str,
    reviews: str,
    output: str,
    *,
    address_contains: str = DEFAULT_AREA,
    k: int = 20,
    strict: bool = False,
) -> DataFrame:
    """Report the ``k`` businesses with the lowest average rating whose address contains the given substring."""
    require_inputs(spark, businesses, reviews)
    require_new_outputs(spark, output)
    with TextLoader.overlapping(spark, output, strict) as loader:
        businesses_df = loader.businesses(
            businesses, ScanSpec(where=col("full_address").contains(address_contains))
        )
        reviews_df = loader.reviews(
            reviews,
            ScanSpec(
                ["business_id", "stars"], among=businesses_df.select("business_id")
            ),
        )
        lowest_rated_df = ratings.lowest_rated_businesses(
            businesses_df, reviews_df, address_contains, k
        )
        report_df = materialize(lowest_rated_df).orderBy("position")
    reports.write_rated_businesses(report_df, output)
    return report_df
