"""Streaming jobs over reviews. Businesses and reviewers are snapshotted on each job's first start."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from kithstar import schemas
from kithstar.functions.dates import utc_week
from kithstar.operators.businesses import (
    DEFAULT_AREA,
    COLLEGE_CATEGORY,
    LISTING_COLUMNS,
    get_business_ids,
    get_business_states,
    filter_address,
    filter_category,
)
from kithstar.operators.ranking import get_top_k_rows
from kithstar.operators.ratings import RATING_SORT_ORDER, compute_avg_business_rating
from kithstar.operators.reviews import get_reviewer_names, filter_valid_reviews
from kithstar.operators.rows import sorts_after, get_latest_rows, with_suffix
from kithstar.operators.skew import size_aware_join, lookup, salted_join
from kithstar.sources import layouts
from kithstar.sources.folders import list_committed_subfolders, is_committed, write_once
from kithstar.sources.scratch import materialize, snapshot
from kithstar.streaming.job import StreamJob

LOW_STARS = 2
SALTS = 64


def _read_batches(
    spark: SparkSession, folder: str, names: list[str], schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{folder}/{name}" for name in names])


class ReviewIngest(StreamJob):
    """Parses a stream of ``line_no, line`` into a typed table, keeping each review's highest-numbered valid line."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, line_no BIGINT"
        self.reviews = self.table("reviews", schema, "review_id")
        self.quarantine = self.table(
            "quarantine", "line_no BIGINT, reason STRING, line STRING", "line_no"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Each invalid line gets its own grouping key, so both tables share one pass and one checkpoint.
        parsed = layouts.REVIEWS.parse(stream).withColumn(
            "bad_line_no", expr("if(reason IS NULL, NULL, line_no)")
        )
        return get_latest_rows(parsed, ["review_id", "bad_line_no"], ["line_no"]).drop(
            "bad_line_no"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.commit(
            batch_id,
            batch.filter("reason IS NOT NULL").select("line_no", "reason", "line"),
        )
        self.reviews.commit(
            batch_id, batch.filter("reason IS NULL").drop("reason", "line")
        )

    def result(self) -> DataFrame:
        return self.reviews.read()


class BusinessRatings(StreamJob):
    """Maintains each business's average rating, counting only the latest vote from each reviewer."""

    VOTER = ("user_id", "business_id")
    VOTE_ORDER = ("reviewed_at", "stars")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        votes_schema = (
            "business_id STRING, user_id STRING, reviewed_at TIMESTAMP, stars DOUBLE"
        )
        self.votes = self.table("votes", votes_schema, *self.VOTER)
        self.totals = self.table(
            "ratings",
            "business_id STRING, reviewer_count BIGINT, star_sum DOUBLE",
            "business_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_reviews(stream, "user_id", "reviewed_at").select(
            *self.VOTER, *self.VOTE_ORDER
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_votes = self.votes.read(
            batch_id - 1, matching=batch.select(*self.VOTER)
        )
        upserts = materialize(
            get_latest_rows(batch, self.VOTER, self.VOTE_ORDER)
            .join(
                with_suffix(previous_votes, "_old", self.VOTER),
                list(self.VOTER),
                "left",
            )
            .filter(sorts_after(self.VOTE_ORDER, "_old"))
        )
        deltas = upserts.groupBy("business_id").agg(
            expr("count_if(stars_old IS NULL) AS reviewer_count"),
            expr("sum(stars - coalesce(stars_old, 0)) AS star_sum"),
        )
        self.votes.commit(batch_id, upserts.select(batch.columns))
        self.totals.commit(batch_id, self.totals.plus(deltas, batch_id - 1))

    def result(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "business_id", "reviewer_count", "star_sum / reviewer_count AS avg_stars"
        )


class CategoryReviewFeed(StreamJob):
    """Appends a category's deduplicated reviews by known reviewers, with their names, to the ``feed`` folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        businesses: DataFrame,
        reviewers: DataFrame,
        category: str = COLLEGE_CATEGORY,
    ) -> None:
        super().__init__(spark, folder)
        self.feed = f"{folder}/feed"
        self.in_category = self.fixed_table(
            "businesses", get_business_ids(filter_category(businesses, category))
        )
        self.names = self.fixed_table("names", get_reviewer_names(reviewers))

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Filter by category first to limit state. A stream cannot be sampled for hot keys, so salt every key.
        salted = stream.dropna(subset=["user_id", "business_id"]).selectExpr(
            "*", f"pmod(hash(*), {SALTS}) AS salt"
        )
        join_keys = self.in_category.selectExpr(
            "business_id", f"explode(sequence(0, {SALTS - 1})) AS salt"
        )
        reviews = size_aware_join(
            salted,
            join_keys,
            join_keys.columns,
            "semi",
            SALTS * self.in_category.count(),
        )
        return reviews.select(stream.columns).dropDuplicates()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        names = lookup(self.names, batch.select("user_id"))
        enriched = salted_join(batch, names, "user_id").select(*batch.columns, "name")
        write_once(
            self.spark, f"{self.feed}/batch={batch_id:012d}", enriched.write.parquet
        )

    def result(self) -> DataFrame:
        batches = list_committed_subfolders(self.spark, self.feed)
        return _read_batches(
            self.spark, self.feed, batches, f"{schemas.REVIEWS}, name STRING"
        )


class LowestRatedPublisher(StreamJob):
    """Publishes the ``k`` lowest-rated listings of an area after each batch, as a new folder under ``lists``.

    The job keeps a shortlist of the lowest-rated businesses, sized well above ``k``, and updates it incrementally.
    The full ratings table is rescanned only when rising ratings leave fewer than ``k`` businesses on the shortlist.
    """

    output_mode = "update"

    ORDER = ("avg_stars", "business_id")
    SHORTLISTED_PER_PLACE = 50

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        businesses: DataFrame,
        address_contains: str = DEFAULT_AREA,
        k: int = 20,
    ) -> None:
        super().__init__(spark, folder)
        self.lists, self.k = f"{folder}/lists", k
        area_listings = (
            filter_address(businesses, address_contains)
            .select(LISTING_COLUMNS)
            .distinct()
        )
        self.listings = self.fixed_table("listings", area_listings)
        self.ratings = self.table(
            "ratings",
            "business_id STRING, review_count BIGINT, avg_stars DOUBLE",
            "business_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_avg_business_rating(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        area_business_ids = get_business_ids(
            lookup(self.listings, batch.select("business_id"))
        )
        self.ratings.commit(
            batch_id, batch.join(area_business_ids, "business_id", "semi")
        )
        # Every rated business has a listing, so the bottom k listings belong to the bottom k business IDs.
        lowest_ids = materialize(
            self._shortlist(batch_id).orderBy(*self.ORDER).limit(self.k)
        )
        listings = lookup(self.listings, lowest_ids.select("business_id"))
        candidates = size_aware_join(
            listings, lowest_ids, "business_id", "inner", self.k
        )
        lowest_rated = get_top_k_rows(candidates, RATING_SORT_ORDER, self.k)
        write_once(
            self.spark,
            f"{self.lists}/batch={batch_id:012d}",
            lowest_rated.write.parquet,
        )

    def _shortlist(self, batch_id: int) -> DataFrame:
        """Save and return the batch's shortlist: a contiguous prefix of the ranking, at least ``k`` rows if available."""
        previous_path, current_path = (
            f"{self.folder}/shortlists/{version:012d}"
            for version in (batch_id - 1, batch_id)
        )
        reader = self.spark.read.schema("avg_stars DOUBLE, business_id STRING")

        def write_shortlist(output_path: str) -> None:
            updated = None
            if is_committed(self.spark, previous_path):
                updated = snapshot(
                    self._still_lowest(
                        reader.parquet(previous_path), self.ratings.changes(batch_id)
                    )
                )
            candidates = (
                updated.frame
                if updated and updated.rows >= self.k
                else self.ratings.read(batch_id)
            )
            ranked = candidates.select(*self.ORDER).orderBy(*self.ORDER)
            ranked.limit(self.SHORTLISTED_PER_PLACE * self.k).write.parquet(output_path)

        return reader.parquet(write_once(self.spark, current_path, write_shortlist))

    def _still_lowest(
        self, previous_shortlist: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Return all businesses that now sort at or before the last entry of ``previous_shortlist``."""
        changed_ratings = changes.select(*self.ORDER)
        cutoff_stars, cutoff_id = previous_shortlist.agg(
            F.max(struct(*self.ORDER))
        ).first()[0] or (None, None)
        tie_condition = (col("avg_stars") == cutoff_stars) & (
            col("business_id") <= cutoff_id
        )
        within_cutoff = changed_ratings.filter(
            (col("avg_stars") < cutoff_stars) | tie_condition
        )
        return previous_shortlist.join(
            changed_ratings, "business_id", "anti"
        ).unionByName(within_cutoff)

    def result(self) -> DataFrame:
        latest_batch = list_committed_subfolders(self.spark, self.lists)[-1:]
        schema = f"position BIGINT, {schemas.BUSINESSES}, avg_stars DOUBLE"
        return _read_batches(self.spark, self.lists, latest_batch, schema).orderBy(
            "position"
        )


class WeeklyRatings(StreamJob):
    """Maintains review count, average rating and low-rating count per state and UTC week, including late reviews."""

    def __init__(self, spark: SparkSession, folder: str, businesses: DataFrame) -> None:
        super().__init__(spark, folder)
        self.states = self.fixed_table(
            "states", get_business_states(businesses).filter("state IS NOT NULL")
        )
        schema = "state STRING, week_start DATE, review_count BIGINT, star_sum DOUBLE, low_count BIGINT"
        self.weeks = self.table("weeks", schema, "state", "week_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        week_start = utc_week("reviewed_at").alias("week_start")
        return filter_valid_reviews(stream, "reviewed_at").select(
            "business_id", week_start, "stars"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deltas = (
            salted_join(
                batch,
                lookup(self.states, batch.select("business_id")),
                "business_id",
                "left",
            )
            .groupBy(expr("coalesce(state, 'unknown') AS state"), "week_start")
            .agg(
                expr("count(*) AS review_count"),
                expr("sum(stars) AS star_sum"),
                expr(f"count_if(stars <= {LOW_STARS}) AS low_count"),
            )
        )
        self.weeks.commit(batch_id, self.weeks.plus(materialize(deltas), batch_id - 1))

    def result(self) -> DataFrame:
        avg_stars_expr = "star_sum / review_count AS avg_stars"
        return self.weeks.read().selectExpr(
            "state", "week_start", "review_count", avg_stars_expr, "low_count"
        )
