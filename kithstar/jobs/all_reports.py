"""Restartable batch job that builds all eight reports from one set of text inputs."""

import dataclasses
import json
import logging
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kithstar.jobs.friend_reports import missing_profile_policy
from kithstar.operators import friend_ages, mutual, ratings
from kithstar.operators.businesses import DEFAULT_AREA, COLLEGE_CATEGORY
from kithstar.operators.reviews import category_reviewer_ratings
from kithstar.sources import reports
from kithstar.sources.delivery import ScanSpec, TextLoader
from kithstar.sources.folders import require_inputs, write_once
from kithstar.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

REPORTS = (
    "mutual_friend_lists",
    "mutual_friend_counts",
    "top_mutual_pairs",
    "top_pairs_with_profiles",
    "pair_mutual_friend_states",
    "top_avg_friend_age",
    "category_reviewer_ratings",
    "lowest_rated_businesses",
)


@dataclass(frozen=True)
class RunArguments:
    """All arguments that determine the content of the reports."""

    adjacency: str
    profiles: str
    businesses: str
    reviews: str
    reviewers: str
    user1: int
    user2: int
    category: str
    address_contains: str
    as_of: date | None
    strict: bool = False


def run_all_reports(
    spark: SparkSession,
    adjacency: str,
    profiles: str,
    businesses: str,
    reviews: str,
    reviewers: str,
    output: str,
    user1: int,
    user2: int,
    *,
    category: str = COLLEGE_CATEGORY,
    address_contains: str = DEFAULT_AREA,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each of the eight reports to its own folder under ``output``, and return their ``line_count``.

    Rerunning with the same arguments skips completed reports and rebuilds the others. If a report fails, the rest are
    still attempted, and all failures are then raised as an ``ExceptionGroup``.
    """
    if not all(
        isinstance(user, int) and -(2**63) <= user < 2**63 for user in (user1, user2)
    ):
        raise ValueError(
            f"user ids must be 64-bit integers, not {user1!r} and {user2!r}"
        )
    inputs = (adjacency, profiles, businesses, reviews, reviewers)
    require_inputs(spark, *inputs)
    requested = RunArguments(
        *inputs, user1, user2, category, address_contains, as_of, strict
    )
    arguments = _pin_arguments(spark, output, requested)

    runner = _ReportRunner(
        TextLoader(spark, f"{output}/_rejected", strict), arguments, output
    )
    failures = {}
    with scratch_scope():
        for name in REPORTS:
            try:
                runner.finished(name)
            except Exception as exc:
                logger.error("report %s failed: %s", name, exc)
                failures[name] = exc
    if failures:
        raise ExceptionGroup(
            f"reports failed: {', '.join(failures)}", list(failures.values())
        )
    counts = [
        spark.read.text(f"{output}/{name}").selectExpr(f"'{name}'", "count(*)")
        for name in REPORTS
    ]
    return reduce(DataFrame.union, counts).toDF("report", "line_count")


def _pin_arguments(
    spark: SparkSession, output: str, requested: RunArguments
) -> RunArguments:
    """Persist the first run's arguments, so that a restart must use the same inputs and ``as_of`` date."""
    resolved = dataclasses.replace(requested, as_of=requested.as_of or date.today())
    record = spark.range(1, numPartitions=1).select(
        lit(json.dumps(dataclasses.asdict(resolved), default=str))
    )
    folder = write_once(spark, f"{output}/stages/arguments", record.write.text)
    saved = json.loads(spark.read.text(folder).first().value)
    pinned = RunArguments(**{**saved, "as_of": date.fromisoformat(saved["as_of"])})
    if dataclasses.replace(requested, as_of=requested.as_of or pinned.as_of) != pinned:
        raise ValueError(f"{output} was started with other arguments: {pinned}")
    return pinned


@dataclass
class _ReportRunner:
    """Builds reports and stages, one method each. Inputs are loaded lazily, at most once, for unfinished reports."""

    loader: TextLoader
    arguments: RunArguments
    output: str
    failures: dict[str, Exception] = dataclasses.field(default_factory=dict)

    def finished(self, name: str) -> str:
        """Return the folder of a report or stage, writing it first if needed. Failures are cached and not retried."""
        if name in self.failures:
            raise self.failures[name]
        folder = (
            f"{self.output}/{name}"
            if name in REPORTS
            else f"{self.output}/stages/{name}"
        )
        try:
            return write_once(self.loader.spark, folder, getattr(self, name))
        except Exception as exc:
            self.failures[name] = exc
            raise

    @cached_property
    def links(self) -> DataFrame:
        return self.loader.links(self.arguments.adjacency)

    @cached_property
    def listed_pairs(self) -> mutual.ListedPairs:
        return mutual.ListedPairs.of(self.links)

    @cached_property
    def profiles(self) -> DataFrame:
        return materialize(self.loader.profiles(self.arguments.profiles))

    @cached_property
    def businesses(self) -> DataFrame:
        in_category = col("categories").contains(self.arguments.category)
        in_area = col("full_address").contains(self.arguments.address_contains)
        return self.loader.businesses(
            self.arguments.businesses, ScanSpec(where=in_category | in_area)
        )

    @cached_property
    def reviews(self) -> DataFrame:
        scan_spec = ScanSpec(
            ["user_id", "business_id", "stars"],
            among=self.businesses.select("business_id"),
        )
        return self.loader.reviews(self.arguments.reviews, scan_spec)

    @cached_property
    def pair_counts(self) -> DataFrame:
        return reports.read_pair_counts(
            self.loader.spark, self.finished("mutual_friend_counts")
        )

    def mutual_friend_lists(self, folder: str) -> None:
        reports.write_pair_lists(
            mutual.compute_paged_mutual_friends(self.listed_pairs), folder
        )

    def mutual_friend_counts(self, folder: str) -> None:
        reports.write_pair_counts(
            mutual.mutual_friend_counts(self.listed_pairs), folder
        )

    def top_mutual_pairs(self, folder: str) -> None:
        reports.write_pair_counts(
            mutual.get_top_pairs(self.pair_counts).orderBy("position"), folder
        )

    def top_pairs_with_profiles(self, folder: str) -> None:
        top_pairs = mutual.top_pairs_with_profiles(
            self.pair_counts, self.profiles, as_of=self.arguments.as_of
        )
        reports.write_pair_profiles(top_pairs, folder)

    def pair_mutual_friend_states(self, folder: str) -> None:
        states = mutual.pair_mutual_friend_states(
            self.links, self.profiles, self.arguments.user1, self.arguments.user2
        )
        reports.write_pair_labels(states, folder)

    def avg_friend_age(self, folder: str) -> None:
        policy = missing_profile_policy(self.loader.strict)
        avg_ages = friend_ages.avg_friend_age(
            self.links, self.profiles, self.arguments.as_of, policy
        )
        reports.write_friend_ages(avg_ages, folder)

    def top_avg_friend_age(self, folder: str) -> None:
        avg_ages = reports.read_friend_ages(
            self.loader.spark, self.finished("avg_friend_age")
        )
        policy = missing_profile_policy(self.loader.strict)
        top_users = friend_ages.top_avg_friend_age(
            avg_ages, self.profiles, missing_profile=policy
        )
        reports.write_user_addresses(top_users, folder)

    def category_reviewer_ratings(self, folder: str) -> None:
        reviewers = self.loader.reviewers(
            self.arguments.reviewers, ScanSpec(among=self.reviews.select("user_id"))
        )
        reviewer_ratings = category_reviewer_ratings(
            self.businesses, self.reviews, reviewers, self.arguments.category
        )
        reports.write_reviewer_ratings(reviewer_ratings, folder)

    def lowest_rated_businesses(self, folder: str) -> None:
        lowest_rated = ratings.lowest_rated_businesses(
            self.businesses, self.reviews, self.arguments.address_contains
        )
        reports.write_rated_businesses(lowest_rated.orderBy("position"), folder)
