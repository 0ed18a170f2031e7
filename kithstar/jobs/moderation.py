"""Review moderation: unpublish reviews flagged as fake, and restore them when the verdict is overturned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kithstar import schemas
from kithstar.operators.changes import get_latest_reviews
from kithstar.operators.reviews import FINITE_STARS
from kithstar.operators.skew import salted_join
from kithstar.sources.folders import (
    list_committed_subfolders,
    mark_committed,
    require_inputs,
    write_once,
)
from kithstar.sources.scratch import Snapshot, snapshot


def latest_moderation_output(spark: SparkSession, output: str) -> str | None:
    """Return the latest directory committed by :func:`apply_review_verdicts` under ``output``, or ``None``."""
    return max(
        (f"{output}/{name}" for name in list_committed_subfolders(spark, output)),
        default=None,
    )


def apply_review_verdicts(
    spark: SparkSession, reviews: str, verdicts: str, output: str
) -> DataFrame:
    """Publish the reviews not currently flagged as fake, and return the rating change for each business.

    For each review, the decided verdict with the highest id takes effect. Verdicts from previous runs into ``output``
    are carried forward, so they can arrive in any order and across any number of runs. Results go to a new directory,
    which :func:`latest_moderation_output` returns once it is committed. It contains the tables ``published``,
    ``removed`` (each review with its effective verdict), ``ignored`` (undecided verdicts and verdicts for unknown
    reviews), ``verdicts`` and ``ratings``. A run with no new verdicts and no changed reviews writes nothing.
    """
    require_inputs(spark, reviews, verdicts)
    previous_output = latest_moderation_output(spark, output)
    verdict_paths = (
        [verdicts, f"{previous_output}/verdicts"] if previous_output else [verdicts]
    )
    all_verdicts = _with_digest(
        spark.read.schema(schemas.REVIEW_VERDICTS).parquet(*verdict_paths).distinct()
    )
    latest_reviews = get_latest_reviews(
        spark.read.schema(schemas.REVIEWS).parquet(reviews)
    )
    moderated = _with_digest(
        latest_reviews.join(
            _resolve_verdicts(all_verdicts.frame), "review_id", "left"
        ).fillna(False, ["is_fake", "accused"])
    )

    def publish(path: str) -> None:
        tables = {
            "verdicts": all_verdicts.frame,
            "published": moderated.frame.filter("NOT is_fake").select(
                latest_reviews.columns
            ),
            "removed": moderated.frame.filter("is_fake").select(
                *latest_reviews.columns, "verdict_id", "decided_at"
            ),
            "ignored": _get_ignored_verdicts(all_verdicts.frame, moderated.frame),
            "ratings": _rating_changes(moderated.frame),
        }
        for name, df in tables.items():
            df.write.parquet(f"{path}/{name}")
        mark_committed(spark, path)

    content_hash = f"{all_verdicts.metrics['digest']}-{moderated.metrics['digest']}"
    if not (previous_output or "").endswith(f"-{content_hash}"):
        version = (
            int(previous_output.rpartition("/")[2].partition("-")[0]) + 1
            if previous_output
            else 0
        )
        write_once(spark, f"{output}/{version:012d}-{content_hash}", publish)
    return spark.read.parquet(f"{latest_moderation_output(spark, output)}/ratings")


def _with_digest(distinct_df: DataFrame) -> Snapshot:
    """Snapshot distinct rows with a content hash. Spark's hash skips nulls, so null indicators are hashed too."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in distinct_df.columns)
    return snapshot(
        distinct_df, digest=f"hex(coalesce(bit_xor(xxhash64({hash_args})), 0))"
    )


def _resolve_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return each review's effective verdict, and whether any verdict flagged it as fake (``accused``)."""
    latest_verdict = expr("max(struct(verdict_id, is_fake, decided_at)) AS deciding")
    by_review = verdicts.filter("is_fake IS NOT NULL").groupBy("review_id")
    resolved = by_review.agg(latest_verdict, expr("bool_or(is_fake) AS accused"))
    return resolved.select("review_id", "deciding.*", "accused")


def _get_ignored_verdicts(verdicts: DataFrame, moderated: DataFrame) -> DataFrame:
    decided_review_ids = moderated.filter("verdict_id IS NOT NULL").select("review_id")
    unmatched = salted_join(
        verdicts.filter("is_fake IS NOT NULL"), decided_review_ids, "review_id", "anti"
    )
    ignored = verdicts.filter("is_fake IS NULL").unionByName(unmatched)
    return ignored.withColumn(
        "reason", expr("if(is_fake IS NULL, 'undecided', 'unknown_review')")
    )


def _rating_changes(moderated: DataFrame) -> DataFrame:
    return (
        moderated.filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            expr("count_if(NOT is_fake) AS published_count"),
            expr("count_if(is_fake) AS removed_count"),
            expr("count_if(accused AND NOT is_fake) AS restored_count"),
            expr(f"avg(stars) FILTER (WHERE {FINITE_STARS}) AS avg_stars_before"),
            expr(
                f"avg(stars) FILTER (WHERE {FINITE_STARS} AND NOT is_fake) AS avg_stars_after"
            ),
        )
    )
