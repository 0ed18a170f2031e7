"""Reviewer segmentation by review count, mean rating and rating spread."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kithstar.models import UNBOUNDED_MAX_ITER
from kithstar.operators.reviews import filter_valid_reviews
from kithstar.operators.rows import count_duplicates
from kithstar.sources.scratch import materialize, snapshot

FEATURES = ("activity", "avg_stars", "spread")

# A feature with a standard deviation below this is constant apart from rounding error.
MIN_STDDEV = 1e-6


def segment_reviewers(
    reviews: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return ``user_id, review_count, avg_stars, segment`` from k-means on the three standardised features.

    Most reviewers have few reviews, so many have identical feature vectors. The model trains on the distinct
    points, weighted by reviewer count, which gives the same centroids from far fewer rows.
    """
    variance_expr = "greatest(0, avg(stars * stars) - pow(avg(stars), 2))"
    reviewer_stats = snapshot(
        filter_valid_reviews(reviews, "user_id")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS review_count"),
            expr("avg(stars) AS avg_stars"),
            expr("ln(count(*)) AS activity"),
            expr(f"sqrt({variance_expr}) AS spread"),
        ),
        **{f"mean_{name}": f"avg({name})" for name in FEATURES},
        **{f"deviation_{name}": f"stddev_pop({name})" for name in FEATURES},
    )
    output_columns = ["user_id", "review_count", "avg_stars", "segment"]
    if not reviewer_stats.rows:
        return reviewer_stats.frame.withColumn("segment", lit(0)).select(output_columns)

    def standardise(name: str) -> str:
        mean = reviewer_stats.metrics[f"mean_{name}"]
        stddev = reviewer_stats.metrics[f"deviation_{name}"]
        return f"({name} - {mean!r}D) / {stddev!r}D" if stddev > MIN_STDDEV else "0D"

    features = array_to_vector(expr(f"array({', '.join(map(standardise, FEATURES))})"))
    weighted_points = materialize(
        count_duplicates(reviewer_stats.frame.select(*FEATURES), "weight")
    ).withColumn("features", features)
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=UNBOUNDED_MAX_ITER,
        solver="row",
        weightCol="weight",
    )
    model = k_means.setPredictionCol("segment").fit(weighted_points)
    return model.transform(
        reviewer_stats.frame.withColumn("features", features)
    ).select(output_columns)
