"""PageRank over directed links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kithstar.operators.fixed_point import solve_fixed_point
from kithstar.operators.links import get_all_users, build_friend_lists
from kithstar.operators.skew import RepeatedJoin
from kithstar.sources.scratch import snapshot

# For size estimates: the number of ids in an array that take as much space as one narrow row.
IDS_PER_ROW = 4


def user_pagerank(
    links: DataFrame, damping: float = 0.85, relative_error: float = 0.001
) -> DataFrame:
    """Return ``user_id, score`` for every id in ``links``. Scores sum to 1, and each is within ``relative_error``.

    PageRank is proportional to the solution of ``value = 1 + damping * inflow``, so dangling nodes need no separate
    pass. If no residual of that equation exceeds e, every value is within a factor of 1 +/- e of the solution;
    normalising the values to sum to 1 can double that error.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    adjacency_lists = build_friend_lists(links.filter("user_id <> friend_id"))
    users = get_all_users(links).join(
        adjacency_lists.sizes("user_id", "listed"), "user_id", "left"
    )
    initial_ranks = snapshot(users.withColumn("value", lit(1 / (1 - damping))))
    slices = adjacency_lists.slices.selectExpr("owner AS user_id", "members")
    out_links = RepeatedJoin(
        slices,
        "user_id",
        adjacency_lists.hot_owners,
        initial_ranks.rows + adjacency_lists.member_count // IDS_PER_ROW,
    )

    def compute_inflow(ranks: DataFrame) -> DataFrame:
        shares = out_links.join(
            ranks.selectExpr("user_id", "value / listed AS share"), initial_ranks.rows
        )
        contributions = shares.selectExpr("explode(members) AS user_id", "share")
        return contributions.groupBy("user_id").agg(expr("sum(share) AS inflow"))

    with out_links:
        solution = solve_fixed_point(
            initial_ranks.frame,
            compute_inflow,
            update=f"1 + {damping!r}D * coalesce(inflow, 0)",
            error_scale="1",
            tolerance=relative_error / (2 + relative_error),
        )
    (total,) = solution.agg(F.sum("value")).first()
    return solution.select("user_id", (col("value") / (total or 1.0)).alias("score"))
