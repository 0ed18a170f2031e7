"""Friend graph representations: adjacency lists, directed links and unordered pairs.

*Links* are ``user_id, friend_id`` rows, meaning that the user lists the friend. They may contain duplicates, and a null
``friend_id`` represents a user with no friends. A *pair* is ordered numerically so that ``user_a <= user_b``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kithstar.operators.paged_lists import PagedLists, merge_pieces
from kithstar.operators.sliced_sets import SlicedSets

PAIR_COLUMNS = ["user_a", "user_b"]
LINK_COLUMNS = ["user_id", "friend_id"]


def canonical_pair_exprs(left_col: str, right_col: str) -> list[str]:
    """Return SQL expressions that put two ids in canonical order, ``user_a <= user_b``."""
    return [
        f"least({left_col}, {right_col}) AS user_a",
        f"greatest({left_col}, {right_col}) AS user_b",
    ]


def explode_adjacency(adjacency: DataFrame) -> DataFrame:
    """Explode ``user_id, friends`` into one link per array element."""
    return adjacency.selectExpr("user_id", "explode(friends) AS friend_id")


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Return the distinct links with a non-null ``friend_id``."""
    return links.select(LINK_COLUMNS).filter("friend_id IS NOT NULL").distinct()


def symmetrise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return every edge in both directions, preserving the other columns."""
    other_columns = [name for name in edges.columns if name not in (src_col, dst_col)]
    reverse_edge_expr = f"struct({dst_col} AS {src_col}, {src_col} AS {dst_col})"
    return edges.selectExpr(
        f"inline(array(struct({src_col}, {dst_col}), {reverse_edge_expr}))",
        *other_columns,
    )


def get_all_users(links: DataFrame) -> DataFrame:
    """Return the distinct non-null ids from both link columns as ``user_id``."""
    return (
        links.selectExpr("explode(array(user_id, friend_id)) AS user_id")
        .dropna()
        .distinct()
    )


def build_friend_lists(links: DataFrame) -> SlicedSets:
    """Build the set of friend ids for each user."""
    return SlicedSets.of(links, *LINK_COLUMNS)


def _get_empty_friend_lists(links: DataFrame) -> DataFrame:
    return (
        links.filter("friend_id IS NULL")
        .selectExpr("user_id", "CAST(array() AS ARRAY<BIGINT>) AS items")
        .distinct()
    )


def to_adjacency(links: DataFrame, split_long_lists: bool = False) -> DataFrame:
    """Return ``user_id, friends`` with distinct ids in ascending order, or an empty array for users with no friends.

    Each list is deduplicated in parallel slices before being merged into one row. If that row would be too large, set
    ``split_long_lists`` to emit one row per slice; all readers merge the slices again.
    """
    slices = build_friend_lists(links).slices.selectExpr(
        "owner AS user_id", "members AS items"
    )
    if split_long_lists:
        friend_lists = slices.unionByName(
            _get_empty_friend_lists(links).join(
                slices.select("user_id").distinct(), "user_id", "anti"
            )
        )
    else:
        friend_lists = merge_pieces(slices.unionByName(_get_empty_friend_lists(links)))
    return friend_lists.withColumnRenamed("items", "friends")


def to_paged_adjacency(links: DataFrame) -> PagedLists:
    """Return the :func:`to_adjacency` lists keyed by ``user_id``, with hub lists split into sorted pages."""
    friend_lists = build_friend_lists(links)
    slices = friend_lists.slices.selectExpr("owner AS user_id", "members AS items")
    return PagedLists.of(
        slices.unionByName(_get_empty_friend_lists(links)), friend_lists.size_bound
    )


def build_friend_pairs(links: DataFrame) -> DataFrame:
    """Return ``user_a, user_b, listed_by_a, listed_by_b`` for every pair linked in at least one direction."""
    return (
        links.filter("friend_id IS NOT NULL")
        .selectExpr(*canonical_pair_exprs(*LINK_COLUMNS), "user_id")
        .groupBy(PAIR_COLUMNS)
        .agg(
            expr("bool_or(user_id = user_a) AS listed_by_a"),
            expr("bool_or(user_id = user_b) AS listed_by_b"),
        )
    )


def filter_pair(links: DataFrame, user1: int, user2: int) -> DataFrame:
    """Return the links between two users, in either direction."""
    user_col = col("user_id")
    friend_col = col("friend_id")
    return links.filter(
        ((user_col == user1) & (friend_col == user2))
        | ((user_col == user2) & (friend_col == user1))
    )


def explode_pair_members(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows, adding ``side`` (0 for ``user_a``, 1 for ``user_b``) and its ``user_id``."""
    return pairs.selectExpr("*", "posexplode(array(user_a, user_b)) AS (side, user_id)")


def get_requested_pairs(requests: DataFrame) -> DataFrame:
    """Return ``request_id, user_a, user_b`` for requests where both user ids are non-null."""
    return requests.dropna(subset=["user1", "user2"]).selectExpr(
        "request_id", *canonical_pair_exprs("user1", "user2")
    )


def diff_links(stored_links: DataFrame, incoming_links: DataFrame) -> DataFrame:
    """Return the links present in only one of the two graphs, with ``outcome`` set to 'added' or 'removed'."""
    tagged = stored_links.selectExpr(*LINK_COLUMNS, "false AS is_new").unionByName(
        incoming_links.selectExpr(*LINK_COLUMNS, "true AS is_new")
    )
    return (
        tagged.filter("friend_id IS NOT NULL")
        .groupBy(LINK_COLUMNS)
        .agg(
            expr("bool_or(is_new) AS delivered"), expr("bool_or(NOT is_new) AS stored")
        )
        .filter("delivered <> stored")
        .selectExpr(*LINK_COLUMNS, "if(delivered, 'added', 'removed') AS outcome")
    )
