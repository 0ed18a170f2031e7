"""An exact set-similarity join that avoids generating candidate pairs from high-frequency members.

It uses prefix, length and position filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008) and a bitmap filter (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins", 2020).
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.operators.ranking import with_group_position
from kithstar.operators.rows import with_suffix
from kithstar.operators.skew import KeyCounts
from kithstar.operators.sliced_sets import SlicedSets
from kithstar.settings import SLICE_SIZE
from kithstar.sources.scratch import materialize


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    group_size_col: str,
    row_id_col: str,
) -> DataFrame:
    """Join on ``keys``, suffixing the other columns with ``_a`` and ``_b``.

    Both sides must have the key's group size in ``group_size_col``. Large groups are salted into square tiles to spread
    them across tasks.
    """
    num_salts_expr = f"ceil({group_size_col} / {SLICE_SIZE.get(left.sparkSession)})"
    salt_expr = f"pmod(xxhash64({row_id_col}), {num_salts_expr})"
    all_salts_expr = f"explode(sequence(0L, {num_salts_expr} - 1))"
    join_keys = [*keys, "_tile_row", "_tile_column"]
    salted_left = with_suffix(
        left.selectExpr(
            "*", f"{salt_expr} AS _tile_row", f"{all_salts_expr} AS _tile_column"
        ),
        "_a",
        join_keys,
    )
    salted_right = with_suffix(
        right.selectExpr(
            "*", f"{all_salts_expr} AS _tile_row", f"{salt_expr} AS _tile_column"
        ),
        "_b",
        join_keys,
    )
    return salted_left.join(salted_right, join_keys).drop("_tile_row", "_tile_column")


def find_similar_sets(
    sets: SlicedSets, threshold: float, min_shared: int = 1, min_size: int = 1
) -> DataFrame:
    """Return ``owner_a < owner_b, shared, similarity`` for pairs with Jaccard similarity of at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    # Use integer arithmetic so that rounding does not drop pairs exactly at the threshold.
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    prefix_filter = f"owner_count > 1 AND remaining >= {min_shared} AND remaining * {denominator} >= size * {numerator}"
    prefix_entries = materialize(
        _order_members_by_frequency(sets, max(min_size, min_shared)).filter(
            prefix_filter
        )
    )
    overlap_upper_bound = "least(remaining_a, remaining_b, (size_a + size_b - bit_count(bitmap_a ^ bitmap_b)) div 2)"
    candidates = (
        tiled_join(prefix_entries, prefix_entries, ["member"], "owner_count", "owner")
        .filter(
            f"owner_a < owner_b AND {overlap_upper_bound} * {denominator + numerator} >= (size_a + size_b) * {numerator}"
        )
        .filter(f"{overlap_upper_bound} >= {min_shared}")
        .select("owner_a", "owner_b", "size_a", "size_b")
        .distinct()
    )
    return (
        sets.count_shared(candidates, "owner_a", "owner_b", "shared")
        .filter(
            f"shared >= {min_shared} AND shared * {denominator + numerator} >= (size_a + size_b) * {numerator}"
        )
        .selectExpr(
            "owner_a",
            "owner_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def _order_members_by_frequency(sets: SlicedSets, min_size: int) -> DataFrame:
    """Rank each set's members by ascending frequency and add ``remaining``, the suffix length starting at each member.

    The overlap of two sets is at most the smaller ``remaining`` at their first common member.
    """
    entries = sets.entries("owner", "member")
    owner_stats = entries.groupBy("owner").agg(
        expr("count(*) AS size"),
        expr("bit_or(shiftleft(1L, int(pmod(xxhash64(member), 64)))) AS bitmap"),
    )
    with_frequencies = KeyCounts.of(entries, "member", "owner_count").attach(entries)
    with_sizes = sets.hot_owners.join(
        with_frequencies, owner_stats.filter(f"size >= {min_size}"), "owner"
    )
    ranked = with_group_position(
        with_sizes, ["owner"], ["owner_count", "member"], "position", sets.hot_owners
    )
    return ranked.selectExpr(
        "member",
        "owner_count",
        "owner",
        "size",
        "bitmap",
        "size - position AS remaining",
    )
