"""Sorted lists of arbitrary length, split into pages to bound the size of each array."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.operators.skew import HotKeys
from kithstar.operators.sparse import split_duplicate_candidates
from kithstar.settings import PAGE_ITEMS
from kithstar.sources.scratch import materialize, snapshot


@dataclass(frozen=True)
class PagedLists:
    """One ascending list per key. ``short`` has one row (keys and ``items``) per list of up to ``PAGE_ITEMS`` items.

    ``pages`` holds longer lists as rows of keys, ``page`` and up to ``PAGE_ITEMS`` ``items``, or is None if there are
    none. Page numbers follow item order, but are not consecutive.
    """

    keys: Sequence[str]
    short: DataFrame
    pages: DataFrame | None = None

    @classmethod
    def of(cls, chunks: DataFrame, max_length: int | None = None) -> "PagedLists":
        """Build lists from rows of non-null keys and ``items`` arrays, with any number of unordered chunks per list.

        List lengths are computed before merging, unless the upper bound ``max_length`` shows that all fit on one page.
        When lengths are computed, a short list that consists of a single chunk is never shuffled.
        """
        keys = chunks.drop("items").columns
        page_size = PAGE_ITEMS.get(chunks.sparkSession)
        if max_length is not None and max_length <= page_size:
            return cls(keys, merge_pieces(chunks))
        chunks_snapshot = snapshot(chunks, item_count="coalesce(sum(size(items)), 0)")
        if chunks_snapshot.metrics["item_count"] <= page_size:
            return cls(keys, merge_pieces(chunks_snapshot.frame))
        duplicate_candidates, single_chunks = split_duplicate_candidates(
            chunks_snapshot.frame, keys
        )
        complete_lists = single_chunks.filter(f"size(items) <= {page_size}").selectExpr(
            *keys, "sort_array(items) AS items"
        )
        remaining_chunks = materialize(
            duplicate_candidates.union(
                single_chunks.filter(f"(size(items) <= {page_size}) IS NOT TRUE")
            )
        )
        lengths = remaining_chunks.groupBy(keys).agg(expr("sum(size(items)) AS length"))
        oversized_keys = snapshot(
            lengths.filter(f"length > {page_size}"), longest="max(length)"
        )
        if not oversized_keys.rows:
            return cls(keys, merge_pieces(remaining_chunks).union(complete_lists))
        hot_keys = HotKeys.from_counts(
            oversized_keys.frame, oversized_keys.metrics["longest"]
        )
        short_list_chunks, long_list_chunks = (
            hot_keys.join(
                remaining_chunks,
                oversized_keys.frame.select(keys),
                keys,
                how,
                oversized_keys.rows,
            )
            for how in ("anti", "semi")
        )
        return cls(
            keys,
            merge_pieces(short_list_chunks).union(complete_lists),
            _sort_into_pages(long_list_chunks, keys, page_size),
        )

    def whole(self, output_col: str) -> DataFrame:
        """Return the keys and each list as a single array, for callers that cannot consume pages."""
        lists = (
            self.short
            if self.pages is None
            else self.short.unionByName(merge_pieces(self.pages.drop("page")))
        )
        return lists.withColumnRenamed("items", output_col)


def merge_pieces(chunks: DataFrame) -> DataFrame:
    """Group by all columns except ``items`` and merge each group's arrays in ascending order."""
    return chunks.groupBy(chunks.drop("items").columns).agg(
        expr("sort_array(flatten(collect_list(items))) AS items")
    )


def _sort_into_pages(
    chunks: DataFrame, keys: Sequence[str], page_size: int
) -> DataFrame:
    """Paginate lists with a distributed sort, materialized because recomputing it would resample the range bounds."""
    sorted_items = chunks.selectExpr(*keys, "explode(items) AS item").orderBy(
        *keys, "item"
    )
    paged_items = materialize(
        sorted_items.withColumn(
            "page", expr(f"monotonically_increasing_id() div {page_size}")
        )
    )
    return paged_items.groupBy(*keys, "page").agg(
        expr("sort_array(collect_list(item)) AS items")
    )
