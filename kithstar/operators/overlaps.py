"""Exact top-k set overlap search that avoids a self-join on high-frequency members.

Each set is identified by its owner. Overlaps on low-frequency members are counted by enumerating owner pairs. A *hub*
member has too many owners for that, so owners with a common subset of hubs are grouped into a *class*. They overlap
equally on those hubs and ties go to the lower id, so only the first few owners of a class can be in any top k.
Single-hub classes are refined into classes of two, three and more hubs while that is cheaper than enumerating pairs.

An owner with h hubs therefore costs the lesser of about 2^h classes and the number of distinct hub sets that overlap
its own. With a few hubs per owner, the work is linear in the number of owners. If many owners each have a distinct set
of twenty or more hubs, most of their pairs are compared, since none can be pruned without counting the overlap.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from kithstar.operators.ranking import with_group_position, with_position
from kithstar.operators.rows import explode_range
from kithstar.operators.skew import HotKeys, KeyCounts
from kithstar.operators.sliced_sets import SlicedSets
from kithstar.settings import HUB_SIZE, SLICE_SIZE
from kithstar.sources.scratch import union_snapshots, materialize, snapshot

# Co-occurrence arrays are far smaller than the hash table that aggregates them, so size tasks by count, not bytes.
COOCCURRENCES_PER_TASK = 500_000
MAX_TASKS = 200_000

CandidateFilter = Callable[[DataFrame], DataFrame]


def find_top_overlaps(
    entries: DataFrame,
    k: int,
    skip_own_members: bool = False,
    shortlist: CandidateFilter = lambda candidates: candidates,
) -> DataFrame:
    """Return ``owner, other, shared`` candidates that include each owner's top ``k`` matches, with exact counts.

    ``entries`` holds distinct ``owner, member`` rows with integer owners, and is scanned several times. The caller must
    rank the candidates by a score that is non-decreasing in ``shared`` and non-increasing in ``other``, and keep the top
    ``k``; lower-ranked candidates may be missing. ``skip_own_members`` excludes an owner's members from its matches.
    ``shortlist`` filters each owner's candidates, without an extra shuffle where possible.
    """
    index = InvertedIndex(entries)
    # Take enough owners per class to leave k matches after removing the owner itself and any excluded matches.
    if skip_own_members:
        cooccurrences = index.meetings(class_head=f"{k} + 1 + set_size").union(
            index.own_members()
        )
    else:
        cooccurrences = index.meetings(class_head=f"{k} + 1")

    # Co-occurrences are shuffled as arrays and exploded in their owner's partition. An owner with a very large set would
    # overload one task, so its arrays are exploded and partially aggregated before the shuffle instead.
    overlap_dfs = [
        _aggregate_cooccurrences(
            cooccurrences.filter(f"set_size <= {index.hub_size}").repartition(
                index.task_count(k), "owner"
            )
        )
    ]
    if index.owners.largest > index.hub_size:
        overlap_dfs.append(
            _aggregate_cooccurrences(
                cooccurrences.filter(f"set_size > {index.hub_size}")
            )
        )
    if index.hub_entries is not None:
        overlap_dfs = [reduce(DataFrame.union, overlap_dfs)]
    return reduce(
        DataFrame.union, [shortlist(index.with_shared_hubs(df)) for df in overlap_dfs]
    )


class InvertedIndex:
    """Index from each member to its owners, split into pages of bounded size."""

    def __init__(self, entries: DataFrame) -> None:
        self.page_size = SLICE_SIZE.get(entries.sparkSession)
        self.hub_size = HUB_SIZE.get(entries.sparkSession)
        self.owners = KeyCounts.of(entries, "owner", "set_size")
        self.members = KeyCounts.of(entries, "member", "owner_count")
        self.hub_entries = None
        entries_with_counts = self.members.attach(self.owners.attach(entries))
        if self.members.largest <= self.hub_size:
            self.entries = materialize(entries_with_counts).withColumn(
                "has_hubs", lit(False)
            )
            return
        hubs = with_position(
            self.members.table.filter(f"owner_count > {self.hub_size}"),
            ["owner_count", "member"],
        )
        entries_with_hub_ids = self.members.hot.join(
            entries, hubs.selectExpr("member", "position AS hub"), "member"
        )
        self.hub_entries = materialize(entries_with_hub_ids.select("owner", "hub"))
        owners_with_hubs = self.hub_entries.selectExpr(
            "owner", "true AS has_hubs"
        ).distinct()
        self.entries = materialize(
            self.owners.hot.join(
                entries_with_counts, owners_with_hubs, "owner", "left"
            ).fillna(False, "has_hubs")
        )

    def meetings(self, class_head: str) -> DataFrame:
        """Pair each owner with pages of ``others``: owners sharing a non-hub member, and its classes' first owners."""
        num_pages_expr = f"ceil(owner_count / {self.page_size})"
        multi_page_entries = self.entries.filter(
            f"owner_count > {self.page_size} AND owner_count <= {self.hub_size}"
        )
        grouped_by_page = multi_page_entries.groupBy(
            "member",
            expr(f"pmod(xxhash64(owner), {num_pages_expr}) AS page"),
            expr("has_hubs AS theirs"),
        )
        cooccurrences = (
            explode_range(multi_page_entries, num_pages_expr, "page")
            .join(
                grouped_by_page.agg(expr("collect_list(owner) AS others")),
                ["member", "page"],
            )
            .selectExpr(
                "owner",
                "set_size",
                "others",
                "1 AS ordinary",
                "has_hubs AND theirs AS by_hubs",
                "false AS barred",
            )
            .union(self._meetings_within_pages())
        )
        return (
            cooccurrences
            if self.hub_entries is None
            else cooccurrences.union(self._class_meetings(class_head))
        )

    def task_count(self, k: int) -> int:
        """Estimate the number of tasks needed to aggregate the co-occurrences."""
        per_owner_expr = (
            f"if(owner_count <= {self.hub_size}, owner_count, {4 * (k + 1)})"
        )
        (cooccurrence_count,) = self.members.table.selectExpr(
            f"coalesce(sum(owner_count * {per_owner_expr}), 0)"
        ).first()
        return min(MAX_TASKS, 1 + cooccurrence_count // COOCCURRENCES_PER_TASK)

    def own_members(self) -> DataFrame:
        """Return co-occurrence rows that exclude each owner's own members from its matches."""
        return self.entries.selectExpr(
            "owner", "set_size", "array(member)", "0", "false", "true"
        )

    def with_shared_hubs(self, overlaps: DataFrame) -> DataFrame:
        """Add the number of common hubs to ``shared`` for pairs in which both owners have hubs."""
        if self.hub_entries is None:
            return overlaps.drop("by_hubs")
        materialized = materialize(overlaps)
        pairs = materialized.filter("by_hubs").selectExpr(
            "owner", "other", "shared AS ordinary"
        )
        hot_owners = HotKeys.of(
            pairs.selectExpr("explode(array(owner, other)) AS owner"), "owner"
        )
        hub_counts = SlicedSets.of(self.hub_entries, "owner", "hub").count_shared(
            pairs, "owner", "other", "hubs", hot_owners
        )
        return (
            materialized.filter("NOT by_hubs")
            .drop("by_hubs")
            .union(hub_counts.selectExpr("owner", "other", "ordinary + hubs"))
        )

    def _meetings_within_pages(self) -> DataFrame:
        """Return co-occurrences for members whose owners fit on one page, without a self-join."""
        return (
            self.entries.filter(
                f"owner_count BETWEEN 2 AND {min(self.page_size, self.hub_size)}"
            )
            .groupBy("member")
            .agg(expr("collect_list(struct(owner, set_size, has_hubs)) AS page"))
            .selectExpr("page", "explode(array_distinct(page.has_hubs)) AS theirs")
            .selectExpr(
                "page",
                "theirs",
                "sort_array(filter(page, entry -> entry.has_hubs = theirs).owner) AS others",
            )
            .selectExpr("inline(page)", "theirs", "others")
            .selectExpr(
                "owner", "set_size", "others", "1", "has_hubs AND theirs", "false"
            )
        )

    def _classes(self) -> DataFrame:
        """Return one row per owner and class, where ``rest`` holds the owner's hubs ranked after those of the class.

        Refinement stops for an owner (``stays`` is true) once its ``rest`` has at least as many subsets as the class
        has distinct ``rest`` values.
        """
        hub_lists = self.hub_entries.groupBy("owner").agg(
            expr("sort_array(collect_list(hub)) AS rest")
        )
        frontier = hub_lists.join(self.owners.table, "owner").withColumn(
            "class", expr("CAST(array() AS ARRAY<BIGINT>)")
        )
        levels = []
        while not levels or levels[-1].metrics["refining"]:
            memberships = snapshot(
                frontier.selectExpr("*", "posexplode(rest) AS (place, hub)").selectExpr(
                    "array_append(class, hub) AS class",
                    "owner",
                    "set_size",
                    "slice(rest, place + 2, size(rest)) AS rest",
                )
            )
            class_sizes = memberships.frame.groupBy("class").agg(
                expr("count(*) AS size"), expr("count(DISTINCT rest) AS rests")
            )
            with_sizes = HotKeys.of(
                memberships.frame, "class", row_count=memberships.rows
            ).join(memberships.frame, class_sizes.filter("size > 1"), "class")
            with_stop_flag = with_sizes.withColumn(
                "stays", expr("size(rest) >= log2(rests)")
            )
            levels.append(
                snapshot(
                    with_stop_flag, refining="count_if(NOT stays AND size(rest) > 0)"
                )
            )
            memberships.release()
            frontier = levels[-1].frame.filter("NOT stays")
        return union_snapshots(levels)

    def _class_meetings(self, class_head: str) -> DataFrame:
        """Pair each owner with the first ``class_head`` owners of each ``rest`` group in its class. Owners still being
        refined treat each other as one group, since they are paired again in finer classes if they share more hubs.
        """
        classes = self._classes()
        hot_classes = HotKeys.of(classes, "class")
        group_entries = classes.selectExpr(
            "class",
            "owner",
            "stack(2, true, rest, false, if(stays, rest, NULL)) AS (stays, group)",
        )
        pages = (
            with_group_position(
                group_entries,
                ["class", "stays", "group"],
                ["owner"],
                "position",
                hot_classes,
            )
            .groupBy(
                "class",
                "stays",
                "group",
                expr(f"position div {self.page_size} AS page"),
            )
            .agg(expr("sort_array(collect_list(owner)) AS others"))
        )
        limit_expr = f"least({class_head}, size)"
        probes = explode_range(
            classes.drop("rest"), f"ceil({limit_expr} / {self.page_size})", "page"
        )
        head_expr = f"slice(others, 1, int(least({limit_expr} - page * {self.page_size}, {self.page_size})))"
        return hot_classes.join(probes, pages, ["class", "stays", "page"]).selectExpr(
            "owner", "set_size", head_expr, "0", "true", "false"
        )


def _aggregate_cooccurrences(cooccurrences: DataFrame) -> DataFrame:
    return (
        cooccurrences.withColumn("other", explode("others"))
        .filter("other <> owner")
        .groupBy("owner", "other")
        .agg(
            *map(
                expr,
                [
                    "sum(ordinary) AS shared",
                    "bool_or(by_hubs) AS by_hubs",
                    "bool_or(barred) AS barred",
                ],
            )
        )
        .filter("NOT barred")
        .drop("barred")
    )
