"""Sets of any size, such as friend lists, stored as arrays of bounded size.

Joining a full list to each of its owner's pairs is quadratic in its length, which is too expensive for high-degree
users. A large set is therefore hash-partitioned by member into a power-of-two number of slices, its *width*. To
intersect two sets, each slice of the narrower one is joined with only those slices of the wider one that its members
hash to. Two small sets need a single row, and a pair with a high-degree user costs in proportion to the *smaller* set.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstar.operators.rows import explode_range
from kithstar.operators.skew import HotKeys
from kithstar.settings import SLICE_SIZE
from kithstar.sources.scratch import Snapshot, materialize, snapshot

# Set operations are expensive relative to input size, so even a small table justifies one task per this many members.
MIN_MEMBERS_PER_TASK = 20_000

# A block of sets takes about 128 MB of task memory, with a per-row overhead equal to ten members. Sets are replicated
# once per block, so beyond a minimum for parallelism, only as many blocks are used as memory requires.
MEMBERS_PER_BLOCK = 16_000_000
MEMBERS_PER_ROW = 10
MIN_BLOCKS = 6


def _slice_id_expr(member_col: str, width: str | int) -> str:
    return f"pmod(xxhash64({member_col}), {width})"


def _select_entries(df: DataFrame, owner_col: str, member_col: str) -> DataFrame:
    return df.selectExpr(f"{owner_col} AS owner", f"{member_col} AS member").dropna()


def compute_set_sizes(df: DataFrame, owner_col: str, member_col: str) -> Snapshot:
    """Return ``owner, entries``: the count of non-null members per non-null owner, including duplicates."""
    return snapshot(
        _select_entries(df, owner_col, member_col)
        .groupBy("owner")
        .agg(expr("count(*) AS entries")),
        total="coalesce(sum(entries), 0)",
        largest="coalesce(max(entries), 0)",
        long_sets=f"count_if(entries > {SLICE_SIZE.get(df.sparkSession)})",
    )


@dataclass(frozen=True)
class _SliceCounts:
    """Lookup table of ``owner, width`` for the ``count`` owners whose set has multiple slices."""

    table: DataFrame
    count: int

    def attach(
        self, df: DataFrame, owner_col: str, width_col: str, hot_keys: HotKeys
    ) -> DataFrame:
        if not self.count:
            return df.selectExpr("*", f"1L AS {width_col}")
        joined = hot_keys.join(
            df,
            self.table.toDF(owner_col, width_col),
            owner_col,
            "left",
            other_rows=self.count,
        )
        return joined.withColumn(width_col, expr(f"coalesce({width_col}, 1L)"))


@dataclass(frozen=True)
class SlicedSets:
    """One set of members per owner, stored in ``slices`` as ``owner, slice, members``.

    ``member_count`` is the total number of members, and ``size_bound`` is an upper bound on the size of any set.
    """

    slices: DataFrame
    hot_owners: HotKeys
    member_count: int
    size_bound: int
    _widths: _SliceCounts

    @classmethod
    def of(
        cls,
        df: DataFrame,
        owner_col: str,
        member_col: str,
        sizes: Snapshot | None = None,
    ) -> "SlicedSets":
        """Group and materialize the distinct non-null members of each non-null owner.

        To save a scan, pass ``sizes`` from :func:`compute_set_sizes` for these owners or a superset of them.
        """
        slice_size = SLICE_SIZE.get(df.sparkSession)
        entries = _select_entries(df, owner_col, member_col)
        sizes = sizes or compute_set_sizes(df, owner_col, member_col)
        large_sets = sizes.frame.filter(f"entries > {slice_size}")
        width_expr = f"shiftleft(1L, int(ceil(log2(entries / {slice_size})))) AS width"
        widths = _SliceCounts(
            large_sets.selectExpr("owner", width_expr), sizes.metrics["long_sets"]
        )
        hot_owners = HotKeys.from_counts(sizes.frame, sizes.metrics["largest"])
        slices = (
            widths.attach(entries, "owner", "width", hot_owners)
            .groupBy("owner", expr(f"{_slice_id_expr('member', 'width')} AS slice"))
            .agg(expr("sort_array(collect_set(member)) AS members"))
        )
        materialized = snapshot(
            _repartition_across_cores(slices, sizes.metrics["total"]),
            members="coalesce(sum(size(members)), 0)",
        )
        return cls(
            materialized.frame,
            hot_owners,
            materialized.metrics["members"],
            sizes.metrics["largest"],
            widths,
        )

    def entries(self, owner_col: str, member_col: str) -> DataFrame:
        """Explode the sets into one row per owner and member, using the given column names."""
        return self.slices.selectExpr(
            f"owner AS {owner_col}", f"explode(members) AS {member_col}"
        )

    def sizes(self, owner_col: str, size_col: str) -> DataFrame:
        """Return the member count per owner, using the given column names."""
        return (
            self.slices.groupBy("owner")
            .agg(expr("sum(size(members))"))
            .toDF(owner_col, size_col)
        )

    def fan_out(
        self,
        df: DataFrame,
        owner_col: str,
        member_col: str,
        row_count: int | None = None,
    ) -> DataFrame:
        """Expand each row into one row per member of its owner's set, adding the column ``member_col``.

        If the upper bound ``row_count`` is small enough, ``df`` is broadcast to avoid shuffling the sets.
        """
        slices = self.slices.selectExpr(f"owner AS {owner_col}", "members AS _members")
        joined = self.hot_owners.join(slices, df, owner_col, other_rows=row_count)
        return joined.selectExpr(*df.columns, f"explode(_members) AS {member_col}")

    def aligned(
        self,
        pairs: DataFrame,
        left_col: str,
        right_col: str,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Add ``left_members`` and ``right_members``: the slices of two owners' sets that can overlap.

        Every pair gets at least one row, and each shared member is on both sides of exactly one of them. A null or
        unknown owner has null members. ``hot_keys`` lists the owners that skew ``pairs``, by default ``hot_owners``.
        """
        hot_keys = self.hot_owners if hot_keys is None else hot_keys
        return self._fetch(
            self._probes(pairs, left_col, right_col, hot_keys), "_wide", bool(hot_keys)
        ).selectExpr(
            *pairs.columns,
            "if(_left_is_narrow, _narrow_members, _wide_members) AS left_members",
            "if(_left_is_narrow, _wide_members, _narrow_members) AS right_members",
        )

    def shared(
        self,
        pairs: DataFrame,
        left_col: str,
        right_col: str,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Add ``shared``: the intersection of two owners' sets, as one or more disjoint subsets per pair."""
        intersection = (
            "coalesce(array_intersect(left_members, right_members), array()) AS shared"
        )
        return self.aligned(pairs, left_col, right_col, hot_keys).selectExpr(
            *pairs.columns, intersection
        )

    def count_shared(
        self,
        pairs: DataFrame,
        left_col: str,
        right_col: str,
        count_col: str,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Add the intersection size to each of the distinct rows of ``pairs``."""
        return (
            self.shared(pairs, left_col, right_col, hot_keys)
            .groupBy(pairs.columns)
            .agg(expr(f"sum(size(shared)) AS {count_col}"))
        )

    def weigh_shared(
        self,
        pairs: DataFrame,
        left_col: str,
        right_col: str,
        weighted_entries: DataFrame,
        hot_keys: HotKeys,
    ) -> DataFrame:
        """Add ``shared_count`` and ``shared_weight``, the intersection's size and total weight, to distinct ``pairs``.

        ``weighted_entries`` has one ``owner, member, weight`` row per set entry. The weights are stored with the slices
        of the wider set, so shared members are never exploded into rows.
        """
        slices = (
            self._widths.attach(weighted_entries, "owner", "width", self.hot_owners)
            .groupBy("owner", expr(f"{_slice_id_expr('member', 'width')} AS slice"))
            .agg(
                expr(
                    "map_from_entries(sort_array(collect_list(struct(member, weight)))) AS members"
                )
            )
        )
        joined = self._fetch(
            self._probes(pairs, left_col, right_col, hot_keys),
            "_wide",
            bool(hot_keys),
            slices,
        )
        intersection = "coalesce(array_intersect(_narrow_members, map_keys(_wide_members)), array())"
        weights = expr(f"transform({intersection}, member -> _wide_members[member])")
        return (
            joined.withColumn("_weights", weights)
            .groupBy(pairs.columns)
            .agg(
                expr("sum(size(_weights)) AS shared_count"),
                expr(
                    "sum(aggregate(_weights, 0D, (total, weight) -> total + weight)) AS shared_weight"
                ),
            )
        )

    def short_entries(self) -> DataFrame:
        """Return ``owner, member, own, theirs``: entries whose IDs have at most one slice each, with both their sets.

        ``theirs`` is null if the member has no set. A set is shuffled to a block once, however many members hash to it.
        """
        estimated_size = self.member_count + MEMBERS_PER_ROW * self.slices.count()
        num_blocks = max(MIN_BLOCKS, math.ceil(estimated_size / MEMBERS_PER_BLOCK))
        small_sets = self._widths.attach(
            self.slices, "owner", "width", self.hot_owners
        ).filter("width = 1")
        owner_block, member_block = (
            f"int({_slice_id_expr(id_col, num_blocks)})"
            for id_col in ("owner", "member")
        )
        target_blocks = (
            f"explode(array_distinct(transform(members, member -> {member_block})))"
        )
        probe_side = (
            small_sets.selectExpr(
                f"{target_blocks} AS block", "owner", "members AS own"
            )
            .repartitionById(num_blocks, "block")
            .selectExpr("*", "explode(own) AS member")
            .filter(f"block = {member_block}")
        )
        member_sets = small_sets.selectExpr(
            f"{owner_block} AS block", "owner AS member", "members AS theirs"
        )
        large_set_markers = self._widths.table.selectExpr(
            owner_block, "owner", "NULL", "true"
        )
        build_side = (
            member_sets.selectExpr("*", "false AS is_long")
            .union(large_set_markers)
            .repartitionById(num_blocks, "block")
        )
        joined = probe_side.join(
            build_side.hint("shuffle_hash"), ["block", "member"], "left"
        )
        return joined.filter("is_long IS NOT TRUE").select(
            "owner", "member", "own", "theirs"
        )

    def long_entries(self) -> DataFrame:
        """Return ``owner, member`` for the entries that :meth:`short_entries` excludes."""
        entries = self.entries("owner", "member")
        for id_col in ("owner", "member"):
            entries = self._widths.attach(
                entries, id_col, f"{id_col}_width", self.hot_owners
            )
        return entries.filter("greatest(owner_width, member_width) > 1").select(
            "owner", "member"
        )

    def _probes(
        self, pairs: DataFrame, left_col: str, right_col: str, hot_keys: HotKeys
    ) -> DataFrame:
        """Return each pair with the members of its narrower set, bucketed by the wider set's slices."""
        with_widths = self._widths.attach(pairs, left_col, "_left_width", hot_keys)
        with_widths = self._widths.attach(
            with_widths, right_col, "_right_width", hot_keys
        ).selectExpr(
            *pairs.columns,
            "_left_width <= _right_width AS _left_is_narrow",
            f"if(_left_width <= _right_width, {left_col}, {right_col}) AS _narrow",
            f"if(_left_width <= _right_width, {right_col}, {left_col}) AS _wide",
            "greatest(_left_width, _right_width) AS _width",
            "least(_left_width, _right_width) AS _narrow_width",
        )
        with_widths = explode_range(with_widths, "_narrow_width", "_narrow_slice")
        if hot_keys:
            with_widths = materialize(
                hot_keys.flag(
                    hot_keys.flag(with_widths, "_narrow", "_narrow_is_hot"),
                    "_wide",
                    "_wide_is_hot",
                )
            )
        target_slices = f"array_distinct(transform(_narrow_members, member -> {_slice_id_expr('member', '_width')}))"
        wide_slice = (
            f"explode_outer(if(_width = 1, array(0L), {target_slices}))"
            if self._widths.count
            else "0L"
        )
        probes = self._fetch(with_widths, "_narrow", bool(hot_keys)).withColumn(
            "_wide_slice", expr(wide_slice)
        )
        if self._widths.count:
            slice_members = f"filter(_narrow_members, member -> {_slice_id_expr('member', '_width')} = _wide_slice)"
            probes = probes.withColumn(
                "_narrow_members",
                expr(f"if(_width = 1, _narrow_members, {slice_members})"),
            )
        return probes

    def _fetch(
        self,
        probes: DataFrame,
        side: str,
        is_skewed: bool,
        slices: DataFrame | None = None,
    ) -> DataFrame:
        """Join one side's slice. Salting is per slice, because replicating a hot owner's full set would not scale."""
        keys = [side, f"{side}_slice"]
        slices = self.slices if slices is None else slices
        hot_slices = (
            HotKeys.of(probes.filter(f"{side}_is_hot OR {side} IS NULL"), *keys)
            if is_skewed
            else HotKeys()
        )
        return hot_slices.join(
            probes, slices.toDF(*keys, f"{side}_members"), keys, "left"
        )


def _repartition_across_cores(slices: DataFrame, member_count: int) -> DataFrame:
    """Repartition a small table that adaptive execution would coalesce by byte size, leaving most cores idle."""
    num_cores = slices.sparkSession.sparkContext.defaultParallelism
    max_tasks = member_count // MIN_MEMBERS_PER_TASK
    return (
        slices.repartition(min(num_cores, max_tasks))
        if 1 < max_tasks < 10 * num_cores
        else slices
    )
