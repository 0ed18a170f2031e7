"""Exact Jaccard self-join on word shingles with grouped prefix filtering (Bouros et al., "Spatio-textual similarity joins").

Each set's shingles are sorted by ascending corpus frequency, so two similar sets must share a shingle in their prefixes.
Sets with the same size and prefix form a group. Candidate group pairs are generated and filtered by prefix, and only
the pairs that pass are expanded to their member sets and verified.

Shingles that occur once sort first and cannot match, so they are counted but not stored. A document whose prefix
contains only such shingles, the usual case, is pruned from the join. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from kithstar.graph.components import connected_components
from kithstar.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from kithstar.llm.shards import Shards, lookup_corpus_counts
from kithstar.llm.tasks import named
from kithstar.operators.skew import HotKeys, size_aware_join
from kithstar.sources.scratch import Snapshot, union_snapshots, snapshot

BYTES_PER_WORD = 5


@dataclass(frozen=True)
class JaccardJoin:
    """A materialised corpus index for finding near-duplicate pairs and their connected components.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct shingles of ``words``
    words, or the whole sequence if it is shorter. Null or blank text has an empty set and matches nothing. Every row
    is a separate document, even if its ``doc_id`` is null or duplicated. The similarity threshold is inclusive.
    """

    threshold: Fraction
    documents: Snapshot
    sets: Snapshot
    groups: Snapshot
    postings: Snapshot
    large_groups: HotKeys
    common_shingles: HotKeys

    @classmethod
    def of(
        cls, docs: DataFrame, words: int = 5, threshold: float = 0.8
    ) -> "JaccardJoin":
        """Index the full ``text`` of every row of ``docs``."""
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        documents = _build_ordered_shingle_sets(docs, words, exact_threshold)
        sets = _deduplicate_sets(documents.frame, exact_threshold)
        by_prefix = sets.frame.groupBy("group", "size", "n_shared", "prefix")
        groups = snapshot(
            by_prefix.agg(expr("min(set_id) AS head"), expr("count(*) AS members")),
            largest="coalesce(max(members), 0)",
        )
        large_groups = HotKeys.from_counts(
            groups.frame.select("group", "members"), groups.metrics["largest"]
        )
        postings, common_shingles = _build_prefix_postings(
            groups.frame, exact_threshold
        )
        return cls(
            exact_threshold,
            documents,
            sets,
            groups,
            postings,
            large_groups,
            common_shingles,
        )

    def links(self) -> DataFrame:
        """Return ``doc_a, doc_b, similarity`` for each matching pair of distinct sets, identified by their minimum ``doc_id``.

        The output is quadratic in the size of a near-duplicate cluster; :meth:`components` avoids enumerating it.
        """
        postings = self.postings.frame.withColumn("component", lit(None).cast("long"))
        pairs = self._group_pairs(postings, postings).union(
            self.groups.frame.selectExpr("group", "group AS other_group")
        )
        members = self.sets.frame.select("group", "set_id")
        partial_pairs = self.large_groups.join(members, pairs, "group").selectExpr(
            "other_group AS group", "set_id AS other_id"
        )
        return self._verify(
            self.large_groups.join(members, partial_pairs, "group")
        ).frame.select("doc_a", "doc_b", "similarity")

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, component_size, copy_of`` for each input row.

        ``component_id`` is the minimum ``doc_id`` in the row's connected component, including its own, and ``copy_of``
        is the minimum among rows with an identical set. Null ids are ignored when taking the minimum.
        """
        return self._labelled_documents().selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(component_size, 1) AS component_size",
            "coalesce(copy_of, doc_id) AS copy_of",
        )

    def one_per_component(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the indexed ``docs`` to exactly one row per component, with the minimum id. All columns are kept."""
        duplicate_keys = snapshot(
            self._labelled_documents()
            .where("component_size > 1")
            .selectExpr("row_key", "row_key = keeper AS stays")
            .distinct()
        )
        keyed_rows = docs.select(
            _row_key().alias("row_key"), struct(*map(named, docs.columns)).alias("row")
        )
        singletons = size_aware_join(
            keyed_rows, duplicate_keys.frame, "row_key", "anti", duplicate_keys.rows
        )
        representatives = size_aware_join(
            keyed_rows,
            duplicate_keys.frame.where("stays"),
            "row_key",
            "semi",
            duplicate_keys.rows,
        )
        return singletons.union(representatives.dropDuplicates(["row_key"])).select(
            "row.*"
        )

    def _labelled_documents(self) -> DataFrame:
        """Label documents by component. A few likely matches per set are verified first to avoid all-pairs work in a cluster."""
        initial_edges = self._verify(self._pairs_with_leaders())
        members = self._members(initial_edges.frame)
        remaining_edges = self._verify(self._pairs_across_components(members))
        if remaining_edges.rows:
            members = self._members(union_snapshots([initial_edges, remaining_edges]))
        component_stats = members.frame.groupBy("component").agg(
            expr("min(doc_id) AS component_id"),
            expr("sum(copies) AS component_size"),
            expr("min(first_row).row_key AS keeper"),
        )
        large_components = HotKeys.of(
            members.frame, "component", row_count=members.rows
        )
        labels = large_components.join(
            members.frame, component_stats, "component", other_rows=members.rows
        ).selectExpr(
            "digest", "doc_id AS copy_of", "component_id", "component_size", "keeper"
        )
        documents = self.documents.frame.drop("shared")
        candidate_docs = documents.where("digest IS NOT NULL")
        hot_digests = HotKeys.of(
            candidate_docs, "digest", row_count=self.documents.metrics["linkable"]
        )
        labelled = hot_digests.join(
            candidate_docs, labels, "digest", other_rows=members.rows
        )
        return labelled.unionByName(
            documents.where("digest IS NULL"), allowMissingColumns=True
        )

    def _members(self, edges: DataFrame) -> Snapshot:
        """Label each set with its connected component under ``edges``, dropping the shingle columns."""
        components = connected_components(
            edges.select("set_id", "other_id")
        ).selectExpr("node AS set_id", "component")
        sets = self.sets.frame.drop("shared", "prefix")
        joined = size_aware_join(sets, components, "set_id", "left", self.sets.rows)
        return snapshot(joined.withColumn("component", coalesce("component", "set_id")))

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each set with its group's representative (``head``) and that of each prefix shingle's ``leader`` group."""
        overlap_filter = _meets_threshold_sql(
            self.threshold, "least(rest, leader.rest)", "size + leader.size"
        )
        leaders = self.postings.frame.where(overlap_filter).selectExpr(
            "group", "leader.head AS other_id"
        )
        heads = self.groups.frame.where("members > 1").select("group", "head")
        return self.large_groups.join(
            self.sets.frame.select("group", "set_id"),
            leaders.union(heads).distinct(),
            "group",
        )

    def _pairs_across_components(self, members: Snapshot) -> DataFrame:
        """Return all set pairs that pass the filters and are not yet known to be connected."""
        subgroups = members.frame.select("group", "component").distinct()
        group_labels = members.frame.groupBy("group").agg(
            expr(
                "if(min(component) = max(component), min(component), NULL) AS component"
            )
        )
        labelled = snapshot(
            size_aware_join(
                self.postings.frame.drop("leader"),
                group_labels,
                "group",
                "inner",
                self.groups.rows,
            )
        )
        majority = (
            labelled.frame.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(expr("max(struct(count, component)).component AS majority"))
        )
        probes = self.common_shingles.join(labelled.frame, majority, "shingle").where(
            "(component = majority) IS NOT TRUE"
        )
        intra_group_pairs = group_labels.where("component IS NULL").selectExpr(
            "group", "group AS other_group"
        )
        pairs = self._group_pairs(labelled.frame, probes).union(intra_group_pairs)

        sets = members.frame.select("group", "component", "set_id")
        subgroup_pairs = self.large_groups.join(subgroups, pairs, "group").selectExpr(
            "other_group AS group", "group AS cell_group", "component AS cell_component"
        )
        partial_pairs = (
            self.large_groups.join(sets, subgroup_pairs, "group")
            .where("component <> cell_component")
            .selectExpr(
                "cell_group AS group",
                "cell_component AS component",
                "set_id AS other_id",
            )
        )
        return self.large_groups.join(sets, partial_pairs, ["group", "component"])

    def _group_pairs(self, postings: DataFrame, probes: DataFrame) -> DataFrame:
        """Return pairs of unconnected groups that share a prefix shingle and pass the positional filter."""
        probe_side = probes.selectExpr(
            "shingle", "struct(group, size, rest, component) AS other"
        )
        return (
            self.common_shingles.join(postings, probe_side, "shingle")
            .where("group <> other.group AND (component = other.component) IS NOT TRUE")
            .where(
                _meets_threshold_sql(
                    self.threshold, "least(rest, other.rest)", "size + other.size"
                )
            )
            .selectExpr(
                "least(group, other.group) AS group",
                "greatest(group, other.group) AS other_group",
            )
            .distinct()
        )

    def _verify(self, candidates: DataFrame) -> Snapshot:
        """Return the ``set_id, other_id`` pairs that meet the threshold, with their document ids and exact similarity."""
        normalised = candidates.selectExpr(
            "least(set_id, other_id) AS set_id",
            "greatest(set_id, other_id) AS other_id",
        )
        pairs = snapshot(normalised.where("set_id <> other_id").distinct())
        joined = pairs.frame
        for join_key, side in (("set_id", "a"), ("other_id", "b")):
            sets = self.sets.frame.selectExpr(
                f"set_id AS {join_key}", f"struct(doc_id, size, shared) AS {side}"
            )
            joined = HotKeys.of(pairs.frame, join_key, row_count=pairs.rows).join(
                joined, sets, join_key
            )
        overlaps = joined.withColumn(
            "overlap", expr("bigint(size(array_intersect(a.shared, b.shared)))")
        )
        return snapshot(
            overlaps.where(
                _meets_threshold_sql(self.threshold, "overlap", "a.size + b.size")
            ).selectExpr(
                "set_id",
                "other_id",
                "if(a.doc_id <= b.doc_id, a.doc_id, b.doc_id) AS doc_a",
                "if(a.doc_id <= b.doc_id, b.doc_id, a.doc_id) AS doc_b",
                "overlap / (a.size + b.size - overlap) AS similarity",
            )
        )


def _meets_threshold_sql(threshold: Fraction, overlap: str, size_sum: str) -> str:
    """Build a SQL predicate that checks whether an overlap meets the Jaccard ``threshold``, using integer arithmetic."""
    return f"{threshold.numerator + threshold.denominator} * {overlap} >= {threshold.numerator} * ({size_sum})"


def _row_key() -> Column:
    """Build a key from the id and text hash, to distinguish rows with null or duplicate ids."""
    return expr("struct(bigint(doc_id) AS doc_id, xxhash64(string(text)) AS text_hash)")


def _build_ordered_shingle_sets(
    docs: DataFrame, words: int, threshold: Fraction
) -> Snapshot:
    """Compute each row's set size and, for rows that could match, the set digest and shared shingles, rarest first."""
    shards = Shards.of(
        docs.select(col("doc_id").cast("long"), _row_key().alias("row_key"), "text")
    )

    def sort_shingles(
        _: int, batch: pa.RecordBatch, messages: pa.Table
    ) -> Iterator[list]:
        shingles, offsets = shingle_sets(batch["text"], words)
        counts = lookup_corpus_counts(shingles, messages)
        sizes = np.diff(offsets)
        n_shared = np.diff(lengths_to_offsets(counts > 1)[offsets])
        digests = [None] * len(batch)
        shared = [None] * len(batch)
        for row in np.flatnonzero(
            (sizes > 0)
            & (n_shared * threshold.denominator >= sizes * threshold.numerator)
        ):
            row_slice = slice(offsets[row], offsets[row + 1])
            ordered = shingles[row_slice][
                np.lexsort((shingles[row_slice], counts[row_slice]))
            ].view(np.int64)
            digests[row], shared[row] = (
                xxhash.xxh3_128_digest(ordered),
                ordered[-n_shared[row] :],
            )
        yield [batch["doc_id"], batch["row_key"], sizes, digests, shared]

    repeated_shingles = shards.repeated_keys(
        lambda batch: shingle_sets(batch["text"], words)[0], BYTES_PER_WORD
    )
    schema = "doc_id long, row_key struct<doc_id: long, text_hash: long>, size long, digest binary, shared array<long>"
    documents = snapshot(
        shards.receive(repeated_shingles, sort_shingles, schema),
        linkable="count(digest)",
    )
    shards.saved.release()
    return documents


def _deduplicate_sets(documents: DataFrame, threshold: Fraction) -> Snapshot:
    """Return one row per distinct set that could match, with its prefix and group."""
    sets = (
        documents.where("digest IS NOT NULL")
        .groupBy("digest", "size")
        .agg(
            expr("min(doc_id) AS doc_id"),
            expr("min(struct(doc_id IS NULL AS nameless, row_key)) AS first_row"),
            expr("count(*) AS copies"),
            expr("first(shared) AS shared"),
        )
    )
    min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    with_prefix = sets.selectExpr(
        "*",
        "bigint(size(shared)) AS n_shared",
        f"slice(shared, 1, int(size(shared) - {min_overlap} + 1)) AS prefix",
    )
    return snapshot(
        with_prefix.selectExpr(
            "*",
            "xxhash64(size, n_shared, prefix) AS group",
            "monotonically_increasing_id() AS set_id",
        )
    )


def _build_prefix_postings(
    groups: DataFrame, threshold: Fraction
) -> tuple[Snapshot, HotKeys]:
    """Build an inverted index of the prefix shingles on which groups could match, and find its hot keys.

    ``rest`` is the number of shingles in the group's sets from this position onwards. A shingle's ``leader`` is the
    group with the highest ``rest / size``, which in a near-duplicate cluster is the least edited one.
    """
    entries = groups.selectExpr(
        "*", "posexplode(prefix) AS (place, shingle)"
    ).selectExpr("shingle", "group", "head", "size", "n_shared - place AS rest")
    shingle_stats = entries.groupBy("shingle").agg(
        expr("count(*) AS groups"),
        expr("min(size) AS smallest"),
        expr("max(struct(rest / size AS share, head, size, rest)) AS leader"),
    )
    buckets = snapshot(
        shingle_stats.where("groups > 1"), largest="coalesce(max(groups), 0)"
    )
    hot_shingles = HotKeys.from_counts(
        buckets.frame.select("shingle", "groups"), buckets.metrics["largest"]
    )
    postings = hot_shingles.join(entries, buckets.frame, "shingle").where(
        _meets_threshold_sql(threshold, "rest", "size + smallest")
    )
    return (
        snapshot(postings.select("shingle", "group", "size", "rest", "leader")),
        hot_shingles,
    )


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, and the per-text offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )

    starts = lengths_to_offsets(lengths + words)
    padded = np.zeros(starts[-1] + words, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    shingles = splitmix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)

    is_first = (
        ~pd.Series(shingles + owners(offsets).astype(np.uint64)).duplicated().to_numpy()
    )
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]
