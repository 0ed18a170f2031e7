"""Measure term distribution divergence between the sources of a language, and find each source's distinctive terms.

A *group* is a (language, source) pair. Each language's vocabulary is hash-partitioned into slices of bounded size, and
each group has a sorted array of term ids and counts per slice. One task per slice and unordered source pair cogroups
the two arrays and computes the divergence in both directions, so no task has to hold an entire group in memory.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from kithstar.llm.arrays import owners, run_offsets, run_start_mask
from kithstar.llm.sparse_merge import (
    SHARE_UNITS,
    TermDistribution,
    chi_squared_divergences,
    pack,
    unpack,
)
from kithstar.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    make_batch_builder,
    rebatch_by_bytes,
    map_batches,
    shuffle_partitions,
)
from kithstar.llm.terms import build_translation_table, iter_term_windows
from kithstar.operators.ranking import top_k_per_group
from kithstar.operators.rows import explode_range
from kithstar.operators.skew import HotKeys, size_aware_join
from kithstar.settings import BROADCAST_ROWS, Setting
from kithstar.sources.scratch import Snapshot, materialize, snapshot

# Target number of term count entries per vocabulary slice, across all sources of the language.
SLICE_COUNTS = Setting("spark.kithstar.llm.sliceCounts", 400_000)

# Number of chunks whose counts are combined map-side before the shuffle.
CHUNKS_PER_COMBINE = 16

TERM_ALPHABET = build_translation_table(string.ascii_letters)

GROUP_KEY = ["lang", "source"]
COUNTS_SCHEMA = "lang string, source string, term binary, count long, docs long"
ARRAYS_SCHEMA = "lang string, slice long, terms long, number int, sources int, mass long, gaps binary, counts binary"
PAIR_SCORES_SCHEMA = "lang string, number int, other int, value long"


@dataclass(frozen=True)
class SourceAudit:
    """Snapshots of the per-group term counts (``counts``) and group statistics (``groups``)."""

    counts: Snapshot
    groups: Snapshot

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = 3) -> "SourceAudit":
        """Count the terms in ``text`` by ``lang`` and ``source`` in a single scan.

        Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. Terms that occur in fewer than
        ``min_documents`` documents of a language are dropped. Nulls in all three columns are treated as empty strings.
        Every row counts as a document, including duplicates, and groups with only empty texts are still included.
        Very long texts are processed in windows. Empty input produces empty reports.
        """
        input_df = docs.selectExpr(
            *[
                f"coalesce(string({name}), '') AS {name}"
                for name in (*GROUP_KEY, "text")
            ]
        )
        term_window = "OVER (PARTITION BY lang, term)"
        counts = snapshot(
            _partial_counts(input_df)
            .repartition("lang", "term")
            .groupBy("lang", "term", "source")
            .agg(expr("sum(count) AS count"), expr("sum(docs) AS docs"))
            .selectExpr(
                *GROUP_KEY,
                "term",
                "count",
                f"sum(count) {term_window} AS lang_count",
                f"sum(docs) {term_window} AS lang_docs",
                f"source = min(source) {term_window} AS is_first",
            )
            .filter(f"count = 0 OR lang_docs >= {int(min_documents)}")
            .drop("lang_docs")
        )
        return cls(counts, snapshot(_compute_group_stats(counts.frame)))

    def pairs(self) -> DataFrame:
        """Return each group's divergence from every other source of the same language.

        The columns are ``lang, source, other, value, rank``. The value is 0 if the language has no retained terms.
        Ranks start at 1 and are ordered by descending value, then by ``other``.
        """
        spark = self.counts.frame.sparkSession
        arrays = materialize(self._arrays())
        cogroup_key = ["lang", "slice", "low", "high"]
        low_df = explode_range(
            arrays.filter("number < sources - 1"), "(sources - number - 1)", "step"
        )
        high_df = explode_range(arrays.filter("number > 0"), "number", "step")

        def group_by_pair(df: DataFrame, low_expr: str, high_expr: str):
            keyed_df = df.selectExpr(
                "lang",
                "slice",
                f"int({low_expr}) AS low",
                f"int({high_expr}) AS high",
                "terms",
                "mass",
                "gaps",
                "counts",
            )
            return keyed_df.repartition(
                shuffle_partitions(spark), *cogroup_key
            ).groupBy(*cogroup_key)

        cogrouped = group_by_pair(low_df, "number", "number + step + 1").cogroup(
            group_by_pair(high_df, "step", "number")
        )
        slice_scores = cogrouped.applyInArrow(_make_pair_scorer(), PAIR_SCORES_SCHEMA)
        pair_scores = slice_scores.groupBy("lang", "number", "other").agg(
            expr("sum(value) AS value")
        )
        source_names = self.groups.frame.select("lang", "number", "source")
        joined_df = size_aware_join(
            pair_scores, source_names, ["lang", "number"], "inner", self.groups.rows
        )
        joined_df = size_aware_join(
            joined_df,
            source_names.toDF("lang", "other", "name"),
            ["lang", "other"],
            "inner",
            self.groups.rows,
        )
        rank = row_number().over(
            Window.partitionBy(*GROUP_KEY).orderBy(desc("value"), "name")
        )
        return joined_df.select(
            *GROUP_KEY, col("name").alias("other"), "value", rank.alias("rank")
        )

    def telling_terms(self, k: int = 200) -> DataFrame:
        """Return up to ``k`` terms per group that are overrepresented relative to its language.

        The columns are ``lang, source, term, value, rank``. Ranks start at 1 and are ordered by descending divergence
        from the term's relative frequency in the language, then by the term's UTF-8 bytes.
        """
        scored_df = (
            self._with_figures(
                self.counts.frame.filter("count > 0"), "mass", "lang_mass"
            )
            .selectExpr(
                *GROUP_KEY,
                "term",
                f"{_smoothed_share_sql('count', 'mass')} AS p",
                f"{_smoothed_share_sql('lang_count', 'lang_mass')} AS q",
            )
            .filter("p > q")
            .selectExpr(
                *GROUP_KEY, "string(term) AS term", "(p - q) * (p - q) div q AS value"
            )
        )
        top_terms = top_k_per_group(scored_df, GROUP_KEY, [desc("value"), "term"], k)
        return top_terms.selectExpr(*scored_df.columns, "int(position + 1) AS rank")

    def _arrays(self) -> DataFrame:
        """Build the packed arrays per group and slice. Each group's zero-count row is replicated to every slice."""
        stat_cols = ["number", "sources", "mass"]
        slice_expr = "explode(if(count = 0, sequence(0L, slices - 1), array(pmod(xxhash64(term), slices)))) AS slice"
        counts = self._with_figures(self.counts.frame, "slices", *stat_cols)
        entries = counts.selectExpr("lang", slice_expr, "term", "count", *stat_cols)
        partitioned_df = entries.repartition(
            shuffle_partitions(entries.sparkSession), "lang", "slice"
        )
        return partitioned_df.groupBy("lang", "slice").applyInArrow(
            _make_slice_packer(), ARRAYS_SCHEMA
        )

    def _with_figures(self, counts: DataFrame, *stat_cols: str) -> DataFrame:
        can_broadcast = self.groups.rows <= BROADCAST_ROWS.get(counts.sparkSession)
        hot_keys = (
            HotKeys()
            if can_broadcast
            else HotKeys.from_counts(self.groups.frame.select(*GROUP_KEY, "entries"))
        )
        return hot_keys.join(
            counts,
            self.groups.frame.select(*GROUP_KEY, *stat_cols),
            GROUP_KEY,
            other_rows=self.groups.rows,
        )


def _smoothed_share_sql(count_col: str, mass_col: str) -> str:
    return f"1 + CAST({count_col} + 1 AS DECIMAL(19)) * {SHARE_UNITS} div {mass_col}"


def _partial_counts(df: DataFrame) -> DataFrame:
    """Compute map-side term and document counts per group and term, plus an empty-term sentinel row per group."""
    chunk_bytes = CHUNK_BYTES.get(df.sparkSession)

    def count_terms(batches: Batches) -> Iterator[list]:
        group_ids, chunk_counts = {}, []
        for chunk in rebatch_by_bytes(batches, "text", chunk_bytes):
            keys = zip(
                *[chunk[name].cast(pa.binary()).to_pylist() for name in GROUP_KEY],
                strict=True,
            )
            row_group_ids = np.array(
                [group_ids.setdefault(key, len(group_ids)) for key in keys], np.int32
            )
            order = np.argsort(row_group_ids)
            chunk_counts.append(
                _count_chunk(
                    chunk["text"].take(order), row_group_ids[order], chunk_bytes
                )
            )
            if len(chunk_counts) == CHUNKS_PER_COMBINE:
                yield from _combine_counts(group_ids, chunk_counts)
                group_ids, chunk_counts = {}, []
        if chunk_counts:
            yield from _combine_counts(group_ids, chunk_counts)

    return map_batches(df, count_terms, COUNTS_SCHEMA)


def _count_chunk(texts: pa.Array, group_ids: np.ndarray, chunk_bytes: int) -> pa.Table:
    """Return a ``group, term, count, docs`` table for ``texts``, which must be sorted by group id."""
    vocabulary = pa.array([], pa.binary())
    pairs = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for window in iter_term_windows(texts, TERM_ALPHABET, chunk_bytes):
        encoded = pa.concat_arrays([vocabulary, window.spellings]).dictionary_encode()
        term_ids = encoded.indices.to_numpy()[len(vocabulary) :].astype(np.int64)
        vocabulary = encoded.dictionary
        new_pairs, new_counts = np.unique(
            term_ids << 32 | owners(window.offsets), return_counts=True
        )
        if pairs.size:
            new_pairs, inverse = np.unique(
                np.concatenate([pairs, new_pairs]), return_inverse=True
            )
            new_counts = np.bincount(
                inverse, np.concatenate([counts, new_counts])
            ).astype(np.int64)
        pairs, counts = new_pairs, new_counts
    term_ids = pairs >> 32
    group_ids = group_ids[pairs & 0xFFFFFFFF]
    runs = run_offsets(term_ids, group_ids)
    sums = np.diff(np.concatenate([[0], np.cumsum(counts)])[runs])
    return pa.table(
        {
            "group": group_ids[runs[:-1]],
            "term": vocabulary.take(term_ids[runs[:-1]]),
            "count": sums,
            "docs": np.diff(runs),
        }
    )


def _combine_counts(
    group_ids: dict[tuple[bytes, bytes], int], chunk_counts: list[pa.Table]
) -> Iterator[list]:
    langs, sources = (
        pa.array(names, pa.binary()).view(pa.string())
        for names in zip(*group_ids, strict=True)
    )
    yield [
        langs,
        sources,
        [b""] * len(group_ids),
        [0] * len(group_ids),
        [0] * len(group_ids),
    ]
    by_term = pa.concat_tables(chunk_counts).group_by(
        ["group", "term"], use_threads=False
    )
    for sums in by_term.aggregate([("count", "sum"), ("docs", "sum")]).to_batches(
        1 << 16
    ):
        yield [
            langs.take(sums["group"]),
            sources.take(sums["group"]),
            sums["term"],
            sums["count_sum"],
            sums["docs_sum"],
        ]


def _compute_group_stats(counts: DataFrame) -> DataFrame:
    """Compute each group's index (``number``) and mass, and its language's source count, mass and slice count."""
    lang_window = "OVER (PARTITION BY lang)"
    group_totals = counts.groupBy(GROUP_KEY).agg(
        expr("sum(count) AS total"),
        expr("count(*) AS entries"),
        expr("count_if(is_first AND count > 0) AS terms"),
    )
    return group_totals.selectExpr(
        *GROUP_KEY,
        "entries",
        "row_number() OVER (PARTITION BY lang ORDER BY source) - 1 AS number",
        f"int(count(*) {lang_window}) AS sources",
        f"total + sum(terms) {lang_window} AS mass",
        f"sum(total + terms) {lang_window} AS lang_mass",
        f"ceil(sum(entries) {lang_window} / {SLICE_COUNTS.get(counts.sparkSession)}) AS slices",
    )


def _make_slice_packer():
    build_batch = make_batch_builder(ARRAYS_SCHEMA)

    def pack_slice(entries: pa.Table) -> pa.Table:
        """Pack each group's delta-encoded term ids and counts for one slice.

        A term's id is its rank in the slice, so ids are stable across task retries. The empty term has rank 0.
        """
        encoded = entries["term"].combine_chunks().dictionary_encode()
        term_ids = (
            pc.rank(encoded.dictionary)
            .to_numpy()
            .astype(np.int64)[encoded.indices.to_numpy()]
            - 1
        )
        group_ids = entries["number"].to_numpy().astype(np.int64)
        order = np.argsort(group_ids << 32 | term_ids)
        starts = np.flatnonzero(run_start_mask(group_ids[order]))
        groups = entries.take(order[starts])
        deltas = [pack(np.diff(part)) for part in np.split(term_ids[order], starts[1:])]
        counts = [
            pack(part[1:])
            for part in np.split(entries["count"].to_numpy()[order], starts[1:])
        ]
        num_terms = [len(encoded.dictionary) - 1] * len(groups)
        columns = [
            groups["lang"],
            groups["slice"],
            num_terms,
            groups["number"],
            groups["sources"],
            groups["mass"],
            deltas,
            counts,
        ]
        return pa.Table.from_batches([build_batch(columns)])

    return pack_slice


def _make_pair_scorer():
    build_batch = make_batch_builder(PAIR_SCORES_SCHEMA)

    def score_pair(low_table: pa.Table, high_table: pa.Table) -> pa.Table:
        (left,), (right,) = (
            low_table.drop_columns("lang").to_pylist(),
            high_table.drop_columns("lang").to_pylist(),
        )
        distributions = [
            TermDistribution(
                np.cumsum(unpack(row["gaps"])), unpack(row["counts"]), row["mass"]
            )
            for row in (left, right)
        ]
        pair = [left["low"], left["high"]]
        divergences = chi_squared_divergences(*distributions, left["terms"])
        return pa.Table.from_batches(
            [
                build_batch(
                    [low_table["lang"].take([0, 0]), pair, pair[::-1], divergences]
                )
            ]
        )

    return score_pair
