"""BM25 search that indexes the query items and streams the corpus against that index.

The corpus is never indexed or shuffled. One scan collects term statistics, and a second scores each document against a
broadcast inverted index of the items. Each task keeps a top-k heap per item, and only those heaps are merged.

Scores use integer arithmetic, so they do not depend on summation order. Let N be the number of documents with at least
one term, L the total term count, n the document length in terms, df the document frequency and tf the term frequency::

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    norm   = 100 - b_percent + b_percent * n * N div L
    score  = sum of weight * (10^9 * tf div (1000 * tf + k1_tenths * norm)) over the item's terms, repeats included
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc
from pyspark.sql.types import StructType

from kithstar.llm.arrays import lengths_to_offsets, owners, concat_ranges
from kithstar.llm.heaps import TopKHeaps
from kithstar.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    rebatch_by_bytes,
    map_batches,
    iter_text_blocks,
)
from kithstar.llm.terms import build_translation_table, iter_term_windows
from kithstar.operators.ranking import top_k_per_group
from kithstar.settings import Setting
from kithstar.sources.scratch import Snapshot, union_snapshots, snapshot

# Approximate bytes of item text in each block that is indexed and broadcast.
INDEX_BYTES = Setting("spark.kithstar.llm.indexBytes", 8 << 20)

TERM_ALPHABET = build_translation_table(string.ascii_letters + string.digits)

# Limits the number of scores a task holds in memory and the number of postings it traverses at a time.
MAX_SCORE_CELLS = 1 << 21

# Terms that occur in at least 1 / DENSE_SHARE of the items have their postings stored as a dense row.
DENSE_SHARE = 64

MAX_SATURATION = 10**6
MAX_EXACT_FLOAT = 2**53


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def norms(self, lengths: np.ndarray, num_docs: int, total_terms: int) -> np.ndarray:
        # Use Python integers because the product can overflow 64 bits on a very large corpus.
        relative_lengths = [
            self.b_percent * length * num_docs // max(total_terms, 1)
            for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(relative_lengths, np.int64)

    def saturations(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (
            1000
            * MAX_SATURATION
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * norms)
        )

    @staticmethod
    def weights(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        idfs = [
            math.log((2 * num_docs + 2) / (2 * doc_freq + 1))
            for doc_freq in doc_freqs.tolist()
        ]
        return np.floor(1000 * np.array(idfs)).astype(np.int64)


class TermCounts(NamedTuple):
    """Sparse (text, term, count) entries for a vocabulary, sorted by text, plus the text ``lengths`` in terms."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def count_terms(texts: pa.Array, vocabulary: pa.Array, chunk_bytes: int) -> TermCounts:
    """Count the vocabulary terms in each text. Out-of-vocabulary terms only count towards the text length."""
    lengths = np.zeros(len(texts), np.int64)
    pairs = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for window in iter_term_windows(texts, TERM_ALPHABET, chunk_bytes):
        lengths += np.diff(window.offsets)
        term_ids = pc.index_in(window.spellings, vocabulary).fill_null(-1).to_numpy()
        new_pairs, new_counts = np.unique(
            (owners(window.offsets) << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        if pairs.size:
            new_pairs, inverse = np.unique(
                np.concatenate([pairs, new_pairs]), return_inverse=True
            )
            new_counts = np.bincount(
                inverse, np.concatenate([counts, new_counts])
            ).astype(np.int64)
        pairs, counts = new_pairs, new_counts
    return TermCounts(pairs >> 32, pairs & 0xFFFFFFFF, counts, lengths)


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index of the items. A term's postings in ``items`` and ``weights`` start at ``offsets[term]``.

    The most frequent terms would dominate posting list traversal, so they are stored as row ``dense_rows[term]`` of
    ``dense`` instead and scored with one matrix multiplication. Only weights small enough to keep its floating-point
    sums exact are stored there.
    """

    offsets: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    dense_rows: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, item_terms: TermCounts, term_weights: np.ndarray) -> "ItemIndex":
        item_count = len(item_terms.lengths)
        weights = item_terms.counts * term_weights[item_terms.terms]
        item_freqs = np.bincount(item_terms.terms, minlength=len(term_weights))
        dense_terms = np.argsort(-item_freqs, kind="stable")[
            : MAX_SCORE_CELLS // max(item_count, 1)
        ]
        dense_terms = dense_terms[
            (item_freqs[dense_terms] > 1)
            & (item_freqs[dense_terms] * DENSE_SHARE >= item_count)
        ]
        dense_rows = np.full(len(term_weights), -1)
        dense = np.zeros((len(dense_terms), item_count))
        dense_rows[dense_terms] = np.arange(len(dense_terms))
        is_dense = (dense_rows[item_terms.terms] >= 0) & (
            weights <= MAX_EXACT_FLOAT // MAX_SATURATION // max(len(dense_terms), 1)
        )
        dense[dense_rows[item_terms.terms[is_dense]], item_terms.texts[is_dense]] = (
            weights[is_dense]
        )
        sparse_indices = np.flatnonzero(~is_dense)
        sparse_indices = sparse_indices[
            np.argsort(item_terms.terms[sparse_indices], kind="stable")
        ]
        offsets = lengths_to_offsets(
            np.bincount(item_terms.terms[sparse_indices], minlength=len(term_weights))
        )
        return cls(
            offsets,
            item_terms.texts[sparse_indices],
            weights[sparse_indices],
            dense_rows,
            dense,
        )

    def scores(
        self, doc_terms: TermCounts, saturations: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Score documents in batches, yielding each batch's first document index and document-by-item score matrix."""
        bounds = np.searchsorted(doc_terms.texts, np.arange(len(doc_terms.lengths) + 1))
        cum_postings = lengths_to_offsets(np.diff(self.offsets)[doc_terms.terms])[
            bounds[:-1]
        ]
        _, starts = np.unique(
            (cum_postings + sum(self.dense.shape) * np.arange(len(cum_postings)))
            // MAX_SCORE_CELLS,
            return_index=True,
        )
        for start, end in pairwise([*starts.tolist(), len(cum_postings)]):
            batch = slice(bounds[start], bounds[end])
            yield start, self._score(
                end - start,
                doc_terms.texts[batch] - start,
                doc_terms.terms[batch],
                saturations[batch],
            )

    def _score(
        self,
        num_docs: int,
        doc_indices: np.ndarray,
        term_ids: np.ndarray,
        saturations: np.ndarray,
    ) -> np.ndarray:
        # Terms without a dense row map to index -1, an extra last column that is discarded.
        dense_saturations = np.zeros((num_docs, len(self.dense) + 1))
        dense_saturations[doc_indices, self.dense_rows[term_ids]] = saturations
        scores = (dense_saturations[:, :-1] @ self.dense).astype(np.int64)
        posting_counts = self.offsets[term_ids + 1] - self.offsets[term_ids]
        postings = concat_ranges(self.offsets[term_ids], posting_counts)
        flat_indices = (
            np.repeat(doc_indices * scores.shape[1], posting_counts)
            + self.items[postings]
        )
        np.add.at(
            scores.ravel(),
            flat_indices,
            np.repeat(saturations, posting_counts) * self.weights[postings],
        )
        return scores


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, ranking: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each ``item_id, text`` as ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased. Ranks start at 1, and
    ties are broken by ascending ``doc_id``, nulls last. Null and empty texts have no terms and never match; an empty
    input returns no rows. ``docs`` is not deduplicated, so every row is a document. ``items`` is deduplicated, and each
    distinct text of an ``item_id`` (including a null id) is ranked separately. Very long texts are tokenised in
    windows. The corpus is scanned twice per ``INDEX_BYTES`` of item text.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    corpus = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    queries = items.selectExpr("item_id", "string(text) AS text").distinct()
    schema = StructType(
        [
            *queries.select("item_id").schema,
            *StructType.fromDDL("item int, doc_id long, score long"),
        ]
    )
    blocks = iter_text_blocks(queries, INDEX_BYTES.get(docs.sparkSession))
    results = [_search_block(corpus, block, k, ranking, schema) for block in blocks]
    return (
        union_snapshots(results)
        if results
        else _merge_heaps(docs.sparkSession.createDataFrame([], schema), k)
    )


def _search_block(
    corpus: DataFrame, block: pa.RecordBatch, k: int, ranking: Bm25, schema: StructType
) -> Snapshot:
    sc = corpus.sparkSession.sparkContext
    chunk_bytes = CHUNK_BYTES.get(corpus.sparkSession)
    tokens = [
        window.spellings
        for window in iter_term_windows(block["text"], TERM_ALPHABET, chunk_bytes)
    ]
    vocabulary_bc = sc.broadcast(pa.chunked_array(tokens).unique())
    num_docs, total_terms, doc_freqs = _corpus_statistics(corpus, vocabulary_bc)
    item_terms = count_terms(block["text"], vocabulary_bc.value, chunk_bytes)
    index_bc = sc.broadcast(
        (
            vars(ItemIndex.of(item_terms, ranking.weights(doc_freqs, num_docs))),
            block["item_id"],
        )
    )

    def compute_partition_top_k(batches: Batches) -> Iterator[list]:
        index_arrays, item_ids = index_bc.value
        index = ItemIndex(**index_arrays)
        heaps = TopKHeaps(len(item_ids), k)
        for chunk in rebatch_by_bytes(batches, "text", chunk_bytes):
            doc_terms = count_terms(chunk["text"], vocabulary_bc.value, chunk_bytes)
            saturations = ranking.saturations(
                doc_terms.counts,
                ranking.norms(doc_terms.lengths, num_docs, total_terms)[
                    doc_terms.texts
                ],
            )
            for start, scores in index.scores(doc_terms, saturations):
                _push_top_k_candidates(
                    heaps, scores, chunk["doc_id"].slice(start, len(scores)), k
                )
        item_indices, priorities, doc_ids = heaps.entries()
        yield [
            item_ids.take(item_indices),
            item_indices,
            pa.array(doc_ids, mask=priorities % 2 == 0),
            priorities // 2,
        ]

    result = snapshot(
        _merge_heaps(map_batches(corpus, compute_partition_top_k, schema), k)
    )
    vocabulary_bc.destroy()
    index_bc.destroy()
    return result


def _corpus_statistics(corpus: DataFrame, vocabulary_bc) -> tuple[int, int, np.ndarray]:
    """Return the number of documents with a term, the total term count and each vocabulary term's document frequency."""
    chunk_bytes = CHUNK_BYTES.get(corpus.sparkSession)
    num_slots = 2 + len(vocabulary_bc.value)

    def compute_partial_sums(batches: Batches) -> Iterator[list]:
        partial = np.zeros(num_slots, np.int64)
        for chunk in rebatch_by_bytes(batches, "text", chunk_bytes):
            doc_terms = count_terms(chunk["text"], vocabulary_bc.value, chunk_bytes)
            partial[:2] += np.count_nonzero(doc_terms.lengths), doc_terms.lengths.sum()
            partial[2:] += np.bincount(doc_terms.terms, minlength=num_slots - 2)
        yield [np.flatnonzero(partial), partial[partial > 0]]

    partial_sums = map_batches(
        corpus.select("text"), compute_partial_sums, "slot long, part long"
    )
    aggregated = partial_sums.groupBy("slot").sum("part").toArrow()
    totals = np.zeros(num_slots, np.int64)
    totals[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return int(totals[0]), int(totals[1]), totals[2:]


def _push_top_k_candidates(
    heaps: TopKHeaps, scores: np.ndarray, doc_ids: pa.Array, k: int
) -> None:
    """Push the scores that could enter the top k. A priority's lowest bit marks a non-null id, so nulls lose ties."""
    thresholds = np.maximum(heaps.floors // 2, 1)
    if len(scores) > k and (unfilled := np.flatnonzero(heaps.floors == 0)).size:
        thresholds[unfilled] = np.maximum(
            np.partition(scores[:, unfilled], -k, axis=0)[-k], 1
        )
    doc_indices, item_indices = np.nonzero(scores >= thresholds)
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    heaps.offer(
        item_indices,
        2 * scores[doc_indices, item_indices] + has_id[doc_indices],
        doc_ids.fill_null(0).to_numpy()[doc_indices],
    )


def _merge_heaps(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_k_per_group(
        candidates, ["item"], [desc("score"), asc_nulls_last("doc_id")], k
    )
    return top_k.selectExpr("item_id", "int(position + 1) AS rank", "doc_id", "score")
