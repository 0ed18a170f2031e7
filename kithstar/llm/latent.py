"""Latent semantic analysis of corpus passages using randomised SVD (Halko, Martinsson and Tropp, 2011).

The matrix ``A`` has one L2-normalised TF-IDF row per passage. Words are hashed to ``TERMS`` term ids for document
frequency counts, and signed feature hashing maps those ids to the ``COLUMNS`` of the matrix. The texts are scanned once
and only their term ids are materialised. Each pass over the ids aggregates one small product of ``A``, so the data
shuffled and collected has a fixed size per task. The range finder multiplies by a sparse random matrix (Clarkson and
Woodruff, 2013), and power iterations with ``A.T @ A`` then refine that range and project ``A`` onto it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithstar.llm.arrays import (
    from_binary,
    splitmix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    to_binary,
)
from kithstar.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    rebatch_by_bytes,
    map_batches,
    strings,
    sum_over_chunks,
)
from kithstar.llm.word_hashes import WordHashes
from kithstar.sources.scratch import snapshot

TERMS = 1 << 19
COLUMNS = 1 << 12
OVERSAMPLING = 16

# Padding term id for a text's last passage. Its weight is 0.
NO_TERM = TERMS

ROWS_PER_BATCH = 32

# Sketch rows per extracted singular vector. A sparse sketch needs more rows than a Gaussian one.
SKETCH_ROWS = 2

# Fraction of the trace of A.T @ A added to its diagonal, so that a rank-deficient corpus can still be factorised.
RELATIVE_SHIFT = 1e-6


@dataclass(frozen=True)
class Passages:
    """Texts split into fixed-width rows of term ids. Text ``i`` spans rows ``offsets[i]`` to ``offsets[i + 1]``."""

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, words: WordHashes, width: int) -> "Passages":
        lengths = np.diff(words.offsets)
        offsets = lengths_to_offsets(-(-lengths // width))
        terms = np.full((offsets[-1], width), NO_TERM, np.int32)
        terms.ravel()[concat_ranges(offsets[:-1] * width, lengths)] = (
            words.hashes & np.uint64(TERMS - 1)
        )
        return cls(terms, offsets)

    @classmethod
    def of(cls, texts: Sequence[str], width: int) -> "Passages":
        return cls.cut(WordHashes.of(texts), width)

    @classmethod
    def unpack(cls, column: pa.Array, width: int) -> "Passages":
        terms, offsets = from_binary(column, np.int32)
        return cls(terms.reshape(-1, width), offsets // width)

    def pack(self) -> pa.Array:
        """Serialise the term ids to one binary value per text."""
        return to_binary(self.terms.ravel(), self.offsets * self.terms.shape[1])

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return the signed IDF weight that each term contributes to its column."""
        return idf.take(self.terms) * (
            1 - (self.terms & COLUMNS).astype(np.float32) * (2 / COLUMNS)
        )

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        weights = self.weights(idf)
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)

    def times(self, weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A @ matrix``."""
        product = np.empty((len(weights), 1, matrix.shape[1]), np.float32)
        columns = self.terms & COLUMNS - 1
        for start in range(0, len(weights), ROWS_PER_BATCH):
            rows = slice(start, start + ROWS_PER_BATCH)
            np.matmul(
                weights[rows, None],
                matrix.take(columns[rows], axis=0),
                out=product[rows],
            )
        return product[:, 0]

    def add_transposed_times(
        self, total: np.ndarray, weights: np.ndarray, matrix: np.ndarray
    ) -> None:
        """Add ``A.T @ matrix`` to ``total`` in place."""
        columns = (self.terms.ravel() & COLUMNS - 1).astype(np.uint16)
        order = np.argsort(columns, kind="stable")
        columns = columns[order]
        rows = order // self.terms.shape[1]
        weights = weights.ravel()[order]
        column_offsets = run_offsets(columns).tolist()
        for start, stop in zip(column_offsets, column_offsets[1:], strict=False):
            total[columns[start]] += weights[start:stop].dot(
                matrix.take(rows[start:stop], axis=0)
            )

    def add_sketch(
        self, total: np.ndarray, weights: np.ndarray, seeds: np.ndarray
    ) -> None:
        """Add ``S @ A`` to ``total`` in place, where the CountSketch ``S`` maps each passage to a random row and sign.

        The mapping depends only on the texts' ``seeds`` and the passages, so it is independent of partitioning.
        """
        text_ids = owners(self.offsets)
        hashes = splitmix64(
            seeds[text_ids]
            ^ (np.arange(len(text_ids)) - self.offsets[text_ids]) << 32
            ^ self.terms[:, 0]
        )
        rows = (hashes >> 1).astype(np.intp) % len(total)
        signs = 1 - 2 * (hashes & 1).astype(np.float32)
        flat_indices = rows[:, None] * COLUMNS + (self.terms & COLUMNS - 1)
        np.add.at(
            total.ravel(), flat_indices.ravel(), (weights * signs[:, None]).ravel()
        )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the per-term ``idf`` and the top right singular vectors and values of the passage matrix."""

    passage_words: int
    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    @cached_property
    def directions(self) -> np.ndarray:
        """Return the latent term vectors, L2-normalised so that a few common words do not dominate cosine similarity."""
        return self.basis / (np.linalg.norm(self.basis, axis=1, keepdims=True) + 1e-30)

    def embed(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a unit-length embedding for each span of words. Spans must be non-empty."""
        passages = Passages.cut(
            WordHashes(
                hashes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ),
            self.passage_words,
        )
        passage_vectors = passages.times(passages.weights(self.idf), self.directions)
        vectors = passage_vectors[passages.offsets[:-1]]
        passage_counts = np.diff(passages.offsets)
        for passage_index in range(1, passage_counts.max(initial=0)):
            active_spans = np.flatnonzero(passage_counts > passage_index)
            vectors[active_spans] += passage_vectors[
                passages.offsets[active_spans] + passage_index
            ]
        return vectors / (
            np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None] + 1e-12
        )


def fit_latent_space(
    docs: DataFrame, rank: int = 128, passage_words: int = 24, power_iterations: int = 2
) -> LatentSpace:
    """Fit an LSA model to the passages of every ``text``. Null and empty texts are ignored; rows are not deduplicated.

    The texts are scanned once, and their materialised term ids ``power_iterations + 2`` times. ``doc_id`` only seeds
    the random sketch, and may be null or duplicated.
    """
    if power_iterations < 1:
        raise ValueError(
            "the passages are projected in the last power iteration, so there must be one"
        )
    max_chunk_bytes = CHUNK_BYTES.get(docs.sparkSession)

    def encode_terms(batches: Batches) -> Iterator[list]:
        for chunk in rebatch_by_bytes(batches, "text", max_chunk_bytes):
            yield [
                Passages.of(strings(chunk["text"]), passage_words).pack(),
                chunk["seed"],
            ]

    texts = docs.selectExpr("string(text) AS text", "xxhash64(doc_id) AS seed")
    terms_snapshot = snapshot(
        map_batches(texts, encode_terms, "text binary, seed long")
    )

    def count_terms(total: np.ndarray, chunk: pa.RecordBatch) -> None:
        terms = np.sort(Passages.unpack(chunk["text"], passage_words).terms, axis=1)
        np.add.at(total, terms[np.diff(terms, axis=1, append=NO_TERM) != 0], 1)
        total[NO_TERM] += len(terms)

    doc_freqs = sum_over_chunks(terms_snapshot.frame, count_terms, (TERMS + 1,))
    idf = np.append(
        np.log((doc_freqs[NO_TERM] + 2) / (doc_freqs[:NO_TERM] + 1)), 0
    ).astype(np.float32)

    def add_sketch(total: np.ndarray, chunk: pa.RecordBatch) -> None:
        passages = Passages.unpack(chunk["text"], passage_words)
        passages.add_sketch(total, passages.unit_weights(idf), chunk["seed"].to_numpy())

    def run_power_iteration(basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Refine the factors from ``A.T @ A @ basis``. The Nystrom approximation avoids a second pass over the data."""
        basis_f32 = basis.astype(np.float32, order="C")
        shift = RELATIVE_SHIFT * max(1, doc_freqs[NO_TERM])

        def add_gram_product(total: np.ndarray, chunk: pa.RecordBatch) -> None:
            passages = Passages.unpack(chunk["text"], passage_words)
            weights = passages.unit_weights(idf)
            passages.add_transposed_times(
                total, weights, passages.times(weights, basis_f32)
            )

        product = (
            sum_over_chunks(
                terms_snapshot.frame, add_gram_product, basis.shape, np.float32
            )
            + shift * basis
        )
        nystrom_factor = np.linalg.solve(
            np.linalg.cholesky(basis.T @ product), product.T
        ).T
        vectors, shifted_values, _ = np.linalg.svd(nystrom_factor, full_matrices=False)
        return vectors, np.sqrt(np.maximum(shifted_values**2 - shift, 0))

    oversampled_rank = min(COLUMNS, rank + OVERSAMPLING)
    sketch = sum_over_chunks(
        terms_snapshot.frame,
        add_sketch,
        (SKETCH_ROWS * oversampled_rank, COLUMNS),
        np.float32,
    )
    vectors, values, _ = np.linalg.svd(sketch.T.astype(np.float64), full_matrices=False)
    for _ in range(power_iterations):
        vectors, values = run_power_iteration(vectors[:, :oversampled_rank])
    terms_snapshot.release()
    return LatentSpace(
        passage_words,
        idf,
        vectors[:, :rank].astype(np.float32, order="C"),
        values[:rank],
    )
