"""Order MinHash fingerprints (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

Each k-mer is tagged with its occurrence index, so repeats become distinct elements. Each permutation selects its
smallest few elements, which are sorted by text position and hashed as a tuple. Two texts match on a tuple only if they
share those k-mers in the same order, so reordering passages lowers the similarity just as edits do.
The permutations are evenly spaced rotations of a single hash, so a text's elements only need to be sorted once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, lit, sequence, substring

from kithstar.llm.arrays import GOLDEN_GAMMA, to_list_array, splitmix64, run_start_mask
from kithstar.llm.tasks import limit_arrow_batches, strings
from kithstar.llm.words import to_code_points

HEX_DIGITS = 8

# Very long texts are processed in chunks of this many k-mers.
STEP = 1 << 18

UPPER_HALF = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of ``tuples`` hashes, each covering ``tuple_size`` k-mers of ``k`` code points."""

    k: int = 8
    tuple_size: int = 2
    tuples: int = 64

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.tuples) < 1:
            raise ValueError("k, tuple_size and tuples must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, encoded as eight hex digits per tuple.

        The fingerprint depends only on the text, so identical texts have identical fingerprints. Null is treated as
        empty, and a text shorter than ``k`` is a single k-mer. Very long texts use twelve bytes of memory per character.
        """
        return self.fingerprints(text)[0]

    def fingerprints(self, *texts: Column | str) -> Column:
        """Return an array with one fingerprint per column. Duplicate texts within a batch are hashed only once."""
        num_columns = len(texts)

        def fingerprint_texts(*columns: pa.Array) -> pa.Array:
            flat_texts = [
                text for row in zip(*map(strings, columns), strict=True) for text in row
            ]
            distinct_texts = list(dict.fromkeys(flat_texts))
            hex_by_text = {
                text: row.tobytes().hex()
                for text, row in zip(
                    distinct_texts, self.signatures(distinct_texts), strict=True
                )
            }
            return to_list_array(
                np.arange(0, len(flat_texts) + 1, num_columns),
                pa.array(map(hex_by_text.get, flat_texts), pa.string()),
            )

        limit_arrow_batches(SparkSession.active())
        return arrow_udf(fingerprint_texts, "array<string>")(*texts)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

        This is the ``tuple_size``-th root of the fraction of matching tuples. It estimates the weighted Jaccard
        similarity of the texts when their shared k-mers appear in the same order, and is lower otherwise.
        """
        width = lit(HEX_DIGITS)
        starts = sequence(lit(1), lit(self.tuples * HEX_DIGITS), width)

        def count_matches(acc: Column, start: Column) -> Column:
            return acc + (
                substring(left, start, width) == substring(right, start, width)
            ).cast("int")

        return F.pow(
            aggregate(starts, lit(0), count_matches) / self.tuples, 1 / self.tuple_size
        )

    def signatures(self, texts: list[str]) -> np.ndarray:
        """Return one row of big-endian 32-bit tuple hashes per text."""
        rotations = (np.arange(self.tuples, dtype=np.uint64) << 32) // self.tuples << 32
        rank_offsets = np.arange(self.tuple_size)[:, None]
        selected = np.empty((len(texts), self.tuple_size, self.tuples), np.uint64)
        for text_idx, text in enumerate(texts):
            kmers = self._kmers(text)
            elements = _sorted_elements(kmers)
            positions = elements.take(
                elements.searchsorted(rotations) + rank_offsets, mode="wrap"
            ).astype(np.uint32)
            selected[text_idx] = kmers[np.sort(positions, axis=0)]
        hashes = np.zeros((len(texts), self.tuples), np.uint64)
        for i in range(self.tuple_size):
            hashes = splitmix64(hashes + (selected[:, i] << 32))
        return hashes.astype(">u4")

    def _kmers(self, text: str) -> np.ndarray:
        """Return a 32-bit hash of each k-mer."""
        text = text.ljust(self.k, "\uffff")
        kmers = np.empty(len(text) - self.k + 1, np.uint32)
        for start in range(0, len(kmers), STEP):
            hashes = (
                to_code_points(text[start : start + STEP + self.k - 1]) * GOLDEN_GAMMA
            )
            width = 1
            while width < self.k:
                step = min(width, self.k - width)
                hashes = (hashes[:-step] >> 17) + hashes[step:]
                width = width + step
                hashes *= GOLDEN_GAMMA
            kmers[start : start + STEP] = hashes >> 32
        return kmers


def _sorted_elements(kmers: np.ndarray) -> np.ndarray:
    """Return sorted 64-bit keys: a hash of (k-mer, occurrence index) in the upper 32 bits, position in the lower 32."""
    elements = kmers.astype(np.uint64)
    chunks = {
        start: elements[start : start + STEP] for start in range(0, len(elements), STEP)
    }
    for start, chunk in chunks.items():
        chunk <<= 32
        chunk |= np.arange(start, start + len(chunk), dtype=np.uint64)
    elements.sort()
    last_kmer, last_kmer_count = 0, 0
    for chunk in chunks.values():
        kmer_bits = chunk & UPPER_HALF
        indices = np.arange(len(chunk), dtype=np.uint64)
        occurrence = indices - np.maximum.accumulate(
            indices * run_start_mask(kmer_bits)
        )
        if last_kmer_count:
            occurrence[kmer_bits == last_kmer] += last_kmer_count
        last_kmer = kmer_bits[-1]
        last_kmer_count = occurrence[-1] + 1
        chunk[:] = splitmix64(kmer_bits + occurrence) & UPPER_HALF | chunk - kmer_bits
    elements.sort()
    return elements
