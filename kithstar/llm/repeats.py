"""Exact substring deduplication using suffix arrays.

A *window* is ``length`` consecutive bytes of one document. Its *anchor* (minimizer) is the minimum hash of its shorter
substrings, so equal windows have equal anchors. A *piece* is a run of consecutive windows with the same anchor position.

1. Count anchors across the corpus. A piece whose anchor occurs only once cannot contain a duplicate.
2. For each shard, build the suffix array and LCP array of the remaining pieces to find duplicates within the shard.
3. Shuffle the remaining windows by anchor, as runs in suffix order. Merging those runs by binary search finds
   duplicates across shards without comparing shards pairwise.
4. Send the duplicate positions back to each shard and remove those windows from its text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from kithstar.llm.arrays import (
    GOLDEN_GAMMA,
    interval_mask,
    from_binary,
    splitmix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    run_start_mask,
    to_struct_list_array,
    to_binary,
)
from kithstar.llm.shards import Shards, lookup_corpus_counts
from kithstar.llm.suffix_arrays import (
    build_lcp_array,
    eight_byte_words,
    merge_runs,
    build_suffix_array,
)
from kithstar.llm.tasks import CHUNK_BYTES, Batches, rebatch_by_bytes, map_batches
from kithstar.settings import Setting

# Skew threshold: anchors with more pieces than this are salted by window content and spread over several tasks.
MERGE_PIECES = Setting("spark.kithstar.llm.mergePieces", 8_192)

RUN_SCHEMA = "route long, doc_id long, shard long, start int, repeats int, text binary, suffixes binary"
REPEAT_SCHEMA = "shard long, start int, repeats int"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every ``length``-byte substring of ``text`` that also occurs earlier in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the ``kept``
    bytes, which may end in the middle of a UTF-8 character. "Earlier" means a smaller ``doc_id`` or a smaller offset in
    the same text. Matches may overlap, are evaluated against the original input, and never span documents. Null text is
    treated as empty. Null ids sort last and ties on id are broken by read order, so one of several identical rows is
    left intact.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    spark = docs.sparkSession
    finder = _RepeatFinder(
        length, max(1, CHUNK_BYTES.get(spark) // 2), MERGE_PIECES.get(spark)
    )
    shards = Shards.of(docs.select(col("doc_id").cast("long"), "text"))
    repeated_anchors = shards.repeated_keys(
        finder.anchors, bytes_per_key=(finder.choices + 1) / 2
    )
    runs = shards.receive(repeated_anchors, finder.sort_shard, RUN_SCHEMA)
    sorted_runs = runs.repartition("route").sortWithinPartitions(
        "route", asc_nulls_last("doc_id"), "shard", "start"
    )
    return shards.receive(
        map_batches(sorted_runs, finder.merge, REPEAT_SCHEMA), finder.cut, RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side deduplication steps. Each holds working arrays for at most ``stretch`` bytes of text at a time."""

    length: int
    stretch: int
    merge_pieces: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor size in bytes: the largest power of two up to a third of the window length, and at least 8."""
        return 1 << max(3, (self.length // 3).bit_length() - 1)

    @property
    def choices(self) -> int:
        """Number of candidate anchors per window, which is also the maximum number of windows in a piece."""
        return self.length - self.anchor_bytes + 1

    def anchors(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(
            [anchors for _, _, anchors in self._pieces(*from_binary(batch["text"]))]
        )

    def _pieces(
        self, text: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the pieces' start offsets, window counts and anchors for each ``stretch``-byte chunk of the shard."""
        is_window_start = interval_mask(
            len(text),
            offsets[:-1],
            np.maximum(offsets[:-1], offsets[1:] - self.length + 1),
        )
        if len(text) < self.length:
            yield np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        for begin in range(0, len(text) - self.length + 1, self.stretch):
            hashes = _substring_hashes(
                text[begin : begin + self.stretch + self.length - 1], self.anchor_bytes
            )
            min_hashes = _sliding_minimum(hashes, self.choices)
            is_piece_start = run_start_mask(
                min_hashes, is_window_start[begin : begin + len(min_hashes)]
            )
            is_piece_start[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
            starts = np.flatnonzero(is_piece_start)
            valid = is_window_start[begin + starts]
            yield begin + starts[valid], np.diff(starts, append=len(min_hashes))[
                valid
            ], splitmix64(min_hashes[starts[valid]])

    def sort_shard(
        self, shard_id: int, batch: pa.RecordBatch, messages: pa.Table
    ) -> Iterator[list]:
        """Yield the shard's sorted runs, plus rows with null text for the duplicates found within the shard."""
        text, offsets = from_binary(batch["text"])
        chunks = list(self._pieces(text, offsets))
        all_counts = lookup_corpus_counts(
            np.concatenate([anchors for _, _, anchors in chunks]), messages
        )
        split_points = np.cumsum([len(starts) for starts, _, _ in chunks])[:-1]
        for pieces, counts in zip(
            chunks, np.split(all_counts, split_points), strict=True
        ):
            starts, sizes, anchors, counts = (
                column[counts > 1] for column in (*pieces, counts)
            )
            unique_starts, duplicate_starts = self._first_occurrences(
                text, starts, sizes
            )

            local_ranges = _positions_to_ranges(
                np.full(len(duplicate_starts), shard_id), duplicate_starts
            )
            nulls = [None] * len(local_ranges[0])
            yield [
                splitmix64(local_ranges[0] + local_ranges[1]).view(np.int64),
                nulls,
                *local_ranges,
                nulls,
                nulls,
            ]

            piece_ids = np.searchsorted(starts, unique_starts, side="right") - 1
            salts = self._salts(
                text, unique_starts, (counts[piece_ids] - 1) // self.merge_pieces + 1
            )
            run_order = np.argsort(piece_ids << 32 | salts, kind="stable")
            unique_starts = unique_starts[run_order]
            piece_ids = piece_ids[run_order]
            salts = salts[run_order]
            run_bounds = run_offsets(piece_ids, salts)
            suffixes = (unique_starts - starts[piece_ids]).astype(
                np.min_scalar_type(self.choices)
            )
            piece_ids = piece_ids[run_bounds[:-1]]
            salts = salts[run_bounds[:-1]]
            byte_lengths = sizes[piece_ids] + self.length - 1
            yield [
                anchors[piece_ids].view(np.int64) + salts,
                batch["doc_id"].take(
                    np.searchsorted(offsets, starts[piece_ids], side="right") - 1
                ),
                np.full(len(piece_ids), shard_id),
                starts[piece_ids],
                np.zeros(len(piece_ids), np.int32),
                to_binary(
                    text[concat_ranges(starts[piece_ids], byte_lengths)],
                    lengths_to_offsets(byte_lengths),
                ),
                to_binary(suffixes, run_bounds),
            ]

    def _first_occurrences(
        self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the pieces' window positions into first occurrences (in suffix order) and duplicates."""
        if not starts.size:
            return starts, starts
        begin = starts[0]
        ends = starts + sizes + self.length - 1
        byte_positions = begin + np.flatnonzero(
            interval_mask(ends[-1] - begin, starts - begin, ends - begin)
        )
        suffix_array = build_suffix_array(text[byte_positions])
        content_ids = np.cumsum(
            build_lcp_array(text[byte_positions], suffix_array, self.length)
            < self.length
        )
        positions = byte_positions[suffix_array]
        is_window = interval_mask(
            ends[-1] - begin, starts - begin, starts + sizes - begin
        )[positions - begin]
        positions = positions[is_window]
        group_offsets = run_offsets(content_ids[is_window])
        first_positions = np.minimum.reduceat(positions, group_offsets[:-1])
        return (
            first_positions,
            positions[positions != np.repeat(first_positions, np.diff(group_offsets))],
        )

    def _salts(
        self, text: np.ndarray, window_starts: np.ndarray, num_salts: np.ndarray
    ) -> np.ndarray:
        """Return a salt in ``[0, num_salts)`` for each window, hashed from its content so equal windows share a salt."""
        salts = np.zeros(len(window_starts), np.int64)
        skewed = np.flatnonzero(num_salts > 1)
        hashes = np.zeros(len(skewed), np.uint64)
        for offset in range(self.length if skewed.size else 0):
            hashes = (hashes + text[window_starts[skewed] + offset]) * GOLDEN_GAMMA
        salts[skewed] = (hashes >> 32) % num_salts[skewed]
        return salts

    def merge(self, batches: Batches) -> Iterator[list]:
        """Yield the duplicate ranges in runs sorted by ``route`` (salted anchor) and corpus order. A route may span chunks."""
        last_route = None
        carryover = np.empty(0, np.uint8)
        for chunk in rebatch_by_bytes(batches, "text", self.stretch):
            is_local_duplicate = pc.greater(chunk["repeats"], 0)
            yield chunk.filter(is_local_duplicate).select(
                ["shard", "start", "repeats"]
            ).columns
            runs = chunk.filter(pc.invert(is_local_duplicate))
            if not len(runs):
                continue
            routes = runs["route"].to_numpy()
            if routes[0] != last_route:
                carryover = carryover[:0]
            duplicates, carryover = self._merge_chunk(runs, carryover)
            last_route = routes[-1]
            yield duplicates

    def _merge_chunk(
        self, runs: pa.RecordBatch, carryover: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return the chunk's duplicate ranges and the distinct windows of its last route.

        ``carryover`` holds the distinct windows that earlier chunks contained for this chunk's first route.
        """
        text, text_offsets = from_binary(runs["text"])
        suffixes, suffix_offsets = from_binary(
            runs["suffixes"], np.min_scalar_type(self.choices)
        )
        route_offsets = run_offsets(runs["route"].to_numpy())
        row_ids = owners(suffix_offsets)
        group_ids = owners(route_offsets)[row_ids]
        run_ids = (
            row_ids
            - route_offsets[group_ids]
            + ((group_ids == 0) & (carryover.size > 0))
        )

        carryover_starts = np.arange(0, len(carryover), self.length)
        text = np.concatenate([carryover, text])
        starts = np.concatenate(
            [carryover_starts, len(carryover) + text_offsets[row_ids] + suffixes]
        )
        group_ids, run_ids = (
            np.concatenate([np.zeros_like(carryover_starts), column])
            for column in (group_ids, run_ids)
        )
        unique_indices = merge_runs(text, starts, group_ids, run_ids, self.length)

        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[unique_indices] = False
        row_ids = row_ids[is_duplicate[len(carryover_starts) :]]
        suffixes = suffixes[is_duplicate[len(carryover_starts) :]]
        duplicates = _positions_to_ranges(
            runs["shard"].to_numpy()[row_ids],
            runs["start"].to_numpy()[row_ids] + suffixes,
        )
        last_route_starts = starts[
            unique_indices[group_ids[unique_indices] == group_ids[-1]]
        ]
        return (
            duplicates,
            sliding_window_view(text, self.length)[last_route_starts].ravel(),
        )

    def cut(
        self, _: int, batch: pa.RecordBatch, duplicates: pa.Table
    ) -> Iterator[list]:
        """Remove the duplicate ranges from a shard's text and yield its result rows."""
        text, offsets = from_binary(batch["text"])
        duplicates = duplicates.sort_by("start")
        starts = duplicates["start"].to_numpy().astype(np.int64)
        ends = starts + duplicates["repeats"].to_numpy() + self.length - 1
        is_range_start = run_start_mask(np.searchsorted(offsets, starts, side="right"))
        is_range_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_range_start]
        ends = ends[np.roll(is_range_start, -1)]

        range_offsets = np.searchsorted(starts, offsets)
        doc_starts = offsets[owners(range_offsets)]
        removed = to_struct_list_array(
            range_offsets, start=starts - doc_starts, end=ends - doc_starts
        )
        kept = to_binary(
            text[~interval_mask(len(text), starts, ends)],
            offsets - lengths_to_offsets(ends - starts)[range_offsets],
        )
        yield [batch["doc_id"], np.diff(offsets), removed, kept]


def _substring_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Hash every ``size``-byte substring. ``size`` must be 8 times a power of two."""
    hashes, width = eight_byte_words(text)[:-8], 8
    hashes *= GOLDEN_GAMMA
    while width < size:
        hashes = (hashes[:-width] ^ hashes[:-width] >> 29) + hashes[width:]
        hashes *= GOLDEN_GAMMA
        width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _positions_to_ranges(
    shard_ids: np.ndarray, positions: np.ndarray
) -> list[np.ndarray]:
    """Collapse consecutive positions into ``shard, start, count`` ranges."""
    distinct_shards, shard_indices = np.unique(shard_ids, return_inverse=True)
    keys = np.sort(shard_indices << 32 | positions)
    bounds = run_offsets(keys - np.arange(len(keys)))
    return [
        distinct_shards[keys[bounds[:-1]] >> 32],
        keys[bounds[:-1]] & 0xFFFFFFFF,
        np.diff(bounds),
    ]
