"""Detect verbatim and paraphrased benchmark contamination in a corpus.

Benchmark items and item-length document windows are embedded in the corpus's latent space. A window with high cosine
similarity to an item is a candidate. The span around it is then verified against the whole item using the longest
common subsequence (LCS), IDF-weighted word coverage, and whether the span contains the item's answer.

Most window-item pairs would fail verification regardless of their similarity. An inverted index of the items' rare
words prunes them up front, so the cost scales with word overlap rather than corpus size times benchmark size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, sort_array

from kithstar.llm.arrays import (
    lengths_to_offsets,
    owners,
    lookup_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from kithstar.llm.latent import TERMS, LatentSpace
from kithstar.llm.tasks import map_texts, named, strings, iter_text_blocks
from kithstar.llm.word_hashes import WordHashes
from kithstar.operators.skew import HotKeys
from kithstar.settings import BROADCAST_ROWS, Setting
from kithstar.sources.scratch import union_snapshots, snapshot

# Bytes of benchmark text sent to the tasks at once. A larger benchmark is searched block by block.
BENCHMARK_BYTES = Setting("spark.kithstar.llm.benchmarkBytes", 4 << 20)

# Number of trailing words used as the answer when an item has none.
CLOSING_WORDS = 4

# Minimum LCS length for a match. Shorter items must match in full.
MIN_WORDS = 7

# Limits the rare-word occurrences and window words that a task holds in memory at once.
WORDS_PER_BATCH = 1 << 18

# An item's most common words, up to this fraction of the required weight, are assumed present and not indexed.
GRANTED_SHARE = 0.75


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a document span as a leak of a benchmark item.

    The span must contain a ``coverage`` fraction of the item's words, weighted by IDF. Its LCS with the item must
    cover an ``in_order`` fraction of the item's words, or ``in_order_with_answer`` if it also contains the answer.
    A span is a window with similarity of at least ``cosine``, padded on each side by a passage plus a quarter of the
    item's length.
    """

    cosine: float = 0.42
    coverage: float = 0.5
    in_order: float = 0.55
    in_order_with_answer: float = 0.3


def lcs_length(masks: dict[int, int], length: int, words: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm (Crochemore et al., 2001).

    ``masks`` maps each word of the other sequence, which has ``length`` words, to a bitmask of its positions.
    """
    full_mask = unmatched = (1 << length) - 1
    for mask in filter(None, map(masks.get, words)):
        matches = unmatched & mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return length - unmatched.bit_count()


class _BenchmarkItem:
    """A benchmark item with precomputed position bitmasks and IDF weights."""

    def __init__(self, words: list[int], answer: list[int], idf: np.ndarray):
        self.length = len(words)
        self.answer = answer or words[-CLOSING_WORDS:]
        self.masks = {}
        for position, word in enumerate(words):
            self.masks[word] = self.masks.get(word, 0) | 1 << position
        self.weights = {word: float(idf[word % TERMS]) for word in self.masks}
        self.total_weight = sum(self.weights.values())

    def judge(self, span: list[int], rules: LeakRules) -> tuple[float, bool] | None:
        """Return the LCS fraction of the item and whether ``span`` contains the answer, or None if it is not a leak."""
        if (
            sum(map(self.weights.get, self.weights.keys() & span))
            < rules.coverage * self.total_weight
        ):
            return None
        lcs_len = lcs_length(self.masks, self.length, span)
        answer_len = len(self.answer)
        has_answer = any(
            span[start : start + answer_len] == self.answer
            for start in range(len(span))
        )
        threshold = self.length * (
            rules.in_order_with_answer if has_answer else rules.in_order
        )
        return (
            (lcs_len / self.length, has_answer)
            if lcs_len >= max(threshold, min(self.length, MIN_WORDS))
            else None
        )


class _RareWordIndex:
    """Inverted index of the items' rare words, with their weights and positions.

    ``needs`` holds the minimum rare-word weight required to match each item.
    """

    def __init__(self, items: list[_BenchmarkItem], coverage: float):
        self.needs = np.empty(len(items), np.int64)
        entries = []
        for item_idx, item in enumerate(items):
            assumed_weight = 0.0
            required_weight = coverage * item.total_weight
            for word in sorted(item.weights, key=item.weights.get):
                if (
                    assumed_weight + item.weights[word]
                    <= GRANTED_SHARE * required_weight
                ):
                    assumed_weight += item.weights[word]
                else:
                    entries.append(
                        (
                            word,
                            item_idx,
                            math.ceil(item.weights[word]),
                            item.masks[word].bit_length() - 1,
                        )
                    )
            self.needs[item_idx] = math.floor(required_weight - assumed_weight)
        words, *columns = np.array(entries, np.uint64).reshape(-1, 4).T
        self.vocabulary, self.words = np.unique(words, return_inverse=True)
        self.items, self.weights, self.places = (
            column.astype(np.int64) for column in columns
        )

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index entry and position of each rare-word occurrence, sorted in that order and batched by item."""
        word_ids = lookup_indices(self.vocabulary, hashes)
        positions = np.flatnonzero(word_ids >= 0)
        positions = positions[np.argsort(word_ids[positions], kind="stable")]
        offsets = lengths_to_offsets(
            np.bincount(word_ids[positions], minlength=len(self.vocabulary))
        )
        counts = np.diff(offsets)[self.words]
        item_offsets = run_offsets(self.items)
        for start, end in pairwise(
            item_offsets[
                run_offsets(
                    lengths_to_offsets(counts)[item_offsets[:-1]] // WORDS_PER_BATCH
                )
            ]
        ):
            occurrences = concat_ranges(
                offsets[self.words[start:end]], counts[start:end]
            )
            yield np.repeat(np.arange(start, end), counts[start:end]), positions[
                occurrences
            ]


class _BenchmarkIndex:
    """Search index over a block of benchmark items, holding their embeddings and rare words."""

    def __init__(
        self,
        ids: list,
        texts: list[str],
        answers: list[str],
        space: LatentSpace,
        rules: LeakRules,
    ):
        self.space, self.rules = space, rules
        words = WordHashes.of(texts)
        answer_words = WordHashes.of(answers)
        non_empty = np.flatnonzero(np.diff(words.offsets))
        self.ids = [ids[i] for i in non_empty]
        self.lengths = np.diff(words.offsets)[non_empty]
        self.items = [
            _BenchmarkItem(
                words.in_text(i).tolist(), answer_words.in_text(i).tolist(), space.idf
            )
            for i in non_empty
        ]
        self.vectors = space.embed(words.hashes, words.offsets[non_empty], self.lengths)
        self.words_before = space.passage_words + self.lengths // 4
        self.words_after = (
            self.lengths + np.diff(answer_words.offsets)[non_empty] + self.words_before
        )
        self.rare = _RareWordIndex(self.items, rules.coverage)

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the best match for each leaked item in each text."""
        words = WordHashes.of(texts)
        leaks: list[dict[int, tuple]] = [{} for _ in texts]
        for text_idx, item_idx, start, end, cosine in self._candidates(words):
            if match := self.items[item_idx].judge(
                words.hashes[start:end].tolist(), self.rules
            ):
                leaks[text_idx][item_idx] = max(
                    (*match, cosine), leaks[text_idx].get(item_idx, ())
                )
        return [
            [(self.ids[item_idx], *scores) for item_idx, scores in text_leaks.items()]
            for text_leaks in leaks
        ]

    def _candidates(
        self, words: WordHashes
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield the text index, item index, span bounds and cosine of each window that meets the cosine threshold."""
        for texts, item_indices, window_starts in self._windows(words):
            starts, ends = _clip_to_text_bounds(
                words, texts, window_starts, window_starts + self.lengths[item_indices]
            )
            vectors = self.space.embed(words.hashes, starts, ends - starts)
            cosines = np.einsum("ij,ij->i", vectors, self.vectors[item_indices])
            columns = (
                texts,
                item_indices,
                *self._stretches(words, texts, item_indices, window_starts),
                cosines,
            )
            yield from zip(
                *[column[cosines >= self.rules.cosine].tolist() for column in columns],
                strict=True,
            )

    def _windows(
        self, words: WordHashes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of text indices, item indices and window starts.

        Each window is aligned with its item on a rare word and has enough rare-word weight in its span.
        """
        word_to_text = owners(words.offsets)
        for entries, positions in self.rare.hits(words.hashes):
            texts = word_to_text[positions]
            item_indices = self.rare.items[entries]
            starts = positions - self.rare.places[entries]
            selected = np.flatnonzero(
                self._rare_weights(words, texts, entries, positions)
                >= self.rare.needs[item_indices]
            )
            # Deduplicate windows offset by less than 1/16 of the item length: their cosine and span are nearly equal.
            buckets = starts[selected] // (
                1 + self.lengths[item_indices[selected]] // 16
            )
            order = np.lexsort((buckets, texts[selected], item_indices[selected]))
            selected = selected[order][
                run_offsets(
                    buckets[order],
                    texts[selected][order],
                    item_indices[selected][order],
                )[:-1]
            ]
            offsets = lengths_to_offsets(
                self.lengths[item_indices[selected]] + self.space.passage_words
            )
            for lo, hi in pairwise(run_offsets(offsets[:-1] // WORDS_PER_BATCH)):
                yield texts[selected[lo:hi]], item_indices[selected[lo:hi]], starts[
                    selected[lo:hi]
                ]

    def _rare_weights(
        self,
        words: WordHashes,
        texts: np.ndarray,
        entries: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return the total weight of the item's distinct rare words in each hit's span.

        Occurrences of a word less than one span length apart form a run, which is counted once. A span contains the
        runs that start before its end, minus those that end before its start.
        """
        item_indices, weights = self.rare.items[entries], self.rare.weights[entries]
        follows_gap = (
            np.diff(positions, prepend=0)
            >= (self.words_before + self.words_after)[item_indices]
        )
        is_run_start, keys = (
            run_start_mask(entries, texts) | follows_gap,
            item_indices << 32 | positions,
        )
        order = np.argsort(keys, kind="stable")
        keys, item_indices, window_starts = (
            keys[order],
            item_indices[order],
            (positions - self.rare.places[entries])[order],
        )
        starts, ends = (
            keys.searchsorted(item_indices << 32 | bound)
            for bound in self._stretches(
                words, texts[order], item_indices, window_starts
            )
        )
        cum_started, cum_ended = (
            lengths_to_offsets((weights * mask)[order])
            for mask in (is_run_start, np.roll(is_run_start, -1))
        )
        weights[order] = cum_started[ends] - cum_ended[starts]
        return weights

    def _stretches(
        self,
        words: WordHashes,
        texts: np.ndarray,
        item_indices: np.ndarray,
        window_starts: np.ndarray,
    ) -> tuple:
        return _clip_to_text_bounds(
            words,
            texts,
            window_starts - self.words_before[item_indices],
            window_starts + self.words_after[item_indices],
        )


def _clip_to_text_bounds(
    words: WordHashes, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    return np.maximum(starts, words.offsets[texts]), np.minimum(
        ends, words.offsets[1:][texts]
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    space: LatentSpace,
    rules: LeakRules = LeakRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``leaks`` found in each row's full ``text``, sorted by item.

    ``benchmark`` has columns ``item_id``, ``text`` and optionally ``answer``. Each leak is a struct of ``item_id,
    in_order, has_answer, cosine`` for the best-matching span. Matching ignores case and punctuation. Texts and items
    that are null or have no words never match. Identical benchmark rows are deduplicated, but distinct items with the
    same text are all reported. Rows of ``docs`` are searched independently, so duplicate rows and null ids are
    preserved. A very long text needs about twenty times its size in memory. Each additional ``BENCHMARK_BYTES`` of
    benchmark text costs another corpus scan, from which only the leaks are persisted.
    """
    answer_expr = "string(answer)" if "answer" in benchmark.columns else "string(NULL)"
    items = benchmark.selectExpr(
        "item_id", "string(text) AS question", f"{answer_expr} AS answer"
    ).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"leaks array<struct<item_id: {id_type}, in_order: double, has_answer: boolean, cosine: double>>"

    def search_block(
        df: DataFrame, block: pa.RecordBatch | None, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        columns = (
            (block[0].to_pylist(), strings(block[1]), strings(block[2]))
            if block
            else ([], [], [])
        )
        index = _BenchmarkIndex(*columns, space, rules)
        return map_texts(
            df,
            lambda texts: [index.search(texts)],
            schema,
            passthrough_cols,
            chunk_scale=0.5,
        )

    keep_cols = [name for name in keep if name.lower() != "leaks"]
    aliases = [
        name if name == "text" else f"kept_{i}" for i, name in enumerate(keep_cols)
    ]
    alias_to_col = {"text": "text", **dict(zip(aliases, keep_cols, strict=True))}
    digest = expr("unhex(sha2(coalesce(string(text), ''), 256)) AS digest")
    input_df = docs.select(
        *[named(name).alias(alias) for alias, name in alias_to_col.items()], digest
    )
    items_with_text = items.withColumn("text", concat_ws("", "question", "answer"))
    blocks = iter_text_blocks(items_with_text, BENCHMARK_BYTES.get(docs.sparkSession))
    first_block = next(blocks, None)
    leak_snapshots = [
        snapshot(search_block(input_df, block, ["digest"]).filter("size(leaks) > 0"))
        for block in blocks
    ]
    if not leak_snapshots:
        return (
            search_block(input_df, first_block, aliases)
            .withColumn("leaks", sort_array("leaks"))
            .toDF(*keep_cols, "leaks")
        )
    leaks_df = search_block(
        _join_saved_leaks(input_df, union_snapshots(leak_snapshots)),
        first_block,
        [*aliases, "earlier"],
    )
    all_leaks = expr("sort_array(concat(leaks, coalesce(earlier, array())))")
    return leaks_df.select(*aliases, all_leaks).toDF(*keep_cols, "leaks")


def _join_saved_leaks(df: DataFrame, saved_leaks: DataFrame) -> DataFrame:
    """Left join the leaks from other blocks on the text digest, as a nullable ``earlier`` column."""
    aggregated_df = (
        saved_leaks.distinct()
        .groupBy("digest")
        .agg(expr("flatten(collect_list(leaks)) AS earlier"))
    )
    leaks_by_digest = snapshot(aggregated_df, leaks="coalesce(sum(size(earlier)), 0)")
    can_broadcast = leaks_by_digest.metrics["leaks"] <= BROADCAST_ROWS.get(
        df.sparkSession
    )
    hot_keys = HotKeys() if can_broadcast else HotKeys.of(df, "digest")
    return hot_keys.join(
        df, leaks_by_digest.frame, "digest", "left", leaks_by_digest.metrics["leaks"]
    )
