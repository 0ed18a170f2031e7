"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages. Candidates are scored with a character n-gram naive Bayes model,
and Viterbi decoding finds the best label sequence, with a penalty for each language switch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kithstar.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    to_struct_list_array,
)
from kithstar.llm.tasks import map_texts, strings, sum_over_chunks
from kithstar.llm.words import TextWindow, Words, fold_letter, split_into_windows

UNDETERMINED = "und"

# Unicode blocks of widely used scripts. All other letters map to a single catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# Minimum fraction of a language's words that must use a script for the language to be a candidate for that script.
MIN_SCRIPT_SHARE = 0.05

LONGEST_GRAM, MOST_GRAM_BITS = 4, 17
GRAM_FACTOR = np.uint32(0x9E3779B1)

# Approximate window size for very long texts, in characters times languages (counting at least eight languages).
WINDOW_CELLS = 1 << 22

# Scores are integers in units of 1/16 nat. A single word's penalty for a language is clipped to MAX_EVIDENCE nats.
SCALE, MAX_EVIDENCE = 16, 8

LANE_WORDS = 128


class _LabelledWindow(NamedTuple):
    """A window's labelled spans. ``evidence`` holds the per-language word scores, summed by (text, label) pair."""

    text: np.ndarray
    label: np.ndarray
    start: np.ndarray
    end: np.ndarray
    known_letters: np.ndarray
    letters: np.ndarray
    text_and_label: np.ndarray
    evidence: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities and scripts for each of the ``languages``, which are ordered by descending frequency."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    written_in: np.ndarray

    def label(self, texts: Sequence[str], switch_penalty: float) -> list:
        """Return the output columns described in :func:`identify_languages`."""
        n_languages = len(self.languages)
        labelled = self._label_windows(texts, round(switch_penalty * SCALE))
        letter_counts = np.zeros((len(texts), n_languages))
        np.add.at(
            letter_counts, (labelled.text, labelled.label), labelled.known_letters
        )
        predicted = letter_counts.argmax(axis=1)
        coverage = letter_counts.max(axis=1) / np.maximum(
            1, np.bincount(labelled.text, labelled.letters, len(texts))
        )
        logits, (text_ids, labels) = np.zeros_like(letter_counts), np.divmod(
            labelled.text_and_label, n_languages
        )
        np.add.at(
            logits,
            text_ids[labels == predicted[text_ids]],
            labelled.evidence[labels == predicted[text_ids]] / SCALE,
        )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(texts)), predicted] / odds.sum(axis=1)

        find_letter = regex.compile(r"\p{L}").search
        language_codes = pa.array(self.languages)
        has_letter = np.array([find_letter(text) is not None for text in texts], bool)
        span_offsets = run_offsets(labelled.text, labelled.label)
        spans = to_struct_list_array(
            np.searchsorted(
                labelled.text[span_offsets[:-1]], np.arange(len(texts) + 1)
            ),
            start=labelled.start[span_offsets[:-1]],
            end=labelled.end[span_offsets[1:] - 1],
            lang=language_codes.take(labelled.label[span_offsets[:-1]]),
        )
        return [
            pc.if_else(has_letter, language_codes.take(predicted), UNDETERMINED),
            coverage * confidence * has_letter,
            spans,
        ]

    def _label_windows(self, texts: Sequence[str], penalty: int) -> _LabelledWindow:
        """Run Viterbi across windows: a forward pass keeps only the boundary states, then windows are decoded in reverse."""
        windows = split_into_windows(
            texts, max(64, WINDOW_CELLS // max(8, len(self.languages)))
        )
        states = [0]
        for window in windows[:-1]:
            words, scores, _ = self._read(window, penalty)
            if words.offsets[-2] < words.offsets[-1]:
                states.append(
                    _compute_score_deficits(scores, words.offsets, penalty, states[-1])[
                        :, -1
                    ].copy()
                )
            else:
                states.append(states[-1] if len(window.texts) == 1 else 0)
        results, next_label = [], None
        for window, state in zip(reversed(windows), reversed(states), strict=True):
            words, scores, is_known = self._read(window, penalty)
            labels = viterbi_decode(scores, words.offsets, penalty, state, next_label)
            results.append(_describe(window, words, scores, is_known, labels))
            next_label = (
                labels[0]
                if words.offsets[1]
                else next_label if len(window.texts) == 1 else None
            )
        return _LabelledWindow(
            *map(np.concatenate, zip(*reversed(results), strict=True))
        )

    def _read(
        self, window: TextWindow, penalty: int
    ) -> tuple[Words, np.ndarray, np.ndarray]:
        """Tokenise a window and return its words, their scores, and whether any language uses each word's script."""
        words = Words(window.texts, fold_letter)
        word_ids, unique_indices = words.distinct()
        candidates = self.written_in[_detect_scripts(words, unique_indices)]
        scores = np.where(
            candidates,
            self._score(words, unique_indices, candidates),
            -2 * penalty - SCALE * MAX_EVIDENCE - 1,
        )
        return words, scores.take(word_ids, axis=0), candidates.any(axis=1)[word_ids]

    def _score(
        self, words: Words, word_indices: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Compute each selected word's log-likelihood per language, relative to its best candidate language."""
        slots, offsets = _ngram_slots(words, word_indices, len(self.gram_scores) - 1)
        position_scores = sum(
            self.gram_scores.take(order_slots, axis=0) for order_slots in slots
        )
        log_likelihood = np.add.reduceat(position_scores, offsets[:-1]) / LONGEST_GRAM
        log_likelihood -= log_likelihood.max(
            axis=1, keepdims=True, where=candidates, initial=-np.inf
        )
        return np.rint(SCALE * log_likelihood.clip(-MAX_EVIDENCE, 0)).astype(np.int32)


def _describe(
    window: TextWindow,
    words: Words,
    scores: np.ndarray,
    is_known: np.ndarray,
    labels: np.ndarray,
) -> _LabelledWindow:
    word_text_ids = owners(words.offsets)
    lengths = words.ends - words.starts
    span_offsets = run_offsets(word_text_ids, labels)
    text_ids = word_text_ids[span_offsets[:-1]]
    span_labels = labels[span_offsets[:-1]]
    origin = words.characters.offsets[text_ids] - window.origin * (text_ids == 0)
    text_and_label, inverse = np.unique(
        (window.first + text_ids) * scores.shape[1] + span_labels, return_inverse=True
    )
    score_sums = np.zeros((len(text_and_label), scores.shape[1]), np.int64)
    np.add.at(
        score_sums, inverse, np.add.reduceat(scores, span_offsets[:-1], dtype=np.int64)
    )
    bounds = (
        words.starts[span_offsets[:-1]] - origin,
        words.ends[span_offsets[1:] - 1] - origin,
    )
    letter_counts = (
        np.diff(lengths_to_offsets(counts)[span_offsets])
        for counts in (lengths * is_known, lengths)
    )
    return _LabelledWindow(
        window.first + text_ids,
        span_labels,
        *bounds,
        *letter_counts,
        text_and_label,
        score_sums
    )


def _detect_scripts(words: Words, word_indices: np.ndarray) -> np.ndarray:
    """Return the script index of each selected word's first letter."""
    code_points = words.folded[words.starts[word_indices]]
    script_lookup = np.full(int(code_points.max(initial=0)) + 1, len(SCRIPT_RANGES))
    for script, blocks in enumerate(SCRIPT_RANGES.values()):
        for low, high in blocks:
            script_lookup[low : high + 1] = script
    return script_lookup[code_points]


def _ngram_slots(
    words: Words, word_indices: np.ndarray, slot_count: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n, hash the n-gram at every position of the selected words to a slot, including the word boundaries.

    ``slot_count`` must be a power of two. N-grams that cross into the next word map to an extra slot at that index.
    """
    lengths = words.ends[word_indices] - words.starts[word_indices] + 1
    size = int(lengths.sum())
    code_points = np.append(
        words.folded[concat_ranges(words.starts[word_indices] - 1, lengths)],
        np.zeros(LONGEST_GRAM, np.uint32),
    )
    hashes = np.ones(size, np.uint32)
    crosses_boundary = np.zeros(size, bool)
    slots = []
    for shift in range(LONGEST_GRAM):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[shift : shift + size]
        ) * GRAM_FACTOR
        slots.append(
            np.maximum(
                hashes >> 33 - slot_count.bit_length(),
                crosses_boundary * np.uint32(slot_count),
            )
        )
        if shift:
            crosses_boundary |= code_points[shift : shift + size] == 0
    return slots, lengths_to_offsets(lengths)


def viterbi_decode(
    scores: np.ndarray,
    offsets: np.ndarray,
    penalty: int,
    initial_state: np.ndarray | int = 0,
    next_label: int | None = None,
) -> np.ndarray:
    """Find the labels that maximise each sequence's sum of integer ``scores`` minus ``penalty`` per label switch.

    The first sequence may resume from ``initial_state``, and the last may be followed by a word labelled ``next_label``.
    """
    deficits = _compute_score_deficits(scores, offsets, penalty, initial_state)
    if (
        next_label is not None
        and offsets[-2] < offsets[-1]
        and deficits[next_label, -1] >= -penalty
    ):
        deficits[next_label, -1] = 1
    starts, ends = (
        bounds[np.diff(offsets) > 0] for bounds in (offsets[:-1], offsets[1:])
    )
    return _backtrack(deficits, starts, ends, penalty)


def _compute_score_deficits(
    scores: np.ndarray,
    offsets: np.ndarray,
    penalty: int,
    initial_state: np.ndarray | int,
) -> np.ndarray:
    """Run the Viterbi forward pass, returning the best path score per label and word relative to the best label's.

    Words are split into fixed-size lanes that are processed in parallel. A lane is recomputed until its input state
    from the previous lane converges. This takes about two passes, because earlier scores only affect the next few words.
    """
    n_words, n_labels = scores.shape
    n_lanes = n_words // LANE_WORDS + 1
    lower_bounds = np.full(n_lanes * LANE_WORDS, -penalty, np.int32)
    lower_bounds[offsets[1:]] = 0
    lower_bounds = lower_bounds.reshape(n_lanes, LANE_WORDS).T
    emissions = (
        np.pad(scores, ((0, lower_bounds.size - n_words), (0, 0)))
        .reshape(n_lanes, LANE_WORDS, n_labels)
        .transpose(1, 2, 0)
    )

    deficits = np.empty(emissions.shape, np.int32)
    input_states = np.zeros((n_labels, n_lanes), np.int32)
    active_lanes = np.arange(n_lanes)
    input_states[:, 0] = initial_state
    while active_lanes.size:
        state = input_states[:, active_lanes]
        path_scores = emissions.take(active_lanes, axis=2)
        for step_scores, lower_bound in zip(
            path_scores, lower_bounds.take(active_lanes, axis=1), strict=True
        ):
            step_scores += np.maximum(state, lower_bound)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        deficits[:, :, active_lanes] = path_scores
        active_lanes = (
            np.flatnonzero((input_states[:, 1:] != deficits[-1, :, :-1]).any(axis=0))
            + 1
        )
        input_states[:, 1:] = deficits[-1, :, :-1]
    return deficits.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]


def _backtrack(
    deficits: np.ndarray, starts: np.ndarray, ends: np.ndarray, penalty: int
) -> np.ndarray:
    """Recover the best path one span at a time, extending each label backwards until its deficit exceeds ``penalty``."""
    n_words = deficits.shape[1]
    switches = np.append(-1, np.flatnonzero(deficits < -penalty))
    path = np.empty(n_words, np.int32)
    while ends.size:
        labels = deficits[:, ends - 1].argmax(axis=0)
        last_switch = (
            switches[np.searchsorted(switches, labels * n_words + ends - 1) - 1]
            - labels * n_words
        )
        span_starts = np.maximum(last_switch + 1, starts)
        path[concat_ranges(span_starts, ends - span_starts)] = np.repeat(
            labels, ends - span_starts
        )
        starts, ends = starts[span_starts > starts], span_starts[span_starts > starts]
    return path


def fit_language_model(docs: DataFrame, model_cells: int = 1 << 26) -> LanguageModel:
    """Fit a model from the n-gram and script counts of every ``text`` with a non-null ``lang``. Rows are not deduplicated.

    Each distinct ``lang`` becomes a class; if there are none, the model's only language is ``und``. Each language's
    n-grams are hashed to 2^17 counters, or fewer if the total across languages would exceed ``model_cells``.
    """
    labelled = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    language_counts = sorted(
        labelled.groupBy("lang").count().collect(),
        key=lambda row: (-row["count"], row.lang),
    )
    languages = tuple(row.lang for row in language_counts) or (UNDETERMINED,)
    slot_count = 1 << min(
        MOST_GRAM_BITS, max(2, model_cells // len(languages)).bit_length() - 1
    )

    def count_features(totals: np.ndarray, chunk: pa.RecordBatch) -> None:
        for language in chunk["lang"].unique():
            texts = strings(chunk["text"].filter(pc.equal(chunk["lang"], language)))
            feature_counts = totals[languages.index(language.as_py())]
            for window in split_into_windows(texts, WINDOW_CELLS // 8):
                words = Words(window.texts, fold_letter)
                word_ids, unique_indices = words.distinct()
                (slots, offsets), word_counts = _ngram_slots(
                    words, unique_indices, slot_count
                ), np.bincount(word_ids)
                position_counts = np.repeat(word_counts, np.diff(offsets))
                for order_slots in slots:
                    np.add.at(feature_counts, order_slots, position_counts)
                np.add.at(
                    feature_counts,
                    slot_count + 1 + _detect_scripts(words, unique_indices),
                    word_counts,
                )

    totals = sum_over_chunks(
        labelled, count_features, (len(languages), slot_count + 2 + len(SCRIPT_RANGES))
    )
    ngram_counts = totals[:, :slot_count]
    script_counts = totals[:, slot_count + 1 :]
    # Smooth towards the pooled distribution so that unseen n-grams do not favour languages with little training data.
    pooled_probs = (ngram_counts.sum(axis=0) + 1) / (ngram_counts.sum() + slot_count)
    log_probs = np.log(
        0.99 * ngram_counts / np.maximum(1, ngram_counts.sum(axis=1, keepdims=True))
        + 0.01 * pooled_probs
    )
    uses_script = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        languages,
        np.pad(log_probs.T, ((0, 1), (0, 0))).astype(np.float32, order="C"),
        uses_script.T,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 10.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``lang_pred, score, lang_spans``, computed from each row's full ``text``.

    ``lang_spans`` lists ``start, end, lang``, with offsets in code points; each switch costs ``switch_penalty`` nats.
    ``lang_pred`` is the language covering the most letters, with ties going to the one with more training rows.
    ``score`` is its fraction of the letters multiplied by its probability on those letters.

    Text that is null or has no letters is labelled ``und`` with score 0. Text in a script that no trained language
    uses gets the most frequent language with score 0. Rows are labelled independently. Very long texts are processed
    in windows, which gives the same result and uses about 100 MB of memory in addition to the text itself.
    """
    schema = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"
    chunk_scale = min(0.5, 4 / len(model.languages))
    return map_texts(
        docs,
        lambda texts: model.label(texts, switch_penalty),
        schema,
        keep,
        chunk_scale,
    )
