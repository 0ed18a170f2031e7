"""Toxicity classification with multiple-instance learning: a document is toxic if at least one of its sentences is.

A logistic model scores each sentence from its words and their stems, and the document score is the noisy-or of the
sentence scores, ``1 - prod(1 - p)``. Training uses only document-level labels. The weights are sparse and non-negative,
so the model learns which words are toxic, benign words cannot offset them, and sentence scores locate the toxic content.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kithstar.llm.arrays import (
    lengths_to_offsets,
    owners,
    lookup_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
    to_struct_list_array,
)
from kithstar.llm.tasks import rebatch_by_bytes, map_texts, sample_texts, strings
from kithstar.llm.words import Words, translate, split_into_windows
from kithstar.operators.skew import HotKeys
from kithstar.sources.scratch import snapshot

SENTENCE_ENDS = ".!?\n。！？"
STEM_LENGTHS = (3, 4, 5, 6, 7)

# A feature is selected if it is at least MIN_LIFT times as frequent in toxic text as in clean text, and its
# log-likelihood ratio is at least MIN_SURPRISE, which corresponds to a significance level of about 0.05.
MIN_LIFT, MIN_SURPRISE = 2.5, 1.9

# Very long texts are scored in windows of about this many characters.
WINDOW_CHARACTERS = 1 << 19

SPARSITY = 0.5
ITERATIONS = 400
LEARNING_RATE = 0.2
TRAINING_CHUNK_BYTES = 1 << 20


class _Sentences:
    """A batch of texts split into sentences. Sentence ``i`` spans word indices ``cuts[i]`` to ``cuts[i + 1]``."""

    def __init__(self, texts: Sequence[str]):
        self.words = words = Words(texts)
        self.numbers, unique_indices = words.distinct()
        terminator_positions = np.flatnonzero(
            translate(words.characters.points, SENTENCE_ENDS.__contains__, bool)
        )
        self.cuts = np.searchsorted(words.starts, terminator_positions)
        self.cuts = self.cuts[run_start_mask(self.cuts)]
        self.offsets = np.searchsorted(self.cuts, words.offsets)
        self.distinct_words = len(unique_indices)

        starts = words.starts[unique_indices]
        lengths = words.ends[unique_indices] - words.starts[unique_indices]
        stem_word_ids = [
            np.flatnonzero(lengths > stem_length) for stem_length in STEM_LENGTHS
        ]
        stem_hashes = [
            ~words.hash_spans(starts[ids], starts[ids] + stem_length)
            for ids, stem_length in zip(stem_word_ids, STEM_LENGTHS, strict=True)
        ]
        self.features = np.concatenate([words.hashes[unique_indices], *stem_hashes])
        self.feature_words = np.concatenate(
            [np.arange(len(unique_indices)), *stem_word_ids]
        )

    def hits(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and ``vocabulary`` index of every occurrence of a feature in ``vocabulary``."""
        feature_ids = lookup_indices(vocabulary, self.features)
        word_ids = self.feature_words[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        features_per_word = np.bincount(word_ids, minlength=self.distinct_words)
        positions = np.flatnonzero(features_per_word[self.numbers])
        counts = features_per_word[self.numbers[positions]]
        matched_ids = feature_ids[np.argsort(word_ids, kind="stable")][
            concat_ranges(
                lengths_to_offsets(features_per_word)[self.numbers[positions]], counts
            )
        ]
        return (
            np.repeat(np.searchsorted(self.cuts, positions, side="right") - 1, counts),
            matched_ids,
        )

    def feature_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features and their counts, counting each word once per text."""
        text_word_keys = np.sort(owners(self.words.offsets) << 32 | self.numbers)
        texts_per_word = np.bincount(
            text_word_keys[run_start_mask(text_word_keys)] & 0xFFFFFFFF
        )
        return _sum_by_key(self.features, texts_per_word[self.feature_words])


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's log-odds are the sum of ``bias``, its feature ``weights`` and ``dilution * log(n)``, where ``n`` is the
    text's sentence count. The last term stops many low-scoring sentences from adding up to a toxic document.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    dilution: float

    def score(self, texts: Sequence[str], sentence_threshold: float) -> list:
        """Return the ``score`` and ``offending`` columns described in :func:`score_toxicity`."""
        text_ids, starts, ends, weights = self._weigh_sentences(texts)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        hazards = np.logaddexp(
            0, self.bias + self.dilution * np.log(np.diff(offsets)[text_ids]) + weights
        )
        scores = -np.expm1(
            -np.bincount(text_ids, hazards, len(texts)).astype(np.float64)
        )

        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, text_ids, hazards)
        sentence_scores = -np.expm1(-hazards)
        offending = np.flatnonzero(
            (sentence_scores >= sentence_threshold)
            | (hazards == max_hazards[text_ids]) & (scores[text_ids] >= 0.5)
        )
        span_fields = {
            "start": starts[offending],
            "end": ends[offending],
            "score": sentence_scores[offending],
        }
        return [
            scores,
            to_struct_list_array(np.searchsorted(offending, offsets), **span_fields),
        ]

    def _weigh_sentences(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return each sentence's text index, start, end and total weight, merging sentences split across windows."""
        window_results = []
        for window in split_into_windows(texts, WINDOW_CHARACTERS):
            sentences = _Sentences(window.texts)
            (sentence_ids, feature_ids), text_ids, words = (
                sentences.hits(self.features),
                owners(sentences.offsets),
                sentences.words,
            )
            text_starts = words.characters.offsets[text_ids] - window.origin * (
                text_ids == 0
            )
            bounds = (
                words.starts[sentences.cuts[:-1]] - text_starts,
                words.ends[sentences.cuts[1:] - 1] - text_starts,
            )
            window_results.append(
                (
                    window.first + text_ids,
                    *bounds,
                    np.bincount(sentence_ids, self.weights[feature_ids], len(text_ids)),
                )
            )
        text_ids, starts, ends, weights = map(
            np.concatenate, zip(*window_results, strict=True)
        )
        is_sentence_start = np.ones(len(text_ids) + 1, bool)
        for boundary in set(
            lengths_to_offsets([len(result[0]) for result in window_results]).tolist()
        ) - {0, len(text_ids)}:
            gap = texts[text_ids[boundary]][ends[boundary - 1] : starts[boundary]]
            is_sentence_start[boundary] = text_ids[boundary - 1] != text_ids[
                boundary
            ] or any(char in gap for char in SENTENCE_ENDS)
        offsets = np.flatnonzero(is_sentence_start)
        return (
            text_ids[offsets[:-1]],
            starts[offsets[:-1]],
            ends[offsets[1:] - 1],
            np.add.reduceat(weights, offsets[:-1]),
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.25,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, a ``score`` from 0 to 1 for each row's full ``text``, and its ``offending`` sentences.

    ``offending`` lists ``start, end, score``, with offsets in code points, for every sentence that reaches
    ``sentence_threshold``. If the text scores 0.5 or more, its highest-scoring sentence and any ties are always included.

    Null texts and texts without words score 0. Rows are scored independently. Very long texts are processed in windows,
    retaining only a few numbers per sentence.
    """
    schema = (
        "score double, offending array<struct<start: long, end: long, score: double>>"
    )
    return map_texts(
        docs,
        lambda texts: model.score(texts, sentence_threshold),
        schema,
        keep,
        chunk_scale=0.5,
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = 12 << 20
) -> ToxicityModel:
    """Train on the ``text`` column of ``docs`` and the 0/1 ``toxic`` column of ``labels``, joined on ``doc_id``.

    Each class is downsampled to at most ``sample_bytes`` and reweighted to its true size. Null ids and labels are
    ignored, and a document with conflicting labels is toxic. If either class has no examples, every text scores about 0.
    """
    grouped_labels = (
        labels.select("doc_id", col("toxic").cast("boolean")).dropna().groupBy("doc_id")
    )
    label_snapshot = snapshot(
        grouped_labels.agg(F.max("toxic").alias("toxic")), toxic="count_if(toxic)"
    )
    texts_df = docs.select("doc_id", col("text").cast("string"))
    labelled_df = HotKeys.of(texts_df, "doc_id").join(
        texts_df, label_snapshot.frame, "doc_id", other_rows=label_snapshot.rows
    )
    samples = [
        sample_texts(
            labelled_df.filter(col("toxic") == label).select("text"), sample_bytes
        )
        for label in (False, True)
    ]
    label_snapshot.release()
    if not all(samples):
        return ToxicityModel(
            np.empty(0, np.uint64), np.empty(0), bias=-20.0, dilution=-1.0
        )

    def iter_sentence_batches(sample) -> map:
        return map(
            _Sentences,
            (
                strings(chunk[0])
                for chunk in rebatch_by_bytes(
                    sample.to_batches(), 0, TRAINING_CHUNK_BYTES
                )
            ),
        )

    features = _select_toxic_features(
        *(_count_features(iter_sentence_batches(sample)) for sample in samples)
    )
    sentence_counts = []
    sentence_ids = []
    feature_ids = []
    sentence_offset = 0
    for sentences in (
        batch for sample in samples for batch in iter_sentence_batches(sample)
    ):
        batch_sentence_ids, batch_feature_ids = sentences.hits(features)
        sentence_counts.append(np.diff(sentences.offsets))
        sentence_ids.append(sentence_offset + batch_sentence_ids)
        feature_ids.append(batch_feature_ids)
        sentence_offset += sentences.offsets[-1]
    sample_sizes = np.array([len(sample) for sample in samples])
    class_weights = (
        np.array(
            [
                label_snapshot.rows - label_snapshot.metrics["toxic"],
                label_snapshot.metrics["toxic"],
            ]
        )
        / sample_sizes
    )
    training_set = _SentenceFeatures(
        *map(np.concatenate, (sentence_counts, sentence_ids, feature_ids)),
        np.repeat([False, True], sample_sizes)
    )
    return ToxicityModel(
        features,
        *training_set.fit(
            len(features), np.repeat(class_weights / class_weights.min(), sample_sizes)
        )
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    group_starts = run_offsets(keys[order])[:-1]
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _count_features(sentence_batches) -> tuple[np.ndarray, np.ndarray]:
    totals = np.empty(0, np.uint64), np.empty(0, np.int64)
    for sentences in sentence_batches:
        totals = _sum_by_key(*map(np.append, totals, sentences.feature_counts()))
    return totals


def _select_toxic_features(
    clean: tuple[np.ndarray, np.ndarray], toxic: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the features that are significantly more frequent in toxic text, using a likelihood-ratio test."""
    features, toxic_counts = toxic
    clean_counts = np.append(clean[1], 0)[lookup_indices(clean[0], features)]
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean[1].sum() + 2)
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_rate / base_rate
    ) + clean_counts * np.log((1 - toxic_rate + 1e-12) / (1 - base_rate))
    return features[
        (toxic_counts / base_rate >= MIN_LIFT * clean_counts / (1 - base_rate))
        & (log_likelihood_ratio >= MIN_SURPRISE)
    ]


@dataclass(frozen=True)
class _SentenceFeatures:
    """Training data: each text's sentence count and label, and the ``sentence, feature`` indices of each occurrence."""

    sizes: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray
    is_toxic: np.ndarray

    def fit(
        self, num_features: int, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, float, float]:
        """Maximise the weighted log-likelihood of the labels minus an L1 penalty, using projected Adam."""
        text_ids = owners(lengths_to_offsets(self.sizes))
        log_size = np.log(self.sizes[text_ids])
        parameters = np.append(np.full(num_features, 0.5), [-3.0, -1.0])
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, ITERATIONS + 1):
            weights, (bias, dilution) = parameters[:-2], parameters[-2:]
            log_odds = (
                bias
                + dilution * log_size
                + np.bincount(self.sentence, weights[self.feature], len(text_ids))
            )
            odds = np.exp(np.minimum(log_odds, 30))
            hazard = np.bincount(text_ids, np.log1p(odds), len(self.sizes)).clip(
                1e-9, 50
            )
            grad_log_odds = (
                (sample_weights * np.where(self.is_toxic, -1 / np.expm1(hazard), 1))[
                    text_ids
                ]
                * odds
                / (1 + odds)
            )
            grad_weights = (
                np.bincount(self.feature, grad_log_odds[self.sentence], num_features)
                + SPARSITY
            )
            gradient = np.append(
                grad_weights, [grad_log_odds.sum(), (grad_log_odds * log_size).sum()]
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            step_size = (
                LEARNING_RATE
                * min(1, 3 * (1 - step / ITERATIONS))
                * (1 - 0.95**step) ** 0.5
                / (1 - 0.9**step)
            )
            parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            np.maximum(weights, 0, out=weights)
            parameters[-1] = min(parameters[-1], 0)
        return parameters[:-2], float(parameters[-2]), float(parameters[-1])
