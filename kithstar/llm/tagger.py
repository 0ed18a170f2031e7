"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in NumPy.

Texts are split into overlapping windows, which the LSTM processes in batches of hundreds, and each window is decoded.
Adjacent windows that contain spans are then merged: each character takes its tag scores from the window in which it is
most central, and a single Viterbi pass runs over all of them, so a span can cross any number of window boundaries.

Tags use BIO encoding: 0 is outside any span, and span kind ``k`` has begin tag ``2k + 1`` and inside tag ``2k + 2``.
The last axis of each array is the batch (window) axis.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kithstar.llm.arrays import lengths_to_offsets, owners, concat_ranges, run_offsets
from kithstar.llm.words import Characters, translate

WINDOW, MARGIN = 160, 16
CORE_SIZE = WINDOW - 2 * MARGIN
WINDOWS_PER_BATCH = 768

# Upper bound on the floating-point difference from summing a window's scores in a different order.
ROUNDING_TOLERANCE = 0.01

EMBEDDING, HIDDEN = 8, 16
TRAINING_STEPS = 400
TRAINING_BATCH = 32
LEARNING_RATE = 0.04

# Gates use a hard sigmoid, clip(GATE_SLOPE * x + 0.5, 0, 1), which is much cheaper than the logistic function.
GATE_SLOPE = 0.4

# Symbols are ASCII codes. Control codes are reused for padding and for the classes of all other characters.
SYMBOLS = 128
PADDING = 0
OTHER_LETTER = 1
OTHER_SIGN = 2

Span = tuple[str, int, int]


class Weights(NamedTuple):
    """Model parameters. ``gates`` and ``output`` stack the forward and backward directions, in that order."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """A trained model that finds spans of the given ``kinds``."""

    kinds: tuple[str, ...]
    weights: Weights

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the ``(kind, start, end)`` spans of each text, with offsets in code points."""
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        characters = Characters.of(texts)
        positions, scores = self._windows_with_spans(characters)
        tags = viterbi(
            scores,
            run_offsets(positions - np.arange(len(positions))),
            self.weights.transitions,
        )
        positions = positions[tags > 0]
        tags = tags[tags > 0]
        boundaries = run_offsets(
            positions - np.arange(len(positions)), (tags - 1) // 2, np.cumsum(tags % 2)
        )
        starts = positions[boundaries[:-1]]
        text_ids = np.searchsorted(characters.offsets, starts, side="right") - 1
        spans = np.column_stack(
            [
                text_ids,
                (tags[boundaries[:-1]] - 1) // 2,
                starts - characters.offsets[text_ids],
                np.diff(boundaries),
            ]
        )
        for text_id, kind_id, start, length in spans.tolist():
            spans_by_text[text_id].append((self.kinds[kind_id], start, start + length))
        return spans_by_text

    def _windows_with_spans(
        self, characters: Characters
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score and decode all windows, and return the core positions and tag scores of those that contain a span."""
        transitions = self.weights.transitions
        symbols = translate(characters.points, _encode_character, np.uint8)
        symbols[0] = PADDING
        window_counts = (np.diff(characters.offsets) - 2) // CORE_SIZE + 1
        text_ids = owners(lengths_to_offsets(window_counts))
        core_starts = characters.offsets[text_ids] + CORE_SIZE * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        candidates = [
            (
                np.empty((WINDOW, 0), np.int64),
                np.empty((WINDOW, len(transitions), 0), np.float32),
            )
        ]
        for batch_start in range(0, len(core_starts), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            positions = _window_positions(
                characters, text_ids[batch], core_starts[batch] - MARGIN
            )
            emissions = _emissions(
                self.weights,
                (
                    step.hidden
                    for step in _run_bilstm(self.weights, symbols.take(positions))
                ),
            )
            selected = np.flatnonzero(_may_contain_span(emissions, transitions))
            candidates.append((positions[:, selected], emissions[:, :, selected]))
        positions, emissions = (
            np.concatenate(parts, axis=-1) for parts in zip(*candidates, strict=True)
        )
        positions, emissions = (
            positions[MARGIN:-MARGIN] * _contains_span(emissions, transitions),
            emissions[MARGIN:-MARGIN],
        )
        window, step = np.nonzero(positions.T)
        return positions[step, window], emissions[step, :, window]


def _may_contain_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Prefilter windows for :func:`_contains_span`, with no false negatives.

    Computes an upper bound by collapsing all span tags into one state that uses their best transition scores.
    """
    relative_transitions = transitions - transitions[0, 0]
    start_gains, continue_gains = (
        (scores[:, 1:] + best_transitions[:, None]).max(axis=1, initial=-np.inf)
        - scores[:, 0]
        for best_transitions in (
            relative_transitions[0, 1:],
            relative_transitions[1:, 1:].max(axis=0, initial=-np.inf),
        )
    )
    gains = np.empty_like(start_gains)
    gains[0] = scores[0, 1:].max(axis=0, initial=-np.inf) - scores[0, 0]
    for t in range(1, len(scores)):
        np.maximum(gains[t - 1] + continue_gains[t], start_gains[t], out=gains[t])
    return (
        np.maximum(
            gains.max(axis=0) + relative_transitions[1:, 0].max(initial=-np.inf),
            gains[-1],
        )
        > -ROUNDING_TOLERANCE
    )


def _contains_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return whether each window's best path scores higher than the all-outside (tag 0) path."""
    batched_transitions = np.repeat(transitions[:, :, None], scores.shape[2], axis=2)
    best_scores = scores[0]
    outside_score = scores[0, 0]
    for emissions in scores[1:]:
        best_scores = (best_scores[:, None] + batched_transitions).max(
            axis=0
        ) + emissions
        outside_score = outside_score + transitions[0, 0] + emissions[0]
    return best_scores.max(axis=0) > outside_score


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for each segment, assuming tag 0 before and after it.

    All segments are decoded as one batch, sorted by descending length.
    """
    longest_first = np.argsort(-np.diff(offsets))
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = scores[starts] + transitions[0]
    backpointers = np.zeros(scores.shape, np.uint8)
    for step, count in enumerate(active_counts[1:], start=1):
        path_scores = best_scores[:count, :, None] + transitions
        backpointers[starts[:count] + step] = path_scores.argmax(axis=1)
        best_scores[:count] = (
            path_scores.max(axis=1)
            + scores[starts[:count] + step]
            - best_scores[:count, :1]
        )
    tags = np.empty(len(scores), np.int64)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        count = active_counts[step]
        tags[starts[:count] + step] = current_tags[:count]
        current_tags[:count] = backpointers[starts[:count] + step, current_tags[:count]]
    return tags


def _encode_character(character: str) -> int:
    if character.isdigit():
        return ord("0")
    if character.isspace():
        return ord("\n" if character == "\n" else " ")
    if character.isascii() and character.isprintable():
        return ord(character.lower())
    return OTHER_LETTER if character.isalpha() else OTHER_SIGN


def _window_positions(
    characters: Characters, text_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the character positions of each window, with 0 for positions outside its text."""
    positions = starts + np.arange(WINDOW)[:, None]
    return positions * (
        (positions >= characters.offsets[text_ids])
        & (positions < characters.offsets[text_ids + 1] - 1)
    )


class _LstmStep(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


def _split_gates(gates: np.ndarray) -> np.ndarray:
    """Return views of the input, forget and output gates and the candidate cell state."""
    return gates.reshape(2, 4, HIDDEN, -1).swapaxes(0, 1)


def _run_bilstm(weights: Weights, windows: np.ndarray) -> Iterator[_LstmStep]:
    """Run the LSTM over the windows in both directions at once, yielding the activations of each time step."""
    batch_size = windows.shape[1]
    dtype = weights.gates.dtype
    hidden = cell = np.zeros((2, HIDDEN, batch_size), dtype)
    scaled_weights = weights.gates.copy()
    scaled_weights[:, : 3 * HIDDEN] *= GATE_SLOPE
    scaled_weights[:, : 3 * HIDDEN, -1] += 0.5
    embedded = weights.embedding.T.take(windows.astype(np.intp), axis=1)
    for t in range(len(windows)):
        inputs = np.empty((2, HIDDEN + EMBEDDING + 1, batch_size), dtype)
        inputs[:, :HIDDEN], inputs[:, -1] = hidden, 1
        inputs[0, HIDDEN:-1], inputs[1, HIDDEN:-1] = embedded[:, t], embedded[:, -1 - t]
        gates = scaled_weights @ inputs
        gates[:, : 3 * HIDDEN].clip(0, 1, out=gates[:, : 3 * HIDDEN])
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        np.tanh(candidate, out=candidate)
        prev_cell, cell = cell, forget_gate * cell
        cell += input_gate * candidate
        cell_tanh = np.tanh(cell)
        hidden = output_gate * cell_tanh
        yield _LstmStep(inputs, gates, prev_cell, cell_tanh, hidden)


def _emissions(weights: Weights, hidden_states: Iterator[np.ndarray]) -> np.ndarray:
    """Compute the emission scores, with shape ``(position, tag, window)``."""
    scores = None
    for t, state in enumerate(hidden_states):
        if scores is None:
            scores = np.full(
                (WINDOW, len(weights.tag_bias), state.shape[2]), weights.tag_bias
            )
        forward, backward = weights.output @ state
        scores[t] += forward
        scores[-1 - t] += backward
    return scores


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the CRF negative log-likelihood of ``tags``, and its gradients by backpropagation through time."""
    steps = list(_run_bilstm(weights, windows))
    hidden = np.stack([step.hidden for step in steps])
    loss, grad_scores, grad_transitions = _crf_gradients(
        _emissions(weights, iter(hidden)), tags, weights.transitions
    )
    grad_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1).astype(
        hidden.dtype
    )
    grad_from_output = weights.output.swapaxes(1, 2) @ grad_scores

    grad_gates = np.empty((len(steps), *steps[0].gates.shape), hidden.dtype)
    grad_inputs = np.zeros((len(steps) + 1, *steps[0].inputs.shape), hidden.dtype)
    grad_cell = 0
    transposed_weights = weights.gates.swapaxes(1, 2).copy()
    for t in reversed(range(len(steps))):
        step, grad_hidden = (
            steps[t],
            grad_from_output[t] + grad_inputs[t + 1, :, :HIDDEN],
        )
        input_gate, forget_gate, output_gate, candidate = _split_gates(step.gates)
        grad_cell = grad_cell + grad_hidden * output_gate * (
            1 - step.squashed * step.squashed
        )
        derivatives = ((step.gates > 0) & (step.gates < 1)).astype(
            hidden.dtype
        ) * GATE_SLOPE
        derivatives[:, 3 * HIDDEN :] = 1 - candidate * candidate
        grad_activations = [
            grad_cell * candidate,
            grad_cell * step.cell_before,
            grad_hidden * step.squashed,
            grad_cell * input_gate,
        ]
        grad_gates[t] = np.concatenate(grad_activations, axis=1) * derivatives
        grad_inputs[t] = transposed_weights @ grad_gates[t]
        grad_cell = grad_cell * forget_gate

    symbols = np.stack([windows, windows[::-1]], axis=1).ravel()
    grad_embedding = [
        np.bincount(symbols, grad_inputs[:-1, :, HIDDEN + dim].ravel(), SYMBOLS)
        for dim in range(EMBEDDING)
    ]
    return loss, Weights(
        np.column_stack(grad_embedding),
        (grad_gates @ np.stack([step.inputs for step in steps]).swapaxes(2, 3)).sum(
            axis=0
        ),
        (grad_scores @ hidden.swapaxes(2, 3)).sum(axis=0),
        grad_scores[:, 0].sum(axis=(0, 2))[:, None],
        grad_transitions,
    )


def _crf_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its gradients for ``scores`` and ``transitions``, using the forward-backward algorithm.

    The gradients are the expected minus the observed counts of tags and of transitions.
    """
    potentials = np.exp(scores, dtype=np.float64)
    transition_potentials = np.exp(transitions, dtype=np.float64)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.empty(tags.shape)
    for t in range(len(tags)):
        if t:
            forward[t] *= transition_potentials.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    potentials /= scales[:, None]
    for t in reversed(range(1, len(tags))):
        backward[t - 1] = transition_potentials @ (potentials[t] * backward[t])

    observed_tags = (
        tags[:, None] == np.arange(len(transition_potentials))[:, None]
    ).astype(np.float64)
    observed_transitions = (observed_tags[:-1] @ observed_tags[1:].swapaxes(1, 2)).sum(
        axis=0
    )
    expected_transitions = transition_potentials * (
        forward[:-1] @ (potentials * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (observed_tags * scores).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        loss,
        forward * backward - observed_tags,
        expected_transitions - observed_transitions,
    )


def initialise_weights(num_kinds: int, rng: np.random.Generator) -> Weights:
    """Return small random weights, with positive biases for the forget gates and for tag 0."""
    num_tags = 2 * num_kinds + 1
    gates = rng.normal(0, 0.15, (2, 4 * HIDDEN, HIDDEN + EMBEDDING + 1))
    gates[:, HIDDEN : 2 * HIDDEN, -1] = 0.75
    embedding = rng.normal(0, 1, (SYMBOLS, EMBEDDING))
    # Give all letters similar initial embeddings, so the model learns a span's shape before its spelling.
    letters = [OTHER_LETTER, *range(ord("a"), ord("z") + 1)]
    embedding[letters] = embedding[OTHER_LETTER] + 0.2 * embedding[letters]
    params = (
        embedding,
        gates,
        rng.normal(0, 0.3, (2, num_tags, HIDDEN)),
        2 * np.eye(num_tags, 1),
        np.zeros((num_tags, num_tags)),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def train_tagger(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Tagger:
    """Fit a tagger to each text's labelled spans with Adam, sampling 75% of the training windows around a span.

    Spans are clipped to the bounds of their text. If there are none, the returned tagger predicts no spans.
    """
    characters = Characters.of(texts)
    rng = np.random.default_rng(seed)
    kinds = tuple(sorted({kind for text_spans in spans for kind, _, _ in text_spans}))
    symbols = translate(characters.points, _encode_character, np.uint8)
    tags = np.zeros(len(characters.points), np.uint8)
    for offset, text, text_spans in zip(
        characters.offsets[:-1], texts, spans, strict=True
    ):
        for kind, start, end in text_spans:
            span_tags = tags[offset : offset + len(text)][start:end]
            span_tags[:1], span_tags[1:] = (
                2 * kinds.index(kind) + 1,
                2 * kinds.index(kind) + 2,
            )
    if not (span_starts := np.flatnonzero(tags % 2)).size:
        return Tagger((), initialise_weights(0, rng))

    weights = initialise_weights(len(kinds), rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        uniform_anchors = rng.integers(1, len(tags), TRAINING_BATCH // 4)
        anchors = np.append(
            uniform_anchors,
            rng.choice(span_starts, TRAINING_BATCH - len(uniform_anchors)),
        )
        text = np.searchsorted(characters.offsets, anchors, side="right") - 1
        positions = _window_positions(
            characters, text, anchors - rng.integers(0, CORE_SIZE, len(anchors))
        )
        _, gradients = loss_and_gradients(
            weights,
            np.where(positions > 0, symbols[positions], PADDING),
            tags[positions],
        )
        norm = 1 + np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        step_size = (
            LEARNING_RATE
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * ((gradient / norm) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return Tagger(kinds, weights)
