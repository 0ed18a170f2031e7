"""Tests for the noisy-OR model, trained on document labels and evaluated on held-out documents. The insults are made-up words."""

import math
import re
from random import Random

import numpy as np
import pytest

from kithstar.llm import toxicity
from kithstar.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from kithstar.llm.words import Words
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table
from tests.support import collect_by_key, rows

INSULTS = ("grox", "snarfle", "snarfy", "blurg")


def generate_document(
    rng: Random, is_toxic: bool, num_sentences: int = 8, insults=INSULTS
) -> tuple[str, str | None]:
    """Return a random document and its single toxic sentence (None for a non-toxic document)."""
    sentences = [generate_text(rng, rng.randint(3, 9)) for _ in range(num_sentences)]
    toxic_sentence = (
        f"{generate_text(rng, 3)} {rng.choice(insults)} {generate_text(rng, 2)}"
        if is_toxic
        else None
    )
    sentences.insert(
        rng.randint(0, num_sentences), toxic_sentence or generate_text(rng, 6)
    )
    return ". ".join(sentences), toxic_sentence


@pytest.fixture(scope="module")
def model(cramped):
    rng = Random(0)
    docs = [
        (doc_id, generate_document(rng, doc_id % 5 == 0, rng.randint(1, 20))[0])
        for doc_id in range(400)
    ]
    labels = [
        *((doc_id, str(int(doc_id % 5 == 0))) for doc_id in range(400)),
        (0, "0"),
        (1, None),
        (None, "1"),
        (9001, "0"),
        (9003, "1"),
    ]
    return fit_toxicity_model(
        table(cramped, [*docs, *EDGE_CASE_ROWS]), table(cramped, labels, "doc_id toxic")
    )


def test_classifies_held_out_documents_and_locates_toxic_sentences(cramped, model):
    rng = Random(1)
    cases = [generate_document(rng, doc_id % 2 == 0) for doc_id in range(100)]
    predictions = collect_by_key(
        score_toxicity(
            table(cramped, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]),
            model,
        )
    )
    for doc_id, (text, toxic_sentence) in enumerate(cases):
        score, spans = predictions[doc_id]
        assert (score >= 0.5) == bool(toxic_sentence)
        assert [text[span["start"] : span["end"]] for span in spans] == [
            toxic_sentence
        ] * bool(toxic_sentence)


def test_document_score_is_noisy_or_of_sentence_scores(model):
    (score,), (sentences,) = model.score(
        ["ba ke gro. li mo!\nnu snar ra"], sentence_threshold=0
    )
    assert len(sentences) == 3
    assert score == pytest.approx(
        1 - math.prod(1 - sentence["score"] for sentence in sentences.as_py())
    )


def test_classifies_long_documents_correctly(model):
    clean_text, _ = generate_document(Random(2), False, 10_000)
    scores, _ = model.score(
        [clean_text, f"{clean_text}. {' '.join(INSULTS)}"], sentence_threshold=0.25
    )
    assert scores[0] < 0.5 < scores[1]


def test_stems_generalize_to_unseen_word_forms(model):
    assert (
        model.score(
            [generate_document(Random(3), True, insults=("SNARFISH",))[0]],
            sentence_threshold=0.25,
        )[0][0]
        > 0.5
    )


def test_edge_case_rows_are_scored_and_texts_without_words_score_zero(spark, model):
    result = rows(score_toxicity(table(spark, EDGE_CASE_ROWS), model))
    assert [doc_id for doc_id, *_ in result] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row[1:] for row in result[:3]] == [(0, [])] * 3 and all(
        score < 0.5 for _, score, _ in result
    )


def test_model_fit_without_labels_scores_zero(spark):
    untrained_model = fit_toxicity_model(
        table(spark, []), table(spark, [], "doc_id toxic")
    )
    assert untrained_model.score(["grox", ""], sentence_threshold=0.25)[
        0
    ] == pytest.approx([0, 0], abs=1e-6)
    assert rows(score_toxicity(table(spark, []), untrained_model)) == []


@pytest.mark.parametrize("window", [12, toxicity.WINDOW_CHARACTERS])
def test_scores_match_reference_noisy_or_for_any_window_size(monkeypatch, window):
    monkeypatch.setattr(toxicity, "WINDOW_CHARACTERS", window)
    rng = Random(4)
    weights = {"ba": 2.0, "keli": 4.5, "mo": 0.5}
    fixed_model = ToxicityModel(
        Words([" ".join(weights)]).hashes,
        np.array([*weights.values()]),
        bias=-4,
        dilution=-0.5,
    )
    separators = [" ", " ", " ", ". ", " !", "\n", " -" * 30]
    texts = [
        "".join(
            word + rng.choice(separators) + " "
            for word in generate_text(rng, size, "ba ke li mo").split()
        )
        for size in range(60)
    ]
    for text, score, spans in zip(
        texts, *fixed_model.score(texts, sentence_threshold=0), strict=True
    ):
        sentences = list(re.finditer(r"\w([^.!?\n]*\w)?", text))
        sentence_odds = [
            math.exp(-4 + sum(weights.get(word, 0) for word in match[0].split()))
            / len(sentences) ** 0.5
            for match in sentences
        ]
        assert score == pytest.approx(
            1 - math.prod(1 / (1 + odds) for odds in sentence_odds)
        )
        assert [(span["start"], span["end"]) for span in spans.as_py()] == [
            match.span() for match in sentences
        ]


def test_returns_all_sentences_tied_for_highest_score(model):
    _, (spans,) = model.score(["ba grox. ke li. ba grox"], sentence_threshold=2)
    assert [span["start"] for span in spans.as_py()] == [0, 16]


def test_feature_selection_does_not_cap_feature_count():
    word_hashes = np.arange(5_000, dtype=np.uint64)
    assert (
        len(
            toxicity._select_toxic_features(
                (word_hashes + 5_000, np.full(5_000, 30)),
                (word_hashes, np.full(5_000, 5)),
            )
        )
        == 5_000
    )
