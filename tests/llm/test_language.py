"""Tests for language identification on held-out synthetic text, and for Viterbi decoding against a reference."""

import itertools
import math
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pytest

from kithstar.llm import language
from kithstar.llm.language import viterbi_decode, fit_language_model, identify_languages
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table
from tests.support import collect_by_key, rows

SYLLABLES = {
    "aa": "ba ke li mo nu ra se ti",
    "bb": "ba ke sch ung ei ra ver ü",
    "cc": "да не ко ли мы ша",
}


@pytest.fixture(scope="module")
def model(cramped):
    rng = Random(0)
    docs = [
        (doc_id, generate_text(rng, 60, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(["aa", "aa", "bb", "cc"] * 15)
    ]
    return fit_language_model(
        table(
            cramped,
            [*docs, (None, None, "aa"), (1, "unlabelled", None)],
            "doc_id text lang",
        )
    )


@pytest.mark.parametrize("spread", [1, 2, 30])
def test_vectorised_viterbi_matches_reference_path_score(spread):
    penalty = 25
    offsets = np.array([0, 0, 1, 128, 128, 900, 1_024])
    scores = np.random.default_rng(spread).integers(
        -spread, 0, (offsets[-1], 3), np.int32
    )
    labels = viterbi_decode(scores, offsets, penalty)
    for start, stop in itertools.pairwise(offsets):
        best, path = np.zeros(3), labels[start:stop]
        for word_scores in scores[start:stop]:
            best = np.maximum(best, best.max() - penalty) + word_scores
        assert (
            scores[np.arange(start, stop), path].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best.max()
        )


def test_identifies_language_of_short_and_long_held_out_texts(cramped, model):
    rng = Random(1)
    cases = [*itertools.product(SYLLABLES, [6] * 30 + [40_000])]
    docs = [
        (doc_id, generate_text(rng, num_words, SYLLABLES[lang]).title())
        for doc_id, (lang, num_words) in enumerate(cases)
    ]
    predictions = collect_by_key(
        identify_languages(table(cramped, docs), model).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert [predictions[doc_id][0] for doc_id, _ in docs] == [lang for lang, _ in cases]
    assert all(0.9 < score <= 1 for _, score in predictions.values())


def test_mixed_language_text_is_segmented_into_spans(spark, model):
    rng = Random(2)
    parts = [
        (lang, f"{word} {generate_text(rng, size, SYLLABLES[lang])} {word}")
        for lang, word, size in (
            ("aa", "limo", 20),
            ("bb", "schung", 60),
            ("cc", "да", 0),
            ("aa", "limo", 10),
        )
    ]
    text = " ".join(part for _, part in parts)
    ((_, lang, score, spans),) = rows(
        identify_languages(table(spark, [(1, text)]), model)
    )
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in spans
    ] == parts
    assert (lang, score) == (
        "bb",
        pytest.approx(len(parts[1][1].replace(" ", "")) / len(text.replace(" ", ""))),
    )


def test_single_foreign_word_in_same_script_does_not_switch_language(model):
    *_, spans = model.label(["limo nuse tili schung moti seli nunu"], switch_penalty=10)
    assert [span["lang"] for span in spans[0].as_py()] == ["aa"]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    docs = [*EDGE_CASE_ROWS, (1, "12 + 3 🙂️ ́"), (2, "你好世界")]
    result = rows(identify_languages(table(spark, docs), model).drop("lang_spans"))
    assert [doc_id for doc_id, *_ in result] == [doc_id for doc_id, _ in docs]
    assert {doc_id: score for doc_id, lang, score in result if lang == "und"} == {
        9001: 0,
        9002: 0,
        9003: 0,
        1: 0,
    }
    assert result[-1] == (2, "aa", 0)
    assert model.label([""], switch_penalty=10)[0].to_pylist() == ["und"]


def test_fit_and_identify_handle_empty_table(spark):
    empty_df = table(spark, [], "doc_id text lang")
    untrained = fit_language_model(empty_df)
    assert untrained.label(["some words"], switch_penalty=10)[0].to_pylist() == ["und"]
    assert rows(identify_languages(empty_df, untrained)) == []


def test_window_size_does_not_affect_labels_scores_or_spans(model, monkeypatch):
    rng = Random(3)

    def generate_mixed_text() -> str:
        parts = (
            generate_text(
                rng, rng.randint(1, 9), rng.choice([*SYLLABLES.values(), "ba ke ra"])
            )
            for _ in range(150)
        )
        return " ".join(part + " 1" * rng.choice([0, 0, 0, 200]) for part in parts)

    texts = [
        "limo",
        generate_mixed_text(),
        "",
        "1 " * 300,
        generate_mixed_text(),
        "schung",
    ]
    expected = [column.tolist() for column in model.label(texts, switch_penalty=10)]
    monkeypatch.setattr(language, "WINDOW_CELLS", 1)
    assert [
        column.tolist() for column in model.label(texts, switch_penalty=10)
    ] == expected


def test_peak_memory_is_bounded_for_long_text(model):
    text = generate_text(Random(4), 10_000) * 100
    tracemalloc.start()
    model.label([text], switch_penalty=10)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 15 * len(text)


def test_single_word_predictions_match_reference_naive_bayes(spark):
    def extract_ngrams(word: str) -> list[str]:
        return [
            f" {word} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(word) + 1)
            if i + n <= len(word) + 2
        ]

    texts = {
        lang: generate_text(Random(5), 800, SYLLABLES[lang]) for lang in ("aa", "bb")
    }
    counts = {
        lang: Counter(ngram for word in text.split() for ngram in extract_ngrams(word))
        for lang, text in texts.items()
    }
    pooled = counts["aa"] + counts["bb"]

    def log_likelihood(word: str, lang_counts: Counter) -> float:
        return sum(
            math.log(
                0.99 * lang_counts[g] / lang_counts.total()
                + 0.01 * (pooled[g] + 1) / (pooled.total() + 2**17)
            )
            for g in extract_ngrams(word)
        )

    margins = {
        word: log_likelihood(word, counts["aa"]) - log_likelihood(word, counts["bb"])
        for word in generate_text(Random(6), 300, "ba ke li ei ra ti ü").split()
    }
    confident_labels = {
        word: "aa" if margin > 0 else "bb"
        for word, margin in margins.items()
        if abs(margin) > 0.5
    }
    fitted = fit_language_model(table(spark, list(texts.items()), "lang text"))
    assert fitted.label(list(confident_labels), switch_penalty=10)[
        0
    ].to_pylist() == list(confident_labels.values())


def test_fits_many_languages_within_model_size_limit(spark):
    docs = [
        (
            f"l{i}",
            generate_text(
                Random(i),
                30,
                " ".join(generate_text(Random(-i), 4, "b d f g h k a e i o u").split()),
            ),
        )
        for i in range(600)
    ]
    fitted = fit_language_model(table(spark, docs, "lang text"), model_cells=1 << 21)
    assert len(fitted.languages) == 600 and fitted.gram_scores.size <= 1 << 21
    assert fitted.label([text for _, text in docs[590:]], switch_penalty=10)[
        0
    ].to_pylist() == [lang for lang, _ in docs[590:]]
