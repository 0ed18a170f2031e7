"""Tests for the PII patterns against baseline regexes, and the tagger against finite differences and held-out spans.

All addresses and numbers are synthetic.
"""

import hashlib
import itertools
import re
from random import Random

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from kithstar.llm import pii, queries
from kithstar.llm.pii_examples import (
    TEMPLATES,
    _fill_template,
    inject_synthetic_examples,
)
from kithstar.llm.tagger import (
    CORE_SIZE,
    WINDOW,
    Weights,
    _contains_span,
    _may_contain_span,
    initialise_weights,
    loss_and_gradients,
    viterbi,
)
from tests.llm.corpus import EDGE_CASE_ROWS, write_data_folder, generate_text, table
from tests.support import rows

BASELINE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(0)
    return pii.bootstrap_tagger(
        table(
            spark,
            [
                *((doc_id, generate_text(rng, 150)) for doc_id in range(200)),
                *EDGE_CASE_ROWS,
            ],
        )
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a_@.-+ (é7", "a@b.c", "12", "1.2", ".3"]), max_size=25
    ).map("".join)
)
def test_patterns_are_equivalent_to_baseline_regexes(text):
    for kind, baseline in BASELINE_PATTERNS.items():
        actual = [match.span() for match in regex.finditer(pii.PATTERNS[kind], text)]
        assert actual == [match.span() for match in re.finditer(baseline, text)]


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("4111 1111 1111 1111", ["card"]),
        ("4111 1111 1111 1112", []),
        ("4111 1111 1111 1111 0000", []),
        ("10.0.0.255 and 0000010.0.0.1", ["ip", "ip"]),
        ("256.1.1.1.1", []),
        ("+1 234 5678, +1 234 567, +1234567890123456", ["phone"]),
        ("+10.20.30.40@example.org", ["email", "ip", "phone"]),
        pytest.param(f"{'a' * 300_000} @ {'9' * 300_000}.1.1.1", [], id="long runs"),
    ],
)
def test_pattern_matches_are_validated(text, kinds):
    assert [kind for kind, *_ in pii.find_pattern_spans(text)] == kinds


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(
            param + rng.normal(0, 0.1, param.shape)
            for param in initialise_weights(2, rng)
        )
    )
    windows = rng.integers(0, 128, (WINDOW, 2))
    tags = rng.integers(0, 5, (WINDOW, 2))
    _, gradients = loss_and_gradients(weights, windows, tags)
    for name, param in weights._asdict().items():
        delta = rng.normal(0, 1e-6, param.shape)
        loss_plus, loss_minus = (
            loss_and_gradients(weights._replace(**{name: param + step}), windows, tags)[
                0
            ]
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradients, name) * delta).sum(), rel=1e-4
        )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 4, 10, 15])
    scores = rng.normal(size=(15, 3))
    transitions = rng.normal(size=(3, 3))

    def score_path(path: tuple, start: int) -> float:
        transition_score = sum(
            transitions[tag_pair] for tag_pair in itertools.pairwise((0, *path, 0))
        )
        return transition_score + sum(
            scores[position, tag] for position, tag in enumerate(path, start)
        )

    tags = viterbi(scores, offsets, transitions)
    for start, stop in itertools.pairwise(offsets):
        path_scores = {
            path: score_path(path, start)
            for path in itertools.product(range(3), repeat=stop - start)
        }
        assert tuple(tags[start:stop]) == max(path_scores, key=path_scores.get)


def test_span_prefilter_has_no_false_negatives():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(12, 5, 2_000)) + 3 * np.eye(5, 1)
    transitions = rng.normal(size=(5, 5))
    has_span = _contains_span(scores, transitions)
    is_candidate = _may_contain_span(scores, transitions)
    assert has_span.any() and is_candidate[has_span].all() and not is_candidate.all()


def test_tagger_has_high_precision_and_recall_on_held_out_spans(tagger):
    rng = Random(1)
    text, expected = inject_synthetic_examples(generate_text(rng, 8_000), [], rng)
    (predicted,) = tagger.tag([text])
    assert len(set(predicted) & set(expected)) > 0.95 * max(
        len(predicted), len(expected)
    )


def test_spans_are_detected_across_window_boundaries(tagger):
    email = "mila.kern@post7.example.org"
    filler = generate_text(Random(2), 100)
    starts = range(CORE_SIZE - len(email) - 2, CORE_SIZE + 3)
    predicted = tagger.tag(
        [f"{filler[: start - 2]}a {email} {filler}" for start in starts]
    )
    assert predicted == [[("email", start, start + len(email))] for start in starts]


def test_tagger_supplements_patterns_without_flagging_clean_text(cramped, tagger):
    clean_text = generate_text(Random(3), 30_000)
    text = f"{clean_text} 🙂 call (030) 555-0199 mo ana [at] example [dot] org ra bo@example.org li 2019-02-28 se"
    *edge_case_results, (_, clean_spans), (_, spans) = rows(
        pii.find_personal_data(
            table(cramped, [*EDGE_CASE_ROWS, (1, clean_text), (2, text)]), tagger
        )
    )
    assert (
        edge_case_results == [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
        and clean_spans == []
    )
    assert [
        (span["kind"], text[span["start"] : span["end"]], span["by_pattern"])
        for span in spans
    ] == [
        ("email", "ana [at] example [dot] org", False),
        ("email", "bo@example.org", True),
        ("phone", "(030) 555-0199", False),
    ]


def test_overlapping_spans_are_masked_with_one_placeholder(spark, tagger):
    docs_df = table(
        spark,
        [(1, "é +10.20.30.40@example.org, or 10.0.0.1"), (2, "nothing"), (3, None)],
    )
    assert rows(pii.mask_personal_data(docs_df, tagger)) == [
        (1, "é [EMAIL], or [IP]"),
        (2, None),
        (3, None),
    ]


def test_tagger_learns_new_entity_type_from_labelled_spans(spark):
    rng = Random(4)

    def generate_example() -> tuple:
        prefix, badge = generate_text(rng, 12), f"#{rng.randrange(10_000, 99_999)}"
        return f"{prefix} {badge} {generate_text(rng, 12)}", [
            ("badge", len(prefix) + 1, len(prefix) + 1 + len(badge))
        ]

    labelled = [
        *(generate_example() for _ in range(60)),
        (None, None),
        ("none", None),
        ("short", [None, ("badge", 50, None)]),
    ]
    train_df = spark.createDataFrame(
        labelled, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    text, spans = generate_example()
    assert pii.fit_tagger(train_df.coalesce(1), steps=60).tag([text]) == [spans]


def test_tagger_trained_on_empty_table_predicts_no_spans(spark):
    untrained = pii.bootstrap_tagger(table(spark, []))
    assert untrained.tag(["call (030) 555-0199", ""]) == [[], []]
    assert rows(pii.find_personal_data(table(spark, []), untrained)) == []


UNSEEN_FORMATS = [
    "W.W.W@W.W.T",
    "W-W [at] W.T",
    "W+W@W.T",
    "W{at}W{dot}T",
    "N(.)N(.)N(.)N",
    "XXXX:XXXX:XXXX::X",
    "9999 999999 9999",
    "9999 9999 9999 9999 999",
    "+999 99 999 9999",
    "(99) 99999-9999",
    "+99 (0)99 9999 9999",
    "9-999-999-9999",
]


def test_tagger_generalises_to_unseen_formats(tagger):
    assert not any(
        template in training_templates
        for template in UNSEEN_FORMATS
        for training_templates in TEMPLATES.values()
    )
    rng = Random(5)
    cases = [
        (
            generate_text(rng, 15),
            _fill_template(template, generate_text(rng, 20).split(), rng),
        )
        for template in UNSEEN_FORMATS * 30
    ]
    predicted = tagger.tag(
        [f"{prefix} {value} {generate_text(rng, 15)}" for prefix, value in cases]
    )
    exact_matches = sum(
        (len(prefix) + 1, len(prefix) + 1 + len(value)) in [span[1:] for span in spans]
        for (prefix, value), spans in zip(cases, predicted, strict=True)
    )
    assert exact_matches > 0.9 * len(cases) and exact_matches > 0.9 * sum(
        map(len, predicted)
    )


def test_personal_data_query_counts_and_hashes_pattern_matches(
    spark, tagger, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "bootstrap_tagger", lambda docs: tagger)
    text = "é𝒳 +1 234 567 8901 mo 10.0.0.1 ra b@example.org li 4111 1111 1111 1111 se a@example.org ba (030) 555-0199 ke"
    pattern_spans = "email:34:47,email:74:87,ip:22:30,card:51:70,phone:3:18"
    result_df = queries.personal_data(
        spark,
        write_data_folder(tmp_path, documents=("doc_id text", [(1, text), (2, None)])),
    )
    assert sorted(rows(result_df)) == [
        (
            1,
            2,
            1,
            1,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},phone:91:105",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
