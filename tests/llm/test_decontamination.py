"""Tests comparing the randomised SVD with a dense SVD, and leak detection with a brute-force sliding-window search."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kithstar.llm.decontamination import (
    LeakRules,
    _BenchmarkIndex,
    lcs_length,
    find_leaks,
)
from kithstar.llm.latent import COLUMNS, TERMS, Passages, fit_latent_space
from kithstar.llm.word_hashes import WordHashes
from kithstar.sources.scratch import scratch_scope
from tests.llm.corpus import EDGE_CASE_ROWS, perturb_text, generate_text, table
from tests.support import collect_by_key, rows

RANDOM = Random(0)
ITEMS = [
    (key, generate_text(RANDOM, num_words))
    for key, num_words in enumerate([5, 9, 14, 20, 30, 45, 60, 200] * 2)
]


def embed_in_random_text(passage: str, max_prefix_words: int = 120) -> str:
    return f"{generate_text(RANDOM, RANDOM.randint(0, max_prefix_words))} {passage} {generate_text(RANDOM, RANDOM.randint(0, 120))}"


VERBATIM = [
    (100 + key, embed_in_random_text(text.upper().replace(" ", ", ")))
    for key, text in ITEMS
]
REWORDED = [
    (200 + key, embed_in_random_text(perturb_text(RANDOM, text, text.count(" ") // 4)))
    for key, text in ITEMS
]
CLEAN = [(300 + key, generate_text(RANDOM, 200)) for key in range(60)]
DOCS = [
    *VERBATIM,
    *REWORDED,
    *CLEAN,
    *EDGE_CASE_ROWS,
    (1, f"{generate_text(RANDOM, 10_000)} {ITEMS[4][1]}"),
]


@pytest.fixture(scope="module")
def space(spark):
    return fit_latent_space(table(spark, DOCS))


def find_leak_pairs(session, space, items=ITEMS, rules=LeakRules()) -> set:
    result = rows(
        find_leaks(
            table(session, DOCS), table(session, items, "item_id text"), space, rules
        )
    )
    assert len(result) == len(DOCS)
    return {(doc_id, leak["item_id"]) for doc_id, leaks in result for leak in leaks}


def reference_lcs_length(first: list, second: list) -> int:
    row = [0] * (len(second) + 1)
    for word in first:
        previous_row = row.copy()
        for pos, other in enumerate(second):
            row[pos + 1] = (
                previous_row[pos] + 1
                if word == other
                else max(row[pos], previous_row[pos + 1])
            )
    return row[-1]


def has_leak_brute_force(text: str, item: str, space) -> bool:
    """Check the leak rules against every sliding window of the text, without using an index."""
    words, item_words = text.split(), item.split()
    weights = {
        word: space.idf[word_hash % TERMS]
        for word, word_hash in zip(
            item_words, WordHashes.of([item]).hashes.tolist(), strict=True
        )
    }
    window_size = len(item_words) + 2 * (space.passage_words + len(item_words) // 4)
    for window in (
        words[start : start + window_size]
        for start in range(max(1, len(words) - window_size + 1))
    ):
        if (
            sum(weights[word] for word in weights.keys() & window)
            >= sum(weights.values()) / 2
        ):
            min_lcs_ratio = (
                0.3
                if f" {' '.join(item_words[-4:])} " in f" {' '.join(window)} "
                else 0.55
            )
            if reference_lcs_length(item_words, window) >= max(
                min_lcs_ratio * len(item_words), min(7, len(item_words))
            ):
                return True
    return False


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 4), max_size=12)
)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    masks = {
        word: sum(1 << pos for pos, other in enumerate(first) if other == word)
        for word in first
    }
    assert lcs_length(masks, len(first), second) == reference_lcs_length(first, second)


def test_top_singular_values_approximate_dense_svd(spark):
    rng = Random(1)
    texts = [
        generate_text(rng, 240, syllables) for syllables in ("a b", "c d", "e f") * 10
    ]
    fitted = fit_latent_space(table(spark, list(enumerate(texts))), rank=12)
    passages = Passages.of(texts, fitted.passage_words)
    matrix = np.zeros((len(passages.terms), COLUMNS))
    np.add.at(
        matrix,
        (np.arange(len(matrix))[:, None], passages.terms % COLUMNS),
        passages.unit_weights(fitted.idf),
    )
    assert fitted.singular_values[:3] == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:3], rel=0.01
    )
    assert np.linalg.norm(matrix @ fitted.basis[:, :3], axis=0) == pytest.approx(
        fitted.singular_values[:3], rel=0.01
    )


def test_fitted_basis_is_near_optimal(spark):
    rng = Random(2)
    texts = [
        generate_text(rng, 240, syllables) for syllables in ("a b", "c d", "e f") * 20
    ]
    docs = table(spark, list(enumerate(texts)))
    fitted = fit_latent_space(docs, rank=12)
    passages = Passages.of(texts, 24)
    matrix = np.zeros((len(passages.terms), COLUMNS))
    np.add.at(
        matrix,
        (np.arange(len(matrix))[:, None], passages.terms % COLUMNS),
        passages.unit_weights(fitted.idf),
    )
    assert np.linalg.norm(matrix @ fitted.basis) >= 0.9 * np.linalg.norm(
        np.linalg.svd(matrix, compute_uv=False)[:12]
    )
    assert fit_latent_space(
        docs.repartition(3), rank=12
    ).singular_values == pytest.approx(fitted.singular_values, rel=1e-4)


def test_all_singular_values_approximate_dense_svd_with_default_settings(space):
    passages = Passages.of([text or "" for _, text in DOCS], space.passage_words)
    matrix = np.zeros((len(passages.terms), COLUMNS))
    np.add.at(
        matrix,
        (np.arange(len(matrix))[:, None], passages.terms % COLUMNS),
        passages.unit_weights(space.idf),
    )
    assert space.singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:128], rel=0.12
    )


@pytest.mark.parametrize("words", [8, 12, 40])
def test_high_recall_against_brute_force_across_item_lengths(space, words):
    rng = Random(words)
    items = [generate_text(rng, words) for _ in range(150)]
    index = _BenchmarkIndex(
        list(range(len(items))), items, [""] * len(items), space, LeakRules()
    )

    def generate_contaminated_texts(substitution_rate: float) -> list[str]:
        reworded = (
            " ".join(
                generate_text(rng, 1) if rng.random() < substitution_rate else word
                for word in item.split()
            )
            for item in items
        )
        return [
            f"{generate_text(rng, rng.randint(0, 60))} {passage} {generate_text(rng, 40)}"
            for passage in reworded
        ]

    def find_leaked_ids(texts: list[str]) -> set[int]:
        return {
            item_id
            for item_id, leaks in enumerate(index.search(texts))
            if item_id in [leak[0] for leak in leaks]
        }

    texts = generate_contaminated_texts(0.35 if words > 8 else 0.1)
    expected = {
        item_id
        for item_id, text in enumerate(texts)
        if has_leak_brute_force(text, items[item_id], space)
    }
    assert len(find_leaked_ids(generate_contaminated_texts(0))) == len(items)
    assert (
        find_leaked_ids(texts) <= expected
        and len(find_leaked_ids(texts)) >= 0.95 * len(expected) > 90
    )


def test_cosine_search_has_high_recall_against_exhaustive_search(spark, space):
    found = find_leak_pairs(spark, space)
    exhaustive = find_leak_pairs(spark, space, rules=LeakRules(cosine=-9))
    assert found <= exhaustive and len(found) >= 0.9 * len(exhaustive)
    assert found >= {(doc_id, doc_id - 100) for doc_id, _ in VERBATIM} | {(1, 4)}
    assert len(
        {doc_id for doc_id, _ in found} & {doc_id for doc_id, _ in REWORDED}
    ) >= 0.75 * len(REWORDED)
    assert all(doc_id < 300 for doc_id, _ in exhaustive)


def test_leaks_are_consistent_with_multiple_blocks_and_edge_case_items(
    spark, cramped, space
):
    items = [*ITEMS, ITEMS[0], (50, None), (51, "..."), (None, ITEMS[4][1])]
    expected = find_leak_pairs(spark, space)
    assert find_leak_pairs(cramped, space, items) == expected | {
        (doc_id, None) for doc_id, item_id in expected if item_id == 4
    }


def test_reordered_question_is_flagged_only_with_its_answer(spark, space):
    clauses = [generate_text(Random(seed), 8) for seed in range(3)]
    answer = "forty two"
    question = " ".join(reversed(clauses))
    docs = table(
        spark,
        [(1, f"{question}? Answer: forty-two."), (2, f"{question}? Nobody knows.")],
    )
    found = collect_by_key(
        find_leaks(
            docs,
            table(spark, [(7, " ".join(clauses), answer)], "item_id text answer"),
            space,
        )
    )
    assert [(leak["item_id"], leak["has_answer"]) for leak in found[1]] == [
        (7, True)
    ] and found[2] == []


def test_empty_tables_return_no_leaks(spark, space):
    empty_docs = table(spark, [])
    assert find_leak_pairs(spark, space, items=[]) == set()
    assert (
        rows(
            find_leaks(
                empty_docs,
                table(spark, ITEMS, "item_id text"),
                fit_latent_space(empty_docs),
            )
        )
        == []
    )


@pytest.mark.parametrize("coverage", [0.0, 0.3, 0.5, 1.0])
def test_coverage_bound_has_no_false_negatives(space, coverage):
    index = _BenchmarkIndex(
        *zip(*ITEMS, strict=True),
        [""] * len(ITEMS),
        space,
        LeakRules(coverage=coverage),
    )
    words = WordHashes.of([text for _, text in VERBATIM + REWORDED + CLEAN])
    ((entries, positions),) = index.rare.hits(words.hashes)
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    item_indices = index.rare.items[entries]
    is_candidate = (
        index._rare_weights(words, text_indices, entries, positions)
        >= index.rare.needs[item_indices]
    )
    windows = index._stretches(
        words, text_indices, item_indices, positions - index.rare.places[entries]
    )
    for item_index, start, end in np.column_stack([item_indices, *windows])[
        ~is_candidate
    ].tolist():
        item = index.items[item_index]
        assert (
            sum(
                item.weights.get(word, 0)
                for word in set(words.hashes[start:end].tolist())
            )
            < coverage * item.total_weight
        )
    assert coverage < 0.5 or is_candidate.sum() < 0.2 * len(ITEMS) * len(words.hashes)


def test_additional_blocks_materialize_only_leaks(cramped, space):
    with scratch_scope() as snapshots:
        find_leak_pairs(cramped, space)
    per_block = [
        snapshot for snapshot in snapshots if "leaks" in snapshot.frame.columns
    ]
    assert per_block and all(
        snapshot.frame.columns == ["digest", "leaks"] and snapshot.rows < 40
        for snapshot in per_block
    )
