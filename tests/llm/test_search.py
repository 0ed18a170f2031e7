"""Tests for reverse search against brute-force BM25 scoring of every document-item pair. All texts are synthetic."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kithstar.llm import queries
from kithstar.llm.heaps import TopKHeaps
from kithstar.llm.search import Bm25, ItemIndex, TermCounts, search
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_duckdb_query,
    write_data_folder,
    generate_text,
    table,
)
from tests.support import assert_same_rows, rows


def tokenize_terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(
    docs: list[tuple], items: list[tuple], k: int = 20, k1: int = 12, b: int = 25
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in docs
        if (counts := Counter(tokenize_terms(text)))
    ]
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def score_document(counts: Counter, query_terms: list[bytes]) -> int:
        length_norm = 100 - b + b * counts.total() * len(doc_term_counts) // total_terms
        idf = {
            term: math.floor(
                1000
                * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term]
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in query_terms
            if counts[term]
        )

    results = []
    for item_id, text in set(items):
        scored_docs = [
            (doc_id, score)
            for doc_id, counts in doc_term_counts
            if (score := score_document(counts, tokenize_terms(text))) > 0
        ]
        scored_docs.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0]))
        results += [
            (item_id, rank, doc_id, score)
            for rank, (doc_id, score) in enumerate(scored_docs[:k], 1)
        ]
    return results


def build_edge_case_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = Random(3)
    docs = [
        (doc_id, generate_text(rng, rng.randint(1, 80))) for doc_id in range(150)
    ] + EDGE_CASE_ROWS
    docs += [
        (doc_id, "The SAME text, 42 times") for doc_id in (*range(-30, 0), None, 2**62)
    ]
    docs += [
        (200, generate_text(rng, 20_000) + " needle"),
        (None, "needle"),
        (201, "needle"),
        (202, "É é a_b\x00c"),
    ]
    items = [(item_id, generate_text(rng, rng.randint(1, 30))) for item_id in range(30)]
    items += [
        (40, "same Same TEXT"),
        (41, "needle"),
        (41, "twice É"),
        (None, "no id c"),
    ]
    items += [(42, None), (43, ""), (44, "unheard")]
    return docs, [*items, items[0]]


def test_search_matches_brute_force_across_chunks_and_blocks(cramped):
    docs, items = build_edge_case_corpus()
    result_df = search(table(cramped, docs), table(cramped, items, "item_id text"))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(rows(result_df), brute_force_bm25(docs, items))


def test_search_with_custom_k_and_bm25_parameters(spark):
    docs, items = build_edge_case_corpus()
    result_df = search(
        table(spark, docs),
        table(spark, items, "item_id text"),
        1,
        Bm25(k1_tenths=20, b_percent=100),
    )
    assert_same_rows(rows(result_df), brute_force_bm25(docs, items, 1, 20, 100))


@pytest.mark.parametrize(
    "docs, items",
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], [(1, "?")]),
    ],
)
def test_search_returns_no_rows_without_terms(spark, docs, items):
    result_df = search(table(spark, docs), table(spark, items, "item_id text"))
    assert (result_df.columns, rows(result_df)) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )


def test_benchmark_query_matches_reference_sql(workbench, tmp_path):
    docs, items = build_edge_case_corpus()
    edge_case_folder = write_data_folder(
        tmp_path, documents=("doc_id text", docs), benchmark=("item_id text", items)
    )
    for folder in (edge_case_folder, str(workbench.folders["medium"])):
        result_df = queries.benchmark_matches(workbench.spark, folder)
        assert_same_rows(
            rows(result_df),
            rows(run_duckdb_query(queries.BENCHMARK_MATCHES_SQL, folder)),
        )


def test_scores_stay_exact_beyond_float_precision():
    item_term_counts = TermCounts(
        np.array([0, 1]),
        np.array([0, 0]),
        np.array([10**8 + 1, 1]),
        np.array([10**8 + 1, 1]),
    )
    doc_term_counts = TermCounts(
        np.array([0]), np.array([0]), np.array([1]), np.array([1])
    )
    ((_, scores),) = ItemIndex.of(item_term_counts, np.array([20_001])).scores(
        doc_term_counts, np.array([999_999])
    )
    assert scores.tolist() == [[(10**8 + 1) * 20_001 * 999_999, 20_001 * 999_999]]


def test_length_norms_do_not_overflow_on_large_corpus():
    assert Bm25().norms(np.array([10**8]), 10**11, 10**14).tolist() == [75 + 25 * 10**5]


@given(
    st.integers(1, 9),
    st.lists(
        st.lists(st.tuples(st.integers(0, 2), st.integers(1, 6), st.integers(-9, 9)))
    ),
)
def test_heaps_retain_top_k_entries(k, batches):
    heaps = TopKHeaps(3, k)
    for batch in batches:
        heaps.offer(*np.array(batch, np.int64).reshape(-1, 3).T)
    ranked_entries = sorted(
        (entry for batch in batches for entry in batch),
        key=lambda entry: (-entry[1], entry[2]),
    )
    expected = [
        entry
        for heap_id in range(3)
        for entry in [entry for entry in ranked_entries if entry[0] == heap_id][:k]
    ]
    assert sorted(zip(*heaps.entries(), strict=True)) == sorted(expected)
