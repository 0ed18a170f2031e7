"""Tests for the source audit against a dense pure-Python reference implementation. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from kithstar.llm import queries
from kithstar.llm.divergence import SourceAudit
from kithstar.llm.sparse_merge import (
    TermDistribution,
    chi_squared_divergences,
    galloping_search,
    pack,
    unpack,
)
from tests.llm.corpus import run_duckdb_query, write_data_folder, generate_text, table
from tests.support import assert_same_rows, rows

COLUMNS = "lang source text"


def smooth_counts(counts: dict, vocabulary) -> dict:
    total = sum(counts.get(term, 0) + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts.get(term, 0) + 1) // total for term in vocabulary}


def chi_square(p: dict, q: dict) -> int:
    return sum((p[term] - q[term]) ** 2 // q[term] for term in p)


def rank_top_k(group_key: tuple, scores: dict, k: int | None = None) -> list[tuple]:
    top_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))[:k]
    return [
        (*group_key, item, scores[item], rank) for rank, item in enumerate(top_items, 1)
    ]


def reference_audit(
    docs: list[tuple], min_documents: int, k: int
) -> tuple[list[tuple], list[tuple]]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    pairs = []
    top_terms = []
    for lang, source, text in docs:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        pooled_dist, source_dists = smooth_counts(
            sum(sources.values(), Counter()), vocabulary
        ), {name: smooth_counts(sources[name], vocabulary) for name in sources}
        for source, p in source_dists.items():
            pairs += rank_top_k(
                (lang, source),
                {
                    other: chi_square(p, q)
                    for other, q in source_dists.items()
                    if other != source
                },
            )
            overrepresented = [
                term
                for term in vocabulary
                if sources[source][term] and p[term] > pooled_dist[term]
            ]
            top_terms += rank_top_k(
                (lang, source),
                {
                    term: chi_square({term: p[term]}, pooled_dist)
                    for term in overrepresented
                },
                k,
            )
    return pairs, top_terms


def build_edge_case_corpus() -> list[tuple]:
    rng = Random(5)
    sources = ["hot"] * 6 + ["a", "B", "é", "𝒳", "ｘ", "", None]
    docs = [
        (
            rng.choice(["en", "de", None]),
            rng.choice(sources),
            generate_text(rng, 60, "ba KE É li"),
        )
        for _ in range(400)
    ]
    docs += [("en", "silent", None), ("en", "mute", ""), ("lone", "a", "x x x")] * 2
    docs += [("none", "a", "once"), ("none", "b", "12 34")] * 2
    docs += [("tie", source, f"{source}b {source}a both") for source in "xxxyyy"]
    return [
        *docs,
        ("lone", "a", "x"),
        (
            "en",
            "long",
            "lonely " + generate_text(rng, 9_000, "ba KE É li") + " lonely" * 2_000,
        ),
    ]


def test_audit_matches_dense_reference_across_chunks_and_slices(cramped):
    docs = build_edge_case_corpus()
    audit, (expected_pairs, expected_terms) = SourceAudit.of(
        table(cramped, docs, COLUMNS)
    ), reference_audit(docs, 3, 7)
    assert audit.groups.frame.filter("slices > 2").count()
    assert_same_rows(rows(audit.pairs()), expected_pairs)
    assert_same_rows(rows(audit.telling_terms(7)), expected_terms)


def test_source_divergence_matches_duckdb(workbench, tmp_path):
    for folder in (
        write_data_folder(tmp_path, documents=(COLUMNS, build_edge_case_corpus())),
        str(workbench.folders["medium"]),
    ):
        actual = queries.source_divergence(workbench.spark, folder).toArrow()
        expected = run_duckdb_query(queries.SOURCE_DIVERGENCE_SQL, folder)
        assert (actual.column_names, actual.schema.types) == (
            expected.column_names,
            expected.schema.types,
        )
        assert_same_rows(rows(actual), rows(expected))


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        rows(
            queries.source_divergence(
                spark, write_data_folder(tmp_path, documents=(COLUMNS, []))
            )
        )
        == []
    )


@given(st.sets(st.integers(0, 400)), st.sets(st.integers(0, 400)))
def test_galloping_search_matches_binary_search(haystack, needles):
    haystack = np.array(sorted(haystack), np.int64)
    needles = np.array(sorted(needles), np.int64)
    assert (
        galloping_search(haystack, needles).tolist()
        == np.searchsorted(haystack, needles).tolist()
    )


def test_galloping_search_handles_large_arrays():
    haystack, needles = (
        np.unique(np.random.default_rng(size).integers(0, 10**6, size))
        for size in (200_000, 3_000)
    )
    assert (
        galloping_search(haystack, needles) == np.searchsorted(haystack, needles)
    ).all()
    assert (
        galloping_search(needles, haystack) == np.searchsorted(needles, haystack)
    ).all()


@given(*[st.dictionaries(st.integers(0, 29), st.integers(1, 10**14))] * 2)
def test_sparse_merge_is_exact_for_counts_exceeding_32_bits(left, right):
    def build_distribution(counts: dict) -> TermDistribution:
        ids, values = np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T
        return TermDistribution(
            unpack(pack(ids)), unpack(pack(values)), sum(counts.values()) + 30
        )

    p = smooth_counts(left, range(30))
    q = smooth_counts(right, range(30))
    assert chi_squared_divergences(
        build_distribution(left), build_distribution(right), 30
    ) == (chi_square(p, q), chi_square(q, p))
