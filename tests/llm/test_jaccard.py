"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import itertools
from fractions import Fraction
from random import Random

import pytest

from kithstar.llm.jaccard import JaccardJoin
from tests.llm.corpus import EDGE_CASE_ROWS, perturb_text, generate_text, table
from tests.support import assert_same_rows, rows


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def min_non_null(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def brute_force_components(
    docs: list[tuple], size: int = 5, threshold: Fraction = Fraction(4, 5)
) -> tuple[list, set]:
    """Return each row's connected component (a set of row indices) and the edges between distinct shingle sets."""
    sets = [shingles(text, size) for _, text in docs]
    canonical_ids = [
        min_non_null(
            docs[row][0] for row, other in enumerate(sets) if other == shingle_set
        )
        for shingle_set in sets
    ]
    components = [{row} for row in range(len(docs))]
    edges = set()
    for a, b in itertools.combinations(range(len(docs)), 2):
        if (
            sets[a]
            and (similarity := Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
            >= threshold
        ):
            for row in (merged := components[a] | components[b]):
                components[row] = merged
            if similarity < 1:
                edges.add(
                    (*sorted((canonical_ids[a], canonical_ids[b])), float(similarity))
                )
    return components, edges


def build_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of deduplication edge cases.

    Includes near-duplicates around the threshold, a chain of cumulative edits, exact duplicates, documents
    sharing a line, and a pair with a similarity of exactly 0.8.
    """
    rng, texts = Random(0), []
    for num_words, num_copies in ((90, 60), (40, 15), (400, 8), (20_000, 1)):
        texts += [
            base := generate_text(rng, num_words),
            *(perturb_text(rng, base, rng.randint(1, 4)) for _ in range(num_copies)),
        ]
    texts += itertools.accumulate(
        range(15),
        lambda text, _: perturb_text(rng, text, 1),
        initial=generate_text(rng, 70),
    )
    shared_line = generate_text(rng, 30)
    boundary_words = [f"w{i}" for i in range(14)]
    texts += [generate_text(rng, 50)] * 30 + [
        f"{shared_line} {generate_text(rng, rng.randint(1, 9))}" for _ in range(30)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[3:]),
        "A b\x0bC",
        " a  B c ",
        "a b",
        "É x",
        "é x",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]


DOCS = build_near_duplicate_corpus()


@pytest.fixture(scope="module")
def join(cramped):
    return JaccardJoin.of(table(cramped, DOCS))


def test_components_match_brute_force(join):
    components, _ = brute_force_components(DOCS)
    expected = [
        (
            doc_id,
            len(shingles(text)),
            min_non_null(DOCS[row][0] for row in component),
            len(component),
        )
        for (doc_id, text), component in zip(DOCS, components, strict=True)
    ]
    assert_same_rows(rows(join.components().drop("copy_of")), expected)


def test_edges_between_distinct_sets_match_brute_force(join):
    assert_same_rows(rows(join.links()), list(brute_force_components(DOCS)[1]))


def test_distinct_sets_with_same_prefix_are_grouped(join):
    assert (
        join.groups.rows
        < join.sets.rows
        < join.documents.metrics["linkable"]
        < len(DOCS)
    )


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    rng = Random(1)
    docs = [
        *(
            (doc_id, generate_text(rng, rng.randint(1, 7), "a b"))
            for doc_id in range(80)
        ),
        *EDGE_CASE_ROWS,
        (9002, ""),
    ]
    docs_df, (components, _) = table(spark, docs), brute_force_components(
        docs, 1, Fraction(1, 2)
    )
    deduplicated_df = JaccardJoin.of(docs_df, words=1, threshold=0.5).one_per_component(
        docs_df
    )
    expected = [
        (min_non_null(docs[row][0] for row in component),)
        for component in set(map(frozenset, components))
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(rows(deduplicated_df.select("doc_id")), expected)


def test_empty_table_returns_no_components(spark):
    assert rows(JaccardJoin.of(table(spark, [])).components()) == []
