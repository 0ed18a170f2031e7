"""Tests for Order MinHash against exact k-mer similarities."""

import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pytest

from kithstar.llm import fingerprints
from kithstar.llm.arrays import splitmix64
from kithstar.llm.fingerprints import OrderMinHash
from kithstar.llm.neighbours import compare_fingerprints, with_next_text
from tests.llm.corpus import EDGE_CASE_ROWS, perturb_text, generate_text, table
from tests.support import assert_same_rows, rows

HIGH_PRECISION_SKETCH = OrderMinHash(tuples=2_048)


def signature_similarity(
    left: str, right: str, sketch: OrderMinHash = HIGH_PRECISION_SKETCH
) -> float:
    signatures = sketch.signatures([left, right])
    return (signatures[0] == signatures[1]).mean()


def weighted_jaccard(left: str, right: str) -> float:
    left_counts, right_counts = (
        Counter(
            text[i : i + HIGH_PRECISION_SKETCH.k]
            for i in range(len(text) - HIGH_PRECISION_SKETCH.k + 1)
        )
        for text in (left, right)
    )
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


@pytest.mark.parametrize("edits", [0, 30, 300, 1_500])
def test_signature_similarity_estimates_weighted_jaccard(edits):
    rng = Random(edits)
    text = generate_text(rng, 3_000, "a b c d e f g h i j k l m n o p q r s t")
    edited = perturb_text(rng, text, edits)
    assert signature_similarity(text, edited) ** 0.5 == pytest.approx(
        weighted_jaccard(text, edited), abs=0.04
    )


def test_swapping_halves_lowers_similarity_despite_shared_kmers():
    rng = Random(0)
    first = generate_text(rng, 2_000)
    second = generate_text(rng, 2_000, "cha do fi gu hy ja we")
    assert (
        signature_similarity(
            first + second, second + first, OrderMinHash(tuple_size=1, tuples=512)
        )
        > 0.98
    )
    assert signature_similarity(first + second, second + first) == pytest.approx(
        0.5, abs=0.05
    )


def test_repeated_kmers_count_as_distinct_elements():
    text = generate_text(Random(0), 2_000)
    assert signature_similarity(text, text * 4) ** 0.5 == pytest.approx(0.25, abs=0.04)


def test_fingerprints_are_deterministic_and_cover_full_text(spark):
    sketch = OrderMinHash()
    long_text = generate_text(Random(0), 100_000)
    docs = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text[:400_000] + long_text[400_000:].upper()),
    ]
    fingerprinted_df = table(spark, docs).select(
        "text", sketch.fingerprint("text").alias("fingerprint")
    )
    result = rows(
        fingerprinted_df.select("*", sketch.likeness("fingerprint", "fingerprint"))
    )
    distinct = {(text or "", fingerprint) for text, fingerprint, _ in result}
    assert len(result) == len(docs) and {similarity for *_, similarity in result} == {
        1.0
    }
    assert (
        len(distinct)
        == len({text for text, _ in distinct})
        == len({fingerprint for _, fingerprint in distinct})
    )


def test_multi_column_fingerprints_match_single_column_fingerprints(spark):
    sketch = OrderMinHash()
    columns = ("text", "other")
    pairs_df = table(spark, EDGE_CASE_ROWS).selectExpr("text", "reverse(text) AS other")
    result = rows(
        pairs_df.select(
            sketch.fingerprints(*columns), *map(sketch.fingerprint, columns)
        )
    )
    assert len(result) == len(EDGE_CASE_ROWS) and all(
        batched == individual for batched, *individual in result
    )


def test_similarity_is_square_root_of_matching_tuple_fraction(spark):
    pairs_df = spark.sql(
        "VALUES (repeat('a', 32), rpad(repeat('a', 15), 32, 'b')), ('', NULL) AS pairs(one, other)"
    )
    assert rows(pairs_df.select(OrderMinHash(tuples=4).likeness("one", "other"))) == [
        (0.5,),
        (None,),
    ]


def test_empty_table_returns_no_fingerprints(spark):
    assert rows(table(spark, []).select(OrderMinHash().fingerprint("text"))) == []


def reference_signature(sketch: OrderMinHash, text: str) -> list[int]:
    """Compute an Order MinHash signature from its definition, one k-mer and one permutation at a time."""

    def hash64(value: int) -> int:
        return int(splitmix64(np.array([value % 2**64], np.uint64))[0])

    kmers = [
        int(sketch._kmers(text[i : i + sketch.k])[0]) << 32
        for i in range(len(text) - sketch.k + 1)
    ]
    ranks = [hash64(kmer + kmers[:i].count(kmer)) >> 32 for i, kmer in enumerate(kmers)]
    signature = []
    for permutation in range(sketch.tuples):
        permuted, digest = (
            sorted(
                ((rank - 2**32 * permutation // sketch.tuples) % 2**32, i)
                for i, rank in enumerate(ranks)
            ),
            0,
        )
        for i in sorted(i for _, i in permuted[: sketch.tuple_size]):
            digest = hash64(digest + kmers[i])
        signature.append(digest % 2**32)
    return signature


@pytest.mark.parametrize("step", [7, fingerprints.STEP])
def test_signatures_match_reference_for_any_step_size(monkeypatch, step):
    monkeypatch.setattr(fingerprints, "STEP", step)
    sketch = OrderMinHash(k=3, tuple_size=3, tuples=24)
    texts = [generate_text(Random(1), 60), "a" * 90, "é𝒳" * 20]
    assert sketch.signatures(texts).tolist() == [
        reference_signature(sketch, text) for text in texts
    ]


def test_peak_memory_per_character_is_bounded_for_long_text():
    text = generate_text(Random(2), 10_000) * 100
    tracemalloc.start()
    OrderMinHash().signatures([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 18 * len(text)


def test_with_next_text_orders_by_descending_id_and_wraps_around(cramped):
    ordered_docs = [
        (900, None),
        *[(800, "twice")] * 2,
        *((doc_id, f"text {doc_id}") for doc_id in range(99, -20, -1)),
        *[(None, "no id")] * 3,
    ]
    texts = [text or "" for _, text in ordered_docs]
    result_df = with_next_text(
        table(cramped, Random(0).sample(ordered_docs, len(ordered_docs)))
    )
    assert_same_rows(
        rows(result_df),
        [
            (doc_id, texts[i], texts[(i + 1) % len(texts)])
            for i, (doc_id, _) in enumerate(ordered_docs)
        ],
    )


def test_edited_text_is_more_similar_than_unrelated_text(spark):
    text = generate_text(Random(3), 100)
    unrelated = generate_text(Random(4), 100, "cha do fi gu hy")
    docs = [(1, text, text[:450] + unrelated[:200], unrelated), (None, None, "", None)]
    text_row, empty_row = rows(
        compare_fingerprints(table(spark, docs, "doc_id text edited next_text"))
    )
    original_sig, edited_sig = (
        reference_signature(OrderMinHash(), variant) for variant in docs[0][1:3]
    )
    assert text_row[3:5] == tuple(
        "".join(f"{value:08x}" for value in signature)
        for signature in (original_sig, edited_sig)
    )
    assert (
        text_row[5:]
        == (pytest.approx(np.equal(original_sig, edited_sig).mean() ** 0.5), 0)
        and text_row[5] > 0.3
    )
    assert (empty_row[:2], empty_row[5:]) == ((None, 0), (1, 1))
