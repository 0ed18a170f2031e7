"""Tests for suffix arrays and substring deduplication against brute-force reference implementations."""

import itertools
import os
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithstar.llm.repeats import remove_repeated_substrings
from kithstar.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm.corpus import EDGE_CASE_ROWS, perturb_text, generate_text, table
from tests.support import assert_same_rows, rows

REPETITIVE_BYTES = st.builds(
    lambda pattern, repeats: bytes(pattern) * repeats,
    st.lists(st.sampled_from(b"\0\1\xff")),
    st.integers(1, 9),
)


def brute_force_repeats(docs: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(docs, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        is_removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                is_removed[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        boundaries = [
            offset
            for offset, pair in enumerate(
                itertools.pairwise([False, *is_removed, False])
            )
            if pair[0] != pair[1]
        ]
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, removed in zip(data, is_removed, strict=True)
                    if not removed
                ),
            )
        )
    return results


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES, max_size=4).map(b"".join), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_naive_sort(data, limit):
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert (suffix_array := build_suffix_array(text)).tolist() == expected
    adjacent_suffixes = itertools.pairwise(
        [b"", *(data[start : start + limit] for start in expected)]
    )
    assert build_lcp_array(text, suffix_array, limit).tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_suffixes
    ]


def test_suffix_array_handles_keys_too_wide_to_pack(monkeypatch):
    monkeypatch.setattr("kithstar.llm.suffix_arrays.KEY_BITS", 20)
    data = generate_text(Random(0), 100).encode() * 2
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def build_corpus() -> list[tuple]:
    """Build a corpus with duplicates, boilerplate, periodic text, 99- and 100-byte matches and a match spanning two documents."""
    rng = Random(0)
    base = generate_text(rng, 150)
    boilerplate = generate_text(rng, 12)
    threshold_text = generate_text(rng, 60)
    split_text = generate_text(rng, 40)[:120]
    texts = (
        [base] * 20
        + [perturb_text(rng, base, 3) for _ in range(20)]
        + ["ab" * 4_000, "\0" * 300, "ä" * 51]
    )
    texts += [
        f"{generate_text(rng, 6, 'a b')} {boilerplate} {generate_text(rng, 6, 'a b')}"
        for _ in range(150)
    ]
    texts += [
        threshold_text,
        f"#{threshold_text[:99]}#",
        f"#{threshold_text[120:220]}#",
        generate_text(rng, 8_000) + base + generate_text(rng, 500) * 2,
    ]
    rng.shuffle(texts)
    docs = [
        *enumerate([*texts, split_text[:60], split_text[60:], split_text]),
        *EDGE_CASE_ROWS,
        (None, base),
        *[(-1, generate_text(rng, 40))] * 2,
    ]
    return rng.sample(docs, len(docs))


@pytest.mark.parametrize(
    ("session", "length"), [("cramped", 100), ("spark", 100), ("cramped", 9)]
)
def test_removed_bytes_match_brute_force(request, session, length):
    docs = build_corpus()
    result_df = remove_repeated_substrings(
        table(request.getfixturevalue(session), docs), length
    )
    assert_same_rows(rows(result_df), brute_force_repeats(docs, length))


@pytest.mark.parametrize("docs", [[], EDGE_CASE_ROWS[:2]])
def test_removes_nothing_from_empty_table_or_empty_text(spark, docs):
    assert_same_rows(
        rows(remove_repeated_substrings(table(spark, docs))),
        [(doc_id, 0, [], b"") for doc_id, _ in docs],
    )
