"""Tests for sequence packing against whole-text encoding and naive best-fit decreasing. All texts are synthetic."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithstar.llm import pieces, queries
from kithstar.llm.packing import pack_sequences, assign_pieces_to_sequences, plan_slots
from tests.llm.corpus import EDGE_CASE_ROWS, write_data_folder, generate_text, table
from tests.support import assert_same_rows, rows

WORD_VOCABULARY = Path(os.environ["TOKENIZER_DIR"]) / queries.WORD_VOCABULARY_FILE


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(WORD_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return pieces.Encoder(WORD_VOCABULARY.read_text("utf-8"))


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def validate_sequence_loads(slots: list[tuple[int, int, int]]) -> list[int]:
    """Return the sorted token counts per sequence for ``(sequence, offset, length)`` slots.

    Asserts that sequence IDs are consecutive and that each sequence is filled without gaps.
    """
    loads = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@given(st.lists(st.integers(1, 24), max_size=200))
def test_plan_matches_reference_best_fit_decreasing(lengths):
    slots = [
        (
            run.first_sequence + slot // run.each,
            run.offset + slot % run.each * run.length,
            run.length,
        )
        for run in plan_slots(Counter(lengths), 24)
        for slot in range(run.pieces)
    ]
    assert validate_sequence_loads(slots) == best_fit_loads(lengths, 24)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = Random(1)
    histogram = {length: rng.randrange(10**12 // length) for length in range(1, 2049)}
    plan = plan_slots(histogram, 2048)
    assert len(plan) < 30_000 and sum(run.pieces for run in plan) == sum(
        histogram.values()
    )


@pytest.mark.parametrize("length", [0, 9, None])
def test_plan_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({length: 1, 3: 1}, 8)


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \t\n\r\x0b\x00\x01\x85\xa0́̌'sJΣİß1.", "<|endoftext|>", "'ll", "word"]
)


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encoder, encode, texts):
    ids, lengths = encoder.encode(pa.array(texts), 4)
    assert encoder.by_word
    assert [chunk.tolist() for chunk in np.split(ids, np.cumsum(lengths)[:-1])] == [
        encode(text) for text in texts
    ]


def test_encoding_is_correct_after_full_cache_resets(encoder, encode, monkeypatch):
    monkeypatch.setattr(pieces, "MEMO_BYTES", 500)
    text = generate_text(Random(2), 3_000)
    assert encoder.encode(pa.array([text]), 100)[0].tolist() == encode(text)


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer_json = WORD_VOCABULARY.with_name("byte_bpe_50k.json").read_text("utf-8")
    text = "two  words\n here"
    assert (
        pieces.Encoder(tokenizer_json).encode(pa.array([text, None]), 4)[0].tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text).ids
    )


def test_packed_pieces_covers_all_tokens_and_matches_best_fit(
    cramped, encode, tmp_path
):
    rng = Random(4)
    docs = [
        (doc_id, generate_text(rng, rng.randint(0, 900))) for doc_id in range(120)
    ] + EDGE_CASE_ROWS
    docs += [(200 + count, "a " * count) for count in (2046, 2047, 2048, 4095)] + [
        (199, generate_text(rng, 30_000))
    ]
    docs += [(doc_id, "copy " * 600) for doc_id in range(-60, 0)]
    expected = []
    for doc_id, text in docs:
        ids = np.array([*encode(text), 0], "<u4")
        chunks = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            (doc_id, piece, 2048 * piece, len(chunk), zlib.crc32(chunk.tobytes()))
            for piece, chunk in enumerate(chunks)
        ]
    packed_df = queries.packed_pieces(
        cramped, write_data_folder(tmp_path, documents=("doc_id text", docs))
    )
    columns = "doc_id piece start length ids_crc32 sequence_id offset".split()
    assert packed_df.dtypes == [
        (name, "int" if name == "piece" else "bigint") for name in columns
    ]
    actual = rows(packed_df)
    assert_same_rows([row[:5] for row in actual], expected)
    assert validate_sequence_loads(
        [(row[5], row[6], row[3]) for row in actual]
    ) == best_fit_loads([row[3] for row in expected], 2048)


def test_document_token_ids_round_trip_through_packing(cramped, encode):
    docs = [(doc_id, generate_text(Random(doc_id), doc_id)) for doc_id in range(60)]
    chunks_by_doc = defaultdict(dict)
    for _, length, token_ids, sequence_pieces in rows(
        pack_sequences(table(cramped, docs), WORD_VOCABULARY, capacity=32, end_id=7)
    ):
        ids = np.frombuffer(token_ids, "<u4").tolist()
        assert length == len(ids) <= 32
        for piece in sequence_pieces:
            chunks_by_doc[piece["doc_id"]][piece["piece"]] = ids[piece["offset"] :][
                : piece["length"]
            ]
    reassembled = {
        doc_id: [token for piece in sorted(chunks) for token in chunks[piece]]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert reassembled == {doc_id: [*encode(text), 7] for doc_id, text in docs}


def test_slot_assignment_is_partition_independent_and_preserves_extra_columns(cramped):
    pieces_df = cramped.range(300).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "1 + id % 7 AS length",
        "'x' AS position",
        "'y' AS offset",
    )
    first_df, second_df = (
        assign_pieces_to_sequences(pieces_df.repartition(num_partitions), 10)
        for num_partitions in (1, 5)
    )
    assert first_df.columns == [
        "doc_id",
        "piece",
        "length",
        "position",
        "sequence_id",
        "offset",
    ]
    assert_same_rows(rows(first_df), rows(second_df))


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        rows(
            queries.packed_pieces(
                spark, write_data_folder(tmp_path, documents=("doc_id text", []))
            )
        )
        == []
    )
