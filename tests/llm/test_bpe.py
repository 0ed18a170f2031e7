"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import struct
from hashlib import sha256
from random import Random

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kithstar.llm import bpe
from kithstar.llm.queries import bpe_round_trip, load_multilingual_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table
from tests.support import assert_same_rows, rows

EDGE_CASE_TEXT = st.text(
    st.sampled_from("ab'stlrevdm1² \n\t\r\x1c\x85\xa0 \0.é中🙂"), max_size=30
) | st.text(max_size=20)


@pytest.fixture(scope="module")
def tokenizer():
    return load_multilingual_tokenizer()


def build_tiktoken_encoder(tokenizer: bpe.Tokenizer):
    ranks = {
        token: rank
        for rank, token in enumerate(tokenizer.tokens.to_pylist())
        if token is not None
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT, max_size=5))
def test_split_words_matches_word_pattern(texts):
    words, offsets = bpe.split_words(texts)
    for text, start, stop in zip(texts, offsets, offsets[1:], strict=False):
        assert [
            word.decode() for word in words[start:stop].to_pylist()
        ] == regex.findall(bpe.WORD_PATTERN, text)


@pytest.mark.parametrize("seed", range(20))
def test_encode_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)}
    )
    rng.shuffle(merged_tokens)
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    shuffled_tokenizer = bpe.Tokenizer.from_ranks(
        {token: rank for rank, token in enumerate(tokens)}
    )
    texts = ["".join(rng.choices("aaabb ", k=rng.randint(0, 60))) for _ in range(50)]
    assert shuffled_tokenizer.encode(texts).to_pylist() == list(
        map(build_tiktoken_encoder(shuffled_tokenizer), texts)
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Tokenizer.from_ranks({b"a": 0})


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(cramped, tokenizer):
    long_texts = [
        generate_text(Random(1), 60_000),
        "a" * 5_001,
        "=" * 999 + " " * 999,
        "Привет, 世界! I'll <|endoftext|> 🙂",
    ]
    docs = [*EDGE_CASE_ROWS, *enumerate(long_texts)]
    encode = build_tiktoken_encoder(tokenizer)
    result = bpe.encode(table(cramped, docs), tokenizer).withColumn(
        "decoded", bpe.decode("token_ids", tokenizer)
    )
    assert_same_rows(
        rows(result),
        [(doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in docs],
    )


def test_decode_and_pack_handle_null_and_unknown_ids(spark, tokenizer):
    token_id = int(tokenizer.byte_ids[ord("a")])
    df = spark.sql(f"VALUES (array({token_id}, NULL, 999999)), (NULL) AS ids(ids)")
    assert rows(df.select(bpe.decode("ids", tokenizer), bpe.pack_token_ids("ids"))) == [
        (
            "a��".encode(),
            b"".join(
                value.to_bytes(4, "little") for value in (token_id, 2**32 - 1, 999_999)
            ),
        ),
        (b"", b""),
    ]


def test_encode_empty_table_returns_no_rows(spark, tokenizer):
    assert rows(bpe.encode(table(spark, []), tokenizer)) == []


def test_encode_and_verify_matches_tiktoken_and_passes_on_edge_cases(
    cramped, tokenizer
):
    encode = build_tiktoken_encoder(tokenizer)
    result = bpe.encode_and_verify(table(cramped, EDGE_CASE_ROWS), tokenizer)
    assert_same_rows(
        rows(result),
        [(doc_id, encode(text or ""), True) for doc_id, text in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize(
    "docs",
    [[], [*EDGE_CASE_ROWS, (99, generate_text(Random(2), 20_000))]],
    ids=["empty", "odd"],
)
def test_round_trip_matches_tiktoken_digests_with_single_python_operator(
    cramped, tokenizer, tmp_path, docs
):
    table(cramped, docs).write.parquet(str(tmp_path / "documents.parquet"))
    encode = build_tiktoken_encoder(tokenizer)
    result = bpe_round_trip(cramped, str(tmp_path))
    expected = []
    for doc_id, text in docs:
        ids = encode(text or "")
        digests = [
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(rows(result), expected)
    assert dict(result.dtypes)["n_tokens"] == "bigint"
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
