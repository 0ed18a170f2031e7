"""Tests for byte-level word hashing against character-level tokenization."""

import pandas as pd
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kithstar.llm.word_hashes import WordHashes
from kithstar.llm.words import Words

TEXTS = st.lists(
    st.text("aAbİiẞßéÉ7 ,—\n\0中文か・😀𐐀𐐨", max_size=40) | st.text(max_size=20),
    max_size=5,
)


@settings(deadline=None)
@given(TEXTS)
@example(
    [
        "a" * 8,
        "a" * 9,
        "a" * 16,
        "a" * 17,
        "A" * 17,
        "a" * 100_000,
        "a" * 50_000 + "b" + "a" * 49_999,
    ]
)
@example(
    ["12345678abcdefghABCDEFGX", "12345678abcdefgxabcdefgh", "abcdefgh12345678abcdefgx"]
)
def test_byte_and_character_hashes_agree_on_word_equality(texts):
    by_bytes = WordHashes.of(texts)
    by_characters = Words(texts)
    assert by_bytes.offsets.tolist() == by_characters.offsets.tolist()
    assert (
        pd.factorize(by_bytes.hashes)[0].tolist()
        == pd.factorize(by_characters.hashes)[0].tolist()
    )


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_independent_of_other_texts_in_batch(texts):
    batch_hashes = WordHashes.of(texts)
    for index, text in enumerate(texts):
        assert (
            batch_hashes.in_text(index).tolist()
            == WordHashes.of([text]).hashes.tolist()
        )
