"""Tokenize documents with a ``tokenizers`` vocabulary and split them into pieces that fit a training sequence."""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from kithstar.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary,
)
from kithstar.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    rebatch_by_bytes,
    map_batches,
    strings,
)
from kithstar.llm.terms import build_translation_table, iter_term_windows

TOKEN = np.dtype("<u4")

WORD_ALPHABET = build_translation_table(
    "".join(set(map(chr, range(128))) - set(" \t\n\r")), lower_case=False
)

# Size limit of each task's word-to-token-ids cache, and the estimated overhead per cache entry.
MEMO_BYTES, ENTRY_BYTES = 128 << 20, 120

# Uncached words are encoded in batches of about this size, joined by a separator whose token id marks each word's end.
FENCED_BYTES, FENCE = 2_048, "\x01"

SPACING_PROBE = " It's  two\twords,\r\nor 12 3 - x\n"


class Encoder:
    """Encodes texts to the same ids as the tokenizer, without added special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each distinct word is
    then encoded once and cached, which is many times faster. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = self._ids(SPACING_PROBE) == [
            *chain.from_iterable(map(self._ids, SPACING_PROBE.split()))
        ]
        self._fence = self._ids(FENCE)
        self._memo = {}
        self._memo_bytes = 0

    def encode(
        self, texts: pa.Array, chunk_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts, and the token count of each text."""
        if not self.by_word:
            encoded = [np.array(self._ids(text), TOKEN) for text in strings(texts)]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        id_chunks = []
        lengths = np.zeros(len(texts), np.int64)
        for window in iter_term_windows(texts, WORD_ALPHABET, chunk_bytes):
            dict_encoded = window.spellings.dictionary_encode()
            ids_per_word = self._recall(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            ids, word_offsets = from_binary(
                ids_per_word.take(dict_encoded.indices), TOKEN
            )
            id_chunks.append(ids)
            lengths += np.diff(word_offsets[window.offsets])
        return np.concatenate(id_chunks), lengths

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _recall(self, words: list[bytes]) -> pa.Array:
        if self._memo_bytes > MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        uncached = [word for word in words if word not in self._memo]
        for start, end in pairwise(
            run_offsets(
                lengths_to_offsets(list(map(len, uncached)))[:-1] // FENCED_BYTES
            )
        ):
            batch = uncached[start:end]
            encoded = self._encode_words(batch)
            self._memo.update(zip(batch, encoded, strict=True))
            self._memo_bytes += (
                sum(map(len, batch)) + sum(map(len, encoded)) + ENTRY_BYTES * len(batch)
            )
        return pa.array(list(map(self._memo.__getitem__, words)), pa.large_binary())

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids = np.array(
            self._ids(
                f" {FENCE} ".encode().join([*words, b""]).decode(errors="replace")
            ),
            TOKEN,
        )
        separator_indices = (
            np.flatnonzero(ids == self._fence[0]) if len(self._fence) == 1 else ()
        )
        if len(separator_indices) != len(words):
            return [
                np.array(self._ids(word.decode(errors="replace")), TOKEN).tobytes()
                for word in words
            ]
        packed, size = ids.tobytes(), TOKEN.itemsize
        return [
            packed[start + size : end]
            for start, end in pairwise([-size, *(size * separator_indices).tolist()])
        ]


def encode_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the ids into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, token_ids``, with ``token_ids`` as little-endian unsigned 32-bit integers.
    Only documents longer than ``capacity`` are split, and only their last piece may be shorter. A null or empty text
    yields just ``end_id``. Duplicate rows and rows with null ids are kept as separate documents, and empty input
    returns no rows. A very long text needs a few times its size in memory; only a run without whitespace is passed to
    the tokenizer unsplit.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    texts_df = docs.selectExpr("doc_id", "string(text) AS text")
    chunk_bytes = CHUNK_BYTES.get(docs.sparkSession)

    def encode_and_split(batches: Batches) -> Iterator[list]:
        encoder = None
        for chunk in rebatch_by_bytes(batches, "text", chunk_bytes):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids, lengths = encoder.encode(chunk["text"], chunk_bytes)
            counts = lengths // capacity + 1
            doc_idx = np.repeat(np.arange(len(chunk)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            sizes = np.minimum(lengths[doc_idx] + 1 - piece_idx * capacity, capacity)
            terminated_ids = np.insert(ids, np.cumsum(lengths), end_id)
            yield [
                chunk["doc_id"].take(doc_idx),
                piece_idx,
                piece_idx * capacity,
                sizes,
                to_binary(terminated_ids, lengths_to_offsets(sizes)),
            ]

    piece_schema = StructType.fromDDL(
        "piece int, start long, length long, token_ids binary"
    )
    return map_batches(
        texts_df,
        encode_and_split,
        StructType([texts_df.schema["doc_id"], *piece_schema]),
    )
