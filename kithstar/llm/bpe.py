"""Vectorized byte-level BPE encoding and decoding.

Each task pre-tokenizes several megabytes of the corpus into words and encodes the distinct words in one batch. An
inverted index maps each mergeable token pair to its positions. Merges are applied in rank order, each at all of its
positions at once, and only the neighbors of a merged pair are reindexed. No shuffle is required.
"""

import base64
import heapq
import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from kithstar.llm.arrays import (
    from_binary,
    to_list_array,
    lengths_to_offsets,
    owners,
    run_offsets,
    run_start_mask,
    to_binary,
)
from kithstar.llm.tasks import map_texts, release_freed_memory
from kithstar.llm.words import to_code_points, translate

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, numbers, other symbols, whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPACE = 1
CHARACTER_CLASSES = r"(\s)|(\p{L})|(\p{N})|(.)"

# The merge loop runs one iteration per rank regardless of the word count, so larger chunks amortize its cost.
CHUNK_SCALE = 3

# Steps outside the merge loop use about 25 bytes of memory per input byte, so they process slices of this size.
PART_SIZE = 1 << 18

NULL_ID = -1


def split_words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the ``WORD_PATTERN`` matches of all texts as UTF-8, and each text's offset into those matches.

    Boundaries are computed from character classes with vectorized operations, several times faster than regex matching.
    """
    joined = "".join([*texts, "\0\0"])
    offsets = lengths_to_offsets([len(text) for text in texts])
    code_points = to_code_points(joined)
    char_classes = translate(
        code_points,
        lambda char: regex.match(CHARACTER_CLASSES, char).lastindex,
        np.uint8,
    )
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[offsets] = True
    is_word_start = run_start_mask(char_classes) | is_text_start

    # Split off the last whitespace character before a word; it becomes part of that word only if it is a plain space.
    precedes_word = (
        (char_classes[:-1] == SPACE) & is_word_start[1:] & ~is_text_start[1:]
    )
    is_word_start[:-1] |= precedes_word
    is_word_start[1:] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(contraction[1:], start=1):
            matches = matches[
                (code_points[matches + shift] == ord(letter))
                & ~is_text_start[matches + shift]
            ]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )

    data = np.frombuffer(joined.encode(), np.uint8)
    boundaries = np.flatnonzero(is_word_start)
    char_byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    return to_binary(data, char_byte_offsets[boundaries]), np.searchsorted(
        boundaries, offsets
    )


@dataclass(frozen=True)
class Tokenizer:
    """Byte-level BPE tokenizer. A token's id is its rank, and two tokens merge if their concatenation is a token."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: pd.Index
    pair_ranks: np.ndarray
    feeds_lower_rank: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> "Tokenizer":
        """Load a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Tokenizer":
        """Build a tokenizer from a token-to-rank mapping, which must include all 256 single-byte tokens."""
        byte_ids = np.array(
            [ranks.get(bytes([byte]), NULL_ID) for byte in range(256)], np.int32
        )
        if (byte_ids == NULL_ID).any():
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        feeds_lower_rank = np.zeros(len(tokens), bool)
        feeds_lower_rank[
            np.concatenate([left[merged < left], right[merged < right]])
        ] = True
        return cls(
            tokens,
            byte_ids,
            pd.Index(left * len(tokens) + right),
            np.append(merged, NULL_ID),
            feeds_lower_rank,
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token that each pair merges into, or ``NULL_ID`` if the pair cannot be merged."""
        return self.pair_ranks[
            self.pair_keys.get_indexer(left.astype(np.int64) * len(self.tokens) + right)
        ]

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Encode each text as a list of token ids."""
        parts = [
            split_words(texts[part]) for part in _parts([len(text) for text in texts])
        ]
        text_offsets = lengths_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in parts])
        )
        dict_encoded = (
            pa.chunked_array([words for words, _ in parts])
            .dictionary_encode()
            .combine_chunks()
        )
        del parts
        release_freed_memory()
        ids_by_word = self._encode_words(dict_encoded.dictionary)
        release_freed_memory()
        encoded = ids_by_word.take(dict_encoded.indices)
        release_freed_memory()
        return to_list_array(encoded.offsets.to_numpy()[text_offsets], encoded.values)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. A word in the vocabulary maps directly to its token, even if no merge sequence produces it."""
        exact_matches = to_list_array(
            np.arange(len(words) + 1), pc.index_in(words, self.tokens)
        )
        return pc.if_else(
            exact_matches.values.is_valid(),
            exact_matches,
            _MergeState(self, words).run(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        return pa.concat_arrays(
            [
                self._decode(ids[part])
                for part in _parts(ids.value_lengths().fill_null(0).to_numpy())
            ]
        )

    def _decode(self, ids: pa.Array) -> pa.Array:
        flat_ids, offsets = _flatten_ids(ids)
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        data, token_offsets = from_binary(
            self.tokens.take(masked_ids).fill_null("\ufffd".encode())
        )
        return to_binary(data, token_offsets[offsets])


class _MergeState:
    """Words as doubly linked token lists, with an inverted index from pair rank to left-token positions."""

    def __init__(self, tokenizer: Tokenizer, words: pa.Array):
        data, self.offsets = from_binary(words)
        self.tokenizer = tokenizer
        positions = np.arange(len(data), dtype=np.int32)
        is_word_start = run_start_mask(owners(self.offsets))
        # Use column views of one matrix so that each position's fields are contiguous in memory.
        self.ids, self.pair_rank, self.previous, self.next = np.full(
            (len(data), 4), NULL_ID, np.int32
        ).T
        self.ids[:] = tokenizer.byte_ids.take(data)
        self.previous[:] = np.where(is_word_start, NULL_ID, positions - 1)
        self.next[:] = np.where(np.roll(is_word_start, -1), NULL_ID, positions + 1)
        # Most posting lists hold only a few positions, so one NumPy array each would use ten times the memory.
        self.index: dict[int, bytearray] = {}
        self.queue: list[int] = []
        for start in range(0, len(data), PART_SIZE):
            self._index_pairs(positions[start : start + PART_SIZE].astype(np.intp))

    def run(self) -> pa.Array:
        while self.queue:
            rank = heapq.heappop(self.queue)
            postings = np.frombuffer(self.index.pop(rank), np.uint32).astype(np.intp)
            valid_positions = np.sort(postings[self.pair_rank[postings] == rank])
            if valid_positions.size:
                self._merge(
                    self._due(valid_positions[run_start_mask(valid_positions)], rank),
                    rank,
                )
        is_active = self.ids != NULL_ID
        return to_list_array(
            lengths_to_offsets(is_active)[self.offsets], self.ids[is_active]
        )

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Filter a pair's sorted positions to those that a left-to-right encoder would merge before any other pair."""
        if self.tokenizer.feeds_lower_rank[rank]:
            # The merged token may form a higher-priority pair, so requeue later positions in the same word.
            is_leftmost = run_start_mask(
                self.offsets.searchsorted(positions, side="right")
            )
            self._post(rank, positions[~is_leftmost].astype(np.uint32).tobytes())
            return positions[is_leftmost]
        overlaps = self.next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, left: np.ndarray, rank: int) -> None:
        right = self.next[left].astype(np.intp)
        successors = self.next[right].astype(np.intp)
        self.ids[left], self.ids[right] = rank, NULL_ID
        self.pair_rank[left] = self.pair_rank[right] = NULL_ID
        self.next[left] = successors
        self.previous[successors[successors != NULL_ID]] = left[successors != NULL_ID]
        predecessors = self.previous[left]
        self._index_pairs(np.concatenate([predecessors[predecessors != NULL_ID], left]))

    def _index_pairs(self, positions: np.ndarray) -> None:
        positions = positions[self.next[positions] != NULL_ID]
        ranks = self.tokenizer.merge_ranks(
            self.ids[positions], self.ids[self.next[positions]]
        )
        self.pair_rank[positions] = ranks
        entries = np.sort(ranks << 32 | positions)
        postings = entries.astype(np.uint32).tobytes()
        ranks = entries >> 32
        rank_offsets = run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[rank_offsets[:-1]].tolist(),
            itertools.pairwise(rank_offsets.tolist()),
            strict=True,
        ):
            if rank != NULL_ID:
                self._post(rank, postings[4 * start : 4 * stop])

    def _post(self, rank: int, positions: bytes) -> None:
        if rank not in self.index:
            self.index[rank] = bytearray()
            heapq.heappush(self.queue, rank)
        self.index[rank] += positions


def _parts(lengths: Sequence[int]) -> list[slice]:
    """Group sequences into one or more slices of about ``PART_SIZE`` elements, without splitting longer sequences."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // PART_SIZE)) + 1
    )
    return [
        slice(*bounds)
        for bounds in itertools.pairwise([0, *split_points.tolist(), len(lengths)])
    ]


def _flatten_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return ids.flatten().fill_null(NULL_ID).to_numpy(), lengths_to_offsets(
        ids.value_lengths().fill_null(0).to_numpy()
    )


def _pack_ids(ids: pa.Array) -> pa.Array:
    flat_ids, offsets = _flatten_ids(ids)
    return to_binary(flat_ids.astype("<u4"), offsets)


def encode(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full ``text`` without special tokens, and return the ``keep`` columns and ``token_ids``.

    Null or empty text yields no tokens. Rows are encoded independently, so duplicate rows and null ids pass through.
    When occurrences of a pair overlap, as in ``aaa``, the leftmost is merged first.
    """
    return map_texts(
        docs,
        lambda texts: [tokenizer.encode(texts)],
        "token_ids array<int>",
        keep,
        CHUNK_SCALE,
    )


def encode_and_verify(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Like :func:`encode`, but add ``round_trips``: whether the ids decode back to the text, treating null as empty.

    Encoding and decoding share one Python worker per task, whereas chaining :func:`encode` and :func:`decode` uses two.
    """

    def encode_and_verify_batch(texts: list[str]) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, pc.equal(tokenizer.decode(ids), pa.array(texts, pa.binary()))]

    return map_texts(
        docs,
        encode_and_verify_batch,
        "token_ids array<int>, round_trips boolean",
        keep,
        CHUNK_SCALE,
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Like :func:`encode`, but pack ``token_ids`` as in :func:`pack_token_ids` and add the ``decoded`` bytes."""

    def encode_and_decode_batch(texts: list[str]) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [_pack_ids(ids), tokenizer.decode(ids)]

    return map_texts(
        docs,
        encode_and_decode_batch,
        "token_ids binary, decoded binary",
        keep,
        CHUNK_SCALE,
    )


def decode(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to bytes. A null array yields empty bytes; a null or unknown id becomes U+FFFD.

    Use this and :func:`pack_token_ids` on persisted ids. Applied directly after :func:`encode`, they chain two Python
    workers in one task, which can stall on a large partition; use :func:`encode_and_decode` instead.
    """

    def decode_ids(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return arrow_udf(decode_ids, "binary")(token_ids)


def pack_token_ids(token_ids: Column | str) -> Column:
    """Pack token ids as little-endian unsigned 32-bit integers, the format that training data loaders memory-map."""
    return arrow_udf(_pack_ids, "binary")(token_ids)
