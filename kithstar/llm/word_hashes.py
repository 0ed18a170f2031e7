"""Vectorised word hashing for batches of texts, reading their UTF-8 bytes in 8-byte blocks.

Tokenisation matches :class:`kithstar.llm.words.Words`. Use that class when word positions or characters are needed;
this module takes one operation per word instead of several per character.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from kithstar.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from kithstar.llm.words import UNSPACED_RANGES, fold_letter_or_digit

FOLDED_ASCII = bytes(
    fold_letter_or_digit(chr(byte)) if byte < 128 else byte for byte in range(256)
)


@dataclass(frozen=True)
class WordHashes:
    """Case-insensitive word hashes. Those of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "WordHashes":
        encoded = [text.encode() for text in texts]
        folded = np.frombuffer(
            bytearray(b"\n").join([b"", *encoded, bytes(8)]).translate(FOLDED_ASCII),
            np.uint8,
        )
        multibyte = _MultibyteCharacters(folded)
        if replacements := multibyte.resized_by_folding():
            return cls.of([text.translate(replacements) for text in texts])
        multibyte.fold(folded)
        starts, ends = _find_word_bounds(folded != 0, *multibyte.unspaced())
        text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
        return cls(
            _hash_words(folded, starts, ends - starts),
            np.searchsorted(starts, text_offsets),
        )

    def in_text(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]


class _MultibyteCharacters:
    """The multibyte characters in a UTF-8 buffer, with each one's byte offset and index into ``distinct``."""

    def __init__(self, text: np.ndarray):
        self.starts = np.flatnonzero(text >= 0xC0)
        lead_bytes = text[self.starts]
        self.widths = np.uint8(2) + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        self.numbers, unique_blocks = pd.factorize(
            _read_blocks(text, self.starts, self.widths)
        )
        self.distinct = [
            block.to_bytes(8, "little").lstrip(b"\0").decode()
            for block in unique_blocks.tolist()
        ]
        self.folded = {
            character: chr(fold_letter_or_digit(character))
            for character in self.distinct
        }

    def resized_by_folding(self) -> dict[int, str]:
        """Return a translation table for the few letters that change byte length and so cannot be folded in place."""
        return {
            ord(old): new
            for old, new in self.folded.items()
            if new != "\0" and len(new.encode()) != len(old.encode())
        }

    def fold(self, text: np.ndarray) -> None:
        """Lowercase multibyte letters and zero out multibyte non-word characters, in place."""
        folded_bytes = np.array(
            [new.encode() for new in self.folded.values()], "S4"
        ).view(np.uint8)
        changed = self._where([old != new for old, new in self.folded.items()])
        widths = self.widths[changed]
        text[concat_ranges(self.starts[changed], widths)] = folded_bytes[
            concat_ranges(4 * self.numbers[changed], widths)
        ]

    def unspaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of characters that are tokenised as single-character words."""
        indices = self._where(
            [
                any(low <= ord(char) <= high for low, high in UNSPACED_RANGES)
                for char in self.distinct
            ]
        )
        return self.starts[indices], self.starts[indices] + self.widths[indices]

    def _where(self, distinct_mask: list[bool]) -> np.ndarray:
        return np.flatnonzero(np.array(distinct_mask, bool)[self.numbers])


def _find_word_bounds(
    is_word: np.ndarray, *breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the true runs in ``is_word``, also splitting them at ``breaks``."""
    boundaries = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    splits = np.concatenate(breaks)
    if splits.size:
        is_split = np.zeros_like(is_word)
        is_split[splits] = is_word[splits] & is_word[splits - 1]
        boundaries = np.sort(
            np.concatenate([boundaries, np.flatnonzero(is_split).repeat(2)]),
            kind="stable",
        )
    return boundaries[::2].copy(), boundaries[1::2]


def _read_blocks(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from each start offset into the high bytes of a little-endian integer."""
    blocks = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))[starts]
    blocks <<= 64 - 8 * np.minimum(lengths, 8).astype(np.uint8)
    return blocks


def _hash_words(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    sums = _read_blocks(text, starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = lengths[long_words] - 1 >> 3
    word_indices = np.repeat(long_words, tail_counts)
    block_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = _read_blocks(
        text,
        starts[word_indices] + block_offsets,
        lengths[word_indices] - block_offsets,
    )
    np.add.at(
        sums,
        word_indices,
        splitmix64(tail_blocks + block_offsets.view(np.uint64) * GOLDEN_GAMMA),
    )
    return splitmix64(sums)
