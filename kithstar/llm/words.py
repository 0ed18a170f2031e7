"""Tokenise batches of texts into flat arrays of characters and words."""

import re
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from kithstar.llm.arrays import GOLDEN_GAMMA, splitmix64, lengths_to_offsets

# Kana and Han ideographs are written without spaces, so each character counts as a word.
UNSPACED_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)


class TextWindow(NamedTuple):
    """Consecutive ``texts`` starting at index ``first``, where the first text begins at code point offset ``origin``."""

    first: int
    origin: int
    texts: list[str]


def split_into_windows(texts: Sequence[str], size: int) -> list[TextWindow]:
    """Return the texts as a single window, or as several if any text exceeds ``2 * size`` characters.

    Long texts are split at whitespace, falling back to a hard split only if ``size`` consecutive characters have none.
    """
    windows = [TextWindow(0, 0, [])]
    find_whitespace = re.compile(r"\s").search
    for index, text in enumerate(texts):
        start = 0
        while len(text) - start > 2 * size:
            match = find_whitespace(text, start + size, start + 2 * size)
            windows[-1].texts.append(
                text[start : (start := match.start() if match else start + 2 * size)]
            )
            windows.append(TextWindow(index, start, []))
        windows[-1].texts.append(text[start:])
    return windows


def to_code_points(text: str) -> np.ndarray:
    """Convert the text to an array of ``uint32`` code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def translate(code_points: np.ndarray, func: Callable[[str], int], dtype) -> np.ndarray:
    """Map every character through ``func``, using a lookup table to call it once per distinct character."""
    table = np.zeros(int(code_points.max(initial=127)) + 1, dtype)
    alphabet = [*range(128), *pd.unique(code_points[code_points > 127]).tolist()]
    table[alphabet] = [func(chr(code_point)) for code_point in alphabet]
    return table.take(code_points)


@dataclass(frozen=True)
class Characters:
    """Concatenated texts, with a newline before, between and after them. Text ``i`` starts at ``offsets[i]``."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        return cls(
            to_code_points("\n".join(["", *texts, ""])),
            1 + lengths_to_offsets([len(text) + 1 for text in texts]),
        )


def fold_letter(character: str) -> int:
    """Return the lowercase code point of a letter or a letter's combining mark, or 0 for any other character."""
    is_mark = character < "\u2000" and unicodedata.category(character).startswith("M")
    return ord(character.lower()[0]) if character.isalpha() or is_mark else 0


def fold_letter_or_digit(character: str) -> int:
    """Like :func:`fold_letter`, but also treat digits as word characters."""
    return ord(character) if character.isdigit() else fold_letter(character)


class Words:
    """Tokenised texts, where a word is a maximal run of characters that ``fold`` does not map to 0.

    ``starts`` and ``ends`` index into ``characters.points`` and ``folded``. The words of text ``i`` have indices in
    ``[offsets[i], offsets[i + 1])``. Equal words have equal ``hashes`` across chunks.
    """

    def __init__(
        self, texts: Sequence[str], fold: Callable[[str], int] = fold_letter_or_digit
    ):
        self.characters = Characters.of(texts)
        self.folded = translate(self.characters.points, fold, np.uint32)
        self.starts, self.ends = _find_word_bounds(self.folded)
        self.offsets = np.searchsorted(self.starts, self.characters.offsets)
        self._powers = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(self.folded)))
        self._sums = self.folded * self._powers
        np.cumsum(self._sums, out=self._sums)
        self.hashes = self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute polynomial hashes of spans of the folded text, normalised to be position-independent."""
        size = len(self.folded)
        inverse_power = np.uint64(pow(int(GOLDEN_GAMMA), -size, 1 << 64))
        return splitmix64(
            (self._sums[ends - 1] - self._sums[starts - 1])
            * self._powers[size - starts]
            * inverse_power
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary id, and the index of one occurrence of each distinct word."""
        word_ids, unique_hashes = pd.factorize(self.hashes)
        example_indices = np.empty(len(unique_hashes), np.int64)
        example_indices[word_ids] = np.arange(len(word_ids))
        return word_ids, example_indices


def _find_word_bounds(folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_word = folded != 0
    is_joinable = is_word.copy()
    max_code_point = folded.max()
    for low, high in UNSPACED_RANGES:
        if max_code_point >= low:
            is_joinable &= (folded < low) | (folded > high)
    is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
    return (
        np.flatnonzero(is_word[1:] & is_boundary) + 1,
        np.flatnonzero(is_word[:-1] & is_boundary) + 1,
    )
