"""Tokenise batches of texts into exact byte-string terms, one size-bounded window at a time."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kithstar.llm.arrays import lengths_to_offsets, to_binary

TERM_SEPARATOR = b" "


def build_translation_table(allowed_ascii: str, lower_case: bool = True) -> bytes:
    """Build a ``bytes.translate`` table that keeps ``allowed_ascii`` and non-ASCII bytes, and maps the rest to spaces."""
    table = bytes(
        byte if byte > 127 or chr(byte) in allowed_ascii else TERM_SEPARATOR[0]
        for byte in range(256)
    )
    return table.lower() if lower_case else table


class TermWindow(NamedTuple):
    """The terms in one window. The terms of text ``i`` are ``spellings[offsets[i] : offsets[i + 1]]``."""

    spellings: pa.Array
    offsets: np.ndarray


def iter_term_windows(
    texts: pa.Array, translation_table: bytes, chunk_bytes: int
) -> Iterator[TermWindow]:
    """Yield the terms of all texts in order, normalised with a table from :func:`build_translation_table`.

    Null texts have no terms. A typical chunk fits in one window. A very long text spans several windows, but a term is
    never split between them.
    """
    encoded = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    joined = TERM_SEPARATOR.join([b"", *encoded, b""]).translate(translation_table)
    start = 0
    while start < len(joined) - 1:
        stop = joined.index(
            TERM_SEPARATOR, min(start + 2 * chunk_bytes, len(joined) - 1)
        )
        window = joined[start : stop + 1]
        is_term_byte = np.frombuffer(window, np.uint8) != TERM_SEPARATOR[0]
        boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1])
        term_bytes = np.frombuffer(window.translate(None, TERM_SEPARATOR), np.uint8)
        starts, ends = boundaries[::2], boundaries[1::2]
        yield TermWindow(
            to_binary(term_bytes, lengths_to_offsets(ends - starts)),
            np.searchsorted(starts, text_offsets - start),
        )
        start = stop
