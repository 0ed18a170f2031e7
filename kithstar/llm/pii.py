"""Detect and mask personal data (PII) using strict regex patterns, plus a trained tagger for what they miss."""

from collections.abc import Sequence
from random import Random

import regex
from pyspark.sql import DataFrame

from kithstar.llm.pii_examples import inject_synthetic_examples
from kithstar.llm.tagger import TRAINING_STEPS, Span, Tagger, train_tagger
from kithstar.llm.tasks import map_texts, sample_texts, strings

# The lookbehinds do not affect the matches. They stop a failed search from restarting inside the same long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Prefilter: every match contains one of these characters, which are far cheaper to search for than the pattern.
TRIGGER_CHARACTERS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}

SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Invalid matches are not rescanned."""
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if any(char in text for char in TRIGGER_CHARACTERS[kind])
        for match in regex.finditer(pattern, text)
        if _is_valid_match(kind, match[0])
    ]


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "phone":
        return 8 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def fit_tagger(
    labelled_docs: DataFrame, sample_bytes: int = 4 << 20, steps: int = TRAINING_STEPS
) -> Tagger:
    """Train a tagger on at most ``sample_bytes`` of rows with ``text`` and ``spans`` (``kind, start, end`` structs).

    Null ``spans`` are treated as empty, and spans with a null field are dropped.
    """
    sample = sample_texts(
        labelled_docs.select("text", "spans"), sample_bytes
    ).to_pydict()
    labels = [
        [(span["kind"], span["start"], span["end"]) for span in spans or () if span]
        for spans in sample["spans"]
    ]
    return train_tagger(
        sample["text"],
        [[span for span in spans if None not in span] for spans in labels],
        steps,
    )


def bootstrap_tagger(
    docs: DataFrame, sample_bytes: int = 1 << 20, steps: int = TRAINING_STEPS
) -> Tagger:
    """Train a tagger without manual labels on at most ``sample_bytes`` of ``text``.

    Labels come from pattern matches and injected synthetic values.
    """
    rng = Random(0)
    texts = strings(
        sample_texts(docs.selectExpr("string(text) AS text"), sample_bytes)["text"]
    )
    examples = [
        inject_synthetic_examples(text, find_pattern_spans(text), rng)
        for text in texts
        if not _has_invalid_card_number(text)
    ]
    return train_tagger(
        [text for text, _ in examples], [spans for _, spans in examples], steps
    )


def _has_invalid_card_number(text: str) -> bool:
    """Return whether the text contains a long number that fails card validation.

    It may be a mistyped card number, so it must not be used as a negative training example.
    """
    return any(
        not _is_valid_match("card", number)
        for number in regex.findall(r"[0-9](?:[\x20-]?[0-9]){12,}+", text)
    )


def _detect_spans(
    texts: list[str], tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    kind_order = {
        kind: index
        for index, kind in enumerate(dict.fromkeys([*PATTERNS, *tagger.kinds]))
    }
    results = []
    for text, tagger_spans in zip(texts, tagger.tag(texts), strict=True):
        spans = [(*span, True) for span in find_pattern_spans(text)]
        if tagger_spans:
            is_unmatched = bytearray(b"\1") * len(text)
            for _, start, end, _ in spans:
                is_unmatched[start:end] = bytes(end - start)
            spans += [
                (kind, start, end, False)
                for kind, start, end in tagger_spans
                if all(is_unmatched[start:end])
            ]
        results.append(sorted(spans, key=lambda span: (kind_order[span[0]], span[1])))
    return results


def find_personal_data(
    docs: DataFrame, tagger: Tagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the PII ``spans`` in each row's full ``text``, sorted by kind and then start.

    A span is ``kind, start, end, by_pattern``, with code point offsets and an exclusive end. All pattern matches are
    included, even where different kinds overlap; tagger spans are added only if they overlap no pattern match. A null
    or empty text has no spans. Rows are processed independently, so duplicate rows and null ids pass through. Very
    long texts are tagged in batches of a few hundred windows.
    """
    return map_texts(
        docs,
        lambda texts: [_detect_spans(texts, tagger)],
        f"spans {SPANS_SCHEMA}",
        keep,
    )


def mask_personal_data(
    docs: DataFrame, tagger: Tagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``masked``, the text with each span replaced by a placeholder like ``[EMAIL]``.

    ``masked`` is null if the text has no spans. Overlapping spans are merged and use the first span's placeholder.
    """

    def mask_batch(texts: list[str]) -> list:
        detections = zip(texts, _detect_spans(texts, tagger), strict=True)
        return [
            [_mask_spans(text, spans) if spans else None for text, spans in detections]
        ]

    return map_texts(docs, mask_batch, "masked string", keep)


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    segments, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
