"""Generate training examples for the PII tagger by injecting synthetic values into real, unlabelled text.

The values include formats that the strict patterns miss. Negative examples look similar but are not personal data.
"""

import re
from random import Random
from string import ascii_lowercase

from kithstar.llm.tagger import Span

# Template placeholders: 9 is a digit, G 2-4 digits, N a number up to 255, X a hex digit, H 1-4 hex digits, W a word
# and T a top-level domain. A, D and S are variants of an at sign, a dot and a separator, each chosen once per value.
TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.N@W9.W.T",
        "W_W9@W-W.T",
        "WAWDT",
        "WAWDT",
        "W.WAW.T",
        "WNAWDT",
        "WAW.T",
    ),
    "ip": (
        "N.N.N.N",
        "N.N.N.N",
        "NDNDNDN",
        "NDNDNDN",
        "H:H:H:H:H:H:H:H",
        "XXXX:H::H:H",
        "XXXX::H:H:H",
    ),
    "card": (
        "9999999999999999",
        "9999999999999999",
        "9999S9999S9999S9999",
        "9999S9999S9999S9999",
        "9999S999999S99999",
    ),
    "phone": (
        "+9 (999) 999S9999",
        "+99 GSGS9999",
        "+99999999999",
        "+9S999S999S9999",
        "+99S9S99S99S99S99",
        "(999) 999S9999",
        "(0G) GS9999",
        "999S999S9999",
        "999S999S9999",
        "0G/9999999",
    ),
}
NEGATIVE_TEMPLATES = (
    "N",
    "9999",
    "99999",
    "9.9",
    "9.9.",
    "9.N.9",
    "N.99",
    "$N,999.99",
    "N%",
    "(9999)",
    "N-N",
    "9999-99-99",
    "99/99/9999",
    "99:99:99",
    "9999-9999",
    "+N",
    "N, N, N",
    "#999999",
    "@W",
    "W.W",
    "W_W",
    "WN",
    "[N]",
    "(W)",
    "W!!",
    "W***",
    "| W |",
    "www.W.T",
    "https://W.T/W/N",
    'W = "XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX"',
    "XXXXXXXX-XXXX-XXXX-XXXXXXXXXXXX",
    "W W W",
    "W at W",
    "W [W] W",
    "W.T",
    "W-W",
    "99.99.9999",
    "N,999,999",
    "W_HWHHWHHW",
)
SEPARATOR_VARIANTS = {
    "A": (" [at] ", "[at]", "(at)", " (at) ", " @ ", " {at} "),
    "D": (" [dot] ", "[.]", "(dot)", " (dot) ", "."),
    "S": (" ", " ", "-", "-", "."),
}
TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "io", "co.uk")

GAP_CHARACTERS = 45


def inject_synthetic_examples(
    text: str, spans: list[Span], rng: Random
) -> tuple[str, list[Span]]:
    """Insert synthetic PII and negative examples between words.

    Returns the new text and all its spans, including the input spans shifted to their new offsets.
    """
    # Names are not spelled like the surrounding text, so half of the candidate words are random letters.
    words = re.findall(r"[A-Za-z]{2,12}", text) or ["user"]
    words += ["".join(rng.choices(ascii_lowercase, k=len(word))) for word in words]
    segments = []
    output_spans = []
    insertions = []
    cursor = 0
    offset = 0
    for boundary in re.finditer(r"\s|\Z|\A", text):
        pos = boundary.start()
        if rng.random() > 6 / GAP_CHARACTERS or any(
            start < pos < end for _, start, end in spans
        ):
            continue
        kind = rng.choice([*TEMPLATES, None, None, None])
        value = _fill_template(
            rng.choice(TEMPLATES[kind] if kind else NEGATIVE_TEMPLATES), words, rng
        )
        prefix = rng.choice((" ", " ", " ", " ", "\n", ": ", ' "', " <")) if pos else ""
        suffix = rng.choice(
            ("", "", "", ".", ",", rng.choice('!?;")>*#$%&') * rng.randint(1, 3))
        )
        inserted = prefix + value + suffix + ("" if pos else " ")
        if kind:
            output_spans.append(
                (
                    kind,
                    pos + offset + len(prefix),
                    pos + offset + len(prefix) + len(value),
                )
            )
        segments += [text[cursor:pos], inserted]
        insertions.append((pos, len(inserted)))
        cursor, offset = pos, offset + len(inserted)
    for kind, start, end in spans:
        shift = sum(length for pos, length in insertions if pos <= start)
        output_spans.append((kind, start + shift, end + shift))
    return "".join([*segments, text[cursor:]]), output_spans


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    choices = {
        "9": "0123456789",
        "N": range(256),
        "X": "0123456789abcdef",
        "W": words,
        "T": TOP_LEVEL_DOMAINS,
    }
    choices |= {
        placeholder: [rng.choice(variants)]
        for placeholder, variants in SEPARATOR_VARIANTS.items()
    }
    template = re.sub(
        "[GH]",
        lambda match: (
            "9" * rng.randint(2, 4) if match[0] == "G" else "X" * rng.randint(1, 4)
        ),
        template,
    )
    return "".join(
        str(rng.choice(choices[char])) if char in choices else char for char in template
    )
