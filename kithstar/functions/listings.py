"""Column expressions that parse the free-text fields of a business listing."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
)

from kithstar.functions.text import ascii_lower

# Patterns for addresses ("..., NY 01200") and category lists ("List(Eateries, Retail)").
STATE_AND_ZIP = r", ([A-Z]{2}) [0-9]{5}\z"
CATEGORY_LIST = r"(?s)\AList\((.*)\)\z"
CATEGORY_SEPARATOR = ", "

# Category names that contain the separator.
COMPOUND_CATEGORIES = ("Maps, Charts & Globes",)


def address_state(full_address: str) -> Column:
    """Extract the two-letter state, or null if the address does not end in a state and five-digit ZIP code."""
    return nullif(regexp_extract(full_address, STATE_AND_ZIP, 1), lit(""))


def address_key(full_address: str) -> Column:
    """Normalise an address by lowercasing ASCII letters and removing ASCII non-alphanumerics; null if empty."""
    stripped = regexp_replace(full_address, r"[\x00-\x7F&&[^A-Za-z0-9]]", "")
    return nullif(ascii_lower(stripped), lit(""))


def category_names(
    categories: str, compound: Sequence[str] = COMPOUND_CATEGORIES
) -> Column:
    """Parse a category list into distinct non-empty names. Names in ``compound`` are not split on their commas."""
    compound_lookaheads = "".join(
        rf"(?!(?<=\Q{name[: match.end()]}\E)\Q{name[match.end() :]}\E)"
        for name in compound
        for match in re.finditer(CATEGORY_SEPARATOR, name)
    )
    names = split(
        regexp_extract(categories, CATEGORY_LIST, 1),
        CATEGORY_SEPARATOR + compound_lookaheads,
    )
    return array_remove(array_distinct(names), "")
