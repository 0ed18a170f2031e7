"""The five record layouts of a text delivery, and the parser that converts lines to typed rows.

Lines are split on the separator from left to right, without quoting or trimming. Trailing empty fields are ignored.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kithstar.functions.text import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_integer_list,
    sql_string_literal,
)

FIELD_COUNT, BAD_ID = "field_count", "bad_id"


def _split_fields(
    lines: DataFrame, separator: str, count: int, allow_more: bool
) -> DataFrame:
    """Add ``fields`` (the first ``count`` fields plus the unsplit remainder) and ``fits`` (field count is valid)."""
    has_last_field = f"coalesce(get(fields, {count - 1}) <> '', false)"
    has_extra_fields = f"coalesce(replace(get(fields, {count}), {sql_string_literal(separator)}) <> '', false)"
    # The generator blocks predicate pushdown, which would otherwise re-split the line for each filter condition.
    split_df = lines.selectExpr(
        "*",
        f"explode(array(split(line, {sql_string_literal(re.escape(separator))}, {count + 1}))) AS fields",
    )
    return split_df.selectExpr(
        "*",
        f"{has_last_field} {'OR' if allow_more else 'AND NOT'} {has_extra_fields} AS fits",
    )


def filter_field_count(lines: DataFrame, separator: str, count: int) -> DataFrame:
    """Keep lines with exactly ``count`` fields, replacing ``line`` with the ``fields`` array."""
    valid_df = _split_fields(lines, separator, count, allow_more=False).filter("fits")
    return valid_df.withColumn("fields", F.slice("fields", 1, count)).drop(
        "line", "fits"
    )


@dataclass(frozen=True)
class Field:
    """A named positional field. If its ``parser`` returns null, the line is rejected with ``reason``."""

    name: str
    parser: Callable[[Column], Column] | None = None
    reason: str | None = None

    def value(self, raw_expr: str) -> Column:
        return (
            self.parser(expr(raw_expr)).alias(self.name)
            if self.parser
            else expr(f"{raw_expr} AS {self.name}")
        )


@dataclass(frozen=True)
class Layout:
    """The schema of one delimited record type.

    With ``fixed_count``, field count mismatches are expected (e.g. a user with no friends) and are skipped even in
    strict mode. Otherwise, extra fields are ignored and missing fields are an error.
    """

    source: str
    separator: str
    fields: tuple[Field, ...]
    fixed_count: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse lines into typed fields and a rejection ``reason``. Valid rows have null ``reason`` and ``line``."""
        split_df = _split_fields(
            lines, self.separator, len(self.fields), allow_more=not self.fixed_count
        )
        field_cols = [
            field.value(f"get(fields, {index})")
            for index, field in enumerate(self.fields)
        ]
        checks = " ".join(
            f"WHEN {field.name} IS NULL THEN '{field.reason}'"
            for field in self.fields
            if field.parser
        )
        reason = f"CASE WHEN NOT fits THEN '{FIELD_COUNT}' {checks} END"
        passthrough_cols = [
            (
                f"if({reason} IS NULL, NULL, line) AS line"
                if name == "line"
                else f"`{name}`"
            )
            for name in lines.columns
        ]
        return split_df.select("*", *field_cols).selectExpr(
            *passthrough_cols, *self.columns, f"{reason} AS reason"
        )


_USER_ID = Field("user_id", parse_integer, BAD_ID)
_PROFILE_TEXTS = (
    "first_name",
    "last_name",
    "street",
    "city",
    "state",
    "field_6",
    "field_7",
    "field_8",
)

ADJACENCY = Layout(
    "adjacency_lines",
    "\t",
    (_USER_ID, Field("friends", parse_integer_list, BAD_ID)),
    fixed_count=True,
)
PROFILES = Layout(
    "profile_lines",
    ",",
    (
        _USER_ID,
        *map(Field, _PROFILE_TEXTS),
        Field("birth_date", parse_date, "bad_date"),
    ),
    fixed_count=True,
)
BUSINESSES = Layout(
    "business_lines",
    "::",
    (Field("business_id"), Field("full_address"), Field("categories")),
)
REVIEWS = Layout(
    "review_lines",
    "::",
    (
        Field("review_id"),
        Field("user_id"),
        Field("business_id"),
        Field("stars", parse_decimal, "bad_stars"),
    ),
)
REVIEWERS = Layout("reviewer_lines", "::", (Field("user_id"), Field("name")))

INPUT_LAYOUTS = (ADJACENCY, PROFILES, BUSINESSES, REVIEWS, REVIEWERS)
