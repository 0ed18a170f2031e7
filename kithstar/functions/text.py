"""Strict conversions between text and typed values. Parsers return null for invalid input."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    get,
    isnotnull,
    lit,
    regexp_replace,
    rtrim,
    split,
    transform,
    translate,
    when,
)

# Number and date formats accepted in text input files.
INTEGER = r"\A *[+-]?[0-9]+ *\z"
INTEGER_LIST_CHARACTERS = r"\A[0-9+\-, ]+\z"
DECIMAL = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
MONTH_DAY_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def sql_string_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from an optional sign and ASCII digits, allowing surrounding spaces."""
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_integer_list(text: Column) -> Column:
    """Parse one or more comma-separated integers, ignoring trailing commas. Return null if any item is invalid."""
    items = split(rtrim(text, lit(",")), ",").try_cast("array<bigint>")
    # Filtering a one-element array validates the list without splitting the text twice.
    valid_lists = F.filter(array(items), lambda ids: forall(ids, isnotnull))
    return when(text.rlike(INTEGER_LIST_CHARACTERS), get(valid_lists, 0))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and fractional part. Exponents, ``NaN`` and decimal commas are rejected."""
    return when(text.rlike(DECIMAL), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in month/day/year format with a four-digit year."""
    return when(
        text.rlike(MONTH_DAY_YEAR),
        regexp_replace(text, MONTH_DAY_YEAR, "$3-$1-$2").try_cast("date"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def comma_list(items: str) -> Column:
    """Format an array column as a comma-separated string."""
    return array_join(col(items).cast("array<string>"), ",")


def join_fields(separator: str, *fields: Column | str) -> Column:
    """Concatenate values of any type without quoting. Nulls become empty fields to preserve field positions."""
    columns = [col(field) if isinstance(field, str) else field for field in fields]
    return concat_ws(
        separator, *[coalesce(column.cast("string"), lit("")) for column in columns]
    )


def label_list(friends: str) -> Column:
    """Format an array of friend structs as ``first_name:state,...``, writing ``null`` for a missing profile."""

    def format_label(friend: Column) -> Column:
        return when(
            friend["has_profile"],
            join_fields(":", friend["first_name"], friend["state"]),
        ).otherwise("null")

    return array_join(transform(friends, format_label), ",")


def format_friend_list(friends: str) -> Column:
    """Wrap the output of :func:`label_list` in square brackets."""
    return concat(lit("["), label_list(friends), lit("]"))
