"""Column expressions for ages and UTC calendar periods. Periods are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, trunc


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def age_on(birth_date: str, as_of: date | None = None) -> Column:
    """Return the age in completed years on ``as_of`` (default today), negative for a future birth date.

    A 29 February birthday falls on 1 March in non-leap years.
    """
    day = "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"
    is_before_birthday = f"month({birth_date}) * 100 + day({birth_date}) > month({day}) * 100 + day({day})"
    return expr(f"bigint(year({day}) - year({birth_date}) - int({is_before_birthday}))")


def period_number(timestamp: str, duration: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp, rounded down."""
    micros = f"unix_micros({timestamp})"
    period_micros = to_microseconds(duration)
    return expr(f"({micros} - pmod({micros}, {period_micros})) div {period_micros}")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def utc_week(timestamp: str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")
