"""Strict date parsing, and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.sql import quoted

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a string column as a date; null unless it is a valid date in exact YYYY-MM-DD format.

    Spark's cast is too lenient for this, as it accepts '2024', padding and trailing text.
    """
    identifier = quoted(column)
    return rf"IF({identifier} RLIKE r'\A{_DATE_PATTERN}\z', try_cast({identifier} AS DATE), NULL)"


def is_timestamp_sql(column: str) -> str:
    """Return a SQL predicate that checks whether a string column is a valid YYYY-MM-DD HH:MM:SS timestamp."""
    identifier = quoted(column)
    return (
        rf"({identifier} RLIKE r'\A{_DATE_PATTERN} {_TIME_PATTERN}\z'"
        f" AND try_cast(left({identifier}, 10) AS DATE) IS NOT NULL)"
    )


def parse_date(column: str) -> Column:
    """Parse a string column as a date, or null if invalid; see :func:`parse_date_sql`."""
    return F.expr(parse_date_sql(column))


def month_index(date: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def truncate_to_hour(column: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. ``date_trunc`` would convert through the session time zone."""
    ts = quoted(column)
    return F.expr(
        f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two TIMESTAMP_NTZ columns, rounded down, so negative if ``end`` is earlier."""
    return F.expr(
        f"BIGINT(floor(CAST({quoted(end)} - {quoted(start)} AS DECIMAL(24, 6))))"
    )
