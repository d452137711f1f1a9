"""Safely quote identifiers and format literals for SQL expressions."""

import math
import re
from collections.abc import Iterable
from datetime import date, datetime

type Scalar = str | bool | int | float | date | datetime | None

_SAFE_LITERAL_PATTERN = re.compile(r"[^'\\$]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Datetimes are treated as wall-clock times, without a time zone."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return (
                f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"
            )
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str() if _SAFE_LITERAL_PATTERN.fullmatch(value):
            return f"'{value}'"
        case str():
            # Use a hex literal, since escaping and ${...} substitution depend on session settings.
            return f"STRING(X'{value.encode().hex()}')"
    raise TypeError(f"no SQL constant for a value of type {type(value).__name__}")


def format_literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)
