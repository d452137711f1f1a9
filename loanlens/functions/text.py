"""String expressions that translate only ASCII characters, so that Unicode homoglyphs remain detectable."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.sql import literal

_PADDING = " \t\N{NO-BREAK SPACE}"


def ascii_upper_sql(text: str) -> str:
    """Return SQL that uppercases a-z in a string expression and leaves all other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def trim_sql(text: str) -> str:
    """Return SQL that trims spaces, tabs and no-break spaces from both ends of a string expression."""
    return f"btrim({text}, {literal(_PADDING)})"


def format_mask_sql(text: str) -> str:
    """Return SQL for a string's format mask: 9 for digits, A for uppercase letters and a for lowercase letters."""
    mask_chars = "concat(repeat('9', 10), repeat('A', 26), repeat('a', 26))"
    return (
        f"translate({text}, '{digits}{ascii_uppercase}{ascii_lowercase}', {mask_chars})"
    )


def concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return the sorted, comma-separated names whose SQL condition is true for the row; '' if none match."""
    name_exprs = [
        f"IF({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    ]
    return F.expr(f"concat_ws({', '.join([literal(','), *name_exprs])})")
