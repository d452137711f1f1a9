"""Convert between ratings and notches (positions on the rating scale, where 0 is the best)."""

from loanlens.codes import RATINGS
from loanlens.functions.sql import literal, format_literals


def notch_sql(rating: str) -> str:
    """Return SQL that maps a rating expression to its notch; null unless it exactly matches a rating on the scale."""
    notches = ", ".join(
        f"{literal(code)}, {notch}" for notch, code in enumerate(RATINGS)
    )
    return f"try_element_at(map({notches}), {rating})"


def rating_sql(notch: str) -> str:
    """Return SQL that maps a notch expression to its rating; null if out of range."""
    return f"get(array({format_literals(RATINGS)}), {notch})"
