"""Feature expressions shared by the models. Each is well defined and bounded for any input row.

This lets every model train from one scan of the loan book: loans are counted per combination of a few features,
and the model is fitted on these aggregates, whose size barely grows with the input.
"""

from loanlens.codes import STANDARD_CODES
from loanlens.functions.sql import format_literals

# Hold out every fifth row from training so that models are evaluated on unseen data. All rows are still scored.
HOLDOUT_SQL = "row_id % 5 = 0"


def valid_score_sql(column: str) -> str:
    """Return SQL for a probability or loss rate, null unless it is in [0, 1]."""
    return f"IF({column} >= 0 AND {column} <= 1, {column}, NULL)"


def log_amount_sql(column: str) -> str:
    """Return SQL for the natural log of an amount, null unless the amount is positive and finite."""
    return f"IF({column} < DOUBLE('inf'), ln({column}), NULL)"


def category_index_sql(column: str) -> str:
    """Return SQL for a value's 1-based index in the standard codes, or 0. Ignores case and surrounding spaces.

    This keeps the cardinality fixed, however many spellings a dirty column contains.
    """
    return f"INT(array_position(array({format_literals(STANDARD_CODES[column])}), upper(trim(coalesce({column}, '')))))"


def category_count(column: str) -> int:
    """Return the number of distinct indices :func:`category_index_sql` can produce."""
    return len(STANDARD_CODES[column]) + 1
