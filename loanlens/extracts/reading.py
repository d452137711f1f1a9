"""Parse CSV files, stored as a table of numbered lines, into the loan schema.

Each file has its own header, and malformed lines must be rejected with a reason. ``from_csv`` supports neither,
since it assumes a fixed column order and silently repairs invalid quoting, so lines are split with Spark's string
functions. Each line is joined only to its file's small layout record, so a large file is distributed across all tasks.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.sql import literal, format_literals
from loanlens.operators.groups import first_per_key
from loanlens.operators.lookup import lookup
from loanlens.schemas import LOAN_COLUMN_TYPES, LOAN_COLUMNS, NUMERIC_LOAN_COLUMNS
from loanlens.sources.tables import write_partitioned_tables

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers prevent
# regex recursion, which would cause a stack overflow on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

_UNQUOTED_SQL = """IF(startswith(field, '"'), replace(substr(field, 2, char_length(field) - 2), '""', '"'), field)"""

# Splits a line into unquoted fields; null if the line is empty or has invalid quoting.
_FIELDS_SQL = rf"""
    CASE WHEN line_text = '' THEN NULL
         WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
         WHEN concat(line_text, ',') RLIKE r'\A(?:{_FIELD_PATTERN},)*+\z'
              THEN transform(regexp_extract_all(concat(line_text, ','), r'({_FIELD_PATTERN}),', 1), field -> {_UNQUOTED_SQL})
    END"""


class IngestedTables(NamedTuple):
    """Output tables of an ingestion: parsed loans and quarantined raw lines."""

    loans: DataFrame
    quarantine: DataFrame


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse the first line of each ``file_name``. A malformed header has a null ``width`` and no column names.

    ``header_no`` is the header's line number and ``width`` its field count. ``layout`` holds each loan column's
    1-based position, or 0 if it is in ``missing_columns``. Unrecognized names are listed in ``unknown_columns``.
    """
    first_lines = first_per_key(
        lines.select("file_name", "line_no", "line_text"), ["file_name"], ["line_no"]
    )
    positions = ", ".join(
        f"INT(array_position(names, {literal(name)})) AS {name}"
        for name in LOAN_COLUMNS
    )
    expected = f"array({format_literals(LOAN_COLUMNS)})"
    actual = "coalesce(array_remove(names, ''), array())"
    return first_lines.withColumn("names", F.expr(_FIELDS_SQL)).selectExpr(
        "file_name",
        "line_no AS header_no",
        "array_size(names) AS width",
        f"struct({positions}) AS layout",
        f"array_join(sort_array(array_except({expected}, {actual})), ',') AS missing_columns",
        f"array_join(sort_array(array_except({actual}, {expected})), ',') AS unknown_columns",
    )


def parse_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse each non-header line into the 15 loan columns, or set its ``reject_reason``.

    BAD_SHAPE means that the line or its header is malformed, or that their field counts differ.
    BAD_NUMBER means that an amount or score is not a plain decimal. ``missing_columns`` lists the loan
    columns absent from the source file.

    :param headers: precomputed result of :func:`parse_headers`, if available.
    """
    layouts = (parse_headers(lines) if headers is None else headers).drop(
        "unknown_columns"
    )
    data_lines = lookup(
        lines, layouts, ["file_name"], "inner", spread_by=["line_no"]
    ).filter("line_no > header_no")

    passthrough_columns = ["file_name", "line_no", "line_text", "missing_columns"]
    # Wrap the fields in a generator (explode) so Spark doesn't re-evaluate the split in every downstream filter.
    split_lines = data_lines.selectExpr(
        *passthrough_columns,
        "width",
        "layout",
        f"explode(array({_FIELDS_SQL})) AS fields",
    )
    projected = split_lines.selectExpr(
        *passthrough_columns,
        "coalesce(array_size(fields) = width, false) AS fits",
        *(f"get(fields, layout.{name} - 1) AS {name}" for name in LOAN_COLUMNS),
    )
    bad_number = " OR ".join(
        f"({name} != '' AND {name} NOT RLIKE r'{_NUMBER_PATTERN}')"
        for name in NUMERIC_LOAN_COLUMNS
    )
    reason = (
        f"CASE WHEN NOT fits THEN 'BAD_SHAPE' WHEN {bad_number} THEN 'BAD_NUMBER' END"
    )
    casts = (
        f"IF(reject_reason IS NULL AND {name} != '', try_cast({name} AS {data_type.simpleString()}), NULL) AS {name}"
        for name, data_type in LOAN_COLUMN_TYPES.items()
    )
    return projected.withColumn("reject_reason", F.expr(reason)).selectExpr(
        *passthrough_columns, "reject_reason", *casts
    )


def ingest_extracts(lines: DataFrame, output_dir: str) -> IngestedTables:
    """Overwrite the loans and quarantine tables under ``<output_dir>/extracts`` and return both."""
    parsed = parse_lines(lines).drop("missing_columns")
    parsed = parsed.withColumn(
        "line_text", F.expr("IF(reject_reason IS NULL, NULL, line_text)")
    )
    columns = {
        "loans": ["file_name", "line_no", *LOAN_COLUMNS],
        "quarantine": ["file_name", "line_no", "reject_reason", "line_text"],
    }
    destination = F.expr("IF(reject_reason IS NULL, 'loans', 'quarantine')")
    return IngestedTables(
        **write_partitioned_tables(parsed, output_dir, "extracts", destination, columns)
    )
