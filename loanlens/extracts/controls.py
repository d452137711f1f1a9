"""File-level audits and source-to-target reconciliation for CSV extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.extracts.reading import parse_headers, parse_lines
from loanlens.functions.numbers import nan_to_null
from loanlens.functions.text import concat_matching_names
from loanlens.operators.groups import first_per_key
from loanlens.quality.grading import compute_failure_rate, grade
from loanlens.schemas import LOAN_ATTRIBUTES, NUMERIC_LOAN_COLUMNS
from loanlens.sources.scratch import checkpoint


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its missing and unknown columns, rejected line counts and rejection rate grade."""
    headers = checkpoint(parse_headers(lines))
    counts = (
        parse_lines(lines, headers)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            F.expr("count_if(reject_reason = 'BAD_SHAPE') AS bad_shape_lines"),
            F.expr("count_if(reject_reason = 'BAD_NUMBER') AS bad_number_lines"),
        )
    )
    rejected_count = F.col("bad_shape_lines") + F.col("bad_number_lines")
    return (
        headers.select("file_name", "missing_columns", "unknown_columns")
        .join(counts, "file_name", "left")
        .fillna(0)
        .withColumn("status", grade(compute_failure_rate(rejected_count, "data_lines")))
    )


def reconcile(lines: DataFrame, loans: DataFrame) -> DataFrame:
    """Compare each loan in the extracts with the loan book and classify it as MISSING, MATCH or DIFFERENT.

    A loan's first valid line is compared with its first stored row, using only the attributes present in that
    line's file. Both sides are deduplicated by loan id first, and the join reuses that partitioning.
    """
    # Filter out null ids after the aggregation. Filtering before it would validate every line twice.
    parsed = parse_lines(lines).selectExpr(
        "loan_id",
        "loan_id IS NOT NULL AS has_id",
        "file_name",
        "line_no",
        "missing_columns",
        *LOAN_ATTRIBUTES,
    )
    source = first_per_key(parsed, ["loan_id"], ["file_name", "line_no"]).filter(
        "has_id"
    )

    # The CSV extracts do not distinguish empty strings from nulls, so normalize the stored values to match.
    normalized_columns = (
        (
            F.col(name)
            if name in NUMERIC_LOAN_COLUMNS
            else F.expr(f"nullif({name}, '') AS {name}")
        )
        for name in LOAN_ATTRIBUTES
    )
    normalized_loans = nan_to_null(loans).select(
        "loan_id", "row_id", F.struct(*normalized_columns).alias("stored")
    )
    stored = first_per_key(normalized_loans, ["loan_id"], ["row_id"])

    mismatch_template = "row_id IS NOT NULL AND NOT {0} <=> stored.{0} AND find_in_set('{0}', missing_columns) = 0"
    differing_columns = concat_matching_names(
        {name: mismatch_template.format(name) for name in LOAN_ATTRIBUTES}
    )
    return (
        source.join(stored, "loan_id", "left")
        .withColumn("differing_columns", differing_columns)
        .selectExpr(
            "loan_id",
            "file_name",
            "CASE WHEN row_id IS NULL THEN 'MISSING' WHEN differing_columns = '' THEN 'MATCH'"
            " ELSE 'DIFFERENT' END AS outcome",
            "differing_columns",
            "loan_amount AS source_amount",
            "stored.loan_amount AS stored_amount",
        )
    )
