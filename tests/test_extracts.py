"""Tests for parsing, auditing and reconciling CSV extracts. All lines, including malformed ones, are synthetic."""

import csv
import io
import random

from loanlens.extracts.controls import audit_files, reconcile
from loanlens.extracts.reading import ingest_extracts, parse_lines
from loanlens.schemas import LOAN_COLUMNS
from loanlens.sources.tables import create_small_dataframe
from tests.support import loans, collect_sorted_rows


def create_extract_lines(spark, **files: list[str]):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_small_dataframe(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(["x", '",' * 50_000, "y"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["status", "sector", "loan_id"], *records])
    parsed_df = parse_lines(
        create_extract_lines(spark, a=buffer.getvalue().splitlines())
    )
    actual = collect_sorted_rows(
        parsed_df, "line_no", "reject_reason", "status", "sector", "loan_id"
    )
    assert [row[1:] for row in actual] == [
        (None, *(field or None for field in record)) for record in records
    ]


def test_ingest_quarantines_invalid_lines_with_raw_text_and_is_idempotent(
    spark, folder
):
    valid_lines = ["a,-1.50", 'b,""', 'c,"7"']
    malformed_lines = ["", "a", "a,1,", 'a,"1', 'a"b,1', '"a" ,1']
    bad_number_lines = [
        'a,"1,250.00"',
        "a,1e3",
        "a, 1",
        "a,NaN",
        "a,٧",
        "loan_id,loan_amount",
    ]
    lines_df = create_extract_lines(
        spark,
        a=["loan_id,loan_amount", *valid_lines, *malformed_lines, *bad_number_lines],
    )
    for _ in range(2):
        accepted_df, quarantine_df = ingest_extracts(lines_df, folder)
        amounts = collect_sorted_rows(accepted_df, "line_no", "loan_id", "loan_amount")
        assert amounts == [(2, "a", -1.5), (3, "b", None), (4, "c", 7.0)]
        expected_reasons = dict.fromkeys(malformed_lines, "BAD_SHAPE") | dict.fromkeys(
            bad_number_lines, "BAD_NUMBER"
        )
        assert (
            dict(collect_sorted_rows(quarantine_df, "line_text", "reject_reason"))
            == expected_reasons
        )


def test_audit_reports_schema_drift_and_includes_header_only_files(spark):
    changed_header = ",".join(["z", *reversed(LOAN_COLUMNS[2:]), "", "Loan_ID", "z"])
    assert collect_sorted_rows(
        audit_files(
            create_extract_lines(
                spark, a=[",".join(LOAN_COLUMNS)], b=[changed_header, "cut"]
            )
        )
    ) == [
        ("a", "", "", 0, 0, 0, "PASS"),
        ("b", "customer_id,loan_id", "Loan_ID,z", 1, 1, 0, "FAIL"),
    ]


def test_reconciles_only_first_row_per_loan_and_columns_in_extract(spark):
    lines_df = create_extract_lines(
        spark,
        a=[
            "loan_id,region,loan_amount",
            "same,,1000",
            "other,APAC,2",
            "new,,3",
            "same,X,4",
        ],
    )
    loans_df = loans(
        spark,
        {"loan_id": "same", "region": ""},
        {"loan_id": "other"},
        {"loan_id": "same"},
        {},
    )
    assert collect_sorted_rows(reconcile(lines_df, loans_df).drop("file_name")) == [
        ("new", "MISSING", "", 3.0, None),
        ("other", "DIFFERENT", "loan_amount,region", 2.0, 1000.0),
        ("same", "MATCH", "", 1000.0, 1000.0),
    ]
