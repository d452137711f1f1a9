"""Tests for the output of the cleansing jobs."""

from loanlens.cleansing import queries
from loanlens.cleansing.golden import write_golden_records
from loanlens.cleansing.quarantine import quarantine_failures
from loanlens.cleansing.repair import repair_codes
from tests.support import NAN, loans, collect_rows, collect_sorted_rows


def test_quarantine_split_is_lossless_and_rerun_overwrites_both_tables(spark, folder):
    loans_df = loans(spark, {"loan_id": "a"}, {"loan_id": "a", "lgd_score": 45.0}, {})
    clean_df, quarantine_df = quarantine_failures(loans_df, folder)
    assert collect_sorted_rows(
        clean_df.union(quarantine_df.select(*loans_df.columns))
    ) == collect_sorted_rows(loans_df)
    assert collect_rows(quarantine_df, "row_id", "failed_checks") == [
        (2, "DUPLICATE_ID:loan_id,RANGE_VALIDATION:lgd_score")
    ]

    clean_df, quarantine_df = quarantine_failures(loans(spark, {}), folder)
    assert (clean_df.count(), quarantine_df.count()) == (1, 0)


def test_golden_record_uses_last_non_missing_value_and_lists_conflicts(spark, folder):
    loans_df = loans(
        spark,
        {"loan_id": "a", "pd_score": 0.2, "region": None, "loan_amount": 0.0},
        {"loan_id": "a", "pd_score": 0.3, "region": None, "loan_amount": -0.0},
        {
            "loan_id": "a",
            "pd_score": NAN,
            "region": None,
            "loan_amount": None,
            "sector": "",
        },
        {"loan_id": "A"},
        {"loan_id": None},
    )
    golden_df, null_id_df = write_golden_records(loans_df, folder)
    assert collect_sorted_rows(
        golden_df,
        "loan_id",
        "pd_score",
        "region",
        "sector",
        "copy_count",
        "conflicting_columns",
    ) == [
        ("A", 0.01, "EMEA", "ENERGY", 1, ""),
        ("a", 0.3, None, "", 3, "pd_score,sector"),
    ]
    assert collect_rows(null_id_df, "row_id") == [(5,)]


def test_repair_normalizes_only_case_and_padding_and_is_idempotent(spark, folder):
    # Synthetic malformed codes. The third contains a long s, which Unicode would uppercase to S.
    expected_codes = {
        " usd\t": "USD",
        "Eur\xa0": "EUR",
        "uſd": "uſd",
        "USD\n": "USD\n",
        "chf": "chf",
        None: None,
    }
    loans_df = loans(spark, *({"currency": code} for code in expected_codes))
    loans_df.write.parquet(f"{folder}/raw_loans.parquet")
    queries.repair_category_codes(spark, folder, folder)

    repaired_df = spark.read.parquet(f"{folder}/repaired_loans")
    assert [
        code for _, code in collect_sorted_rows(repaired_df, "row_id", "currency")
    ] == list(expected_codes.values())
    assert collect_sorted_rows(repaired_df.drop("currency")) == collect_sorted_rows(
        loans_df.drop("currency")
    )
    assert collect_sorted_rows(repair_codes(repaired_df)) == collect_sorted_rows(
        repaired_df
    )
