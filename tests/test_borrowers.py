"""Tests for customer master checks, using a few synthetic companies."""

from loanlens.borrowers.master import find_customer_issues, find_duplicate_clusters
from loanlens.borrowers.ownership import compute_group_exposure
from loanlens.sources.tables import create_small_dataframe
from tests.support import NAN, loans, collect_sorted_rows


def test_flags_only_missing_customers_and_sector_mismatches(spark):
    master_df = create_small_dataframe(
        spark,
        [("a", "ENERGY"), ("b", "RETAIL"), ("c", None)],
        "customer_id string, sector string",
    )
    loans_df = loans(
        spark,
        *({"customer_id": customer_id} for customer_id in ["a", "b", "c", "A", None])
    )
    assert collect_sorted_rows(
        find_customer_issues(loans_df, master_df), "row_id", "finding"
    ) == [
        (2, "SECTOR_MISMATCH"),
        (4, "UNKNOWN_CUSTOMER"),
        (5, "NO_CUSTOMER_ID"),
    ]


def test_circular_ownership_group_uses_smallest_id_in_cycle(spark):
    parent_ids = {"a": "y", "y": "x", "x": "y", "b": "gone", "c": "b", "d": "d"}
    master_df = create_small_dataframe(
        spark, parent_ids.items(), "customer_id string, parent_customer_id string"
    )
    amounts = {"a": 1500.0, "x": 500.0, "gone": 9.0, "c": NAN}
    loans_df = loans(
        spark,
        *(
            {"customer_id": customer_id, "loan_amount": amount}
            for customer_id, amount in amounts.items()
        )
    )
    assert collect_sorted_rows(compute_group_exposure(master_df, loans_df)) == [
        ("b", False, 2, 1, 0.0),
        ("d", True, 1, 0, 0.0),
        ("x", True, 3, 2, 2000.0),
    ]


def test_clusters_transitively_by_name_or_registration_without_cross_column_matches(
    spark,
):
    companies = [
        ("e", "Acme Ltd", "1"),
        ("d", "ACMELTD", "2"),
        ("c", "Other", " 2"),
        ("b", "other", None),
        ("f", "1", " "),
        ("g", "É", ""),
        ("h", "é", None),
    ]
    master_df = create_small_dataframe(
        spark,
        companies,
        "customer_id string, legal_name string, registration_no string",
    )
    assert collect_sorted_rows(find_duplicate_clusters(master_df)) == [
        (customer_id, "b", 4) for customer_id in "bcde"
    ]
