"""Tests for merging the change feed and building the loan version history."""

from datetime import timedelta

import pytest

from loanlens.changes.book import ChangeMerger, LoanBook
from loanlens.changes.versions import build_version_history
from loanlens.schemas import LOAN_CHANGES
from loanlens.sources import revisions
from tests.support import (
    FEED_START,
    NAN,
    make_change,
    create_dataframe,
    loans,
    collect_rows,
    collect_sorted_rows,
)

BATCHES = (
    [
        make_change(1, 1, loan_amount=1.0),
        make_change(2, 1, loan_id="L2", loan_amount=2.0),
    ],
    [
        make_change(3, 5, change_type="DELETE"),
        make_change(4, 1, loan_id="L2", loan_amount=NAN),
    ],
    [
        make_change(5, 3, loan_amount=5.0),
        make_change(6, 2, loan_id="unknown", loan_amount=6.0),
    ],
)


@pytest.mark.parametrize(
    ("order", "max_pending"), [((0, 1, 1, 2), 50), ((1, 2, 0, 1), 1), ((2, 1, 0), 2)]
)
def test_merge_is_unaffected_by_batch_order_replays_and_compaction(
    spark, folder, monkeypatch, order, max_pending
):
    monkeypatch.setattr(revisions, "MAX_PENDING", max_pending)
    duplicate_loan = {"loan_id": "L3", "loan_amount": 9.0}
    initial_df = loans(
        spark,
        *({"loan_id": loan_id} for loan_id in ("L1", "L2", "L3", None)),
        duplicate_loan,
    )
    for batch_index in order:
        book = LoanBook(spark, folder, ["loan_amount"])
        book.start(initial_df)
        book.merge(create_dataframe(spark, BATCHES[batch_index], LOAN_CHANGES))
    assert collect_sorted_rows(book.loans()) == [
        ("L2", None, 4),
        ("L3", 1000.0, None),
        ("unknown", 6.0, 6),
    ]


def test_merge_before_start_raises(spark, folder):
    with pytest.raises(RuntimeError, match="not been started"):
        LoanBook(spark, folder).merge(create_dataframe(spark, [], LOAN_CHANGES))


def test_rows_with_null_loan_id_are_quarantined_once(spark, folder):
    merger = ChangeMerger(spark, folder)
    merger.start(loans(spark, {}, {"loan_id": None}))
    for _ in range(2):
        merger.merge_batch(
            create_dataframe(spark, [make_change(7, 0, loan_id=None)], LOAN_CHANGES)
        )
    assert collect_rows(spark.read.parquet(f"{folder}/loans_without_id"), "row_id") == [
        (2,)
    ]
    assert collect_rows(merger.changes_without_id(), "change_id") == [(7,)]
    assert merger.book.loans().count() == 1


def test_version_opens_on_tracked_change_and_closes_on_next_version_or_delete(spark):
    changes = [
        make_change(1, 0),
        make_change(2, 1, sector="RETAIL"),
        make_change(3, 2, risk_rating="B"),
        make_change(4, 2, change_type="DELETE"),
        make_change(5, 3, risk_rating="B"),
        make_change(1, 0),
    ]
    versions = build_version_history(create_dataframe(spark, changes, LOAN_CHANGES))
    valid_to = FEED_START + timedelta(hours=2)
    actual = collect_sorted_rows(versions, "change_id", "valid_to", "is_current")
    assert actual == [(1, valid_to, False), (3, valid_to, False), (5, None, True)]
