"""Tests that subtracting and peeling sketches recovers the exact difference between two sets of paragraphs."""

import random

import pytest
from pyspark.sql import functions as F

from loanlens.llm.paragraph_sketches import (
    DEFAULT_NUM_CELLS,
    compare_versions,
    from_fingerprint,
    hash_paragraphs,
    peel_difference,
)
from loanlens.sources.tables import create_small_dataframe
from tests.llm.support import CONFLICTING_COLUMN_NAMES, collect_and_check_columns
from tests.support import final_plan


def lines(numbers) -> str:
    return "\n".join(f"Paragraph {number}" for number in numbers)


def versions(spark, pairs):
    df = create_small_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, text string, new string",
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_comparisons(spark, pairs, **options) -> list[dict]:
    digest_cols = {"before": hash_paragraphs("text"), "after": hash_paragraphs("new")}
    result = compare_versions(versions(spark, pairs), "new", **options).withColumns(
        digest_cols
    )
    return sorted(collect_and_check_columns(result), key=lambda row: row["n"])


@pytest.mark.parametrize("cells", [3, DEFAULT_NUM_CELLS])
def test_recovers_changed_digests_for_any_difference_size(spark, cells):
    rng = random.Random(cells)
    set_pairs = [
        [set(rng.sample(range(size + size // 3), size)) for _ in range(2)]
        for size in range(1, 400, 7)
    ]
    rows = collect_comparisons(
        spark, [map(lines, pair) for pair in set_pairs], cells=cells
    )
    for (old, new), row in zip(set_pairs, rows, strict=True):
        diff = row["new_difference"]
        before = set(row["before"])
        after = set(row["after"])
        assert (diff["removed"], diff["added"]) == (
            sorted(before - after),
            sorted(after - before),
        )
        assert diff["complete"] and diff["likeness"] == len(old & new) / len(old | new)
    assert {cells, 4 * cells} <= {row["new_difference"]["cells"] for row in rows}


def test_recovers_small_edit_of_long_text_from_fingerprints_alone(spark):
    pairs = [(lines(range(50_000)), lines(range(2, 50_003))), (lines(range(500)), "")]
    fingerprint_rows = (
        compare_versions(versions(spark, pairs), "new")
        .select("fingerprint", "new_fingerprint")
        .collect()
    )
    assert (
        max(len(fingerprint) for row in fingerprint_rows for fingerprint in row)
        < 36 * DEFAULT_NUM_CELLS
    )
    diff_df = create_small_dataframe(
        spark, fingerprint_rows, "a string, b string"
    ).select(peel_difference(*map(from_fingerprint, "ab")))
    (small_diff,), (large_diff,) = diff_df.collect()
    assert (
        len(small_diff.removed),
        len(small_diff.added),
        small_diff.complete,
        large_diff.complete,
    ) == (2, 3, True, False)


def test_comparison_ignores_order_duplicates_whitespace_and_nulls(spark):
    rows = collect_comparisons(
        spark,
        [
            (None, ""),
            (" \n", None),
            ("a\nb\na", " b\r\n\na"),
            ("a\nb\na", " b\r\n\na"),
            ("a", None),
        ],
    )
    assert [row["new_difference"]["likeness"] for row in rows] == [1, 1, 1, 1, 0]
    assert [row["fingerprint"] == row["new_fingerprint"] for row in rows] == [
        True,
        True,
        True,
        True,
        False,
    ]
    assert collect_comparisons(spark, []) == []


def test_comparison_plan_has_no_python_udf_or_shuffle(spark):
    plan = final_plan(
        compare_versions(
            spark.range(3).selectExpr("STRING(id) AS text", "'1' AS new"), "new"
        )
    )
    assert "Python" not in plan and "Exchange" not in plan
