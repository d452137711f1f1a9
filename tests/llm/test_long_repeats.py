"""Tests for the run-length index and long repeat removal against brute-force references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.arrays import flatten_bytes
from loanlens.llm.long_repeats import remove_long_repeats
from loanlens.llm.run_length_index import build_index, matching_statistics
from tests.llm.support import (
    collect_and_check_columns,
    create_corpus,
    replace_random_words,
    edge_case_rows,
    generate_text,
    flags_to_spans,
)

STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=40)


def build_test_index(strings: list[bytes], copy_counts: list[int]):
    return build_index(
        *flatten_bytes(pa.array(strings, pa.binary())), np.array(copy_counts)
    )


def assert_matches_brute_force(spark, rows, window: int, **options):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[offset : offset + window]
        for data in texts
        for offset in range(len(data) - window + 1)
    )
    result = collect_and_check_columns(
        remove_long_repeats(create_corpus(spark, rows), window, **options)
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        data = (row["text"] or "").encode()
        removal_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            if window_counts[data[offset : offset + window]] > 1:
                removal_mask[offset : offset + window] = True
        assert row["removed_spans"] == flags_to_spans(removal_mask.tolist())
        assert (
            row["kept_bytes"] == np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(STRINGS, st.integers(1, 3)), min_size=1, max_size=5))
def test_matching_statistics_equal_longest_repeat_lengths(collection):
    strings = [bytes(string) for string, _ in collection]
    copy_counts = [n_copies for _, n_copies in collection]
    substring_counts = Counter()
    for string, n_copies in zip(strings, copy_counts, strict=True):
        substring_counts.update(
            [
                string[start:end]
                for end in range(len(string) + 1)
                for start in range(end)
            ]
            * n_copies
        )
    expected = [
        sum(
            substring_counts[string[start:end]] > 1
            for end in range(start + 1, len(string) + 1)
        )
        for string in strings
        for start in range(len(string) + 1)
    ]
    assert (
        matching_statistics(build_test_index(strings, copy_counts)).tolist() == expected
    )


def test_runs_encode_bwt_and_duplicates_add_no_runs():
    single_index, duplicated_index = (
        build_test_index([b"banana"], [n_copies]) for n_copies in (1, 1000)
    )
    assert (
        bytes(
            (
                np.repeat(single_index.symbols, np.diff(single_index.row_bounds)) - 1
            ).astype(np.uint8)
        )
        == b"annb\xffaa"
    )
    assert (
        single_index.first_samples.tolist(),
        single_index.last_samples.tolist(),
    ) == ([6, 5, 1, 0, 4], [6, 3, 1, 0, 2])
    assert (
        duplicated_index.row_bounds.tolist()
        == (1000 * single_index.row_bounds).tolist()
    )


def test_handles_duplicates_shared_passages_overlaps_and_edge_cases(spark):
    original = generate_text(1, 400)
    passage = generate_text(2, 60)
    digits = "".join(map(str, range(1000, 1200)))
    texts = [
        *(
            original,
            original,
            replace_random_words(original, 3, 6),
            generate_text(4, 300),
        ),
        *(
            f"{generate_text(seed, 50)} {passage} {generate_text(seed + 50, 50)}"
            for seed in range(5, 9)
        ),
        # Matches one byte below the minimum repeat length, then exactly at it.
        *(f"{delimiter}{digits[:199]}{delimiter}" for delimiter in "xy"),
        *(f"{delimiter}{digits[400:600]}{delimiter}" for delimiter in "xy"),
        # A match that starts inside a multibyte character, and one that would have to span two documents.
        *(letter + generate_text(9, 40) for letter in "é©"),
        *(digits[600:700], digits[700:800], digits[600:800]),
        *("a" * 200, "b" * 201, "cd" * 101, "word " * 500, generate_text(10, 30) * 2),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows()], 200)


def test_handles_text_longer_than_one_chunk(spark):
    long_text = generate_text(11, 40_000)
    assert_matches_brute_force(
        spark,
        [(1, long_text), (2, long_text[110_000:130_000]), (3, "z" * 300_000)],
        200,
    )


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_anchors_preserves_result(spark):
    phrase = generate_text(12, 3)
    rows = [
        (seed, f"{generate_text(seed % 25, 4)} {phrase} {generate_text(seed % 7, 4)}")
        for seed in range(60)
    ]
    assert_matches_brute_force(spark, rows, 40, max_anchor_bytes=150)


def test_handles_empty_table_and_rejects_invalid_min_length(spark):
    assert_matches_brute_force(spark, [], 200)
    with pytest.raises(ValueError, match="min_length"):
        remove_long_repeats(create_corpus(spark, []), 4)
