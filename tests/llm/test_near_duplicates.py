"""Tests that BagMinHash estimates weighted Jaccard similarity without bias and duplicate classes match brute force."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm.bag_minhash import iter_shingle_bags, signatures
from loanlens.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from loanlens.session import session_settings
from loanlens.sources.scratch import checkpoint_to_table
from tests.llm.support import (
    collect_and_check_columns,
    create_corpus,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.test_scale import SIZE_BASED_SCAN_CONF, task_metrics, max_scan_tasks


def count_shingles(text: str | None, size: int = 5) -> Counter:
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
        if words
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / max((left | right).total(), 1)


def brute_force_classes(rows) -> list[list[tuple]]:
    texts = {text or "" for _, text in rows}
    bags, roots = {text: count_shingles(text) for text in texts}, {
        text: text for text in texts
    }
    for left, right in combinations(texts, 2):
        lengths = sorted((len(left), len(right)))
        if (
            lengths[1] < 3 * lengths[0]
            and jaccard_similarity(bags[left], bags[right]) >= 0.8
        ):
            roots = {
                text: roots[left] if root == roots[right] else root
                for text, root in roots.items()
            }
    return [
        [row for row in rows if roots[row[1] or ""] == root]
        for root in set(roots.values())
    ]


def lowest_id(members: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def assert_matches_brute_force(spark, rows, **options):
    expected = Counter(
        (*row, lowest_id(group), len(group))
        for group in brute_force_classes(rows)
        for row in group
    )
    result = collect_and_check_columns(
        find_near_duplicates(create_corpus(spark, rows), **options)
    )
    assert (
        Counter(
            (row["doc_id"], row["text"], row["class_id"], row["class_size"])
            for row in result
        )
        == expected
    )


@pytest.mark.parametrize(
    "texts",
    [
        ("a b c", "b c d"),
        ("a " * 3, "a " * 4),
        ("a " * 1000 + "b " * 5, "a " * 700 + "b " * 90),
        ("a b", "c"),
        ("a", "A!"),
    ],
)
def test_slot_match_rate_estimates_weighted_jaccard_similarity(texts):
    n_slots = 8_192
    (bags,) = iter_shingle_bags(pa.array(texts), 1)
    left, right = signatures(bags, n_slots)
    expected = jaccard_similarity(*(count_shingles(text, 1) for text in texts))
    assert np.mean(left == right) == pytest.approx(
        expected, abs=4 * math.sqrt(expected * (1 - expected) / n_slots)
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1, 30), "", generate_text(2, 3000), "tiny"]
    unbatched = [
        signatures(*iter_shingle_bags(pa.array([text]), 5), 64)[0] for text in texts
    ]
    assert np.array_equal(
        signatures(*iter_shingle_bags(pa.array(texts), 5), 64), unbatched
    )


def test_handles_duplicates_transitive_matches_edge_cases_and_long_text(spark):
    chain = [generate_text(1, 200)]
    long_text = generate_text(2, 60_000)
    for step in range(8):
        chain.append(replace_random_words(chain[-1], step, 3))
    # The first pair has a similarity of exactly 0.8, the second pair 0.7.
    threshold_texts = [
        " ".join(map(str, range(*bounds)))
        for bounds in ((0, 14), (0, 12), (50, 64), (50, 61))
    ]
    # These two texts have the same set of shingles but different shingle counts.
    repetitive_texts = ["la di da di dum " * 4, "la di da di dum " * 8]
    texts = [
        *chain,
        chain[0].upper(),
        long_text,
        replace_random_words(long_text, 0, 99),
        *threshold_texts,
        *repetitive_texts,
    ]
    texts += ["Hi there", "hi, there", "?"]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows()])


@pytest.mark.usefixtures("as_if_large")
def test_finds_pairs_that_do_not_match_bucket_representative(spark):
    """Single-slot bands bucket all texts sharing the passage together, and the representatives match no other text."""
    passage = generate_text(3, 200)
    pairs = [
        f"{passage} {replace_random_words(generate_text(seed, 50), side, 1)}"
        for seed in range(10, 22)
        for side in range(2)
    ]
    variants = [replace_random_words(passage, seed, 1 + seed % 8) for seed in range(60)]
    assert_matches_brute_force(
        spark,
        list(enumerate([*pairs, *variants, *[variants[7]] * 30])),
        bands=12,
        band_slots=1,
    )


def test_small_intermediate_results_use_few_scan_tasks(spark, event_folder):
    rows = [
        (doc_id, replace_random_words(generate_text(doc_id // 2, 200), doc_id, 1))
        for doc_id in range(40)
    ]
    docs = checkpoint_to_table(create_corpus(spark, rows), "documents")
    deduplicated_rows = []
    with session_settings(spark, SIZE_BASED_SCAN_CONF):
        stages = task_metrics(
            spark,
            event_folder,
            lambda: deduplicated_rows.extend(
                collect_and_check_columns(remove_near_duplicates(docs))
            ),
        )
    assert sorted(row["doc_id"] for row in deduplicated_rows) == list(range(0, 40, 2))
    assert max_scan_tasks(stages) <= 2


def test_deduplication_keeps_one_row_per_class(spark):
    text = generate_text(4, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 2)),
        (None, text),
        *edge_case_rows(),
    ]
    docs = create_corpus(spark, rows)
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (row["doc_id"], row["text"])
        for row in collect_and_check_columns(deduplicated_df)
    ]
    assert set(actual) <= set(rows)
    assert Counter(doc_id for doc_id, _ in actual) == Counter(
        map(lowest_id, brute_force_classes(rows))
    )


def test_handles_empty_table(spark):
    assert_matches_brute_force(spark, [])
