"""Tests that winnowing-based contamination detection matches a brute-force comparison of all windows."""

import random
import re
from collections import Counter

import pytest

from loanlens.llm.decontamination import find_contamination, remove_contaminated
from loanlens.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_and_check_columns,
    create_corpus,
    edge_case_rows,
    generate_text,
    flags_to_spans,
)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def assert_matches_brute_force(
    spark, rows, items, window: int = 10, ngram_size: int = 5
):
    item_ids_by_window = {}
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - window, 0) + 1 if item_words else 0):
            item_ids_by_window.setdefault(
                tuple(item_words[start : start + window]), set()
            ).add(item_id)
    window_sizes = set(map(len, item_ids_by_window))

    result = collect_and_check_columns(
        find_contamination(
            create_corpus(spark, rows), benchmark(spark, items), window, ngram_size
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        doc_words, item_ids = words(row["text"]), set()
        hit_mask = [False] * len(doc_words)
        for size in window_sizes:
            for start in range(len(doc_words) - size + 1):
                if matched_ids := item_ids_by_window.get(
                    tuple(doc_words[start : start + size])
                ):
                    hit_mask[start : start + size] = [True] * size
                    item_ids |= matched_ids
        assert (row["hit_spans"], row["item_ids"]) == (
            flags_to_spans(hit_mask),
            sorted(item_ids - {None}),
        )


def test_detects_full_window_at_any_offset_and_ignores_shorter_overlaps(spark):
    item = words(generate_text(1, 40))
    filler = words(generate_text(2, 300))
    rows = [
        (
            offset,
            " ".join(
                [
                    *filler[:offset],
                    *item[offset % 31 : offset % 31 + 9 + offset % 2],
                    *filler[offset:],
                ]
            ),
        )
        for offset in range(300)
    ]
    assert_matches_brute_force(spark, rows, [(7, " ".join(item))])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("window", "gram"), [(10, 5), (8, 1), (6, 6)])
def test_handles_hash_ties_in_repetitive_texts(spark, window, gram):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(12, 600))) for _ in range(20)
    ] + ["a " * 700, "a b " * 20]
    items = [" ".join(rng.choices("ab", k=14)) for _ in range(3)] + [
        "a " * 11,
        "b a " * 6,
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), list(enumerate(items)), window, gram
    )


def test_handles_short_items_mixed_case_edge_cases_and_long_text(spark):
    item = generate_text(3, 30)
    edge_cases = edge_case_rows()
    items = [
        (1, item),
        (1, item),
        (10, item[40:]),
        (2, "Two, WORDS"),
        (3, "Élan"),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, "nameless"),
        (6, edge_cases[4][1]),
        (8, edge_cases[-1][1]),
        (9, "one two three four five six seven"),
    ]
    texts = [
        "two_words",
        "two",
        "élan",
        "ÉLAN!",
        "a nameless one",
        "zero ONE two three four five six seven",
    ]
    assert_matches_brute_force(
        spark,
        [*enumerate(texts), *edge_cases, (99, f"{generate_text(4, 150_000)} {item}")],
        items,
    )


def test_repeated_shared_instruction_does_not_cause_join_explosion(spark):
    """Joining every occurrence to every benchmark item would produce over half a billion rows."""
    instruction = generate_text(5, 40)
    items = [
        (item_id, f"{instruction} {generate_text(100 + item_id, 12)}")
        for item_id in range(4000)
    ]
    texts = [
        f"{instruction} and " * 5000,
        items[7][1],
        generate_text(107, 12),
        generate_text(6, 50),
    ]
    result = find_contamination(
        create_corpus(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert {
        row["doc_id"]: (row["hit_spans"], row["item_ids"])
        for row in collect_and_check_columns(result)
    } == {
        0: (flags_to_spans(([True] * 40 + [False]) * 5000), list(range(4000))),
        1: (flags_to_spans([True] * 52), list(range(4000))),
        2: (flags_to_spans([True] * 12), [7]),
        3: ([], []),
    }


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "some words")])
    assert_matches_brute_force(spark, edge_case_rows(), [])


def test_removes_contaminated_rows_and_preserves_columns(spark):
    docs = create_corpus(
        spark, [(1, "the answer is here"), (2, "clean"), (3, None)]
    ).selectExpr("*", "7 AS hit_spans")
    clean_df = remove_contaminated(docs, benchmark(spark, [(1, "answer is")]))
    assert clean_df.columns == docs.columns
    actual = {
        (row["doc_id"], row["text"], row["hit_spans"])
        for row in collect_and_check_columns(clean_df)
    }
    assert actual == {(2, "clean", 7), (3, None, 7)}
