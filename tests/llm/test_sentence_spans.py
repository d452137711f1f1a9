"""Tests for sentence span deduplication, using hand-written cases and a brute-force reference."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanlens.llm.sentence_spans import remove_repeated_spans, split_sentences
from tests.llm.support import (
    collect_and_check_columns,
    create_corpus,
    replace_random_words,
    edge_case_rows,
    generate_text,
)


def enumerate_spans(sentences: list[str]):
    for start in range(len(sentences)):
        for end in range(start + 1, len(sentences) + 1):
            n_chars = sum(map(len, sentences[start:end]))
            if n_chars >= (40 if end - start >= 3 else 200):
                yield start, end
                if end - start >= 3:
                    break


def test_split_sentences_concatenate_to_original_text(spark):
    sentences = [
        "  Pi is 3.14! ",
        'She said "stop." ',
        "Really?!  ",
        "a line\n\n",
        "好。",
        "no end",
    ]
    docs = create_corpus(spark, [(1, "".join(sentences)), (2, " \n"), (3, None)])
    assert dict(docs.select("doc_id", split_sentences("text")).collect()) == {
        1: sentences,
        2: [],
        3: [],
    }


def test_split_handles_very_long_sentences(spark):
    sentences = ["wörd \U0001f600 " * 200_000 + "end。", "好" * 500_000]
    assert (
        create_corpus(spark, [(1, "".join(sentences))])
        .select(split_sentences("text"))
        .first()[0]
        == sentences
    )


def test_removes_only_later_occurrences_of_complete_spans(spark):
    a, b, c, d = (f"This is sentence {name}. " for name in "abcd")
    long_sentence = "Word " * 50 + "end. "
    texts = {
        1: a + b + c + long_sentence,
        2: f"Mine. {(a + b + c).upper()}Also mine.",
        3: a + b + d,
        4: f"Before. {long_sentence}After.",
        5: "No. No. No. No. No.",
    }
    docs = create_corpus(spark, texts.items()).withColumn("n_chars", F.lit(0))
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_and_check_columns(remove_repeated_spans(docs))
    }
    assert {doc_id: row["text"] for doc_id, row in rows_by_id.items()} == texts | {
        2: "Mine. Also mine.",
        4: "Before. After.",
    }
    assert (
        rows_by_id[2]["removed_sentences"],
        rows_by_id[2]["n_chars"],
        rows_by_id[1]["removed_sentences"],
    ) == ([1, 2, 3], 16, [])


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_on_edge_cases_and_long_text(spark):
    passage = generate_text(1, 70)
    original = generate_text(2, 300)
    texts = [
        original,
        original,
        replace_random_words(original, 3, 5),
        f"{generate_text(4, 40)}\n" * 3,
        generate_text(5, 100_000),
        "a.b" * 100_000,
    ]
    texts += [
        f"{generate_text(seed, 30)}\n{passage}\n{generate_text(seed + 100, 30)}"
        for seed in range(10, 40)
    ]
    texts += [" ".join(f"{number}." for number in range(40))] * 2
    rows = [*enumerate(texts), *edge_case_rows(), (None, passage)]
    docs = create_corpus(spark, rows)
    split_rows = (
        docs.select("doc_id", "text", split_sentences("text"))
        .orderBy(F.asc_nulls_last("doc_id"))
        .collect()
    )

    seen, expected = set(), {}
    for (doc_id, text), sentences in {row[:2]: row[2] for row in split_rows}.items():
        normalized, removed_indices = [
            sentence.strip().lower() for sentence in sentences
        ], set()
        for start, end in enumerate_spans(normalized):
            if tuple(normalized[start:end]) in seen:
                removed_indices.update(range(start, end))
            seen.add(tuple(normalized[start:end]))
        deduplicated_text = "".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in removed_indices
        )
        expected[doc_id, text] = doc_id, deduplicated_text if removed_indices else text

    actual = Counter(
        (row["doc_id"], row["text"])
        for row in collect_and_check_columns(remove_repeated_spans(docs))
    )
    assert actual == Counter(expected[row] for row in rows)
    assert actual[1, ""] == actual[None, ""] == 1


def test_handles_empty_table(spark):
    assert (
        collect_and_check_columns(remove_repeated_spans(create_corpus(spark, []))) == []
    )
