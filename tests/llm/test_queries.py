"""Tests for the corpus queries on full datasets, checked against SQL, reference libraries and held-out labels."""

import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm import duckdb_sql, queries
from loanlens.llm.corpus import read_corpus_table
from loanlens.llm.training import is_holdout
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, data_dir, final_plan


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def load_document_texts(scale: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir(scale)}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, duckdb_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_classes, duckdb_sql.NEAR_DUPLICATE_CLASSES),
    ],
    ids=["contamination", "near duplicates"],
)
def test_query_matches_duckdb_sql(spark, query, statement):
    assert_same_rows(
        query(spark, data_dir("sf0.01")).toArrow(),
        run_corpus_sql(statement, data_dir("sf0.01")),
    )


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(queries.toxicity_scores, "toxic", 1), (queries.quality_scores, "quality", 0)],
)
def test_minority_class_precision_and_recall_on_holdout(spark, query, label, rare):
    scores = query(spark, data_dir("sf0.1")).join(
        read_corpus_table(spark, data_dir("sf0.1"), "labels"), "doc_id"
    )
    outcomes = [
        (row[label] == rare, row.predicted == rare)
        for row in scores.filter("held_out").collect()
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(True, True), (True, False), (False, True)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.9
        and true_positives / (true_positives + false_positives) > 0.95
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_holdout_labels_and_extra_columns_do_not_affect_scores(spark, folder, query):
    docs, labels = (
        read_corpus_table(spark, data_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    docs.select("doc_id", "text").write.parquet(f"{folder}/documents.parquet")
    flipped_labels = {
        name: F.when(is_holdout(), 1 - labels[name]).otherwise(labels[name])
        for name in ("toxic", "quality")
    }
    labels.withColumns(flipped_labels).write.parquet(f"{folder}/labels.parquet")
    actual, expected = (
        query(spark, path).select("doc_id", "score").collect()
        for path in (folder, data_dir("sf0.001"))
    )
    assert dict(actual) == pytest.approx(dict(expected), abs=1e-6)


def test_token_digests_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = []
    for doc_id, text in load_document_texts("sf0.01").items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert sorted(
        queries.token_round_trip(spark, data_dir("sf0.01")).collect()
    ) == sorted(expected)


def test_long_repeat_removal_metrics_match_brute_force(spark):
    texts = {
        doc_id: text.encode() for doc_id, text in load_document_texts("sf0.001").items()
    }
    removal_masks = {doc_id: bytearray(len(data)) for doc_id, data in texts.items()}
    locations_by_window = {}
    for doc_id, data in texts.items():
        for offset in range(len(data) - 199):
            locations_by_window.setdefault(data[offset : offset + 200], []).append(
                (doc_id, offset)
            )
    for doc_id, offset in (
        location
        for locations in locations_by_window.values()
        if len(locations) > 1
        for location in locations
    ):
        removal_masks[doc_id][offset : offset + 200] = b"\1" * 200

    rows = queries.long_repeat_removal(spark, data_dir("sf0.001")).collect()
    assert len(rows) == len(texts)
    for doc_id, *metrics in rows:
        data, removal_mask = texts[doc_id], removal_masks[doc_id]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        assert metrics == [
            len(data),
            sum(removal_mask),
            len(re.findall(b"\1+", removal_mask)),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]


def test_replaces_all_sample_pii_and_preserves_other_text(spark):
    pii_pattern = re.compile(
        r"\w+\.\d+@[\w.]+com|\+1 \(\d+\) \d+-\d+|(?:\d+\.){3}\d+|[0-9a-f]{40}|\d{16}",
        re.IGNORECASE,
    )
    result = queries.personal_data_surrogates(spark, data_dir("sf0.01"))
    texts = load_document_texts("sf0.01")
    assert "Python" not in final_plan(result)
    for row in result.collect():
        pii_values = pii_pattern.findall(texts[row.doc_id])
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert len(row.text) == len(texts[row.doc_id]) and (
            pii_values or row.text == texts[row.doc_id]
        )


def test_span_removal_strips_later_duplicates_and_leaves_most_documents_unchanged(
    spark,
):
    texts, seen = load_document_texts("sf0.01"), set()
    rows = sorted(queries.sentence_span_removal(spark, data_dir("sf0.01")).collect())
    for row in rows:
        text = texts[row.doc_id]
        assert row.n_removed_chars == len(text) - len(row.text)
        assert text not in seen or len(row.text) < 200
        seen.add(text)
    assert sum(row.n_removed_sentences == 0 for row in rows) > 0.75 * len(texts)
