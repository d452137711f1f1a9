"""Tests for the toxicity and quality models: training data, numerical correctness and accuracy on unseen texts."""

import zlib

import numpy as np
import pytest

from loanlens.llm import quality
from loanlens.llm.passages import N_FEATURES, PASSAGE_BYTES
from loanlens.llm.quality import train_quality_model
from loanlens.llm.toxicity import train_toxicity_model, remove_toxic
from loanlens.llm.training import is_holdout, sample_labelled_examples
from loanlens.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_and_check_columns,
    create_corpus,
    edge_case_rows,
    generate_text,
)

# Made-up words that stand in for insults.
INSULTS = ("snorkwit", "blathgrub", "quixplod")


def generate_toxic_text(seed: int) -> str:
    return " ".join(
        f"{generate_text(seed * 7 + part, 30)} {INSULTS[(seed + part) % 3]}"
        for part in range(2 + seed % 3)
    )


def generate_text_with_spam(seed: int) -> str:
    return f"{generate_text(seed, 150)} {'BUY!! $$$ ' * 110} {generate_text(seed + 1, 150)}"


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")


def collect_scores(docs, score_col) -> dict:
    return {
        row["text"]: row["score"]
        for row in collect_and_check_columns(docs.withColumn("score", score_col))
    }


@pytest.fixture(scope="module")
def toxicity_model(spark):
    docs = create_corpus(
        spark,
        [
            (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 90))
            for n in range(200)
        ]
        + edge_case_rows(),
    )
    return train_toxicity_model(
        docs,
        labels(spark, [(n, int(n % 5 == 0 and n < 900)) for n in range(910)]),
        "label",
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    docs = create_corpus(
        spark,
        [
            (
                n,
                (
                    generate_text_with_spam(n)
                    if n % 4 == 0
                    else generate_text(n, 100 + 3 * n)
                ),
            )
            for n in range(200)
        ]
        + edge_case_rows(),
    )
    return train_quality_model(
        docs, labels(spark, [(n, int(n % 4 != 0)) for n in range(910)]), "label"
    )


def test_holdout_selects_a_quarter_of_ids_by_hash(spark):
    ids = [*range(-5, 50), None]
    actual = dict(
        create_corpus(spark, [(doc_id, "") for doc_id in ids])
        .select("doc_id", is_holdout())
        .collect()
    )
    assert actual == {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        for doc_id in ids
    }


def test_sampled_examples_respect_limit_and_have_one_valid_label(spark):
    docs = create_corpus(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (None, 1), (6, 1)],
    )
    assert sorted(
        sample_labelled_examples(docs, labels_df, "label", 9)
        .select("label", "text")
        .collect()
    ) == [(0, ""), (1, "b")]
    assert sample_labelled_examples(docs, labels_df, "label", 1).count() == 1


def test_detects_toxicity_in_unseen_texts_and_word_forms(spark, toxicity_model):
    toxic = [generate_toxic_text(seed) for seed in range(1000, 1020)] + [
        "You SNORKWITS, you blathgrubbing quixplods!"
    ]
    clean = [generate_text(seed, 200) for seed in range(2000, 2020)] + [
        generate_text(3000, 100_000)
    ]
    scores = collect_scores(
        create_corpus(spark, enumerate(toxic + clean)), toxicity_model.score()
    )
    assert min(map(scores.get, toxic)) > 0.5 and max(map(scores.get, clean)) < 0.1


def test_toxicity_scoring_does_not_truncate_long_texts(spark, toxicity_model):
    clean = generate_text(1, 80_000)
    insults = " ".join(INSULTS * 500)
    scores = collect_scores(
        create_corpus(spark, enumerate([f"{clean} {insults}", f"{insults} {clean}"])),
        toxicity_model.score(),
    )
    assert min(scores.values()) > 0.5 and min(scores.values()) == pytest.approx(
        max(scores.values()), abs=0.01
    )


def test_only_toxic_rows_are_dropped(spark, toxicity_model):
    clean_rows = collect_and_check_columns(
        remove_toxic(
            create_corpus(spark, [(1, generate_toxic_text(1)), *edge_case_rows()]),
            toxicity_model,
            0.3,
        )
    )
    assert len(clean_rows) == len(edge_case_rows()) and all(
        row["doc_id"] != 1 for row in clean_rows
    )


def test_attention_peaks_on_spam_passages_in_unseen_texts(spark, quality_model):
    spam = [generate_text_with_spam(seed) for seed in range(1000, 1020)]
    clean = [generate_text(seed, 400) for seed in range(2000, 2020)]
    assessments = collect_scores(
        create_corpus(spark, enumerate(spam + clean)), quality_model.assess()
    )
    assert (
        max(assessments[text]["score"] for text in spam) < 0.3
        and min(assessments[text]["score"] for text in clean) > 0.7
    )
    for text in spam:
        attention = assessments[text]["attention"]
        data = text.encode()
        assert len(attention) == -(-len(data) // PASSAGE_BYTES) and sum(
            attention
        ) == pytest.approx(1)
        assert (
            b"BUY"
            in data[np.argmax(attention) * len(data) // len(attention) :][
                :PASSAGE_BYTES
            ]
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = quality.Network(
        *(rng.normal(0, 0.3, layer.shape) for layer in quality._init_network(rng))
    )
    inputs = rng.normal(size=(8, N_FEATURES))
    counts = np.array([3, 1, 4])
    targets = np.array([1, 0, 0])
    for layer, gradient in zip(
        network,
        quality._compute_gradients(network, inputs, counts, targets),
        strict=True,
    ):
        perturbation = rng.normal(0, 1e-6, layer.shape)
        losses = []
        for step in (perturbation, -2 * perturbation, perturbation):
            layer += step
            losses.append(
                -np.log(
                    abs(1 - targets - quality._forward(network, inputs, counts).scores)
                ).mean()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_scores_are_independent_of_partitioning(spark, toxicity_model, quality_model):
    docs = create_corpus(
        spark,
        [*edge_case_rows(), (1, generate_toxic_text(1)), (2, generate_text(2, 50_000))],
    )
    for score_col in (toxicity_model.score(), quality_model.assess()["score"]):
        coalesced, repartitioned = collect_scores(
            docs.coalesce(1), score_col
        ), collect_scores(docs.repartition(7), score_col)
        assert coalesced == pytest.approx(repartitioned) and coalesced[
            None
        ] == pytest.approx(coalesced[""])
        assert all(0 <= value <= 1 for value in coalesced.values())


@pytest.mark.parametrize(
    ("marks", "toxicity"),
    [([], 0), ([(904, 0)], 0), ([(904, 1)], 1), ([(904, 0), (905, 1)], 0.5)],
)
def test_toxicity_score_is_constant_with_too_few_labels(spark, marks, toxicity):
    docs = create_corpus(spark, edge_case_rows())
    model = train_toxicity_model(docs, labels(spark, marks), "label")
    assert set(collect_scores(docs, model.score()).values()) == {toxicity}


def test_quality_score_is_neutral_without_training_documents(spark):
    model = train_quality_model(
        create_corpus(spark, []), labels(spark, [(1, 1)]), "label"
    )
    assert set(
        collect_scores(
            create_corpus(spark, edge_case_rows()), model.assess()["score"]
        ).values()
    ) == {0.5}
    assert collect_scores(create_corpus(spark, []), model.assess()) == {}


def test_training_bags_respect_passage_limit(spark):
    docs = create_corpus(
        spark, [(n, "x" * 3 * PASSAGE_BYTES) for n in range(50)] + [(50, "x" * 10**5)]
    )
    examples = sample_labelled_examples(
        docs, labels(spark, [(n, n % 2) for n in range(51)]), "label", 100
    )
    features, counts, _ = quality._collect_training_bags(examples, 40)
    assert (len(features), counts.tolist()) == (39, [3] * 13)
