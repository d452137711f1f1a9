"""Pipeline tests on the sample corpus and injected test cases. All injected texts and addresses are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanlens.llm.corpus import read_corpus_table
from loanlens.sources.scratch import checkpoint_to_table
from tests.llm.support import (
    collect_and_check_columns,
    create_corpus,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support import data_dir

DATA_SCALE = "sf0.01"


def run_stages(spark, docs) -> dict[str, list[dict]]:
    outputs, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint_to_table(stage(spark, docs, data_dir(DATA_SCALE)), name)
        outputs[name] = collect_and_check_columns(docs)
    return outputs


def id_of(row: dict) -> int:
    return -1 if row["doc_id"] is None else row["doc_id"]


@pytest.fixture(scope="module")
def outputs(spark):
    benchmark_text = pq.read_table(f"{data_dir(DATA_SCALE)}/benchmark.parquet")["text"][
        0
    ].as_py()
    toxic_text = " ".join(
        f"{generate_text(n, 15)} {word}"
        for n, word in enumerate(["idiot", "worthless", "pathetic", "moron"])
    )
    original = generate_text(2, 300)
    texts = [
        toxic_text,
        replace_random_words(original, 0, 2),
        original,
        f"{generate_text(3, 99)} {benchmark_text}",
        f"{generate_text(4, 50)} jo@example.org",
    ]
    return run_stages(
        spark,
        create_corpus(
            spark, [*enumerate([*texts, generate_text(5, 100_000)]), *edge_case_rows()]
        ),
    )


def test_each_stage_drops_only_expected_rows(outputs):
    ids = {name: sorted(map(id_of, rows)) for name, rows in outputs.items()}
    assert ids["toxicity"] == [
        -1,
        -1,
        -1,
        1,
        2,
        3,
        4,
        5,
        900,
        901,
        902,
        903,
        904,
        904,
        905,
        905,
    ]
    assert ids["near_dedup"] == [-1, -1, 1, 3, 4, 5, 900, 902, 903, 904, 904, 905]
    assert (
        ids["decontamination"]
        == ids["pii"]
        == ids["bpe"]
        == [-1, -1, 1, 4, 5, 900, 902, 903, 904, 904, 905]
    )


def test_tokens_round_trip_to_text_with_pii_surrogates(outputs):
    (pii_row,) = (row for row in outputs["bpe"] if row["doc_id"] == 4)
    assert "@" in pii_row["text"] and "jo@example.org" not in pii_row["text"]
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in outputs["bpe"]
    )


def test_tokenization_uses_one_python_worker_per_task(spark, capsys):
    corpus_pipeline.tokenize(
        spark, create_corpus(spark, edge_case_rows()), data_dir(DATA_SCALE)
    ).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_every_stage_handles_empty_table(spark):
    assert not any(run_stages(spark, create_corpus(spark, [])).values())


def test_end_to_end_run_keeps_most_sample_documents(spark):
    docs = read_corpus_table(spark, data_dir("sf0.001"), "documents")
    rows = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    assert (
        0.6 * docs.count() < len({row.text for row in rows}) == len(rows) < docs.count()
    )
    assert all(row.n_chars == len(row.text) and row.round_trips for row in rows)
