"""Corpus preprocessing pipeline: filter toxic documents, deduplicate, decontaminate, pseudonymize PII and tokenize.

Each stage takes a session, the output of the previous stage, and the data directory, which supplies the labels and
the benchmark. All stages but the last preserve the input schema. Null text is treated as empty, and an empty input
produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.corpus import read_corpus_table
from loanlens.llm.decontamination import remove_contaminated
from loanlens.llm.near_duplicates import remove_near_duplicates
from loanlens.llm.queries import (
    TOXICITY_THRESHOLD,
    load_default_tokenizer,
    get_surrogate_key,
    train_corpus_toxicity_model,
)
from loanlens.llm.surrogates import pseudonymize_documents
from loanlens.llm.toxicity import remove_toxic
from loanlens.sources.scratch import checkpoint_to_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``."""
    return remove_toxic(
        docs, train_corpus_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest document id in each cluster."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No documents are dropped."""
    return pseudonymize_documents(docs, get_surrogate_key(spark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the original text)."""
    tokenized = load_default_tokenizer().encode_and_decode()
    token_ids = tokenized["token_ids"]
    round_trips = tokenized["decoded"] == F.coalesce("text", F.lit(""))
    return docs.withColumns(
        {
            "token_ids": token_ids,
            "n_tokens": F.size(token_ids).cast("long"),
            "round_trips": round_trips,
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymise),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_table(stage(spark, docs, sf_dir), name)
    return docs
