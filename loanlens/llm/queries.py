"""Queries that apply the corpus operators to the tables in a data directory, using production settings."""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.corpus import read_corpus_table, text_or_empty
from loanlens.llm.decontamination import count_words, find_contamination
from loanlens.llm.long_repeats import remove_long_repeats
from loanlens.llm.near_duplicates import find_near_duplicates
from loanlens.llm.quality import train_quality_model
from loanlens.llm.sentence_spans import remove_repeated_spans
from loanlens.llm.surrogates import replace_personal_data
from loanlens.llm.tokenization import BytePairTokenizer, load_tokenizer
from loanlens.llm.toxicity import ToxicityModel, train_toxicity_model
from loanlens.llm.training import is_holdout

logger = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
SURROGATE_KEY_CONF = "spark.loanlens.surrogates.secret"

_PUBLIC_DEMO_KEY = "a public key for trials"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the 25% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predict(
        docs, train_corpus_toxicity_model(spark, data_dir).score(), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained without the 25% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(docs, _read_training_labels(spark, data_dir))
    return _predict(docs, model.assess()["score"], QUALITY_THRESHOLD)


def long_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    deduplicated_df = remove_long_repeats(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        _total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sentence_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-sentence spans seen earlier in the corpus and return each document's text and removal counts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    deduplicated_df = remove_repeated_spans(
        docs.select("doc_id", "text", F.length(text_or_empty()).alias("chars_before"))
    )
    return deduplicated_df.select(
        "doc_id",
        "text",
        F.size("removed_sentences").cast("long").alias("n_removed_sentences"),
        (F.col("chars_before") - F.length(text_or_empty()))
        .cast("long")
        .alias("n_removed_chars"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "n_words", count_words("text")
    )
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        F.col("n_words").cast("long"),
        _total_span_length("hit_spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _hash_list(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and size of each document's cluster of exact and near duplicates."""
    clusters_df = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "class_id", "class_size")


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and return each document's text, replacement count and replaced PII types."""
    replaced_df = replace_personal_data(
        read_corpus_table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )
    return replaced_df.selectExpr(
        "doc_id", "text", "BIGINT(size(replaced_kinds)) AS n_replaced", "replaced_kinds"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and hashes of the token ids and decoded text."""
    tokenizer = load_default_tokenizer(tokenizer_dir)
    encoded_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.encode().alias("token_ids")
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hash_list(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2(tokenizer.decode(), 256).alias("decoded_sha256"),
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    return train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir),
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the surrogate key from the session config. If unset, log a warning and use the public demo key."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        logger.warning(
            "Set %s, or anyone can test guesses against the surrogates",
            SURROGATE_KEY_CONF,
        )
    return key or _PUBLIC_DEMO_KEY


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_holdout())


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _hash_list(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values), 256)
