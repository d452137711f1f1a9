"""Score toxicity with a linear model over character n-grams scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss so that scores are
probabilities. Scaling an n-gram by its ratio reduces the regularization on its weight, so a few discriminative n-grams
can determine the prediction. Character n-grams also match insults that are inflected, misspelled or concatenated.

Each feature is the n-gram's ratio times its log count per page. Binary features would not work, since a long text
contains nearly every n-gram.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanlens.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    segment_ids,
    iter_chunks,
    find_run_starts,
    sigmoid,
)
from loanlens.llm.corpus import let, text_or_empty
from loanlens.llm.training import sample_labelled_examples
from loanlens.operators.groups import first_per_key
from loanlens.sources.scratch import checkpoint_to_table

NGRAM_SIZES = range(3, 8)

_PAGE_BYTES = 2_000
_SHINGLE_WORDS = 5
_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Normalize whitespace and sentence punctuation to spaces, so a word has the same n-grams in any position.
_ASCII_NORMALIZATION_TABLE = np.array(
    [32 if chr(code) in '\t\n\v\f\r.,;:!?"()' else code for code in range(128)],
    np.uint32,
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected n-gram hash buckets, their ratio-scaled weights, a length weight and an intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    length_weight: float
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = self.intercept + self.length_weight * np.log(
                _smoothed_page_counts(texts)
            )
            for row_indices, feature_indices, log_densities in _iter_log_densities(
                texts, self.buckets
            ):
                np.add.at(
                    margins, row_indices, self.weights[feature_indices] * log_densities
                )
            return pa.array(sigmoid(margins))

        return toxicity(F.make_valid_utf8(text_or_empty(text)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_examples: int = 20_000,
    max_features: int = 10_000,
    min_g_statistic: float = 10.83,
    l2_penalty: float = 5.0,
) -> ToxicityModel:
    """Fit the model on documents labelled 0 or 1. See :func:`sample_labelled_examples` for invalid label handling.

    If either class is missing or no n-gram passes feature selection, the model always predicts the fraction of toxic
    examples, or 0 if there are none.

    :param max_examples: maximum number of labelled documents to train on.
    :param max_features: maximum number of n-grams in the model; the most discriminative are selected.
    :param min_g_statistic: minimum G statistic for an n-gram to be selected. The default corresponds to p = 0.001.
    :param l2_penalty: L2 regularization strength, relative to the summed loss.
    """
    examples = _deduplicate_by_minhash(
        sample_labelled_examples(docs, labels, label_col, max_examples)
    )
    n_toxic, n_clean = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    buckets, ratios = _log_count_ratios(
        examples, n_toxic, n_clean, max_features, min_g_statistic
    )
    if not len(buckets):
        log_odds = (
            -math.inf
            if not n_toxic
            else math.inf if not n_clean else math.log(n_toxic / n_clean)
        )
        return ToxicityModel(buckets, ratios, 0.0, log_odds)

    estimator = LogisticRegression(
        regParam=l2_penalty / (n_toxic + n_clean), standardization=False, maxIter=50
    )
    model = estimator.fit(_build_scaled_features(examples, buckets, ratios))
    weights = model.coefficients.toArray()
    return ToxicityModel(
        buckets, weights[:-1] * ratios, float(weights[-1]), model.intercept
    )


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, unchanged."""
    return docs.where(model.score() < threshold)


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash. Duplicates of a toxic text would bias the weights of all its words."""

    def compute_minhash(words: Column) -> Column:
        return F.array_min(
            F.transform(
                words, lambda _, i: F.xxhash64(F.slice(words, i + 1, _SHINGLE_WORDS))
            )
        )

    sanitized = examples.withColumn("text", F.make_valid_utf8("text"))
    hashed = sanitized.withColumn("shingle", let(F.split("text", " "), compute_minhash))
    return checkpoint_to_table(
        first_per_key(hashed, ["label", "shingle"], ["draw"]).select("label", "text"),
        "examples",
    )


def _log_count_ratios(
    examples: DataFrame,
    n_toxic: int,
    n_clean: int,
    max_features: int,
    min_g_statistic: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by G statistic and their log ratios of toxic to clean relative document frequency."""
    if not n_toxic or not n_clean:
        return np.empty(0, np.int64), np.empty(0)
    counts = examples.mapInArrow(
        _count_document_frequencies, "bucket long, clean int, toxic int"
    )
    totals = counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    scored = totals.withColumn(
        "evidence", _g_statistic(F.col("toxic"), F.col("clean"), n_toxic, n_clean)
    )
    selected = (
        scored.where(F.col("evidence") >= min_g_statistic)
        .orderBy(F.desc("evidence"), "bucket")
        .limit(max_features)
    )
    buckets, clean_doc_freq, toxic_doc_freq, _ = (
        column.to_numpy() for column in selected.toArrow().columns
    )
    # Additive smoothing with two pseudo-documents, split in proportion to class size so neither class is favoured.
    smoothing = 2 / (n_toxic + n_clean)
    return buckets, np.log(toxic_doc_freq / n_toxic + smoothing) - np.log(
        clean_doc_freq / n_clean + smoothing
    )


def _g_statistic(
    toxic_doc_freq: Column, clean_doc_freq: Column, n_toxic: int, n_clean: int
) -> Column:
    """Compute an n-gram's G statistic: twice the log-likelihood ratio of per-class to pooled document frequencies."""

    def log_likelihood(doc_freq: Column, n_docs: int) -> Column:
        return sum(
            count * F.log(F.greatest(count, F.lit(1)) / n_docs)
            for count in (doc_freq, n_docs - doc_freq)
        )

    per_class_log_likelihood = log_likelihood(toxic_doc_freq, n_toxic) + log_likelihood(
        clean_doc_freq, n_clean
    )
    return 2 * (
        per_class_log_likelihood
        - log_likelihood(toxic_doc_freq + clean_doc_freq, n_toxic + n_clean)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each bucket's clean and toxic document frequencies within a partition."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy().astype(np.int64)
        for row_indices, buckets, _ in _count_ngrams(batch["text"]):
            np.add.at(
                counts.reshape(-1),
                labels[row_indices] << _BUCKET_BITS | buckets,
                np.int32(1),
            )
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": counts[0, seen_buckets],
            "toxic": counts[1, seen_buckets],
        }
    )


def _build_scaled_features(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return ``label`` and a sparse ``features`` vector of scaled n-gram features followed by the log text length."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, feature_indices, log_densities = map(
                np.concatenate,
                zip(*_iter_log_densities(batch["text"], buckets), strict=True),
            )
            row_ends = np.cumsum(np.bincount(row_indices, minlength=len(batch)))
            offsets = sizes_to_offsets(np.diff(row_ends, prepend=0) + 1)
            values = np.insert(
                log_densities * ratios[feature_indices],
                row_ends,
                np.log(_smoothed_page_counts(batch["text"])),
            )
            # VectorUDT fields: type (0 for sparse), size, indices and values.
            fields = (
                np.zeros(len(batch), np.int8),
                np.full(len(batch), len(buckets) + 1, np.int32),
                pa.ListArray.from_arrays(
                    offsets,
                    np.insert(feature_indices, row_ends, len(buckets)).astype(np.int32),
                ),
                pa.ListArray.from_arrays(offsets, values),
            )
            vector_type = to_arrow_type(VectorUDT.sqlType())
            vectors = pa.StructArray.from_arrays(fields, vector_type.names).cast(
                vector_type
            )
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return examples.mapInArrow(
        vectorize, StructType().add("label", "double").add("features", VectorUDT())
    )


def _smoothed_page_counts(texts: pa.Array) -> np.ndarray:
    """Return each text's length in pages, plus one to avoid extreme feature values for very short texts."""
    return 1 + pc.binary_length(texts).to_numpy() / _PAGE_BYTES


def _iter_log_densities(
    texts: pa.Array, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, indices into ``buckets`` and log counts per page for the selected n-grams in each text."""
    bucket_to_feature = np.full(
        1 << _BUCKET_BITS, -1, np.min_scalar_type(-len(buckets) - 1)
    )
    bucket_to_feature[buckets] = np.arange(len(buckets))
    page_counts = _smoothed_page_counts(texts)
    for row_indices, feature_indices, counts in _count_ngrams(texts, bucket_to_feature):
        yield row_indices, feature_indices, np.log2(
            1 + counts / page_counts[row_indices]
        )


def _count_ngrams(
    texts: pa.Array, bucket_to_feature: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, buckets and counts. ``bucket_to_feature`` remaps the buckets, dropping those mapped to -1."""
    step = 2 * CHUNK_BYTES
    for start_row, end_row in iter_chunks(
        sizes_to_offsets(pc.binary_length(texts).to_numpy())
    ):
        padded = [f" {text.lower()} " for text in texts[start_row:end_row].to_pylist()]
        joined = "".join(padded)
        offsets = sizes_to_offsets([len(text) for text in padded])
        keys = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        for start in range(0, len(joined), step):
            chunk = joined[start : start + step + NGRAM_SIZES[-1]]
            row_indices = start_row + segment_ids(
                np.diff(np.clip(offsets - start, 0, len(chunk)))
            )
            chunk_ngrams = np.unique_counts(
                np.concatenate(
                    list(_iter_ngram_keys(chunk, step, row_indices, bucket_to_feature))
                )
            )
            keys = np.concatenate((keys, chunk_ngrams.values))
            counts = np.concatenate((counts, chunk_ngrams.counts))
            if start:
                order = np.argsort(keys, kind="stable")
                run_starts = find_run_starts(keys[order])
                keys = keys[order][run_starts]
                counts = np.add.reduceat(counts[order], run_starts)
        yield keys >> _BUCKET_BITS, keys & (1 << _BUCKET_BITS) - 1, counts


def _iter_ngram_keys(
    chunk: str,
    n_starts: int,
    row_indices: np.ndarray,
    bucket_to_feature: np.ndarray | None,
) -> Iterator[np.ndarray]:
    """Yield packed (row, bucket) keys for the first ``n_starts`` n-grams of each size, skipping any that span rows."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    code_points = np.where(
        code_points < 128,
        _ASCII_NORMALIZATION_TABLE.take(code_points, mode="clip"),
        code_points,
    )
    hashes = code_points * _HASH_MULTIPLIER
    for size in range(2, NGRAM_SIZES[-1] + 1):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> np.uint32(15)) + code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            buckets = hashes[:n_starts] >> np.uint32(32 - _BUCKET_BITS)
            is_valid = (
                row_indices[: len(buckets)] == row_indices[size - 1 :][: len(buckets)]
            )
            if bucket_to_feature is not None:
                buckets = bucket_to_feature.take(buckets)
                is_valid &= buckets >= 0
            starts = np.flatnonzero(is_valid)
            yield row_indices[starts] << _BUCKET_BITS | buckets[starts]
