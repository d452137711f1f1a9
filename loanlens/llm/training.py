"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.corpus import text_or_empty
from loanlens.sources.scratch import checkpoint_to_table

_NUM_FOLDS = 4
_HOLDOUT_FOLD = 2


def is_holdout() -> Column:
    """Return whether a row's ``doc_id`` falls in the 25% holdout set. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(
        _HOLDOUT_FOLD
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return ``draw``, ``label`` and the full ``text`` of up to ``max_examples`` documents with the lowest ``draw``.

    ``draw`` is a hash of the id, so the sample doesn't depend on partitioning. Labels that are null or neither 0 nor 1
    are ignored, as are null ids and ids with conflicting labels. Duplicate ids keep the lexicographically greatest text.
    """
    consistent_labels = (
        labels.select("doc_id", F.col(label_column).cast("double").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return checkpoint_to_table(
        examples.groupBy("draw", "label").agg(F.max("text").alias("text")), "examples"
    )
