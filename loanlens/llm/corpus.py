"""Helpers for reading corpus tables and joining per-document findings back to the document rows.

A documents table has ``doc_id`` and ``text`` columns. Both are nullable, and duplicate rows are allowed. Operators pass
all other columns through, except that a result column replaces an input column of the same name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.sql import quoted
from loanlens.operators.lookup import lookup, measure_bytes, sample_hot_key_hashes
from loanlens.sources.scratch import checkpoint_to_table
from loanlens.sources.tables import table_path

# The hash distinguishes texts with a duplicate or null id.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``, treating null text as empty."""
    return docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def materialized_lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str, **options
) -> DataFrame:
    """Run :func:`lookup` after materializing ``table`` in compressed form, since it may be as large as the corpus."""
    table = checkpoint_to_table(table, "lookup")
    return lookup(facts, table, keys, how, table_bytes=measure_bytes(table), **options)


def join_findings(
    docs: DataFrame, findings: DataFrame, *, few_match: bool = False
) -> DataFrame:
    """Left join ``findings``, which must have at most one row per ``DOCUMENT_KEY``, onto ``docs``.

    :param few_match: exclude documents without findings from the shuffle, at the cost of a second scan.
    """
    result_columns = [name for name in findings.columns if name not in DOCUMENT_KEY]
    # Alias the caller's columns by position during the join to avoid name collisions with internal columns.
    passthrough_columns = {
        f"carried_{position}": name
        for position, name in enumerate(docs.drop(*result_columns).columns)
    }
    keyed_docs = docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        *(
            F.col(quoted(name)).alias(alias)
            for alias, name in passthrough_columns.items()
        ),
    )

    def find_hot_hashes() -> list[int]:
        """Sample hot keys, checking ids first: a key can be hot only if its id is, and that check reads no text."""
        return sample_hot_key_hashes(keyed_docs, ["doc_id"]) and sample_hot_key_hashes(
            keyed_docs, DOCUMENT_KEY
        )

    options = {
        "spread_by": DOCUMENT_KEY,
        "few_match": few_match,
        "hot_hashes": find_hot_hashes,
    }
    joined = materialized_lookup(keyed_docs, findings, DOCUMENT_KEY, "left", **options)
    return joined.select(
        *(F.col(alias).alias(name) for alias, name in passthrough_columns.items()),
        *result_columns,
    )


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that filters rows or modifies texts, and return exactly the columns of ``docs``."""
    wrapped = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    return (
        operator(wrapped)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop over an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open ``(start, end)`` spans and return them sorted.

    Starts and ends are sorted independently. There is a gap wherever a start is greater than the previous end.
    """

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )
