"""Deduplicate passages across a corpus by hashing sliding windows of consecutive sentences.

Only hashes and positions are joined across the corpus. Texts are shuffled at most once, to join back the results.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.corpus import (
    DOCUMENT_KEY,
    indices,
    select_keyed_texts,
    let,
    materialized_lookup,
    text_or_empty,
    join_findings,
    replace_text,
)
from loanlens.sources.scratch import checkpoint_to_table

# Use a lookahead: Java is many times slower with a negated class that mixes ASCII and non-ASCII characters.
_NON_TERMINATOR_PATTERN = r"(?:(?![。！？])[^.!?\n])++"
# Matches a sentence and its surrounding whitespace. It ends at a line break, at .!? before whitespace, or at one of 。！？.
_SENTENCE_PATTERN = rf"""\s*+(?=\S)(?:{_NON_TERMINATOR_PATTERN}|[.!?]++["')\]”’»]*+(?=\S))*+[.!?。！？]*+["')\]”’»]*+\s*+"""
# Use two hashes, since a single 64-bit hash would collide across trillions of spans.
_SPAN_KEY = ("hash", "second_hash")


def remove_repeated_spans(
    docs: DataFrame,
    span_sentences: int = 3,
    *,
    min_chars: int = 40,
    long_chars: int = 200,
) -> DataFrame:
    """Remove the sentences covered by duplicate spans from ``text``, keeping each span's first occurrence.

    A span is ``span_sentences`` consecutive sentences, compared ignoring case and the whitespace around each sentence.
    Occurrences are ordered by ``doc_id`` (nulls last), then by position, so duplicates within a text are removed too.
    Spans are computed on the original input. Rows with the same id and text count as one document and get the same
    result. Null texts and texts with nothing to remove are returned unchanged.

    Returns the updated ``text`` and ``removed_sentences``, the zero-based indices of the removed sentences.

    :param min_chars: minimum span length. Shorter spans could match by chance, so they are extended with more sentences.
    :param long_chars: length at which a sequence of fewer than ``span_sentences`` sentences also counts as a span.
    """
    if span_sentences < 1:
        raise ValueError("a span has at least one sentence")
    span_hashes = _hash_spans(
        split_sentences("text"), span_sentences, min_chars, long_chars
    )
    spans = checkpoint_to_table(
        select_keyed_texts(docs).select(*DOCUMENT_KEY, F.inline(span_hashes)),
        "sentence-spans",
    )

    duplicate_hashes = spans.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = checkpoint_to_table(
        materialized_lookup(spans, duplicate_hashes, ["hash"], "left_semi"),
        "repeated-spans",
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_last"), *DOCUMENT_KEY, "start"
    )
    occurrences = materialized_lookup(
        candidates,
        candidates.groupBy(*_SPAN_KEY).agg(F.min(sort_key).alias("first")),
        _SPAN_KEY,
        "inner",
    )

    covered_indices = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("size") - 1))
    )
    duplicates_by_doc = occurrences.filter(sort_key != F.col("first")).groupBy(
        *DOCUMENT_KEY
    )
    annotated = join_findings(
        docs,
        duplicates_by_doc.agg(
            F.sort_array(F.array_distinct(covered_indices)).alias("removed_sentences")
        ),
    )

    removed_indices = F.col("removed_sentences")
    deduplicated = replace_text(
        annotated,
        F.when(removed_indices.isNull(), F.col("text")).otherwise(
            _remove_sentences("text", removed_indices)
        ),
    )
    return deduplicated.withColumn(
        "removed_sentences", F.coalesce(removed_indices, F.array().cast("array<int>"))
    )


def split_sentences(text: Column | str) -> Column:
    """Split a text into sentences. Concatenating them reproduces the text unless it is blank."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(_SENTENCE_PATTERN), 0)


def _hash_spans(
    sentences: Column, span_sentences: int, min_chars: int, long_chars: int
) -> Column:
    def build_spans(normalized: Column) -> Column:
        def hash_span(start: Column, size: Column) -> Column:
            hashes = (
                F.xxhash64(F.lit(name), F.slice(normalized, start + 1, size)).alias(
                    name
                )
                for name in _SPAN_KEY
            )
            return F.struct(*hashes, start.alias("start"), size.alias("size"))

        def build_spans_at(lengths: Column, start: Column) -> Column:
            window_lengths = F.slice(lengths, start + 1, max(span_sentences, min_chars))
            return F.transform(
                let(window_lengths, get_span_sizes), lambda size: hash_span(start, size)
            )

        sentence_lengths = F.transform(normalized, lambda sentence: F.length(sentence))
        return let(
            sentence_lengths,
            lambda lengths: F.flatten(
                F.transform(lengths, lambda _, start: build_spans_at(lengths, start))
            ),
        )

    def get_span_sizes(lengths: Column) -> Column:
        """Return the sentence count of each span that starts at the first sentence in the window."""

        def extend_span(acc: Column, length: Column) -> Column:
            return F.when(
                acc[1] < min_chars, F.array(acc[0] + 1, acc[1] + length)
            ).otherwise(acc)

        *prefix_lengths, total_length = accumulate(
            F.get(lengths, i) for i in range(span_sentences)
        )
        extended_size = F.aggregate(
            lengths,
            F.lit([0, 0]),
            extend_span,
            lambda acc: F.when(acc[1] >= min_chars, acc[0]),
        )
        full_size = F.when(total_length >= min_chars, span_sentences).when(
            total_length.isNotNull(), extended_size
        )
        prefix_sizes = (
            F.when(length >= long_chars, size)
            for size, length in enumerate(prefix_lengths, 1)
        )
        return F.array_compact(F.array(*prefix_sizes, full_size))

    return let(
        F.transform(
            sentences, lambda sentence: F.lower(F.btrim(sentence, F.lit(" \t\n\v\f\r")))
        ),
        build_spans,
    )


def _remove_sentences(text: Column | str, removed_indices: Column) -> Column:
    def filter_sentences(sentences: Column) -> Column:
        return F.transform(
            F.array_except(indices(F.size(sentences)), removed_indices),
            lambda i: sentences[i],
        )

    return F.concat_ws("", let(split_sentences(text), filter_sentences))
