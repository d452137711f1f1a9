"""Finding benchmark passages in training documents by winnowing, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k-gram of words and keeps the lowest hash in each sliding
window as a fingerprint. Two texts that share a whole window both keep its lowest hash, so joining on fingerprints
misses no shared window. Each hit is then extended to the windows that chose it, and those are compared word for word.

Documents are scanned where they lie. Only fingerprints that get past a filter of the benchmark's are ever shuffled.
Thousands of items can share a passage, such as an instruction. An occurrence therefore meets just one row, which names
the set of items with its window, and each such set is spelt out once per document.
"""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.corpus import (
    DOCUMENT_KEY,
    indices,
    select_keyed_texts,
    let,
    merge_spans,
    materialized_lookup,
    text_or_empty,
    join_findings,
    apply_preserving_columns,
)
from loanlens.operators.lookup import lookup, measure_bytes, split_by_bloom_filter
from loanlens.sources.scratch import checkpoint_to_table

# A run of ASCII letters and digits and of any characters beyond ASCII.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_BLOCK_WORDS = 256
_WINDOW_KEY = ("fingerprint", "window")


def extract_words(text: Column | str) -> Column:
    """A text's words, with A to Z lowered. Null has none."""
    lowered = F.translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def count_words(text: Column | str) -> Column:
    """The number of a text's words."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Add ``hit_spans`` and ``item_ids`` to every document; both are empty for a clean one.

    A window is ``window_words`` consecutive words of a benchmark item; an item with fewer words, but not none, is one
    window. The spans are the maximal runs of a document's words that lie in any occurrence of a window, as half-open
    word offsets. The ids are those of the items that the windows come from, sorted and distinct. An item without an id
    still marks words. Null texts have no words, and repeated rows get the same result.

    :param gram_words: the words per hashed k-gram. It changes only the work: longer grams leave more fingerprints,
        and shorter ones more chance hits.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("a k-gram must have at least one word and fit a window")
    items = benchmark.select("item_id", extract_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    items = items.withColumn(
        "item_window", F.least(F.size("words"), F.lit(window_words))
    )
    sizes = sorted(
        {
            window_words,
            *(row[0] for row in items.select("item_window").distinct().collect()),
        }
    )

    item_fingerprints = _winnow(items, sizes, gram_words).filter("size = item_window")
    item_windows = checkpoint_to_table(
        _expand_to_windows(item_fingerprints)
        .select(*_WINDOW_KEY, "item_id")
        .distinct(),
        "windows",
    )
    windows, members = _build_item_sets(item_windows)
    wanted = checkpoint_to_table(
        windows.select("fingerprint").distinct(), "fingerprints"
    )

    fingerprints = _winnow(
        select_keyed_texts(docs).select(
            *DOCUMENT_KEY, extract_words("text").alias("words")
        ),
        sizes,
        gram_words,
    )
    likely, _ = split_by_bloom_filter(fingerprints, wanted, ["fingerprint"])
    likely = checkpoint_to_table(likely, "fingerprints")
    hits = lookup(
        likely, wanted, ["fingerprint"], "left_semi", table_bytes=measure_bytes(wanted)
    )
    occurrences = lookup(
        _expand_to_windows(hits),
        windows,
        _WINDOW_KEY,
        "inner",
        table_bytes=measure_bytes(windows),
    )

    marked = join_findings(docs, _aggregate_hits(occurrences, members))
    return marked.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """The rows in which no window of the benchmark occurs, unchanged."""
    is_clean = F.size("hit_spans") == 0
    return apply_preserving_columns(
        docs,
        lambda rows: find_contamination(rows, benchmark, window_words).filter(is_clean),
    )


def _build_item_sets(item_windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each window once, with the ``item_set`` that has it, and each ``item_id`` of those sets."""
    # Two hashes, since 64 bits alone could collide among the sets of a huge benchmark.
    digest = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "item_id")).alias(half)
            for half in ("low", "high")
        )
    )
    windows = checkpoint_to_table(
        item_windows.groupBy(*_WINDOW_KEY).agg(digest.alias("item_set")), "windows"
    )
    members = lookup(
        item_windows, windows, _WINDOW_KEY, "inner", table_bytes=measure_bytes(windows)
    )
    return windows, members.select("item_set", "item_id").distinct()


def _aggregate_hits(occurrences: DataFrame, members: DataFrame) -> DataFrame:
    """``hit_spans`` and ``item_ids`` of each document with an occurrence."""
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    by_document = occurrences.groupBy(*DOCUMENT_KEY).agg(
        merge_spans(F.collect_set(span)).alias("hit_spans"),
        F.collect_set("item_set").alias("item_sets"),
    )
    by_document = checkpoint_to_table(by_document, "hits")
    quoted_sets = by_document.select(
        *DOCUMENT_KEY, F.explode("item_sets").alias("item_set")
    )
    quoted_items = materialized_lookup(
        quoted_sets, members, ["item_set"], "inner"
    ).drop("item_set")
    both = quoted_items.unionByName(
        by_document.drop("item_sets"), allowMissingColumns=True
    )
    return both.groupBy(*DOCUMENT_KEY).agg(
        F.max("hit_spans").alias("hit_spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _winnow(texts: DataFrame, sizes: Sequence[int], gram_words: int) -> DataFrame:
    """The fingerprints of ``words`` for each ``size`` of window, beside the other columns of ``texts``.

    ``start`` is the first window that chose a fingerprint, and ``context`` holds the words of all that may have.
    Windows below the full size, which stem from short items, have no choice: each takes its first gram.
    """
    carried = texts.drop("words").columns
    full_size = sizes[-1]
    choices = full_size - gram_words + 1
    words, grams, at, size = map(F.col, ("words", "grams", "at", "size"))

    def gram_hash(words: Column, start: Column, length: int) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(length)))

    def blocks(all_words: Column) -> Column:
        """Overlapping stretches of bounded length, so that no row below has to carry a whole text."""

        def with_grams(own: Column, number: Column) -> Column:
            hashes = F.transform(
                indices(F.size(own) - gram_words + 1),
                lambda start: gram_hash(own, start, gram_words),
            )
            return F.struct(
                (number * _BLOCK_WORDS).alias("first"),
                own.alias("words"),
                hashes.alias("grams"),
            )

        firsts = F.sequence(F.lit(0), F.size(all_words), F.lit(_BLOCK_WORDS))
        stretches = F.transform(
            firsts,
            lambda first: F.slice(all_words, first + 1, _BLOCK_WORDS + full_size - 1),
        )
        return F.transform(stretches, with_grams)

    # Of equal hashes the last is chosen. So the choice moves on just when the lowest hash leaves or enters the window.
    kept = reduce(
        F.least,
        (F.get(grams, at + offset) for offset in range(choices - 1)),
        F.lit(2**63 - 1),
    )
    left = F.get(grams, at - 1)
    entered = F.get(grams, at + choices - 1)
    is_new_choice = (at == 0) | (left < kept) | (entered <= kept)
    fingerprint = F.when(
        size == full_size, F.when(is_new_choice, F.least(kept, entered))
    )
    for short_size in sizes[:-1]:
        first_gram = (
            F.get(grams, at)
            if short_size >= gram_words
            else gram_hash(words, at, short_size)
        )
        fingerprint = fingerprint.when(size == short_size, first_gram)

    windows = (
        texts.select(*carried, F.inline(let(words, blocks)))
        .withColumn("size", F.explode(F.lit(list(sizes))))
        .withColumn(
            "at",
            F.explode(indices(F.least(F.size(words) - size + 1, F.lit(_BLOCK_WORDS)))),
        )
    )
    return windows.select(
        *carried,
        size,
        fingerprint.alias("fingerprint"),
        (F.col("first") + at).alias("start"),
        F.slice(
            words, at + 1, F.when(size == full_size, size + choices - 1).otherwise(size)
        ).alias("context"),
    ).filter(F.col("fingerprint").isNotNull())


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """A row for each ``window`` of a fingerprint's context, with its own ``start``."""
    shifts = fingerprints.withColumn(
        "shift", F.explode(indices(F.size("context") - F.col("size") + 1))
    )
    window = F.concat_ws(" ", F.slice("context", F.col("shift") + 1, F.col("size")))
    return shifts.withColumns(
        {"window": window, "start": F.col("start") + F.col("shift")}
    ).drop("context", "shift")
