"""Exact substring deduplication: remove every long substring that occurs more than once in the corpus.

An index of the whole corpus would not fit on one machine, so it is sharded in a way that preserves every match. A
*window* is a substring of the minimum length, and its *anchor* (minimizer) is its fixed-size substring with the lowest
hash. A *fragment* is a run of consecutive windows with the same anchor. Equal windows have equal anchors, so sharding
fragments by anchor co-locates them. Each shard gets a run-length index, whose matching statistics identify the
repeated windows.

Most anchors occur once, and their fragments' bytes are never shuffled. Duplicate fragments are shuffled once, with a
count. A hot anchor, shared by too many distinct fragments, is not indexed directly: its fragments are split again using
longer anchors.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrays import (
    GOLDEN_GAMMA,
    CHUNK_BYTES,
    sliding_uint64,
    flatten_bytes,
    mix64,
    segment_ids,
    iter_chunks,
    find_run_starts,
)
from loanlens.llm.corpus import (
    DOCUMENT_KEY,
    indices,
    select_keyed_texts,
    let,
    merge_spans,
    materialized_lookup,
    text_or_empty,
    join_findings,
)
from loanlens.llm.run_length_index import MAX_SYMBOLS, build_index, matching_statistics
from loanlens.operators.lookup import lookup
from loanlens.session import get_shuffle_partitions
from loanlens.sources.scratch import checkpoint_to_table

_SPANS_TYPE = "array<struct<start: int, end: int>>"
# Deduplication key for fragments. The digest only needs to be unique among fragments with the same anchor.
_FRAGMENT_KEY = ("anchor", "digest")
_SHARD_BYTES = 1 << 18
# Up to this window length, all fragments that share a full-window anchor fit in one index.
_MAX_WINDOW = 1_000
_POSITION_MASK = np.uint64((1 << 20) - 1)


def remove_long_repeats(
    docs: DataFrame, min_length: int = 200, *, max_anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` to every document.

    Texts are processed as UTF-8 bytes, with null treated as empty. A byte is removed if it is part of a substring of
    ``min_length`` bytes that also occurs elsewhere: in another row (including a duplicate row) or in the same text
    (including overlapping occurrences). All occurrences are removed, including the first. The spans are the maximal
    removed runs, as half-open byte offsets. A span boundary can split a character, so ``kept_bytes`` is binary.

    :param max_anchor_bytes: the maximum total size of the distinct fragments indexed together for one anchor. It bounds
        task memory and does not affect the result.
    """
    if not 8 <= min_length <= _MAX_WINDOW or max_anchor_bytes > MAX_SYMBOLS // 2:
        raise ValueError(
            f"min_length must be 8 to {_MAX_WINDOW}, and max_anchor_bytes at most {MAX_SYMBOLS // 2}"
        )
    anchor_sizes = sorted(
        {max(8, round(min_length * fraction)) for fraction in (0.16, 0.6, 0.9, 1)}
    )
    texts = select_keyed_texts(docs).selectExpr(
        *DOCUMENT_KEY, "BINARY(text) AS data", "1 AS copies"
    )
    spans = _find_repeated_spans(
        texts, DOCUMENT_KEY, min_length, anchor_sizes, max_anchor_bytes
    )

    annotated = join_findings(docs, spans.withColumnRenamed("spans", "removed_spans"))
    annotated = annotated.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array().cast(_SPANS_TYPE))
    )
    return annotated.withColumn(
        "kept_bytes",
        _remove_spans(text_or_empty().cast("binary"), F.col("removed_spans")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def get_gap_before(data: Column, i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return data.substr(
            start + 1, F.coalesce(F.get(spans, i)["start"], F.length(data)) - start
        ).cast("string")

    gaps = let(
        data,
        lambda data: F.transform(
            indices(F.size(spans) + 1), lambda i: get_gap_before(data, i)
        ),
    )
    return F.concat_ws("", gaps).cast("binary")


def _find_repeated_spans(
    texts: DataFrame,
    keys: Sequence[str],
    window: int,
    anchor_sizes: Sequence[int],
    max_anchor_bytes: int,
) -> DataFrame:
    """Return the ``keys`` and ``spans`` of texts with repeated windows. Each row's ``data`` counts ``copies`` times."""
    locations = _find_shared_anchor_locations(texts, keys, window, anchor_sizes[0])
    fragments = _deduplicate_fragments(locations, texts, keys)

    # The last anchor size is a full window. Fragments of such an anchor differ only in length, so it is never hot.
    anchor_totals = fragments.groupBy("anchor").agg(F.sum("size").alias("bytes"))
    is_hot = (F.col("bytes") > max_anchor_bytes) & F.lit(len(anchor_sizes) > 1)
    hot_anchors = checkpoint_to_table(
        anchor_totals.filter(is_hot).select("anchor"), "crowded-anchors"
    )
    if hot_anchors.isEmpty():
        fragment_spans = _mark_in_shards(fragments, window)
    else:
        outer_keys = [f"outer_{name}" for name in _FRAGMENT_KEY]
        hot_fragments = lookup(
            fragments, hot_anchors, ["anchor"], "left_semi"
        ).withColumnsRenamed(dict(zip(_FRAGMENT_KEY, outer_keys)))
        fragment_spans = _mark_in_shards(
            lookup(fragments, hot_anchors, ["anchor"], "left_anti"), window
        ).union(
            _find_repeated_spans(
                hot_fragments, outer_keys, window, anchor_sizes[1:], max_anchor_bytes
            )
        )

    def shift_span(span: Column) -> Column:
        return F.struct(
            *(
                (span[field] + F.col("offset")).alias(field)
                for field in ("start", "end")
            )
        )

    spans_by_text = materialized_lookup(
        locations, fragment_spans, _FRAGMENT_KEY, "inner"
    ).groupBy(*keys)
    return spans_by_text.agg(
        merge_spans(F.flatten(F.collect_set(F.transform("spans", shift_span)))).alias(
            "spans"
        )
    )


def _find_shared_anchor_locations(
    texts: DataFrame, keys: Sequence[str], window: int, anchor_size: int
) -> DataFrame:
    """Locate the fragments whose anchor occurs more than once. Only these can contain a repeated window."""
    base_schema = f"{texts.select(*keys).schema.toDDL()}, anchor long, digest long, offset int, size int, copies int"
    split_fn = partial(_split_into_fragments, window=window, anchor_size=anchor_size)
    locations = checkpoint_to_table(
        texts.select(*keys, "data", "copies").mapInArrow(
            split_fn, f"{base_schema}, recurs boolean"
        ),
        "fragments",
    )
    occurrences = F.sum(F.col("copies") + F.col("recurs").cast("int"))
    shared_anchors = (
        locations.groupBy("anchor")
        .agg(occurrences.alias("occurrences"))
        .filter("occurrences > 1")
        .select("anchor")
    )
    return checkpoint_to_table(
        materialized_lookup(
            locations.drop("recurs"), shared_anchors, ["anchor"], "left_semi"
        ),
        "shared-fragments",
    )


def _deduplicate_fragments(
    locations: DataFrame, texts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per distinct fragment, with its ``data`` read from one of its locations.

    ``copies`` is capped at two, since higher counts do not change the result.
    """
    fragment_counts = locations.groupBy(*_FRAGMENT_KEY).agg(
        F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies"),
        F.min(F.struct(*keys, "offset", "size")).alias("place"),
    )
    requests = fragment_counts.select(*_FRAGMENT_KEY, "copies", "place.*").groupBy(
        *keys
    )
    requests = requests.agg(
        F.collect_list(F.struct(*_FRAGMENT_KEY, "copies", "offset", "size")).alias(
            "wanted"
        )
    )

    def extract_fragments(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda x: x.withField("data", data.substr(x["offset"] + 1, x["size"])),
        )

    # Deduplicate rows before the join so that it has no hot keys.
    sources = texts.groupBy(*keys).agg(F.first("data").alias("data"))
    join_condition = [
        F.col(f"source.{name}").eqNullSafe(F.col(f"request.{name}")) for name in keys
    ]
    joined = sources.alias("source").join(requests.alias("request"), join_condition)
    return checkpoint_to_table(
        joined.select(F.inline(let(F.col("data"), extract_fragments))).drop("offset"),
        "distinct-fragments",
    )


def _mark_in_shards(fragments: DataFrame, window: int) -> DataFrame:
    """Return the fragments that contain repeated windows, with the ``spans`` those windows cover."""
    partitioned = fragments.repartition(
        get_shuffle_partitions(fragments.sparkSession), "anchor"
    )
    mark_fn = partial(_mark_repeats, window=window)
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        mark_fn, f"anchor long, digest long, spans {_SPANS_TYPE}"
    )


def _mark_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        index = build_index(*flatten_bytes(shard["data"]), shard["copies"].to_numpy())
        match_bounds = np.flatnonzero(
            np.diff(matching_statistics(index) >= window, prepend=False)
        )
        fragment_ids = np.searchsorted(index.bounds, match_bounds[::2], "right") - 1
        starts, ends = (
            (pos - index.bounds[fragment_ids]).astype(np.int32)
            for pos in (match_bounds[::2], match_bounds[1::2] + window - 1)
        )
        run_starts = find_run_starts(fragment_ids)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        spans_by_fragment = pa.ListArray.from_arrays(
            np.append(run_starts, len(fragment_ids)), spans
        )
        yield shard.select(_FRAGMENT_KEY).take(fragment_ids[run_starts]).append_column(
            "spans", spans_by_fragment
        )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch fragments into small shards without splitting an anchor. The input must be sorted by anchor."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchor_bounds = np.append(
            find_run_starts(batch["anchor"].to_numpy()), len(batch)
        )
        shard_ranges = iter_chunks(
            flatten_bytes(batch["data"])[1][anchor_bounds], _SHARD_BYTES
        )
        *complete_shards, last_shard = (
            batch[anchor_bounds[start] : anchor_bounds[end]]
            for start, end in shard_ranges
        )
        yield from complete_shards
        pending = [last_shard]
    yield from pending


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        view = memoryview(data)
        for start_row, end_row in iter_chunks(offsets):
            for chunk_start in range(
                offsets[start_row], offsets[end_row] - window + 1, CHUNK_BYTES
            ):
                chunk = data[
                    chunk_start : min(
                        chunk_start + CHUNK_BYTES + window - 1, offsets[end_row]
                    )
                ]
                row_ids = start_row + segment_ids(
                    np.diff(
                        np.clip(
                            offsets[start_row : end_row + 1] - chunk_start,
                            0,
                            len(chunk),
                        )
                    )
                )
                anchors, starts, sizes, anchor_recurs = _find_fragments(
                    chunk, row_ids, window, anchor_size
                )
                row_ids, starts = row_ids[starts], starts + chunk_start
                byte_ranges = zip(
                    starts.tolist(), (starts + sizes).tolist(), strict=True
                )
                digests = np.fromiter(
                    (
                        xxhash.xxh3_64_intdigest(view[start:end])
                        for start, end in byte_ranges
                    ),
                    np.uint64,
                )
                fragment_columns = {
                    "anchor": anchors.view(np.int64),
                    "digest": digests.view(np.int64),
                    "offset": (starts - offsets[row_ids]).astype(np.int32),
                    "size": sizes.astype(np.int32),
                    "copies": batch["copies"].take(row_ids),
                    "recurs": anchor_recurs,
                }
                key_columns = {
                    name: batch[name].take(row_ids)
                    for name in batch.column_names
                    if name not in ("data", "copies")
                }
                yield pa.record_batch(key_columns | fragment_columns)


def _find_fragments(
    data: np.ndarray, row_ids: np.ndarray, window: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's anchor, start and size, and whether the anchor recurs within the fragment."""
    hashes = mix64(sliding_uint64(data)[:-7] + GOLDEN_GAMMA)
    width = 8
    while width < anchor_size:
        step = min(width, anchor_size - width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        width = width + step

    # Pack each hash's position into its low bits so that the sliding minimum also gives the anchor's position.
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    hashes_per_window = window - anchor_size + 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    window_row_ids = np.where(
        row_ids[: len(minimizers)] == row_ids[window - 1 :], row_ids[window - 1 :], -1
    )
    change_points = find_run_starts(minimizers, window_row_ids)
    anchors = hashes[minimizers[change_points] & _POSITION_MASK]
    # In periodic text the same anchor recurs many times. Split such runs about every ``window`` bytes.
    anchor_runs = find_run_starts(anchors, window_row_ids[change_points])
    run_starts = np.repeat(
        change_points[anchor_runs], np.diff(anchor_runs, append=len(change_points))
    )
    split_indices = find_run_starts(run_starts, (change_points - run_starts) // window)

    starts = change_points[split_indices]
    sizes = np.diff(starts, append=len(minimizers)) + window - 1
    anchor_recurs = np.diff(split_indices, append=len(change_points)) > 1
    in_one_row = window_row_ids[starts] >= 0
    return (
        anchors[split_indices][in_one_row],
        starts[in_one_row],
        sizes[in_one_row],
        anchor_recurs[in_one_row],
    )
