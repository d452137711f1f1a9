"""Cluster near-duplicate documents into classes using BagMinHash LSH and exact multiset overlap.

Texts whose signatures match in a band share a bucket. A bucket can hold a third of the corpus, so all-pairs comparison
within buckets is replaced by two passes:

1. Compare every member with the bucket's most central text. This resolves nearly all true duplicates.
2. For buckets that still hold several classes, join members on their rarest shingles. This prefix filtering finds every
   edge among them (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Only texts from
   different classes are paired, and only if the upper bounds on their overlap meet the threshold.

Identical texts are a single ``node`` throughout. Every edge is verified against the full shingle bags.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.bag_minhash import (
    ShingleBags,
    bags_to_sets,
    compute_band_keys,
    iter_shingle_bags,
)
from loanlens.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    materialized_lookup,
    text_or_empty,
    join_findings,
)
from loanlens.operators.graphs import connected_components
from loanlens.operators.lookup import (
    lookup,
    measure_bytes,
    sample_hot_key_hashes,
    split_by_bloom_filter,
)
from loanlens.sources.scratch import checkpoint_to_table

_PARITY_WORDS = 8
_SET_TYPE = "elements array<long>, parity array<long>"
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-12


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    bands: int = 40,
    band_slots: int = 6,
) -> DataFrame:
    """Add ``class_id``, the lowest ``doc_id`` in a document's duplicate class, and ``class_size``, its row count.

    Two texts share an edge if the weighted Jaccard similarity of their shingle bags is at least ``threshold``, and each
    connected component is a class. Words are lowercased runs of letters and digits; all non-ASCII characters count as
    letters. A text with fewer than ``shingle_words`` words is one shingle. A text with no words matches only its exact
    duplicates, and null is treated as empty. ``class_id`` is null if all ids in the class are null.

    A pair with similarity s shares no band with probability (1 - s ** band_slots) ** bands. With the defaults, this
    false negative rate is 5 in a million at 0.8 and 6 in a billion at 0.85. Lower thresholds need shorter bands.
    """
    classes = _find_duplicate_classes(docs, threshold, shingle_words, bands, band_slots)
    annotated = join_findings(
        docs,
        classes.select(
            *DOCUMENT_KEY, F.col("first.doc_id").alias("class_id"), "class_size"
        ),
    )
    return annotated.withColumns(
        {
            "class_id": F.coalesce("class_id", "doc_id"),
            "class_size": F.coalesce("class_size", F.lit(1)),
        }
    )


def remove_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    bands: int = 40,
    band_slots: int = 6,
) -> DataFrame:
    """Keep one unchanged row per :func:`find_near_duplicates` class, choosing the lowest ``doc_id`` (nulls last)."""
    classes = _find_duplicate_classes(docs, threshold, shingle_words, bands, band_slots)
    duplicate_keys = classes.filter(_dedup_sort_key() != F.col("first")).select(
        *DOCUMENT_KEY, F.lit(True).alias("is_surplus")
    )
    keyed_docs = docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    # Aggregating instead of joining also deduplicates rows with the same key, and does so before the shuffle.
    grouped = keyed_docs.unionByName(duplicate_keys, allowMissingColumns=True).groupBy(
        *DOCUMENT_KEY
    )
    flagged = grouped.agg(
        F.first("row", ignorenulls=True).alias("row"),
        F.count("is_surplus").alias("objections"),
    )
    return flagged.filter("objections = 0").select("row.*")


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("is_last"), *DOCUMENT_KEY)


def _find_duplicate_classes(
    docs: DataFrame, threshold: float, shingle_words: int, bands: int, band_slots: int
) -> DataFrame:
    """Return each ``DOCUMENT_KEY`` in a multi-row class, with the class's ``first`` key and ``class_size``."""
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_slots) < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the sizes at least 1"
        )
    texts = select_keyed_texts(docs).withColumn("node", F.unhex(F.md5("text")))
    buckets = _apply_bag_udf(
        lambda bags: compute_band_keys(bags, bands, band_slots),
        "array<long>",
        shingle_words,
    )
    doc_buckets = checkpoint_to_table(
        texts.select(*DOCUMENT_KEY, "node", buckets.alias("buckets")), "signatures"
    )
    members = _find_shared_buckets(doc_buckets)

    candidate_nodes = members.select("node").distinct()
    candidate_texts = materialized_lookup(
        texts.select("node", "text"),
        candidate_nodes,
        ["node"],
        "left_semi",
        few_match=True,
    )
    shingle_sets = _apply_bag_udf(
        lambda bags: bags_to_sets(bags, _PARITY_WORDS), _SET_TYPE, shingle_words
    )
    profiles = (
        candidate_texts.dropDuplicates(["node"])
        .select("node", shingle_sets.alias("set"))
        .select("node", "set.*")
    )
    components = _find_components(
        members,
        checkpoint_to_table(profiles.withColumn("size", F.size("elements")), "bags"),
        threshold,
    )

    doc_components = lookup(
        doc_buckets.drop("buckets"),
        components,
        ["node"],
        table_bytes=measure_bytes(components),
    )
    doc_components = doc_components.groupBy(
        *DOCUMENT_KEY, F.coalesce("component", "node").alias("component")
    ).count()
    doc_components = checkpoint_to_table(doc_components, "classes")
    class_stats = doc_components.groupBy("component").agg(
        F.min(_dedup_sort_key()).alias("first"), F.sum("count").alias("class_size")
    )
    return materialized_lookup(
        doc_components, class_stats.filter("class_size > 1"), ["component"], "inner"
    )


def _apply_bag_udf(
    func: Callable[[ShingleBags], pa.Array], return_type: str, shingle_words: int
) -> Column:
    @F.arrow_udf(return_type)
    def map_bags(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(bags) for bags in iter_shingle_bags(texts, shingle_words)]
        )

    return map_bags(F.make_valid_utf8("text"))


def _find_shared_buckets(doc_buckets: DataFrame) -> DataFrame:
    """Return the ``bucket``, ``node`` and ``centrality`` of each member of a bucket with multiple nodes.

    A node's centrality is the total row count of all such buckets it belongs to.
    """
    entries = doc_buckets.select(F.explode("buckets").alias("bucket"), "node")
    is_shared = F.min(F.xxhash64("node")) != F.max(F.xxhash64("node"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("rows"), is_shared.alias("is_shared")
    )
    members = materialized_lookup(
        entries, bucket_stats.filter("is_shared").drop("is_shared"), ["bucket"], "inner"
    ).distinct()
    centrality = F.sum("rows").over(Window.partitionBy("node"))
    return checkpoint_to_table(
        members.select("bucket", "node", centrality.alias("centrality")), "buckets"
    )


def _find_components(
    members: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` with at least one edge."""
    threshold -= _ROUNDING_TOLERANCE
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("other")
    )
    centre_pairs = materialized_lookup(members, centres, ["bucket"], "inner").filter(
        "node != other"
    )
    centre_pairs = checkpoint_to_table(
        centre_pairs.select("node", "other").distinct(), "pairs"
    )
    candidate_pairs = _join_pair_profiles(
        centre_pairs, profiles.drop("elements")
    ).filter(_passes_parity_filter(threshold))
    edges = _verify_pairs(candidate_pairs, profiles, threshold)
    components = checkpoint_to_table(connected_components(edges), "components")

    unresolved = checkpoint_to_table(
        profiles.join(_find_unresolved_members(members, components), "node"), "bags"
    )
    new_edges = _verify_pairs(
        _find_prefix_filter_pairs(unresolved, threshold),
        unresolved.drop("component"),
        threshold,
    )
    if new_edges.isEmpty():
        return components
    return checkpoint_to_table(
        connected_components(components.toDF("node", "other").union(new_edges)),
        "components",
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``node`` and ``component`` of each member of a bucket that spans multiple components."""
    member_components = lookup(
        members, components, ["node"], table_bytes=measure_bytes(components)
    )
    member_components = checkpoint_to_table(
        member_components.withColumn("component", F.coalesce("component", "node")),
        "buckets",
    )
    mixed_buckets = (
        member_components.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return (
        materialized_lookup(member_components, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "component")
        .distinct()
    )


def _find_prefix_filter_pairs(profiles: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs of nodes from different components, including every such pair that meets the threshold.

    With elements ordered by ascending frequency, the overlap of two sets is at most the length of either set's suffix
    (``rest``) starting at their first shared element. Only elements with a long enough suffix need to be joined.
    """
    elements = profiles.select("node", F.explode("elements").alias("element"))
    shared_elements = materialized_lookup(
        elements,
        elements.groupBy("element").count().filter("count > 1"),
        ["element"],
        "inner",
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "element")
    )
    prefixes = shared_elements.select(
        "node", "element", suffix_length.alias("rest")
    ).join(profiles.drop("elements"), "node")
    prefixes = checkpoint_to_table(
        prefixes.filter(F.col("rest") >= threshold * F.col("size")), "prefixes"
    )
    prefixes = checkpoint_to_table(
        _filter_cross_component_prefixes(prefixes, threshold), "prefixes"
    )

    # Every cross-component pair has a node outside the majority component, so the majority needs no self-join.
    minority_prefixes = _add_other_prefix(
        prefixes.filter("component != majority").drop("majority"), keep="element"
    )
    is_candidate = (
        _meets_jaccard_threshold(F.least("rest", "other_rest"), threshold)
        & (
            (F.col("component") == F.col("majority"))
            | (F.col("component") < F.col("other_component"))
        )
        & _passes_parity_filter(threshold)
    )
    pairs = lookup(
        prefixes,
        minority_prefixes,
        ["element"],
        "inner",
        where=is_candidate,
        table_bytes=measure_bytes(minority_prefixes),
    )
    return pairs.select("node", "other").distinct()


def _filter_cross_component_prefixes(
    prefixes: DataFrame, threshold: float
) -> DataFrame:
    """Keep the rows that could connect two components, adding each element's most frequent component as ``majority``.

    A row's suffix (``rest``) must be long enough to match the smallest set containing its element. This prunes the
    heavily edited members of a large duplicate group before any pairs are generated.
    """
    component_stats = prefixes.groupBy("element", "component").agg(
        F.count("*").alias("rows"), F.min("size").alias("smallest")
    )
    element_stats = component_stats.groupBy("element").agg(
        F.max(F.struct("rows", "component"))["component"].alias("majority"),
        F.min("smallest").alias("other_size"),
        F.count("*").alias("components"),
    )
    candidates = materialized_lookup(
        prefixes,
        element_stats.filter("components > 1").drop("components"),
        ["element"],
        "inner",
    )
    return candidates.filter(_meets_jaccard_threshold(F.col("rest"), threshold)).drop(
        "other_size"
    )


def _verify_pairs(pairs: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    pair_profiles = _join_pair_profiles(
        checkpoint_to_table(pairs.select("node", "other"), "pairs"),
        profiles.drop("parity"),
    )
    overlap = F.size(F.array_intersect("elements", "other_elements"))
    return checkpoint_to_table(
        pair_profiles.filter(_meets_jaccard_threshold(overlap, threshold)).select(
            "node", "other"
        ),
        "links",
    )


def _join_pair_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each pair to the profiles of ``node`` and ``other``, prefixing the latter's columns with ``other_``."""
    table_bytes = measure_bytes(profiles)
    (node_profiles, _), (other_profiles, _) = split_by_bloom_filter(
        profiles, pairs, ["node"]
    ), split_by_bloom_filter(_add_other_prefix(profiles), pairs, ["other"])
    with_other = lookup(
        pairs, other_profiles, ["other"], "inner", table_bytes=table_bytes
    )
    # Sample ``pairs``, which has the same hot nodes, to avoid recomputing the first join.
    options = {
        "spread_by": ["other"],
        "hot_hashes": lambda: sample_hot_key_hashes(pairs, ["node"]),
    }
    return lookup(
        with_other, node_profiles, ["node"], "inner", table_bytes=table_bytes, **options
    )


def _add_other_prefix(df: DataFrame, keep: str | None = None) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != keep}
        | {"node": "other"}
    )


def _meets_jaccard_threshold(overlap: Column, threshold: float) -> Column:
    return overlap * (1 + threshold) >= threshold * (
        F.col("size") + F.col("other_size")
    )


def _passes_parity_filter(threshold: float) -> Column:
    xor_words = (
        F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])
        for i in range(_PARITY_WORDS)
    )
    min_difference = F.greatest(
        sum(map(F.bit_count, xor_words)), F.abs(F.col("size") - F.col("other_size"))
    )
    return _meets_jaccard_threshold(
        (F.col("size") + F.col("other_size") - min_difference) / 2, threshold
    )
