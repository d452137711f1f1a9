"""Pseudonymize PII with keyed surrogates of the same kind, using only built-in Spark functions.

Each surrogate is derived from a hash of a secret key and the entity, so it is consistent across the corpus and guesses
cannot be verified without the key. Names preserve gender and script, and addresses preserve the street type. All other
kinds preserve their format: dates of birth remain valid dates, and card and account numbers get valid check digits.

Surrogates can collide with each other or with real values. The distinct entities are therefore checked for collisions,
and rejected surrogates are regenerated until all are unique and none matches a real value.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_findings,
    replace_text,
    apply_preserving_columns,
)
from loanlens.llm.personal_data import detect_pii, mention_pattern
from loanlens.llm.surrogate_forms import generate_surrogate, match_mention_format
from loanlens.operators.lookup import (
    lookup,
    measure_bytes,
    split_by_bloom_filter,
    bloom_filter_capacity,
)
from loanlens.sources.scratch import checkpoint_to_table


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``replaced_kinds``, the kind of each mention in order.

    Each entity maps to a unique surrogate, formatted to match each mention. The same key gives the same mapping across
    corpora, except where collisions occur. Null texts and texts without PII are returned unchanged, and duplicate rows
    get the same result.

    Spark query plans and the intermediate tables in the shared directory contain the real entities and a hash of the
    key, so they need the same protection as the input.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    detected = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, F.inline(F.array(detect_pii(F.col("text"))))
    )
    mentions = detected.select(
        "*", F.posexplode("mentions").alias("position", "mention")
    )
    name_pattern = F.when(F.col("position") == 0, F.col("name_pattern")).alias(
        "name_pattern"
    )
    mentions = checkpoint_to_table(
        mentions.select(*DOCUMENT_KEY, "position", "mention.*", name_pattern),
        "mentions",
    )

    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), key)
    resolved = lookup(
        mentions,
        surrogates,
        ["kind", "value"],
        "inner",
        table_bytes=measure_bytes(surrogates),
    )
    formatted_surrogate = match_mention_format(
        F.col("written"), F.col("kind"), F.col("surrogate")
    )
    replacement = F.struct(
        "position", "kind", formatted_surrogate.alias("new"), "name_pattern"
    )
    # ``replaced_kinds`` holds the full replacement structs until the final step extracts their kinds.
    findings = resolved.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(replacement)).alias("replaced_kinds")
    )
    # Texts without PII can skip the shuffle if the keys of those with PII fit in a Bloom filter.
    fits_bloom_filter = mentions.filter(
        "position = 0"
    ).count() <= bloom_filter_capacity(docs.sparkSession)
    annotated = join_findings(docs, findings, few_match=fits_bloom_filter)

    replacements = F.col("replaced_kinds")
    non_pii_segments = F.split("text", mention_pattern(replacements[0]["name_pattern"]))
    rewritten = F.concat_ws(
        "",
        F.zip_with(
            non_pii_segments,
            replacements["new"],
            lambda segment, surrogate: F.concat_ws("", segment, surrogate),
        ),
    )
    result = replace_text(
        annotated, F.when(replacements.isNull(), F.col("text")).otherwise(rewritten)
    )
    return result.withColumn(
        "replaced_kinds", F.coalesce(replacements["kind"], F.array())
    )


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """Apply :func:`replace_personal_data`, returning exactly the columns of ``docs``."""
    return replace_text(
        apply_preserving_columns(docs, lambda df: replace_personal_data(df, key)),
        F.col("text"),
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct ``(kind, value)`` pair a unique ``surrogate`` that does not match any real value."""
    pending = entities = checkpoint_to_table(entities, "entities")
    assigned_dfs = [entities.withColumn("surrogate", F.col("value")).limit(0)]
    for attempt in count():
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
        surrogate = generate_surrogate(F.col("kind"), F.col("value"), key, attempt)
        candidates = checkpoint_to_table(
            pending.withColumn("surrogate", surrogate), "surrogates"
        )
        reserved = reduce(
            DataFrame.union, (df.select("surrogate") for df in assigned_dfs)
        ).union(entities.select("value"))
        possible_collisions, _ = split_by_bloom_filter(
            reserved, candidates, ["surrogate"]
        )
        # Reserved values have a null kind, so they sort first; otherwise the lowest (kind, value) gets the surrogate.
        row_number = F.row_number().over(
            Window.partitionBy("surrogate").orderBy("kind", "value")
        )
        ranked = candidates.unionByName(
            possible_collisions, allowMissingColumns=True
        ).withColumn("has_won", row_number == 1)
        ranked_candidates = checkpoint_to_table(
            ranked.filter(F.col("kind").isNotNull()), "surrogates"
        )
        assigned_dfs.append(ranked_candidates.filter("has_won").drop("has_won"))
        pending = ranked_candidates.filter("NOT has_won").select("kind", "value")
