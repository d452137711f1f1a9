"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.tables import create_small_dataframe

# Names that could collide with internal columns of the operators and their helpers.
CONFLICTING_COLUMN_NAMES = "text_hash row carried_0 node count words start size data kind value label spans _salt a.b".split()

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvzß" for vowel in "aeioué"
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate pseudo-words in sentences of three to twelve words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(3, 12))
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            for _ in range(sentence_length)
        )
        sentences.append(" ".join(words) + "." + rng.choice("   \n"))
        n_words -= sentence_length
    return "".join(sentences).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame of (id, text) rows, adding each column in ``CONFLICTING_COLUMN_NAMES``."""
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def edge_case_rows(seed: int = 900) -> list[tuple[int | None, str | None]]:
    """Return rows with null and blank texts, null ids, an id with two texts and a duplicate row. Ids start at 900."""
    texts = [generate_text(seed + i, 60) for i in range(5)]
    return [
        *((900, None), (901, ""), (902, " \n\t"), (903, "\U0001f600")),
        *((None, texts[0]), (None, texts[1]), (None, None)),
        *((904, texts[2]), (904, texts[3]), (905, texts[4]), (905, texts[4])),
    ]


def collect_and_check_columns(result_df: DataFrame) -> list[dict]:
    """Collect the rows and assert that the columns added by :func:`create_corpus` are unchanged."""
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def flags_to_spans(flags: Iterable[bool]) -> list[dict]:
    """Convert each maximal run of true flags to a half-open span."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(padded) - 1) if padded[i] != padded[i + 1]]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(query).to_arrow_table()
