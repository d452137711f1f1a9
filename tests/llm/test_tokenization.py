"""Compare the token automaton with naive BPE, and the tokenizer with the Hugging Face tokenizers library."""

import os
import random
import tracemalloc
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.arrays import flatten_bytes
from loanlens.llm.queries import TOKENIZER_FILE, load_default_tokenizer
from loanlens.llm.token_automaton import NONE, START_STATE, compile_merges
from loanlens.llm.tokenization import load_tokenizer
from loanlens.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_and_check_columns,
    create_corpus,
    edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


def random_merges(seed: int):
    rng = random.Random(seed)
    labels = [bytes([byte]) for byte in range(256)]
    token_ids = [*b"ab"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(token_ids, k=2)
        if (label := labels[left] + labels[right]) not in labels and len(label) < 7:
            merges.append((left, right, len(labels)))
            token_ids.append(len(labels))
            labels.append(label)
    return labels, token_ids, merges


def apply_merges_naively(word: bytes, merges) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(word)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_encoding_and_acceptance_match_naive_bpe(seed):
    labels, token_ids, merges = random_merges(seed)
    automaton = compile_merges(labels, merges)
    words = [bytes(word) for size in range(10) for word in product(b"ab", repeat=size)]
    tokens, offsets = automaton.encode(*flatten_bytes(pa.array(words)))
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == [
        apply_merges_naively(word, merges) for word in words
    ]

    for first, second in product(token_ids, repeat=2):
        state = automaton.step(START_STATE, first)
        is_accepted = state != NONE and automaton.step(state, second) != NONE
        assert is_accepted == (
            apply_merges_naively(labels[first] + labels[second], merges)
            == [first, second]
        )


def test_rejects_out_of_order_merges():
    labels = [*(bytes([byte]) for byte in range(256)), b"ab", b"abc"]
    with pytest.raises(ValueError, match="earlier ones"):
        compile_merges(labels, [(256, ord("c"), 257), (*b"ab", 256)])


def test_peak_load_memory_is_at_most_three_times_tokenizer_size():
    tracemalloc.start()
    try:
        loaded = load_default_tokenizer()
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(loaded.automaton.labels) == 50_257
    assert peak_bytes <= 3 * retained_bytes


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, tokenizer):
    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    rng = random.Random(1)
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "It's 12,345 °C -- they'll\t\n\n  say  \x1c\x85\xa0 'S 日本語 \U0001f469‍\U0001f4bb \0",
        *(
            "<|endoftext|>",
            "a <|endoftext|><|endoftext|> b<|endoftext",
            "a" * 20_001,
            "=" * 999,
            " " * 500,
        ),
        generate_text(1, 600_000),
        reference.decode(
            [rng.randrange(50_257) for _ in range(30_000)], skip_special_tokens=False
        ),
        *("'s ".join(map(chr, rng.choices(code_points, k=50))) for _ in range(100)),
    ]
    encoded = create_corpus(spark, [*enumerate(texts), *edge_case_rows()]).withColumn(
        "token_ids", tokenizer.encode()
    )
    rows = collect_and_check_columns(encoded.withColumn("decoded", tokenizer.decode()))
    assert len(rows) == len(texts) + len(edge_case_rows())
    for row in rows:
        assert (
            row["token_ids"]
            == reference.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_encode_and_decode_matches_separate_calls(spark, tokenizer):
    # Synthetic texts: one with deliberately invalid UTF-8, plus enough others to split a batch into several chunks.
    invalid_utf8 = create_corpus(spark, [(0, "")]).withColumn(
        "text", F.unhex(F.lit("61C3")).cast("string")
    )
    long_texts = [(doc_id, generate_text(doc_id, 50) * 2_000) for doc_id in range(1, 8)]
    docs = (
        create_corpus(spark, [*long_texts, *edge_case_rows()])
        .union(invalid_utf8)
        .coalesce(1)
    )
    expected = docs.withColumn("token_ids", tokenizer.encode()).withColumn(
        "decoded", tokenizer.decode()
    )
    matches = expected.select(
        tokenizer.encode_and_decode() == F.struct("token_ids", "decoded")
    )
    assert [is_match for (is_match,) in matches.collect()] == [True] * docs.count()


def test_decode_skips_invalid_ids_and_replaces_incomplete_utf8(spark, tokenizer):
    labels = list(tokenizer.automaton.labels)
    rows = [
        (None,),
        ([],),
        ([None, -1, 10**6, labels.index(b"ok")],),
        ([labels.index(b"\xc3")],),
    ]
    decoded = (
        create_small_dataframe(spark, rows, "token_ids array<int>")
        .coalesce(1)
        .select(tokenizer.decode())
    )
    assert [text for (text,) in decoded.collect()] == ["", "", "ok", "�"]


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark, tokenizer):
    assert (
        collect_and_check_columns(
            create_corpus(spark, []).withColumn("token_ids", tokenizer.encode())
        )
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
