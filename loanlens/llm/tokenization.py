"""Byte-level BPE encoding and decoding of text columns using a :class:`TokenAutomaton`. Neither needs a shuffle."""

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from loanlens.llm.arrays import sizes_to_offsets, flatten_bytes, iter_chunks
from loanlens.llm.corpus import text_or_empty
from loanlens.llm.token_automaton import Merge, TokenAutomaton, compile_merges

# The pre-tokenization regex that byte-level tokenizers use to split text into words.
_PRETOKENIZER_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level vocabularies map these bytes to the same code points, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# All code points below U+0378 were assigned in early Unicode versions.
_MAYBE_NEW_UNICODE_PATTERN = re.compile(r"[^\x00-\u0377]")

# Bytes of text per batch. Each distinct word is encoded only once per batch.
_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer backed by a DFA. Added tokens are matched before pre-tokenization."""

    automaton: TokenAutomaton
    added_tokens: Mapping[str, int]

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text without adding special tokens. Null yields no ids; invalid UTF-8 becomes U+FFFD."""
        return _apply_batch_udf(
            self._encoded, "array<int>", F.make_valid_utf8(text_or_empty(text))
        )

    def decode(self, token_ids: Column | str = "token_ids") -> Column:
        """Decode token ids to text. A null array yields an empty string, null and unknown ids are skipped, and invalid
        UTF-8 is replaced with U+FFFD.
        """
        return _apply_batch_udf(self._decoder(), "string", token_ids)

    def encode_and_decode(self, text: Column | str = "text") -> Column:
        """Return a struct of ``token_ids`` from :meth:`encode` and ``decoded``, their :meth:`decode` output.

        This uses one Python worker per task, whereas calling the two methods separately and keeping the ids uses two.
        """
        decoder = self._decoder()

        def round_trip(texts: pa.Array) -> Iterator[pa.Array]:
            for ids in self._encoded(texts):
                yield pa.StructArray.from_arrays(
                    [ids, pa.concat_arrays(decoder(ids))], ["token_ids", "decoded"]
                )

        return _apply_batch_udf(
            round_trip,
            "token_ids array<int>, decoded string",
            F.make_valid_utf8(text_or_empty(text)),
        )

    def _decoder(self) -> Callable[[pa.Array], Iterator[pa.Array]]:
        return partial(
            _decode_chunks, pa.array([*self.automaton.labels, b""], pa.binary())
        )

    def _encoded(self, texts: pa.Array) -> Iterator[pa.Array]:
        for start, end in iter_chunks(
            sizes_to_offsets(pc.binary_length(texts).to_numpy()), _BATCH_BYTES
        ):
            yield self._encode_batch(texts[start:end].to_pylist())

    def _encode_batch(self, texts: list[str]) -> pa.Array:
        # Dictionary-encode the pieces of each text: added tokens get the first indices, then words in order of appearance.
        added_token_indices = {
            content: index
            for index, content in enumerate(
                sorted(self.added_tokens, key=len, reverse=True)
            )
        }
        word_indices = defaultdict(count(len(added_token_indices)).__next__)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_token_indices)) or '(?!)'})"
        )
        piece_indices, piece_offsets = [], [0]
        for text in texts:
            for position, part in enumerate(added_token_pattern.split(text)):
                piece_indices += (
                    [added_token_indices[part]]
                    if position % 2
                    else map(word_indices.__getitem__, _pretokenize(part))
                )
            piece_offsets.append(len(piece_indices))

        encoded = [
            pa.array(
                [[self.added_tokens[content]] for content in added_token_indices],
                pa.list_(pa.int32()),
            )
        ]
        data, offsets = flatten_bytes(pa.array(list(word_indices), pa.string()))
        for start, end in iter_chunks(offsets):
            chunk = (
                data[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            tokens, token_offsets = self.automaton.encode(*chunk)
            encoded.append(pa.ListArray.from_arrays(token_offsets, tokens))
        tokens_by_piece = pa.concat_arrays(encoded).take(
            pa.array(piece_indices, pa.int32())
        )
        return pa.ListArray.from_arrays(
            tokens_by_piece.offsets.take(piece_offsets), tokens_by_piece.values
        )


def load_tokenizer(path: str | Path) -> BytePairTokenizer:
    """Load and compile a tokenizer from its JSON file. Only the driver needs access to the file.

    Truncation and padding settings are ignored. Any other setting that would change the token ids raises an error.
    """
    labels, merges, added_tokens = _read_tokenizer(path)
    return BytePairTokenizer(compile_merges(labels, merges), added_tokens)


def _read_tokenizer(
    path: str | Path,
) -> tuple[list[bytes], list[Merge], dict[str, int]]:
    """Read the token bytes, merges and added tokens. The much larger parsed JSON is freed before compilation."""
    config = json.loads(Path(path).read_text("utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocabulary = config["model"]["vocab"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}

    unicode_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
    )
    labels = [b""] * (max((vocabulary | added_tokens).values()) + 1)
    for content, token_id in (vocabulary | added_tokens).items():
        labels[token_id] = (
            content.encode()
            if content in added_tokens
            else content.translate(unicode_to_byte).encode("latin-1")
        )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    return labels, merges, added_tokens


def _apply_batch_udf(
    convert: Callable[[pa.Array], Iterator[pa.Array]],
    return_type: str,
    column: Column | str,
) -> Column:
    """Apply ``convert`` to each batch of a column in an Arrow UDF, then release the worker's unused memory to the OS.

    Spark keeps idle Python workers for reuse, so any memory they retain is unavailable to later jobs.
    """

    @F.arrow_udf(return_type)
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from chain.from_iterable(map(convert, batches))
        _release_unused_memory()

    converted = convert_batches(column)
    # Release driver memory too: compiling and pickling the automaton leaves several times its size allocated.
    _release_unused_memory()
    return converted


def _release_unused_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _decode_chunks(labels: pa.Array, lists: pa.Array) -> Iterator[pa.Array]:
    """Decode lists of token ids in consecutive chunks. The last label is the placeholder for null and unknown ids."""
    offsets = sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    for start, end in iter_chunks(offsets, _BATCH_TOKENS):
        ids = lists[start:end].flatten().fill_null(-1).to_numpy()
        token_bytes = labels.take(
            np.where((ids >= 0) & (ids < len(labels)), ids, len(labels) - 1)
        )
        tokens_by_text = pa.ListArray.from_arrays(
            offsets[start : end + 1] - offsets[start], token_bytes
        )
        raw_texts = pc.binary_join(tokens_by_text, b"").to_pylist()
        yield pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )


def _is_plain_byte_level(config: Mapping) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _pretokenize(text: str) -> list[str]:
    """Split text into words. Fall back to ``tokenizers`` for new Unicode characters, where regex engines disagree."""
    if any(
        unicodedata.category(char) == "Cn"
        for char in set(_MAYBE_NEW_UNICODE_PATTERN.findall(text))
    ):
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]
    return _PRETOKENIZER_PATTERN.findall(text, concurrent=False)
