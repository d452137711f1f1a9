"""NumPy helpers for vectorized processing of text batches.

A batch is one flat array with ``offsets``: segment ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Tasks process a batch in chunks of about this many bytes to bound memory usage and improve CPU cache locality.
CHUNK_BYTES = 1 << 17

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_BIT_MASKS = 1 << np.arange(64, dtype=np.uint64)


class BitVector:
    """A set of integers below ``size``, using about two bits per position, with much faster lookups than a sorted array."""

    def __init__(self, members: np.ndarray, size: int):
        self._words = np.zeros(size // 64 + 1, np.uint64)
        np.bitwise_or.at(self._words, members >> 6, _BIT_MASKS[members & 63])
        self._earlier = sizes_to_offsets(np.bitwise_count(self._words))

    def has(self, values: np.ndarray) -> np.ndarray:
        """Return whether each value is in the set."""
        return self._words.take(values >> 6) & _BIT_MASKS.take(values & 63) != 0

    def rank(self, values: np.ndarray) -> np.ndarray:
        """Return the number of members less than each value."""
        word_idx = values >> 6
        return self._earlier.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & _BIT_MASKS.take(values & 63) - 1
        )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_chunks(
    offsets: np.ndarray, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ranges of segments with at most ``size`` elements in total. An oversized segment gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield start, end
        start = end


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, including index 0."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the segment index, length and 64-bit hash of each word (a run of ``word_mask`` bytes within a segment)."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    lengths = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - starts

    chunk_counts = (lengths + 7) // 8
    chunk_starts = 8 * concat_ranges(np.zeros_like(starts), chunk_counts)
    excess_bits = 8 * np.maximum(chunk_starts + 8 - np.repeat(lengths, chunk_counts), 0)
    chunks = sliding_uint64(data)[
        np.repeat(starts, chunk_counts) + chunk_starts
    ] << excess_bits.astype(np.uint64)
    chunk_hashes = mix64(chunks + (chunk_starts + 1).astype(np.uint64) * GOLDEN_GAMMA)
    hashes = np.add.reduceat(chunk_hashes, sizes_to_offsets(chunk_counts)[:-1])
    return segment_ids(np.diff(np.searchsorted(starts, offsets))), lengths, hashes


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
