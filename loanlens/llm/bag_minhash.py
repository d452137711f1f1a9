"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

Each unit of a shingle's weight generates a Poisson process seeded only by the shingle and the unit. Each point of the
process is assigned to one signature slot, which stores the minimum arrival time. Two bags match in a slot if and only
if the earliest point of their union comes from their intersection, so the match probability equals their weighted
Jaccard similarity.

Units are not simulated individually. They are grouped into ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, with one
process per range whose points are assigned to units by bisection. A process stops once its time exceeds every slot of
its signature, so the cost is nearly independent of the weights and of the product of shingle and slot counts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanlens.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    flatten_bytes,
    hash_words,
    mix64,
    segment_ids,
    iter_chunks,
    concat_ranges,
    find_run_starts,
)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_MAX_POINTS_PER_BATCH = 64
# Computing one signature uses about as much memory as processing this many bytes of text.
_SIGNATURE_BYTES = 256


class ShingleBags(NamedTuple):
    """The distinct shingles of ``n_texts`` texts, grouped by text, with their occurrence counts per text."""

    n_texts: int
    texts: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


def iter_shingle_bags(texts: pa.Array, shingle_words: int) -> Iterator[ShingleBags]:
    """Yield the shingle bags for consecutive chunks of texts.

    A text with fewer than ``shingle_words`` words produces one shingle, and a text with no words produces none.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    for start, end in iter_chunks(offsets + _SIGNATURE_BYTES * np.arange(len(offsets))):
        chunk = data[offsets[start] : offsets[end]]
        word_text_ids, _, word_hashes = hash_words(
            chunk, offsets[start : end + 1] - offsets[start], _IS_WORD_BYTE[chunk]
        )
        n_words = np.bincount(word_text_ids, minlength=end - start)

        # Zero-pad each text so that a short text still forms a full shingle.
        padded_offsets = sizes_to_offsets(n_words + shingle_words)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes
        n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
        shingle_starts = concat_ranges(padded_offsets[:-1], n_shingles)
        shingles = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(shingle_words):
            shingles = shingles * GOLDEN_GAMMA + padded[shingle_starts + offset]

        shingles = mix64(shingles)
        text_ids = segment_ids(n_shingles)
        for text_shingles in np.split(shingles, np.cumsum(n_shingles)):
            text_shingles.sort()
        run_starts = find_run_starts(text_ids, shingles)
        yield ShingleBags(
            end - start,
            text_ids[run_starts],
            shingles[run_starts],
            np.diff(run_starts, append=len(text_ids)),
        )


def signatures(bags: ShingleBags, slots: int) -> np.ndarray:
    """Return one row of ``slots`` minimum arrival times per bag. All values are infinite for an empty bag."""
    min_times = np.full((bags.n_texts, slots), np.inf)
    n_ranges = np.frexp(bags.weights - 1)[1] + 1
    shingle_ids = segment_ids(n_ranges)
    levels = concat_ranges(np.zeros_like(n_ranges), n_ranges)
    lower_bounds = (1 << levels) >> 1
    seeds, text_ids = (
        mix64(bags.shingles[shingle_ids] + levels.astype(np.uint64)),
        bags.texts[shingle_ids],
    )
    widths, covered, elapsed = (
        np.maximum(lower_bounds, 1),
        bags.weights[shingle_ids] - lower_bounds,
        np.zeros(len(shingle_ids)),
    )

    n_drawn = 0
    while len(seeds):
        batch_size = min(1 + n_drawn // 2, _MAX_POINTS_PER_BATCH)
        draws = mix64(
            seeds
            + np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        wait_times = -np.log(((draws >> np.uint64(12)).view(np.int64) + 0.5) / 2**52)
        times = elapsed + np.cumsum(wait_times, axis=0) / widths
        # The high bits of a second random number select the slot. The low bits bisect the range down to one unit.
        random_bits = (mix64(draws) >> np.uint64(1)).view(np.int64)
        valid_times = np.where(random_bits & (widths - 1) < covered, times, np.inf)
        np.minimum.at(
            min_times.reshape(-1),
            (text_ids * slots + ((random_bits >> 31) * slots >> 32)).ravel(),
            valid_times.ravel(),
        )

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_ids])
        seeds, text_ids, widths, covered, elapsed = (
            arr[active] for arr in (seeds, text_ids, widths, covered, times[-1])
        )
        n_drawn += batch_size
    return min_times


def compute_band_keys(bags: ShingleBags, bands: int, band_slots: int) -> pa.Array:
    """Hash each LSH band of each bag's signature. An empty bag gets an empty list."""
    times = signatures(bags, bands * band_slots)
    is_nonempty = np.isfinite(times[:, 0])
    slot_hashes = mix64(
        times[is_nonempty].view(np.uint64)
        + np.arange(times.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(is_nonempty * bands),
        slot_hashes.reshape(-1, band_slots).sum(axis=1).view(np.int64),
    )


def bags_to_sets(bags: ShingleBags, parity_words: int) -> pa.Array:
    """Convert each bag to a set of ``elements``, one per shingle occurrence, and a ``parity`` bitmap of that set.

    The conversion preserves the intersection size of two bags. Each element flips one parity bit, so the Hamming
    distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    occurrence_ids = concat_ranges(np.zeros_like(bags.weights), bags.weights).astype(
        np.uint64
    )
    elements = mix64(np.repeat(bags.shingles, bags.weights) + occurrence_ids).view(
        np.int64
    )
    text_ids = np.repeat(bags.texts, bags.weights)
    n_bits = 64 * parity_words
    flip_counts = np.bincount(
        text_ids * n_bits + elements % n_bits, minlength=bags.n_texts * n_bits
    )
    fields = (
        pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_ids, minlength=bags.n_texts)), elements
        ),
        pa.ListArray.from_arrays(
            np.arange(bags.n_texts + 1) * parity_words,
            np.packbits(flip_counts & 1).view(np.int64),
        ),
    )
    return pa.StructArray.from_arrays(fields, ["elements", "parity"])
