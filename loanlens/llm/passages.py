"""Split texts into passages and extract a fixed-length feature vector for each passage."""

import string

import numpy as np

from loanlens.llm.arrays import (
    hash_words,
    segment_ids,
    iter_chunks,
    concat_ranges,
    find_run_starts,
)

PASSAGE_BYTES = 512

# Groups for the byte histogram. Unlisted bytes fall into one extra group.
_BYTE_GROUPS = (
    *(
        character.encode()
        for character in string.ascii_lowercase + string.punctuation + " \n"
    ),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
)
_BYTE_TO_GROUP = np.array(
    [
        next((i for i, group in enumerate(_BYTE_GROUPS, 1) if byte in group), 0)
        for byte in range(256)
    ],
    np.uint8,
)
_MAX_WORD_LENGTH = 12
_WORD_BUCKETS = 32

N_FEATURES = len(_BYTE_GROUPS) + 1 + _MAX_WORD_LENGTH + _WORD_BUCKETS + 3


def extract_passage_features(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split into the fewest equal-sized passages of at most ``PASSAGE_BYTES``. An empty text yields one
    empty passage.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    text_ids = segment_ids(counts)
    passage_offsets = np.append(
        offsets[text_ids]
        + concat_ranges(np.zeros_like(counts), counts)
        * sizes[text_ids]
        // counts[text_ids],
        offsets[-1],
    )
    features = np.empty((len(text_ids), N_FEATURES), np.float32)
    for start, end in iter_chunks(passage_offsets):
        features[start:end] = _compute_features(
            data[passage_offsets[start] : passage_offsets[end]],
            passage_offsets[start : end + 1] - passage_offsets[start],
        )
    return features, counts


def _compute_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each passage's byte group, word length and word hash frequencies, repeated-word ratios and relative size.

    A square-root transform keeps common categories from dominating rare ones.
    """
    sizes = np.diff(offsets)

    def count_by_passage(
        passage_ids: np.ndarray, bin_ids: np.ndarray | int = 0, n_bins: int = 1
    ) -> np.ndarray:
        return np.bincount(
            passage_ids * n_bins + bin_ids, minlength=len(sizes) * n_bins
        ).reshape(-1, n_bins)

    passage_ids, lengths, hashes = hash_words(data, offsets, data > ord(" "))
    word_keys = passage_ids << 32 | (hashes >> np.uint64(32)).astype(np.int64)
    n_words = count_by_passage(passage_ids)
    word_counts = (
        count_by_passage(
            passage_ids, np.minimum(lengths, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH
        ),
        count_by_passage(passage_ids, word_keys % _WORD_BUCKETS, _WORD_BUCKETS),
        n_words - count_by_passage(passage_ids[find_run_starts(word_keys)]),
        n_words - count_by_passage(passage_ids[find_run_starts(np.sort(word_keys))]),
    )
    ratios = (
        count_by_passage(
            segment_ids(sizes), _BYTE_TO_GROUP[data], len(_BYTE_GROUPS) + 1
        )
        / np.maximum(sizes, 1)[:, None],
        np.hstack(word_counts) / np.maximum(n_words, 1),
        sizes[:, None] / PASSAGE_BYTES,
    )
    return np.sqrt(np.hstack(ratios))
