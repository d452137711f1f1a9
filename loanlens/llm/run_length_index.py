"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for a few hundred kilobytes of strings.

Like the r-index of Gagie, Navarro and Prezza (2020), it stores only the BWT runs and suffix array samples at run
boundaries. Matching statistics are streamed as in Boucher et al., "PHONI" (2021): a match is extended within a run,
and resumes from a sampled suffix at a run boundary. Duplicate strings only lengthen runs, so each distinct string is
sorted once, regardless of how often it occurs.
"""

from dataclasses import dataclass

import numpy as np

from loanlens.llm.arrays import (
    BitVector,
    sizes_to_offsets,
    sliding_uint64,
    find_run_starts,
)

# Two ranks and a position must fit in one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = 1 << _POSITION_BITS

# Every string ends in a terminator, which sorts first and never matches. Each byte is encoded as its value plus one.
_TERMINATOR = 0
_SYMBOL_BITS = 9
_INITIAL_DEPTH = 4


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length encoded BWT of a string collection. Each row is a suffix of one copy of a string, in sorted order."""

    # The concatenated distinct strings, each followed by a placeholder byte for its terminator, and their offsets.
    text: np.ndarray
    bounds: np.ndarray
    # Per string: the row of its first copy's terminator.
    terminator_rows: np.ndarray
    # Per run: its row offsets, its symbol, the LF mapping of its first row, and its first and last suffix array samples.
    row_bounds: np.ndarray
    symbols: np.ndarray
    landing_rows: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray


def build_index(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> RunLengthIndex:
    """Build an index over byte strings, where ``counts`` gives the number of occurrences of each string."""
    sizes = np.diff(offsets) + 1
    if sizes.sum() > MAX_SYMBOLS:
        raise ValueError(f"an index holds at most {MAX_SYMBOLS} bytes and terminators")
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], _TERMINATOR)
    suffix_array = _build_suffix_array(symbols)
    bwt = symbols[suffix_array - 1]
    row_offsets = sizes_to_offsets(np.repeat(counts, sizes)[suffix_array])

    run_starts = find_run_starts(bwt)
    run_offsets = np.append(run_starts, len(bwt))
    symbol_order = np.argsort(bwt[run_starts], kind="stable")
    lf_rows = np.empty_like(run_starts)
    lf_rows[symbol_order] = sizes_to_offsets(
        np.diff(row_offsets[run_offsets])[symbol_order]
    )[:-1]
    return RunLengthIndex(
        text=(symbols - 1).astype(np.uint8),
        bounds=sizes_to_offsets(sizes),
        terminator_rows=row_offsets[: len(sizes)],
        row_bounds=row_offsets[run_offsets],
        symbols=bwt[run_starts],
        landing_rows=lf_rows,
        first_samples=suffix_array[run_starts],
        last_samples=suffix_array[run_offsets[1:] - 1],
    )


def matching_statistics(index: RunLengthIndex) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position of ``index.text``.

    All strings are scanned backwards in lockstep using the LF mapping. Each tracks its longest common prefix (LCP)
    with the rows directly above and below; the larger of the two is its longest match.
    """
    first_rows = index.row_bounds[:-1]
    last_rows = index.row_bounds[1:] - 1
    get_run_ids = BitVector(last_rows, index.row_bounds[-1]).rank
    run_columns = (
        first_rows,
        last_rows,
        index.landing_rows - first_rows,
        *_run_boundary_match_lengths(index),
    )
    run_table = np.stack(
        run_columns,
        axis=1,
        dtype=np.min_scalar_type(-index.row_bounds[-1] - 1),
        casting="same_kind",
    )

    sizes = np.diff(index.bounds) - 1
    longest_first = np.argsort(-sizes)
    rows = index.terminator_rows[longest_first]
    positions = index.bounds[1:][longest_first] - 1
    lcp_above = lcp_below = np.zeros(len(rows), np.int32)
    match_lengths = np.zeros(len(index.text), np.int32)
    for n_active in np.searchsorted(
        -sizes[longest_first], -np.arange(sizes.max(initial=0))
    ).tolist():
        rows = rows[:n_active]
        positions = positions[:n_active] - 1
        first_row, last_row, lf_shift, boundary_lcp_above, boundary_lcp_below = (
            run_table.take(get_run_ids(rows), axis=0).T
        )
        lcp_above = np.where(
            rows > first_row, lcp_above[:n_active] + 1, boundary_lcp_above
        )
        lcp_below = np.where(
            rows < last_row, lcp_below[:n_active] + 1, boundary_lcp_below
        )
        rows = rows + lf_shift
        match_lengths[positions] = np.maximum(lcp_above, lcp_below)
    return match_lengths


def _run_boundary_match_lengths(index: RunLengthIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP of each run's first row with the row above, and its last row with the row below, after LF mapping.

    Those neighbours come from the nearest runs of the same symbol, so the LCPs are computed from the sampled suffixes.
    """
    symbol_order = np.argsort(index.symbols, kind="stable")
    symbols = index.symbols[symbol_order]
    pair_starts = np.flatnonzero(
        (symbols[1:] == symbols[:-1]) & (symbols[1:] != _TERMINATOR)
    )
    prev_runs = symbol_order[pair_starts]
    next_runs = symbol_order[pair_starts + 1]
    lcp_above, lcp_below = np.zeros((2, len(symbols)), np.int64)
    lcp_above[next_runs] = lcp_below[prev_runs] = 1 + _common_prefix_lengths(
        index, index.last_samples[prev_runs], index.first_samples[next_runs]
    )
    return lcp_above, lcp_below


def _common_prefix_lengths(
    index: RunLengthIndex, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each suffix pair, comparing eight bytes at a time."""
    words = sliding_uint64(index.text).copy()
    suffix_lengths = np.repeat(index.bounds[1:] - 1, np.diff(index.bounds)) - np.arange(
        len(words)
    )
    max_lengths = np.minimum(suffix_lengths[left], suffix_lengths[right])
    lcp = np.empty_like(max_lengths)
    active_pairs = np.arange(len(max_lengths))
    offset = 0
    while len(active_pairs):
        diff_bits = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        trailing_zeros = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits)
        lcp[active_pairs] = offset + (trailing_zeros >> 3).astype(np.int64)
        offset += 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (offset < max_lengths[active_pairs])
        ]
    return np.minimum(lcp, max_lengths)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. Terminators are ranked by position."""
    size, mask = len(symbols), MAX_SYMBOLS - 1
    padded = np.concatenate((symbols, np.zeros(_INITIAL_DEPTH, np.int64)))
    keys = np.zeros(size, np.int64)
    is_unterminated = np.ones(size, bool)
    for offset in range(_INITIAL_DEPTH):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size] * is_unterminated
        is_unterminated &= padded[offset : offset + size] != _TERMINATOR

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    slots = positions = np.arange(size)
    depth = _INITIAL_DEPTH
    while len(slots):
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        suffix_array[slots] = positions = keys & mask
        keys >>= _POSITION_BITS
        is_group_start = np.ones(len(slots) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        if depth == _INITIAL_DEPTH:
            # A suffix that has reached its terminator needs no further sorting: its position breaks any tie.
            is_group_start[:-1] |= ~is_unterminated.take(positions)
        ranks[positions] = np.maximum.accumulate(slots * is_group_start[:-1]).astype(
            np.int32
        )
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots.take(tied)
        positions = positions.take(tied)
        keys = ranks.take(positions).astype(np.int64) << _POSITION_BITS | ranks[
            depth:
        ].take(positions)
        depth *= 2
    return suffix_array
