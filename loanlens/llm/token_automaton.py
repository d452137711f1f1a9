"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts
from a single state with a self-loop for every byte, then applies each merge of ``left`` and ``right`` in order:

- add a transition on the merged token parallel to every path ``left, right``;
- redirect transitions on ``left`` to a copy of their target state that has no transition on ``right``.

All transitions on a token share one target state, and most states accept most tokens. The transition table therefore
stores one target per token and, for each state, the ranges of tokens that have no transition (gaps).
"""

from array import array
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from loanlens.llm.arrays import BitVector, sizes_to_offsets

START_STATE = 0
NONE = -1

type Merge = tuple[int, int, int]


class _LabelTrie:
    """Trie for longest-prefix matching of token labels. Nodes are in level order, so child lookup is a rank query."""

    def __init__(self, labels: Sequence[bytes], tokens: np.ndarray):
        data = np.frombuffer(b"".join(labels), np.uint8)
        offsets = sizes_to_offsets([len(label) for label in labels])
        # Maps each token to the longest proper prefix of its label that is also a token.
        self.shorter = np.full(len(labels), NONE, np.int32)
        edges = []
        longest_match = np.array([NONE], np.int32)
        nodes, depth = np.zeros(len(tokens), np.int64), 0
        while len(tokens):
            self.shorter[tokens] = longest_match[nodes]
            level_edges, edge_indices = np.unique_inverse(
                256 * nodes + data[offsets[tokens] + depth]
            )
            edges.append(level_edges)
            nodes = len(longest_match) + edge_indices
            depth = depth + 1
            longest_match = np.concatenate(
                (longest_match, longest_match[level_edges // 256])
            )
            is_terminal = offsets[tokens] + depth == offsets[tokens + 1]
            longest_match[nodes[is_terminal]] = tokens[is_terminal]
            tokens = tokens[~is_terminal]
            nodes = nodes[~is_terminal]
        self._edges = BitVector(np.concatenate(edges), 256 * len(longest_match))
        self._longest = longest_match

    def longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte position in a batch of words."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes = np.zeros(len(data), np.int64)
        starts, depth = np.arange(len(data)), 0
        while len(starts):
            edges = 256 * nodes[starts] + data[starts + depth]
            has_edge = self._edges.has(edges)
            starts, depth = starts[has_edge], depth + 1
            nodes[starts] = 1 + self._edges.rank(edges[has_edge])
            starts = starts[starts + depth < word_ends[starts]]
        return self._longest[nodes]


@dataclass(frozen=True)
class TokenAutomaton:
    """A BPE tokenization DFA, stored as token labels and a compressed transition table."""

    # Indexed by token id: bytes, byte length, transition table column and target state.
    labels: Sequence[bytes]
    sizes: np.ndarray
    columns: np.ndarray
    targets: np.ndarray
    # Alternating start and end indices of the ranges of missing transitions in the row-major table.
    gaps: np.ndarray
    trie: _LabelTrie

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each state and token pair, or ``NONE`` if there is no transition."""
        flat_indices = states * len(self.labels) + self.columns[tokens]
        return np.where(
            np.searchsorted(self.gaps, flat_indices, "right") & 1,
            NONE,
            self.targets[tokens],
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words, returning the token ids and their per-word offsets.

        The search is vectorized across words and tries longer tokens first. Every prefix of a word has a unique path
        through the DFA, so backtracking never reaches the same position by another path and the running time is linear.
        """
        candidates = self.trie.longest_labels(data, offsets)
        incoming_tokens = np.zeros(len(data) + 1, np.int32)
        on_path = np.zeros(len(data), bool)
        starts = offsets[:-1]
        positions = offsets[:-1]
        ends = offsets[1:]
        while len(active := np.flatnonzero(positions < ends)):
            starts = starts[active]
            positions = positions[active]
            ends = ends[active]
            prev_tokens = incoming_tokens[positions]
            tokens = candidates[positions]
            states = np.where(
                positions > starts, self.targets[prev_tokens], START_STATE
            )
            can_advance = (tokens != NONE) & (self.step(states, tokens) != NONE)

            positions -= (tokens == NONE) * self.sizes[prev_tokens]
            on_path[positions] = can_advance
            candidates[positions] = np.where(
                can_advance, tokens, self.trie.shorter[candidates[positions]]
            )
            positions += can_advance * self.sizes[tokens]
            incoming_tokens[positions[can_advance]] = tokens[can_advance]
        return candidates[on_path], sizes_to_offsets(on_path)[offsets]


def compile_merges(labels: Sequence[bytes], merges: Sequence[Merge]) -> TokenAutomaton:
    """Build the DFA from each token's bytes and the ``(left, right, merged)`` merge rules, given in priority order.

    Every byte must be a token, and each merge must create a new token from two existing ones, as in BPE training.
    """
    byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
    if len({labels[token] for token in byte_tokens}) != 256:
        raise ValueError("every byte must be a token")
    columns, merge_gaps = _arrange_columns(len(labels), byte_tokens, merges)

    targets = [START_STATE if len(label) == 1 else NONE for label in labels]
    gaps = {START_STATE: array("i")}
    shared_states = {START_STATE}
    for new_state, ((left, right, merged), gap) in enumerate(
        zip(merges, merge_gaps, strict=True), 1
    ):
        left_target = targets[left]
        if (
            NONE in (left_target, targets[right])
            or bisect_right(gaps[left_target], columns[right]) % 2
        ):
            continue
        targets[merged] = targets[right]
        shared_states.add(targets[right])
        # A state reached only through ``left`` becomes unreachable, so the new state can reuse its row.
        gaps[new_state] = (
            gaps[left_target][:]
            if left_target in shared_states
            else gaps.pop(left_target)
        )
        _add_gap(gaps[new_state], *gap)
        targets[left] = new_state

    return TokenAutomaton(
        labels=labels,
        sizes=np.array([len(label) for label in labels]),
        columns=np.array(columns),
        targets=np.array(targets),
        gaps=np.concatenate(
            [
                state * len(labels) + np.array(boundaries, np.int64)
                for state, boundaries in sorted(gaps.items())
            ]
        ),
        trie=_LabelTrie(labels, np.flatnonzero(np.array(targets) != NONE)),
    )


def _arrange_columns(
    n_tokens: int, byte_tokens: Sequence[int], merges: Sequence[Merge]
) -> tuple[list[int], list[tuple[int, int]]]:
    """Return each token's column and, for each merge, the column range where its new state has no transitions.

    A state with no transition on ``right`` never gains one on tokens that later merges derive from ``right`` as their
    left operand. Each token is followed by its descendants, most recent first, to keep those columns contiguous.
    """
    known_tokens = set(byte_tokens)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError("each merge must make a new token from earlier ones")
        known_tokens.add(merged)
    subtree_sizes = [1] * n_tokens
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]

    columns, next_column = [0] * n_tokens, 0
    for token in byte_tokens:
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
    gaps = []
    for left, right, merged in merges:
        gaps.append((columns[right], columns[right] + subtree_sizes[right]))
        subtree_sizes[left] -= subtree_sizes[merged]
        columns[merged] = columns[left] + subtree_sizes[left]
    return columns, gaps


def _add_gap(boundaries: array, start: int, end: int) -> None:
    low = bisect_right(boundaries, start - 1)
    high = bisect_right(boundaries, end)
    boundaries[low:high] = array(
        "i",
        [boundary for boundary, index in ((start, low), (end, high)) if index % 2 == 0],
    )
