"""BPE merge rules and the segment trees that apply them.

A sequence is encoded by repeatedly merging its lowest-ranked adjacent pair, leftmost on ties, until no rule
applies. Leaf ``i`` of a tree stores ``rank << 32 | i`` for the pair starting at position ``i``, and each
internal node stores the minimum of its children. The root thus identifies the next merge, which updates three
leaves, so encoding ``n`` symbols takes ``O(n log n)`` time however repetitive the input is.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from grantbook.llm.arrays import lengths_to_offsets, concat_ranges

NO_MERGE = 2**31 - 1
POSITION_MASK = 2**32 - 1
# Sentinel for a position with no symbol. It never merges.
GAP = -1

# Below this many trees, a scalar loop is faster than the vectorized version.
_MIN_FOREST_SIZE = 16
_FOREST_LEAVES = 2**16


class MergeTable:
    """Maps a symbol pair to its merge rank and merged symbol."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in rules], dtype=np.int64
        )
        # Lookup misses return index -1, which selects the trailing sentinel entry.
        self._ranks, self._results = np.array(
            [*rules.values(), (NO_MERGE, GAP)], dtype=np.int32
        ).T.copy()

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's rank and merged symbol, or ``NO_MERGE`` and ``GAP`` if it has no rule."""
        indices = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return self._ranks[indices].astype(np.int64), self._results[indices]

    def find_one(self, left: int, right: int) -> tuple[int, int]:
        return self._rules.get(left << 32 | right, (NO_MERGE, GAP))

    @cached_property
    def _rules(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._results.tolist()))
        )


def merge_sequences(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each sequence of a ragged array, returning the remaining symbols and the new lengths."""
    symbols = symbols.copy()
    offsets = lengths_to_offsets(lengths)
    # Each tree is wider than its sequence, so a GAP separates the two ends in the circular linked list.
    widths = 2 ** np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]).tolist():
        sequence_ids = np.flatnonzero(widths == width)
        n_trees = max(1, _FOREST_LEAVES // width)
        for batch in np.split(sequence_ids, range(n_trees, len(sequence_ids), n_trees)):
            positions = concat_ranges(offsets[batch], lengths[batch])
            valid_mask = np.arange(width) < lengths[batch, None]
            padded = np.full(valid_mask.shape, GAP, dtype=np.int32)
            padded[valid_mask] = symbols[positions]
            if len(padded) >= _MIN_FOREST_SIZE:
                padded = _merge_forest(padded, table)
            else:
                padded = np.array(
                    [_merge_tree(sequence, table) for sequence in padded.tolist()]
                )
            symbols[positions] = padded[valid_mask]
    is_symbol = symbols != GAP
    return symbols[is_symbol], np.diff(lengths_to_offsets(is_symbol)[offsets])


def _merge_tree(symbols: list[int], table: MergeTable) -> list[int]:
    """Encode one padded sequence in place, replacing the right symbol of each merged pair with ``GAP``."""
    width = len(symbols)
    next_pos = [*range(1, width), 0]
    prev_pos = [width - 1, *range(width - 1)]

    def compute_leaf(pos: int) -> int:
        return table.find_one(symbols[pos], symbols[next_pos[pos]])[0] << 32 | pos

    tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] >> 32 != NO_MERGE:
        left = tree[1] & POSITION_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = (
            table.find_one(symbols[left], symbols[right])[1],
            GAP,
        )
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for pos in (prev_pos[left], left, right):
            node, min_value = width + pos, compute_leaf(pos)
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1
    return symbols


def _merge_forest(padded: np.ndarray, table: MergeTable) -> np.ndarray:
    """Encode equal-width padded sequences in lockstep, as a vectorized version of :func:`_merge_tree`."""
    n_trees, width = padded.shape
    symbols = padded.ravel()
    positions = np.arange(padded.size).reshape(padded.shape)
    next_pos = np.roll(positions, -1, axis=1).ravel()
    prev_pos = np.roll(positions, 1, axis=1).ravel()

    def compute_leaves(pos: np.ndarray) -> np.ndarray:
        return table.find(symbols[pos], symbols[next_pos[pos]])[0] << 32 | pos

    levels = [compute_leaves(positions.ravel()).reshape(padded.shape)]
    while levels[0].shape[1] > 1:
        levels.insert(0, np.minimum(levels[0][:, 0::2], levels[0][:, 1::2]))
    nodes = np.hstack([levels[0], *levels]).ravel()
    tree_offsets = np.arange(n_trees) * 2 * width
    while len(tree_offsets := tree_offsets[nodes[tree_offsets + 1] >> 32 != NO_MERGE]):
        left = nodes[tree_offsets + 1] & POSITION_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = (
            table.find(symbols[left], symbols[right])[1],
            GAP,
        )
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for changed in (prev_pos[left], left, right):
            node = width + (changed & (width - 1))
            min_values = compute_leaves(changed)
            for _ in levels:
                flat_indices = tree_offsets + node
                nodes[flat_indices] = min_values
                min_values = np.minimum(min_values, nodes[flat_indices ^ 1])
                node >>= 1
    return symbols.reshape(padded.shape)
