"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over the counts local to one task.

A byte is predicted as eight binary decisions, most significant bit first. Each *decision*, identified by its
bit prefix, has a tree that branches on the preceding bytes, most recent first. Every node computes a
Krichevsky-Trofimov (KT) estimate from its counts of zeros and ones, and mixes it with its children's probabilities:

    weighted(node) = (estimated(node) + product of weighted(child)) / 2,   or estimated(node) at a leaf.

A new bit's probability is thus a mixture of the estimates at all depths along its context, in which each node
weights its own estimate by how well it fits the training data relative to its children.

An *n-gram* is packed into an integer: the predicted byte in the low 8 bits, and the context above it with the
most recent byte in the most significant position.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from grantbook.llm.arrays import find_runs

# Branches (subtrees) rooted at this depth are weighted independently of each other.
BRANCH_DEPTH = 2

_LOG_GAMMA_TABLE_SIZE = 256
_LOG_GAMMA_OF_HALVES = np.array(
    [
        math.inf,
        *(math.lgamma(twice_x / 2) for twice_x in range(1, _LOG_GAMMA_TABLE_SIZE)),
    ]
)


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one depth, sorted by ``keys``, which pack the decision followed by the context.

    ``below`` is the log of the product of the children's weighted probabilities, or ``None`` for leaves.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None = None

    @cached_property
    def estimated(self) -> np.ndarray:
        """The KT log probability of all bits observed at each node."""
        log_numerator = _log_gamma(2 * self.zeros + 1) + _log_gamma(2 * self.ones + 1)
        return (
            log_numerator
            - _log_gamma(2 * (self.zeros + self.ones) + 2)
            - math.log(math.pi)
        )

    @cached_property
    def weighted(self) -> np.ndarray:
        return (
            self.estimated
            if self.below is None
            else np.logaddexp(self.estimated, self.below) - math.log(2)
        )

    def parents(self) -> tuple[TreeLevel, np.ndarray]:
        """Return the parent level and the index of each node's parent within it."""
        return _merged(self.keys >> 8, self.zeros, self.ones, self.weighted)

    def predict(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | None
    ) -> np.ndarray:
        """Return each bit's probability at its node, mixing the KT estimate with ``child_probs`` if given."""
        zeros, ones = self.zeros[nodes], self.ones[nodes]
        kt_probs = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return (
            kt_probs
            if child_probs is None
            else self._trust[nodes] * kt_probs + (1 - self._trust[nodes]) * child_probs
        )

    @cached_property
    def _trust(self) -> np.ndarray:
        return (1 + np.tanh((self.estimated - self.below) / 2)) / 2


class TopLevels:
    """The top two tree levels, shared by all branches. Their size is bounded by 255 decisions times 257 contexts."""

    def __init__(
        self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray
    ):
        dense_arrays = [
            np.zeros(2**16, dtype=values.dtype) for values in (zeros, ones, below)
        ]
        for dense_array, values in zip(dense_arrays, (zeros, ones, below)):
            dense_array[keys] = values
        self._first = TreeLevel(np.arange(2**16), *dense_arrays)
        self._roots, _ = self._first.parents()

    def predict(
        self, keys: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        return self._roots.predict(
            keys >> 8, bits, self._first.predict(keys, bits, child_probs)
        )


def compute_top_level_partials(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[TreeLevel]:
    """Yield partial aggregates for the depth-1 nodes. ``ngrams`` must be sorted and cover complete branches."""
    for level, *_ in _iter_leaf_levels(ngrams, counts, depth):
        for _ in range(depth - 1):
            level, _ = level.parents()
        yield level


def log10_probabilities(
    ngrams: np.ndarray,
    counts: np.ndarray,
    is_query: np.ndarray,
    depth: int,
    top_levels: TopLevels,
) -> np.ndarray:
    """Return log10 P(byte | context) for each query n-gram. ``ngrams`` must be sorted and cover complete branches."""
    log10_probs = np.zeros(len(ngrams))
    for level, nodes, order, bits in _iter_leaf_levels(ngrams, counts, depth):
        query_mask = is_query[order]
        nodes, bits = nodes[query_mask], bits[query_mask]
        probs = level.predict(nodes, bits, None)
        for _ in range(depth - BRANCH_DEPTH):
            level, parent_indices = level.parents()
            nodes = parent_indices[nodes]
            probs = level.predict(nodes, bits, probs)
        log10_probs[order[query_mask]] += np.log10(
            top_levels.predict(level.keys[nodes] >> 8, bits, probs)
        )
    return log10_probs[is_query]


def _iter_leaf_levels(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[TreeLevel, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per bit position, the leaf level and each n-gram's leaf index, input index and bit, in leaf order."""
    symbols = ngrams.astype(np.uint8)
    contexts = ngrams >> 8
    for bit_pos in reversed(range(8)):
        decisions = symbols >> 1 >> bit_pos | np.uint8(128 >> bit_pos)
        order = np.argsort(decisions, kind="stable")
        bits = symbols[order] >> bit_pos & 1 == 1
        ordered_counts = counts[order]
        keys = decisions[order].astype(np.int64) << 8 * depth | contexts[order]
        yield *_merged(keys, ordered_counts * ~bits, ordered_counts * bits), order, bits


def _merged(
    keys: np.ndarray, *value_arrays: np.ndarray
) -> tuple[TreeLevel, np.ndarray]:
    starts, lengths = find_runs(keys)
    level = TreeLevel(
        keys[starts], *(np.add.reduceat(values, starts) for values in value_arrays)
    )
    return level, np.repeat(np.arange(len(starts)), lengths)


def _log_gamma(twice_x: np.ndarray) -> np.ndarray:
    """Compute ``lgamma(twice_x / 2)`` by table lookup, or by Stirling's series where it is exact up to rounding."""
    values = _LOG_GAMMA_OF_HALVES.take(twice_x, mode="clip")
    large_indices = np.flatnonzero(twice_x >= _LOG_GAMMA_TABLE_SIZE)
    x = twice_x[large_indices] / 2
    values[large_indices] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return values
