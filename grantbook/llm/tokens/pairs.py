"""Classify adjacent symbol pairs as mergeable now, potentially mergeable later, or never mergeable."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise, product

import numpy as np

from grantbook.llm.tokens.merges import GAP, NO_MERGE, MergeTable

# Sentinel rank for a pair that has no rule but may become mergeable after neighbouring merges.
DEFERRED_MERGE = NO_MERGE - 1
_PROBE_RUN_LENGTH = 40

# Maps a symbol pair to its merge rank and merged symbol.
MergeRules = Mapping[tuple[int, int], tuple[int, int]]


class PairTable(MergeTable):
    """A merge table in which ``NO_MERGE`` means no token can span the pair, so a sequence can be split there.

    ``strides`` gives the number of symbols per token for symbols whose runs merge left to right, one token at
    a time, as spaces do when their pieces have equal rank. It is 0 for all other symbols.
    """

    def __init__(self, rules: MergeRules):
        prefixes, suffixes = (_collect_edge_symbols(rules, side) for side in (0, 1))
        spannable_pairs = (
            pair
            for left, right in rules
            for pair in product(suffixes[left], prefixes[right])
        )
        entries = dict.fromkeys(spannable_pairs, (DEFERRED_MERGE, GAP)) | dict(rules)
        super().__init__(entries)
        self.strides = np.zeros(
            2
            + max(
                (max(*pair, merged) for pair, (_, merged) in rules.items()), default=0
            ),
            np.int64,
        )
        for symbol in (left for left, right in rules if left == right):
            self.strides[symbol] = _compute_stride(symbol, entries)


def _collect_edge_symbols(rules: MergeRules, side: int) -> dict[int, set[int]]:
    """Map each rule's input symbols to all their possible prefix (0) or suffix (1) symbols, including themselves."""
    children = defaultdict(set)
    for pair, (_, merged) in rules.items():
        children[merged].add(pair[side])
    edge_symbols = {symbol: {symbol} for pair in rules for symbol in pair}
    for visited in edge_symbols.values():
        frontier = set(visited)
        while frontier := set().union(*map(children.__getitem__, frontier)) - visited:
            visited |= frontier
    return edge_symbols


def _compute_stride(symbol: int, entries: MergeRules) -> int:
    """Return the stride of ``symbol`` by simulating sequential BPE on a run of it.

    The stride is the first token's length if that exceeds 2 and the token completes before the rest of the run
    starts merging. Otherwise it is 0.
    """
    run = [symbol] * _PROBE_RUN_LENGTH
    sizes = [1] * _PROBE_RUN_LENGTH
    while sizes[-2:] == [1, 1]:
        if (run[0], run[1]) not in entries:
            return sizes[0] if sizes[0] > 2 and max(sizes[1:]) == 1 else 0
        _, pos = min(
            (entries.get(pair, (NO_MERGE,))[0], pos)
            for pos, pair in enumerate(pairwise(run))
        )
        run[pos : pos + 2], sizes[pos : pos + 2] = [
            entries[run[pos], run[pos + 1]][1]
        ], [sizes[pos] + sizes[pos + 1]]
    return 0
