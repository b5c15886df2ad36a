"""Build per-shard suffix arrays and longest common prefix (LCP) arrays, and merge shards by binary search.

A *window* is the fixed-length substring starting at a given position. Identical windows are adjacent in
a suffix array, so suffixes only need to be sorted and compared up to the window length.
"""

from __future__ import annotations

import numpy as np

from grantbook.llm.arrays import concat_ranges, find_runs, slice_by_size

# Two ranks and a position must fit into one 63-bit sort key.
MAX_SHARD_BYTES = 2**21 - 1

_LANE_LENGTH = 32


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions of ``text``, sorted by at least the first ``depth`` bytes of each suffix.

    Uses prefix doubling from Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes that are still tied
    form a group, ranked by its last slot. Each pass sorts a group by the ranks of the suffixes that follow the
    shared prefix, doubling the sorted depth. Singleton groups are final and are skipped in later passes.
    """
    if len(text) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard may have {MAX_SHARD_BYTES} bytes, not {len(text)}")
    size, bits = len(text), len(text).bit_length()
    keys, sorted_depth = _pack_leading_symbols(text, 63 - bits)
    suffix_array = np.empty(size, dtype=np.int32)
    ranks = np.zeros(size + 1, dtype=np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        packed = keys << bits | suffixes
        packed.sort()
        suffix_array[slots] = suffixes = packed & (2**bits - 1)
        if sorted_depth >= depth:
            break
        starts, sizes = find_runs(packed >> bits)
        ranks[suffixes] = group_ranks = np.repeat(slots[starts] + sizes, sizes)
        is_unsorted = np.repeat(sizes > 1, sizes)
        slots = slots[is_unsorted]
        suffixes = suffixes[is_unsorted]
        keys = group_ranks[is_unsorted] << bits | ranks.take(
            suffixes + sorted_depth, mode="clip"
        )
        sorted_depth *= 2
    return suffix_array


def _pack_leading_symbols(text: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into ``bits`` using a compacted alphabet. Return the keys and symbols per key."""
    alphabet = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = max(1, int(alphabet[-1]).bit_length())
    n_symbols = bits // symbol_bits
    symbols = np.pad(alphabet[text], (0, n_symbols))
    keys = np.zeros(len(text), dtype=np.int64)
    for offset in range(n_symbols):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(text)]
    return keys, n_symbols


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` with its predecessor, capped at ``depth`` bytes.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP drops by at most one per suffix, so the
    comparison resumes from there. The text is split into short lanes that are processed in vectorised steps.
    """
    size = len(text)
    words = sliding_view(np.pad(text, (0, 8)), "<u8")
    predecessor_of = np.full(size, size, dtype=np.int32)
    predecessor_of[suffix_array[1:]] = suffix_array[:-1]
    lcp_by_position = np.zeros(size, dtype=np.int32)
    for step in range(min(_LANE_LENGTH, size)):
        suffixes = np.arange(step, size, _LANE_LENGTH)
        predecessors = predecessor_of[suffixes].astype(np.int64)
        prev_lcp = lcp_by_position[suffixes - 1]
        # Suffixes tied at full depth are unordered, so their LCP only carries over to the same pair shifted by one.
        can_reuse_lcp = (prev_lcp < depth) | (
            predecessor_of[suffixes - 1] + 1 == predecessors
        )
        lcp = np.maximum(prev_lcp - 1, 0) * can_reuse_lcp
        max_lcp = np.minimum(depth, size - np.maximum(suffixes, predecessors))
        lanes = np.flatnonzero(lcp < max_lcp)
        while len(lanes):
            n_matched = lcp[lanes]
            diff_bits = (
                words[suffixes[lanes] + n_matched]
                ^ words[predecessors[lanes] + n_matched]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lcp[lanes] = n_matched = n_matched + equal_bytes
            lanes = lanes[(equal_bytes == 8) & (n_matched < max_lcp[lanes])]
        lcp_by_position[suffixes] = np.minimum(lcp, max_lcp)
    return lcp_by_position[suffix_array]


def sliding_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of ``text`` whose element ``i`` is the ``dtype`` value starting at byte ``i``."""
    return np.ndarray(len(text) - np.dtype(dtype).itemsize + 1, dtype, text, strides=1)


class MergedSuffixArray:
    """Suffix array of the distinct windows across all shards of a text merged so far."""

    def __init__(self, text: np.ndarray, length: int):
        padded = np.pad(text, (0, length + 8))
        self._windows = sliding_view(padded, f"S{length}")
        self._words = sliding_view(padded, ">u8")
        self._bits_beyond_window = 8 * max(0, 8 - length)
        self._positions = np.empty(0, dtype=np.int32)
        self._heads = np.empty(0, dtype=np.uint64)

    def merge(self, positions: np.ndarray) -> np.ndarray:
        """Merge a shard's sorted distinct windows and return the position of each one's first occurrence.

        The binary search narrows the range using cached eight-byte prefixes, then compares full windows.
        """
        prefixes = self._words[positions] >> self._bits_beyond_window
        low = np.searchsorted(self._heads, prefixes, "left")
        high = np.searchsorted(self._heads, prefixes, "right")
        first_seen = positions.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            targets = self._windows[positions[active]]
            pivots = self._windows[self._positions[mid]]
            is_equal = targets == pivots
            is_greater = targets > pivots
            first_seen[active[is_equal]] = self._positions[mid[is_equal]]
            low[active[is_greater]] = mid[is_greater] + 1
            high[active[~is_greater]] = mid[~is_greater]
            active = active[~is_equal & (low[active] < high[active])]
        is_new = first_seen == positions
        self._positions = np.insert(self._positions, low[is_new], positions[is_new])
        self._heads = np.insert(self._heads, low[is_new], prefixes[is_new])
        return first_seen


def find_first_occurrences(
    text: np.ndarray, offsets: np.ndarray, length: int, shard_bytes: int
) -> np.ndarray:
    """For each position in ``text``, return the earliest position at which the same window starts.

    ``text`` holds concatenated passages delimited by ``offsets``. Windows that overrun their passage map to -1.
    """
    first_seen = np.full(len(text), -1, dtype=np.int32)
    merged = MergedSuffixArray(text, length)
    for passage_slice in slice_by_size(offsets, shard_bytes):
        bounds = offsets[passage_slice.start : passage_slice.stop + 1]
        base = int(bounds[0])
        shard = text[bounds[0] : bounds[-1]]
        suffix_array = build_suffix_array(shard, length)
        window_ids = np.cumsum(build_lcp_array(shard, suffix_array, length) < length)
        has_window = np.zeros(len(shard), dtype=bool)
        has_window[
            concat_ranges(
                bounds[:-1] - base, np.maximum(np.diff(bounds) - length + 1, 0)
            )
        ] = True
        is_valid = has_window[suffix_array]
        positions = suffix_array[is_valid] + base
        starts, sizes = find_runs(window_ids[is_valid])
        first_seen[positions] = np.repeat(
            merged.merge(np.minimum.reduceat(positions, starts)), sizes
        )
    return first_seen
