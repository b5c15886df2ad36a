"""Count text units (code points, words or lines) and locate the end of the n-th one using cached chunk summaries.

Texts are split by content-defined chunking with a rolling Gear hash (Xia et al., 2016). A repeated passage is
therefore chunked the same way in every text, and its chunks are summarised only once. A summary stores a chunk's
internal boundary count and its first and last bytes, which is enough to combine it with adjacent chunks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from grantbook.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

# Takes the bytes before and after each position and returns a mask of the positions that are unit boundaries.
BoundaryPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

# A word includes its trailing whitespace, and a line includes its line feed.
UNIT_BOUNDARIES: dict[str, BoundaryPredicate] = {
    "code_point": lambda before, after: after & 0xC0 != 0x80,
    "word": lambda before, after: _IS_SPACE[before] & ~_IS_SPACE[after],
    "line": lambda before, after: before == ord("\n"),
}

_GEAR_TABLE = np.random.default_rng(0).integers(2**16, size=256, dtype=np.uint16)
_HASH_WINDOW_BYTES = 16
_LEAST_BYTES = 32
_USUAL_BYTES = 256
_MOST_BYTES = 2048
_SUMMARY_DTYPE = np.dtype(
    [("boundaries", "i4"), ("code_points", "i4"), ("first", "u1"), ("last", "u1")]
)


class SummaryCache:
    """Per-task cache of chunk summaries, cleared once the cached chunks exceed ``max_bytes``.

    Lookups compare the chunk's bytes as well as its hash, so a hash collision cannot change a split point.
    """

    def __init__(self, unit: str, max_bytes: int = 2**24):
        self.boundary = UNIT_BOUNDARIES[unit]
        self._max_bytes = max_bytes
        self.n_asked = self.n_summarised = 0
        self._forget()

    def summaries(self, chunks: pa.Array) -> np.ndarray:
        if self._n_bytes > self._max_bytes:
            self._forget()
        chunk_index = self._places
        indices = np.fromiter(
            (
                chunk_index.setdefault(chunk, len(chunk_index))
                for chunk in chunks.to_pylist()
            ),
            np.int64,
        )
        unique_indices, first_positions = np.unique(indices, return_index=True)
        new_chunks = chunks.take(
            first_positions[unique_indices >= len(self._summaries)]
        )
        self._summaries = np.concatenate(
            [self._summaries, _summarise_chunks(new_chunks, self.boundary)]
        )
        self._n_bytes += new_chunks.nbytes
        self.n_asked, self.n_summarised = self.n_asked + len(
            chunks
        ), self.n_summarised + len(new_chunks)
        return self._summaries[indices]

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._summaries, self._n_bytes = np.empty(0, dtype=_SUMMARY_DTYPE), 0


class ChunkedTexts:
    """A batch of UTF-8 texts, indexed by the cumulative unit count before each chunk."""

    def __init__(self, texts: pa.Array, cache: SummaryCache):
        self._data, self._offsets = get_bytes_and_offsets(texts)
        self._edges = find_chunk_offsets(self._data, self._offsets)
        self._boundary = cache.boundary
        summaries = cache.summaries(to_binary_array(self._data, self._edges))
        self._first_chunks = np.searchsorted(self._edges, self._offsets)
        # Whether a chunk starts a new unit is the only property that depends on the previous chunk.
        self._opens = np.append(
            self._boundary(np.roll(summaries["last"], 1), summaries["first"]), True
        )
        self._opens[self._first_chunks] = True
        self._units_before = lengths_to_offsets(
            summaries["boundaries"] + self._opens[:-1]
        )
        self._code_points_before = lengths_to_offsets(summaries["code_points"])
        self.n_units = np.diff(self._units_before[self._first_chunks])

    def locate(self, n_units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte and code point lengths of each text's first ``n_units``, scanning one chunk per text."""
        n_bytes = np.diff(self._offsets)
        n_code_points = np.diff(self._code_points_before[self._first_chunks])
        text_idx = np.flatnonzero(n_units < self.n_units)
        next_unit = self._units_before[self._first_chunks[text_idx]] + n_units[text_idx]
        chunk_idx = np.searchsorted(self._units_before, next_unit, side="right") - 1

        lengths = np.diff(self._edges)[chunk_idx]
        data = self._data[concat_ranges(self._edges[chunk_idx], lengths)]
        starts = lengths_to_offsets(lengths)[:-1]
        is_unit_start = self._boundary(np.roll(data, 1), data)
        is_unit_start[starts] = self._opens[chunk_idx]
        unit_starts = np.flatnonzero(is_unit_start)
        split_points = unit_starts[
            np.searchsorted(unit_starts, starts)
            + next_unit
            - self._units_before[chunk_idx]
        ]

        char_offsets = lengths_to_offsets(UNIT_BOUNDARIES["code_point"](data, data))
        preceding_chars = (
            self._code_points_before[chunk_idx]
            - self._code_points_before[self._first_chunks[text_idx]]
        )
        n_bytes[text_idx] = (
            self._edges[chunk_idx] - self._offsets[text_idx] + split_points - starts
        )
        n_code_points[text_idx] = (
            preceding_chars + char_offsets[split_points] - char_offsets[starts]
        )
        return n_bytes, n_code_points


def find_chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk start offsets in ``data``, followed by the end offset. No chunk is empty or spans two texts."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _HASH_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    candidates = np.flatnonzero(hashes < 2**16 // _USUAL_BYTES) + 1
    candidates = candidates[
        candidates - offsets[np.searchsorted(offsets, candidates) - 1] >= _LEAST_BYTES
    ]
    boundaries = np.union1d(
        offsets, candidates[np.diff(candidates, prepend=0) >= _LEAST_BYTES]
    )
    n_chunks = -(-np.diff(boundaries) // _MOST_BYTES)
    starts = np.repeat(boundaries[:-1], n_chunks) + _MOST_BYTES * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return np.append(starts, len(data))


def _summarise_chunks(chunks: pa.Array, is_boundary: BoundaryPredicate) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(chunks)
    starts = offsets[:-1]
    summaries = np.empty(len(chunks), dtype=_SUMMARY_DTYPE)
    is_internal_boundary = is_boundary(np.roll(data, 1), data)
    is_internal_boundary[starts] = False
    summaries["boundaries"] = np.add.reduceat(
        is_internal_boundary, starts, dtype=np.int32
    )
    summaries["code_points"] = np.add.reduceat(
        UNIT_BOUNDARIES["code_point"](data, data), starts, dtype=np.int32
    )
    summaries["first"], summaries["last"] = data[starts], data[offsets[1:] - 1]
    return summaries
