"""Assign routing keys that colocate candidate duplicates, avoiding an all-pairs merge of shards.

A window's *anchor* is its minimizer: the minimum hash over its substrings of about half its length, as in
winnowing (Schleimer et al., 2003). Identical windows have the same anchor, and adjacent windows usually do
too, so a *piece* (a run of windows with the same anchor) represents about a dozen windows.

- A piece whose anchor occurs in no other document cannot be a cross-document duplicate and is dropped.
- Pieces with the same anchor get the same *route*, a partition key derived from the anchor's first occurrence.
  The pieces of a duplicated passage therefore share a route and are shuffled as a single passage.
- An anchor with very many pieces is *hot* (``is_crowded``). Its pieces get no route and are deduplicated locally first.

Hashes are only used to colocate passages. A collision adds work but cannot change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grantbook.llm.arrays import (
    to_binary_array,
    flag_key_changes,
    get_bytes_and_offsets,
    find_runs,
    slice_by_size,
)
from grantbook.llm.frames import spread
from grantbook.llm.repeats.suffix_array import sliding_view

_PIECE_DTYPE = np.dtype(
    [
        ("anchor", "u4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("n_windows", "i2"),
        ("is_crowded", "?"),
    ]
)
_ROUTED_SCHEMA = "doc_id long, start int, n_windows int, route long"

# Approximate maximum number of windows per piece or passage, and the bytes of text covered by one route.
_MAX_RUN_LENGTH = 4096
_ROUTE_BYTES = 1024
_HASH_CHUNK_SIZE = 8 * _MAX_RUN_LENGTH
# 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SizeLimits:
    """Partitioning limits that bound memory use per task. They never affect the result."""

    # Bytes of text covered by one suffix array.
    shard_bytes: int = 2**18
    # Bytes a task processes at a time; shards within a bucket are merged with each other.
    bucket_bytes: int = 2**21
    # Maximum bytes of text per task, applied when the session's shuffle partitions would be larger.
    task_bytes: int = 2**27
    # An anchor is hot if its piece count exceeds ``crowd_in_batch`` in one batch of texts or ``crowd`` overall.
    crowd_in_batch: int = 64
    crowd: int = 2048


def route_passages(texts: DataFrame, length: int, sizes: SizeLimits) -> DataFrame:
    """Return the spans of ``texts`` (``doc_id``, ``bytes``) whose windows may also occur in another document.

    Each row has ``doc_id``, ``start``, ``n_windows`` and a ``route``, which is null if its anchors are hot.
    Pieces are shuffled as one packed array per batch and bucket; the texts themselves are not shuffled.
    """
    text_bytes = texts.selectExpr("coalesce(sum(length(bytes)), 0)").first()[0]
    n_buckets = text_bytes // (4 * sizes.bucket_bytes) + 1

    def assign_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _route_bucket(batches, sizes)

    pieces = texts.mapInArrow(
        partial(_partition_pieces, length, n_buckets, sizes),
        "bucket long, pieces binary",
    )
    n_tasks = text_bytes // sizes.task_bytes
    routed = (
        spread(pieces, n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(assign_routes, _ROUTED_SCHEMA)
    )
    sorted_pieces = spread(routed, n_tasks, "doc_id").sortWithinPartitions(
        "doc_id", "start"
    )
    return sorted_pieces.mapInArrow(
        partial(map, _merge_adjacent_pieces), _ROUTED_SCHEMA
    )


def substring_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every ``length``-byte substring of ``text``."""
    words = sliding_view(
        np.concatenate([text, np.zeros(8, dtype=np.uint8)]), "<u8"
    ) << 8 * max(0, 8 - length)
    hashes = np.zeros(max(0, len(text) - length + 1), dtype=np.uint64)
    for offset in [*range(0, length - 8, 8), max(0, length - 8)]:
        hashes = _mix_hash_bits(hashes ^ words[offset : offset + len(hashes)])
    return hashes


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values.view(np.uint64) * _HASH_MULTIPLIER
    return values ^ values >> 32


def _compute_anchors(text: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of each window in ``text`` using a sliding minimum whose width doubles each pass."""
    anchor_bytes = max(1, (length - 1) // 2)
    min_hashes = substring_hashes(text, anchor_bytes)
    width = 1
    target_width = length - anchor_bytes + 1
    while step := min(width, target_width - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def _split_into_pieces(
    texts: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into pieces and return them with their 64-bit anchors. Each text must have at least one window."""
    data, offsets = get_bytes_and_offsets(texts["bytes"])
    window_ends = offsets[1:] - length + 1
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[offsets] = is_boundary[window_ends] = is_boundary[::_MAX_RUN_LENGTH] = (
        True
    )
    chunks = []
    for base in range(0, window_ends[-1], _HASH_CHUNK_SIZE):
        anchors = _compute_anchors(
            data[base : base + _HASH_CHUNK_SIZE + length - 1], length
        )
        starts = np.flatnonzero(
            flag_key_changes(anchors) | is_boundary[base : base + len(anchors)]
        )
        chunks.append((starts + base, anchors[starts]))
    starts, anchors = map(np.concatenate, zip(*chunks))
    anchors = _mix_hash_bits(anchors)
    row_indices = np.searchsorted(offsets, starts, side="right") - 1

    pieces = np.zeros(len(starts), dtype=_PIECE_DTYPE)
    pieces["anchor"], pieces["doc_id"] = (
        anchors,
        texts["doc_id"].to_numpy()[row_indices],
    )
    pieces["start"], pieces["n_windows"] = starts - offsets[row_indices], np.diff(
        starts, append=window_ends[-1]
    )
    within_one_text = np.flatnonzero(starts < window_ends[row_indices])
    return pieces.take(within_one_text), anchors[within_one_text]


def _partition_pieces(
    length: int, n_buckets: int, sizes: SizeLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            get_bytes_and_offsets(batch["bytes"])[1], 2 * sizes.bucket_bytes
        ):
            pieces, anchors = _split_into_pieces(batch[chunk], length)
            order = np.argsort(anchors)
            starts, counts = find_runs(anchors[order])
            is_hot = np.repeat(counts > sizes.crowd_in_batch, counts)
            pieces["is_crowded"][order] = is_hot
            # Send one piece to the anchor's own bucket to flag it as hot. Salt the rest to avoid skew.
            is_hot[starts] = False
            anchors[order[is_hot]] += _mix_hash_bits(order[is_hot])

            buckets = ((anchors >> 32) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            starts, _ = find_runs(buckets[order])
            packed = to_binary_array(
                pieces.take(order), np.append(starts, len(order))
            ).cast(pa.binary())
            yield pa.record_batch(
                {"bucket": buckets[order[starts]].astype(np.int64), "pieces": packed}
            )


def _route_bucket(
    batches: Iterator[pa.RecordBatch], sizes: SizeLimits
) -> Iterator[pa.RecordBatch]:
    """Assign routes to one bucket's pieces. Hot anchors are streamed through, buffering only one piece each."""
    buffered = np.empty(0, dtype=_PIECE_DTYPE)
    for incoming in _buffer_pieces(batches, sizes.bucket_bytes):
        buffered = np.concatenate([buffered.view(np.uint8), *incoming]).view(
            _PIECE_DTYPE
        )
        buffered = buffered.take(np.argsort(buffered["anchor"]))
        starts, counts = find_runs(buffered["anchor"])
        is_hot = np.logical_or.reduceat(buffered["is_crowded"], starts) | (
            counts > sizes.crowd
        )
        buffered["is_crowded"] = flush_mask = np.repeat(is_hot, counts)
        flush_mask[starts] = False
        yield _to_routed_batch(
            buffered.compress(flush_mask), np.zeros(flush_mask.sum(), dtype=np.uint64)
        )
        buffered = buffered.compress(~flush_mask)

    starts, counts = find_runs(buffered["anchor"])
    first_doc = np.repeat(np.minimum.reduceat(buffered["doc_id"], starts), counts)
    is_later_doc = buffered["doc_id"] > first_doc
    first_start = np.minimum.reduceat(
        np.where(is_later_doc, np.iinfo(np.int32).max, buffered["start"]), starts
    )
    routes = _mix_hash_bits(
        _mix_hash_bits(first_doc)
        + np.repeat(first_start // _ROUTE_BYTES, counts).astype(np.uint64)
    )
    is_candidate = (
        np.repeat(np.logical_or.reduceat(is_later_doc, starts), counts)
        | buffered["is_crowded"]
    )
    yield _to_routed_batch(buffered.compress(is_candidate), routes[is_candidate])


def _buffer_pieces(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[list[np.ndarray]]:
    """Buffer packed pieces until they reach ``min_bytes``, since each batch holds very few in a large corpus."""
    buffer = []
    for batch in batches:
        buffer.append(get_bytes_and_offsets(batch["pieces"])[0])
        if sum(map(len, buffer)) >= min_bytes:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _to_routed_batch(pieces: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].copy(),
            "start": pieces["start"].copy(),
            "n_windows": pieces["n_windows"].astype(np.int32),
            "route": pa.array(
                (routes >> 1).astype(np.int64), mask=pieces["is_crowded"].copy()
            ),
        }
    )


def _merge_adjacent_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent pieces with the same route into one passage. The input must be sorted."""
    starts = pieces["start"].to_numpy()
    ends = starts + pieces["n_windows"].to_numpy()
    is_first = flag_key_changes(
        pieces["doc_id"].to_numpy(),
        pieces["route"].fill_null(-1).to_numpy(),
        starts // _MAX_RUN_LENGTH,
    )
    is_first[1:] |= starts[1:] > ends[:-1]
    first_indices = np.flatnonzero(is_first)
    n_windows = pa.array(
        np.maximum.reduceat(ends, first_indices) - starts[first_indices]
    )
    return pieces.take(first_indices).set_column(
        pieces.schema.get_field_index("n_windows"), "n_windows", n_windows
    )
