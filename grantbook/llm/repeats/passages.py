"""Executor-side functions that extract passages from texts, bucket them, and classify their windows.

A passage is a substring (``bytes``) at offset ``start`` of the text identified by ``doc_id`` and ``text_hash``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantbook.llm.arrays import (
    get_bytes_and_offsets,
    concat_ranges,
    find_runs,
    slice_by_size,
)
from grantbook.llm.repeats.routing import SizeLimits, substring_hashes
from grantbook.llm.repeats.suffix_array import find_first_occurrences

PASSAGE_SCHEMA = "doc_id long, text_hash long, route long, start int, bytes binary"
CLASSIFIED_PASSAGE_SCHEMA = f"{PASSAGE_SCHEMA}, verdict tinyint"

# Within the passages being compared, a window is a first occurrence (FIRST), a duplicate within its own
# document (ECHO), or a duplicate of a window in a document with a smaller id (REPEAT).
FIRST, ECHO, REPEAT = 1, 2, 3


def cut_out(
    length: int, sizes: SizeLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the passages listed in each text's ``stretches`` column."""
    for texts in _split_batches(batches, sizes.bucket_bytes):
        data, offsets = get_bytes_and_offsets(texts["bytes"])
        spans = texts["stretches"].flatten()
        row_indices = np.repeat(
            np.arange(len(texts)), texts["stretches"].value_lengths()
        )
        starts = offsets[row_indices] + spans.field("start").to_numpy()
        # Texts with colliding surrogate keys also get each other's spans, which may be out of bounds.
        n_bytes = np.clip(
            offsets[row_indices + 1] - starts,
            0,
            spans.field("n_windows").to_numpy() + length - 1,
        )
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"].take(row_indices),
                "text_hash": texts["text_hash"].take(row_indices),
                "route": spans.field("route"),
                "start": spans.field("start"),
                "bytes": _extract_substrings(data, starts, n_bytes),
            }
        ).filter(n_bytes >= length)


def deal(
    length: int, n_buckets: int, sizes: SizeLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group passages into buckets by route. Unrouted passages are split into windows and bucketed by window hash."""
    for batch in batches:
        has_route = batch["route"].is_valid()
        routed = batch.filter(has_route)
        yield _group_by_bucket(routed, routed["route"].to_numpy() % n_buckets)
        for passages in _split_batches(
            [batch.filter(pc.invert(has_route))], max(1, sizes.bucket_bytes // length)
        ):
            data, offsets = get_bytes_and_offsets(passages["bytes"])
            starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
            windows = _slice_passages(passages, starts, np.full(len(starts), length))
            yield _group_by_bucket(
                windows,
                (substring_hashes(data, length)[starts] % n_buckets).astype(np.int64),
            )


def classify_windows(
    passages: pa.RecordBatch, length: int, sizes: SizeLimits
) -> pa.RecordBatch:
    """Label each window FIRST, ECHO or REPEAT, and split the passages into runs with the same ``verdict``."""
    passages = passages.sort_by("doc_id")
    data, offsets = get_bytes_and_offsets(passages["bytes"])
    first_seen = find_first_occurrences(data, offsets, length, sizes.shard_bytes)
    doc_offsets = np.append(
        offsets[find_runs(passages["doc_id"].to_numpy())[0]], len(data)
    ).astype(np.int32)

    labels = np.full(len(data), FIRST, dtype=np.int8)
    labels[first_seen < np.arange(len(data), dtype=np.int32)] = ECHO
    labels[first_seen < np.repeat(doc_offsets[:-1], np.diff(doc_offsets))] = REPEAT
    in_odd_passage = np.repeat(np.arange(len(passages)) % 2 == 1, np.diff(offsets))
    starts, n_windows = find_runs(labels, first_seen < 0, in_odd_passage)
    starts, n_windows = (
        starts[first_seen[starts] >= 0],
        n_windows[first_seen[starts] >= 0],
    )
    return _slice_passages(passages, starts, n_windows + length - 1).append_column(
        "verdict", pa.array(labels[starts])
    )


def judge_neighbours(
    length: int, sizes: SizeLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Classify windows within each bucket-sized chunk of passages, in input order."""
    return (
        classify_windows(passages, length, sizes)
        for passages in _split_batches(batches, sizes.bucket_bytes)
    )


def find_repeats_in_bucket(
    bucket: pa.Table, length: int, sizes: SizeLimits
) -> pa.Table:
    """Return the runs of windows in one bucket that duplicate an earlier document."""
    classified = classify_windows(
        pa.RecordBatch.from_struct_array(bucket["passages"].combine_chunks().flatten()),
        length,
        sizes,
    )
    return pa.table(classified.filter(pc.equal(classified["verdict"], REPEAT)))


def _split_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(get_bytes_and_offsets(batch["bytes"])[1], n_bytes)
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, n_bytes: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(starts.tolist(), (starts + n_bytes).tolist())
        ],
        pa.binary(),
    )


def _slice_passages(
    passages: pa.RecordBatch, starts: np.ndarray, n_bytes: np.ndarray
) -> pa.RecordBatch:
    """Extract sub-passages, where ``starts`` are offsets into the concatenated bytes of ``passages``."""
    data, offsets = get_bytes_and_offsets(passages["bytes"])
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    starts_in_text = (
        passages["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
    )
    return (
        passages.select(["doc_id", "text_hash", "route"])
        .take(row_indices)
        .append_column("start", pa.array(starts_in_text, pa.int32()))
        .append_column("bytes", _extract_substrings(data, starts, n_bytes))
    )


def _group_by_bucket(passages: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(buckets)
    starts, _ = find_runs(buckets[order])
    grouped = pa.ListArray.from_arrays(
        np.append(starts, len(order)), passages.take(order).to_struct_array()
    )
    return pa.record_batch({"bucket": buckets[order[starts]], "passages": grouped})
