"""Ragged array helpers for use inside tasks. Sequences are stored as one flat NumPy array plus their lengths."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flag_key_changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at index 0 and wherever any of the ``keys`` differs from its previous value."""
    changed = np.zeros(len(keys[0]), dtype=bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all ``keys`` are constant."""
    starts = np.flatnonzero(flag_key_changes(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def slice_by_size(offsets: np.ndarray, size: int) -> list[slice]:
    """Group the sequences into consecutive slices, each of at most ``size`` elements excluding its last sequence."""
    starts, lengths = find_runs(offsets[:-1] // size)
    return [
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array that has no nulls."""
    if not len(values):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, dtype=np.int64, count=len(values) + 1, offset=8 * values.offset
    )
    return (
        np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data``, of any dtype, at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, batch_bytes: int
) -> pa.Array:
    """Apply ``func`` to ``texts`` in batches of about ``batch_bytes`` to bound memory use."""
    batch_slices = slice_by_size(get_bytes_and_offsets(texts)[1], batch_bytes) or [
        slice(0, 0)
    ]
    return pa.concat_arrays([func(texts[batch_slice]) for batch_slice in batch_slices])
