"""Small helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into few consecutive runs of like size. None exceeds ``limit`` plus one item."""
    offsets = sizes_to_offsets(sizes)
    targets = np.linspace(0, offsets[-1], -(-offsets[-1] // limit), endpoint=False)
    cuts = np.unique([0, *np.searchsorted(offsets, targets), len(sizes)])
    return (slice(start, stop) for start, stop in pairwise(cuts.tolist()))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binaries without nulls, end to end, and the offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of a numeric array between consecutive offsets, each as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def find_positions(distinct: pa.Array, many: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Where each distinct value lies among many, or -1. Only the few are held in a hash table."""
    wanted_at = pc.index_in(many, distinct)
    positions = np.full(len(distinct), -1)
    positions[wanted_at.drop_null().to_numpy()] = np.flatnonzero(wanted_at.is_valid())
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column. The first row does."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts
