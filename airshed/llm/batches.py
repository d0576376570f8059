"""Arrow and NumPy helpers for vectorised, memory-bounded processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

MIB = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each ``n`` in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose weight, excluding the last item, is below ``limit``."""
    _, starts = np.unique(lengths_to_offsets(weights)[:-1] // limit, return_index=True)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup record batches of any size into tables of about ``target_bytes``."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        rows_per_slice = max(
            1, batch.num_rows * target_bytes // (16 * batch.nbytes + 1)
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
                # Arrow's pool would otherwise retain freed memory, on top of what NumPy uses.
                pa.default_memory_pool().release_unused()
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def gather_and_concat(entries: pa.ListArray, index_lists: pa.ListArray) -> pa.ListArray:
    """For each list of indices, gather those entries and concatenate their values."""
    gathered = entries.take(index_lists.flatten())
    offsets = lengths_to_offsets(get_list_lengths(gathered))[
        lengths_to_offsets(get_list_lengths(index_lists))
    ]
    return to_list_array(gathered.flatten(), offsets)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded))
