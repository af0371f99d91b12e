"""Ragged arrays, stored as a flat array of values and an array of sizes so that operations can be vectorised."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def get_sizes(lists: Iterable) -> np.ndarray:
    return np.fromiter(map(len, lists), np.int64)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each list of integers. Empty lists sum to 0."""
    sums = np.zeros(len(sizes), np.int64)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][non_empty], dtype=np.int64
    )
    return sums


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return the slices between consecutive ``offsets`` as an Arrow binary array, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode(values: pa.Array) -> tuple[list, np.ndarray]:
    """Return the distinct values as Python objects, and the dictionary index of each input value."""
    encoded = values.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an ``array<int>`` column from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), values.astype(np.int32, copy=False)
    )


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list sizes of an array column. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``limit`` bytes or elements of ``column``, plus one row."""
    for batch in filter(len, batches):
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        chunk_ids = (
            sizes_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy())[:-1]
            // limit
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)
