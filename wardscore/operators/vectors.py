"""Conversions between ``array<double>`` columns and NumPy, and distributed aggregation of NumPy statistics."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

CHUNK_LENGTH = 1 << 16
MAX_COLLECTED_BYTES = 256 << 20
FAN_IN = 64
_CLIP_LIMIT = 1e100
_PARTIALS_SCHEMA = "chunk int, source int, sums binary"


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """View a non-empty column of equal-length arrays as a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of arrays."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def iter_row_blocks(
    num_rows: int, num_cols: int, block_size: int = 1 << 18
) -> Iterator[slice]:
    """Yield row slices that split a ``num_rows`` by ``num_cols`` matrix into blocks of about ``block_size`` values."""
    rows_per_block = max(block_size // max(num_cols, 1), 1)
    return (
        slice(start, start + rows_per_block)
        for start in range(0, num_rows, rows_per_block)
    )


def clip_extreme_values(rows: np.ndarray) -> np.ndarray:
    """Clip extreme values so that squaring them cannot overflow."""
    return np.clip(rows, -_CLIP_LIMIT, _CLIP_LIMIT)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    left = clip_extreme_values(left)
    right = clip_extreme_values(right)
    distances = left @ (-2 * right.T)
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def sum_over_rows(
    df: DataFrame,
    add_batch: Callable[[pa.RecordBatch, list[np.ndarray]], None],
    shapes: Sequence[tuple[int, ...]],
    max_collected_bytes: int = MAX_COLLECTED_BYTES,
) -> list[np.ndarray]:
    """Sum statistics of the given ``shapes`` over all rows, in one pass.

    Each task starts with zeroed accumulators, which ``add_batch`` updates in place for every batch. While the partial
    sums exceed ``max_collected_bytes`` in total, Spark tree-reduces them per chunk, ``FAN_IN`` at a time.
    Partial sums are always added in partition order, so results are bitwise reproducible.
    """
    length = sum(math.prod(shape) for shape in shapes)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(length)
        for batch in batches:
            add_batch(batch, _unflatten(acc, shapes))
        for chunk_id, start in enumerate(range(0, length, CHUNK_LENGTH)):
            yield _make_partial_batch(
                chunk_id,
                TaskContext.get().partitionId(),
                acc[start : start + CHUNK_LENGTH],
            )

    partials = df.mapInArrow(sum_partition, _PARTIALS_SCHEMA)
    num_sources = df.rdd.getNumPartitions()
    while num_sources > 1 and num_sources * length * 8 > max_collected_bytes:
        grouped = partials.selectExpr(
            "*", f"int(source DIV {FAN_IN}) AS target"
        ).groupBy("chunk", "target")
        partials = grouped.applyInArrow(_merge_partials, _PARTIALS_SCHEMA)
        num_sources = math.ceil(num_sources / FAN_IN)

    collected = partials.toArrow()
    total = np.zeros(length)
    chunk_ids = collected["chunk"].to_numpy()
    for row_idx in np.argsort(collected["source"].to_numpy(), kind="stable"):
        start = int(chunk_ids[row_idx]) * CHUNK_LENGTH
        total[start : start + CHUNK_LENGTH] += np.frombuffer(
            collected["sums"][row_idx].as_buffer()
        )
    return _unflatten(total, shapes)


def _unflatten(flat: np.ndarray, shapes: Sequence[tuple[int, ...]]) -> list[np.ndarray]:
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    return [
        view.reshape(shape)
        for view, shape in zip(np.split(flat, end_offsets[:-1]), shapes)
    ]


def _make_partial_batch(
    chunk_id: int, source_id: int, sums: np.ndarray
) -> pa.RecordBatch:
    columns = [
        pa.array([chunk_id], pa.int32()),
        pa.array([source_id], pa.int32()),
        pa.array([sums.tobytes()]),
    ]
    return pa.record_batch(columns, names=["chunk", "source", "sums"])


def _merge_partials(partials: pa.Table) -> pa.Table:
    sums = sum(
        np.frombuffer(partial.as_buffer())
        for partial in partials.sort_by("source")["sums"]
    )
    return pa.Table.from_batches(
        [
            _make_partial_batch(
                partials["chunk"][0].as_py(), partials["target"][0].as_py(), sums
            )
        ]
    )
