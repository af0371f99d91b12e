"""Batched shuffle for large numbers of small records.

A Spark row costs about 30 bytes, several times the size of a word of text. Records with the same source and destination
group are therefore batched into one compressed row. With too many destinations, each batch would hold just one
record, so the shuffle instead runs in two stages, each with a fan-out of about the square root of the group count.
"""

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, floor

MAX_FAN_OUT = 8192
MAX_GROUPS_PER_TASK = 8
SCHEMA = "receiver bigint, sender bigint, n_records bigint, records binary"

_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["receiver", "sender", "n_records"], pa.int64())
    | {"records": pa.binary()}
)
_OFFSET = np.dtype("<u2")


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array of ``dtype`` from one array per field."""
    return np.asarray(np.rec.fromarrays(fields, dtype=dtype))


class RecordRouter:
    """Routes records between groups with ids in ``range(n_groups)``.

    Groups are divided into contiguous id ranges, with one group per range when the group count is small. A batch is
    addressed to a destination range in the first stage and from a source range in the second. Each record stores
    its group's offset within that range.
    """

    def __init__(self, n_groups: int, min_tasks: int):
        self._district = 1 if n_groups <= MAX_FAN_OUT else math.isqrt(n_groups)
        self._tasks = min(
            n_groups, max(min_tasks, math.ceil(n_groups / MAX_GROUPS_PER_TASK))
        )

    def grouped(self, df: DataFrame, group_col: str) -> GroupedData:
        """Group rows by ``group_col``, assigning groups round-robin to tasks. Task count scales with group count."""
        return (
            df.withColumn(group_col, col(group_col).cast("int"))
            .repartitionById(self._tasks, group_col)
            .groupBy(group_col)
        )

    def send(self, records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
        """Serialize records into batches addressed to their ``receivers``. Runs on executors."""
        offsets = receivers % self._district
        return _serialize_records(
            records.view(np.uint8).reshape(len(records), records.itemsize),
            offsets,
            receivers - offsets,
            sender,
        )

    def deliver(self, batches: DataFrame) -> GroupedData:
        """Shuffle serialized batches and group them by ``receiver``."""
        if self._district > 1:
            routes = batches.withColumn("origin", floor(col("sender") / self._district))
            routes = routes.repartition(self._tasks, "receiver", "origin").groupBy(
                "receiver", "origin"
            )
            batches = routes.applyInArrow(lambda route: self._rewrap(route), SCHEMA)
        return self.grouped(batches, "receiver")

    @staticmethod
    def receive(batches: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize shuffled batches and return the records and each record's sender. Runs on executors."""
        record_bytes, offsets, senders = _deserialize_records(batches)
        return np.frombuffer(record_bytes.tobytes(), dtype), senders + offsets

    def _rewrap(self, route: pa.Table) -> pa.Table:
        """Regroup the records sent between two id ranges from one batch per sender to one batch per receiver."""
        record_bytes, offsets, senders = _deserialize_records(route)
        sender_base = route["origin"][0].as_py() * self._district
        return _serialize_records(
            record_bytes,
            senders - sender_base,
            route["receiver"][0].as_py() + offsets,
            sender_base,
        )


def _serialize_records(
    record_bytes: np.ndarray, offsets: np.ndarray, receivers: np.ndarray, sender: int
) -> pa.Table:
    order = np.argsort(receivers, kind="stable")
    receiver_ids, starts, sizes = np.unique(
        receivers[order], return_index=True, return_counts=True
    )
    prefixed_records = np.hstack(
        [offsets.astype(_OFFSET)[:, None].view(np.uint8), record_bytes]
    )[order]
    # Transpose into byte planes so that high-order bytes and sorted values compress well.
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(batch.T.tobytes()) for batch in np.split(prefixed_records, starts)[1:]
    ]
    return pa.table(
        [receiver_ids.astype(np.int64), [sender] * len(payloads), sizes, payloads],
        schema=_ARROW_SCHEMA,
    )


def _deserialize_records(
    batches: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    sizes = batches["n_records"].to_numpy()
    byte_planes = [
        np.frombuffer(decompress(payload), np.uint8).reshape(-1, size)
        for payload, size in zip(batches["records"].to_pylist(), sizes, strict=True)
    ]
    offsets, record_bytes = np.split(
        np.hstack(byte_planes or [np.zeros((_OFFSET.itemsize, 0), np.uint8)]),
        [_OFFSET.itemsize],
    )
    offsets = np.frombuffer(offsets.T.tobytes(), _OFFSET).astype(np.int64)
    return record_bytes.T, offsets, np.repeat(batches["sender"].to_numpy(), sizes)
