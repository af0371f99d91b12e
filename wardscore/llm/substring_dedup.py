"""Exact substring deduplication using fixed-size anchor blocks.

Each document is split into non-overlapping blocks of half a window, called anchors. Every window contains a full
anchor, so any duplicate of that window contains the same words at some unknown offset. There are three stages:

1. **Index and probe.** Index the anchors by a short hash, then probe the index with every block-sized n-gram.
   Most probes miss, which rules those words out for about three shuffled bytes each.
2. **Extend.** Extend each hit and its anchor left and right into every possible full window. Windows are grouped
   by a digest of their words instead of compared pairwise, so the cost is linear in the number of copies of a
   passage, not quadratic. This also drops false positives caused by short-hash collisions.
3. **Merge.** Merge overlapping windows that duplicate an earlier one into maximal spans, and remove those spans.

Documents are shuffled once, into bounded-size chunks that all three stages read. The index is partitioned into as
many buckets as there are chunks. Each chunk deduplicates its keys before sending them, so a frequent passage cannot
skew a bucket.
"""

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardscore.llm import parcels
from wardscore.llm.frames import (
    cast_column,
    prefix_passthrough_columns,
    passthrough_name,
    restore_passthrough_columns,
)
from wardscore.llm.words import VERBATIM, rolling_hashes, mix64, hash_words
from wardscore.session import materialize

WINDOW = 20
CHUNK_BYTES = 8 << 20

_ROW_BYTES = 64
_NO_ID = np.iinfo(np.int64).max
# Sentinel sender for records that a chunk routes back to itself through the bucket with the same number.
_RESOLVED = -1

# "place" is a word's position within its chunk. (doc, start) is its position in the corpus and the sort key.
_PROBE_DTYPE = np.dtype([("tag", "u4"), ("anchored", "?"), ("repeated", "?")])
_HIT_DTYPE = np.dtype([("tag", "u4")])
_EXTENSION_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u4"), ("place", "u4"), ("doc", "i8"), ("start", "u4")]
)
_REPEAT_DTYPE = np.dtype(
    [("place", "u4"), ("leader", "u4"), ("doc", "i8"), ("start", "u4")]
)
_DIGEST_DTYPE = np.dtype([("high", "u8"), ("low", "u4"), ("route", "u4")])

_RESULT_SCHEMA = """
    n_words bigint, n_removed bigint,
    repeats array<struct<start: bigint, end: bigint, source_id: bigint, source_start: bigint>>
"""


def deduplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by id, then by
    start offset. Duplicates are detected on the input, so a removal never creates or hides one. Equality is based on
    a digest of more than 96 bits. ``chunk_bytes`` sets how much text a task holds at once and does not affect results.

    Returns every row with duplicate spans removed from its text, all other whitespace preserved, and these columns:

    * ``n_words``: the original word count;
    * ``n_removed``: the number of words removed;
    * ``repeats``: the maximal removed word spans, each with the earliest occurrence of its first window.

    Null text stays null and has no words. Null ids sort last. Rows that share an id are ordered by start offset
    only, so identical rows get identical results and are not deduplicated against each other; any number of them
    is distributed across tasks. Texts are never truncated. Empty input returns no rows. Other columns pass through
    unless an output column has the same name.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    df = prefix_passthrough_columns(
        docs,
        doc=coalesce(cast_column(id_col, "bigint"), lit(_NO_ID)),
        text=cast_column(text_col, "string"),
    )
    df = df.withColumns(
        {"text": cast_column("text", "binary"), passthrough_name(text_col): lit("")}
    )
    df, n_chunks = _assign_chunks(df, chunk_bytes)
    result_fields = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType([*df.drop("doc", "draw").schema, *result_fields])
    router = parcels.RecordRouter(
        n_chunks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    search = _AnchorSearch(window, n_chunks, router, to_arrow_schema(schema))

    def group_by_chunk() -> GroupedData:
        return router.grouped(
            df.withColumn("chunk", pmod("draw", lit(n_chunks))).drop("draw"), "chunk"
        )

    def apply_per_bucket(step: Callable, messages_df: DataFrame) -> DataFrame:
        return router.deliver(messages_df).applyInArrow(
            lambda messages: step(messages), parcels.SCHEMA
        )

    def apply_per_chunk(
        step: Callable, messages_df: DataFrame, output_schema: StructType | str
    ) -> DataFrame:
        cogrouped = group_by_chunk().cogroup(router.deliver(messages_df))
        return cogrouped.applyInArrow(
            lambda chunk_docs, messages: step(chunk_docs, messages), output_schema
        )

    hits_df = apply_per_bucket(
        search.look_up,
        group_by_chunk().applyInArrow(
            lambda chunk_docs: search.probe(chunk_docs), parcels.SCHEMA
        ),
    )
    duplicates_df = apply_per_bucket(
        search.confirm, apply_per_chunk(search.extend, hits_df, parcels.SCHEMA)
    )
    deduplicated_df = apply_per_chunk(search.cut, duplicates_df, schema)
    return restore_passthrough_columns(
        deduplicated_df.withColumn(
            passthrough_name(text_col), cast_column("text", "string")
        ),
        result_fields.names,
    )


def _assign_chunks(df: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Add the ``draw`` hash that assigns each row to a chunk, and return the DataFrame and the number of chunks.

    A content hash cannot separate identical rows. If they would skew a chunk, row ids are hashed instead, and the
    result is checkpointed so that every stage and task retry sees the same assignment.
    """
    df = df.withColumn("draw", xxhash64("doc", "text"))
    row_bytes = coalesce(length("text"), lit(0)) + _ROW_BYTES
    counts_df = df.groupBy("draw", row_bytes.alias("bytes")).count()
    total_bytes, max_duplicate_bytes = (
        counts_df.selectExpr("sum(count * bytes)", "max((count - 1) * bytes)")
        .fillna(0)
        .first()
    )
    if max_duplicate_bytes > chunk_bytes:
        df = materialize(df.withColumn("draw", xxhash64(monotonically_increasing_id())))
    return df, max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / chunk_bytes),
    )


class _DocumentChunk:
    """A chunk's documents, with words indexed consecutively in an order that is deterministic across task retries."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc", "ascending"), ("text", "ascending")])
        self.number = docs["chunk"][0].as_py()
        self.ids = self.docs["doc"].to_numpy()
        self.texts = self.docs["text"].to_pylist()
        self.lengths = np.array(
            [len(VERBATIM.bounds(text or b"")) for text in self.texts]
        )
        self.firsts = np.cumsum(self.lengths) - self.lengths

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each word within its own document."""
        return (
            np.arange(self.lengths.sum()) - np.repeat(self.firsts, self.lengths)
        ).astype(np.int32)

    def has_room(self, width: int) -> np.ndarray:
        """Return a mask of the positions where an n-gram of ``width`` words fits within the document."""
        return self.starts + width <= np.repeat(self.lengths, self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, positions, side="right") - 1

    def hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of all n-grams of ``width`` words."""
        word_hashes = np.concatenate(
            [hash_words(VERBATIM.split(text or b"")) for text in self.texts]
        )
        positions = np.flatnonzero(self.has_room(width))
        return positions, mix64(rolling_hashes(word_hashes, width)[positions])

    def digests(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return digests of the n-grams of ``width`` words at ``positions``, which must be in ascending order."""
        digests = bytearray()
        rows, splits = np.unique(self.rows_at(positions), return_index=True)
        for row, starts in zip(
            rows, np.split(self.starts[positions], splits)[1:], strict=True
        ):
            normalized = b" ".join(VERBATIM.split(self.texts[row]))
            bounds = VERBATIM.bounds(normalized)
            for start, end in zip(
                bounds[starts, 0].tolist(),
                bounds[starts + width - 1, 1].tolist(),
                strict=True,
            ):
                digests += xxhash.xxh3_128_digest(normalized[start:end])
        return np.frombuffer(digests, _DIGEST_DTYPE)


class _AnchorSearch:
    """The deduplication steps, which alternate between document chunks and index buckets."""

    def __init__(
        self,
        window: int,
        parts: int,
        router: parcels.RecordRouter,
        result_schema: pa.Schema,
    ):
        self.window = window
        self.block = (window + 1) // 2
        self.parts = parts
        self.post = router
        self.result_schema = result_schema

    def probe(self, docs: pa.Table) -> pa.Table:
        """Send the key of every block-sized n-gram to its bucket, flagging the anchors."""
        chunk = _DocumentChunk(docs)
        positions, keys = self._keys(chunk)
        unique_keys, counts = np.unique(keys, return_counts=True)
        is_anchor = np.zeros(len(unique_keys), bool)
        is_anchor[
            np.searchsorted(
                unique_keys, np.sort(keys[chunk.starts[positions] % self.block == 0])
            )
        ] = True
        probes = parcels.make_records(
            _PROBE_DTYPE, unique_keys.astype(np.uint32), is_anchor, counts > 1
        )
        return self.post.send(probes, unique_keys >> 32, chunk.number)

    def look_up(self, messages: pa.Table) -> pa.Table:
        """Send back to each chunk those of its keys that match an anchor and occur more than once."""
        probes, senders = self.post.receive(messages, _PROBE_DTYPE)
        _, key_indices, n_senders = np.unique(
            probes["tag"], return_inverse=True, return_counts=True
        )
        has_anchor = np.bincount(key_indices, probes["anchored"]) > 0
        is_hit = has_anchor[key_indices] & (
            (n_senders[key_indices] > 1) | probes["repeated"]
        )
        return self.post.send(
            parcels.make_records(_HIT_DTYPE, probes["tag"][is_hit]),
            senders[is_hit],
            messages["receiver"][0].as_py(),
        )

    def extend(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Extend hits to windows, sending only each window's first local occurrence (``leader``) for confirmation."""
        chunk = _DocumentChunk(docs)
        positions = self._windows_around(chunk, messages)
        digests = chunk.digests(positions, self.window)
        ids = chunk.ids[chunk.rows_at(positions)]
        starts = chunk.starts[positions]
        windows = parcels.make_records(
            _EXTENSION_DTYPE, digests["high"], digests["low"], positions, ids, starts
        )
        first_occurrences = windows[_find_first_occurrences(windows, "high", "low")]
        is_first = first_occurrences["place"] == positions
        local_duplicates = parcels.make_records(
            _REPEAT_DTYPE,
            positions,
            first_occurrences["place"],
            first_occurrences["doc"],
            first_occurrences["start"],
        )[~is_first]
        return pa.concat_tables(
            [
                self.post.send(
                    windows[is_first],
                    digests["route"][is_first] % self.parts,
                    chunk.number,
                ),
                self.post.send(
                    local_duplicates,
                    np.full(len(local_duplicates), chunk.number),
                    _RESOLVED,
                ),
            ]
        )

    def confirm(self, messages: pa.Table) -> pa.Table:
        """Resolve each duplicate window to its first occurrence, and forward chunk-local duplicates unchanged."""
        is_resolved = pc.field("sender") < 0
        local_duplicates, _ = self.post.receive(
            messages.filter(is_resolved), _REPEAT_DTYPE
        )
        windows, senders = self.post.receive(
            messages.filter(~is_resolved), _EXTENSION_DTYPE
        )
        first_indices = _find_first_occurrences(windows, "high", "low")
        is_duplicate = first_indices != np.arange(len(windows))
        positions = windows["place"][is_duplicate]
        sources = windows[first_indices[is_duplicate]]
        duplicates = parcels.make_records(
            _REPEAT_DTYPE, positions, positions, sources["doc"], sources["start"]
        )
        target_chunks = np.append(
            senders[is_duplicate],
            np.full(len(local_duplicates), messages["receiver"][0].as_py()),
        )
        return self.post.send(
            np.append(duplicates, local_duplicates),
            target_chunks,
            messages["receiver"][0].as_py(),
        )

    def cut(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge duplicate windows into maximal spans and remove them from the text."""
        chunk = _DocumentChunk(docs)
        positions, sources = self._repeated_windows(chunk, messages)
        rows = chunk.rows_at(positions)
        is_span_start = (np.diff(positions, prepend=0) > self.window) | (
            np.diff(rows, prepend=-1) != 0
        )
        starts = chunk.starts[positions[is_span_start]].astype(np.int64)
        ends = (
            chunk.starts[positions[np.roll(is_span_start, -1)]].astype(np.int64)
            + self.window
        )
        rows = rows[is_span_start]
        sources = sources[is_span_start]

        offsets = np.searchsorted(rows, np.arange(len(chunk.texts) + 1))
        texts = list(chunk.texts)
        for row in np.unique(rows):
            span_slice = slice(offsets[row], offsets[row + 1])
            texts[row] = VERBATIM.cut(
                texts[row], zip(starts[span_slice], ends[span_slice], strict=True)
            )
        spans = pa.StructArray.from_arrays(
            [
                starts,
                ends,
                pa.array(sources["doc"], mask=sources["doc"] == _NO_ID),
                sources["start"].astype(np.int64),
            ],
            ["start", "end", "source_id", "source_start"],
        )
        passthrough = chunk.docs.drop_columns(["doc", "text", "chunk"])
        return pa.table(
            {
                **dict(zip(passthrough.column_names, passthrough.columns, strict=True)),
                "text": pa.array(texts, pa.binary()),
                "n_words": chunk.lengths,
                "n_removed": np.bincount(rows, ends - starts, len(texts)).astype(
                    np.int64
                ),
                "repeats": pa.ListArray.from_arrays(offsets.astype(np.int32), spans),
            }
        ).cast(self.result_schema)

    def _keys(self, chunk: _DocumentChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return each block-sized n-gram's position and key: the bucket in the high 32 bits, a tag in the low 32."""
        positions, hashes = chunk.hashes(self.block)
        return positions, ((hashes >> 32) % self.parts) << 32 | hashes & 0xFFFFFFFF

    def _windows_around(self, chunk: _DocumentChunk, messages: pa.Table) -> np.ndarray:
        """Return the positions of the windows that start less than one block before a hit."""
        hits, buckets = self.post.receive(messages, _HIT_DTYPE)
        positions, keys = self._keys(chunk)
        is_hit = pc.is_in(keys, pa.array(buckets.astype(np.uint64) << 32 | hits["tag"]))
        positions = positions[is_hit.to_numpy(zero_copy_only=False)]
        is_candidate = np.zeros(len(chunk.starts), bool)
        for shift in range(self.block):
            is_candidate[positions[chunk.starts[positions] >= shift] - shift] = True
        return np.flatnonzero(is_candidate & chunk.has_room(self.window))

    def _repeated_windows(
        self, chunk: _DocumentChunk, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions of windows that duplicate an earlier one, and the first occurrence of each."""
        duplicates, _ = self.post.receive(messages, _REPEAT_DTYPE)
        duplicates = duplicates[np.argsort(duplicates["place"])]
        positions = duplicates["place"].astype(np.int64)
        sources = duplicates[_find_first_occurrences(duplicates, "leader")]
        is_after_source = (sources["doc"] != chunk.ids[chunk.rows_at(positions)]) | (
            sources["start"] != chunk.starts[positions]
        )
        return positions[is_after_source], sources[is_after_source]


def _find_first_occurrences(records: np.ndarray, *key_fields: str) -> np.ndarray:
    """For each record, return the index of the earliest record with the same values in ``key_fields``."""
    order = np.lexsort([records[field] for field in ("start", "doc", *key_fields)])
    is_group_start = np.zeros(len(records), bool)
    is_group_start[:1] = True
    for field in key_fields:
        values = records[field][order]
        is_group_start[1:] |= values[1:] != values[:-1]
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return first_indices
