"""Format conversations for training and audit the result by parsing it back."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardscore.functions.sql import ident
from wardscore.llm.chat_template import (
    CONTENT,
    END,
    TURN,
    AttachmentTokenConfig,
    TranscriptBuilder,
    parse_turns,
    unescape,
)
from wardscore.llm.frames import cast_column, text_or_empty
from wardscore.llm.token_counts import TokenCounter
from wardscore.operators.joins import broadcast_if_small
from wardscore.operators.ordering import add_running_totals
from wardscore.session import materialize

SEGMENT_CHARS = 1 << 20
DEFAULT_EXPANSION = AttachmentTokenConfig()

_BATCH_ROWS = 32
_PLACEHOLDER_CHARS = 16
_SORT_COLUMNS = ("unnumbered", "turn", "role", "parts")
_SEGMENT_SCHEMA = """
    conv_id bigint, first_turn bigint, segment bigint, whole boolean, text string, n_turns bigint, n_tokens bigint,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<placeholder: string, type: string, uri: string, start: bigint, n_tokens: bigint>>
"""
_AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 binary, loss_chars bigint, loss_sha256 binary,
    formatted_chars bigint, n_tokens bigint, n_attachments bigint
"""


def text_parts(text_col: str) -> Column:
    """Wrap a plain text column in a single-element array of content parts. Null is treated as empty."""
    return array(
        struct(
            lit("text").alias("type"),
            make_valid_utf8(text_or_empty(text_col)).alias("text"),
        )
    )


def format_conversations(
    turns: DataFrame,
    vocabulary: Mapping[str, float],
    attachment_config: AttachmentTokenConfig = DEFAULT_EXPANSION,
    trained_roles: Iterable[str] = ("assistant",),
    parts_col: str = "parts",
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and content parts using :mod:`wardscore.llm.chat_template`.

    A part is a struct with a ``type`` and any of ``text``, ``uri``, ``width``, ``height``, ``seconds`` and ``pages``.
    Returns ``conv_id``, ``first_turn``, ``segment``, ``whole``, the formatted ``text``, ``n_turns``, ``n_tokens``
    (including attachment tokens), ``loss_spans``, and ``attachments`` in order of appearance.

    A conversation of up to ``segment_chars`` characters, measured before escaping, produces one row flagged ``whole``.
    Longer ones are distributed across tasks: they are split at turn boundaries into rows of about ``segment_chars``,
    ordered by ``segment``. Concatenating the segments gives exactly the unsplit text, including placeholder numbers.
    Turn numbers are used only for ordering.

    Null roles, texts and part arrays are treated as empty. A part with no type is text, and one with an unrecognised
    type is a one-token ``unknown`` attachment. Null turn numbers sort last, ties are broken by role and parts, and
    duplicate rows are kept. Rows with a null id form one conversation. Other columns are ignored, regardless of
    their names. Empty input returns no rows.
    """
    counter, trained_roles = TokenCounter(vocabulary), frozenset(trained_roles)

    def build_transcripts(
        rows: Iterator[dict],
    ) -> Iterator[tuple[dict, TranscriptBuilder]]:
        for _, group in groupby(rows, itemgetter("conv_id", "segment")):
            first_row = next(group)
            transcript = TranscriptBuilder(
                attachment_config, trained_roles, first_row["attached_before"]
            )
            for row in chain([first_row], group):
                transcript.add_turn(row["role"], row["parts"] or ())
            metadata = {
                name: first_row[name] for name in ("conv_id", "segment", "whole")
            }
            yield metadata | {"first_turn": first_row["turn"]}, transcript

    def format_segments(rows: Iterator[dict]) -> Iterator[dict]:
        for batch in batched(build_transcripts(rows), _BATCH_ROWS):
            _, counts = counter.count(
                [" ".join(transcript.texts).encode() for _, transcript in batch]
            )
            for (metadata, transcript), n_text_tokens in zip(
                batch, counts, strict=True
            ):
                yield metadata | {
                    "text": transcript.text(),
                    "n_turns": transcript.n_turns,
                    "n_tokens": n_text_tokens + transcript.n_special_tokens,
                    "loss_spans": transcript.loss_spans,
                    "attachments": transcript.attachments,
                }

    df = turns.select(
        cast_column("conv_id", "bigint").alias("conv_id"),
        cast_column("turn", "bigint").alias("turn"),
        text_or_empty("role").alias("role"),
        col(ident(parts_col)).alias("parts"),
    ).withColumn("unnumbered", isnull("turn"))
    df = _assign_segments(df, segment_chars).repartition("conv_id", "segment")
    return _map_partition_rows(
        df.sortWithinPartitions(
            "conv_id", "segment", *_SORT_COLUMNS, "attached_before"
        ),
        format_segments,
        _SEGMENT_SCHEMA,
    )


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of :func:`format_conversations` and return one row of digests per conversation.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Compare them with the source to verify that
    formatting is lossless.

    A ``whole`` conversation is hashed map-side, so its text is not shuffled. SHA-256 is sequential, so the
    segments of a split conversation are streamed through a single task, one at a time.
    """
    partial_df = _map_partition_rows(
        formatted_df,
        _digest_complete_conversations,
        f"{_SEGMENT_SCHEMA}, audit struct<{_AUDIT_SCHEMA}>",
    )
    audit_df = _map_partition_rows(
        partial_df.repartition("conv_id").sortWithinPartitions("conv_id", "segment"),
        _digest_split_conversations,
        _AUDIT_SCHEMA,
    )
    return audit_df.withColumns(
        {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    )


def _assign_segments(turns: DataFrame, segment_chars: int) -> DataFrame:
    """Add each turn's ``segment`` number, ``whole`` flag and attachment offset (``attached_before``).

    These are derived from running totals, computed only for long conversations and without moving an entire
    conversation into one task.
    """
    has_text = "text" in turns.schema["parts"].dataType.elementType.names
    text_chars_sql = (
        "aggregate(parts, 0L, (chars, part) -> chars + coalesce(length(part.text), 0))"
        if has_text
        else "0L"
    )
    n_attachments_sql = (
        "coalesce(array_size(filter(parts, part -> part.type NOT IN ('', 'text'))), 0L)"
    )
    turn_chars_sql = f"{len(TURN + CONTENT + END)} + length(role) + coalesce({text_chars_sql}, 0) + {_PLACEHOLDER_CHARS} * {n_attachments_sql}"
    turns = turns.selectExpr(
        "*", f"{n_attachments_sql} AS attached", f"{turn_chars_sql} AS chars"
    )
    sizes_df = turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum("chars").alias("size")
    )
    long_ids_df = broadcast_if_small(sizes_df.where(col("size") > segment_chars))
    join_condition = expr("conv_id <=> long_id")

    base_cols = ["conv_id", *_SORT_COLUMNS]
    short_df = turns.join(long_ids_df, join_condition, "left_anti").selectExpr(
        *base_cols, "0L segment", "true whole", "0L attached_before"
    )
    if long_ids_df.isEmpty():
        return short_df
    # Row ids break ties between identical turns. Checkpoint them so they stay stable on recomputation.
    numbered_df = materialize(
        turns.join(long_ids_df, join_condition, "left_semi").withColumn(
            "row", monotonically_increasing_id()
        )
    )
    totals_df = add_running_totals(
        numbered_df, ["conv_id"], [*_SORT_COLUMNS, "row"], ["chars", "attached"]
    )
    return short_df.union(
        totals_df.selectExpr(
            *base_cols, f"chars_before DIV {segment_chars}", "false", "attached_before"
        )
    )


def _digest_complete_conversations(segments: Iterator[dict]) -> Iterator[dict]:
    for segment in segments:
        conv_id = segment["conv_id"]
        yield (
            {"conv_id": conv_id, "audit": _digest_conversation(conv_id, [segment])}
            if segment["whole"]
            else segment
        )


def _digest_split_conversations(rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, audit), group in groupby(rows, itemgetter("conv_id", "audit")):
        yield audit or _digest_conversation(conv_id, group)


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_attachments"), 0
    )
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_tokens"] += segment["n_tokens"]
        totals["n_attachments"] += len(segment["attachments"])
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
        **totals,
    }


def _map_partition_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply a generator to each partition's rows, converting only a small batch to Python objects at a time."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        for results in batched(
            transform(row for chunk in chunks for row in chunk.to_pylist()), _BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(process_partition, schema)
