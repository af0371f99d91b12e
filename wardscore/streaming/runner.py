"""Helpers for reading file streams, deduplicating rows and writing streams to stored tables."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardscore.functions.sql import ident

MAX_FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    column_types: Mapping[str, str],
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream ``<data_dir>/<table>.parquet``, which may be a single file or a directory that receives new files."""
    schema = ", ".join(
        f"{ident(name)} {type_name}" for name, type_name in column_types.items()
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A glob pattern can also match a single file; a plain path would have to be a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on the integer column ``id_column``, regardless of how far apart duplicates arrive.

    Streaming deduplication has no map-side step, so a producer repeatedly sending one row would overload one task.
    To limit this skew, duplicates within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``, checkpointing under ``root``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it ends once all
    available data is processed. On restart, Spark replays the unfinished batch, so ``write_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(write_batch).start()
