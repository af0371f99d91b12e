"""Streaming ingestion of event CSV files as the sites deliver them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardscore.clinical.exports import (
    EVENT_FILES,
    LEDGER_COLUMNS,
    load_delivery,
    read_ledger,
)
from wardscore.session import resolve_output_folder
from wardscore.sources.csv_files import add_file_metadata, add_line_numbers
from wardscore.sources.csv_lines import filter_by_file_suffix
from wardscore.sources.stored import StoredTable
from wardscore.streaming.runner import MAX_FILES_PER_BATCH, start


def start_event_files_stream(
    lines: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Append each micro-batch of whole files to the ``accepted``, ``rejected`` and ``ledger`` tables under ``root``.

    ``lines`` is a stream of numbered lines, or a text stream processed by ``add_file_metadata``.
    """
    StoredTable(lines.sparkSession, f"{root}/ledger").create(
        StructType.fromDDL(LEDGER_COLUMNS)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_delivery(
            batch_df if "line_no" in batch_df.columns else add_line_numbers(batch_df),
            root,
            f"batch-{batch_id}",
        )

    return start(filter_by_file_suffix(lines, EVENT_FILES), write_batch, root, interval)


def stream_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Load the event files added under ``data_dir`` since the last run, and return the ledger."""
    root = f"{resolve_output_folder(spark, output_dir)}/live_event_files"
    raw_lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        data_dir,
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter=f"*{EVENT_FILES}",
    )
    start_event_files_stream(
        add_file_metadata(raw_lines, data_dir), root
    ).awaitTermination()
    return read_ledger(spark, root)
