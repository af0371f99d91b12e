"""Readers for the input tables in a data directory. Required columns and types are validated on read."""

from pyspark.sql import DataFrame, SparkSession

from wardscore.clinical.schema import EVENT_TYPES, FEED_TYPES, OUTCOME_TYPES, STAY_ID
from wardscore.sources.csv_files import read_csv_lines
from wardscore.sources.csv_lines import LINE_TYPES, filter_by_file_suffix
from wardscore.sources.files import Folder
from wardscore.sources.tables import read_event_table, read_table


def train_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sparse event export of the training stays."""
    return read_event_table(spark, data_dir, "train_events", EVENT_TYPES)


def train_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the discharge status of each training stay: 1 died in hospital, 0 survived."""
    return read_table(spark, data_dir, "train_outcomes", OUTCOME_TYPES)


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event export of the unseen stays to score."""
    return read_event_table(spark, data_dir, "score_events", EVENT_TYPES)


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events delivered since the scoring export. Rows with the same ``row_seq`` are duplicates."""
    return read_event_table(spark, data_dir, "event_feed", FEED_TYPES)


def requested_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of the stays that need a prediction."""
    return read_table(spark, data_dir, "submission_template", {STAY_ID: "bigint"})


def export_lines(spark: SparkSession, data_dir: str, *suffixes: str) -> DataFrame:
    """Read the raw lines of the sites' CSV files, optionally filtered by file name ``suffixes``.

    Uses the ``export_lines`` table if it exists, and falls back to the files under ``data_dir``.
    """
    if not Folder(spark, data_dir).exists("export_lines.parquet"):
        return read_csv_lines(spark, data_dir, suffixes or [".csv"])
    lines = read_table(spark, data_dir, "export_lines", LINE_TYPES)
    return filter_by_file_suffix(lines, *suffixes) if suffixes else lines
