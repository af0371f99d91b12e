"""Readers for the corpus tables in a data directory. Each selects only the columns that the jobs use."""

from pyspark.sql import DataFrame, SparkSession

from wardscore.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents."""
    return read_table(
        spark, data_dir, "documents", {"doc_id": "bigint", "text": "string"}
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training. Their ids may be of any type."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels for a subset of the documents: 1 for good and 0 for bad."""
    return read_table(spark, data_dir, "labels", {"doc_id": "bigint", "quality": "int"})


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the URLs of the crawled pages."""
    return read_table(spark, data_dir, "pages", {"page_id": "bigint", "url": "string"})


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, with one row per turn."""
    column_types = {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    }
    return read_table(spark, data_dir, "conversations", column_types)
