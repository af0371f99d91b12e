"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns and update ``n_chars`` where text was removed. Extra columns pass through regardless
of name, nulls outside ``doc_id`` and ``text`` are ignored, texts are processed without truncation, and empty input
produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, octet_length, when

from wardscore.llm.decontamination import decontaminate
from wardscore.llm.frames import (
    prefix_passthrough_columns,
    passthrough_name,
    restore_passthrough_columns,
)
from wardscore.llm.inputs import read_benchmark
from wardscore.llm.jobs import pack_documents
from wardscore.llm.near_dedup import drop_near_duplicates
from wardscore.llm.quality import apply_quality_rules
from wardscore.llm.substring_dedup import deduplicate_substrings
from wardscore.session import resolve_output_folder, repartition_if_small


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Duplicates are all kept or all dropped."""
    evaluated_df = apply_quality_rules(
        prefix_passthrough_columns(
            repartition_if_small(docs, ["doc_id"]),
            doc_id=col("doc_id"),
            text=col("text"),
        )
    )
    return restore_passthrough_columns(evaluated_df.where("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster, and deduplicate on ID and text.

    Rows without words are not clustered. Rows with a null ID are always kept, even if duplicated.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop rows whose words are all removed.

    Null and empty texts are kept. Null IDs sort last, and duplicate rows are not deduplicated against each other.
    """
    return _transform_texts(
        docs,
        lambda df: deduplicate_substrings(df).where(
            "n_removed = 0 OR n_removed < n_words"
        ),
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated rows and remove benchmark passages from the remaining rows.

    Null and empty texts are kept, IDs are ignored, and duplicate rows are treated identically.
    """
    return _transform_texts(
        docs, lambda df: decontaminate(df, read_benchmark(spark, sf_dir))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's placement. Null and empty texts use one token; duplicates are packed separately."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written to ``<output_dir>/<stage>.parquet``, which must not exist yet, and read back as the next
    stage's input. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{output_root}/{name}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to shorten or drop texts, protecting passthrough columns from name collisions."""
    prefixed_df = prefix_passthrough_columns(
        docs, doc_id=col("doc_id"), text=col("text"), old_bytes=octet_length("text")
    )
    transformed_df = transform(
        prefixed_df.withColumn(passthrough_name("text"), lit(""))
    ).withColumn(passthrough_name("text"), col("text"))
    if "n_chars" in docs.columns:
        updated_n_chars = when(octet_length("text") != col("old_bytes"), length("text"))
        transformed_df = transformed_df.withColumn(
            passthrough_name("n_chars"),
            coalesce(updated_n_chars, passthrough_name("n_chars")),
        )
    return restore_passthrough_columns(transformed_df)
