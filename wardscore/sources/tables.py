"""Input table readers with schema validation."""

import math
import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardscore.operators.columns import conform_schema
from wardscore.session import estimate_size_bytes, bind_to_session, clone_session

MAX_SPLIT_BYTES = 16 << 20
MAX_SPLIT_ROWS = 1 << 22
RUNS_PER_TASK = 1024

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Source types accepted for each declared type.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def require_columns(
    df: DataFrame, column_types: Mapping[str, str], table: str
) -> DataFrame:
    """Select and cast the declared columns, or raise :class:`SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = []
    for name, expected_type in column_types.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] not in {
            expected_type,
            "void",
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        }:
            errors.append(f"{name} is {actual_types[name]}, not {expected_type}")
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))
    return (
        df
        if list(actual_types.items()) == list(column_types.items())
        else conform_schema(df, column_types)
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table>.parquet`` and validate its schema."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), column_types, table
    )


def read_event_table(
    spark: SparkSession, data_dir: str, table: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Like :func:`read_table`, but split as in :func:`read_in_small_splits` and repartition oversized row groups."""
    df = _repartition_large_row_groups(
        _open_in_small_splits(spark, [f"{data_dir}/{table}.parquet"])
    )
    return require_columns(bind_to_session(spark, df), column_types, table)


def read_in_small_splits(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read Parquet with at most ``MAX_SPLIT_BYTES`` per task, where row group sizes allow.

    Sparse events take about five bytes per row on disk but over a hundred when sorted to find the latest ones, so
    Spark's default splits would need gigabytes of memory. The session config is unchanged, and applies if smaller.
    """
    return bind_to_session(spark, _open_in_small_splits(spark, paths, schema))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows as a local relation, which can be read without launching tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _open_in_small_splits(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read the files with ``spark``, or with a cloned session if the splits would otherwise be too large."""
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(*paths)
    if (
        min(_parse_byte_size(spark.conf.get(_SPLIT_SETTING)), estimate_size_bytes(df))
        <= MAX_SPLIT_BYTES
    ):
        return df
    return (
        clone_session(spark, {_SPLIT_SETTING: str(MAX_SPLIT_BYTES)})
        .read.schema(df.schema)
        .parquet(*paths)
    )


def _repartition_large_row_groups(df: DataFrame) -> DataFrame:
    """Repartition the rows of large files if any of their splits exceeds ``MAX_SPLIT_ROWS``.

    A row group is read by a single task, and a typical 128 MB group holds over twenty million events. Counting them
    reads no data columns. Rows are shuffled in contiguous chunks, so that a task can still partially aggregate a
    stay's readings.
    """
    if estimate_size_bytes(df) <= MAX_SPLIT_BYTES:
        return df
    metadata = df.metadataColumn("_metadata")
    is_large = metadata.file_size > MAX_SPLIT_BYTES
    split_counts_df = df.where(is_large).groupBy(spark_partition_id()).count()
    max_rows, total_rows = split_counts_df.agg(F.max("count"), F.sum("count")).first()
    if (max_rows or 0) <= MAX_SPLIT_ROWS:
        return df
    # Chunks are hash-partitioned, so leave headroom for uneven partition sizes.
    rows_per_task = MAX_SPLIT_ROWS * 3 / 4
    chunk_key = F.hash(
        metadata.file_name,
        floor(metadata.row_index / math.ceil(rows_per_task / RUNS_PER_TASK)),
    )
    shuffled_df = (
        df.where(is_large)
        .withColumn("_run", chunk_key)
        .repartition(math.ceil(total_rows / rows_per_task), "_run")
    )
    return df.where(~is_large).union(shuffled_df.drop("_run"))


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``128m`` or ``134217728b``, into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
