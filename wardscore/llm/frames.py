"""DataFrame helpers for passing input columns through an operator and checkpointing intermediate results."""

from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, expr, inline, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardscore.functions.sql import ident
from wardscore.operators.ordering import add_running_totals
from wardscore.session import materialize

_PASSTHROUGH_PREFIX = "stowed_"
_ITEM_BYTES = 32


def cast_column(name: str, data_type: str) -> Column:
    """Cast a column to ``data_type``. The name is taken literally, including any dots."""
    return col(ident(name)).cast(data_type)


def text_or_empty(name: str) -> Column:
    return coalesce(cast_column(name, "string"), lit(""))


def to_utf8_bytes(name: str) -> Column:
    """Return a text column as UTF-8 bytes. Null is treated as empty."""
    return text_or_empty(name).cast("binary")


def passthrough_name(name: str) -> str:
    """Return the alias that :func:`prefix_passthrough_columns` gives a column. It contains no dots or backticks."""
    return _PASSTHROUGH_PREFIX + quote(name, safe="").replace(".", "%2E")


def prefix_passthrough_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Prefix the input columns to avoid name collisions with an operator's own, then append ``extra_cols``."""
    prefixed_cols = (
        col(ident(name)).alias(passthrough_name(name)) for name in df.columns
    )
    return df.select(
        *prefixed_cols, *(column.alias(name) for name, column in extra_cols.items())
    )


def restore_passthrough_columns(
    df: DataFrame, result_cols: Sequence[str] = ()
) -> DataFrame:
    """Select passthrough columns under their original names, then ``result_cols``, which replace any of the same name."""
    result_names = {name.lower() for name in result_cols}
    original_names = {
        name: unquote(name.removeprefix(_PASSTHROUGH_PREFIX))
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    }
    return df.select(
        *(
            col(name).alias(original)
            for name, original in original_names.items()
            if original.lower() not in result_names
        ),
        *result_cols,
    )


def expand_struct_once(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it only once.

    A generator prevents the optimizer from inlining the expression into downstream filters and lambdas, where it
    would be re-evaluated for every reference or even for every array element.
    """
    return df.select("*", inline(array(struct_col)))


def make_batched_udf(row_fn: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``row_fn`` to each row, converting one input row to Python at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [row_fn(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    return arrow_udf(process_batch, spark_type)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, so executors do not need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def collect_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect distinct ``item_id`` and ``text`` rows in one or more blocks of at most ``block_bytes`` plus one item."""
    size_sql = f"bigint(length(text)) + coalesce(octet_length(string(item_id)), 0) + {_ITEM_BYTES}"
    items = items.distinct().selectExpr("*", f"{size_sql} AS bytes", "0L AS block")
    last_block = (items.agg(F.sum("bytes")).first()[0] or 0) // block_bytes
    if last_block:
        offsets_df = add_running_totals(items, [], ["item_id", "text"], ["bytes"])
        items = materialize(
            offsets_df.withColumn("block", expr(f"bytes_before DIV {block_bytes}"))
        )
    for block_index in range(last_block + 1):
        block = (
            items.where(col("block") == block_index).select("item_id", "text").toArrow()
        )
        if len(block) or not block_index:
            yield block


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its shuffle files without waiting for garbage collection."""
    checkpointed_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def checkpoint_and_reset_stats(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and discard the statistics of its query plan.

    Use this in loops: a plain checkpoint inherits the size estimates of all earlier steps, which grow without bound.
    """
    spark, jdf = df.sparkSession, materialize(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
