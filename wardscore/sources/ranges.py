"""Range clustering and min/max file pruning for Parquet folders sorted by one column.

Spark can skip a file by its min/max statistics only after starting a task and reading the footer. To avoid that
cost, each folder stores its files' ranges in a small index file, so a lookup lists only the files it needs.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from wardscore.functions.sql import ident, literal, literals
from wardscore.sources.files import Folder

ROWS_PER_FILE = 250_000
MAX_FILES = 1 << 14
MAX_PUSHED_RANGES = 16

_INDEX_FILE = "_ranges.json"


class RangeStats(NamedTuple):
    """Column statistics for a file or bucket: min, max, null presence, row count and estimated size in bytes."""

    low: int | str | None
    high: int | str | None
    has_null: bool
    rows: int
    size: int


class FileSelection(NamedTuple):
    """The files to scan, a predicate matching all lookup values, and the values' estimated size in bytes."""

    files: list[str]
    condition: str
    size: int


def cluster_by_range(
    df: DataFrame, column: str, key: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition and sort ``df`` by ``column``, with one partition per file. ``key`` splits skewed values."""
    sort_columns = list(map(ident, dict.fromkeys([column, *key])))
    num_files = min(max(math.ceil(row_count / ROWS_PER_FILE), 1), MAX_FILES)
    return df.repartitionByRange(num_files, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def needs_multiple_files(row_count: int) -> bool:
    return row_count > ROWS_PER_FILE


def write_range_index(spark: SparkSession, path: str, column: StructField) -> int:
    """Index the range of ``column`` in each file of a newly written folder, and return the total row count."""
    df = spark.read.schema(StructType([column])).parquet(path)
    file_stats = _collect_range_stats(
        df.selectExpr(
            "_metadata.file_name AS lot", f"{_sort_key_expr(column)} AS value"
        )
    )
    Folder(spark, path).publish_text(_INDEX_FILE, json.dumps(file_stats))
    return sum(stats.rows for stats in file_stats.values())


def select_files(
    folders: Sequence[str], values_df: DataFrame, column: StructField
) -> FileSelection:
    """Select the files in indexed ``folders`` whose range contains a lookup value, in one pass over ``values_df``.

    The values are never collected to the driver. They are bucketed by the files' minimums, and a file is selected
    if and only if its range contains the minimum value of some bucket. A few outliers therefore add one file each
    rather than every file between them.
    """
    file_stats = {
        f"{folder}/{name}": RangeStats(*stats)
        for folder in folders
        for name, stats in json.loads(
            Folder(values_df.sparkSession, folder).read_text(_INDEX_FILE)
        ).items()
    }
    boundaries = sorted({stats.low for stats in file_stats.values()} - {None})
    sort_key = _sort_key_expr(column)
    keys_df = values_df.selectExpr(f"{sort_key} AS value")
    buckets = _collect_range_stats(
        keys_df.selectExpr(f"{_bisect_right_expr('value', boundaries)} AS lot", "value")
    ).values()
    ranges = sorted(stats[:2] for stats in buckets if stats.low is not None)
    has_null = any(stats.has_null for stats in buckets)

    def should_scan(stats: RangeStats) -> bool:
        index = len(ranges) if stats.low is None else bisect_left(ranges, (stats.low,))
        return (
            has_null
            and stats.has_null
            or index < len(ranges)
            and ranges[index][0] <= stats.high
        )

    batches = batched(ranges, math.ceil(len(ranges) / MAX_PUSHED_RANGES) or 1)
    predicates = [
        f"{sort_key} >= {literal(batch[0][0])} AND {sort_key} <= {literal(batch[-1][1])}"
        for batch in batches
    ]
    condition = " OR ".join(
        [*predicates, f"{sort_key} IS NULL" if has_null else "false"]
    )
    return FileSelection(
        [path for path in file_stats if should_scan(file_stats[path])],
        condition,
        sum(stats.size for stats in buckets),
    )


def _collect_range_stats(df: DataFrame) -> dict[int | str, RangeStats]:
    size_expr = "sum(coalesce(octet_length(string(value)), 0) + 24)"
    aggregates = map(
        expr, ["min(value)", "max(value)", "any(value IS NULL)", "count(*)", size_expr]
    )
    return {
        group: RangeStats(*stats)
        for group, *stats in df.groupBy("lot").agg(*aggregates).collect()
    }


def _sort_key_expr(column: StructField) -> str:
    """Build an integer or string sort key expression that Python and Spark order identically."""
    cast_expr = f"CAST({ident(column.name)} AS {column.dataType.simpleString()})"
    return (
        cast_expr
        if isinstance(column.dataType, (IntegralType, StringType))
        else f"xxhash64({cast_expr})"
    )


def _bisect_right_expr(value: str, boundaries: Sequence) -> str:
    """Build a binary search expression that counts the sorted ``boundaries`` less than or equal to ``value``."""
    if not boundaries:
        return "0"
    strides = literals(
        1 << bit for bit in reversed(range(len(boundaries).bit_length()))
    )
    step_expr = f"if(try_element_at(array({literals(boundaries)}), passed + stride) <= {value}, passed + stride, passed)"
    return f"aggregate(array({strides}), 0, (passed, stride) -> {step_expr})"
