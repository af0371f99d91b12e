"""CSV readers and writers, including a raw text reader that adds line numbers."""

import csv
import re
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from wardscore.functions.csv_fields import (
    split_fields,
    split_leniently,
    unescape,
    null_if_missing,
)
from wardscore.functions.numbers import is_integer, parse_decimal
from wardscore.functions.sql import ident, quote_identifiers, literal
from wardscore.operators.cleaning import cast_columns
from wardscore.operators.columns import conform_schema, project
from wardscore.operators.joins import lookup_join
from wardscore.session import materialize
from wardscore.sources.files import Folder, split_path

_WRITER_OUTPUT_PATTERN = re.compile(
    r"part-\d+-[0-9a-f-]+[-.]c\d+\.csv|_SUCCESS|_temporary|\..*\.crc"
)
_WRITER_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_HEADER_LENGTH = 1 << 16
_NO_SEPARATOR = "\uffff\ufffe"
_CORRUPT_RECORD_COLUMN = "_odd_record"


def csv_scan(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    multi_line: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, treating common missing-value markers as null.

    ``column_types`` selects columns by header name, and a value that cannot be cast fails the job. If omitted, each
    column is inferred as bigint, double or string from all of its values. Unnamed columns, such as an export
    index, and columns that repeat an earlier name are named ``_c<position>``.

    Short records are padded with nulls. Extra fields or malformed quoting fail the job, as does a quoted line
    break unless ``multi_line`` is set, which limits parallelism to one task per file. With ``lenient``, a stray
    quote as in ``5'10"`` is read literally, and a field with an unclosed quote is null. Use
    :mod:`wardscore.sources.csv_lines` for files that differ in layout or may contain malformed lines.
    """
    read_records = _read_multi_line_records if multi_line else _read_single_line_records
    header, records_df = read_records(
        spark, path, split_leniently if lenient else split_fields
    )
    hint = "" if multi_line else " (a line break inside quotes needs multi_line)"
    validated_fields_expr = f"""CASE
        WHEN fields IS NULL THEN raise_error(concat('Broken quoting in a CSV record{hint}: ', left(record, 200)))
        WHEN size(fields) > {len(header)} THEN raise_error(concat('Too many CSV fields: ', left(record, 200)))
        ELSE fields
    END"""
    names = [
        name if name and name not in header[:i] else f"_c{i}"
        for i, name in enumerate(header)
    ]
    column_exprs = (
        f"{null_if_missing(f'get(fields, {i})')} AS {ident(name)}"
        for i, name in enumerate(names)
    )
    # Wrapping the validation in explode runs it once per record, even if the query prunes every column.
    raw_df = records_df.selectExpr(
        f"explode(array({validated_fields_expr})) AS fields"
    ).selectExpr(*column_exprs)
    column_types = column_types or _infer_types(raw_df)
    return cast_columns(
        conform_schema(raw_df, dict.fromkeys(column_types, "string")), column_types
    )


def csv_sink(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    partition_by: str | None = None,
    columns: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as a folder of CSV files with headers and no index column, replacing any previous output.

    ``order_by`` sorts the rows globally, in file name order. ``partition_by`` writes one ``<column>=<value>``
    subfolder per value and leaves no stale partitions. ``columns`` selects the columns to write.

    A failed job leaves the previous output intact; see :meth:`Folder.replace`. Raises ``FileExistsError`` without
    modifying the path if it contains anything other than a previous output.
    """
    spark = df.sparkSession
    partition_columns = [partition_by] if partition_by else []
    if unexpected_file := next(_list_non_spark_files(spark, path, partition_by), None):
        raise FileExistsError(
            f"{path} holds {unexpected_file}, which is not part of an earlier CSV output"
        )
    sorted_df = (
        df.orderBy(*map(ident, [*partition_columns, *order_by])) if order_by else df
    )
    output_df = project(
        sorted_df, dict.fromkeys([*(columns or df.columns), *partition_columns])
    )

    def write(staging_path: str) -> str:
        output_df.write.partitionBy(*partition_columns).csv(
            staging_path, **_WRITER_OPTIONS
        )
        return staging_path

    parent, name = split_path(spark, path)
    parent.replace(name, write)


def csv_file_sink(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> None:
    """Write ``df`` to ``path`` as a single sorted CSV file with a header, for consumers that cannot read a folder.

    The write runs in one task, so use it only for small results. An existing file with the same header is
    replaced; anything else at ``path`` raises ``FileExistsError``.
    """
    columns, (parent, name) = columns or df.columns, split_path(df.sparkSession, path)
    if parent.exists(name):
        head = (
            parent.read_start(name, _MAX_HEADER_LENGTH).decode(errors="replace")
            if parent.is_file(name)
            else ""
        )
        if next(csv.reader(head.splitlines()), None) != list(columns):
            raise FileExistsError(
                f"{path} is not an earlier CSV file of the same columns"
            )
    output_df = project(
        df.repartition(1).sortWithinPartitions(*map(ident, order_by)), columns
    )

    def write(staging_path: str) -> str:
        output_df.write.csv(staging_path, **_WRITER_OPTIONS)
        (part_file,) = (
            entry
            for entry in Folder(df.sparkSession, staging_path).names()
            if entry.startswith("part-")
        )
        return f"{staging_path}/{part_file}"

    parent.replace(name, write)


def read_csv_lines(
    spark: SparkSession, folder: str, suffixes: Sequence[str] = (".csv",)
) -> DataFrame:
    """Recursively read the files in ``folder`` matching ``suffixes`` as ``file_name``, ``line_no``, ``line_text``.

    Files are read as UTF-8. A leading byte-order mark is dropped, and carriage returns are kept.
    """
    glob_pattern = "*{" + ",".join(suffixes) + "}"
    raw_df = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    return add_line_numbers(add_file_metadata(raw_df, folder))


def add_file_metadata(raw_df: DataFrame, folder: str) -> DataFrame:
    """Add the file path, relative to ``folder``, and the split offset to a batch or streaming text source."""
    root = Folder(raw_df.sparkSession, folder).absolute_path()
    path_expr = (
        "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B'))"
    )
    return raw_df.selectExpr(
        f"substr({path_expr}, length({literal(root)}) + 2) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file to the output of :func:`add_file_metadata`, even if a file spans tasks.

    Each split is read in order, so its lines get consecutive IDs, and the line counts of the preceding splits
    give its offset. The IDs are materialized because a second scan might split the files differently.
    """
    indexed_df = materialize(
        lines_df.selectExpr(
            "struct(file_name, split_start) AS _split",
            "monotonically_increasing_id() AS _id",
            "line_text",
        )
    )
    file_window = "PARTITION BY _split.file_name ORDER BY _split.split_start"
    offsets_df = (
        indexed_df.groupBy("_split")
        .agg(expr("count(*) AS lines"), expr("min(_id) AS first_id"))
        .selectExpr(
            "_split",
            f"sum(lines) OVER ({file_window}) - lines + 1 - first_id AS _shift",
        )
    )
    return lookup_join(indexed_df, offsets_df, "_split", ["_id"]).selectExpr(
        "_split.file_name", "_id + _shift AS line_no", "line_text"
    )


def _list_non_spark_files(
    spark: SparkSession, path: str, partition_by: str | None
) -> Iterator[str]:
    for name in Folder(spark, path).names():
        if partition_by and name.startswith(f"{partition_by}="):
            yield from (
                f"{name}/{child}"
                for child in _list_non_spark_files(spark, f"{path}/{name}", None)
            )
        elif not _WRITER_OUTPUT_PATTERN.fullmatch(name):
            yield name


def _read_single_line_records(
    spark: SparkSession, path: str, split: Callable
) -> tuple[list[str], DataFrame]:
    """Return the header and one record per line, parsed with ``split``.

    Spark's CSV reader only validates and skips the headers, because it would silently repair malformed lines.
    """
    lines_df = spark.read.csv(
        path, header=True, sep=_NO_SEPARATOR, quote="", enforceSchema=False
    )
    fields_expr = f"{_split_fields_expr('record', split)} AS fields"
    return next(csv.reader(lines_df.columns)), lines_df.toDF("record").selectExpr(
        "*", fields_expr
    )


def _read_multi_line_records(
    spark: SparkSession, path: str, split: Callable
) -> tuple[list[str], DataFrame]:
    """Return the header and records, allowing quoted line breaks.

    Spark keeps the raw text of records with the wrong field count, and these are reparsed with ``split``.
    """
    options = {"escape": '"', "multiLine": True, "columnPruning": False}
    header = [name or "" for name in spark.read.options(**options).csv(path).first()]
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    )
    raw_df = spark.read.options(**options).csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    names = [f"_c{i}" for i in range(len(header))]
    trimmed = "trim(BOTH '\\r\\n' FROM record)"
    fields_expr = f"if(record IS NULL, array({quote_identifiers(names)}), {_split_fields_expr(trimmed, split)}) AS fields"
    return header, raw_df.toDF(*names, "record").selectExpr("record", fields_expr)


def _split_fields_expr(record: str, split: Callable[[str], str]) -> str:
    return f"transform({split(record)}, field -> {unescape('field')})"


def _infer_types(df: DataFrame) -> dict[str, str]:
    def max_type_rank_expr(column: str) -> str:
        return f"""max(CASE
            WHEN {column} IS NULL THEN NULL
            WHEN {is_integer(column)} AND try_cast({column} AS bigint) IS NOT NULL THEN 0
            WHEN {parse_decimal(column)} IS NOT NULL THEN 1
            ELSE 2
        END)"""

    type_ranks = df.selectExpr(
        *(max_type_rank_expr(ident(name)) for name in df.columns)
    ).collect()[0]
    return {
        name: {0: "bigint", 1: "double"}.get(rank, "string")
        for name, rank in zip(df.columns, type_ranks)
    }
