"""CSV exports without a declared schema. Each file keeps its own columns, with types inferred from all its lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wardscore.functions.sql import ident
from wardscore.operators.columns import append_columns
from wardscore.operators.joins import lookup_join
from wardscore.sources.csv_lines import LINE_ID, infer_columns, split_lines
from wardscore.sources.stored import StoredTable, route_to_tables, store

_SPARK_TYPES = {"integer": "bigint", "decimal": "double", "text": "string"}


def load_untyped(lines: DataFrame, root: str) -> None:
    """Write the ``accepted``, ``rejected``, ``columns`` and ``files_without_columns`` tables under ``root``.

    The first column of each file is treated as an export index, regardless of name, and is omitted from ``columns``.
    """
    parsed_lines = append_columns(
        split_lines(lines), {"verdict": "if(reason IS NULL, 'accepted', 'rejected')"}
    )
    route_to_tables(
        parsed_lines,
        "verdict",
        root,
        {
            "accepted": [*LINE_ID, "fields"],
            "rejected": [*LINE_ID, "reason", "line_text"],
        },
    )
    columns = store(
        infer_columns(lines, bounded_integers=True).where("column_no > 1"),
        f"{root}/columns",
    )
    store(
        lines.select("file_name").distinct().join(columns, "file_name", "left_anti"),
        f"{root}/files_without_columns",
    )


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per non-null field, with its value in ``integer_value``, ``decimal_value`` or ``text_value``."""
    columns_expr = "sort_array(collect_list(struct(column_no, column_name, inferred_type))) AS columns"
    file_schemas = (
        StoredTable(spark, f"{root}/columns")
        .read()
        .groupBy("file_name")
        .agg(expr(columns_expr))
    )
    value_exprs = (
        f"if(inferred_type = '{inferred_type}', CAST(cell AS {spark_type}), NULL) AS {inferred_type}_value"
        for inferred_type, spark_type in _SPARK_TYPES.items()
    )
    return (
        lookup_join(
            StoredTable(spark, f"{root}/accepted").read(),
            file_schemas,
            "file_name",
            LINE_ID,
        )
        .selectExpr(*LINE_ID, "fields", "inline(columns)")
        .selectExpr("*", "get(fields, column_no - 1) AS cell")
        .where("cell IS NOT NULL")
        .selectExpr(*LINE_ID, "column_no", "column_name", *value_exprs)
    )


def read_file(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    """Return ``line_no`` and the typed columns of one file. Column names may be empty or duplicated."""
    lines, columns = (
        StoredTable(spark, f"{root}/{table}")
        .read()
        .where(col("file_name") == file_name)
        for table in ("accepted", "columns")
    )
    cast_exprs = (
        f"CAST(get(fields, {column_no - 1}) AS {_SPARK_TYPES.get(inferred_type, 'string')}) AS {ident(name)}"
        for column_no, name, inferred_type in sorted(
            columns.select("column_no", "column_name", "inferred_type").collect()
        )
    )
    return lines.selectExpr("line_no", *cast_exprs)
