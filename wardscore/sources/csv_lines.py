"""Parse raw CSV lines into typed rows, resolving columns against each file's own header.

The input has one row per line: ``file_name``, a 1-based ``line_no``, and ``line_text``. Lines are parsed
independently, so a file of any size is processed in parallel by all tasks that read it.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardscore.functions.csv_fields import (
    split_fields,
    split_leniently,
    unescape,
    null_if_missing,
    strip_byte_order_mark,
    strip_carriage_return,
)
from wardscore.functions.numbers import is_integer, parse_decimal
from wardscore.functions.sql import ident, literal
from wardscore.operators.cleaning import cast_columns
from wardscore.operators.columns import append_columns
from wardscore.operators.joins import lookup_join
from wardscore.session import repartition_if_small

LINE_TYPES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
LINE_ID = ("file_name", "line_no")
REJECTION_COLUMNS = (*LINE_ID, "reason", "bad_column", "line_text")
LENIENCY_COLUMNS = ("separator", "cut_off")


@dataclass(frozen=True)
class CsvLayout:
    """Schema and validation rules for one kind of CSV file.

    ``types`` declares the output columns, and ``headers`` maps them to header names where those differ. A
    file whose header lacks ``required`` is rejected entirely. ``checks`` maps additional rejection reasons
    to conditions on a line's typed columns.

    A ``lenient`` layout never rejects a line for its quoting, and falls back to a semicolon separator if that is
    the only way to find ``required`` in the header.
    """

    types: Mapping[str, str]
    required: str
    headers: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    lenient: bool = False

    def header(self, column: str) -> str:
        return self.headers.get(column, column)


def filter_by_file_suffix(lines_df: DataFrame, *suffixes: str) -> DataFrame:
    """Keep the lines of files whose name ends in one of ``suffixes``."""
    return lines_df.where(
        " OR ".join(f"endswith(file_name, {literal(suffix)})" for suffix in suffixes)
    )


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse and validate lines against ``layout``, skipping headers and empty lines.

    The first column of a file is an export index and is ignored. ``reason`` is null for a valid line.
    Otherwise it is the first match among ``bad_header``, ``bad_quoting``, ``too_many_fields``, ``bad_number``
    (with the leftmost invalid column in ``bad_column``) and the layout's checks, and ``line_text`` is kept.
    A lenient layout also returns ``separator`` and ``cut_off``, which flags lines truncated inside quotes.
    """
    numeric_types = {
        name: type_name
        for name, type_name in layout.types.items()
        if type_name != "string"
    }
    invalid_index_exprs = [
        f"if({_raw_value_column(name)} IS NOT NULL AND {ident(name)} IS NULL, {_index_column(name)}, NULL)"
        for name in numeric_types
    ]
    checks = {
        "bad_header": f"{_index_column(layout.required)} IS NULL",
        "bad_quoting": "_fields IS NULL",
        "too_many_fields": "size(_fields) > size(_names)",
        "bad_number": "_fault IS NOT NULL",
        **layout.checks,
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(reason)}"
        for reason, condition in checks.items()
    )
    return (
        cast_columns(
            _extract_declared_columns(lines_df, layout), numeric_types, strict=False
        )
        .selectExpr(
            "*", f"array_min(array({', '.join(invalid_index_exprs)})) AS _fault"
        )
        .selectExpr("*", f"CASE {when_clauses} END AS reason")
        .selectExpr(
            *LINE_ID,
            *(
                (
                    ident(name)
                    if name in numeric_types
                    else f"{unescape(ident(name))} AS {ident(name)}"
                )
                for name in layout.types
            ),
            "reason",
            "if(reason = 'bad_number', get(_names, _fault), NULL) AS bad_column",
            "if(reason IS NULL, NULL, line_text) AS line_text",
            *(
                ["separator", "try_element_at(_fields, -1) IS NULL AS cut_off"]
                if layout.lenient
                else []
            ),
        )
    )


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_lines` rejected, with their reasons."""
    # Avoid a filter: predicate pushdown would move it below the parsing and split each line once per column.
    return parsed_df.selectExpr(
        *LINE_ID,
        "inline(if(reason IS NULL, NULL, array(struct(reason, bad_column, line_text))))",
    )


def infer_columns(lines_df: DataFrame, bounded_integers: bool = False) -> DataFrame:
    """Infer the type and count the missing values of each column in each file, using all well-formed lines.

    ``inferred_type`` is the narrowest of ``empty``, ``integer``, ``decimal`` and ``text`` that fits. With
    ``bounded_integers``, an integer column is inferred as text if any value overflows 64 bits.
    """
    headers_df = _parse_headers(lines_df).where("_text != ''")
    column_counts_df = headers_df.selectExpr("file_name", "size(_names) AS _width")
    cells_df = (
        lookup_join(_get_data_lines(lines_df), column_counts_df, "file_name", LINE_ID)
        .selectExpr("file_name", "_width", f"{split_fields('_text')} AS _fields")
        .selectExpr(
            "file_name",
            "posexplode(if(size(_fields) <= _width, _fields, NULL)) AS (place, cell)",
        )
        .selectExpr("file_name", "place", f"{null_if_missing('cell')} AS cell")
    )
    type_rank_expr = f"""CASE
        WHEN cell IS NULL THEN 1
        WHEN {is_integer("cell")} THEN 2
        WHEN {parse_decimal("cell")} IS NOT NULL THEN 3
        ELSE 4
    END"""
    stats_df = cells_df.groupBy("file_name", "place").agg(
        expr("count(*) AS cells"),
        expr("count(cell) AS filled"),
        expr(f"max({type_rank_expr}) AS breadth"),
        expr(
            f"any({is_integer('cell')} AND try_cast(cell AS bigint) IS NULL) AS overflows"
        ),
    )
    if bounded_integers:
        stats_df = append_columns(
            stats_df, {"breadth": "if(breadth = 2 AND overflows, 4, breadth)"}
        )
    return (
        headers_df.selectExpr("file_name", "posexplode(_names) AS (place, column_name)")
        .join(stats_df, ["file_name", "place"], "left")
        .selectExpr(
            "file_name",
            "place + 1 AS column_no",
            "column_name",
            "elt(coalesce(breadth, 1), 'empty', 'integer', 'decimal', 'text') AS inferred_type",
            "coalesce(filled, 0) AS filled_count",
            "coalesce(max(cells) OVER (PARTITION BY file_name), 0) - coalesce(filled, 0) AS missing_count",
        )
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split lines into ``fields`` without a layout, skipping headers and empty lines. Missing values are null.

    ``reason`` is null for a valid line. Otherwise it is ``bad_header``, ``bad_quoting`` or ``too_many_fields``,
    and ``line_text`` is kept.
    """
    column_counts_df = (
        _parse_headers(lines_df)
        .where("_text != ''")
        .selectExpr("file_name", "size(_names) AS _width")
    )
    reason_expr = """CASE
        WHEN _width IS NULL THEN 'bad_header'
        WHEN _fields IS NULL THEN 'bad_quoting'
        WHEN size(_fields) > _width THEN 'too_many_fields'
    END"""
    return (
        lookup_join(_get_data_lines(lines_df), column_counts_df, "file_name", LINE_ID)
        .selectExpr("*", f"{split_fields('_text')} AS _fields")
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            *LINE_ID,
            f"transform(_fields, field -> {unescape(null_if_missing('field'))}) AS fields",
            "reason",
            "if(reason IS NULL, NULL, line_text) AS line_text",
        )
    )


def _extract_declared_columns(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Split each line and extract every declared column by its position in the file's header.

    Each value is returned twice: under the column's name for casting, and as a raw copy to detect failed casts.
    """
    headers_df = _parse_headers(lines_df)
    fields_expr = split_fields("_text")
    if layout.lenient:
        fields_expr = f"if(separator = ';', {split_leniently('_text', ';')}, {split_leniently('_text', ',')})"
        headers_df = _parse_lenient_headers(
            headers_df, layout.header(layout.required), fields_expr
        )
    indexes = (
        f"{_header_index_expr('_names', layout.header(name))} AS {_index_column(name)}"
        for name in layout.types
    )
    raw_values_df = (
        lookup_join(
            _get_data_lines(lines_df),
            headers_df.drop("_text").selectExpr("*", *indexes),
            "file_name",
            LINE_ID,
        )
        .selectExpr("*", f"{fields_expr} AS _fields")
        .selectExpr(
            "*",
            *(
                f"{null_if_missing(f'get(_fields, {_index_column(name)})')} {_raw_value_column(name)}"
                for name in layout.types
            ),
        )
    )
    return append_columns(
        raw_values_df, {name: _raw_value_column(name) for name in layout.types}
    )


def _parse_lenient_headers(
    headers_df: DataFrame, required: str, fields_expr: str
) -> DataFrame:
    """Detect each file's ``separator`` and reparse its column names with ``fields_expr``."""
    comma_index, semicolon_index = (
        _header_index_expr(split_leniently("_text", sep), required) for sep in ",;"
    )
    separator_expr = (
        f"if({comma_index} IS NULL AND {semicolon_index} IS NOT NULL, ';', ',')"
    )
    names_expr = f"transform({fields_expr}, name -> {unescape('name')})"
    return append_columns(
        append_columns(headers_df, {"separator": separator_expr}),
        {"_names": names_expr},
    )


def _header_index_expr(names: str, header: str) -> str:
    """Build an expression for the first 0-based index of ``header`` in ``names``, skipping the export index."""
    return f"int(nullif(array_position(slice({names}, 2, size({names})), {literal(header)}), 0))"


def _index_column(column: str) -> str:
    return ident(f"_place_{column}")


def _raw_value_column(column: str) -> str:
    return ident(f"_cell_{column}")


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse the first line of each file into ``_names``, which is null if the quoting is malformed."""
    return (
        lines_df.where("line_no = 1")
        .selectExpr("file_name", f"{strip_byte_order_mark('line_text')} AS line_text")
        .selectExpr("file_name", f"{strip_carriage_return('line_text')} AS _text")
        .selectExpr(
            "*",
            f"transform({split_fields('_text')}, name -> {unescape('name')}) AS _names",
        )
    )


def _get_data_lines(lines_df: DataFrame) -> DataFrame:
    data_df = lines_df.select(*LINE_TYPES).where(
        "line_no != 1 AND line_text NOT IN ('', '\\r')"
    )
    return repartition_if_small(data_df, LINE_ID).selectExpr(
        "*", f"{strip_carriage_return('line_text')} AS _text"
    )
