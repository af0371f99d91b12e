"""DuckDB SQL equivalents of the ingestion jobs. Lines are joined to their headers and unnested to one row per field."""

from wardscore.clinical.schema import RECORD_TYPES
from wardscore.functions.csv_fields import MISSING_TOKENS
from wardscore.plans.features_sql import (
    clean_events_sql,
    parse_decimal_sql,
    stay_features_sql,
    join_labels_sql,
    scaled,
)

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_STRICT_LINES = f"""
    SELECT file_name, line_no, line_text, CASE WHEN regexp_full_match(body, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN [
        CASE WHEN starts_with(piece, '"') THEN replace(piece[2:-2], '""', '"') ELSE piece END
        FOR piece IN regexp_extract_all(body || ',', '({_FIELD_PATTERN}),', 1)
    ] END AS fields
    FROM bare WHERE body != ''"""


def _lenient_fields_sql(separator: str) -> str:
    """Return an expression that parses each field as plain text, or as quoted text, closing quote and trailing text."""
    pattern = f"""{separator}(?:("(?:[^"]|"")*)("?))?([^{separator}]*)"""
    capture_groups = ", ".join(
        f"regexp_extract_all('{separator}' || body, '{pattern}', {group})"
        for group in (1, 2, 3)
    )
    return f"""[
        CASE WHEN coalesce(part[1], '') = '' THEN part[3]
            WHEN part[2] = '"' THEN replace(part[1][2:], '""', '"') || part[3] END
        FOR part IN list_zip({capture_groups})]"""


_LENIENT_LINES = f"""
    SELECT file_name, line_no, line_text, CASE WHEN bool_or(
            line_no = 1 AND list_contains(by_semicolon[2:], 'patientunitstayid')
            AND NOT list_contains(by_comma[2:], 'patientunitstayid')
        ) OVER (PARTITION BY file_name) THEN ';' ELSE ',' END AS separator,
        CASE separator WHEN ';' THEN by_semicolon ELSE by_comma END AS fields
    FROM (SELECT *, {_lenient_fields_sql(",")} AS by_comma, {_lenient_fields_sql(";")} AS by_semicolon FROM bare)
    WHERE body != ''"""


def _split_lines_ctes(lines_sql: str = _STRICT_LINES) -> str:
    return f"""
    bare AS (
        SELECT *, regexp_replace(
            CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN line_text[2:] ELSE line_text END,
            '\\r\\z', ''
        ) AS body
        FROM export_lines
    ), lines AS MATERIALIZED ({lines_sql}
    ), records AS (
        SELECT lines.*, header.fields AS names
        FROM lines LEFT JOIN (SELECT * FROM lines WHERE line_no = 1) header USING (file_name)
        WHERE lines.line_no > 1
    ), cells AS MATERIALIZED (
        SELECT file_name, line_no, column_no, name, CASE WHEN cell NOT IN {MISSING_TOKENS} THEN cell END AS cell
        FROM (
            SELECT file_name, line_no, generate_subscripts(names, 1) AS column_no,
                unnest(names) AS name, unnest(fields) AS cell
            FROM records WHERE len(fields) <= len(names)
        )
    )"""


_CELL_AS_DECIMAL = "TRY_CAST(trim(cell, ' ') AS DECIMAL(38, 18))"


def parse_lines_sql(
    suffix: str, schema: dict[str, str], lines_sql: str = _STRICT_LINES
) -> str:
    """Return a subquery with typed columns and any rejection ``reason`` for each line in files ending in ``suffix``."""
    headers = {name: name.removesuffix("_minutes") for name in schema}
    numeric_headers = [
        headers[name] for name, type_name in schema.items() if type_name == "double"
    ]
    column_by_type = {"bigint": "whole", "double": "number", "string": "cell"}
    columns = ", ".join(
        f"max({column_by_type[schema[name]]}) FILTER (name = '{headers[name]}') AS {name}"
        for name in schema
    )
    return f"""(
        WITH {_split_lines_ctes(lines_sql)}, bound AS (
            SELECT *, {parse_decimal_sql("cell")} AS number,
                CASE WHEN number IS NOT NULL AND {_CELL_AS_DECIMAL} % 1 = 0 THEN TRY_CAST({_CELL_AS_DECIMAL} AS BIGINT) END AS whole
            FROM cells WHERE column_no > 1
            QUALIFY row_number() OVER (PARTITION BY file_name, line_no, name ORDER BY column_no) = 1
        ), typed AS (
            SELECT file_name, line_no, {columns}, arg_min(name, column_no) FILTER (cell IS NOT NULL AND (
                name = 'patientunitstayid' AND whole IS NULL OR name IN {numeric_headers} AND number IS NULL
            )) AS unreadable
            FROM bound GROUP BY file_name, line_no
        )
        SELECT *, CASE
            WHEN names IS NULL OR NOT list_contains(names[2:], 'patientunitstayid') THEN 'bad_header'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN unreadable IS NOT NULL THEN 'bad_number'
        END AS reason
        FROM records LEFT JOIN typed USING (file_name, line_no) WHERE ends_with(file_name, '{suffix}')
    )"""


PARSED_EVENT_LINES = parse_lines_sql("_x.csv", RECORD_TYPES)
ACCEPTED_EVENT_LINES = f"""
    SELECT file_name, line_no, {", ".join(RECORD_TYPES)} FROM {PARSED_EVENT_LINES} WHERE reason IS NULL"""

REJECTED_EVENT_LINES = f"""
    SELECT file_name, line_no, reason, CASE WHEN reason = 'bad_number' THEN unreadable END AS bad_column, line_text
    FROM {PARSED_EVENT_LINES} WHERE reason IS NOT NULL"""

LENIENT_EVENT_LINES = parse_lines_sql("_x.csv", RECORD_TYPES, _LENIENT_LINES)
RECOVERED_EVENT_LINES = f"""
    SELECT file_name, line_no, separator, fields[-1] IS NULL AS cut_off, {", ".join(RECORD_TYPES)}
    FROM {LENIENT_EVENT_LINES} SEMI JOIN ({REJECTED_EVENT_LINES}) USING (file_name, line_no) WHERE reason IS NULL"""

OUTCOME_PER_STAY = f"""
    SELECT patientunitstayid, hospitaldischargestatus::INT AS hospitaldischargestatus, file_name, line_no,
        count(*) OVER stay AS line_count, count(DISTINCT hospitaldischargestatus) OVER stay = 2 AS conflicting
    FROM {parse_lines_sql("_y.csv", {"patientunitstayid": "bigint", "hospitaldischargestatus": "double"})}
    WHERE reason IS NULL AND patientunitstayid IS NOT NULL AND coalesce(hospitaldischargestatus, 0) IN (0, 1)
    WINDOW stay AS (PARTITION BY patientunitstayid)
    QUALIFY row_number() OVER (PARTITION BY patientunitstayid ORDER BY file_name, line_no) = 1"""

CSV_SCHEMA_REPORT = f"""
    WITH {_split_lines_ctes()}
    SELECT file_name, column_no::INT AS column_no, column_name,
        CASE count(cell)
            WHEN 0 THEN 'empty'
            WHEN count(*) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'integer'
            WHEN count({parse_decimal_sql("cell")}) THEN 'decimal'
            ELSE 'text'
        END AS inferred_type,
        count(cell) AS filled_count, count(line_no) - count(cell) AS missing_count
    FROM (
        SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
        FROM lines WHERE line_no = 1
    ) LEFT JOIN cells USING (file_name, column_no)
    GROUP BY file_name, column_no, column_name"""

_LOADED_FEATURES = stay_features_sql("loaded", "file_name, line_no")
CSV_FEATURE_MATRIX = f"""
    WITH loaded AS MATERIALIZED ({ACCEPTED_EVENT_LINES} AND ends_with(file_name, 'train_x.csv'))
    {join_labels_sql(scaled(_LOADED_FEATURES, _LOADED_FEATURES, "file_name, line_no"), f"({OUTCOME_PER_STAY})")}"""

EVENT_ARCHIVE = " UNION ALL BY NAME ".join(
    f"SELECT '{origin}' AS origin, * FROM {clean_events_sql(origin)}"
    for origin in ("train_events", "score_events", "event_feed")
)
