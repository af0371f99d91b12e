"""Split a CSV line into fields, with strict RFC 4180 or lenient quoting.

Spark's CSV reader silently repairs malformed quoting and assumes one header for all files. These
expressions let a loader detect malformed lines and map each file's columns by its own header.
"""

from wardscore.functions.sql import literal, literals

# The empty field, followed by the missing-value tokens that DataFrame libraries and spreadsheets write.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_QUOTED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_UP_TO_COMMA = r'"?((?<=")(?:[^"]++|"")*+|[^",]*+)"?,'
_CLOSED_QUOTE = r'(?s)^"((?:[^"]++|"")*+)"(.*)'


def strip_carriage_return(line: str) -> str:
    """Remove one trailing carriage return from ``line``."""
    return f"if(endswith({line}, '\\r'), left({line}, length({line}) - 1), {line})"


def strip_byte_order_mark(line: str) -> str:
    """Remove a leading byte-order mark from ``line``."""
    return f"if(startswith({line}, '\\uFEFF'), substr({line}, 2), {line})"


def split_fields(line: str) -> str:
    """Split ``line`` into fields without their outer quotes, or return null if its quoting is malformed.

    Inner quotes stay doubled; apply :func:`unescape` to the fields that are used.
    """
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE {literal(_WELL_QUOTED_LINE)}
            THEN regexp_extract_all(concat({line}, ','), {literal(_CONTENT_UP_TO_COMMA)}, 1)
    END"""


def split_leniently(line: str, separator: str = ",") -> str:
    """Split any ``line`` into fields in the format of :func:`split_fields`, with the same result if it is well formed.

    A quote only opens at the start of a field. Stray quotes and anything after a closing quote are literal text.
    A final field with an unterminated quote is treated as truncated and becomes null.
    """
    field_pattern = literal(
        rf'{separator}("(?:[^"]++|"")*+(?:"[^{separator}]*+)?|[^{separator}]*+)'
    )
    quoted, trailing = (
        f"regexp_extract(field, {literal(_CLOSED_QUOTE)}, {group})" for group in (1, 2)
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, {literal(separator)}, -1)
        ELSE transform(regexp_extract_all(concat({literal(separator)}, {line}), {field_pattern}, 1), field -> CASE
            WHEN NOT startswith(field, '"') THEN replace(field, '"', '""')
            WHEN field RLIKE {literal(_CLOSED_QUOTE)} THEN concat({quoted}, replace({trailing}, '"', '""'))
        END)
    END"""


def unescape(field: str) -> str:
    """Unescape the doubled quotes in a field returned by :func:`split_fields`."""
    return f"""replace({field}, '""', '"')"""


def null_if_missing(field: str) -> str:
    """Return ``field``, or null if it is empty or a missing-value token."""
    return f"if({field} IN ({literals(MISSING_TOKENS)}), NULL, {field})"
