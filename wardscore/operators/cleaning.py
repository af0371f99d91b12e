"""Row-wise cleaning: missing values, defaults, sentinels and casts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from wardscore.functions.numbers import (
    finite_or_null,
    is_finite,
    parse_decimal,
    parse_small_whole,
    parse_whole,
)
from wardscore.functions.sql import Scalar, ident, literal, literals, translate
from wardscore.operators.columns import append_columns

_STRICT_PARSERS = {
    "double": parse_decimal,
    "bigint": parse_whole,
    "int": parse_small_whole,
}


def has_value(df: DataFrame, column: str) -> str:
    """Return a SQL predicate for a non-null ``column``. NaN and infinities count as null; empty strings do not."""
    return (
        is_finite(ident(column))
        if _is_floating(df, column)
        else f"({ident(column)} IS NOT NULL)"
    )


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return append_columns(
        df,
        {
            name: finite_or_null(ident(name))
            for name in df.columns
            if _is_floating(df, name)
        },
    )


def is_none_of(column: str, values: Iterable[Scalar]) -> str:
    """Return a SQL predicate that ``column`` is not in ``values``. Unlike ``NOT IN``, it is true for null."""
    return f"({ident(column)} IS NULL OR {ident(column)} NOT IN ({literals(values)}))"


def exclude_values(df: DataFrame, column: str, values: Iterable[Scalar]) -> DataFrame:
    """Filter out rows where ``column`` is in ``values``, keeping rows where it is null."""
    return df.where(is_none_of(column, values))


def impute_by_group(
    df: DataFrame, group: str, defaults: Mapping[str, Mapping[Scalar, Scalar]]
) -> DataFrame:
    """Fill nulls with ``defaults[column][group value]``. Groups without a default keep their nulls."""
    fill_exprs = {
        column: f"coalesce({ident(column)}, {translate(ident(group), group_defaults)})"
        for column, group_defaults in defaults.items()
    }
    return append_columns(df, fill_exprs)


def impute_constant(df: DataFrame, defaults: Mapping[str, Scalar]) -> DataFrame:
    """Fill nulls with a constant default per column."""
    fill_exprs = {
        column: f"coalesce({ident(column)}, {literal(value)})"
        for column, value in defaults.items()
    }
    return append_columns(df, fill_exprs)


def zero_fill(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill nulls in the given numeric columns with 0."""
    return df.fillna(0, list(map(ident, columns)))


def replace_sentinel(
    df: DataFrame, column: str, mapping: Mapping[Scalar, Scalar]
) -> DataFrame:
    """Replace values in ``column`` that exactly match a key of ``mapping``."""
    return append_columns(
        df, {column: translate(ident(column), mapping, otherwise=ident(column))}
    )


def decode_top_coded(
    df: DataFrame, column: str, mapping: Mapping[str, int], max_digits: int = 9
) -> DataFrame:
    """Parse a string column as integers, using ``mapping`` for top-coded values such as ``> 89``.

    Values that are neither a mapped code nor a number of up to ``max_digits`` ASCII digits become null.
    """
    digits_pattern = literal(rf"^ *+[0-9]{{1,{max_digits}}} *+\z")
    parse_expr = f"if({ident(column)} RLIKE {digits_pattern}, try_cast({ident(column)} AS int), NULL)"
    return append_columns(
        df, {column: translate(ident(column), mapping, otherwise=parse_expr)}
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast columns to ``types``. Numeric strings must be plain decimals, and whole numbers for integer types.

    A value that cannot be converted fails the job if ``strict``, and becomes null otherwise.
    """
    source_types = dict(df.dtypes)
    casts = {}
    for column, type_name in types.items():
        parser = (
            _STRICT_PARSERS.get(type_name) if source_types[column] == "string" else None
        )
        source = ident(column)
        casts[column] = (
            f"try_cast({parser(source) if parser else source} AS {type_name})"
        )
        if strict:
            error_message = f"concat({literal(f'{column} cannot be read as {type_name}: ')}, string({source}))"
            casts[column] = (
                f"if({source} IS NULL, NULL, coalesce({casts[column]}, raise_error({error_message})))"
            )
    return append_columns(df, casts)


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))
