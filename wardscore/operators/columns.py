"""Shuffle-free projections that add, drop, reorder and assemble columns."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardscore.functions.sql import Scalar, ident, quote_identifiers, literal

FEATURES = "features"


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order. Names are quoted, so they may contain dots and spaces."""
    return df.selectExpr(*map(ident, columns))


def append_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add columns from SQL expressions in a single projection. Existing columns are replaced in place."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def drop_by_position(df: DataFrame, positions: Collection[int]) -> DataFrame:
    """Drop columns by zero-based position, e.g. an exported index with an unknown or duplicate name."""
    kept_positions = [
        position for position in range(len(df.columns)) if position not in positions
    ]
    numbered_df = df.toDF(*map(str, range(len(df.columns))))
    return numbered_df.selectExpr(
        *(
            f"`{position}` AS {ident(df.columns[position])}"
            for position in kept_positions
        )
    )


def project_rename(
    df: DataFrame, drop: Collection[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop and rename columns, preserving column order."""
    aliases = {
        name: (rename or {}).get(name, name) for name in df.columns if name not in drop
    }
    return df.selectExpr(
        *(f"{ident(old)} AS {ident(new)}" for old, new in aliases.items())
    )


def ensure_columns(df: DataFrame, defaults: Mapping[str, Scalar]) -> DataFrame:
    """Add a constant column for each name in ``defaults`` that is missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = {
        name: literal(value)
        for name, value in defaults.items()
        if name not in existing_columns
    }
    return append_columns(df, missing_columns) if missing_columns else df


def conform_schema(
    df: DataFrame, types: Mapping[str, str | None], default: Scalar = None
) -> DataFrame:
    """Select exactly the columns in ``types``, in order, casting each unless its type is None.

    Missing columns are filled with ``default``.
    """
    casts = (
        (
            f"CAST({ident(name)} AS {type_name}) AS {ident(name)}"
            if type_name
            else ident(name)
        )
        for name, type_name in types.items()
    )
    return ensure_columns(df, dict.fromkeys(types, default)).selectExpr(*casts)


def split_column_roles(
    columns: Iterable[str], passthrough: Collection[str]
) -> tuple[list[str], list[str]]:
    """Split ``columns`` into passthrough columns and columns to scale, preserving order."""
    passthrough_columns, columns_to_scale = [], []
    for name in columns:
        (passthrough_columns if name in passthrough else columns_to_scale).append(name)
    return passthrough_columns, columns_to_scale


def feature_vector(features: Sequence[str]) -> str:
    """Return a SQL expression that assembles numeric columns into an ``array<double>``."""
    return f"CAST(array({quote_identifiers(features)}) AS array<double>)"


def assemble_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str], mllib: bool = False
) -> DataFrame:
    """Assemble ``features`` into an array, or a vector if ``mllib``. ID and label columns in ``keep`` pass through."""
    features_df = df.selectExpr(
        *map(ident, keep), f"{feature_vector(features)} AS {FEATURES}"
    )
    return (
        features_df.withColumn(FEATURES, array_to_vector(col(FEATURES)))
        if mllib
        else features_df
    )


def union_all_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
