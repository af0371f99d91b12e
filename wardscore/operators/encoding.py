"""Vocabularies and indicator columns. Categories are matched exactly, and null is never treated as a category."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardscore.functions.sql import flag, ident, literal
from wardscore.operators.columns import append_columns
from wardscore.operators.joins import lookup_join
from wardscore.operators.ordering import add_row_numbers
from wardscore.session import materialize


def stack_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the non-null values of ``columns`` into ``column_name`` and ``category``, retaining ``keep``."""
    return df.unpivot(list(keep), list(columns), "column_name", "category").where(
        "category IS NOT NULL"
    )


def build_vocabulary(df: DataFrame, columns: Sequence[str], seq: str) -> DataFrame:
    """Compute the ``row_count`` and minimum ``seq`` per ``column_name`` and ``category`` in a single scan."""
    return (
        stack_categories(df, columns, keep=[seq])
        .groupBy("column_name", "category")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"min({ident(seq)}) AS {ident(f'first_{seq}')}"),
        )
    )


def index_categories(
    vocabulary_df: DataFrame, order: str, output_column: str
) -> DataFrame:
    """Add ``output_column``, the zero-based integer index of each category within its column, sorted by ``order``."""
    indexed_df = add_row_numbers(
        vocabulary_df, ["column_name"], [order], output_column
    ).drop("group_size")
    return append_columns(indexed_df, {output_column: f"int({ident(output_column)})"})


def build_category_legend(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each ``column_name`` and ``category`` to its sorted ``position``, used as its one-hot array index."""
    return add_row_numbers(
        stack_categories(df, columns).distinct(), ["column_name"], ["category"]
    )


def one_hot_encode(
    df: DataFrame,
    column: str,
    vocabulary: Mapping[str, str] | None = None,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """One-hot encode ``column`` without dropping a category. Null and unknown values encode as all zeros.

    ``vocabulary`` maps each output column to its category. If it is omitted, cardinality is unbounded, so the
    categories in ``df`` are encoded with :func:`one_hot_encode_arrays`, and ``row_id`` defaults to all columns.
    """
    if vocabulary is None:
        return one_hot_encode_arrays(df, df, [column], row_id or df.columns)
    flags = {
        name: flag(f"{ident(column)} = {literal(category)}")
        for name, category in vocabulary.items()
    }
    return append_columns(df, flags)


def one_hot_encode_arrays(
    df: DataFrame, fit_df: DataFrame, columns: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """One-hot encode ``columns`` using the sorted categories of ``fit_df``, without collecting them to the driver.

    Adds ``<column>_index``, null for out-of-vocabulary values, and the 0/1 array ``<column>_flags``. For
    high-cardinality columns, :mod:`wardscore.operators.sparse` is cheaper.
    """
    vocabulary_df = materialize(build_category_legend(fit_df, columns))
    sizes = dict(
        vocabulary_df.where("position = 0")
        .select("column_name", "group_size")
        .collect()
    )
    for column in columns:
        index = ident(f"{column}_index")
        index_df = vocabulary_df.where(f"column_name = {literal(column)}").selectExpr(
            f"category AS {ident(column)}", f"int(position) AS {index}"
        )
        flags = f"transform(array_repeat(0, {sizes.get(column, 0)}), (zero, at) -> {flag(f'at = {index}')})"
        df = append_columns(
            lookup_join(df, index_df, column, row_id), {f"{column}_flags": flags}
        )
    return df


def add_presence_flags(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``has_<column>`` indicators, set to 1 where a pivoted reading exists, even if its value is null."""
    return append_columns(
        df, {f"has_{name}": flag(f"{ident(name)} IS NOT NULL") for name in columns}
    )
