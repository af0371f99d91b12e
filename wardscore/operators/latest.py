"""Select the latest row per group, in long or wide format.

The latest row has the largest ``order``, with ties broken by the smallest ``seq`` columns. The entire row is
selected, including its nulls. Rows with a missing key or a null or non-finite ``order`` are never selected.

These operators use aggregations instead of windows, so each task reduces its rows to one candidate per group
before the shuffle. A heavily skewed group therefore costs no more than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from wardscore.functions.sql import Scalar, ident, quote_identifiers, literal
from wardscore.operators.cleaning import has_value
from wardscore.operators.columns import append_columns
from wardscore.operators.joins import lookup_join, left_join_all
from wardscore.operators.ordering import add_row_numbers
from wardscore.session import materialize


def latest_per_entity(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    seq: Sequence[str],
    compact: bool = False,
) -> DataFrame:
    """Deduplicate on the ``key`` columns, keeping the latest row.

    By default, each candidate is shuffled with a copy of ``order`` and ``seq`` as its sort key. ``compact`` compares
    the row's own fields instead, which requires a numeric ``order`` and that rows with equal ``seq`` are duplicates.
    """
    payload = [name for name in df.columns if name not in key]
    sort_key = _descending_sort_key(df, order)
    if compact:
        value_columns = [name for name in payload if name not in (order, *seq)]
        agg_expr = f"min(struct({sort_key} AS {ident(order)}, {quote_identifiers([*seq, *value_columns])})) AS _winner"
    else:
        agg_expr = f"min_by(struct({quote_identifiers(payload)}), struct({sort_key}, {quote_identifiers(seq)})) AS _winner"
    latest_df = (
        df.where(" AND ".join(has_value(df, name) for name in (*key, order)))
        .groupBy(*map(ident, key))
        .agg(expr(agg_expr))
        .selectExpr(
            *(
                ident(name) if name in key else f"_winner.{ident(name)}"
                for name in df.columns
            )
        )
    )
    # The numeric sort key is its own inverse, so applying it again restores the original value.
    return append_columns(latest_df, {order: sort_key}) if compact else latest_df


def latest_per_type(
    df: DataFrame,
    key: str,
    type_columns: Sequence[str],
    order: str,
    seq: Sequence[str],
    compact: bool = False,
) -> DataFrame:
    """Return the latest row for each entity and reading type. Rows without a type are skipped."""
    return latest_per_entity(df, [key, *type_columns], order, seq, compact)


def pivot_fixed(
    df: DataFrame,
    key: Sequence[str],
    type_column: str,
    types: Mapping[str, Scalar],
    payload: Sequence[str],
    order: str,
    seq: Sequence[str],
) -> DataFrame:
    """Pivot each entity's latest readings into one column per declared type, with a single shuffle.

    ``types`` maps output columns to reading types. Each column is a struct with ``order``, ``seq`` and
    ``payload``, or null if the entity has no such reading. Every non-null key of ``df`` gets a row.

    The structs sort newest first, so ``least`` and ``min`` can merge pivots from different batches or days.
    """
    fields = quote_identifiers(dict.fromkeys([*seq, order, *payload]))
    reading_expr = f"if({has_value(df, order)}, struct({_descending_sort_key(df, order)} AS staleness, {fields}), NULL)"
    agg_exprs = (
        expr(f"min(_reading) FILTER (WHERE _type = {literal(value)}) AS {ident(name)}")
        for name, value in types.items()
    )
    valid_df = df.where(" AND ".join(has_value(df, name) for name in key))
    if not types:
        return valid_df.selectExpr(*map(ident, key)).distinct()
    readings_df = valid_df.selectExpr(
        *map(ident, key),
        f"{ident(type_column)} AS _type",
        f"{reading_expr} AS _reading",
    )
    return readings_df.groupBy(*map(ident, key)).agg(*agg_exprs)


def pivot_dynamic(
    df: DataFrame,
    key: str,
    type_column: str,
    payload: Sequence[str],
    order: str,
    seq: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Pivot the latest readings of all types found in ``df``, returning the pivot and its legend.

    The legend maps each type to a zero-based ``type_no`` in order of first appearance. For each non-null key, the pivot
    has a ``cells`` array in that order, holding structs of ``order`` and ``payload``, or null for missing readings.
    For a high-cardinality type column, :mod:`wardscore.operators.sparse` is cheaper.
    """
    by_type = df.where(f"{ident(type_column)} IS NOT NULL").groupBy(ident(type_column))
    indexed_df = add_row_numbers(
        by_type.agg(expr(f"min(struct({quote_identifiers(seq)})) AS _first")),
        [],
        ["_first", type_column],
    )
    legend_df = materialize(
        indexed_df.selectExpr("int(position) AS type_no", ident(type_column))
    )

    latest_df = lookup_join(
        latest_per_type(df, key, [type_column], order, seq), legend_df, type_column, seq
    )
    entry_expr = f"struct(type_no, struct({quote_identifiers(dict.fromkeys([order, *payload]))}))"
    entries_df = latest_df.groupBy(ident(key)).agg(
        expr(f"sort_array(collect_list({entry_expr})) AS _entries")
    )
    keys_df = df.where(has_value(df, key)).selectExpr(ident(key)).distinct()
    # Pad each reading with one leading null per skipped type, which keeps the cost linear in the number of types.
    gap_size = "entry.type_no - coalesce(get(_entries, i - 1).type_no, -1) - 1"
    padded = f"flatten(transform(_entries, (entry, i) -> concat(array_repeat(NULL, {gap_size}), array(entry.col2))))"
    trailing_nulls = f"array_repeat(NULL, {legend_df.count()} - coalesce(try_element_at(_entries, -1).type_no + 1, 0))"
    cells_expr = f"concat(coalesce({padded}, array()), {trailing_nulls}) AS cells"
    return (
        left_join_all([keys_df, entries_df], key).selectExpr(ident(key), cells_expr),
        legend_df,
    )


def merge_pivots(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Merge two :func:`pivot_fixed` results. Equivalent to pivoting the union of their inputs."""
    reading_columns = [ident(name) for name in left_df.columns if name != key]
    joined_df = left_df.alias("one").join(right_df.alias("other"), key, "full")
    return joined_df.selectExpr(
        ident(key),
        *(f"least(one.{name}, other.{name}) AS {name}" for name in reading_columns),
    )


def _descending_sort_key(df: DataFrame, order: str) -> str:
    """Return a SQL sort key that reverses ``order``, is overflow-safe and is independent of the session time zone."""
    data_type = df.schema[order].dataType
    column = ident(order)
    if isinstance(data_type, TimestampNTZType):
        return f"(TIMESTAMP_NTZ'1970-01-01 00:00:00' - {column})"
    if isinstance(data_type, TimestampType):
        return f"~unix_micros({column})"
    if isinstance(data_type, DateType):
        return f"~unix_date({column})"
    return f"~{column}" if isinstance(data_type, IntegralType) else f"-{column}"
