"""Left joins that handle key skew on the left side."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wardscore.functions.sql import ident, quote_identifiers
from wardscore.operators.columns import append_columns, project
from wardscore.session import materialize

SALT_BUCKETS = 1024
MAX_BROADCAST_BYTES = 32 << 20


def left_join_all(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join DataFrames to the first one, which must have at most one row per join key."""
    return reduce(lambda left, right: left.join(right, key, "left"), dfs)


def salted_left_join(
    left_df: DataFrame, right_dfs: Sequence[DataFrame], key: str, row_id: Sequence[str]
) -> DataFrame:
    """Left-join ``right_dfs`` to ``left_df``, whose join key may be arbitrarily skewed or null.

    Left rows are salted by ``row_id``. The right tables are joined once per key, then replicated only to the salt
    buckets that key uses: a single-row key needs no replication, and a hot key is spread over up to
    ``SALT_BUCKETS`` tasks. ``left_df`` is read twice, so pass a scan or a materialized table.
    """
    salted_df = left_df.selectExpr(
        "*",
        f"int(pmod(xxhash64({quote_identifiers(row_id)}), {SALT_BUCKETS})) AS _salt",
    )
    key_salts_df = (
        salted_df.where(f"{ident(key)} IS NOT NULL")
        .groupBy(ident(key))
        .agg(expr("collect_set(_salt) AS _salt"))
    )
    # The right tables grow with the data, so use merge hints to stop Spark broadcasting one based on a size estimate.
    merged_df = left_join_all(
        [key_salts_df, *(right_df.hint("merge") for right_df in right_dfs)], key
    )
    replicated_df = append_columns(merged_df, {"_salt": "explode(_salt)"}).hint("merge")
    return _left_columns_first(
        salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt"), left_df
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that is usually small but grows with the data.

    If its measured size is within ``MAX_BROADCAST_BYTES``, the lookup table is broadcast to avoid shuffling
    ``df``. Otherwise the join falls back to :func:`salted_left_join`.
    """
    lookup_df = materialize(lookup_df)
    if not _fits_broadcast(lookup_df):
        return salted_left_join(df, [lookup_df], key, row_id)
    return _left_columns_first(df.join(broadcast(lookup_df), key, "left"), df)


def semi_join(
    df: DataFrame,
    values_df: DataFrame,
    column: str,
    row_id: Sequence[str],
    size_bytes: float = math.inf,
) -> DataFrame:
    """Semi-join ``df`` to ``values_df`` on ``column``, matching nulls and handling skew like :func:`lookup_join`.

    If the size of ``values_df`` is known, pass ``size_bytes`` to avoid an extra scan when it can be broadcast.
    """
    if size_bytes <= MAX_BROADCAST_BYTES:
        keys_df = broadcast(values_df.selectExpr(f"{ident(column)} AS _wanted"))
        return df.join(keys_df, expr(f"{ident(column)} <=> _wanted"), "left_semi")
    key_struct = f"struct({ident(column)}) AS _value"
    keys_df = values_df.selectExpr(key_struct, "true AS _wanted").distinct()
    return project(
        lookup_join(df.selectExpr("*", key_struct), keys_df, "_value", row_id).where(
            "_wanted"
        ),
        df.columns,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the right side of a join and mark it for broadcast if its measured size is within the limit.

    Otherwise both sides are shuffled, and adaptive query execution splits skewed partitions.
    """
    df = materialize(df)
    return broadcast(df) if _fits_broadcast(df) else df.hint("merge")


def attach_labels(
    features: DataFrame, labels: DataFrame, key: str, label: str, row_id: Sequence[str]
) -> DataFrame:
    """Join each entity's ``label`` to its feature rows. Unlabeled entities get null."""
    return salted_left_join(features, [project(labels, [key, label])], key, row_id)


def _fits_broadcast(df: DataFrame) -> bool:
    """Check ``df`` against the broadcast limit, conservatively sizing each row as its JSON plus 8 bytes per field."""
    row_bytes = f"octet_length(to_json(struct(*))) + {8 * len(df.columns)}"
    return (
        df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]
        <= MAX_BROADCAST_BYTES
    )


def _left_columns_first(joined_df: DataFrame, left_df: DataFrame) -> DataFrame:
    return joined_df.selectExpr(
        *map(ident, left_df.columns), f"* EXCEPT ({quote_identifiers(left_df.columns)})"
    )
