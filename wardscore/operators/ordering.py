"""Running sums and ranks over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardscore.functions.sql import ident, quote_identifiers
from wardscore.operators.columns import project_rename
from wardscore.session import materialize

ROWS_PER_SLICE = 1 << 14


def add_running_totals(
    df: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total`` for each of ``columns``.

    A window over ``group`` would process each group in a single task. Instead, the sorted rows are split into slices
    of at most ``ROWS_PER_SLICE``, each slice is summed independently, and only the subtotals go through a group-level
    window. The slices are materialized because range partition boundaries are sampled. ``order`` must be unique
    within a group.
    """
    slice_id = f"monotonically_increasing_id() DIV {ROWS_PER_SLICE}"
    sliced_df = materialize(
        df.orderBy(*map(ident, [*group, *order])).selectExpr(
            "*",
            f"struct(struct({quote_identifiers(group) or 0}) AS grp, {slice_id} AS no) AS _slice",
        )
    )
    sums_df = sliced_df.groupBy("_slice").agg(
        *(expr(f"sum({ident(name)}) AS {ident(name)}") for name in columns)
    )
    slice_exprs, row_exprs = [], []
    for name in columns:
        offset, before, total = (
            ident(f"{name}_{suffix}") for suffix in ("start", "before", "total")
        )
        slice_exprs += [
            f"{_sum_preceding(name, '_slice.grp', '_slice.no')} AS {offset}",
            f"sum({ident(name)}) OVER (PARTITION BY _slice.grp) AS {total}",
        ]
        row_exprs += [
            f"{offset} + {_sum_preceding(name, '_slice', quote_identifiers(order))} AS {before}",
            total,
        ]
    offsets_df = sums_df.selectExpr("_slice", *slice_exprs)
    return sliced_df.join(offsets_df, "_slice").selectExpr(
        *map(ident, df.columns), *row_exprs
    )


def add_row_numbers(
    df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a zero-based row number within each group as column ``name``, along with ``group_size``."""
    numbered_df = add_running_totals(
        df.selectExpr("*", "1L AS _row"), group, order, ["_row"]
    )
    return project_rename(
        numbered_df,
        drop=["_row"],
        rename={"_row_before": name, "_row_total": "group_size"},
    )


def _sum_preceding(column: str, partition: str, order: str) -> str:
    window_spec = f"PARTITION BY {partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum({ident(column)}) OVER ({window_spec}), 0)"
