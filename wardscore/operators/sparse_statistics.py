"""Moments, AUROC and scaling for sparse vectors. Implicit zeros are accounted for without densifying the vectors.

Inputs come from :func:`wardscore.operators.sparse.assemble_sparse`. They are scanned more than once, so they
should derive from a materialized table. Slots populated in every row do not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardscore.functions.moments import safe_stddev_pop, safe_mean
from wardscore.functions.sql import ident
from wardscore.operators.joins import lookup_join, left_join_all
from wardscore.operators.metrics import auroc

_CELLS_EXPR = "arrays_zip(slots, slot_values)"


def slot_moments(vectors: DataFrame, legend: DataFrame) -> DataFrame:
    """Add each slot's non-zero count (``filled_rows``), ``mean`` and population ``std`` over all rows to the legend.

    A constant slot has a standard deviation of exactly 0. Both moments are null for empty input.
    """
    row_count = vectors.count()
    nonzero_stats = (
        vectors.selectExpr(f"inline({_CELLS_EXPR}) AS (slot, value)")
        .groupBy("slot")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS _rows",
                    f"{safe_mean('value')} AS _mean",
                    f"{safe_stddev_pop('value')} AS _std",
                ],
            )
        )
    )
    density = f"try_divide(_rows, {row_count})"
    sparsity = f"try_divide({row_count} - _rows, {row_count})"
    return (
        left_join_all([legend, nonzero_stats], "slot")
        .fillna(0, ["_rows", "_mean", "_std"])
        .selectExpr(
            *map(ident, legend.columns),
            "_rows AS filled_rows",
            f"{density} * _mean AS mean",
            f"sqrt({density}) * hypot(_std, sqrt({sparsity}) * _mean) AS std",
        )
    )


def slot_auroc(vectors: DataFrame, legend: DataFrame, label: str) -> DataFrame:
    """Add each slot's exact ``auroc`` to the legend, using its value as the score; null if either class is missing.

    Only non-zero cells are ranked. Implicit zeros all tie, so their contribution is derived from the per-class counts
    of cells above and below 0. Rows whose label is not 0 or 1 are ignored.
    """
    labelled = vectors.where(f"{ident(label)} IN (0, 1)")
    negatives, positives = labelled.selectExpr(
        *(f"count_if({ident(label)} = {value})" for value in (0, 1))
    ).first()
    cells = labelled.selectExpr(
        f"{ident(label)} AS label", f"inline({_CELLS_EXPR}) AS (slot, value)"
    )
    nonzero_auroc = auroc(cells, "label", "value", ["slot"]).toDF(
        "slot", "_positives", "_negatives", "_area"
    )
    sign_counts = cells.groupBy("slot").agg(
        expr("count_if(label = 1 AND value > 0) AS _above"),
        expr("count_if(label = 0 AND value < 0) AS _below"),
    )
    slot_stats = nonzero_auroc.join(sign_counts, "slot")
    positives_at_zero = f"double({positives} - _positives)"
    negatives_at_zero = f"double({negatives} - _negatives)"
    u_stat = f"""_area * _positives * _negatives
        + _above * {negatives_at_zero} + {positives_at_zero} * (_below + {negatives_at_zero} / 2)"""
    return (
        left_join_all([legend, slot_stats], "slot")
        .fillna(0, slot_stats.columns)
        .selectExpr(
            *map(ident, legend.columns),
            f"try_divide({u_stat}, double({positives}) * {negatives}) AS auroc",
        )
    )


def scale_sparse(
    vectors: DataFrame, divisors: DataFrame, row_id: Sequence[str]
) -> DataFrame:
    """Divide each cell by the ``divisor`` of its ``slot``, dropping cells whose slot has no divisor.

    Values are not centred, as that would densify the vectors without changing distances. ``row_id`` must be unique.
    """
    other_columns = [
        ident(name) for name in vectors.columns if name not in ("slots", "slot_values")
    ]
    cells = vectors.selectExpr(
        *other_columns, f"inline_outer({_CELLS_EXPR}) AS (_slot, _value)"
    )
    joined_df = lookup_join(
        cells,
        divisors.selectExpr("slot AS _slot", "divisor AS _divisor"),
        "_slot",
        row_id,
    )
    cell_expr = "if(_value / _divisor != 0, struct(_slot AS slot, _value / _divisor AS value), NULL)"
    scaled_df = joined_df.groupBy(*other_columns).agg(
        expr(f"sort_array(collect_list({cell_expr})) AS _cells")
    )
    return scaled_df.selectExpr(
        *other_columns, "_cells.slot AS slots", "_cells.value AS slot_values"
    )
