"""Exact binary classification metrics per group. Labels are 0 or 1, and 1 is the positive class."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wardscore.functions.sql import ident
from wardscore.operators.joins import lookup_join
from wardscore.operators.ordering import add_running_totals

CONFUSION_CELLS = (
    "true_positives",
    "false_positives",
    "true_negatives",
    "false_negatives",
)


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, group: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count``, the four confusion matrix counts and ``accuracy``, which is null for empty input."""
    actual = ident(label)
    predicted = ident(prediction)
    return df.groupBy(*group).agg(
        expr("count(*) AS row_count"),
        expr(f"count_if({predicted} = 1 AND {actual} = 1) AS true_positives"),
        expr(f"count_if({predicted} = 1 AND {actual} = 0) AS false_positives"),
        expr(f"count_if({predicted} = 0 AND {actual} = 0) AS true_negatives"),
        expr(f"count_if({predicted} = 0 AND {actual} = 1) AS false_negatives"),
        expr(f"try_divide(count_if({predicted} = {actual}), count(*)) AS accuracy"),
    )


def accuracy(
    df: DataFrame, label: str, prediction: str, group: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and ``accuracy``, the fraction of rows whose prediction equals their label."""
    return confusion_matrix(df, label, prediction, group).drop(*CONFUSION_CELLS)


def auroc(
    df: DataFrame, label: str, score: str, group: Sequence[str] = ()
) -> DataFrame:
    """Return ``positives``, ``negatives`` and ``auroc``, which is null if either class is missing.

    AUROC is the fraction of positive-negative pairs that are concordant (the positive scores higher), with ties
    counting as half. Pairs are never materialized: distinct scores are sorted once, concordant pairs are counted
    within each batch, and only the batch subtotals go through a window.
    """
    counts_df = _class_counts(df, label, score, group).orderBy(*group, "threshold")
    schema = counts_df.withColumn("wins", lit(0.0)).schema
    partials_df = counts_df.mapInArrow(
        lambda batches: (
            _compute_auroc_partials(batch, len(group)) for batch in batches
        ),
        schema,
    )
    window = (
        Window.partitionBy(*group or [lit(0)])
        .orderBy("threshold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    u_statistic = "sum(wins + double(positives) * coalesce(negatives_before, 0))"
    return (
        partials_df.withColumn("negatives_before", F.sum("negatives").over(window))
        .groupBy(*group)
        .agg(
            expr("coalesce(sum(positives), 0) AS positives"),
            expr("coalesce(sum(negatives), 0) AS negatives"),
            expr(
                f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auroc"
            ),
        )
    )


def add_placement_values(
    df: DataFrame, label: str, score: str, row_id: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name``, the fraction of the opposite class a row is correctly ranked against (ties count as half).

    Its mean over either class is the AUROC, and its per-class variances give the standard error (DeLong et al. 1988).
    ``df`` is read twice, so it should derive from a materialized table.
    """
    lookup_df = _cumulative_class_counts(df, label, score, []).selectExpr(
        "threshold AS _score",
        "try_divide(negatives_before + negatives / 2D, negatives_total) AS _below",
        "try_divide(positives_total - positives_before - positives / 2D, positives_total) AS _above",
    )
    joined_df = lookup_join(
        df.selectExpr("*", f"double({ident(score)}) + 0D AS _score"),
        lookup_df,
        "_score",
        row_id,
    )
    return joined_df.selectExpr(
        *map(ident, df.columns),
        f"if({ident(label)} = 1, _below, _above) AS {ident(name)}",
    )


def roc_curve(
    df: DataFrame, label: str, score: str, group: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per distinct score, with the counts and rates for ``score >= threshold``."""
    return _cumulative_class_counts(df, label, score, group).selectExpr(
        *map(ident, group),
        "threshold",
        "positives_total - positives_before AS true_positives",
        "negatives_total - negatives_before AS false_positives",
        "try_divide(positives_total - positives_before, positives_total) AS tpr",
        "try_divide(negatives_total - negatives_before, negatives_total) AS fpr",
    )


def find_best_threshold(
    df: DataFrame, label: str, score: str, group: Sequence[str]
) -> DataFrame:
    """Return each group's most accurate decision rule, either ``score >= threshold`` or ``score <= threshold``.

    Ties are broken by preferring the ``at_least`` direction, then the smallest threshold. ``baseline_accuracy``
    is the accuracy of always predicting the negative class.
    """
    rules_df = _cumulative_class_counts(df, label, score, group).selectExpr(
        "*",
        """stack(2,
            'at_least', positives_total - positives_before, negatives_total - negatives_before,
            'at_most', positives_before + positives, negatives_before + negatives
        ) AS (direction, true_positives, false_positives)""",
    )
    rule_expr = """struct(
        direction, threshold, true_positives, false_positives,
        negatives_total - false_positives AS true_negatives,
        positives_total - true_positives AS false_negatives,
        (true_positives + negatives_total - false_positives) / (positives_total + negatives_total) AS accuracy,
        negatives_total / (positives_total + negatives_total) AS baseline_accuracy
    )"""
    best_rule = expr(
        f"min_by({rule_expr}, struct(false_positives - true_positives, direction, threshold)) AS rule"
    )
    return rules_df.groupBy(*group).agg(best_rule).select(*group, "rule.*")


def _cumulative_class_counts(
    df: DataFrame, label: str, score: str, group: Sequence[str]
) -> DataFrame:
    """Return the class counts at and below each distinct score, along with the group totals."""
    return add_running_totals(
        _class_counts(df, label, score, group),
        group,
        ["threshold"],
        ["positives", "negatives"],
    )


def _class_counts(
    df: DataFrame, label: str, score: str, group: Sequence[str]
) -> DataFrame:
    """Count both classes at each distinct score. Equal scores are partially aggregated before the shuffle."""
    return df.groupBy(*group, expr(f"double({ident(score)}) + 0D AS threshold")).agg(
        expr(f"count_if({ident(label)} = 1) AS positives"),
        expr(f"count_if({ident(label)} = 0) AS negatives"),
    )


def _compute_auroc_partials(batch: pa.RecordBatch, n_keys: int) -> pa.RecordBatch:
    """Reduce a batch of sorted class counts to each group's minimum score, class totals and Mann-Whitney U."""
    is_group_start = np.arange(len(batch)) == 0
    for key in batch.columns[:n_keys]:
        is_group_start[1:] |= (
            np.diff(key.dictionary_encode(null_encoding="encode").indices.to_numpy())
            != 0
        )
    starts = np.flatnonzero(is_group_start)
    positives = batch["positives"].to_numpy()
    negatives = batch["negatives"].to_numpy()
    negatives_before = np.cumsum(negatives) - negatives
    u_terms = positives * (
        negatives_before
        - negatives_before[starts][np.cumsum(is_group_start) - 1]
        + negatives / 2
    )
    sums = [
        pa.array(np.add.reduceat(values, starts))
        for values in (positives, negatives, u_terms)
    ]
    return pa.record_batch(
        [*batch.take(starts).columns[: n_keys + 1], *sums],
        names=[*batch.column_names, "wins"],
    )
