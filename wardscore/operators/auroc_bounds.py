"""Guaranteed AUROC bounds for many score columns, computed in two scans without shuffling the input rows."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardscore.functions.sql import ident, literals
from wardscore.operators.columns import FEATURES, assemble_features
from wardscore.operators.vectors import sum_over_rows, to_matrix
from wardscore.sources.tables import create_local_dataframe


def auroc_bounds(
    df: DataFrame, label: str, scores: Sequence[str], max_width: float = 0.01
) -> DataFrame:
    """Return ``feature``, ``positives``, ``negatives`` and the bounds ``auroc_low`` and ``auroc_high``.

    The first scan computes score quantiles for the positive class. The second counts both classes at each quantile
    and in the intervals between them. Only pairs within the same interval have an unknown order, and no interval
    holds more than a ``max_width`` fraction of the positives, regardless of ties or the score distribution.
    """
    features_df = assemble_features(df, scores, keep=[label])
    n_intervals = math.ceil(2 / max_width)
    probabilities = literals(step / n_intervals for step in range(n_intervals + 1))
    quantiles_df = (
        features_df.where(f"{ident(label)} = 1")
        .selectExpr(f"posexplode({FEATURES}) AS (place, score)")
        .groupBy("place")
        .agg(
            expr(f"percentile_approx(score, array({probabilities}), {8 * n_intervals})")
        )
    )
    quantiles_by_index = dict(quantiles_df.collect())
    bin_edges = [
        np.unique(quantiles_by_index.get(index, [])) for index in range(len(scores))
    ]
    n_bins = 2 * (n_intervals + 1) + 1

    def update_histograms(batch: pa.RecordBatch, histograms: list[np.ndarray]) -> None:
        class_offsets = batch[label].to_numpy().astype(int) * n_bins
        for values, edges, histogram in zip(
            to_matrix(batch[FEATURES]).T, bin_edges, histograms
        ):
            # Odd bins count values equal to an edge; even bins count values between edges.
            bin_indices = np.searchsorted(edges, values, "left") + np.searchsorted(
                edges, values, "right"
            )
            histogram += np.bincount(
                class_offsets + bin_indices, minlength=2 * n_bins
            ).reshape(2, n_bins)

    histograms = sum_over_rows(
        features_df, update_histograms, [(2, n_bins)] * len(scores)
    )
    return create_local_dataframe(
        df.sparkSession,
        [
            (name, *_compute_bounds(*histogram))
            for name, histogram in zip(scores, histograms)
        ],
        "feature string, positives bigint, negatives bigint, auroc_low double, auroc_high double",
    )


def _compute_bounds(
    negatives: np.ndarray, positives: np.ndarray
) -> tuple[int, int, float | None, float | None]:
    counts = int(positives.sum()), int(negatives.sum())
    if not all(counts):
        return *counts, None, None
    same_bin_pairs = positives * negatives
    u_lower = (
        positives @ (np.cumsum(negatives) - negatives) + same_bin_pairs[1::2].sum() / 2
    )
    return (
        *counts,
        float(u_lower / math.prod(counts)),
        float((u_lower + same_bin_pairs[::2].sum()) / math.prod(counts)),
    )
