"""Histogram-based selection of the k-th smallest value, without sorting or shuffling the input rows."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wardscore.functions.sql import ident

BIN_BITS = 12


class Cutoff(NamedTuple):
    """Boundary of the k smallest rows: all rows below ``value``, plus ``ties`` rows equal to it."""

    value: int
    ties: int


def find_rank_cutoff(
    df: DataFrame, column: str, k: Callable[[int], int]
) -> Cutoff | None:
    """Return the cutoff for the ``k(n)`` smallest of n values in a non-null integer column, or None if ``k(n) >= n``.

    Each pass builds a histogram of about ``2 ** BIN_BITS`` bins, then narrows the search to the bin containing the
    cutoff. Hashes need two passes for a million rows and four for a trillion; the worst case is six. Only per-bin
    aggregates are shuffled. Every pass scans ``df``, so it should be materialized.
    """
    column_expr = ident(column)
    low = -(2**63)
    high = 2**63 - 1
    remaining = None
    while True:
        shift = max((high - low).bit_length() - BIN_BITS, 0)
        bins = (
            df.where(f"{column_expr} BETWEEN {low} AND {high}")
            .groupBy(expr(f"shiftright(bigint({column_expr}), {shift})"))
            .agg(
                F.min(column_expr).alias("low"),
                F.max(column_expr).alias("high"),
                count("*").alias("rows"),
            )
            .toArrow()
            .sort_by("low")
        )
        cum_counts = np.append(0, np.cumsum(bins["rows"].to_numpy()))
        remaining = k(int(cum_counts[-1])) if remaining is None else remaining
        if remaining >= cum_counts[-1]:
            return None
        idx = np.searchsorted(cum_counts, remaining, "right") - 1
        low = bins["low"][idx].as_py()
        high = bins["high"][idx].as_py()
        remaining = remaining - int(cum_counts[idx])
        if not remaining or low == high:
            return Cutoff(low, remaining)
