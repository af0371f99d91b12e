"""Deterministic holdout splits and cross-validation folds. Both expect one row per entity."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wardscore.functions.sql import ident
from wardscore.operators.ordering import add_row_numbers
from wardscore.operators.selection import find_rank_cutoff
from wardscore.session import materialize

SIDE, FOLD = "side", "fold"
TRAIN, HOLDOUT = "train", "holdout"


def holdout_split(
    entities: DataFrame, key: str, fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Add a ``side`` column: ``train`` for exactly ``floor(fraction * n)`` entities and ``holdout`` for the rest.

    Entities are ranked by a seeded hash of their key, so the split depends only on the seed and the set of
    keys. Unlike ``randomSplit``, it is independent of row order and partitioning. The hash cutoff is found
    using histograms, so the entities are neither sorted nor shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    train_ratio = Fraction(fraction).limit_denominator(1_000_000)
    hashed_df = materialize(
        entities.selectExpr("*", f"xxhash64({int(seed)}L, {ident(key)}) AS _draw")
    )
    cutoff = find_rank_cutoff(
        hashed_df, "_draw", lambda row_count: int(row_count * train_ratio)
    )
    is_train = col("_draw") < cutoff.value if cutoff else lit(True)
    if cutoff and cutoff.ties:
        at_cutoff = col("_draw") == cutoff.value
        last_key = (
            hashed_df.where(at_cutoff)
            .orderBy(ident(key))
            .limit(cutoff.ties)
            .agg(F.max(ident(key)))
            .first()[0]
        )
        is_train |= at_cutoff & (col(ident(key)) <= lit(last_key))
    return hashed_df.withColumn(SIDE, when(is_train, TRAIN).otherwise(HOLDOUT)).drop(
        "_draw"
    )


def stratified_folds(
    entities: DataFrame,
    strata: Sequence[str],
    order_by: Sequence[str],
    num_folds: int = 5,
) -> DataFrame:
    """Add a ``fold`` column, splitting each stratum by ``order_by`` into contiguous, near-equal folds, larger first."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")
    base_size = f"(group_size DIV {num_folds})"
    remainder = f"(group_size % {num_folds})"
    fold_expr = f"""if(
        position < {remainder} * ({base_size} + 1),
        position DIV ({base_size} + 1),
        (position - {remainder}) DIV {base_size}
    )"""
    return add_row_numbers(entities, strata, order_by).selectExpr(
        *map(ident, entities.columns), f"int({fold_expr}) AS {FOLD}"
    )
