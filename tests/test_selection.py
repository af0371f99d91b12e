"""Tests that histogram-based rank selection matches a full sort."""

import random
import re

import pytest

from wardscore.operators.selection import find_rank_cutoff
from wardscore.operators.splits import holdout_split
from wardscore.sources.tables import create_local_dataframe

VALUES = sorted(
    [
        -(2**63),
        2**63 - 1,
        -1,
        *[0] * 5,
        *range(2**40, 2**40 + 9),
        *(3**power for power in range(39)),
    ]
)


@pytest.mark.parametrize("k", [0, 1, 2, 4, 9, 38, len(VALUES) - 1, len(VALUES)])
def test_rank_cutoff_selects_k_smallest_with_clustered_and_tied_values(spark, k):
    df = create_local_dataframe(
        spark,
        [(value,) for value in random.Random(k).sample(VALUES, len(VALUES))],
        "v bigint",
    )
    expected = (VALUES[k], k - VALUES.index(VALUES[k])) if k < len(VALUES) else None
    assert (
        find_rank_cutoff(df, "v", lambda row_count: row_count - len(VALUES) + k)
        == expected
    )


@pytest.mark.parametrize(
    ("size", "fraction"), [(0, 0.8), (1, 0.8), (7, 0), (7, 1), (30_001, 0.8)]
)
def test_holdout_split_assigns_smallest_hashes_to_train_without_sort_or_shuffle(
    spark, size, fraction
):
    entities_df = spark.range(size).selectExpr("string(id) AS key")
    split_df = holdout_split(entities_df, "key", fraction, seed=5)
    assert not re.search(
        "Sort|Exchange|Window", split_df._jdf.queryExecution().executedPlan().toString()
    )
    assignments = (
        split_df.selectExpr("xxhash64(5L, key) AS draw", "side")
        .toArrow()
        .sort_by("draw")["side"]
        .to_pylist()
    )
    assert assignments == ["train"] * int(size * fraction) + ["holdout"] * (
        size - int(size * fraction)
    )


def test_holdout_split_resolves_hash_collisions_by_key_order(spark):
    # Null elements do not affect an array's hash, so these keys all collide.
    keys_df = create_local_dataframe(
        spark, [([None] * length + [1],) for length in range(5)], "key array<int>"
    )
    split_df = holdout_split(keys_df, "key", 0.6).orderBy("key")
    assert [row.side for row in split_df.collect()] == ["train"] * 3 + ["holdout"] * 2
