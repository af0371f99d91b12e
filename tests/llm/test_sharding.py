import math
import zlib
from collections import Counter
from dataclasses import replace

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_columns_preserved,
    make_documents_df,
    with_edge_case_columns,
)
from wardscore.llm import jobs
from wardscore.llm.sharding import (
    Shard,
    assign_shards,
    add_shard_placement,
    build_uniform_tree,
)

N_KEYS = 60_000


def count_shard_moves(spark, old_tree, new_tree):
    """Count the keys for each (old shard, new shard) pair."""
    placements_df = add_shard_placement(
        add_shard_placement(spark.range(N_KEYS), old_tree, "id"),
        new_tree,
        "id",
        prefix="new_",
    )
    assert_no_python_udfs(placements_df)
    return {
        (old, new): n
        for old, new, n in placements_df.groupBy("shard", "new_shard").count().collect()
    }


def assert_shares_follow_weights(counts, tree):
    shares = Counter()
    for (_, shard), n in counts.items():
        shares[shard] += n / N_KEYS
    weights = {shard.shard: shard.weight for shard in tree if shard.is_open}
    assert dict(shares) == pytest.approx(
        {n: weight / sum(weights.values()) for n, weight in weights.items()}, rel=0.07
    )


@pytest.mark.parametrize("n_shards", [1, 2, 5, 8, 9, 10, 11])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, n_shards):
    counts = count_shard_moves(
        spark, build_uniform_tree(n_shards), build_uniform_tree(n_shards + 1)
    )
    assert all(new in (old, n_shards) for old, new in counts)
    assert_shares_follow_weights(counts, build_uniform_tree(n_shards + 1))


def test_reweighting_within_rack_moves_rows_only_within_that_rack(spark):
    old_tree = build_uniform_tree(8)
    new_tree = [
        replace(shard, weight={2: 1.5, 3: 0.5}.get(shard.shard, 1.0))
        for shard in old_tree
    ]
    counts = count_shard_moves(spark, old_tree, new_tree)
    assert {(old, new) for old, new in counts if old != new} == {(3, 2)}
    assert_shares_follow_weights(counts, new_tree)


def test_increasing_weight_moves_rows_only_to_upweighted_subtrees(spark):
    old_tree = build_uniform_tree(12)
    new_tree = [
        replace(shard, weight=3.0) if shard.shard == 5 else shard for shard in old_tree
    ]
    counts = count_shard_moves(spark, old_tree, new_tree[::-1])
    for old, new in counts:
        diverging_subtree_size = next(
            (size for size in (4, 2, 1) if old // size != new // size), None
        )
        assert (
            diverging_subtree_size is None
            or new // diverging_subtree_size == 5 // diverging_subtree_size
        )
    assert_shares_follow_weights(counts, new_tree)


def test_closing_shard_redistributes_only_its_rows_across_open_shards(spark):
    old_tree = [
        replace(shard, weight=1.0 + shard.shard % 3) for shard in build_uniform_tree(8)
    ]
    new_tree = [replace(shard, is_open=shard.shard != 2) for shard in old_tree]
    counts = count_shard_moves(spark, old_tree, new_tree)
    assert all(old in (new, 2) for old, new in counts)
    assert_shares_follow_weights(counts, new_tree)


def test_manifest_has_contiguous_slots_and_handles_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardscore.operators.ordering.ROWS_PER_SLICE", 16)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "a")] * 40,
        *[(-7, "b")] * 200,
        *((2**40 + n, "c") for n in range(400)),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    manifest = jobs.shard_manifest(spark, str(tmp_path)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in manifest) == Counter(
        (i, len(text) + 1, zlib.crc32(text)) for i, text in encoded
    )
    assert len({(row.doc_id, row.shard) for row in manifest}) == len(dict(rows))
    assert all(
        row.grown_shard in (row.shard, 8) and row.rack == f"rack-{row.shard // 2}"
        for row in manifest
    )
    for shard in range(8):
        slots = sorted(row.slot for row in manifest if row.shard == shard)
        assert slots and slots == list(range(len(slots)))


def test_empty_table_and_column_name_collisions(spark):
    empty_df = assign_shards(make_documents_df(spark, []), build_uniform_tree(8))
    assert (empty_df.columns, empty_df.collect()) == (
        ["doc_id", "text", "region", "rack", "shard", "slot"],
        [],
    )
    docs = with_edge_case_columns(
        make_documents_df(spark, [(1, "a")]),
        "Shard",
        "slot",
        "_slice",
        "group_size",
        "choice_0",
    )
    sharded_df = assign_shards(docs, build_uniform_tree(1))
    assert_columns_preserved(sharded_df)
    assert sharded_df.select("shard", "slot", "group_size").collect() == [
        (0, 0, "group_size")
    ]


@pytest.mark.parametrize(
    "tree",
    [[], [Shard("a", "b", 0), Shard("a", "c", 0)], [Shard("a", "b", 0, weight=0)]],
)
def test_invalid_trees_raise_value_error(spark, tree):
    with pytest.raises(ValueError):
        add_shard_placement(make_documents_df(spark, []), tree)


def reference_shard_lookup(
    key, shards, levels=("region", "rack", "shard"), parent_path=""
):
    """Return the key's rendezvous-hashed shard and its penalty: the best open child's score minus the lowest raw score."""
    if not levels:
        return shards[0], 0 if shards[0].is_open else math.inf
    scores, candidates = [], []
    for name in sorted({getattr(shard, levels[0]) for shard in shards}):
        subtree, path = [
            shard for shard in shards if getattr(shard, levels[0]) == name
        ], f"{parent_path}/{name}"
        hash_value = xxhash.xxh64_intdigest(
            path.encode(),
            xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42),
        )
        scores.append(
            -math.log(((hash_value >> 12) + 0.5) / 2**52)
            / sum(shard.weight for shard in subtree)
        )
        selected_shard, penalty = reference_shard_lookup(key, subtree, levels[1:], path)
        candidates.append((scores[-1] + penalty, selected_shard))
    best_score, selected_shard = min(candidates, key=lambda candidate: candidate[0])
    return selected_shard, best_score - min(scores)


def test_placement_matches_reference_tree_traversal(spark):
    tree = [
        replace(shard, weight=1 + shard.shard % 3) for shard in build_uniform_tree(9)
    ]
    for row in add_shard_placement(spark.range(-500, 1500), tree, "id").collect():
        shard, _ = reference_shard_lookup(row.id, tree)
        assert (row.region, row.rack, row.shard) == (
            shard.region,
            shard.rack,
            shard.shard,
        )
