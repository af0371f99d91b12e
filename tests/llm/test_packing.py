import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_edge_case_columns
from wardscore.llm import jobs
from wardscore.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from wardscore.sources.tables import create_local_dataframe


def make_lengths_df(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id bigint, n_tokens bigint")


def reference_packing(lengths, costs):
    """Pack items with best-fit decreasing, scanning every bin for each item."""
    bins = []
    sorted_items = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    for pos, item in enumerate(sorted_items):
        free_space = [
            (size - sum(lengths[i] for i in items), bin_index)
            for bin_index, (size, items) in enumerate(bins)
        ]
        if candidates := [entry for entry in free_space if entry[0] >= lengths[item]]:
            bins[min(candidates)[1]][1].append(item)
        else:
            remaining_tokens = sum(lengths[i] for i in sorted_items[pos:])
            unit_costs = [
                (cost / min(size, remaining_tokens), size)
                for size, cost in costs.items()
                if size >= lengths[item]
            ]
            bins.append((min(unit_costs)[1], [item]))
    return [
        (
            min(
                (cost, size)
                for size, cost in costs.items()
                if size >= sum(lengths[i] for i in items)
            )[1],
            items,
        )
        for _, items in bins
    ]


def validate_and_get_capacities(chunks):
    """Check that each sequence has no gaps or overlaps and the smallest capacity that fits; return the capacities."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append(chunk)
    sequences.pop(None, None)
    for sequence_chunks in sequences.values():
        used_tokens = 0
        for chunk in sorted(sequence_chunks, key=lambda chunk: chunk.sequence_offset):
            assert chunk.sequence_offset == used_tokens
            used_tokens += chunk.n_tokens
        min_capacity = min(size for size in SEQUENCE_COSTS if size >= used_tokens)
        assert {
            (chunk.sequence_tokens, chunk.capacity) for chunk in sequence_chunks
        } == {(used_tokens, min_capacity)}
    return [sequence_chunks[0].capacity for sequence_chunks in sequences.values()]


def test_best_fit_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        costs = {size: size * rng.uniform(0.8, 1.3) for size in (8, 12, 20, 32)}
        lengths = [
            rng.randint(1, rng.choice([6, 32])) for _ in range(rng.randrange(40))
        ]
        assert pack_best_fit(lengths, costs) == reference_packing(lengths, costs)


def test_opens_cheapest_bin_size_and_downsizes_bins():
    costs = {4: 6.0, 6: 7.0, 10: 10.0, 20: 30.0}
    assert pack_best_fit([6, 6, 6, 15, 4, 5], costs) == [
        (20, [3, 5]),
        (10, [0, 4]),
        (6, [1]),
        (6, [2]),
    ]


def test_packs_every_token_once_with_low_padding_regardless_of_partitioning(spark):
    rng = random.Random(2)
    lengths = {doc_id: int(rng.lognormvariate(6.3, 1.1)) + 1 for doc_id in range(4000)}
    docs = make_lengths_df(spark, lengths.items())
    chunks = pack_sequences(docs, group_pieces=1000).collect()
    capacities = validate_and_get_capacities(chunks)
    assert sum(lengths.values()) > 0.99 * sum(capacities)
    assert (
        sum(SEQUENCE_COSTS[size] for size in capacities)
        < SEQUENCE_COSTS[8192] * sum(lengths.values()) / 8192
    )
    expected = [
        (i, start, min(n - start, 8192))
        for i, n in lengths.items()
        for start in range(0, n, 8192)
    ]
    assert sorted(chunk[:3] for chunk in chunks) == expected
    assert sorted(
        pack_sequences(docs.repartition(5), group_pieces=1000).collect()
    ) == sorted(chunks)


def test_edge_case_rows_and_skewed_group(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rows = [
        (1, None),
        (2, 0),
        (3, -5),
        (None, 7),
        (4, 8192),
        (5, 1_000_000),
        *[(6, 300)] * 1000,
    ]
    docs = with_edge_case_columns(
        make_lengths_df(spark, rows), "sequence_id", "token_start"
    )
    chunks = pack_sequences(docs, group_pieces=100).collect()
    validate_and_get_capacities(chunks)
    tokens_by_doc = Counter()
    for chunk in chunks:
        tokens_by_doc[chunk.doc_id] += chunk.n_tokens
    assert dict(tokens_by_doc) == {
        1: 0,
        2: 0,
        3: 0,
        None: 7,
        4: 8192,
        5: 1_000_000,
        6: 300_000,
    }
    assert sorted(chunk.doc_id for chunk in chunks if chunk.sequence_id is None) == [
        1,
        2,
        3,
    ]


def test_pack_sequences_matches_brute_force(spark):
    rng = random.Random(3)
    lengths = [rng.randint(1, rng.choice([300, 8192])) for _ in range(200)]
    expected = [
        (
            item,
            0,
            lengths[item],
            sequence_id,
            sum(lengths[i] for i in items[:pos]),
            sum(lengths[i] for i in items),
            size,
        )
        for sequence_id, (size, items) in enumerate(
            reference_packing(lengths, SEQUENCE_COSTS)
        )
        for pos, item in enumerate(items)
    ]
    assert sorted(
        pack_sequences(make_lengths_df(spark, enumerate(lengths))).collect()
    ) == sorted(expected)


def test_duplicate_rows_are_balanced_across_groups_regardless_of_partitioning(spark):
    docs = spark.range(60_000).selectExpr(
        "least(id, 20000) AS doc_id", "1 + least(id, 20000) * 37 % 900 AS n_tokens"
    )
    chunks = sorted(pack_sequences(docs).collect())
    group_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert (len(chunks), len(group_sizes)) == (60_000, 6) and max(
        group_sizes.values()
    ) < 1.03 * min(group_sizes.values())
    assert sorted(pack_sequences(docs.repartition(5)).collect()) == chunks


def test_every_document_has_at_least_an_eos_token(spark):
    chunks = jobs.pack_documents(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    ).collect()
    validate_and_get_capacities(chunks)
    assert {chunk.doc_id for chunk in chunks if chunk.sequence_id is not None} == set(
        range(len(EDGE_CASE_TEXTS))
    )
    assert [chunk.n_tokens for chunk in chunks if chunk.doc_id < 2] == [1, 1]


def test_empty_table_and_invalid_costs(spark):
    assert pack_sequences(make_lengths_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="sequence length"):
        pack_sequences(make_lengths_df(spark, []), costs={})
