import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    fold,
    generate_words,
    word_ngrams,
    spaced,
    verbatim_words,
    with_edge_case_columns,
)
from wardscore.llm.components import find_connected_components
from wardscore.llm.near_dedup import (
    JaccardSimilarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from wardscore.llm.sketches import similarity_sketch
from wardscore.sources.tables import create_local_dataframe


def reference_groups(rows):
    """Compare all pairs by Jaccard similarity and label each connected component with its smallest ID."""
    tokenized_texts = [verbatim_words(fold(text)) for _, text in rows]
    shingle_sets = [
        set(word_ngrams(words, min(5, len(words)))) if words else set()
        for words in tokenized_texts
    ]
    docs = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets, strict=True)
    ]
    component = {doc_id: doc_id for doc_id, _ in docs}
    for (a, left), (b, right) in combinations(
        [doc for doc in docs if doc[0] is not None and doc[1]], 2
    ):
        if 100 * len(left & right) >= 75 * len(left | right):
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return Counter(
        (doc_id, len(shingles), component[doc_id], doc_id == component[doc_id])
        for doc_id, shingles in docs
    )


def run_near_dedup(spark, rows, **options):
    return Counter(
        map(
            tuple,
            near_duplicate_groups(make_documents_df(spark, rows), **options).collect(),
        )
    )


def generate_near_duplicates(seed):
    """Generate incrementally edited texts with similarities near the threshold, plus boilerplate-heavy texts."""
    rng, texts = random.Random(seed), []
    for cluster in range(8):
        versions = [generate_words(cluster, rng.randrange(30, 120))]
        for edit in range(20):
            words = list(rng.choice(versions))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"edit{edit}"
            versions.append(words)
        texts += versions
    texts += [
        generate_words(99, 60) + generate_words(100 + n, rng.randrange(4, 30))
        for n in range(60)
    ]
    return list(
        zip(rng.sample(range(10_000), len(texts)), map(spaced, texts), strict=True)
    )


def test_matches_brute_force(spark):
    rows = generate_near_duplicates(1)
    assert run_near_dedup(spark, rows) == reference_groups(rows)


def test_single_bucket_matches_brute_force_with_small_batches_and_no_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("wardscore.llm.near_dedup.LOT_SHINGLES", 2000)

    class SingleBucketSimilarity(JaccardSimilarity):
        def summary(self, text):
            return *JaccardSimilarity.summary(self, text)[:2], [0]

    rows = generate_near_duplicates(2)
    assert run_near_dedup(
        spark, rows, similarity=SingleBucketSimilarity()
    ) == reference_groups(rows)


def generate_templated_pages(count):
    """Generate 200-word pages from one template that has 12 slots with 10 possible values each."""
    rng = random.Random(1)
    template = generate_words(7, 200)
    return [
        spaced(
            [
                f"{word}{rng.randrange(10)}" if pos % 16 == 9 else word
                for pos, word in enumerate(template)
            ]
        )
        for _ in range(count)
    ]


def measure_verified_bytes(spark, rows):
    """Check the groups of ``rows`` against the reference and return the bytes passed to exact verification."""
    verified_bytes = spark.sparkContext.accumulator(0)

    class ByteCountingSimilarity(JaccardSimilarity):
        def links(self, text, other):
            verified_bytes.add(len(text) + len(other))
            return JaccardSimilarity.links(self, text, other)

        def links_among(self, texts, components):
            verified_bytes.add(sum(map(len, texts)))
            return JaccardSimilarity.links_among(self, texts, components)

    assert run_near_dedup(
        spark, rows, similarity=ByteCountingSimilarity()
    ) == reference_groups(rows)
    return verified_bytes.value


def test_templated_pages_are_verified_in_batches_not_per_pair(spark):
    pages = generate_templated_pages(1000)
    assert measure_verified_bytes(spark, list(enumerate(pages))) < 60 * sum(
        map(len, pages)
    )


def test_duplicate_ids_do_not_multiply_comparisons(spark):
    rows = [(i % 2, spaced(generate_words(i, 100))) for i in range(400)]
    rows.append((1, rows[0][1] + " edited"))
    assert measure_verified_bytes(spark, rows) < 3 * len(rows[0][1])


def test_keeps_null_ids_and_breaks_duplicate_ties_on_other_columns(spark):
    rows = [(None, text, source) for text, source in zip("aabb", "wxyz", strict=True)]
    rows += [
        (1, "c", "y"),
        (1, "c", "x"),
        (1, "d", "z"),
        (1, None, "w"),
        (2, "c", "w"),
        (3, "e", None),
    ]
    deduped_df = drop_near_duplicates(
        create_local_dataframe(
            spark, rows, "doc_id bigint, text string, source string"
        ).repartition(3)
    )
    assert Counter(map(tuple, deduped_df.collect())) == Counter(rows) - Counter(
        [(1, "c", "y"), (2, "c", "w")]
    )
    assert not re.search(
        r"hashpartitioning\([^)]*text",
        deduped_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_threshold_boundary_and_edge_case_rows(spark):
    at_threshold = generate_words(1, 104)
    below_threshold = generate_words(2, 104)
    long_doc = generate_words(3, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (20, "ONE"),
        (21, "É"),
        (22, "é"),
        (23, "one one"),
    ]
    rows += [
        (30, spaced(at_threshold)),
        (31, spaced(at_threshold[:79])),
        (32, spaced(below_threshold)),
        (33, spaced(below_threshold[:78])),
    ]
    rows += [
        (40, spaced(long_doc)),
        (41, spaced(generate_words(4, 9000), long_doc)),
        (42, spaced(long_doc[:20_000], generate_words(5, 40_000))),
    ]
    rows += [
        (None, spaced(at_threshold)),
        (None, None),
        (50, "twice"),
        (50, "twice"),
        (51, "one one"),
        (51, "twice"),
    ]
    result = run_near_dedup(spark, rows)
    assert result == reference_groups(rows)
    component = {doc_id: component_id for doc_id, _, component_id, _ in result}
    assert [component[doc_id] for doc_id in (11, 20, 22, 31, 33, 41, 42, 50)] == [
        11,
        3,
        22,
        30,
        33,
        40,
        42,
        23,
    ]


def test_empty_table(spark):
    groups = near_duplicate_groups(make_documents_df(spark, []))
    assert (groups.columns, groups.collect()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        [],
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A  b c"),
        (3, None),
        (4, None),
        (None, "a b c"),
    ]
    deduped_df = drop_near_duplicates(
        with_edge_case_columns(make_documents_df(spark, rows), "kept", "component_id")
    )
    assert_columns_preserved(deduped_df)
    assert Counter((row.doc_id, row.kept) for row in deduped_df.collect()) == {
        (i, "kept"): 1 for i in (1, 3, 4, None)
    }


@pytest.mark.parametrize("in_one_task", [False, True])
def test_connected_components_of_long_chain_and_large_star(
    spark, settings, in_one_task
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": in_one_task})
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    roots = find_connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in [*range(1001, 3000), 5000]
    ]
    assert sorted(map(tuple, roots)) == expected


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_sketches_fill_every_bin_and_estimate_jaccard_with_low_variance(union):
    rng, estimates = np.random.default_rng(union), []
    for _ in range(300):
        elements = rng.integers(0, 2**64, union, np.uint64)
        full_sketch = similarity_sketch(elements, 240)
        subset_sketch = similarity_sketch(elements[: union * 3 // 4], 240)
        assert subset_sketch.max() < 2**64 - 1
        estimates.append(np.mean(full_sketch == subset_sketch))
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.006)
    assert np.var(estimates) < 1.2 * 0.75 * 0.25 / 240


@pytest.mark.parametrize("sizes", [(1, 1), (1, 300), (50, 5000)])
def test_union_sketch_is_elementwise_minimum_of_sketches(sizes):
    left, right = (
        np.random.default_rng(seed).integers(0, 2**64, n, np.uint64)
        for seed, n in enumerate(sizes)
    )
    merged_sketch = np.minimum(
        similarity_sketch(left, 240), similarity_sketch(right, 240)
    )
    assert (similarity_sketch(np.append(left, right), 240) == merged_sketch).all()


def test_pairs_at_threshold_share_an_lsh_band():
    for seed in range(1000):
        words = generate_words(seed, 4 + 4 * (1 + seed % 50))
        prefix = words[: 4 + 3 * (1 + seed % 50)]
        full_bands, prefix_bands = (
            JaccardSimilarity().summary(spaced(text).encode())[2]
            for text in (words, prefix)
        )
        assert (full_bands == prefix_bands).any()
