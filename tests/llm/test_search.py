"""Test ranked search against brute-force BM25 scoring of every document for every item. All texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_documents_df,
    generate_words,
    spaced,
    with_edge_case_columns,
)
from wardscore.llm.fp_tree import Node, TopKDocuments, build_tree
from wardscore.llm.search import Bm25, rank_documents
from wardscore.sources.tables import create_local_dataframe


def make_items_df(spark, rows):
    return create_local_dataframe(spark, list(rows), "item_id string, text string")


def reference_rankings(docs, items, k=10, k1=8, b=75):
    term_freqs = [
        (doc_id, Counter(alphanumeric_words(text)))
        for doc_id, text in docs
        if alphanumeric_words(text)
    ]
    n_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def compute_bm25(terms, tf):
        length_norm = 100 - b + b * tf.total() * n_docs // total_terms
        idfs = (
            (
                term,
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                ),
            )
            for term in terms
        )
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term, idf in idfs
            if tf[term]
        )

    rows = Counter()
    for item_id, text in set(items):
        terms = alphanumeric_words(text)
        top_k = sorted(
            (-compute_bm25(terms, tf), doc_id)
            for doc_id, tf in term_freqs
            if doc_id is not None
        )[:k]
        rows.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )
    return rows


def make_edge_case_corpus():
    rng = random.Random(3)
    texts = [
        spaced(generate_words(seed, rng.randrange(1, 80), rng.choice([5, 40, 400])))
        for seed in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["The same, the SAME text"] * 40,
        spaced(generate_words(1, 60_000, 400)),
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    edge_case_rows = [
        (-(2**63), "same text"),
        (2**63 - 1, "same text"),
        (None, "same one"),
        (3, "one one"),
        (3, "one one"),
    ]
    return [*zip(ids, texts, strict=True), *edge_case_rows]


ITEMS = [
    *(
        (f"item {seed}", spaced(generate_words(seed + 900, 1 + seed, 450)))
        for seed in range(20)
    ),
    *((f"odd {i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[
        ("ties", "the same same text"),
        ("ties", "the same same text"),
        ("ties", "one"),
        (None, "wb wc"),
    ],
]


@pytest.mark.parametrize(
    ("partitions", "block_bytes", "tree_entries"),
    [(1, 1 << 20, 1 << 19), (5, 2000, 200)],
)
def test_rankings_match_brute_force(
    spark, monkeypatch, partitions, block_bytes, tree_entries
):
    monkeypatch.setattr("wardscore.llm.search.TREE_ENTRIES", tree_entries)
    docs = with_edge_case_columns(
        make_documents_df(spark, make_edge_case_corpus()), "score", "rank", "item_id"
    ).repartition(partitions)
    ranked_df = rank_documents(
        docs,
        with_edge_case_columns(make_items_df(spark, ITEMS), "doc_id"),
        block_bytes=block_bytes,
    )
    assert ranked_df.dtypes == [
        ("item_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(map(tuple, ranked_df.collect())) == reference_rankings(
        make_edge_case_corpus(), ITEMS
    )


def test_custom_top_k_and_bm25_parameters(spark):
    ranked_df = rank_documents(
        make_documents_df(spark, make_edge_case_corpus()),
        make_items_df(spark, ITEMS),
        3,
        Bm25(20, 100),
    )
    assert Counter(map(tuple, ranked_df.collect())) == reference_rankings(
        make_edge_case_corpus(), ITEMS, 3, 20, 100
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [("a", "one")]), ([(1, "one")], []), ([(1, None)], [("a", "?")])],
)
def test_empty_corpus_or_queries_return_no_rows(spark, docs, items):
    assert (
        rank_documents(
            make_documents_df(spark, docs), make_items_df(spark, items)
        ).collect()
        == []
    )


def make_leaf(doc_id, term_counts, norm=100):
    terms = sorted(term_counts)
    return Node(
        np.array(terms), np.array([term_counts[term] for term in terms]), norm, doc_id
    )


def test_tree_shares_prefixes_and_nodes_store_subtree_bounds():
    leaves = [
        make_leaf(5, {0: 1, 1: 4}),
        make_leaf(2, {0: 1, 1: 4}),
        make_leaf(3, {0: 3, 1: 1, 2: 1}, 80),
        make_leaf(1, {1: 9}, 90),
    ]
    branch, leaf = build_tree(leaves).children
    assert (list(branch.terms), list(branch.counts), branch.norm, branch.first_id) == (
        [0, 1, 2],
        [3, 4, 1],
        80,
        2,
    )
    assert [node.doc_ids for node in (*branch.children, leaf)] == [[2, 5], [3], [1]]


def test_upper_bounds_prune_most_score_computations():
    rng = np.random.default_rng(0)
    weights = (1000 * np.log(np.arange(2000) + 1.1)).astype(np.int64)
    leaves = [
        make_leaf(doc_id, Counter((rng.zipf(1.3, 40) - 1) % 2000))
        for doc_id in range(3000)
    ]
    queries = rng.integers(0, 2000, 50 * 4), np.full(50, 4)
    top_k = TopKDocuments(*queries, weights, Bm25().gains, k=3)
    top_k.search(build_tree(leaves))
    assert len(list(top_k.hits())) == 150 and top_k.bounds_computed < 50 * 3000 / 5
