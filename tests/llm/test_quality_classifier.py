"""Test the quality classifier against reference counts, optimality conditions and held-out labels on synthetic text."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import to_sorted_pandas, pairwise_auroc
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
from wardscore.llm import jobs, quality_classifier
from wardscore.llm.ngrams import NgramHasher
from wardscore.llm.quality_classifier import (
    QualityModel,
    fit_hinge,
    score_quality,
    train_quality_model,
)
from wardscore.sources.tables import create_local_dataframe

SMALL_NGRAMS = NgramHasher(bits=14)


def generate_text(doc_id):
    """Generate a 40-word text. Every fourth ID gets a low-quality one: all caps or a single repeated word."""
    words = generate_words(doc_id, 40, 500)
    low_quality_text = (
        spaced([f"{word.upper()}!!" for word in words])
        if doc_id % 8
        else spaced(words[:1] * 40)
    )
    return spaced(words) if doc_id % 4 else low_quality_text


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id bigint, quality int")


DOCS = [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]


@pytest.fixture(scope="module")
def quality_model(spark):
    return train_quality_model(
        make_documents_df(spark, DOCS), make_labels_df(spark, LABELS), SMALL_NGRAMS
    )


def plain_ngrams(text):
    words, shapes = verbatim_words(fold(text)), []
    for pos, word in enumerate(verbatim_words(text)):
        char_classes = re.sub(
            "[0-9]", "0", re.sub("[A-Z]", "A", re.sub(r"[a-z]|[^\x00-\x7f]", "a", word))
        )
        shapes.append(
            None
            if pos and words[pos] == words[pos - 1]
            else re.sub(r"(.)\1+", r"\1", char_classes)
        )
    word_features = {
        ("words", ngram) for n in (1, 2) for ngram in word_ngrams(words, n)
    }
    return word_features | {
        ("shapes", ngram) for n in (1, 2, 3) for ngram in word_ngrams(shapes, n)
    }


def test_hash_bucket_overlap_matches_ngram_overlap():
    texts = [
        *EDGE_CASE_TEXTS,
        "One one ONE two, $25 Hello!!",
        "two, $3 World!",
        generate_text(1),
        generate_text(4),
        generate_text(8),
        "one",
    ]
    buckets, sizes = NgramHasher(bits=26).indicators(
        [(text or "").encode() for text in texts]
    )
    actual = list(map(set, np.split(buckets, np.cumsum(sizes)[:-1])))
    expected = list(map(plain_ngrams, texts))
    assert list(sizes) == list(map(len, expected))
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_log_count_ratios_use_all_labelled_rows_regardless_of_sampling(
    spark, monkeypatch
):
    counts = np.ones((2, SMALL_NGRAMS.buckets))
    sample_sizes = []
    for doc_id, label in LABELS:
        counts[label, SMALL_NGRAMS.indicators([generate_text(doc_id).encode()])[0]] += 1

    def fit_spy(rows, *args):
        sample_sizes.append(len(rows))
        return fit_hinge(rows, *args)

    monkeypatch.setattr(quality_classifier, "fit_hinge", fit_spy)
    model = train_quality_model(
        make_documents_df(spark, DOCS),
        make_labels_df(spark, LABELS),
        SMALL_NGRAMS,
        max_rows=30,
    )
    np.testing.assert_allclose(
        model.linear.ratios,
        np.log(counts[1] / counts[1].sum() / counts[0] * counts[0].sum()),
    )
    assert 15 < max(sample_sizes) <= 30


def test_max_ngrams_limits_sample_without_truncating_documents(spark, monkeypatch):
    texts = [spaced(generate_words(seed, 1000, 500)) for seed in range(40)]
    ngram_counts = []

    def fit_spy(rows, *args):
        ngram_counts.append(list(map(len, rows)))
        return fit_hinge(rows, *args)

    monkeypatch.setattr(quality_classifier, "fit_hinge", fit_spy)
    train_quality_model(
        make_documents_df(spark, enumerate(texts)),
        make_labels_df(spark, LABELS),
        SMALL_NGRAMS,
        max_ngrams=10_000,
    )
    assert sum(ngram_counts[-1][:-1]) < 10_000 <= sum(ngram_counts[-1])
    assert set(ngram_counts[-1]) <= set(
        SMALL_NGRAMS.indicators([text.encode() for text in texts])[1]
    )


def test_coordinate_descent_converges_to_dual_optimum():
    rng, cost = np.random.default_rng(0), 2.0
    indicators = rng.random((80, 12)) < 0.3
    ratios = rng.normal(size=12)
    labels = (indicators @ ratios + rng.normal(size=80) > 0).astype(int)
    model = fit_hinge(
        list(map(np.flatnonzero, indicators)), labels, ratios, cost, tolerance=1e-4
    )

    features = (
        indicators
        * ratios
        / np.maximum(np.linalg.norm(indicators * ratios, axis=1, keepdims=True), 1e-300)
    )
    signed_features = (
        np.column_stack([features, np.ones(80)]) * (2 * labels - 1)[:, None]
    )
    gram = signed_features @ signed_features.T
    duals = np.zeros(80)
    for _ in range(30_000):
        duals = np.clip(duals + (1 - gram @ duals) / 120, 0, cost)
    weights = np.append(model.weights, model.intercept)
    primal = (
        weights @ weights / 2
        + cost * np.maximum(0, 1 - signed_features @ weights).sum()
    )
    assert primal == pytest.approx(duals.sum() - duals @ gram @ duals / 2, rel=1e-3)


def test_classifies_unseen_texts_and_scores_match_after_reload(
    spark, quality_model, tmp_path
):
    rows = [
        *DOCS[120:],
        *enumerate(EDGE_CASE_TEXTS, 500),
        (600, spaced(generate_words(1, 100_000, 500))),
    ]
    scores = to_sorted_pandas(
        score_quality(make_documents_df(spark, rows), quality_model), "doc_id"
    )
    assert list(scores.score[:80] > 0.5) == [
        doc_id % 4 > 0 for doc_id in range(120, 200)
    ]
    assert (
        scores.score.between(0, 1).all()
        and scores.score[80] == scores.score[81] == scores.score[82]
    )

    quality_model.save(spark, str(tmp_path))
    rescored_df = score_quality(
        make_documents_df(spark, rows).repartition(3),
        QualityModel.load(spark, str(tmp_path)),
    )
    assert to_sorted_pandas(rescored_df, "doc_id").score.equals(scores.score)


def test_training_is_unaffected_by_edge_case_labels_extra_columns_and_partitioning(
    spark, quality_model, as_if_large
):
    docs = with_edge_case_columns(
        make_documents_df(spark, [*DOCS, (None, "no id")]), "label", "quality"
    ).repartition(5)
    labels = make_labels_df(
        spark,
        [
            *LABELS,
            *LABELS[:9],
            (None, 1),
            (150, None),
            (151, 7),
            (152, 0),
            (152, 1),
            (999, 0),
        ],
    )
    model = train_quality_model(
        docs, with_edge_case_columns(labels, "text"), SMALL_NGRAMS
    )
    np.testing.assert_array_equal(model.linear.weights, quality_model.linear.weights)
    assert_columns_preserved(
        score_quality(
            with_edge_case_columns(make_documents_df(spark, DOCS[:3]), "Score"), model
        )
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (2, 1), (300, 1)], 0.8), ([(4, 0)], 1 / 3)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, [*DOCS[:9], (300, None)])
    model = train_quality_model(docs, make_labels_df(spark, labels), SMALL_NGRAMS)
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 10
    )
    assert score_quality(docs.limit(0), model).collect() == []


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_data, tmp_path
):
    scores = to_sorted_pandas(jobs.quality_scores(spark, medium_data), "doc_id")
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= 0.3)
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pandas().merge(scores)
    held_out = labels[labels.held_out]
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    assert pairwise_auroc(held_out.quality, held_out.score) > 0.99

    flipped_labels = {
        "doc_id": labels.doc_id,
        "quality": labels.quality.where(~labels.held_out, 1 - labels.quality),
    }
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium_data}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert to_sorted_pandas(jobs.quality_scores(spark, str(tmp_path)), "doc_id").equals(
        scores
    )
