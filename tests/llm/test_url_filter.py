"""All URLs in these tests are synthetic."""

import math
import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    assert_no_python_udfs,
    assert_columns_preserved,
    generate_words,
    with_edge_case_columns,
)
from wardscore.llm.jobs import URL_RULES
from wardscore.llm.url_filter import (
    REGULARISATION,
    UrlModel,
    filter_urls,
    train_url_model,
)
from wardscore.sources.tables import create_local_dataframe

LENIENT = UrlModel((0.0,), -1.0)
STRICT = UrlModel((0.0,), 1.0)

EXPECTED = {
    "https://WWW.Example.ORG/en/17?x=/es/#top": (
        "www.example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "https://example.org/ES/2": ("example.org", "/ES/2", "org/", "allow"),
    "https://counterexample.org/es/2": ("counterexample.org", "/es/2", "org/", "allow"),
    "https://example.org": ("example.org", "", None, None),
    "https://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "http://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://a.telecom/de/": ("a.telecom", "/de/", None, None),
    "http://É.COM/fr/\nx#http://b.org/": ("É.com", "/fr/\nx", "com/fr/", "allow"),
    "go?to=http://a.com?next=/de/": ("a.com", "", None, None),
    "http://a.net/" + "x" * 100_000: ("a.net", "/" + "x" * 100_000, None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_urls_df(spark, urls):
    return create_local_dataframe(spark, [(url,) for url in urls], "url string")


def make_labelled_urls_df(spark, rows):
    return create_local_dataframe(spark, rows, "url string, blocked boolean")


def generate_labelled_urls(seed, n):
    """Generate (url, blocked) pairs. Each blocking keyword applies to either the host or the path, never both."""
    rng, rows = random.Random(seed), []
    for name, page in zip(
        generate_words(seed, n), generate_words(seed + 1, n), strict=True
    ):
        host = rng.choice(
            ["casino", "pills", "news", "library", "garden", "warez", "forum", "school"]
        )
        folder = rng.choice(["warez", "casino", "articles", "about", "2024", "help"])
        blocked = host in ("casino", "pills") or folder == "warez"
        rows.append((f"https://{name}-{host}.example.net/{folder}/{page}", blocked))
    return rows


@pytest.mark.parametrize(
    ("model", "otherwise"), [(LENIENT, "allow"), (STRICT, "block")]
)
def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model, otherwise):
    result_df = filter_urls(
        make_urls_df(spark, [*EXPECTED, *EXPECTED]), URL_RULES, model
    )
    assert_no_python_udfs(result_df)
    rows = result_df.collect()
    assert len(rows) == 2 * len(EXPECTED)
    for row in rows:
        *parts, verdict = EXPECTED[row.url]
        assert (row.host, row.path, row.rule, row.verdict) == (
            *parts,
            verdict or otherwise,
        )


def test_rule_length_tie_is_broken_by_longer_host(spark):
    rules = {"org/ab": "allow", "a.org/": "block"}
    assert (
        filter_urls(make_urls_df(spark, ["http://a.org/abc"]), rules, LENIENT)
        .first()
        .rule
        == "a.org/"
    )


def test_model_trained_on_bounded_sample_generalises_to_unseen_hosts(spark):
    train_rows = [
        *generate_labelled_urls(1, 900),
        (None, True),
        ("http://a.com/", None),
    ]
    model = train_url_model(
        make_labelled_urls_df(spark, train_rows + train_rows[:50]), max_urls=600
    )
    predictions = filter_urls(
        make_labelled_urls_df(spark, generate_labelled_urls(10, 500)), {}, model
    ).collect()
    assert sum(
        (row.verdict == "block") == row.blocked for row in predictions
    ) >= 0.98 * len(predictions)


def murmur3(number, seed=42):
    """Return the 32-bit MurmurHash3 of a 64-bit number as a signed integer."""

    def rotate_left(value, bits):
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    for block in (number % 2**32, number >> 32):
        seed = (
            rotate_left(seed ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    digest = seed % 2**32 ^ 8
    for shift, factor in [(16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)]:
        digest = (digest ^ digest >> shift) * factor % 2**32
    return digest - 2**32 * (digest >> 31)


def reference_features(url, n_features):
    host, slash, rest = url.removeprefix("https://").partition("/")
    counts = np.zeros(n_features)
    for name, text in {b"host": f"^{host}$", b"path": f"^{slash}{rest}$"}.items():
        for ngram in {
            text[start : start + n]
            for n in (3, 4, 5)
            for start in range(len(text) - n + 1)
        }:
            counts[
                murmur3(
                    xxhash.xxh64_intdigest(
                        ngram.encode(), xxhash.xxh64_intdigest(name, 42)
                    )
                )
                % n_features
            ] += 1
    return counts


def test_fit_converges_and_probabilities_match_reference(spark):
    rows = [
        *generate_labelled_urls(1, 300),
        ("https://café-😀.example.net/aaaaaa/é", False),
    ]
    model = train_url_model(make_labelled_urls_df(spark, rows), n_features=512)
    features = np.array([reference_features(url, 512) for url, _ in rows])
    labels = [blocked for _, blocked in rows]
    expected = np.array(
        [
            1 / (1 + math.exp(-logit))
            for logit in features @ model.weights + model.intercept
        ]
    )
    actual = [
        row.block_probability
        for row in filter_urls(make_labelled_urls_df(spark, rows), {}, model).collect()
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    gradient = (expected - labels) @ features / len(rows) + REGULARISATION * np.array(
        model.weights
    )
    assert max(np.abs(gradient).max(), abs(np.mean(expected - labels))) < 1e-3


def test_threshold_increases_when_labels_do_not_generalise_to_unseen_hosts(spark):
    hosts = [
        (f"https://{name}.example.net/", index % 2 == 0)
        for index, name in enumerate(generate_words(1, 1500))
    ]
    model = train_url_model(make_labelled_urls_df(spark, hosts[:1000]))
    verdicts = [
        row.verdict
        for row in filter_urls(
            make_labelled_urls_df(spark, hosts[1000:]), {}, model
        ).collect()
    ]
    assert model.threshold > 0.5 and verdicts.count("block") <= 0.05 * len(verdicts)


@pytest.mark.parametrize("rows", [[], [("http://a.com/", True)]])
def test_training_requires_both_classes(spark, rows):
    with pytest.raises(ValueError, match="both"):
        train_url_model(make_labelled_urls_df(spark, rows))


def test_model_trained_without_ngrams_blocks_nothing(spark):
    model = train_url_model(
        make_labelled_urls_df(spark, [("casino", True), ("", False)])
    )
    assert (
        filter_urls(make_urls_df(spark, ["https://casino.example/"]), {}, model)
        .first()
        .verdict
        == "allow"
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    empty_df = filter_urls(make_urls_df(spark, []), URL_RULES, LENIENT)
    assert (empty_df.columns, empty_df.collect()) == (
        ["url", "host", "path", "rule", "verdict", "block_probability"],
        [],
    )
    colliding_df = with_edge_case_columns(
        make_urls_df(spark, ["http://a.org/"]), "Host", "verdict", "winner"
    )
    result_df = filter_urls(colliding_df, URL_RULES, STRICT)
    assert_columns_preserved(result_df)
    assert result_df.select("host", "verdict", "winner").collect() == [
        ("a.org", "allow", "winner")
    ]
