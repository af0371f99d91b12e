"""Rule-based URL filtering, with a fallback to logistic regression on hashed character n-grams.

Classification is a single projection of built-in functions, with the rules and weights embedded as literals. There
is no shuffle, so host skew adds no cost, even when one host has a third of all pages.
"""

import json
import math
import string
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    get,
    lit,
    percentile,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wardscore.llm.frames import (
    cast_column,
    expand_struct_once,
    prefix_passthrough_columns,
    text_or_empty,
    restore_passthrough_columns,
)
from wardscore.session import map_concurrently, materialize

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
N_FEATURES = 1 << 18
MAX_TRAINING_URLS = 100_000
REGULARISATION = 0.001
MAX_FALSE_POSITIVE_RATE = 0.02
HELD_OUT_PERCENT = 25

_URLS_PER_TASK = 10_000
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model. The log-odds of blocking a URL are ``intercept`` plus one weight per n-gram.

    A URL is blocked if the probability exceeds ``threshold``.
    """

    weights: tuple[float, ...]
    intercept: float
    threshold: float = 0.5

    def probability(self, host: Column, path: Column) -> Column:
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        buckets = _hash_url_ngrams(host, path, len(self.weights))
        return 1 / (
            1
            + exp(
                -aggregate(
                    buckets,
                    lit(self.intercept),
                    lambda acc, bucket: acc + weights[bucket],
                )
            )
        )


def train_url_model(
    labeled_df: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    max_urls: int = MAX_TRAINING_URLS,
    n_features: int = N_FEATURES,
    max_false_positive_rate: float = MAX_FALSE_POSITIVE_RATE,
) -> UrlModel:
    """Train the URL classifier. A label of true or 1 marks a URL to block.

    The intercept allows URLs with no informative n-grams. The threshold is tuned on ``HELD_OUT_PERCENT`` of the
    hosts, using a second model trained without them. It is 0.5, raised as needed to keep the false positive rate on
    those hosts at or below ``max_false_positive_rate`` minus one standard error.

    Rows with a null URL or label are dropped and the rest are deduplicated. Larger inputs are sampled down to the
    ``max_urls`` rows with the smallest hash. Raises ``ValueError`` unless both classes are present.
    """
    urls_df = labeled_df.select(
        cast_column(url_col, "string").alias("url"),
        cast_column(label_col, "boolean").alias("blocked"),
    )
    sample_df = (
        urls_df.dropna().distinct().orderBy(xxhash64("url", "blocked")).limit(max_urls)
    )
    host, path = _extract_host_and_path(col("url"))
    is_held_out = pmod(xxhash64(host), lit(100)) < HELD_OUT_PERCENT
    sample_df = materialize(
        sample_df.select("blocked", host, path, is_held_out.alias("held_out"))
    )
    counts = {
        row[:2]: row[2]
        for row in sample_df.groupBy("blocked", "held_out").count().collect()
    }
    if len({blocked for blocked, _ in counts}) < 2:
        raise ValueError("Training needs both URLs to block and URLs to allow")

    buckets = _hash_url_ngrams(col("host"), col("path"), n_features).cast(
        "array<string>"
    )
    examples_df = sample_df.repartition(
        1 + sum(counts.values()) // _URLS_PER_TASK
    ).withColumn("buckets", buckets)
    # Most hash buckets are empty, so pass only the observed ones to the optimizer.
    vectorizer = CountVectorizer(
        vocabSize=n_features, inputCol="buckets", outputCol="features"
    ).fit(examples_df)
    examples_df = materialize(
        vectorizer.transform(examples_df).selectExpr(
            "features", "double(blocked) label", "held_out"
        )
    )
    observed_buckets = list(map(int, vectorizer.vocabulary))

    def fit(train_df: DataFrame) -> UrlModel:
        if not observed_buckets or train_df.select("label").distinct().count() < 2:
            return UrlModel((0.0,), 0.0)
        lr_model = LogisticRegression(
            regParam=REGULARISATION, standardization=False, tol=1e-4
        ).fit(train_df)
        weights = dict(
            zip(observed_buckets, lr_model.coefficients.toArray().tolist(), strict=True)
        )
        return UrlModel(
            tuple(weights.get(bucket, 0) for bucket in range(n_features)),
            lr_model.intercept,
        )

    model, tuning_model = map_concurrently(
        sample_df.sparkSession, fit, [examples_df, examples_df.where("NOT held_out")]
    )
    held_out_negatives_df = sample_df.where("held_out AND NOT blocked").select(
        tuning_model.probability(col("host"), col("path")).alias("p")
    )
    standard_error = math.sqrt(
        max_false_positive_rate
        * (1 - max_false_positive_rate)
        / counts.get((False, True), 1)
    )
    min_threshold = held_out_negatives_df.agg(
        percentile("p", min(1 - max_false_positive_rate + standard_error, 1.0))
    ).first()[0]
    return replace(model, threshold=max(model.threshold, min_threshold or 0))


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to every row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path follows it
    up to ``?`` or ``#``. ``rules`` maps strings like ``example.org/docs/`` to ``allow`` or ``block``. A rule matches
    its host and all subdomains by path prefix. The longest matching rule takes precedence, with ties broken by the
    longer host. If no rule matches, the URL is blocked when the model's probability exceeds its threshold.

    A null URL, or one without ``://``, has an empty host and path. It has no n-grams, so it is scored by the
    intercept alone. Results depend only on the row's full URL, so duplicate rows get equal results.
    Empty input returns no rows. Other columns pass through unless an output column has the same name.
    """
    parsed_rules = []
    for rule, verdict in rules.items():
        host, slash, rest = rule.partition("/")
        if not host or verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"{rule!r}: {verdict!r} needs a host, and {ALLOW} or {BLOCK}"
            )
        parsed_rules.append(
            {
                "rule": rule,
                "host": host.encode().lower().decode(),
                "path": slash + rest,
                "verdict": verdict,
            }
        )
    parsed_rules.sort(key=lambda entry: (-len(entry["rule"]), -len(entry["host"])))
    rules_schema = (
        "array<struct<rule: string, host: string, path: string, verdict: string>>"
    )

    def matches_url(entry: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(
            concat(lit("."), entry["host"])
        )
        return host_matches & col("path").startswith(entry["path"])

    best_match = get(
        F.filter(from_json(lit(json.dumps(parsed_rules)), rules_schema), matches_url), 0
    )
    probability = model.probability(col("host"), col("path"))
    urls_df = expand_struct_once(
        prefix_passthrough_columns(pages, url=text_or_empty(url_col)),
        struct(*_extract_host_and_path(col("url"))),
    )
    urls_df = expand_struct_once(
        urls_df,
        struct(best_match.alias("winner"), probability.alias("block_probability")),
    )
    model_verdict = when(col("block_probability") > model.threshold, BLOCK).otherwise(
        ALLOW
    )
    classified_df = urls_df.withColumns(
        {
            "rule": col("winner.rule"),
            "verdict": coalesce("winner.verdict", model_verdict),
        }
    )
    return restore_passthrough_columns(
        classified_df, ["host", "path", "rule", "verdict", "block_probability"]
    )


def _extract_host_and_path(url: Column) -> tuple[Column, Column]:
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return host.alias("host"), regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias(
        "path"
    )


def _hash_url_ngrams(host: Column, path: Column, n_buckets: int) -> Column:
    """Hash the distinct host and path n-grams into buckets, with boundary markers and a namespace per component."""

    def hash_ngrams(component: Column, namespace: str) -> Column:
        padded = concat(lit("^"), component, lit("$"))
        ngrams = concat(
            *(
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."))
                for size in GRAM_SIZES
            )
        )
        return transform(ngrams, lambda ngram: xxhash64(lit(namespace), ngram))

    ngram_hashes = array_distinct(
        concat(hash_ngrams(host, "host"), hash_ngrams(path, "path"))
    )
    return transform(
        ngram_hashes, lambda ngram_hash: pmod(F.hash(ngram_hash), lit(n_buckets))
    )
