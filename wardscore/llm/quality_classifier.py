"""A text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning 2012).

Each binary n-gram feature is scaled by its log-count ratio between good and bad texts, and each feature vector is
L2-normalised. A linear SVM is fitted on these vectors by dual coordinate descent (Hsieh et al. 2008), and Platt
scaling converts its margin to a score.

The ratios are computed over all labelled rows with fixed-size accumulators. Coordinate descent is sequential, so it
runs on a bounded sample. Scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col

from wardscore.llm.frames import (
    cast_column,
    broadcast_by_value,
    prefix_passthrough_columns,
    passthrough_name,
    restore_passthrough_columns,
    to_utf8_bytes,
)
from wardscore.llm.ngrams import NgramHasher
from wardscore.llm.ragged import (
    sizes_to_offsets,
    from_lists,
    split_batches,
    to_list_array,
)
from wardscore.operators.joins import broadcast_if_small
from wardscore.operators.vectors import sum_over_rows
from wardscore.session import materialize
from wardscore.sources.files import DocumentLog

MAX_ROWS = 10_000
MAX_NGRAMS = 1 << 25
BATCH_BYTES = 1 << 20
CALIBRATION_FOLDS = 3
MAX_EPOCHS = 1000
TOLERANCE = 0.05
DEFAULT_NGRAM_HASHER = NgramHasher()

_MAX_COLLECTED_BYTES = 40 << 20


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model with one weight per hash bucket, over features scaled by ``ratios`` and L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def margins(self, buckets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        row_indices = np.repeat(np.arange(len(sizes)), sizes)
        values = self.ratios[buckets]
        dot_products = np.bincount(
            row_indices, values * self.weights[buckets], len(sizes)
        )
        norms = np.sqrt(np.bincount(row_indices, values * values, len(sizes)))
        return dot_products / np.where(norms > 0, norms, 1) + self.intercept


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A calibrated classifier that scores a text as ``1 / (1 + exp(-slope * margin - offset))``."""

    ngrams: NgramHasher
    linear: LinearModel
    slope: float
    offset: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        return _logistic(
            self.slope * self.linear.margins(*self.ngrams.indicators(texts))
            + self.offset
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version at ``path``."""
        linear = [
            self.linear.ratios.tolist(),
            self.linear.weights.tolist(),
            self.linear.intercept,
        ]
        document = {
            "ngrams": vars(self.ngrams),
            "linear": linear,
            "sigmoid": [self.slope, self.offset],
        }
        DocumentLog(spark, path).publish(document)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        document = DocumentLog(spark, path).current()
        ratios, weights, intercept = document["linear"]
        linear = LinearModel(np.array(ratios), np.array(weights), intercept)
        return cls(NgramHasher(**document["ngrams"]), linear, *document["sigmoid"])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    ngrams: NgramHasher = DEFAULT_NGRAM_HASHER,
    cost: float = 10.0,
    max_rows: int = MAX_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_ngrams: int = MAX_NGRAMS,
) -> QualityModel:
    """Train a classifier on ``docs`` joined to ``labels`` by id, where label 1 is good and 0 is bad.

    The SVM and its calibration use a sample of untruncated rows, selected by a hash of id and text until it reaches
    ``max_rows`` rows or ``max_ngrams`` n-grams (four bytes each). The sigmoid is fitted to out-of-fold margins, from
    models that exclude both the row's n-gram counts and its label.

    Null ids, other label values and ids with conflicting labels are ignored. Duplicate rows all count toward the
    ratios but are deduplicated in the sample. Null and empty texts have no n-grams, and long texts are not truncated.
    Other columns are ignored regardless of name. With only one class, every text is scored with the smoothed class
    prior; with no labelled rows, the score is 0.5.
    """
    if cost <= 0 or min(max_rows, max_ngrams) < 1:
        raise ValueError("Training needs a positive cost and room for at least one row")
    labels_df = labels.select(
        cast_column(id_col, "bigint").alias("doc_id"),
        cast_column(label_col, "double").alias("label"),
    )
    valid_labels_df = (
        labels_df.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    valid_labels_df = valid_labels_df.where("label IN (0, 1)").withColumn(
        "label", col("label").cast("int")
    )
    texts_df = docs.select(
        cast_column(id_col, "bigint").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
    )
    labelled_df = texts_df.join(broadcast_if_small(valid_labels_df), "doc_id")

    counts, n_rows = _count_by_class(labelled_df, ngrams)
    rows, classes, folds = _sample_training_rows(
        labelled_df, ngrams, max_rows, max_ngrams, n_rows
    )
    margins = np.zeros(len(rows))
    for fold in np.unique(folds):
        holdout_indices, train_indices = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        train_counts = counts.copy()
        for i in holdout_indices:
            train_counts[classes[i], rows[i]] -= 1
        model = fit_hinge(
            [rows[i] for i in train_indices],
            classes[train_indices],
            log_count_ratios(train_counts),
            cost,
        )
        margins[holdout_indices] = [
            model.margins(rows[i], np.array([len(rows[i])]))[0] for i in holdout_indices
        ]
    linear = fit_hinge(rows, classes, log_count_ratios(counts), cost)
    return QualityModel(ngrams, linear, *_fit_sigmoid(margins, classes))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a document is good, based only on its full text.

    Null and empty texts are scored from the intercept, and identical texts get identical scores. Other columns pass
    through, except that an existing ``score`` is overwritten. Empty input returns no rows.
    """
    broadcast_model = broadcast_by_value(docs.sparkSession, model)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text", BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        broadcast_model.value.scores(batch["text"].to_pylist())
                        for batch in batches
                    ),
                ]
            )
        )

    return restore_passthrough_columns(
        prefix_passthrough_columns(docs).withColumn(
            "score", quality_score(to_utf8_bytes(passthrough_name(text_col)))
        ),
        ["score"],
    )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each bucket's smoothed log-count ratio, given its document frequencies in the bad and good classes."""
    p_bad, p_good = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.log(p_good / p_bad)


def fit_hinge(
    rows: Sequence[np.ndarray],
    classes: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = TOLERANCE,
) -> LinearModel:
    """Minimise half the squared norm of weights and intercept plus ``cost`` times the hinge losses of ``rows``.

    Each step solves for one row's dual variable and updates the weights. Rows that stay at a bound are dropped from
    the active set until the rest converge (shrinking). Stops when no row's projected gradient exceeds ``tolerance``,
    or raises ``ArithmeticError`` after the equivalent of ``MAX_EPOCHS`` passes over all rows.
    """
    signs = (2.0 * classes - 1).tolist()
    duals = [0.0] * len(rows)
    norms = [float(np.linalg.norm(ratios[row])) for row in rows]
    # Store the weights premultiplied by the ratios, so that computing a margin only needs a sum.
    squared_ratios = np.square(ratios)
    scaled_weights = np.zeros(len(ratios))
    intercept = 0.0
    permute = np.random.default_rng(0).permutation
    active = list(range(len(rows)))
    steps = 0
    while (steps := steps + len(active)) <= MAX_EPOCHS * max(len(rows), 100):
        max_gradient, next_active = 0.0, []
        for i in permute(active).tolist():
            row, sign, dual, norm = rows[i], signs[i], duals[i], norms[i]
            gradient = (
                sign * (scaled_weights.take(row).sum() / (norm or 1) + intercept) - 1
            )
            duals[i] = min(max(dual - gradient / (2 if norm else 1), 0.0), cost)
            if delta := sign * (duals[i] - dual):
                scaled_weights[row] += delta / (norm or 1) * squared_ratios.take(row)
                intercept += delta
                max_gradient = max(max_gradient, abs(gradient))
                next_active.append(i)
        if max_gradient <= tolerance and len(active) == len(rows):
            return LinearModel(
                ratios,
                scaled_weights / np.where(ratios == 0, 1, ratios),
                float(intercept),
            )
        active = next_active if max_gradient > tolerance else list(range(len(rows)))
    raise ArithmeticError(
        f"Coordinate descent has not converged in {MAX_EPOCHS} epochs; lower the cost"
    )


def _count_by_class(
    labelled_df: DataFrame, ngrams: NgramHasher
) -> tuple[np.ndarray, int]:
    """Return each bucket's document frequency per class, and the total row count."""

    def add_batch(rows: pa.RecordBatch, sums: list[np.ndarray]) -> None:
        for batch in split_batches([rows], "text", BATCH_BYTES):
            buckets, sizes = ngrams.indicators(batch["text"].to_pylist())
            np.add.at(
                sums[0].ravel(),
                np.repeat(batch["label"].to_numpy() * ngrams.buckets, sizes) + buckets,
                1.0,
            )
        sums[1] += len(rows)

    shapes = [(2, ngrams.buckets), (1,)]
    counts, (n_rows,) = sum_over_rows(
        labelled_df.select("text", "label"), add_batch, shapes, _MAX_COLLECTED_BYTES
    )
    return counts, int(n_rows)


def _sample_training_rows(
    labelled_df: DataFrame,
    ngrams: NgramHasher,
    max_rows: int,
    max_ngrams: int,
    n_rows: int,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the buckets, class and fold of each sampled row, checking row sizes before collecting to the driver.

    Identical texts are assigned to the same fold.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            buckets = to_list_array(*ngrams.indicators(batch["text"].to_pylist()))
            yield batch.drop_columns("text").append_column("buckets", buckets)

    hash_threshold = min(2**64 * max_rows // max(n_rows, 1), 2**64 - 1) - 2**63
    candidates_df = labelled_df.selectExpr(
        "xxhash64(doc_id, text) AS draw",
        "label",
        f"pmod(xxhash64(text), {CALIBRATION_FOLDS}) AS fold",
        "text",
    ).where(f"draw <= {hash_threshold}")
    vectors_df = candidates_df.mapInArrow(
        extract_features, "draw bigint, label int, fold bigint, buckets array<int>"
    )
    vectors_df = materialize(vectors_df.dropDuplicates(["draw"]))
    row_sizes = (
        vectors_df.selectExpr("draw", "size(buckets) AS size")
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    selected_hashes = row_sizes["draw"].to_numpy()[
        sizes_to_offsets(row_sizes["size"].to_numpy())[:-1] < max_ngrams
    ]
    sample = (
        vectors_df.where(col("draw") <= int(selected_hashes.max(initial=-(2**63))))
        .toArrow()
        .sort_by("draw")
    )
    buckets, sizes = from_lists(sample["buckets"].combine_chunks())
    return (
        np.split(buckets, sizes_to_offsets(sizes))[1:-1],
        sample["label"].to_numpy(),
        sample["fold"].to_numpy(),
    )


def _fit_sigmoid(margins: np.ndarray, classes: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and offset to smoothed targets, using Newton's method with step halving."""
    n_good, n_bad = classes.sum(), (1 - classes).sum()
    targets = np.where(classes == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design, params = np.column_stack([margins, np.ones(len(margins))]), np.array(
        [0.0, np.log((n_good + 1) / (n_bad + 1))]
    )

    def loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, design @ params) - targets * (design @ params)).sum()

    for _ in range(50):
        probs = _logistic(design @ params)
        step = np.linalg.pinv(design.T * (probs * (1 - probs)) @ design) @ (
            design.T @ (targets - probs)
        )
        params = min((params + step / 2**halvings for halvings in range(6)), key=loss)
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
