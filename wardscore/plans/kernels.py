"""Jobs that apply the model's kernel directly to features standardised with the full training set's moments."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardscore.clinical import inputs
from wardscore.clinical.features import build_features
from wardscore.clinical.mortality import (
    IS_LABELLED,
    DEFAULT_CANDIDATE,
    build_scaled_vectors,
)
from wardscore.clinical.schema import LABEL, ROW_ID, SCALED_FEATURES, STAY_ID
from wardscore.learning.kernel import (
    FEATURE_MAP_LANDMARKS,
    KernelMap,
    add_class_affinity,
    compute_approximation_errors,
    rbf_features,
)
from wardscore.learning.landmarks import KMEANS_PASSES
from wardscore.learning.search import predict_class
from wardscore.learning.svm import TrainingSet, svm_fit
from wardscore.operators.columns import FEATURES
from wardscore.operators.scaling import Scaler
from wardscore.session import (
    map_concurrently,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from wardscore.sources.tables import create_local_dataframe

NUM_PROBES = 256
LANDMARK_STRATEGIES = {"drawn": 0, "kmeans": KMEANS_PASSES}


def kernel_feature_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each feature row to a vector whose dot products approximate the kernel, for use with linear models.

    The kernel map and scaler are saved so they can be applied to unseen rows.
    """
    output_path = resolve_output_folder(spark, output_dir)
    vectors, scaler = _fit_and_scale(
        build_features(inputs.train_events(spark, data_dir))
    )
    kernel_map = KernelMap.fit(vectors, ROW_ID, DEFAULT_CANDIDATE.gamma)
    scaler.save(spark, f"{output_path}/kernel_map/scaler")
    kernel_map.save(spark, f"{output_path}/kernel_map/landmarks")
    return rbf_features(vectors, kernel_map)


def unseen_kernel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map unseen stays into the feature space that :func:`kernel_feature_map` uses for the training stays."""
    vectors, scaler = _fit_and_scale(
        build_features(inputs.train_events(spark, data_dir))
    )
    return rbf_features(
        _load_unseen_vectors(spark, data_dir, scaler),
        KernelMap.fit(vectors, ROW_ID, DEFAULT_CANDIDATE.gamma),
    )


def kernel_landmark_errors(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (64, FEATURE_MAP_LANDMARKS),
) -> DataFrame:
    """Compare kernel approximation error across landmark counts and selection strategies (sampling or k-means).

    Each map is evaluated on the full training and scoring sets. ``mean_error`` is the mean kernel error against
    ``NUM_PROBES`` training rows sampled independently of the landmarks. ``error_bound`` is an upper bound on the
    mean error over all pairs of rows in the set.
    """
    vectors, scaler = _fit_and_scale(
        build_features(inputs.train_events(spark, data_dir))
    )
    batches = {
        "train_events": vectors,
        "score_events": materialize(_load_unseen_vectors(spark, data_dir, scaler)),
    }
    salted_df = vectors.selectExpr("*", "'probe' AS salt")
    probes = KernelMap.fit(
        salted_df,
        ["salt", *ROW_ID],
        DEFAULT_CANDIDATE.gamma,
        NUM_PROBES,
        kmeans_passes=0,
    ).landmarks

    def evaluate_config(config: tuple[str, int]) -> list[tuple]:
        strategy, num_landmarks = config
        kernel_map = KernelMap.fit(
            vectors,
            ROW_ID,
            DEFAULT_CANDIDATE.gamma,
            num_landmarks,
            LANDMARK_STRATEGIES[strategy],
        )
        return [
            (*config, origin, *compute_approximation_errors(df, kernel_map, probes))
            for origin, df in batches.items()
        ]

    rows = [
        row
        for results in map_concurrently(
            spark, evaluate_config, product(LANDMARK_STRATEGIES, sizes)
        )
        for row in results
    ]
    schema = "placement string, landmarks int, origin string, row_count bigint, mean_error double, error_bound double"
    return create_local_dataframe(spark, rows, schema)


def kernel_class_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unseen stay's kernel similarity to the training stays in each class (died and survived)."""
    labelled_df, scaler = _load_labelled_vectors(spark, data_dir)
    kernel_map = KernelMap.fit(labelled_df, ROW_ID, DEFAULT_CANDIDATE.gamma)
    affinities = add_class_affinity(
        _load_unseen_vectors(spark, data_dir, scaler), labelled_df, LABEL, kernel_map
    )
    return affinities.selectExpr(
        *ROW_ID,
        STAY_ID,
        "affinity_1 AS affinity_died",
        "affinity_0 AS affinity_survived",
    )


def kernel_svm_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the SVM with default hyperparameters on all labelled stays and classify the unseen stays."""
    (labelled_df, scaler), unseen_df = run_concurrently(
        spark,
        lambda: _load_labelled_vectors(spark, data_dir),
        lambda: materialize(build_features(inputs.score_events(spark, data_dir))),
    )
    classifier = svm_fit(
        TrainingSet.prepare(labelled_df, LABEL, ROW_ID), DEFAULT_CANDIDATE
    )
    margins = build_scaled_vectors(unseen_df, scaler).withColumn(
        "margin", classifier.margin(col(FEATURES))
    )
    return predict_class(margins.drop(FEATURES))


def training_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the SVM and compute each training row's hinge loss. The largest losses may indicate mislabelled rows."""
    labelled_df, _ = _load_labelled_vectors(spark, data_dir)
    training_set = TrainingSet.prepare(labelled_df, LABEL, ROW_ID)
    margins = training_set.rows.withColumn(
        "margin", svm_fit(training_set, DEFAULT_CANDIDATE).margin(col(FEATURES))
    )
    hinge_loss = f"greatest(0, 1 - (2 * {LABEL} - 1) * margin)"
    return margins.selectExpr(
        *ROW_ID, STAY_ID, LABEL, "margin", f"{hinge_loss} AS hinge_loss"
    )


def _fit_and_scale(features: DataFrame) -> tuple[DataFrame, Scaler]:
    features = materialize(features)
    scaler = Scaler.fit(features, SCALED_FEATURES)
    return build_scaled_vectors(features, scaler), scaler


def _load_labelled_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scaler]:
    events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    vectors, scaler = _fit_and_scale(build_features(events, outcomes=outcomes))
    return vectors.where(IS_LABELLED), scaler


def _load_unseen_vectors(
    spark: SparkSession, data_dir: str, scaler: Scaler
) -> DataFrame:
    return build_scaled_vectors(
        build_features(inputs.score_events(spark, data_dir)), scaler
    )
