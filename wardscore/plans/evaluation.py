"""Jobs that evaluate the classifier on held-out stays."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from wardscore.clinical import inputs
from wardscore.clinical.features import build_features
from wardscore.clinical.mortality import (
    IS_LABELLED,
    ON_TRAIN_SIDE,
    DEFAULT_CANDIDATE,
    UNTUNED_SETTINGS,
    assign_stay_folds,
    get_labelled_stays,
    build_scaled_vectors,
    build_training_set,
)
from wardscore.clinical.schema import (
    ETHNICITY_FLAGS,
    FEATURE_BLOCKS,
    FEATURE_NAMES,
    GENDER_FLAGS,
    LABEL,
    ROW_ID,
    SCALED_FEATURES,
    STAY_ID,
)
from wardscore.functions.sql import flag, literal
from wardscore.learning.calibration import platt_calibrate
from wardscore.learning.svm import (
    Candidate,
    TrainingSet,
    compute_held_out_margins,
    svm_fit,
    svm_fit_many,
)
from wardscore.operators.columns import FEATURES
from wardscore.operators.metrics import (
    CONFUSION_CELLS,
    auroc,
    confusion_matrix,
    add_placement_values,
)
from wardscore.operators.scaling import Scaler
from wardscore.operators.splits import FOLD, HOLDOUT, SIDE, TRAIN, holdout_split
from wardscore.plans.baselines import compute_coma_depths
from wardscore.session import map_concurrently, materialize
from wardscore.sources.tables import create_local_dataframe

BANDS = 10
DECISION_RULES = {
    "margin": "margin > 0",
    "probability": "probability >= 0.5",
    "always_survive": "false",
}
SUBGROUPS = (*ETHNICITY_FLAGS, *GENDER_FLAGS)
_ABLATION_FOLD = 0


def out_of_fold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold margin for each labelled row and calibrate the margins with Platt scaling."""
    return _calibrated_predictions(spark, data_dir).drop(*SUBGROUPS)


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-fold accuracy and confusion matrix, alongside a baseline that always predicts survival."""
    stack_args = ", ".join(
        f"'{name}', {flag(condition)}" for name, condition in DECISION_RULES.items()
    )
    predictions = _calibrated_predictions(spark, data_dir).selectExpr(
        LABEL,
        f"stack({len(DECISION_RULES)}, {stack_args}) AS (decision_rule, predicted)",
    )
    return (
        create_local_dataframe(
            spark, [(name,) for name in DECISION_RULES], "decision_rule string"
        )
        .join(
            confusion_matrix(predictions, LABEL, "predicted", ["decision_rule"]),
            "decision_rule",
            "left",
        )
        .fillna(0, ["row_count", *CONFUSION_CELLS])
        .selectExpr(
            "decision_rule",
            "row_count",
            "true_positives + false_negatives AS deaths",
            *CONFUSION_CELLS,
            "accuracy",
        )
    )


def model_reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed death rates in ten equal-width bins."""
    bin_stats = (
        _calibrated_predictions(spark, data_dir)
        .groupBy(expr(f"int(least(floor({BANDS} * probability), {BANDS - 1})) AS band"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count_if({LABEL} = 1) AS deaths"),
            expr("avg(probability) AS mean_probability"),
            expr(f"avg({LABEL}) AS death_rate"),
        )
    )
    all_bins = create_local_dataframe(
        spark, [(index,) for index in range(BANDS)], "band int"
    )
    return all_bins.join(bin_stats, "band", "left").fillna(0, ["row_count", "deaths"])


def model_auroc_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's AUROC and calibration across ethnicity and gender subgroups."""
    subgroup_exprs = ", ".join(f"if({name} = 1, '{name}', NULL)" for name in SUBGROUPS)
    predictions = (
        _calibrated_predictions(spark, data_dir)
        .selectExpr(
            LABEL, "probability", f"explode(array('all', {subgroup_exprs})) AS subgroup"
        )
        .where("subgroup IS NOT NULL")
    )
    subgroup_stats = predictions.groupBy("subgroup").agg(
        expr("count(*) AS row_count"), expr("avg(probability) AS mean")
    )
    return (
        create_local_dataframe(
            spark, [(name,) for name in ("all", *SUBGROUPS)], "subgroup string"
        )
        .join(
            subgroup_stats.join(
                auroc(predictions, LABEL, "probability", ["subgroup"]), "subgroup"
            ),
            "subgroup",
            "left",
        )
        .fillna(0, ["row_count", "positives"])
        .selectExpr(
            "subgroup",
            "row_count",
            "positives AS deaths",
            "mean AS mean_probability",
            "auroc",
        )
    )


def feature_block_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each record family's contribution by retraining without its features and testing on one fold."""
    blocks = {
        "none": (),
        **{family.name: names for family, names in FEATURE_BLOCKS.items()},
    }
    candidates = [
        replace(DEFAULT_CANDIDATE, ignored=tuple(map(FEATURE_NAMES.index, names)))
        for names in blocks.values()
    ]
    training_set = _training_set(spark, data_dir)
    margins = compute_held_out_margins(
        training_set,
        svm_fit_many(training_set, candidates, [_ABLATION_FOLD]),
        candidates,
    )
    auroc_by_candidate = {
        row.candidate: row.auroc
        for row in auroc(margins, LABEL, "margin", ["candidate"]).collect()
    }

    n_train_rows = sum(training_set.class_sizes(_ABLATION_FOLD))
    rows = [
        (
            block,
            len(FEATURE_NAMES) - len(names),
            n_train_rows,
            training_set.counts.total() - n_train_rows,
            auroc_by_candidate.get(index),
        )
        for index, (block, names) in enumerate(blocks.items())
    ]
    schema = "dropped_block string, feature_count int, train_rows bigint, test_rows bigint, auroc double"
    return create_local_dataframe(spark, rows, schema).selectExpr(
        "*", f"{literal(auroc_by_candidate.get(0))} - auroc AS auroc_loss"
    )


def model_gain_over_gcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the classifier and Glasgow Coma Scale (GCS) AUROCs and their difference, with standard errors.

    Both are evaluated on the same rows, so the standard error of the gain uses paired per-row differences.
    """
    gcs_baseline = compute_coma_depths(spark, data_dir).select(*ROW_ID, "depth")
    scores = (
        _calibrated_predictions(spark, data_dir)
        .select(*ROW_ID, LABEL, "probability")
        .join(gcs_baseline, list(ROW_ID))
    )
    for output_column, score_column in {"model": "probability", "gcs": "depth"}.items():
        scores = add_placement_values(
            materialize(scores), LABEL, score_column, ROW_ID, output_column
        )

    def build_delong_exprs(
        placement: str, mean_alias: str, se_alias: str
    ) -> tuple[str, str]:
        variance_terms = (
            f"var_samp({placement}) FILTER (WHERE {LABEL} = {label}) / count_if({LABEL} = {label})"
            for label in (0, 1)
        )
        has_enough_samples = f"least(count_if({LABEL} = 0), count_if({LABEL} = 1)) > 1"
        return (
            f"avg({placement}) FILTER (WHERE {LABEL} = 1) AS {mean_alias}",
            f"if({has_enough_samples}, sqrt({' + '.join(variance_terms)}), NULL) AS {se_alias}",
        )

    return scores.selectExpr(
        f"count_if({LABEL} = 1) AS deaths",
        f"count_if({LABEL} = 0) AS survivors",
        *build_delong_exprs("model", "model_auroc", "model_se"),
        *build_delong_exprs("gcs", "gcs_auroc", "gcs_se"),
        *build_delong_exprs("model - gcs", "gain", "gain_se"),
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (20, 50, 80),
    seeds: Sequence[int] = (42, 43, 44),
    c: float = DEFAULT_CANDIDATE.c,
    gamma: float = DEFAULT_CANDIDATE.gamma,
) -> DataFrame:
    """Retrain for each training percentage and seed, to show how AUROC varies with training size and random split.

    All splits are assigned on the narrow table of stay IDs, so the features are joined and materialized only once.
    """
    events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    stays = materialize(get_labelled_stays(events, outcomes).select(STAY_ID).distinct())
    n_stays = stays.count()
    runs = {
        f"trains_{index}": run for index, run in enumerate(product(percents, seeds))
    }
    for is_train_column, (percent, seed) in runs.items():
        stays = (
            holdout_split(stays, STAY_ID, percent / 100, seed)
            .withColumn(is_train_column, expr(ON_TRAIN_SIDE))
            .drop(SIDE)
        )
    features = materialize(
        build_features(
            events, outcomes=outcomes.join(stays.hint("merge"), STAY_ID)
        ).where(IS_LABELLED)
    )

    def evaluate_run(is_train_column: str) -> tuple:
        percent, seed = runs[is_train_column]
        split_features = features.withColumn(
            SIDE, when(col(is_train_column), TRAIN).otherwise(HOLDOUT)
        ).drop(*runs)
        scaler = Scaler.fit(split_features.where(ON_TRAIN_SIDE), SCALED_FEATURES)
        classifier = svm_fit(
            build_training_set(split_features.where(ON_TRAIN_SIDE), scaler),
            Candidate(c, gamma),
        )
        margins = build_scaled_vectors(split_features, scaler).withColumn(
            "margin", classifier.margin(col(FEATURES))
        )
        auroc_by_split = dict(
            auroc(margins, LABEL, "margin", [SIDE]).select(SIDE, "auroc").collect()
        )
        n_train_stays = n_stays * percent // 100
        return (
            percent,
            seed,
            n_train_stays,
            n_stays - n_train_stays,
            auroc_by_split.get(TRAIN),
            auroc_by_split.get(HOLDOUT),
        )

    schema = """
        train_percent int, seed int, train_stays bigint, holdout_stays bigint, train_auroc double, holdout_auroc double
    """
    return create_local_dataframe(
        spark, map_concurrently(spark, evaluate_run, runs), schema
    )


def _training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    features = materialize(
        build_features(
            events, outcomes=assign_stay_folds(events, outcomes, UNTUNED_SETTINGS.folds)
        )
    )
    return build_training_set(features, Scaler.fit(features, SCALED_FEATURES))


def _calibrated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    training_set = _training_set(spark, data_dir)
    classifiers = svm_fit_many(
        training_set, [DEFAULT_CANDIDATE], range(UNTUNED_SETTINGS.folds)
    )
    subgroup_exprs = (
        f"{FEATURES}[{FEATURE_NAMES.index(name)}] AS {name}" for name in SUBGROUPS
    )
    margins = materialize(
        compute_held_out_margins(
            training_set, classifiers, [DEFAULT_CANDIDATE]
        ).selectExpr(*ROW_ID, STAY_ID, LABEL, FOLD, "margin", *subgroup_exprs)
    )
    sigmoid = platt_calibrate(margins, LABEL, "margin")
    return margins.selectExpr(
        "*",
        f"{sigmoid.probability('margin')} AS probability",
        f"{literal(sigmoid.a)} AS sigmoid_a",
        f"{literal(sigmoid.b)} AS sigmoid_b",
    )
