"""Feature engineering jobs, from individual feature blocks to the scaled model input."""

from pyspark.sql import DataFrame, SparkSession

from wardscore.clinical import inputs
from wardscore.clinical.checked import build_validated_features
from wardscore.clinical.features import (
    build_features,
    clean_admissions,
    build_reading_features,
)
from wardscore.clinical.mortality import (
    IS_LABELLED,
    ON_TRAIN_SIDE,
    build_scaled_vectors,
    split_stays,
)
from wardscore.clinical.schema import (
    CAPILLARY,
    DEMOGRAPHIC,
    FAMILIES,
    FEATURE_BLOCKS,
    FEATURE_NAMES,
    LAB,
    LABEL,
    MINUTES_PER_DAY,
    NURSING,
    RECORD_TYPES,
    ROW_ID,
    SCALED_FEATURES,
    STAY_ID,
    UNSCALED_FEATURES,
)
from wardscore.operators.columns import FEATURES, project, union_all_by_name
from wardscore.operators.families import FAMILY, RecordFamily, select_family
from wardscore.operators.scaling import Scaler, column_moments, standardize
from wardscore.operators.splits import HOLDOUT, SIDE, TRAIN
from wardscore.session import map_concurrently, materialize, resolve_output_folder
from wardscore.sources.stored import StoredTable, route_to_tables, store


def split_record_families(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the sparse events into demographic, capillary, lab and nursing tables.

    Only the relevant columns are read and written for each family. Returns the union of the four tables.
    """
    events = inputs.train_events(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)

    def write_family(family: RecordFamily) -> DataFrame:
        family_df = select_family(
            events, family.markers, [*ROW_ID, STAY_ID, *family.columns]
        )
        return store(family_df, f"{output_path}/families/{family.name}").selectExpr(
            "*", f"'{family.name}' AS {FAMILY}"
        )

    return project(
        union_all_by_name(map_concurrently(spark, write_family, FAMILIES)),
        [*ROW_ID, FAMILY, *RECORD_TYPES],
    )


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the admission records: impute height and weight by gender, parse age, and encode categorical columns."""
    admissions = clean_admissions(inputs.train_events(spark, data_dir))
    return project(admissions, [*ROW_ID, STAY_ID, *FEATURE_BLOCKS[DEMOGRAPHIC]])


def capillary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stay's latest capillary refill result, ignoring rows that only name the place tested."""
    return build_reading_features(
        inputs.train_events(spark, data_dir), CAPILLARY
    ).where("capillary_offset IS NOT NULL")


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each stay's latest glucose and pH results into value, offset and presence flag columns."""
    return build_reading_features(inputs.train_events(spark, data_dir), LAB)


def nursing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each stay's latest readings for the ten chart types into value, offset and presence flag columns."""
    return build_reading_features(inputs.train_events(spark, data_dir), NURSING)


def stay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 54 unscaled features for each admission record, filling missing values with zero."""
    return build_features(inputs.train_events(spark, data_dir))


def first_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features as of 24 hours after admission to prevent target leakage."""
    return build_features(
        inputs.train_events(spark, data_dir), until_minute=MINUTES_PER_DAY
    )


def feature_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save the mean and population standard deviation of the 33 scaled features for later batches."""
    moments = column_moments(
        stay_features(spark, data_dir), SCALED_FEATURES
    ).selectExpr(
        "feature",
        f"position + {len(UNSCALED_FEATURES) + 1} AS feature_no",
        "row_count",
        "mean",
        "std",
        "divisor",
    )
    return store(moments, f"{resolve_output_folder(spark, output_dir)}/feature_moments")


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the model input table: stay ID, label and the 54 features after standardisation.

    Non-numeric ages and latest chart values are written to a report, or fail the job if ``strict`` is set.
    """
    output_path = resolve_output_folder(spark, output_dir)
    events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    features = build_validated_features(
        events, f"{output_path}/unreadable_numbers", outcomes=outcomes, strict=strict
    )
    return store(
        standardize(features, Scaler.fit(features, SCALED_FEATURES)),
        f"{output_path}/feature_matrix",
    )


def scoring_matrix_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring matrix for unseen stays, standardised with the batch's own moments."""
    features = materialize(build_features(inputs.score_events(spark, data_dir)))
    return standardize(features, Scaler.fit(features, SCALED_FEATURES))


def scoring_matrix_frozen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scoring matrix with the training moments, so a stay's features are independent of its batch.

    Uses the moments saved by :func:`feature_moments`, computing them first if they do not exist.
    """
    output_path = resolve_output_folder(spark, output_dir)
    moments_table = StoredTable(spark, f"{output_path}/feature_moments")
    moments = (
        moments_table.read()
        if moments_table.version()
        else feature_moments(spark, data_dir, output_path)
    )
    return standardize(
        build_features(inputs.score_events(spark, data_dir)),
        Scaler.from_moments(moments),
    )


def training_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train and holdout feature vectors and their layout, fitting the scaler on the train split only."""
    root = f"{resolve_output_folder(spark, output_dir)}/training_vectors"
    events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    labelled_df = materialize(
        build_features(events, outcomes=split_stays(events, outcomes)).where(
            IS_LABELLED
        )
    )
    scaler = Scaler.fit(labelled_df.where(ON_TRAIN_SIDE), SCALED_FEATURES)
    store(scaler.describe(spark, FEATURE_NAMES), f"{root}/layout")

    vectors = build_scaled_vectors(labelled_df, scaler).selectExpr(
        *ROW_ID, STAY_ID, f"double({LABEL}) AS label", SIDE, FEATURES
    )
    splits = route_to_tables(
        vectors,
        SIDE,
        root,
        dict.fromkeys([TRAIN, HOLDOUT], [*ROW_ID, STAY_ID, "label", FEATURES]),
    )
    combined_df = union_all_by_name(
        df.selectExpr("*", f"'{split}' AS {SIDE}") for split, df in splits.items()
    )
    return project(combined_df, vectors.columns)
