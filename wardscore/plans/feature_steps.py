"""Jobs that expose each intermediate feature engineering step, for tracing a feature back to its source."""

from pyspark.sql import DataFrame, SparkSession

from wardscore.clinical import inputs
from wardscore.clinical.features import (
    select_admission_rows,
    build_features,
    clean_admissions,
    decode_ages,
    build_nullable_features,
)
from wardscore.clinical.schema import (
    BODY_DEFAULTS,
    CAPILLARY,
    CAPILLARY_SITES,
    CHART_TYPE,
    CHART_VALUE,
    CHARTS,
    DEFAULT_AGE,
    DEMOGRAPHIC,
    ETHNICITY_FLAGS,
    FEATURE_BLOCKS,
    FEATURE_NAMES,
    FEATURE_TYPES,
    GCS_SENTINELS,
    INDICATORS,
    LAB,
    LABEL,
    LABS,
    NURSING,
    OFFSET,
    RECORD_TYPES,
    ROW_ID,
    SCALED_FEATURES,
    STAY_ID,
    UNSCALED_FEATURES,
)
from wardscore.operators import cleaning, columns, encoding, joins, latest, scaling
from wardscore.operators.families import RecordFamily, select_family
from wardscore.session import (
    materialize_by_row_count,
    materialize,
    resolve_output_folder,
)
from wardscore.sources.csv_files import csv_scan, csv_sink
from wardscore.sources.stored import store

_ID_COLUMNS = (*ROW_ID, STAY_ID)
_ID_TYPES = dict.fromkeys(_ID_COLUMNS, "bigint")


def events_without_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the leading index column so that events can be compared across exports."""
    return cleaning.null_non_finite(
        columns.drop_by_position(inputs.train_events(spark, data_dir), [0])
    )


def unseen_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the admission records from the scoring export and the feed. Only feed records have ``entered_at``."""
    feed = inputs.event_feed(spark, data_dir)
    feed_admissions = select_family(
        feed, DEMOGRAPHIC.markers, [*_ID_COLUMNS, "entered_at", *DEMOGRAPHIC.columns]
    )
    return columns.union_all_by_name(
        [select_admission_rows(inputs.score_events(spark, data_dir)), feed_admissions]
    )


def imputed_body_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing admission heights and weights with per-gender defaults."""
    return cleaning.impute_by_group(
        _rows(spark, data_dir, DEMOGRAPHIC), "gender", BODY_DEFAULTS
    )


def body_mass_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add body mass index to the admission records, to help detect values entered in metres, inches or pounds."""
    bmi_expr = "try_divide(admissionweight, pow(admissionheight / 100, 2))"
    return columns.append_columns(
        _rows(spark, data_dir, DEMOGRAPHIC), {"body_mass_index": bmi_expr}
    )


def age_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw age string with its count and first occurrence, to find values that need decoding."""
    return encoding.build_vocabulary(
        inputs.train_events(spark, data_dir), ["age"], "row_seq"
    )


def decoded_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's raw age string and its value in years, or null if it cannot be parsed."""
    return decode_ages(_rows(spark, data_dir, DEMOGRAPHIC)).select(
        *_ID_COLUMNS, "age_text", "age"
    )


def imputed_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and unparseable ages with the default age."""
    return cleaning.impute_constant(decoded_ages(spark, data_dir), {"age": DEFAULT_AGE})


def encoded_ethnicities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's raw ethnicity and its six one-hot indicators."""
    ethnicities = _rows(spark, data_dir, DEMOGRAPHIC).select(*_ID_COLUMNS, "ethnicity")
    return encoding.one_hot_encode(ethnicities, "ethnicity", ETHNICITY_FLAGS)


def completed_ethnicities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode ethnicity for the scoring stays, adding all-zero columns for categories absent from the batch."""
    admissions = select_admission_rows(inputs.score_events(spark, data_dir))
    known_ethnicity_rows = admissions.where(
        admissions.ethnicity.isin(*ETHNICITY_FLAGS.values())
    )
    observed_categories = {
        row.ethnicity
        for row in known_ethnicity_rows.select("ethnicity").distinct().collect()
    }
    vocabulary = {
        name: category
        for name, category in ETHNICITY_FLAGS.items()
        if category in observed_categories
    }
    encoded = encoding.one_hot_encode(admissions, "ethnicity", vocabulary)
    return columns.ensure_columns(encoded, dict.fromkeys(ETHNICITY_FLAGS, 0)).select(
        *_ID_COLUMNS, *ETHNICITY_FLAGS
    )


def labelled_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw admission record to its stay's outcome label."""
    outcomes = inputs.train_outcomes(spark, data_dir)
    return joins.attach_labels(
        _rows(spark, data_dir, DEMOGRAPHIC), outcomes, STAY_ID, LABEL, ROW_ID
    )


def refill_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capillary refill rows, excluding those that record the test site."""
    return cleaning.exclude_values(
        _rows(spark, data_dir, CAPILLARY), "cellattributevalue", CAPILLARY_SITES
    )


def latest_refill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's latest capillary refill row, the source of its capillary features."""
    return latest.latest_per_entity(
        refill_results(spark, data_dir), [STAY_ID], OFFSET, ROW_ID
    )


def latest_refill_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's latest refill result as a string, with its offset renamed to ``capillary_offset``."""
    renames = {OFFSET: "capillary_offset", "cellattributevalue": "capillary_result"}
    return columns.project_rename(
        latest_refill_rows(spark, data_dir), drop=[*ROW_ID, "celllabel"], rename=renames
    )


def lab_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab records from the training events."""
    return _rows(spark, data_dir, LAB)


def latest_lab_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each stay and lab test."""
    return latest.latest_per_type(
        lab_rows(spark, data_dir), STAY_ID, ["labname"], OFFSET, ROW_ID
    )


def pivoted_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's latest glucose and pH with their recorded units. The features do not convert units."""
    suffix_by_field = {
        "labresult": "value",
        "labmeasurenamesystem": "unit",
        OFFSET: "offset",
    }
    pivoted = latest.pivot_fixed(
        lab_rows(spark, data_dir),
        [STAY_ID],
        "labname",
        LABS,
        list(suffix_by_field),
        OFFSET,
        ROW_ID,
    )
    flatten_exprs = (
        f"{lab}.{field} AS {lab}_{suffix}"
        for lab in LABS
        for field, suffix in suffix_by_field.items()
    )
    return pivoted.selectExpr(STAY_ID, *flatten_exprs)


def lab_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source ``row_seq`` of the glucose and pH features for each stay with a non-null lab test offset."""
    latest_labs = materialize(
        latest_lab_rows(spark, data_dir).select(*_ID_COLUMNS, "labname")
    )
    source_rows = [
        latest_labs.where(latest_labs.labname == lab_name).selectExpr(
            STAY_ID, f"row_seq AS {prefix}_row_seq"
        )
        for prefix, lab_name in LABS.items()
    ]
    return joins.left_join_all(
        [latest_labs.select(STAY_ID).distinct(), *source_rows], STAY_ID
    )


def pivoted_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each stay's latest raw value for every observed chart type, in the order written to ``chart_legend``."""
    charts = _rows(spark, data_dir, NURSING)
    pivoted, chart_mapping = latest.pivot_dynamic(
        charts, STAY_ID, CHART_TYPE, [CHART_VALUE], OFFSET, ROW_ID
    )
    store(chart_mapping, f"{resolve_output_folder(spark, output_dir)}/chart_legend")
    return pivoted.selectExpr(STAY_ID, f"cells.{CHART_VALUE} AS chart_values")


def recorded_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stay presence flags for the ten chart types."""
    pivoted = latest.pivot_fixed(
        _rows(spark, data_dir, NURSING),
        [STAY_ID],
        CHART_TYPE,
        CHARTS,
        [],
        OFFSET,
        ROW_ID,
    )
    return encoding.add_presence_flags(pivoted, CHARTS).drop(*CHARTS)


def coma_scale_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Glasgow Coma Scale (GCS) rows, with the medication sentinel value replaced by its score."""
    charts = _rows(spark, data_dir, NURSING)
    gcs_rows = charts.where(charts[CHART_TYPE] == CHARTS["gcs_total"])
    return cleaning.replace_sentinel(gcs_rows, CHART_VALUE, GCS_SENTINELS)


def coma_scale_scores(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast all GCS values to double. Unparseable values become null, or fail the job if ``strict`` is set."""
    return cleaning.cast_columns(
        coma_scale_texts(spark, data_dir), {CHART_VALUE: "double"}, strict
    )


def joined_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 54 features with missing measurements left null, to distinguish them from a recorded 0."""
    events = inputs.train_events(spark, data_dir)
    features = columns.project(
        build_nullable_features(events), [*_ID_COLUMNS, *FEATURE_NAMES]
    )
    return materialize_by_row_count(cleaning.zero_fill(features, INDICATORS), events)


def filled_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demographic features, zero-filling any values that could not be imputed."""
    feature_names = FEATURE_BLOCKS[DEMOGRAPHIC]
    return cleaning.zero_fill(
        clean_admissions(inputs.train_events(spark, data_dir)).select(
            *_ID_COLUMNS, *feature_names
        ),
        feature_names,
    )


def features_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 54 features from the admission record alone, defaulting non-demographic features to 0."""
    return columns.conform_schema(
        filled_admissions(spark, data_dir), _ID_TYPES | FEATURE_TYPES, default=0
    )


def features_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each row's features into two vectors: passthrough indicators and measurements to be scaled."""
    return build_features(inputs.train_events(spark, data_dir)).selectExpr(
        *_ID_COLUMNS,
        f"{columns.feature_vector(UNSCALED_FEATURES)} AS indicators",
        f"{columns.feature_vector(SCALED_FEATURES)} AS measures",
    )


def unscaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's unscaled feature vector and label, for models that do not need scaling."""
    features = build_features(
        inputs.train_events(spark, data_dir),
        outcomes=inputs.train_outcomes(spark, data_dir),
    )
    return columns.assemble_features(
        features, FEATURE_NAMES, keep=[*_ID_COLUMNS, LABEL]
    )


def recorded_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments and range of the raw numeric event columns, before imputation and zero-filling bias them."""
    numeric_columns = [
        name for name, type_name in RECORD_TYPES.items() if type_name == "double"
    ]
    return scaling.column_moments(
        cleaning.null_non_finite(inputs.train_events(spark, data_dir)), numeric_columns
    )


def standardised_body_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of the raw heights and weights, to help detect data entry errors."""
    body_sizes = _rows(spark, data_dir, DEMOGRAPHIC).select(
        *_ID_COLUMNS, *BODY_DEFAULTS
    )
    return scaling.standardize(
        body_sizes, scaling.Scaler.fit(body_sizes, list(BODY_DEFAULTS))
    )


def features_as_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the unscaled features to CSV with a header, for tools without Parquet support, and read them back."""
    path = f"{resolve_output_folder(spark, output_dir)}/stay_features_csv"
    csv_sink(build_features(inputs.train_events(spark, data_dir)), path)
    return csv_scan(spark, path, _ID_TYPES | FEATURE_TYPES)


def _rows(spark: SparkSession, data_dir: str, family: RecordFamily) -> DataFrame:
    return select_family(
        inputs.train_events(spark, data_dir),
        family.markers,
        [*_ID_COLUMNS, *family.columns],
    )
