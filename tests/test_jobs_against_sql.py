"""Test every job that has an exact result against its reference SQL on realistic, messy and empty datasets."""

import pytest

from tests.compare import assert_matches_sql
from wardscore.plans import (
    audits,
    audits_sql,
    baselines,
    baselines_sql,
    categories,
    categories_sql,
    feature_steps,
    feature_steps_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    ingestion,
    ingestion_sql,
    readings,
    readings_sql,
    screening,
    screening_sql,
    training,
    training_sql,
)
from wardscore.streaming import feed, feed_sql

SQL_BY_JOB = {
    features.split_record_families: features_sql.RECORD_FAMILIES,
    features.demographic_features: features_sql.DEMOGRAPHIC_FEATURES,
    features.capillary_features: features_sql.CAPILLARY_FEATURES,
    features.lab_features: features_sql.LAB_FEATURES,
    features.nursing_features: features_sql.NURSING_FEATURES,
    features.stay_features: features_sql.STAY_FEATURES,
    features.first_day_features: features_sql.FIRST_DAY_FEATURES,
    features.feature_moments: features_sql.FEATURE_MOMENTS,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.scoring_matrix_per_batch: features_sql.SCORING_MATRIX_PER_BATCH,
    features.scoring_matrix_frozen: features_sql.SCORING_MATRIX_FROZEN,
    readings.latest_event_per_stay: readings_sql.LATEST_EVENT_PER_STAY,
    readings.latest_readings: readings_sql.LATEST_READINGS,
    readings.daily_reading_snapshots: readings_sql.DAILY_READING_SNAPSHOTS,
    readings.nursing_pivot_all_types: readings_sql.NURSING_PIVOT_ALL_TYPES,
    readings.customer_latest_events: readings_sql.CUSTOMER_LATEST_EVENTS,
    categories.category_vocabulary: categories_sql.CATEGORY_VOCABULARY,
    categories.one_hot_fitted: categories_sql.ONE_HOT_FITTED,
    categories.category_conformance: categories_sql.CATEGORY_CONFORMANCE,
    categories.sparse_feature_store: categories_sql.SPARSE_VECTORS,
    categories.sparse_slot_screening: categories_sql.SLOT_SCREENING,
    categories.sparse_slot_usage: categories_sql.SLOT_USAGE,
    ingestion.recover_rejected_lines: ingestion_sql.RECOVERED_EVENT_LINES,
    ingestion.ingest_event_files: ingestion_sql.ACCEPTED_EVENT_LINES,
    ingestion.ingest_outcome_files: ingestion_sql.OUTCOME_PER_STAY,
    ingestion.rejected_csv_lines: ingestion_sql.REJECTED_EVENT_LINES,
    ingestion.csv_schema_report: ingestion_sql.CSV_SCHEMA_REPORT,
    ingestion.csv_to_feature_matrix: ingestion_sql.CSV_FEATURE_MATRIX,
    ingestion.combine_event_batches: ingestion_sql.EVENT_ARCHIVE,
    audits.unreadable_numbers: audits_sql.UNREADABLE_NUMBERS,
    audits.stay_integrity_report: audits_sql.STAY_INTEGRITY_REPORT,
    audits.tied_latest_readings: audits_sql.TIED_LATEST_READINGS,
    audits.imputation_audit: audits_sql.IMPUTATION_AUDIT,
    audits.submission_coverage: audits_sql.SUBMISSION_COVERAGE,
    audits.feature_shift: audits_sql.FEATURE_SHIFT,
    screening.mortality_by_indicator: screening_sql.MORTALITY_BY_INDICATOR,
    screening.feature_auroc: screening_sql.FEATURE_AUROC,
    screening.feature_roc_curves: screening_sql.FEATURE_ROC_CURVES,
    screening.feature_best_threshold: screening_sql.FEATURE_BEST_THRESHOLD,
    training.stratified_folds: training_sql.STRATIFIED_FOLDS,
    incremental.upsert_latest_readings: incremental_sql.MERGED_LATEST_READINGS,
    incremental.refresh_stay_features: incremental_sql.REFRESHED_STAY_FEATURES,
    incremental.active_stay_features: incremental_sql.ACTIVE_STAY_FEATURES,
    feed.stream_split_families: feed_sql.FEED_FAMILIES,
    feed.stream_latest_readings: feed_sql.FEED_LATEST_READINGS,
    feed.stream_stay_features: feed_sql.FEED_STAY_FEATURES,
    feed.stream_reading_moments: feed_sql.HOURLY_READING_MOMENTS,
    feed.stream_unscorable_stays: feed_sql.UNSCORABLE_STAYS,
    baselines.best_single_feature: baselines_sql.BEST_SINGLE_FEATURE,
    baselines.coma_rule_accuracy: baselines_sql.COMA_RULE_ACCURACY,
    baselines.coma_scale_auroc: baselines_sql.COMA_SCALE_AUROC,
    feature_steps.age_spellings: feature_steps_sql.AGE_SPELLINGS,
    feature_steps.body_mass_indexes: feature_steps_sql.BODY_MASS_INDEXES,
    feature_steps.coma_scale_scores: feature_steps_sql.COMA_SCALE_SCORES,
    feature_steps.coma_scale_texts: feature_steps_sql.COMA_SCALE_TEXTS,
    feature_steps.completed_ethnicities: feature_steps_sql.COMPLETED_ETHNICITIES,
    feature_steps.decoded_ages: feature_steps_sql.DECODED_AGES,
    feature_steps.encoded_ethnicities: feature_steps_sql.ENCODED_ETHNICITIES,
    feature_steps.events_without_index: feature_steps_sql.EVENTS_WITHOUT_INDEX,
    feature_steps.features_as_csv: features_sql.STAY_FEATURES,
    feature_steps.features_by_role: feature_steps_sql.FEATURES_BY_ROLE,
    feature_steps.features_without_readings: feature_steps_sql.FEATURES_WITHOUT_READINGS,
    feature_steps.filled_admissions: feature_steps_sql.FILLED_ADMISSIONS,
    feature_steps.imputed_ages: feature_steps_sql.IMPUTED_AGES,
    feature_steps.imputed_body_sizes: feature_steps_sql.IMPUTED_BODY_SIZES,
    feature_steps.joined_blocks: feature_steps_sql.JOINED_BLOCKS,
    feature_steps.lab_rows: feature_steps_sql.LAB_ROWS,
    feature_steps.lab_source_rows: feature_steps_sql.LAB_SOURCE_ROWS,
    feature_steps.labelled_admissions: feature_steps_sql.LABELLED_ADMISSIONS,
    feature_steps.latest_lab_rows: feature_steps_sql.LATEST_LAB_ROWS,
    feature_steps.latest_refill_results: feature_steps_sql.LATEST_REFILL_RESULTS,
    feature_steps.latest_refill_rows: feature_steps_sql.LATEST_REFILL_ROWS,
    feature_steps.pivoted_labs: feature_steps_sql.PIVOTED_LABS,
    feature_steps.recorded_charts: feature_steps_sql.RECORDED_CHARTS,
    feature_steps.recorded_moments: feature_steps_sql.RECORDED_MOMENTS,
    feature_steps.refill_results: feature_steps_sql.REFILL_RESULTS,
    feature_steps.standardised_body_sizes: feature_steps_sql.STANDARDISED_BODY_SIZES,
    feature_steps.unscaled_vectors: feature_steps_sql.UNSCALED_VECTORS,
    feature_steps.unseen_admissions: feature_steps_sql.UNSEEN_ADMISSIONS,
}


@pytest.mark.parametrize("tables", ["small_data", "messy_data", "empty_data"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    if tables == "messy_data":
        request.getfixturevalue("as_if_large")
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
