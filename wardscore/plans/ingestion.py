"""Jobs that ingest and profile the sites' CSV files and archive event batches."""

from pyspark.sql import DataFrame, SparkSession

from wardscore.clinical import inputs
from wardscore.clinical.exports import (
    EVENT_FILES,
    EVENT_LAYOUT,
    FINGERPRINT,
    LENIENT_EVENT_LAYOUT,
    OUTCOME_FILES,
    OUTCOME_LAYOUT,
    TRAIN_FILES,
    compute_file_fingerprints,
    load_delivery,
    load_export,
    load_lines,
    deduplicate_outcomes,
    replay_quarantine,
)
from wardscore.clinical.features import build_features
from wardscore.clinical.schema import SCALED_FEATURES
from wardscore.operators.cleaning import null_non_finite
from wardscore.operators.joins import lookup_join
from wardscore.operators.scaling import Scaler, standardize
from wardscore.session import materialize, resolve_output_folder
from wardscore.sources.csv_lines import (
    LINE_ID,
    infer_columns,
    parse_lines,
    filter_rejected_lines,
)
from wardscore.sources.stored import StoredTable, store
from wardscore.sources.untyped import load_untyped, read_cells


class ChangedFileError(ValueError):
    """Raised when the contents of a previously ingested file have changed."""


def ingest_event_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Load event files with varying schemas into one typed table, quarantining invalid lines with a rejection reason.

    Files already in the ledger are skipped, so the job can be rerun as new files arrive. If an ingested file
    has changed, nothing is loaded and :class:`ChangedFileError` is raised with its name. With ``lenient``, lines
    that :func:`recover_rejected_lines` could recover are accepted on the initial load.
    """
    root = f"{resolve_output_folder(spark, output_dir)}/event_files"
    lines = inputs.export_lines(spark, data_dir, EVENT_FILES)
    ledger = StoredTable(spark, f"{root}/ledger")
    if ledger.version():
        fingerprints = (
            compute_file_fingerprints(lines)
            .withColumnRenamed(FINGERPRINT, "now")
            .join(ledger.read(), "file_name")
        )
        if changed_files := [
            row.file_name
            for row in fingerprints.where(f"now != {FINGERPRINT}")
            .orderBy("file_name")
            .take(10)
        ]:
            raise ChangedFileError(
                f"Changed after loading: {', '.join(changed_files)}. Deliver new lines under a new name."
            )
        loaded_files = ledger.read().selectExpr("file_name", "true AS loaded")
        lines = lookup_join(lines, loaded_files, "file_name", LINE_ID).where(
            "loaded IS NULL"
        )
    load_delivery(
        lines,
        root,
        f"load-{ledger.version()}",
        LENIENT_EVENT_LAYOUT if lenient else EVENT_LAYOUT,
    )
    return StoredTable(spark, f"{root}/accepted").read()


def recover_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess event lines quarantined for stray quotes, unclosed quotes or semicolon delimiters.

    New files are ingested first. Recovered lines are added to the typed table and returned.
    Lines with too many fields, an unparseable number or no valid header remain in quarantine.
    """
    output_path = resolve_output_folder(spark, output_dir)
    ingest_event_files(spark, data_dir, output_path)
    return replay_quarantine(
        inputs.export_lines(spark, data_dir, EVENT_FILES), f"{output_path}/event_files"
    )


def ingest_outcome_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load label files, deduplicate to one outcome per stay, flag conflicts, and quarantine invalid lines."""
    output_path = resolve_output_folder(spark, output_dir)
    lines = inputs.export_lines(spark, data_dir, OUTCOME_FILES)
    return store(
        deduplicate_outcomes(
            load_lines(lines, OUTCOME_LAYOUT, f"{output_path}/outcome_files")
        ),
        f"{output_path}/outcomes",
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rejected event line with its rejection reason, so the source site can fix it."""
    return filter_rejected_lines(
        parse_lines(inputs.export_lines(spark, data_dir, EVENT_FILES), EVENT_LAYOUT)
    )


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all of its rows to detect schema drift between files."""
    return infer_columns(inputs.export_lines(spark, data_dir))


def load_untyped_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each CSV file without a declared schema, drop its index column, and list its fields with their types."""
    root = f"{resolve_output_folder(spark, output_dir)}/untyped_exports"
    load_untyped(inputs.export_lines(spark, data_dir), root)
    return read_cells(spark, root)


def csv_to_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the standardised, labelled feature table from all sites' raw training files."""
    output_path = resolve_output_folder(spark, output_dir)
    events, outcomes = load_export(
        spark, data_dir, [TRAIN_FILES], f"{output_path}/export"
    )
    features = materialize(build_features(events, LINE_ID, outcomes))
    return store(
        standardize(features, Scaler.fit(features, SCALED_FEATURES)),
        f"{output_path}/feature_matrix",
    )


def combine_event_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the event batches into one archive where each ``origin`` can be read or overwritten independently."""
    archive = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/event_archive"
    )
    batches = {
        "train_events": inputs.train_events(spark, data_dir),
        "score_events": inputs.score_events(spark, data_dir),
        "event_feed": inputs.event_feed(spark, data_dir),
    }
    for origin, events in batches.items():
        archive.put(
            origin, null_non_finite(events).selectExpr(f"'{origin}' AS origin", "*")
        )
    return archive.read()
