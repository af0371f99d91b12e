"""Ingestion of site CSV exports: ``*_x.csv`` event files and ``*_y.csv`` outcome files."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardscore.clinical import inputs
from wardscore.clinical.schema import (
    LABEL,
    OFFSET,
    OUTCOME_TYPES,
    RECORD_TYPES,
    STAY_ID,
)
from wardscore.operators.columns import append_columns, project, union_all_by_name
from wardscore.operators.joins import broadcast_if_small
from wardscore.session import map_concurrently, materialize
from wardscore.sources.csv_lines import (
    LENIENCY_COLUMNS,
    LINE_ID,
    LINE_TYPES,
    REJECTION_COLUMNS,
    CsvLayout,
    parse_lines,
)
from wardscore.sources.stored import StoredTable, route_to_tables

EVENT_FILES, OUTCOME_FILES = "_x.csv", "_y.csv"
TRAIN_FILES = "train_x.csv"
TEST_FILES = "test_x.csv"
LEDGER_COLUMNS = (
    "file_name string, accepted_lines bigint, rejected_lines bigint, stay_count bigint"
)
FINGERPRINT = "fingerprint"

EVENT_LAYOUT = CsvLayout(RECORD_TYPES, required=STAY_ID, headers={OFFSET: "offset"})
LENIENT_EVENT_LAYOUT = replace(EVENT_LAYOUT, lenient=True)
OUTCOME_LAYOUT = CsvLayout(
    OUTCOME_TYPES,
    required=STAY_ID,
    checks={
        "missing_stay": f"{STAY_ID} IS NULL",
        "bad_status": f"{LABEL} NOT IN (0, 1)",
    },
)


def load_lines(
    lines: DataFrame, layout: CsvLayout, root: str, batch_id: str | None = None
) -> DataFrame:
    """Parse lines in a single pass into ``<root>/accepted`` and ``<root>/rejected``, and return the accepted rows.

    If ``batch_id`` is given, the rows are appended to both tables as that batch; otherwise both are overwritten.
    """
    parsed = append_columns(
        parse_lines(lines, layout),
        {"verdict": "if(reason IS NULL, 'accepted', 'rejected')"},
    )
    columns_by_table = {
        "accepted": [*LINE_ID, *layout.types],
        "rejected": REJECTION_COLUMNS,
    }
    return route_to_tables(parsed, "verdict", root, columns_by_table, batch_id)[
        "accepted"
    ]


def load_export(
    spark: SparkSession, data_dir: str, suffixes: Sequence[str], root: str
) -> tuple[DataFrame, DataFrame]:
    """Load events from the files matching ``suffixes``, and one outcome per stay from all label files."""
    load_args = [
        (
            inputs.export_lines(spark, data_dir, *suffixes),
            EVENT_LAYOUT,
            f"{root}/events",
        ),
        (
            inputs.export_lines(spark, data_dir, OUTCOME_FILES),
            OUTCOME_LAYOUT,
            f"{root}/outcomes",
        ),
    ]
    events, labels = map_concurrently(spark, lambda args: load_lines(*args), load_args)
    return events, deduplicate_outcomes(labels).select(STAY_ID, LABEL)


def load_delivery(
    lines: DataFrame, root: str, batch_id: str, layout: CsvLayout = EVENT_LAYOUT
) -> None:
    """Append complete event files to the tables under ``root``, and record per-file counts in ``<root>/ledger``.

    Retries are idempotent: the ledger is written last, and reloading the most recent ``batch_id`` overwrites that batch.
    """
    spark = lines.sparkSession
    accepted = load_lines(lines, layout, root, batch_id)
    rejected = StoredTable(spark, f"{root}/rejected").read(batch_id)
    ledger_inputs = [
        accepted.selectExpr("file_name", STAY_ID, "true AS accepted"),
        rejected.selectExpr("file_name", "false AS accepted"),
        compute_file_fingerprints(lines),
    ]
    ledger = (
        union_all_by_name(ledger_inputs)
        .groupBy("file_name")
        .agg(
            expr("count_if(accepted) AS accepted_lines"),
            expr("count_if(NOT accepted) AS rejected_lines"),
            expr(f"count(DISTINCT {STAY_ID}) AS stay_count"),
            expr(f"max({FINGERPRINT}) AS {FINGERPRINT}"),
        )
    )
    StoredTable(spark, f"{root}/ledger").append(batch_id, ledger)


def replay_quarantine(lines: DataFrame, root: str) -> DataFrame:
    """Reparse the rejected lines under ``root`` in lenient mode, and move the valid ones to the accepted table.

    Only the headers are read from ``lines``. Returns ``<root>/recovered``, which holds every line recovered so far and
    how it was parsed. The ledger keeps the counts from the initial load. An interrupted or repeated replay is safe
    because the rejected table is updated last and no line is accepted twice.
    """
    accepted, rejected, recovered = (
        StoredTable(lines.sparkSession, f"{root}/{name}")
        for name in ("accepted", "rejected", "recovered")
    )
    replay_lines = union_all_by_name(
        project(df, LINE_TYPES) for df in (lines.where("line_no = 1"), rejected.read())
    )
    parsed = materialize(parse_lines(replay_lines, LENIENT_EVENT_LAYOUT))
    valid_rows = parsed.where("reason IS NULL")
    join_keys = list(LINE_ID)
    recovered.upsert(
        project(valid_rows, [*LINE_ID, *LENIENCY_COLUMNS, *RECORD_TYPES]), LINE_ID
    )

    existing_keys = project(accepted.read(), LINE_ID).join(
        broadcast_if_small(project(valid_rows, LINE_ID)), join_keys, "left_semi"
    )
    new_rows = project(
        valid_rows.join(existing_keys, join_keys, "left_anti"),
        [*LINE_ID, *RECORD_TYPES],
    )
    accepted.append(f"replay-{accepted.version()}", new_rows)
    rejected.replace(project(parsed.where("reason IS NOT NULL"), REJECTION_COLUMNS))
    return recovered.read()


def compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Hash each file's line numbers and line text into a single fingerprint for change detection."""
    return lines.groupBy("file_name").agg(
        expr(f"bit_xor(xxhash64(line_no, line_text)) AS {FINGERPRINT}")
    )


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Return the line and stay counts for each ingested file."""
    return StoredTable(spark, f"{root}/ledger").read().drop(FINGERPRINT)


def deduplicate_outcomes(labels: DataFrame) -> DataFrame:
    """Return the first accepted label line for each stay, with the stay's line count and a flag for conflicting labels."""
    return (
        labels.groupBy(STAY_ID)
        .agg(
            expr(f"min(struct(file_name, line_no, {LABEL})) AS earliest"),
            expr("count(*) AS line_count"),
            expr(f"coalesce(min({LABEL}) != max({LABEL}), false) AS conflicting"),
        )
        .selectExpr(
            STAY_ID,
            f"earliest.{LABEL}",
            "earliest.file_name",
            "earliest.line_no",
            "line_count",
            "conflicting",
        )
    )
