"""Incremental jobs that update stored tables with events delivered since the export.

Each job bootstraps its table from the export unless it already exists in ``output_dir``. Only changed rows are
written, commits are atomic, and applying a feed is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from wardscore.clinical import inputs
from wardscore.clinical.feature_store import FeatureStore
from wardscore.clinical.mortality import load_pinned_model
from wardscore.clinical.readings import (
    READING_COLUMNS,
    READING_KEY,
    get_latest_typed_readings,
)
from wardscore.clinical.schema import FEATURE_NAMES, OFFSET, STAY_ID
from wardscore.functions.sql import translate
from wardscore.operators.cleaning import impute_constant
from wardscore.session import materialize, resolve_output_folder, run_concurrently
from wardscore.sources.stored import StoredTable

# The export is delivery 0 so that it takes precedence over the feed when offsets tie.
_DELIVERY_SOURCES = {0: "score_events", 1: "event_feed"}
_ROW_ID = ("delivery", "row_seq")
_ORIGIN = f"{translate('delivery', _DELIVERY_SOURCES)} AS origin"


def upsert_latest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the latest readings table. Late-arriving or duplicate rows never overwrite newer ones."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/latest_readings"
    )
    tasks = [
        lambda: materialize(
            get_latest_typed_readings(inputs.event_feed(spark, data_dir))
        )
    ]
    if not table.version():
        tasks.append(
            lambda: table.upsert(
                get_latest_typed_readings(inputs.score_events(spark, data_dir)),
                READING_KEY,
            )
        )
    feed_readings, *_ = run_concurrently(spark, *tasks)

    stored_offsets = table.lookup(feed_readings).selectExpr(
        *READING_KEY, f"{OFFSET} AS stored_offset"
    )
    changes = materialize(
        feed_readings.join(stored_offsets, list(READING_KEY), "left")
        .where(f"stored_offset IS NULL OR {OFFSET} > stored_offset")
        .selectExpr(
            *READING_COLUMNS,
            "if(stored_offset IS NULL, 'inserted', 'updated') AS merge_action",
        )
    )
    table.upsert(changes.drop("merge_action"), READING_KEY)
    return _with_merge_actions(table.read(), changes, READING_KEY)


def refresh_stay_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the stored feature table, recomputing only the affected stays."""
    store = _init_feature_store(
        spark, data_dir, f"{resolve_output_folder(spark, output_dir)}/feature_store"
    )
    refresh_plan = store.plan(_read_feed(spark, data_dir))
    store.commit(refresh_plan)
    refreshed_df = _with_merge_actions(
        store.features.read(), refresh_plan.rows, _ROW_ID
    )
    return refreshed_df.selectExpr(
        _ORIGIN, "row_seq", STAY_ID, "merge_action", *FEATURE_NAMES
    )


def active_stay_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, hours: int = 24
) -> DataFrame:
    """Return current features for stays with events in the feed's last ``hours`` hours, e.g. for a ward round.

    The feed is applied first. The lookup then reads only the files whose key range contains an active stay.
    """
    store = _init_feature_store(
        spark, data_dir, f"{resolve_output_folder(spark, output_dir)}/feature_store"
    )
    feed = _read_feed(spark, data_dir)
    store.commit(store.plan(feed))
    last_activity = feed.groupBy(STAY_ID).agg(
        F.max(unix_micros("entered_at")).alias("last_charted")
    )
    last_activity = materialize(last_activity.where(f"{STAY_ID} IS NOT NULL"))
    latest_micros = last_activity.agg(F.max("last_charted")).first()[0] or 0
    active_stays = last_activity.where(
        col("last_charted") > latest_micros - hours * 3_600_000_000
    )
    return store.features.lookup(active_stays).selectExpr(
        _ORIGIN, "row_seq", STAY_ID, *FEATURE_NAMES
    )


def rescore_changed_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the stored predictions, scoring only the rows whose features are new or changed."""
    output_path = resolve_output_folder(spark, output_dir)
    model = load_pinned_model(spark, data_dir, output_path, f"{output_path}/risk_store")
    store = _init_feature_store(spark, data_dir, f"{output_path}/risk_store")
    predictions = StoredTable(spark, f"{output_path}/risk_store/predictions")
    if not predictions.version():
        store.upsert(predictions, store.score(model, store.features.read()))

    previous_predictions = predictions.read().selectExpr(
        *_ROW_ID, "probability AS old_probability"
    )
    refresh_plan = store.plan(_read_feed(spark, data_dir))
    store.commit_with_scores(refresh_plan, model, predictions)
    return (
        _with_merge_actions(predictions.read(), refresh_plan.rows, _ROW_ID)
        .join(previous_predictions, list(_ROW_ID), "left")
        .selectExpr(
            _ORIGIN,
            "row_seq",
            STAY_ID,
            "merge_action",
            "old_probability",
            "probability",
        )
    )


def _init_feature_store(spark: SparkSession, data_dir: str, path: str) -> FeatureStore:
    store = FeatureStore(spark, path, _ROW_ID)
    if not store.features.version():
        store.load(
            inputs.score_events(spark, data_dir).selectExpr("0 AS delivery", "*")
        )
    return store


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.event_feed(spark, data_dir).selectExpr("1 AS delivery", "*")


def _with_merge_actions(
    df: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    joined_df = df.join(changes.select(*key, "merge_action"), list(key), "left")
    return impute_constant(joined_df, {"merge_action": "kept"})
