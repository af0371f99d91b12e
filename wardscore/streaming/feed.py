"""Streaming jobs for the live event feed, which may contain late, out-of-order or duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from wardscore.clinical import inputs
from wardscore.clinical.feature_store import FeatureStore
from wardscore.clinical.features import select_admission_rows, build_features
from wardscore.clinical.mortality import load_pinned_model
from wardscore.clinical.readings import (
    READING_KEY,
    READING_NUMERIC_VALUE,
    READING_TYPE,
    get_latest_typed_readings,
    typed_readings,
)
from wardscore.clinical.schema import (
    CHART_TYPE,
    DEMOGRAPHIC,
    FAMILIES,
    FEED_TYPES,
    LAB,
    NURSING,
    OFFSET,
    RECORD_TYPES,
    ROW_ID,
    STAY_ID,
)
from wardscore.functions.moments import safe_stddev_pop, safe_mean
from wardscore.learning.model import RiskModel
from wardscore.operators.columns import project, union_all_by_name
from wardscore.operators.families import (
    FAMILY,
    has_any_marker,
    select_family,
    stack_families,
)
from wardscore.operators.joins import broadcast_if_small
from wardscore.session import resolve_output_folder
from wardscore.sources.stored import StoredTable, route_to_tables
from wardscore.sources.tables import create_local_dataframe
from wardscore.streaming.runner import deduplicate_stream, read_table_stream, start


def start_families_stream(
    feed: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed and append each row to the ``<root>/<family>`` table of every matching family."""
    columns_by_family = {
        family.name: [*ROW_ID, STAY_ID, *family.columns, "entered_at"]
        for family in FAMILIES
    }
    for family, columns in columns_by_family.items():
        StoredTable(feed.sparkSession, f"{root}/{family}").create(
            project(feed, columns).schema
        )
    family_rows = stack_families(
        deduplicate_stream(feed, "row_seq"),
        FAMILIES,
        keep=[*ROW_ID, STAY_ID, "entered_at"],
    )
    return start(
        family_rows,
        lambda batch_df, batch_id: route_to_tables(
            batch_df, FAMILY, root, columns_by_family, f"batch-{batch_id}"
        ),
        root,
        interval,
    )


def start_latest_readings_stream(
    feed: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest reading per stay and type into ``<root>/table``. State holds one reading per key."""
    return _start_upsert_stream(
        get_latest_typed_readings(feed), READING_KEY, root, interval
    )


def start_reading_moments_stream(
    feed: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the count, mean and population standard deviation per UTC hour and reading type into ``<root>/table``."""
    type_columns = ["labname", CHART_TYPE]
    required_columns = [
        *ROW_ID,
        STAY_ID,
        OFFSET,
        "entered_at",
        *LAB.markers,
        *NURSING.markers,
    ]
    reading_events = deduplicate_stream(
        select_family(
            feed.where("entered_at IS NOT NULL"), type_columns, required_columns
        ),
        "row_seq",
    )
    hour_start = "timestamp_micros(unix_micros(entered_at) - pmod(unix_micros(entered_at), 3600000000))"
    key_columns = ["hour_start", *READING_TYPE]
    moments = (
        typed_readings(reading_events, keep=["entered_at"])
        .selectExpr(
            f"{hour_start} AS hour_start",
            *READING_TYPE,
            f"{READING_NUMERIC_VALUE} AS number",
        )
        .groupBy(key_columns)
        .agg(
            expr("count(*) AS reading_count"),
            expr("count(number) AS numeric_count"),
            expr(f"{safe_mean('number')} AS mean"),
            expr(f"{safe_stddev_pop('number')} AS std"),
        )
    )
    return _start_upsert_stream(moments, key_columns, root, interval)


def start_unscorable_stays_stream(
    feed: DataFrame, exported_events: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``<root>/table`` with the feed's stays that have no admission record in either input."""
    admitted_stays = broadcast_if_small(
        select_admission_rows(exported_events).select(STAY_ID).distinct()
    )
    stay_events = feed.where(f"{STAY_ID} IS NOT NULL").selectExpr(
        *ROW_ID,
        STAY_ID,
        "entered_at",
        f"coalesce({has_any_marker(feed, DEMOGRAPHIC.markers)}, false) AS admits",
    )
    stays = (
        deduplicate_stream(stay_events, "row_seq")
        .groupBy(STAY_ID)
        .agg(
            expr("count(*) AS feed_rows"),
            expr("min(entered_at) AS first_entered_at"),
            expr("max(entered_at) AS last_entered_at"),
            expr("bool_or(admits) AS scorable"),
        )
    )
    table = StoredTable(feed.sparkSession, f"{root}/table")
    table.create(stays.drop("scorable").schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            batch_df.join(admitted_stays, STAY_ID, "left_anti"),
            [STAY_ID],
            deleted="scorable",
        )

    return start(stays, write_batch, root, interval)


def start_features_stream(
    feed: DataFrame,
    root: str,
    model: RiskModel | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the feature store at ``root`` and, if a model is given, ``<root>/predictions``.

    The feature store is the only state. Keeping a stay's admission records in Spark's state store instead
    would cause unbounded state growth for a single key.
    """
    spark = feed.sparkSession
    store = FeatureStore(spark, root)
    predictions = StoredTable(spark, f"{root}/predictions")
    empty_features = build_features(create_local_dataframe(spark, [], feed.schema))
    store.features.create(empty_features.schema)
    if model:
        predictions.create(store.score(model, empty_features).schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        refresh = store.plan(batch_df)
        if model:
            store.commit_with_scores(refresh, model, predictions)
        else:
            store.commit(refresh)

    return start(feed, write_batch, root, interval)


def stream_split_families(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed and route it into demographic, capillary, lab and nursing tables."""
    root = f"{resolve_output_folder(spark, output_dir)}/live_families"
    start_families_stream(_read_feed_stream(spark, data_dir), root).awaitTermination()
    tables = (
        StoredTable(spark, f"{root}/{family.name}")
        .read()
        .selectExpr("*", f"'{family.name}' AS {FAMILY}")
        for family in FAMILIES
    )
    return project(
        union_all_by_name(tables), [*ROW_ID, FAMILY, *RECORD_TYPES, "entered_at"]
    )


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest lab and nursing readings for each stay."""
    root = f"{resolve_output_folder(spark, output_dir)}/live_readings"
    start_latest_readings_stream(
        _read_feed_stream(spark, data_dir), root
    ).awaitTermination()
    return StoredTable(spark, f"{root}/table").read()


def stream_reading_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts, means and standard deviations per reading type to monitor measurement drift or faults."""
    root = f"{resolve_output_folder(spark, output_dir)}/live_moments"
    start_reading_moments_stream(
        _read_feed_stream(spark, data_dir), root
    ).awaitTermination()
    return StoredTable(spark, f"{root}/table").read()


def stream_unscorable_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track stays that have events but cannot be scored because their admission record is missing."""
    root = f"{resolve_output_folder(spark, output_dir)}/live_unscorable_stays"
    start_unscorable_stays_stream(
        _read_feed_stream(spark, data_dir), inputs.score_events(spark, data_dir), root
    ).awaitTermination()
    return StoredTable(spark, f"{root}/table").read()


def stream_stay_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the 54 features of newly admitted stays, whose readings may precede their admission record."""
    root = f"{resolve_output_folder(spark, output_dir)}/live_features"
    start_features_stream(_read_feed_stream(spark, data_dir), root).awaitTermination()
    return FeatureStore(spark, root).features.read()


def stream_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the mortality probability of each newly admitted stay, using a pinned model that is never retrained."""
    output_root = resolve_output_folder(spark, output_dir)
    root = f"{output_root}/live_risk"
    model = load_pinned_model(spark, data_dir, output_root, root)
    start_features_stream(
        _read_feed_stream(spark, data_dir), root, model
    ).awaitTermination()
    return StoredTable(spark, f"{root}/predictions").read()


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "event_feed", FEED_TYPES)


def _start_upsert_stream(
    aggregated: DataFrame, key: Sequence[str], root: str, interval: str | None
) -> StreamingQuery:
    table = StoredTable(aggregated.sparkSession, f"{root}/table")
    table.create(aggregated.schema)
    return start(
        aggregated, lambda batch_df, _: table.upsert(batch_df, key), root, interval
    )
