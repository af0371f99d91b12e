"""Jobs that profile and encode the categorical columns."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardscore.clinical import inputs
from wardscore.clinical.features import select_admission_rows
from wardscore.clinical.schema import EXPECTED_CATEGORIES, LABEL, ROW_ID, STAY_ID
from wardscore.clinical.sparse_features import fit_slot_mapping, sparse_features
from wardscore.functions.sql import literal, literals
from wardscore.operators.columns import append_columns, union_all_by_name
from wardscore.operators.encoding import (
    build_vocabulary,
    index_categories,
    one_hot_encode_arrays,
    stack_categories,
)
from wardscore.operators.families import has_any_marker
from wardscore.operators.sparse_statistics import slot_auroc, slot_moments
from wardscore.session import (
    map_concurrently,
    materialize_by_input_size,
    materialize,
    resolve_output_folder,
)
from wardscore.sources.stored import StoredTable, store
from wardscore.sources.tables import create_local_dataframe

# When a stay's events are scattered across the input, wider aggregation rows would use more memory per task
# than one row per category.
MAX_COUNTS_PER_ROW = 14


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical column, indexed by first appearance and by sort order."""
    vocabulary = build_vocabulary(
        inputs.train_events(spark, data_dir), list(EXPECTED_CATEGORIES), "row_seq"
    )
    indexed_vocabulary = index_categories(
        vocabulary, "first_row_seq", "appearance_index"
    )
    return index_categories(indexed_vocabulary, "category", "sorted_index")


def one_hot_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode ethnicity and gender for the scoring stays, using only the categories seen in training."""
    columns = ("ethnicity", "gender")
    admissions = select_admission_rows(inputs.score_events(spark, data_dir))
    encoded = one_hot_encode_arrays(
        admissions, inputs.train_events(spark, data_dir), columns, ROW_ID
    )
    has_unseen = " OR ".join(
        f"({column} IS NOT NULL AND {column}_index IS NULL)" for column in columns
    )
    return encoded.selectExpr(
        *ROW_ID,
        STAY_ID,
        *(f"{column}_flags" for column in columns),
        f"{has_unseen} AS has_unseen",
    )


def sparse_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sparse vectors for all stays, covering every category, lab test and chart type seen in training.

    ``sparse_features/legend`` maps slots to features. Both the training and scoring batches are encoded from this
    persisted mapping. ``sparse_features/vectors`` holds only non-zero slots and the ``legend_version`` they refer to.
    """
    base_path = f"{resolve_output_folder(spark, output_dir)}/sparse_features"
    events_by_origin = _read_events_by_origin(spark, data_dir)
    mapping_table = StoredTable(spark, f"{base_path}/legend")
    slot_mapping = mapping_table.replace(
        fit_slot_mapping(events_by_origin["train_events"])
    )
    version_expr = f"{mapping_table.version()} AS legend_version"

    def encode_batch(origin: str) -> DataFrame:
        return sparse_features(events_by_origin[origin], slot_mapping).selectExpr(
            f"'{origin}' AS origin", "*", version_expr
        )

    return store(
        union_all_by_name(map_concurrently(spark, encode_batch, events_by_origin)),
        f"{base_path}/vectors",
    ).drop("legend_version")


def sparse_slot_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the training and scoring rows that populate each stored slot, to find rare or no longer used slots."""
    output_path = resolve_output_folder(spark, output_dir)
    vectors_table, mapping_table = (
        StoredTable(spark, f"{output_path}/sparse_features/{name}")
        for name in ("vectors", "legend")
    )
    if (
        not vectors_table.version()
        or vectors_table.read()
        .where(f"legend_version = {mapping_table.version()}")
        .isEmpty()
    ):
        sparse_feature_store(spark, data_dir, output_path)
    exploded_slots = vectors_table.read().selectExpr(
        "origin = 'train_events' AS trains", "explode(slots) AS slot"
    )
    count_exprs = map(
        expr, ["count_if(trains) AS train_rows", "count_if(NOT trains) AS unseen_rows"]
    )
    return (
        mapping_table.read()
        .join(exploded_slots.groupBy("slot").agg(*count_exprs), "slot", "left")
        .fillna(0)
    )


def sparse_slot_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments and exact AUROC of every slot on the training stays, to screen for candidate features.

    ``is_standard`` flags the slots that the 54 features already cover. A slot missing from a row is treated as 0.
    """
    events = inputs.train_events(spark, data_dir)
    slot_mapping = materialize(fit_slot_mapping(events))
    vectors = materialize(
        sparse_features(events, slot_mapping, inputs.train_outcomes(spark, data_dir))
    )
    expected_conditions = (
        f"column_name = {literal(column)} AND category IN ({literals(values)})"
        for column, values in EXPECTED_CATEGORIES.items()
    )
    flagged_slots = slot_mapping.selectExpr(
        "*", f"category IS NULL OR {' OR '.join(expected_conditions)} AS is_standard"
    )
    return slot_auroc(vectors, slot_moments(vectors, flagged_slots), LABEL)


def category_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report absent expected categories, and values the features would ignore, in the training and scoring data.

    Counting distinct stays shuffles each stay's categories. Most are expected categories, which are shuffled in wide
    format as a few rows per stay; only unexpected ones need a row each. Shuffles are sized from the input tables.
    """
    events_by_origin = _read_events_by_origin(spark, data_dir)
    key_columns = ["origin", "column_name", "category"]
    events = union_all_by_name(
        batch.selectExpr("*", f"'{origin}' AS origin")
        for origin, batch in events_by_origin.items()
    )
    expected_pairs = [
        (column, value)
        for column, values in EXPECTED_CATEGORIES.items()
        for value in values
    ]
    expected_counts = [
        _count_categories_wide(events, categories)
        for categories in batched(expected_pairs, MAX_COUNTS_PER_ROW)
    ]
    observed = (
        union_all_by_name([*expected_counts, _count_unexpected(events)])
        .groupBy(key_columns)
        .agg(
            expr("sum(row_count) AS row_count"), expr(f"count({STAY_ID}) AS stay_count")
        )
    )
    expected = create_local_dataframe(
        spark,
        [
            (origin, *category, True)
            for origin in events_by_origin
            for category in expected_pairs
        ],
        "origin string, column_name string, category string, expected boolean",
    )
    report = observed.join(expected, key_columns, "full").selectExpr(
        *key_columns,
        "CASE WHEN expected IS NULL THEN 'unknown' WHEN row_count IS NULL THEN 'absent' ELSE 'present' END AS verdict",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(stay_count, 0) AS stay_count",
    )
    return materialize_by_input_size(report, events)


def _count_categories_wide(
    events: DataFrame, categories: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count rows per origin and stay for each (column, value) pair, shuffling the counts as one wide row."""
    categories_by_alias = {
        f"rows_{index}": category for index, category in enumerate(categories)
    }
    count_exprs = (
        expr(f"count(*) FILTER (WHERE {column} = {literal(value)}) AS {alias}")
        for alias, (column, value) in categories_by_alias.items()
    )
    stack_args = ", ".join(
        f"{literals(category)}, {alias}"
        for alias, category in categories_by_alias.items()
    )
    return (
        events.where(
            has_any_marker(events, sorted({column for column, _ in categories}))
        )
        .groupBy("origin", STAY_ID)
        .agg(*count_exprs)
        .selectExpr(
            "origin",
            STAY_ID,
            f"stack({len(categories_by_alias)}, {stack_args}) AS (column_name, category, row_count)",
        )
        .where("row_count > 0")
    )


def _count_unexpected(events: DataFrame) -> DataFrame:
    """Count rows per origin and stay for each unexpected category."""
    columns = list(EXPECTED_CATEGORIES)
    masked_events = append_columns(
        events,
        {
            name: f"if({name} IN ({literals(EXPECTED_CATEGORIES[name])}), NULL, {name})"
            for name in columns
        },
    )
    return (
        stack_categories(
            masked_events.where(has_any_marker(masked_events, columns)),
            columns,
            keep=["origin", STAY_ID],
        )
        .groupBy("origin", STAY_ID, "column_name", "category")
        .agg(expr("count(*) AS row_count"))
    )


def _read_events_by_origin(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "train_events": inputs.train_events(spark, data_dir),
        "score_events": inputs.score_events(spark, data_dir),
    }
