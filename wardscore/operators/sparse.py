"""Sparse one-hot encoding and pivoting. Cost scales with the non-zero entries rather than rows times categories.

The legend maps each feature to a slot (vector index) and remains a DataFrame regardless of cardinality. The operators
produce *cells*: arrays of ``slot`` and ``value`` structs, sorted by slot, with zeros and nulls omitted.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json
from pyspark.sql.types import StructType

from wardscore.functions.sql import ident, literal, literals, translate
from wardscore.operators.columns import FEATURES
from wardscore.operators.encoding import build_category_legend
from wardscore.operators.joins import lookup_join
from wardscore.session import materialize
from wardscore.sources.tables import create_local_dataframe

LEGEND_SCHEMA = "slot int, column_name string, category string, meaning string"
SPARSE_COLUMNS = ("slot_count", "slots", "slot_values")

_CELLS_TYPE = "array<struct<slot: int, value: double>>"


def build_slot_legend(
    df: DataFrame,
    numeric_columns: Sequence[str],
    category_features: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return ``slot``, ``column_name``, ``category`` and ``meaning`` for every slot, numbered from 0.

    Each of ``numeric_columns`` gets one slot. Then, for each column in ``category_features``, every category found in
    ``df`` gets one slot per listed feature name, stored as ``meaning``. Categories are sorted by code point.
    """
    categories = materialize(build_category_legend(df, list(category_features)))
    cardinalities = dict(
        categories.where("position = 0").select("column_name", "group_size").collect()
    )
    offsets, next_slot = {}, len(numeric_columns)
    for column, names in category_features.items():
        offsets[column], next_slot = next_slot, next_slot + len(
            names
        ) * cardinalities.get(column, 0)

    map_args = ", ".join(
        f"{literal(column)}, array({literals(names)})"
        for column, names in category_features.items()
    )
    slot_expr = f"int({translate('column_name', offsets)} + position * size(names) + place) AS slot"
    category_slots = (
        categories.selectExpr("*", f"map({map_args})[column_name] AS names")
        .selectExpr("*", "posexplode(names) AS (place, meaning)")
        .selectExpr(slot_expr, "column_name", "category", "meaning")
    )
    numeric_slots = [
        (slot, name, None, "value") for slot, name in enumerate(numeric_columns)
    ]
    return create_local_dataframe(df.sparkSession, numeric_slots, LEGEND_SCHEMA).union(
        category_slots
    )


def to_sparse_cells(values: Iterable[str], first_slot: str = "0") -> str:
    """Return the SQL expression that encodes ``values`` as cells in consecutive slots starting at ``first_slot``."""
    cells = ", ".join(
        f"struct({first_slot} + {offset}, double({value}))"
        for offset, value in enumerate(values)
    )
    return f"filter(CAST(array({cells}) AS {_CELLS_TYPE}), cell -> cell.value != 0)"


def one_hot_sparse(
    df: DataFrame, legend: DataFrame, columns: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """One-hot encode each column into ``<column>_cells``, which is null for categories not in the legend."""
    for column in columns:
        slots = _first_slot_per_category(legend).where(
            f"column_name = {literal(column)}"
        )
        cells = slots.selectExpr("category", to_sparse_cells(["1"], "slot")).toDF(
            column, f"{column}_cells"
        )
        df = lookup_join(df, cells, column, row_id)
    return df


def pivot_sparse(
    readings: DataFrame,
    legend: DataFrame,
    key: str,
    values: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Pivot each entity's readings into cells in ``output_col``. Categories not in the legend are ignored.

    ``readings`` has one row per ``key``, ``column_name`` and ``category``, so each entity's array is bounded by the
    slot count. ``values`` holds one SQL expression per feature (``meaning``) of a category.
    """
    join_key = "struct(column_name, category) AS _kind"
    slots = _first_slot_per_category(legend).selectExpr(join_key, "slot AS _slot")
    matched_df = lookup_join(
        readings.selectExpr("*", join_key), slots, "_kind", [key]
    ).where("_slot IS NOT NULL")
    cells_expr = (
        f"sort_array(flatten(collect_list({to_sparse_cells(values, '_slot')})))"
    )
    return matched_df.groupBy(ident(key)).agg(F.expr(cells_expr).alias(output_col))


def assemble_sparse(
    df: DataFrame, cells: Sequence[str], slot_count: int, keep_columns: Sequence[str]
) -> DataFrame:
    """Merge cell arrays, returning ``keep_columns``, ``slot_count``, sorted ``slots`` and their ``slot_values``."""
    merged_expr = f"sort_array(concat({', '.join(f'coalesce({expr}, array())' for expr in cells)})) AS _cells"
    return df.selectExpr(*map(ident, keep_columns), merged_expr).selectExpr(
        *map(ident, keep_columns),
        f"{slot_count} AS slot_count",
        "_cells.slot AS slots",
        "_cells.value AS slot_values",
    )


def to_ml_vectors(df: DataFrame, output_col: str = FEATURES) -> DataFrame:
    """Replace the three sparse columns from :func:`assemble_sparse` with one sparse MLlib vector column.

    Spark has no SQL constructor for sparse vectors, but can parse them from JSON losslessly within the JVM.
    """
    fields = "named_struct('type', 0, 'size', slot_count, 'indices', slots, 'values', slot_values)"
    parsed = from_json(
        F.expr(f"to_json(named_struct('vector', {fields}))"),
        StructType().add("vector", VectorUDT()),
    )
    return df.withColumn(output_col, parsed["vector"]).drop(*SPARSE_COLUMNS)


def _first_slot_per_category(legend: DataFrame) -> DataFrame:
    return (
        legend.where("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(F.min("slot").alias("slot"))
    )
