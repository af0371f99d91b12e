"""Jobs that select the latest events and readings in long and wide format."""

import uuid
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardscore.clinical import inputs
from wardscore.clinical.features import STAY_DAY
from wardscore.clinical.readings import (
    READING_COLUMNS,
    READING_TYPE,
    get_latest_typed_readings,
    typed_readings,
)
from wardscore.clinical.schema import (
    CHART_TYPE,
    CHART_VALUE,
    NURSING,
    OFFSET,
    ROW_ID,
    STAY_ID,
)
from wardscore.functions.names import numbered_slug
from wardscore.functions.sql import flag
from wardscore.operators.cleaning import null_non_finite, zero_fill
from wardscore.operators.columns import append_columns, project
from wardscore.operators.encoding import add_presence_flags
from wardscore.operators.families import select_family
from wardscore.operators.joins import left_join_all
from wardscore.operators.latest import (
    latest_per_entity,
    latest_per_type,
    pivot_dynamic,
    pivot_fixed,
)
from wardscore.operators.periods import forward_fill_rows
from wardscore.session import materialize, resolve_output_folder
from wardscore.sources.files import Folder
from wardscore.sources.stored import StoredTable
from wardscore.sources.tables import read_table, create_local_dataframe

TYPES_PER_PAGE = 200
CUSTOMER_EVENT_TYPES = ("click", "view", "purchase", "signup", "error")
_CUSTOMER_EVENT_COLUMNS = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "event_type": "string",
    "value": "double",
}
_LEGEND_COLUMNS = """
    type_no int, chart_type string, page int, page_folder string,
    value_column string, offset_column string, flag_column string
"""


def latest_event_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full row of each stay's latest event, regardless of record family."""
    return null_non_finite(
        latest_per_entity(
            inputs.train_events(spark, data_dir), [STAY_ID], OFFSET, ROW_ID
        )
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's latest lab and nursing reading per type, in long format."""
    return get_latest_typed_readings(inputs.train_events(spark, data_dir))


def daily_reading_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled end-of-day snapshot of each reading type for every day on which a stay has a reading."""
    readings = append_columns(
        typed_readings(inputs.train_events(spark, data_dir)), {"stay_day": STAY_DAY}
    )
    # Both large shuffles receive rows sorted by these keys. Putting stay ID last groups similar rows for better compression.
    daily_readings = latest_per_type(
        readings, "stay_day", [*READING_TYPE, STAY_ID], OFFSET, ROW_ID, compact=True
    )
    snapshots = forward_fill_rows(daily_readings, STAY_ID, READING_TYPE, "stay_day")
    return project(snapshots, [STAY_ID, "stay_day", *READING_COLUMNS[1:], "carried"])


def nursing_pivot_all_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    types_per_page: int = TYPES_PER_PAGE,
) -> DataFrame:
    """Discover all chart types and write each stay's latest reading per type to a wide table.

    Returns the pivoted columns as three arrays, with types in order of first appearance. The stored table is
    split into pages of ``types_per_page`` types to support any number of types. The ``legend`` table maps each
    type to its ``page_folder`` and column names.
    """
    charts = select_family(
        inputs.train_events(spark, data_dir),
        NURSING.markers,
        [*ROW_ID, STAY_ID, *NURSING.columns],
    )
    pivot_df, chart_types = pivot_dynamic(
        charts, STAY_ID, CHART_TYPE, [CHART_VALUE], OFFSET, ROW_ID
    )
    pivot_df = materialize(pivot_df)
    _write_pivot_pages(
        pivot_df,
        chart_types,
        types_per_page,
        f"{resolve_output_folder(spark, output_dir)}/nursing_pivot",
    )
    return pivot_df.selectExpr(
        STAY_ID,
        f"transform(cells, cell -> {flag('cell IS NOT NULL')}) AS recorded",
        f"cells.{CHART_VALUE} AS chart_values",
        f"cells.{OFFSET} AS chart_offsets",
    )


def customer_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot a generic event log to each customer's latest value and timestamp per event type."""
    events = null_non_finite(
        read_table(spark, data_dir, "events", _CUSTOMER_EVENT_COLUMNS)
    ).selectExpr("*", "user_id AS c_custkey", "value IS NULL AS lacks_value")
    event_types = {name: name for name in CUSTOMER_EVENT_TYPES}
    latest_df = pivot_fixed(
        events,
        ["c_custkey"],
        "event_type",
        event_types,
        [],
        "ts",
        ["event_id", "lacks_value", "value"],
    )
    customers = read_table(spark, data_dir, "customer", {"c_custkey": "bigint"})
    joined_df = add_presence_flags(
        left_join_all([customers, latest_df], "c_custkey"), event_types
    )
    field_exprs = {
        f"{name}_{field}": f"{name}.{field}"
        for name in event_types
        for field in ("value", "ts")
    }
    flattened_df = append_columns(joined_df, field_exprs)
    columns = [
        column
        for name in event_types
        for column in (f"{name}_value", f"{name}_ts", f"has_{name}")
    ]
    return project(
        zero_fill(flattened_df, [f"{name}_value" for name in event_types]),
        ["c_custkey", *columns],
    )


def _write_pivot_pages(
    pivot_df: DataFrame, chart_types: DataFrame, types_per_page: int, root: str
) -> None:
    """Partition the pivot by page in a single pass, then expand each partition into named columns.

    Output goes to a new directory and the legend is committed last, so an interrupted run leaves the previous
    legend and pages intact.
    """
    spark = pivot_df.sparkSession
    run_dir = f"pages-{uuid.uuid4().hex}"
    page_starts = f"sequence(1, greatest(size(cells), 1), {types_per_page})"
    pages = f"transform({page_starts}, start -> slice(cells, start, {types_per_page}))"
    staging_dir = Folder(spark, f"{root}/{run_dir}/cells")
    pivot_df.selectExpr(
        STAY_ID, f"posexplode({pages}) AS (page, cells)"
    ).write.partitionBy("page").parquet(staging_dir.path)

    for page, page_types in enumerate(
        batched(chart_types.orderBy("type_no").toLocalIterator(), types_per_page)
    ):
        legend_rows = []
        columns = {}
        page_dir = f"{run_dir}/page_{page}"
        for index, (type_no, chart_type) in enumerate(page_types):
            name = numbered_slug(chart_type, type_no)
            cell = f"cells[{index}]"
            value_column = f"{name}_value"
            offset_column = f"{name}_offset"
            flag_column = f"has_{name}"
            legend_rows.append(
                (
                    type_no,
                    chart_type,
                    page,
                    page_dir,
                    value_column,
                    offset_column,
                    flag_column,
                )
            )
            columns |= {
                value_column: f"{cell}.{CHART_VALUE}",
                offset_column: f"{cell}.{OFFSET}",
            }
            columns[flag_column] = flag(f"{cell} IS NOT NULL")
        partition = f"page={page}"
        page_df = (
            spark.read.parquet(f"{staging_dir.path}/{partition}")
            if staging_dir.exists(partition)
            else pivot_df.limit(0)
        )
        project(append_columns(page_df, columns), [STAY_ID, *columns]).write.parquet(
            f"{root}/{page_dir}"
        )
        create_local_dataframe(spark, legend_rows, _LEGEND_COLUMNS).coalesce(
            1
        ).write.parquet(f"{root}/{run_dir}/legend", mode="append")
    legend_path = None if chart_types.isEmpty() else f"../{run_dir}/legend"
    StoredTable(spark, f"{root}/legend").adopt(
        legend_path, StructType.fromDDL(_LEGEND_COLUMNS)
    )
