"""Forward-fill the last known reading across the periods, such as days, in which an entity appears.

Both operators expect rows already aggregated to one per period, so window size scales with the length
of an entity's history rather than its number of events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardscore.functions.sql import ident, quote_identifiers
from wardscore.operators.columns import append_columns


def forward_fill_rows(
    df: DataFrame, key: str, type_columns: Sequence[str], period: str
) -> DataFrame:
    """Forward-fill each row until the entity's next row of the same type, flagging filled rows as ``carried``.

    ``df`` must have one row per entity, type and period. Only periods in which the entity has at least one row are
    filled. Each row is exploded directly into the periods it covers, so the cost is linear in the output size.
    The explode runs after the last shuffle, so filled rows are never shuffled. ``df`` is read twice, once only for
    its entities and periods.
    """
    key_col, period_col = ident(key), ident(period)
    valid_df = df.where(f"{key_col} IS NOT NULL AND {period_col} IS NOT NULL")
    calendars_df = valid_df.groupBy(key_col).agg(
        expr(f"sort_array(collect_set({period_col})) AS _calendar")
    )
    next_start = f"lead(_from) OVER (PARTITION BY {key_col}, {quote_identifiers(type_columns)} ORDER BY _from)"
    # The rows are sorted twice and then exploded, so AQE must not coalesce partitions based on their shuffle size.
    partitioned_df = valid_df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key_col
    )
    exploded_df = (
        partitioned_df.selectExpr(
            "*",
            f"dense_rank() OVER (PARTITION BY {key_col} ORDER BY {period_col}) AS _from",
        )
        .selectExpr("*", f"{next_start} - 1 AS _until")
        .join(calendars_df.hint("merge"), key)
        .selectExpr(
            "*", "explode(sequence(_from, coalesce(_until, size(_calendar)))) AS _no"
        )
    )
    filled_df = append_columns(exploded_df, {period: "element_at(_calendar, _no)"})
    return filled_df.selectExpr(*map(ident, df.columns), "_no > _from AS carried")


def forward_fill_pivot(pivot_df: DataFrame, key: str, period: str) -> DataFrame:
    """Forward-fill a ``pivot_fixed`` result keyed by entity and period with the latest readings as of period end."""
    window_spec = (
        f"PARTITION BY {ident(key)} ORDER BY {ident(period)} ROWS UNBOUNDED PRECEDING"
    )
    reading_columns = [name for name in pivot_df.columns if name not in (key, period)]
    return append_columns(
        pivot_df,
        {name: f"min({ident(name)}) OVER ({window_spec})" for name in reading_columns},
    )
