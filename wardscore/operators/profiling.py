"""Profile every column of a DataFrame in a single scan."""

from pyspark.sql import DataFrame

from wardscore.functions.sql import ident, literal
from wardscore.operators.cleaning import null_non_finite

SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact ``row_count``, ``null_count`` and ``max_length``, and its ``approx_distinct``.

    NaN and infinities count as null. The distinct count has a standard error of under 1%. Values are hashed
    first, because the HyperLogLog sketch does not support floating-point input and ignores empty strings.
    """
    profile_exprs = []
    for name, type_name in df.dtypes:
        column = ident(name)
        sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        max_length = f"max(length({column}))" if type_name == "string" else "int(NULL)"
        profile_exprs.append(f"""struct(
                {literal(name)} AS column_name,
                count(*) AS row_count,
                count(*) - count({column}) AS null_count,
                hll_sketch_estimate({sketch}) AS approx_distinct,
                {max_length} AS max_length
            )""")
    return null_non_finite(df).selectExpr(f"inline(array({', '.join(profile_exprs)}))")
