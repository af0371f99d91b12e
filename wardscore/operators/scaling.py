"""Column standardisation using the mean and population standard deviation."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardscore.functions.moments import safe_stddev_pop, safe_mean
from wardscore.functions.sql import ident, literal, literals
from wardscore.operators.columns import append_columns, feature_vector
from wardscore.sources.files import DocumentLog
from wardscore.sources.tables import create_local_dataframe


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute summary statistics in one pass, with one row per numeric column even if the input is empty.

    Returns ``feature``, its ``position`` in ``columns``, ``row_count``, ``mean``, the population standard deviation
    ``std``, ``divisor``, ``low`` and ``high``. For a constant column, the mean is exactly that constant, the
    standard deviation is 0 and the divisor is 1.
    """
    # An all-null row does not affect the statistics, but ensures every column has a group when the input is empty.
    null_row_df = create_local_dataframe(
        df.sparkSession, [([None] * len(columns),)], "vector array<double>"
    )
    return (
        null_row_df.union(df.selectExpr(feature_vector(columns)))
        .selectExpr("posexplode(vector) AS (position, value)")
        .groupBy("position")
        .agg(
            expr("count(value) AS row_count"),
            expr(f"{safe_mean('value')} AS mean"),
            expr(f"{safe_stddev_pop('value')} AS std"),
            expr(f"coalesce(nullif({safe_stddev_pop('value')}, 0), 1) AS divisor"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        .selectExpr(f"array({literals(columns)})[position] AS feature", "*")
    )


@dataclass(frozen=True)
class Scaler:
    """Per-column means and divisors used for standardisation."""

    means: dict[str, float]
    divisors: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler on ``columns`` of ``df``. Empty input produces an identity scaler."""
        return cls.from_moments(column_moments(df, columns))

    @classmethod
    def from_moments(cls, moments: DataFrame) -> "Scaler":
        """Build a scaler from a DataFrame with one row of ``feature``, ``mean`` and ``divisor`` per column."""
        rows = moments.select("feature", "mean", "divisor").collect()
        return cls(
            {row.feature: row.mean or 0.0 for row in rows},
            {row.feature: row.divisor for row in rows},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls(**DocumentLog(spark, path).current())

    def save(self, spark: SparkSession, path: str) -> None:
        DocumentLog(spark, path).publish(asdict(self))

    def describe(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Return each column's 1-based index, mean and divisor. Unscaled columns get mean 0 and divisor 1."""
        rows = [
            (i, name, self.means.get(name, 0.0), self.divisors.get(name, 1.0))
            for i, name in enumerate(columns, 1)
        ]
        return create_local_dataframe(
            spark, rows, "feature_no int, feature string, mean double, divisor double"
        )

    def only(self, columns: Sequence[str]) -> "Scaler":
        """Return a scaler restricted to ``columns``."""
        return Scaler(
            *(
                {name: moments[name] for name in columns}
                for moments in (self.means, self.divisors)
            )
        )

    def scale(self, column: str, value: float) -> float:
        """Standardise one value of a column."""
        return (value - self.means.get(column, 0.0)) / self.divisors.get(column, 1.0)

    def scaled(self, column: str) -> str:
        """Return the SQL expression for the standardised column. Columns not in the scaler pass through unchanged."""
        if column not in self.means:
            return ident(column)
        return f"({ident(column)} - {literal(self.means[column])}) / {literal(self.divisors[column])}"

    def vector(self, columns: Sequence[str]) -> str:
        """Return the SQL expression for the standardised columns as one ``array<double>``."""
        return f"CAST(array({', '.join(map(self.scaled, columns))}) AS array<double>)"


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each of the scaler's columns with ``(value - mean) / divisor``, using only a projection."""
    return append_columns(df, {name: scaler.scaled(name) for name in scaler.means})
