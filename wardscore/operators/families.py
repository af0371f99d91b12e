"""Split a sparse table, in which several record types share one schema, into record families."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardscore.functions.sql import ident, literal, literals
from wardscore.operators.cleaning import has_value, null_non_finite
from wardscore.operators.columns import project

FAMILY = "family"


@dataclass(frozen=True)
class RecordFamily:
    """A record type. A row matches if any marker column has a value; ``carried`` columns only pass through."""

    name: str
    markers: tuple[str, ...]
    carried: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.carried + self.markers


def has_any_marker(df: DataFrame, markers: Sequence[str]) -> str:
    """Return a SQL predicate that at least one of the ``markers`` columns has a value."""
    return "(" + " OR ".join(has_value(df, marker) for marker in markers) + ")"


def select_family(
    df: DataFrame, markers: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from rows where any marker has a value. The filter is pushed down to Parquet scans."""
    return null_non_finite(project(df.where(has_any_marker(df, markers)), columns))


def stack_families(
    df: DataFrame, families: Sequence[RecordFamily], keep: Sequence[str]
) -> DataFrame:
    """Explode each input row into one row per matching family, in a single scan.

    Output rows contain ``keep``, the ``family`` name and that family's columns. Other families' columns are null.
    """
    memberships = ", ".join(
        f"if({has_any_marker(df, family.markers)}, {literal(family.name)}, NULL)"
        for family in families
    )
    column_families = {
        column: [family.name for family in families if column in family.columns]
        for column in df.columns
    }
    masked_columns = [
        f"if({FAMILY} IN ({literals(family_names)}), {ident(column)}, NULL) AS {ident(column)}"
        for column, family_names in column_families.items()
        if family_names
    ]
    matched_df = df.where(
        has_any_marker(df, [marker for family in families for marker in family.markers])
    )
    tagged_df = matched_df.selectExpr(
        "*", f"explode(array({memberships})) AS {FAMILY}"
    ).where(f"{FAMILY} IS NOT NULL")
    return null_non_finite(
        tagged_df.selectExpr(*map(ident, keep), FAMILY, *masked_columns)
    )
