"""Helpers for quoting SQL identifiers and literals and building conditional expressions."""

import math
from collections.abc import Iterable, Mapping

Scalar = str | int | float | bool | None


def ident(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Quote column names as a comma-separated list."""
    return ", ".join(map(ident, names))


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats keep full precision, and strings may contain any character."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape dollar signs too, or Spark's variable substitution would replace "${name}" with a config value.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def literals(values: Iterable[Scalar]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def flag(condition: str) -> str:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return f"if({condition}, 1, 0)"


def translate(
    value: str, mapping: Mapping[Scalar, Scalar], otherwise: str = "NULL"
) -> str:
    """Look up ``value`` in a small mapping, falling back to the expression ``otherwise``."""
    if not mapping:
        return otherwise
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END"
