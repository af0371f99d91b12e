"""Overflow-safe mean and population standard deviation aggregates that are exact for constant columns."""

from wardscore.functions.sql import literal

# Squares overflow beyond about 1e154. If any magnitude exceeds _HUGE, values are divided by _HUGE_UNIT
# before aggregating. At that scale, magnitudes below _NEGLIGIBLE are insignificant and treated as 0.
_NEGLIGIBLE = 1e100
_HUGE = 1e140
_HUGE_UNIT = 2.0**560


def safe_mean(value: str) -> str:
    """Return the mean of a double column. The result is exact for a constant column."""
    return _safe_aggregate("avg", value, if_constant=f"min({value})")


def safe_stddev_pop(value: str) -> str:
    """Return the population standard deviation of a double column. The result is exactly 0 for a constant column."""
    return _safe_aggregate("stddev_pop", value, if_constant="0D")


def _safe_aggregate(agg_func: str, value: str, if_constant: str) -> str:
    rescaled = f"if(abs({value}) < {literal(_NEGLIGIBLE)}, 0D, {value} / {literal(_HUGE_UNIT)})"
    return f"""CASE
        WHEN min({value}) = max({value}) THEN {if_constant}
        WHEN greatest(max({value}), -min({value})) > {literal(_HUGE)}
            THEN {agg_func}({rescaled}) * {literal(_HUGE_UNIT)}
        ELSE {agg_func}({value})
    END"""
