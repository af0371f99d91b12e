"""Strict numeric parsing. A plain cast is too lenient: it accepts ``12d``, ``NaN`` and hexadecimal."""

from wardscore.functions.sql import literal

# ASCII numbers with optional surrounding spaces. Possessive quantifiers keep matching linear on long free text.
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
SHORT_WHOLE_PATTERN = r"^[0-9]{1,18}+(?:\.0*+)?\z"


def is_finite(number: str) -> str:
    """Check that ``number`` is not null, NaN or infinite. Written as a range to allow predicate pushdown."""
    return f"({number} > double('-inf') AND {number} < double('inf'))"


def finite_or_null(number: str) -> str:
    """Return ``number``, or null if it is NaN or infinite."""
    return f"if({is_finite(number)}, {number}, NULL)"


def is_integer(text: str) -> str:
    """Check that ``text`` is ASCII digits of any length, with an optional sign."""
    return f"({text} RLIKE {literal(INTEGER_PATTERN)})"


def parse_decimal(text: str) -> str:
    """Parse ``text`` as a double, or return null if it is not a finite ASCII decimal."""
    # Modulo infinity, a finite number is unchanged and an overflow such as 1e999 becomes NaN.
    number = f"nanvl(try_cast({text} AS double) % double('inf'), NULL)"
    return f"if({text} RLIKE {literal(DECIMAL_PATTERN)}, {number}, NULL)"


def parse_whole(text: str) -> str:
    """Parse ``text`` as an exact bigint, such as ``12``, ``12.0`` or ``1.2e1``, or return null.

    A double would lose the last digits of a long id, and a decimal would round off a tiny fraction. So the
    truncated value is accepted only if it has the same significant digits as the text.
    """
    magnitude = f"abs(try_cast({text} AS double))"
    truncated = f"try_cast(try_cast({text} AS decimal(38, 1)) AS bigint)"
    digits = _significant_digits(text)
    return f"""CASE
        WHEN {text} RLIKE {literal(SHORT_WHOLE_PATTERN)} THEN try_cast(substring_index({text}, '.', 1) AS bigint)
        WHEN NOT {text} RLIKE {literal(DECIMAL_PATTERN)} THEN NULL
        WHEN {digits} = '' THEN 0L
        WHEN {magnitude} < 1D OR {magnitude} > 1e19D THEN NULL
        WHEN {digits} = {_significant_digits(f"string({truncated})")} THEN {truncated}
    END"""


def parse_small_whole(text: str) -> str:
    """Parse ``text`` as a whole number at double precision, or return null.

    This is sufficient for 32-bit integers, and the expression is short enough for Spark's code generation to
    compile dozens of them into one method.
    """
    number = f"try_cast({text} AS double)"
    return f"if({text} RLIKE {literal(DECIMAL_PATTERN)} AND {number} % 1 = 0, {number}, NULL)"


def _significant_digits(text: str) -> str:
    return f"btrim(regexp_replace({text}, '[eE].*|[^0-9]', ''), '0')"
