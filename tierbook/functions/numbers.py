"""Strict number parsing and the points rounding rule, as Spark column expressions.

Every function here returns a `Column` built from Spark's own expressions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in plain or exponent form with an optional sign, e.g. `-2.5`,
# `318.75`, `3.18750E+02`, `1e3`, `.5`, `7.`. Words such as `NaN` or `Infinity`,
# type suffixes (`1.0d`) and hexadecimal forms are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number: optional sign, then ASCII digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"

# Surrounding white space as the JVM's String.trim() sees it: every character
# from U+0000 up to and including the space (tabs and other control characters too).
EDGE_SPACE_CHARS = "".join(chr(c) for c in range(0x21))

# Largest magnitude a rounded value may have and still fit in a signed 64-bit long.
_LONG_LIMIT = 2.0**63


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, control characters)."""
    return F.btrim(col, F.lit(EDGE_SPACE_CHARS))


def is_decimal(text: Column, as_double: Column | None = None) -> Column:
    """True when `text` (already stripped) is a finite decimal number.

    The pattern check rejects words; the cast check rejects values that overflow
    a double (for example `1e400`). NULL input gives false. Pass `as_double`
    when the cast is already available as a column, so it is computed once.
    """
    if as_double is None:
        as_double = text.try_cast("double")
    return F.coalesce(
        text.rlike(DECIMAL_PATTERN)
        & as_double.isNotNull()
        & ~F.isnan(as_double)
        & (F.abs(as_double) != F.lit(float("inf"))),
        F.lit(False),
    )


def is_whole(text: Column) -> Column:
    """True when `text` is a whole number that fits in a signed 64-bit long."""
    return F.coalesce(text.rlike(WHOLE_PATTERN) & text.try_cast("bigint").isNotNull(), F.lit(False))


def parse_decimal(text: Column, what: str, as_double: Column | None = None) -> Column:
    """Parse a stripped decimal, failing the query on anything else.

    The failure names the offending text so that a bad export line can be found.
    """
    if as_double is None:
        as_double = text.try_cast("double")
    return F.when(is_decimal(text, as_double), as_double).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), F.coalesce(text, F.lit("<missing>")), F.lit("'")))
    )


def parse_whole(text: Column, what: str) -> Column:
    """Parse a 64-bit whole number, failing the query on anything else (`5.0` included)."""
    return F.when(is_whole(text), text.try_cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a whole number in {what}: '"), F.coalesce(text, F.lit("<missing>")), F.lit("'")))
    )


def round_half_up(x: Column, what: str = "points") -> Column:
    """Round a double to the nearest whole number, exact halves toward +infinity.

    2.5 -> 3, -2.5 -> -2, 0.49999999999999994 -> 0. `round` (halves away from zero),
    `bround` (halves to even) and `floor(x + 0.5)` (wrong just below a half) all
    differ from this rule. NULL, NaN, infinite and out-of-range values fail the
    query instead of turning into a silent number.
    """
    low = F.floor(x)
    rounded = low + ((x - low) >= F.lit(0.5)).cast("bigint")
    ok = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(_LONG_LIMIT))
    return F.when(ok, rounded).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} cannot be rounded to a whole number: "), F.coalesce(x.cast("string"), F.lit("NULL"))))
    )


def round_half_up_or_null(x: Column) -> Column:
    """Like `round_half_up`, but NULL stays NULL (for inputs where missing values are skipped)."""
    return F.when(x.isNull(), F.lit(None).cast("bigint")).otherwise(round_half_up(x))
