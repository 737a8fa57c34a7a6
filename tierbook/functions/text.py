"""Splitting of export and totals lines, with the exact field rules of the two batch jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header marker: any line containing it, anywhere and case-sensitively, is a header.
HEADER_MARKER = "Customer"

# Minimum number of comma-separated fields a ledger line needs (fields 0..8).
LEDGER_MIN_FIELDS = 9

# Minimum number of white-space-separated fields a totals line needs (id, accumulated, redeemed).
TOTALS_MIN_FIELDS = 3

# The characters a regular-expression `\s` matches: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE_CHARS = " \t\n\x0b\f\r"


def ledger_fields(line: Column) -> Column:
    """Split an export line at every comma, dropping trailing empty fields.

    Quotes mean nothing. Spark's `split` keeps trailing empty strings, so the
    trailing commas are removed first: `a,1,2,,` gives `[a, 1, 2]`, while an inner
    empty field (`a,,2`) is kept.
    """
    return F.split(F.rtrim(line, F.lit(",")), ",")


def totals_fields(line: Column) -> Column:
    """Split a totals line at runs of white space after removing trailing white space.

    A leading run gives an empty first field, so ` 123<TAB>5<TAB>6` gives
    `["", "123", "5", "6"]`; an empty line gives `[""]`.
    """
    return F.split(F.rtrim(line, F.lit(WHITE_SPACE_CHARS)), r"\s+")


def is_header(line: Column, marker: str = HEADER_MARKER) -> Column:
    """True for lines containing the header marker anywhere (case-sensitive)."""
    return line.contains(marker)


def field(parts: Column, position: int) -> Column:
    """Field `position` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(parts, position)


def run_of(file_name: Column) -> Column:
    """The archive run named in a totals file path: the text between `run=` and the next `/`."""
    return F.regexp_extract(file_name, r"run=([^/]*)", 1)
