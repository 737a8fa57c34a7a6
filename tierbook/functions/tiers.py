"""Tier labels, the redemption percentage and the text summary of a tier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard inclusive upper bounds of accumulated points for tiers 1 and 2;
# everything above the last bound is tier 3.
STANDARD_BOUNDS = (2000, 10000)

# Standard tier labels, lowest tier first.
STANDARD_LABELS = (
    "Gruppe1_Bis2000Punkte",
    "Gruppe2_2001Bis10000Punkte",
    "Gruppe3_Ueber10000Punkte",
)

# Text of one tier report line after the tab: customers, accumulated points and
# the redeemed percentage with two decimals (rounded half up, dot separator).
SUMMARY_FORMAT = "AnzahlKunden: %d, SummePunkte: %d, ProzentEingeloest: %.2f%%"


def _check_bounds(bounds: Sequence[int], labels: Sequence[str] | None = None) -> None:
    if list(bounds) != sorted(bounds) or len(set(bounds)) != len(bounds):
        raise ValueError(f"tier bounds must increase strictly: {bounds!r}")
    if labels is not None and len(labels) != len(bounds) + 1:
        raise ValueError("need exactly one more label than bounds")


def tier_number(accumulated: Column, bounds: Sequence[int] = STANDARD_BOUNDS) -> Column:
    """1-based tier: the first tier whose inclusive upper bound holds `accumulated`.

    Zero and negative totals land in tier 1. A NULL total fails the query rather
    than falling through to the top tier.
    """
    _check_bounds(bounds)
    expr = None
    for rank, bound in enumerate(bounds, start=1):
        expr = F.when(accumulated <= bound, F.lit(rank)) if expr is None else expr.when(accumulated <= bound, F.lit(rank))
    top = F.lit(len(bounds) + 1)
    expr = top if expr is None else expr.otherwise(top)
    return F.when(accumulated.isNull(), F.raise_error(F.lit("accumulated points are NULL; cannot assign a tier")).cast("int")).otherwise(expr)


def tier_label(
    accumulated: Column,
    bounds: Sequence[int] = STANDARD_BOUNDS,
    labels: Sequence[str] = STANDARD_LABELS,
) -> Column:
    """Tier label by accumulated points; bounds are inclusive upper bounds."""
    _check_bounds(bounds, labels)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(accumulated <= bound, F.lit(label)) if expr is None else expr.when(accumulated <= bound, F.lit(label))
    top = F.lit(labels[-1])
    expr = top if expr is None else expr.otherwise(top)
    return F.when(accumulated.isNull(), F.raise_error(F.lit("accumulated points are NULL; cannot assign a tier")).cast("string")).otherwise(expr)


def redeemed_pct(accumulated: Column, redeemed: Column) -> Column:
    """100 x redeemed / accumulated when accumulated > 0, else 0.0; unrounded and uncapped.

    Multiplies before dividing, in double precision, as a ratio of the two sums.
    """
    return F.when(accumulated > 0, F.lit(100.0) * redeemed.cast("double") / accumulated.cast("double")).otherwise(F.lit(0.0))


def summary_text(customers: Column, accumulated: Column, pct: Column) -> Column:
    """The report text for one tier, e.g. `AnzahlKunden: 3, SummePunkte: 31206, ProzentEingeloest: 21.16%`.

    `format_string` uses the JVM formatter with a fixed US locale, so the decimal
    separator is always a dot and `%.2f` rounds halves up.
    """
    return F.format_string(SUMMARY_FORMAT, customers, accumulated, pct)
