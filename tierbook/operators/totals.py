"""Customer totals: summing a rounded ledger, and reading archived totals lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.numbers import is_whole, parse_whole
from tierbook.functions.text import TOTALS_MIN_FIELDS, field, totals_fields


def customer_totals(
    rounded: DataFrame,
    key: str = "customer_id",
    measures: Sequence[str] = ("accumulated", "redeemed"),
) -> DataFrame:
    """Sum the measures per customer; repeated rows all count.

    Spark aggregates partially inside each task before the shuffle, so even a
    customer holding a large share of all rows sends one row per task.
    """
    return rounded.groupBy(key).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


_PARTS = "_parts"


def drop_short_totals_rows(lines: DataFrame, line_col: str = "line", min_fields: int = TOTALS_MIN_FIELDS) -> DataFrame:
    """Drop totals lines with fewer than `min_fields` white-space-separated fields (trailing white space ignored)."""
    return lines.where(F.size(totals_fields(F.col(line_col))) >= min_fields)


def parse_totals_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Archived totals lines to typed rows, as the tier-report job reads them.

    Trailing white space is removed and the line split at runs of white space;
    lines with fewer than three fields are dropped; field 0 is the id and fields 1
    and 2 must be 64-bit whole numbers (anything else, `5.0` included, fails the
    query). An id with inner white space shifts the fields, as in the job.
    """
    parts = F.col(_PARTS)
    return (
        lines.withColumn(_PARTS, totals_fields(F.col(line_col)))
        .where(F.size(parts) >= TOTALS_MIN_FIELDS)
        .withColumn("customer_id", field(parts, 0))
        .withColumn("accumulated", parse_whole(field(parts, 1), "accumulated"))
        .withColumn("redeemed", parse_whole(field(parts, 2), "redeemed"))
        .drop(_PARTS, line_col)
    )


# Statuses of a totals line.
SHORT = "short"
BAD_NUMBER = "bad_number"
ACCEPTED = "accepted"


def classify_totals_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Label every totals line `short`, `bad_number` or `accepted`, never failing.

    Accepted lines carry customer_id, accumulated and redeemed; the others carry
    NULLs in those columns.
    """
    parts = totals_fields(F.col(line_col))
    acc, red = field(parts, 1), field(parts, 2)
    status = (
        F.when(F.size(parts) < TOTALS_MIN_FIELDS, F.lit(SHORT))
        .when(~(is_whole(acc) & is_whole(red)), F.lit(BAD_NUMBER))
        .otherwise(F.lit(ACCEPTED))
    )
    ok = F.col("status") == ACCEPTED
    return (
        lines.withColumn("status", status)
        .withColumn("customer_id", F.when(ok, field(parts, 0)))
        .withColumn("accumulated", F.when(ok, acc.try_cast("bigint")))
        .withColumn("redeemed", F.when(ok, red.try_cast("bigint")))
    )
