"""Operators on raw export lines: header and short-line filters, field extraction, rounding.

Each function maps a DataFrame to a DataFrame and keeps the caller's other
columns (such as file_name and line_no), so they compose with
`DataFrame.transform` and keep lineage for audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.numbers import is_decimal, parse_decimal, round_half_up, round_half_up_or_null, strip_edges
from tierbook.functions.text import HEADER_MARKER, LEDGER_MIN_FIELDS, field, is_header, ledger_fields

# Positions (0-based) of the fields the totals job reads from an export line.
CUSTOMER_FIELD = 0
ACCUMULATED_FIELD = 7
REDEEMED_FIELD = 8

FIELDS = "_fields"
# Intermediate columns: stripped text of fields 7 and 8 and its cast to double.
# Kept as columns so each is computed once per line, however often it is used.
_ACC_TEXT, _RED_TEXT, _ACC_D, _RED_D = "_acc_text", "_red_text", "_acc_d", "_red_d"


#: So many file names at most are sent to every task.
FEW_FILES = 100_000


def lines_of_new_files(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Lines of the files that `known` (file_name) does not list; lines without a file name are left out.

    Every task is told the known names, so the lines are read once and stay where they
    are. Only with more known files than that allows are the distinct names of the
    lines compared first.
    """
    names = known.select("file_name")
    if names.limit(FEW_FILES + 1).count() <= FEW_FILES:
        return lines.where(F.col("file_name").isNotNull()).join(F.broadcast(names), "file_name", "left_anti").select(*lines.columns)
    new = lines.select("file_name").distinct().join(names, "file_name", "left_anti")
    few = new.limit(FEW_FILES + 1).count() <= FEW_FILES
    return lines.join(F.broadcast(new) if few else new, "file_name", "left_semi").select(*lines.columns)


def drop_header_lines(lines: DataFrame, marker: str = HEADER_MARKER, line_col: str = "line") -> DataFrame:
    """Drop every line containing `marker` (case-sensitive, anywhere in the line).

    This drops repeated headers of concatenated files and also data lines whose
    note mentions the marker, exactly as the totals job does.
    """
    return lines.where(~is_header(F.col(line_col), marker))


def split_ledger(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the comma-split fields of each line (trailing empty fields removed)."""
    return lines.withColumn(FIELDS, ledger_fields(F.col(line_col)))


def drop_short_ledger_rows(split: DataFrame, min_fields: int = LEDGER_MIN_FIELDS) -> DataFrame:
    """Drop lines with fewer than `min_fields` fields after trailing empty fields are removed."""
    return split.where(F.size(F.col(FIELDS)) >= min_fields)


def kept_ledger_lines(lines: DataFrame, marker: str = HEADER_MARKER, line_col: str = "line") -> DataFrame:
    """Lines the totals job keeps, with their split fields in `_fields`.

    Short lines are dropped by exploding the list of long enough splits, of which
    there is one or none: a filter would be moved below the split and repeat it.
    """
    long_enough = F.filter(F.array(ledger_fields(F.col(line_col))), lambda fields: F.size(fields) >= LEDGER_MIN_FIELDS)
    return lines.transform(drop_header_lines, marker, line_col).withColumn(FIELDS, F.explode(long_enough))


def extract_ledger(
    kept: DataFrame,
    id_pos: int = CUSTOMER_FIELD,
    accumulated_pos: int = ACCUMULATED_FIELD,
    redeemed_pos: int = REDEEMED_FIELD,
) -> DataFrame:
    """Typed ledger rows from kept lines: customer_id as written, unrounded points.

    The id is taken exactly as written (spaces, leading zeros and empty ids are
    kept). Points are stripped of surrounding white space and must be finite
    decimals; anything else fails the query, naming the bad value.
    """
    parts = F.col(FIELDS)
    staged = _with_point_texts(kept, accumulated_pos, redeemed_pos)
    return (
        staged.withColumn("customer_id", field(parts, id_pos))
        .withColumn("accumulated", parse_decimal(F.col(_ACC_TEXT), "accumulated points", F.col(_ACC_D)))
        .withColumn("redeemed", parse_decimal(F.col(_RED_TEXT), "redeemed points", F.col(_RED_D)))
        .drop(FIELDS, _ACC_TEXT, _RED_TEXT, _ACC_D, _RED_D)
    )


def _with_point_texts(split: DataFrame, accumulated_pos: int = ACCUMULATED_FIELD, redeemed_pos: int = REDEEMED_FIELD) -> DataFrame:
    """Add the stripped texts of the two points fields and their casts to double."""
    parts = F.col(FIELDS)
    return (
        split.withColumn(_ACC_TEXT, strip_edges(field(parts, accumulated_pos)))
        .withColumn(_RED_TEXT, strip_edges(field(parts, redeemed_pos)))
        .withColumn(_ACC_D, F.col(_ACC_TEXT).try_cast("double"))
        .withColumn(_RED_D, F.col(_RED_TEXT).try_cast("double"))
    )


def parse_ledger_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw lines to ledger rows, dropping header and short lines (the raw line column is dropped)."""
    return lines.transform(kept_ledger_lines, HEADER_MARKER, line_col).transform(extract_ledger).drop(line_col)


def round_points(ledger: DataFrame, columns: tuple[str, ...] = ("accumulated", "redeemed")) -> DataFrame:
    """Round each row's points to whole points, halves toward +infinity, as BIGINT."""
    out = ledger
    for name in columns:
        out = out.withColumn(name, round_half_up(F.col(name), name))
    return out


def rounded_ledger_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw lines to rounded ledger rows: customer_id, accumulated, redeemed (BIGINT)."""
    return lines.transform(parse_ledger_lines, line_col).transform(round_points)


# Statuses of an export line, in the order they are tested.
HEADER = "header"
SHORT = "short"
BAD_NUMBER = "bad_number"
ACCEPTED = "accepted"


def classify_ledger_lines(lines: DataFrame, line_col: str = "line", marker: str = HEADER_MARKER) -> DataFrame:
    """Label every line by how the totals job treats it, without failing on bad numbers.

    status is `header`, `short`, `bad_number` or `accepted`; customer_id is field 0
    for accepted and bad_number lines and NULL otherwise. The statuses partition
    the input, so their counts add up to the number of lines.
    """
    parts = F.col(FIELDS)
    staged = _with_point_texts(split_ledger(lines, line_col))
    numbers_ok = is_decimal(F.col(_ACC_TEXT), F.col(_ACC_D)) & is_decimal(F.col(_RED_TEXT), F.col(_RED_D))
    status = (
        F.when(is_header(F.col(line_col), marker), F.lit(HEADER))
        .when(F.size(parts) < LEDGER_MIN_FIELDS, F.lit(SHORT))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
        .otherwise(F.lit(ACCEPTED))
    )
    return (
        staged.withColumn("status", status)
        .withColumn("customer_id", F.when(F.col("status").isin(ACCEPTED, BAD_NUMBER), field(parts, CUSTOMER_FIELD)))
        .drop(FIELDS, _ACC_TEXT, _RED_TEXT, _ACC_D, _RED_D)
    )


def classify_and_round_ledger_lines(lines: DataFrame, line_col: str = "line", marker: str = HEADER_MARKER) -> DataFrame:
    """`classify_ledger_lines` plus the rounded points of kept lines (header and short lines get NULL).

    A kept line with an unreadable number fails the query, as in the totals job.
    """
    parts = F.col(FIELDS)
    staged = _with_point_texts(split_ledger(lines, line_col))
    kept = ~is_header(F.col(line_col), marker) & (F.size(parts) >= LEDGER_MIN_FIELDS)
    numbers_ok = is_decimal(F.col(_ACC_TEXT), F.col(_ACC_D)) & is_decimal(F.col(_RED_TEXT), F.col(_RED_D))
    status = (
        F.when(is_header(F.col(line_col), marker), F.lit(HEADER))
        .when(F.size(parts) < LEDGER_MIN_FIELDS, F.lit(SHORT))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
        .otherwise(F.lit(ACCEPTED))
    )
    acc = parse_decimal(F.col(_ACC_TEXT), "accumulated points", F.col(_ACC_D))
    red = parse_decimal(F.col(_RED_TEXT), "redeemed points", F.col(_RED_D))
    return (
        staged.withColumn("status", status)
        .withColumn("customer_id", F.when(kept, field(parts, CUSTOMER_FIELD)))
        .withColumn("accumulated", F.when(kept, acc))
        .withColumn("redeemed", F.when(kept, red))
        .drop(FIELDS, _ACC_TEXT, _RED_TEXT, _ACC_D, _RED_D)
        .withColumn("accumulated", round_half_up_or_null(F.col("accumulated")))
        .withColumn("redeemed", round_half_up_or_null(F.col("redeemed")))
    )
