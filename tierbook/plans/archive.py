"""Analyses of archived customer-totals lines (`totals_lines`), read as the tier-report job reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook import sources
from tierbook.functions.text import run_of
from tierbook.operators.tiers import assign_tier as _assign_tier
from tierbook.operators.tiers import tier_summary
from tierbook.operators.totals import classify_totals_lines, drop_short_totals_rows, parse_totals_lines as _parse_totals_lines


def totals_lines_with_enough_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived totals line with at least three white-space-separated fields."""
    return sources.totals_lines(spark, folder).transform(drop_short_totals_rows).select("file_name", "line_no", "line")


def parse_totals_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every archived totals line with at least three fields."""
    return sources.totals_lines(spark, folder).transform(_parse_totals_lines).select(
        "file_name", "line_no", "customer_id", "accumulated", "redeemed"
    )


def assign_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived total with its standard tier label."""
    return parse_totals_lines(spark, folder).transform(_assign_tier)


def build_tier_summary_from_totals(totals: DataFrame) -> DataFrame:
    """Tier summary where every totals row counts as one customer (repeated ids are not merged)."""
    return totals.transform(tier_summary).select("tier", "customer_count", "accumulated", "redeemed", "redeemed_pct")


def tier_summary_from_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric tier summary of the archived totals: customers, sums and redemption percentage per tier."""
    return build_tier_summary_from_totals(sources.totals_lines(spark, folder).select("line").transform(_parse_totals_lines))


def tier_summary_by_archive_run(spark: SparkSession, folder: str) -> DataFrame:
    """Tier summary of the archived totals per archive run (the `run=` part of the file path)."""
    parsed = sources.totals_lines(spark, folder).select(run_of(F.col("file_name")).alias("run"), "line").transform(_parse_totals_lines)
    return parsed.transform(tier_summary, ("run",)).select(
        "run", "tier", "customer_count", "accumulated", "redeemed", "redeemed_pct"
    )


def repeated_totals_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on two or more kept totals lines, with line and file counts and summed points."""
    parsed = sources.totals_lines(spark, folder).select("file_name", "line").transform(_parse_totals_lines)
    # One row per (id, file) first, so an id repeated within a file moves once.
    per_file = parsed.groupBy("customer_id", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("accumulated").alias("a"), F.sum("redeemed").alias("r")
    )
    return (
        per_file.groupBy("customer_id")
        .agg(
            F.sum("n").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("files"),
            F.sum("a").cast("bigint").alias("accumulated"),
            F.sum("r").cast("bigint").alias("redeemed"),
        )
        .where(F.col("lines") >= 2)
    )


def totals_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived totals line with its status (`short`, `bad_number`, `accepted`) and parsed values."""
    return sources.totals_lines(spark, folder).transform(classify_totals_lines).select(
        "file_name", "line_no", "status", "customer_id", "accumulated", "redeemed"
    )


# Reference SQL (DuckDB) over the view `totals_lines`: the parsed archived totals.
PARSED_TOTALS_SQL = """
WITH split AS (
  SELECT file_name, line_no,
         string_split_regex(regexp_replace(line, '\\s+$', ''), '\\s+') AS p
  FROM totals_lines
)
SELECT file_name, line_no, p[1] AS customer_id,
       CAST(p[2] AS BIGINT) AS accumulated, CAST(p[3] AS BIGINT) AS redeemed
FROM split WHERE len(p) >= 3
"""

TIER_CASE_SQL = """CASE WHEN accumulated <= 2000 THEN 'Gruppe1_Bis2000Punkte'
            WHEN accumulated <= 10000 THEN 'Gruppe2_2001Bis10000Punkte'
            ELSE 'Gruppe3_Ueber10000Punkte' END"""

PCT_SQL = """CASE WHEN sum(accumulated) > 0
            THEN CAST(100.0 AS DOUBLE) * CAST(sum(redeemed) AS DOUBLE) / CAST(sum(accumulated) AS DOUBLE)
            ELSE CAST(0.0 AS DOUBLE) END"""

PARSE_TOTALS_LINES_SQL = PARSED_TOTALS_SQL

ASSIGN_TIER_SQL = f"""
SELECT file_name, line_no, customer_id, accumulated, redeemed, {TIER_CASE_SQL} AS tier
FROM ({PARSED_TOTALS_SQL}) t
"""

TIER_SUMMARY_FROM_TOTALS_SQL = f"""
SELECT {TIER_CASE_SQL} AS tier, count(*) AS customer_count,
       CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed,
       {PCT_SQL} AS redeemed_pct
FROM ({PARSED_TOTALS_SQL}) t
GROUP BY 1
"""

TIER_SUMMARY_BY_ARCHIVE_RUN_SQL = f"""
SELECT regexp_extract(file_name, 'run=([^/]*)', 1) AS run, {TIER_CASE_SQL} AS tier, count(*) AS customer_count,
       CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed,
       {PCT_SQL} AS redeemed_pct
FROM ({PARSED_TOTALS_SQL}) t
GROUP BY 1, 2
"""

REPEATED_TOTALS_IDS_SQL = f"""
SELECT customer_id, count(*) AS lines, count(DISTINCT file_name) AS files,
       CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed
FROM ({PARSED_TOTALS_SQL}) t
GROUP BY customer_id HAVING count(*) >= 2
"""

TOTALS_LINE_VALIDATION_SQL = """
WITH split AS (
  SELECT file_name, line_no,
         string_split_regex(regexp_replace(line, '\\s+$', ''), '\\s+') AS p
  FROM totals_lines
), s AS (
  SELECT file_name, line_no, p,
         CASE WHEN len(p) < 3 THEN 'short'
              WHEN NOT (regexp_full_match(p[2], '[+-]?[0-9]+') AND regexp_full_match(p[3], '[+-]?[0-9]+')
                        AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL) THEN 'bad_number'
              ELSE 'accepted' END AS status
  FROM split
)
SELECT file_name, line_no, status,
       CASE WHEN status = 'accepted' THEN p[1] END AS customer_id,
       CASE WHEN status = 'accepted' THEN TRY_CAST(p[2] AS BIGINT) END AS accumulated,
       CASE WHEN status = 'accepted' THEN TRY_CAST(p[3] AS BIGINT) END AS redeemed
FROM s
"""

# Report text of one tier in DuckDB, with the percentage rounded half up in integer hundredths.
SUMMARY_SQL = """'AnzahlKunden: ' || CAST(count(*) AS VARCHAR) || ', SummePunkte: ' || CAST(sum(accumulated) AS VARCHAR)
       || ', ProzentEingeloest: '
       || CASE WHEN sum(accumulated) > 0
               THEN CAST((20000 * sum(redeemed) + sum(accumulated)) // (2 * sum(accumulated)) // 100 AS VARCHAR) || '.'
                    || lpad(CAST((20000 * sum(redeemed) + sum(accumulated)) // (2 * sum(accumulated)) % 100 AS VARCHAR), 2, '0')
               ELSE '0.00' END || '%'"""

TIER_REPORT_SQL = f"""
SELECT {TIER_CASE_SQL} AS tier, {SUMMARY_SQL} AS summary
FROM ({PARSED_TOTALS_SQL}) t
GROUP BY 1
"""

TOTALS_LINES_WITH_ENOUGH_FIELDS_SQL = """
SELECT file_name, line_no, line FROM totals_lines
WHERE len(string_split_regex(regexp_replace(line, '\\s+$', ''), '\\s+')) >= 3
"""
