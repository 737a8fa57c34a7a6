"""Analyses of the raw activity exports (`activity_lines`).

Builders named `build_*` take DataFrames; the other public functions take a
SparkSession and the folder holding the tables, and return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierbook import sources
from tierbook.operators.ledger import (
    ACCEPTED,
    BAD_NUMBER,
    FIELDS,
    HEADER,
    SHORT,
    classify_and_round_ledger_lines,
    classify_ledger_lines,
    drop_header_lines,
    drop_short_ledger_rows,
    kept_ledger_lines,
    split_ledger,
    parse_ledger_lines as _parse_ledger_lines,
    rounded_ledger_lines,
)
from tierbook.operators.tiers import tier_summary, tier_summary_by_scheme as _by_scheme
from tierbook.operators.totals import customer_totals


def build_export_customer_totals(lines: DataFrame) -> DataFrame:
    """Customer totals of the totals job: customer_id, accumulated, redeemed (BIGINT)."""
    return lines.transform(rounded_ledger_lines).transform(customer_totals)


def build_loyalty_segmentation(lines: DataFrame) -> DataFrame:
    """The whole analysis in one plan: rounded lines, customer totals, tiers, tier summary.

    Two exchanges: the per-customer sums (partially aggregated in each task) and
    the per-tier sums (at most one partial row per tier and task).
    """
    return build_export_customer_totals(lines).transform(tier_summary).select(
        "tier", "customer_count", "accumulated", "redeemed", "redeemed_pct"
    )


def parse_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of every kept export line, with unrounded points and file lineage."""
    return sources.activity_lines(spark, folder).transform(_parse_ledger_lines).select(
        "file_name", "line_no", "customer_id", "accumulated", "redeemed"
    )


def rounded_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Kept export lines with points rounded to whole points, halves toward +infinity."""
    return sources.activity_lines(spark, folder).transform(rounded_ledger_lines).select(
        "file_name", "line_no", "customer_id", "accumulated", "redeemed"
    )


def export_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer totals over the raw exports (the totals job's result as a DataFrame)."""
    return build_export_customer_totals(sources.activity_lines(spark, folder).select("line"))


def loyalty_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Tier summary straight from the raw exports: tier, customer_count, accumulated, redeemed, redeemed_pct."""
    return build_loyalty_segmentation(sources.activity_lines(spark, folder).select("line"))


def lines_without_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line that does not contain the header marker: file_name, line_no, line."""
    return sources.activity_lines(spark, folder).transform(drop_header_lines).select("file_name", "line_no", "line")


def lines_with_enough_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line with at least nine comma-separated fields once trailing empty fields are removed."""
    return (
        sources.activity_lines(spark, folder)
        .transform(split_ledger)
        .transform(drop_short_ledger_rows)
        .select("file_name", "line_no", "line")
    )


def export_tier_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per standard tier of the export customer totals: customer_count, accumulated and redeemed sums."""
    from tierbook.operators.tiers import assign_tier, tier_totals

    return export_customer_totals(spark, folder).transform(assign_tier).transform(tier_totals)


def over_redemption_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose redeemed total exceeds their accumulated total, with the excess."""
    totals = export_customer_totals(spark, folder)
    return totals.where(F.col("redeemed") > F.col("accumulated")).select(
        "customer_id", "accumulated", "redeemed", (F.col("redeemed") - F.col("accumulated")).alias("excess")
    )


def top_customers(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k customers with the most accumulated points, ranked (ties by id as bytes).

    Spark plans `orderBy(...).limit(k)` as a top-k: each task keeps its best k
    rows and only those reach the final merge, so no global sort happens.
    """
    totals = export_customer_totals(spark, folder)
    # Spark compares strings by their UTF-8 bytes, so `10` sorts before `9`.
    order = (F.col("accumulated").desc(), F.col("customer_id").asc())
    top = totals.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "accumulated", "redeemed")


def points_histogram(spark: SparkSession, folder: str, width: int = 500) -> DataFrame:
    """Customers and their redeemed sum per bucket of `width` accumulated points (floor division)."""
    totals = export_customer_totals(spark, folder)
    bucket = (F.floor(F.col("accumulated") / F.lit(width)) * F.lit(width)).cast("bigint")
    return totals.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("redeemed").cast("bigint").alias("redeemed")
    )


def duplicate_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Kept export lines occurring more than once (exact text), with occurrences and distinct files.

    Most lines are unique, so the full text is not shuffled for all of them:
    a first aggregation counts an 8-byte hash per line and keeps the hashes seen
    twice or more; only lines with such a hash are then grouped by their exact
    text. A hash collision can only add a candidate, which the exact count then
    drops, so the result is exact. Both aggregations combine partially in each
    task, so a line repeated very many times moves as one row per task.
    """
    kept = (
        sources.activity_lines(spark, folder)
        .select("file_name", "line")
        .transform(kept_ledger_lines)
        .drop(FIELDS)
        .withColumn("line_hash", F.xxhash64("line"))
    )
    repeated_hashes = kept.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("line_hash")
    candidates = kept.join(repeated_hashes, "line_hash", "left_semi")
    # One row per (line, file) first, then the files are counted per line.
    per_file = candidates.groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_files"))
        .where(F.col("occurrences") >= 2)
    )


def file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: line counts by status and the rounded points of its kept lines.

    lines = header_lines + short_lines + kept_lines; summing accumulated over files
    gives the grand total of the customer totals. A bad number in a kept line
    fails the query. Counting distinct customers per file is done as a second
    aggregation over (file, customer) groups, so no row is expanded and a
    customer with many lines in a file moves as one partial row.
    """
    rows = sources.activity_lines(spark, folder).select("file_name", "line").transform(classify_and_round_ledger_lines)
    per_customer = rows.groupBy("file_name", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == HEADER, 1)).alias("header_lines"),
        F.count(F.when(F.col("status") == SHORT, 1)).alias("short_lines"),
        F.count(F.when(F.col("status").isin(ACCEPTED, BAD_NUMBER), 1)).alias("kept_lines"),
        F.sum("accumulated").alias("accumulated"),
        F.sum("redeemed").alias("redeemed"),
    )
    return per_customer.groupBy("file_name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("header_lines").cast("bigint").alias("header_lines"),
        F.sum("short_lines").cast("bigint").alias("short_lines"),
        F.sum("kept_lines").cast("bigint").alias("kept_lines"),
        F.coalesce(F.sum("accumulated"), F.lit(0)).cast("bigint").alias("accumulated"),
        F.coalesce(F.sum("redeemed"), F.lit(0)).cast("bigint").alias("redeemed"),
        F.count("customer_id").alias("customers"),
    )


def tier_summary_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """Tier summary of the export customer totals under every configured tier scheme."""
    return _by_scheme(export_customer_totals(spark, folder), sources.tier_schemes(spark, folder))


def ledger_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line with its status (`header`, `short`, `bad_number`, `accepted`) and id."""
    return sources.activity_lines(spark, folder).transform(classify_ledger_lines).select(
        "file_name", "line_no", "status", "customer_id"
    )


# Reference SQL (DuckDB) over the view `activity_lines`. The CTEs state the
# totals job's line rules: headers and short lines dropped, fields 7 and 8
# stripped and rounded half toward +infinity, summed per customer as written.
LEDGER_CTES_SQL = r"""
split AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS p
  FROM activity_lines WHERE NOT contains(line, 'Customer')
), kept AS (
  SELECT file_name, line_no, line, p,
         p[1] AS customer_id,
         CAST(regexp_replace(p[8], '^\s+|\s+$', '', 'g') AS DOUBLE) AS acc_d,
         CAST(regexp_replace(p[9], '^\s+|\s+$', '', 'g') AS DOUBLE) AS red_d
  FROM split WHERE len(p) >= 9
), rounded AS (
  SELECT file_name, line_no, line, p, customer_id, acc_d, red_d,
         CAST(floor(acc_d) AS BIGINT) + CASE WHEN acc_d - floor(acc_d) >= 0.5 THEN 1 ELSE 0 END AS accumulated,
         CAST(floor(red_d) AS BIGINT) + CASE WHEN red_d - floor(red_d) >= 0.5 THEN 1 ELSE 0 END AS redeemed
  FROM kept
), totals AS (
  SELECT customer_id, CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed
  FROM rounded GROUP BY customer_id
)"""

TIER_CASE_SQL = """CASE WHEN accumulated <= 2000 THEN 'Gruppe1_Bis2000Punkte'
            WHEN accumulated <= 10000 THEN 'Gruppe2_2001Bis10000Punkte'
            ELSE 'Gruppe3_Ueber10000Punkte' END"""

PCT_SQL = """CASE WHEN sum(accumulated) > 0
            THEN CAST(100.0 AS DOUBLE) * CAST(sum(redeemed) AS DOUBLE) / CAST(sum(accumulated) AS DOUBLE)
            ELSE CAST(0.0 AS DOUBLE) END"""

PARSE_LEDGER_LINES_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT file_name, line_no, customer_id, acc_d AS accumulated, red_d AS redeemed FROM kept
"""

ROUNDED_LEDGER_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT file_name, line_no, customer_id, accumulated, redeemed FROM rounded
"""

CUSTOMER_TOTALS_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT customer_id, accumulated, redeemed FROM totals
"""

LOYALTY_SEGMENTATION_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT {TIER_CASE_SQL} AS tier, count(*) AS customer_count,
       CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed,
       {PCT_SQL} AS redeemed_pct
FROM totals GROUP BY 1
"""

OVER_REDEMPTION_AUDIT_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT customer_id, accumulated, redeemed, redeemed - accumulated AS excess
FROM totals WHERE redeemed > accumulated
"""

TOP_CUSTOMERS_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY accumulated DESC, customer_id) AS INTEGER) AS rank,
         customer_id, accumulated, redeemed
  FROM totals
) WHERE rank <= 100
"""

POINTS_HISTOGRAM_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT CAST(floor(accumulated / 500.0) * 500 AS BIGINT) AS bucket_start, count(*) AS customers,
       CAST(sum(redeemed) AS BIGINT) AS redeemed
FROM totals GROUP BY 1
"""


DUPLICATE_LEDGER_LINES_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT line, count(*) AS occurrences, count(DISTINCT file_name) AS distinct_files
FROM split WHERE len(p) >= 9 GROUP BY line HAVING count(*) >= 2
"""

FILE_RECONCILIATION_SQL = f"""
WITH {LEDGER_CTES_SQL}, classified AS (
  SELECT a.file_name,
         CASE WHEN contains(a.line, 'Customer') THEN 'header'
              WHEN len(string_split(regexp_replace(a.line, ',+$', ''), ',')) < 9 THEN 'short'
              ELSE 'kept' END AS status,
         r.accumulated, r.redeemed, r.customer_id
  FROM activity_lines a LEFT JOIN rounded r ON a.file_name = r.file_name AND a.line_no = r.line_no
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE status = 'header') AS header_lines,
       count(*) FILTER (WHERE status = 'short') AS short_lines,
       count(*) FILTER (WHERE status = 'kept') AS kept_lines,
       CAST(coalesce(sum(accumulated), 0) AS BIGINT) AS accumulated,
       CAST(coalesce(sum(redeemed), 0) AS BIGINT) AS redeemed,
       count(DISTINCT customer_id) AS customers
FROM classified GROUP BY file_name
"""

TIER_SUMMARY_BY_SCHEME_SQL = f"""
WITH {LEDGER_CTES_SQL}, placed AS (
  SELECT s.scheme_id, t.customer_id, t.accumulated, t.redeemed, min(s.tier_rank) AS tier_rank
  FROM totals t JOIN tier_schemes s ON s.upper_bound IS NULL OR t.accumulated <= s.upper_bound
  GROUP BY s.scheme_id, t.customer_id, t.accumulated, t.redeemed
)
SELECT p.scheme_id, p.tier_rank, any_value(s.tier_label) AS tier_label, count(*) AS customer_count,
       CAST(sum(p.accumulated) AS BIGINT) AS accumulated, CAST(sum(p.redeemed) AS BIGINT) AS redeemed,
       CASE WHEN sum(p.accumulated) > 0
            THEN CAST(100.0 AS DOUBLE) * CAST(sum(p.redeemed) AS DOUBLE) / CAST(sum(p.accumulated) AS DOUBLE)
            ELSE CAST(0.0 AS DOUBLE) END AS redeemed_pct
FROM placed p JOIN tier_schemes s ON s.scheme_id = p.scheme_id AND s.tier_rank = p.tier_rank
GROUP BY p.scheme_id, p.tier_rank
"""

LEDGER_LINE_VALIDATION_SQL = r"""
WITH s AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM activity_lines
), c AS (
  SELECT file_name, line_no, p,
         regexp_replace(p[8], '^\s+|\s+$', '', 'g') AS a, regexp_replace(p[9], '^\s+|\s+$', '', 'g') AS r,
         contains(line, 'Customer') AS hdr
  FROM s
), st AS (
  SELECT file_name, line_no, p,
         CASE WHEN hdr THEN 'header'
              WHEN len(p) < 9 THEN 'short'
              WHEN NOT (coalesce(regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                        AND coalesce(regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                        AND isfinite(TRY_CAST(a AS DOUBLE)) AND isfinite(TRY_CAST(r AS DOUBLE))) THEN 'bad_number'
              ELSE 'accepted' END AS status
  FROM c
)
SELECT file_name, line_no, status, CASE WHEN status IN ('accepted', 'bad_number') THEN p[1] END AS customer_id FROM st
"""

# Report text of one tier in DuckDB: the percentage in whole hundredths, rounded
# half up in exact integer arithmetic, as the JVM formatter prints it.
SUMMARY_SQL = """'AnzahlKunden: ' || CAST(count(*) AS VARCHAR) || ', SummePunkte: ' || CAST(sum(accumulated) AS VARCHAR)
       || ', ProzentEingeloest: '
       || CASE WHEN sum(accumulated) > 0
               THEN CAST((20000 * sum(redeemed) + sum(accumulated)) // (2 * sum(accumulated)) // 100 AS VARCHAR) || '.'
                    || lpad(CAST((20000 * sum(redeemed) + sum(accumulated)) // (2 * sum(accumulated)) % 100 AS VARCHAR), 2, '0')
               ELSE '0.00' END || '%'"""

CUSTOMER_TOTALS_WITH_FILES_SQL = f"""
WITH {LEDGER_CTES_SQL}, files AS (SELECT customer_id, count(DISTINCT file_name) AS files_seen FROM rounded GROUP BY 1)
SELECT t.customer_id, t.accumulated, t.redeemed, f.files_seen FROM totals t JOIN files f USING (customer_id)
"""


def customer_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer of the raw exports: accumulated and redeemed totals and the standard tier.

    The per-customer step of the segmentation, kept as its own report so a tier
    can be looked up or joined by id.
    """
    from tierbook.operators.tiers import assign_tier

    return export_customer_totals(spark, folder).transform(assign_tier)


def monthly_export_points(spark: SparkSession, folder: str) -> DataFrame:
    """Programme-wide rounded points per activity month of the raw exports, with lines and customers.

    The month comes from fields 1 and 2 of each kept line; customers are
    distinct ids as written. Counting distinct customers is a second
    aggregation over (month, customer) groups.
    """
    from tierbook.functions.numbers import strip_edges
    from tierbook.functions.text import field
    from tierbook.operators.ledger import extract_ledger, round_points

    parts = F.col(FIELDS)
    rows = (
        sources.activity_lines(spark, folder)
        .select("line")
        .transform(kept_ledger_lines)
        .withColumn("activity_year", strip_edges(field(parts, 1)).try_cast("int"))
        .withColumn("activity_month", strip_edges(field(parts, 2)).try_cast("int"))
        .transform(extract_ledger)
        .transform(round_points)
    )
    per_customer = rows.groupBy("activity_year", "activity_month", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("accumulated").alias("accumulated"), F.sum("redeemed").alias("redeemed")
    )
    return per_customer.groupBy("activity_year", "activity_month").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("accumulated").cast("bigint").alias("accumulated"),
        F.sum("redeemed").cast("bigint").alias("redeemed"),
    )


CUSTOMER_TIERS_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT customer_id, accumulated, redeemed, {TIER_CASE_SQL} AS tier FROM totals
"""

MONTHLY_EXPORT_POINTS_SQL = rf"""
WITH {LEDGER_CTES_SQL}
SELECT TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS INTEGER) AS activity_year,
       TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS INTEGER) AS activity_month,
       count(*) AS lines, count(DISTINCT customer_id) AS customers,
       CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed
FROM rounded GROUP BY 1, 2
"""

LINES_WITHOUT_HEADERS_SQL = """
SELECT file_name, line_no, line FROM activity_lines WHERE NOT contains(line, 'Customer')
"""

LINES_WITH_ENOUGH_FIELDS_SQL = """
SELECT file_name, line_no, line FROM activity_lines WHERE len(string_split(regexp_replace(line, ',+$', ''), ',')) >= 9
"""

EXPORT_TIER_TOTALS_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT {TIER_CASE_SQL} AS tier, count(*) AS customer_count,
       CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed
FROM totals GROUP BY 1
"""
