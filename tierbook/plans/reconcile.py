"""Reconciliation of the raw exports against the typed activity feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook import sources
from tierbook.functions.numbers import strip_edges
from tierbook.functions.text import field
from tierbook.operators.feed import current_counted
from tierbook.operators.ledger import FIELDS, extract_ledger, kept_ledger_lines, round_points

# Positions (0-based) of the activity year and month in an export line.
YEAR_FIELD = 1
MONTH_FIELD = 2

_KEYS = ["customer_id", "activity_year", "activity_month"]


def export_monthly_points(lines: DataFrame) -> DataFrame:
    """Rounded export points summed per customer id (as written), activity year and month."""
    parts = F.col(FIELDS)
    rows = (
        lines.transform(kept_ledger_lines)
        .withColumn("activity_year", strip_edges(field(parts, YEAR_FIELD)).try_cast("int"))
        .withColumn("activity_month", strip_edges(field(parts, MONTH_FIELD)).try_cast("int"))
        .transform(extract_ledger)
        .transform(round_points)
    )
    return rows.groupBy(*_KEYS).agg(
        F.sum("accumulated").cast("bigint").alias("export_accumulated"), F.sum("redeemed").cast("bigint").alias("export_redeemed")
    )


def feed_monthly_points(feed: DataFrame) -> DataFrame:
    """Rounded current feed points summed per loyalty number, activity year and month."""
    return (
        feed.transform(current_counted)
        .groupBy(*_KEYS)
        .agg(F.sum("accumulated").cast("bigint").alias("feed_accumulated"), F.sum("redeemed").cast("bigint").alias("feed_redeemed"))
    )


def build_reconciliation(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Customer-months where the exports and the feed disagree or one side is missing.

    Both sides are aggregated to one row per customer-month before the full
    outer join, so the join moves aggregates, not lines.
    """
    exp = export_monthly_points(lines)
    fd = feed_monthly_points(feed)
    # Feed keys are never NULL (counted rows have a loyalty number and the
    # period columns are always filled), so plain equality matches exactly what
    # NULL-safe equality would, and lets the join reuse the partitioning of
    # both aggregates instead of shuffling them again.
    cond = [exp[k] == fd[k] for k in _KEYS]
    joined = exp.join(fd, cond, "full_outer").select(
        *[F.coalesce(exp[k], fd[k]).alias(k) for k in _KEYS],
        "export_accumulated",
        "export_redeemed",
        "feed_accumulated",
        "feed_redeemed",
    )
    differs = ~(F.col("export_accumulated").eqNullSafe(F.col("feed_accumulated")) & F.col("export_redeemed").eqNullSafe(F.col("feed_redeemed")))
    return joined.where(differs)


def reconcile_exports_with_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Mismatching customer-months between the raw exports and the current activity feed."""
    return build_reconciliation(sources.activity_lines(spark, folder).select("line"), sources.flight_activity(spark, folder))


# Reference SQL (DuckDB) over the views `activity_lines` and `flight_activity`.
RECONCILE_EXPORTS_WITH_FEED_SQL = r"""
WITH split AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM activity_lines WHERE NOT contains(line, 'Customer')
), k AS (
  SELECT p[1] AS customer_id,
         TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS INTEGER) AS activity_year,
         TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS INTEGER) AS activity_month,
         CAST(regexp_replace(p[8], '^\s+|\s+$', '', 'g') AS DOUBLE) AS a,
         CAST(regexp_replace(p[9], '^\s+|\s+$', '', 'g') AS DOUBLE) AS r
  FROM split WHERE len(p) >= 9
), e AS (
  SELECT customer_id, activity_year, activity_month,
         CAST(sum(CAST(floor(a) AS BIGINT) + CASE WHEN a - floor(a) >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS export_accumulated,
         CAST(sum(CAST(floor(r) AS BIGINT) + CASE WHEN r - floor(r) >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS export_redeemed
  FROM k GROUP BY 1, 2, 3
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY ingest_ts DESC) AS rn FROM flight_activity
  ) WHERE rn = 1 AND loyalty_number IS NOT NULL AND points_accumulated IS NOT NULL AND points_redeemed IS NOT NULL
), f AS (
  SELECT loyalty_number AS customer_id, activity_year, activity_month,
         CAST(sum(CAST(floor(points_accumulated) AS BIGINT)
             + CASE WHEN points_accumulated - floor(points_accumulated) >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS feed_accumulated,
         CAST(sum(CAST(floor(points_redeemed) AS BIGINT)
             + CASE WHEN points_redeemed - floor(points_redeemed) >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS feed_redeemed
  FROM cur GROUP BY 1, 2, 3
)
SELECT coalesce(e.customer_id, f.customer_id) AS customer_id,
       coalesce(e.activity_year, f.activity_year) AS activity_year,
       coalesce(e.activity_month, f.activity_month) AS activity_month,
       e.export_accumulated, e.export_redeemed, f.feed_accumulated, f.feed_redeemed
FROM e FULL OUTER JOIN f
  ON e.customer_id IS NOT DISTINCT FROM f.customer_id AND e.activity_year IS NOT DISTINCT FROM f.activity_year
 AND e.activity_month IS NOT DISTINCT FROM f.activity_month
WHERE e.export_accumulated IS DISTINCT FROM f.feed_accumulated OR e.export_redeemed IS DISTINCT FROM f.feed_redeemed
"""
