"""Analyses of the typed activity feed (`flight_activity`).

Most reports start from the current rows: the latest delivery of each activity
record, with rows missing the customer or a points value left out, and points
rounded per row. Aggregation happens before any window, so windows run over one
row per customer and month, never over raw deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierbook import sources
from tierbook.functions.numbers import round_half_up
from tierbook.functions.tiers import redeemed_pct, tier_label, tier_number
from tierbook.operators.feed import (
    counted_rows,
    current_counted,
    feed_customer_totals,
    latest_versions,
    month_index,
    next_month_start,
    rejected_rows,
)
from tierbook.operators.tiers import tier_summary

# A delivery is late when it arrives more than this many seconds after the end
# of its activity month (30 days).
LATE_AFTER_SECONDS = 30 * 86400


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Counted current rows of the feed with rounded points and `customer_id`."""
    return sources.flight_activity(spark, folder).transform(current_counted)


def customer_totals_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per loyalty number: rounded accumulated and redeemed sums and the number of records counted."""
    return current_rows(spark, folder).transform(feed_customer_totals)


def build_segmentation_from_feed(feed: DataFrame) -> DataFrame:
    """Tier summary from a feed DataFrame, each record counted once in its latest version."""
    totals = feed.transform(current_counted).transform(feed_customer_totals)
    return totals.transform(tier_summary).select("tier", "customer_count", "accumulated", "redeemed", "redeemed_pct")


def loyalty_segmentation_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Tier summary of the activity feed (latest version of each record)."""
    return build_segmentation_from_feed(sources.flight_activity(spark, folder))


def quarantined_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows left out of the totals because the customer or a points value is NULL, with the reason."""
    return sources.flight_activity(spark, folder).transform(latest_versions).transform(rejected_rows)


def monthly_customer_points(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded points and record counts per customer and activity month."""
    return current_rows(spark, folder).transform(feed_customer_totals, ("activity_year", "activity_month")).select(
        "customer_id", "activity_year", "activity_month", "accumulated", "redeemed", "records"
    )


def yearly_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tier summary per activity year, each customer tiered by that year's points."""
    yearly = current_rows(spark, folder).transform(feed_customer_totals, ("activity_year",))
    return yearly.transform(tier_summary, ("activity_year",)).select(
        "activity_year", "tier", "customer_count", "accumulated", "redeemed", "redeemed_pct"
    )


def tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per (year, tier in the year before, tier in the year) for consecutive active years.

    Each customer-year is emitted twice in one pass: as the `to` side of its own
    year and as the `from` side of the next year; one aggregation per
    (customer, year) pairs them without a self-join. A year without rows counts
    as tier 1. Comparable years (the year and the one before both have rows)
    come from a per-year aggregate of those pairs, one row per calendar year.
    """
    yearly = current_rows(spark, folder).groupBy("customer_id", "activity_year").agg(F.sum("accumulated").alias("accumulated"))
    tier = tier_number(F.col("accumulated"))
    none = F.lit(None).cast("int")
    sides = yearly.select(
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.col("activity_year").alias("year"), none.alias("from_tier"), tier.alias("to_tier")),
                F.struct((F.col("activity_year") + 1).alias("year"), tier.alias("from_tier"), none.alias("to_tier")),
            )
        ).alias("s"),
    ).select("customer_id", "s.*")
    pairs = sides.groupBy("customer_id", "year").agg(F.max("from_tier").alias("from_tier"), F.max("to_tier").alias("to_tier"))
    comparable = (
        pairs.groupBy("year")
        .agg(F.count("from_tier").alias("had_before"), F.count("to_tier").alias("has_now"))
        .where((F.col("had_before") > 0) & (F.col("has_now") > 0))
        .select("year")
    )
    return (
        pairs.join(comparable, "year", "left_semi")
        .groupBy(
            F.col("year").cast("int").alias("activity_year"),
            F.coalesce(F.col("from_tier"), F.lit(1)).cast("int").alias("from_tier"),
            F.coalesce(F.col("to_tier"), F.lit(1)).cast("int").alias("to_tier"),
        )
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def cumulative_points_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and active month: that month's sums and the running balance (accumulated - redeemed)."""
    monthly = current_rows(spark, folder).groupBy("customer_id", "activity_year", "activity_month").agg(
        F.sum("accumulated").cast("bigint").alias("month_accumulated"), F.sum("redeemed").cast("bigint").alias("month_redeemed")
    )
    w = Window.partitionBy("customer_id").orderBy("activity_year", "activity_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("balance", F.sum(F.col("month_accumulated") - F.col("month_redeemed")).over(w).cast("bigint"))


def rolling_status_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Tier per customer and active month from points accumulated over the trailing twelve calendar months."""
    rows = (
        sources.flight_activity(spark, folder)
        .transform(latest_versions)
        .transform(counted_rows, ("loyalty_number", "points_accumulated"))
        .withColumn("accumulated", round_half_up(F.col("points_accumulated"), "points_accumulated"))
    )
    monthly = rows.groupBy(F.col("loyalty_number").alias("customer_id"), "activity_year", "activity_month").agg(
        F.sum("accumulated").alias("month_accumulated")
    )
    w = Window.partitionBy("customer_id").orderBy(month_index()).rangeBetween(-11, 0)
    rolled = monthly.withColumn("rolling_accumulated", F.sum("month_accumulated").over(w).cast("bigint"))
    return rolled.select(
        "customer_id", "activity_year", "activity_month", "rolling_accumulated", tier_label(F.col("rolling_accumulated")).alias("tier")
    )


def redemption_value_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity year: redeemed points (unrounded), their currency value and the value per point."""
    rows = sources.flight_activity(spark, folder).transform(latest_versions).transform(counted_rows, ("points_redeemed", "redeemed_value"))
    agg = rows.groupBy("activity_year").agg(
        F.sum("points_redeemed").alias("redeemed_points"), F.sum("redeemed_value").alias("redeemed_value")
    )
    return agg.withColumn(
        "value_per_point", F.when(F.col("redeemed_points") != 0, F.col("redeemed_value") / F.col("redeemed_points"))
    )


def redemption_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking channel (NULL channels together): records, rounded sums and redemption percentage."""
    rows = (
        sources.flight_activity(spark, folder)
        .transform(latest_versions)
        .transform(counted_rows, ("points_accumulated", "points_redeemed"))
        .withColumn("accumulated", round_half_up(F.col("points_accumulated")))
        .withColumn("redeemed", round_half_up(F.col("points_redeemed")))
    )
    agg = rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("accumulated").cast("bigint").alias("accumulated"),
        F.sum("redeemed").cast("bigint").alias("redeemed"),
    )
    return agg.withColumn("redeemed_pct", redeemed_pct(F.col("accumulated"), F.col("redeemed")))


def points_liability_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Programme-wide points earned and redeemed per month, and the outstanding balance up to it.

    The running sum runs over one row per calendar month, so the window's single
    partition holds a few hundred rows at most however large the feed is.
    """
    rows = (
        sources.flight_activity(spark, folder)
        .transform(latest_versions)
        .transform(counted_rows, ("points_accumulated", "points_redeemed"))
        .withColumn("accumulated", round_half_up(F.col("points_accumulated")))
        .withColumn("redeemed", round_half_up(F.col("points_redeemed")))
    )
    monthly = rows.groupBy("activity_year", "activity_month").agg(
        F.sum("accumulated").cast("bigint").alias("accumulated"), F.sum("redeemed").cast("bigint").alias("redeemed")
    )
    w = Window.orderBy("activity_year", "activity_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("outstanding", F.sum(F.col("accumulated") - F.col("redeemed")).over(w).cast("bigint"))


def late_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity month: deliveries, late deliveries, their accumulated points and the largest delay in days."""
    feed = sources.flight_activity(spark, folder)
    deadline = next_month_start() + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")
    late = F.col("ingest_ts") > deadline
    # Whole days, rounded down, computed on the wall-clock values without any time zone shift.
    delay_days = F.floor(F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ingest_ts")) / F.lit(86_400_000_000))
    return feed.groupBy("activity_year", "activity_month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(late, 1)).alias("late_deliveries"),
        F.coalesce(F.sum(F.when(late, F.col("points_accumulated"))), F.lit(0.0)).alias("late_accumulated"),
        F.max(delay_days).cast("bigint").alias("max_delay_days"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per activity month (HyperLogLog++, relative error `rsd`) and exact row counts.

    Every delivery with a loyalty number counts. The sketch is merged partially
    in each task, so memory per group stays fixed however many customers there are.
    """
    rows = sources.flight_activity(spark, folder).where(F.col("loyalty_number").isNotNull())
    return rows.groupBy("activity_year", "activity_month").agg(
        F.approx_count_distinct("loyalty_number", rsd).alias("customers"), F.count(F.lit(1)).alias("rows")
    )


# Reference SQL (DuckDB) over the view `flight_activity`.
CURRENT_CTES_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY ingest_ts DESC) AS rn FROM flight_activity
  ) WHERE rn = 1
), counted AS (
  SELECT *, loyalty_number AS customer_id,
         CAST(floor(points_accumulated) AS BIGINT)
           + CASE WHEN points_accumulated - floor(points_accumulated) >= 0.5 THEN 1 ELSE 0 END AS accumulated,
         CAST(floor(points_redeemed) AS BIGINT)
           + CASE WHEN points_redeemed - floor(points_redeemed) >= 0.5 THEN 1 ELSE 0 END AS redeemed
  FROM cur
  WHERE loyalty_number IS NOT NULL AND points_accumulated IS NOT NULL AND points_redeemed IS NOT NULL
)"""

TIER_CASE_SQL = """CASE WHEN accumulated <= 2000 THEN 'Gruppe1_Bis2000Punkte'
            WHEN accumulated <= 10000 THEN 'Gruppe2_2001Bis10000Punkte'
            ELSE 'Gruppe3_Ueber10000Punkte' END"""

PCT_SQL = """CASE WHEN sum(accumulated) > 0
            THEN CAST(100.0 AS DOUBLE) * CAST(sum(redeemed) AS DOUBLE) / CAST(sum(accumulated) AS DOUBLE)
            ELSE CAST(0.0 AS DOUBLE) END"""

CUSTOMER_TOTALS_FROM_FEED_SQL = f"""
WITH {CURRENT_CTES_SQL}
SELECT customer_id, CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed,
       count(*) AS records
FROM counted GROUP BY customer_id
"""

LOYALTY_SEGMENTATION_FROM_FEED_SQL = f"""
WITH {CURRENT_CTES_SQL}, totals AS (
  SELECT customer_id, sum(accumulated) AS accumulated, sum(redeemed) AS redeemed FROM counted GROUP BY customer_id
)
SELECT {TIER_CASE_SQL} AS tier, count(*) AS customer_count,
       CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed,
       {PCT_SQL} AS redeemed_pct
FROM totals GROUP BY 1
"""

MONTHLY_CUSTOMER_POINTS_SQL = f"""
WITH {CURRENT_CTES_SQL}
SELECT customer_id, activity_year, activity_month, CAST(sum(accumulated) AS BIGINT) AS accumulated,
       CAST(sum(redeemed) AS BIGINT) AS redeemed, count(*) AS records
FROM counted GROUP BY 1, 2, 3
"""

YEARLY_TIER_SUMMARY_SQL = f"""
WITH {CURRENT_CTES_SQL}, yearly AS (
  SELECT activity_year, customer_id, sum(accumulated) AS accumulated, sum(redeemed) AS redeemed
  FROM counted GROUP BY 1, 2
)
SELECT activity_year, {TIER_CASE_SQL} AS tier, count(*) AS customer_count,
       CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed,
       {PCT_SQL} AS redeemed_pct
FROM yearly GROUP BY 1, 2
"""

TIER_MIGRATION_SQL = f"""
WITH {CURRENT_CTES_SQL}, yearly AS (
  SELECT customer_id, activity_year AS y,
         CASE WHEN sum(accumulated) <= 2000 THEN 1 WHEN sum(accumulated) <= 10000 THEN 2 ELSE 3 END AS tier
  FROM counted GROUP BY 1, 2
), years AS (SELECT DISTINCT y FROM yearly),
comparable AS (SELECT y FROM years WHERE y - 1 IN (SELECT y FROM years)),
people AS (
  SELECT DISTINCT c.y, p.customer_id FROM comparable c JOIN yearly p ON p.y = c.y OR p.y = c.y - 1
)
SELECT CAST(pe.y AS INTEGER) AS activity_year,
       CAST(coalesce(a.tier, 1) AS INTEGER) AS from_tier, CAST(coalesce(b.tier, 1) AS INTEGER) AS to_tier,
       count(*) AS customers
FROM people pe
LEFT JOIN yearly a ON a.customer_id = pe.customer_id AND a.y = pe.y - 1
LEFT JOIN yearly b ON b.customer_id = pe.customer_id AND b.y = pe.y
GROUP BY 1, 2, 3
"""

CUMULATIVE_POINTS_BALANCE_SQL = f"""
WITH {CURRENT_CTES_SQL}, monthly AS (
  SELECT customer_id, activity_year, activity_month,
         CAST(sum(accumulated) AS BIGINT) AS month_accumulated, CAST(sum(redeemed) AS BIGINT) AS month_redeemed
  FROM counted GROUP BY 1, 2, 3
)
SELECT *, CAST(sum(month_accumulated - month_redeemed) OVER (
          PARTITION BY customer_id ORDER BY activity_year, activity_month
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM monthly
"""

ROLLING_STATUS_TIER_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY ingest_ts DESC) AS rn FROM flight_activity
  ) WHERE rn = 1
), monthly AS (
  SELECT loyalty_number AS customer_id, activity_year, activity_month,
         sum(CAST(floor(points_accumulated) AS BIGINT)
             + CASE WHEN points_accumulated - floor(points_accumulated) >= 0.5 THEN 1 ELSE 0 END) AS m
  FROM cur WHERE loyalty_number IS NOT NULL AND points_accumulated IS NOT NULL
  GROUP BY 1, 2, 3
), rolled AS (
  SELECT a.customer_id, a.activity_year, a.activity_month, CAST(sum(b.m) AS BIGINT) AS rolling_accumulated
  FROM monthly a JOIN monthly b ON a.customer_id = b.customer_id
   AND (b.activity_year * 12 + b.activity_month) BETWEEN (a.activity_year * 12 + a.activity_month) - 11
                                                     AND (a.activity_year * 12 + a.activity_month)
  GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN rolling_accumulated <= 2000 THEN 'Gruppe1_Bis2000Punkte'
               WHEN rolling_accumulated <= 10000 THEN 'Gruppe2_2001Bis10000Punkte'
               ELSE 'Gruppe3_Ueber10000Punkte' END AS tier
FROM rolled
"""

REDEMPTION_VALUE_BY_YEAR_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY ingest_ts DESC) AS rn FROM flight_activity
  ) WHERE rn = 1
)
SELECT activity_year, sum(points_redeemed) AS redeemed_points, sum(redeemed_value) AS redeemed_value,
       CASE WHEN sum(points_redeemed) <> 0 THEN sum(redeemed_value) / sum(points_redeemed) END AS value_per_point
FROM cur WHERE points_redeemed IS NOT NULL AND redeemed_value IS NOT NULL
GROUP BY 1
"""

REDEMPTION_RATE_BY_CHANNEL_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY ingest_ts DESC) AS rn FROM flight_activity
  ) WHERE rn = 1
), r AS (
  SELECT channel,
         CAST(floor(points_accumulated) AS BIGINT)
           + CASE WHEN points_accumulated - floor(points_accumulated) >= 0.5 THEN 1 ELSE 0 END AS accumulated,
         CAST(floor(points_redeemed) AS BIGINT)
           + CASE WHEN points_redeemed - floor(points_redeemed) >= 0.5 THEN 1 ELSE 0 END AS redeemed
  FROM cur WHERE points_accumulated IS NOT NULL AND points_redeemed IS NOT NULL
)
SELECT channel, count(*) AS records, CAST(sum(accumulated) AS BIGINT) AS accumulated,
       CAST(sum(redeemed) AS BIGINT) AS redeemed,
       CASE WHEN sum(accumulated) > 0
            THEN CAST(100.0 AS DOUBLE) * CAST(sum(redeemed) AS DOUBLE) / CAST(sum(accumulated) AS DOUBLE)
            ELSE CAST(0.0 AS DOUBLE) END AS redeemed_pct
FROM r GROUP BY channel
"""

POINTS_LIABILITY_BY_MONTH_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY ingest_ts DESC) AS rn FROM flight_activity
  ) WHERE rn = 1
), m AS (
  SELECT activity_year, activity_month,
         CAST(sum(CAST(floor(points_accumulated) AS BIGINT)
             + CASE WHEN points_accumulated - floor(points_accumulated) >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS accumulated,
         CAST(sum(CAST(floor(points_redeemed) AS BIGINT)
             + CASE WHEN points_redeemed - floor(points_redeemed) >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS redeemed
  FROM cur WHERE points_accumulated IS NOT NULL AND points_redeemed IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, CAST(sum(accumulated - redeemed) OVER (ORDER BY activity_year, activity_month
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS outstanding
FROM m
"""

LATE_ACTIVITY_REPORT_SQL = """
WITH f AS (
  SELECT *, ingest_ts > CAST(make_date(activity_year, activity_month, 1) + INTERVAL 1 MONTH AS TIMESTAMP)
                        + INTERVAL 2592000 SECOND AS late
  FROM flight_activity
)
SELECT activity_year, activity_month, count(*) AS deliveries, count(*) FILTER (WHERE late) AS late_deliveries,
       coalesce(sum(points_accumulated) FILTER (WHERE late), 0.0) AS late_accumulated,
       CAST(max(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM f GROUP BY 1, 2
"""

APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = """
SELECT activity_year, activity_month, count(DISTINCT loyalty_number) AS customers, count(*) AS rows
FROM flight_activity WHERE loyalty_number IS NOT NULL GROUP BY 1, 2
"""
