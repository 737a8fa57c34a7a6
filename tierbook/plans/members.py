"""Reports joining activity to the member master (`members`).

Activity is aggregated per loyalty number before it meets the member table, so
every join is between one row per customer on each side; a customer holding a
large share of the deliveries is a single row by then. Loyalty numbers match
exactly as stored (case, spaces and zero padding matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook import sources
from tierbook.functions.numbers import strip_edges
from tierbook.functions.tiers import redeemed_pct, tier_label
from tierbook.operators.feed import current_counted, feed_customer_totals, latest_versions, month_index
from tierbook.operators.ledger import FIELDS, kept_ledger_lines
from tierbook.operators.tiers import tier_summary


def _feed_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sources.flight_activity(spark, folder).transform(current_counted).transform(feed_customer_totals)


def activity_after_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    """Current activity records posted after their member's cancellation.

    The feed is read once. Each cancelled member is one row of the other side, so
    adaptive execution either broadcasts that side, if it measures small, or splits
    the records of a member who holds a large share of the feed across tasks.
    """
    current = sources.flight_activity(spark, folder).transform(latest_versions).where(F.col("loyalty_number").isNotNull())
    cancelled = sources.members(spark, folder).where(F.col("cancelled_at").isNotNull()).select("loyalty_number", "cancelled_at")
    joined = current.join(cancelled, "loyalty_number").where(F.col("event_ts") > F.col("cancelled_at"))
    return joined.select("activity_id", "loyalty_number", "event_ts", "cancelled_at", "points_accumulated", "points_redeemed")


def cancelled_member_balances(spark: SparkSession, folder: str) -> DataFrame:
    """For each cancelled member: balance at cancellation and activity recorded after it.

    Deliveries are first summed per member and day; every day other than the
    cancellation day lies wholly before or after it, so only the day sums meet
    the members. Deliveries on the cancellation day itself are compared one by
    one, joined on (member, day), which spreads even a member holding a large
    share of the feed over its days instead of one join key.
    """
    counted = (
        sources.flight_activity(spark, folder)
        .transform(current_counted)
        .select("loyalty_number", "event_ts", "accumulated", "redeemed", F.to_date("event_ts").alias("day"))
    )
    cancelled = (
        sources.members(spark, folder)
        .where(F.col("cancelled_at").isNotNull())
        .select("loyalty_number", "cancelled_at", F.to_date("cancelled_at").alias("cancel_day"))
    )
    daily = counted.groupBy("loyalty_number", "day").agg(
        F.sum(F.col("accumulated") - F.col("redeemed")).alias("net"),
        F.count(F.lit(1)).alias("n"),
        F.sum("accumulated").alias("acc"),
    )
    days = daily.join(cancelled, "loyalty_number").where(F.col("day") != F.col("cancel_day"))
    whole_days = days.select(
        "loyalty_number",
        F.when(F.col("day") < F.col("cancel_day"), F.col("net")).alias("before_net"),
        F.when(F.col("day") > F.col("cancel_day"), F.col("n")).alias("after_n"),
        F.when(F.col("day") > F.col("cancel_day"), F.col("acc")).alias("after_acc"),
    )
    same_day = counted.join(
        cancelled.withColumnRenamed("cancel_day", "day"), ["loyalty_number", "day"]
    )
    before = F.col("event_ts") <= F.col("cancelled_at")
    same_day_parts = same_day.select(
        "loyalty_number",
        F.when(before, F.col("accumulated") - F.col("redeemed")).alias("before_net"),
        F.when(~before, F.lit(1)).alias("after_n"),
        F.when(~before, F.col("accumulated")).alias("after_acc"),
    )
    per_member = whole_days.unionByName(same_day_parts).groupBy("loyalty_number").agg(
        F.sum("before_net").alias("balance_at_cancel"),
        F.sum("after_n").alias("records_after"),
        F.sum("after_acc").alias("accumulated_after"),
    )
    return cancelled.join(per_member, "loyalty_number", "left").select(
        "loyalty_number",
        "cancelled_at",
        F.coalesce("balance_at_cancel", F.lit(0)).cast("bigint").alias("balance_at_cancel"),
        F.coalesce("records_after", F.lit(0)).cast("bigint").alias("records_after"),
        F.coalesce("accumulated_after", F.lit(0)).cast("bigint").alias("accumulated_after"),
    )


def enrollment_cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per enrolment year and type: members, active members, points, redemption percentage, cancellations."""
    totals = _feed_totals(spark, folder).select(F.col("customer_id").alias("loyalty_number"), "accumulated", "redeemed")
    m = sources.members(spark, folder).select("loyalty_number", "enrolled_at", "enrollment_type", "cancelled_at")
    joined = m.join(totals, "loyalty_number", "left")
    agg = joined.groupBy(F.year("enrolled_at").cast("int").alias("enrollment_year"), "enrollment_type").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("accumulated").alias("active_members"),
        F.coalesce(F.sum("accumulated"), F.lit(0)).cast("bigint").alias("accumulated"),
        F.coalesce(F.sum("redeemed"), F.lit(0)).cast("bigint").alias("redeemed"),
        F.count("cancelled_at").alias("cancelled"),
    )
    return agg.select(
        "enrollment_year",
        "enrollment_type",
        "members",
        "active_members",
        "accumulated",
        "redeemed",
        redeemed_pct(F.col("accumulated"), F.col("redeemed")).alias("redeemed_pct"),
        "cancelled",
    )


def inactive_members(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Members not cancelled and without activity in the last `months` months of the feed's span.

    The span's last month is a scalar subquery; each member's last active month
    comes from one aggregation over all deliveries.
    """
    feed = sources.flight_activity(spark, folder)
    span_end = feed.select(F.max(month_index())).scalar()
    last = feed.where(F.col("loyalty_number").isNotNull()).groupBy("loyalty_number").agg(F.max(month_index()).alias("last_index"))
    m = sources.members(spark, folder).where(F.col("cancelled_at").isNull()).select("loyalty_number", "enrolled_at")
    joined = m.join(last, "loyalty_number", "left").where(
        F.col("last_index").isNull() | (F.col("last_index") < span_end - F.lit(months - 1))
    )
    return joined.select(
        "loyalty_number",
        F.floor(F.col("last_index") / 12).cast("int").alias("last_year"),
        (F.col("last_index") % 12 + 1).cast("int").alias("last_month"),
        "enrolled_at",
    )


def member_points_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per member: card type, lifetime points, tier, active months and first/last period."""
    counted = sources.flight_activity(spark, folder).transform(current_counted)
    period = F.col("activity_year") * 100 + F.col("activity_month")
    # One row per member and month first; the second aggregation counts the
    # months without expanding rows, as a distinct count would.
    monthly = counted.groupBy("loyalty_number", period.alias("period")).agg(
        F.sum("accumulated").alias("acc"), F.sum("redeemed").alias("red")
    )
    profile = monthly.groupBy("loyalty_number").agg(
        F.sum("acc").alias("acc"),
        F.sum("red").alias("red"),
        F.count(F.lit(1)).alias("active_months"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    m = sources.members(spark, folder).select("loyalty_number", "card_type")
    joined = m.join(profile, "loyalty_number", "left")
    acc = F.coalesce(F.col("acc"), F.lit(0)).cast("bigint")
    return joined.select(
        "loyalty_number",
        "card_type",
        acc.alias("accumulated"),
        F.coalesce(F.col("red"), F.lit(0)).cast("bigint").alias("redeemed"),
        tier_label(acc).alias("tier"),
        F.coalesce(F.col("active_months"), F.lit(0)).cast("bigint").alias("active_months"),
        F.col("first_period").cast("int").alias("first_period"),
        F.col("last_period").cast("int").alias("last_period"),
    )


def orphan_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in the exports (kept lines) and in the feed that match no member, with their row counts."""
    line_ids = (
        sources.activity_lines(spark, folder)
        .select("line")
        .transform(kept_ledger_lines)
        .select(F.col(FIELDS)[0].alias("customer_id"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("source", F.lit("lines"))
    )
    feed_ids = (
        sources.flight_activity(spark, folder)
        .where(F.col("loyalty_number").isNotNull())
        .groupBy(F.col("loyalty_number").alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("source", F.lit("feed"))
    )
    known = sources.members(spark, folder).select(F.col("loyalty_number").alias("customer_id"))
    return line_ids.unionByName(feed_ids).join(known, "customer_id", "left_anti").select("source", "customer_id", "rows")


def tier_summary_by_card_type(spark: SparkSession, folder: str) -> DataFrame:
    """Tier summary split by the member's card type (trimmed, lower case; NULL for unknown customers)."""
    totals = _feed_totals(spark, folder)
    cards = sources.members(spark, folder).select(
        F.col("loyalty_number").alias("customer_id"), F.lower(strip_edges(F.col("card_type"))).alias("card_type")
    )
    joined = totals.join(cards, "customer_id", "left")
    return joined.transform(tier_summary, ("card_type",)).select(
        "card_type", "tier", "customer_count", "accumulated", "redeemed", "redeemed_pct"
    )


def tier_summary_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, points, redemption percentage and top-tier customers per member country and province."""
    totals = _feed_totals(spark, folder)
    places = sources.members(spark, folder).select(F.col("loyalty_number").alias("customer_id"), "country", "province")
    joined = totals.join(places, "customer_id", "left")
    agg = joined.groupBy("country", "province").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("accumulated").cast("bigint").alias("accumulated"),
        F.sum("redeemed").cast("bigint").alias("redeemed"),
        F.count(F.when(F.col("accumulated") > 10000, 1)).alias("tier3_customers"),
    )
    return agg.select(
        "country",
        "province",
        "customer_count",
        "accumulated",
        "redeemed",
        redeemed_pct(F.col("accumulated"), F.col("redeemed")).alias("redeemed_pct"),
        "tier3_customers",
    )


# Reference SQL (DuckDB) over the views `flight_activity`, `members` and `activity_lines`.
_CURRENT_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY ingest_ts DESC) AS rn FROM flight_activity
  ) WHERE rn = 1
), counted AS (
  SELECT *, CAST(floor(points_accumulated) AS BIGINT)
              + CASE WHEN points_accumulated - floor(points_accumulated) >= 0.5 THEN 1 ELSE 0 END AS accumulated,
            CAST(floor(points_redeemed) AS BIGINT)
              + CASE WHEN points_redeemed - floor(points_redeemed) >= 0.5 THEN 1 ELSE 0 END AS redeemed
  FROM cur WHERE loyalty_number IS NOT NULL AND points_accumulated IS NOT NULL AND points_redeemed IS NOT NULL
), totals AS (
  SELECT loyalty_number, sum(accumulated) AS accumulated, sum(redeemed) AS redeemed FROM counted GROUP BY 1
)"""

_PCT = """CASE WHEN sum(accumulated) > 0
            THEN CAST(100.0 AS DOUBLE) * CAST(sum(redeemed) AS DOUBLE) / CAST(sum(accumulated) AS DOUBLE)
            ELSE CAST(0.0 AS DOUBLE) END"""

_TIER = """CASE WHEN accumulated <= 2000 THEN 'Gruppe1_Bis2000Punkte'
            WHEN accumulated <= 10000 THEN 'Gruppe2_2001Bis10000Punkte'
            ELSE 'Gruppe3_Ueber10000Punkte' END"""

ACTIVITY_AFTER_CANCELLATION_SQL = f"""
WITH {_CURRENT_SQL}
SELECT c.activity_id, c.loyalty_number, c.event_ts, m.cancelled_at, c.points_accumulated, c.points_redeemed
FROM cur c JOIN members m ON c.loyalty_number = m.loyalty_number
WHERE m.cancelled_at IS NOT NULL AND c.event_ts > m.cancelled_at
"""

CANCELLED_MEMBER_BALANCES_SQL = f"""
WITH {_CURRENT_SQL}
SELECT m.loyalty_number, m.cancelled_at,
       CAST(coalesce(sum(c.accumulated - c.redeemed) FILTER (WHERE c.event_ts <= m.cancelled_at), 0) AS BIGINT) AS balance_at_cancel,
       count(c.activity_id) FILTER (WHERE c.event_ts > m.cancelled_at) AS records_after,
       CAST(coalesce(sum(c.accumulated) FILTER (WHERE c.event_ts > m.cancelled_at), 0) AS BIGINT) AS accumulated_after
FROM members m LEFT JOIN counted c ON c.loyalty_number = m.loyalty_number
WHERE m.cancelled_at IS NOT NULL
GROUP BY 1, 2
"""

ENROLLMENT_COHORT_SUMMARY_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CAST(year(m.enrolled_at) AS INTEGER) AS enrollment_year, m.enrollment_type, count(*) AS members,
       count(t.loyalty_number) AS active_members,
       CAST(coalesce(sum(t.accumulated), 0) AS BIGINT) AS accumulated,
       CAST(coalesce(sum(t.redeemed), 0) AS BIGINT) AS redeemed,
       CASE WHEN coalesce(sum(t.accumulated), 0) > 0
            THEN CAST(100.0 AS DOUBLE) * CAST(sum(t.redeemed) AS DOUBLE) / CAST(sum(t.accumulated) AS DOUBLE)
            ELSE CAST(0.0 AS DOUBLE) END AS redeemed_pct,
       count(m.cancelled_at) AS cancelled
FROM members m LEFT JOIN totals t ON t.loyalty_number = m.loyalty_number
GROUP BY 1, 2
"""

INACTIVE_MEMBERS_SQL = """
WITH span AS (SELECT max(activity_year * 12 + activity_month - 1) AS e FROM flight_activity),
last AS (
  SELECT loyalty_number, max(activity_year * 12 + activity_month - 1) AS li
  FROM flight_activity WHERE loyalty_number IS NOT NULL GROUP BY 1
)
SELECT m.loyalty_number, CAST(l.li // 12 AS INTEGER) AS last_year, CAST(l.li % 12 + 1 AS INTEGER) AS last_month, m.enrolled_at
FROM members m LEFT JOIN last l ON l.loyalty_number = m.loyalty_number, span
WHERE m.cancelled_at IS NULL AND (l.li IS NULL OR l.li < span.e - 11)
"""

MEMBER_POINTS_PROFILE_SQL = f"""
WITH {_CURRENT_SQL}, prof AS (
  SELECT loyalty_number, sum(accumulated) AS acc, sum(redeemed) AS red,
         count(DISTINCT activity_year * 100 + activity_month) AS active_months,
         min(activity_year * 100 + activity_month) AS first_period,
         max(activity_year * 100 + activity_month) AS last_period
  FROM counted GROUP BY 1
), j AS (
  SELECT m.loyalty_number, m.card_type, CAST(coalesce(p.acc, 0) AS BIGINT) AS accumulated,
         CAST(coalesce(p.red, 0) AS BIGINT) AS redeemed, CAST(coalesce(p.active_months, 0) AS BIGINT) AS active_months,
         CAST(p.first_period AS INTEGER) AS first_period, CAST(p.last_period AS INTEGER) AS last_period
  FROM members m LEFT JOIN prof p ON p.loyalty_number = m.loyalty_number
)
SELECT loyalty_number, card_type, accumulated, redeemed, {_TIER} AS tier, active_months, first_period, last_period FROM j
"""

ORPHAN_ACTIVITY_REPORT_SQL = """
WITH split AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM activity_lines WHERE NOT contains(line, 'Customer')
), ids AS (
  SELECT 'lines' AS source, p[1] AS customer_id, count(*) AS rows FROM split WHERE len(p) >= 9 GROUP BY 2
  UNION ALL
  SELECT 'feed' AS source, loyalty_number AS customer_id, count(*) AS rows
  FROM flight_activity WHERE loyalty_number IS NOT NULL GROUP BY 2
)
SELECT * FROM ids WHERE customer_id NOT IN (SELECT loyalty_number FROM members)
"""

TIER_SUMMARY_BY_CARD_TYPE_SQL = f"""
WITH {_CURRENT_SQL}, j AS (
  SELECT lower(regexp_replace(m.card_type, '^\\s+|\\s+$', '', 'g')) AS card_type, t.accumulated, t.redeemed
  FROM totals t LEFT JOIN members m ON m.loyalty_number = t.loyalty_number
)
SELECT card_type, {_TIER} AS tier, count(*) AS customer_count, CAST(sum(accumulated) AS BIGINT) AS accumulated,
       CAST(sum(redeemed) AS BIGINT) AS redeemed, {_PCT} AS redeemed_pct
FROM j GROUP BY 1, 2
"""

TIER_SUMMARY_BY_COUNTRY_SQL = f"""
WITH {_CURRENT_SQL}, j AS (
  SELECT m.country, m.province, t.accumulated, t.redeemed
  FROM totals t LEFT JOIN members m ON m.loyalty_number = t.loyalty_number
)
SELECT country, province, count(*) AS customer_count, CAST(sum(accumulated) AS BIGINT) AS accumulated,
       CAST(sum(redeemed) AS BIGINT) AS redeemed, {_PCT} AS redeemed_pct,
       count(*) FILTER (WHERE accumulated > 10000) AS tier3_customers
FROM j GROUP BY 1, 2
"""
