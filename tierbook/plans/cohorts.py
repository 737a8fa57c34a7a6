"""Customers over time: retention, survival of memberships, overlap of months, effect of the promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierbook import sources
from tierbook.functions.numbers import round_half_up
from tierbook.operators.feed import counted_rows, latest_versions, month_index
from tierbook.plans.feed import CURRENT_CTES_SQL
from tierbook.session import fresh_folder

#: Base-2 logarithm of the hashes kept per month: estimates are within about 0.6% of a union's size.
SUMMARY_SIZE = 15


def retention_by_first_month(spark: SparkSession, folder: str) -> DataFrame:
    """For customers first active in the same month, how many are active again in each later month."""
    rows = sources.flight_activity(spark, folder).transform(latest_versions).transform(counted_rows, ("loyalty_number",))
    active = rows.select("loyalty_number", month_index().alias("month")).distinct()
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("loyalty_number")))
    counts = active.groupBy("cohort", (F.col("month") - F.col("cohort")).cast("int").alias("months_after")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_customers", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_after",
        "cohort_customers",
        "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"),
    )


def build_survival_curve(members: DataFrame) -> DataFrame:
    """Share of members still enrolled after each length of membership (product-limit estimate).

    Members who have not cancelled are at risk for as long as they were observed.
    The windows run over one row per enrolment type and day of membership.
    """
    end = members.select(F.greatest(F.max("enrolled_at"), F.max("cancelled_at"))).scalar()
    micros = F.timestamp_diff("MICROSECOND", F.col("enrolled_at"), F.coalesce("cancelled_at", end))
    lasted = members.where("cancelled_at is null or cancelled_at >= enrolled_at").select(
        "enrollment_type", F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("days"), F.col("cancelled_at").isNotNull().cast("bigint").alias("cancelled")
    )
    daily = lasted.groupBy("enrollment_type", "days").agg(F.count(F.lit(1)).alias("members"), F.sum("cancelled").alias("cancelled"))
    longer = Window.partitionBy("enrollment_type").orderBy(F.desc("days"))
    until = Window.partitionBy("enrollment_type").orderBy("days")
    risky = daily.withColumn("at_risk", F.sum("members").over(longer)).where("cancelled > 0")
    return risky.select("enrollment_type", "days", "at_risk", "cancelled", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(until).alias("surviving"))


def membership_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Survival of memberships by enrolment type."""
    return build_survival_curve(sources.members(spark, folder))


def write_month_summaries(feed: DataFrame, path: str, size: int = SUMMARY_SIZE) -> None:
    """Stores one mergeable summary (theta sketch) of the active customers per activity month.

    Summaries of separate loads of the feed can be united with `theta_union_agg`.
    """
    active = feed.where(F.col("loyalty_number").isNotNull())
    active.groupBy(month_index().alias("month")).agg(F.theta_sketch_agg("loyalty_number", size).alias("customers")).write.parquet(path)


def compare_months(summaries: DataFrame) -> DataFrame:
    """Estimated customers kept, lost and won between every two months of stored summaries."""
    months = summaries.agg(F.max("month").alias("last"))
    later = summaries.select("month", "customers").withColumn("last", months.scalar()).where("month < last")
    pairs = later.select(F.col("month").alias("before"), F.col("customers").alias("early"), F.explode(F.expr("sequence(month + 1, last)")).alias("month")).join(summaries, "month")

    def date(column: str, prefix: str):
        return F.floor(F.col(column) / 12).cast("int").alias(f"{prefix}_year"), (F.col(column) % 12 + 1).cast("int").alias(f"{prefix}_month")

    return pairs.select(
        *date("before", "from"),
        *date("month", "to"),
        F.theta_sketch_estimate(F.theta_intersection("early", "customers")).alias("kept"),
        F.theta_sketch_estimate(F.theta_difference("early", "customers")).alias("lost"),
        F.theta_sketch_estimate(F.theta_difference("customers", "early")).alias("won"),
    )


def customers_kept_between_months(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate overlap of any two months' customers, read from monthly summaries alone."""
    path = fresh_folder(spark, "month-summaries")
    write_month_summaries(sources.flight_activity(spark, folder), path)
    return compare_months(spark.read.parquet(path))


def build_promotion_effect(feed: DataFrame, members: DataFrame) -> DataFrame:
    """Difference in first-year points between promotion and standard members, per country.

    Members of one country and enrolment year are compared with each other; a
    country's effect weights these groups by their promotion members. A member's
    activity is summed per month before it meets the member table.
    """
    span = feed.select(F.struct(F.min(month_index()).alias("first"), F.max(month_index()).alias("last"))).scalar()
    joined = month_index_of_enrolment()
    observed = members.select("loyalty_number", "country", "enrollment_type", F.year("enrolled_at").alias("year"), joined.alias("joined"))
    observed = observed.withColumn("span", span).where("enrollment_type in ('Promotion', 'Standard') and joined + 1 >= span.first and joined + 12 <= span.last")
    rows = feed.transform(latest_versions).transform(counted_rows, ("loyalty_number", "points_accumulated"))
    monthly = rows.groupBy("loyalty_number", month_index().alias("month")).agg(F.sum(round_half_up(F.col("points_accumulated"), "points_accumulated")).alias("points"))
    earned = monthly.join(observed.select("loyalty_number", "joined"), "loyalty_number").where("month between joined + 1 and joined + 12")
    earned = earned.groupBy("loyalty_number").agg(F.sum("points").alias("points"))
    first_year = observed.join(earned, "loyalty_number", "left").withColumn("points", F.coalesce("points", F.lit(0)).cast("double"))

    def of(kind: str, function, name: str):
        return function(F.when(F.col("enrollment_type") == kind, F.col("points"))).alias(name)

    groups = first_year.groupBy("country", "year").agg(
        *(of(kind, function, f"{short}_{name}") for kind, short in (("Promotion", "p"), ("Standard", "s")) for function, name in ((F.count, "n"), (F.avg, "mean"), (F.var_samp, "var")))
    )
    groups = groups.where("p_n >= 2 and s_n >= 2")
    total = F.sum("p_n")
    return groups.groupBy("country").agg(
        total.alias("promotion_members"),
        F.sum("s_n").alias("standard_members"),
        (F.sum(F.expr("p_n * (p_mean - s_mean)")) / total).alias("effect"),
        (F.sqrt(F.sum(F.expr("double(p_n) * p_n * (p_var / p_n + s_var / s_n)"))) / total).alias("standard_error"),
    )


def month_index_of_enrolment():
    """Months since year 0 of the enrolment."""
    return F.year("enrolled_at") * 12 + F.month("enrolled_at") - 1


def promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How many more points promotion members earn in their first year than comparable standard members."""
    return build_promotion_effect(sources.flight_activity(spark, folder), sources.members(spark, folder))


# Reference SQL (DuckDB) over the views `flight_activity` and `members`.
RETENTION_BY_FIRST_MONTH_SQL = f"""
WITH {CURRENT_CTES_SQL}, active AS (
  SELECT DISTINCT loyalty_number, activity_year * 12 + activity_month - 1 AS m FROM cur WHERE loyalty_number IS NOT NULL
), first AS (
  SELECT loyalty_number, min(m) AS c FROM active GROUP BY 1
), sizes AS (
  SELECT c, count(*) AS n FROM first GROUP BY 1
)
SELECT CAST(c // 12 AS INT) AS cohort_year, CAST(c % 12 + 1 AS INT) AS cohort_month, CAST(m - c AS INT) AS months_after,
       any_value(n) AS cohort_customers, count(*) AS active_customers, 100.0 * count(*) / any_value(n) AS retention_pct
FROM active JOIN first USING (loyalty_number) JOIN sizes USING (c) GROUP BY c, m
"""

MEMBERSHIP_SURVIVAL_CURVE_SQL = """
WITH ends AS (SELECT greatest(max(enrolled_at), max(cancelled_at)) AS e FROM members
), lasted AS (
  SELECT enrollment_type, epoch_us(coalesce(cancelled_at, e)) - epoch_us(enrolled_at) AS us, cancelled_at IS NOT NULL AS gone
  FROM members, ends WHERE cancelled_at IS NULL OR cancelled_at >= enrolled_at
), daily AS (
  SELECT enrollment_type, us // 86400000000 AS days, gone FROM lasted
), steps AS (
  SELECT d.enrollment_type, d.days, count(*) AS cancelled,
         (SELECT count(*) FROM daily r WHERE r.enrollment_type = d.enrollment_type AND r.days >= d.days) AS at_risk
  FROM daily d WHERE gone GROUP BY ALL
)
SELECT enrollment_type, days, at_risk, cancelled,
       (SELECT product(1 - CAST(e.cancelled AS DOUBLE) / e.at_risk) FROM steps e
        WHERE e.enrollment_type = s.enrollment_type AND e.days <= s.days) AS surviving
FROM steps s
"""

PROMOTION_EFFECT_SQL = """
WITH cur AS (
  SELECT * FROM flight_activity QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY ingest_ts DESC) = 1
), span AS (
  SELECT min(activity_year * 12 + activity_month - 1) AS a, max(activity_year * 12 + activity_month - 1) AS b FROM flight_activity
), taking_part AS (
  SELECT m.*, year(enrolled_at) * 12 + month(enrolled_at) - 1 AS e FROM members m, span
  WHERE year(enrolled_at) * 12 + month(enrolled_at) >= a AND year(enrolled_at) * 12 + month(enrolled_at) + 11 <= b
), points AS (
  SELECT t.loyalty_number, t.country, year(t.enrolled_at) AS y, t.enrollment_type AS kind,
         coalesce(sum(floor(c.points_accumulated) + CASE WHEN c.points_accumulated - floor(c.points_accumulated) >= 0.5 THEN 1 ELSE 0 END), 0) AS p
  FROM taking_part t LEFT JOIN cur c
    ON c.loyalty_number = t.loyalty_number AND c.activity_year * 12 + c.activity_month - 1 BETWEEN t.e + 1 AND t.e + 12
  GROUP BY ALL
), groups AS (
  SELECT country, y, count(*) FILTER (WHERE kind = 'Promotion') AS m, count(*) FILTER (WHERE kind = 'Standard') AS n,
         avg(p) FILTER (WHERE kind = 'Promotion') - avg(p) FILTER (WHERE kind = 'Standard') AS d,
         var_samp(p) FILTER (WHERE kind = 'Promotion') AS vp, var_samp(p) FILTER (WHERE kind = 'Standard') AS vs
  FROM points GROUP BY 1, 2 HAVING m >= 2 AND n >= 2
), weighted AS (
  SELECT *, m / sum(m) OVER (PARTITION BY country) AS w FROM groups
)
SELECT country, CAST(sum(m) AS BIGINT) AS promotion_members, CAST(sum(n) AS BIGINT) AS standard_members, sum(w * d) AS effect,
       sqrt(sum(w * w * (vp / m + vs / n))) AS standard_error
FROM weighted GROUP BY 1
"""
