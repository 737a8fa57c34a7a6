"""How points age and change: the oldest points first, booking months, and lasting changes of a customer's earning.

All reports sum the feed per customer and month before any window, so a window
holds one row per calendar month and customer, however large the feed is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierbook import sources
from tierbook.functions.numbers import round_half_up
from tierbook.operators.feed import counted_rows, latest_versions, month_index
from tierbook.plans.feed import CURRENT_CTES_SQL, monthly_customer_points

#: A level lasts at least this many months.
SHORTEST_LEVEL = 6


def outstanding_points_by_earning_month(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the points earned in each month, redemptions using up the oldest points first.

    A negative month counts as spent points. A month keeps what its running sum of
    earned points has beyond all points spent, at most its own points.
    """
    monthly = monthly_customer_points(spark, folder)
    earned = F.greatest(F.col("accumulated"), F.lit(0))
    customer = Window.partitionBy("customer_id")
    spent = F.sum(F.col("redeemed") + earned - F.col("accumulated")).over(customer)
    running = F.sum(earned).over(customer.orderBy("activity_year", "activity_month"))
    left = monthly.withColumn("outstanding", F.least(earned, running - F.greatest(spent, F.lit(0))).cast("bigint"))
    return left.where("outstanding > 0").select("customer_id", "activity_year", "activity_month", "outstanding")


def build_booking_journal(feed: DataFrame) -> DataFrame:
    """Changes of each customer's points per activity month, booked in the month a delivery arrived.

    Of each record, the last delivery of a booking month books its own points and
    takes back those of the version known before. A version without customer or
    points books nothing.
    """
    arrived = feed.withColumn("booked", month_index_of("ingest_ts"))
    record = Window.partitionBy("activity_id").orderBy("ingest_ts")
    closing = arrived.withColumn("next_booked", F.lead("booked").over(record)).where("next_booked is null or next_booked > booked")
    complete = F.col("loyalty_number").isNotNull() & F.col("points_accumulated").isNotNull() & F.col("points_redeemed").isNotNull()
    known = F.when(
        complete,
        F.struct(
            F.col("loyalty_number").alias("customer_id"),
            "activity_year",
            "activity_month",
            round_half_up(F.col("points_accumulated"), "points_accumulated").alias("accumulated"),
            round_half_up(F.col("points_redeemed"), "points_redeemed").alias("redeemed"),
        ),
    )
    versions = closing.select("activity_id", "ingest_ts", "booked", known.alias("now"))
    versions = versions.withColumn("before", F.lag("now").over(record))
    entries = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("points")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("points")))
    booked = versions.select("booked", F.explode(entries).alias("entry")).where("entry.points is not null").select("booked", "entry.sign", "entry.points.*")
    changes = booked.groupBy("customer_id", "activity_year", "activity_month", "booked").agg(
        F.sum(F.col("sign") * F.col("accumulated")).alias("accumulated_change"), F.sum(F.col("sign") * F.col("redeemed")).alias("redeemed_change")
    )
    return changes.where("accumulated_change != 0 or redeemed_change != 0").select(
        "customer_id",
        "activity_year",
        "activity_month",
        F.floor(F.col("booked") / 12).cast("int").alias("booking_year"),
        (F.col("booked") % 12 + 1).cast("int").alias("booking_month"),
        "accumulated_change",
        "redeemed_change",
    )


def month_index_of(timestamp: str):
    """Months since year 0 of a timestamp column."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def points_booking_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a customer's points, in the month its delivery arrived; months already booked never change."""
    return build_booking_journal(sources.flight_activity(spark, folder))


def _level_finder(shortest: int):
    """Cuts monthly series into levels of the least cost, all series of a batch at once.

    The best levels from each month on are found from the last month backwards: the
    first level ends at the end of the series or where a later best series begins.
    """

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            last = batch.column("last").to_numpy()
            months = batch.column("months")
            size = np.diff(months.offsets.to_numpy())
            rows, month, points = np.repeat(np.arange(len(batch)), size), months.flatten().field("month").to_numpy(), months.flatten().field("points").to_numpy()
            begin = np.minimum.reduceat(month, months.offsets.to_numpy()[:-1] - months.offsets.to_numpy()[0])
            width = int((last - begin).max()) + 1
            series = np.zeros((len(batch), width))
            series[rows, width - 1 - (last[rows] - month)] = points
            start, length = width - 1 - (last - begin), last - begin + 1
            sums = np.c_[np.zeros(len(batch)), series.cumsum(axis=1)]
            squares = np.c_[np.zeros(len(batch)), (series**2).cumsum(axis=1)]
            variance = squares[:, -1] / length - (sums[:, -1] / length) ** 2
            penalty = 2 * np.log(length) * np.maximum(variance, 0)
            near = 1e-10 * squares[:, -1]  # costs this close are equal but for rounding

            cost, cuts = np.full((len(batch), width + 1), np.inf), np.zeros((len(batch), width + 1), np.int64)
            following = np.full((len(batch), width + 1), width)
            for i in range(width - shortest, -1, -1):
                rest = sums[:, -1] - sums[:, i]
                cost[:, i] = squares[:, -1] - squares[:, i] - rest**2 / (width - i)
                for j in range(i + shortest, width - shortest + 1):
                    own = squares[:, j] - squares[:, i] - (sums[:, j] - sums[:, i]) ** 2 / (j - i)
                    total, more = own + penalty + cost[:, j], cuts[:, j] + 1
                    equal = np.abs(total - cost[:, i]) <= near
                    better = np.where(equal, (more < cuts[:, i]) | ((more == cuts[:, i]) & (j < following[:, i])), total < cost[:, i])
                    cost[better, i], cuts[better, i], following[better, i] = total[better], more[better], j

            found, here, at = [], np.flatnonzero(length >= 2 * shortest), start.copy()
            while len(here):
                cut = following[here, at[here]]
                here, cut = here[cut < width], cut[cut < width]
                end = following[here, cut]
                before = (sums[here, cut] - sums[here, at[here]]) / (cut - at[here])
                found.append((here, last[here] - (width - 1 - cut), before, (sums[here, end] - sums[here, cut]) / (end - cut)))
                at[here] = cut
            row, changed, before, after = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
            columns = [batch.column("customer_id").take(pa.array(row)), pa.array(changed, pa.int64()), pa.array(before, pa.float64()), pa.array(after, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["customer_id", "month", "level_before", "level_after"])

    return levels


def build_earning_level_changes(feed: DataFrame, shortest: int = SHORTEST_LEVEL) -> DataFrame:
    """Months in which a customer's monthly points moved to another level for at least `shortest` months.

    Levels are chosen so that the squared distances to their means, plus twice the
    logarithm of the series' length times its variance for every change, are least.
    A series runs from the customer's first counted month to the feed's last month.
    """
    rows = feed.transform(latest_versions).transform(counted_rows, ("loyalty_number", "points_accumulated"))
    monthly = rows.groupBy(F.col("loyalty_number").alias("customer_id"), month_index().cast("long").alias("month")).agg(
        F.sum(round_half_up(F.col("points_accumulated"), "points_accumulated")).cast("double").alias("points")
    )
    last = feed.select(F.max(month_index()).cast("long")).scalar()
    series = monthly.groupBy("customer_id").agg(F.collect_list(F.struct("month", "points")).alias("months")).withColumn("last", last)
    changes = series.mapInArrow(_level_finder(shortest), "customer_id string, month long, level_before double, level_after double")
    return changes.select(
        "customer_id",
        F.floor(F.col("month") / 12).cast("int").alias("activity_year"),
        (F.col("month") % 12 + 1).cast("int").alias("activity_month"),
        "level_before",
        "level_after",
    )


def earning_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting changes of every customer's monthly earning, with the means before and after."""
    return build_earning_level_changes(sources.flight_activity(spark, folder))


# Reference SQL (DuckDB) over the view `flight_activity`.
OUTSTANDING_POINTS_BY_EARNING_MONTH_SQL = f"""
WITH {CURRENT_CTES_SQL}, monthly AS (
  SELECT customer_id, activity_year, activity_month, sum(accumulated) AS acc, sum(redeemed) AS red
  FROM counted GROUP BY ALL
), spent AS (
  SELECT customer_id, greatest(sum(red) + coalesce(sum(-acc) FILTER (WHERE acc < 0), 0), 0) AS spent FROM monthly GROUP BY 1
), older AS (
  SELECT a.customer_id, a.activity_year, a.activity_month, greatest(a.acc, 0) AS own,
         coalesce(sum(greatest(b.acc, 0)), 0) AS older
  FROM monthly a LEFT JOIN monthly b
    ON a.customer_id = b.customer_id AND (b.activity_year, b.activity_month) < (a.activity_year, a.activity_month)
  GROUP BY ALL
)
SELECT customer_id, activity_year, activity_month, CAST(own - greatest(spent - older, 0) AS BIGINT) AS outstanding
FROM older JOIN spent USING (customer_id) WHERE own - greatest(spent - older, 0) > 0
"""

POINTS_BOOKING_JOURNAL_SQL = """
WITH months AS (
  SELECT DISTINCT year(ingest_ts) * 12 + month(ingest_ts) - 1 AS booked FROM flight_activity
), known AS (
  SELECT m.booked, f.*, row_number() OVER (PARTITION BY m.booked, activity_id ORDER BY ingest_ts DESC) AS rn
  FROM months m JOIN flight_activity f ON year(ingest_ts) * 12 + month(ingest_ts) - 1 <= m.booked
), sums AS (
  SELECT loyalty_number AS customer_id, activity_year, activity_month, booked,
         sum(floor(points_accumulated) + CASE WHEN points_accumulated - floor(points_accumulated) >= 0.5 THEN 1 ELSE 0 END) AS acc,
         sum(floor(points_redeemed) + CASE WHEN points_redeemed - floor(points_redeemed) >= 0.5 THEN 1 ELSE 0 END) AS red
  FROM known
  WHERE rn = 1 AND loyalty_number IS NOT NULL AND points_accumulated IS NOT NULL AND points_redeemed IS NOT NULL
  GROUP BY ALL
), grid AS (
  SELECT k.*, m.booked, lag(m.booked) OVER (PARTITION BY customer_id, activity_year, activity_month ORDER BY m.booked) AS earlier
  FROM (SELECT DISTINCT customer_id, activity_year, activity_month FROM sums) k CROSS JOIN months m
), changes AS (
  SELECT g.customer_id, g.activity_year, g.activity_month, g.booked,
         coalesce(a.acc, 0) - coalesce(b.acc, 0) AS acc, coalesce(a.red, 0) - coalesce(b.red, 0) AS red
  FROM grid g
  LEFT JOIN sums a ON (a.customer_id, a.activity_year, a.activity_month, a.booked) = (g.customer_id, g.activity_year, g.activity_month, g.booked)
  LEFT JOIN sums b ON (b.customer_id, b.activity_year, b.activity_month, b.booked) = (g.customer_id, g.activity_year, g.activity_month, g.earlier)
)
SELECT customer_id, activity_year, activity_month, CAST(booked // 12 AS INT) AS booking_year, CAST(booked % 12 + 1 AS INT) AS booking_month,
       CAST(acc AS BIGINT) AS accumulated_change, CAST(red AS BIGINT) AS redeemed_change
FROM changes WHERE acc != 0 OR red != 0
"""
