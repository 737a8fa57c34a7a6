"""Operators on the typed activity feed: latest versions, counted rows, rounded points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierbook.functions.numbers import round_half_up

FEED_COLUMNS = (
    "activity_id",
    "loyalty_number",
    "activity_year",
    "activity_month",
    "flights_booked",
    "flights_with_companions",
    "total_flights",
    "distance_km",
    "points_accumulated",
    "points_redeemed",
    "redeemed_value",
    "channel",
    "event_ts",
    "ingest_ts",
)


def latest_versions(feed: DataFrame, key: str = "activity_id", version: str = "ingest_ts") -> DataFrame:
    """One row per `key`: the delivery with the greatest `version` (corrections win).

    Rows equal in key and version are identical copies, so which copy survives
    does not matter. Spark plans this as a partial top-1 per key inside each task
    before the shuffle and a final top-1 after it, so repeated deliveries of one
    record (or a hot key) shrink to one row per task before moving.
    """
    rn = "_version_rank"
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return feed.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def counted_rows(current: DataFrame, required: Sequence[str] = ("loyalty_number", "points_accumulated", "points_redeemed")) -> DataFrame:
    """Rows whose required columns are all present; the others are left out."""
    cond = None
    for name in required:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return current.where(cond) if cond is not None else current


def rejected_rows(current: DataFrame, required: Sequence[str] = ("loyalty_number", "points_accumulated", "points_redeemed")) -> DataFrame:
    """The complement of `counted_rows`: rows missing a required value, with the first missing column."""
    reason = None
    for name in required:
        reason = F.when(F.col(name).isNull(), F.lit(f"null {name}")) if reason is None else reason.when(F.col(name).isNull(), F.lit(f"null {name}"))
    return current.withColumn("reason", reason).where(F.col("reason").isNotNull())


def rounded_points(rows: DataFrame) -> DataFrame:
    """Add `accumulated` and `redeemed`: the row's points rounded half toward +infinity."""
    return rows.withColumn("accumulated", round_half_up(F.col("points_accumulated"), "points_accumulated")).withColumn(
        "redeemed", round_half_up(F.col("points_redeemed"), "points_redeemed")
    )


def current_counted(feed: DataFrame) -> DataFrame:
    """Latest version of each record, kept when customer and both points are present, with rounded points.

    Adds customer_id (the loyalty number as stored) next to the feed columns.
    """
    return (
        feed.transform(latest_versions)
        .transform(counted_rows)
        .transform(rounded_points)
        .withColumn("customer_id", F.col("loyalty_number"))
    )


def feed_customer_totals(counted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per customer (and extra keys): accumulated, redeemed and the number of records."""
    return counted.groupBy("customer_id", *by).agg(
        F.sum("accumulated").cast("bigint").alias("accumulated"),
        F.sum("redeemed").cast("bigint").alias("redeemed"),
        F.count(F.lit(1)).alias("records"),
    )


def month_index(year: str = "activity_year", month: str = "activity_month"):
    """Months since year 0 (year x 12 + month - 1): consecutive calendar months differ by one."""
    return F.col(year) * 12 + F.col(month) - 1


def next_month_start(year: str = "activity_year", month: str = "activity_month"):
    """First instant of the calendar month after (year, month), as a timestamp without time zone."""
    return F.add_months(F.make_date(F.col(year), F.col(month), F.lit(1)), 1).cast("timestamp_ntz")
