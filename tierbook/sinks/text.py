"""Text sinks and their readers: customer totals and tier reports as tab-separated lines.

Writers use Spark's default save mode, which refuses a folder that already
exists, so a finished run is never overwritten by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def totals_lines_text(totals: DataFrame) -> DataFrame:
    """Customer totals as text: `id TAB accumulated TAB redeemed`, no quoting or padding."""
    return totals.select(
        F.concat_ws("\t", F.col("customer_id"), F.col("accumulated").cast("string"), F.col("redeemed").cast("string")).alias("value")
    )


def order_by_key(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Order rows by a string key compared as bytes (`10` before `9`).

    A global sort range-partitions the rows, so part file i holds keys below those
    of part file i+1 and the order holds across files read in name order.
    """
    return df.orderBy(F.col(key).asc())


def write_customer_totals(totals: DataFrame, path: str) -> None:
    """Write customer totals as headerless tab-separated text, ordered by customer id across part files."""
    totals_lines_text(order_by_key(totals)).write.text(path)


def write_tier_report(report: DataFrame, path: str) -> None:
    """Write the tier report (`tier TAB summary`) as one text file ordered by tier.

    The report holds one row per tier, so gathering it into one task is bounded
    by the number of tiers.
    """
    report.select(F.concat_ws("\t", "tier", "summary").alias("value"), "tier").repartition(1).sortWithinPartitions("tier").select(
        "value"
    ).write.text(path)


def read_customer_totals_text(spark: SparkSession, path: str) -> DataFrame:
    """Read totals text written by `write_customer_totals` back into typed columns, in file order.

    The id is everything before the last two tabs, so ids with spaces survive.
    """
    lines = spark.read.text(path)
    pattern = r"^(.*)\t(-?[0-9]+)\t(-?[0-9]+)$"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("customer_id"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("accumulated"),
        F.regexp_extract("value", pattern, 3).cast("bigint").alias("redeemed"),
    ).orderBy("customer_id")


def read_tier_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a tier report back into tier and summary columns, ordered by tier."""
    lines = spark.read.text(path)
    return lines.select(
        F.substring_index("value", "\t", 1).alias("tier"), F.regexp_extract("value", r"^[^\t]*\t(.*)$", 1).alias("summary")
    ).orderBy("tier")
