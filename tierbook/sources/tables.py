"""Readers for the loyalty tables stored as one Parquet dataset per table in a folder.

Readers are lazy: Catalyst prunes columns and pushes filters into the Parquet
scan, so a query that needs two columns of `flight_activity` reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_LINES = "activity_lines"
TOTALS_LINES = "totals_lines"
FLIGHT_ACTIVITY = "flight_activity"
MEMBERS = "members"
TIER_SCHEMES = "tier_schemes"
ORDERS = "orders"


def table_path(folder: str, name: str) -> str:
    """Location of table `name` inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def activity_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export lines: file_name, line_no, line."""
    return read_table(spark, folder, ACTIVITY_LINES)


def totals_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archived customer-totals lines: file_name, line_no, line."""
    return read_table(spark, folder, TOTALS_LINES)


def flight_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Typed activity feed, one row per delivery of an activity record."""
    return read_table(spark, folder, FLIGHT_ACTIVITY)


def members(spark: SparkSession, folder: str) -> DataFrame:
    """Member master, one row per loyalty number."""
    return read_table(spark, folder, MEMBERS)


def tier_schemes(spark: SparkSession, folder: str) -> DataFrame:
    """Configured tier schemes: scheme_id, scheme_name, tier_rank, upper_bound, tier_label."""
    return read_table(spark, folder, TIER_SCHEMES)


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """The shared orders table, used for the stand-in ledger."""
    return read_table(spark, folder, ORDERS)
