"""Text-file sources: export folders and totals folders read line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under `path`, with the file it came from.

    Columns: file_name (full path of the file), line (text without its line
    ending). Files are split across tasks by Spark, so a folder of any size is
    read in parallel.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    )


def scan_ledger_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the activity export files in `path` (CSV text without quoting)."""
    return scan_lines(spark, path)


def scan_totals_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the customer-totals files in `path` (white-space separated text)."""
    return scan_lines(spark, path)


def scan_customer_totals(spark: SparkSession, path: str) -> DataFrame:
    """Customer totals read from the text files under `path` the way the tier-report job reads them.

    Lines are split at runs of white space; lines with fewer than three fields
    are dropped; fields 1 and 2 must be whole numbers (the query fails
    otherwise). Columns: file_name, customer_id, accumulated, redeemed.
    """
    from tierbook.operators.totals import parse_totals_lines

    return scan_totals_lines(spark, path).transform(parse_totals_lines)
