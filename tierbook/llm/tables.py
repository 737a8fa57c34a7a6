"""Intermediate tables in the shared work folder, and the text columns the operators read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.session import fresh_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder that holds one per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Spark's setting that removes an execution's shuffle files as soon as it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes a result once under the shared work folder and reads it back.

    Later steps then start from files that outlive any executor, and Spark knows
    the table's real size when it decides whether a join side may be broadcast.
    The shuffle files behind the table are not needed again and removed at once.
    """
    folder, conf = fresh_folder(frame.sparkSession, purpose), frame.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        frame.write.parquet(folder)
    finally:
        conf.set(_CLEANUP, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def partitions(spark: SparkSession) -> int:
    """How many shuffle partitions the session is set to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_and_text(documents: DataFrame) -> DataFrame:
    """Only the id (as long) and the text; any other columns are never read."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
