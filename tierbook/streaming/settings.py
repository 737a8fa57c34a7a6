"""Per-query settings for streams.

A streaming query runs in a copy of the session taken when it starts, with
adaptive execution off, so its shuffles use `spark.sql.shuffle.partitions` as
set at that moment. For stateful queries that number is also the number of
state partitions and is kept in the checkpoint for good.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def default_stream_partitions(spark: SparkSession) -> int:
    """One shuffle partition per core of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start a query inside this block to give it `partitions` shuffle partitions (the cluster's cores if None)."""
    n = partitions if partitions else default_stream_partitions(spark)
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
