"""The latest version of every activity record as an append-only change log, merged when read.

Rewriting a keyed snapshot on every micro-batch costs the size of the whole
table per batch. Here the stream only appends: exact re-deliveries are dropped
with Spark's stateful de-duplication on (activity_id, ingest_ts), and the
remaining deliveries go to a Parquet change log through the file sink, whose
own commit log makes each batch land exactly once across restarts. Reading the
snapshot keeps, per activity_id, the delivery with the greatest ingest_ts, so
an older delivery never replaces a newer one, whatever order files arrive in.
Each batch costs only its own rows; a read costs one pass over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierbook.operators.feed import FEED_COLUMNS, latest_versions
from tierbook.plans.merges import FEED_SCHEMA
from tierbook.streaming.feed import feed_stream
from tierbook.streaming.settings import stream_partitions


def run_snapshot_log(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> None:
    """Append every new delivery under `source` to the change log at `log_path`, then stop.

    `partitions` is the number of de-duplication state partitions, fixed in the
    checkpoint at the first start (the cluster's cores by default).
    """
    deliveries = feed_stream(spark, source, max_files_per_trigger).dropDuplicates(["activity_id", "ingest_ts"])
    with stream_partitions(spark, partitions):
        query = (
            deliveries.writeStream.format("parquet")
            .option("path", log_path)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def read_snapshot_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The latest delivery of every activity record in the change log, all feed columns."""
    log = spark.read.schema(FEED_SCHEMA).parquet(log_path)
    return log.transform(latest_versions).select(*FEED_COLUMNS)
