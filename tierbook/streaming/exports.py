"""Streaming ingest of export files: each newly landed file is folded into the customer totals once.

The landing folder is read with the text file source, which records consumed
files in the stream's checkpoint. Each micro-batch classifies its lines, adds
the rounded points of accepted lines to the totals, and puts kept lines with
unreadable numbers in a quarantine table instead of failing the stream. The
store also lists every merged file, so a file landed twice under the same name
is not counted twice, and a replayed batch finds its version committed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tierbook.operators.ledger import ACCEPTED, BAD_NUMBER, classify_ledger_lines, rounded_ledger_lines
from tierbook.sinks.versioned import VersionedStore
from tierbook.streaming.settings import stream_partitions

TOTALS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("accumulated", LongType()),
        StructField("redeemed", LongType()),
    ]
)

FILES_SCHEMA = StructType([StructField("file_name", StringType()), StructField("batch_id", LongType())])

QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line", StringType()),
        StructField("status", StringType()),
        StructField("batch_id", LongType()),
    ]
)


def export_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of export files arriving under `source` (a folder or glob), with the file they came from."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


class ExportTotalsUpdater:
    """foreachBatch handler folding a batch of export files into the store's customer totals."""

    def __init__(self, store_path: str):
        self.store_path = store_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = VersionedStore(spark, self.store_path)
        latest = store.latest()
        if store.has_batch(latest, batch, batch_id):
            return
        merged_files = store.read("files", FILES_SCHEMA, latest)
        # one short name per file goes to the lines, which are not shuffled for it
        fresh = batch.join(F.broadcast(merged_files.select("file_name")), "file_name", "left_anti")
        classified = fresh.transform(classify_ledger_lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            added = classified.where(F.col("status") == ACCEPTED).select("line").transform(rounded_ledger_lines)
            # stored totals and new lines are summed in one step, with one shuffle
            totals = (
                store.read("totals", TOTALS_SCHEMA, latest)
                .unionByName(added)
                .groupBy("customer_id")
                .agg(F.sum("accumulated").cast("bigint").alias("accumulated"), F.sum("redeemed").cast("bigint").alias("redeemed"))
            )
            bad = classified.where(F.col("status") == BAD_NUMBER).select(
                "file_name", "line", "status", F.lit(batch_id).cast("bigint").alias("batch_id")
            )
            files = merged_files.unionByName(
                classified.select("file_name").distinct().withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
            store.commit(
                batch_id,
                {
                    "totals": totals,
                    "quarantine": store.read("quarantine", QUARANTINE_SCHEMA, latest).unionByName(bad),
                    "files": files,
                },
            )
        finally:
            classified.unpersist()


def run_export_ingest(
    spark: SparkSession,
    source: str,
    store_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> None:
    """Fold every export file available under `source` into the totals store, then stop."""
    with stream_partitions(spark, partitions):
        query = (
            export_stream(spark, source, max_files_per_trigger)
            .writeStream.foreachBatch(ExportTotalsUpdater(store_path))
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def read_export_state(spark: SparkSession, store_path: str, table: str = "totals") -> DataFrame:
    """A committed table of the export-ingest store: `totals`, `quarantine` or `files`."""
    schema = {"totals": TOTALS_SCHEMA, "quarantine": QUARANTINE_SCHEMA, "files": FILES_SCHEMA}[table]
    return VersionedStore(spark, store_path).read(table, schema)
