"""Flat files of token ids: writing them, and counting each document's tokens without an index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierbook.llm.tables import stored

END_OF_DOCUMENT = 50_256
#: Tokens in a block, the unit that one task reads at once.
BLOCK_TOKENS = 4_000_000


def write_token_files(encoded: DataFrame, folder: str, separator: int = END_OF_DOCUMENT) -> DataFrame:
    """Writes ids (16 bits each) one document after another, each followed by the separator; one file per partition.

    `encoded` has doc_id and ids; null ids count as none, and separators inside a
    document are left out. `folder` must be one that all executors share. Returns
    file, document (its number in the file from 0) and doc_id. A file appears under
    its name once it is complete, so a repeated task replaces it by an equal one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (system, path) = TaskContext.get(), fs.FileSystem.from_uri(folder)
        name, written = f"tokens-{task.partitionId():06d}.bin", 0
        system.create_dir(path)
        unfinished = f"{path}/.{name}-{task.taskAttemptId()}"
        with system.open_output_stream(unfinished) as out:
            for batch in batches:
                for ids in batch.column("ids"):
                    values = np.array(ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else [], np.uint16)
                    out.write(np.append(values[values != separator], np.uint16(separator)).tobytes())
                numbers = np.arange(written, written + len(batch))
                written += len(batch)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(batch), pa.string()), pa.array(numbers), batch.column("doc_id")], names=["file", "document", "doc_id"])
        system.move(unfinished, f"{path}/{name}")

    return stored(encoded.select("doc_id", "ids").mapInArrow(write, "file string, document long, doc_id long"), "token-files")


def count_tokens(spark: SparkSession, folder: str, separator: int = END_OF_DOCUMENT, block: int = BLOCK_TOKENS) -> DataFrame:
    """Returns file, document, start (its first token's position) and n_tokens for every document in a folder of flat files.

    Blocks are searched for separators independently, all tokens of a block at
    once. A document may begin blocks earlier: a running maximum over the blocks'
    last separators tells where, and a running sum numbers the documents. Tokens
    after the last separator of a file are a last document. Empty files have none.
    """
    system, path = fs.FileSystem.from_uri(folder)
    found = [(f.base_name, f.size // 2) for f in system.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.is_file and f.base_name.endswith(".bin")]
    files = spark.createDataFrame(found, "file string, tokens long")
    blocks = files.where("tokens > 0").select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), ((F.col("tokens") - 1) / block).cast("long"))).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, tokens, number in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                begin = number * block
                with system.open_input_file(f"{path}/{name}") as file:
                    values = np.frombuffer(file.read_at(2 * min(block, tokens - begin), 2 * begin), np.uint16)
                ends = np.flatnonzero(values == separator) + begin
                if begin + len(values) == tokens and values[-1] != separator:
                    ends = np.append(ends, tokens)
                lists = pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.array(ends, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([number]), lists], names=["file", "block", "ends"])

    spread = blocks.repartition(F.col("file"), F.col("block"))
    searched = stored(spread.mapInArrow(search, "file string, block long, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = searched.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open")
    )
    ends = searched.join(scanned, ["file", "block"]).select("file", "earlier", "open", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return ends.select("file", (F.col("earlier") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
