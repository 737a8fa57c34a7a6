"""Product codes: every part of a vector is replaced by the number of the nearest entry in a small codebook.

Codebooks are fitted by Lloyd's rounds in which the parts of all vectors stay where
they are. A partition owns the members of some entries; each round it sums them up,
and afterwards only the parts whose entry changes move to their new owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.llm.tables import partitions, read_table, stored
from tierbook.llm.words import mix
from tierbook.session import checkpoint_root

#: Components are whole numbers of 1 / SCALE, kept within LIMIT so that summed squares fit 64 bits.
SCALE = 4096
LIMIT = 2**27
#: Rounds after which the members are written, so that a lost executor repeats only the rounds since.
CHECKPOINT_EVERY = 3


def whole_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that hold `width` finite numbers, and these as whole numbers."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy()
    row = np.repeat(np.arange(len(column)), lengths)
    sound = (lengths == width) & (np.bincount(row, ~np.isfinite(values), len(column)) == 0)
    scaled = np.clip(np.floor(values[sound[row]] * SCALE), -LIMIT, LIMIT)
    return np.flatnonzero(sound), scaled.astype(np.int64).reshape(-1, width)


def cut_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Cuts vectors into equal parts (vector, part, component); zeros fill a length that is no multiple."""
    vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts)))
    return vectors.reshape(len(vectors), parts, vectors.shape[1] // parts)


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry, the lowest of equals, and the squared distance to it."""
    if max(np.abs(values).max(initial=0), np.abs(entries).max(initial=0)) < 2**22:  # products of floats are exact up to 2^53
        values, entries = values.astype(float), entries.astype(float)
    distance = (entries * entries).sum(axis=1) - 2 * (values @ entries.T)
    best = distance.argmin(axis=1)
    return best, (distance[np.arange(len(values)), best] + (values * values).sum(axis=1)).astype(np.int64)


def _member_type(size: int) -> np.dtype:
    return np.dtype([("position", np.int16), ("entry", np.int32), ("salt", np.int32), ("values", np.int32, (size,))])


def _owners(members: np.ndarray, salts: int) -> np.ndarray:
    """The partition that owns each member. Every position has `salts` partitions, over which each of its entries is spread."""
    return members["position"].astype(np.int64) * salts + (members["entry"] + members["salt"]) % salts


def _by_owner(members: np.ndarray, salts: int) -> Iterator[tuple[int, bytes]]:
    owner = _owners(members, salts)
    order = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(owner[order]) != 0, True]) if len(owner) else []
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(owner[order[begin]]), members[order[begin:end]].tobytes()


def _assign(members: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    entry = members["entry"].copy()
    for position in np.unique(members["position"]):
        own = members["position"] == position
        entry[own] = nearest(members["values"][own].astype(np.int64), codebooks[position])[0]
    return entry


class Lloyd:
    """The rounds over the members of all entries, for codebooks (part, entry, component)."""

    def __init__(self, vectors: DataFrame, column: str, key: str, width: int, codebooks: np.ndarray) -> None:
        self.codebooks, self.kind = codebooks, _member_type(codebooks.shape[2])
        self.parts = len(codebooks)
        self.salts = max(1, partitions(vectors.sparkSession) // self.parts)
        kind, parts, salts = self.kind, self.parts, self.salts

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, whole = whole_vectors(batch.column(1), width)
                members = np.zeros((len(rows), parts), kind)
                members["values"] = cut_parts(whole, parts)
                members["position"] = np.arange(parts)
                ids = pc.fill_null(batch.column(0), 0).to_numpy()[rows]
                members["salt"] = (mix(ids.view(np.uint64)) % np.uint64(salts)).astype(np.int32)[:, None]
                members = members.ravel()
                members["entry"] = _assign(members, codebooks)
                found = list(_by_owner(members, salts))
                yield pa.RecordBatch.from_arrays([pa.array([o for o, _ in found], pa.int32()), pa.array([m for _, m in found], pa.binary())], names=["owner", "members"])

        placed = vectors.select(F.col(key).cast("long"), column).mapInArrow(spread, "owner int, members binary")
        self.members = self._at_owners(placed.rdd.map(tuple)).persist(StorageLevel.MEMORY_AND_DISK)

    def _at_owners(self, members: RDD) -> RDD:
        return members.partitionBy(self.salts * self.parts)

    def update(self) -> None:
        """Each entry becomes the mean of its members, rounded down. An entry without members stays."""
        kind, shape = self.kind, self.codebooks.shape

        def totals(blocks: Iterator[tuple[int, bytes]]) -> Iterator[np.ndarray]:
            sums = np.zeros((shape[0] * shape[1], shape[2] + 1), np.int64)
            for _, block in blocks:
                members = np.frombuffer(block, kind)
                place = members["position"].astype(np.int64) * shape[1] + members["entry"]
                np.add.at(sums, place, np.c_[members["values"], np.ones(len(members), np.int64)])
            yield sums.astype(object)  # whole numbers of any size

        sums = self.members.mapPartitions(totals).treeReduce(np.add)
        counts = sums[:, -1:]
        means = sums[:, :-1] // np.maximum(counts, 1)
        self.codebooks = np.where(counts > 0, means, self.codebooks.reshape(means.shape)).astype(np.int64).reshape(shape)

    def move(self, write: bool = False) -> None:
        """Assigns the parts anew. Those that keep their entry stay in their partition, the others are shuffled to their new owner."""
        kind, salts, codebooks = self.kind, self.salts, self.codebooks

        def split(staying: bool):
            def chosen(blocks: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
                members = np.frombuffer(b"".join(block for _, block in blocks), kind).copy()
                entry = _assign(members, codebooks)
                keep = (entry == members["entry"]) == staying
                members["entry"] = entry
                yield from _by_owner(members[keep], salts)

            return chosen

        stay = self.members.mapPartitions(split(True), preservesPartitioning=True)
        moved = self._at_owners(self.members.mapPartitions(split(False)))
        before, self.members = self.members, stay.union(moved).persist(StorageLevel.MEMORY_AND_DISK)
        if write:
            self.members.checkpoint()
        self.members.count()
        before.unpersist()


def first_codebooks(vectors: DataFrame, column: str, key: str, parts: int, entries: int) -> tuple[int, np.ndarray] | None:
    """Vector length and codebooks made of the sound vectors with the smallest keys."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col(column).isNotNull() & finite & (F.size(column) > 0)).select(F.col(key).cast("long").alias("key"), F.col(column).alias("vector"))
    smallest = sound.orderBy(F.asc_nulls_last("key"), "vector")
    first = smallest.limit(entries).toArrow()["vector"].combine_chunks()
    if not len(first):
        return None
    width = len(first[0])
    if any(len(vector) != width for vector in first):
        first = smallest.where(F.size("vector") == width).limit(entries).toArrow()["vector"].combine_chunks()
    return width, np.ascontiguousarray(cut_parts(whole_vectors(first, width)[1], parts).transpose(1, 0, 2))


def compress_vectors(
    vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """Fits a codebook for each part and encodes all vectors with them.

    Components are read as whole numbers, floor(4096 x). Vectors that are null or
    hold null or non-finite components are left out, and so are those whose length
    differs from that of the vector with the smallest key. Components beyond
    +-32768 count as that. Repeated rows are separate vectors.

    Returns the input's columns with `codes` (the entry of each part) and `error`
    (squared distances summed over the parts), replacing columns of these names,
    and the codebooks as an array (part, entry, component). Without any usable
    vector both are empty.
    """
    kept = [field for field in vectors.schema if field.name not in ("codes", "error")]
    schema = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in kept), "codes binary", "error long"])
    start = first_codebooks(vectors, column, key, parts, entries)
    if start is None:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    width, codebooks = start
    checkpoint_root(vectors.sparkSession)
    lloyd = Lloyd(vectors, column, key, width, codebooks)
    for step in range(rounds):
        if step:
            lloyd.move(write=step % CHECKPOINT_EVERY == 0)
        lloyd.update()
    lloyd.members.unpersist()
    codebooks = lloyd.codebooks
    place = [field.name for field in kept].index(column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = whole_vectors(batch.column(place), width)
            cut = cut_parts(whole, parts)
            found = [nearest(cut[:, part], codebooks[part]) for part in range(parts)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            batch = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error, pa.int64())], names=[*batch.schema.names, "codes", "error"])

    return vectors.select([F.col(f"`{field.name}`") for field in kept]).mapInArrow(encode, schema), codebooks


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings with their errors, the error of each label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(coded.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error"), "codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
