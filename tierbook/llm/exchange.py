"""Packed shuffles: arrays of hashed keys travel as one binary row per slice and partition.

Tens of millions of small keyed records cost Spark far less as a few packed rows.
Every operator that has to bring equal hashes together uses this module; Spark
still partitions, moves and, after a lost executor, recomputes the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.llm.tables import partitions
from tierbook.llm.words import mix


def packed_type(names: list[str]) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in names)])


def pack(shard: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each shard that occurs, holding its part of every column."""
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else np.zeros(0, np.int64)
    cuts = np.r_[first, len(shard)]
    arrays = [pa.array(shard[first].astype(np.int32))]
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        offsets = (cuts * values.itemsize).astype(np.int32)
        arrays.append(pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(arrays, names=["shard", *columns])


def unpack(column: pa.Array, dtype: type) -> np.ndarray:
    """The packed rows of a binary column as one array."""
    if not len(column):
        return np.zeros(0, dtype)
    wide = pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].copy().view(dtype)


def regroup(packed: DataFrame) -> DataFrame:
    """Brings the rows of each shard to the partition of that number."""
    return packed.repartitionById(partitions(packed.sparkSession), F.col("shard"))


def star_links(packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links the holders of each key to one of them; see `linked_by_key`."""
    parts = [[unpack(batch.column(i), t) for i, t in ((1, np.uint64), (2, np.int64), (3, np.int32), (4, np.uint8))] for batch in packed]
    if not parts:
        return
    key, owner, place, done = (np.concatenate(x) for x in zip(*parts, strict=True))
    # links made inside a slice carry their partner in the next entry
    inner = np.flatnonzero(done == 1)
    yield _links(key[inner], owner[inner], place[inner], owner[inner + 1], place[inner + 1])
    outer = np.flatnonzero(done == 0)
    _, member, head = _stars(key[outer], owner[outer], place[outer])
    member, head = outer[member], outer[head]
    for at in range(0, len(member), 500_000):
        m, h = member[at : at + 500_000], head[at : at + 500_000]
        yield _links(key[m], owner[m], place[m], owner[h], place[h])


def _links(key: np.ndarray, owner: np.ndarray, place: np.ndarray, head: np.ndarray, head_place: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (key.view(np.int64), owner, place, head, head_place)], names=["key", "owner", "place", "head", "head_place"]
    )


def _stars(key: np.ndarray, owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indexes of one head per key, and of each further owner's first entry with the key's head."""
    order = np.lexsort((place, owner, key))
    k, o = key[order], owner[order]
    new = np.r_[True, k[1:] != k[:-1]] if len(k) else np.zeros(0, bool)
    heads = np.flatnonzero(new)
    head = np.repeat(heads, np.diff(np.r_[heads, len(k)]))
    member = np.flatnonzero(~new & (o != o[head]) & np.r_[True, (o[1:] != o[:-1])]) if len(k) else heads
    return order[heads], order[member], order[head[member]]


def linked_by_key(documents: DataFrame, keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]], cut: Callable) -> DataFrame:
    """Links owners that share a key, in stars instead of all pairs.

    `keys` maps a slice of documents to arrays (key, owner, place). Owners in one
    slice are linked to a local head first and only the head travels on, so a key
    that a third of all documents share reaches the shuffle once per slice.
    Returns key, owner, place, head, head_place; following the links joins all
    owners of a key.
    """
    shards = partitions(documents.sparkSession)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            key, owner, place = keys(batch)
            heads, member, head = _stars(key, owner, place)
            inner = np.empty(2 * len(member), np.int64)
            inner[0::2], inner[1::2] = member, head
            take = np.r_[heads, inner]
            done = np.r_[np.zeros(len(heads), np.uint8), np.tile(np.array([1, 2], np.uint8), len(member))]
            # a finished pair may go anywhere: dealt by its member, it burdens no single partition
            spread = np.r_[key[heads], np.repeat(mix(owner[member].view(np.uint64)), 2)]
            yield pack((spread % np.uint64(shards)).astype(np.int32), {"key": key[take], "owner": owner[take], "place": place[take], "done": done})

    packed = documents.mapInArrow(scatter, packed_type(["key", "owner", "place", "done"]))
    return regroup(packed).mapInArrow(star_links, "key long, owner long, place int, head long, head_place int")


def _pairs(group: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index pairs (later, earlier) inside runs of equal `group`, and which entries lie in runs of more than `limit`.

    Up to `limit` entries are paired each with each, more of them with the first.
    """
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)])
    sizes = np.diff(np.r_[first, len(group)])
    start, large = np.repeat(first, sizes), np.repeat(sizes > limit, sizes)
    at = np.arange(len(group))
    later = [np.flatnonzero(large & (at > start))]
    earlier = [start[later[0]]]
    for step in range(1, min(limit, int(sizes.max(initial=1)))):
        later.append(np.flatnonzero(~large & (at - step >= start)))
        earlier.append(later[-1] - step)
    return np.concatenate(later), np.concatenate(earlier), large


def pair_links(packed: Iterator[pa.RecordBatch], limit: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Links the holders of each key with each other; see `paired_by_key`."""
    types = (np.uint64, np.int64, np.int32, np.uint16, np.uint16)
    parts = [[unpack(batch.column(i + 1), t) for i, t in enumerate(types)] for batch in packed]
    if not parts:
        return
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
    del parts
    order = np.argsort(columns[0])
    same = columns[0][order[1:]] == columns[0][order[:-1]]
    order = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
    columns = [x[order] for x in columns]
    order = np.lexsort((columns[2], columns[1], columns[0]))
    key, owner, place, before, after = (x[order] for x in columns)
    once = np.r_[True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])][: len(key)]
    key, owner, place, before, after = (x[once] for x in (key, owner, place, before, after))

    later, earlier, large = _pairs(key, limit)
    # the lowest bit is set for links by the key alone, so that of equal links the one with context comes first
    found, rest = [(later * len(key) + earlier) * 2 + 1], np.flatnonzero(large)
    both = before.astype(np.uint64) << np.uint64(16) | after
    crowded = np.zeros(len(key), bool)
    for context in (before, after, both):
        if context is both:
            rest = np.flatnonzero(crowded)
        # the order by owner stays inside each part, so a part's first holder is the same for all its keys
        part = rest[np.lexsort((context[rest], key[rest]))]
        later, earlier, large = _pairs(mix(key[part] + mix(context[part].astype(np.uint64) + np.uint64(1))), limit)
        crowded[part[large]] = True
        found.append((part[later] * len(key) + part[earlier]) * 2 + large[later])
    links = np.sort(np.concatenate(found))
    links = links[np.r_[True, links[1:] >> 1 != links[:-1] >> 1][: len(links)]]
    later, earlier = np.divmod(links >> 1, max(1, len(key)))
    sure = ((links & 1 == 0) | (key[later] >> np.uint64(63) == 1)).astype(np.uint8)
    for at in range(0, len(later), 500_000):
        m, h = later[at : at + 500_000], earlier[at : at + 500_000]
        shard = mix(owner[m].view(np.uint64) + mix(owner[h].view(np.uint64))) % np.uint64(shards)
        yield pack(shard.astype(np.int32), {"owner": owner[m], "head": owner[h], "place": place[m], "head_place": place[h], "sure": sure[at : at + 500_000]})


def pair_places(packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each pair of owners, with the places of all keys that link them."""
    parts = [[unpack(batch.column(i + 1), t) for i, t in enumerate((np.int64, np.int64, np.int32, np.int32, np.uint8))] for batch in packed]
    if not parts:
        return
    owner, head, place, head_place, sure = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((place, head, owner))
    owner, head, place, head_place, sure = (x[order] for x in (owner, head, place, head_place, sure))
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (head[1:] != head[:-1])][: len(owner)])
    cuts = np.r_[first, len(owner)]
    sure = np.maximum.reduceat(sure, first) == 1 if len(first) else sure == 1
    for at in range(0, len(first), 50_000):
        f, c = first[at : at + 50_000], cuts[at : at + 50_001]
        lists = [pa.ListArray.from_arrays(pa.array((c - c[0]).astype(np.int32)), pa.array(x[c[0] : c[-1]])) for x in (place, head_place)]
        yield pa.RecordBatch.from_arrays([pa.array(owner[f]), pa.array(head[f]), *lists, pa.array(sure[at : at + 50_000])], names=["owner", "head", "places", "head_places", "sure"])


def paired_by_key(documents: DataFrame, keys: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]], cut: Callable, limit: int) -> DataFrame:
    """Links every two owners that share a key; a key of more than `limit` owners is divided by context.

    `keys` maps a slice of documents to arrays (key, owner, place, before, after),
    the last two being 16-bit codes of what stands around the key. Owners of a very
    common key are linked to the first of them, and those among them with equal
    surroundings on either side or on both with each other, or, if these are again
    more than `limit`, to the first of those. So the links grow with the owners.
    Returns one row per linked pair: owner, head (the smaller one), and the places of
    their common keys in both as lists. `sure` tells pairs that have more in common than
    single short keys: a key with its highest bit set, or a common key and its surroundings.
    """
    shards = partitions(documents.sparkSession)
    names = ["key", "owner", "place", "before", "after"]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            columns = dict(zip(names, keys(batch), strict=True))
            yield pack((columns["key"] % np.uint64(shards)).astype(np.int32), columns)

    packed = documents.mapInArrow(scatter, packed_type(names))
    links = regroup(packed).mapInArrow(lambda batches: pair_links(batches, limit, shards), packed_type(["owner", "head", "place", "head_place", "sure"]))
    return regroup(links).mapInArrow(pair_places, "owner long, head long, places array<int>, head_places array<int>, sure boolean")


class Sieve:
    """A Bloom filter of fixed size: lets through every listed key and few others, whatever their number."""

    BITS = 24

    def __init__(self, keys: DataFrame) -> None:
        """`keys` has one column of hashed long values. At most 2^24 bits (2 MB) reach the driver and each task."""
        key = F.col(keys.columns[0])
        slot = F.explode(F.array(*(F.shiftrightunsigned(key, i * self.BITS).bitwiseAND(2**self.BITS - 1) for i in range(2))))
        bit = F.expr("shiftleft(1L, cast(slot & 31 as int))")
        words = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
        self.words = np.zeros(2**self.BITS // 32, np.uint32)
        self.words[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        keys, passed = keys.view(np.uint64), np.ones(len(keys), bool)
        for i in range(2):
            slot = (keys >> np.uint64(i * self.BITS)) & np.uint64(2**self.BITS - 1)
            passed &= (self.words[(slot >> np.uint64(5)).astype(np.int64)] >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
        return passed
