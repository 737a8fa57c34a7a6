"""Documents whose word shingles overlap strongly, by partition-and-enumerate signatures."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.llm.components import connected_components
from tierbook.llm.exchange import Sieve, linked_by_key
from tierbook.llm.tables import id_and_text, read_table, stored
from tierbook.llm.words import has_code, mix, shingles, split_words, text_slices

_SCHEMES = 6
#: Bits of a set's parity map: each shingle flips one of them.
BITMAP = 2048
GROWTH = 14
#: Of how many of its smallest signatures a set tells the others, so that a pair is reported once.
TOLD = 16
#: Members of a signature group that are compared in one task; larger groups are cut into blocks.
BLOCK = 16_384
#: Signatures take several times the room of the texts, so they are shuffled in this many shares, one after another.
SHARES = 2


class Sets:
    """The distinct shingles of each text of a slice, and one 64-bit identity per set."""

    def __init__(self, text: pa.Array, size: int) -> None:
        words = split_words(text)
        codes, rows = shingles(words, size, short=True), words.rows
        keep = has_code(codes)
        codes, rows = codes[keep], rows[keep]
        order = np.lexsort((codes, rows))
        codes, rows = codes[order], rows[order]
        new = np.r_[True, (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])] if len(codes) else np.zeros(0, bool)
        self.codes, self.rows = codes[new], rows[new]
        self.sizes = np.bincount(self.rows, minlength=len(text))
        self.bounds = np.r_[0, np.cumsum(self.sizes)]
        identity = np.zeros(len(text), np.uint64)
        np.add.at(identity, self.rows, mix(self.codes))
        self.identity = mix(identity).view(np.int64)


def size_bands(similarity: int) -> np.ndarray:
    """Smallest set size of each band. Sets in the first band must be equal to be similar.

    Low similarities allow many differences; narrow bands keep them few enough for parts to be filled.
    """
    growth = 17 if similarity >= 85 else GROWTH
    first = (100 + similarity) // (2 * (100 - similarity)) + 1
    bounds = [1, first]
    while bounds[-1] < 2**40:
        bounds.append(bounds[-1] * growth // 10 + 1)
    return np.array(bounds)


def part_signatures(sets: Sets, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures (value, row): two different sets that are similar enough share at least one.

    Sets up to size r that reach the similarity differ in at most
    k = 2r(100 - s) / (100 + s) shingles. The shingle domain is dealt into groups
    of three parts, more groups than k / 2, so one group has at most one
    difference and two of its parts agree: each pair of parts is a signature.
    A set joins its own size band and every later one that a similar set can lie in. Empty
    pairs carry no signature; a set with too few well-filled groups to be sure
    of a filled common pair repeats with another dealing, and after the last one
    takes a signature that all such sets of its band share.
    """
    bands = size_bands(similarity)
    own = np.searchsorted(bands, sets.sizes, "right") - 1
    found, holders = [], []
    for step in count():
        band = own + step
        active = (sets.sizes > 0) & (band > 0)
        if step:
            active &= sets.sizes * 100 >= similarity * bands[band]
            if not active.any():
                break
        largest = bands[band + 1] - 1
        differ = 2 * largest * (100 - similarity) // (100 + similarity)
        needed = differ // 2 + 1
        groups = needed + needed // 8
        for scheme in range(_SCHEMES):
            rows = np.flatnonzero(active)
            if not len(rows):
                break
            at = np.zeros(len(active), np.int64)
            at[rows] = np.r_[0, np.cumsum(groups[rows])[:-1]]
            chosen = active[sets.rows]
            codes, holder = sets.codes[chosen], sets.rows[chosen]
            dealt = mix(codes + np.uint64(scheme + 1))
            part = ((dealt >> np.uint64(16)) % (3 * groups[holder]).astype(np.uint64)).astype(np.int64)
            parts = np.zeros(3 * int(groups[rows].sum()), np.uint64)
            np.add.at(parts, 3 * at[holder] + part, dealt)
            parts = parts.reshape(-1, 3)
            filled = parts != 0
            group_row = np.repeat(rows, groups[rows])
            group = np.arange(len(group_row)) - at[group_row]
            salt = mix((band[group_row] * _SCHEMES + scheme).astype(np.uint64) << np.uint64(40) | group.astype(np.uint64))
            sound = np.bincount(group_row, weights=filled.sum(axis=1) >= 2, minlength=len(active))
            for left_out in range(3):
                a, b = (left_out + 1) % 3, (left_out + 2) % 3
                some = filled[:, a] | filled[:, b]
                found.append(mix(mix(parts[some, a] + salt[some]) + parts[some, b] + np.uint64(left_out)))
                holders.append(group_row[some])
            active = active & (sound < needed)
        rows = np.flatnonzero(active)
        found.append(mix(band[rows].astype(np.uint64)))
        holders.append(rows)
    return np.concatenate(found), np.concatenate(holders)


def _candidates(documents: DataFrame, size: int, similarity: int, share: int) -> DataFrame:
    """Links key, owner, head between set identities that share a signature of this share, with the size of both."""

    def keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sets = Sets(batch.column("text"), size)
        value, row = part_signatures(sets, similarity)
        # the high bits: the low ones choose the partition
        chosen = (value >> np.uint64(32)) % np.uint64(SHARES) == share
        value, row = value[chosen], row[chosen]
        return value, sets.identity[row], sets.sizes[row].astype(np.int32)

    links = linked_by_key(documents.select("text"), keys, text_slices)
    return links.selectExpr("key", "owner", "place owner_size", "head", "head_place head_size")


def _all_candidates(documents: DataFrame, size: int, similarity: int) -> DataFrame:
    """The candidates of every share. Each share's shuffle files are gone before the next one writes its own."""
    return reduce(DataFrame.union, [stored(_candidates(documents, size, similarity, share), "signatures") for share in range(SHARES)])


def _sizes_fit(one: str, other: str, similarity: int) -> Column:
    return F.least(one, other) * 100 >= F.greatest(one, other) * similarity


def _identities(documents: DataFrame, size: int) -> DataFrame:
    """Per document its set's identity and size."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = Sets(batch.column("text"), size)
            columns = [batch.column("doc_id"), pa.array(sets.sizes.astype(np.int64)), pa.array(sets.identity)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "identity"])

    return documents.mapInArrow(identify, "doc_id long, n_shingles long, identity long")


def _wanted_sets(documents: DataFrame, size: int, wanted: Sieve) -> DataFrame:
    """The sets whose identities `wanted` asks for, once each, with their parity maps."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = Sets(batch.column("text"), size)
            _, first = np.unique(sets.identity, return_index=True)
            chosen = np.zeros(len(batch), bool)
            chosen[first] = True
            chosen &= wanted(sets.identity) & (sets.sizes > 0)
            keep = chosen[sets.rows]
            bounds = np.r_[0, np.cumsum(sets.sizes[chosen])].astype(np.int32)
            members = pa.ListArray.from_arrays(pa.array(bounds), pa.array(sets.codes[keep].view(np.int64)))
            row = np.cumsum(chosen) - 1
            place = row[sets.rows[keep]] * BITMAP + (sets.codes[keep] % np.uint64(BITMAP)).astype(np.int64)
            marks = np.bincount(place, minlength=int(chosen.sum()) * BITMAP).reshape(-1, BITMAP) % 2 == 1
            bits = pa.array([map_.tobytes() for map_ in np.packbits(marks, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(sets.identity[chosen]), members, bits], names=["identity", "members", "bits"])

    found = documents.select("text").mapInArrow(describe, "identity long, members array<long>, bits binary")
    return found.groupBy("identity").agg(F.first("members").alias("members"), F.first("bits").alias("bits"))


def _similar(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of set identities whose sets really reach the similarity."""
    left = sets.select(F.col("identity").alias("a"), F.col("members").alias("left_members"))
    right = sets.select(F.col("identity").alias("b"), F.col("members").alias("right_members"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("left_members", "right_members"))
    total = F.size("left_members") + F.size("right_members")
    return both.where(common * 100 >= (total - common) * similarity).select("a", "b")


def _across_labels(members: DataFrame, similarity: int, block: int = BLOCK) -> DataFrame:
    """Pairs of a group's members in different components whose parity maps allow the similarity.

    Shingles that two sets have in common flip the same bits in both maps, so the
    maps differ in at most as many bits as the sets in shingles: no similar pair is
    lost. Only shingles that differ can hide each other, which few of them do.
    `members` has the number of members of each group as `n`. A group of more than
    `block` is cut into parts, and every two parts meet in a task of their own; only
    pairs that pass leave it.
    A pair that meets under several signatures is left to the smallest one, as far
    as the `told` signatures of both members show it: the smallest signature that
    they share always reports them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in chain(batches, [None]):
            if batch is None and rest is None:
                return
            rows = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            cell = rows["cell"].to_numpy()
            whole = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            rest = rows.slice(whole)
            if whole:
                yield pairs(cell[:whole], rows.slice(0, whole).combine_chunks())

    def pairs(cell: np.ndarray, rows: pa.Table) -> pa.RecordBatch:
        key, second = rows["key"].to_numpy(), rows["second"].to_numpy(zero_copy_only=False)
        node, label, size = (rows[name].to_numpy().astype(np.int64) for name in ("node", "label", "size"))
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(key), -1)
        told = np.full((len(key), TOLD), np.iinfo(np.int64).max)
        counts = pc.list_value_length(rows["told"]).to_numpy()
        told[np.arange(TOLD) < counts[:, None]] = pc.list_flatten(rows["told"]).to_numpy()
        cuts = np.r_[np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]), len(cell)]
        found = [np.zeros((2, 0), np.int64)]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            # two parts of a group: the first against the second; a whole part: all against all
            middle = begin + int(np.count_nonzero(~second[begin:end]))
            last, start = (middle, middle) if middle < end else (end, begin)
            step = max(1, 50_000 // (end - start))
            for at in range(begin, last, step):
                one, other = slice(at, min(at + step, last)), slice(start, end)
                differ = np.bitwise_count(bits[one, None] ^ bits[None, other]).sum(axis=2, dtype=np.int64)
                near = differ * (100 + similarity) <= (size[one, None] + size[None, other]) * (100 - similarity)
                apart = np.less if start == begin else np.not_equal  # once per pair
                a, b = np.nonzero(near & apart(label[one, None], label[None, other]))
                a, b = at + a, start + b
                for i in range(TOLD):
                    earlier = told[a, i] < key[a]
                    found.append(np.stack([node[a[~earlier]], node[b[~earlier]]]))
                    a, b = a[earlier], b[earlier]
                    alone = (told[a, i, None] != told[b]).all(axis=1)
                    a, b = a[alone], b[alone]
                found.append(np.stack([node[a], node[b]]))
        a, b = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    parts = F.ceil(F.col("n") / block)
    own = F.pmod(F.xxhash64("node"), parts)
    placed = members.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))})
    cell = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    placed = placed.select(cell, (F.col("own") > F.col("other")).alias("second"), "key", "node", "label", "size", "bits", "told")
    grouped = placed.repartition("cell").sortWithinPartitions("cell", "second")
    return grouped.mapInArrow(compare, "a long, b long").distinct()


def jaccard_components(documents: DataFrame, size: int = 4, similarity: int = 85) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of at least `similarity` percent.

    `documents` has doc_id and text; other columns are ignored. A set holds the
    distinct `size`-word shingles, ASCII capitals folded; shorter texts count as
    one shingle of all their words; texts without words (or null) link with
    nothing. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links) with one row per input row. Rows with a null id take part,
    but their id never names a group; an empty table gives an empty result.

    Equal sets count once. Signature groups are first linked as stars. Where a
    group still spans several components, its members in different components are
    compared too, so no link between different texts is lost.
    """
    documents = id_and_text(documents)
    candidates = _all_candidates(documents, size, similarity)
    sets = stored(_wanted_sets(documents, size, Sieve(candidates.select("owner").union(candidates.select("head")))), "sets")
    stars = candidates.where(_sizes_fit("owner_size", "head_size", similarity)).select(F.col("owner").alias("a"), F.col("head").alias("b")).distinct()
    links = stored(_similar(stars, sets, similarity), "links")
    labels = stored(connected_components(links), "labels")

    owners, heads = (candidates.select("key", F.col(name).alias("node"), F.col(f"{name}_size").alias("size")) for name in ("owner", "head"))
    members = owners.union(heads).distinct().join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    split = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")).where("low != high").select("key", "n")
    open_members = stored(members.join(split, "key"), "members")
    told = open_members.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("key")), 1, TOLD).alias("told"))
    open_members = open_members.join(told, "node").join(sets.select(F.col("identity").alias("node"), "bits"), "node")
    more = stored(_similar(_across_labels(open_members, similarity), sets, similarity), "links")
    if not more.isEmpty():
        labels = stored(connected_components(links.union(more)), "labels")

    nodes = stored(_identities(documents, size), "identities").join(labels.withColumnRenamed("node", "identity"), "identity", "left")
    nodes = nodes.withColumn("label", F.coalesce("label", "identity"))
    lowest = nodes.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    return nodes.join(lowest, "label", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shingle count and the group of near copies it belongs to."""
    return jaccard_components(read_table(spark, folder, "documents"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies of one with a smaller id (five-word shingles, similarity 0.8).

    Repeated rows of one id are the same document and stay or go together; rows
    without an id stay.
    """
    groups = jaccard_components(documents, size=5, similarity=80)
    copies = stored(groups.where("component_id < doc_id").select("doc_id").distinct(), "copies")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
