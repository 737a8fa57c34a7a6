"""Packs encoded documents into windows of equal length, almost without padding.

Documents longer than a window fill whole windows first. What is left of each one
is packed by a plan: all short combinations of length classes that fill a window
are listed, and non-negative least squares decide how often each is repeated to
use up the histogram of lengths. Rounding leaves a few documents over; they fill
the gaps, cut where necessary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tierbook.llm.byte_pairs import ENCODED_BYTES, kept_pairs, read_definition
from tierbook.llm.tables import id_and_text, read_table
from tierbook.llm.words import text_slices

WINDOW = 1024
#: Length classes in a window, and pieces in a combination at most.
CLASSES, DEPTH = 64, 4
#: Tokens packed together by one plan.
PLANNED = 2_000_000
#: The id that closes every document.
END = 0


@cache
def combinations(classes: int = CLASSES, depth: int = DEPTH) -> np.ndarray:
    """How many pieces of each class (1 to `classes`) each way of filling a window takes: one column per way."""

    def ways(rest: int, largest: int, pieces: int) -> Iterator[list[int]]:
        if not rest:
            yield []
        elif pieces:
            for size in range(min(rest, largest), (rest - 1) // pieces, -1):
                for smaller in ways(rest - size, size, pieces - 1):
                    yield [size, *smaller]

    return np.array([np.bincount(way, minlength=classes + 1)[1:] for way in ways(classes, classes, depth)], float).T


def non_negative_solution(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least |ax - b|.

    One column after the other joins those in use, the most helpful first; columns
    whose repeats would turn negative leave again.
    """
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        gain = np.where(used, 0, a.T @ (b - a @ x))
        if gain.max(initial=0) <= 1e-6 * max(1, b.max(initial=0)):
            break
        used[gain.argmax()] = True
        while used.any():
            wanted = np.zeros(len(x))
            wanted[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            falling = used & (wanted <= 1e-9)
            if not falling.any():
                x = wanted
                break
            step = np.min(x[falling] / np.maximum(x[falling] - wanted[falling], 1e-12))
            x = np.maximum(x + min(1.0, step) * (wanted - x), 0)
            used &= ~(falling & (x <= 1e-9))
    return x


def _running(counts: np.ndarray) -> np.ndarray:
    """For runs of the given lengths laid end to end, the place of each element within its run."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def planned_windows(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces (by number) that the plan places whole, and their windows. Windows are numbered from 0.

    There are never more windows than all pieces together can fill.
    """
    grade = -(-sizes * CLASSES // window)
    ways = combinations()
    histogram = np.bincount(grade, minlength=CLASSES + 1)[1:]
    repeats = np.floor(non_negative_solution(ways, histogram.astype(float)) + 1e-6).astype(np.int64)
    while ((over := ways @ repeats > histogram)).any():  # rounding errors only
        repeats[np.flatnonzero((ways[over].sum(axis=0) > 0) & (repeats > 0))[0]] -= 1
    way = np.repeat(np.arange(len(repeats)), repeats)[: int(sizes.sum()) // window]
    slots = ways[:, way].astype(np.int64)  # pieces of each class (row) in each window (column)
    of_class, of_window = np.nonzero(slots)
    times = slots[of_class, of_window]
    of_class, of_window = np.repeat(of_class, times) + 1, np.repeat(of_window, times)
    order = np.lexsort((-sizes, grade))  # the largest of a class leave the smallest gaps
    first = np.searchsorted(grade[order], np.arange(CLASSES + 2))
    return order[first[of_class] + _running(np.bincount(of_class, minlength=CLASSES + 1))], of_window


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Places documents of the given lengths: document, start, length, sequence and offset of each piece.

    Every sequence is filled to `window`. What is left at the end goes into shorter
    sequences whose lengths are powers of two.
    """
    whole, rest = np.divmod(lengths, window)
    document = np.repeat(np.arange(len(lengths)), whole)
    full = np.stack([document, _running(whole) * window, np.full(len(document), window), np.arange(len(document)), np.zeros(len(document), np.int64)])

    document = np.flatnonzero(rest)
    sizes = rest[document]
    piece, sequence = planned_windows(sizes, window)
    order = np.argsort(sequence, kind="stable")
    piece, sequence = piece[order], sequence[order]
    filled = np.bincount(sequence, sizes[piece]).astype(np.int64) if len(piece) else np.zeros(0, np.int64)
    before = np.cumsum(sizes[piece]) - sizes[piece]
    offset = before - (np.cumsum(filled) - filled)[sequence]
    placed = np.stack([document[piece], (whole * window)[document[piece]], sizes[piece], sequence, offset])

    # the others form one run of tokens that fills the gaps, then new sequences
    left = np.setdiff1d(np.arange(len(sizes)), piece)
    tokens = int(sizes[left].sum())
    more, end = divmod(tokens - int((window - filled).sum()), window)
    room = np.r_[window - filled, np.full(more, window), [1 << bit for bit in reversed(range(end.bit_length())) if end >> bit & 1]].astype(np.int64)
    taken = np.r_[filled, np.zeros(len(room) - len(filled), np.int64)]
    piece_ends, room_ends = np.cumsum(sizes[left]), np.cumsum(room)
    cuts = np.unique(np.r_[0, piece_ends, room_ends])
    begin, length = cuts[:-1], np.diff(cuts)
    piece, sequence = np.searchsorted(piece_ends, begin, "right"), np.searchsorted(room_ends, begin, "right")
    start = begin - (piece_ends - sizes[left])[piece]
    offset = taken[sequence] + begin - (room_ends - room)[sequence]
    poured = np.stack([document[left[piece]], (whole * window)[document[left[piece]]] + start, length, sequence, offset])

    both = np.concatenate([placed, poured], axis=1)
    both[3] += full.shape[1]
    return tuple(np.concatenate([full, both], axis=1))


def pack_documents(documents: DataFrame, definition: str, window: int = WINDOW, checksums: bool = False) -> DataFrame:
    """Encodes all texts, closes each with the id 0 and packs them into sequences of `window` tokens (a power of two).

    Returns one row per piece: doc_id, start (tokens of the document before it),
    length, ids (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset within the sequence. With `checksums`, ids_crc32 replaces the ids, which
    then never leave their task. A null or empty text is a single closing id. Repeated
    rows are packed as documents of their own; other columns are ignored.

    Each task plans and packs some millions of tokens at a time, so nothing is
    shuffled, memory stays bounded, and a repeated task gives the same sequences.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"definition": definition})
    content, kind = ("ids_crc32", "long") if checksums else ("ids", "binary")

    def pieces(ids: np.ndarray, lengths: np.ndarray, owners: pa.Array, first: int) -> tuple[pa.RecordBatch, int]:
        document, start, length, sequence, offset = pack_lengths(lengths, window)
        at = (np.cumsum(lengths) - lengths)[document] + start
        data = memoryview(ids).cast("B")
        parts = (data[4 * a : 4 * b] for a, b in zip(at.tolist(), (at + length).tolist(), strict=True))
        packed = pa.array([zlib.crc32(part) for part in parts], pa.int64()) if checksums else pa.array(list(parts), pa.binary())
        columns = [owners.take(pa.array(document)), pa.array(start), pa.array(length), packed, pa.array(lengths[document]), pa.array(first + sequence), pa.array(offset)]
        names = ["doc_id", "start", "length", content, "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays(columns, names=names), first + int(sequence.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, waiting, tokens = kept_pairs(shared.value), [], 0
        sequence = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, ENCODED_BYTES):
            ids, bounds = pairs.encode(batch.column("text").to_pylist())
            closed = np.full(len(ids) + len(batch), END, "<u4")
            closed[np.arange(len(ids)) + np.repeat(np.arange(len(batch)), np.diff(bounds))] = ids
            waiting.append((closed, np.diff(bounds) + 1, batch.column("doc_id")))
            tokens += len(closed)
            if tokens >= PLANNED:
                packed, sequence = pieces(*_joined(waiting), sequence)
                yield packed
                waiting, tokens = [], 0
        if waiting:
            yield pieces(*_joined(waiting), sequence)[0]

    return id_and_text(documents).mapInArrow(pack, f"doc_id long, start long, length long, {content} {kind}, doc_tokens long, sequence_id long, offset long")


def _joined(waiting: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    ids, lengths, owners = zip(*waiting, strict=True)
    return np.concatenate(ids), np.concatenate(lengths), pa.concat_arrays(owners)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every part of each document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(read_table(spark, folder, "documents"), read_definition(), checksums=True)
