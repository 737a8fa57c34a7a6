"""Word-bigram language model held in compact tries, for scoring how usual a text is."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.llm.exchange import pack, packed_type, regroup, unpack
from tierbook.llm.tables import id_and_text, partitions, read_table
from tierbook.llm.words import mix, split_words, text_slices

_END = np.uint64(0xE0D0E0D0E0D0E0D1)
#: At most so many of the most frequent words are known to every task.
FREQUENT_WORDS = 65_536
#: Packed columns of a slice's words: distinct words with their times, and for each use its context and document.
_USES = {"word": np.uint64, "times": np.uint32, "context": np.uint32, "doc": np.uint16}
#: Packed columns of what a shard knows about a slice: sums for each document that has words there.
_SUMS = {"doc": np.uint16, "known": np.uint32, "base": np.float64, "score": np.float64}
#: Documents in a slice. The highest bit of a document's number says whether it is learned.
_SLICE = 2**15


def mapped(values: np.ndarray) -> np.ndarray:
    """A read-only copy in an unnamed temporary file that the system pages in and out; it vanishes with its last user."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A monotone sequence in about 2 + log2(largest / length) bits a value, with random access."""

    def __init__(self, values: np.ndarray) -> None:
        n, top = len(values), int(values[-1]) if len(values) else 0
        self.width = max(0, (top // max(n, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        unary = np.zeros(n + (top >> self.width) + 1, np.uint8)
        unary[(values >> np.uint64(self.width)).astype(np.int64) + np.arange(n)] = 1
        unary = np.pad(unary, (0, -len(unary) % 64))
        self.before = np.r_[0, np.cumsum(unary.reshape(-1, 64).sum(axis=1, dtype=np.int64))]
        self.high = mapped(np.packbits(unary).reshape(-1, 8))
        low = (values[:, None] >> np.arange(self.width, dtype=np.uint64)) & np.uint64(1)
        self.low = mapped(np.packbits(low.astype(np.uint8).ravel()))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Values at the given positions: the position of a value's set bit gives its high part."""
        block = np.searchsorted(self.before, at, "right") - 1
        seen = np.cumsum(np.unpackbits(self.high[block], axis=1), axis=1, dtype=np.uint8)
        inside = np.argmax(seen == (at - self.before[block] + 1)[:, None], axis=1)
        value = (block * 64 + inside - at) << self.width
        for bit in range(self.width):
            place = at * self.width + bit
            value |= ((self.low[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1).astype(np.int64) << bit
        return value


class Trie:
    """Words, and below each word the contexts it followed, with smoothed probabilities.

    Level one holds the sorted words with their counts. Monotone pointers in
    Elias-Fano form give each word's range of level two, where the contexts are
    sorted within their word, so a bigram is found by successor search among its
    word's own contexts. Level two keeps log10(c(context, word) + weight * p(word))
    on a 16-bit scale.
    """

    def __init__(self, word: np.ndarray, context: np.ndarray, known: np.ndarray, counts: np.ndarray, weight: float, total: int, types: int) -> None:
        """`word` and `context` are the learned bigrams; `known` (sorted) and `counts` the words counted elsewhere."""
        order = np.lexsort((context, word))
        word, context = word[order], context[order]
        new = np.r_[True, (word[1:] != word[:-1]) | (context[1:] != context[:-1])] if len(word) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        times = np.diff(np.r_[first, len(word)])
        word, context = word[first], context[first]
        nodes, begin = np.unique(word, return_index=True)
        begin = np.r_[begin, len(word)]
        self.words = mapped(nodes)
        own = np.add.reduceat(times, begin[:-1]) if len(nodes) else np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(known, nodes), max(len(known) - 1, 0))
        self.counts = mapped(np.where(known[at] == nodes, counts[at], own) if len(known) else own)
        self.pointers = EliasFano(begin)
        self.contexts = mapped(context)
        self.scale, self.floor = weight / (total + types + 1), np.log10(weight / (total + types + 1))
        value = np.log10(times + self.scale * (np.repeat(self.counts, np.diff(begin)) + 1))
        self.step = max(float(value.max(initial=0)) - self.floor, 1.0) / 65_535
        self.values = mapped(np.round((value - self.floor) / self.step).astype(np.uint16))

    def count(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Node number (-1: none) and count of each word."""
        if not len(self.words):
            return np.full(len(word), -1), np.zeros(len(word), np.int64)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        found = self.words[at] == word
        return np.where(found, at, -1), np.where(found, self.counts[at], 0)

    def find(self, node: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Position of each context below its node (-1: none), by successor search in the node's range."""
        place = np.full(len(node), -1)
        inner = np.flatnonzero(node >= 0)
        for at in np.array_split(inner, len(inner) // 100_000 + 1):
            if not len(at):
                continue
            nodes, back = np.unique(node[at], return_inverse=True)
            low, end = self.pointers[nodes][back], self.pointers[nodes + 1][back]
            high, wanted = end.copy(), context[at]
            while (busy := low < high).any():
                middle = (low + high) >> 1
                less = busy & (self.contexts[np.minimum(middle, len(self.contexts) - 1)] < wanted)
                low, high = np.where(less, middle + 1, low), np.where(busy & ~less, middle, high)
            hit = (low < end) & (self.contexts[np.minimum(low, len(self.contexts) - 1)] == wanted)
            place[at] = np.where(hit, low, -1)
        return place


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text with one end after them; the hash before each (the end stands for a start); the row."""
    words = split_words(text)
    rows = len(text)
    token = np.full(len(words.hashes) + rows, _END, np.uint64)
    token[np.arange(len(words.hashes)) + words.rows] = words.hashes
    row = np.repeat(np.arange(rows), np.diff(words.bounds) + 1)
    return token, np.r_[_END, token[:-1]] if rows else token, row


def _tally(packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(unpack(batch.column(1), np.uint64), unpack(batch.column(2), np.uint32)) for batch in packed]
    if not parts:
        return
    word, times = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(word)
    first = np.flatnonzero(np.r_[True, np.diff(word[order]) != 0])
    word, times = word[order][first], np.add.reduceat(times[order].astype(np.int64), first)
    yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "times": times})


def learned_counts(documents: DataFrame) -> DataFrame:
    """Count of every word (as a 64-bit hash; the end of a text is one) in the rows marked `learn`."""
    shards = partitions(documents.sparkSession)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            word, times = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
            yield pack((word % np.uint64(shards)).astype(np.int32), {"word": word, "times": times.astype(np.uint32)})

    packed = documents.where("learn").select("text").mapInArrow(scatter, packed_type(["word", "times"]))
    return regroup(packed).mapInArrow(_tally, "word long, times long")


def score_texts(documents: DataFrame, learn: str, weight: float = 1000.0) -> DataFrame:
    """Scores every text by a bigram model learned from the rows where the SQL condition `learn` holds.

    `documents` has doc_id and text; the condition may use only these. Tokens are
    words (ASCII capitals folded) and one end per text. A word's probability after
    its context is (c(context, word) + weight * p(word)) / (c(context) + weight)
    with p(word) = (c(word) + 1) / (N + V + 1), N tokens of V kinds learned.

    Returns doc_id, n_tokens, n_known (tokens that were learned), train_tokens,
    base_score (the sum of log10 p(word)) and score (the sum under the bigram
    model), one row per input row, repeated ids included. A null or empty text is
    only an end; rows with a null condition are not learned. Without learned rows
    every probability is that of an unknown word.

    Bigrams meet by word. The most frequent words are known everywhere, so their
    bigrams are dealt by word and context and no task holds all of one word. The
    sums of a slice's documents then return to where its ids are.
    """
    documents = id_and_text(documents).withColumn("learn", F.coalesce(F.expr(learn), F.lit(False)))
    shards = partitions(documents.sparkSession)
    words = learned_counts(documents).persist()
    total, types = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("times") * FREQUENT_WORDS >= total).toPandas()
    words.unpersist()
    known = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    known, counts = known[order], frequent["times"].to_numpy(np.int64)[order]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches):
            for at in range(0, len(batch), _SLICE):
                part = batch.slice(at, _SLICE)
                word, context, row = _tokens(part.column("text"))
                learned = part.column("learn").to_numpy(zero_copy_only=False).astype(np.int64)
                doc = (row | learned[row] * _SLICE).astype(np.uint16)
                place = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
                common = known[place] == word if len(known) else np.zeros(len(word), bool)
                shard = (np.where(common, mix(word + mix(context)), word) % np.uint64(shards)).astype(np.int32)
                order = np.lexsort((word, shard))
                word, context, doc, shard = word[order], context[order], doc[order], shard[order]
                first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (shard[1:] != shard[:-1])])
                runs = pack(shard[first], {"word": word[first], "times": np.diff(np.r_[first, len(word)]).astype(np.uint32)})
                uses = pack(shard, {"context": (context >> np.uint64(32)).astype(np.uint32), "doc": doc})
                none = pa.nulls(len(runs), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([runs["shard"], pa.array([number] * len(runs)), *runs.columns[1:], *uses.columns[1:], none, none], names=names)
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("doc_id"))
                tokens = pa.array([np.bincount(row, minlength=len(part))], pa.list_(pa.int64()))
                home = pa.array([number % shards], pa.int32())
                yield pa.RecordBatch.from_arrays([home, pa.array([number]), *[pa.nulls(1, pa.binary())] * len(_USES), ids, tokens], names=names)
                number += 1

    def answer(packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[np.ndarray]] = {name: [] for name in _USES}
        slices, ends = [], [0]
        for batch in packed:
            is_home = pc.is_valid(batch["ids"])
            at_home = batch.filter(is_home)
            if len(at_home):
                empty = [pa.nulls(len(at_home), pa.binary())] * len(_SUMS)
                yield pa.RecordBatch.from_arrays([at_home["shard"], at_home["slice"], *empty, at_home["ids"], at_home["tokens"]], names=summed)
            batch = batch.filter(pc.invert(is_home))
            for i in range(len(batch)):
                row = {name: np.frombuffer(batch[name][i].as_buffer(), kind) for name, kind in _USES.items()}
                docs, place = np.unique(row["doc"], return_inverse=True)
                parts["doc"].append(place + ends[-1])
                for name in ("word", "times", "context"):
                    parts[name].append(row[name].copy())
                slices.append((batch["slice"][i].as_py(), docs))
                ends.append(ends[-1] + len(docs))
        if not slices:
            return
        word, times, context, doc = (np.concatenate(parts.pop(name)) for name in _USES)
        word = np.repeat(word, times)
        taught = np.concatenate([docs for _, docs in slices])[doc] >= _SLICE
        trie = Trie(word[taught], context[taught], known, counts, weight, total, types)
        n = ends[-1]
        seen, plain, score = np.zeros(n), np.zeros(n), np.zeros(n)
        for at in range(0, len(word), 1_000_000):
            piece = slice(at, at + 1_000_000)
            node, times = trie.count(word[piece])
            times = _known_counts(word[piece], times, known, counts)
            place = trie.find(node, context[piece])
            unseen = trie.floor + np.log10(times + 1)
            joint = np.where(place >= 0, trie.floor + trie.step * trie.values[np.maximum(place, 0)], unseen) if len(trie.values) else unseen
            who = doc[piece]
            seen += np.bincount(who, times > 0, minlength=n)
            plain += np.bincount(who, np.log10((times + 1) / (total + types + 1)), minlength=n)
            # each word is the context of the next one, and the end that of the first
            score += np.bincount(who, joint - np.log10(times + weight), minlength=n)
        for at in range(0, len(slices), 1000):
            numbers, docs = zip(*slices[at : at + 1000], strict=True)
            cuts = list(zip(ends[at:], ends[at + 1 : at + 1001], strict=False))
            sums = [[seen[a:b].astype(np.uint32).tobytes() for a, b in cuts], [plain[a:b].tobytes() for a, b in cuts], [score[a:b].tobytes() for a, b in cuts]]
            columns = [pa.array([(d % _SLICE).astype(np.uint16).tobytes() for d in docs], pa.binary()), *(pa.array(x, pa.binary()) for x in sums)]
            none = pa.nulls(len(numbers), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([x % shards for x in numbers], pa.int32()), pa.array(numbers, pa.int64()), *columns, none, none], names=summed)

    def add_up(packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(packed)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        home, parts = (rows.filter(x).combine_chunks() for x in (pc.is_valid(rows["ids"]), pc.is_null(rows["ids"])))
        slices = home["slice"].to_numpy()
        sizes = pc.list_value_length(home["ids"]).to_numpy()
        begin, order = np.cumsum(sizes) - sizes, np.argsort(slices)
        at = order[np.searchsorted(slices, parts["slice"].to_numpy(), sorter=order)]
        doc, known_words, base, score = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in parts[name]]) for name, kind in _SUMS.items())
        who, n = np.repeat(begin[at], pc.binary_length(parts["doc"]).to_numpy() // 2) + doc, int(sizes.sum())
        sums = [np.bincount(who, x, minlength=n) for x in (known_words, base, score)]
        columns = [pc.list_flatten(home["ids"]), pc.list_flatten(home["tokens"]), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]
        yield from pa.table(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"]).combine_chunks().to_batches()

    names, summed = (["shard", "slice", *packed, "ids", "tokens"] for packed in (_USES, _SUMS))

    def types_of(packed: dict[str, type]) -> str:
        return ", ".join(["shard int, slice long", *(f"{name} binary" for name in packed), "ids array<long>, tokens array<long>"])

    sums = regroup(documents.mapInArrow(scatter, types_of(_USES))).mapInArrow(answer, types_of(_SUMS))
    scored = regroup(sums).mapInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def _known_counts(word: np.ndarray, times: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`times`, but the overall count for words that are known everywhere."""
    if not len(known):
        return times
    at = np.minimum(np.searchsorted(known, word), len(known) - 1)
    return np.where(known[at] == word, counts[at], times)


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them; the rest shows how well it carries over."""
    held_out = "crc32(cast(doc_id as string)) % 7 = 2"
    scores = score_texts(read_table(spark, folder, "documents"), learn=f"not ({held_out})")
    return scores.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
