"""Benchmark items that turn up in training documents, also edited, by rare word pairs and local alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierbook.llm.exchange import Sieve
from tierbook.llm.tables import read_table, stored
from tierbook.llm.words import PLAIN, Words, has_code, shingles, split_words, text_slices

SEED_WORDS = 2
#: However short an item, this many of its words (or all of them) must match, edits deducted.
LEAST_MATCH = 4
_SPARE = 8
#: Stretches of documents are cut at this many times the longest item, so no row carries a long text.
_SPAN = 4


def _short(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(33)).astype(np.int32)


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch.column("text"), PLAIN)
        bounds = pa.array(words.bounds.astype(np.int32))
        seeds = pa.ListArray.from_arrays(bounds, pa.array(shingles(words, SEED_WORDS).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.ListArray.from_arrays(bounds, pa.array(_short(words))), seeds], names=["item_id", "item", "seeds"])


def best_alignments(texts: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman over many pairs at once: best score and its end in the text.

    A matching word scores 1; a replaced, missing or additional word costs 1.
    """
    width, height = max(map(len, texts)), max(map(len, items))
    text, item = np.full((len(texts), width), -1, np.int32), np.full((len(items), height), -2, np.int32)
    for i, (a, b) in enumerate(zip(texts, items, strict=True)):
        text[i, : len(a)], item[i, : len(b)] = a, b
    slope = np.arange(width, dtype=np.int32)
    row = np.zeros((len(texts), width + 1), np.int32)
    best, end = np.zeros(len(texts), np.int32), np.zeros(len(texts), np.int64)
    for j in range(height):
        now = np.maximum(row[:, :-1] + np.where(text == item[:, j : j + 1], 1, -1).astype(np.int32), row[:, 1:] - 1)
        now = np.maximum(np.maximum.accumulate(np.maximum(now, 0) + slope, axis=1) - slope, 0)
        peak = now.argmax(axis=1)
        value = now[np.arange(len(texts)), peak]
        end, best = np.where(value > best, peak + 1, end), np.maximum(best, value)
        row[:, 1:] = now
    return best, end


def least_match(length: np.ndarray, least_score: float) -> np.ndarray:
    """The lowest score, in words, that counts for items of the given lengths."""
    return np.maximum(np.ceil(length * least_score - 1e-9), np.minimum(length, LEAST_MATCH))


def _can_reach(batch: pa.RecordBatch, least_score: float) -> np.ndarray:
    """Rows whose item has enough of its words in the text, in whatever order: no alignment scores higher than that."""
    items, texts = batch.column("item"), batch.column("words")
    lengths, widths = (pc.list_value_length(column).to_numpy() for column in (items, texts))
    item_row, text_row = (np.repeat(np.arange(len(batch)) << 32, n) for n in (lengths, widths))
    held = np.isin(item_row + pc.list_flatten(items).to_numpy(), text_row + pc.list_flatten(texts).to_numpy())
    return np.bincount(item_row[held] >> 32, minlength=len(batch)) >= least_match(lengths, least_score)


def _align(batches: Iterator[pa.RecordBatch], least_score: float) -> Iterator[pa.RecordBatch]:
    for whole in (batch.slice(at, 2048) for batch in batches for at in range(0, len(batch), 2048)):
        whole = whole.filter(pa.array(_can_reach(whole, least_score)))
        # texts of similar length are aligned together
        whole = whole.take(pa.array(np.argsort(pc.list_value_length(whole.column("words")).to_numpy(), kind="stable")))
        for at in range(0, len(whole), 512):
            batch = whole.slice(at, 512)
            low, high, first = (batch.column(name).to_numpy() for name in ("low", "high", "first_word"))
            texts, items, begins = [], [], []
            for i in range(len(batch)):
                words, item = (batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in ("words", "item"))
                begins.append(max(0, int(low[i]) - int(first[i]) - _SPARE))
                texts.append(words[begins[-1] : int(high[i]) - int(first[i]) + len(item) + _SPARE])
                items.append(item)
            score, end = best_alignments(texts, items)
            _, start = best_alignments([t[:e][::-1] for t, e in zip(texts, end, strict=True)], [x[::-1] for x in items])
            begin = np.array(begins) + first
            length = np.array([len(x) for x in items])
            aligned = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(score / length), pa.array(begin + end - start), pa.array(begin + end)],
                names=["doc_id", "item_id", "score", "start_word", "end_word"],
            )
            yield aligned.filter(pa.array(score >= least_match(length, least_score)))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents that contain a benchmark item, whole or edited.

    `documents` has doc_id and text, `benchmark` item_id and text. Words are runs
    of letters and digits, in lower case. Returns doc_id, item_id, score,
    start_word, end_word: the best local alignment of the item in the document,
    its score divided by the item's words, for scores of at least `least_score`.
    At least four words, or all of a shorter item, must match after deducting edits.
    Of several places with the highest score one is given, the same in every run.

    An alignment that scores s leaves at least s - 1 of the item's word pairs
    unchanged. So it is enough to look up an item's rarest pairs, as many as leave
    s - 2 others: nothing is missed, and common pairs are hardly ever looked up.
    Items of a single word and texts without words (or null) match nothing;
    repeated rows of an id count as one document.
    """
    text = F.lower(F.col("text").cast("string")).alias("text")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text)
    items = stored(benchmark.mapInArrow(_items, "item_id long, item array<int>, seeds array<long>"), "items")
    seeds = items.select("item_id", F.size("item").alias("length"), F.posexplode("seeds").alias("place", "seed")).where(F.col("seed") != -1)
    pair_sieve = Sieve(seeds.select("seed").distinct())

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes = shingles(split_words(batch.column("text"), PLAIN), SEED_WORDS)
            seed, times = np.unique(codes[pair_sieve(codes) & has_code(codes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(times)], names=["seed", "times"])

    times = documents.select("text").mapInArrow(count_pairs, "seed long, times long").groupBy("seed").agg(F.sum("times").alias("times"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.coalesce("times", F.lit(0)), "seed", "place"))
    needed = F.greatest(F.ceil(F.col("length") * least_score - 1e-9), F.least("length", F.lit(LEAST_MATCH)))
    seeds = stored(seeds.join(times, "seed", "left").withColumn("rank", rank).where(F.col("rank") <= F.col("length") - needed + 1), "seeds")
    seed_sieve = Sieve(seeds.where("times > 0").select("seed").distinct())
    longest = items.agg(F.coalesce(F.max(F.size("item")), F.lit(0))).first()[0] + _SPARE

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of documents around seeds, wide enough for any item."""
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), PLAIN)
            codes, rows = shingles(words, SEED_WORDS), words.rows
            at = np.flatnonzero(seed_sieve(codes) & has_code(codes))
            if not len(at):
                continue
            row = rows[at]
            new = np.flatnonzero(np.r_[True, (np.diff(at) > 2 * longest) | (np.diff(row) != 0) | (np.diff(at // (_SPAN * longest)) != 0)])
            last = np.r_[new[1:], len(at)] - 1
            begin = np.maximum(at[new] - longest, words.bounds[row[new]])
            end = np.minimum(at[last] + longest, words.bounds[row[new] + 1])
            lengths = end - begin
            bounds = np.r_[0, np.cumsum(lengths)]
            inner = np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], lengths)
            cuts = pa.array(np.r_[new, len(at)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row[new])),
                    pa.array(begin - words.bounds[row[new]]),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(_short(words)[inner])),
                    pa.ListArray.from_arrays(cuts, pa.array(codes[at].view(np.int64))),
                    pa.ListArray.from_arrays(cuts, pa.array(at - words.bounds[row])),
                ],
                names=["doc_id", "first_word", "words", "seeds", "places"],
            )

    found = documents.mapInArrow(regions, "doc_id long, first_word long, words array<int>, seeds array<long>, places array<long>")
    hits = found.select("doc_id", "first_word", "words", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
    hits = hits.select("doc_id", "first_word", "words", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at"))
    start = F.col("at") - F.col("place")
    pairs = hits.join(seeds, "seed").groupBy("doc_id", "first_word", "item_id").agg(F.min(start).alias("low"), F.max(start).alias("high"), F.first("words").alias("words"))
    pairs = pairs.join(items.select("item_id", "item"), "item_id")
    aligned = pairs.mapInArrow(lambda batches: _align(batches, least_score), "doc_id long, item_id long, score double, start_word long, end_word long")
    best = aligned.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "start_word", "end_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.*")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the place and how closely it matches."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item. Rows without an id stay."""
    leaked = stored(benchmark_leaks(documents, benchmark).select("doc_id").where("doc_id is not null").distinct(), "leaked")
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)
