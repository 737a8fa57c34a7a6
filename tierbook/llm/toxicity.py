"""Toxicity by multiple-instance learning: labels of documents teach a score of sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.llm.tables import id_and_text, read_table
from tierbook.llm.words import PLAIN, has_code, mix, shingles, split_words, text_slices

SLOTS = 2**18
#: The model is fitted on at most so many labelled documents, taken by hash.
FITTED = 4_000
LOOKS = 6
#: Lengths in bytes of the word beginnings that are features beside whole words.
BEGINNINGS = [4, 5, 6, 7]
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def sentence_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash slots of all words and of their beginnings, the sentence of each slot, and the document of each sentence.

    Beginnings of a few bytes carry over to inflected forms. Slot 0 stands for none and is left out.
    """
    words = split_words(text, PLAIN)
    rows = words.rows
    part = np.cumsum(_ENDS[words.data])[words.starts] if len(rows) else rows
    new = np.r_[True, (part[1:] != part[:-1]) | (rows[1:] != rows[:-1])] if len(rows) else np.zeros(0, bool)
    slots, lengths = np.zeros((len(rows), 1 + len(BEGINNINGS)), np.int64), words.ends - words.starts
    slots[:, 0] = words.hashes % np.uint64(SLOTS)
    total, factor = np.zeros(len(rows), np.uint64), np.ones(1, np.uint64)
    for i in range(max(BEGINNINGS)):
        at = np.minimum(words.starts + i, len(words.data) - 1)
        total, factor = total + PLAIN[words.data[at]] * factor, factor * np.uint64(0x9E3779B97F4A7C15)
        if i + 1 in BEGINNINGS:
            slots[:, BEGINNINGS.index(i + 1) + 1] = np.where(lengths > i + 1, mix(total + np.uint64(i + 1)) % np.uint64(SLOTS), np.uint64(0))
    slots, sentence = slots.ravel(), np.repeat(np.cumsum(new) - 1, slots.shape[1])
    return slots[slots > 0], sentence[slots > 0], rows[new]


def _either(odds: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """log of the chance that no sentence is toxic, per document."""
    return -np.bincount(document, np.logaddexp(0, odds), minlength=documents)


def fit(slot: np.ndarray, sentence: np.ndarray, document: np.ndarray, label: np.ndarray, least: int = 4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Word weights and the bias of a sentence's log odds; a document is toxic if any sentence is (noisy-or).

    Words of at least `least` documents that occur more often in toxic than in
    other ones take part. Labels are taken to be wrong now and then, so one odd
    document cannot force a weight.
    """
    n, share = len(label), max(label.mean(), 1e-6)
    pairs = np.unique(document[sentence] * SLOTS + slot)
    seen = np.bincount(pairs % SLOTS, minlength=SLOTS)
    toxic = np.bincount(pairs % SLOTS, label[pairs // SLOTS], minlength=SLOTS)
    lift = (toxic - share * seen) / np.sqrt(np.maximum(seen, 1) * share * (1 - share) + 1e-9)
    chosen = np.flatnonzero((seen >= least) & (lift > 6))
    weight, bias = np.zeros(SLOTS), -6.0
    if not len(chosen) or not 0 < label.sum() < n:
        return weight, bias
    index = np.full(SLOTS, -1)
    index[chosen] = np.arange(len(chosen))
    keep = index[slot] >= 0
    feature, holder = index[slot[keep]], sentence[keep]
    w, wrong = np.full(len(chosen), 2.0), 0.03
    m, v = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, rounds + 1):
        odds = bias + np.bincount(holder, w[feature], minlength=len(document))
        none = np.exp(_either(odds, document, n))
        p = wrong + (1 - 2 * wrong) * (1 - none)
        slope = (1 - 2 * wrong) * none * (label - p) / (p * (1 - p))
        by_sentence = slope[document] / (1 + np.exp(-odds))
        up = np.r_[np.bincount(feature, by_sentence[holder], minlength=len(chosen)) - 0.02 * w, by_sentence.sum()]
        m, v = 0.9 * m + 0.1 * up, 0.99 * v + 0.01 * up**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        w, bias = w + move[:-1], bias + move[-1]
    weight[chosen] = w
    return weight, float(bias)


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        text = batch.column("text")
        words = split_words(text, PLAIN)
        codes, rows = shingles(words, 5, short=True), words.rows
        rows, codes = rows[has_code(codes)], codes[has_code(codes)]
        looks = np.full((LOOKS, len(text)), np.iinfo(np.uint64).max)
        for i in range(LOOKS):
            np.minimum.at(looks[i], rows, mix(codes + np.uint64(i)))
        slot, sentence, document = sentence_words(text)
        counts = np.bincount(document, minlength=len(text)) if len(document) else np.zeros(len(text), np.int64)
        inner = sentence - (np.cumsum(counts) - counts)[document[sentence]] if len(slot) else sentence
        bounds = pa.array(np.searchsorted(document[sentence], np.arange(len(text) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (slot, inner)]
        seen = pa.array(list(looks.T.view(np.int64)), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), seen, *lists], names=["doc_id", "toxic", "looks", "slots", "sentences"])


def train(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fits the sentence model to labelled documents (doc_id, text; doc_id, toxic 0 or 1).

    FITTED labelled ids are chosen by hash from the labels alone; only their texts
    are fetched, and reach the driver as word hashes. Of documents that share one
    of LOOKS smallest shingle hashes, mostly near copies, one is taken, so words of
    an often copied document gain no weight. Null labels are ignored, a document
    with both labels is toxic, and of rows that repeat an id one is taken. Without
    any label nothing is toxic.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(FITTED)
    taught = id_and_text(documents).join(F.broadcast(chosen), "doc_id")  # at most FITTED rows of two numbers
    rows = taught.mapInArrow(_labelled_words, "doc_id long, toxic int, looks array<long>, slots array<int>, sentences array<int>")
    rows = rows.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id").drop_columns("doc_id").combine_chunks()
    if not len(rows):
        return np.zeros(SLOTS), -6.0
    looks, kept = pc.list_flatten(rows["looks"]).to_numpy().reshape(-1, LOOKS), np.arange(len(rows))
    for i in range(LOOKS):
        kept = kept[np.sort(np.unique(looks[kept, i], return_index=True)[1])]
    rows = rows.take(pa.array(kept))
    words = pc.list_value_length(rows["slots"]).to_numpy()
    slot, inner = (pc.list_flatten(rows[name]).to_numpy().astype(np.int64) for name in ("slots", "sentences"))
    document = np.repeat(np.arange(len(rows)), words)
    sentences = np.zeros(len(rows), np.int64)
    np.maximum.at(sentences, document, inner + 1)
    sentence = inner + (np.cumsum(sentences) - sentences)[document]
    return fit(slot, sentence, np.repeat(np.arange(len(rows)), sentences), rows["toxic"].to_numpy().astype(float))


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Returns doc_id, score (0 to 1), and worst_sentence with worst_score: number of the most toxic sentence from 0.

    Sentences end at full stops, question and exclamation marks and line ends; only
    those with words count, and the first of equal ones is the worst. One row per input
    row. Null or wordless texts score 0 and have no worst sentence.
    """
    used = np.flatnonzero(model[0])
    values, bias = model[0][used], model[1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(SLOTS)
        weight[used] = values
        for batch in text_slices(batches):
            slot, sentence, document = sentence_words(batch.column("text"))
            n = len(batch)
            odds = bias + np.bincount(sentence, weight[slot], minlength=len(document))
            any_toxic = -np.expm1(_either(odds, document, n))
            first = np.searchsorted(document, np.arange(n))
            order = np.lexsort((np.arange(len(document)), -odds, document))
            some = np.bincount(document, minlength=n) > 0
            worst = np.zeros(n, np.int64)
            worst[some] = order[first[some]]
            top = np.zeros(n)
            top[some] = 1 / (1 + np.exp(-odds[worst[some]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.clip(any_toxic, 0, 1)), pa.array(worst - first, mask=~some), pa.array(top, mask=~some)],
                names=["doc_id", "score", "worst_sentence", "worst_score"],
            )

    return id_and_text(documents).mapInArrow(score, "doc_id long, score double, worst_sentence long, worst_score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; two thirds of the labelled ones teach the model, the others are held out."""
    documents, held_out = read_table(spark, folder, "documents"), "coalesce(crc32(cast(doc_id as string)) % 3 = 1, true)"
    model = train(documents, read_table(spark, folder, "labels").where(f"not {held_out}"))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "worst_sentence", "worst_score")
