"""How differently the sources of one language use its words, and which words set a source apart.

Every source has a smoothed share for each kept word of its language. Two sources
diverge by the sum, over those words, of the squared difference of their shares
over the sum of both. A share depends only on how often the source has the word
(its count level), so it suffices to know, for two sources, how many words have
each pair of levels: the joint tables. One matrix holds an indicator column for
every source and level; multiplied by its transpose it gives all joint tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierbook.llm.tables import read_table, stored
from tierbook.llm.words import LETTERS, split_words, text_slices

#: Shares are whole numbers of a billionth.
UNIT = 1_000_000_000
#: Kept words per task of the matrix product.
BLOCK = 4096
#: Words (rows) and sources (whose levels are columns) of one product.
_WORDS, _SOURCES = 64, 32
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins, and the end."""
    return np.r_[np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]), len(sorted_keys)] if len(sorted_keys) else np.zeros(1, np.int64)


def _count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences of each word, and documents that have it, per language and source of a slice."""
    words = split_words(batch.column("text"), LETTERS)
    _, first, code = np.unique(words.hashes, return_index=True, return_inverse=True)
    n = max(1, len(first))
    # one entry per document and word, then one per group and word
    in_document = np.sort(words.rows * n + code)
    cuts = _runs(in_document)
    document, code = np.divmod(in_document[cuts[:-1]], n)
    langs, sources = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    key = group[document] * n + code
    order = np.argsort(key, kind="stable")
    runs = _runs(key[order])
    counts = np.add.reduceat(np.diff(cuts)[order], runs[:-1]) if len(order) else np.zeros(0, np.int64)
    group, code = np.divmod(key[order[runs[:-1]]], n)
    lang, source = np.divmod(group, max(1, len(sources.dictionary)))
    starts, lengths = words.starts[first], (words.ends - words.starts)[first]
    bounds = np.r_[0, np.cumsum(lengths)]
    letters = _LOWER[words.data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)]]
    spelled = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters)])
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), spelled.take(pa.array(code)), pa.array(counts), pa.array(np.diff(runs))],
        names=["lang", "source", "term", "n", "documents"],
    )


def count_terms(documents: DataFrame) -> DataFrame:
    """Partial counts of words per language and source: lang, source, term, n, documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 6_000_000):
            yield _count_slice(batch)

    return documents.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, documents long")


def _share(n: str, total: str, kept: str) -> Column:
    """Smoothed share of `n` occurrences among `total`, with `kept` words in the vocabulary. Exact at any size."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * ({n} + 2)) div greatest({total} + 2 * {kept}, 1)")


def joint_prices(shares: np.ndarray) -> np.ndarray:
    """Sum over all words (rows) of (p - q)^2 / (p + q), rounded down for each word, for every two sources (columns).

    Each block of words becomes an indicator matrix with a column for every
    source and level that occurs. The product of two such matrices counts the
    words with each pair of levels; every count is paid once with the price of
    its levels. Counts and prices stay below 2^53, so the products are exact.
    """
    shares = shares[np.argsort(shares.sum(axis=1), kind="stable")]  # words with similar levels share their columns
    n = shares.shape[1]
    total = np.zeros((n, n), np.int64)
    for at in range(0, len(shares), _WORDS):
        sides = []
        for first in range(0, n, _SOURCES):
            block = shares[at : at + _WORDS, first : first + _SOURCES]
            source = np.arange(first, first + block.shape[1])
            columns, column = np.unique(block | source << 31, return_inverse=True)
            indicators = np.zeros((len(block), len(columns)), np.float32)
            indicators[np.arange(len(block))[:, None], column.reshape(block.shape)] = 1
            sides.append((indicators, columns >> 31, columns & (2**31 - 1)))
        for i, (left, s, p) in enumerate(sides):
            for right, t, q in sides[i:]:
                joint = left.T @ right
                a, b = np.nonzero(joint)
                price = joint[a, b] * ((p[a] - q[b]) ** 2 // (p[a] + q[b])).astype(float)
                sums = np.bincount(s[a] * n + t[b], price, n * n).astype(np.int64).reshape(n, n)
                total += sums if right is left else sums + sums.T
    return total


def _price_block(rows: pa.Table) -> pa.Table:
    """Divergence of every two sources over one block of a language's words. Rows without a term describe the sources."""
    is_source = pc.is_null(rows["term"])
    sources = rows.filter(is_source).sort_by("source")
    rows = rows.filter(pc.invert(is_source))
    names = sources["source"].combine_chunks()
    place = pc.index_in(rows["source"], names).to_numpy()
    term = rows["term"].combine_chunks().dictionary_encode()
    shares = np.tile(sources["share"].to_numpy(), (len(term.dictionary), 1))
    shares[term.indices.to_numpy(), place] = rows["share"].to_numpy()
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = sources["lang"].combine_chunks().take(pa.array(np.zeros(len(a), np.int64)))
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": joint_prices(shares)[a, b]})


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Ranks, for each language and source, the other sources by divergence and its own most telling words.

    `documents` has text, lang and source; null counts as empty, other columns are
    ignored. Words are runs of ASCII letters and non-ASCII characters, ASCII
    capitals folded. A language keeps the words that at least `least_documents` of
    its documents have; repeated rows count as documents of their own.

    Returns lang, source, part, item, value, rank. Part `pair` has every other
    source of the language. Part `term` has up to `top` words of which the source
    has a larger share than the language. Equal values rank by the item's bytes.
    A language without kept words has pairs of value 0; an empty table gives no rows.
    """
    documents = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")))
    of_term = Window.partitionBy("lang", "term")
    counts = count_terms(documents).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    counts = counts.withColumns({"documents": F.sum("documents").over(of_term), "lang_n": F.sum("n").over(of_term)})
    counts = stored(counts.where(F.col("documents") >= least_documents).drop("documents"), "terms")

    langs = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("kept"))
    sources = documents.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    sources = stored(sources.join(langs, "lang", "left").na.fill(0, ["total", "lang_total", "kept"]), "sources")

    known = counts.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total", "kept"))
    block_count = F.greatest(F.ceil(F.col("kept") / BLOCK), F.lit(1))
    blocks = known.select("lang", F.pmod(F.xxhash64("term"), block_count).alias("block"), "source", "term", "share")
    described = sources.select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), block_count - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), _share("0", "total", "kept").alias("share")
    )
    pairs = blocks.union(described).groupBy("lang", "block").applyInArrow(_price_block, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    terms = known.withColumn("lang_share", _share("lang_n", "lang_total", "kept")).where("share > lang_share")
    value = F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)")
    terms = terms.select("lang", "source", F.col("term").alias("item"), value.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")) for part, found in (("pair", pairs), ("term", terms))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))


def source_report(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between all sources of each language, and the words that set each source apart."""
    return source_divergence(read_table(spark, folder, "documents"))
