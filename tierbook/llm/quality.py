"""Quality rules whose limits follow the data of each language and source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.llm.tables import read_table, stored

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Groups with fewer documents take the limits of their language, and small languages those of all documents.
LEAST_GROUP = 200
#: Measure, and the share of a group's documents whose values are usual there.
MEASURES = {"word_length": 0.75, "symbol_share": 0.75, "repeated_lines": 0.99, "repeated_words": 0.99}
#: Limits lie this many times the usual spread above the usual values, or,
#: if further, this part of the way to the values that only the share beyond TOP of all documents exceeds.
REACH, TOP, TOP_PART = 10.0, 0.995, 0.1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Each window becomes one long: its hash above, its position in the lowest bits.
    After sorting, equal windows are neighbours; their full hashes are compared.
    """

    def count(words: Column, codes: Column, low: Column) -> Column:
        def same(one: Column, other: Column) -> Column:
            alike = one.bitwiseXOR(other).bitwiseAND(F.bitwise_not(low)) == 0
            return F.coalesce(alike & (F.get(codes, one.bitwiseAND(low).cast("int")) == F.get(codes, other.bitwiseAND(low).cast("int"))), F.lit(False))

        keys = F.sort_array(F.transform(codes, lambda code, i: code.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))))
        twice = let(keys, lambda keys: F.filter(keys, lambda key, i: same(key, F.get(keys, i + 1)) | same(key, F.get(keys, i - 1))))
        starts = F.sort_array(F.transform(twice, lambda key: key.bitwiseAND(low)))
        none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(
            starts, none, lambda seen, at: F.struct((at + 3).alias("end"), (seen["words"] + at + 3 - F.greatest(at, seen["end"])).alias("words"))
        )["words"]

    codes = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    low = F.element_at(F.filter(F.array(*(F.lit(2**b - 1).cast("long") for b in range(4, 32))), lambda mask: mask >= F.size(words)), 1)
    return let(codes, lambda codes: let(low, lambda low: count(words, codes, low)))


def measures(text: Column) -> Column:
    """All measures of a text as one struct; null texts have no words."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    bare = F.btrim(text, F.lit(WHITE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")

    def of_words(words: Column) -> Column:
        return let(
            F.array_join(words, ""),
            lambda joined: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.char_length(joined).cast("long").alias("word_chars"),
                (F.char_length(joined) - F.char_length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                repeated_words(words).alias("n_repeat_words"),
            ),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("all"), F.size(F.array_distinct(lines)).cast("long").alias("kinds"))

    def together(found: Column) -> Column:
        own, lines = found["words"], found["lines"]
        return F.struct(
            *(own[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_repeat_words")),
            lines["all"].alias("n_lines"),
            (lines["all"] - lines["kinds"]).alias("n_dup_lines"),
            ((own["n_words"] < 50) | (own["n_repeat_words"] * 100 > own["n_words"] * 50)).alias("base_failed"),
        )

    return let(F.struct(let(words, of_words).alias("words"), let(lines, of_lines).alias("lines")), together)


def measure(documents: DataFrame) -> DataFrame:
    """Adds the measures of each text as columns."""
    names = ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_lines", "n_dup_lines", "base_failed")
    documents = documents.withColumn("_measures", measures(F.col("text")))
    return documents.withColumns({name: F.col(f"_measures.{name}") for name in names}).drop("_measures")


def _shares(of: Callable[[str], Column] = F.col) -> dict[str, Column]:
    words, lines = F.greatest(of("n_words"), F.lit(1)), F.greatest(of("n_lines"), F.lit(1))
    return {
        "word_length": of("word_chars") / words,
        "symbol_share": of("n_symbols") / words,
        "repeated_lines": of("n_dup_lines") / lines,
        "repeated_words": of("n_repeat_words") / words,
    }


def limits(measured: DataFrame) -> DataFrame:
    """Upper limit of every measure for each language and source, from mergeable quantile sketches.

    A limit follows from quantiles alone: how high the usual values of the group
    reach and how widely they spread. Where they hardly spread, as with symbols
    that usual texts lack, the extreme values of all documents show the scale.
    Documents that fail the fixed rules do not count. Sketches of fixed size are
    built in every task and merged, first to groups, then to languages and to all.
    """
    sound = measured.where("not base_failed").withColumns(_shares())
    groups = sound.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in MEASURES))
    groups = stored(groups, "sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES)]
    languages, whole = groups.groupBy("lang").agg(*merged), groups.agg(*merged).where("n is not null")

    def quantile(name: str, share: float) -> Column:
        return F.kll_sketch_get_quantile_double(name, F.lit(share))

    def usual(frame: DataFrame, prefix: str) -> DataFrame:
        keys = [name for name in ("lang", "source") if name in frame.columns]
        reached = [quantile(name, share).alias(name) for name, share in MEASURES.items()]
        spread = [(quantile(name, share) - quantile(name, 1 - share)).alias(f"{name}_spread") for name, share in MEASURES.items()]
        return frame.select(*(F.col(key).alias(f"{prefix}_{key}") for key in keys), F.struct("n", *reached, *spread).alias(prefix), *([] if keys else [tops]))

    tops = F.struct(*(quantile(name, TOP).alias(name) for name in MEASURES)).alias("tops")
    own, language, overall = usual(groups, "own"), usual(languages, "language"), usual(whole, "overall")
    joined = own.join(language, F.col("own_lang").eqNullSafe(F.col("language_lang"))).join(F.broadcast(overall))  # one row
    chosen = F.when(F.col("own.n") >= LEAST_GROUP, F.col("own")).when(F.col("language.n") >= LEAST_GROUP, F.col("language")).otherwise(F.col("overall"))
    joined = joined.withColumn("usual", chosen)

    def limit(name: str) -> Column:
        reached = F.col(f"usual.{name}")
        return reached + F.greatest(F.col(f"usual.{name}_spread") * REACH, (F.col(f"tops.{name}") - reached) * TOP_PART)

    return stored(joined.select("own_lang", "own_source", F.struct(*(limit(name).alias(name) for name in MEASURES)).alias("limits")), "limits")


def _passes(of: Callable[[str], Column]) -> Column:
    over = F.lit(False)
    for name, share in _shares(of).items():
        over |= share > F.col(f"limits.{name}")
    return ~of("base_failed") & ~F.coalesce(over, F.lit(False))


def _with_limits(documents: DataFrame, limits: DataFrame) -> DataFrame:
    own = F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source"))
    return documents.join(limits, own, "left")


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds kept: whether a document passes the fixed rules and the limits of its language and source."""
    return _with_limits(measured, limits).withColumn("kept", _passes(F.col)).drop("own_lang", "own_source", "limits")


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their own columns.

    `documents` has text, lang and source. Null or empty texts fail; documents
    without a language or source form groups of their own. Copies of a row are
    judged alike.
    """
    bounds = limits(stored(measure(documents.select("text", "lang", "source")).drop("text"), "measures"))
    numbered = documents.select(*(F.col(name).alias(f"in_{i}") for i, name in enumerate(documents.columns)), "text", "lang", "source")
    # the measures stand in the filter once, so they are computed once
    kept = _with_limits(numbered, bounds).where(let(measures(F.col("text")), lambda found: _passes(lambda name: found[name])))
    return kept.select(*(F.col(f"in_{i}").alias(name) for i, name in enumerate(documents.columns)))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    measured = stored(measure(documents).drop("text"), "measures")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(measured, limits(measured)).select(*columns)
