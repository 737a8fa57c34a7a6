"""Licence notices in texts, found by the rarest words of known notices and their distances."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.llm.quality import let
from tierbook.llm.tables import read_table

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Label, usual notice, and the phrases that have to stand in it word by word.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ["permission is hereby granted"]),
    ("apache-2", "licensed under the apache license version 2 0", ["apache license"]),
    ("gpl-2", "licensed under the gnu general public license version 2", ["gnu general public license", "version 2"]),
    ("gpl-3", "licensed under the gnu general public license version 3", ["gnu general public license", "version 3"]),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3", ["gnu lesser general public license", "version 3"]),
    ("agpl-3", "licensed under the gnu affero general public license version 3", ["gnu affero general public license", "version 3"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ["redistribution and use in source and binary forms"]),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ["creative commons attribution 4"]),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", ["creative commons attribution sharealike"]),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", ["creative commons attribution noncommercial"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
]
_GNU = [
    ("gpl-2", "gnu general public license", "version 2"),
    ("gpl-3", "gnu general public license", "version 3"),
    ("lgpl-2", "gnu library general public license", "version 2"),
    ("lgpl-2.1", "gnu lesser general public license", "version 2 1"),
    ("lgpl-3", "gnu lesser general public license", "version 3"),
    ("agpl-3", "gnu affero general public license", "version 3"),
]
#: The usual file headers of these licences name the version after the licence or before it.
for _label, _name, _version in _GNU:
    _publisher = "as published by the free software foundation"
    NOTICES += [
        (_label, f"under the terms of the {_name} {_publisher} either {_version} of the license", [_name, _version]),
        (_label, f"under the terms of {_version} of the {_name} {_publisher}", [_name, _version]),
    ]
#: So many of a notice's rarest words are looked up, and so many must agree on where the notice begins.
RAREST, AGREEING = 4, 2
LEAST_MATCH = 0.6


def plain_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, ASCII capitals folded. Null texts have none."""
    # two letters whose small forms are ASCII must not turn into ASCII words
    guarded = F.replace(F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    bare = F.btrim(F.regexp_replace(F.lower(guarded), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" "))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, " "))


def word_rarity(documents: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the notices over all documents."""
    vocabulary = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
    held = documents.select(F.explode(F.array_intersect(plain_words(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("word"))
    seen = {row["word"]: row["n"] for row in held.groupBy("word").agg(F.count("*").alias("n")).collect()}  # at most one row a word
    most = max(seen.values(), default=0)
    return {word: math.log((most + 1) / (seen.get(word, 0) + 1)) for word in vocabulary}


def _phrase_places(words: Column, line: Column, phrase: str) -> Column:
    """Number of places of a phrase, and its first and last start; nulls where it does not occur."""
    length = len(phrase.split())

    def count(part: Column) -> Column:
        return F.char_length(part) - F.char_length(F.replace(part, F.lit(" "), F.lit("")))

    parts = let(
        F.split(line, f" {phrase}(?= )"),
        lambda parts: F.struct(
            (F.size(parts) - 1).cast("long").alias("n"),
            count(parts[0]).cast("long").alias("first"),
            (F.size(words) - (count(F.element_at(parts, -1)) - 1) - length).cast("long").alias("last"),
        ),
    )
    return F.when(F.contains(line, F.lit(f" {phrase} ")), parts)


def _notice_matches(words: Column, rarity: dict[str, float]) -> Column:
    """Label and matched share of every notice in the text.

    The index holds each notice's rarest words with their positions. A word found
    in the text votes for the place where the notice would begin; places with
    enough votes are compared word by word and must contain the key phrases.
    """
    index = []
    for label, notice, keys in NOTICES:
        parts = notice.split()
        ranked = sorted(range(len(parts)), key=lambda i, parts=parts: (-rarity[parts[i]], i))[:RAREST]
        index.append((label, parts, keys, ranked))
    rare = sorted({parts[i] for _, parts, _, ranked in index for i in ranked})
    tokens = F.array(*map(F.lit, rare))

    def matches(spots: Column) -> Column:
        found = []
        for label, parts, keys, ranked in index:
            starts = F.flatten(F.array(*(_starts(spots, parts[i], i) for i in ranked)))
            agreed = let(starts, lambda starts: F.filter(F.array_distinct(starts), lambda start: F.size(F.filter(starts, lambda other: other == start)) >= AGREEING))
            found.append(F.transform(agreed, _comparison(words, label, parts, keys)))
        return F.filter(F.flatten(F.array(*found)), lambda match: match["share"] >= LEAST_MATCH)

    spots = F.filter(F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("at"))), lambda spot: F.array_contains(tokens, spot["word"]))
    none = F.array().cast("array<struct<label: string, share: double>>")
    return F.when(F.arrays_overlap(words, tokens), let(spots, matches)).otherwise(none)


def _starts(spots: Column, word: str, place: int) -> Column:
    return F.transform(F.filter(spots, lambda spot: spot["word"] == word), lambda spot: spot["at"] - place)


def _comparison(words: Column, label: str, parts: list[str], keys: list[str]):
    def compare(start: Column) -> Column:
        equal = sum((F.coalesce(F.get(words, start + i) == part, F.lit(False)).cast("int") for i, part in enumerate(parts)), F.lit(0))
        begin = F.greatest(start, F.lit(0))
        passage = F.concat(F.lit(" "), F.array_join(F.slice(words, begin + 1, F.lit(len(parts))), " "), F.lit(" "))
        complete = F.lit(True)
        for key in keys:
            complete &= F.contains(passage, F.lit(f" {key} "))
        return F.struct(F.lit(label).alias("label"), F.when(complete, equal / len(parts)).otherwise(0.0).cast("double").alias("share"))

    return compare


def find_licenses(documents: DataFrame) -> DataFrame:
    """Licences named in each text, one row per input row.

    `documents` has doc_id and text. Returns doc_id, n_words, n_base (places of the
    fixed phrases), first_word and last_word (their smallest and largest start,
    null without any), base_labels, labels (also those of notices; sorted,
    separated by commas) and score (1 for a fixed phrase, else the matched share
    of the best notice). Null and wordless texts have no labels and score 0.
    """
    rarity = word_rarity(documents)

    def report(words: Column) -> Column:
        line = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        places = let(line, lambda line: F.array(*(_phrase_places(words, line, phrase) for phrase in PHRASES)))
        return F.struct(F.size(words).cast("long").alias("n_words"), places.alias("places"), _notice_matches(words, rarity).alias("matches"))

    found = documents.select(F.col("doc_id"), let(plain_words(F.col("text")), report).alias("found"))
    found = found.select("doc_id", "found.*").withColumn("some", F.filter("places", lambda place: place.isNotNull()))
    labels = F.array(*map(F.lit, PHRASES.values()))
    base = F.filter(F.transform("places", lambda place, i: F.when(place.isNotNull(), F.get(labels, i))), lambda label: label.isNotNull())
    found = found.withColumn("base", F.array_sort(F.array_distinct(base)))
    every = F.array_sort(F.array_union("base", F.transform("matches", lambda match: match["label"])))
    best = F.array_max(F.transform("matches", lambda match: match["share"]))
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("some", F.lit(0).cast("long"), lambda total, place: total + place["n"]).alias("n_base"),
        F.array_min(F.transform("some", lambda place: place["first"])).alias("first_word"),
        F.array_max(F.transform("some", lambda place: place["last"])).alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0)).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return find_licenses(read_table(spark, folder, "documents"))
