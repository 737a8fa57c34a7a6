"""Divergence of sources against a plain computation over the same tables. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tierbook.llm.source_divergence import joint_prices, source_divergence
from tierbook.llm.tables import read_table


def expected(documents: list[tuple]) -> list[tuple]:
    """(lang, source, part, item, value, rank) from (text, lang, source), with plain dictionaries."""
    counts, having, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in documents:
        text, lang, source = text or "", lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(found)
        counts[lang].update(found)
        having[lang].update(set(found))
        groups[lang].add(source)
    rows = []
    for lang, sources in groups.items():
        kept = [term for term, n in having[lang].items() if n >= 10]

        def shares(key):
            total = sum(counts[key][term] for term in kept)
            return {term: 1 + 10**9 * (counts[key][term] + 2) // (total + 2 * len(kept)) for term in kept}

        own, whole = {source: shares((lang, source)) for source in sources}, shares(lang)

        def price(p, q):
            return (p - q) ** 2 // (p + q)

        for source in sources:
            pairs = [(other, sum(price(own[source][t], own[other][t]) for t in kept)) for other in sources - {source}]
            terms = [(t, price(own[source][t], whole[t])) for t in kept if counts[lang, source][t] and own[source][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                rows += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(rows)


def test_odd_tables(spark, odd):
    documents = read_table(spark, odd, "documents")
    rows = source_divergence(documents.withColumn("term", documents.text)).collect()
    assert sorted(map(tuple, rows)) == expected([(r.text, r.lang, r.source) for r in documents.collect()])


def test_small_cases(spark):
    rng = random.Random(3)
    vocabulary = ["ab", "Ärger", "ärger", "c", "DD", "eé", "東京", "x9y"]
    documents = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))), "en", rng.choice("abc")) for _ in range(60)]
    documents += [(None, "en", "silent"), ("word " * 5000, None, None), ("rare", "de", "a"), ("1 2 3", "de", "b"), ("", "de", None), ("lone", "fr", "a")]
    found = source_divergence(spark.createDataFrame(documents, "text string, lang string, source string"))
    assert sorted(map(tuple, found.collect())) == expected(documents)
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()


@pytest.mark.parametrize("sources", [1, 3, 70])
def test_joint_prices_over_several_blocks(sources):
    shares = np.random.default_rng(sources).integers(1, 50, (150, sources)) ** 5
    p, q = shares[:, :, None], shares[:, None, :]
    assert (joint_prices(shares) == ((p - q) ** 2 // (p + q)).sum(axis=0)).all()
