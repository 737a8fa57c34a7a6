"""Packed sequences hold every token once and almost no padding. All texts are made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tierbook.llm.byte_pairs import VOCABULARY_FILE, read_definition
from tierbook.llm.packing import combinations, non_negative_solution, pack_documents, pack_lengths, planned_windows


def padding(lengths: np.ndarray) -> int:
    """Checks that the packing is whole and without gaps; returns the padding."""
    document, start, length, sequence, offset = pack_lengths(lengths)
    assert (length > 0).all()
    for runs, begin, end in ((document, start, lengths), (sequence, offset, None)):
        order = np.lexsort((begin, runs))
        runs, begin, size = runs[order], begin[order], length[order]
        first = np.r_[True, runs[1:] != runs[:-1]]
        assert (begin == np.where(first, 0, np.r_[0, (begin + size)[:-1]])).all()
        if end is not None:
            assert (np.bincount(runs, size, len(lengths)) == end).all()
    filled = np.bincount(sequence, length).astype(int)
    assert filled.max() <= 1024 and filled.min() > 0
    return int(sum(1024 - n for n in filled if n & (n - 1)))


@pytest.mark.parametrize(
    "lengths",
    [[1], [1024], [1023, 1], [700] * 999, [512] * 7, [1] * 3000, [5000, 1, 1023, 1025], [100_000]],
    ids=["one", "window", "two", "hot length", "half", "tiny", "mixed", "long"],
)
def test_no_padding_for_odd_lengths(lengths):
    assert padding(np.array(lengths)) == 0


def test_most_documents_stay_whole():
    lengths = np.random.default_rng(5).lognormal(5.5, 1.2, 5000).astype(int) + 1
    assert padding(lengths) == 0
    whole, _ = planned_windows(lengths[lengths < 1024], 1024)
    assert len(whole) > 0.85 * (lengths < 1024).sum()


def test_least_squares_reach_the_optimum():
    """At a solution no unused column can help, and used columns have no slope left."""
    histogram = np.random.default_rng(2).integers(0, 500, 64).astype(float)
    ways = combinations()
    assert (ways.T @ np.arange(1, 65) == 64).all() and len(set(map(tuple, ways.T))) == ways.shape[1]
    x = non_negative_solution(ways, histogram)
    slope = ways.T @ (histogram - ways @ x)
    assert (x >= 0).all() and slope.max() < 1 and np.abs(slope[x > 0]).max() < 1


def test_packed_ids_equal_the_tokenizers_library(spark):
    texts = [None, "", "One two", "word " * 40_000, *(f"Número {i} of it's naïve 東京 " * (i % 90) for i in range(400)), "One two"]
    rows = spark.createDataFrame([(i % 400, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").coalesce(2)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    wanted = sorted((i % 400, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in enumerate(texts))
    found, of_sequence = {}, {}
    for row in sorted(pack_documents(rows, read_definition()).collect(), key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length
        found.setdefault((row.doc_id, row.doc_tokens), []).append((row.start, ids))
        of_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for (doc_id, tokens), parts in found.items():
        copies = [ids for i, ids in wanted if i == doc_id and len(ids) == tokens]
        assert sum(len(ids) for _, ids in parts) == len(copies) * tokens
        assert all(ids == copies[0][start : start + len(ids)] for start, ids in parts)
    assert sum(tokens * sum(i == doc_id and len(ids) == tokens for i, ids in wanted) for doc_id, tokens in found) == sum(len(ids) for _, ids in wanted)
    for parts in of_sequence.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [0, *np.cumsum([length for _, length in parts])[:-1]]
    assert pack_documents(rows.limit(0), read_definition()).isEmpty()
    checked = pack_documents(rows, read_definition(), checksums=True).select("sequence_id", "offset", "ids_crc32").collect()
    assert {tuple(r) for r in checked} == {(r.sequence_id, r.offset, zlib.crc32(r.ids)) for r in pack_documents(rows, read_definition()).collect()}
