"""Vector codes against a plain version of the rounds. All vectors are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tierbook.llm import vector_codes
from tierbook.llm.tables import read_table


def expected(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[list, list]:
    """Sorted (id, code, error) and the codebooks, for (id, vector) rows, with plain lists."""
    sound = [(i, [max(-(2**27), min(2**27, math.floor(4096 * x))) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    if not sound:
        return [], []
    sound.sort()
    size = len(sound[0][1]) // parts
    cut = [[v[k * size : (k + 1) * size] for k in range(parts)] for _, v in sound]
    books = [[vector[k] for vector in cut[:entries]] for k in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for k in range(parts):
            members = defaultdict(list)
            for vector in cut:
                members[assign(vector[k], books[k])[1]].append(vector[k])
            for e, own in members.items():
                books[k][e] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    coded = []
    for (i, _), vector in zip(sound, cut, strict=True):
        found = [assign(vector[k], books[k]) for k in range(parts)]
        coded.append((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found)))
    return sorted(coded), books


def run(rows, **options):
    coded, books = vector_codes.compress_vectors(rows, **options)
    return sorted((r.vec_id, r.codes.hex(), r.error) for r in coded.collect()), books.tolist()


@pytest.mark.parametrize("seed, count, partitions", [(1, 300, "4"), (2, 300, "24"), (3, 9, "24")])
def test_codes_equal_plain_rounds(spark, seed, count, partitions):
    rng = np.random.default_rng(seed)
    vectors = [(i, rng.normal(0, 0.3, 24).round(2 if i % 3 else 0).tolist()) for i in range(count)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(count // 2)]  # many equal vectors
    vectors += [(5, vectors[7][1]), (2000, None), (2001, [None] * 24), (2002, [math.nan] * 24), (2003, [math.inf] * 24), (2004, []), (2005, [40_000.0] * 24)]
    rows = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, embedding array<double>, codes string").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert run(rows) == expected(vectors)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_members_stay_in_their_partition(spark):
    """Uniting the parts that stay with those that move adds no partitions, so nothing else is shuffled."""
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(i, rng.normal(size=16).tolist()) for i in range(200)], "vec_id long, embedding array<double>")
    width, books = vector_codes.first_codebooks(rows, "embedding", "vec_id", 8, 16)
    lloyd = vector_codes.Lloyd(rows, "embedding", "vec_id", width, books)
    before = lloyd.members.getNumPartitions()
    lloyd.update()
    lloyd.move(write=True)
    lloyd.update()
    lloyd.move()
    assert lloyd.members.getNumPartitions() == before


def test_other_lengths_and_empty_tables(spark):
    rows = [(1, [0.5] * 10), (2, [0.25] * 10), (3, [1.0] * 8), (4, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    coded, _ = run(frame, entries=2)
    assert [(i, code[:10]) for i, code, _ in coded] == [(1, "0000000000"), (2, "0101010101")]
    assert run(frame.where("vec_id = 4")) == ([], [[]] * 8)


def test_errors_of_labels(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, odd, "embeddings").collect()]
    coded, books = expected(rows)
    found = vector_codes.vector_codes(spark, odd).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == coded
    assert len({r.codebooks_sha256 for r in found}) == 1
    assert sum({r.label_error for r in found}) == sum(error for *_, error in coded)
