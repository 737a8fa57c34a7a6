"""Column expressions: rounding, strict number parsing, line splitting, tiers and report text."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tierbook.functions import (
    is_decimal,
    is_whole,
    ledger_fields,
    parse_decimal,
    redeemed_pct,
    round_half_up,
    strip_edges,
    summary_text,
    tier_label,
    tier_number,
    totals_fields,
)


def _one(spark, expr, value, type_):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "x, expected",
    [
        (2.5, 3),
        (-2.5, -2),
        (0.49999999999999994, 0),
        (999.5, 1000),
        (1000.5, 1001),
        (-0.5, 0),
        (-1.5, -1),
        (3e9, 3000000000),
        (0.0, 0),
        (-0.0, 0),
    ],
)
def test_round_half_up_cases(spark, x, expected):
    assert _one(spark, round_half_up, x, "double") == expected


@pytest.mark.parametrize("x", [float("nan"), float("inf"), float("-inf"), 1e19, None])
def test_round_half_up_rejects_unroundable(spark, x):
    with pytest.raises(PySparkException):
        _one(spark, round_half_up, x, "double")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False), min_size=1, max_size=50))
def test_round_half_up_laws(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select("x", round_half_up(F.col("x")).alias("r"), round_half_up(F.col("x") + 1).alias("r1")).collect()
    for row in rows:
        assert abs(row.r - row.x) <= 0.5
        low = math.floor(row.x)
        assert row.r == low + (1 if row.x - low >= 0.5 else 0)
        if abs(row.x) < 2**50:
            assert row.r1 == row.r + 1


@pytest.mark.parametrize(
    "text, ok",
    [
        ("12", True),
        ("-2.5", True),
        ("+7.", True),
        (".5", True),
        ("3.12250E+02", True),
        ("1e3", True),
        ("NaN", False),
        ("Infinity", False),
        ("1.0d", False),
        ("0x10", False),
        ("", False),
        ("1e400", False),
        ("1,5", False),
        (None, False),
    ],
)
def test_is_decimal(spark, text, ok):
    assert _one(spark, is_decimal, text, "string") is ok


@pytest.mark.parametrize("text, ok", [("12", True), ("-3", True), ("+4", True), ("5.0", False), ("9223372036854775808", False), ("", False)])
def test_is_whole(spark, text, ok):
    assert _one(spark, is_whole, text, "string") is ok


def test_parse_decimal_fails_with_the_value(spark):
    with pytest.raises(PySparkException, match="abc"):
        _one(spark, lambda c: parse_decimal(c, "points"), "abc", "string")


def test_strip_edges_matches_jvm_trim(spark):
    assert _one(spark, strip_edges, " \t 49.25 \x01", "string") == "49.25"
    assert _one(spark, strip_edges, " 5", "string") == " 5"


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,1,2,,", ["a", "1", "2"]),
        ("a,,2", ["a", "", "2"]),
        (",,,,", [""]),
        ("", [""]),
        ('quote,"a,b",x', ["quote", '"a', 'b"', "x"]),
    ],
)
def test_ledger_fields(spark, line, fields):
    assert _one(spark, ledger_fields, line, "string") == fields


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a  800\t1 extra", ["a", "800", "1", "extra"]),
        (" 123\t5\t6", ["", "123", "5", "6"]),
        ("a\t5\t \t", ["a", "5"]),
        ("", [""]),
        ("P 47682\t2076\t211", ["P", "47682", "2076", "211"]),
    ],
)
def test_totals_fields(spark, line, fields):
    assert _one(spark, totals_fields, line, "string") == fields


@pytest.mark.parametrize(
    "acc, label, number",
    [
        (-10, "Gruppe1_Bis2000Punkte", 1),
        (0, "Gruppe1_Bis2000Punkte", 1),
        (2000, "Gruppe1_Bis2000Punkte", 1),
        (2001, "Gruppe2_2001Bis10000Punkte", 2),
        (10000, "Gruppe2_2001Bis10000Punkte", 2),
        (10001, "Gruppe3_Ueber10000Punkte", 3),
    ],
)
def test_tier_bounds_are_inclusive(spark, acc, label, number):
    assert _one(spark, tier_label, acc, "bigint") == label
    assert _one(spark, tier_number, acc, "bigint") == number


def test_null_total_has_no_tier(spark):
    with pytest.raises(PySparkException):
        _one(spark, tier_label, None, "bigint")


@pytest.mark.parametrize(
    "count, acc, red, text",
    [
        (1, 800, 1, "AnzahlKunden: 1, SummePunkte: 800, ProzentEingeloest: 0.13%"),
        (1, 20000, 201, "AnzahlKunden: 1, SummePunkte: 20000, ProzentEingeloest: 1.01%"),
        (1, 0, 5, "AnzahlKunden: 1, SummePunkte: 0, ProzentEingeloest: 0.00%"),
        (1, -10, 5, "AnzahlKunden: 1, SummePunkte: -10, ProzentEingeloest: 0.00%"),
        (1, 100, 250, "AnzahlKunden: 1, SummePunkte: 100, ProzentEingeloest: 250.00%"),
        (2, 4000000000, 0, "AnzahlKunden: 2, SummePunkte: 4000000000, ProzentEingeloest: 0.00%"),
    ],
)
def test_summary_text(spark, count, acc, red, text):
    df = spark.createDataFrame([(count, acc, red)], "c bigint, a bigint, r bigint")
    out = df.select(summary_text(F.col("c"), F.col("a"), redeemed_pct(F.col("a"), F.col("r"))).alias("s")).first().s
    assert out == text


def test_summary_rounding_agrees_with_integer_half_up(spark):
    """The two-decimal percentage equals (20000 r + a) // (2 a) hundredths over many pairs."""
    pairs = [(r, a) for a in range(1, 400, 7) for r in range(0, 3 * a, 3)]
    df = spark.createDataFrame(pairs, "r bigint, a bigint")
    got = df.select("r", "a", summary_text(F.lit(1), F.col("a"), redeemed_pct(F.col("a"), F.col("r"))).alias("s")).collect()
    for row in got:
        h = (20000 * row.r + row.a) // (2 * row.a)
        assert row.s.endswith(f"ProzentEingeloest: {h // 100}.{h % 100:02d}%"), row
