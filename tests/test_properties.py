"""Generated ledgers checked against a plain-Python version of the rules, and plan shape checks."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierbook.plans import exports
from tierbook.plans.jobs import build_tier_report_from_totals_lines
from tierbook.sinks.text import totals_lines_text


def _round(x: float) -> int:
    low = math.floor(x)
    return low + (1 if x - low >= 0.5 else 0)


def _tier(a: int) -> str:
    return "Gruppe1_Bis2000Punkte" if a <= 2000 else "Gruppe2_2001Bis10000Punkte" if a <= 10000 else "Gruppe3_Ueber10000Punkte"


def brute_force_totals(lines: list[str]) -> dict[str, tuple[int, int]]:
    """The totals job's rules, line by line in plain Python."""
    totals: dict[str, tuple[int, int]] = {}
    for line in lines:
        if "Customer" in line:
            continue
        parts = line.rstrip(",").split(",")
        if len(parts) < 9:
            continue
        a, r = _round(float(parts[7].strip())), _round(float(parts[8].strip()))
        old = totals.get(parts[0], (0, 0))
        totals[parts[0]] = (old[0] + a, old[1] + r)
    return totals


def brute_force_segmentation(lines: list[str]) -> dict[str, tuple[int, int, int]]:
    tiers: dict[str, tuple[int, int, int]] = {}
    for acc, red in brute_force_totals(lines).values():
        c, a, r = tiers.get(_tier(acc), (0, 0, 0))
        tiers[_tier(acc)] = (c + 1, a + acc, r + red)
    return tiers


# Ledger lines made up for the test: ids with padding and spaces, halves, exponents,
# negative points, headers, short lines, trailing commas and extra fields.
ids = st.sampled_from(["1", "01", "007", "7", " 7", "7 ", "A", "", "9", "10", "P 4"])
points = st.one_of(
    st.integers(-3000, 12000).map(str),
    st.integers(-6000, 24000).map(lambda n: f"{n / 2}"),
    st.integers(0, 9999).map(lambda n: f" {n / 4} "),
    st.integers(1, 999).map(lambda n: f"{n / 100:.5E}"),
)
data_line = st.builds(
    lambda i, a, r, extra, trail: ",".join([i, "x", "2024", "1", "1", "0", "1", a, r] + extra) + trail,
    ids,
    points,
    points,
    st.lists(st.sampled_from(["", "note", "Customer note"]), max_size=2),
    st.sampled_from(["", ",", ",,"]),
)
other_line = st.sampled_from(["Customer,a,b,c,d,e,f,g,h", "", "1,2,3", "1,x,x,x,x,x,x,5,", ",,,,,,,,,"])
ledgers = st.lists(st.one_of(data_line, data_line, data_line, other_line), min_size=1, max_size=60)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ledgers, st.integers(1, 5))
def test_segmentation_equals_brute_force(spark, lines, partitions):
    df = spark.createDataFrame([(line,) for line in lines], "line string").repartition(partitions)
    got = {r.tier: (r.customer_count, r.accumulated, r.redeemed) for r in exports.build_loyalty_segmentation(df).collect()}
    assert got == brute_force_segmentation(lines)
    totals = {r.customer_id: (r.accumulated, r.redeemed) for r in exports.build_export_customer_totals(df).collect()}
    expected = brute_force_totals(lines)
    assert totals == expected
    # Tier sums equal the sums of the rounded lines, and tier counts the number of customers.
    assert sum(c for c, _, _ in got.values()) == len(expected)
    assert sum(a for _, a, _ in got.values()) == sum(a for a, _ in expected.values())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ledgers)
def test_one_pass_agrees_with_totals_text_read_back(spark, lines):
    """Through the totals text, the report agrees with the one-pass summary when ids hold no white space."""
    clean = [line for line in lines if line.split(",")[0] and not any(ch.isspace() for ch in line.split(",")[0])]
    if not clean:
        return
    df = spark.createDataFrame([(line,) for line in clean], "line string")
    text = totals_lines_text(exports.build_export_customer_totals(df)).withColumnRenamed("value", "line")
    report = {r.tier: r.summary for r in build_tier_report_from_totals_lines(text).collect()}
    for tier, (c, a, _r) in brute_force_segmentation(clean).items():
        assert report[tier].startswith(f"AnzahlKunden: {c}, SummePunkte: {a}, ")


def test_flagship_plan_reads_one_column_and_pushes_the_header_filter(spark, sf001):
    plan = exports.loyalty_segmentation(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(line,Customer)" in plan
    assert "ReadSchema: struct<line:string>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert python_node not in plan
    assert plan.count("Exchange hashpartitioning") == 2


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.one_of(data_line, other_line)), min_size=1, max_size=60))
def test_duplicate_lines_equal_brute_force(spark, tmp_path_factory, rows):
    from collections import Counter

    folder = tmp_path_factory.mktemp("tables")
    table = [(f, i, line) for i, (f, line) in enumerate(rows)]
    spark.createDataFrame(table, "file_name string, line_no bigint, line string").write.parquet(str(folder / "activity_lines.parquet"))
    kept = [(f, line) for f, _, line in table if "Customer" not in line and len(line.rstrip(",").split(",")) >= 9]
    counts = Counter(line for _, line in kept)
    expected = {line: (n, len({f for f, x in kept if x == line})) for line, n in counts.items() if n >= 2}
    got = {r.line: (r.occurrences, r.distinct_files) for r in exports.duplicate_ledger_lines(spark, str(folder)).collect()}
    assert got == expected
