"""File jobs end to end: totals text, tier report, the two-step workflow and typed ingest."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException

from tierbook.plans import exports
from tierbook.plans.jobs import (
    build_tier_report_from_totals_lines,
    ingest_activity_lines_job,
    read_typed_activity,
    run_customer_totals_job,
    run_tier_report_job,
    run_two_step_workflow,
)
from tierbook.sinks.text import read_tier_report, write_customer_totals, write_tier_report

# A small ledger made up for the test: repeated headers, rows that round across a
# tier bound, ties, padded ids, a quoted comma, a note naming the header marker,
# short rows, an empty last field and an empty line.
EDGE_LEDGER = """Customer,c1,c2,c3,c4,c5,c6,accumulated,redeemed
10,x,x,x,x,x,x,999.5,0.5
10,x,x,x,x,x,x,1000.5,0.5
9,x,x,x,x,x,x,2000.4,100
007,x,x,x,x,x,x, 10000 , 2500 ,extra
7,x,x,x,x,x,x,10000.5,1e3
neg,x,x,x,x,x,x,-2.5,-0.5
zero,x,x,x,x,x,x,0.49999999999999994,0
over,x,x,x,x,x,x,100,250
over,x,x,x,x,x,x,100,250
quote,"a,b",x,x,x,x,5,6,7
11,Customer Service,x,x,x,x,x,500,500
12,x,x,x,x,x,x,500
13,x,x,x,x,x,x,500,

Customer,c1,c2,c3,c4,c5,c6,accumulated,redeemed
"""

EDGE_TOTALS = [
    "007\t10000\t2500",
    "10\t2001\t2",
    "7\t10001\t1000",
    "9\t2000\t100",
    "neg\t-2\t0",
    "over\t200\t500",
    "quote\t5\t6",
    "zero\t0\t0",
]

EDGE_REPORT = [
    "Gruppe1_Bis2000Punkte\tAnzahlKunden: 5, SummePunkte: 2203, ProzentEingeloest: 27.51%",
    "Gruppe2_2001Bis10000Punkte\tAnzahlKunden: 2, SummePunkte: 12001, ProzentEingeloest: 20.85%",
    "Gruppe3_Ueber10000Punkte\tAnzahlKunden: 1, SummePunkte: 10001, ProzentEingeloest: 10.00%",
]


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)
    return str(folder)


def _lines_of(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_edge_ledger_totals_and_report(spark, tmp_path):
    src = _write(tmp_path / "in", "ledger.csv", EDGE_LEDGER)
    totals = str(tmp_path / "totals")
    report = str(tmp_path / "report")
    run_customer_totals_job(spark, src, totals)
    assert _lines_of(totals) == EDGE_TOTALS
    run_tier_report_job(spark, totals, report)
    assert _lines_of(report) == EDGE_REPORT
    assert len(glob.glob(os.path.join(report, "part-*"))) == 1


def test_segmentation_agrees_with_two_step_workflow(spark, tmp_path):
    """Without ids containing white space, the one-pass summary equals the report of the two steps."""
    src = _write(tmp_path / "in", "ledger.csv", EDGE_LEDGER)
    lines = spark.read.text(src).withColumnRenamed("value", "line")
    one_pass = exports.build_loyalty_segmentation(lines).orderBy("tier").collect()
    run_two_step_workflow(spark, lines, str(tmp_path / "t"), str(tmp_path / "r"))
    two_step = read_tier_report(spark, str(tmp_path / "r")).collect()
    assert [r.tier for r in one_pass] == [r.tier for r in two_step]
    for a, b in zip(one_pass, two_step):
        assert b.summary.startswith(f"AnzahlKunden: {a.customer_count}, SummePunkte: {a.accumulated}, ")


def test_jobs_refuse_existing_output(spark, tmp_path):
    src = _write(tmp_path / "in", "ledger.csv", EDGE_LEDGER)
    out = str(tmp_path / "totals")
    run_customer_totals_job(spark, src, out)
    with pytest.raises(PySparkException):
        run_customer_totals_job(spark, src, out)
    report = str(tmp_path / "report")
    run_tier_report_job(spark, out, report)
    with pytest.raises(PySparkException):
        run_tier_report_job(spark, out, report)


def test_totals_order_holds_across_part_files(spark, tmp_path):
    ids = [str(i) for i in range(1, 3000)] + ["007", " 5", "a b", ""]
    totals = spark.createDataFrame([(i, len(i), 1) for i in ids], "customer_id string, accumulated bigint, redeemed bigint")
    out = str(tmp_path / "totals")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_customer_totals(totals.repartition(7), out)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1
    written = [line.rsplit("\t", 2)[0] for line in _lines_of(out)]
    assert written == sorted(ids, key=lambda s: s.encode("utf-8"))


LEDGER_CASES = [
    ("a,x,x,x,x,x,x,3e9,1", [("a", 3000000000, 1)]),
    (",x,x,x,x,x,x,1,2", [("", 1, 2)]),
    ("a,x,x,x,x,x,x,1,2,,", [("a", 1, 2)]),
    (",,,,,,,,,", []),
]

LEDGER_FAILURES = [
    "a,x,x,x,x,x,x,abc,1",
    "a,x,x,x,x,x,x,,1",
    "a,x,x,x,x,x,x,1,,extra",
    'a,x,x,x,x,x,x,"5",1',
    "customer,x,x,x,x,x,x,acc,red",
    "a,x,x,x,x,x,x,NaN,1",
    "a,x,x,x,x,x,x,Infinity,1",
]


@pytest.mark.parametrize("line, expected", LEDGER_CASES)
def test_ledger_single_cases(spark, line, expected):
    lines = spark.createDataFrame([(line,)], "line string")
    got = sorted(tuple(r) for r in exports.build_export_customer_totals(lines).collect())
    assert got == expected


@pytest.mark.parametrize("line", LEDGER_FAILURES)
def test_ledger_unreadable_numbers_fail(spark, line):
    lines = spark.createDataFrame([(line,)], "line string")
    with pytest.raises(PySparkException):
        exports.build_export_customer_totals(lines).collect()


TOTALS_CASES = [
    ("a  800\t1 extra", [("Gruppe1_Bis2000Punkte", "AnzahlKunden: 1, SummePunkte: 800, ProzentEingeloest: 0.13%")]),
    ("a\t20000\t201", [("Gruppe3_Ueber10000Punkte", "AnzahlKunden: 1, SummePunkte: 20000, ProzentEingeloest: 1.01%")]),
    ("a\t0\t5", [("Gruppe1_Bis2000Punkte", "AnzahlKunden: 1, SummePunkte: 0, ProzentEingeloest: 0.00%")]),
    ("a\t-10\t5", [("Gruppe1_Bis2000Punkte", "AnzahlKunden: 1, SummePunkte: -10, ProzentEingeloest: 0.00%")]),
    ("a\t100\t250", [("Gruppe1_Bis2000Punkte", "AnzahlKunden: 1, SummePunkte: 100, ProzentEingeloest: 250.00%")]),
    ("a\t100\t100\nb\t900\t0", [("Gruppe1_Bis2000Punkte", "AnzahlKunden: 2, SummePunkte: 1000, ProzentEingeloest: 10.00%")]),
    ("a\t1500\t0\na\t1500\t0", [("Gruppe1_Bis2000Punkte", "AnzahlKunden: 2, SummePunkte: 3000, ProzentEingeloest: 0.00%")]),
    (
        "a\t2000000000\t0\nb\t2000000000\t0",
        [("Gruppe3_Ueber10000Punkte", "AnzahlKunden: 2, SummePunkte: 4000000000, ProzentEingeloest: 0.00%")],
    ),
    ("a 7\t14\t2", [("Gruppe1_Bis2000Punkte", "AnzahlKunden: 1, SummePunkte: 7, ProzentEingeloest: 200.00%")]),
    ("\t1\t2", [("Gruppe1_Bis2000Punkte", "AnzahlKunden: 1, SummePunkte: 1, ProzentEingeloest: 200.00%")]),
    ("a\t5\t", []),
]


@pytest.mark.parametrize("text, expected", TOTALS_CASES)
def test_totals_single_cases(spark, text, expected):
    lines = spark.createDataFrame([(line,) for line in text.split("\n")], "line string")
    got = sorted(tuple(r) for r in build_tier_report_from_totals_lines(lines).collect())
    assert got == expected


@pytest.mark.parametrize("line", ["a\t5.0\t1", "a b\t1\t2"])
def test_totals_non_integers_fail(spark, line):
    lines = spark.createDataFrame([(line,)], "line string")
    with pytest.raises(PySparkException):
        build_tier_report_from_totals_lines(lines).collect()


def test_golden_report_from_saved_tier_sums(spark, tmp_path):
    """Known tier sums render as the expected report lines, byte for byte."""
    from tierbook.operators.tiers import format_tier_report, with_redemption_rate

    sums = spark.createDataFrame(
        [
            ("Gruppe1_Bis2000Punkte", 4482, 3098330, 810488),
            ("Gruppe2_2001Bis10000Punkte", 12252, 47045669, 11634298),
            ("Gruppe3_Ueber10000Punkte", 3, 31206, 6602),
        ],
        "tier string, customer_count bigint, accumulated bigint, redeemed bigint",
    )
    out = str(tmp_path / "report")
    write_tier_report(sums.transform(with_redemption_rate).transform(format_tier_report), out)
    assert _lines_of(out) == [
        "Gruppe1_Bis2000Punkte\tAnzahlKunden: 4482, SummePunkte: 3098330, ProzentEingeloest: 26.16%",
        "Gruppe2_2001Bis10000Punkte\tAnzahlKunden: 12252, SummePunkte: 47045669, ProzentEingeloest: 24.73%",
        "Gruppe3_Ueber10000Punkte\tAnzahlKunden: 3, SummePunkte: 31206, ProzentEingeloest: 21.16%",
    ]


def test_typed_ingest_is_idempotent_and_quarantines(spark, tmp_path):
    # Lines made up for the test: one typable, one with a bad month, one short, one header.
    rows = [
        ("f1", 1, "Customer,Year,Month,A,B,C,D,E,F,G"),
        ("f1", 2, "11,2024,3,1,0,1,500,31.25, 0 ,2.50,late note,with comma"),
        ("f1", 3, "12,2024,March,1,0,1,500,31.25,0,2.50"),
        ("f1", 4, "13,2024,3"),
        ("f2", 1, "14,2023,12,2,1,3,900.5,3.1E+1,0,"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    table, quarantine = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    ingest_activity_lines_job(spark, lines, table, quarantine)
    first = sorted(tuple(r) for r in read_typed_activity(spark, table).collect())
    ingest_activity_lines_job(spark, lines, table, quarantine)
    second = sorted(tuple(r) for r in read_typed_activity(spark, table).collect())
    assert first == second
    assert [(r[0], r[1]) for r in first] == [("f1", 2), ("f2", 1)]
    by_line = {(r[0], r[1]): r for r in first}
    assert by_line[("f1", 2)][-1] == "late note,with comma"
    assert by_line[("f1", 2)][-2] == 2.5
    assert by_line[("f2", 1)][-2] is None and by_line[("f2", 1)][-1] is None
    assert by_line[("f2", 1)][9] == 31.0
    bad = sorted((r.file_name, r.line_no) for r in spark.read.parquet(quarantine).collect())
    assert bad == [("f1", 1), ("f1", 3), ("f1", 4)]


def test_late_file_adds_to_a_loaded_month(spark, tmp_path):
    # Lines made up for the test: two files for the same month, each with a line that cannot be typed.
    schema, line = "file_name string, line_no bigint, line string", "{},2024,3,1,0,1,500,31.25,0,2.50"
    table, quarantine = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    for name in ("first", "late", "first"):
        lines = spark.createDataFrame([(name, 1, line.format(name)), (name, 2, "short")], schema)
        ingest_activity_lines_job(spark, lines, table, quarantine)
    assert sorted(r.customer_id for r in read_typed_activity(spark, table).collect()) == ["first", "late"]
    assert sorted(r.file_name for r in spark.read.parquet(quarantine).collect()) == ["first", "late"]


def test_command_line_runs_both_jobs(spark, tmp_path, capsys):
    from tierbook.__main__ import main

    src = _write(tmp_path / "in", "ledger.csv", EDGE_LEDGER)
    totals, report = str(tmp_path / "totals"), str(tmp_path / "report")
    assert main(["customer-totals", src, totals], spark) == 0
    assert main(["tier-report", totals, report], spark) == 0
    assert _lines_of(report) == EDGE_REPORT


def test_command_line_segmentation_prints_tiers(spark, sf0001, capsys):
    from tierbook.__main__ import main

    assert main(["segmentation", sf0001], spark) == 0
    out = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in out] == sorted(line.split("\t")[0] for line in out)
    assert len(out) == 3
