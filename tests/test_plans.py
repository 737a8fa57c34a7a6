"""Plans that must not repeat or move more than they need."""

from __future__ import annotations

import pytest

from tierbook import sources
from tierbook.operators import ledger
from tierbook.plans import exports, matching
from tierbook.plans.jobs import ingest_activity_lines_job, read_typed_activity


def test_export_lines_are_split_once(spark, sf0001):
    plan = exports.loyalty_segmentation(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_later_files_are_added_without_moving_lines(spark, tmp_path):
    """Export lines made up for the test; the second load brings one new file and one that is known."""
    line = "a,2024,{},0,0,0,1.0,5,0,1"
    rows = [("f1", 1, line.format(1)), ("f2", 1, line.format(1)), ("f2", 2, line.format(2))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    for upto in (1, 3, 3):
        ingest_activity_lines_job(spark, lines.limit(upto), table, quarantine)
    assert sorted((r.file_name, r.line_no) for r in read_typed_activity(spark, table).collect()) == [("f1", 1), ("f2", 1), ("f2", 2)]


def test_lines_of_new_files_are_read_once(spark, sf0001):
    known = spark.createDataFrame([("f1",)], "file_name string")
    plan = ledger.lines_of_new_files(sources.activity_lines(spark, sf0001), known)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


@pytest.mark.parametrize("few", [100, 1, 0])
@pytest.mark.parametrize("known", [[], ["f1", None], ["f1", "f1", "f2", "f3"]])
def test_lines_of_new_files_for_any_number_of_files(spark, monkeypatch, few, known):
    """Repeated lines stay, lines without a file name do not."""
    monkeypatch.setattr(ledger, "FEW_FILES", few)
    rows = [("f1", "a"), ("f2", "b"), ("f2", "b"), ("f3", None), (None, "c")]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    found = ledger.lines_of_new_files(lines, spark.createDataFrame([(name,) for name in known], "file_name string"))
    assert sorted(map(tuple, found.collect()), key=str) == [row for row in rows if row[0] and row[0] not in known]


def test_repeated_files_are_found_without_reading_the_lines_again(spark, sf0001):
    lines = sources.activity_lines(spark, sf0001)
    assert matching.shared_lines(lines)._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert not set(matching.build_repeated_files(lines).inputFiles()) & set(lines.inputFiles())


def test_repeated_files_with_odd_rows(spark):
    """Files and lines without a value, lines repeated within a file, and a line that all files have."""
    line = "{},2024,1,0,0,0,0,1,1,x"
    one, two, common = line.format(1), line.format(2), line.format("all")
    rows = [("f1", one), ("f1", one), ("f1", common), ("f2", one), ("f2", common), ("f2", None), ("f3", two), ("f3", common), (None, one), (None, common)]
    found = matching.build_repeated_files(spark.createDataFrame(rows, "file_name string, line string"))
    assert sorted(map(tuple, found.collect())) == [("f1", "f2", 2, 2, 1.0), ("f2", "f1", 2, 2, 1.0)]
    nothing = matching.build_repeated_files(spark.createDataFrame([], "file_name string, line string"))
    assert nothing.columns == found.columns and nothing.isEmpty()
