"""Replay-safe merges and streaming jobs: batch order, replays, restarts and interrupted commits."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowcompare import rows_of
from tierbook.operators.feed import  latest_versions
from tierbook.operators.ledger import rounded_ledger_lines
from tierbook.operators.totals import customer_totals
from tierbook.streaming import exports as export_streams


def _ts(day, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def test_second_export_stream_on_a_store_is_refused(spark, tmp_path):
    from pyspark.errors import StreamingQueryException

    store = str(tmp_path / "store")
    # Export files made up for the test.
    for name in ("a", "b"):
        os.makedirs(tmp_path / name)
        (tmp_path / name / f"{name}.csv").write_text("x,1,1,1,1,1,1,4,0\n")
    export_streams.run_export_ingest(spark, str(tmp_path / "a"), store, str(tmp_path / "cp-a"))
    with pytest.raises(StreamingQueryException, match="another stream"):
        export_streams.run_export_ingest(spark, str(tmp_path / "b"), store, str(tmp_path / "cp-b"))


def test_export_stream_with_odd_rows(spark, tmp_path):
    """Repeated lines count each time, an empty id is an id, and a batch without accepted lines changes no totals."""
    store = str(tmp_path / "store")
    updater = export_streams.ExportTotalsUpdater(store)
    # Export lines made up for the test.
    batches = [
        [("f1", "a,x,x,x,x,x,x,1.5,1"), ("f1", "a,x,x,x,x,x,x,1.5,1"), ("f1", ",x,x,x,x,x,x,-0.5,0")],
        [("f2", "Customer"), ("f2", "short"), ("f3", None), ("f3", "a,x,x,x,x,x,x,,1")],
        [("f1", "a,x,x,x,x,x,x,1.5,1"), ("f4", "a,x,x,x,x,x,x,-9,0"), ("f4", "b,x,x,x,x,x,x,0,2")],
    ]
    found = []
    for number, rows in enumerate(batches):
        updater(spark.createDataFrame(rows, "file_name string, line string"), number)
        found.append(sorted(map(tuple, export_streams.read_export_state(spark, store).collect())))
    assert found == [[("", 0, 0), ("a", 4, 2)]] * 2 + [[("", 0, 0), ("a", -5, 2), ("b", 0, 2)]]
    bad = export_streams.read_export_state(spark, store, "quarantine").collect()
    assert sorted(map(tuple, bad), key=str) == [("f3", "a,x,x,x,x,x,x,,1", "bad_number", 1), ("f3", None, "bad_number", 1)]
    assert sorted(r.file_name for r in export_streams.read_export_state(spark, store, "files").collect()) == ["f1", "f2", "f3", "f4"]


def test_export_stream_quarantines_and_counts_files_once(spark, tmp_path):
    landing, store, checkpoint = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "cp")
    os.makedirs(landing)
    # Export files made up for the test; the second holds a kept line with an unreadable number.
    with open(os.path.join(landing, "a.csv"), "w") as fh:
        fh.write("Customer,h\nx,1,1,1,1,1,1,2.5,1\ny,1,1,1,1,1,1,1,0\n")
    export_streams.run_export_ingest(spark, landing, store, checkpoint)
    with open(os.path.join(landing, "b.csv"), "w") as fh:
        fh.write("x,1,1,1,1,1,1,4,0\nz,1,1,1,1,1,1,oops,0\n")
    export_streams.run_export_ingest(spark, landing, store, checkpoint)
    totals = sorted(tuple(r) for r in export_streams.read_export_state(spark, store).collect())
    assert totals == [("x", 7, 1), ("y", 1, 0)]
    bad = [(os.path.basename(r.file_name), r.line) for r in export_streams.read_export_state(spark, store, "quarantine").collect()]
    assert bad == [("b.csv", "z,1,1,1,1,1,1,oops,0")]


def test_export_totals_equal_merge_of_rounded_lines(spark):
    """Totals summed per file and then merged equal totals over all lines at once."""
    lines = spark.createDataFrame(
        [("f1", "a,x,x,x,x,x,x,0.5,0.5"), ("f2", "a,x,x,x,x,x,x,0.5,-0.5"), ("f2", "b,x,x,x,x,x,x,2.4,0")],
        "file_name string, line string",
    )
    whole = lines.transform(rounded_ledger_lines).transform(customer_totals)
    per_file = lines.transform(rounded_ledger_lines).groupBy("file_name", "customer_id").agg(
        F.sum("accumulated").alias("accumulated"), F.sum("redeemed").alias("redeemed")
    )
    merged = per_file.groupBy("customer_id").agg(F.sum("accumulated").alias("accumulated"), F.sum("redeemed").alias("redeemed"))
    assert rows_of(whole) == rows_of(merged)
