"""Folder scanning and tier-scheme configuration."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tierbook.operators import tiers
from tierbook.sources import scan_customer_totals, scan_ledger_lines


def test_scan_reads_nested_files_with_their_names(spark, tmp_path):
    # Files made up for the test, one of them in a sub-folder, with an empty line.
    os.makedirs(tmp_path / "in" / "2024" / "03")
    (tmp_path / "in" / "a.csv").write_text("x\n\ny\n")
    (tmp_path / "in" / "2024" / "03" / "b.csv").write_text("z\n")
    rows = scan_ledger_lines(spark, str(tmp_path / "in")).collect()
    assert sorted(r.line for r in rows) == ["", "x", "y", "z"]
    assert {os.path.basename(r.file_name) for r in rows} == {"a.csv", "b.csv"}


def test_scan_customer_totals_reads_like_the_report_job(spark, tmp_path):
    os.makedirs(tmp_path / "t")
    (tmp_path / "t" / "part-00000").write_text("a\t5\t1\nb  7 2 note\nc\t9\n \t3\t4\n")
    got = sorted(tuple(r)[1:] for r in scan_customer_totals(spark, str(tmp_path / "t")).collect())
    assert got == [("", 3, 4), ("a", 5, 1), ("b", 7, 2)]


SCHEMES = "scheme_id int, scheme_name string, tier_rank int, upper_bound bigint, tier_label string"


def test_tiers_under_schemes(spark):
    totals = spark.createDataFrame([("a", 5, 1), ("b", 10, 2), ("c", 11, 3), ("d", -4, 0)], "customer_id string, accumulated bigint, redeemed bigint")
    rows = [(1, "s", 2, None, "high"), (1, "s", 1, 10, "low"), (1, "s", 1, 10, "low"), (2, "t", 1, None, "all"), (3, "u", 1, 5, "capped")]
    got = sorted(tuple(r)[:6] for r in tiers.tier_summary_by_scheme(totals, spark.createDataFrame(rows, SCHEMES)).collect())
    assert got == [(1, 1, "low", 3, 11, 3), (1, 2, "high", 1, 11, 3), (2, 1, "all", 4, 22, 6), (3, 1, "capped", 2, 1, 1)]
    assert tiers.tier_summary_by_scheme(totals, spark.createDataFrame([], SCHEMES)).count() == 0


def test_many_schemes(spark):
    totals = spark.createDataFrame([("a", 5, 1), ("b", 25, 2)], "customer_id string, accumulated bigint, redeemed bigint")
    tier = F.when(F.col("id") % 3 == 2, None).otherwise((F.col("id") % 3 + 1) * 10)
    schemes = spark.range(12_000).select(
        F.floor(F.col("id") / 3).cast("int").alias("scheme_id"), (F.col("id") % 3 + 1).cast("int").alias("tier_rank"), tier.alias("upper_bound"), F.lit("t").alias("tier_label")
    )
    got = tiers.tier_summary_by_scheme(totals, schemes).groupBy("tier_rank", "customer_count").count().collect()
    assert sorted(map(tuple, got)) == [(1, 1, 4000), (3, 1, 4000)]
