"""Batch jobs that read folders and write results: totals files, tier reports, typed tables, quarantines.

Each job takes its input and output locations as arguments. Query functions
that take (spark, folder) run a job into fresh folders under the session's
shared work folder and return the written result read back as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook import sources
from tierbook.functions.numbers import is_decimal, is_whole, strip_edges
from tierbook.functions.text import HEADER_MARKER, LEDGER_MIN_FIELDS, field, ledger_fields
from tierbook.operators.feed import latest_versions, rejected_rows
from tierbook.operators.ledger import ACCEPTED, classify_ledger_lines, lines_of_new_files
from tierbook.operators.tiers import format_tier_report, tier_summary
from tierbook.operators.totals import classify_totals_lines, parse_totals_lines
from tierbook.plans.archive import TOTALS_LINE_VALIDATION_SQL as _TOTALS_VALIDATION_SQL
from tierbook.plans.exports import LEDGER_CTES_SQL, LEDGER_LINE_VALIDATION_SQL as _LEDGER_VALIDATION_SQL
from tierbook.plans.exports import SUMMARY_SQL, TIER_CASE_SQL, build_export_customer_totals
from tierbook.plans.feed import LOYALTY_SEGMENTATION_FROM_FEED_SQL as _FEED_SEGMENTATION_SQL
from tierbook.plans.feed import build_segmentation_from_feed
from tierbook.session import fresh_folder
from tierbook.sinks.text import order_by_key, read_tier_report, totals_lines_text, write_customer_totals, write_tier_report


def build_tier_report_from_totals_lines(lines: DataFrame) -> DataFrame:
    """Report rows (tier, summary) from totals lines read with the tier-report job's rules."""
    return lines.transform(parse_totals_lines).transform(tier_summary).transform(format_tier_report)


def run_customer_totals_job(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Read every export file under `input_path` and write per-customer totals text to `output_path`.

    Header and short lines are dropped; an unreadable number in a kept line fails
    the job. The output is headerless `id TAB accumulated TAB redeemed`, ordered
    by customer id across part files. An existing output folder is refused.
    """
    lines = sources.scan_ledger_lines(spark, input_path).select("line")
    write_customer_totals(build_export_customer_totals(lines), output_path)
    return output_path


def run_tier_report_job(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Read every totals file under `input_path` and write the tier report as one text file.

    Each kept line counts as one customer; a non-integer points field fails the
    job. An existing output folder is refused.
    """
    lines = sources.scan_totals_lines(spark, input_path).select("line")
    write_tier_report(build_tier_report_from_totals_lines(lines), output_path)
    return output_path


def run_two_step_workflow(spark: SparkSession, lines: DataFrame, totals_path: str, report_path: str) -> str:
    """Customer totals written as text to `totals_path`, then the tier report computed from those files only."""
    write_customer_totals(build_export_customer_totals(lines.select("line")), totals_path)
    return run_tier_report_job(spark, totals_path, report_path)


def customer_totals_text(spark: SparkSession, folder: str) -> DataFrame:
    """The totals job's text lines for the raw exports, written to a new folder and read back in order."""
    out = fresh_folder(spark, "customer-totals-text")
    totals = build_export_customer_totals(sources.activity_lines(spark, folder).select("line"))
    totals_lines_text(order_by_key(totals)).write.text(out)
    written = spark.read.text(out)
    return written.orderBy(F.regexp_extract("value", r"^(.*)\t-?[0-9]+\t-?[0-9]+$", 1)).select("value")


def tier_report_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The standard text tier report straight from the raw exports, written as one file and read back."""
    out = fresh_folder(spark, "tier-report")
    totals = build_export_customer_totals(sources.activity_lines(spark, folder).select("line"))
    write_tier_report(totals.transform(tier_summary).transform(format_tier_report), out)
    return read_tier_report(spark, out)


def segmentation_through_totals_files(spark: SparkSession, folder: str) -> DataFrame:
    """The two-step workflow over the raw exports: totals text files, then the report from those files."""
    totals_path = fresh_folder(spark, "workflow-totals")
    report_path = fresh_folder(spark, "workflow-report")
    run_two_step_workflow(spark, sources.activity_lines(spark, folder), totals_path, report_path)
    return read_tier_report(spark, report_path)


def validate_ledger_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Classify export lines and write the rejected ones (file, line number, status, line) to a quarantine table."""
    classified = lines.transform(classify_ledger_lines)
    classified.where(F.col("status") != ACCEPTED).select("file_name", "line_no", "status", "line").write.parquet(quarantine_path)
    return classified.select("file_name", "line_no", "status", "customer_id")


def ledger_line_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line with its status; rejected lines are written to a fresh quarantine table."""
    return validate_ledger_lines(sources.activity_lines(spark, folder), fresh_folder(spark, "ledger-quarantine"))


def validate_totals_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Classify totals lines and write the rejected ones (file, line number, status, line) to a quarantine table."""
    classified = lines.transform(classify_totals_lines)
    classified.where(F.col("status") != "accepted").select("file_name", "line_no", "status", "line").write.parquet(quarantine_path)
    return classified.select("file_name", "line_no", "status", "customer_id", "accumulated", "redeemed")


def totals_line_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived totals line with its status; rejected lines are written to a fresh quarantine table."""
    return validate_totals_lines(sources.totals_lines(spark, folder), fresh_folder(spark, "totals-quarantine"))


def segmentation_from_feed_job(spark: SparkSession, feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Tier summary of the feed; current rows missing the customer or a points value go to a quarantine table."""
    feed.transform(latest_versions).transform(rejected_rows).write.parquet(quarantine_path)
    return build_segmentation_from_feed(feed)


def loyalty_segmentation_from_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tier summary of the activity feed, quarantining current rows it cannot count."""
    return segmentation_from_feed_job(spark, sources.flight_activity(spark, folder), fresh_folder(spark, "feed-quarantine"))


# Typed activity table: columns of an accepted export line, in order.
TYPED_ACTIVITY_COLUMNS = (
    "file_name",
    "line_no",
    "customer_id",
    "activity_year",
    "activity_month",
    "flights_booked",
    "flights_with_companions",
    "total_flights",
    "distance_km",
    "points_accumulated",
    "points_redeemed",
    "redeemed_value",
    "note",
)


def type_activity_lines(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Type every export line; adds `accepted` (bool) and the typed columns for accepted lines.

    A line is accepted when it is no header, keeps at least nine fields, fields 1
    to 5 are whole numbers and fields 6 to 8 finite decimals (all stripped).
    Field 9 is the redeemed value (NULL when absent, empty or unreadable) and
    fields 10 onward, joined by commas as written, are the note.
    """
    parts = F.col("_parts")
    staged = lines.withColumn("_parts", ledger_fields(F.col("line")))
    for i in range(1, 10):
        staged = staged.withColumn(f"_f{i}", strip_edges(field(parts, i)))
    wholes = [F.col(f"_f{i}") for i in range(1, 6)]
    decimals = [F.col(f"_f{i}") for i in range(6, 9)]
    ok = ~F.col("line").contains(marker) & (F.size(parts) >= LEDGER_MIN_FIELDS)
    for w in wholes:
        ok = ok & is_whole(w) & w.try_cast("int").isNotNull()
    for d in decimals:
        ok = ok & is_decimal(d)
    value = F.col("_f9")
    note = F.when(F.size(parts) > 10, F.array_join(F.slice(parts, 11, F.size(parts) - 10), ","))
    names = ["activity_year", "activity_month", "flights_booked", "flights_with_companions", "total_flights"]
    typed = staged.withColumn("accepted", F.coalesce(ok, F.lit(False))).withColumn("customer_id", field(parts, 0))
    for name, w in zip(names, wholes):
        typed = typed.withColumn(name, w.try_cast("int"))
    for name, d in zip(["distance_km", "points_accumulated", "points_redeemed"], decimals):
        typed = typed.withColumn(name, d.try_cast("double"))
    typed = typed.withColumn("redeemed_value", F.when(is_decimal(value), value.try_cast("double"))).withColumn("note", note)
    return typed.drop("_parts", *[f"_f{i}" for i in range(1, 10)])


_LOADS_SCHEMA = "file_name string, load string"


def _loads(spark: SparkSession, table_path: str) -> DataFrame:
    """The files loaded so far and the load that brought each of them."""
    try:
        return spark.read.schema(_LOADS_SCHEMA).parquet(f"{table_path}/_loads")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOADS_SCHEMA)


def ingest_activity_lines_job(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Load new export files into a typed table partitioned by activity year and month, quarantining untypable lines.

    Each run appends a folder of its own and then lists its files as loaded, so
    late files add to a month and earlier rows stay. Files already listed are
    skipped: rerunning over the same files changes nothing. An interrupted run
    leaves a folder that is never read. Rejected lines keep their file name and
    line number.
    """
    fresh = lines_of_new_files(lines, _loads(spark, table_path))
    if fresh.isEmpty():
        return
    load = uuid.uuid4().hex
    # Filtering kept rows stops the `accepted` test from being pushed below the
    # typing projection, where it would repeat the whole parse.
    typed = type_activity_lines(fresh).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # No repartition by month before the write: a month may hold a large share
        # of the lines, and every task writing its own files for each month it
        # holds keeps the work spread evenly.
        accepted = typed.where("accepted").select(*TYPED_ACTIVITY_COLUMNS)
        accepted.write.partitionBy("activity_year", "activity_month").parquet(f"{table_path}/load={load}")
        typed.where(~F.col("accepted")).select("file_name", "line_no", "line").write.parquet(f"{quarantine_path}/load={load}")
        typed.select("file_name").distinct().withColumn("load", F.lit(load)).write.mode("append").parquet(f"{table_path}/_loads")
    finally:
        typed.unpersist()


def read_typed_activity(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of all finished loads with their columns in their defined order."""
    rows = spark.read.parquet(table_path).withColumn("load", F.col("load").cast("string"))
    finished = rows.join(_loads(spark, table_path).select("load").distinct(), "load", "left_semi")
    return finished.select(
        *[F.col(c).cast("int").alias(c) if c in ("activity_year", "activity_month") else F.col(c) for c in TYPED_ACTIVITY_COLUMNS]
    )


def ingest_activity_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw exports into a fresh typed table and read it back."""
    table = fresh_folder(spark, "typed-activity")
    quarantine = fresh_folder(spark, "typed-activity-quarantine")
    ingest_activity_lines_job(spark, sources.activity_lines(spark, folder), table, quarantine)
    return read_typed_activity(spark, table)


# Reference SQL (DuckDB) of the jobs' returned tables; the quarantine writes are checked by the tests.
LEDGER_LINE_VALIDATION_JOB_SQL = _LEDGER_VALIDATION_SQL
TOTALS_LINE_VALIDATION_JOB_SQL = _TOTALS_VALIDATION_SQL
LOYALTY_SEGMENTATION_FROM_FEED_JOB_SQL = _FEED_SEGMENTATION_SQL

# Reference SQL (DuckDB) over the view `activity_lines`.
CUSTOMER_TOTALS_TEXT_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT customer_id || chr(9) || CAST(accumulated AS VARCHAR) || chr(9) || CAST(redeemed AS VARCHAR) AS value FROM totals
"""

TIER_REPORT_FROM_EXPORTS_SQL = f"""
WITH {LEDGER_CTES_SQL}
SELECT {TIER_CASE_SQL} AS tier, {SUMMARY_SQL} AS summary FROM totals GROUP BY 1
"""

SEGMENTATION_THROUGH_TOTALS_FILES_SQL = rf"""
WITH {LEDGER_CTES_SQL}, txt AS (
  SELECT string_split_regex(regexp_replace(customer_id || chr(9) || CAST(accumulated AS VARCHAR) || chr(9)
                                           || CAST(redeemed AS VARCHAR), '\s+$', ''), '\s+') AS p
  FROM totals
), back AS (
  SELECT CAST(p[2] AS BIGINT) AS accumulated, CAST(p[3] AS BIGINT) AS redeemed FROM txt WHERE len(p) >= 3
)
SELECT {TIER_CASE_SQL} AS tier, {SUMMARY_SQL} AS summary FROM back GROUP BY 1
"""

INGEST_ACTIVITY_LINES_SQL = r"""
WITH s AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS p
  FROM activity_lines WHERE NOT contains(line, 'Customer')
), t AS (
  SELECT file_name, line_no, p, list_transform(p, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS q FROM s WHERE len(p) >= 9
), ok AS (
  SELECT * FROM t
  WHERE list_bool_and(list_transform(q[2:6], lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))
    AND list_bool_and(list_transform(q[7:9], lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                          AND isfinite(TRY_CAST(x AS DOUBLE))))
)
SELECT file_name, line_no, p[1] AS customer_id,
       CAST(q[2] AS INTEGER) AS activity_year, CAST(q[3] AS INTEGER) AS activity_month,
       CAST(q[4] AS INTEGER) AS flights_booked, CAST(q[5] AS INTEGER) AS flights_with_companions,
       CAST(q[6] AS INTEGER) AS total_flights,
       CAST(q[7] AS DOUBLE) AS distance_km, CAST(q[8] AS DOUBLE) AS points_accumulated, CAST(q[9] AS DOUBLE) AS points_redeemed,
       CASE WHEN len(q) >= 10 AND regexp_full_match(q[10], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(q[10] AS DOUBLE)) THEN CAST(q[10] AS DOUBLE) END AS redeemed_value,
       CASE WHEN len(p) > 10 THEN array_to_string(p[11:], ',') END AS note
FROM ok
"""
