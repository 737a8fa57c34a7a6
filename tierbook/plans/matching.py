"""Finding what belongs together: ids written differently, and export files that repeat another one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierbook import sources
from tierbook.functions.text import field
from tierbook.operators.ledger import FIELDS, kept_ledger_lines
from tierbook.session import fresh_folder

#: Percentage of a file's lines that another file must have.
REPEATED_PCT = 80


def reduced_id(customer: Column) -> Column:
    """An id without leading spaces and zeros and without trailing spaces."""
    return F.rtrim(F.ltrim(customer, F.lit(" 0")), F.lit(" "))


def match_ids(ids: DataFrame, members: DataFrame) -> DataFrame:
    """For every distinct id that is no member's, the members whose ids differ only in padding.

    `ids` has one string column; null ids are ignored. Returns customer_id, matches
    and the member's loyalty_number if there is exactly one. An id of spaces and
    zeros alone matches nobody. Both sides have one row per reduced id in the join.
    """
    known = members.select("loyalty_number").where(F.col("loyalty_number").isNotNull())
    orphans = ids.toDF("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    orphans = orphans.join(known.withColumnRenamed("loyalty_number", "customer_id"), "customer_id", "left_anti").withColumn("reduced", reduced_id(F.col("customer_id")))
    by_reduced = known.groupBy(reduced_id(F.col("loyalty_number")).alias("reduced")).agg(F.count(F.lit(1)).alias("members"), F.min("loyalty_number").alias("one"))
    matched = orphans.join(by_reduced.where("reduced != ''"), "reduced", "left")
    return matched.select("customer_id", F.coalesce("members", F.lit(0)).alias("matches"), F.when(F.col("members") == 1, F.col("one")).alias("loyalty_number"))


def match_orphan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Proposes the member behind each id of the exports and the feed that matches no member as written."""
    exported = sources.activity_lines(spark, folder).select("line").transform(kept_ledger_lines).select(field(F.col(FIELDS), 0).alias("customer_id"))
    fed = sources.flight_activity(spark, folder).select(F.col("loyalty_number").alias("customer_id"))
    return match_ids(exported.distinct().union(fed.distinct()), sources.members(spark, folder))


def shared_lines(lines: DataFrame) -> DataFrame:
    """The kept lines of every file that other files also have, and how many it has besides.

    Columns: file_name; a and b, a 128-bit digest of the line; files, the number of files
    that have it; lines. All lines that only one file has are one row of that file,
    without a digest. Repeats of a line within a file count once.
    """
    kept = lines.where(F.col("file_name").isNotNull()).transform(kept_ledger_lines)
    kept = kept.select("file_name", F.xxhash64("line").alias("a"), F.xxhash64(F.lit("second"), "line").alias("b")).distinct()
    held = kept.withColumn("files", F.count(F.lit(1)).over(Window.partitionBy("a", "b")))
    digest = [F.when(F.col("files") > 1, F.col(half)).alias(half) for half in ("a", "b")]
    return held.groupBy("file_name", *digest, "files").agg(F.count(F.lit(1)).alias("lines"))


def build_repeated_files(lines: DataFrame, share_pct: int = REPEATED_PCT) -> DataFrame:
    """Ordered pairs of files where at least `share_pct` percent of the first one's lines stand in the second.

    Lines are compared by a 128-bit digest. Only a file's rarest lines look for
    partners: if so many lines are shared, at least one of these must be. Lines of
    a single file find nobody, so a file with too many of them drops out before
    any pair is formed, and lines that very many files share form no pairs at all
    unless those files repeat each other.

    The shared lines are written to the work folder once, since every later step
    needs them and they are few unless most files repeat others.
    """
    found, path = shared_lines(lines), fresh_folder(lines.sparkSession, "shared-lines")
    found.write.parquet(path)
    found = lines.sparkSession.read.schema(found.schema).parquet(path)
    shared = found.where("files > 1").select("file_name", "a", "b", "files")
    # of a file's lines, at most lines - needed may be missing elsewhere; those of no other file are missing for certain
    needed = F.ceil(F.col("lines") * share_pct / 100)
    sizes = found.groupBy("file_name").agg(F.sum("lines").alias("lines"), F.count_if(F.col("files") > 1).alias("shared"))
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy("files", "a", "b"))
    probes = shared.join(sizes.where(F.col("shared") >= needed), "file_name").withColumn("rank", rank).where(F.col("rank") <= F.col("shared") - needed + 1)
    other = shared.select("a", "b", F.col("file_name").alias("repeated_file"))
    pairs = probes.join(other, ["a", "b"]).where("file_name != repeated_file").select("file_name", "repeated_file", "lines").distinct()
    common = pairs.join(shared.select("file_name", "a", "b"), "file_name").join(other, ["repeated_file", "a", "b"])
    counted = common.groupBy("file_name", "repeated_file", "lines").agg(F.count(F.lit(1)).alias("common_lines"))
    return counted.where(F.col("common_lines") * 100 >= F.col("lines") * share_pct).select(
        "file_name", "repeated_file", "lines", "common_lines", (F.col("common_lines") / F.col("lines")).alias("share")
    )


def repeated_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that largely repeat another file under a new name."""
    return build_repeated_files(sources.activity_lines(spark, folder).select("file_name", "line"))


# Reference SQL (DuckDB) over the views `activity_lines`, `flight_activity` and `members`.
_KEPT_SQL = r"""
kept AS (
  SELECT file_name, line, string_split(line, ',')[1] AS id FROM activity_lines
  WHERE NOT contains(line, 'Customer') AND len(string_split(regexp_replace(line, ',+$', ''), ',')) >= 9
)"""

MATCH_ORPHAN_IDS_SQL = f"""
WITH {_KEPT_SQL}, orphans AS (
  SELECT DISTINCT id FROM (SELECT id FROM kept UNION ALL SELECT loyalty_number FROM flight_activity)
  WHERE id IS NOT NULL AND id NOT IN (SELECT loyalty_number FROM members)
)
SELECT id AS customer_id, count(m.loyalty_number) AS matches,
       CASE WHEN count(m.loyalty_number) = 1 THEN any_value(m.loyalty_number) END AS loyalty_number
FROM orphans LEFT JOIN members m
  ON regexp_replace(regexp_replace(id, '^[ 0]+', ''), ' +$', '') = regexp_replace(regexp_replace(m.loyalty_number, '^[ 0]+', ''), ' +$', '')
  AND regexp_replace(regexp_replace(id, '^[ 0]+', ''), ' +$', '') != ''
GROUP BY id
"""

REPEATED_EXPORT_FILES_SQL = f"""
WITH {_KEPT_SQL}, d AS (SELECT DISTINCT file_name, line FROM kept
), sizes AS (SELECT file_name, count(*) AS lines FROM d GROUP BY 1)
SELECT a.file_name, b.file_name AS repeated_file, any_value(s.lines) AS lines, count(*) AS common_lines, count(*) / any_value(s.lines) AS share
FROM d a JOIN d b ON a.line = b.line AND a.file_name != b.file_name JOIN sizes s ON s.file_name = a.file_name
GROUP BY 1, 2 HAVING count(*) * 5 >= any_value(s.lines) * 4
"""
