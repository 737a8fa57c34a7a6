"""The table behind a points dashboard: every combination of year, channel, country and card type, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook import sources
from tierbook.functions.numbers import strip_edges
from tierbook.functions.tiers import redeemed_pct
from tierbook.operators.feed import current_counted
from tierbook.plans.feed import CURRENT_CTES_SQL


def _with_subtotals(rows: DataFrame, columns: tuple[str, str], types: tuple[str, str]) -> DataFrame:
    """Repeats each row for every subset of two columns, nulls the others and adds the subset's names to `grouped_by`."""
    one, two = columns
    subsets = [[], [one], [two], [one, two]]
    choices = F.array(
        *(
            F.struct(F.lit(",".join(subset)).alias("names"), *((F.col(c) if c in subset else F.lit(None).cast(t)).alias(c) for c, t in zip(columns, types, strict=True)))
            for subset in subsets
        )
    )
    repeated = rows.withColumn("subset", F.explode(choices))
    names = F.concat_ws(",", *(F.nullif(c, F.lit("")) for c in (F.col("grouped_by"), F.col("subset.names"))))
    return repeated.withColumns({"grouped_by": names, **{c: F.col(f"subset.{c}") for c in columns}}).drop("subset")


def build_points_cube(feed: DataFrame, members: DataFrame) -> DataFrame:
    """Customers, points and redemption rate for every subset of year, channel, country and card type.

    Country and card type belong to the customer. So the feed is first summed per
    customer for each subset of year and channel; from then on every customer is
    one row, and counting rows counts distinct customers.
    """
    sums = {"accumulated": F.sum("accumulated").alias("accumulated"), "redeemed": F.sum("redeemed").alias("redeemed")}
    counted = feed.transform(current_counted).groupBy("customer_id", "activity_year", "channel").agg(*sums.values())
    counted = _with_subtotals(counted.withColumn("grouped_by", F.lit("")), ("activity_year", "channel"), ("int", "string"))
    customers = counted.groupBy("customer_id", "grouped_by", "activity_year", "channel").agg(*sums.values())
    homes = members.select(F.col("loyalty_number").alias("customer_id"), "country", F.lower(strip_edges(F.col("card_type"))).alias("card_type"))
    keys = ["grouped_by", "activity_year", "channel", "country", "card_type"]
    cube = _with_subtotals(customers.join(homes, "customer_id", "left"), ("country", "card_type"), ("string", "string"))
    cube = cube.groupBy(*keys).agg(F.count(F.lit(1)).alias("customers"), *(s.cast("bigint").alias(name) for name, s in sums.items()))
    return cube.withColumn("redeemed_pct", redeemed_pct(F.col("accumulated"), F.col("redeemed")))


def points_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Points, customers and redemption rate with all subtotals."""
    return build_points_cube(sources.flight_activity(spark, folder), sources.members(spark, folder))


# Reference SQL (DuckDB) over the views `flight_activity` and `members`.
POINTS_CUBE_SQL = f"""
WITH {CURRENT_CTES_SQL}, placed AS (
  SELECT c.customer_id, c.activity_year, c.channel, m.country, lower(trim(m.card_type)) AS card_type, c.accumulated, c.redeemed
  FROM counted c LEFT JOIN members m ON m.loyalty_number = c.loyalty_number
)
SELECT concat_ws(',', CASE WHEN grouping(activity_year) = 0 THEN 'activity_year' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(card_type) = 0 THEN 'card_type' END) AS grouped_by,
       activity_year, channel, country, card_type, count(DISTINCT customer_id) AS customers,
       CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed,
       CASE WHEN sum(accumulated) > 0 THEN 100.0 * sum(redeemed) / sum(accumulated) ELSE 0.0 END AS redeemed_pct
FROM placed GROUP BY CUBE (activity_year, channel, country, card_type)
"""
