"""The flagship tier summary over a stand-in ledger derived from the shared `orders` table.

Orders carry no loyalty points, so a ledger is derived from them with fixed
divisors that fill all three standard tiers at every data size. The result
checks the segmentation plan against independently known numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook import sources
from tierbook.operators.ledger import round_points
from tierbook.operators.tiers import tier_summary
from tierbook.operators.totals import customer_totals

# Points per currency unit of an order's total price: accumulated for every
# order, redeemed only for fulfilled orders (status `F`).
ACCUMULATED_DIVISOR = 400.0
REDEEMED_DIVISOR = 500.0


def stand_in_ledger(orders: DataFrame) -> DataFrame:
    """One ledger row per order with a customer and a total price."""
    rows = orders.where(F.col("o_custkey").isNotNull() & F.col("o_totalprice").isNotNull())
    return rows.select(
        F.col("o_custkey").cast("string").alias("customer_id"),
        (F.col("o_totalprice") / F.lit(ACCUMULATED_DIVISOR)).alias("accumulated"),
        F.when(F.col("o_orderstatus") == "F", F.col("o_totalprice") / F.lit(REDEEMED_DIVISOR)).otherwise(F.lit(0.0)).alias("redeemed"),
    )


def segmentation_on_orders_stand_in(spark: SparkSession, folder: str) -> DataFrame:
    """Tier summary of the stand-in ledger: round per row, sum per customer, tier, summarise."""
    ledger = stand_in_ledger(sources.orders(spark, folder))
    return ledger.transform(round_points).transform(customer_totals).transform(tier_summary).select(
        "tier", "customer_count", "accumulated", "redeemed", "redeemed_pct"
    )


# Reference SQL (DuckDB) over the view `orders`.
SEGMENTATION_ON_ORDERS_STAND_IN_SQL = """
WITH l AS (
  SELECT CAST(o_custkey AS VARCHAR) AS customer_id, o_totalprice / 400.0 AS a,
         CASE WHEN o_orderstatus = 'F' THEN o_totalprice / 500.0 ELSE 0.0 END AS r
  FROM orders WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL
), t AS (
  SELECT customer_id,
         sum(CAST(floor(a) AS BIGINT) + CASE WHEN a - floor(a) >= 0.5 THEN 1 ELSE 0 END) AS accumulated,
         sum(CAST(floor(r) AS BIGINT) + CASE WHEN r - floor(r) >= 0.5 THEN 1 ELSE 0 END) AS redeemed
  FROM l GROUP BY 1
)
SELECT CASE WHEN accumulated <= 2000 THEN 'Gruppe1_Bis2000Punkte'
            WHEN accumulated <= 10000 THEN 'Gruppe2_2001Bis10000Punkte'
            ELSE 'Gruppe3_Ueber10000Punkte' END AS tier,
       count(*) AS customer_count, CAST(sum(accumulated) AS BIGINT) AS accumulated, CAST(sum(redeemed) AS BIGINT) AS redeemed,
       CASE WHEN sum(accumulated) > 0
            THEN CAST(100.0 AS DOUBLE) * CAST(sum(redeemed) AS DOUBLE) / CAST(sum(accumulated) AS DOUBLE)
            ELSE CAST(0.0 AS DOUBLE) END AS redeemed_pct
FROM t GROUP BY 1
"""
