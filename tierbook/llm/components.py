"""Connected components of a link table, by alternating star rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Labels every node of `links` (two long columns) with the smallest node it can reach.

    Returns node, label. Each round points the neighbours of a node at the
    smallest of them; the rounds needed grow with the logarithm of the longest
    path. Only minima are aggregated, so a node with very many links is
    pre-aggregated in every task. Rounds are cut by tables in the shared folder.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(edges.select("v", "v").distinct())
        before = mark
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = stored(large.distinct(), "links")
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u")
        edges = stored(small.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")).union(low.select("u", "low")).distinct(), "links")
